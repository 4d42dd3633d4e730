"""Session helpers: recommended settings and the shared output folder.

Jobs that write snapshots or cut lineage put their files under one shared
folder. It is read from the session, never invented on a machine-local path:

* ``spark.turnstile.outputDir`` when set, else
* ``<spark.checkpoint.dir>/turnstile`` (the cluster's shared checkpoint folder), else,
  only for a single-machine (``local``) session, a temporary folder of its own.
"""

from __future__ import annotations

import atexit
import contextlib
import datetime as _dt
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.turnstile.outputDir"

# Settings a deployment should carry; ``configure`` applies them to a builder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, or None when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Shared folder that receives snapshots, stream state and exports."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/") + "/turnstile"
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own temporary one serves.
        folder = tempfile.mkdtemp(prefix="turnstile-")
        spark.conf.set(OUTPUT_DIR_CONF, folder)
        return folder
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder before running write jobs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


_RUN = uuid.uuid4().hex
_stage_folders: dict[str, tuple] = {}


def _remove_stages() -> None:
    for folder, (jvm, conf) in _stage_folders.items():
        with contextlib.suppress(Exception):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


atexit.register(_remove_stages)


def stage_path(spark: SparkSession) -> str:
    """A fresh path for intermediate files, in one folder of this process that goes when the process ends."""
    folder = f"{output_root(spark)}/_stages/{_RUN}"
    context = spark.sparkContext
    _stage_folders[folder] = (context._jvm, context._jsc.hadoopConfiguration())
    return f"{folder}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet under the shared output folder and read it back.

    Unlike ``checkpoint()``, whose result keeps the size estimate of the plan it
    replaced, a file scan reports the real size, so iterative jobs do not compound
    estimates round after round; and a lost executor recomputes from these files.
    """
    spark = df.sparkSession
    path = stage_path(spark)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineages(*frames: DataFrame) -> list[DataFrame]:
    """``cut_lineage`` of several frames that don't need each other, submitted together."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return list(pool.map(cut_lineage, frames))
