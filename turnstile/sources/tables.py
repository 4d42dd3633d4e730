"""Scans of the club tables.

``scan_table`` reads one table from a folder of Parquet files (``<folder>/<name>.parquet``),
renames drifted columns and casts to the declared schema. ``Club`` bundles the scans
of one folder so that a job can ask for the tables it needs; unread tables cost nothing
because every scan is lazy.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.schemas import DRIFTED_COLUMNS, SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename drifted columns and cast ``df`` to the declared schema of table ``name``.

    Columns the schema does not know are dropped; declared columns the input lacks
    become typed NULLs.
    """
    schema = SCHEMAS[name]
    renames = {old: new for old, new in DRIFTED_COLUMNS.get(name, {}).items()
               if old in df.columns and new not in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the declared schema.

    Only the footer is read here; filters and projections applied later reach the
    Parquet scan (pushed filters, pruned columns).
    """
    return conform(spark.read.parquet(table_path(folder, name)), name)


def scan_jdbc(spark: SparkSession, url: str, name: str, num_partitions: int,
              lower_id: int, upper_id: int, properties: dict | None = None) -> DataFrame:
    """Read table ``name`` from a database, split on ``id`` into ``num_partitions`` ranges."""
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return conform(df, name)


MANIFEST = "manifest.parquet"
RUN_FOLDER = re.compile(r"/run-[0-9T]+-[0-9a-f]{8}/*$")


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    """Whether the job that wrote ``run_dir`` finished: its manifest comes last."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run_dir}/{MANIFEST}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


class Club:
    """The club tables of one folder, each scanned lazily on first use.

    The folder may be that of a finished run: its manifest then says where each table lies,
    so a job reads the result of another one in place of the original tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.paths = {name: table_path(folder, name) for name in SCHEMAS}
        if RUN_FOLDER.search(folder):
            if not is_complete(spark, folder):
                raise ValueError(f"{folder} is the folder of a run that did not finish")
            self.paths = {r["name"]: r["path"] for r in spark.read.parquet(f"{folder}/{MANIFEST}").collect()}

    def table(self, name: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.paths[name]), name)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def membership_types(self) -> DataFrame:
        return self.table("membership_types")

    @cached_property
    def memberships(self) -> DataFrame:
        return self.table("memberships")

    @cached_property
    def payment_methods(self) -> DataFrame:
        return self.table("payment_methods")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def classes(self) -> DataFrame:
        return self.table("classes")

    @cached_property
    def class_bookings(self) -> DataFrame:
        return self.table("class_bookings")

    @cached_property
    def attendance(self) -> DataFrame:
        return self.table("attendance")

    @cached_property
    def equipment_reports(self) -> DataFrame:
        return self.table("equipment_reports")

    @cached_property
    def request_log(self) -> DataFrame:
        return self.table("request_log")
