"""Snapshot sinks.

Plain Parquet folders take no UPDATE, DELETE or MERGE, so every job that changes a
table writes a complete new snapshot of it into a fresh run folder; readers switch
to the new folder when the run has finished. A finished run has a manifest, written last,
that names the folder of every table, changed or not; a run without one is incomplete and
is never read. Intermediate results that several
outputs share are written once and read back, which both avoids recomputation and
cuts the lineage, so a lost executor recomputes from the written files, not from
the start of the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources.tables import MANIFEST, Club, conform


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a new folder) and return it read back from the files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write the new snapshot of table ``name`` under ``run_dir`` with its declared schema."""
    return conform(write_parquet(conform(df, name), f"{run_dir}/{name}.parquet"), name)


def write_snapshots(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write several snapshots; they are independent jobs, submitted together so the
    scheduler can run them side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write_snapshot, df, run_dir, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def finish_run(club: Club, run_dir: str, names: list[str]) -> None:
    """Mark ``run_dir`` complete: its own snapshots of ``names`` stand beside the other tables of ``club``."""
    paths = club.paths | {name: f"{run_dir}/{name}.parquet" for name in names}
    rows = club.spark.createDataFrame(sorted(paths.items()), "name string, path string")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/{MANIFEST}")


def store_changes(club: Club, tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write the changed tables of one job as one set; it counts only once all of them are there."""
    written = write_snapshots(tables, run_dir)
    finish_run(club, run_dir, list(tables))
    return written


def write_json_lines(df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` as JSON lines with NULL fields kept (not omitted); read back with ``schema``."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
       .option("dateFormat", "yyyy-MM-dd").json(path))
    spark: SparkSession = df.sparkSession
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
