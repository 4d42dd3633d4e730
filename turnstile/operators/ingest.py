"""Loading raw club tables into canonical snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column and mark the rest as kept or quarantined.

    Adds ``_copies`` (how many input rows each distinct row stands for) and ``reason``:
    NULL to keep, 'null_id' for a NULL id, 'duplicate_id' when distinct rows share an id
    (every such row goes; none is chosen).
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    versions = distinct_rows.groupBy(F.col("id").alias("_vid")).agg(F.count(F.lit(1)).alias("_versions"))
    j = distinct_rows.join(versions, distinct_rows["id"].eqNullSafe(versions["_vid"]), "left").drop("_vid")
    reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(F.col("_versions") > 1, F.lit("duplicate_id")))
    return j.withColumn("reason", reason).drop("_versions")


def load_report(classified: DataFrame, table_name: str) -> DataFrame:
    """One report row: rows read, collapsed as duplicates, quarantined and kept."""
    return classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("rows_duplicate"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
    ).select(F.lit(table_name).alias("table_name"), "*")
