"""Equipment fault reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ordering import LAST_BUCKET, rank_in_order
from turnstile.functions.time import epoch_minutes


def equipment_report_feed(equipment_reports: DataFrame, users: DataFrame) -> DataFrame:
    """Fault reports with the reporter's name, numbered newest first (NULL times last, ties to higher id).

    Reports whose reporter no longer exists drop out. The numbering covers all reports,
    so it is a global rank; it is computed per hour bucket plus the counts of the later
    hours, never in a single task.
    """
    reporters = users.select(F.col("id").alias("user_id"), F.col("name").alias("reporter_name"))
    j = equipment_reports.join(reporters, "user_id")
    hour = F.floor(epoch_minutes("reported_at") / F.lit(60))
    bucket = F.coalesce(-hour, F.lit(LAST_BUCKET))
    j = rank_in_order(j, [], [F.col("reported_at").desc_nulls_last(), F.col("id").desc()], bucket, "position")
    return j.select("id", "equipment_name", "issue_description", "reported_at", "reporter_name",
                    F.col("position").cast("long").alias("position"))


# Reference SQL (DuckDB, over views named after the tables).
EQUIPMENT_REPORT_FEED_SQL = """
SELECT e.id, e.equipment_name, e.issue_description, e.reported_at, u.name AS reporter_name,
       row_number() OVER (ORDER BY e.reported_at DESC NULLS LAST, e.id DESC) AS position
FROM equipment_reports e JOIN users u ON u.id = e.user_id
"""
