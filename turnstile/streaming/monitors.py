"""Stream monitors: request rate limits per client and route, and the daily attendance report.

Both keep aggregate state between micro-batches instead of raw rows: open windows with
their request counts, and per-day sums plus the (day, member) pairs already counted.
The pairs are append-only: each batch writes only its new pairs, partitioned by day,
and reads earlier pairs only for the days it touches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.time import whole_minutes
from turnstile.operators.visits import daily_attendance_from_parts
from turnstile.streaming.engine import DEFAULT_DELAY, Progress, StateStore, TableStream, tasks_for

# Requests allowed per client and route: 50 in a clock hour, 200 in a calendar day.
DEFAULT_LIMITS = {"hour": 50, "day": 200}

WINDOWS = T.StructType([T.StructField("client", T.StringType()), T.StructField("route", T.StringType()),
                        T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_size", T.StringType()),
                        T.StructField("requests", T.LongType())])
BREACHES = T.StructType([T.StructField("client", T.StringType()), T.StructField("route", T.StringType()),
                         T.StructField("window_start", T.TimestampNTZType()),
                         T.StructField("window_size", T.StringType()), T.StructField("requests", T.LongType()),
                         T.StructField("excess", T.LongType())])


def window_starts(ts: F.Column) -> F.Column:
    """The clock-aligned hour and day windows holding ``ts`` (zone-free)."""
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    day = F.to_date(ts).cast("timestamp_ntz")
    return F.array(F.struct(hour.alias("start"), F.lit("hour").alias("size")),
                   F.struct(day.alias("start"), F.lit("day").alias("size")))


def window_end(start: F.Column, size: F.Column) -> F.Column:
    return F.when(size == "hour", start + F.expr("INTERVAL 1 HOUR")).otherwise(start + F.expr("INTERVAL 1 DAY"))


def count_requests(commands: DataFrame, earlier: DataFrame) -> DataFrame:
    """Requests per client, route and window (hour and day): those of the distinct ``commands`` added to ``earlier`` counts.

    Requests are counted by the minute first, so a client that sends most of them is not counted in one task.
    """
    tasks = tasks_for(commands, earlier)
    ts = F.col("ts")
    minute = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))
    minutes = (commands.select("client", "route", minute.alias("minute")).repartition(tasks, "client", "route", "minute")
               .groupBy("client", "route", "minute").agg(F.count(F.lit(1)).alias("requests")))
    counts = (minutes.select("client", "route", "requests", F.explode(window_starts(F.col("minute"))).alias("w"))
              .select("client", "route", F.col("w.start").alias("window_start"), F.col("w.size").alias("window_size"), "requests"))
    window = ["client", "route", "window_start", "window_size"]
    return (earlier.unionByName(counts).repartition(tasks, *window)
            .groupBy(*window).agg(F.sum("requests").cast("long").alias("requests")))


def breaches(windows: DataFrame, limits: dict[str, int]) -> DataFrame:
    limit = F.when(F.col("window_size") == "hour", F.lit(limits["hour"])).otherwise(F.lit(limits["day"]))
    return (windows.where(F.col("requests") > limit)
            .select("client", "route", "window_start", "window_size", "requests",
                    (F.col("requests") - limit).cast("long").alias("excess")))


class RateLimitStream(TableStream):
    """Counts distinct commands per client, route and clock window; emits each window once it closes."""

    job = "rate_limit_monitor"

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None, delay: _dt.timedelta = DEFAULT_DELAY,
                 max_files_per_trigger: int | None = None, limits: dict[str, int] | None = None):
        super().__init__(spark, folder, base, delay, max_files_per_trigger)
        self.limits = limits or DEFAULT_LIMITS

    def apply(self, batch: DataFrame, batch_id: int, store: StateStore, final: bool) -> None:
        fresh, progress = self.take_new(batch.select("request_id", "ts", "received_at", "client", "route"),
                                        batch_id, store)
        windows = count_requests(fresh.where(~F.col("late")), store.read("windows", batch_id - 1, WINDOWS))
        closed = window_end(F.col("window_start"), F.col("window_size")) <= self.cutoff(progress, final)
        windows = store.write(windows.withColumn("_closed", F.coalesce(closed, F.lit(False))), "counted", batch_id)
        store.write_output(breaches(windows.where("_closed"), self.limits), "breaches", batch_id)
        store.write(windows.where(~F.col("_closed")).drop("_closed"), "windows", batch_id)
        store.write_progress(batch_id, progress)

    def run(self) -> DataFrame:
        """Process all available commands; return the closed windows above a limit, and the open ones that are already."""
        self.run_available()
        return self.preview().outputs("breaches", BREACHES)


def rate_limit_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses above 50 requests an hour or 200 a day on one route, from the command log as a stream."""
    return RateLimitStream(spark, folder).run()


# ---------------------------------------------------------------- daily attendance

PAIRS = T.StructType([T.StructField("date", T.DateType()), T.StructField("member_id", T.LongType())])
DAYS = T.StructType([T.StructField("date", T.DateType()), T.StructField("unique_visits", T.LongType()),
                     T.StructField("total_visits", T.LongType()), T.StructField("minutes_total", T.LongType()),
                     T.StructField("closed_visits", T.LongType())])


class DailyAttendanceStream(TableStream):
    """Keeps the per-day attendance report current as visit rows arrive."""

    job = "daily_attendance_stream"
    table = "attendance"

    def apply(self, batch: DataFrame, batch_id: int, store: StateStore, final: bool) -> None:
        rows = batch.where(F.col("check_in_time").isNotNull()).select(
            F.to_date("check_in_time").alias("date"), "member_id",
            F.when(F.col("check_out_time").isNotNull(), whole_minutes("check_in_time", "check_out_time")).alias("m"))
        rows = store.write(rows, "rows_tmp", batch_id)
        batch_pairs = rows.select("date", "member_id").distinct()
        # Earlier batches' pairs, read only for the days this batch touches (partition pruning).
        earlier = (store.read_deltas("pairs", batch_id, PAIRS)
                   .join(batch_pairs.select("date").distinct(), "date", "left_semi").select("date", "member_id"))
        new_pairs = batch_pairs.join(earlier, ["date", "member_id"], "left_anti")
        unique = new_pairs.groupBy("date").agg(F.count(F.lit(1)).alias("d_unique"))
        delta = (rows.groupBy("date").agg(F.count(F.lit(1)).alias("d_total"), F.sum("m").alias("d_minutes"),
                                           F.count("m").alias("d_closed"))
                 .join(unique, "date", "left"))
        days = store.read("days", batch_id - 1, DAYS).join(delta, "date", "full_outer")

        def plus(a: str, b: str) -> F.Column:
            return (F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))).cast("long")
        days = days.select("date", plus("unique_visits", "d_unique").alias("unique_visits"),
                           plus("total_visits", "d_total").alias("total_visits"),
                           F.when(F.col("minutes_total").isNull() & F.col("d_minutes").isNull(), F.lit(None))
                            .otherwise(plus("minutes_total", "d_minutes")).cast("long").alias("minutes_total"),
                           plus("closed_visits", "d_closed").alias("closed_visits"))
        store.write(days, "days", batch_id)
        store.write_delta(new_pairs, "pairs", batch_id, "date")
        store.write_progress(batch_id, Progress())

    def run(self) -> DataFrame:
        self.run_available()
        return daily_attendance_from_parts(self.store.read("days", self.store.last_batch(), DAYS))


def daily_attendance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day attendance report kept current over attendance read as a stream."""
    return DailyAttendanceStream(spark, folder).run()
