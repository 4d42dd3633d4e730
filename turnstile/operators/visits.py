"""Visit reports over ``attendance`` (one row per visit, open while check-out is NULL)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ordering import hour_bucket, max_before, minute_bucket, prefix_sum
from turnstile.functions.time import (DEFAULT_AS_OF, as_date, as_datetime, day_range,
                                      hours_minutes_label, ts_lit, whole_millis, whole_minutes,
                                      whole_seconds)

DEFAULT_START = _dt.date(2023, 1, 1)
DEFAULT_END = _dt.date(2024, 12, 31)


def _mean_4dp(total: F.Column, n: F.Column) -> F.Column:
    """``total / n`` rounded half up to four decimals, computed in decimals (no float ties)."""
    return F.when(n > 0, F.round(total.cast("decimal(20,0)") / n.cast("decimal(12,0)"), 4)).cast("decimal(16,4)")


def daily_attendance(attendance: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per check-in day in ``[start, end]``: distinct visitors, visits and mean closed-visit minutes.

    Open visits count as visits but not in the mean; minutes are truncated per visit
    before averaging. Days without check-ins have no row. ``start``/``end`` of None
    mean no bound.
    """
    a = attendance.where(F.col("check_in_time").isNotNull())
    if start is not None and end is not None:
        a = a.where(day_range("check_in_time", as_date(start), as_date(end)))
    minutes = F.when(F.col("check_out_time").isNotNull(), whole_minutes("check_in_time", "check_out_time"))
    a = a.select(F.to_date("check_in_time").alias("date"), "member_id", minutes.alias("minutes"))
    return daily_attendance_from_parts(a.groupBy("date").agg(
        F.count_distinct("member_id").alias("unique_visits"),
        F.count(F.lit(1)).alias("total_visits"),
        F.sum("minutes").alias("minutes_total"),
        F.count("minutes").alias("closed_visits"),
    ))


def daily_attendance_from_parts(parts: DataFrame) -> DataFrame:
    """Finish the daily report from per-day sums (shared with the streaming version)."""
    return parts.select(
        "date", "unique_visits", "total_visits",
        _mean_4dp(F.col("minutes_total"), F.col("closed_visits")).alias("avg_duration"),
    )


def approx_daily_visitors(attendance: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per check-in day: estimated distinct visitors and exact visits.

    A HyperLogLog sketch of ``2 ** log_buckets`` buckets has a standard error below one
    percent, and is all but exact on quiet days. The estimate needs a fixed-size sketch per day instead of a shuffle of every
    (day, member) pair, which is what makes it cheap over long histories.
    """
    a = attendance.where(F.col("check_in_time").isNotNull())
    return (a.groupBy(F.to_date("check_in_time").alias("date"))
             .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", log_buckets)), F.lit(0)).cast("double").alias("visitors_estimate"),
                  F.count(F.lit(1)).alias("visits")))


def visit_duration_quantiles(attendance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per check-in day: closed visits and approximate median and 90th percentile of whole minutes.

    ``percentile_approx`` returns the nearest-rank value (rank ``ceil(q * n)``) within a
    rank error of ``n / accuracy``; it keeps a bounded sketch per day.
    """
    a = attendance.where(F.col("check_in_time").isNotNull() & F.col("check_out_time").isNotNull())
    a = a.select(F.to_date("check_in_time").alias("date"),
                 whole_minutes("check_in_time", "check_out_time").alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return (a.groupBy("date").agg(F.count(F.lit(1)).alias("closed_visits"), q.alias("q"))
             .select("date", "closed_visits",
                     F.col("q")[0].cast("double").alias("p50_minutes"),
                     F.col("q")[1].cast("double").alias("p90_minutes")))


def attendance_history(attendance: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Every visit from exactly ``days`` days before ``as_of`` on (to the second), with a length label."""
    cutoff = as_datetime(as_of) - _dt.timedelta(days=days)
    a = attendance.where(F.col("check_in_time") >= ts_lit(cutoff))
    secs = F.when(F.col("check_out_time").isNotNull(), whole_seconds("check_in_time", "check_out_time"))
    return a.select("id", "member_id", "check_in_time", "check_out_time",
                    hours_minutes_label(secs).alias("duration"))


def member_visit_stats(attendance: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per member over the last ``days`` days: visits, mean and longest visit, most frequent weekday.

    The mean divides closed time by all visits, open ones included. A weekday tie goes
    to the weekday of the member's newest visit.
    """
    cutoff = as_datetime(as_of) - _dt.timedelta(days=days)
    a = attendance.where(F.col("check_in_time") >= ts_lit(cutoff))
    ms = F.when(F.col("check_out_time").isNotNull(), whole_millis("check_in_time", "check_out_time"))
    per_day = (a.select("member_id", F.date_format("check_in_time", "EEEE").alias("weekday"),
                        ms.alias("ms"), F.struct("check_in_time", "id").alias("visit"))
                .groupBy("member_id", "weekday")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("ms").alias("ms_total"),
                     F.max("ms").alias("ms_max"), F.max("visit").alias("newest")))
    return (per_day.groupBy("member_id")
            .agg(F.sum("n").alias("total_visits"),
                 F.coalesce(F.sum("ms_total"), F.lit(0)).alias("ms_total"),
                 F.greatest(F.coalesce(F.max("ms_max"), F.lit(0)), F.lit(0)).alias("longest_ms"),
                 F.max_by("weekday", F.struct("n", "newest")).alias("most_frequent_day"))
            .select("member_id", "total_visits",
                    (F.col("ms_total").cast("double") / F.col("total_visits")).alias("avg_duration_ms"),
                    F.col("longest_ms").cast("long").alias("longest_ms"), "most_frequent_day"))


def latest_visit(attendance: DataFrame) -> DataFrame:
    """Each member's latest visit: greatest check-in (NULL lowest), ties to the higher id."""
    order = F.struct(F.col("check_in_time").isNotNull(), "check_in_time", "id")
    return (attendance.groupBy("member_id")
            .agg(F.max_by(F.struct("id", "check_in_time", "check_out_time"), order).alias("v"))
            .select("member_id", F.col("v.id").alias("visit_id"),
                    F.col("v.check_in_time").alias("latest_check_in"),
                    F.col("v.check_out_time").alias("latest_check_out")))


def attendance_status(users: DataFrame, attendance: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every user: is the latest visit open (with start and elapsed seconds), else the last visit.

    Only the latest visit counts, so an older open visit does not make a user present.
    """
    latest = latest_visit(attendance)
    u = users.select(F.col("id").alias("member_id"))
    j = u.join(latest, "member_id", "left")
    open_ = F.col("visit_id").isNotNull() & F.col("latest_check_out").isNull()
    return j.select(
        "member_id",
        F.coalesce(open_, F.lit(False)).alias("checked_in"),
        F.when(open_, F.col("latest_check_in")).alias("check_in_time"),
        F.when(open_, whole_seconds("latest_check_in", ts_lit(as_datetime(as_of)))).alias("elapsed_seconds"),
        F.when(~open_, F.col("latest_check_in")).alias("last_visit"),
    )


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
# Means are rounded half away from zero with integer arithmetic so that no float tie can differ.
DAILY_ATTENDANCE_SQL = """
WITH v AS (
  SELECT CAST(check_in_time AS DATE) AS date, member_id,
         CASE WHEN check_out_time IS NOT NULL THEN date_sub('minute', check_in_time, check_out_time) END AS m
  FROM attendance
  WHERE check_in_time IS NOT NULL AND CAST(check_in_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT date, count(DISTINCT member_id) AS unique_visits, count(*) AS total_visits,
       CAST(CAST(sign(sum(m)) * ((abs(sum(m)) * 20000 + count(m)) // (2 * count(m))) AS DECIMAL(30,0)) * 0.0001
            AS DECIMAL(16,4)) AS avg_duration
FROM v GROUP BY date
"""

# The same report over every day, as the streaming version keeps it.
DAILY_ATTENDANCE_ALL_DAYS_SQL = DAILY_ATTENDANCE_SQL.replace(
    " AND CAST(check_in_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'", "")

ATTENDANCE_HISTORY_SQL = """
WITH v AS (
  SELECT id, member_id, check_in_time, check_out_time,
         CASE WHEN check_out_time IS NOT NULL THEN date_sub('second', check_in_time, check_out_time) END AS s
  FROM attendance WHERE check_in_time >= TIMESTAMP '2024-11-13 12:00:00')
SELECT id, member_id, check_in_time, check_out_time,
       CASE WHEN s IS NULL THEN NULL WHEN s = 0 THEN 'N/A'
            ELSE printf('%dh %dm', CAST(floor(s / 3600.0) AS BIGINT), CAST(floor((s % 3600) / 60.0) AS BIGINT)) END
       AS duration
FROM v
"""

MEMBER_VISIT_STATS_SQL = """
WITH a AS (
  SELECT member_id, id, check_in_time, dayname(check_in_time) AS wd,
         CASE WHEN check_out_time IS NOT NULL THEN date_sub('millisecond', check_in_time, check_out_time) END AS ms,
         row_number() OVER (PARTITION BY member_id ORDER BY check_in_time DESC, id DESC) AS newness
  FROM attendance WHERE check_in_time >= TIMESTAMP '2024-11-13 12:00:00'),
d AS (SELECT member_id, wd, count(*) AS n, min(newness) AS best FROM a GROUP BY member_id, wd),
top AS (SELECT member_id, wd FROM (
          SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY n DESC, best ASC) AS r FROM d) WHERE r = 1),
s AS (SELECT member_id, count(*) AS total_visits, coalesce(sum(ms), 0) AS ms_total,
             greatest(coalesce(max(ms), 0), 0) AS longest_ms FROM a GROUP BY member_id)
SELECT s.member_id, s.total_visits, CAST(s.ms_total AS DOUBLE) / s.total_visits AS avg_duration_ms,
       CAST(s.longest_ms AS BIGINT) AS longest_ms, top.wd AS most_frequent_day
FROM s JOIN top USING (member_id)
"""

ATTENDANCE_STATUS_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY check_in_time DESC NULLS LAST, id DESC) AS rn
                 FROM attendance) WHERE rn = 1)
SELECT u.id AS member_id,
       coalesce(l.id IS NOT NULL AND l.check_out_time IS NULL, false) AS checked_in,
       CASE WHEN l.id IS NOT NULL AND l.check_out_time IS NULL THEN l.check_in_time END AS check_in_time,
       CASE WHEN l.id IS NOT NULL AND l.check_out_time IS NULL
            THEN date_sub('second', l.check_in_time, TIMESTAMP '2024-11-20 12:00:00') END AS elapsed_seconds,
       CASE WHEN l.id IS NOT NULL AND l.check_out_time IS NOT NULL THEN l.check_in_time END AS last_visit
FROM users u LEFT JOIN l ON l.member_id = u.id
"""


def visit_heatmap(attendance: DataFrame) -> DataFrame:
    """Visits per weekday (0 Sunday to 6 Saturday) and hour of check-in over the whole history.

    For staffing the front desk and placing classes: visits, distinct visitors, and the
    mean closed-visit length in whole minutes (rounded half up to two decimals).
    """
    a = attendance.where(F.col("check_in_time").isNotNull()).select(
        (F.dayofweek("check_in_time") - 1).cast("int").alias("weekday"),
        F.hour("check_in_time").cast("int").alias("hour"), "member_id",
        F.when(F.col("check_out_time").isNotNull(), whole_minutes("check_in_time", "check_out_time")).alias("m"))
    return (a.groupBy("weekday", "hour")
             .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("member_id").alias("visitors"),
                  F.sum("m").alias("_total"), F.count("m").alias("_closed"))
             .select("weekday", "hour", "visits", "visitors",
                     F.when(F.col("_closed") > 0, F.round(F.col("_total").cast("decimal(20,0)")
                                                          / F.col("_closed").cast("decimal(12,0)"), 2))
                      .cast("decimal(14,2)").alias("avg_minutes")))


VISIT_HEATMAP_SQL = """
WITH v AS (
  SELECT CAST(dayofweek(check_in_time) AS INTEGER) AS weekday, CAST(hour(check_in_time) AS INTEGER) AS hour, member_id,
         CASE WHEN check_out_time IS NOT NULL THEN date_sub('minute', check_in_time, check_out_time) END AS m
  FROM attendance WHERE check_in_time IS NOT NULL)
SELECT weekday, hour, count(*) AS visits, count(DISTINCT member_id) AS visitors,
       CAST(CAST(sign(sum(m)) * ((abs(sum(m)) * 200 + count(m)) // (2 * count(m))) AS DECIMAL(30,0)) * 0.01
            AS DECIMAL(14,2)) AS avg_minutes
FROM v GROUP BY weekday, hour
"""


def peak_presence(attendance: DataFrame) -> DataFrame:
    """Per day: the most members inside at one moment, and the first moment with that many.

    Only closed visits that last count. A visit over midnight counts on each day it reaches, and a
    member with overlapping visits counts once: each visit adds only the time after all earlier ones.
    """
    a = attendance.where(F.col("check_out_time") > F.col("check_in_time"))
    a = max_before(a.select("id", "member_id", "check_in_time", "check_out_time"), ["member_id"],
                   [F.col("check_in_time"), F.col("id")], F.col("check_out_time"), hour_bucket("check_in_time"), "covered")
    stays = (a.select(F.greatest("check_in_time", "covered").alias("start"), F.col("check_out_time").alias("end"))
             .where("start < end"))
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = stays.select("start", "end", F.explode(F.sequence(F.to_date("start"), last_day)).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    change = F.explode(F.array(F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("n")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    changes = (days.select("date", change.alias("c")).where(F.to_date("c.at") == F.col("date"))
               .groupBy("date", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n")))
    inside = prefix_sum(changes, ["date"], [F.col("at")], F.col("n"), minute_bucket("at"), "inside")
    return (inside.groupBy("date").agg(F.min(F.struct((-F.col("inside")).alias("n"), "at")).alias("peak"))
            .select("date", (-F.col("peak.n")).cast("long").alias("peak_members"), F.col("peak.at").alias("peak_at")))


def booked_attendance(classes: DataFrame, class_bookings: DataFrame, attendance: DataFrame, minutes: int = 60,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each booked member of every class that has ended: were they in the club during it?

    A visit without check-out counts for classes that start on its day. Instead of pairing a
    member's classes with their visits, each class looks up how long the visits begun before its
    end have lasted: closed and open ones apart, since the latter count on their own day only.
    """
    end = F.col("schedule_time") + F.make_dt_interval(mins=F.lit(minutes))
    held = classes.select(F.col("id").alias("class_id"), "schedule_time", end.alias("end")).where(
        F.col("end") <= ts_lit(as_datetime(as_of)))
    booked = class_bookings.select("class_id", "member_id").distinct().join(held, "class_id")

    def next_midnight(ts: str) -> F.Column:
        return F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")
    lookups = F.explode(F.array(F.struct(F.lit(False).alias("open"), F.col("end").alias("at")),
                                F.struct(F.lit(True).alias("open"), F.least("end", next_midnight("schedule_time")).alias("at"))))
    asked = booked.withColumn("l", lookups).select("member_id", "l.open", "l.at", F.lit(0).alias("visit"), "class_id",
                                                   "schedule_time", F.lit(None).cast("timestamp_ntz").alias("until"))
    visits = attendance.where(F.col("check_in_time").isNotNull()
                              & F.coalesce(F.col("check_out_time") >= F.col("check_in_time"), F.lit(True))).select(
        "member_id", F.col("check_out_time").isNull().alias("open"), F.col("check_in_time").alias("at"),
        F.lit(1).alias("visit"), F.lit(None).cast("long").alias("class_id"),
        F.lit(None).cast("timestamp_ntz").alias("schedule_time"),
        F.coalesce("check_out_time", next_midnight("check_in_time")).alias("until"))
    # At equal times lookups come first: a visit that begins as the class ends does not count.
    found = max_before(asked.unionByName(visits), ["member_id", "open"], [F.col("at"), F.col("visit"), F.col("class_id")],
                       F.col("until"), hour_bucket("at"), "inside_until")
    return (found.where(F.col("visit") == 0).groupBy("class_id", "member_id", "schedule_time")
            .agg(F.coalesce(F.bool_or(F.col("inside_until") > F.col("schedule_time")), F.lit(False)).alias("attended")))


PEAK_PRESENCE_SQL = """
WITH v AS (SELECT member_id, check_in_time AS i, check_out_time AS o FROM attendance WHERE check_out_time > check_in_time),
moments AS (SELECT i AS t FROM v UNION
            SELECT unnest(generate_series(date_trunc('day', i) + INTERVAL 1 DAY, o - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM v),
inside AS (SELECT t, count(DISTINCT member_id) AS n FROM moments JOIN v ON i <= t AND t < o GROUP BY t)
SELECT CAST(t AS DATE) AS date, n AS peak_members, t AS peak_at FROM inside
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1
"""

BOOKED_ATTENDANCE_SQL = """
WITH b AS (SELECT DISTINCT class_id, member_id, schedule_time, schedule_time + INTERVAL 1 HOUR AS ends
           FROM class_bookings JOIN classes c ON c.id = class_id
           WHERE schedule_time + INTERVAL 1 HOUR <= TIMESTAMP '2024-11-20 12:00:00'),
seen AS (SELECT DISTINCT class_id, b.member_id FROM b JOIN attendance a ON a.member_id = b.member_id AND check_in_time < ends
         WHERE (check_out_time > schedule_time AND check_out_time >= check_in_time)
            OR (check_out_time IS NULL AND CAST(check_in_time AS DATE) = CAST(schedule_time AS DATE)))
SELECT b.class_id, b.member_id, schedule_time, seen.class_id IS NOT NULL AS attended
FROM b LEFT JOIN seen ON seen.class_id = b.class_id AND seen.member_id = b.member_id
"""
