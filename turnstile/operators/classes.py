"""Class schedule, occupancy and roster reports.

Booking counts are aggregated per class before any join, so the wide ``class_bookings``
table is shuffled once as partial counts, never joined row by row to classes or users.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.ordering import hour_bucket, rank_in_order
from turnstile.functions.time import (DEFAULT_AS_OF, as_date, as_datetime, day_range, epoch_minutes, ts_lit,
                                      whole_minutes)


def booking_counts(class_bookings: DataFrame) -> DataFrame:
    """Booking rows per class (repeated pairs count)."""
    return class_bookings.groupBy("class_id").agg(F.count(F.lit(1)).alias("current_bookings"))


def _upcoming(classes: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return classes
    return classes.where(F.col("schedule_time") >= ts_lit(as_datetime(as_of)))


def class_occupancy(classes: DataFrame, users: DataFrame, class_bookings: DataFrame, as_of=None) -> DataFrame:
    """Every class (or those from ``as_of`` on) with trainer name, bookings, open spots and fullness.

    Classes without a trainer or bookings stay. A NULL capacity counts as 0; open spots
    may be negative.
    """
    c = _upcoming(classes, as_of)
    counts = booking_counts(class_bookings)
    trainers = users.select(F.col("id").alias("_trainer_id"), F.col("name").alias("trainer_name"))
    j = (c.join(counts, c["id"] == counts["class_id"], "left").drop("class_id")
          .join(trainers, F.col("trainer_id") == F.col("_trainer_id"), "left").drop("_trainer_id"))
    n = F.coalesce(F.col("current_bookings"), F.lit(0)).cast("long")
    cap = F.coalesce(F.col("capacity"), F.lit(0)).cast("long")
    return j.select("id", "class_name", "trainer_id", "trainer_name", "schedule_time", "capacity",
                    n.alias("current_bookings"), (cap - n).alias("open_spots"), (n >= cap).alias("is_full"))


def upcoming_occupancy(classes: DataFrame, users: DataFrame, class_bookings: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """``class_occupancy`` rows starting at or after ``as_of`` (the calendar's upcoming classes)."""
    return class_occupancy(classes, users, class_bookings, as_of=as_of)


def trainer_class_availability(classes: DataFrame, class_bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each trainer's classes from ``as_of`` on with bookings taken and seats left (NULL capacity gives NULL)."""
    c = _upcoming(classes, as_of).where(F.col("trainer_id").isNotNull())
    counts = booking_counts(class_bookings)
    j = c.join(counts, c["id"] == counts["class_id"], "left")
    n = F.coalesce(F.col("current_bookings"), F.lit(0)).cast("long")
    return j.select("trainer_id", "id", "class_name", "schedule_time", "capacity", n.alias("current_bookings"),
                    (F.col("capacity").cast("long") - n).alias("available_spots"))


def class_page(classes: DataFrame, users: DataFrame, class_bookings: DataFrame, as_of=DEFAULT_AS_OF,
               page: int = 1, size: int = 10) -> DataFrame:
    """One 1-based page of the classes from ``as_of`` on by (schedule_time, id), with the page count on every row.

    The page is picked first, as a top-k (``TakeOrderedAndProject``); bookings are counted and
    trainers looked up for its classes only. The count is a scalar subquery, not a join.
    """
    offset = (page - 1) * size
    upcoming = _upcoming(classes, as_of)
    total = upcoming.select(F.count(F.lit(1)).alias("n")).scalar()
    picked = upcoming.orderBy("schedule_time", "id").offset(offset).limit(size)
    bookings = class_bookings.join(picked.select(F.col("id").alias("class_id")), "class_id", "left_semi")
    trainers = users.join(picked.select(F.col("trainer_id").alias("id")), "id", "left_semi")
    rows = class_occupancy(picked, trainers, bookings)
    # At most ``size`` rows remain, so one ordered window is cheap.
    pos = F.row_number().over(Window.orderBy("schedule_time", "id")) + F.lit(offset)
    return rows.select(pos.cast("long").alias("position"), "id", "class_name", "schedule_time", "trainer_name",
                       "current_bookings", F.ceil(total / F.lit(size)).cast("long").alias("total_pages"))


def class_facets(occupancy: DataFrame) -> DataFrame:
    """Distinct trainer names (NULL is a value) and class names, numbered in order of first appearance."""
    first = F.min(F.struct("schedule_time", "id")).alias("first")
    trainers = occupancy.groupBy(F.col("trainer_name").alias("value")).agg(first).withColumn("facet", F.lit("trainer"))
    names = occupancy.groupBy(F.col("class_name").alias("value")).agg(first).withColumn("facet", F.lit("class"))
    # One row per distinct value: bounded by the number of trainers and class names.
    pos = F.row_number().over(Window.partitionBy("facet").orderBy("first"))
    return trainers.unionByName(names).select("facet", pos.cast("int").alias("position"), "value")


def class_calendar(classes: DataFrame, year: int = 2024, month: int = 12, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A Sunday-first month grid: every day of the month with its upcoming classes in time order."""
    first = _dt.date(year, month, 1)
    last = _dt.date(year, month, calendar.monthrange(year, month)[1])
    c = _upcoming(classes, as_of).where(day_range("schedule_time", first, last))
    # Every day joins the classes as an empty row of its own, so one grouping gives the whole grid.
    days = classes.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"),
                                                F.lit(None).alias("cls"))
    grid = (c.select(F.to_date("schedule_time").alias("date"), F.struct("schedule_time", "id").alias("cls")).unionByName(days)
             .groupBy("date").agg(F.array_sort(F.collect_list("cls")).alias("cls")))
    weekday = (F.dayofweek("date") - 1)
    first_weekday = (F.dayofweek(F.lit(first)) - 1)
    week_row = F.floor((F.dayofmonth("date") - 1 + first_weekday) / 7) + 1
    ids = F.transform("cls", lambda x: x["id"])
    return grid.select(
        "date", week_row.cast("int").alias("week_row"), weekday.cast("int").alias("weekday"),
        F.size(ids).cast("long").alias("class_count"), ids.alias("class_ids"))


def filter_classes(occupancy: DataFrame, trainer_name: str | None = "", class_name: str | None = "Morning Yoga") -> DataFrame:
    """Upcoming classes matching a trainer name and a class name exactly; an empty value matches all."""
    out = occupancy
    if trainer_name:
        out = out.where(F.col("trainer_name") == F.lit(trainer_name))
    if class_name:
        out = out.where(F.col("class_name") == F.lit(class_name))
    return out


def class_roster(class_bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Who booked each class, earliest booking first (NULL dates last), one row per booking."""
    u = users.select(F.col("id").alias("member_id"), "name", "email")
    j = class_bookings.join(u, "member_id")
    bucket = hour_bucket("booking_date")
    j = rank_in_order(j, ["class_id"], [F.col("booking_date").asc_nulls_last(), F.col("id")], bucket, "position")
    return j.select(F.col("id").alias("booking_id"), "class_id", "member_id", "name", "email", "booking_date",
                    F.col("position").cast("int").alias("position"))


def roster_attendance(class_bookings: DataFrame, users: DataFrame, attendance: DataFrame, classes: DataFrame) -> DataFrame:
    """Per booked (class, member): earliest booking and the member's all-time visit count (0 if none)."""
    pairs = (class_bookings.groupBy("class_id", "member_id")
             .agg(F.min("booking_date").alias("booking_date")))
    c = classes.select(F.col("id").alias("class_id"), "trainer_id")
    u = users.select(F.col("id").alias("member_id"), "name", "email")
    visits = attendance.groupBy("member_id").agg(F.count(F.lit(1)).alias("past_attendance"))
    j = pairs.join(c, "class_id").join(u, "member_id").join(visits, "member_id", "left")
    return j.select("trainer_id", "class_id", "member_id", "name", "email", "booking_date",
                    F.coalesce("past_attendance", F.lit(0)).cast("long").alias("past_attendance"))


def trainer_schedule_by_date(classes: DataFrame, class_bookings: DataFrame,
                             start=_dt.date(2024, 11, 20), end=_dt.date(2024, 12, 20)) -> DataFrame:
    """Per trainer and day in ``[start, end]``: the day's class ids in time order, their count and bookings."""
    c = classes.where(F.col("trainer_id").isNotNull() & day_range("schedule_time", as_date(start), as_date(end)))
    counts = booking_counts(class_bookings)
    j = c.join(counts, c["id"] == counts["class_id"], "left")
    return (j.groupBy("trainer_id", F.to_date("schedule_time").alias("date"))
             .agg(F.array_sort(F.collect_list(F.struct("schedule_time", "id"))).alias("cls"),
                  F.count(F.lit(1)).alias("class_count"),
                  F.coalesce(F.sum("current_bookings"), F.lit(0)).cast("long").alias("bookings"))
             .select("trainer_id", "date", "class_count", F.transform("cls", lambda x: x["id"]).alias("class_ids"),
                     "bookings"))


def trainer_conflicts(classes: DataFrame, minutes: int = 60) -> DataFrame:
    """Pairs of one trainer's classes starting fewer than ``minutes`` whole minutes apart.

    A band join: each class is keyed by (trainer, start bucket of ``minutes``) and meets
    only the classes of the same and the two neighbouring buckets, so the work grows
    with the number of close pairs, not with the square of a trainer's classes.
    """
    c = classes.where(F.col("trainer_id").isNotNull() & F.col("schedule_time").isNotNull()) \
               .select("id", "trainer_id", "schedule_time")
    bucket = F.floor(epoch_minutes("schedule_time") / F.lit(minutes))
    a = c.select(F.col("id").alias("class_id_a"), "trainer_id", F.col("schedule_time").alias("ta"),
                 bucket.alias("bucket"))
    b = c.select(F.col("id").alias("class_id_b"), F.col("trainer_id").alias("trainer_b"),
                 F.col("schedule_time").alias("tb"),
                 F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket_b"))
    gap = F.abs(whole_minutes("ta", "tb"))
    j = a.join(b, (a["trainer_id"] == b["trainer_b"]) & (a["bucket"] == b["bucket_b"])
               & (a["class_id_a"] < b["class_id_b"]))
    return j.where(gap < minutes).select("trainer_id", "class_id_a", "class_id_b", gap.cast("int").alias("gap_minutes"))


def next_booked_classes(class_bookings: DataFrame, classes: DataFrame, users: DataFrame,
                        as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Each member's next ``k`` booked classes strictly after ``as_of`` that have a known trainer.

    ``row_number() <= k`` is planned as a group limit on both sides of the shuffle, so a
    member with many bookings sends at most ``k`` rows per partition.
    """
    c = classes.where(F.col("schedule_time") > ts_lit(as_datetime(as_of))) \
               .select(F.col("id").alias("class_id"), "class_name", "schedule_time", "trainer_id")
    t = users.select(F.col("id").alias("trainer_id"), F.col("name").alias("trainer_name"))
    j = class_bookings.select("member_id", "class_id", F.col("id").alias("booking_id")).join(c, "class_id").join(t, "trainer_id")
    w = Window.partitionBy("member_id").orderBy("schedule_time", "class_id", "booking_id")
    return (j.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
             .select("member_id", F.col("position").cast("int").alias("position"), "class_id", "class_name",
                     "schedule_time", "trainer_name"))


def unbooked_classes(users: DataFrame, classes: DataFrame, class_bookings: DataFrame, k: int = 5) -> DataFrame:
    """For every member, the ``k`` lowest-id classes they have not booked.

    A member's booked classes, in order of id, leave gaps of unbooked ones. Every class knows
    the ``k`` classes after it, so each gap yields its classes without a join; the gap
    before a member's first booking starts with the ``k`` lowest ids of all.
    """
    members = users.where(F.col("role") == "member").select(F.col("id").alias("member_id"))
    cls = classes.select(F.col("id").alias("class_id"))
    ranked = rank_in_order(cls, [], [F.col("class_id")], F.floor(F.col("class_id") / F.lit(1 << 16)), "class_rank")
    ranked = ranked.select("class_id", F.col("class_rank").cast("long").alias("class_rank"))
    after = (ranked.select("class_id", F.explode(F.sequence(F.greatest(F.col("class_rank") - k, F.lit(0)), F.col("class_rank") - 1)).alias("class_rank"))
             .groupBy("class_rank").agg(F.array_sort(F.collect_list("class_id")).alias("following")))
    lowest = after.where(F.col("class_rank") == 0).agg(F.first("following")).scalar()
    booked = (class_bookings.select("member_id", "class_id").distinct().join(members, "member_id", "left_semi")
              .join(ranked.join(after, "class_rank", "left"), "class_id").select("member_id", "class_rank", "following"))
    gaps = booked.unionByName(members.select("member_id", F.lit(0).cast("long").alias("class_rank"), lowest.alias("following")))
    w = Window.partitionBy("member_id").orderBy("class_rank")
    gaps = gaps.select("member_id", "following", (F.col("class_rank") - F.row_number().over(w) + 1).alias("before"),
                       (F.lead("class_rank").over(w) - F.col("class_rank") - 1).alias("width"))
    free = gaps.where((F.col("before") < k) & F.col("following").isNotNull()).select("member_id", "before", F.posexplode(
        F.slice("following", F.lit(1), F.least(F.lit(k) - F.col("before"), F.col("width")).cast("int"))).alias("at", "class_id"))
    return free.select("member_id", (F.col("before") + F.col("at") + 1).cast("int").alias("position"), "class_id")


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
_OCCUPANCY_SQL = """
  SELECT c.id, c.class_name, c.trainer_id, t.name AS trainer_name, c.schedule_time, c.capacity,
         coalesce(b.n, 0) AS current_bookings, coalesce(c.capacity, 0) - coalesce(b.n, 0) AS open_spots,
         coalesce(b.n, 0) >= coalesce(c.capacity, 0) AS is_full
  FROM classes c
  LEFT JOIN (SELECT class_id, count(*) AS n FROM class_bookings GROUP BY class_id) b ON b.class_id = c.id
  LEFT JOIN users t ON t.id = c.trainer_id
"""

CLASS_OCCUPANCY_SQL = _OCCUPANCY_SQL

_UPCOMING_SQL = f"""
WITH o AS ({_OCCUPANCY_SQL}),
up AS (SELECT *, row_number() OVER (ORDER BY schedule_time, id) AS seq FROM o
       WHERE schedule_time >= TIMESTAMP '2024-11-20 12:00:00')
"""

CLASS_PAGE_SQL = _UPCOMING_SQL + """
SELECT seq AS position, id, class_name, schedule_time, trainer_name, current_bookings,
       CAST(ceil((SELECT count(*) FROM up) / 10.0) AS BIGINT) AS total_pages
FROM up WHERE seq BETWEEN 1 AND 10
"""

CLASS_FACETS_SQL = _UPCOMING_SQL + """
, f AS (SELECT 'trainer' AS facet, trainer_name AS value, min(seq) AS first FROM up GROUP BY trainer_name
        UNION ALL
        SELECT 'class' AS facet, class_name AS value, min(seq) AS first FROM up GROUP BY class_name)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY first) AS INTEGER) AS position, value FROM f
"""

FILTER_CLASSES_SQL = _UPCOMING_SQL + """
SELECT id, class_name, trainer_id, trainer_name, schedule_time, capacity, current_bookings, open_spots, is_full
FROM up WHERE class_name = 'Morning Yoga'
"""

TRAINER_CLASS_AVAILABILITY_SQL = """
SELECT c.trainer_id, c.id, c.class_name, c.schedule_time, c.capacity, coalesce(b.n, 0) AS current_bookings,
       c.capacity - coalesce(b.n, 0) AS available_spots
FROM classes c LEFT JOIN (SELECT class_id, count(*) AS n FROM class_bookings GROUP BY class_id) b ON b.class_id = c.id
WHERE c.trainer_id IS NOT NULL AND c.schedule_time >= TIMESTAMP '2024-11-20 12:00:00'
"""

CLASS_CALENDAR_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(schedule_time AS DATE) AS date, list(id ORDER BY schedule_time, id) AS ids FROM classes
      WHERE schedule_time >= TIMESTAMP '2024-11-20 12:00:00'
        AND CAST(schedule_time AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT days.date,
       CAST((dayofmonth(days.date) - 1 + dayofweek(DATE '2024-12-01')) // 7 + 1 AS INTEGER) AS week_row,
       CAST(dayofweek(days.date) AS INTEGER) AS weekday,
       CAST(len(coalesce(c.ids, [])) AS BIGINT) AS class_count, coalesce(c.ids, CAST([] AS BIGINT[])) AS class_ids
FROM days LEFT JOIN c USING (date)
"""

CLASS_ROSTER_SQL = """
SELECT b.id AS booking_id, b.class_id, b.member_id, u.name, u.email, b.booking_date,
       CAST(row_number() OVER (PARTITION BY b.class_id ORDER BY b.booking_date ASC NULLS LAST, b.id) AS INTEGER) AS position
FROM class_bookings b JOIN users u ON u.id = b.member_id
"""

ROSTER_ATTENDANCE_SQL = """
SELECT c.trainer_id, p.class_id, p.member_id, u.name, u.email, p.booking_date, coalesce(v.n, 0) AS past_attendance
FROM (SELECT class_id, member_id, min(booking_date) AS booking_date FROM class_bookings GROUP BY 1, 2) p
JOIN classes c ON c.id = p.class_id
JOIN users u ON u.id = p.member_id
LEFT JOIN (SELECT member_id, count(*) AS n FROM attendance GROUP BY 1) v ON v.member_id = p.member_id
"""

TRAINER_SCHEDULE_BY_DATE_SQL = """
SELECT c.trainer_id, CAST(c.schedule_time AS DATE) AS date, count(*) AS class_count,
       list(c.id ORDER BY c.schedule_time, c.id) AS class_ids, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS bookings
FROM classes c LEFT JOIN (SELECT class_id, count(*) AS n FROM class_bookings GROUP BY 1) b ON b.class_id = c.id
WHERE c.trainer_id IS NOT NULL AND CAST(c.schedule_time AS DATE) BETWEEN DATE '2024-11-20' AND DATE '2024-12-20'
GROUP BY 1, 2
"""

TRAINER_CONFLICTS_SQL = """
SELECT a.trainer_id, a.id AS class_id_a, b.id AS class_id_b,
       CAST(abs(date_sub('minute', a.schedule_time, b.schedule_time)) AS INTEGER) AS gap_minutes
FROM classes a JOIN classes b ON a.trainer_id = b.trainer_id AND a.id < b.id
WHERE a.schedule_time IS NOT NULL AND b.schedule_time IS NOT NULL
  AND abs(date_sub('minute', a.schedule_time, b.schedule_time)) < 60
"""

NEXT_BOOKED_CLASSES_SQL = """
SELECT member_id, CAST(position AS INTEGER) AS position, class_id, class_name, schedule_time, trainer_name FROM (
  SELECT b.member_id, c.id AS class_id, c.class_name, c.schedule_time, t.name AS trainer_name,
         row_number() OVER (PARTITION BY b.member_id ORDER BY c.schedule_time, c.id, b.id) AS position
  FROM class_bookings b JOIN classes c ON c.id = b.class_id JOIN users t ON t.id = c.trainer_id
  WHERE c.schedule_time > TIMESTAMP '2024-11-20 12:00:00')
WHERE position <= 5
"""

UNBOOKED_CLASSES_SQL = """
SELECT member_id, CAST(position AS INTEGER) AS position, class_id FROM (
  SELECT u.id AS member_id, c.id AS class_id, row_number() OVER (PARTITION BY u.id ORDER BY c.id) AS position
  FROM users u CROSS JOIN classes c
  WHERE u.role = 'member'
    AND NOT EXISTS (SELECT 1 FROM class_bookings b WHERE b.member_id = u.id AND b.class_id = c.id))
WHERE position <= 5
"""


def trainer_load(classes: DataFrame, class_bookings: DataFrame) -> DataFrame:
    """Per trainer and week (Monday start): classes taught, seats offered and seats booked.

    For scheduling: bookings are counted per class before the join, repeats included;
    a NULL capacity offers no seats.
    """
    c = classes.where(F.col("trainer_id").isNotNull() & F.col("schedule_time").isNotNull())
    counts = booking_counts(class_bookings)
    j = c.join(counts, c["id"] == counts["class_id"], "left")
    return (j.groupBy("trainer_id", F.date_trunc("week", "schedule_time").cast("date").alias("week"))
             .agg(F.count(F.lit(1)).alias("classes"),
                  F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("seats_offered"),
                  F.coalesce(F.sum("current_bookings"), F.lit(0)).cast("long").alias("seats_booked")))


TRAINER_LOAD_SQL = """
SELECT c.trainer_id, CAST(date_trunc('week', c.schedule_time) AS DATE) AS week, count(*) AS classes,
       CAST(coalesce(sum(c.capacity), 0) AS BIGINT) AS seats_offered,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS seats_booked
FROM classes c LEFT JOIN (SELECT class_id, count(*) AS n FROM class_bookings GROUP BY 1) b ON b.class_id = c.id
WHERE c.trainer_id IS NOT NULL AND c.schedule_time IS NOT NULL
GROUP BY 1, 2
"""
