"""Club-wide overview and per-user summaries that combine several tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import placeholder
from turnstile.functions.time import DEFAULT_AS_OF, as_datetime, day_range, ts_lit
from turnstile.operators.classes import next_booked_classes
from turnstile.operators.memberships import latest_membership
from turnstile.operators.visits import latest_visit


def system_overview(users: DataFrame, attendance: DataFrame, classes: DataFrame, payments: DataFrame,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: members and trainers by role, distinct visitors on the day of ``as_of``, classes in
    ``[as_of, as_of + 24h]``, and count and total of payments of any status since midnight 30 days before.

    Each table is filtered at its scan and projected to the same few columns; one global
    aggregate over their union yields the row, also when every table is empty.
    """
    now = as_datetime(as_of)
    today = now.date()
    since = _dt.datetime(today.year, today.month, today.day) - _dt.timedelta(days=30)
    null_long = F.lit(None).cast("long")
    null_amount = F.lit(None).cast("decimal(10,2)")

    def row(member=F.lit(False), trainer=F.lit(False), visitor=null_long, upcoming=F.lit(False),
            paid=F.lit(False), amount=null_amount):
        return [member.alias("is_member"), trainer.alias("is_trainer"), visitor.alias("visitor"),
                upcoming.alias("upcoming"), paid.alias("paid"), amount.alias("amount")]

    u = users.where(F.col("role").isin("member", "trainer")).select(
        *row(member=F.col("role") == "member", trainer=F.col("role") == "trainer"))
    a = attendance.where(day_range("check_in_time", today, today)).select(*row(visitor=F.col("member_id")))
    c = classes.where((F.col("schedule_time") >= ts_lit(now))
                      & (F.col("schedule_time") <= ts_lit(now + _dt.timedelta(hours=24)))).select(
        *row(upcoming=F.lit(True)))
    p = payments.where(F.col("transaction_date") >= ts_lit(since)).select(*row(paid=F.lit(True), amount=F.col("amount")))
    allrows = u.unionByName(a).unionByName(c).unionByName(p)
    return allrows.agg(
        F.count_if("is_member").alias("active_members"),
        F.count_if("is_trainer").alias("trainers"),
        F.count_distinct("visitor").alias("visitors_today"),
        F.count_if("upcoming").alias("upcoming_classes"),
        F.count_if("paid").alias("payment_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("payment_total"))


def next_class_lists(class_bookings: DataFrame, classes: DataFrame, users: DataFrame,
                     as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per member, the ids of the next ``k`` booked classes (with a known trainer) in time order."""
    nxt = next_booked_classes(class_bookings, classes, users, as_of, k)
    return (nxt.groupBy("member_id")
               .agg(F.array_sort(F.collect_list(F.struct("position", "class_id"))).alias("n"))
               .select("member_id", F.transform("n", lambda x: x["class_id"]).alias("next_class_ids")))


def member_dashboard(users: DataFrame, memberships: DataFrame, class_bookings: DataFrame, classes: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: the latest active membership (or NULLs) and the next five booked classes (or an empty list)."""
    m = latest_membership(memberships, active_only=True).select(
        "member_id", F.col("id").alias("membership_id"), "start_date", "expiry_date")
    n = next_class_lists(class_bookings, classes, users, as_of)
    u = users.select(F.col("id").alias("member_id"))
    j = u.join(m, "member_id", "left").join(n, "member_id", "left")
    return j.select(F.col("member_id").alias("user_id"), "membership_id", "start_date", "expiry_date",
                    F.coalesce("next_class_ids", F.array().cast("array<bigint>")).alias("next_class_ids"))


def member_summary(users: DataFrame, attendance: DataFrame, memberships: DataFrame, payments: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: city, presence, latest membership, most recent payment and visits in the last 30 days.

    Each source is reduced to one row per user before the joins, and every join is on
    the user id, so the joins reuse the partitioning of the aggregates.
    """
    now = as_datetime(as_of)
    cutoff = now - _dt.timedelta(days=30)
    lv = latest_visit(attendance)
    recent = (attendance.where(F.col("check_in_time") >= ts_lit(cutoff))
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("visits_30d")))
    memb = latest_membership(memberships).select("member_id", F.col("id").alias("latest_membership_id"))
    pay = (payments.groupBy(F.col("user_id").alias("member_id"))
           .agg(F.max_by("id", F.struct(F.col("transaction_date").isNotNull(), "transaction_date", "id"))
                .alias("recent_payment_id")))
    u = users.select(F.col("id").alias("member_id"), placeholder("city", "city").alias("city"))
    j = (u.join(lv, "member_id", "left").join(recent, "member_id", "left")
          .join(memb, "member_id", "left").join(pay, "member_id", "left"))
    checked_in = F.coalesce(F.col("visit_id").isNotNull() & F.col("latest_check_out").isNull(), F.lit(False))
    return j.select(F.col("member_id").alias("user_id"), "city", checked_in.alias("checked_in"),
                    "latest_membership_id", "recent_payment_id",
                    F.coalesce("visits_30d", F.lit(0)).cast("long").alias("visits_30d"))


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
SYSTEM_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM users WHERE role = 'member') AS active_members,
       (SELECT count(*) FROM users WHERE role = 'trainer') AS trainers,
       (SELECT count(DISTINCT member_id) FROM attendance WHERE CAST(check_in_time AS DATE) = DATE '2024-11-20') AS visitors_today,
       (SELECT count(*) FROM classes WHERE schedule_time BETWEEN TIMESTAMP '2024-11-20 12:00:00'
                                                          AND TIMESTAMP '2024-11-21 12:00:00') AS upcoming_classes,
       (SELECT count(*) FROM payments WHERE transaction_date >= TIMESTAMP '2024-10-21 00:00:00') AS payment_count,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM payments
         WHERE transaction_date >= TIMESTAMP '2024-10-21 00:00:00') AS payment_total
"""

_NEXT_CLASSES_SQL = """
nxt AS (
  SELECT member_id, list(class_id ORDER BY position) AS ids FROM (
    SELECT b.member_id, c.id AS class_id,
           row_number() OVER (PARTITION BY b.member_id ORDER BY c.schedule_time, c.id, b.id) AS position
    FROM class_bookings b JOIN classes c ON c.id = b.class_id JOIN users t ON t.id = c.trainer_id
    WHERE c.schedule_time > TIMESTAMP '2024-11-20 12:00:00')
  WHERE position <= 5 GROUP BY member_id)
"""

MEMBER_DASHBOARD_SQL = """
WITH m AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY start_date DESC, id DESC) AS r
    FROM memberships WHERE status = 'active') WHERE r = 1),
""" + _NEXT_CLASSES_SQL + """
SELECT u.id AS user_id, m.id AS membership_id, m.start_date, m.expiry_date,
       coalesce(nxt.ids, CAST([] AS BIGINT[])) AS next_class_ids
FROM users u LEFT JOIN m ON m.member_id = u.id LEFT JOIN nxt ON nxt.member_id = u.id
"""

MEMBER_SUMMARY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY check_in_time DESC NULLS LAST, id DESC) AS r
                          FROM attendance) WHERE r = 1),
v AS (SELECT member_id, count(*) AS n FROM attendance WHERE check_in_time >= TIMESTAMP '2024-10-21 12:00:00' GROUP BY 1),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY start_date DESC, id DESC) AS r
                     FROM memberships) WHERE r = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC NULLS LAST, id DESC) AS r
                     FROM payments) WHERE r = 1)
SELECT u.id AS user_id, CASE WHEN u.city IS NULL OR u.city = '' THEN 'No city provided' ELSE u.city END AS city,
       coalesce(l.id IS NOT NULL AND l.check_out_time IS NULL, false) AS checked_in,
       m.id AS latest_membership_id, p.id AS recent_payment_id, coalesce(v.n, 0) AS visits_30d
FROM users u LEFT JOIN l ON l.member_id = u.id LEFT JOIN v ON v.member_id = u.id
LEFT JOIN m ON m.member_id = u.id LEFT JOIN p ON p.user_id = u.id
"""
