"""Membership listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.time import DEFAULT_AS_OF, as_datetime, date_lit, ts_lit

MEMBERSHIP_COLUMNS = ["id", "member_id", "start_date", "expiry_date", "status", "type", "duration", "price"]


def membership_directory(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Every membership of any status with its holder's name, email and role (holders must exist)."""
    u = users.select(F.col("id").alias("member_id"), "name", "email", "role")
    return memberships.join(u, "member_id").select(*MEMBERSHIP_COLUMNS, "name", "email", "role")


def active_memberships(memberships: DataFrame, users: DataFrame) -> DataFrame:
    """Memberships marked exactly 'active', whatever their dates, with the holder's auto-payment flag."""
    u = users.select(F.col("id").alias("member_id"), "auto_payment")
    m = memberships.where(F.col("status") == "active")
    return m.join(u, "member_id").select("id", "member_id", "start_date", "expiry_date", "status", "auto_payment")


def latest_membership(memberships: DataFrame, active_only: bool = False) -> DataFrame:
    """Each member's membership with the latest start date (ties to the higher id), optionally among active ones."""
    m = memberships.where(F.col("status") == "active") if active_only else memberships
    pick = F.max_by(F.struct("id", "start_date", "expiry_date", "status"),
                    F.struct(F.col("start_date").isNotNull(), "start_date", "id"))
    return (m.groupBy("member_id").agg(pick.alias("m"))
             .select("member_id", "m.id", "m.start_date", "m.expiry_date", "m.status"))


def membership_lapses(memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month: members whose last term ended in it, beside the members it began with.

    Only the latest end of all of a member's terms counts, and only up to ``as_of``, so whoever
    renewed has not lapsed at an earlier end. Terms that end before they start are ignored.
    """
    today = date_lit(as_datetime(as_of).date())
    terms = memberships.where(F.col("expiry_date") >= F.col("start_date")).select("member_id", "start_date", "expiry_date")
    lapsed = (terms.groupBy("member_id").agg(F.max("expiry_date").alias("end")).where(F.col("end") <= today)
              .groupBy(F.trunc("end", "month").alias("month")).agg(F.count(F.lit(1)).alias("lapsed_members")))
    # The months whose first day lies in a term; none after today can have a lapse.
    first = F.trunc(F.date_add("start_date", -1), "month") + F.expr("INTERVAL 1 MONTH")
    last = F.trunc(F.least(F.date_add("expiry_date", -1), today), "month")
    held = (terms.select("member_id", first.cast("date").alias("first"), last.alias("last")).where("first <= last")
            .select("member_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("members_at_start")))
    return lapsed.join(held, "month", "left").select(
        "month", "lapsed_members", F.coalesce("members_at_start", F.lit(0)).cast("long").alias("members_at_start"))


def access_reconciliation(users: DataFrame, memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members and non-members whose stored access disagrees with their running terms, one row each.

    ``access_without_term``: let in, though no term runs. ``term_without_access``: shut out, though
    one does. A term runs from its start to the day before its expiry if it is active or has no status.
    """
    today = date_lit(as_datetime(as_of).date())
    running = memberships.where((F.col("start_date") <= today) & (F.col("expiry_date") > today)
                                & (F.col("status").isNull() | (F.col("status") == "active")))
    terms = running.groupBy(F.col("member_id").alias("id")).agg(F.max("expiry_date").alias("term_expiry"))
    access = ((F.col("role") == "member")
              & (F.col("membership_expiry").isNull() | (F.col("membership_expiry") >= ts_lit(as_datetime(as_of)))))
    has_term = F.col("term_expiry").isNotNull()
    return (users.where(F.col("role").isin("member", "non_member")).join(terms, "id", "left").where(access != has_term)
            .select(F.col("id").alias("user_id"),
                    F.when(has_term, "term_without_access").otherwise("access_without_term").alias("finding"),
                    "role", "membership_expiry", "term_expiry"))


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
MEMBERSHIP_LAPSES_SQL = """
WITH terms AS (SELECT * FROM memberships WHERE expiry_date >= start_date),
ends AS (SELECT member_id, max(expiry_date) AS ended FROM terms GROUP BY member_id),
lapses AS (SELECT CAST(date_trunc('month', ended) AS DATE) AS month, count(*) AS lapsed_members
           FROM ends WHERE ended <= DATE '2024-11-20' GROUP BY 1)
SELECT month, lapsed_members, (SELECT count(DISTINCT member_id) FROM terms t
                               WHERE t.start_date <= l.month AND l.month < t.expiry_date) AS members_at_start
FROM lapses l
"""

ACCESS_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT u.id AS user_id,
         CASE WHEN u.role = 'member' AND coalesce(u.membership_expiry >= TIMESTAMP '2024-11-20 12:00:00', true)
              THEN CASE WHEN t.term_expiry IS NULL THEN 'access_without_term' END
              ELSE CASE WHEN t.term_expiry IS NOT NULL THEN 'term_without_access' END END AS finding,
         u.role, u.membership_expiry, t.term_expiry
  FROM users u LEFT JOIN (SELECT member_id, max(expiry_date) AS term_expiry FROM memberships
                          WHERE start_date <= DATE '2024-11-20' AND expiry_date > DATE '2024-11-20'
                            AND coalesce(status, 'active') = 'active' GROUP BY member_id) t ON t.member_id = u.id
  WHERE u.role IN ('member', 'non_member'))
WHERE finding IS NOT NULL
"""

MEMBERSHIP_DIRECTORY_SQL = """
SELECT m.id, m.member_id, m.start_date, m.expiry_date, m.status, m.type, m.duration, m.price, u.name, u.email, u.role
FROM memberships m JOIN users u ON u.id = m.member_id
"""

ACTIVE_MEMBERSHIPS_SQL = """
SELECT m.id, m.member_id, m.start_date, m.expiry_date, m.status, u.auto_payment
FROM memberships m JOIN users u ON u.id = m.member_id WHERE m.status = 'active'
"""

LATEST_MEMBERSHIP_SQL = """
SELECT member_id, id, start_date, expiry_date, status FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY start_date DESC NULLS LAST, id DESC) AS r FROM memberships)
WHERE r = 1
"""
