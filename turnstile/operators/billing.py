"""Payment, card and plan reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.ordering import rank_in_order
from turnstile.functions.text import card_label
from turnstile.functions.time import DEFAULT_AS_OF, as_date, as_datetime, day_range, ts_lit

DEFAULT_START = _dt.date(2023, 1, 1)
DEFAULT_END = _dt.date(2024, 12, 31)
MONEY = "decimal(20,2)"
# A bucket beyond every real date, so that NULL dates sort after them.
_LAST_BUCKET = 1 << 30


def daily_revenue(payments: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day in ``[start, end]``: number and total of payments of every status (failed and pending too)."""
    p = payments.where(day_range("transaction_date", as_date(start), as_date(end)))
    return (p.groupBy(F.to_date("transaction_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("total_amount")))


def revenue_by_duration(payments: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Payments in ``[start, end]`` by plan length paid for (NULL is its own group)."""
    p = payments.where(day_range("transaction_date", as_date(start), as_date(end)))
    return (p.groupBy("membership_duration")
             .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast(MONEY).alias("total_amount")))


def payments_with_cards(payments: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Payments left-joined to the card they name (ownership is not checked)."""
    cards = payment_methods.select(F.col("id").alias("_card_id"), "card_last4", "card_holder_name")
    return payments.join(cards, payments["payment_method_id"] == cards["_card_id"], "left").drop("_card_id")


def _newest_first_position(df: DataFrame, key: str, ts: str, name: str) -> DataFrame:
    """1-based position within ``key`` by ``ts`` descending (NULL last), ties by id descending."""
    day = F.unix_date(F.to_date(ts))
    bucket = F.coalesce(-day, F.lit(_LAST_BUCKET))
    return rank_in_order(df, [key], [F.col(ts).desc_nulls_last(), F.col("id").desc()], bucket, name)


def payment_history(payments: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Each user's payments newest first (full timestamp) with the card label and holder."""
    j = payments_with_cards(payments, payment_methods)
    j = _newest_first_position(j, "user_id", "transaction_date", "position")
    return j.select("user_id", "id", F.col("position").cast("int").alias("position"), "amount", "status",
                    F.to_date("transaction_date").alias("payment_date"),
                    card_label("card_last4").alias("card_label"), "card_holder_name")


def recent_and_pending_payment(payments: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Per user: the newest payment of any status and the newest Pending one (NULLs if none)."""
    row = F.struct(F.struct(F.col("transaction_date").isNotNull(), "transaction_date", "id").alias("rank"),
                   "amount", "payment_method_id")
    picked = payments.groupBy("user_id").agg(F.max(row).alias("recent"),
                                             F.max(F.when(F.col("status") == "Pending", row)).alias("pending"))
    # Only the picked payments, two a user at most, look up their cards.
    for name in ("recent", "pending"):
        cards = payment_methods.select(F.col("id").alias(f"{name}_card"), card_label("card_last4").alias(f"{name}_label"))
        picked = picked.join(cards, F.col(f"{name}.payment_method_id") == F.col(f"{name}_card"), "left")
    return picked.select("user_id", *[
        column.alias(f"{name}_{label}") for name in ("recent", "pending") for label, column in {
            "id": F.col(f"{name}.rank.id"), "date": F.to_date(f"{name}.rank.transaction_date"),
            "amount": F.col(f"{name}.amount"),
            "card_label": F.col(f"{name}_label")}.items()])


def saved_payment_methods(payment_methods: DataFrame) -> DataFrame:
    """Each user's saved cards (saved true; NULL excluded), highest id first, labelled by last four digits."""
    s = payment_methods.where(F.col("saved"))
    bucket = -F.floor(F.col("id") / F.lit(1 << 16))
    s = rank_in_order(s, ["user_id"], [F.col("id").desc()], bucket, "position")
    return s.select("user_id", "id", F.col("position").cast("int").alias("position"),
                    card_label("card_last4").alias("card_label"), "exp", "card_holder_name")


def duplicate_charges(payments: DataFrame) -> DataFrame:
    """Groups of two or more payments equal in payer, amount, status, card and moment (NULL equals NULL)."""
    keys = ["user_id", "amount", "status", "payment_method_id", "transaction_date"]
    return (payments.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("payment_ids"))
            .where(F.col("copies") >= 2)
            .select(*keys, "copies", "payment_ids"))


def monthly_finance_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Per calendar month with activity: payments of every status, completed and other totals, new members."""
    def month(c):
        return F.trunc(F.to_date(c), "month")

    pay = (payments.where(F.col("transaction_date").isNotNull())
           .groupBy(month("transaction_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("payment_count"),
                F.sum(F.when(F.col("status") == "Completed", F.col("amount"))).alias("completed_total"),
                F.sum(F.when(F.coalesce(F.col("status") != "Completed", F.lit(True)), F.col("amount"))).alias("other_total")))
    new = (users.where((F.col("role") == "member") & F.col("created_at").isNotNull())
           .groupBy(month("created_at").alias("month")).agg(F.count(F.lit(1)).alias("new_members")))
    j = pay.join(new, "month", "full_outer")
    zero = F.lit(0).cast(MONEY)
    return j.select("month",
                    F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
                    F.coalesce(F.col("completed_total").cast(MONEY), zero).alias("completed_total"),
                    F.coalesce(F.col("other_total").cast(MONEY), zero).alias("other_total"),
                    F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members"))


def monthly_membership_stats(users: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF,
                             class_revenue="5000.00", merchandise_sales="2000.00") -> DataFrame:
    """One row for the month of ``as_of``: new and current members, completed revenue, placeholder lines, total.

    ``class_revenue`` and ``merchandise_sales`` are placeholders the business supplies;
    renewals are not tracked and report 0. Both tables feed one global aggregate, so
    the row exists even when they are empty.
    """
    now = as_datetime(as_of)
    first = _dt.datetime(now.year, now.month, 1)
    nxt = _dt.datetime(now.year + (now.month == 12), now.month % 12 + 1, 1)

    def in_month(c):
        return (F.col(c) >= ts_lit(first)) & (F.col(c) < ts_lit(nxt))

    u = users.select(
        ((F.col("role") == "member") & in_month("created_at")).alias("is_new"),
        ((F.col("role") == "member") & (F.col("membership_expiry") > ts_lit(now))).alias("is_current"),
        F.lit(None).cast("decimal(10,2)").alias("revenue"))
    p = payments.where((F.col("status") == "Completed") & in_month("transaction_date")).select(
        F.lit(False).alias("is_new"), F.lit(False).alias("is_current"), F.col("amount").alias("revenue"))
    agg = u.unionByName(p).agg(
        F.count_if(F.coalesce("is_new", F.lit(False))).alias("new_members"),
        F.count_if(F.coalesce("is_current", F.lit(False))).alias("total_members"),
        F.coalesce(F.sum("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("membership_revenue"))
    cr = F.lit(class_revenue).cast(MONEY)
    ms = F.lit(merchandise_sales).cast(MONEY)
    return agg.select(
        "new_members", F.lit(0).cast("long").alias("renewals"), "total_members", "membership_revenue",
        cr.alias("class_revenue"), ms.alias("merchandise_sales"),
        (F.col("membership_revenue") + cr + ms).cast(MONEY).alias("total_revenue"))


def plan_catalog(membership_types: DataFrame) -> DataFrame:
    """Plans cheapest first with monthly and yearly equivalents (``price / duration`` months, half up)."""
    per_month = F.round(F.col("price") / F.col("duration"), 2).cast("decimal(10,2)")
    # The plan table is a fixed handful of rows, so one ordered window is cheap.
    pos = F.row_number().over(Window.orderBy("price", "id"))
    return membership_types.select(
        "id", "name", "price", "duration", pos.cast("int").alias("position"),
        per_month.alias("per_month"), (per_month * 12).cast("decimal(10,2)").alias("per_year"))


def payment_export_rows(payments: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Payment documents: amount as a JSON number, date as ``yyyy-MM-dd``, card fields or NULL."""
    j = payments_with_cards(payments, payment_methods)
    return j.select("id", "user_id", F.col("amount"), "status",
                    F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
                    "card_last4", "card_holder_name")


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
DAILY_REVENUE_SQL = """
SELECT CAST(transaction_date AS DATE) AS date, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM payments WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY 1
"""

REVENUE_BY_DURATION_SQL = """
SELECT membership_duration, count(*) AS count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM payments WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY 1
"""

PAYMENT_HISTORY_SQL = """
SELECT p.user_id, p.id,
       CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.transaction_date DESC NULLS LAST, p.id DESC) AS INTEGER)
         AS position,
       p.amount, p.status, CAST(p.transaction_date AS DATE) AS payment_date,
       CASE WHEN c.card_last4 IS NOT NULL THEN '**** ' || c.card_last4 END AS card_label, c.card_holder_name
FROM payments p LEFT JOIN payment_methods c ON p.payment_method_id = c.id
"""

RECENT_AND_PENDING_PAYMENT_SQL = """
WITH h AS (
  SELECT p.user_id, p.id, p.status, CAST(p.transaction_date AS DATE) AS d, p.amount,
         CASE WHEN c.card_last4 IS NOT NULL THEN '**** ' || c.card_last4 END AS label,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.transaction_date DESC NULLS LAST, p.id DESC) AS r,
         row_number() OVER (PARTITION BY p.user_id, p.status = 'Pending'
                            ORDER BY p.transaction_date DESC NULLS LAST, p.id DESC) AS rp
  FROM payments p LEFT JOIN payment_methods c ON p.payment_method_id = c.id),
recent AS (SELECT * FROM h WHERE r = 1),
pending AS (SELECT * FROM h WHERE status = 'Pending' AND rp = 1)
SELECT recent.user_id, recent.id AS recent_id, recent.d AS recent_date, recent.amount AS recent_amount,
       recent.label AS recent_card_label, pending.id AS pending_id, pending.d AS pending_date,
       pending.amount AS pending_amount, pending.label AS pending_card_label
FROM recent LEFT JOIN pending USING (user_id)
"""

SAVED_PAYMENT_METHODS_SQL = """
SELECT user_id, id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS INTEGER) AS position,
       '**** ' || card_last4 AS card_label, exp, card_holder_name
FROM payment_methods WHERE saved
"""

DUPLICATE_CHARGES_SQL = """
SELECT user_id, amount, status, payment_method_id, transaction_date, count(*) AS copies,
       list_sort(list(id)) AS payment_ids
FROM payments GROUP BY user_id, amount, status, payment_method_id, transaction_date HAVING count(*) >= 2
"""

MONTHLY_FINANCE_REPORT_SQL = """
WITH p AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS payment_count,
         coalesce(sum(amount) FILTER (WHERE status = 'Completed'), 0) AS completed_total,
         coalesce(sum(amount) FILTER (WHERE status IS DISTINCT FROM 'Completed'), 0) AS other_total
  FROM payments WHERE transaction_date IS NOT NULL GROUP BY 1),
u AS (SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS new_members
      FROM users WHERE role = 'member' AND created_at IS NOT NULL GROUP BY 1)
SELECT coalesce(p.month, u.month) AS month, coalesce(p.payment_count, 0) AS payment_count,
       CAST(coalesce(p.completed_total, 0) AS DECIMAL(20,2)) AS completed_total,
       CAST(coalesce(p.other_total, 0) AS DECIMAL(20,2)) AS other_total,
       coalesce(u.new_members, 0) AS new_members
FROM p FULL OUTER JOIN u ON p.month = u.month
"""

MONTHLY_MEMBERSHIP_STATS_SQL = """
WITH n AS (
  SELECT count(*) FILTER (WHERE role = 'member' AND created_at >= TIMESTAMP '2024-11-01'
                           AND created_at < TIMESTAMP '2024-12-01') AS new_members,
         count(*) FILTER (WHERE role = 'member' AND membership_expiry > TIMESTAMP '2024-11-20 12:00:00') AS total_members
  FROM users),
r AS (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS membership_revenue FROM payments
      WHERE status = 'Completed' AND transaction_date >= TIMESTAMP '2024-11-01' AND transaction_date < TIMESTAMP '2024-12-01')
SELECT n.new_members, CAST(0 AS BIGINT) AS renewals, n.total_members, r.membership_revenue,
       CAST(5000 AS DECIMAL(20,2)) AS class_revenue, CAST(2000 AS DECIMAL(20,2)) AS merchandise_sales,
       CAST(r.membership_revenue + 7000 AS DECIMAL(20,2)) AS total_revenue
FROM n, r
"""

PLAN_CATALOG_SQL = """
SELECT id, name, price, duration, CAST(row_number() OVER (ORDER BY price, id) AS INTEGER) AS position,
       CAST(round(CAST(price AS DECIMAL(18,6)) / duration, 2) AS DECIMAL(10,2)) AS per_month,
       CAST(round(CAST(price AS DECIMAL(18,6)) / duration, 2) * 12 AS DECIMAL(10,2)) AS per_year
FROM membership_types
"""
