"""The monthly renewal run: charge members whose paid access has just ended."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.time import DEFAULT_AS_OF, as_datetime, date_lit, ts_lit
from turnstile.operators.commands_billing import apply_purchases


def renew_memberships(users: DataFrame, membership_types: DataFrame, payment_methods: DataFrame, payments: DataFrame,
                      as_of=DEFAULT_AS_OF, since: _dt.datetime | str | None = None) -> DataFrame:
    """One outcome per member with automatic payment whose access ended from ``since`` to ``as_of``.

    ``since`` defaults to midnight on the first of the month. The member's plan is that of
    their latest completed payment that paid for one, the card their newest saved one that
    is still valid. Outcomes: no_plan, no_card or renewed, the last with the amount, card
    and new expiry (a calendar year for twelve months, else 30 days).
    """
    now = as_datetime(as_of)
    start = as_datetime(since) if since is not None else _dt.datetime(now.year, now.month, 1)
    due = (users.where((F.col("role") == "member") & F.col("auto_payment")
                       & F.col("membership_expiry").between(ts_lit(start), ts_lit(now)))
           .select(F.col("id").alias("user_id")).distinct())
    prices = membership_types.select(F.col("price").alias("amount"), F.col("duration").alias("membership_duration")).distinct()
    plan = (payments.where(F.col("status") == "Completed").join(prices, ["amount", "membership_duration"], "left_semi")
            .join(due, "user_id", "left_semi")
            .groupBy("user_id").agg(F.max_by(F.struct("amount", "membership_duration"), F.struct("transaction_date", "id")).alias("plan")))
    card = (payment_methods.where(F.col("saved") & (F.col("exp") >= date_lit(now.date())))
            .groupBy("user_id").agg(F.max("id").alias("card")))
    outcome = F.when(F.col("plan").isNull(), "no_plan").when(F.col("card").isNull(), "no_card").otherwise("renewed")
    expiry = (F.when(F.col("plan.membership_duration") == 12, F.timestamp_add("YEAR", F.lit(1), ts_lit(now)))
              .otherwise(F.timestamp_add("DAY", F.lit(30), ts_lit(now))))
    renewed = F.col("outcome") == "renewed"
    return (due.join(plan, "user_id", "left").join(card, "user_id", "left").withColumn("outcome", outcome)
            .select("user_id", "outcome", F.when(renewed, F.col("plan.amount")).alias("amount"),
                    F.when(renewed, F.col("card")).alias("payment_method_id"), F.when(renewed, expiry).alias("new_expiry"),
                    F.when(renewed, F.col("plan.membership_duration")).alias("months")))


def apply_renewals(tables: dict[str, DataFrame], outcomes: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The tables after each renewal has bought its plan at ``as_of``; new ids follow the user ids."""
    bought = outcomes.where(F.col("outcome") == "renewed").select(
        F.col("user_id").alias("request_id"), ts_lit(as_datetime(as_of)).alias("ts"), "user_id",
        F.lit("purchased").alias("outcome"), "amount", F.col("new_expiry").alias("expiry"), F.col("months").alias("_months"),
        "payment_method_id")
    return apply_purchases(tables, bought, F.floor(F.col("user_id") / F.lit(1 << 12)))


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
RENEW_MEMBERSHIPS_SQL = """
WITH due AS (SELECT DISTINCT id AS user_id FROM users WHERE role = 'member' AND auto_payment
             AND membership_expiry BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-20 12:00:00'),
plan AS (SELECT user_id, amount, membership_duration AS months FROM payments p
         WHERE status = 'Completed' AND EXISTS (SELECT 1 FROM membership_types t
                                                WHERE t.price = p.amount AND t.duration = p.membership_duration)
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC NULLS LAST, id DESC) = 1),
card AS (SELECT user_id, max(id) AS card FROM payment_methods WHERE saved AND exp >= DATE '2024-11-20' GROUP BY user_id),
o AS (SELECT due.user_id, CASE WHEN months IS NULL THEN 'no_plan' WHEN card IS NULL THEN 'no_card' ELSE 'renewed' END AS outcome,
             amount, card, months
      FROM due LEFT JOIN plan USING (user_id) LEFT JOIN card USING (user_id))
SELECT user_id, outcome, CASE WHEN outcome = 'renewed' THEN amount END AS amount,
       CASE WHEN outcome = 'renewed' THEN card END AS payment_method_id,
       CASE WHEN outcome = 'renewed' THEN TIMESTAMP '2024-11-20 12:00:00'
            + CASE WHEN months = 12 THEN INTERVAL 1 YEAR ELSE INTERVAL 30 DAY END END AS new_expiry
FROM o
"""
