"""Estimates stay within their stated errors; the absence model learns only from the past."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_root, duck
from turnstile.operators import renewals
from turnstile.operators.retention import visit_dropout_risk
from turnstile.plans import reports
from turnstile.sources.tables import Club


def test_daily_visitors_lie_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql("SELECT CAST(check_in_time AS DATE), count(DISTINCT member_id) FROM attendance WHERE check_in_time IS NOT NULL GROUP BY 1").fetchall())
    got = {r["date"]: r["visitors_estimate"] for r in reports.approx_daily_visitors(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert not [d for d, n in exact.items() if abs(got[d] - n) > 0.05 * n]


def test_visit_lengths_lie_near_the_nearest_rank(spark, sf001):
    exact = duck(sf001).sql("""
        SELECT CAST(check_in_time AS DATE), count(*), quantile_disc(m, 0.5), quantile_disc(m, 0.9)
        FROM (SELECT *, CAST(trunc(epoch(check_out_time - check_in_time) / 60) AS BIGINT) AS m FROM attendance)
        WHERE m IS NOT NULL GROUP BY 1""").fetchall()
    got = {r["date"]: r for r in reports.visit_duration_quantiles(spark, sf001).collect()}
    assert len(got) == len(exact)
    for day, n, *quantiles in exact:
        row = got[day]
        assert row["closed_visits"] == n
        for estimate, q in zip((row["p50_minutes"], row["p90_minutes"]), quantiles):
            assert abs(estimate - q) <= max(1, 0.05 * abs(q)), (day, estimate, q)


def test_absence_risk_beats_the_overall_share_and_ignores_the_future(spark, sf001):
    c, as_of = Club(spark, sf001), dt.datetime(2024, 11, 1)
    risk = {r["member_id"]: r["risk"] for r in reports.visit_dropout_risk(spark, sf001).collect()}
    came = {r[0] for r in c.attendance.where(F.col("check_in_time").between("2024-11-01", "2024-11-30 23:59:59")).select("member_id").collect()}
    away = {m: float(m not in came) for m in risk}
    share = sum(away.values()) / len(away)
    assert len(risk) > 500
    assert sum((risk[m] - y) ** 2 for m, y in away.items()) < 0.95 * sum((share - y) ** 2 for y in away.values())
    earlier = visit_dropout_risk(c.attendance.where(F.col("check_in_time") < "2024-11-01"), c.class_bookings.where(F.col("booking_date") < "2024-11-01"), as_of)
    assert {r["member_id"]: round(r["risk"], 6) for r in earlier.collect()} == {m: round(p, 6) for m, p in risk.items()}


def test_absence_risk_without_a_past_is_even(spark):
    visits = spark.createDataFrame([(1, dt.datetime(2024, 10, 30)), (2, None), (None, dt.datetime(2024, 10, 30))], "member_id long, check_in_time timestamp_ntz")
    bookings = spark.createDataFrame([], "member_id long, booking_date timestamp_ntz")
    assert [tuple(r) for r in visit_dropout_risk(visits, bookings).collect()] == [(1, 0.5)]


def test_a_second_renewal_run_renews_nobody(spark):
    c = Club(spark, os.path.join(data_root(), "odd"))
    first = renewals.renew_memberships(c.users, c.membership_types, c.payment_methods, c.payments)
    assert first.where("outcome = 'renewed'").count() > 0
    after = renewals.apply_renewals({"users": c.users, "memberships": c.memberships, "payments": c.payments}, first)
    again = renewals.renew_memberships(after["users"], c.membership_types, c.payment_methods, after["payments"])
    assert again.where("outcome = 'renewed'").count() == 0
