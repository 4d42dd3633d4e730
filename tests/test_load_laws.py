"""Laws of the loads: a second run on the first run's result adds nothing, and loading a
loaded snapshot again finds nothing to collapse or quarantine."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from turnstile.operators import ingest, loads
from turnstile.sources.schemas import CLUB_TABLES
from turnstile.sources.tables import Club, conform


def _club(spark):
    return Club(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_backfill_twice_adds_nothing(spark):
    c = _club(spark)
    added = loads.backfill_attendance(c.users, c.attendance)
    assert added.count() > 0
    after = c.attendance.unionByName(conform(loads.with_new_ids(added, c.attendance, [F.col("member_id")],
                                                                F.lit(0)), "attendance"))
    assert loads.backfill_attendance(c.users, after).count() == 0


def test_daily_charge_twice_adds_nothing(spark):
    c = _club(spark)
    added = loads.charge_once_per_day(c.users, c.payment_methods, c.payments)
    assert added.count() > 0
    after = c.payments.unionByName(conform(loads.with_new_ids(added, c.payments, [F.col("payment_method_id")],
                                                              F.lit(0)), "payments"))
    assert loads.charge_once_per_day(c.users, c.payment_methods, after).count() == 0


def test_member_defaults_twice_add_nothing(spark):
    c = _club(spark)
    new_m, new_c = loads.ensure_member_defaults(c.users, c.memberships, c.payment_methods)
    m = c.memberships.unionByName(conform(new_m.withColumn("id", F.lit(-1)), "memberships"))
    p = c.payment_methods.unionByName(conform(new_c.withColumn("id", F.lit(-1)), "payment_methods"))
    again_m, again_c = loads.ensure_member_defaults(c.users, m, p)
    assert again_m.count() == 0 and again_c.count() == 0


def test_schedule_twice_adds_nothing(spark):
    c = _club(spark)
    added = loads.recurring_schedule(c.classes, c.users)
    assert added.count() > 0
    after = c.classes.unionByName(conform(added.withColumn("id", F.lit(-1)), "classes"))
    assert loads.recurring_schedule(after, c.users).count() == 0


def test_loading_a_loaded_snapshot_changes_nothing(spark):
    c = _club(spark)
    for name in CLUB_TABLES:
        first = ingest.classify_rows(c.table(name))
        report = ingest.load_report(first, name).first()
        assert report.rows_read == report.rows_duplicate + report.rows_quarantined + report.rows_kept
        kept = first.where(F.col("reason").isNull()).drop("_copies", "reason")
        again = ingest.load_report(ingest.classify_rows(kept), name).first()
        assert again.rows_duplicate == 0 and again.rows_quarantined == 0 and again.rows_kept == report.rows_kept
