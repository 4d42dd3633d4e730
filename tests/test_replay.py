"""The replay of all commands against a model that applies them one at a time."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F
from turnstile.plans import reports
from turnstile.session import new_run_dir
from turnstile.sources.snapshots import finish_run, store_changes, write_snapshots
from turnstile.sources.tables import Club


def _texts(df) -> dict[int, dict]:
    rows = df.select(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])).alias("row")).collect()
    return {int(r["id"]): r for r in (json.loads(row["row"]) for row in rows)}


def test_jobs_read_finished_runs_and_refuse_others(spark, odd):
    club = Club(spark, odd)
    run = new_run_dir(spark, "made_for_the_test")
    fewer = club.class_bookings.where("id % 2 = 0")
    write_snapshots({"class_bookings": fewer}, run)
    with pytest.raises(ValueError):
        reports.class_occupancy(spark, run)
    finish_run(club, run, ["class_bookings"])
    occupancy = reports.class_occupancy(spark, run)
    assert occupancy.count() == club.classes.count()
    assert Club(spark, run).class_bookings.count() == fewer.count()
    # A further run builds on the first one and keeps its tables.
    second = new_run_dir(spark, "made_for_the_test")
    store_changes(Club(spark, run), {"classes": club.classes.limit(5)}, second)
    assert Club(spark, second).class_bookings.count() == fewer.count() and Club(spark, second).classes.count() == 5
