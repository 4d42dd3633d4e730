"""Rules at the edges of command bodies: completeness, amounts, sizes, secrets and time zones.

All users, commands, card numbers and passwords here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

from tests.builders import T0, command, outcomes, user, write_club
from turnstile.functions.time import ts_lit
from turnstile.plans import commands as jobs
from turnstile.plans import loads
from turnstile.sources import commands as C
from turnstile.session import output_root

PAY = "/api/payments"


def test_only_one_complete_object_is_a_body(spark):
    bodies = ['{"amount":1}', '{"amount":1} junk}', '{"amount":1}}', '{"amount":1}{"b":2}', '{"amount":1},{"b":2}',
              '{"amount":1}] junk', '{"amount":1}} junk', ' {"amount":1} ', '{"amount":2,"amount":1}', "[1]", '{"amount":']
    folder = write_club(spark, users=[user(1)], request_log=[command(i, C.PAYMENT, 1, PAY, b, i) for i, b in enumerate(bodies)])
    accepted = {i for i, o in outcomes(jobs.record_payments(spark, folder)).items() if o == "recorded"}
    assert accepted == {0, 7, 8}
    assert {i for i, o in outcomes(loads.request_log_ingest(spark, folder)).items() if o == "malformed"} == set(range(11)) - {0, 7, 8}


def test_the_sign_of_an_amount_counts_before_rounding(spark):
    amounts = [-0.004, -1000000000, 0, "12.345", 1000000000, "x", None]
    log = [command(i, C.PAYMENT, 1, PAY, {"amount": a}, i) for i, a in enumerate(amounts)]
    folder = write_club(spark, users=[user(1, "non_member")], request_log=log)
    assert outcomes(jobs.record_payments(spark, folder)) == {
        0: "negative", 1: "negative", 2: "recorded", 3: "recorded", 4: "invalid_amount", 5: "invalid_amount", 6: "invalid_amount"}


def test_a_capacity_beyond_an_int_is_invalid(spark):
    body = {"class_name": "Spin", "schedule_time": "2024-12-20T10:00", "capacity": 5_000_000_000}
    folder = write_club(spark, users=[user(9, "trainer")], request_log=[
        command(1, C.TRAINER_CLASS, 9, "/x", body), command(2, C.TRAINER_CLASS, 9, "/x", body | {"capacity": 5}, 1)])
    assert outcomes(jobs.schedule_classes(spark, folder)) == {1: "invalid", 2: "created"}


def test_sign_up_with_a_card_and_an_odd_plan_stores_no_secret(spark):
    body = {"name": "Ada", "email": "ada@example.com", "password": "Sup3r$ecretPw", "membership_type": 3, "card_number": "4999888877776666",
            "exp": "12/29", "cvv": "98712", "card_holder_name": "Ada"}
    # Broken bodies made up for the test: cut short, single quotes, an escaped key, a web form, and one without an e-mail.
    broken = ['{"password":"Sup3r$ecretPw","cvv":98712', "{'password': 'Sup3r$ecretPw'}", '{"pass\\u0077ord":"Sup3r$ecretPw"', "email=a&password=Sup3r$ecretPw",
              '{"pass\\u0077ord":"Sup3r$ecretPw"}']
    folder = write_club(spark, request_log=[command(1, C.REGISTER, None, "/x", body), *[command(i, C.REGISTER, None, "/x", b, i) for i, b in enumerate(broken, 2)]])
    before = set(glob.glob(f"{output_root(spark)}/**/*.parquet", recursive=True))
    row = next(r for r in jobs.register_users(spark, folder).collect() if r["request_id"] == 1)
    assert (row["outcome"], row["role"], float(row["amount"])) == ("registered", "member", 30.0)
    loads.request_log_ingest(spark, folder).count()
    jobs.normalize_cards(spark, folder).count()
    assert outcomes(jobs.replay_command_log(spark, folder))[1] == "registered"
    files = [f for f in set(glob.glob(f"{output_root(spark)}/**/*.parquet", recursive=True)) - before if os.path.isdir(f) or "part-" in f]
    paid = [r for f in files if os.path.basename(f) == "payments.parquet" for r in spark.read.parquet(f).collect()]
    cards = [r for f in files if os.path.basename(f) == "payment_methods.parquet" for r in spark.read.parquet(f).collect()]
    assert {p["payment_method_id"] for p in paid} == {c["id"] for c in cards} and cards[0]["card_last4"] == "6666"
    for f in (f for f in files if os.path.isfile(f)):
        text = str(spark.read.parquet(f).collect())
        assert not [s for s in ("4999888877776666", "98712", "Sup3r$ecretPw") if s in text], f


def test_wall_times_do_not_depend_on_the_time_zone_of_the_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert str(spark.range(1).select(ts_lit(dt.datetime(2024, 11, 20, 12)).cast("string")).first()[0]) == "2024-11-20 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
    assert T0.hour == 9


def test_neighbouring_starts_are_decided_together_however_rows_are_batched(spark):
    body = {"class_name": "Yoga", "capacity": 5}
    starts = ["10:00", "10:30", "11:00", "11:45", "12:00", "15:00"]
    log = [command(i, "POST /api/classes", 2, "/api/classes", body | {"schedule_time": f"2024-12-09T{start}"}, minutes=i) for i, start in enumerate(starts, 1)]
    folder = write_club(spark, users=[user(2, "trainer")], request_log=log)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        got = outcomes(jobs.schedule_classes(spark, folder))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {1: "created", 2: "conflict", 3: "created", 4: "conflict", 5: "created", 6: "created"}
