"""Streams against their batch jobs, a restart that must repeat nothing, and the batch
booking and visit jobs against a one-at-a-time model on random command logs.
All rows built here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from tests.builders import command, outcomes, user, write_club
from tests.conftest import assert_same_rows, duck
from turnstile.operators import visits
from turnstile.plans import commands as jobs
from turnstile.sources import commands as C
from turnstile.streaming.bookings import BookingStream
from turnstile.streaming.monitors import DailyAttendanceStream
from turnstile.streaming.presence import PresenceStream


def test_presence_stream_equals_batch_and_restart_repeats_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stream = PresenceStream(spark, folder)
    streamed = outcomes(stream.run())
    assert streamed == outcomes(jobs.build_visits(spark, folder))
    again = PresenceStream(spark, folder, base=stream.base)
    assert outcomes(again.run()) == streamed


def test_daily_attendance_stream_equals_the_report(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same_rows(DailyAttendanceStream(spark, folder).run(), duck(folder), visits.DAILY_ATTENDANCE_ALL_DAYS_SQL)


def test_booking_stream_frees_seats_on_cancellation(spark):
    cls = {"id": 5, "class_name": "Spin", "trainer_id": 9, "schedule_time": dt.datetime(2024, 12, 20, 10),
           "capacity": 1, "created_at": dt.datetime(2024, 11, 1)}
    log = [command(1, C.BOOK, 1, "/api/classes/5/book", {}, 0), command(2, C.BOOK, 2, "/api/classes/5/book", {}, 1),
           command(3, C.CANCEL_ROUTES[1], 1, "/api/classes/5/cancel", {}, 2),
           command(4, C.BOOK, 2, "/api/classes/5/book", {}, 3),
           command(5, C.BOOK, 3, "/api/classes/5/book", {}, ts=dt.datetime(2024, 11, 20),
                   received_delay=dt.timedelta(days=12))]
    folder = write_club(spark, users=[user(1), user(2), user(3), user(9, "trainer")], classes=[cls], request_log=log)
    assert outcomes(BookingStream(spark, folder).run()) == {1: "booked", 2: "class_full", 3: "cancelled",
                                                            4: "booked", 5: "late"}


def _visit_model(kinds_by_user, open_counts):
    out = {}
    for uid, events in kinds_by_user.items():
        n_open = open_counts.get(uid, 0)
        for rid, kind in events:
            if kind == "in":
                out[rid] = "already_checked_in" if n_open else "checked_in"
                n_open = n_open or 1
            else:
                out[rid] = "checked_out" if n_open else "not_checked_in"
                n_open = max(n_open - 1, 0)
    return out


def test_visits_match_a_one_at_a_time_model(spark):
    rng = random.Random(7)
    log, by_user, stored = [], {}, []
    for uid in range(1, 6):
        for k in range(rng.randint(0, 2)):
            stored.append({"id": uid * 10 + k, "member_id": uid, "check_in_time": dt.datetime(2024, 11, 1 + k, 8),
                           "check_out_time": None})
    for rid in range(1, 120):
        uid = rng.randint(1, 5)
        kind = rng.choice(["in", "out"])
        minute = rng.randint(0, 600)
        log.append(command(rid, C.CHECK_IN if kind == "in" else C.CHECK_OUT, uid, "/api/attendance/x", {}, minute))
        by_user.setdefault(uid, []).append((minute, rid, kind))
    model_in = {u: [(rid, kind) for _, rid, kind in sorted(ev)] for u, ev in by_user.items()}
    opens = {}
    for row in stored:
        opens[row["member_id"]] = opens.get(row["member_id"], 0) + 1
    folder = write_club(spark, users=[user(u) for u in range(1, 6)], attendance=stored, request_log=log)
    assert outcomes(jobs.build_visits(spark, folder)) == _visit_model(model_in, opens)


def test_bookings_match_a_one_at_a_time_model(spark):
    rng = random.Random(11)
    classes = [{"id": c, "class_name": "C", "trainer_id": 99, "schedule_time": dt.datetime(2025, 1, 1),
                "capacity": rng.choice([0, 1, 2, 3, None]), "created_at": dt.datetime(2024, 1, 1)} for c in range(1, 5)]
    stored = [{"id": i, "member_id": rng.randint(1, 8), "class_id": rng.randint(1, 5),
               "booking_date": dt.datetime(2024, 11, 1)} for i in range(1, 8)]
    log = [command(rid, C.BOOK, rng.choice([1, 2, 3, 4, 5, 6, 7, 8, None]), f"/api/classes/{rng.randint(1, 5)}/book",
                   {}, rng.randint(0, 300)) for rid in range(1, 150)]
    folder = write_club(spark, users=[user(u) for u in range(1, 9)], classes=classes, class_bookings=stored,
                        request_log=log)
    rows = {c["id"]: sum(1 for b in stored if b["class_id"] == c["id"]) for c in classes}
    pairs = {(b["member_id"], b["class_id"]) for b in stored}
    cap = {c["id"]: c["capacity"] for c in classes}
    expected = {}
    for cmd in sorted(log, key=lambda r: (r["ts"], r["request_id"])):
        uid, cid = cmd["user_id"], int(cmd["path"].split("/")[3])
        if uid is None:
            out = "unauthenticated"
        elif (uid, cid) in pairs:
            out = "already_booked"
        elif cid not in cap:
            out = "class_not_found"
        elif cap[cid] is None or rows[cid] >= cap[cid]:
            out = "class_full"
        else:
            out = "booked"
            pairs.add((uid, cid))
            rows[cid] += 1
        expected[cmd["request_id"]] = out
    assert outcomes(jobs.book_classes(spark, folder)) == expected


def test_custom_terms_match_a_one_at_a_time_model(spark):
    rng = random.Random(5)
    stored = [{"id": i, "member_id": rng.randint(1, 4), "start_date": dt.date(2024, 11, 1),
               "expiry_date": dt.date(2024, 12, rng.randint(1, 20)), "status": "active"} for i in range(1, 4)]
    log = []
    for rid in range(1, 90):
        day = dt.datetime(2024, 12, 1) + dt.timedelta(hours=rng.randint(0, 24 * 40))
        duration = rng.choice([-3, 0, 1, 2, 5, 9, 15, "x"])
        body = {"user_id": rng.randint(1, 5), "type": "t", "duration": duration, "price": "10"}
        log.append(command(rid, C.CUSTOM_MEMBERSHIP, 9, "/api/memberships", body, ts=day))
    folder = write_club(spark, users=[user(u) for u in range(1, 5)] + [user(9, "admin")], memberships=stored,
                        request_log=log)
    latest = {}
    for m in stored:
        latest[m["member_id"]] = max(latest.get(m["member_id"], m["expiry_date"]), m["expiry_date"])
    expected = {}
    for cmd in sorted(log, key=lambda r: (r["ts"], r["request_id"])):
        body = json.loads(cmd["body"])
        target, today = body["user_id"], cmd["ts"].date()
        if target not in range(1, 5) and target != 9:
            expected[cmd["request_id"]] = "unknown_user"
        elif latest.get(target) is not None and latest[target] > today:
            expected[cmd["request_id"]] = "has_membership"
        elif not isinstance(body["duration"], int):
            expected[cmd["request_id"]] = "invalid"
        else:
            end = today + dt.timedelta(days=body["duration"])
            latest[target] = max(latest.get(target, end), end)
            expected[cmd["request_id"]] = "created"
    assert outcomes(jobs.create_custom_memberships(spark, folder)) == expected


def test_presence_stream_gives_the_same_outcomes_over_several_batches(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path / "club")
    for name in ("users", "attendance"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{src}/request_log.parquet")
    ordered = log.orderBy("received_at", "request_id").collect()
    quarter = len(ordered) // 4 + 1
    for part in range(4):
        rows = ordered[part * quarter:(part + 1) * quarter]
        spark.createDataFrame(rows, log.schema).coalesce(1).write.parquet(
            f"{folder}/request_log.parquet/part={part}")
    many = PresenceStream(spark, folder, max_files_per_trigger=1)
    one = PresenceStream(spark, folder)
    assert outcomes(many.run()) == outcomes(one.run())


def test_daily_attendance_stream_over_several_batches(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path / "club")
    rows = spark.read.parquet(f"{src}/attendance.parquet")
    ordered = rows.orderBy("id").collect()
    third = len(ordered) // 3 + 1
    for part in range(3):
        spark.createDataFrame(ordered[part * third:(part + 1) * third], rows.schema).coalesce(1).write.parquet(
            f"{folder}/attendance.parquet/part={part}")
    stream = DailyAttendanceStream(spark, folder, max_files_per_trigger=1)
    assert_same_rows(stream.run(), duck(src), visits.DAILY_ATTENDANCE_ALL_DAYS_SQL)


def test_booking_stream_gives_the_same_outcomes_over_several_batches(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path / "club")
    for name in ("users", "classes", "class_bookings"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{src}/request_log.parquet")
    ordered = log.orderBy("received_at", "request_id").collect()
    quarter = len(ordered) // 4 + 1
    for part in range(4):
        spark.createDataFrame(ordered[part * quarter:(part + 1) * quarter], log.schema).coalesce(1).write.parquet(
            f"{folder}/request_log.parquet/part={part}")
    many = outcomes(BookingStream(spark, folder, max_files_per_trigger=1).run())
    assert many == outcomes(BookingStream(spark, folder).run())
    assert set(many.values()) >= {"booked", "class_full", "cancelled", "no_booking"}
