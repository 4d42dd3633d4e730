"""Streams over several runs: nothing is lost after an idle run, redelivered copies count once,
and large ids stay whole. All rows built here are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.builders import T0, command, outcomes, user, write_club
from turnstile.sources import commands as C
from turnstile.sources.schemas import SCHEMAS
from turnstile.streaming import engine
from turnstile.streaming.bookings import BookingStream
from turnstile.streaming.monitors import WINDOWS, RateLimitStream, count_requests
from turnstile.streaming.presence import PresenceStream

BIG = 1 << 60
CLASS = {"id": 5, "class_name": "Spin", "trainer_id": 9, "schedule_time": dt.datetime(2025, 6, 1, 10), "capacity": 1,
         "created_at": dt.datetime(2024, 11, 1)}


def arrive(spark, folder: str, *log: dict) -> None:
    """Append commands to the folder's log, as a new file."""
    schema = SCHEMAS["request_log"]
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in log]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/request_log.parquet")


def visit(rid: int, route: str, minutes: float, **more) -> dict:
    return command(rid, route, 1, "/api/attendance/x", {}, minutes, **more)


def test_presence_goes_on_after_an_idle_run(spark):
    folder = write_club(spark, users=[user(1)], request_log=[visit(1, C.CHECK_IN, 0)])
    first = PresenceStream(spark, folder)
    assert outcomes(first.run()) == {1: "checked_in"}
    assert outcomes(PresenceStream(spark, folder, base=first.base).run()) == {1: "checked_in"}
    arrive(spark, folder, visit(2, C.CHECK_OUT, 30))
    last = PresenceStream(spark, folder, base=first.base)
    assert outcomes(last.run()) == {1: "checked_in", 2: "checked_out"}
    visits = last.attendance().collect()
    assert [(v["member_id"], v["check_in_time"], v["check_out_time"]) for v in visits] == [(1, T0, T0 + dt.timedelta(minutes=30))]


def test_copies_redelivered_after_ten_days_are_dropped(spark):
    early = visit(1, C.CHECK_IN, 0)
    folder = write_club(spark, users=[user(1)], request_log=[early])
    stream = PresenceStream(spark, folder)
    stream.run()
    for k, log in enumerate([[visit(2, C.CHECK_OUT, 60 * 24 * 10)], [early, visit(3, C.CHECK_IN, 60 * 24 * 20)], [early]]):
        arrive(spark, folder, *log)
        rows = PresenceStream(spark, folder, base=stream.base).run().collect()
        assert len(rows) == min(k + 2, 3)
    assert {r["request_id"]: r["outcome"] for r in rows} == {1: "checked_in", 2: "checked_out", 3: "checked_in"}


def test_commands_of_one_arrival_do_not_make_each_other_late(spark):
    moment = T0 + dt.timedelta(days=30)
    new = visit(1, C.CHECK_IN, 0, ts=moment, received_delay=dt.timedelta(0))
    old = visit(2, C.CHECK_OUT, 0, received_delay=dt.timedelta(days=30))
    older = visit(3, C.CHECK_OUT, 0, received_delay=dt.timedelta(days=30, seconds=1))
    folder = write_club(spark, users=[user(1)], request_log=[new])
    stream = PresenceStream(spark, folder)
    stream.run()
    arrive(spark, folder, old, older)
    result = outcomes(PresenceStream(spark, folder, base=stream.base).run())
    assert result == {1: "checked_in", 2: "not_checked_in", 3: "late"}


def test_booking_ids_beyond_double_precision_stay_whole(spark):
    one, two = BIG + 1, BIG + 3
    log = [command(BIG + 5, C.BOOK, one, "/api/classes/5/book", {}, 0), command(BIG + 6, C.BOOK, two, "/api/classes/5/book", {}, 1),
           command(BIG + 7, C.BOOK, None, "/api/classes/5/book", {}, 2), command(BIG + 8, C.BOOK, two, "/api/classes/6/book", {}, 3)]
    folder = write_club(spark, users=[user(one), user(two)], classes=[CLASS], request_log=log)
    stream = BookingStream(spark, folder)
    expected = {BIG + 5: "booked", BIG + 6: "class_full", BIG + 7: "unauthenticated", BIG + 8: "class_not_found"}
    assert outcomes(stream.run()) == expected
    assert outcomes(BookingStream(spark, folder, base=stream.base).run()) == expected
    arrive(spark, folder, command(BIG + 9, C.CANCEL_ROUTES[1], one, "/api/classes/5/cancel", {}, 60 * 24 * 9),
           command(BIG + 10, C.BOOK, two, "/api/classes/5/book", {}, 60 * 24 * 9 + 1))
    result = outcomes(BookingStream(spark, folder, base=stream.base).run())
    assert result == expected | {BIG + 9: "cancelled", BIG + 10: "booked"}


def test_rate_limit_counts_windows_once_over_several_runs(spark):
    def requests(first: int, n: int, minutes: float) -> list[dict]:
        return [command(first + k, C.BOOK, 1, "/api/classes/5/book", {}, minutes + k / 10) for k in range(n)]
    folder = write_club(spark, request_log=requests(0, 40, 0))
    stream = RateLimitStream(spark, folder)
    assert stream.run().collect() == []
    assert RateLimitStream(spark, folder, base=stream.base).run().collect() == []
    hour = (T0, "hour", 55, 5)
    day = 60 * 24
    for log, expected in [(requests(30, 25, 3), [hour]),  # ten of them are copies
                          (requests(100, 201, 10 * day), [hour, (T0 + dt.timedelta(days=10), "hour", 201, 151),
                                                          (dt.datetime(2024, 12, 11), "day", 201, 1)]),
                          (requests(30, 25, 3) + requests(400, 60, 5), None)]:  # copies, and requests that are late
        arrive(spark, folder, *log)
        rows = RateLimitStream(spark, folder, base=stream.base).run().collect()
        found = [(r["window_start"], r["window_size"], r["requests"], r["excess"]) for r in rows]
        previous = sorted(expected) if expected is not None else previous
        assert sorted(found) == previous


def test_a_larger_batch_of_requests_is_dealt_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(engine, "ROWS_PER_TASK", 10)
    log = [command(k, C.BOOK, 1, "/api/classes/5/book", {}, k / 10) for k in range(300)]
    folder = write_club(spark, request_log=log + log[:20])
    stream = RateLimitStream(spark, folder)
    rows = stream.run().collect()
    assert sorted((r["window_size"], r["requests"], r["excess"]) for r in rows) == [("day", 300, 100), ("hour", 300, 250)]
    fresh = stream.store.read("fresh", 0, SCHEMAS["request_log"]).select("client", "route", "ts")
    earlier = spark.createDataFrame([], WINDOWS)
    assert count_requests(fresh, earlier).rdd.getNumPartitions() == 30
