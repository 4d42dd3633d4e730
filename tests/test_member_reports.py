"""Edges of the churn, presence and no-show reports. All rows built here are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.builders import write_club
from tests.conftest import assert_same_rows, duck
from turnstile.operators.visits import BOOKED_ATTENDANCE_SQL, PEAK_PRESENCE_SQL
from turnstile.plans import reports


def term(tid: int, member: int, start: tuple, end: tuple) -> dict:
    return {"id": tid, "member_id": member, "start_date": dt.date(*start), "expiry_date": dt.date(*end), "status": "active"}


def test_only_members_who_never_return_have_lapsed(spark):
    terms = [term(1, 1, (2024, 1, 1), (2024, 3, 10)), term(2, 1, (2024, 3, 20), (2024, 6, 1)),  # renewed in the month, then left
             term(3, 2, (2024, 2, 1), (2024, 3, 5)),  # never returned
             term(4, 3, (2024, 3, 1), (2025, 1, 1)), term(5, 4, (2024, 3, 9), (2024, 3, 1))]  # still a member; ignored
    rows = reports.membership_lapses(spark, write_club(spark, memberships=terms)).collect()
    assert sorted(map(tuple, rows)) == [(dt.date(2024, 3, 1), 1, 3), (dt.date(2024, 6, 1), 1, 1)]


def test_visits_over_midnight_and_open_visits(spark):
    def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
        return dt.datetime(2024, 11, day, hour, minute)
    stays = [(1, at(1, 22), at(3, 0)), (1, at(1, 23), at(2, 1)), (2, at(1, 23, 30), at(2, 0, 10)), (2, at(2, 0, 10), at(2, 9)),
             (3, at(2, 0, 10), None), (4, at(1, 23), None), (5, at(2, 0, 30), at(2, 2)), (6, at(1, 9), at(1, 8)), (7, None, at(1, 9))]
    visits = [{"id": k, "member_id": m, "check_in_time": i, "check_out_time": o} for k, (m, i, o) in enumerate(stays)]
    classes = [{"id": k, "class_name": "Late", "trainer_id": 9, "schedule_time": t, "capacity": 9, "created_at": at(1, 0)}
               for k, t in enumerate([at(1, 23, 30), at(1, 8), at(2, 20), at(20, 11, 30), None])]
    bookings = [{"id": 10 * c + m, "member_id": m, "class_id": c, "booking_date": at(1, 0)} for c in range(6) for m in range(1, 8)]
    folder = write_club(spark, attendance=visits, classes=classes, class_bookings=bookings + bookings[:3])
    assert_same_rows(reports.peak_presence(spark, folder), duck_folder(folder), PEAK_PRESENCE_SQL)
    assert_same_rows(reports.booked_attendance(spark, folder), duck_folder(folder), BOOKED_ATTENDANCE_SQL)
    attended = {r["member_id"] for r in reports.booked_attendance(spark, folder).where("attended and class_id = 0").collect()}
    assert attended == {1, 2, 4}


def duck_folder(folder: str):
    """DuckDB views over tables that Spark wrote as folders of files."""
    con = duck("")
    for name in ("attendance", "classes", "class_bookings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con
