"""Commands on accounts, memberships, cards and classes: outcomes and the tables they leave.

All users, commands and stored rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from tests.builders import T0, command, outcomes, user, write_club, written
from turnstile.plans import commands as jobs
from turnstile.plans import loads
from turnstile.sources import commands as C


def _ids(df) -> set[int]:
    return {r["id"] for r in df.collect()}


def _class(cid: int, trainer: int, when: dt.datetime) -> dict:
    return {"id": cid, "class_name": "Spin", "trainer_id": trainer, "schedule_time": when, "capacity": 5}


def test_only_unreferenced_users_are_deleted_and_lose_their_rights(spark):
    def delete(rid, caller, target, route=C.DELETE_CUSTOMER):
        return command(rid, route, caller, f"/api/admin/x/{target}", None, rid)

    log = [delete(1, 8, 1), delete(2, 8, 1), delete(3, 8, 2), delete(4, 8, 9, C.DELETE_EMPLOYEE), delete(5, 8, 9),
           delete(6, 1, 2), delete(7, 8, 7, C.DELETE_EMPLOYEE), delete(8, 7, 3), delete(9, 3, 2), delete(9, 3, 2)]
    folder = write_club(spark, users=[user(1), user(2), user(3), user(7, "admin"), user(8, "admin"), user(9, "trainer")],
                        attendance=[{"id": 1, "member_id": 2, "check_in_time": T0}], classes=[_class(5, 9, T0)], request_log=log)
    assert outcomes(jobs.delete_users(spark, folder)) == {
        1: "deleted", 2: "not_found", 3: "blocked", 4: "blocked", 5: "not_found", 6: "unauthenticated", 7: "deleted",
        8: "unauthenticated", 9: "forbidden"}
    assert _ids(written(spark, "delete_users", "users")) == {2, 3, 8, 9}


def test_an_erased_payer_frees_the_owner_of_the_card(spark):
    log = [command(i, C.ERASE_ACCOUNT, u, "/api/memberships/cancel", {}, i) for i, u in enumerate([2, 1, 2, 1, 9, None])]
    folder = write_club(
        spark, users=[user(1), user(2), user(3), user(9, "trainer")], classes=[_class(5, 9, T0)],
        payment_methods=[{"id": 50, "user_id": 2}], payments=[{"id": 1, "user_id": 1, "payment_method_id": 50}],
        attendance=[{"id": 1, "member_id": 3, "check_in_time": T0}], request_log=log)
    df = jobs.erase_accounts(spark, folder)
    assert outcomes(df) == {0: "blocked", 1: "erased", 2: "erased", 3: "unauthenticated", 4: "blocked", 5: "unauthenticated"}
    assert outcomes(df, col="rows_removed") == {0: 0, 1: 2, 2: 2, 3: 0, 4: 0, 5: 0}
    left = {t: _ids(written(spark, "erase_accounts", t)) for t in ("users", "payments", "payment_methods", "attendance")}
    assert left == {"users": {3, 9}, "payments": set(), "payment_methods": set(), "attendance": {1}}


def test_fault_reports_are_trimmed_and_complete(spark):
    bodies = [{"equipment_name": " Bike \n", "issue_description": " loose  seat\t"}, {"equipment_name": "Bike", "issue_description": "  "},
              {"equipment_name": 5, "issue_description": "x"}, '{"equipment_name": "Bi']
    log = [command(i, C.REPORT, 1, "/api/report", b, i) for i, b in enumerate(bodies)]
    log += [command(8, C.REPORT, 9, "/api/report", bodies[0], 8), command(9, C.REPORT, 77, "/api/report", bodies[0], 9)]
    folder = write_club(spark, users=[user(1), user(9, "trainer")], equipment_reports=[{"id": 40}], request_log=log)
    assert outcomes(jobs.file_equipment_reports(spark, folder)) == {
        0: "filed", 1: "missing_fields", 2: "missing_fields", 3: "malformed", 8: "forbidden", 9: "unauthenticated"}
    new = written(spark, "file_equipment_reports", "equipment_reports").where("id > 40").collect()
    assert [(r["id"], r["equipment_name"], r["issue_description"], r["reported_at"]) for r in new] == [(41, "Bike", "loose  seat", T0)]


def test_an_ended_membership_demotes_its_holder_for_good(spark):
    def put(rid, caller, membership, status):
        return command(rid, C.MEMBERSHIP_STATUS, caller, f"/api/admin/memberships/{membership}", {"status": status}, rid)

    log = [put(1, 8, 10, "cancelled"), put(2, 8, 11, "expired"), put(3, 8, 10, "active"), put(4, 7, 10, "paused"),
           put(5, 7, 99, "active"), put(6, 7, 10, "active"), put(7, 1, 10, "active")]
    folder = write_club(spark, users=[user(1), user(7, "admin"), user(8, "admin")],
                        memberships=[{"id": 10, "member_id": 1, "status": "active"}, {"id": 11, "member_id": 8, "status": "active"}],
                        request_log=log)
    df = jobs.set_membership_status(spark, folder)
    assert outcomes(df) == {1: "updated", 2: "updated", 3: "forbidden", 4: "invalid_status", 5: "not_found", 6: "updated", 7: "forbidden"}
    assert outcomes(df, col="final_status")[1] == "active" and outcomes(df, col="holder_role")[6] == "non_member"
    assert outcomes(written(spark, "set_membership_status", "memberships"), "id", "status") == {10: "active", 11: "expired"}
    assert outcomes(written(spark, "set_membership_status", "users"), "id", "role") == {1: "non_member", 7: "admin", 8: "non_member"}


def test_memberships_cards_and_classes_are_deleted_once(spark):
    log = [command(i, C.DELETE_MEMBERSHIP, u, f"/api/memberships/{m}", None, i) for i, (u, m) in enumerate([(1, 10), (8, 10), (8, 10), (77, 10)])]
    log += [command(10 + i, C.DELETE_CARD, u, f"/api/payment-methods/{m}", None, i)
            for i, (u, m) in enumerate([(1, 50), (1, 50), (1, 51), (1, 52), (77, 50)])]
    log += [command(20 + i, C.DELETE_CLASS, u, f"/api/classes/{m}", None, i)
            for i, (u, m) in enumerate([(6, 5), (9, 5), (9, 5), (9, 4), (8, 4), (None, 4)])]
    folder = write_club(
        spark, users=[user(1), user(2), user(6, "trainer"), user(8, "admin"), user(9, "trainer")], memberships=[{"id": 10, "member_id": 1}],
        payment_methods=[{"id": 50, "user_id": 1}, {"id": 51, "user_id": 1}, {"id": 52, "user_id": 2}],
        payments=[{"id": 1, "user_id": 2, "payment_method_id": 51}], classes=[_class(4, 9, T0), _class(5, 9, T0 + dt.timedelta(days=3))],
        class_bookings=[{"id": i, "member_id": i, "class_id": c} for i, c in enumerate([5, 5, 4])], request_log=log)
    assert outcomes(jobs.delete_memberships(spark, folder)) == {0: "forbidden", 1: "deleted", 2: "not_found", 3: "unauthenticated"}
    assert _ids(written(spark, "delete_memberships", "memberships")) == set()
    assert outcomes(jobs.delete_payment_methods(spark, folder)) == {
        10: "deleted", 11: "not_found", 12: "in_use", 13: "not_found", 14: "unauthenticated"}
    assert _ids(written(spark, "delete_payment_methods", "payment_methods")) == {51, 52}
    df = jobs.delete_classes(spark, folder)
    assert outcomes(df) == {20: "not_owner", 21: "deleted", 22: "not_owner", 23: "started", 24: "forbidden", 25: "unauthenticated"}
    assert outcomes(df, col="bookings_removed")[21] == 2
    assert _ids(written(spark, "delete_classes", "classes")) == {4} and _ids(written(spark, "delete_classes", "class_bookings")) == {2}


def test_upserts_overwrite_matches_and_insert_the_rest(spark):
    def signup(rid, email, **body):
        return command(rid, C.REGISTER, None, "/api/auth/register", {"email": email, **body}, rid)

    log = [signup(1, "ANÁ@example.com", name="Ana B"), signup(2, "new@example.com", name="Old"), signup(3, "New@example.com", name="New", city="Rome"),
           signup(4, ""), signup(5, "ana@example.com ", name="Other")]
    folder = write_club(spark, users=[user(1, email="ana@example.com", city="Oslo"), user(4)], request_log=log)
    assert outcomes(loads.upsert_users(spark, folder), "id", "action") == {1: "updated", 5: "inserted", 6: "inserted"}
    rows = {r["id"]: (r["email"], r["name"], r["city"], r["role"]) for r in written(spark, "upsert_users", "users").collect()}
    assert rows == {1: ("ana@example.com", "Ana B", None, "non_member"), 4: ("user4@example.com", "User 4", None, "member"),
                    5: ("New@example.com", "New", "Rome", "non_member"), 6: ("ana@example.com ", "Other", None, "non_member")}


def test_new_classes_equal_a_one_at_a_time_model(spark):
    draw = random.Random(5)
    base = dt.datetime(2025, 1, 10)
    asked = [(draw.choice([9, 9, 6]), draw.random() < 0.15, base + dt.timedelta(minutes=20 * draw.randrange(150))) for _ in range(400)]
    asked += [(9, False, base + dt.timedelta(days=5, minutes=40 * i)) for i in range(300)]
    asked += [(9, False, base + dt.timedelta(days=5)) for _ in range(300)]  # retries
    stored = base + dt.timedelta(hours=7)
    log, taken, expected = [], {9: [stored], 6: []}, {}
    for i, (trainer, by_admin, start) in enumerate(asked):
        body = {"class_name": "Row", "schedule_time": start.strftime("%Y-%m-%dT%H:%M"), "capacity": 5, "trainer_id": trainer}
        log.append(command(i, C.ADMIN_CLASS if by_admin else C.TRAINER_CLASS, 8 if by_admin else trainer, "/x", body, i // 3))
        free = by_admin or all(abs(start - t) >= dt.timedelta(hours=1) for t in taken[trainer])
        expected[i] = "created" if free else "conflict"
        if free:
            taken[trainer].append(start)
    folder = write_club(spark, users=[user(6, "trainer"), user(8, "admin"), user(9, "trainer")], classes=[_class(1, 9, stored)], request_log=log)
    assert outcomes(jobs.schedule_classes(spark, folder)) == expected
    assert written(spark, "schedule_classes", "classes").count() == 1 + list(expected.values()).count("created")
