"""Command jobs on small hand-made logs: each expected outcome follows from applying the
commands one at a time. All users, classes and commands here are made up for the test."""

from __future__ import annotations

import datetime as dt
import decimal

from tests.builders import command, outcomes, user, write_club
from turnstile.plans import commands as jobs
from turnstile.sources import commands as C

BOOK = C.BOOK
CANCEL = C.CANCEL_ROUTES[0]


def _class(cid, capacity=1, trainer=9, when=dt.datetime(2024, 12, 20, 10, 0), name="Spin"):
    return {"id": cid, "class_name": name, "trainer_id": trainer, "schedule_time": when, "capacity": capacity,
            "created_at": dt.datetime(2024, 11, 1)}


def test_booking_admits_while_seats_remain(spark):
    folder = write_club(
        spark, users=[user(1), user(2), user(9, "trainer")], classes=[_class(5, capacity=1), _class(6, capacity=None)],
        request_log=[command(1, BOOK, 1, "/api/classes/5/book", {}, 0), command(2, BOOK, 1, "/api/classes/5/book", {}, 1),
                     command(3, BOOK, 2, "/api/classes/5/book", {}, 2), command(4, BOOK, 2, "/api/classes/5/book", {}, 3),
                     command(5, BOOK, 77, "/api/classes/5/book", {}, 4), command(6, BOOK, 1, "/api/classes/99/book", {}, 5),
                     command(7, BOOK, 1, "/api/classes/6/book", {}, 6),
                     command(7, BOOK, 1, "/api/classes/6/book", {}, 6)])
    got = outcomes(jobs.book_classes(spark, folder))
    assert got == {1: "booked", 2: "already_booked", 3: "class_full", 4: "class_full", 5: "unauthenticated",
                   6: "class_not_found", 7: "class_full"}


def test_refusals_are_counted_per_class(spark):
    folder = write_club(
        spark, users=[user(1), user(2), user(3)], classes=[_class(5, capacity=1), _class(6, capacity=2)],
        request_log=[command(1, BOOK, 1, "/api/classes/5/book", {}, 0), command(2, BOOK, 2, "/api/classes/5/book", {}, 1),
                     command(3, BOOK, 2, "/api/classes/5/book", {}, 2), command(4, BOOK, 3, "/api/classes/5/book", {}, 3),
                     command(5, BOOK, 1, "/api/classes/6/book", {}, 4)])
    rows = {r["class_id"]: (r["refused_requests"], r["refused_members"])
            for r in jobs.refused_bookings_by_class(spark, folder).collect()}
    assert rows == {5: (3, 2)}


def test_cancellation_removes_every_row_of_the_pair(spark):
    bookings = [{"id": 1, "member_id": 1, "class_id": 5, "booking_date": dt.datetime(2024, 11, 1)},
                {"id": 2, "member_id": 1, "class_id": 5, "booking_date": dt.datetime(2024, 11, 2)},
                {"id": 3, "member_id": 2, "class_id": 6, "booking_date": dt.datetime(2024, 11, 2)}]
    folder = write_club(
        spark, users=[user(1), user(2), user(9, "trainer")],
        classes=[_class(5), _class(6, when=dt.datetime(2024, 11, 30, 10))], class_bookings=bookings,
        request_log=[command(1, CANCEL, 1, "/api/classes/5/cancel", {}, 0),
                     command(2, CANCEL, 1, "/api/classes/5/cancel", {}, 1),
                     command(3, CANCEL, 2, "/api/classes/6/cancel", {}, 2)])
    df = jobs.cancel_bookings(spark, folder)
    assert outcomes(df) == {1: "cancelled", 2: "no_booking", 3: "class_started"}
    assert outcomes(df, col="removed") == {1: 2, 2: 0, 3: 0}


def test_visits_pair_in_and_out_in_order(spark):
    ins, outs = C.CHECK_IN, C.CHECK_OUT
    kinds = [outs, ins, ins, outs, outs]
    log = [command(i + 1, k, 1, "/api/attendance/x", {}, i) for i, k in enumerate(kinds)]
    folder = write_club(spark, users=[user(1)], request_log=log)
    assert outcomes(jobs.build_visits(spark, folder)) == {
        1: "not_checked_in", 2: "checked_in", 3: "already_checked_in", 4: "checked_out", 5: "not_checked_in"}


def test_an_old_open_visit_blocks_check_in_until_closed(spark):
    stored = [{"id": 1, "member_id": 1, "check_in_time": dt.datetime(2024, 11, 1, 8), "check_out_time": None},
              {"id": 2, "member_id": 1, "check_in_time": dt.datetime(2024, 11, 5, 8),
               "check_out_time": dt.datetime(2024, 11, 5, 9)}]
    log = [command(1, C.CHECK_IN, 1, "/api/attendance/check-in", {}, 0),
           command(2, C.CHECK_OUT, 1, "/api/attendance/check-out", {}, 1),
           command(3, C.CHECK_IN, 1, "/api/attendance/check-in", {}, 2)]
    folder = write_club(spark, users=[user(1)], attendance=stored, request_log=log)
    assert outcomes(jobs.build_visits(spark, folder)) == {1: "already_checked_in", 2: "checked_out", 3: "checked_in"}


def test_trainer_conflicts_follow_accepted_classes(spark):
    def body(t):
        return {"class_name": "Row", "schedule_time": t, "capacity": 10}

    log = [command(1, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10T10:00:00"), 0),
           command(2, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10T10:40:00"), 1),
           command(3, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10T11:20:00"), 2),
           command(4, C.TRAINER_CLASS, 1, "/api/classes", body("2025-01-10T11:20:00"), 3),
           command(5, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10 25:00"), 4),
           command(6, C.ADMIN_CLASS, 8, "/api/admin/classes", {**body("2025-01-10T12:00"), "trainer_id": 9}, 5),
           command(7, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10T12:59:59"), 6),
           command(8, C.TRAINER_CLASS, 9, "/api/classes", body("2025-01-10T13:00:00"), 7)]
    folder = write_club(spark, users=[user(1), user(8, "admin"), user(9, "trainer")], request_log=log)
    assert outcomes(jobs.schedule_classes(spark, folder)) == {
        1: "created", 2: "conflict", 3: "created", 4: "forbidden", 5: "invalid", 6: "created", 7: "conflict",
        8: "created"}


def test_patches_stop_once_the_class_has_started(spark):
    route = C.PATCH_CLASS
    log = [command(1, route, 9, "/api/classes/5", {"capacity": 30}, 0),
           command(2, route, 9, "/api/classes/5", {"schedule_time": "2024-12-01T09:30:00"}, 1),
           command(3, route, 9, "/api/classes/5", {"class_name": "Late"}, 40),
           command(4, route, 9, "/api/classes/5", {"trainer_id": 3}, 41),
           command(5, route, 7, "/api/classes/5", {"capacity": 3}, 42)]
    folder = write_club(spark, users=[user(7, "trainer"), user(9, "trainer")], classes=[_class(5)], request_log=log)
    df = jobs.patch_classes(spark, folder)
    assert outcomes(df) == {1: "updated", 2: "updated", 3: "started", 4: "no_fields", 5: "not_owner"}
    assert outcomes(df, col="capacity")[2] == 30


def test_sign_up_emails_ignore_case_and_plans_default_to_monthly(spark):
    ok = {"name": "Made Up", "password": "Secret123"}
    log = [command(1, C.REGISTER, None, "/api/auth/register", {**ok, "email": "A@example.com"}, 0),
           command(2, C.REGISTER, None, "/api/auth/register", {**ok, "email": "a@example.com"}, 1),
           command(3, C.REGISTER, None, "/api/auth/register", {**ok, "email": "b@example.com",
                                                               "membership_type": "gold"}, 2),
           command(4, C.REGISTER, None, "/api/auth/register", {"email": "c@example.com", "password": "Secret123"}, 3),
           command(5, C.REGISTER, None, "/api/auth/register", '{"email": "d@exa', 4),
           command(6, C.REGISTER, None, "/api/auth/register", {**ok, "email": " e@example.com"}, 5)]
    folder = write_club(spark, users=[user(1)], request_log=log)
    df = jobs.register_users(spark, folder)
    assert outcomes(df) == {1: "registered", 2: "email_taken", 3: "registered", 4: "name_missing",
                            5: "malformed", 6: "invalid_email"}
    assert str(outcomes(df, col="amount")[3]) == "30.00"


def test_annual_purchase_on_leap_day_ends_on_february_28(spark):
    route = C.PURCHASE
    log = [command(1, route, 1, "/api/memberships/purchase", {"membership_type": "annual"},
                   ts=dt.datetime(2024, 2, 29, 10)),
           command(2, route, 1, "/api/memberships/purchase", {"membership_type": "monthly"},
                   ts=dt.datetime(2024, 1, 31, 10)),
           command(3, route, 1, "/api/memberships/purchase", {"membership_type": "gold"}, 0),
           command(4, route, 1, "/api/memberships/purchase", {"membership_type": "student", "payment_method_id": 99}, 1)]
    types = [{"id": 1, "name": "monthly", "price": "30.00", "duration": 1, "description": "m"},
             {"id": 2, "name": "annual", "price": "300.00", "duration": 12, "description": "a"},
             {"id": 3, "name": "student", "price": "20.00", "duration": 1, "description": "s"}]
    types = [{**t, "price": decimal.Decimal(t["price"])} for t in types]
    folder = write_club(spark, users=[user(1)], membership_types=types, request_log=log)
    df = jobs.purchase_memberships(spark, folder)
    assert outcomes(df) == {1: "purchased", 2: "purchased", 3: "unknown_plan", 4: "bad_card"}
    exp = outcomes(df, col="expiry")
    assert exp[1] == dt.datetime(2025, 2, 28, 10) and exp[2] == dt.datetime(2024, 3, 1, 10)


def test_card_expiry_forms(spark):
    card = {"card_number": "4000000000000002", "cvv": "123", "card_holder_name": "MADE UP"}
    exps = ["02/24", "12/2030", "13/25", "00/25", "1225", "2027-05-31"]
    log = [command(i + 1, C.CARD, 1, "/api/payment-methods", {**card, "exp": e}, i) for i, e in enumerate(exps)]
    log.append(command(9, C.CARD, 1, "/api/payment-methods", {"card_number": "1", "exp": "01/30", "cvv": ""}, 9))
    folder = write_club(spark, users=[user(1)], request_log=log)
    df = jobs.normalize_cards(spark, folder)
    assert outcomes(df) == {1: "saved", 2: "saved", 3: "invalid_exp", 4: "invalid_exp", 5: "invalid_exp",
                            6: "saved", 9: "missing_fields"}
    exp = outcomes(df, col="exp")
    assert exp[1] == dt.date(2024, 2, 29) and exp[2] == dt.date(2030, 12, 31) and exp[6] == dt.date(2027, 5, 31)
    assert outcomes(df, col="card_last4")[1] == "0002"


def test_an_admin_who_demotes_themselves_loses_the_right(spark):
    routes = C.ROLE_ROUTES
    log = [command(1, routes[0], 8, "/api/admin/users/8/role", {"role": "member"}, 0),
           command(2, routes[0], 8, "/api/admin/users/1/role", {"role": "trainer"}, 1),
           command(3, routes[1], 7, "/api/admin/employees/1/role", {"role": "boss"}, 2),
           command(4, routes[1], 7, "/api/admin/employees/50/role", {"role": "admin"}, 3)]
    folder = write_club(spark, users=[user(1), user(7, "admin"), user(8, "admin")], request_log=log)
    df = jobs.change_roles(spark, folder)
    assert outcomes(df) == {1: "changed", 2: "forbidden", 3: "invalid_role", 4: "unknown_user"}
    assert outcomes(df, col="old_role")[1] == "admin"


def test_custom_terms_wait_for_the_current_one_to_end(spark):
    def body(d):
        return {"user_id": 1, "type": "corporate", "duration": d, "price": "99.50"}

    log = [command(1, C.CUSTOM_MEMBERSHIP, 8, "/api/memberships", body(10), ts=dt.datetime(2024, 12, 1)),
           command(2, C.CUSTOM_MEMBERSHIP, 8, "/api/memberships", body(10), ts=dt.datetime(2024, 12, 5)),
           command(3, C.CUSTOM_MEMBERSHIP, 8, "/api/memberships", body(10), ts=dt.datetime(2024, 12, 11)),
           command(4, C.CUSTOM_MEMBERSHIP, 8, "/api/memberships", body("ten"), ts=dt.datetime(2024, 12, 30)),
           command(5, C.CUSTOM_MEMBERSHIP, 8, "/api/memberships", {"user_id": 1}, ts=dt.datetime(2024, 12, 30))]
    folder = write_club(spark, users=[user(1), user(8, "admin")], request_log=log)
    df = jobs.create_custom_memberships(spark, folder)
    assert outcomes(df) == {1: "created", 2: "has_membership", 3: "created", 4: "invalid", 5: "missing_fields"}
    assert outcomes(df, col="expiry_date")[3] == dt.date(2024, 12, 21)
