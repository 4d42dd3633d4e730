"""The club's tables in one place, changed by one command after the other.

Faults that a command shows by itself are taken from the parsed commands; everything that
depends on the tables is decided here with plain loops over whole tables.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter
from functools import cache


@cache
def key(email: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", email) if not unicodedata.combining(c)).lower()


def highest_ids(tables: dict[str, dict[int, dict]]) -> Counter:
    return Counter({name: max(rows, default=0) for name, rows in tables.items()})


def one_at_a_time(commands: list, said: dict[int, dict], tables: dict[str, dict[int, dict]], highest: Counter | None = None) -> dict[int, str]:
    """Outcomes by request; ``tables`` (rows of texts by id) are changed in place."""
    highest = highest_ids(tables) if highest is None else highest
    users, terms, cards, payments, classes, bookings, visits, reports = (tables[n] for n in (
        "users", "memberships", "payment_methods", "payments", "classes", "class_bookings", "attendance", "equipment_reports"))

    def add(table: str, /, **row) -> int:
        highest[table] += 1
        tables[table][highest[table]] = {k: v for k, v in row.items() if v is not None} | {"id": str(highest[table])}
        return highest[table]

    def of(rows: dict, column: str, value) -> list[int]:
        value = str(value)
        return [i for i, r in rows.items() if r.get(column) == value]

    def drop(rows: dict, ids: list[int]) -> None:
        for i in ids:
            del rows[i]

    def decide(c, v) -> str | None:
        route, me, it = c["route"], c["user_id"], c["target"]
        now = str(c["ts"]).rstrip("0") if c["ts"].microsecond else str(c["ts"])
        day = now[:10]
        if route.endswith("/login"):
            for u in users.values():
                if "email" in v and not c["malformed"] and key(u["email"]) == key(v["email"]) and u.get("role") == "member" and u.get("membership_expiry", "z") < now:
                    u["role"] = "non_member"
            return None
        if route.endswith("/register"):
            if c["problem"]:
                return c["problem"]
            if any(key(u["email"]) == key(v["email"]) for u in users.values()):
                return "email_taken"
            if c["late"]:
                return "name_missing"
            end = v.get("end")
            new = add("users", role="member" if end else "non_member", membership_expiry=f"{end} 00:00:00" if end else None, created_at=now,
                      **{k: v.get(k) for k in ("name", "email", "dob", "address", "city", "state", "zipcode", "auto_payment")})
            card = add("payment_methods", user_id=str(new), card_last4=v.get("card_last4"), exp=v.get("exp"), card_holder_name=v.get("card_holder_name"),
                       saved="true") if "card" in v else None
            if end:
                add("memberships", member_id=str(new), start_date=day, expiry_date=end, status="active")
                add("payments", user_id=str(new), amount=v["price"], status="Completed", transaction_date=now, payment_method_id=card and str(card),
                    membership_duration=v["months"], membership_expiry=end)
            return "registered"
        if c["malformed"]:
            return "malformed"
        if route == "POST /api/memberships":
            if c["problem"] or c["named"] not in users:
                return c["problem"] or "unknown_user"
            if any(terms[i]["expiry_date"] > day for i in of(terms, "member_id", c["named"])):
                return "has_membership"
            if not c["late"]:
                add("memberships", member_id=str(c["named"]), start_date=day, expiry_date=v["end"], type=v.get("type"), duration=v["duration"], price=v["price"])
            return c["late"] or "created"
        if me not in users:
            return "unauthenticated"
        role = users[me].get("role")
        if "/admin/" in route or route in ("PUT /api/users/<id>/role", "DELETE /api/memberships/<id>"):
            if role != "admin":
                return "forbidden"
        if route in ("POST /api/classes", "PUT /api/classes/<id>", "DELETE /api/classes/<id>") and role != "trainer":
            return "forbidden"
        if route == "POST /api/report" and role not in ("member", "admin"):
            return "forbidden"
        if c["problem"]:
            return c["problem"]
        if route.endswith("/role"):
            if it not in users:
                return "unknown_user"
            users[it]["role"] = v["role"]
            return "changed"
        if route in ("DELETE /api/admin/users/<id>", "DELETE /api/admin/employees/<id>"):
            theirs = users.get(it, {}).get("role")
            if theirs is None or (theirs in ("member", "non_member")) != ("users" in route):
                return "not_found"
            if any(of(rows, column, it) for rows, column in ((visits, "member_id"), (bookings, "member_id"), (terms, "member_id"), (cards, "user_id"),
                                                             (payments, "user_id"), (classes, "trainer_id"))):
                return "blocked"
            del users[it]
            return "deleted"
        if route.endswith("/purchase"):
            if "card" in v and int(v["card"]) not in cards:
                return "bad_card"
            add("payments", user_id=str(me), amount=v["price"], status="Completed", transaction_date=now, payment_method_id=v.get("card"),
                membership_duration=v["months"], membership_expiry=v["end"])
            add("memberships", member_id=str(me), start_date=day, expiry_date=v["end"], status="active")
            users[me] |= {"role": "member", "auto_payment": "true", "membership_expiry": v["expiry"]}
            return "purchased"
        if route == "POST /api/payments":
            add("payments", user_id=str(me), amount=v["price"], status="Completed", transaction_date=now)
            users[me] |= {"role": "member", "auto_payment": "true"}
            return "recorded"
        if route.endswith("/payment-methods"):
            add("payment_methods", user_id=str(me), saved="true", **v)
            return "saved"
        if route == "DELETE /api/payment-methods/<id>":
            if it not in cards or cards[it].get("user_id") != str(me):
                return "not_found"
            if of(payments, "payment_method_id", it):
                return "in_use"
            del cards[it]
            return "deleted"
        if route == "POST /api/memberships/cancel":
            if of(classes, "trainer_id", me) or any(p["user_id"] != str(me) for i in of(cards, "user_id", me) for p in payments.values()
                                                    if p.get("payment_method_id") == str(i)):
                return "blocked"
            for rows, column in ((bookings, "member_id"), (visits, "member_id"), (payments, "user_id"), (cards, "user_id"), (terms, "member_id")):
                drop(rows, of(rows, column, me))
            del users[me]
            return "erased"
        if "/memberships/<id>" in route:
            if it not in terms:
                return "not_found"
            if route.startswith("DELETE"):
                del terms[it]
                return "deleted"
            terms[it]["status"] = v["status"]
            if v["status"] != "active" and int(terms[it]["member_id"]) in users:
                users[int(terms[it]["member_id"])]["role"] = "non_member"
            return "updated"
        if route.endswith("/book") or "/cancel" in route:
            mine = [i for i in of(bookings, "class_id", it) if bookings[i]["member_id"] == str(me)]
            if route.endswith("/book"):
                if mine or it not in classes:
                    return "already_booked" if mine else "class_not_found"
                if "capacity" not in classes[it] or len(of(bookings, "class_id", it)) >= int(classes[it]["capacity"]):
                    return "class_full"
                add("class_bookings", member_id=str(me), class_id=str(it), booking_date=now)
                return "booked"
            if not mine:
                return "no_booking"
            if it in classes and "schedule_time" in classes[it] and classes[it]["schedule_time"] <= now:
                return "class_started"
            drop(bookings, mine)
            return "cancelled"
        if route in ("POST /api/classes", "POST /api/admin/classes"):
            start = dt.datetime.fromisoformat(v["schedule_time"])
            if "admin" not in route and any(abs(dt.datetime.fromisoformat(classes[i]["schedule_time"]) - start) < dt.timedelta(hours=1)
                                            for i in of(classes, "trainer_id", me) if "schedule_time" in classes[i]):
                return "conflict"
            add("classes", created_at=now, **v)
            return "created"
        if "/classes/<id>" in route:
            if it not in classes or classes[it].get("trainer_id") != str(me):
                return "not_owner"
            if "schedule_time" not in classes[it] or classes[it]["schedule_time"] <= now:
                return "started"
            if route.startswith("DELETE"):
                del classes[it]
                drop(bookings, of(bookings, "class_id", it))
                return "deleted"
            if c["late"]:
                return c["late"]
            classes[it] |= {k: x for k, x in v.items() if k != "renames"}
            return "updated"
        if "/attendance/" in route:
            open_ = [i for i in of(visits, "member_id", me) if "check_out_time" not in visits[i]]
            if route.endswith("in"):
                if open_:
                    return "already_checked_in"
                add("attendance", member_id=str(me), check_in_time=now)
                return "checked_in"
            if not open_:
                return "not_checked_in"
            visits[max(open_, key=lambda i: (visits[i].get("check_in_time", ""), i))]["check_out_time"] = now
            return "checked_out"
        add("equipment_reports", user_id=str(me), reported_at=now, **v)
        return "filed"

    return {c["request_id"]: decide(c, said[c["request_id"]]) for c in sorted(commands, key=lambda c: (c["ts"], c["request_id"]))}
