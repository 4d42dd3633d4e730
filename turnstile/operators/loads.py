"""Idempotent loads: add what is missing, never touch what exists.

Each load computes candidate rows, removes those that already exist with an anti join,
and returns only the rows to add; running it again on the resulting tables adds
nothing. New ids continue above the largest stored id, in a stated order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ordering import minute_bucket, rank_in_order
from turnstile.functions.text import fold_key
from turnstile.functions.time import DEFAULT_AS_OF, as_datetime, date_lit, day_range, ts_lit
from turnstile.sources import commands as C


def max_id(table: DataFrame) -> Column:
    """The largest stored id (0 for an empty table), as a scalar subquery."""
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0)).cast("long")


def with_new_ids(rows: DataFrame, table: DataFrame, order: list[Column], bucket: Column) -> DataFrame:
    """Give ``rows`` ids ``max(table.id) + 1, + 2, ...`` in ``order`` (contiguous, rising).

    The rank is computed per ordered bucket plus the counts of earlier buckets, so no
    single task numbers every row.
    """
    ranked = rank_in_order(rows, [], order, bucket, "_new_rank")
    return ranked.withColumn("id", max_id(table) + F.col("_new_rank")).drop("_new_rank")


def members(users: DataFrame) -> DataFrame:
    """Users whose role is exactly 'member'."""
    return users.where(F.col("role") == "member")


# ---------------------------------------------------------------- equipment reports from commands

def new_equipment_reports(equipment_reports: DataFrame, request_log: DataFrame) -> DataFrame:
    """Reports filed through the API, with fresh ids above every stored one.

    Every distinct report command whose body is a JSON object becomes a row, ranked by
    (ts, request_id); reported_at defaults to the command's time.
    """
    cmds = C.with_body(C.distinct_commands(request_log, [C.REPORT]), null_is_empty=False)
    rows = cmds.where(F.col(C.IS_OBJECT)).select(
        "request_id", "ts", "user_id",
        C.str_field("equipment_name").alias("equipment_name"),
        C.str_field("issue_description").alias("issue_description"))
    rows = with_new_ids(rows, equipment_reports, [F.col("ts"), F.col("request_id")], minute_bucket("ts"))
    return rows.withColumn("reported_at", F.col("ts"))


# ---------------------------------------------------------------- demo visits

def backfill_attendance(users: DataFrame, attendance: DataFrame, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Two-hour demo visits for each member on the ``days`` days up to ``as_of``, skipping busy days.

    Candidate ``d`` (0 to days-1) starts at ``as_of - d days - 8 hours``; it is added
    only if the member has no visit checked in on that candidate's date.
    """
    now = as_datetime(as_of)
    starts = [now - _dt.timedelta(days=d, hours=8) for d in range(days)]
    cand = members(users).select(F.col("id").alias("member_id"),
                                 F.explode(F.array(*[ts_lit(s) for s in starts])).alias("check_in_time"))
    cand = cand.select("member_id", "check_in_time",
                       (F.col("check_in_time") + F.expr("INTERVAL 2 HOURS")).alias("check_out_time"),
                       F.to_date("check_in_time").alias("day"))
    lo, hi = min(starts).date(), max(starts).date()
    busy = (attendance.where(day_range("check_in_time", lo, hi))
            .select("member_id", F.to_date("check_in_time").alias("day")).distinct())
    return cand.join(busy, ["member_id", "day"], "left_anti").drop("day")


# ---------------------------------------------------------------- daily charge

def charge_once_per_day(users: DataFrame, payment_methods: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF,
                        amount: str = "50.00", months: int = 12, term_end=_dt.date(2024, 12, 31)) -> DataFrame:
    """A Completed charge on every stored card of each member with no payment on the day of ``as_of``.

    Every card a member owns is charged, saved or not; a member without a card is not
    charged. Payments of any status that day count as already charged.
    """
    now = as_datetime(as_of)
    paid_today = payments.where(day_range("transaction_date", now.date(), now.date())).select("user_id").distinct()
    m = members(users).select(F.col("id").alias("user_id")).join(paid_today, "user_id", "left_anti")
    cards = payment_methods.select("user_id", F.col("id").alias("payment_method_id"))
    return m.join(cards, "user_id").select(
        "user_id", "payment_method_id", F.lit(amount).cast("decimal(10,2)").alias("amount"),
        F.lit("Completed").alias("status"), ts_lit(now).alias("transaction_date"),
        F.lit(months).cast("int").alias("membership_duration"), date_lit(term_end).alias("membership_expiry"))


# ---------------------------------------------------------------- member defaults

def ensure_member_defaults(users: DataFrame, memberships: DataFrame, payment_methods: DataFrame,
                           as_of=DEFAULT_AS_OF, term_end=_dt.date(2024, 12, 31)) -> tuple[DataFrame, DataFrame]:
    """Default rows for members lacking them: (new memberships, new cards).

    A member with no membership of any status gets an active one from the date of
    ``as_of``; a member with no card gets the placeholder saved card.
    """
    m = members(users).select(F.col("id").alias("member_id"))
    need_m = m.join(memberships.select("member_id"), "member_id", "left_anti")
    new_m = need_m.select("member_id", F.lit(as_datetime(as_of).date()).alias("start_date"),
                          date_lit(term_end).alias("expiry_date"), F.lit("active").alias("status"))
    need_c = m.join(payment_methods.select(F.col("user_id").alias("member_id")), "member_id", "left_anti")
    new_c = need_c.select(F.col("member_id").alias("user_id"), F.lit("1111").alias("card_last4"),
                          date_lit("2025-12-31").alias("exp"), F.lit("Test User").alias("card_holder_name"),
                          F.lit(True).alias("saved"))
    return new_m, new_c


# ---------------------------------------------------------------- recurring schedule

# Daily class templates of the club: name and start time of day.
CLASS_TEMPLATES = (("Morning Yoga", "08:00"), ("Afternoon HIIT", "14:00"), ("Evening Cardio", "18:00"))


def recurring_schedule(classes: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                       trainer_id: int | None = None, capacity: int = 20,
                       templates=CLASS_TEMPLATES) -> DataFrame:
    """Daily classes from the templates for ``days`` days from the date of ``as_of``.

    A candidate is skipped when a stored class starts at the same time with an equal
    name (case and accents ignored), whoever teaches it. The default trainer is the
    smallest id among users with role 'trainer'.
    """
    first = as_datetime(as_of).date()
    last = first + _dt.timedelta(days=days - 1)
    spark = classes.sparkSession
    tmpl = spark.createDataFrame(list(templates), "class_name string, at string")
    dates = F.explode(F.sequence(date_lit(first), date_lit(last)))
    cand = tmpl.select("class_name", "at", dates.alias("d")).select(
        "class_name", F.to_timestamp_ntz(F.concat_ws(" ", F.col("d").cast("string"), F.col("at"))).alias("schedule_time"))
    trainer = (F.lit(trainer_id).cast("long") if trainer_id is not None else
               users.where(F.col("role") == "trainer").select(F.min("id")).scalar())
    stored = classes.where(day_range("schedule_time", first, last)).select(
        F.col("schedule_time").alias("st"), fold_key("class_name").alias("k"))
    fresh = cand.join(stored, (cand["schedule_time"] == stored["st"]) & (fold_key(cand["class_name"]) == stored["k"]),
                      "left_anti")
    return fresh.select("class_name", "schedule_time", trainer.alias("trainer_id"),
                        F.lit(capacity).cast("int").alias("capacity"))


# ---------------------------------------------------------------- sign-up upsert

def signup_records(request_log: DataFrame) -> DataFrame:
    """Sign-up commands as user records: the body's profile fields typed, or NULL when mistyped."""
    cmds = C.with_body(C.distinct_commands(request_log, [C.REGISTER]), null_is_empty=False)
    email = C.str_field("email")
    dob_text = C.str_field("dob")
    dob = F.when(dob_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(dob_text, "yyyy-MM-dd"))
    return cmds.where(F.col(C.IS_OBJECT) & email.isNotNull() & (email != "")).select(
        "request_id", "ts", email.alias("email"), C.str_field("name").alias("name"), dob.alias("dob"),
        C.str_field("address").alias("address"), C.str_field("city").alias("city"),
        C.str_field("state").alias("state"), C.str_field("zipcode").alias("zipcode"),
        C.bool_field("auto_payment").alias("auto_payment"))


def upsert_users(users: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` records into ``users`` by e-mail (case and accents ignored).

    The last record per e-mail by (ts, request_id) wins. It overwrites every matching
    user's columns except id, email and created_at, NULLs included; role becomes
    non_member and the expiry NULL. Unmatched winners are inserted with new ids in
    (ts, request_id) order. Returns (new users table, changes with ``action``).
    """
    fields = ["name", "dob", "address", "city", "state", "zipcode", "auto_payment"]
    win = (incoming.groupBy(fold_key("email").alias("k"))
           .agg(F.max_by(F.struct("request_id", "ts", "email", *fields), F.struct("ts", "request_id")).alias("w"))
           .select("k", "w.*"))
    stored = users.withColumn("k", fold_key("email"))
    matched_keys = stored.select("k").distinct()
    w = win.select("k", F.lit(True).alias("_match"), *[F.col(f).alias(f"w_{f}") for f in fields])
    hit = F.coalesce(F.col("_match"), F.lit(False))
    joined = stored.join(w, "k", "left")
    kept_or_new = [F.when(hit, F.col(f"w_{f}")).otherwise(F.col(f)).alias(f) for f in fields]
    new_rows = joined.select(
        "id", "email", F.when(hit, F.lit("non_member")).otherwise(F.col("role")).alias("role"),
        F.when(hit, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("membership_expiry")).alias("membership_expiry"),
        "created_at", *kept_or_new, hit.alias("_updated"))
    inserts = win.join(matched_keys, "k", "left_anti")
    inserts = with_new_ids(inserts, users, [F.col("ts"), F.col("request_id")], minute_bucket("ts"))
    inserted = inserts.select("id", "name", "email", F.lit("non_member").alias("role"), "dob", "address", "city",
                              "state", "zipcode", F.lit(None).cast("timestamp_ntz").alias("membership_expiry"),
                              "auto_payment", F.col("ts").alias("created_at"), F.lit(None).cast("boolean").alias("_updated"))
    table = new_rows.drop("_updated").unionByName(inserted.drop("_updated")).select(*users.columns)
    changes = (new_rows.where("_updated").select("id", "email", "name", "role", F.lit("updated").alias("action"))
               .unionByName(inserted.select("id", "email", "name", "role", F.lit("inserted").alias("action"))))
    return table, changes


# ---------------------------------------------------------------- expiry sweeps

def expire_members(users: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Demote members whose expiry is before ``as_of`` to non_member.

    Returns (new users table, demoted ids with their old expiry). NULL or equal expiries
    never lapse; memberships are not touched.
    """
    lapsed = (F.col("role") == "member") & (F.col("membership_expiry") < ts_lit(as_datetime(as_of)))
    table = users.withColumn("role", F.when(lapsed, F.lit("non_member")).otherwise(F.col("role")))
    return table, users.where(lapsed).select("id", "membership_expiry")


def login_expiry_sweep(users: DataFrame, request_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demote members at their first login (by ts, request_id) after their expiry.

    Logins are matched to users by e-mail ignoring case and accents; passwords are not
    checked. Returns (new users table, demotions with the login's time and id).
    """
    cmds = C.with_body(C.distinct_commands(request_log, [C.LOGIN]), null_is_empty=False)
    logins = cmds.where(F.col(C.IS_OBJECT) & C.str_field("email").isNotNull()).select(
        "request_id", "ts", fold_key(C.str_field("email")).alias("k"))
    due = users.where((F.col("role") == "member") & F.col("membership_expiry").isNotNull()).select(
        "id", "membership_expiry", fold_key("email").alias("k"))
    hits = due.join(logins, "k").where(F.col("ts") > F.col("membership_expiry"))
    first = (hits.groupBy("id", "membership_expiry")
             .agg(F.min(F.struct("ts", "request_id")).alias("f"))
             .select("id", "membership_expiry", F.col("f.ts").alias("demoted_at"), F.col("f.request_id").alias("request_id")))
    table = (users.join(first.select("id", F.lit(True).alias("_demote")), "id", "left")
             .withColumn("role", F.when(F.col("_demote"), F.lit("non_member")).otherwise(F.col("role")))
             .drop("_demote"))
    return table, first


# Reference SQL (DuckDB, over views named after the tables) for the default parameters.
# E-mail and class-name matching ignores case and accents; DuckDB's lower(strip_accents())
# stands in for the collation.
EXPIRE_MEMBERS_SQL = """
SELECT id, membership_expiry FROM users
WHERE role = 'member' AND membership_expiry < TIMESTAMP '2024-11-20 12:00:00'
"""

BACKFILL_ATTENDANCE_SQL = """
WITH c AS (SELECT u.id AS member_id, TIMESTAMP '2024-11-20 04:00:00' - to_days(CAST(t.d AS INTEGER)) AS check_in_time
           FROM users u, range(5) t(d) WHERE u.role = 'member')
SELECT member_id, check_in_time, check_in_time + INTERVAL 2 HOUR AS check_out_time FROM c
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.member_id = c.member_id
                  AND CAST(a.check_in_time AS DATE) = CAST(c.check_in_time AS DATE))
"""

CHARGE_ONCE_PER_DAY_SQL = """
SELECT u.id AS user_id, pm.id AS payment_method_id, CAST(50.00 AS DECIMAL(10,2)) AS amount, 'Completed' AS status
FROM users u JOIN payment_methods pm ON pm.user_id = u.id
WHERE u.role = 'member'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.user_id = u.id AND CAST(p.transaction_date AS DATE) = DATE '2024-11-20')
"""

ENSURE_MEMBER_DEFAULTS_SQL = """
SELECT u.id AS member_id, 'memberships' AS table_name FROM users u
WHERE u.role = 'member' AND NOT EXISTS (SELECT 1 FROM memberships m WHERE m.member_id = u.id)
UNION ALL
SELECT u.id AS member_id, 'payment_methods' AS table_name FROM users u
WHERE u.role = 'member' AND NOT EXISTS (SELECT 1 FROM payment_methods p WHERE p.user_id = u.id)
"""

RECURRING_SCHEDULE_SQL = """
WITH t(class_name, offset_time) AS (VALUES ('Morning Yoga', INTERVAL 8 HOUR), ('Afternoon HIIT', INTERVAL 14 HOUR),
                                  ('Evening Cardio', INTERVAL 18 HOUR)),
d AS (SELECT CAST(x AS TIMESTAMP) AS d FROM generate_series(DATE '2024-11-20', DATE '2024-12-19', INTERVAL 1 DAY) g(x)),
c AS (SELECT t.class_name, d.d + t.offset_time AS schedule_time FROM t, d)
SELECT c.class_name, c.schedule_time, (SELECT min(id) FROM users WHERE role = 'trainer') AS trainer_id,
       CAST(20 AS INTEGER) AS capacity
FROM c WHERE NOT EXISTS (SELECT 1 FROM classes s WHERE s.schedule_time = c.schedule_time
                         AND lower(strip_accents(s.class_name)) = lower(strip_accents(c.class_name)))
"""

APPEND_WITH_NEW_IDS_SQL = """
WITH c AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE route = 'POST /api/report'),
o AS (SELECT * FROM c WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id, (SELECT coalesce(max(id), 0) FROM equipment_reports) + row_number() OVER (ORDER BY ts, request_id) AS id,
       user_id, ts AS reported_at
FROM o
"""

LOGIN_EXPIRY_SWEEP_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE route = 'POST /api/auth/login'),
e AS (SELECT request_id, ts, json_extract_string(body, '$.email') AS email FROM l
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.email') = 'VARCHAR'),
h AS (SELECT u.id, u.membership_expiry, e.ts, e.request_id,
             row_number() OVER (PARTITION BY u.id ORDER BY e.ts, e.request_id) AS r
      FROM users u JOIN e ON lower(strip_accents(u.email)) = lower(strip_accents(e.email))
      WHERE u.role = 'member' AND u.membership_expiry IS NOT NULL AND e.ts > u.membership_expiry)
SELECT id, membership_expiry, ts AS demoted_at, request_id FROM h WHERE r = 1
"""

EXPORT_REPORT_JSON_SQL = """
SELECT p.id, p.user_id, CAST(p.amount AS DOUBLE) AS amount, p.status,
       strftime(p.transaction_date, '%Y-%m-%d') AS transaction_date, c.card_last4, c.card_holder_name
FROM payments p LEFT JOIN payment_methods c ON c.id = p.payment_method_id
"""


def _load_report_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows_duplicate,
       count(*) FILTER (WHERE id IS NULL OR v > 1) AS rows_quarantined,
       count(*) FILTER (WHERE id IS NOT NULL AND v = 1) AS rows_kept
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS v FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL))"""


CLUB_TABLES_LOAD_SQL = "\nUNION ALL".join(_load_report_sql(n) for n in (
    "users", "membership_types", "memberships", "payment_methods", "payments", "classes", "class_bookings",
    "attendance", "equipment_reports"))
