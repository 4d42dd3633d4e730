"""Ready-to-run loads and exports: each reads the club tables of a folder, writes its
new snapshots or documents into a fresh run folder under the session's output folder
(see ``turnstile.session``), and returns its result read back from the written files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators import billing, ingest, loads, overview, renewals
from turnstile.session import new_run_dir
from turnstile.sources.schemas import CLUB_TABLES
from turnstile.functions.time import DEFAULT_AS_OF, ts_lit
from turnstile.sources.snapshots import write_json_lines, write_parquet, write_snapshot, write_snapshots
from turnstile.sources.tables import Club, conform


def _append(run: str, name: str, stored: DataFrame, added: DataFrame) -> DataFrame:
    """Write the new snapshot of ``name``: the stored rows plus ``added``."""
    return write_snapshot(stored.unionByName(conform(added, name)), run, name)


def append_with_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append equipment reports filed through the API, with fresh contiguous ids."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "append_with_new_ids")
    added = write_parquet(loads.new_equipment_reports(c.equipment_reports, c.request_log), f"{run}/added")
    _append(run, "equipment_reports", c.equipment_reports, added)
    return added.select("request_id", "id", "user_id", "reported_at")


def backfill_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Add the demo visits members lack, with new ids by (member, check-in)."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "backfill_attendance")
    visits = loads.backfill_attendance(c.users, c.attendance)
    visits = loads.with_new_ids(visits, c.attendance, [F.col("member_id"), F.col("check_in_time")],
                                F.floor(F.col("member_id") / F.lit(1 << 12)))
    added = write_parquet(visits, f"{run}/added")
    _append(run, "attendance", c.attendance, added)
    return added.select("member_id", "check_in_time", "check_out_time")


def charge_once_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Charge members with no payment today once per stored card."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "charge_once_per_day")
    charges = loads.charge_once_per_day(c.users, c.payment_methods, c.payments)
    charges = loads.with_new_ids(charges, c.payments, [F.col("payment_method_id")],
                                 F.floor(F.col("payment_method_id") / F.lit(1 << 12)))
    added = write_parquet(charges, f"{run}/added")
    _append(run, "payments", c.payments, added)
    return added.select("user_id", "payment_method_id", "amount", "status")


def ensure_member_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Give members without a membership or card the default ones."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "ensure_member_defaults")
    new_m, new_c = loads.ensure_member_defaults(c.users, c.memberships, c.payment_methods)
    bucket = F.floor(F.col("member_id") / F.lit(1 << 12))
    new_m = write_parquet(loads.with_new_ids(new_m, c.memberships, [F.col("member_id")], bucket), f"{run}/added_m")
    new_c = write_parquet(loads.with_new_ids(new_c.withColumnRenamed("user_id", "member_id"), c.payment_methods,
                                             [F.col("member_id")], bucket).withColumnRenamed("member_id", "user_id"),
                          f"{run}/added_c")
    _append(run, "memberships", c.memberships, new_m)
    _append(run, "payment_methods", c.payment_methods, new_c)
    return (new_m.select("member_id", F.lit("memberships").alias("table_name"))
            .unionByName(new_c.select(F.col("user_id").alias("member_id"), F.lit("payment_methods").alias("table_name"))))


def recurring_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Add the template classes of the next 30 days that do not exist yet."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "recurring_schedule")
    fresh = loads.recurring_schedule(c.classes, c.users)
    fresh = loads.with_new_ids(fresh, c.classes, [F.col("schedule_time"), F.col("class_name")],
                               F.to_date("schedule_time"))
    added = write_parquet(fresh.withColumn("created_at", ts_lit(DEFAULT_AS_OF)), f"{run}/added")
    _append(run, "classes", c.classes, added)
    return added.select("class_name", "schedule_time", "trainer_id", "capacity")


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert sign-up records into users by e-mail."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "upsert_users")
    table, changes = loads.upsert_users(c.users, loads.signup_records(c.request_log))
    written = write_snapshot(table, run, "users")
    changed = changes.select("id", "action").join(written.select("id", "email", "name", "role"), "id")
    return write_parquet(changed, f"{run}/changes").select("id", "email", "name", "role", "action")


def expire_members(spark: SparkSession, folder: str) -> DataFrame:
    """Demote members whose paid access ended before as_of."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "expire_members")
    table, demoted = loads.expire_members(c.users)
    out = write_parquet(demoted, f"{run}/demoted")
    write_snapshot(table, run, "users")
    return out


def renew_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Charge members with automatic payment whose access has just ended, and extend it."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "renew_memberships")
    out = write_parquet(renewals.renew_memberships(c.users, c.membership_types, c.payment_methods, c.payments), f"{run}/outcomes")
    write_snapshots(renewals.apply_renewals({n: c.table(n) for n in ("payments", "memberships", "users")}, out), run)
    return out.drop("months")


def login_expiry_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Demote members at their first login after expiry, from the command log."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "login_expiry_sweep")
    _, demoted = loads.login_expiry_sweep(c.users, c.request_log)
    out = write_parquet(demoted, f"{run}/demoted")
    table = (c.users.join(out.select("id", F.lit(True).alias("_d")), "id", "left")
             .withColumn("role", F.when(F.col("_d"), F.lit("non_member")).otherwise(F.col("role"))).drop("_d"))
    write_snapshot(table, run, "users")
    return out


def club_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine club tables into canonical snapshots, quarantining unusable rows.

    The tables are independent, so their loads are submitted together and the
    scheduler runs them side by side.
    """
    run = new_run_dir(spark, "club_tables_load")

    def load(name: str) -> DataFrame:
        raw = Club(spark, folder).table(name)
        classified = write_parquet(ingest.classify_rows(raw), f"{run}/_classified/{name}")
        write_snapshot(classified.where(F.col("reason").isNull()).drop("_copies", "reason"), run, name)
        quarantined = classified.where(F.col("reason").isNotNull()).drop("_copies")
        write_parquet(quarantined.withColumn("table_name", F.lit(name)), f"{run}/quarantine/{name}")
        return ingest.load_report(classified, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(load, CLUB_TABLES))
    return write_parquet(reduce(DataFrame.unionByName, reports).coalesce(1), f"{run}/load_report")


EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("transaction_date", T.StringType()), T.StructField("card_last4", T.StringType()),
    T.StructField("card_holder_name", T.StringType()),
])

DASHBOARD_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("membership_id", T.LongType()),
    T.StructField("start_date", T.DateType()), T.StructField("expiry_date", T.DateType()),
    T.StructField("next_class_ids", T.ArrayType(T.LongType())),
])


def export_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every payment with its card as JSON lines; returns the documents read back."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "export_report_json")
    return write_json_lines(billing.payment_export_rows(c.payments, c.payment_methods), f"{run}/payments",
                            EXPORT_SCHEMA)


def member_dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one dashboard document per user; returns the documents read back."""
    c = Club(spark, folder)
    run = new_run_dir(spark, "member_dashboard_export")
    docs = overview.member_dashboard(c.users, c.memberships, c.class_bookings, c.classes)
    return write_json_lines(docs, f"{run}/dashboards", DASHBOARD_SCHEMA)



def request_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Type the command log: one outcome per distinct command, typed commands stored per
    route family, malformed and incomplete commands quarantined with their reason."""
    from turnstile.operators import quality
    from turnstile.session import cut_lineage
    c = Club(spark, folder)
    run = new_run_dir(spark, "request_log_ingest")
    typed = cut_lineage(quality.typed_command_table(quality.ingest_outcomes(c.request_log)))
    # Typed commands of every family in one pass, one folder per family.
    accepted = typed.where("outcome = 'ok'").drop("outcome", "missing_fields", "body_length", "path")
    accepted.write.partitionBy("family").parquet(f"{run}/commands")
    write_parquet(quality.quarantined_commands(typed), f"{run}/quarantine")
    return write_parquet(typed.select("request_id", "route", "outcome", "missing_fields"), f"{run}/outcomes")
