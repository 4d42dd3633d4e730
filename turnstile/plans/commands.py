"""Ready-to-run command jobs over the command log of a folder.

Each job computes one outcome per distinct command, writes the outcomes into a fresh
run folder, builds the changed tables from the written outcomes (so nothing is
computed twice and the new ids are fixed once) and writes them as new snapshots.
It returns the outcomes read back from the files. The run's manifest is written last;
with it, the run's folder can be read in place of the original tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import commands_accounts as acc
from turnstile.operators import commands_billing as bill
from turnstile.operators import commands_classes as cls
from turnstile.operators import commands_visits as vis
from turnstile.operators import daily_changes as daily
from turnstile.operators import replay
from turnstile.session import new_run_dir
from turnstile.sources.change_sets import read_changes, write_change_sets
from turnstile.sources.commands import LOGIN
from turnstile.sources.snapshots import store_changes, write_parquet
from turnstile.sources.tables import Club


def _outcomes(spark: SparkSession, job: str, df: DataFrame) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, job)
    return run, write_parquet(df, f"{run}/outcomes")


def book_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Admit booking commands in order while seats remain."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "book_classes", cls.book_classes(c.request_log, c.classes, c.class_bookings, c.users))
    store_changes(c, {"class_bookings": cls.apply_bookings(c.class_bookings, out)}, run)
    return out.select("request_id", "user_id", "class_id", "outcome")


def cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply cancellations, removing every booking row of the member and class."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "cancel_bookings",
                         cls.cancel_bookings(c.request_log, c.classes, c.class_bookings, c.users))
    store_changes(c, {"class_bookings": cls.apply_cancellations(c.class_bookings, out)}, run)
    return out.select("request_id", "user_id", "class_id", "outcome", "removed")


def delete_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply trainers' class deletions together with the classes' bookings."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "delete_classes",
                         cls.delete_classes(c.request_log, c.classes, c.class_bookings, c.users))
    new_classes, new_bookings = cls.apply_class_deletions(c.classes, c.class_bookings, out)
    store_changes(c, {"classes": new_classes, "class_bookings": new_bookings}, run)
    return out.select("request_id", "class_id", "outcome", "bookings_removed")


def patch_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply trainers' class edits in order."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "patch_classes", cls.patch_classes(c.request_log, c.classes, c.users))
    store_changes(c, {"classes": cls.apply_patches(c.classes, out)}, run)
    return out.select("request_id", "class_id", "outcome", "class_name", "schedule_time", "capacity")


def schedule_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply class-creation commands, refusing trainers' conflicting classes."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "schedule_classes", cls.schedule_classes(c.request_log, c.classes, c.users))
    from turnstile.operators.loads import with_new_ids
    created = with_new_ids(out.where(F.col("outcome") == "created"), c.classes, cls.seq(),
                           F.to_date("ts"))
    added = created.select("id", "class_name", "description", "trainer_id", "schedule_time", "capacity",
                           F.col("ts").alias("created_at"))
    store_changes(c, {"classes": c.classes.unionByName(added)}, run)
    return out.select("request_id", "outcome", "trainer_id", "schedule_time")


def build_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Pair check-in and check-out commands into visits on top of stored attendance."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "build_visits",
                         vis.build_visits(vis.visit_commands(c.request_log, c.users), c.attendance))
    store_changes(c, {"attendance": vis.apply_visits(c.attendance, out)}, run)
    return out.select("request_id", "user_id", "kind", "outcome")


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply sign-up commands in order."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "register_users", acc.register_users(c.request_log, c.users))
    tables = {n: c.table(n) for n in ("users", "payment_methods", "memberships", "payments")}
    store_changes(c, acc.apply_registrations(tables, out), run)
    return out.select("request_id", "outcome", "role", "amount", "membership_expiry")


def change_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Apply admin role changes in order."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "change_roles", acc.change_roles(c.request_log, c.users))
    store_changes(c, {"users": acc.apply_role_changes(c.users, out)}, run)
    return out.select("request_id", "target_user_id", "outcome", "old_role", "new_role")


def _all_tables(c: Club) -> dict[str, DataFrame]:
    names = ("users", "attendance", "class_bookings", "memberships", "payment_methods", "payments", "classes")
    return {n: c.table(n) for n in names}


def delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply admin deletions of customers and employees."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "delete_users", acc.delete_users(c.request_log, _all_tables(c)))
    gone = out.where(F.col("outcome") == "deleted").select(F.col("target_user_id").alias("id"))
    store_changes(c, {"users": c.users.join(gone, "id", "left_anti")}, run)
    return out.select("request_id", "target_user_id", "outcome")


def erase_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase accounts on request, all six tables in one consistent set of snapshots."""
    c = Club(spark, folder)
    tables = _all_tables(c)
    run, out = _outcomes(spark, "erase_accounts", acc.erase_accounts(c.request_log, tables))
    store_changes(c, acc.apply_erasures(tables, out), run)
    return out.select("request_id", "user_id", "outcome", "rows_removed")


def file_equipment_reports(spark: SparkSession, folder: str) -> DataFrame:
    """File equipment fault reports from members and admins."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "file_equipment_reports", acc.file_equipment_reports(c.request_log, c.users))
    store_changes(c, {"equipment_reports": acc.apply_equipment_reports(c.equipment_reports, out)}, run)
    return out.select("request_id", "user_id", "outcome", "equipment_name", "issue_description")


def purchase_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Apply plan purchases."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "purchase_memberships",
                         bill.purchase_memberships(c.request_log, c.users, c.membership_types, c.payment_methods))
    tables = {n: c.table(n) for n in ("payments", "memberships", "users")}
    store_changes(c, bill.apply_purchases(tables, out), run)
    return out.select("request_id", "user_id", "outcome", "amount", "expiry")


def record_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ad-hoc payments."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "record_payments", bill.record_payments(c.request_log, c.users))
    store_changes(c, bill.apply_payments({"payments": c.payments, "users": c.users}, out), run)
    return out.select("request_id", "user_id", "outcome", "amount")


def normalize_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Validate card commands and store the accepted cards."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "normalize_cards", bill.normalize_cards(c.request_log, c.users))
    store_changes(c, {"payment_methods": bill.apply_cards(c.payment_methods, out)}, run)
    return out.select("request_id", "user_id", "outcome", "exp", "card_last4")


def create_custom_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Apply custom-membership requests in order."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "create_custom_memberships",
                         bill.create_custom_memberships(c.request_log, c.users, c.memberships))
    store_changes(c, {"memberships": bill.apply_custom_memberships(c.memberships, out)}, run)
    return out.select("request_id", "target_user_id", "outcome",
                      F.when(F.col("outcome") == "created", F.col("expiry_date")).alias("expiry_date"))


def set_membership_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply admin status changes to memberships."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "set_membership_status", bill.set_membership_status(c.request_log, c.memberships, c.users))
    store_changes(c, bill.apply_status_changes({"memberships": c.memberships, "users": c.users}, out), run)
    return out.select("request_id", "membership_id", "outcome", "final_status", "holder_role")


def delete_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Apply admin deletions of memberships."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "delete_memberships", bill.delete_memberships(c.request_log, c.memberships, c.users))
    gone = out.where(F.col("outcome") == "deleted").select(F.col("membership_id").alias("id"))
    store_changes(c, {"memberships": c.memberships.join(gone, "id", "left_anti")}, run)
    return out


def delete_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Apply card deletions."""
    c = Club(spark, folder)
    run, out = _outcomes(spark, "delete_payment_methods",
                         bill.delete_payment_methods(c.request_log, c.payment_methods, c.payments, c.users))
    gone = out.where(F.col("outcome") == "deleted").select(F.col("method_id").alias("id"))
    store_changes(c, {"payment_methods": c.payment_methods.join(gone, "id", "left_anti")}, run)
    return out


def replay_command_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all commands of every route in order, each seeing the effects of all earlier ones.

    The run's folder holds all changed tables as one set and can be given to any report or job.
    """
    c = Club(spark, folder)
    tables = {name: c.table(name) for name in replay.TABLES}
    run, done = _outcomes(spark, "replay_command_log", replay.replay(c.request_log, c.membership_types, tables))
    store_changes(c, replay.replayed_tables(tables, done), run)
    return done.where((F.col("part") == 0) & (F.col("route") != LOGIN)).select("request_id", "route", "outcome")


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all commands as ``replay_command_log`` does, but write only the rows that each day changed.

    A command belongs to the day of its ts. ``change_sets.table_as_of`` reads any table as of a
    day's end, and ``change_sets.merge_changes`` turns the changes into whole tables.
    """
    c = Club(spark, folder)
    tables = {name: c.table(name) for name in replay.TABLES}
    run, done = _outcomes(spark, "daily_changes", replay.replay(c.request_log, c.membership_types, tables))
    write_change_sets({name: daily.daily_changes(name, table, done) for name, table in tables.items()},
                      done.select(F.left("at", F.lit(10)).cast("date").alias("day")), run)
    return reduce(DataFrame.unionByName, [read_changes(c, run, name).select("day", F.lit(name).alias("table_name"), "id", "change") for name in tables])


def refused_bookings_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, booking requests refused as full and the members behind them (no table changes)."""
    c = Club(spark, folder)
    outcomes = cls.book_classes(c.request_log, c.classes, c.class_bookings, c.users)
    return cls.refused_bookings_by_class(outcomes, c.classes)
