"""Check-in and check-out commands paired into visits.

The state of a member after any command depends only on that command's kind: after a
check-in the member has an open visit (opened now or already open), after a check-out
none. So, once the member's stored open visits are used up, a command is accepted
exactly when its kind differs from the previous command's kind. While stored open
visits remain, check-outs close them newest first and check-ins are refused. Both
rules need only a running count and the previous kind per member, computed in
ordered buckets so that a very active member is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.ordering import minute_bucket
from turnstile.session import cut_lineage
from turnstile.sources import commands as C


def seq() -> list:
    """Command order: (ts, request_id)."""
    return [F.col("ts"), F.col("request_id")]


def visit_commands(request_log: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct check-in/out commands with ``kind`` ('in'/'out') and whether the caller is known."""
    cmds = C.with_caller(C.distinct_commands(request_log, [C.CHECK_IN, C.CHECK_OUT]), users)
    return cmds.select("request_id", "ts", "received_at", "user_id", "caller_known",
                       F.when(F.col("route") == C.CHECK_IN, "in").otherwise("out").alias("kind"))


def open_visits_ranked(attendance: DataFrame) -> DataFrame:
    """Stored open visits per member, numbered newest first (NULL check-ins oldest, ties to higher id)."""
    opened = attendance.where(F.col("check_out_time").isNull())
    w = Window.partitionBy("member_id").orderBy(F.col("check_in_time").desc_nulls_last(), F.col("id").desc())
    # Open visits are few per member (normally at most one), so a plain window suffices.
    return opened.select("member_id", "id", F.row_number().over(w).alias("open_rank"))


def sequence_context(auth: DataFrame) -> DataFrame:
    """Per command, within its member's commands in (ts, request_id) order: ``_outs_upto``
    (check-outs so far, this one included), ``_prev_kind`` (kind of the previous command)
    and ``_next_out`` (time of the next check-out).

    One window pass inside (member, minute) buckets, plus one row per bucket that carries
    the bucket's check-out count, last kind and first check-out across buckets.
    """
    keyed = auth.withColumn("_b", minute_bucket("ts")).withColumn("_out", (F.col("kind") == "out").cast("long"))
    w = Window.partitionBy("user_id", "_b").orderBy("ts", "request_id")
    out_ts = F.when(F.col("kind") == "out", F.col("ts"))
    rows = (keyed.withColumn("_outs_in", F.sum("_out").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_lag_in", F.lag("kind").over(w))
            .withColumn("_next_in", F.first(out_ts, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))))
    buckets = (keyed.groupBy("user_id", "_b")
               .agg(F.sum("_out").alias("_outs"),
                    F.max(F.struct("ts", "request_id", "kind")).alias("_last"),
                    F.min(F.when(F.col("kind") == "out", F.col("ts"))).alias("_first_out")))
    across = Window.partitionBy("user_id").orderBy("_b")
    buckets = buckets.select(
        "user_id", "_b",
        F.coalesce(F.sum("_outs").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_outs_off"),
        F.lag("_last").over(across)["kind"].alias("_lag_bucket"),
        F.first("_first_out", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_next_bucket"))
    j = rows.join(buckets, ["user_id", "_b"], "left")
    return (j.withColumn("_outs_upto", F.col("_outs_in") + F.col("_outs_off"))
             .withColumn("_prev_kind", F.coalesce("_lag_in", "_lag_bucket"))
             .withColumn("_next_out", F.coalesce("_next_in", "_next_bucket"))
             .drop("_b", "_out", "_outs_in", "_lag_in", "_next_in", "_outs_off", "_lag_bucket", "_next_bucket"))


def build_visits(commands: DataFrame, attendance: DataFrame) -> DataFrame:
    """Outcome of every command, applied per member in (ts, request_id) order on stored attendance.

    ``commands`` has request_id, ts, user_id, caller_known and kind. Returns request_id,
    ts, user_id, kind, outcome, plus ``closes_id`` (the stored visit a check-out closes)
    and ``closed_at`` (for an accepted check-in, the time of the check-out that closes
    the visit it opens, or NULL while it stays open).
    """
    commands = cut_lineage(commands)
    auth = commands.where("caller_known")
    n_open = (attendance.where(F.col("check_out_time").isNull())
              .groupBy(F.col("member_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_n_open")))
    a = sequence_context(auth).join(n_open, "user_id", "left").withColumn("_n_open", F.coalesce("_n_open", F.lit(0)))
    outs_before = F.col("_outs_upto") - (F.col("kind") == "out").cast("long")
    draining = outs_before < F.col("_n_open")
    accepted = F.when(draining, F.col("kind") == "out").otherwise(F.col("kind") != F.coalesce("_prev_kind", F.lit("out")))
    a = a.withColumn("_accepted", accepted).withColumn("_draining", draining)
    outcome = (F.when(F.col("kind") == "in", F.when(F.col("_accepted"), "checked_in").otherwise("already_checked_in"))
               .otherwise(F.when(F.col("_accepted"), "checked_out").otherwise("not_checked_in")))
    ranked = open_visits_ranked(attendance).select(F.col("member_id").alias("user_id"),
                                                  F.col("open_rank").alias("_outs_upto"), F.col("id").alias("closes_id"))
    a = a.join(ranked, ["user_id", "_outs_upto"], "left")
    decided = a.select("request_id", "ts", "user_id", "kind", outcome.alias("outcome"),
                       F.when(F.col("_draining") & (F.col("kind") == "out"), F.col("closes_id")).alias("closes_id"),
                       F.when((F.col("kind") == "in") & F.col("_accepted"), F.col("_next_out")).alias("closed_at"))
    refused = commands.where(~F.col("caller_known")).select(
        "request_id", "ts", "user_id", "kind", F.lit("unauthenticated").alias("outcome"),
        F.lit(None).cast("long").alias("closes_id"), F.lit(None).cast("timestamp_ntz").alias("closed_at"))
    return decided.unionByName(refused)


def apply_visits(attendance: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Attendance with stored visits closed by check-outs and the visits opened by check-ins."""
    from turnstile.operators.loads import with_new_ids
    closes = outcomes.where(F.col("closes_id").isNotNull()).select(F.col("closes_id").alias("id"),
                                                                 F.col("ts").alias("_closed"))
    kept = (attendance.join(closes, "id", "left")
            .withColumn("check_out_time", F.coalesce(F.col("check_out_time"), F.col("_closed"))).drop("_closed"))
    opened = outcomes.where(F.col("outcome") == "checked_in").select(
        "request_id", "ts", F.col("user_id").alias("member_id"), F.col("ts").alias("check_in_time"),
        F.col("closed_at").alias("check_out_time"))
    opened = with_new_ids(opened, attendance, seq(), minute_bucket("ts"))
    return kept.unionByName(opened.select("id", "member_id", "check_in_time", "check_out_time"))
