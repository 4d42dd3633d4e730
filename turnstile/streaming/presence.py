"""Live presence: check-in and check-out commands run continuously into visits.

Each micro-batch drops redelivered copies, marks late commands, and adds the rest to
the pending commands. Pending commands that no later arrival can precede are applied per
member in (ts, request_id) order with the batch ``build_visits`` job, on top of the open
visits kept as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.ordering import minute_bucket, rank_in_order
from turnstile.operators.commands_visits import build_visits
from turnstile.sources import commands as C
from turnstile.streaming.engine import StateStore, TableStream

PENDING = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                        T.StructField("received_at", T.TimestampNTZType()), T.StructField("user_id", T.LongType()),
                        T.StructField("kind", T.StringType())])
OPEN = T.StructType([T.StructField("id", T.LongType()), T.StructField("member_id", T.LongType()),
                     T.StructField("check_in_time", T.TimestampNTZType()),
                     T.StructField("check_out_time", T.TimestampNTZType())])
OUTCOMES = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()),
                         T.StructField("kind", T.StringType()), T.StructField("outcome", T.StringType())])
CLOSES = T.StructType([T.StructField("id", T.LongType()), T.StructField("check_out_time", T.TimestampNTZType())])


class PresenceStream(TableStream):
    """One run of the live presence stream over a folder's command log."""

    job = "live_presence_stream"

    def apply(self, batch: DataFrame, batch_id: int, store: StateStore, final: bool) -> None:
        prev = batch_id - 1
        cmds = batch.where(F.col("route").isin(C.CHECK_IN, C.CHECK_OUT)).select(
            "request_id", "ts", "received_at", "user_id",
            F.when(F.col("route") == C.CHECK_IN, "in").otherwise("out").alias("kind"))
        fresh, progress = self.take_new(cmds, batch_id, store)
        if prev < 0:
            opened_now = self.club.attendance.where(F.col("check_out_time").isNull())
            max_id = self.club.attendance.select(F.max("id")).collect()[0][0] or 0
        else:
            opened_now, max_id = store.read("open", prev, OPEN), progress.max_id
        late = fresh.where("late").select("request_id", "user_id", "kind", F.lit("late").alias("outcome"))
        pending = store.read("pending", prev, PENDING).unionByName(
            fresh.where(~F.col("late")).select(*PENDING.fieldNames()))
        is_ready = F.coalesce(F.col("ts") < self.cutoff(progress, final), F.lit(False))
        ready, waiting = pending.where(is_ready), pending.where(~is_ready)
        users = self.club.users.select(F.col("id").alias("_uid"), F.lit(True).alias("caller_known"))
        ready = (ready.join(users, F.col("user_id") == F.col("_uid"), "left").drop("_uid")
                 .withColumn("caller_known", F.coalesce("caller_known", F.lit(False))))
        applied = store.write(build_visits(ready, opened_now), "applied", batch_id)
        outcomes = applied.select("request_id", "user_id", "kind", "outcome").unionByName(late)
        store.write_output(outcomes, "outcomes", batch_id)
        closes = applied.where(F.col("closes_id").isNotNull()).select(F.col("closes_id").alias("id"),
                                                                     F.col("ts").alias("check_out_time"))
        store.write_output(closes, "closes", batch_id)
        new_visits = applied.where(F.col("outcome") == "checked_in").select(
            "request_id", "ts", F.col("user_id").alias("member_id"), F.col("ts").alias("check_in_time"),
            F.col("closed_at").alias("check_out_time"))
        new_visits = rank_in_order(new_visits, [], [F.col("ts"), F.col("request_id")], minute_bucket("ts"), "_r")
        new_visits = new_visits.select((F.lit(max_id).cast("long") + F.col("_r")).alias("id"), "member_id",
                                       "check_in_time", "check_out_time")
        written = store.write(new_visits, "visits_tmp", batch_id)
        store.write_output(written, "visits", batch_id)
        still_open = (opened_now.select("id", "member_id", "check_in_time", "check_out_time")
                      .join(closes.select("id"), "id", "left_anti")
                      .unionByName(written.where(F.col("check_out_time").isNull())))
        store.write(still_open, "open", batch_id)
        store.write(waiting, "pending", batch_id)
        top_id = written.agg(F.max("id")).collect()[0][0]
        store.write_progress(batch_id, progress._replace(max_id=max(max_id, top_id or 0)))

    def run(self) -> DataFrame:
        """Process all available commands and return every outcome, with those still open as they stand."""
        self.run_available()
        return self.preview().outputs("outcomes", OUTCOMES)

    def attendance(self) -> DataFrame:
        """Stored attendance with every visit the stream opened and closed."""
        store = self.preview()
        closes = store.outputs("closes", CLOSES).select("id", F.col("check_out_time").alias("_closed"))
        visits = store.outputs("visits", OPEN)
        base = self.club.attendance.unionByName(visits)
        return (base.join(closes, "id", "left")
                .withColumn("check_out_time", F.coalesce("check_out_time", "_closed")).drop("_closed"))


def live_presence_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run check-ins and check-outs from the command log as a stream; one outcome per command."""
    return PresenceStream(spark, folder).run()
