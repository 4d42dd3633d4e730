"""Seat bookings on a stream: booking and cancellation commands interleaved per class.

A cancellation frees seats for later requests, so admission is a fold over each
class's commands in (ts, request_id) order. Each micro-batch folds only the classes
its ready commands touch: the fold streams over partitions sorted by class and time,
holding one class's booked members at a time, and writes those classes' new seat
state; other classes' state is carried over untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources import commands as C
from turnstile.streaming.engine import StateStore, TableStream

PENDING = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                        T.StructField("user_id", T.LongType()), T.StructField("class_id", T.LongType()),
                        T.StructField("kind", T.StringType())])
SEATS_STATE = T.StructType([T.StructField("class_id", T.LongType()), T.StructField("member_id", T.LongType()),
                            T.StructField("rows", T.LongType()), T.StructField("cbucket", T.IntegerType())])
OUTCOMES = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()),
                         T.StructField("class_id", T.LongType()), T.StructField("kind", T.StringType()),
                         T.StructField("outcome", T.StringType())])
# What the fold returns. Its ids are never NULL: pandas would turn a column of longs with gaps into floats.
FOLD_OUT = T.StructType([T.StructField("record", T.StringType()), T.StructField("request_id", T.LongType()),
                         T.StructField("outcome", T.StringType()), T.StructField("class_id", T.LongType()),
                         T.StructField("member_id", T.LongType()), T.StructField("rows", T.LongType())])


def _class_bucket(class_id: F.Column) -> F.Column:
    """Folder of a class's seat state: 256 buckets, so a batch reads only its classes' folders."""
    return F.pmod(F.xxhash64(class_id), F.lit(256)).cast("int")


def _seat_fold():
    """The per-class fold; built in a function so it ships to executors by value."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, booked, total = None, {}, 0
        out = []

        def finish():
            # This row records that the class was folded, even when no seat is left.
            out.append(("folded", 0, None, current, 0, 0))
            out.extend(("seat", 0, None, current, member, n) for member, n in booked.items() if n > 0)

        for pdf in batches:
            for r in pdf.itertuples(index=False):
                if r.class_id != current:
                    if current is not None:
                        finish()
                    current, booked, total = r.class_id, {}, 0
                have = booked.get(r.user_id, 0)
                if r.kind == "seat":
                    booked[r.user_id], total = have + r.rows, total + r.rows
                    continue
                if r.kind == "book":
                    if have > 0:
                        outcome = "already_booked"
                    elif not r.class_exists:
                        outcome = "class_not_found"
                    elif total >= r.capacity:
                        outcome = "class_full"
                    else:
                        outcome, booked[r.user_id], total = "booked", 1, total + 1
                elif have == 0:
                    outcome = "no_booking"
                elif r.started:
                    outcome = "class_started"
                else:
                    outcome, booked[r.user_id], total = "cancelled", 0, total - have
                out.append(("outcome", r.request_id, outcome, current, r.user_id, 0))
            if len(out) > 10000:
                yield pd.DataFrame(out, columns=FOLD_OUT.fieldNames())
                out = []
        if current is not None:
            finish()
        if out:
            yield pd.DataFrame(out, columns=FOLD_OUT.fieldNames())
    return fold


class BookingStream(TableStream):
    """One run of the booking stream over a folder's command log and stored bookings."""

    job = "booking_stream"

    def _seats(self, batch_id: int, touched: DataFrame, store: StateStore) -> DataFrame:
        """Seat rows of the touched classes before batch ``batch_id``: each class's latest
        folded version, or its stored bookings if no batch has folded it yet."""
        touched = touched.withColumn("cbucket", _class_bucket(F.col("class_id")))
        deltas = store.read_deltas("seats", batch_id, SEATS_STATE).join(touched, ["class_id", "cbucket"], "left_semi")
        latest = deltas.groupBy("class_id").agg(F.max("batch").alias("batch"))
        folded = deltas.join(latest, ["class_id", "batch"])
        stored = (self.club.class_bookings.join(touched.select("class_id"), "class_id", "left_semi")
                  .join(latest.select("class_id"), "class_id", "left_anti")
                  .groupBy("class_id", "member_id").agg(F.count(F.lit(1)).cast("long").alias("rows")))
        return folded.where(F.col("rows") > 0).select("class_id", "member_id", "rows").unionByName(stored)

    def apply(self, batch: DataFrame, batch_id: int, store: StateStore, final: bool) -> None:
        cmds = batch.where(F.col("route").isin(C.BOOK, *C.CANCEL_ROUTES)).select(
            "request_id", "ts", "received_at", "user_id", C.path_id().alias("class_id"),
            F.when(F.col("route") == C.BOOK, "book").otherwise("cancel").alias("kind"))
        fresh, progress = self.take_new(cmds, batch_id, store)
        late = fresh.where("late").withColumn("outcome", F.lit("late"))
        pending = store.read("pending", batch_id - 1, PENDING).unionByName(
            fresh.where(~F.col("late")).select(*PENDING.fieldNames()))
        is_ready = F.coalesce(F.col("ts") < self.cutoff(progress, final), F.lit(False))
        users = self.club.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
        ready = store.write(pending.where(is_ready).join(users, "user_id", "left"), "ready", batch_id)
        # Callers without a user, and paths that name no class, need no seats to be decided.
        settled = (F.when(F.col("_known").isNull(), "unauthenticated")
                   .when(F.col("class_id").isNull(), F.when(F.col("kind") == "book", "class_not_found").otherwise("no_booking")))
        simple = ready.withColumn("outcome", settled).where(F.col("outcome").isNotNull())
        seated = ready.where(settled.isNull())
        classes = self.club.classes.select(F.col("id").alias("class_id"), "capacity", "schedule_time",
                                           F.lit(True).alias("class_exists"))
        commands = seated.join(classes, "class_id", "left").select(
            "class_id", "kind", "ts", "request_id", "user_id", F.lit(0).cast("long").alias("rows"),
            F.coalesce("class_exists", F.lit(False)).alias("class_exists"),
            F.coalesce("capacity", F.lit(0)).alias("capacity"),
            F.coalesce(F.col("schedule_time") <= F.col("ts"), F.lit(False)).alias("started"))
        # Seats taken before carry no time, so they sort before the commands of their class.
        seats = self._seats(batch_id, seated.select("class_id").distinct(), store).select(
            "class_id", F.lit("seat").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("ts"),
            F.lit(0).cast("long").alias("request_id"), F.col("member_id").alias("user_id"), "rows",
            F.lit(True).alias("class_exists"), F.lit(0).alias("capacity"), F.lit(False).alias("started"))
        folded = (seats.unionByName(commands).repartition("class_id")
                  .sortWithinPartitions("class_id", F.col("ts").asc_nulls_first(), "request_id").drop("ts")
                  .mapInPandas(_seat_fold(), FOLD_OUT))
        folded = store.write(folded, "folded", batch_id)
        decided = store.write(folded.where(F.col("record") == "outcome").select("request_id", "outcome")
                              .join(seated, "request_id"), "decided", batch_id)
        columns = OUTCOMES.fieldNames()
        store.write_output(decided.select(columns).unionByName(simple.select(columns)).unionByName(late.select(columns)),
                           "outcomes", batch_id)
        store.write_output(decided.where(F.col("outcome") == "booked").select(
            F.col("user_id").alias("member_id"), "class_id", F.col("ts").alias("booking_date")), "added", batch_id)
        store.write_output(decided.where(F.col("outcome") == "cancelled").select(
            F.col("user_id").alias("member_id"), "class_id"), "removed", batch_id)
        store.write_delta(folded.where(F.col("record") != "outcome").select(
            "class_id", "member_id", "rows", _class_bucket(F.col("class_id")).alias("cbucket")), "seats", batch_id, "cbucket")
        store.write(pending.where(~is_ready), "pending", batch_id)
        store.write_progress(batch_id, progress)

    def run(self) -> DataFrame:
        """Process all available commands and return every outcome, with those still open as they stand."""
        self.run_available()
        return self.preview().outputs("outcomes", OUTCOMES)


def booking_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run booking and cancellation commands from the command log as a stream; one outcome per command."""
    return BookingStream(spark, folder).run()
