"""Shared machinery of the stream jobs.

Every stream job runs as a Structured Streaming query whose micro-batches are handled
by ``foreachBatch``. The query's checkpoint records which input each batch consumed;
the job's own state (open visits, seats, open windows, pending commands, progress) is
written as a table per batch id. A batch reads what batch ``id - 1`` wrote and writes its
own, so a batch that is retried after a failure sees the same input and the same state and
writes the same result: a restart neither repeats nor loses commands.

Late rule: commands are taken in arrival order (received_at, then request_id); a
command is late when its ts is earlier than the largest ts among commands received
strictly before it, minus the allowed delay. Commands that are not late wait until
no later arrival can precede them, and are then applied in (ts, request_id) order.

When the available input is used up, the commands still waiting are applied for the
answer only: that preview lies in a folder of its own and is no state of the stream, so the
next run decides them anew together with what has arrived since.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.ordering import max_before, minute_bucket
from turnstile.functions.time import ts_lit
from turnstile.session import output_root, stage_path
from turnstile.sources.tables import Club, conform, table_path

DEFAULT_DELAY = _dt.timedelta(hours=72)
ROWS_PER_TASK = 200_000


class Progress(NamedTuple):
    """How far a stream has read its log, in arrival order."""

    top: _dt.datetime | None = None  # largest ts received
    arrival: _dt.datetime | None = None  # latest received_at
    before: _dt.datetime | None = None  # largest ts received before ``arrival``; every later arrival is measured by it
    max_id: int | None = None  # largest id given to a row that the stream added


PROGRESS = T.StructType([T.StructField("top", T.TimestampNTZType()), T.StructField("arrival", T.TimestampNTZType()),
                         T.StructField("before", T.TimestampNTZType()), T.StructField("max_id", T.LongType())])
SEEN = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("day", T.DateType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``folder``: a directory of Parquet files, or one file."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(_raw_schema(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
    return conform(df, name)


def _raw_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def tasks_for(*frames: DataFrame) -> int:
    """Tasks among which to deal the rows of ``frames``, so that what one task groups does not grow with a batch."""
    return max(1, -(-sum(df.count() for df in frames) // ROWS_PER_TASK))


class StateStore:
    """Tables that the batches of one stream wrote: state under ``state``, results under ``out``.

    A preview reads the same state and writes under a folder of its own."""

    def __init__(self, spark: SparkSession, base: str, target: str | None = None):
        self.spark = spark
        self.base = base
        self.target = target or base

    def preview(self) -> StateStore:
        return StateStore(self.spark, self.base, stage_path(self.spark))

    def read(self, name: str, batch: int, schema: T.StructType) -> DataFrame:
        path = f"{self.base}/state/{name}/v={batch}"
        if batch < 0 or not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write(self, df: DataFrame, name: str, batch: int) -> DataFrame:
        path = f"{self.target}/state/{name}/v={batch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_delta(self, df: DataFrame, name: str, batch: int, partition_by: str) -> None:
        """Append-only state: a batch writes only its own rows, in a folder per value of ``partition_by``."""
        (df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
         .parquet(f"{self.target}/state/{name}/batch={batch}"))

    def read_deltas(self, name: str, before: int, schema: T.StructType) -> DataFrame:
        """Rows written by batches before ``before``; filters on the partition column prune folders."""
        root = f"{self.base}/state/{name}"
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.IntegerType())])
        if not exists(self.spark, root):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", root).parquet(root).where(F.col("batch") < before)

    def read_progress(self, batch: int) -> Progress:
        rows = self.read("progress", batch, PROGRESS).collect()
        return Progress(*rows[0]) if rows else Progress()

    def write_progress(self, batch: int, progress: Progress) -> None:
        """Written last, so a batch that has progress is complete."""
        self.write(self.spark.createDataFrame([progress], PROGRESS).coalesce(1), "progress", batch)

    def last_batch(self) -> int:
        """The id of the last complete batch (-1 before the first)."""
        root = f"{self.base}/state/progress"
        if not exists(self.spark, root):
            return -1
        p, fs = _fs(self.spark, root)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return max((int(n.split("=", 1)[1]) for n in names if n.startswith("v=")), default=-1)

    def outputs(self, name: str, schema: T.StructType) -> DataFrame:
        """Every batch's output ``name`` together, and the preview's own if this is one."""
        roots = [f"{folder}/out/{name}" for folder in dict.fromkeys([self.base, self.target])]
        result = self.spark.createDataFrame([], schema)
        for root in roots:
            if exists(self.spark, root):
                result = result.unionByName(self.spark.read.schema(schema).parquet(root).select(*schema.fieldNames()))
        return result

    def write_output(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.target}/out/{name}/batch={batch}")


def new_stream_base(spark: SparkSession, job: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/streams/{job}/run-{stamp}"


class TableStream:
    """A stream over one table of a folder; subclasses say what ``apply`` does with a batch.

    ``base`` names the folder of an earlier run to go on with."""

    job: str
    table = "request_log"

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None, delay: _dt.timedelta = DEFAULT_DELAY,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.club = Club(spark, folder)
        self.base = base or new_stream_base(spark, self.job)
        self.store = StateStore(spark, self.base)
        self.delay = delay
        self.max_files = max_files_per_trigger

    def apply(self, batch: DataFrame, batch_id: int, store: StateStore, final: bool) -> None:
        """Handle one batch; ``final`` means that no more input is to be waited for."""
        raise NotImplementedError

    def run_available(self) -> None:
        """Handle all input available now, then stop; the query's checkpoint lies under ``base``."""
        stream = stream_table(self.spark, self.club.folder, self.table, self.max_files)
        query = (stream.writeStream.foreachBatch(lambda batch, batch_id: self.apply(batch, batch_id, self.store, False))
                 .option("checkpointLocation", f"{self.base}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def preview(self) -> StateStore:
        """Results as they stand if nothing more arrives."""
        store = self.store.preview()
        nothing = self.spark.createDataFrame([], self.club.request_log.schema)
        self.apply(nothing, self.store.last_batch() + 1, store, True)
        return store

    def take_new(self, commands: DataFrame, batch_id: int, store: StateStore) -> tuple[DataFrame, Progress]:
        """The batch's commands that no earlier batch had, each once and flagged ``late``, and the new progress.

        Seen ids are kept for good, in a folder per day of ts: copies share their ts, so a
        batch reads only the days it touches."""
        earlier = store.read_progress(batch_id - 1)
        commands = commands.withColumn("day", F.to_date("ts"))
        days = commands.select("day").distinct()  # small enough to broadcast: a century has 36525
        seen = store.read_deltas("seen", batch_id, SEEN).join(F.broadcast(days), "day", "left_semi")
        # Dealt before copies are dropped: nearly all ids differ, so grouping them where they are read saves nothing.
        distinct = commands.repartition(tasks_for(commands), "request_id").dropDuplicates(["request_id"])
        fresh = distinct.join(seen.select("day", "request_id"), ["day", "request_id"], "left_anti")
        fresh = store.write(flag_late(fresh, earlier, self.delay), "fresh", batch_id)
        store.write_delta(fresh.select("request_id", "day"), "seen", batch_id, "day")
        return fresh, advance(earlier, fresh)

    def cutoff(self, progress: Progress, final: bool) -> F.Column:
        """Commands before this time can be applied: whatever arrives later is late or not before it."""
        if final:
            return _moment(_dt.datetime.max)
        return _moment(progress.before - self.delay if progress.before else None)


def _moment(value: _dt.datetime | None) -> F.Column:
    return ts_lit(value) if value else F.lit(None).cast("timestamp_ntz")


def advance(earlier: Progress, fresh: DataFrame) -> Progress:
    """Progress after the commands ``fresh`` have arrived."""
    top, arrival = fresh.agg(F.max("ts"), F.max("received_at")).collect()[0]
    if top is None:
        return earlier
    arrival = max(filter(None, [arrival, earlier.arrival]))
    before = fresh.where(F.col("received_at") < _moment(arrival)).agg(F.max("ts")).collect()[0][0]
    carried = earlier.top if earlier.arrival and earlier.arrival < arrival else earlier.before
    return Progress(top=max(filter(None, [top, earlier.top])), arrival=arrival,
                    before=max(filter(None, [before, carried]), default=None), max_id=earlier.max_id)


def flag_late(batch: DataFrame, earlier: Progress, delay: _dt.timedelta) -> DataFrame:
    """Add ``late``: ts is earlier than the largest ts received strictly before it, minus ``delay``.

    Within the batch the running maximum follows received_at, computed per received_at value
    and then in ordered minute buckets, so a burst of arrivals is not ranked in one task. Earlier
    batches add their largest ts, without that of commands that arrived at the same moment.
    """
    per_arrival = batch.groupBy("received_at").agg(F.max("ts").alias("_arr_max"))
    prior = max_before(per_arrival, [], [F.col("received_at")], F.col("_arr_max"),
                       minute_bucket("received_at"), "_prior_max")
    j = batch.join(prior.select("received_at", "_prior_max"), "received_at", "left")
    top, arrival, before = (_moment(v) for v in earlier[:3])
    carried = F.when(F.col("received_at") > arrival, top).otherwise(before)
    limit = F.greatest(F.col("_prior_max"), carried) - F.make_dt_interval(secs=F.lit(delay.total_seconds()))
    return j.withColumn("late", F.coalesce(F.col("ts") < limit, F.lit(False))).drop("_prior_max")
