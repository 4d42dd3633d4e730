"""Order-dependent columns that stay distributed when one key is very large.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of
a key to one task. The helpers here split each key into ordered buckets (for example
the minute or hour of a timestamp that leads the ordering), compute the window inside
each ``(key, bucket)`` and then add what the earlier buckets of the key contribute.
Only the small table of per-bucket summaries is windowed per key, so a key holding a
third of the data still spreads over as many tasks as it has buckets.

Every helper requires ``bucket`` to be non-decreasing along ``order`` within a key;
a bucket of the leading order column (``date_trunc`` of a timestamp, ``id div n``)
satisfies that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.time import epoch_minutes

_B = "_ord_bucket"
_K = "_ord_key"
# A bucket after every real one, for rows whose ordering value is NULL and sorts last.
LAST_BUCKET = 1 << 60


def _keyed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    # One struct column holds the key: a struct is never NULL, so equi-joins on it keep
    # rows whose key fields are NULL, and every step partitions on the same two columns.
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    return df.withColumn(_K, key).withColumn(_B, bucket)


def _inside(order: Sequence[Column]) -> Window:
    return Window.partitionBy(_K, _B).orderBy(*order)


def _attach(d: DataFrame, per_bucket: DataFrame) -> DataFrame:
    """Join per-bucket values back to the rows; the rows keep the partitioning of their window."""
    return d.join(per_bucket, [_K, _B], "left")


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
               bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    keyed = _keyed(df, keys, bucket).withColumn("_ord_v", F.coalesce(value.cast("long"), F.lit(0)))
    # Bucket totals aggregate map-side from the input, so only one row per bucket travels.
    per_bucket = keyed.groupBy(_K, _B).agg(F.sum("_ord_v").alias("_ord_tot"))
    d = keyed.withColumn("_ord_in", F.sum("_ord_v").over(_inside(order).rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(_K, _B, F.coalesce(F.sum("_ord_tot").over(before), F.lit(0)).alias("_ord_off"))
    d = _attach(d, offsets)
    return d.withColumn(name, F.col("_ord_in") + F.col("_ord_off")).drop("_ord_in", "_ord_off", "_ord_v", _B, _K)


def rank_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                  name: str) -> DataFrame:
    """Add ``name``: 1-based position of the row within its key, by ``order``.

    ``order`` must make rows unique within a key (end it with an id) so that the
    position is deterministic.
    """
    return prefix_sum(df, keys, order, F.lit(1), bucket, name)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                   bucket: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row by ``order`` (NULL for the first)."""
    d = _keyed(df, keys, bucket).withColumn("_ord_v", value)
    w = _inside(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = (d.withColumn("_ord_lag", F.lag("_ord_v").over(w))
          .withColumn("_ord_first", F.row_number().over(w) == 1)
          .withColumn("_ord_blast", F.last("_ord_v").over(whole)))
    # Every row of a bucket carries the bucket's last value, so max() just picks it.
    last = d.groupBy(_K, _B).agg(F.max("_ord_blast").alias("_ord_blast"))
    prev_bucket = Window.partitionBy(_K).orderBy(_B)
    last = last.select(_K, _B, F.lag("_ord_blast").over(prev_bucket).alias("_ord_prev_bucket"))
    d = _attach(d.drop("_ord_blast"), last)
    return (d.withColumn(name, F.when(F.col("_ord_first"), F.col("_ord_prev_bucket")).otherwise(F.col("_ord_lag")))
             .drop("_ord_lag", "_ord_first", "_ord_prev_bucket", "_ord_v", _B, _K))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
               bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the key's rows strictly before this one."""
    keyed = _keyed(df, keys, bucket).withColumn("_ord_v", value)
    per_bucket = keyed.groupBy(_K, _B).agg(F.max("_ord_v").alias("_ord_tot"))
    d = keyed.withColumn("_ord_in", F.max("_ord_v").over(_inside(order).rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(_K, _B, F.max("_ord_tot").over(before).alias("_ord_prev"))
    d = _attach(d, offsets)
    return d.withColumn(name, F.greatest("_ord_in", "_ord_prev")).drop("_ord_in", "_ord_prev", "_ord_v", _B, _K)


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, bucket: Column,
                name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` among the key's rows before this one
    (or up to and including it with ``inclusive``); an as-of lookup along ``order``."""
    d = _keyed(df, keys, bucket).withColumn("_ord_v", value)
    w = _inside(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = (d.withColumn("_ord_in", F.last("_ord_v", ignorenulls=True).over(upto))
          .withColumn("_ord_blast", F.last("_ord_v", ignorenulls=True).over(whole)))
    # Every row of a bucket carries the bucket's last non-NULL value, so max() just picks it.
    per_bucket = d.groupBy(_K, _B).agg(F.max("_ord_blast").alias("_ord_blast"))
    before = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(_K, _B, F.last("_ord_blast", ignorenulls=True).over(before).alias("_ord_prev"))
    d = _attach(d.drop("_ord_blast"), offsets)
    return d.withColumn(name, F.coalesce("_ord_in", "_ord_prev")).drop("_ord_in", "_ord_prev", "_ord_v", _B, _K)


def minute_bucket(ts: Column | str) -> Column:
    """Zone-free minute of a wall time; NULL times fall in the last bucket."""
    return F.coalesce(epoch_minutes(ts), F.lit(LAST_BUCKET))


def hour_bucket(ts: Column | str) -> Column:
    """Zone-free hour of a wall time; NULL times fall in the last bucket."""
    return F.coalesce(F.floor(epoch_minutes(ts) / F.lit(60)).cast("long"), F.lit(LAST_BUCKET))
