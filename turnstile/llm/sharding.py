"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row depends only on its key and the number of shards, so there is no
ring table to store or broadcast. Appending one shard moves about ``1 / (shards + 1)``
of the rows, all of them into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.ordering import rank_in_order

ROWS_PER_BUCKET = 100_000


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of ``key``; NULL keys share one shard.

    A key jumps forward through the shard numbers: from ``at`` it goes on to
    ``(at + 1) / u`` with a uniform draw ``u`` that only the key and ``at`` decide, and
    it stays where the next jump would leave the range. About ``ln(shards)`` jumps are
    expected; the number of steps allowed is far beyond what any key can need.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    steps = min(shards, 40 + 8 * math.ceil(math.log2(shards + 1)))

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + F.lit(1)
        after = F.floor((state["next"] + F.lit(1)) * F.lit(float(1 << 31)) / draw).cast("long")
        moved = F.struct(state["next"].alias("at"), after.alias("next"))
        return F.when(state["next"] < F.lit(shards), moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` into one of ``shards`` shards by its key.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 8 for the key), ``text_crc32``,
    ``shard``, ``slot`` (position inside the shard, gapless from 0) and ``grown_shard``
    (the shard once another one is appended). A NULL text counts as empty. Rows with
    equal keys share a shard and get slots of their own. An empty table gives no rows.

    Slots are counted in buckets of about ``ROWS_PER_BUCKET`` rows and joined with the
    totals of earlier buckets, so no task ever holds a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    buckets = max(1, math.ceil(docs.count() / (ROWS_PER_BUCKET * shards)))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_hash(F.col(key), shards).alias("shard"),
        jump_hash(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)).alias("bucket"))
    ranked = rank_in_order(placed, ["shard"], [F.col(key), F.col("size"), F.col("text_crc32")], F.col("bucket"), "slot")
    return ranked.select(key, "size", "text_crc32", "shard", (F.col("slot") - F.lit(1)).alias("slot"), "grown_shard")
