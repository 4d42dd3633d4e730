"""Merkle manifest of a table: one digest for all rows, and for every row a proof that it belongs to it.

Nodes are labelled with the interval of leaf ranks that they cover. Ancestors are attached by
containment of intervals, and the siblings of a node are what is left of its parent's interval
without its own. Levels are joined in bands: the intervals of a band's topmost nodes are its
buckets, so a task joins the nodes of one bucket at all levels of the band, and only one digest
a bucket goes on to the next band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.ordering import rank_in_order
from turnstile.session import cut_lineage

BUCKET_LEAVES = 4096
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of ``columns``, each as its size in UTF-8 bytes, a colon and its value, or ``-`` if NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def nested_levels(digests: list[str], fanout: int, levels: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """First and last leaf rank covered, and digest, of all nodes of each level from the leaves on."""
    low = np.arange(len(digests))
    high = low + 1
    yield low, high, digests
    for _ in range(levels):
        runs = range(0, len(digests), fanout)
        digests = [_digest(digests[i:i + fanout]) for i in runs]
        low, high = low[::fanout], np.append(low[fanout::fanout], high[-1])
        yield low, high, digests


def sibling_texts(level: tuple, parents: tuple) -> tuple[list[str], list[str]]:
    """For each node of a level, the digests that cover its parent's interval before and after its own."""
    low, high, digests = level
    parent = np.searchsorted(parents[0], low, "right") - 1
    start, end = np.searchsorted(low, parents[0][parent]).tolist(), np.searchsorted(low, parents[1][parent]).tolist()
    return ["".join(digests[s:i]) for i, s in enumerate(start)], ["".join(digests[i + 1:e]) for i, e in enumerate(end)]


def bucket_proofs(digests: list[str], fanout: int, levels: int) -> pa.Array:
    """For every leaf of a bucket, the siblings left and right of its ancestor at each level."""
    tree = list(nested_levels(digests, fanout, levels))
    leaf = np.arange(len(digests))
    sides: tuple[list, list] = [pa.array([], pa.string())], [pa.array([], pa.string())]
    for level, parents in zip(tree, tree[1:]):
        ancestor = np.searchsorted(level[0], leaf, "right") - 1
        for side, texts in zip(sides, sibling_texts(level, parents)):
            side.append(pa.array(texts, pa.string()).take(pa.array(ancestor)))
    by_leaf = pa.array(np.arange(levels * leaf.size).reshape(levels, leaf.size).T.ravel())
    values = pa.StructArray.from_arrays([pa.concat_arrays(side).take(by_leaf) for side in sides], names=["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaf.size + 1) * levels, pa.int32()), values)


def _band(fanout: int) -> int:
    """Levels that a bucket spans: as many as ``BUCKET_LEAVES`` leaves fill."""
    band = 1
    while fanout ** (band + 1) <= BUCKET_LEAVES:
        band += 1
    return band


def _prove(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (part, place, digest, levels and any other columns) with their proofs, and the root (part, digest) of each part.

    ``levels`` are those above a node up to the root of its part. The other columns travel with
    their node, so that proofs, which are much larger, need not be joined to them.
    """
    band = _band(fanout)
    part_type = nodes.schema["part"].dataType.simpleString()
    bucket = F.floor(F.col("place") / F.lit(fanout ** band)).cast("long").alias("bucket")
    buckets = nodes.select("*", bucket).groupBy("part", "bucket")
    digests_only = nodes.select("part", "place", "digest", "levels", bucket).groupBy("part", "bucket")
    proven = T.StructType([*nodes.schema.fields, T.StructField("bucket", T.LongType()), T.StructField("proof", PROOF)])

    def ordered(table: pa.Table) -> tuple[pa.Table, list[str], int]:
        table = table.sort_by("place")
        return table, table.column("digest").to_pylist(), min(band, table.column("levels")[0].as_py())

    def proofs(table: pa.Table) -> pa.Table:
        table, digests, levels = ordered(table)
        return table.append_column("proof", bucket_proofs(digests, fanout, levels))

    def tops(table: pa.Table) -> pa.Table:
        table, digests, levels = ordered(table)
        *_, (_, _, top) = nested_levels(digests, fanout, levels)
        first = table.slice(0, 1)
        return pa.table({"part": first.column("part"), "place": first.column("bucket"), "digest": pa.array(top),
                         "levels": pa.array([first.column("levels")[0].as_py() - levels], pa.int32())})

    own = buckets.applyInArrow(proofs, proven)
    above = cut_lineage(digests_only.applyInArrow(tops, f"part {part_type}, place long, digest string, levels int"))
    if not (above.agg(F.max("levels")).first()[0] or 0):
        return own.drop("bucket"), above.select("part", "digest")
    upper, roots = _prove(above, fanout)
    upper = upper.select("part", F.col("place").alias("bucket"), F.col("proof").alias("upper"))
    return own.join(upper, ["part", "bucket"]).select(*nodes.columns, F.concat("proof", "upper").alias("proof")), roots


def _with_levels(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add to ``nodes`` (part, place, digest) how many levels lie above them in their part.

    The number is joined by bucket, so a large part is not gathered in one task.
    """
    width = F.lit(fanout ** _band(fanout))
    bucket = F.floor(F.col("place") / width).cast("long").alias("bucket")
    counts = nodes.groupBy("part").agg(F.count("*").alias("nodes"))
    powers = [F.lit(fanout ** i) for i in range(63) if fanout ** i < 1 << 62]
    levels = F.size(F.filter(F.array(*powers), lambda p: p < F.col("nodes")))
    buckets = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("nodes") - F.lit(1)) / width).cast("long")))
    return nodes.select("*", bucket).join(counts.select("part", levels.alias("levels"), buckets.alias("bucket")), ["part", "bucket"]).drop("bucket")


def merkle_manifest(rows: DataFrame, leaf: Column, part: str, order: str, fanout: int = 2, **keep: Column) -> DataFrame:
    """Digest tree over ``rows``, with a proof for each of them.

    ``leaf`` is the digest of a row. The rows of each value of ``part`` are the leaves of a tree
    of their own, ascending by ``order``: every ``fanout`` nodes in a row, or fewer at the end,
    become the SHA-256 of their digests, until one is left, the subroot. The subroots, ascending
    by ``part``, become the root in the same way; they are few enough to be ordered in one task.
    NULL comes first in both orders; rows with equal ``order`` follow their digest.

    Returns ``part``, ``order``, leaf, subroot, root, the ``keep`` columns and ``proof``: level by
    level the digests left and right of the row's ancestor. An empty table gives no rows.
    """
    leaves = cut_lineage(rows.select(F.struct(F.col(part).alias("value")).alias("part"), F.col(order).alias("key"), leaf.alias("digest"),
                                     F.struct(F.lit(0).alias("_"), *[c.alias(name) for name, c in keep.items()]).alias("kept")))
    # Ranges of the whole order are the buckets in which leaves are counted.
    ranged = leaves.repartitionByRange("part", "key", "digest").withColumn("range", F.spark_partition_id().cast("long"))
    placed = rank_in_order(cut_lineage(ranged), ["part"], [F.col("key"), F.col("digest")], F.col("range"), "place")
    placed = cut_lineage(placed.withColumn("place", F.col("place") - F.lit(1)))
    proofs, subroots = _prove(_with_levels(placed, fanout), fanout)

    top = cut_lineage(rank_in_order(subroots.withColumn("value", F.col("part")), [], [F.col("value")], F.lit(0), "place")
                      .select(F.struct(F.lit(0).alias("value")).alias("part"), (F.col("place") - F.lit(1)).alias("place"), "digest", "value"))
    top_proofs, root = _prove(_with_levels(top.select("part", "place", "digest"), fanout), fanout)
    tops = (top.select("place", F.col("value").alias("part"), F.col("digest").alias("subroot"))
            .join(top_proofs.select("place", F.col("proof").alias("top")), "place").drop("place")
            .crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))))
    return (proofs.join(tops, "part")
            .select(F.col("part.value").alias(part), F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root",
                    *[F.col("kept")[name].alias(name) for name in keep], F.concat("proof", "top").alias("proof")))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of ``proof`` in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
