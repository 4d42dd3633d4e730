"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, in any order and
    with repeats or loops. Returns (node, root) for every node that is not itself the
    smallest of its component; no rows for no links. Large-star and small-star steps
    alternate until nothing moves, in a logarithmic number of rounds in practice. Each
    step is an aggregation and a join on the node, which Spark splits where one node has
    very many links; nothing is collected.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.select(digest).first()
    while before[0][0]:
        edges = cut_lineage(_small_star(_large_star(edges)).distinct())
        after = edges.select(digest).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
