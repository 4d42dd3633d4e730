"""Lines of documents as rows, and documents without some of their lines.

A document is known by a struct of its doc_id and the hash of its text. A struct is never
NULL, so rows without an id take part in joins, and rows that repeat an id with another text
stay apart. Rows repeated as a whole share the key and get the same result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def document_lines(docs: DataFrame, *extra: Column) -> DataFrame:
    """One row per line: ``document``, any ``extra`` columns, ``at`` (from 0) and ``line``."""
    return docs.select(document_key().alias("document"), *extra, F.posexplode(F.split("text", "\n")).alias("at", "line"))


def without_lines(docs: DataFrame, dropped: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with their lines at the positions ``dropped`` (document, at, chars) taken out.

    Returns ``row`` (the columns of ``docs`` as a struct), ``text`` (what is left),
    ``n_dropped`` and ``n_left`` lines, and ``lost``, the share of characters that went.
    Without ``keep_text`` the texts, old and new, are NULL, which spares moving them.
    """
    gone = F.collect_set(F.struct("at", "chars")).alias("gone")
    lists = dropped.groupBy("document").agg(gone).select(
        "document", F.col("gone.at").alias("gone"), F.aggregate("gone", F.lit(0).cast("long"), lambda n, x: n + x["chars"]).alias("gone_chars"))
    others = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in docs.columns if c != "text"])
    sized = docs.select(document_key().alias("document"), others.alias("others"), (F.col("text") if keep_text else F.lit(None).cast("string")).alias("source"), F.char_length("text").alias("chars"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    joined = sized.join(lists, "document", "left")
    lines = F.split("source", "\n")
    row = F.struct(*[F.col("source").alias(c) if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - F.lit(1)), F.col("gone"))
    left = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    n_dropped = F.coalesce(F.size("gone"), F.lit(0))
    return joined.select(row.alias("row"), F.when(F.col("gone").isNull(), F.col("source")).otherwise(left).alias("text"),
                         n_dropped.alias("n_dropped"), (F.col("n_lines") - n_dropped).alias("n_left"),
                         F.coalesce(F.col("gone_chars") / F.nullif("chars", F.lit(0)), F.lit(0.0)).alias("lost"))
