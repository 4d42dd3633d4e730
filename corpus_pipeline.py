"""Cleaning and packing of a text corpus in stages.

Each stage takes what the one before it kept, written as Parquet, and all but the last
return the columns of ``documents``. ``run`` applies them to the documents of a folder that
also holds ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.decontamination import remove_contaminated
from turnstile.llm.line_dedup import dedup_lines
from turnstile.llm.packing import pack_documents
from turnstile.llm.quality import fit_classifier, quality_score
from turnstile.llm.queries import held_out
from turnstile.llm.simhash import first_of_each_group
from turnstile.session import cut_lineage
from turnstile.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely good than bad."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit_classifier(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier line (almost) equals, and documents of which nothing stays."""
    found = dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") == 0, F.col("row.n_chars")).otherwise(F.char_length("text"))
               if "n_chars" in docs.columns else None}
    return found.select(*[changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return first_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat ten consecutive words of a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
