"""Ready-to-run corpus jobs of ``(spark, folder)``.

``folder`` holds the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet.
Every job works on its whole table and returns one row per row of it unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.alignment import align_tokens
from turnstile.llm.decontamination import benchmark_blocks, find_matches, hit_words
from turnstile.llm.line_dedup import dedup_lines
from turnstile.llm.line_frequency import line_frequency_rules, text_measures
from turnstile.llm.main_text import main_text
from turnstile.llm.manifest import fold_proof, merkle_manifest, proof_digest, row_digest
from turnstile.llm.packing import pack_documents
from turnstile.llm.pieces import decode_pieces, encode_pieces
from turnstile.llm.quality import fit_classifier, quality_score
from turnstile.llm.repeated_spans import remove_repeated_spans
from turnstile.llm.sharding import shard_documents
from turnstile.llm.simhash import near_duplicates
from turnstile.llm.surrogates import replace_entities
from turnstile.sources.tables import table_path

SURROGATE_KEY = "CORPUS_SURROGATE_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a third of all ids by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures per document, and whether it is kept once lines that many documents of
    its source share are gone.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated runs of five.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    rules = line_frequency_rules(docs.withColumn("measures", text_measures(F.col("text"))), keep_text=False)
    m = F.col("row.measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return rules.select("row.doc_id", "row.measures.*", failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"),
                        "n_dropped", "lost")


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with emails, phone, card and IP numbers, secrets and names replaced.

    The key is read from the environment variable CORPUS_SURROGATE_KEY; without one, the
    surrogates are stable but anybody can derive them.
    """
    key = os.environ.get(SURROGATE_KEY, "").encode()
    replaced = replace_entities(_table(spark, folder, "documents").select("doc_id", "text"), key)
    return replaced.select("row.doc_id", "text", "n_entities")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page and its number of characters."""
    text = _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat, or almost repeat, an earlier line."""
    return dedup_lines(_table(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "text", "n_dropped", "n_left")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of tokenised documents and their places in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_classifier(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and its shard once there are 25."""
    placed = shard_documents(_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and of which items."""
    blocks = benchmark_blocks(_table(spark, folder, "benchmark"), 10)
    found = _table(spark, folder, "documents").select("doc_id", find_matches(F.col("text"), blocks).alias("found"))
    items = F.array_sort(F.array_distinct(F.filter("found.matches.item_id", lambda i: i.isNotNull())))
    digest = found.select("doc_id", "found.n_words", hit_words(F.col("found.hits")).alias("n_hit"), items.alias("items"), "found.matches")
    return digest.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = remove_repeated_spans(_table(spark, folder, "documents"), 200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in a sentencepiece vocabulary, as digests of their ids and of the text that these give back."""
    ids = encode_pieces(F.col("text"))
    encoded = _table(spark, folder, "documents").select("doc_id", ids.alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(decode_pieces(F.col("ids")), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its linked id pairs are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(_table(spark, folder, "documents"), groups=digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds after a seventh of them was changed."""
    docs = _table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = row_digest(*fields[:3], F.col("n_chars") + F.lit(1), F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proven = merkle_manifest(docs, row_digest(*fields), "lang", "doc_id", found=F.when(tampered, changed))
    folded = proven.withColumn("folded_root", fold_proof(F.coalesce("found", "leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
