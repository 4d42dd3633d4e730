"""Removal of lines that many documents of one host share.

Menus, notices and templates repeat from page to page of a host, while prose does not.
Every normalised line is hashed, and the distinct documents that hold it are counted per
host. Lines above the limit go, and a document that loses most of its text goes as a whole.
Copies of one text count as one document, so that copying alone does not make text a template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.lines import document_lines, without_lines
from turnstile.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
PART_BYTES = 4_000_000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are no ASCII white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a run of ``window`` words that its text (``owner``) has twice or more."""
    covered = np.zeros(codes.size, bool)
    if codes.size < window:
        return covered
    starts = np.flatnonzero(owner[:codes.size - window + 1] == owner[window - 1:])
    if not starts.size:
        return covered
    mixed = _mix(codes.astype(np.uint64) + np.uint64(1))
    key = owner[starts].astype(np.uint64)
    for k in range(window):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + mixed[starts + k])
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    again = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
    for k in range(window):
        covered[again + k] = True
    return covered


def measure_texts(texts: pa.Array, window: int = 5) -> pa.StructArray:
    """Base measures of whole texts; a NULL text has no words.

    n_words and word_chars count words and their code points, n_symbols the characters
    ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words inside runs of ``window`` words that occur twice or more.
    """
    raw = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, content = raw.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(raw) + 1, raw.offset * 8)
    data = np.frombuffer(content, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    # A line break between texts keeps their words apart.
    spaced = np.insert(data, bounds[1:-1], 10) if len(raw) > 1 else data
    first = bounds[:-1] + np.arange(len(raw))
    starts, ends = _word_bounds(spaced)
    owner = np.searchsorted(first, starts, "right") - 1

    def per_text(at: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
        return pa.array(np.bincount(at, weights, len(raw)).astype(np.int64))

    points = np.concatenate([[0], np.cumsum((spaced & 0xC0) != 0x80)])
    # Words and what lies between them, as one array over the same bytes.
    cuts = np.empty(2 * starts.size + 1, np.int64)
    cuts[0], cuts[1::2], cuts[2::2] = 0, starts, ends
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), cuts.size - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(spaced))])
    codes = pieces.dictionary_encode().indices.to_numpy()[1::2] if starts.size else np.empty(0, np.int64)
    covered = repeated_words(codes, owner, window)
    symbols = np.flatnonzero(np.isin(spaced, np.frombuffer(SYMBOLS, np.uint8)))
    doubled = np.zeros(len(raw), np.int64)
    for i, text in enumerate(raw):
        seen: set[bytes] = set()
        for line in text.as_py().split(b"\n"):
            if line in seen:
                doubled[i] += bool(line.strip(b" \t\n\r\x0b\x0c"))
            else:
                seen.add(line)
    return pa.StructArray.from_arrays(
        [per_text(owner), per_text(owner, points[ends] - points[starts]), per_text(np.searchsorted(first, symbols, "right") - 1),
         pa.array(doubled), per_text(owner[covered])],
        names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def measure_in_parts(texts: pa.Array, window: int = 5, part_bytes: int = PART_BYTES) -> pa.Array:
    """``measure_texts`` over runs of whole texts of about ``part_bytes``, to bound the memory of its arrays."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(filled // part_bytes)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([measure_texts(texts[low:high], window) for low, high in zip(cuts, cuts[1:])])


def text_measures(text: Column, window: int = 5) -> Column:
    """Column of ``measure_texts`` as a struct."""
    @F.arrow_udf(f"struct<{MEASURES.replace(' long', ': bigint')}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield measure_in_parts(texts, window)

    return measure(text)


def frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = 20, min_share: float = 0.001) -> DataFrame:
    """Positions (document, at, chars) of lines that too many documents of their host have.

    A line is compared by its letters, in lower case, so that dates, counts and punctuation
    do not tell notices apart; lines without letters are no notices. The limit for a host is
    ``min_documents`` distinct texts, or ``min_share`` of the host's texts where that is more.
    A NULL host is a host of its own.
    """
    letters = F.trim(F.regexp_replace(F.lower("line"), "[^\\p{L}]+", " "))
    lines = (document_lines(docs, F.struct(F.col(host).alias("name")).alias("host"))
             .select("document", "host", "at", F.char_length("line").alias("chars"), letters.alias("letters"))
             .where("letters <> ''").select("document", "host", "at", "chars", F.xxhash64("letters").alias("hash")))
    lines = cut_lineage(lines)
    # Distinct texts first, so that a line that a third of all documents have is counted by many tasks.
    counts = (lines.select("host", "hash", "document.text_hash").distinct().groupBy("host", "hash").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > min_documents))
    sizes = lines.select("host", "document.text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    frequent = counts.join(sizes, "host").where(F.col("documents") > min_share * F.col("texts")).select("host", "hash")
    return lines.join(frequent, ["host", "hash"]).select("document", "at", "chars")


def line_frequency_rules(docs: DataFrame, host: str = "source", max_loss: float = 0.5, keep_text: bool = True, **limits) -> DataFrame:
    """Take frequent lines out of ``docs`` and tell which documents are depleted by that.

    Returns ``row`` (the document as it was), ``text`` (what is left), ``n_dropped`` and
    ``n_left`` lines, ``lost`` (the share of characters that went) and ``depleted``: more
    than ``max_loss`` went. See ``frequent_lines`` for the limits. A document without text
    loses nothing. An empty table gives no rows. Without ``keep_text`` only the verdicts are made.
    """
    found = without_lines(docs, frequent_lines(docs, host, **limits), keep_text)
    return found.withColumn("depleted", F.col("lost") > max_loss)
