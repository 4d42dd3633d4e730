"""Removal of documents that repeat benchmark text word for word.

Every batch of documents is one shard. Its words are numbered by the benchmark's
vocabulary, its suffixes are sorted into a suffix array, and every suffix of every
benchmark item is looked up in it by binary search. Suffixes that run into an unknown
word before the shortest window ends can match nothing and are left out of the array,
which keeps it small.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_BYTES = 16_000_000

FOUND = ("struct<n_words: bigint, hits: array<struct<start: int, end: int>>, "
         "matches: array<struct<item_id: string, start: int, length: int>>>")
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def words_of(text: str | None) -> list[bytes]:
    """Words: runs of digits, letters a-z (A-Z lower-cased) and anything outside ASCII."""
    return WORD.findall((text or "").encode().translate(LOWER))


def _padded(codes: np.ndarray, at: np.ndarray, lengths: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Sortable keys of ``width`` codes from each position on, ``fill`` after its length."""
    steps = np.arange(width)
    taken = codes[np.minimum(at[:, None] + steps, codes.size - 1)]
    return np.where(steps < lengths[:, None], taken, fill).astype(">u4").view(f"S{4 * width}").ravel()


@dataclass
class TestSuffixes:
    """All suffixes of a block of benchmark items, ready to be looked up."""

    vocabulary: dict[bytes, int]
    items: list[str | None]
    low: np.ndarray
    high: np.ndarray
    item: np.ndarray
    place: np.ndarray
    length: np.ndarray
    width: int

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> TestSuffixes:
        vocabulary: dict[bytes, int] = {}
        codes, at, item, length, size = [0], [], [], [], 1
        for number, (_, text) in enumerate(items):
            words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            if words:
                width = min(window, len(words))
                starts = range(size, size + len(words) - width + 1)
                at.extend(starts)
                item.extend([number] * len(starts))
                length.extend([width] * len(starts))
                codes.extend([*words, 0])
                size += len(words) + 1
        flat, at_, length_ = np.array(codes), np.array(at, dtype=np.int64), np.array(length, dtype=np.int64)
        low, high = (_padded(flat, at_, length_, window, fill) for fill in (0, 0xFFFFFFFF))
        return cls(vocabulary, [i for i, _ in items], low, high, np.array(item, dtype=np.int64), at_, length_, window)

    def search(self, texts: pa.Array) -> pa.Array:
        """Per text: its number of words, merged word spans that any window covers, and for
        each item with an occurring window the longest match and where it starts."""
        known = self.vocabulary.get
        parts, sizes = [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            words = words_of(text.as_py())
            sizes[i] = len(words)
            parts.append(np.fromiter((known(w, 0) for w in words), np.int64, len(words)))
            parts.append(np.zeros(1, np.int64))
        codes = np.concatenate([np.zeros(1, np.int64), *parts])
        starts = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
        spans, matches = self._occurrences(codes, starts)
        return pa.StructArray.from_arrays([pa.array(sizes), spans, matches], names=["n_words", "hits", "matches"])

    def _occurrences(self, codes: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
        texts = starts.size - 1
        ends = np.flatnonzero(codes == 0)
        run = ends[np.searchsorted(ends, np.arange(codes.size))] - np.arange(codes.size)
        suffixes = np.flatnonzero(run >= (self.length.min() if self.length.size else codes.size + 1))
        keys = _padded(codes, suffixes, run[suffixes], self.width, 0)
        order = np.argsort(keys, kind="stable")
        array, keys = suffixes[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        count = np.maximum(last - first, 0)
        suffix = np.repeat(np.arange(count.size), count)
        where = array[np.repeat(first, count) + np.arange(suffix.size) - np.repeat(np.cumsum(count) - count, count)]
        length = self.length[suffix]

        edge = np.zeros(codes.size + 1, np.int64)
        np.add.at(edge, where, 1)
        np.add.at(edge, where + length, -1)
        hit = np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
        text = np.searchsorted(starts, begin, "right") - 1
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(begin - starts[text], pa.int32()), pa.array(end - starts[text], pa.int32())],
                                       fields=list(_SPANS.value_type)))

        # Matches of neighbouring suffixes at neighbouring words are one longer match.
        shift = where - self.place[suffix]
        by = np.lexsort((where, shift))
        where, shift, length, item = where[by], shift[by], length[by], self.item[suffix][by]
        new = np.ones(where.size, bool)
        new[1:] = (shift[1:] != shift[:-1]) | (where[1:] != where[:-1] + 1) | (item[1:] != item[:-1])
        opened = np.flatnonzero(new)
        closed = np.append(opened[1:], where.size)[:opened.size] - 1
        item, begin, length = item[opened], where[opened], where[closed] + length[closed] - where[opened]
        text = np.searchsorted(starts, begin, "right") - 1
        best: dict[tuple[int, str | None], tuple[int, int]] = {}
        for t, i, b, n in zip(text.tolist(), item.tolist(), (begin - starts[text]).tolist(), length.tolist()):
            key = t, self.items[i]
            best[key] = min(best.get(key, (0, 0)), (-n, b))
        listed: list[list[dict]] = [[] for _ in range(texts)]
        for (t, i), (n, b) in best.items():
            listed[t].append({"item_id": i, "start": b, "length": -n})
        return spans, pa.array(listed, _MATCHES)


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int = BLOCK_BYTES) -> list[TestSuffixes]:
    """The suffixes of ``benchmark`` (item_id, text) in blocks of about ``block_bytes`` text.

    Each block is sent to the executors on its own, so a benchmark of any size is searched
    whole while what is held at once stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [TestSuffixes.of([tuple(r) for r in items.where(block == i).collect()], window) for i in range(blocks)]


def find_matches(text: Column, blocks: list[TestSuffixes]) -> Column:
    """Verbatim benchmark matches of ``text`` as a struct.

    ``n_words`` is the number of words; ``hits`` the word spans [start, end) that occurring
    windows cover, merged within a block of the benchmark; ``matches`` gives for each item
    with an occurring window the longest match and its first location. Items with equal
    ids count as one. A NULL text has no words.
    """
    def search_in(suffixes: TestSuffixes) -> Column:
        @F.arrow_udf(FOUND)
        def search(texts: pa.Array) -> pa.Array:
            return suffixes.search(texts)

        return search(text)

    found = [search_in(b) for b in blocks or [TestSuffixes.of([], 1)]]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), F.flatten(F.array(*[f["hits"] for f in found])).alias("hits"),
                    F.flatten(F.array(*[f["matches"] for f in found])).alias("matches"))


def hit_words(hits: Column) -> Column:
    """Number of words that the spans cover, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(state["end"], span["start"]))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["n"] + fresh).cast("long").alias("n"))

    return F.aggregate(F.array_sort(hits), zero, add, lambda s: s["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no ``window`` consecutive words of any benchmark item.

    An item of fewer words counts as one window. All columns stay; a row without text stays.
    """
    found = find_matches(F.col("text"), benchmark_blocks(benchmark, window))
    return docs.where(F.size(found["hits"]) == 0)
