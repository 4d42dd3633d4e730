"""Removal of long byte strings that occur more than once in a corpus.

Sorting every suffix of the corpus takes many times its size on disk. Here only samples are
sorted and joined. Each window of ``length`` bytes is represented by an anchor, the string of
``ANCHOR`` bytes in it with the smallest hash; equal windows have equal anchors at equal
places. Neighbouring windows share an anchor most of the time and form a block. Then:

1. anchors that occur once settle all windows of their blocks as unique;
2. blocks that occur again as a whole settle all their windows as repeated;
3. only the remaining blocks, at the edges of repeated text, meet the blocks of the same
   anchor, and their windows are compared one by one. Of equal blocks one is enough there.

Filters of fixed size carry what earlier steps found into the next scan of the texts, so
texts themselves are moved once, for the removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.groups import whole_groups
from turnstile.llm.lines import document_key
from turnstile.llm.presence import filter_array, in_filter
from turnstile.session import cut_lineage

ANCHOR = 32
CHUNK = 1 << 20
FILTER_WORDS = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.uint64(CHUNK - 1)

ANCHOR_BLOCKS = 10_000

FOUND = "array<struct<start: bigint, count: int, anchor: bigint, hash: bigint, content: binary>>"
_FOUND = pa.struct([("start", pa.int64()), ("count", pa.int32()), ("anchor", pa.int64()), ("hash", pa.int64()), ("content", pa.binary())])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(CHUNK, base, np.uint64))])


class Blocks:
    """Finds the blocks of texts, chunk by chunk."""

    def __init__(self, length: int):
        self.length = length
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def chunks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Bytes of up to ``CHUNK``, and for each stretch of one text in them its text, its
        start in that text and its end in the chunk. A text longer than a chunk goes on in
        the next one, so far back that no window is lost."""
        parts, owners, starts, size = [], [], [], 0

        def full():
            return np.concatenate(parts), np.array(owners), np.array(starts), np.cumsum([p.size for p in parts])

        for i, text in enumerate(texts):
            raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            at = 0
            while raw.size - at >= self.length:
                if CHUNK - size < min(raw.size - at, CHUNK // 2):
                    yield full()
                    parts, owners, starts, size = [], [], [], 0
                part = raw[at:at + CHUNK - size]
                parts.append(part)
                owners.append(i)
                starts.append(at)
                size += part.size
                at += part.size - self.length + 1
        if parts:
            yield full()

    def find(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """First window, number of windows, anchor and hash of every block of a chunk."""
        running = self.running(data)
        grams = _mix((running[ANCHOR:] - running[:-ANCHOR]) * self.down[:data.size - ANCHOR + 1])
        width = self.length - ANCHOR + 1
        # The smallest hash in each window; of equal ones the first, since the place is part of the number.
        ranked = (grams & ~_PLACES) | np.arange(grams.size, dtype=np.uint64)
        padded = np.full(-(-grams.size // width) * width, np.iinfo(np.uint64).max)
        padded[:grams.size] = ranked
        rows = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = data.size - self.length + 1
        anchor = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & _PLACES).astype(np.int64)
        inside = np.ones(windows, bool)  # windows that do not run over the end of a text
        for end in ends[:-1]:
            inside[max(0, end - self.length + 1):end] = False
        new = np.ones(windows, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        stop = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside) + 1
        return first, stop - first, grams[anchor[first]], self.hashes(running, first, stop + self.length - 1)

    def running(self, data: np.ndarray) -> np.ndarray:
        """The running hash of a chunk, from which any string in it gets its own."""
        out = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:data.size], out=out[1:])
        return out

    def hashes(self, running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((running[end] - running[start]) * self.down[start])


def _listed(texts: int, owner: np.ndarray, *columns: np.ndarray | pa.Array) -> pa.Array:
    """Rows in the order of their text as one list per text."""
    offsets = pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32())
    arrays = [pa.array(c.view(np.int64) if getattr(c, "dtype", None) == np.uint64 else c, f.type) for c, f in zip(columns, _FOUND)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(arrays, fields=list(_FOUND)))


def sampled_blocks(text: Column, length: int, anchors: np.ndarray | None = None, blocks: np.ndarray | None = None) -> Column:
    """Blocks of every text: start of the first window, count of windows, anchor and hash.

    With the filter ``anchors``, only blocks whose anchor may be in it. With ``blocks``, only
    those whose hash may be in that one too, and with the bytes of all their windows (content).
    """
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Blocks(length)
        for texts in batches:
            rows, contents = [], []
            for data, owners, starts, ends in finder.chunks(texts):
                found = finder.find(data, ends)
                if anchors is not None:
                    wanted = in_filter(found[2], anchors)
                    if blocks is not None:
                        wanted &= in_filter(found[3], blocks)
                    found = tuple(f[wanted] for f in found)
                first, count = found[:2]
                if blocks is not None:
                    raw = data.tobytes()
                    contents += [raw[s:s + n + length - 1] for s, n in zip(first.tolist(), count.tolist())]
                stretch = np.searchsorted(ends, first, "right")
                begin = np.concatenate([[0], ends[:-1]])
                rows.append((owners[stretch], first - begin[stretch] + starts[stretch], *found[1:]))
            columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, np.int64)] * 5
            content = pa.array(contents, pa.binary()) if blocks is not None else pa.nulls(columns[0].size, pa.binary())
            yield _listed(len(texts), *columns, content)

    return find(text)


def _compare(length: int):
    """Compare the windows of blocks that have one anchor; rows arrive sorted by it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Blocks(length)
        for group in whole_groups(batches):
            table = group.combine_chunks()
            anchor, start, count = (table.column(n).to_numpy() for n in ("anchor", "start", "count"))
            block = np.repeat(np.arange(count.size), count)
            inner = np.arange(block.size) - np.repeat(np.cumsum(count) - count, count)
            hashes, size = [], 0
            waiting: list[np.ndarray] = []

            def close() -> None:
                data = np.concatenate(waiting)
                sizes = np.array([w.size for w in waiting])
                at = np.repeat(np.cumsum(sizes) - sizes, sizes - length + 1)
                number = np.arange(at.size) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
                hashes.append(finder.hashes(finder.running(data), at + number, at + number + length))

            for content in table.column("content"):
                raw = np.frombuffer(content.as_py(), np.uint8)
                if size + raw.size > CHUNK:
                    close()
                    waiting, size = [], 0
                waiting.append(raw)
                size += raw.size
            close()
            key = _mix(np.concatenate(hashes) + _mix(anchor.view(np.uint64))[block])
            order = np.argsort(key)
            same = np.diff(key[order]) == 0
            repeated = np.zeros(key.size, bool)
            repeated[order[np.append(same, False) | np.insert(same, 0, False)]] = True
            # Runs of repeated windows of one block become one stretch.
            before = np.insert(repeated[:-1], 0, False) & (inner > 0)
            after = np.append(repeated[1:], False) & (inner < count[block] - 1)
            first, last = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
            documents = table.column("document").take(pa.array(block[first]))
            yield from pa.table({"document": documents, "start": start[block[first]] + inner[first],
                                 "end": start[block[last]] + inner[last] + length}).to_batches()

    return compare


def _compare_large(blocks: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many blocks: every window is a row of its own."""
    windows = blocks.select("document", "start", "anchor", "content", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("at"))
    windows = windows.select("document", (F.col("start") + F.col("at")).alias("start"),
                             F.struct("anchor", F.xxhash64(F.substring("content", F.col("at") + 1, F.lit(length)))).alias("window"))
    again = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    return windows.join(again, "window").select("document", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Stretches (document, start, end) of UTF-8 bytes covered by repeated windows of ``length``.

    A window is repeated if the same bytes also start anywhere else, in any document or the
    same one, overlaps included. Stretches may overlap.
    """
    texts = docs.select(document_key().alias("document"), "text")
    every = texts.select(F.explode(sampled_blocks(F.col("text"), length)["anchor"]).alias("key"))
    anchors = filter_array(every.groupBy("key").count().where("count > 1").select("key"), FILTER_WORDS)
    blocks = cut_lineage(texts.select("document", F.explode(sampled_blocks(F.col("text"), length, anchors)).alias("b"))
                         .select("document", "b.start", "b.count", "b.anchor", "b.hash"))
    kinds = cut_lineage(blocks.groupBy("anchor", "hash").agg(F.count("*").alias("times")))
    whole = kinds.where("times > 1").select("anchor", "hash")
    settled = blocks.join(whole, ["anchor", "hash"]).select("document", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = filter_array(kinds.join(mixed, "anchor", "left_semi").select(F.col("hash").alias("key")), FILTER_WORDS)
    edge = (texts.select("document", F.explode(sampled_blocks(F.col("text"), length, anchors, edges)).alias("b"))
            .groupBy("b.anchor", "b.hash").agg(F.first(F.struct("document", "b.start", "b.count", "b.content")).alias("block"))
            .select("anchor", "block.*"))
    large = mixed.where(F.col("kinds") > ANCHOR_BLOCKS).select("anchor")
    schema = f"document {settled.schema['document'].dataType.simpleString()}, start long, end long"
    if large.isEmpty():
        small = edge
    else:
        small = edge.join(large, "anchor", "left_anti")
        settled = settled.unionByName(_compare_large(edge.join(large, "anchor", "left_semi"), length))
    compared = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), schema)
    return settled.unionByName(compared)


def _cut(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of the UTF-8 bytes, how many went, and in how many stretches."""
    raw = (text or "").encode()
    kept, at, stretches = [], 0, 0
    end = -1
    for s in sorted((s["start"], s["end"]) for s in spans or ()):
        if s[0] > end:
            kept.append(raw[at:s[0]])
            stretches += 1
        end = max(end, s[1])
        at = end
    left = b"".join([*kept, raw[at:]])
    return left, len(raw) - len(left), stretches


def remove_repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take every byte of ``docs`` (doc_id, text) out that a repeated window covers.

    Returns doc_id, ``kept`` (the remaining bytes, which may split a character), n_bytes,
    n_removed, n_spans (removed stretches) and kept_sha256. All occurrences go, the first
    included, and strings are judged on the input. A NULL text is empty. Rows repeated as a
    whole count as copies. An empty table gives no rows.
    """
    spans = repeated_spans(docs, length)
    lists = spans.groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            left, removed, stretches = _cut(text.as_py(), found.as_py())
            out.append({"kept": left, "n_bytes": len(left) + removed, "n_removed": removed, "n_spans": stretches,
                        "kept_sha256": hashlib.sha256(left).hexdigest()})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                        ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    joined = docs.select(document_key().alias("document"), "doc_id", "text").join(lists, "document", "left")
    return joined.select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
