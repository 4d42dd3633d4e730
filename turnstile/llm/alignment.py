"""Alignment of two tokenizers' vocabularies over a corpus, by inverted bitmaps of id pairs.

Both tokenizers cut the same bytes, and two tokens are linked where their bytes overlap.
Documents are indexed in shelves. For each id pair a shelf holds compressed bitmaps of its
documents, one for every binary digit of the number of links there (multiplicity planes). The
planes OR-ed give the documents with that pair; their bits are counted and added over all
shelves. Every shelf then gets back the counts of its own pairs and walks its planes once more
to score its documents. No task holds all documents of a pair.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from turnstile.session import cut_lineage

BLANK = "▁"
# Both tokenizers start a token at a single blank before a word.
SINGLE_BLANK = re.compile(f"(?<=[^ {BLANK}]) (?=[^\\s{BLANK}])")
OTHER_BLANK = re.compile(f" [\\s{BLANK}]|{BLANK} |^ | $")
UNITS_PER_SHELF = 1 << 18
DOCUMENTS_PER_SHELF = 1 << 16
CACHED_UNITS = 1 << 19
# The tokenizers hold some kilobytes for each text of a call.
UNITS_PER_CALL = 1 << 13
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Units:
    """Stretches of text between two single blanks, each aligned once and then remembered."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        # Byte-level entries write each byte as one character: itself if printable, else the next one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        of_character = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = {i: entry for entry, i in self.a.get_vocab(with_added_tokens=False).items()}
        a_bytes = [bytes(map(of_character.__getitem__, entries.get(i, ""))) for i in range(max(entries) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.bytes = a_bytes, b_bytes
        self.sizes = tuple(np.array(list(map(len, side))) for side in self.bytes)
        # Every id as it is written before another one of its side, and as the last one there.
        names = [f"{i}{mark}" for side, marks in zip(self.bytes, (",|", ",;")) for mark in marks for i in range(len(side))]
        self.names, self.name_sizes = np.array(names, object), np.array(list(map(len, names)))
        self.pair_numbers: dict[int, int] = {}  # A id << 32 | B id to its number
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.texts: list[str] = []
        self.measures = np.zeros((0, len(MEASURES)), np.int64)
        self.pairs = np.zeros(0, np.int64)  # the numbers of the linked pairs, unit by unit
        self.first = np.zeros(1, np.int64)

    def learn(self, units: list[str]) -> None:
        """Align ``units``, given without the blank before each.

        A unit that its tokens don't spell on both sides is left without tokens.
        """
        lists = [[e.ids for e in self.a.encode_batch_fast([" " + u for u in units], add_special_tokens=False)],
                 self.b.encode(units, num_threads=1)]
        wanted = b"".join([b" " + u.encode() for u in units])
        if any(b"".join([spelling[i] for ids in side for i in ids]) != wanted for spelling, side in zip(self.bytes, lists)):
            for i, unit in enumerate(units):
                if any(b"".join([spelling[i] for i in side[i]]) != b" " + unit.encode() for spelling, side in zip(self.bytes, lists)):
                    lists[0][i] = lists[1][i] = []
        # The tokens of all units lie behind one another on one axis of bytes.
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in lists)
        a_end, b_end = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
        low = np.searchsorted(b_end, a_end - self.sizes[0][a], "right")
        links = np.searchsorted(b_end - self.sizes[1][b], a_end, "left") - low
        partner = np.arange(links.sum()) + np.repeat(low - (np.cumsum(links) - links), links)
        pairs, place = np.unique(np.repeat(a, links) << 32 | b[partner], return_inverse=True)
        numbers = np.array([self.pair_numbers.setdefault(p, len(self.pair_numbers)) for p in pairs.tolist()], np.int64)

        # Groups end where tokens of both sides end. They are written in order, the tokens of A before those of B.
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        group = [np.searchsorted(cuts, end, "left") for end in (a_end, b_end)]
        last = [np.diff(g, append=-1) != 0 for g in group]
        name = np.concatenate([a + last[0] * len(self.bytes[0]), 2 * len(self.bytes[0]) + b + last[1] * len(self.bytes[1])])
        name = name[np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")]
        text = "".join(self.names[name].tolist())

        counts = [np.cumsum(list(map(len, side)), dtype=np.int64) for side in lists]
        unit_end = np.concatenate([[0], a_end])[counts[0]]
        counts += [np.searchsorted(cuts, unit_end, "right"), np.concatenate([[0], np.cumsum(links)])[counts[0]]]
        written = np.concatenate([[0], np.cumsum(self.name_sizes[name])])[counts[0] + counts[1]].tolist()
        self.index.update(zip(units, range(len(self.texts), len(self.texts) + len(units))))
        self.texts += [text[s:e] for s, e in zip([0, *written], written)]
        self.measures = np.concatenate([self.measures, np.diff(np.stack(counts, 1), axis=0, prepend=0)])
        self.first = np.concatenate([self.first, self.pairs.size + counts[3]])
        self.pairs = np.concatenate([self.pairs, numbers[place]])

    def numbers(self, lists: list[list[str]]) -> np.ndarray:
        """The number of every unit of ``lists``; all are known afterwards."""
        if len(self.texts) > CACHED_UNITS:
            self.forget()
        new = list(set().union(*lists).difference(self.index))
        for start in range(0, len(new), UNITS_PER_CALL):
            self.learn(new[start:start + UNITS_PER_CALL])
        return np.fromiter((self.index[u] for units in lists for u in units), np.int64, sum(map(len, lists)))


@lru_cache(1)
def _units(byte_tokenizer: str, piece_model: bytes) -> Units:
    """The tokenizers and what was aligned with them, kept for as long as the Python worker lives."""
    return Units(byte_tokenizer, piece_model)


def _or(cells: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of bitmaps at distinct ``cells`` (sorted), OR-ed from ``bits``."""
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[first], np.bitwise_or.reduceat(bits, first) if first.size else bits


def bitmap_planes(pair: np.ndarray, document: np.ndarray, links: np.ndarray) -> dict[str, np.ndarray]:
    """Compressed bitmaps of the documents of each pair, from rows sorted by pair and document.

    Only bytes with a bit are kept. A plane is the bitmap of the documents whose number of
    links has one binary digit set. ``n_docs`` counts the bits of all planes of a pair OR-ed.
    """
    cells, bits = pair << 13 | document >> 3, np.left_shift(1, document & 7).astype(np.uint8)
    planes = [_or(cells[on], bits[on]) for digit in range(int(links.max(initial=0)).bit_length()) for on in [links >> digit & 1 == 1]]
    cell, byte = (np.concatenate([part[i] for part in planes]) if planes else np.zeros(0, np.int64) for i in (0, 1))
    digit = np.repeat(np.arange(len(planes)), [part[0].size for part in planes])
    order = np.argsort(cell, kind="stable")
    held, any_bits = _or(cell[order], byte[order])
    return {"n_docs": np.bincount(held >> 13, np.bitwise_count(any_bits)).astype(np.int64),
            "pair": cell >> 13, "digit": digit, "place": cell & 8191, "bits": byte}


def score_documents(planes: dict[str, np.ndarray], documents: int, values: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of ``values`` per pair, its sum over all links of every document."""
    on = np.unpackbits(planes["bits"].astype(np.uint8)[:, None], axis=1, bitorder="little")
    cell, bit = np.nonzero(on)
    document, pair = planes["place"][cell] * 8 + bit, planes["pair"][cell]
    links = np.left_shift(1, planes["digit"][cell].astype(np.int64))
    sums = [np.zeros(documents, np.int64) for _ in values]
    for total, value in zip(sums, values):
        np.add.at(total, document, links * value[pair])
    return sums


PLANES = {"pair": "<i4", "digit": "u1", "place": "<u2", "bits": "u1"}
SHELF = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("n_docs", pa.list_(pa.int64())), ("documents", pa.int32()),
                   *((name, pa.binary()) for name in PLANES)])
SHELF_TYPE = "struct<a: array<int>, b: array<int>, n_docs: array<bigint>, documents: int, " + ", ".join(f"{n}: binary" for n in PLANES) + ">"


def index_shelf(units: Units, lists: list[list[str]]) -> tuple[np.ndarray, list[str], dict]:
    """Measures and groups of some documents, given as lists of units, and the index of their pairs."""
    unit = units.numbers(lists)
    document = np.repeat(np.arange(len(lists)), list(map(len, lists)))
    # The tokens of a document with an unspelled unit would not spell its text.
    void = np.bincount(document, units.measures[unit, 0] == 0, len(lists)) > 0
    unit, document = unit[~void[document]], document[~void[document]]
    measures = np.stack([np.bincount(document, units.measures[unit, i], len(lists)) for i in range(len(MEASURES))], 1).astype(np.int64)
    ends = np.cumsum(np.bincount(document, minlength=len(lists))).tolist()
    texts = list(map(units.texts.__getitem__, unit.tolist()))
    groups = ["".join(texts[s:e])[:-1] for s, e in zip([0, *ends], ends)]

    links = units.measures[unit, 3]
    at = np.arange(links.sum()) + np.repeat(units.first[unit] - (np.cumsum(links) - links), links)
    held = np.sort(units.pairs[at] << 16 | np.repeat(document, links))
    first = np.flatnonzero(np.diff(held, prepend=-1))
    pairs, pair = np.unique(held[first] >> 16, return_inverse=True)
    planes = bitmap_planes(pair, held[first] & 0xFFFF, np.diff(first, append=held.size))
    ids = np.array(list(units.pair_numbers), np.int64)[pairs]
    shelf = {"a": ids >> 32, "b": ids & 0xFFFFFFFF, "n_docs": planes["n_docs"], "documents": len(lists)}
    return measures, groups, shelf | {name: planes[name].astype(kind).tobytes() for name, kind in PLANES.items()}


def _shelves(byte_tokenizer: str, piece_model: bytes, id_type: pa.DataType):
    def shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _units(byte_tokenizer, piece_model)
        number = TaskContext.get().partitionId() << 32
        ids, lists, size = [], [], 0

        def filled() -> pa.RecordBatch:
            measures, groups, shelf = index_shelf(units, lists)
            columns = [pa.array(ids, id_type), pa.array([number] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int32()),
                       *map(pa.array, measures.T), pa.array(groups, pa.string()), pa.array([shelf] + [None] * (len(ids) - 1), SHELF)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "shelf", "place", *MEASURES, "groups", "index"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                ids.append(doc_id.as_py())
                lists.append([] if not text else SINGLE_BLANK.split(text) if OTHER_BLANK.search(text) else text.split(" "))
                size += len(lists[-1])
                if size >= UNITS_PER_SHELF or len(ids) == DOCUMENTS_PER_SHELF:
                    yield filled()
                    ids, lists, size, number = [], [], 0, number + 1
        if ids:
            yield filled()

    return shelves


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shelf, index = batch.column("shelf")[row], batch.column("index")[row]
            planes = {name: np.frombuffer(index[name].as_py(), kind) for name, kind in PLANES.items()}
            scores = batch.column("scores")[row].values
            values = [scores.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("best", "count")]
            sums = score_documents(planes, index["documents"].as_py(), values)
            columns = [pa.array([shelf.as_py()] * sums[0].size, pa.int64()), pa.array(np.arange(sums[0].size, dtype=np.int32)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["shelf", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None,
                 groups: Column | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every text of ``docs`` (doc_id, text).

    A is a byte-level tokenizers file, given a blank and the text; B is a sentencepiece model,
    which puts the blank there itself. They default to byte_bpe_50k.json and piece_bpe_32k.model
    in TOKENIZER_DIR. Returns doc_id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the stretches
    between places where tokens of both end; ``n_links``, the pairs of tokens that share a byte;
    ``groups``, the ids of each group as ``a1,a2|b1;a3|b2``; ``n_best``, the links whose id pair
    is in as many documents as any pair of that A id; and ``count_sum``, the sum over all links
    of the documents that hold the pair. ``groups`` may be an expression over that text, so that
    only its result, such as a digest, is stored.

    NULL and empty texts, and texts that the tokens of either side don't spell, have no tokens:
    zeros and an empty text of groups. Repeated rows count once each. An empty table gives no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_content = file.read()
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        b_content = file.read()
    id_type = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", "text").mapInArrow(
        _shelves(a_content, b_content, to_arrow_type(id_type)),
        f"doc_id {id_type.simpleString()}, shelf long, place int, {', '.join(f'{m} long' for m in MEASURES)}, groups string, index {SHELF_TYPE}")
    found = cut_lineage(rows if groups is None else rows.withColumn("groups", groups))

    index = found.where(F.col("index").isNotNull()).select("shelf", "index")
    pairs = index.select("shelf", F.posexplode(F.arrays_zip("index.a", "index.b", "index.n_docs")).alias("at", "pair")).select("shelf", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    back = (pairs.join(counts, ["a", "b"]).groupBy("shelf")
            .agg(F.array_sort(F.collect_list(F.struct("at", "count", "best"))).alias("scores")))
    scored = index.join(back, "shelf").mapInArrow(_score, "shelf long, place int, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    return (found.drop("index").join(scored, ["shelf", "place"], "left")
            .select("doc_id", *MEASURES, "groups", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum")))
