"""Packing of tokenised documents into training sequences of fixed capacity.

Documents are dealt over partitions and packed there by best-fit decreasing. Lower
bounds from dual feasible functions tell how few sequences each partition could need.
Partitions that meet their bound are done; the others put the pieces of their unfilled
sequences together, deal them anew and pack them again for as long as that saves sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import cut_lineage

PIECES_PER_PARTITION = 50_000
PART_BYTES = 1 << 23
KNOWN_BYTES = 1 << 25
NOTHING = pa.scalar(b"", pa.large_binary())
# Letters whose lower case is one letter of the same alphabet, then punctuation without apostrophes.
MARKED_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[!-&(-/:-@\[-`{-~]*)$"
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def word_encoder(tokenizer_json: str) -> tuple[Callable[[str], bytes], bool]:
    """A function from a word to the little-endian 32-bit ids of its tokens, and whether the
    tokenizer ignores case and parts letters from punctuation, as it is asked here once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model

    def fresh(word: str) -> bytes:
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def bare(word: str) -> bytes:
        return array("I", [t.id for t in model.tokenize(word.translate(spelling))]).tobytes()

    # The steps before the model only spell such words in the model's letters, if the two ways agree.
    before = tokenizer.pre_tokenizer
    spelling = {ord(c): before.pre_tokenize_str(c)[0][0] for c in LETTERS if not c.isascii()} if before else {}
    plain = re.compile(f"[{LETTERS}]+").fullmatch if fresh(LETTERS) == bare(LETTERS) else lambda word: None

    def encode(word: str) -> bytes:
        return bare(word) if plain(word) else fresh(word)

    return encode, fresh("ÀBcé,.") == fresh("àbcé") + fresh(",.")


class TextEncoder:
    """Encodes texts word by word, as tokens never cross white space.

    Each distinct word of the texts given together is looked up once, and what was encoded
    is remembered in up to ``known_bytes``. With ``parts``, "The" and "the," share what is
    known of "the".
    """

    def __init__(self, encode: Callable[[str], bytes], parts: bool, known_bytes: int = KNOWN_BYTES):
        self.encode, self.parts, self.known_bytes = encode, parts, known_bytes
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _ids(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        new = words.dictionary.filter(pc.is_null(pc.index_in(words.dictionary, self.words)))
        if self.words.nbytes + self.ids.nbytes > self.known_bytes:
            self.words, self.ids, new = self.words[:0], self.ids[:0], words.dictionary
        found = pa.array([self.encode(w) for w in new.to_numpy(zero_copy_only=False)], pa.large_binary())
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, found])
        return self.ids.take(pc.index_in(words.dictionary, self.words)).take(words.indices)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as bytes; NULL counts as empty."""
        lists = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()).fill_null(""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        if self.parts:
            marked = pc.extract_regex(words.dictionary, MARKED_WORD)
            stems = pc.coalesce(pc.utf8_lower(pc.struct_field(marked, "stem")), words.dictionary)
            marks = pc.coalesce(pc.struct_field(marked, "mark"), "")
            ids = pc.binary_join_element_wise(self._ids(stems), self._ids(marks), NOTHING)
        else:
            ids = self._ids(words.dictionary)
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids.take(words.indices)), NOTHING)


def pieces_of(tokenizer_json: str, capacity: int, end_id: int, part_bytes: int = PART_BYTES):
    """The pieces of documents, tokenised in runs of whole texts of about ``part_bytes``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(*word_encoder(tokenizer_json))  # for this task only: the Python worker outlives it
        for batch in batches:
            filled = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(filled // part_bytes)) + 1).tolist(), batch.num_rows]
            rows = []
            for low, high in zip(cuts, cuts[1:]):
                for row, found in enumerate(encode(batch["text"][low:high]), low):
                    ids = found.as_py() + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, others)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        pa.default_memory_pool().release_unused()

    return cut


def tokenize_into_pieces(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts and cut those of more than ``capacity`` tokens into full pieces.

    Returns doc_id, piece (from 0), start, length and ids_crc32, the CRC-32 of the ids as
    little-endian 32-bit numbers. A NULL or empty text is just the end token. The
    tokenizer must not join tokens across white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(pieces_of(content, capacity, end_id), schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms: some bin has exactly r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = bin_, capacity - room
        if left := room - length:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, the best of two families of dual
    feasible functions: one ignores small items and rounds their partners up to whole
    bins, the other rounds every item down to a multiple of ``capacity / k``."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    for small in np.unique(lengths[lengths <= capacity // 2]).tolist():
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, -(-int((count * value).sum()) // capacity))
    for k in range(1, 21):
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, k * size, (k + 1) * size // capacity * capacity)  # times k
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def _parts(pieces: DataFrame) -> int:
    return max(1, -(-pieces.count() // PIECES_PER_PARTITION))


def _pack(pieces: DataFrame, capacity: int, turn: int, most_parts: int) -> DataFrame:
    """One round: deal pieces over partitions and pack each by best-fit decreasing.

    No round has more than ``most_parts`` partitions, so sequence ids are unique over all rounds.
    """
    parts = _parts(pieces)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group.length.to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)
        return group[columns].assign(
            sequence_id=((turn * most_parts + group.part.iloc[0]) << 32) + bins, offset=offsets,
            room=(capacity - used[bins]).astype(np.int64), gap=len(used) - fewest_bins(lengths, capacity))

    dealt = pieces.select(*columns, F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32"), F.lit(parts)).alias("part"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return dealt.groupBy("part").applyInPandas(pack, f"{schema}, sequence_id long, offset long, room long, gap long")


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None, rounds: int = 8) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of ``capacity`` tokens as found.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, its place in the sequence; pieces lie there without gaps. Only documents longer
    than a sequence are cut. Repeated rows are packed once each. An empty table gives no
    rows. ``tokenizer_file`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(tokenize_into_pieces(docs, capacity, file))
    most_parts = _parts(pieces)
    packed = cut_lineage(_pack(pieces, capacity, 0, most_parts))
    done = []
    for turn in range(1, rounds + 1):
        loose = F.col("gap") > 0, F.col("room") > 0
        pool = packed.where(loose[0] & loose[1])
        # Exchange pays only while the unfilled sequences together have room for a whole one.
        before = pool.groupBy("sequence_id").agg(F.max("room").alias("room")).agg(F.count("*"), F.sum("room")).first()
        if (before[1] or 0) < capacity:
            break
        again = cut_lineage(_pack(pool, capacity, turn, most_parts))
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before[0]:
            break
        done.append(packed.where(~(loose[0] & loose[1])))
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("room", "gap")
