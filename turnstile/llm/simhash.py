"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits. It is split into ``max_bits + 2`` blocks; two fingerprints
that differ in at most ``max_bits`` bits agree on at least two whole blocks. Joining on
every pair of blocks therefore meets every close pair, and the Hamming distance is then
checked exactly. Equal fingerprints are merged first, so groups of copies of any size
take part as one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.groups import whole_groups
from turnstile.llm.lines import document_key
from turnstile.session import cut_lineage

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASHES_AT_ONCE = 1 << 16
CELL_ROWS = 100_000


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of ``text`` as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased. Each shingle of
    ``shingle`` words, repeats included, votes with its XXH64; a bit is set if more than
    half of the hashes have it. Fewer words form one shingle; no words give 0.
    """
    words = WORD.findall((text or "").encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle, len(words))
    starts = [0, *ends]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e - 1], 42) for s, e in zip(starts, ends[width - 1:])),
                         dtype="<u8", count=len(words) - width + 1)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Column of fingerprints of ``text``; see ``text_fingerprint``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def _block_pairs(max_bits: int) -> list[int]:
    """Masks (signed) of every pair of blocks."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [(m ^ (1 << 63)) - (1 << 63) for m in (a | b for a, b in combinations(blocks, 2))]


def near_groups(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first) that connect what lies within ``max_bits`` of each other.

    Grows one group at a time and compares each member only with prints that have no
    group yet, so a dense group costs few passes and gives one link a member.
    """
    members, firsts, left = [], [], prints
    while left.size > 1:
        first, left, open_ = left[0], left[1:], [left[0]]
        while open_ and left.size:
            near = np.bitwise_count((left ^ open_.pop()).view(np.uint64)) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                open_.extend(found)
                members.append(found)
                firsts.append(np.full(found.size, first))
    none = prints[:0]
    return np.concatenate([none, *members]), np.concatenate([none, *firsts])


def _cell_links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            cells, prints = (table.column(i).to_numpy() for i in (0, 1))
            cuts = np.flatnonzero(np.diff(cells)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [cells.size]])
            full = ends - starts > 1
            found = [near_groups(prints[s:e], max_bits) for s, e in zip(starts[full], ends[full])]
            sides = [np.concatenate([prints[:0], *(f[i] for f in found)]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in sides], names=["a", "b"])

    return links


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column ``fingerprint`` without repeats. Not every close pair is
    listed, but the links connect exactly what the close pairs connect. A cell, meaning
    the prints that agree on two given blocks, is handled in parts of about ``CELL_ROWS``
    prints, every part with every other, when it is larger than that.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(_block_pairs(max_bits))])
    cells = prints.select("fingerprint", F.explode(keys).alias("cell"))
    large = (cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
             .select("cell", F.ceil(F.col("count") / F.lit(CELL_ROWS)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = (cells.join(large, "cell").select("fingerprint", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint"))
    whole = cells.join(large, "cell", "left_anti").select("cell", "fingerprint")
    return (whole.unionByName(split).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_cell_links(max_bits), "a long, b long"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Per row its fingerprint, and per fingerprint the first document of its group.

    Documents are ordered by doc_id, those without one last, then by the hash of their text.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = cut_lineage(docs.select(order.alias("document"), simhash(F.col("text"), shingle).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("document").alias("first"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = cut_lineage(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return marked, rooted.select("fingerprint", "root").join(firsts, "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    row of ``docs``: doc_id, fingerprint (long) and component_id, the smallest doc_id of
    the group. A document without words has fingerprint 0 and is linked like any other;
    a NULL text has no words. Repeated rows share a group. An empty table gives no rows.
    """
    marked, groups = _grouped(docs, shingle, max_bits)
    return (marked.join(groups.select("fingerprint", F.col("first.doc_id").alias("component_id")), "fingerprint")
            .select("document.doc_id", "fingerprint", "component_id"))


def first_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with only the first document of every near-duplicate group, all columns kept.

    Rows repeated as a whole count as copies, so one of them stays.
    """
    _, groups = _grouped(docs, shingle, max_bits)
    firsts = groups.select(F.struct("first.doc_id", "first.text_hash").alias("document")).distinct()
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row")).join(firsts, "document", "left_semi")
    return rows.groupBy("document").agg(F.any_value("row").alias("row")).select("row.*")
