"""Token operators against the tokenizers' libraries, and the manifest against a tree built row by row."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from turnstile.llm import alignment, manifest
from turnstile.llm.alignment import align_tokens
from turnstile.llm.manifest import fold_proof, merkle_manifest, row_digest
from turnstile.llm.pieces import decode_pieces, encode_pieces, piece_model

RANDOM = random.Random(11)
PARTS = ["a", "th", "the", "ing", " ", " ", "  ", "▁", "\n", "\t", "é", "中文", "😀", "'s", "12", ".", "A", "\0", "<s>", "</s>", "<|endoftext|>", " word", "   "]
ODD = [None, "", " ", "  ", "\n", "a" * 5000, " " * 3000 + "x", "ab " * 4000, "▁", "word ▁word", "<|endoftext|> and <s>", "ends with blank ",
       "".join(RANDOM.choices("etaoinshr", k=20000))]
TEXTS = ["".join(RANDOM.choices(PARTS, k=RANDOM.randint(1, 60))) for _ in range(300)] + ODD


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with repeated rows, missing ids and columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 3), (None, TEXTS[5], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, place int").repartition(3).cache()


def test_pieces_equal_those_of_the_library(docs, library):
    encoded = docs.select("doc_id", "text", encode_pieces(F.col("text")).alias("ids"))
    for row in encoded.select("*", decode_pieces(F.col("ids")).alias("decoded")).collect():
        expected = library.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == expected, row["text"]
        assert row["decoded"] == library.decode(expected)


def test_any_ids_decode_as_in_the_library(library):
    model = piece_model(library.serialized_model_proto())
    for _ in range(2000):
        ids = [RANDOM.randrange(300 if RANDOM.random() < 0.4 else library.get_piece_size()) for _ in range(RANDOM.randint(0, 6))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def _aligned_by_bytes(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list, list]:
    """Groups of ids and linked id pairs, found byte by byte; none if the tokens don't spell the text."""
    if not text:
        return [], []
    whole = a.encode(" " + text, add_special_tokens=False)
    wanted = f" {text}".encode()
    sizes = [len(a.id_to_token(i)) for i in whole.ids]  # one character an entry for each byte
    a_owner = [t for t, size in enumerate(sizes) for _ in range(size)]
    pieces = b.encode(text)
    spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
    if b"".join(spelled) != wanted or len(a_owner) != len(wanted):
        return [], []
    b_owner = [t for t, part in enumerate(spelled) for _ in part]
    links = [(whole.ids[i], pieces[j]) for i, j in sorted(set(zip(a_owner, b_owner)))]
    groups, start = [], 0
    for at in range(1, len(wanted) + 1):
        if at == len(wanted) or (a_owner[at] != a_owner[at - 1] and b_owner[at] != b_owner[at - 1]):
            groups.append(([whole.ids[i] for i in sorted(set(a_owner[start:at]))], [pieces[j] for j in sorted(set(b_owner[start:at]))]))
            start = at
    return groups, links


@pytest.mark.parametrize("documents_per_shelf", [1 << 16, 7])
def test_alignment_equals_a_comparison_byte_by_byte(docs, library, monkeypatch, documents_per_shelf):
    monkeypatch.setattr(alignment, "DOCUMENTS_PER_SHELF", documents_per_shelf)
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    rows = docs.collect()
    found = [_aligned_by_bytes(r["text"], a, library) for r in rows]
    count = Counter(pair for _, links in found for pair in set(links))
    most: dict[int, int] = {}
    for (left, _), n in count.items():
        most[left] = max(most.get(left, 0), n)
    expected = Counter()
    for row, (groups, links) in zip(rows, found):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[(row["doc_id"], sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), text,
                  sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links))] += 1
    assert Counter(map(tuple, align_tokens(docs).collect())) == expected
    assert align_tokens(docs.limit(0)).count() == 0


def test_tokenizers_get_a_bounded_number_of_units_at_a_time(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        units = alignment.Units(a.read(), b.read())
    words, calls, learn = [f"word{i}" for i in range(20_000)], [], units.learn
    monkeypatch.setattr(units, "learn", lambda new: (calls.append(len(new)), learn(new)))
    numbers = units.numbers([words])
    assert sum(calls) == len(words) and max(calls) <= 1 << 13
    learned = [units.texts[i] for i in numbers]
    units.forget()
    learn(words)
    assert learned == units.texts


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root and, per leaf, its siblings from the bottom up."""
    siblings, above = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i:i + fanout] for i in range(0, len(leaves), fanout)]
        for leaf, node in enumerate(above):
            siblings[leaf] += [d for i, d in enumerate(runs[node // fanout]) if i != node % fanout]
        above, leaves = [node // fanout for node in above], [_h(*run) for run in runs]
    return leaves[0], siblings


@pytest.mark.parametrize("fanout, bucket", [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_a_tree_built_row_by_row(spark, monkeypatch, fanout, bucket):
    monkeypatch.setattr(manifest, "BUCKET_LEAVES", bucket)
    parts = [None, "de", "en", "é", "alone"]
    rows = [(i * 7 % 101, parts[min(i % 6, 3)] if i else "alone", None if i % 5 == 0 else "é" * i) for i in range(90)]
    rows += [rows[8], rows[8], (None, "en", "no id")]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "id long, lang string, body string, part string, place int, digest int")
    proven = merkle_manifest(table.repartition(4), row_digest(F.col("id"), F.col("body")), "lang", "id", fanout, copy=F.col("body"))
    got = proven.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn("wrong", fold_proof(F.lit("x"), F.col("proof"))).collect()

    def leaf(row) -> str:
        return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    order = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in order:
        inside = sorted([r for r in rows if r[1] == part], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[part] = (inside, *_tree([leaf(r) for r in inside], fanout))
    root, top = _tree([trees[p][1] for p in order], fanout)
    expected = Counter((r[0], part, leaf(r), trees[part][1], root, r[2], "".join(own + top[i]))
                       for i, part in enumerate(order) for r, own in zip(trees[part][0], trees[part][2]))
    assert Counter((r["id"], r["lang"], r["leaf"], r["subroot"], r["root"], r["copy"], "".join(s["left"] + s["right"] for s in r["proof"])) for r in got) == expected
    assert all(r["folded"] == root != r["wrong"] for r in got)
    assert merkle_manifest(table.limit(0), row_digest(F.col("id")), "lang", "id").count() == 0


def test_other_columns_travel_with_the_proofs(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BUCKET_LEAVES", 4)
    nodes = spark.range(10).select(F.lit("en").alias("part"), F.col("id").alias("place"), F.sha2(F.col("id").cast("string"), 256).alias("digest"),
                                   F.lit(4).alias("levels"), (F.col("id") * 7).alias("kept"))
    proven, roots = manifest._prove(nodes, 2)
    rows = proven.withColumn("root", fold_proof(F.col("digest"), F.col("proof"))).collect()
    assert sorted((r["place"], r["kept"]) for r in rows) == [(i, 7 * i) for i in range(10)]
    assert {r["root"] for r in rows} == {r["digest"] for r in roots.collect()}
