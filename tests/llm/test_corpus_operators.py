"""Corpus operators against brute-force versions on small rows that the tests make up."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from turnstile.llm import packing, repeated_spans
from turnstile.llm.decontamination import benchmark_blocks, find_matches, hit_words, remove_contaminated
from turnstile.llm.line_dedup import dedup_lines
from turnstile.llm.line_frequency import line_frequency_rules, measure_in_parts, measure_texts
from turnstile.llm.main_text import extract_main_text
from turnstile.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from turnstile.llm.quality import fit_classifier, quality_score
from turnstile.llm.sharding import shard_documents
from turnstile.llm.simhash import first_of_each_group, near_duplicates, text_fingerprint
from turnstile.llm.surrogates import NAMES, STAND_INS, assign_surrogates, entities_of, replace_entities, surrogate

SCHEMA = "doc_id long, text string, source string, document string, row int"
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, NULLs, empty and long texts, and columns with clashing names."""
    base = [prose(60) + "\n" + prose(30) for _ in range(20)]
    texts = [*base, base[0], base[0], base[1][:-1], base[2].replace(" ", "  ", 1), None, "", " \n", "é" * 700, "ab " * 3000, prose(4000)]
    rows = [(i, t, f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    rows += [rows[3], (4, prose(50), None, None, None), (None, prose(50), "s1", "x", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


def test_near_duplicates_are_the_components_of_close_fingerprints(docs, rows):
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = np.array([text_fingerprint(r["text"]) for r in rows])
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if int(prints[i] ^ prints[j]) & (1 << 64) - 1 and bin(int(prints[i] ^ prints[j]) & (1 << 64) - 1).count("1") > 3:
                continue
            group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == Counter(
        (r["doc_id"], int(p), least[g]) for r, p, g in zip(rows, prints, group))
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def _within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b:
        return True
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def test_lines_go_if_an_earlier_line_is_within_one_edit(spark):
    line = prose(40)
    texts = [line, line + "!", line[:5] + line[6:], line[:100] + "?" + line[101:], "?" + line[1:], line + "!!", "short", "short", "shorn", "a\n\r\n\n\r\na",
             line[:50] + "\n" + line[:50], prose(30) + "\n" + prose(20), None, ""]
    got = {r["row"]["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen: list[str] = []
    for i, text in enumerate(texts):
        left = []
        for piece in (text or "").split("\n"):
            if not piece.strip() or piece not in seen and (len(piece) < 20 or not any(len(s) >= 20 and _within_one_edit(piece, s) for s in seen)):
                left.append(piece)
            seen.append(piece)
        assert got[i] == (None if text is None else "\n".join(left)), i


def test_lines_go_if_one_short_word_differs_from_an_earlier_line(spark):
    words = prose(30).split()
    texts = [" ".join(w) for w in (words, [*words[:9], "replaced", *words[10:]], [*words[:20], "inserted", *words[20:]], words[1:], [*words, "appended"],
                                   [*words[:9], "two", *words[10:20], "changes", *words[21:]], [*words[:3], "long" * 30, *words[4:]])]
    got = {r["row"]["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(7)] == [texts[0], "", "", "", "", texts[5], texts[6]]


def test_repeated_spans_match_a_count_of_every_window(docs, rows, monkeypatch):
    texts = [(r["text"] or "").encode() for r in rows]
    windows = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if windows[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((r["doc_id"], len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    for blocks_of_an_anchor in (100_000, 1):  # compared in groups, then row by row
        monkeypatch.setattr(repeated_spans, "ANCHOR_BLOCKS", blocks_of_an_anchor)
        got = repeated_spans.remove_repeated_spans(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_frequent_lines_deplete_documents(spark):
    notice = "Please accept our terms of use, version "
    texts = [f"{notice}{i}\n{prose(40) if i % 2 else 'ok'}" for i in range(30)] + [None, "", prose(30)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["row"]["doc_id"]: r for r in line_frequency_rules(docs).collect()}
    assert [i for i, r in got.items() if r["depleted"]] == sorted(range(0, 30, 2), key=list(got).index)
    assert got[1]["text"] == texts[1].split("\n")[1] and got[30]["text"] is None and got[32]["n_dropped"] == 0


def test_text_measures(spark):
    import pyarrow as pa

    text = "a b c d e a b c d e\n#x é\n#x é\n \n "
    assert measure_texts(pa.array([None, text, ""])).to_pylist()[1] == {
        "n_words": 14, "word_chars": 16, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 10}
    texts = pa.array([None, text, "", prose(200), text, None, prose(3), text])
    for size in (1, 40, 1 << 20):
        assert measure_in_parts(texts, part_bytes=size).equals(measure_texts(texts))
    assert len(measure_in_parts(texts[:0])) == 0


def test_benchmark_matches_do_not_depend_on_blocks(spark, docs, rows):
    words = next(r["text"] for r in rows if r["doc_id"] == 5).split()
    items = spark.createDataFrame([("a", " ".join(words[3:20]).upper()), ("b", " ".join(words[10:40])), ("c", words[0]), ("d", None), (None, "zz")],
                                  "item_id string, text string")
    results = []
    for size in (1 << 20, 10):
        found = find_matches(F.col("text"), benchmark_blocks(items, 10, size))
        found = docs.select("doc_id", hit_words(found["hits"]), F.array_sort(found["matches"]))
        results.append(sorted(str(tuple(r)) for r in found.collect()))
    assert results[0] == results[1]
    assert 5 not in [r["doc_id"] for r in remove_contaminated(docs, items).collect()]


def test_packing_keeps_every_token_and_capacity(docs, rows):
    got = pack_documents(docs, capacity=128).toPandas()
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 128
    assert got.sequence_id.nunique() <= 1.1 * fewest_bins(got.length.to_numpy(), 128) + 1
    assert (got.piece == 0).sum() == len(rows)
    lengths = np.array([60, 50, 50, 40])
    assert best_fit_decreasing(lengths, 100)[0].max() + 1 == fewest_bins(lengths, 100) == 2


def test_texts_get_the_ids_of_the_whole_text_and_words_are_encoded_once():
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Made up for the test: case, accents in one and two code points, marks, numbers, other scripts, special tokens in texts.
    odd = ["The the THE, the,", "Été ÉTÉ e\u0301te\u0301 straße STRASSE ÿ Ÿ ×÷", "it's IT'S o'clock'", "a.b,c (x) <|endoftext|> <|ENDOFTEXT|>",
           "12 3.5\t\r\n  x\u00a0y", "漢字かな Привет, İstanbul ſ K", None, "", " \n", "z" * 300 + "!", prose(500)]
    words = []
    encode, parts = packing.word_encoder(tokenizer_json)
    for known_bytes in (1 << 20, 0):
        ids = packing.TextEncoder(lambda w: words.append(w) or encode(w), parts, known_bytes)
        for texts in (odd[:6], odd[6:], odd):
            got = [np.frombuffer(i, "<u4").tolist() for i in ids(pa.array(texts, pa.string())).to_pylist()]
            assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        if known_bytes:
            assert len(words) == len(set(words)) and {"the", "été"} <= set(words) and not {"The", "the,"} & set(words)


def test_tokenising_leaves_nothing_in_the_worker():
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    draw = random.Random(5)
    cut = packing.pieces_of(tokenizer_json, 2048, 0)
    held = []
    tracemalloc.start()
    for _ in range(3):
        texts = [" ".join("".join(draw.choices("abcdefghij", k=9)) for _ in range(1000)) for _ in range(20)]
        assert sum(b.num_rows for b in cut(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "text": texts})]))) >= 20
        del texts
        gc.collect()
        held.append(tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes())
    tracemalloc.stop()
    assert held[2] - held[1] < 200_000  # the 20000 new words alone would take more


def test_sequences_of_different_rounds_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 40)
    draw = random.Random(3)
    docs = spark.createDataFrame([(i, "the " * draw.randint(20, 70)) for i in range(400)], "doc_id long, text string")
    got = pack_documents(docs, capacity=128).toPandas()
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 128
    assert len(got) == 400 and (got.sequence_id // 2**32 // 10).nunique() > 1  # ten partitions at most, several rounds


def test_appending_a_shard_moves_rows_only_into_it(docs, rows):
    got = shard_documents(docs, 7).toPandas()
    assert len(got) == len(rows) and ((got.shard == got.grown_shard) | (got.grown_shard == 7)).all()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in got.groupby("shard"))


def test_surrogates_are_distinct_and_consistent(spark):
    texts = ["Mail ann@corp.test or bob@corp.test from 1.2.3.4.", "ann@corp.test again, card 4111 1111 1111 1111", "Mr Peter Novak met Mrs Anna Novak. Novak left.",
             "Г-н Иван Петров", None, ""]  # made-up people and numbers
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["text"] for r in replace_entities(docs, b"k").collect()}
    first, second = got[0].split()[1], got[1].split()[0]
    assert first == second and first != got[0].split()[3] and "1.2.3.4" not in got[0] and "4111" not in got[1]
    names = got[2].replace(".", "").split()
    assert names[2] == names[6] == names[7] != "Novak" and got[4] is None and got[5] == ""
    many = spark.range(3000).select(F.lit("phone").alias("kind"), F.format_string("555-%04d", "id").alias("value"))
    assert assign_surrogates(many.limit(40), b"k").select("surrogate").distinct().count() == 40


@pytest.mark.parametrize("text, expected", [  # made-up people, numbers and keys
    ("01 42 68 53 00, 612 34 56 78, +33142685300 or 030 1234567", ["01 42 68 53 00", "612 34 56 78", "+33142685300", "030 1234567"]),
    ("in 1998 2004 2010, 12 345 678 people at 12:30:45", []),
    ("Dr Robert Miller left. Miller's dog and Robert stayed", ["Robert", "Miller", "Miller", "Robert"]),
    ("Mrs May said in May", ["May"]),
    ("DE89 3704 0044 0532 0130 00 from fe80::1ff:fe23:4567:890a", ["DE89 3704 0044 0532 0130 00", "fe80::1ff:fe23:4567:890a"]),
    ("key sk-abcDEF1234567890abcd!", ["sk-abcDEF1234567890abcd"]),
    ("Mr Novak writes as jan.Novak@corp.test", ["Novak", "jan.Novak@corp.test"]),
])
def test_personal_data_is_told_from_other_text(text, expected):
    assert [text[start:end] for start, end, *_ in entities_of(text)] == expected


def test_finding_personal_data_takes_time_in_proportion_to_the_text():
    import time

    def seconds(unit: str, size: int) -> float:
        start = time.process_time()
        entities_of(unit * (size // len(unit)))
        return time.process_time() - start

    for unit in ("a", "0", "a.", "a@", "AB12", "a:", "'a"):
        assert seconds(unit, 400_000) < 20 * (seconds(unit, 100_000) + 0.05), unit


def test_one_number_in_two_spellings_gets_one_surrogate(spark):
    texts = ["+33 1 42 68 53 00", "call +33142685300", "4111-1111-1111-1111", "4111 1111 1111 1111"]  # made-up numbers
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["text"] for r in replace_entities(docs, b"k").collect()}
    assert got[0].replace(" ", "") == got[1].removeprefix("call ") != texts[1] and got[0].startswith("+33 ")
    assert got[2].replace("-", " ") == got[3] != texts[3] and [len(p) for p in got[2].split("-")] == [4] * 4


def test_stand_ins_are_names_of_their_own():
    for group, names in NAMES.items():
        names, others = names.split(), set(STAND_INS[group].split())
        assert not others & {n for g in NAMES.values() for n in g.split()}
        assert len({surrogate(f"given {group}", n, b"k") for n in names}) == len(names) and len(others) >= len(names), group


def test_main_text_keeps_linked_sentences_of_an_article():
    russian = ["Кошка сидела на ковре и смотрела в окно на снег.", "Читайте также", "Потом она ушла спать на тёплую печь до утра."]
    page = f"<nav><a href=1>Меню</a></nav><article><p>{russian[0]}</p><p><a href=2>{russian[1]}</a></p><p>{russian[2]}</p></article>"
    assert extract_main_text(page) == " ".join(russian)
    text = "The cat sat on the mat and it was good for all of us."
    page = f"<article><p>{text}</p><ul><li><a href=1>The first report</a></li></ul><p>See <a href=2>the long report of that year</a>.</p><p>It ends.</p>"
    assert extract_main_text(page.replace("</ul><p>See", f"</ul><p>{text}</p><p>See")) == f"{text} The first report {text} See the long report of that year. It ends."
    menu = "<ul><li><a href=1>One</a></li><li><a href=2>Two</a></li><li><a href=3>Three</a></li></ul>"
    assert extract_main_text(f"<article><p>{text}</p>{menu}<p>{text}</p></article>") == f"{text} {text}"


def test_main_text_leaves_page_furniture_out():
    page = """<html><title>T</title><body><nav><a href=1>Home</a></nav><div class="cookie notice">We use it for all of you and us.</div>
    <article><h1>Head &amp; tail</h1><p>The cat sat on the mat and it was good for all.<p>Short&nbsp;one.<br>x<script>if (a<b) {}</script>
    <section class="comments"><p>It was a good one and I like it so much.</p></section></article><footer>The end of it and all</footer> <a hre"""
    assert extract_main_text(page) == "Head & tail The cat sat on the mat and it was good for all. Short one. x"
    assert extract_main_text(None) == extract_main_text("") == ""


def test_main_text_survives_wrappers_that_look_like_furniture():
    text, notice = "The cat sat on the mat and it was good for all of us.", '<div class="cookie">We use it for all of you and us.</div>'
    comments = '<section class="comments"><article><p>It was a good one and I like it so much.</p></article></section>'
    assert extract_main_text(f'{notice}<div class="site has-sidebar"><article><p>{text}</p>{comments}</article></div>') == text
    assert extract_main_text(f'<body><form id="f"><div class="menu"><a href=1>Home</a></div><p>{text}</p></form></body>') == text
    assert extract_main_text(f'<article><header class="entry-header"><h1>Title</h1></header><p>{text}</p></article>') == f"Title {text}"


def test_quality_is_learned_from_labels(spark):
    good, bad = [prose(80) for _ in range(80)], [prose(80).upper().replace(" ", "!! ") for _ in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2], "doc_id long, quality int")
    model = fit_classifier(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score(F.col("text"), model)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 80) for i in range(0, 160, 2)]) > 0.95 and 0 <= scores[160] == scores[161] <= 1


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for frame in (near_duplicates(none), dedup_lines(none), repeated_spans.remove_repeated_spans(none), pack_documents(none),
                  shard_documents(none, 3), line_frequency_rules(none), replace_entities(none, b"")):
        assert frame.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", prose(20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.schema.names, name
    docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
