"""Removal of repeated and almost equal lines across documents, the earliest one staying.

Two lines are almost equal if one insertion, deletion or replacement of a character, or of
a word that is short beside the rest of the line, turns one into the other. Such lines have
an equal variant: the text with the edited character or word left out. Emitting every
variant of every line would multiply the corpus by the length of its lines, so variants are
only emitted where a partner is possible. One edit leaves the first or the second half of a
line as it was, and all but one of its segments; a line whose halves, or a segment whose
surroundings, occur in no other line has no partner.

The same steps serve both kinds of edits: ``units`` is the line as a string of characters
or as an array of words.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.lines import document_lines, without_lines
from turnstile.llm.presence import filter_word, may_contain, presence_filter
from turnstile.session import cut_lineage


@dataclass(frozen=True)
class Unit:
    """What an edit changes: how to count and cut ``units``, and how many make a segment."""

    size: Callable[..., Column]
    part: Callable[..., Column]
    segment: int


CHARACTERS = Unit(F.char_length, F.substring, 64)
WORDS = Unit(F.size, F.slice, 16)


def _contested(rows: DataFrame) -> DataFrame:
    """Keys of ``rows`` (key, hash) that two different lines have."""
    return rows.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("key")


def _halves(size: str, first: Callable[[Column], Column], last: Callable[[Column], Column]) -> list[Column]:
    """Keys of the halves of a line of ``size`` units, for partners of its own length, one more or one less."""
    keys = []
    for base in (F.col(size), F.col(size) - 1):
        half = F.floor(base / 2).cast("int")
        keys += [F.xxhash64(F.lit(size), base, F.lit(0), first(half)), F.xxhash64(F.lit(size), base, F.lit(1), last(base - half))]
    return keys


def _words(count: Column) -> Column:
    """The first ``count`` words of ``line``, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("line"), F.lit(" "), count.cast("int"))


def _segments(lines: DataFrame, unit: Unit) -> DataFrame:
    """Each line cut at one segment: what surrounds it (key) and the segment (middle).

    ``longer`` tells that the line is seen as one unit longer than its partner; the
    surroundings are then those of the shorter partner.
    """
    based = lines.select("hash", "units", "length", unit.size("units").alias("size"), F.explode(F.array(F.lit(False), F.lit(True))).alias("longer"))
    based = based.withColumn("base", F.col("size") - F.col("longer").cast("int")).where("base > 0")
    cut = based.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("base") - 1) / unit.segment).cast("int"))).alias("segment"))
    before = F.col("segment") * unit.segment
    after = F.greatest(F.lit(0), F.col("base") - before - unit.segment)
    return cut.select("hash", "longer", "length",
                      F.xxhash64("base", "segment", unit.part("units", F.lit(1), before), unit.part("units", F.col("size") - after + 1, after)).alias("key"),
                      unit.part("units", before + 1, F.col("size") - before - after).alias("middle"))


def _variants(segments: DataFrame, unit: Unit, word_share: float) -> DataFrame:
    """Hashed keys of the lines with one unit of the segment left out.

    A replaced unit is left out of both lines at one place. An inserted unit is left out of
    the longer line only, so the shorter one also gives its segment unchanged. Words are left
    out if they have at most ``word_share`` as many characters as the rest of the line, so
    all lines with an equal variant are that close to each other.
    """
    size = unit.size("middle")
    place = F.explode(F.when(F.col("longer"), F.sequence(F.lit(1), size)).otherwise(F.sequence(F.lit(0), size)))
    at = segments.select("*", place.alias("at"))
    if unit is WORDS:
        word = F.char_length(F.get("middle", F.col("at") - 1))
        at = at.where((F.col("at") == 0) | (word <= word_share * (F.col("length") - word)))
    rest = F.when(F.col("at") == 0, F.col("middle")).otherwise(
        F.concat(unit.part("middle", F.lit(1), F.greatest(F.lit(0), F.col("at") - 1)), unit.part("middle", F.col("at") + 1, size - F.least(size, F.col("at")))))
    same_place = F.when(F.col("longer") | (F.col("at") == 0), F.lit(0)).otherwise(F.col("at"))
    return at.select("hash", "longer", F.xxhash64("key", same_place, rest).alias("variant"), (F.col("at") > 0).alias("cut"))


def _almost_equal(lines: DataFrame, unit: Unit, word_share: float) -> DataFrame:
    """Hashes of the distinct ``lines`` (hash, line, units, length, first) that have an earlier partner."""
    segments = _segments(lines, unit)
    shared = cut_lineage(segments.join(_contested(segments), "key", "left_semi"))
    variants = cut_lineage(_variants(shared, unit, word_share).join(lines.select("hash", "first"), "hash"))
    # Lines that differ in one replaced unit all share one variant: the earliest stands for it.
    replaced = variants.where(~F.col("longer") & F.col("cut"))
    earliest = replaced.groupBy("variant").agg(F.min(F.struct("first", "hash")).alias("least"))
    pairs = (replaced.join(earliest, "variant").where(F.col("hash") != F.col("least.hash"))
             .select("hash", F.col("least.hash").alias("other")))
    # A shorter line is itself the variant of all longer ones.
    short = variants.where(~F.col("cut")).select("variant", F.col("hash").alias("short"), F.col("first").alias("short_first"))
    grown = (variants.where("longer").join(short, "variant")
             .select(F.when(F.col("first") > F.col("short_first"), F.col("hash")).otherwise(F.col("short")).alias("hash"),
                     F.when(F.col("first") > F.col("short_first"), F.col("short")).otherwise(F.col("hash")).alias("other")))
    found = pairs.unionByName(grown)
    if unit is WORDS:
        return found.select("hash").distinct()
    text = lines.select("hash", "line")
    checked = (found.distinct().join(text, "hash")
               .join(text.select(F.col("hash").alias("other"), F.col("line").alias("other_line")), "other"))
    return checked.where(F.levenshtein("line", "other_line", 1).between(0, 1)).select("hash").distinct()


def repeated_lines(docs: DataFrame, min_chars: int = 20, word_share: float = 0.2) -> DataFrame:
    """Positions (document, at) and sizes (chars) of lines that equal or almost equal an earlier line.

    Lines are compared without leading and trailing blanks, and empty ones stay. Those of
    fewer than ``min_chars`` characters go only if they equal an earlier one, since a changed
    character or word often makes another line of them. Earlier means a smaller
    doc_id, then a smaller position; rows that share a doc_id are ordered by the hash of
    their text. A line goes if any earlier line is that close, whether or not that one stays.
    A changed word counts if it has at most ``word_share`` as many characters as the rest of its line.
    """
    lines = (document_lines(docs).select("document", "at", F.char_length("line").alias("chars"), F.trim("line").alias("line"))
             .withColumn("length", F.char_length("line")).where(F.col("line").rlike(r"(?U)\S"))
             .withColumn("hash", F.xxhash64("line")))
    place = F.struct("document", "at")
    firsts = lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    long = lines.where(F.col("length") >= min_chars).withColumn("n_words", F.char_length("line") - F.char_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    by_characters = _halves("length", lambda n: F.left("line", n), lambda n: F.right("line", n))
    by_words = _halves("n_words", _words, lambda n: _words(-n))
    keys = F.posexplode(F.array(*by_characters, *by_words)).alias("kind", "key")
    filter_ = F.broadcast(cut_lineage(presence_filter(_contested(long.select("hash", keys)))))
    near = (long.select("hash", "line", "length", place.alias("first"), keys)
            .withColumn("word", filter_word(F.col("key"))).join(filter_, "word")
            .where(may_contain()).withColumn("whole", F.col("kind") >= len(by_characters))
            .groupBy("hash").agg(F.min("first").alias("first"), F.any_value("line").alias("line"), F.any_value("length").alias("length"),
                                 F.bool_or(~F.col("whole")).alias("characters"), F.bool_or("whole").alias("words")))
    near = cut_lineage(near)
    close = cut_lineage(_almost_equal(near.where("characters").withColumn("units", F.col("line")), CHARACTERS, word_share)
                        .union(_almost_equal(near.where("words").withColumn("units", F.split("line", " ")), WORDS, word_share)).distinct())
    gone = (firsts.join(close.withColumn("close", F.lit(True)), "hash", "left").where("times > 1 or close")
            .select("hash", F.when(F.col("close"), F.lit(None)).otherwise(F.col("first")).alias("stays")))
    return (lines.select("hash", "document", "at", "chars").join(gone, "hash")
            .where(F.col("stays").isNull() | (F.struct("document", "at") != F.col("stays")))
            .select("document", "at", "chars"))


def dedup_lines(docs: DataFrame, min_chars: int = 20, word_share: float = 0.2) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that repeat earlier ones.

    Returns ``row`` (the document as it was), ``text`` (what is left), ``n_dropped`` and
    ``n_left`` lines and ``lost``, the share of characters that went; see ``repeated_lines`` for what repeats. A NULL text stays NULL, an
    empty text empty. Rows repeated as a whole keep the same lines each. An empty table
    gives no rows.
    """
    return without_lines(docs, repeated_lines(docs, min_chars, word_share))
