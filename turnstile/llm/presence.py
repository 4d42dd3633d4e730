"""Filters of fixed size that tell which 64-bit keys may be in a set.

One bit per key in ``words`` words of 64 bits. Whatever the size of the corpus, the filter
has the same bound and can be sent to every task. A full one lets more keys through, never
fewer, so an exact step that follows gives the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18


def filter_word(key: Column, words: int = WORDS) -> Column:
    """Number of the word that holds the bit of ``key``."""
    return F.shiftrightunsigned(key, 6).bitwiseAND(F.lit(words - 1))


def presence_filter(keys: DataFrame, words: int = WORDS) -> DataFrame:
    """The filter of ``keys`` (key long) as rows (word, bits), without its empty words."""
    bit = F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")
    return keys.groupBy(filter_word(F.col("key"), words).alias("word")).agg(bit)


def may_contain() -> Column:
    """Whether the bit of ``key`` is set in ``bits``, the word it belongs to."""
    return F.expr("getbit(bits, cast(key & 63 as int)) = 1")


def filter_array(keys: DataFrame, words: int = WORDS) -> np.ndarray:
    """The filter of ``keys`` as one array of ``words`` numbers, for use inside Python tasks."""
    out = np.zeros(words, np.uint64)
    rows = presence_filter(keys, words).toArrow()
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be in the filter."""
    word = bits[((keys >> np.uint64(6)) & np.uint64(bits.size - 1)).astype(np.int64)]
    return (word >> (keys & np.uint64(63))) & np.uint64(1) == 1
