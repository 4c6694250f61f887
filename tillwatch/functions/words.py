"""Integer bitsets packed into 64-bit words, which ``bit_or`` can pre-aggregate before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(column: str) -> Column:
    return F.shiftright(column, 6)


def bit_mask(column: str) -> Column:
    bit_offset = F.col(column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def longest_inner_gap(word: Column) -> Column:
    """Return the length of the longest run of zero bits between two set bits."""
    gaps = F.split(F.btrim(F.bin(word), F.lit("0")), "1+")
    return F.length(F.array_max(gaps))
