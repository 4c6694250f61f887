"""Telling the rows that may share their key from those that cannot, without moving either."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.ordering import all_not_null
from tillwatch.storage import materialize


class RepeatSieve:
    """A Bloom filter of the values of ``key`` that occur more than once in ``rows``.

    It splits ``rows``, or any part of them, into ``suspects`` and ``singles``, with all rows of a
    key on the same side. Only hashes are shuffled, and at most ``words`` 64-bit words are
    broadcast. The default sieves well up to some ten million repeated keys. Beyond that more rows
    are suspects, but a repeated key is never among the singles.

    Rows that are ``stored`` already, one per key and with the number of their partition in
    ``part``, count as well. The same pass over them finds the ``parts_with_repeats``.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        words: int = 2**20,
        stored: DataFrame | None = None,
    ):
        self._hash, self._words = F.xxhash64(key), words
        self.parts_with_repeats: set[int] = set()
        counted = rows.groupBy(self._hash.alias("hash")).count()
        word, bits = self._place(F.col("hash"))
        filling = F.bit_or(bits).alias("_bits")
        if stored is None:
            repeated = counted.filter(F.col("count") > 1)
            filled = materialize(repeated.groupBy(word.alias("_word")).agg(filling))
        else:
            # Neither side has a hot hash. With both hinted, a task holds its share of the smaller.
            placed = stored.select(self._hash.alias("hash"), "part").hint(
                "shuffle_hash"
            )
            met = counted.hint("shuffle_hash").join(placed, "hash", "left")
            repeated = met.filter(
                (F.col("count") > 1) | all_not_null("part")
            ).withColumn("_word", word)
            groups = repeated.groupingSets([["_word"], ["part"]], "_word", "part")
            found = materialize(groups.agg(filling))
            self.parts_with_repeats = {
                row.part for row in found.filter(all_not_null("part")).collect()
            }
            filled = found.filter(all_not_null("_word")).drop("part")
        self._filter = F.broadcast(filled)

    def suspects(self, rows: DataFrame, also: Column | None = None) -> DataFrame:
        """The rows of every repeated key and of a few others, and those that ``also`` picks."""
        if also is None:
            return self._sift(rows, "left_semi")
        return (
            self._sift(rows, "left")
            .filter(all_not_null("_word") | also)
            .drop("_word", "_bits")
        )

    def singles(self, rows: DataFrame) -> DataFrame:
        """The rows of all other keys, each of which is the only one with its key."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        word, bits = self._place(self._hash)
        is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bits) == bits)
        return rows.join(self._filter, is_set, how)

    def _place(self, hashed: Column) -> tuple[Column, Column]:
        """A hash's word in the filter and its three bits there."""
        places = [
            F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int") for n in range(3)
        ]
        bits = (F.call_function("shiftleft", F.expr("1L"), place) for place in places)
        return F.shiftrightunsigned(hashed, 18) % self._words, reduce(
            Column.bitwiseOR, bits
        )
