"""Skew-resistant running sums and previous/next value lookups per key.

A window function sends all rows of a key to one task, which fails when a guest account or a
crawler makes up a large share of a table. A ``Timeline`` detects these hot keys and
range-partitions their rows into evenly sized slices. Each slice is then an ordinary window
partition, seeded with one row that aggregates the preceding slices. Other keys are not split and
incur no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import methodcaller

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import HotKeys, profile
from tillwatch.storage import materialize


@dataclass(frozen=True)
class Timeline:
    """A partitioning plan for per-key windows ordered by ``position``, a non-null numeric column.

    The ``hot`` keys are sliced at the boundaries in ``cuts``. ``crowded`` is true if a single
    position has more than one slice's share of the rows. These three fields affect only how the
    work is distributed, never the result.
    """

    hot: HotKeys
    position: str
    cuts: tuple[float, ...] = ()
    crowded: bool = False

    @classmethod
    def profile(cls, df: DataFrame, keys: Sequence[str], position_col: str) -> Timeline:
        """Find hot keys and boundaries in one pass over ``df``, the data or a similar dataset."""
        hot_keys, (quantiles,) = profile(df, keys, position_col)
        boundaries = tuple(sorted(set(filter(math.isfinite, quantiles))))
        return cls(
            hot_keys, position_col, boundaries, crowded=len(boundaries) < len(quantiles)
        )

    @property
    def slices_keys(self) -> bool:
        return bool(self.hot.hashes and self.cuts)

    def thin_crowds(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = methodcaller("distinct"),
    ) -> DataFrame:
        """If ``crowded``, merge hot-key rows with the same position, which slicing cannot split.

        Other rows are unchanged, so the caller must still handle ties and duplicates.
        """
        return self.hot.shrink(df, merge_fn) if self.crowded else df

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice index that increases with position for hot keys and is null for others."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=self.position, outputCol=name
        ).transform(df)
        return bucketed.withColumn(
            name, F.when(self.hot.match(), F.col(name).cast("int"))
        )

    def running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the inclusive running sum of ``value``; positions must be unique per key."""
        return self._scan(df, value, name, F.sum("_value"), F.sum)

    def preceding(
        self, df: DataFrame, value: Column, name: str, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add the nearest non-null ``value`` before each row, ordered by position and ``ties``."""
        last = F.max_by("_value", self._place_of_value(ties))
        return self._scan(df, value, name, last, _last_value, ties, own_row=False)

    def following(
        self, df: DataFrame, value: Column, name: str, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add the nearest non-null ``value`` after each row, ordered by position and ``ties``."""
        first = F.min_by("_value", self._place_of_value(ties))
        return self._scan(
            df, value, name, first, _last_value, ties, own_row=False, reverse=True
        )

    def _place_of_value(self, ties: Sequence[str]) -> Column:
        return F.when(F.col("_value").isNotNull(), F.struct(self.position, *ties))

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        slice_agg: Column,
        window_fn: Callable[[str], Column],
        ties: Sequence[str] = (),
        own_row: bool = True,
        reverse: bool = False,
    ) -> DataFrame:
        sort_order = F.desc_nulls_first if reverse else F.asc_nulls_first
        partition_cols = [*self.hot.columns]
        values = df.withColumn("_value", value)
        if self.slices_keys:
            partition_cols.append("_slice")
            # Materialize the hot-key rows so the seeds and the final window share one scan.
            hot_df = materialize(
                self.with_slice(values.filter(self.hot.match()), "_slice")
            )
            slice_totals = hot_df.groupBy(partition_cols).agg(slice_agg.alias("_value"))
            preceding_slices = (
                Window.partitionBy(*self.hot.columns)
                .orderBy(sort_order("_slice"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            # Seed rows have a null position, so they sort first in their slice.
            seeds = slice_totals.withColumn(
                "_value", window_fn("_value").over(preceding_slices)
            )
            seeded = hot_df.unionByName(seeds, allowMissingColumns=True)
            values = values.filter(~self.hot.match()).unionByName(
                seeded, allowMissingColumns=True
            )
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(
                sort_order(self.position), *map(F.desc if reverse else F.asc, ties)
            )
            .rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
        )
        result_df = values.select(
            *df.columns, window_fn("_value").over(running_window).alias(name)
        )
        return result_df.filter(F.col(self.position).isNotNull())


_last_value = partial(F.last, ignorenulls=True)
