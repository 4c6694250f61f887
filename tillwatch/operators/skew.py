"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import get_shuffle_partitions
from tillwatch.storage import materialize

_SLICES_PER_TASK = 4
_MAX_SLICES = 8192
_MAX_SKETCH_SIZE = 65_535


@dataclass(frozen=True)
class HotKeys:
    """The values of the key ``columns`` that need skew handling, identified by their ``hashes``."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def match(self) -> Column:
        return _key_hash(self.columns).isin(list(self.hashes))

    def shrink(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` to hot-key rows and materialize them; other rows skip its shuffle."""
        if not self.hashes:
            return df
        return df.filter(~self.match()).unionByName(
            materialize(reduce_fn(df.filter(self.match())))
        )


def profile(
    df: DataFrame, keys: Sequence[str], *numeric_cols: str
) -> tuple[HotKeys, list[list[float]]]:
    """Find the hot keys of ``df`` and the quantiles of each of ``numeric_cols`` in one pass.

    Both use approximate quantiles, a few per task. A key's hash can appear at two quantiles only
    if the key has more than one slice's share of the rows. This also bounds the number of hot keys.
    """
    num_slices = _slice_count(df)
    ranks = F.lit(np.arange(1, num_slices) / num_slices)
    k = min(32 * num_slices, _MAX_SKETCH_SIZE)
    values = {"_hash": _key_hash(keys), **{name: F.col(name) for name in numeric_cols}}
    sketches = [
        F.kll_sketch_agg_double(v.cast("double"), k).alias(n) for n, v in values.items()
    ]
    partial_sketches = df.groupBy(sketch_salt(df)).agg(*sketches)

    def estimate_quantiles(name: str) -> Column:
        merged = F.kll_merge_agg_double(name, k)
        quantiles = F.kll_sketch_get_quantile_double(merged, ranks)
        return F.when(F.kll_sketch_get_n_double(merged) > 0, quantiles).otherwise(
            F.array()
        )

    hashes, *boundaries = partial_sketches.agg(
        *map(estimate_quantiles, values)
    ).collect()[0]
    hot_hashes = (int(value) for value, count in Counter(hashes).items() if count > 1)
    return HotKeys(tuple(keys), tuple(hot_hashes)), boundaries


def sketch_salt(df: DataFrame) -> Column:
    """Return a salt column to group by for merging per-task sketches in two stages.

    The scan keeps its input splits, and no single task has to merge a sketch from every split.
    """
    return (F.spark_partition_id() % math.isqrt(_slice_count(df))).alias("_lane")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup_df`` with one row per key, salting any hot keys.

    Each row of a hot key is salted with a hash of its columns, and the lookup row is replicated
    for every salt. Exact duplicates get the same salt, so that skew is left to AQE to split.
    ``df`` is read twice and should be cheap to scan.
    """
    hot_keys, _ = profile(df, keys)
    if not hot_keys.hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = F.when(hot_keys.match(), _slice_count(df)).otherwise(1)
    salted_df = df.withColumn("_lane", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def _slice_count(df: DataFrame) -> int:
    return min(_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.hash(*keys) if keys else F.lit(0)
