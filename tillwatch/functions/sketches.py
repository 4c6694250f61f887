"""Fixed-size sketches for approximate distinct counts and percentiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take at most 16 KB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error of about 0.03 percent.
_QUANTILE_SKETCH_SIZE = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def quantile_sketch(column: Column) -> Column:
    """Aggregate ``column`` into a KLL quantile sketch that can be stored and merged."""
    return F.kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE)


def percentiles(sketch_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Merge a group's quantile sketches and return one estimate column per named quantile."""
    merged = F.kll_merge_agg_double(sketch_col, _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged, F.lit(list(quantiles.values()))
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
