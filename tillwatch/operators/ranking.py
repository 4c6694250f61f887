"""Top-N ranking and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.timeline import Timeline


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns the filter into a per-task limit before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Add a score from 1 to ``num_bins`` for each of the named numeric, non-null ``metrics``.

    With n rows, of which b have a smaller value, the score is 1 + floor(num_bins * b / n). A global
    ranking would sort all rows in one task. Instead, cumulative counts over the distinct values
    give the quantile boundaries, and each row is compared with those. ``df`` is scanned several
    times and should be materialized.
    """
    metric_cols = {name: metric.cast("double") for name, metric in metrics.items()}
    wide_df = df.select(*[metric.alias(name) for name, metric in metric_cols.items()])
    long_df = wide_df.unpivot([], list(metric_cols), "score", "value")
    histogram = long_df.groupBy("score", "value").count()
    timeline = Timeline.profile(long_df, ["score"], "value")
    cumulative_counts = timeline.running_sum(histogram, F.col("count"), "at_most")

    row_count = df.count()
    upper_bound_exprs = [
        F.min(F.when(F.col("at_most") * num_bins >= score * row_count, F.col("value")))
        for score in range(1, num_bins)
    ]
    bounds = dict(
        cumulative_counts.groupBy("score").agg(F.array(*upper_bound_exprs)).collect()
    )
    return df.withColumns(
        {
            name: sum(
                ((metric > bound).cast("int") for bound in bounds.get(name, [])),
                F.lit(1),
            )
            for name, metric in metric_cols.items()
        }
    )
