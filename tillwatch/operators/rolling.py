"""Rolling counts over a trailing time window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROSECOND, to_micros
from tillwatch.operators.timeline import Timeline


def trailing_counts(
    events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Count the events in the trailing window of each key and ``event_time``.

    ``recent`` is the count and ``since`` is the earliest event time in the window. The window
    includes ``event_time`` but excludes an event exactly ``lookback`` earlier. Spark recomputes a
    sliding range frame for every row, which is quadratic for a hot key, so the count is the
    difference of two running sums instead. Event times must not be null.
    """
    with_position = events.withColumn("_position", to_micros("event_time"))
    timeline = Timeline.profile(with_position, keys, "_position")
    counts_by_time = with_position.groupBy(*keys, "event_time", "_position").count()
    cumulative_counts = timeline.running_sum(counts_by_time, F.col("count"), "through")

    # Add a probe row at the start of each window to look up the first timestamp inside it.
    is_probe = ~F.col("is_instant")
    offset_micros = F.when(is_probe, lookback // MICROSECOND - 1).otherwise(0)
    exploded = cumulative_counts.select(
        "*", F.explode(F.lit([False, True])).alias("is_instant")
    )
    exploded = exploded.withColumn("_position", F.col("_position") - offset_micros)
    start = F.struct("event_time", (F.col("through") - F.col("count")).alias("before"))
    matched = timeline.following(
        exploded, F.when(~is_probe, start), "first", ties=["is_instant"]
    )
    return matched.filter(is_probe).select(
        *keys,
        "event_time",
        (F.col("through") - F.col("first.before")).alias("recent"),
        F.col("first.event_time").alias("since"),
    )
