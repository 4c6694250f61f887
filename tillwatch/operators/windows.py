"""Event-time windows for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.events import WINDOW
from tillwatch.functions.times import format_interval

WINDOW_COLUMNS = ("window_start", "window_end")


def with_window(
    events: DataFrame, length: timedelta = WINDOW, slide: timedelta | None = None
) -> DataFrame:
    """Add epoch-aligned window bounds to each event, dropping events with a null event time."""
    window = F.window(
        "event_time", format_interval(length), format_interval(slide or length)
    )
    return events.select("*", window.alias("_window")).select(
        *events.columns,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
    )


def group_by_window(
    events: DataFrame,
    keys: Sequence[str] = (),
    length: timedelta = WINDOW,
    delay: timedelta | None = None,
) -> GroupedData:
    """Group events by tumbling window and ``keys``.

    On a stream, ``delay`` sets a watermark: a window closes, its state is evicted and its late
    events are dropped once the maximum event time is that far past its end.
    """
    windowed = with_window(events, length)
    if delay is None or not events.isStreaming:
        return windowed.groupBy(*WINDOW_COLUMNS, *keys)
    # Clamp to the epoch: watermarks start there and would drop earlier events even in a first batch.
    clamped_time = F.greatest(
        F.col("event_time").cast("timestamp"), F.timestamp_seconds(F.lit(0))
    )
    watermarked = windowed.withColumn("_clock", clamped_time).withWatermark(
        "_clock", format_interval(delay)
    )
    return watermarked.groupBy(
        F.window("_clock", format_interval(length)), *WINDOW_COLUMNS, *keys
    )
