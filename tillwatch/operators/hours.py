"""Helpers for building hourly time series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import HOUR, period_start


def group_by_day_and_hour(events: DataFrame, *keys: str) -> GroupedData:
    """Group events with a non-null ``event_time`` by ``keys``, ``day`` and ``hour_start``."""
    return events.filter(all_not_null("event_time")).groupBy(
        *keys,
        F.to_date("event_time").alias("day"),
        period_start("event_time", HOUR).alias("hour_start"),
    )


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode each row into 24 rows, one per ``hour_start`` of its ``day``."""
    midnight = F.col("day").cast("timestamp_ntz")
    hours = F.sequence(midnight, midnight + 23 * HOUR, F.lit(HOUR))
    return days.withColumn("hour_start", F.explode(hours))
