"""Batch maintenance jobs for stored summaries: backfill, compaction, repair and daily rollup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, ORDER
from tillwatch.functions.times import DAY, period_end, period_start
from tillwatch.operators.summaries import Summary
from tillwatch.sinks.files import ParquetLog, overwrite_partitions
from tillwatch.sinks.upsert import UpsertTable, partition_by_period
from tillwatch.storage import materialize

# Each summary's additive measure besides the count: (source column, rollup column, data type).
_AMOUNTS = {
    ORDER: ("total_revenue", "total_revenue", "double"),
    ACTIVITY: ("session_duration_seconds", "active_seconds", "bigint"),
}


def backfill(
    summary: Summary,
    events: DataFrame,
    path: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Recompute and overwrite the date partitions covered by ``events``, and return the table.

    Partitions before ``first_day`` or after ``last_day`` are left unchanged.
    """
    event_time = F.col("event_time")
    if first_day > date.min:
        events = events.filter(event_time >= F.lit(first_day).cast("timestamp_ntz"))
    if last_day < date.max:
        events = events.filter(event_time < F.lit(last_day + DAY).cast("timestamp_ntz"))
    aggregates = summary.of_events(events).withColumn(
        "window_date", F.to_date("window_start")
    )
    return overwrite_partitions(aggregates, path, "window_date").drop("window_date")


def compact(summary: Summary, log: ParquetLog) -> None:
    """Compact a stopped job's log into a few large files, keeping each group's latest revision.

    Every batch adds a directory to the log, which slows down reads over time. The job can resume
    from its existing checkpoint after compaction.
    """
    revisions = log.read()
    get_latest = (
        summary.current_per_run if "run_start" in revisions.columns else summary.current
    )
    log.rewrite(get_latest(revisions))


def repair(summary: Summary, table: UpsertTable, recomputed: DataFrame) -> DataFrame:
    """Upsert the ``recomputed`` groups that are missing from ``table`` or have a different count.

    Returns the corrected groups with their previous ``streamed_count`` and the ``action`` taken.
    Only the affected partitions are rewritten, and the operation is idempotent.
    """
    group_key = F.struct(*summary.keys).alias("group")
    stored_counts = table.read().select(
        group_key, F.col(summary.counter).alias("stored")
    )
    corrections = materialize(
        recomputed.select("*", group_key)
        .join(stored_counts, "group", "left")
        .filter(~F.col("stored").eqNullSafe(F.col(summary.counter)))
        .select(
            *summary.columns,
            F.coalesce("stored", F.lit(0)).alias("streamed_count"),
            F.when(F.isnull("stored"), "inserted").otherwise("updated").alias("action"),
        )
    )
    if partitions := table.partitions_of(corrections):
        existing = table.read(partitions).select("*", group_key)
        unchanged = existing.join(corrections.select(group_key), "group", "left_anti")
        table.replace(unchanged.unionByName(corrections, allowMissingColumns=True))
    return corrections


class TieredSummary:
    """A summary table stored at window grain for recent days and at daily grain for older ones.

    Each row has a ``grain``, a period, the dimensions, the number of windows it aggregates
    (``group_count``), their ``total_count``, and their ``total_revenue`` or ``active_seconds``.
    """

    def __init__(self, spark: SparkSession, summary: Summary, path: str):
        self._summary = summary
        self._source, self._amount, data_type = _AMOUNTS[summary.kind]
        columns = [
            "grain string, period_start timestamp_ntz, period_end timestamp_ntz",
            *(f"{name} string" for name in summary.dimensions),
            f"group_count bigint, total_count bigint, {self._amount} {data_type}",
        ]
        self.table = UpsertTable(
            spark, path, ", ".join(columns), partition_by_period("period_start", DAY)
        )

    def load(self, current: DataFrame) -> None:
        """Overwrite the days covered by the ``current`` summary, skipping any already rolled up."""
        windows = current.select(
            F.lit("window").alias("grain"),
            F.col("window_start").alias("period_start"),
            F.col("window_end").alias("period_end"),
            *self._summary.dimensions,
            F.lit(1).alias("group_count"),
            F.col(self._summary.counter).alias("total_count"),
            F.col(self._source).alias(self._amount),
        )
        rolled_up_days = self.table.partitions_of(
            self.table.read().filter(F.col("grain") == "day")
        )
        self.table.replace(
            windows.filter(~self.table.layout.number.isin(rolled_up_days))
        )

    def age(self, cutoff: date) -> None:
        """Atomically roll up the windows before ``cutoff`` to daily grain."""
        needs_rollup = (F.col("grain") == "window") & (
            F.to_date("period_start") < cutoff
        )
        if partitions := self.table.partitions_of(
            self.table.read().filter(needs_rollup)
        ):
            daily_groups = self.table.read(partitions).groupBy(
                F.lit("day").alias("grain"),
                period_start("period_start", DAY).alias("period_start"),
                period_end("period_start", DAY).alias("period_end"),
                *self._summary.dimensions,
            )
            sums = [
                F.sum(name).alias(name)
                for name in ("group_count", "total_count", self._amount)
            ]
            self.table.replace(daily_groups.agg(*sums))
