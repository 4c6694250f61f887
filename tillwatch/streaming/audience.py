"""Streaming jobs that count viewers, users and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, VIEW, WINDOW
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.sketches import distinct_sketch
from tillwatch.functions.times import HOUR
from tillwatch.operators.messages import decode_timestamped_events
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.revisions import get_latest_revisions
from tillwatch.operators.windows import WINDOW_COLUMNS, group_by_window, with_window
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import Transform, UpsertTable, partition_by_period
from tillwatch.sources.base import Source
from tillwatch.streaming.delivery import (
    AppendWriter,
    RefreshScope,
    RefreshWriter,
    report_table,
)
from tillwatch.streaming.jobs import LiveTable, StreamJob

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def view_summary(
    spark: SparkSession,
    source: Source,
    path: str,
    period: timedelta = HOUR,
    zone: str = "UTC",
) -> LiveTable:
    """Count views and exact distinct viewers per window, category and device."""
    summary_table = report_table(
        spark,
        f"{path}/product_view_summary",
        f"{_WINDOW_SCHEMA}, category string, device string, view_count bigint, viewers bigint",
        [*WINDOW_COLUMNS, "category", "device"],
        partition_by_period("window_start", period),
    )

    def aggregate_views(per_viewer_df: DataFrame) -> DataFrame:
        return per_viewer_df.groupBy(*WINDOW_COLUMNS, "category", "device").agg(
            F.sum("view_count").alias("view_count"), F.count("user_id").alias("viewers")
        )

    fields = ["category", "device", "user_id"]
    scope = RefreshScope(["category", "device"], "window_start", "window_start", WINDOW)
    writer = RefreshWriter(
        _view_counts_table(spark, path, fields, period),
        summary_table,
        aggregate_views,
        scope,
        period,
    )
    job = StreamJob(
        [source], _make_view_decoder(fields, zone), writer, f"{path}/checkpoint"
    )
    return LiveTable(job, writer.read)


def trending_products(
    spark: SparkSession,
    source: Source,
    path: str,
    size: int = 5,
    period: timedelta = HOUR,
    zone: str = "UTC",
) -> LiveTable:
    """Rank the top ``size`` products by views per window, with their previous-window counts."""
    trending_table = report_table(
        spark,
        f"{path}/trending_products",
        "window_start timestamp_ntz, product_rank int, product_id string, view_count bigint, "
        "previous_count bigint",
        ["window_start", "product_rank"],
        partition_by_period("window_start", period),
    )

    def rank_products(counts_df: DataFrame) -> DataFrame:
        counts_df = counts_df.filter(all_not_null("product_id"))
        order_by = [F.desc("view_count"), "product_id"]
        top_df = top_per_group(
            counts_df, ["window_start"], order_by, size, "product_rank"
        )
        previous_counts_df = counts_df.select(
            F.col("window_end").alias("window_start"),
            "product_id",
            F.col("view_count").alias("previous_count"),
        )
        joined_df = top_df.join(
            previous_counts_df, ["window_start", "product_id"], "left"
        )
        return joined_df.fillna({"previous_count": 0})

    fields = ["product_id"]
    scope = RefreshScope([], "window_start", "window_start", WINDOW, reach=(0, 1))
    writer = RefreshWriter(
        _view_counts_table(spark, path, fields, period),
        trending_table,
        rank_products,
        scope,
        period,
    )
    job = StreamJob(
        [source], _make_view_decoder(fields, zone), writer, f"{path}/checkpoint"
    )
    return LiveTable(job, writer.read)


def _view_counts_table(
    spark: SparkSession, path: str, fields: list[str], period: timedelta
) -> UpsertTable:
    """Return the upsert table of view counts keyed by window and ``fields``."""
    columns = [
        _WINDOW_SCHEMA,
        *(f"{name} string" for name in fields),
        "view_count bigint",
    ]

    def sum_view_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*WINDOW_COLUMNS, *fields).agg(
            F.sum("view_count").alias("view_count")
        )

    partition_spec = partition_by_period("window_start", period)
    return UpsertTable(
        spark,
        f"{path}/view_counts",
        ", ".join(columns),
        partition_spec,
        sum_view_counts,
    )


def _make_view_decoder(fields: list[str], zone: str) -> Transform:
    def decode_views(messages_df: DataFrame) -> DataFrame:
        views_df = with_window(
            decode_timestamped_events(messages_df, VIEW, fields, zone)
        )
        return views_df.select(*WINDOW_COLUMNS, *fields, F.lit(1).alias("view_count"))

    return decode_views


def estimated_audience(
    spark: SparkSession,
    source: Source,
    path: str,
    window: timedelta = WINDOW,
    delay: timedelta | None = None,
    zone: str = "UTC",
) -> LiveTable:
    """Count events per window and estimate distinct users and sessions with HLL sketches.

    Both sketches have a fixed size. ``delay`` sets a watermark that evicts state for old windows
    and drops their late events. By default, no state is evicted and no events are dropped as late.
    """
    changelog = ParquetLog(
        spark,
        f"{path}/live_audience",
        f"{_WINDOW_SCHEMA}, event_count bigint, approx_users bigint, approx_sessions bigint",
    )

    def aggregate_audience(messages_df: DataFrame) -> DataFrame:
        events_df = decode_timestamped_events(
            messages_df, ACTIVITY, ["user_id", "session_id"], zone
        )
        return group_by_window(events_df, length=window, delay=delay).agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
            F.hll_sketch_estimate(distinct_sketch("session_id")).alias(
                "approx_sessions"
            ),
        )

    def read_latest() -> DataFrame:
        return get_latest_revisions(
            changelog.read(), WINDOW_COLUMNS, ["event_count"]
        ).drop("batch_id", "revisions")

    job = StreamJob(
        [source],
        aggregate_audience,
        AppendWriter(changelog),
        f"{path}/checkpoint",
        "update",
        few_groups=True,
    )
    return LiveTable(job, read_latest)
