"""Streaming order aggregations: sliding revenue, revenue by catalog category and buyer profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ORDER, WINDOW
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import WEEK
from tillwatch.operators.messages import decode_timestamped_events
from tillwatch.operators.revisions import get_latest_revisions
from tillwatch.operators.windows import WINDOW_COLUMNS, with_window
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import (
    UpsertTable,
    partition_by_hash,
    partition_by_period,
    unchanged,
)
from tillwatch.sources.base import Source
from tillwatch.streaming.delivery import AppendWriter, MergeWriter
from tillwatch.streaming.jobs import LiveTable, StreamJob


def sliding_revenue(
    spark: SparkSession,
    source: Source,
    path: str,
    length: timedelta = 3 * WINDOW,
    slide: timedelta = WINDOW,
    zone: str = "UTC",
) -> LiveTable:
    """Aggregate order counts and amounts per category over ``length`` windows every ``slide``.

    There is no watermark, so late orders are never dropped. State is one small row per window and
    category, so it grows over time but not with order volume.
    """
    keys = [*WINDOW_COLUMNS, "category"]
    changelog = ParquetLog(
        spark,
        f"{path}/sliding_revenue",
        "window_start timestamp_ntz, window_end timestamp_ntz, category string, "
        "order_count bigint, total_revenue double, avg_amount double, max_amount double",
    )

    def aggregate_revenue(messages_df: DataFrame) -> DataFrame:
        orders_df = decode_timestamped_events(
            messages_df, ORDER, ["category", "amount"], zone
        )
        return (
            with_window(orders_df, length, slide)
            .groupBy(keys)
            .agg(
                F.count("*").alias("order_count"),
                F.sum("amount").alias("total_revenue"),
                F.avg("amount").alias("avg_amount"),
                F.max("amount").alias("max_amount"),
            )
        )

    def read_latest() -> DataFrame:
        return get_latest_revisions(changelog.read(), keys, ["order_count"]).drop(
            "batch_id", "revisions"
        )

    job = StreamJob(
        [source],
        aggregate_revenue,
        AppendWriter(changelog),
        f"{path}/checkpoint",
        "update",
        few_groups=True,
    )
    return LiveTable(job, read_latest)


def catalog_checked_revenue(
    spark: SparkSession, orders: Source, products_df: DataFrame, path: str
) -> LiveTable:
    """Aggregate revenue from typed ``orders`` by day, catalog category and category match status.

    The status compares the order's category with the catalog's. Orders are pre-aggregated per
    product, so a hot key cannot skew the join even when the catalog is too large to broadcast.
    """
    catalog_df = products_df.select(
        "product_id", F.col("category").alias("catalog_category")
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("order_date", "catalog_category", "status").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        per_product_df = (
            batch_df.filter(all_not_null("event_time"))
            .groupBy(
                F.to_date("event_time").alias("order_date"), "product_id", "category"
            )
            .agg(
                F.count("*").alias("order_count"),
                F.sum("amount").alias("total_revenue"),
            )
        )
        status = (
            F.when(F.isnull("catalog_category"), "unknown_product")
            .when(F.isnull("category"), "missing")
            .when(F.col("category") == F.col("catalog_category"), "match")
            .otherwise("mismatch")
        )
        return merge_totals(
            per_product_df.join(catalog_df, "product_id", "left").withColumn(
                "status", status
            )
        )

    table = UpsertTable(
        spark,
        f"{path}/catalog_revenue",
        "order_date date, catalog_category string, status string, order_count bigint, "
        "total_revenue double",
        partition_by_period("order_date", 13 * WEEK),
        merge_totals,
    )
    job = StreamJob(
        [orders], unchanged, MergeWriter(table, aggregate_batch), f"{path}/checkpoint"
    )
    return LiveTable(job, table.read)


def buyer_profiles(
    spark: SparkSession, source: Source, path: str, buckets: int = 4, zone: str = "UTC"
) -> LiveTable:
    """Maintain each buyer's running totals, first and last order times, and last payment method.

    The table stores the last order's topic partition and offset with its timestamp, so an older
    order arriving late cannot overwrite the payment method. Each batch writes one row per buyer
    in that batch. With multiple hash ``buckets``, a single-buyer lookup needs to read only one.
    """
    position_cols = ("last_partition_id", "last_msg_offset")

    def build_partial_profiles(messages_df: DataFrame) -> DataFrame:
        orders_df = decode_timestamped_events(
            messages_df, ORDER, ["user_id", "amount", "payment_method"], zone
        )
        return orders_df.filter(all_not_null("user_id")).select(
            "user_id",
            F.lit(1).alias("order_count"),
            F.col("amount").alias("total_revenue"),
            F.col("event_time").alias("first_order"),
            F.col("event_time").alias("last_order"),
            F.col("partition_id").alias("last_partition_id"),
            F.col("msg_offset").alias("last_msg_offset"),
            F.col("payment_method").alias("last_payment_method"),
        )

    def merge_profiles(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("user_id").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("first_order").alias("first_order"),
            F.max(F.struct("last_order", *position_cols, "last_payment_method")).alias(
                "last"
            ),
        )
        return merged_df.select("*", "last.*").drop("last")

    table = UpsertTable(
        spark,
        f"{path}/buyer_profiles",
        "user_id string, order_count bigint, total_revenue double, first_order timestamp_ntz, "
        "last_order timestamp_ntz, last_partition_id bigint, last_msg_offset bigint, "
        "last_payment_method string",
        partition_by_hash("user_id", buckets),
        merge_profiles,
    )
    job = StreamJob(
        [source], build_partial_profiles, MergeWriter(table), f"{path}/checkpoint"
    )
    return LiveTable(job, lambda: table.read().drop(*position_cols))
