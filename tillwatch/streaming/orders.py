"""Streaming jobs that detect per-user order bursts and match checkouts to orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, ORDER
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import HOUR
from tillwatch.operators.asof import asof_join
from tillwatch.operators.messages import decode_timestamped_events
from tillwatch.operators.rolling import trailing_counts
from tillwatch.operators.skew import salted_join
from tillwatch.sinks.upsert import UpsertTable, partition_by_period
from tillwatch.sources.base import Source
from tillwatch.streaming.delivery import RefreshScope, RefreshWriter, report_table
from tillwatch.streaming.jobs import LiveTable, StreamJob


def order_bursts(
    spark: SparkSession,
    source: Source,
    path: str,
    at_least: int = 5,
    within: timedelta = timedelta(minutes=5),
    period: timedelta = HOUR,
    zone: str = "UTC",
) -> LiveTable:
    """Emit an alert at each order timestamp where a user's rolling count is ``at_least`` or more.

    ``within`` is the trailing window length. Orders are deduplicated by order ID, user and time.
    """
    orders_table = UpsertTable(
        spark,
        f"{path}/orders",
        "order_id string, user_id string, event_time timestamp_ntz",
        partition_by_period("event_time", period),
        lambda df: df.distinct(),
    )
    alerts_table = report_table(
        spark,
        f"{path}/burst_alerts",
        "user_id string, alert_time timestamp_ntz, recent_orders bigint, burst_start timestamp_ntz",
        ["user_id", "alert_time"],
        partition_by_period("alert_time", period),
    )

    def decode_orders(messages_df: DataFrame) -> DataFrame:
        id_cols = ["order_id", "user_id"]
        orders_df = decode_timestamped_events(messages_df, ORDER, id_cols, zone)
        return orders_df.filter(all_not_null(*id_cols)).select(*id_cols, "event_time")

    def detect_bursts(orders_df: DataFrame) -> DataFrame:
        counts_df = trailing_counts(orders_df, ["user_id"], within)
        return counts_df.filter(F.col("recent") >= at_least).withColumnsRenamed(
            {
                "event_time": "alert_time",
                "recent": "recent_orders",
                "since": "burst_start",
            }
        )

    scope = RefreshScope(["user_id"], "event_time", "alert_time", within, reach=(0, 1))
    writer = RefreshWriter(orders_table, alerts_table, detect_bursts, scope, period)
    return LiveTable(
        StreamJob([source], decode_orders, writer, f"{path}/checkpoint"), writer.read
    )


def checkout_matches(
    spark: SparkSession,
    activity: Source,
    orders: Source,
    path: str,
    within: timedelta = timedelta(minutes=10),
    period: timedelta = HOUR,
    zone: str = "UTC",
    order_zone: str = "UTC",
) -> LiveTable:
    """Left-join each checkout message to the user's next order, at most ``within`` later.

    A stream-stream join would pair every checkout of a shared account with all of its orders in
    range in a single task, and would drop late data. Instead, both streams are written to one
    table, and checkouts near new events from either stream are rematched. Timestamps without a
    UTC offset are interpreted in ``zone`` for activity and in ``order_zone`` for orders.
    """
    events_table = UpsertTable(
        spark,
        f"{path}/checkouts_and_orders",
        "is_order boolean, partition_id bigint, msg_offset bigint, user_id string, "
        "event_time timestamp_ntz, order_id string, amount double",
        partition_by_period("event_time", period),
    )
    matches_table = report_table(
        spark,
        f"{path}/checkout_matches",
        "partition_id bigint, msg_offset bigint, user_id string, checkout_time timestamp_ntz, "
        "order_id string, order_time timestamp_ntz, amount double",
        ["partition_id", "msg_offset"],
        partition_by_period("checkout_time", period),
    )

    def union_events(
        activity_messages_df: DataFrame, order_messages_df: DataFrame
    ) -> DataFrame:
        activity_df = decode_timestamped_events(
            activity_messages_df, ACTIVITY, ["user_id", "event_type"], zone
        )
        checkouts_df = activity_df.filter(F.col("event_type") == "checkout")
        orders_df = decode_timestamped_events(
            order_messages_df, ORDER, ["user_id", "order_id", "amount"], order_zone
        )
        events_df = orders_df.unionByName(checkouts_df, allowMissingColumns=True)
        return events_df.filter(all_not_null("user_id")).select(
            F.isnull("event_type").alias("is_order"),
            *(
                "partition_id",
                "msg_offset",
                "user_id",
                "event_time",
                "order_id",
                "amount",
            ),
        )

    def match_checkouts(events_df: DataFrame) -> DataFrame:
        checkouts_df = events_df.filter(~F.col("is_order"))
        next_orders_df = asof_join(
            checkouts_df.select("user_id", "event_time").distinct(),
            events_df.filter("is_order"),
            ["user_id"],
            within,
            forward=True,
            take=["partition_id", "msg_offset", "order_id", "amount"],
        )
        return salted_join(
            checkouts_df, next_orders_df, ["user_id", "event_time"]
        ).select(
            "partition_id",
            "msg_offset",
            "user_id",
            F.col("event_time").alias("checkout_time"),
            "match.order_id",
            F.col("match.event_time").alias("order_time"),
            "match.amount",
        )

    scope = RefreshScope(
        ["user_id"], "event_time", "checkout_time", within, reach=(-1, 0)
    )
    writer = RefreshWriter(events_table, matches_table, match_checkouts, scope, period)
    job = StreamJob([activity, orders], union_events, writer, f"{path}/checkpoint")
    return LiveTable(job, writer.read)
