"""Dashboard reports built on the windowed order and activity summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.events import WINDOW
from tillwatch.functions.aggregates import total
from tillwatch.functions.times import period_start
from tillwatch.operators.summaries import Summary
from tillwatch.storage import create_literal_df


def join_order_and_activity_totals(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Full outer join the per-window totals of the current order and activity summaries."""
    order_totals = orders.groupBy("window_start", "window_end").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    activity_totals = activity.groupBy("window_start", "window_end").agg(
        F.sum("event_count").alias("event_count"),
        F.count_distinct("user_id").alias("active_users"),
    )
    joined = order_totals.join(activity_totals, ["window_start", "window_end"], "full")
    return joined.fillna(0, ["order_count", "event_count", "active_users"])


def join_reports_by_window(
    audience: DataFrame,
    sessions: DataFrame,
    carts: DataFrame,
    funnel: DataFrame,
    checkout_matches: DataFrame,
) -> DataFrame:
    """Left join per-window counts from the other live activity reports onto the live audience."""

    def count_per_window(df: DataFrame, time_col: str, **count_cols: str) -> DataFrame:
        counts = [F.count(column).alias(name) for name, column in count_cols.items()]
        return df.groupBy(period_start(time_col, WINDOW).alias("window_start")).agg(
            *counts
        )

    dashboard = audience.select("window_start", "event_count")
    for counts in (
        count_per_window(sessions, "session_start", closed_sessions="*"),
        count_per_window(carts, "cart_time", abandoned_carts="*"),
        funnel.select("window_start", "logged_in", "checked_out"),
        count_per_window(
            checkout_matches,
            "checkout_time",
            checkouts="*",
            matched_checkouts="order_time",
        ),
    ):
        dashboard = dashboard.join(counts, "window_start", "left")
    return dashboard.fillna(0)


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate the current order summary into a cube over category and payment method.

    The grouping levels are both keys (level 0), category, payment method and the grand total.
    """
    keys = ["category", "payment_method"]
    measures = [
        F.sum("total_revenue").alias("total_revenue"),
        total("order_count").alias("order_count"),
    ]
    # Pre-aggregate across windows to avoid replicating every input row once per grouping set.
    pre_aggregated = orders.groupBy(keys).agg(*measures)
    cube = _aggregate_grouping_sets(
        pre_aggregated, [keys, ["category"], ["payment_method"]], measures
    )
    return cube.withColumn(
        "avg_order_value", F.try_divide("total_revenue", "order_count")
    )


def build_activity_rollup(activity: DataFrame) -> DataFrame:
    """Roll up the current activity summary from day, device and location (level 0) to a total."""
    keys = ["event_date", "device", "location"]
    measures = [
        total("event_count").alias("event_count"),
        F.count_distinct("user_id").alias("users"),
        F.avg("session_duration_seconds").alias("avg_duration_seconds"),
    ]
    with_date = activity.withColumn("event_date", F.to_date("window_start"))
    return _aggregate_grouping_sets(with_date, [keys, keys[:2], keys[:1]], measures)


def _aggregate_grouping_sets(
    df: DataFrame, grouping_sets: list[list[str]], measures: list[Column]
) -> DataFrame:
    """Aggregate by each grouping set and then the grand total, numbered by ``grouping_level``.

    Grouping sets return no rows for empty input, so a placeholder row preserves the grand total.
    """
    keys, grouping_sets = grouping_sets[0], [*grouping_sets, []]
    grouping_ids = [
        sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )
        for grouping_set in grouping_sets
    ]
    grouping_level = (F.array_position(F.lit(grouping_ids), F.grouping_id()) - 1).cast(
        "int"
    )
    placeholder = create_literal_df(df.sparkSession, "is_blank boolean", [True])
    has_rows = F.bool_or(F.isnull("is_blank")).alias("has_rows")
    grouped = df.unionByName(placeholder, allowMissingColumns=True).groupingSets(
        grouping_sets, *keys
    )
    totals = grouped.agg(grouping_level.alias("grouping_level"), has_rows, *measures)
    result = totals.filter(
        F.col("has_rows") | (F.col("grouping_level") == len(grouping_sets) - 1)
    )
    return result.select(
        "grouping_level", *result.drop("grouping_level", "has_rows").columns
    )


def audit_overcounts(revision_log: DataFrame, summary: Summary) -> DataFrame:
    """Report per day how much a naive sum of a revision log overcounts, and why.

    Replayed batches appear as duplicate rows. A lost checkpoint appears as a conflicting group,
    where rows have the same count but different measures.
    """
    count = F.col(summary.counter)
    distinct_rows = revision_log.groupBy(*summary.columns).agg(
        F.count("*").alias("copies")
    )
    group_stats = distinct_rows.groupBy(*summary.keys).agg(
        F.sum("copies").alias("log_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(count).alias("distinct_counts"),
        F.sum(count * F.col("copies")).alias("naive_total"),
        F.max(count).alias("true_total"),
    )
    daily_stats = group_stats.groupBy(
        F.to_date("window_start").alias("window_date")
    ).agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum(F.col("log_rows") - F.col("distinct_rows")).alias("replayed_rows"),
        F.count("*").alias("group_count"),
        F.sum("naive_total").alias("naive_total"),
        F.sum("true_total").alias("true_total"),
        F.count_if(F.col("distinct_rows") > F.col("distinct_counts")).alias(
            "conflicting_groups"
        ),
    )
    return daily_stats.select(F.lit(summary.kind.name).alias("summary"), "*")
