"""Approximate aggregations using sketches whose size is bounded regardless of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.analytics.users import filter_valid_user_events
from tillwatch.functions.money import finite_or_null
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.sketches import distinct_sketch, percentiles, quantile_sketch
from tillwatch.functions.times import week_start
from tillwatch.operators.skew import salted_join, sketch_salt

# 2^16 nominal entries per Theta sketch keep the error of a union near 0.4 percent.
_THETA_BITS = 16


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Compute the event count and a distinct-user sketch per day and device, for storage."""
    return (
        filter_valid_user_events(activity)
        .groupBy(F.to_date("event_time").alias("day"), "device")
        .agg(
            F.count("*").alias("event_count"), distinct_sketch("user_id").alias("users")
        )
    )


def estimate_users_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into event and estimated user counts per device.

    Results are reported at daily, weekly and all-time grain.
    """
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "device")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_amount_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the finite amounts per category and payment method."""
    estimates = percentiles("amounts", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return (
        orders.filter(finite_or_null("amount").isNotNull())
        .groupBy("category", "payment_method", sketch_salt(orders))
        .agg(
            F.count("*").alias("rows"),
            quantile_sketch(F.col("amount")).alias("amounts"),
        )
        .groupBy("category", "payment_method")
        .agg(F.sum("rows").alias("amount_count"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find all values that account for at least ``min_share`` of a column's non-null rows.

    No value below half of ``min_share`` is returned. Each task keeps a frequent-items sketch with
    an error under a fifth of ``min_share``, and the threshold lies midway between the two bounds.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    as_strings = df.select([F.col(name).cast("string") for name in columns])
    unpivoted = as_strings.unpivot([], list(columns), "dimension", "value").filter(
        all_not_null("value")
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        unpivoted.groupBy("dimension", sketch_salt(df))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("dimension")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "dimension",
            F.inline("top").alias("key_value", "approx_count"),
            "total_rows",
        )
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_category_buyer_overlap(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the buyer intersection and union sizes for each pair of catalog categories.

    To avoid a self-join on buyers, each category is aggregated into one Theta sketch and the
    sketches are compared pairwise.
    """
    purchases = orders.filter(all_not_null("user_id")).select("user_id", "product_id")
    sketches = (
        salted_join(purchases, products, ["product_id"])
        .groupBy("category", sketch_salt(orders))
        .agg(F.theta_sketch_agg("user_id", _THETA_BITS).alias("buyers"))
        .groupBy("category")
        .agg(F.theta_union_agg("buyers", _THETA_BITS).alias("buyers"))
        .withColumn("place", F.row_number().over(Window.orderBy("category")))
    )
    preceding_ranks = F.explode(F.sequence(F.lit(0), F.col("place") - 1))
    left = sketches.toDF("category_a", "buyers_a", "place")
    right = sketches.withColumn("place", preceding_ranks).toDF(
        "category_b", "buyers_b", "place"
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", _THETA_BITS)
    )
    return left.join(right, "place").select(
        "category_a",
        "category_b",
        F.least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )
