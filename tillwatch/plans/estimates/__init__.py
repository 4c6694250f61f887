"""Approximate reports on archived events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import estimates
from tillwatch.sources.tables import read_table, read_tables
from tillwatch.storage import output_folder, publish_table


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per device by day, week and overall from stored daily sketches.

    Distinct counts are not additive, but sketches can be merged. One sketch of at most 16 KB is
    stored per day and device, so longer periods do not rescan the events.

    Returns one row per ``grain`` (day, week or all), period and device, with an exact event count
    and a user count accurate to about one percent.
    """
    daily_sketches = estimates.daily_user_sketches(
        read_table(spark, data_dir, "activity_events")
    )
    stored_sketches = publish_table(
        daily_sketches, f"{output_folder(spark, out_dir)}/daily_user_sketches"
    )
    return estimates.estimate_users_per_period(stored_sketches)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per category and payment method.

    Percentiles are robust to the few bad amounts that would skew a mean, and a sketch avoids a full
    sort. Each estimate is an observed amount with a relative rank error of at most one in 10,000.

    Returns one row per group with the count and the 50th, 90th and 99th percentiles of its finite
    amounts.
    """
    return estimates.estimate_amount_percentiles(
        read_table(spark, data_dir, "order_events")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, sessions and locations in the activity events.

    Identifies crawlers, shared accounts and hot keys that will skew other jobs, without counting
    every value. Every value in at least 0.2 percent of its column's rows is reported, and none
    below 0.1 percent.

    Returns one row per ``dimension`` and value, with its estimated count and the column's non-null
    row count.
    """
    activity = read_table(spark, data_dir, "activity_events")
    return estimates.find_heavy_hitters(activity, ["user_id", "session_id", "location"])


def approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap between each pair of categories, for cross-selling.

    Categories come from the catalog. Each is aggregated into one sketch of its buyers, so the cost
    does not depend on the number of orders per buyer.

    Returns one row per category pair with the estimated intersection and union of their buyers.
    """
    orders, products = read_tables(spark, data_dir, "order_events", "products")
    return estimates.estimate_category_buyer_overlap(orders, products)
