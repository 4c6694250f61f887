"""Revenue and activity metrics for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import dashboards, revenue
from tillwatch.operators.summaries import ACTIVITY_SUMMARY, ORDER_SUMMARY
from tillwatch.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by category, payment method, both and overall.

    Uses each group's latest revision, since summing the raw revision log would count most orders
    several times.

    Returns revenue, orders and mean order value at four values of ``grouping_level``: 0 for both
    keys, 1 for category, 2 for payment method and 3 for the grand total. The level distinguishes a
    rolled-up key from one that is null in the data.
    """
    log = read_table(spark, data_dir, "order_summary_log")
    return dashboards.build_revenue_cube(ORDER_SUMMARY.current(log))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events, users and duration by day, device and location from the latest revisions.

    Feeds the traffic dashboard's drill-down. Distinct users are recomputed at each level, since one
    user can be in many groups.

    Returns events, distinct users and mean duration at four values of ``grouping_level``: 0 for
    day, device and location, 1 for day and device, 2 for day and 3 for the grand total.
    """
    log = read_table(spark, data_dir, "activity_summary_log")
    return dashboards.build_activity_rollup(ACTIVITY_SUMMARY.current(log))


def summary_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing the raw revision logs overcounts orders and events per day.

    Use it to audit old reports that summed running totals, and to detect replays and lost
    checkpoints.

    Returns one row per log and day with ``naive_total``, ``true_total``, row and group counts,
    ``replayed_rows`` (duplicate rows) and ``conflicting_groups`` (groups with different measures
    for the same count).
    """
    orders = read_table(spark, data_dir, "order_summary_log")
    activity = read_table(spark, data_dir, "activity_summary_log")
    return dashboards.audit_overcounts(orders, ORDER_SUMMARY).union(
        dashboards.audit_overcounts(activity, ACTIVITY_SUMMARY)
    )


def daily_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category and payment method, with the cash-on-delivery share.

    Cash on delivery is money not yet received, so its share is tracked separately. Method matching
    ignores case and surrounding spaces, and unknown or missing methods count as other.

    Returns one row per date and category, with a revenue column per method, the order count and
    ``cod_share``.
    """
    return revenue.compute_payment_mix(read_table(spark, data_dir, "order_events"))


def hourly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled hourly revenue per category, with rolling, running and prior-week totals.

    Charts also need rows for hours without orders. Every date with any order gets all 24 hours for
    every category, zero-filled where nothing was sold.

    Returns each hour's orders and revenue, the trailing 24-hour revenue including that hour, the
    day-to-date revenue, and the revenue for the same hour a week earlier.
    """
    return revenue.compute_hourly_trend(read_table(spark, data_dir, "order_events"))


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with anomalous order volume, such as flash sales and outages.

    Each hour is compared with the same hour on the trading days of the previous two weeks. It is
    flagged if it differs from their median by more than four median absolute deviations and by more
    than four orders.

    Returns every hour of every trading day with its count, ``usual_count``, ``deviation`` and
    ``is_anomaly``. The last three are null until the baseline has seven days.
    """
    return revenue.detect_volume_anomalies(read_table(spark, data_dir, "order_events"))
