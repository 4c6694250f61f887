"""Revenue and order volume over time. Duplicate rows count; non-finite amounts add no revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.events import PAYMENT_METHODS
from tillwatch.functions.aggregates import total
from tillwatch.functions.money import finite_or_null
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.text import ascii_lower
from tillwatch.functions.times import HOUR, period_number
from tillwatch.operators.hours import explode_hours, group_by_day_and_hour
from tillwatch.storage import materialize


def compute_payment_mix(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per category by payment method, and the cash-on-delivery order share.

    Payment methods are matched ignoring case and surrounding spaces.
    """
    raw_method_totals = (
        orders.filter(all_not_null("event_time"))
        .groupBy(
            F.to_date("event_time").alias("order_date"), "category", "payment_method"
        )
        .agg(
            F.sum(finite_or_null("amount")).alias("revenue"),
            F.count("*").alias("orders"),
        )
    )
    normalized = ascii_lower(F.trim("payment_method"))
    method = F.when(normalized.isin(*PAYMENT_METHODS), normalized).otherwise("other")

    def sum_for_method(name: str, column: str) -> Column:
        return total(F.when(method == name, F.col(column)))

    return raw_method_totals.groupBy("order_date", "category").agg(
        *[
            sum_for_method(name, "revenue").alias(f"{name}_revenue")
            for name in PAYMENT_METHODS
        ],
        sum_for_method("other", "revenue").alias("other_revenue"),
        F.sum("orders").alias("order_count"),
        (sum_for_method("cod", "orders") / F.sum("orders")).alias("cod_share"),
    )


def compute_hourly_trend(orders: DataFrame) -> DataFrame:
    """Compute revenue and trailing metrics per category for every hour of each day with orders.

    The window functions run over hourly totals, so partition size depends on the date range rather
    than order volume.
    """
    hourly = materialize(
        group_by_day_and_hour(orders, "category").agg(
            F.count("*").alias("order_count"),
            total(finite_or_null("amount")).alias("revenue"),
        )
    )
    days = hourly.agg(F.collect_set("day")).scalar()
    time_spine = explode_hours(
        hourly.select("category").distinct().withColumn("day", F.explode(days))
    )
    series = (
        hourly.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("category", "day", "hour_start")
        .agg(
            total("order_count").alias("order_count"), total("revenue").alias("revenue")
        )
    )
    category_window = Window.partitionBy("category").orderBy(
        period_number("hour_start", HOUR)
    )
    day_window = Window.partitionBy("category", "day").orderBy("hour_start")
    revenue_week_ago = F.sum("revenue").over(category_window.rangeBetween(-168, -168))
    return series.select(
        "hour_start",
        "category",
        "order_count",
        "revenue",
        F.sum("revenue")
        .over(category_window.rangeBetween(-23, 0))
        .alias("revenue_24h"),
        F.sum("revenue").over(day_window).alias("revenue_today"),
        F.coalesce(revenue_week_ago, F.lit(0.0)).alias("revenue_week_ago"),
    )


def detect_volume_anomalies(
    orders: DataFrame,
    history_days: int = 14,
    min_history: int = 7,
    mad_multiplier: float = 4,
) -> DataFrame:
    """Flag hours whose order count is far from the median for the same hour on previous days.

    Distance is measured in median absolute deviations (MAD, floored at 1), so an earlier flash sale
    or outage does not mask the next. Hours with insufficient history get nulls.
    """
    hourly = group_by_day_and_hour(orders).agg(F.count("*").alias("order_count"))
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_start", "order_count"))
    )
    series = explode_hours(
        hourly.groupBy("day").agg(counts_by_hour.alias("counts"))
    ).withColumn(
        "order_count", F.coalesce(F.try_element_at("counts", "hour_start"), F.lit(0))
    )
    history_window = (
        Window.partitionBy(F.hour("hour_start"))
        .orderBy(F.unix_date("day"))
        .rangeBetween(-history_days, -1)
    )
    history = F.col("history")
    baseline = F.col("usual_count")
    deviations = F.transform(history, lambda count: F.abs(count - baseline))
    threshold = mad_multiplier * F.greatest("deviation", F.lit(1))
    return (
        series.withColumn("history", F.collect_list("order_count").over(history_window))
        .withColumn(
            "usual_count", F.when(F.size(history) >= min_history, _median(history))
        )
        .select(
            "hour_start",
            "order_count",
            "usual_count",
            _median(deviations).alias("deviation"),
        )
        .withColumn("is_anomaly", F.abs(F.col("order_count") - baseline) > threshold)
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
