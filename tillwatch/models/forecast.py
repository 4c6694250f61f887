"""Forecast next week's hourly orders from daily and weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.events import CATEGORIES
from tillwatch.functions.aggregates import total
from tillwatch.functions.times import WEEK
from tillwatch.operators.hours import explode_hours, group_by_day_and_hour

_HALF_LIFE_DAYS = 28

# An hour is an outlier (spike or outage) if it deviates from the fit by more than a factor plus
# this many Poisson standard deviations. The first fit has no weekday term, so its factor is wider.
_OUTLIER_FACTORS = (2.0, 1.25)
_OUTLIER_DEVIATIONS = 4


def count_hourly_orders(
    orders: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count ``orders`` per category and hour, omitting hours with no orders."""
    filtered = orders.filter(F.col("category").isin(*categories))
    return group_by_day_and_hour(filtered, "category").agg(F.count("*").alias("orders"))


def forecast_week(
    hourly: DataFrame, first_day: date, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute ``forecast_orders`` per category and hour for the week starting on ``first_day``.

    ``hourly`` is the output of ``count_hourly_orders``; only earlier days are used. The forecast is
    the product of an hour-of-day profile, a weekday factor and the category's share. Weights decay
    exponentially with age, which tracks trends and suppresses timestamps from reset clocks.
    Starting from each hour's median, spikes and outages are clipped to a band around the fit and
    the model is refitted. Fitting runs on one row per hour.
    """
    age_days = F.datediff(F.lit(first_day), "day")
    weight = F.when(age_days > 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    history = hourly.filter(age_days > 0)

    forecast_days = hourly.sparkSession.range(7, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    time_spine = explode_hours(history.select("day").union(forecast_days).distinct())
    series = (
        history.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("day", "hour_start")
        .agg(total("orders").alias("orders"))
        .withColumn("weight", weight)
    )
    median = F.percentile("orders", 0.5, (F.col("weight") * 1000).cast("bigint"))
    fitted = series.withColumn(
        "expected", median.over(Window.partitionBy(F.hour("hour_start")))
    )
    expected = F.col("expected")
    margin = _OUTLIER_DEVIATIONS * F.sqrt(expected + 1)
    for factor in _OUTLIER_FACTORS:
        lower_bound = expected / factor - margin
        upper_bound = expected * factor + margin
        fitted = _fit(fitted, F.least(F.greatest("orders", lower_bound), upper_bound))

    def compute_share(category: str) -> Column:
        category_total = total(
            F.when(F.col("category") == category, weight * F.col("orders"))
        )
        smoothed = (category_total + 1) / (
            total(weight * F.col("orders")) + len(categories)
        )
        return F.struct(F.lit(category).alias("category"), smoothed.alias("share"))

    shares = history.agg(F.array(*map(compute_share, categories))).scalar()
    return (
        fitted.filter(age_days <= 0)
        .select("hour_start", "expected", F.inline(shares))
        .select(
            "category",
            "hour_start",
            (expected * F.col("share")).alias("forecast_orders"),
        )
    )


def join_actuals_and_baseline(forecast: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join a forecast to actuals and a seasonal naive baseline (the same hour a week earlier)."""
    join_keys = ["category", "hour_start"]
    actuals = hourly.select(*join_keys, F.col("orders").alias("actual_orders"))
    baseline = hourly.withColumn("hour_start", F.col("hour_start") + WEEK).select(
        *join_keys, F.col("orders").alias("week_ago_orders")
    )
    return (
        forecast.join(actuals, join_keys, "left")
        .join(baseline, join_keys, "left")
        .fillna(0, ["actual_orders", "week_ago_orders"])
        .select(*join_keys, "actual_orders", "week_ago_orders", "forecast_orders")
    )


def _fit(series: DataFrame, orders: Column) -> DataFrame:
    """Compute ``expected`` for each past and future hour from the weighted means of ``orders``."""

    def weighted_mean_by(key: Column) -> Column:
        window = Window.partitionBy(key)
        weight = F.col("weight")
        return F.try_divide(
            F.sum(weight * orders).over(window), F.sum(weight).over(window)
        )

    means = series.withColumns(
        {
            "at_hour": weighted_mean_by(F.hour("hour_start")),
            "on_weekday": weighted_mean_by(F.weekday("day")),
        }
    )
    weekday_factor = F.try_divide(
        "on_weekday", F.avg("at_hour").over(Window.partitionBy("day"))
    )
    expected = F.coalesce("at_hour", F.lit(0.0)) * F.coalesce(
        weekday_factor, F.lit(1.0)
    )
    return means.withColumn("expected", expected)
