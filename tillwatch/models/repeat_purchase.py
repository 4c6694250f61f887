"""Predict repeat purchases from each buyer's order frequency and recency."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.analytics.users import filter_valid_user_events
from tillwatch.functions.times import DAY, WEEK, timestamp_literal, seconds_between
from tillwatch.models import logistic

HORIZON = 2 * WEEK


def build_buyer_histories(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build each buyer's features before ``cutoff`` and ``ordered_again`` label for ``horizon``.

    Frequency is measured in distinct order days, since one checkout often creates several orders.
    """
    event_time = F.col("event_time")
    days_ago = F.floor(
        seconds_between(event_time, timestamp_literal(cutoff)) / DAY.total_seconds()
    )
    daily_counts = (
        filter_valid_user_events(orders)
        .filter(event_time < timestamp_literal(cutoff + horizon))
        .groupBy(
            "user_id",
            F.when(event_time < timestamp_literal(cutoff), days_ago).alias("age"),
        )
        .count()
    )
    age_days = F.col("age")
    buyers = daily_counts.groupBy("user_id").agg(
        F.sum(F.when(age_days.isNotNull(), F.col("count"))).alias("past_orders"),
        F.count(age_days).alias("order_days"),
        F.count_if(age_days < 28).alias("order_days_28"),
        F.count_if(age_days < 14).alias("order_days_14"),
        F.min(age_days).alias("idle_days"),
        F.bool_or(age_days.isNull()).alias("ordered_again"),
    )
    return buyers.filter(F.col("order_days") > 0)


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Logistic regression on the output of ``build_buyer_histories``."""

    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls, orders: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
    ) -> RepeatPurchaseModel:
        """Train on labels from the last full ``horizon`` before ``cutoff``; ignore later orders."""
        examples = build_buyer_histories(orders, cutoff - horizon, horizon)
        return cls(logistic.fit(examples, _features(), "ordered_again"))

    def save(self, path: str) -> None:
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> RepeatPurchaseModel:
        return cls(LogisticRegressionModel.load(path))

    def score(self, histories: DataFrame) -> DataFrame:
        logit = logistic.log_odds(self.regression, _features())
        return histories.withColumn("probability", logistic.probability(logit))


def _features() -> list[Column]:
    # Cap recency so that timestamps from a reset clock do not dominate the fit.
    recency = F.least("idle_days", F.lit(90))
    return [
        F.log1p(value)
        for value in ("order_days", "order_days_28", "order_days_14", recency)
    ]
