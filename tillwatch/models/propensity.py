"""Predict a session's checkout propensity from features available at its first event."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.sessions import filter_valid_session_events
from tillwatch.events import DEVICES
from tillwatch.functions.ordering import first_by, all_not_null
from tillwatch.models import logistic
from tillwatch.operators.skew import salted_join
from tillwatch.storage import materialize

# Precision of the prior on each user effect, equivalent to about eight sessions of data.
_USER_SHRINKAGE = 2.0


def compute_session_outcomes(activity: DataFrame) -> DataFrame:
    """Return each session's start time, initial user and device, and ``checked_out`` label."""
    sessions = (
        filter_valid_session_events(activity)
        .groupBy("session_id")
        .agg(
            first_by("event_time", "user_id", "device").alias("first"),
            F.bool_or(F.col("event_type").eqNullSafe("checkout")).alias("checked_out"),
        )
    )
    start_time = F.col("first.event_time").alias("session_start")
    return sessions.select(
        "session_id", start_time, "first.user_id", "first.device", "checked_out"
    )


@dataclass(frozen=True)
class CheckoutModel:
    """Logistic regression on device and time features, plus a per-user effect.

    User effects are stored in a table rather than as coefficients, so they scale to any number of
    users. Each is one Newton step on the user's residuals, shrunk toward 0. Unseen users get 0.
    """

    context: LogisticRegressionModel
    user_effects: DataFrame

    @classmethod
    def train(cls, sessions: DataFrame) -> CheckoutModel:
        sessions = materialize(sessions.drop("session_id"))
        context_model = logistic.fit(sessions, _context_features(), "checked_out")
        expected = logistic.probability(
            logistic.log_odds(context_model, _context_features())
        )
        residual_sum = F.sum(F.col("checked_out").cast("double") - F.col("expected"))
        fisher_information = F.sum(F.col("expected") * (1 - F.col("expected")))
        user_sessions = sessions.filter(all_not_null("user_id")).withColumn(
            "expected", expected
        )
        effect = (residual_sum / (fisher_information + _USER_SHRINKAGE)).alias("effect")
        return cls(context_model, user_sessions.groupBy("user_id").agg(effect))

    def save(self, path: str) -> None:
        self.context.save(f"{path}/context")
        self.user_effects.write.parquet(f"{path}/user_effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CheckoutModel:
        context_model = LogisticRegressionModel.load(f"{path}/context")
        return cls(context_model, spark.read.parquet(f"{path}/user_effects"))

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with a ``session_start``, ``user_id`` and ``device``."""
        logit = logistic.log_odds(self.context, _context_features()) + F.coalesce(
            "effect", F.lit(0.0)
        )
        joined = salted_join(
            materialize(sessions), self.user_effects, ["user_id"], "left"
        )
        return joined.select(
            *sessions.columns, logistic.probability(logit).alias("probability")
        )


def _context_features() -> list[Column]:
    device = F.lower(F.trim("device"))
    hour_angle = F.hour("session_start") * (2 * math.pi / 24)
    return [
        *[device.eqNullSafe(name) for name in DEVICES],
        *[
            trig_fn(hour_angle * harmonic)
            for trig_fn in (F.sin, F.cos)
            for harmonic in (1, 2)
        ],
        F.weekday("session_start") >= 5,
    ]
