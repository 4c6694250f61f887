"""Detect anomalous sessions, such as crawlers and hijacked or shared accounts."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import FUNNEL_STEPS
from tillwatch.functions.ordering import all_not_null
from tillwatch.functions.times import MINUTE, period_number
from tillwatch.operators.skew import salted_join
from tillwatch.storage import Folder, materialize

# Higher values are more suspicious. Volume, duration, event rate and repetition indicate a
# crawler; identity changes indicate a hijacked or shared session.
_VOLUME_SIGNALS = (
    "event_count",
    "active_minutes",
    "peak_events_per_minute",
    "step_repeats",
)
_IDENTITY_SIGNALS = {
    "user_id": "changes_user",
    "device": "changes_device",
    "location": "changes_location",
}
SIGNALS = (*_VOLUME_SIGNALS, *_IDENTITY_SIGNALS.values())

# Device and location can legitimately change within a session, but the user should not.
_IDENTITY_WEIGHTS = {
    "changes_user": 1.0,
    "changes_device": 0.3,
    "changes_location": 0.3,
}
_BINS_PER_DOUBLING = 4


def compute_session_signals(activity: DataFrame) -> DataFrame:
    """Return one row per session with its minimum ``user_id``, start time and all ``SIGNALS``."""
    identity_hashes = {
        name: F.when(all_not_null(column), F.xxhash64(column))
        for column, name in _IDENTITY_SIGNALS.items()
    }
    minute_stats = (
        activity.filter(all_not_null("session_id"))
        .groupBy("session_id", period_number("event_time", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("start"),
            *[
                F.count_if(F.col("event_type") == step).alias(step)
                for step in FUNNEL_STEPS
            ],
            *[
                F.min(value).alias(f"least_{name}")
                for name, value in identity_hashes.items()
            ],
            *[
                F.max(value).alias(f"greatest_{name}")
                for name, value in identity_hashes.items()
            ],
        )
    )
    events_per_minute = F.when(all_not_null("minute"), F.col("events")).otherwise(0)
    return minute_stats.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start").alias("session_start"),
        F.sum("events").alias("event_count"),
        F.count("minute").alias("active_minutes"),
        F.max(events_per_minute).alias("peak_events_per_minute"),
        F.greatest(*map(F.sum, FUNNEL_STEPS)).alias("step_repeats"),
        *[
            (~F.min(f"least_{name}").eqNullSafe(F.max(f"greatest_{name}"))).alias(name)
            for name in identity_hashes
        ],
    )


@dataclass(frozen=True)
class SessionAnomalyModel:
    """Unsupervised anomaly detector based on the empirical tail probability of each signal.

    ``surprise`` holds the surprisal per signal and logarithmic bin: -log10 of the fraction of
    sessions in that bin or above, so 2 means one session in a hundred. Scoring by tail probability
    follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
    Distribution Functions" (2022). The model stores fewer than 300 values per signal.
    """

    surprise: dict[str, list[float]]

    @classmethod
    def train(cls, sessions: DataFrame) -> SessionAnomalyModel:
        """Fit on single-user sessions, then refit without the extreme outliers of the first fit.

        This keeps abusive sessions out of the baseline, however common they are.
        """
        single_user = sessions.filter(~F.col("changes_user"))
        return cls._fit(
            cls._fit(single_user)
            .score(single_user, rarity=0.001)
            .filter(~F.col("is_unusual"))
        )

    @classmethod
    def _fit(cls, sessions: DataFrame) -> SessionAnomalyModel:
        binned = sessions.select([_log_bin(name).alias(name) for name in SIGNALS])
        histogram = (
            binned.unpivot([], SIGNALS, "signal", "bin")
            .groupBy("signal", "bin")
            .count()
        )
        counts: dict[str, dict[int, int]] = {name: {} for name in SIGNALS}
        for signal, bin_index, session_count in histogram.collect():
            counts[signal][bin_index] = session_count
        return cls(
            {signal: _compute_tail_surprisal(bins) for signal, bins in counts.items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_text("normal_sessions.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SessionAnomalyModel:
        return cls(**json.loads(Folder(spark, path).read_text("normal_sessions.json")))

    def score(self, sessions: DataFrame, rarity: float = 0.01) -> DataFrame:
        """Add the ``anomaly_score``, ``is_unusual`` and ``main_reason`` columns.

        The volume signals are correlated, so their surprisals are averaged. A user change has full
        weight, and a device or location change has partial weight. A session is flagged as unusual
        if its score exceeds ``-log10(rarity)``.
        """
        surprisal = {
            name: F.lit(bin_scores)[F.least(_log_bin(name), F.lit(len(bin_scores) - 1))]
            for name, bin_scores in self.surprise.items()
        }
        volume = sum(surprisal[name] for name in _VOLUME_SIGNALS) / len(_VOLUME_SIGNALS)
        score = volume + sum(
            surprisal[name] * weight for name, weight in _IDENTITY_WEIGHTS.items()
        )
        reasons = [
            F.struct(
                (value * _IDENTITY_WEIGHTS.get(name, 1)).alias("weight"),
                F.lit(name).alias("name"),
            )
            for name, value in surprisal.items()
        ]
        is_unusual = F.col("anomaly_score") > -math.log10(rarity)
        return (
            sessions.withColumn("anomaly_score", score)
            .withColumn("is_unusual", is_unusual)
            .withColumn("main_reason", F.when(is_unusual, F.greatest(*reasons)["name"]))
        )


def exclude_anomalous_sessions(
    activity: DataFrame, scored_sessions: DataFrame
) -> DataFrame:
    """Filter out ``activity`` from sessions flagged as unusual in ``scored_sessions``."""
    flagged = materialize(
        scored_sessions.filter("is_unusual").select("session_id", "is_unusual")
    )
    joined = salted_join(activity, flagged, ["session_id"], "left")
    return joined.filter(F.isnull("is_unusual")).select(activity.columns)


def _log_bin(signal: str) -> Column:
    if signal not in _VOLUME_SIGNALS:
        return F.col(signal).cast("int")
    return F.floor(_BINS_PER_DOUBLING * F.log2(F.col(signal).cast("double") + 1)).cast(
        "int"
    )


def _compute_tail_surprisal(bin_counts: dict[int, int]) -> list[float]:
    """Compute the tail surprisal of each bin, extrapolating well past the last observed one.

    Above the 90th percentile, surprisal increases by at least 1 per doubling. Otherwise crawlers in
    the training data would mask each other, however far they are from real visitors.
    """
    total_sessions = sum(bin_counts.values())
    surprisals = [0.0]
    for bin_index in range(1, max(bin_counts, default=0) + 8 * _BINS_PER_DOUBLING):
        tail_count = sum(
            count for index, count in bin_counts.items() if index >= bin_index
        )
        lower_bound = (
            surprisals[-1] + 1 / _BINS_PER_DOUBLING if surprisals[-1] >= 1 else 0.0
        )
        surprisals.append(
            max(lower_bound, math.log10((total_sessions + 1) / (tail_count + 1)))
        )
    return surprisals
