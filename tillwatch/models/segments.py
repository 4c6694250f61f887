"""Segment buyers by order frequency and average order value."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.users import filter_valid_user_events
from tillwatch.functions.money import finite_or_null
from tillwatch.storage import Folder

_FEATURE_COLUMNS = ("order_count", "order_days", "avg_amount")


def compute_buyer_features(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, distinct order days and mean of positive finite amounts."""
    valid_amount = F.when(finite_or_null("amount") > 0, F.col("amount"))
    return (
        filter_valid_user_events(orders)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct(F.to_date("event_time")).alias("order_days"),
            F.coalesce(F.avg(valid_amount), F.lit(0.0)).alias("avg_amount"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means model over the log-transformed, standardized output of ``compute_buyer_features``."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def train(
        cls, buyer_features: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> SegmentModel:
        log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
        num_buyers, means, stddevs = buyer_features.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        base_model = cls(
            means=[mean or 0.0 for mean in means],
            scales=[1 / stddev if stddev else 0.0 for stddev in stddevs],
            centres=[[0.0] * len(log_features)],
        )
        if num_buyers == 0:
            return base_model
        points = buyer_features.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(
            points
        )
        centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
        return replace(base_model, centres=sorted(centres))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_text("segments.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        return cls(**json.loads(Folder(spark, path).read_text("segments.json")))

    def assign(self, buyer_features: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest cluster centre, numbered by ascending order count."""
        point = self._point()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        nearest = F.array_position("_distances", F.array_min("_distances")) - 1
        with_distances = buyer_features.withColumn("_distances", distances)
        return with_distances.select(
            *buyer_features.columns, nearest.cast("int").alias("segment")
        )

    def _point(self) -> list[Column]:
        scaling_params = zip(_FEATURE_COLUMNS, self.means, self.scales)
        return [(F.log1p(name) - mean) * scale for name, mean, scale in scaling_params]
