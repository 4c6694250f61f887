"""Logistic regression over plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.storage import materialize


def fit(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression to predict the boolean ``label_col``.

    Duplicate examples are aggregated into one weighted row. The features are counts and categories,
    so each solver iteration scans a small table regardless of the length of the history.

    One pseudo-observation is added per class (Laplace smoothing). This keeps the odds finite for a
    new shop whose history is empty or contains only one class.
    """
    values = F.array(*[feature.cast("double") for feature in features])
    observed = df.select(
        values.alias("values"), F.col(label_col).cast("double").alias("label")
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id"
    )
    weighted = materialize(observed.union(prior).groupBy("values", "label").count())
    examples = weighted.withColumn("features", array_to_vector(F.col("values")))
    return LogisticRegression(regParam=0.01, tol=1e-5, weightCol="count").fit(examples)


def log_odds(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    """Return the log-odds as a column expression, so scoring stays within whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * value.cast("double")
        for weight, value in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
