"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import map_text_batches
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.fitting import minimize
from tillwatch.llm.model_files import load_model, save_model
from tillwatch.storage import materialize

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRIPES = 256
_FIT_TASKS = 16
_FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into 2 ** ``bits`` buckets."""

    shortest: int = 4
    longest: int = 7
    bits: int = 22

    def buckets(self, text: str) -> np.ndarray:
        """Return the bucket of every n-gram after lowercasing and collapsing whitespace."""
        normalized = " ".join(["", *text.lower().split(), ""])
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        bucket_arrays = []
        for length in range(1, self.longest + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= self.shortest:
                bucket_arrays.append(hashes >> (32 - self.bits))
        return np.concatenate(bucket_arrays, dtype=np.intp)

    def finder(
        self, selected_buckets: np.ndarray
    ) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        """Build a vectorizer that returns (indices, counts) over the sorted ``selected_buckets``."""
        is_selected = np.zeros(2**self.bits, bool)
        is_selected[selected_buckets] = True

        def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
            buckets = self.buckets(text)
            matched_buckets, counts = np.unique(
                buckets[is_selected[buckets]], return_counts=True
            )
            return np.searchsorted(selected_buckets, matched_buckets), counts

        return vectorize


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are ``bias`` plus the ``weights`` of the matched ``buckets``."""

    grams: CharNgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1 for the full ``text``, without a shuffle.

        N-grams use sublinear term frequency (1 + ln n) with no length normalization, so toxic
        content is not diluted in long texts. Null or empty text is scored from the bias alone. Rows
        are scored independently, so ids may be null or duplicated, and empty input gives empty
        output. Other columns are preserved, but an existing ``score`` column is overwritten.
        """

        def score_batch(texts: list[str]) -> np.ndarray:
            vectors = map(self.grams.finder(self.buckets), texts)
            dot_products = [
                self.weights[indices] @ _sublinear_tf(counts)
                for indices, counts in vectors
            ]
            return _sigmoid(self.bias + np.array(dot_products))

        return docs.withColumn("score", map_text_batches(score_batch, pa.float64()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, archiving any existing model alongside it."""
        save_model(spark, path, "toxicity", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        params = load_model(spark, path, "toxicity")
        buckets = np.array(params["buckets"], np.int64)
        weights = np.array(params["weights"])
        return cls(CharNgramHasher(**params["grams"]), buckets, weights, params["bias"])


def train_toxicity(
    labelled_docs: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    min_g_statistic: float = 10.83,
    max_examples: int = 20_000,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the ``text`` and ``toxic`` (0 or 1) columns, skipping unlabelled rows.

    Per-class document frequencies are counted over all distinct texts. Feature selection keeps all
    n-grams with a G-test statistic of at least ``min_g_statistic`` (by default the 0.1%
    significance level), so model size is bounded only by the number of buckets. Each feature is
    scaled by its log-count ratio, and a logistic regression regularized by ``l2_penalty`` is fitted
    on a deterministic sample of at most ``max_examples`` texts.

    Null text is treated as empty and other columns are ignored. Examples are deduplicated by text
    and label, so duplicate rows do not affect the model. With a single class or no rows, the model
    predicts the smoothed proportion of toxic texts for every input.
    """
    label = (F.col("toxic").cast("int") != 0).cast("int")
    columns = text_or_empty().alias("text"), label.alias("label")
    examples = materialize(
        labelled_docs.select(*columns).filter(F.col("label").isNotNull()).distinct()
    )
    class_counts = examples.agg(
        *(F.count_if(F.col("label") == value) for value in (0, 1))
    ).first()

    significant_buckets = _count_document_frequencies(examples, hasher).filter(
        _g_statistic(*class_counts) >= min_g_statistic
    )
    features = significant_buckets.toArrow().sort_by("bucket")
    buckets, clean, toxic = (
        features[name].to_numpy() for name in ("bucket", "clean", "toxic")
    )
    log_ratios = np.log((toxic + 1) / (class_counts[1] + 2)) - np.log(
        (clean + 1) / (class_counts[0] + 2)
    )

    def vectorize_batch(texts: list[str]) -> list[bytes]:
        return [
            _encode_sparse_vector(*vector)
            for vector in map(hasher.finder(buckets), texts)
        ]

    sample_key = F.xxhash64("text", "label")
    smallest_keys = (
        examples.select(sample_key.alias("lot")).orderBy("lot").limit(max_examples)
    )
    sample = examples.filter(
        sample_key <= F.lit(smallest_keys.agg(F.max("lot")).first()[0])
    )
    training_data = materialize(
        sample.select(
            "label", map_text_batches(vectorize_batch, pa.binary()).alias("vector")
        )
    )
    weights, bias = _fit_logistic(
        training_data.coalesce(_FIT_TASKS), log_ratios, l2_penalty
    )
    return ToxicityModel(hasher, buckets, weights * log_ratios, bias)


def _count_document_frequencies(
    examples: DataFrame, hasher: CharNgramHasher
) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each ``bucket``.

    Each task sees most buckets, so it pre-aggregates into a dense array and shuffles that as
    compressed stripes, which is several times smaller than one row per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**hasher.bits), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                # Fancy indexing increments a repeated index only once, giving document frequency.
                counts[label][hasher.buckets(text.as_py())] += 1
        stripes = [
            zstandard.compress(part.tobytes(), 1)
            for part in np.hsplit(counts, _STRIPES)
        ]
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.int64(0))
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[stripe] += np.frombuffer(
                    zstandard.decompress(counts.as_py()), np.int32
                )
        for stripe, counts in totals.items():
            clean, toxic = counts.reshape(2, -1)
            nonzero = np.flatnonzero(clean | toxic)
            buckets = nonzero + stripe * len(clean)
            yield pa.record_batch(
                {"bucket": buckets, "clean": clean[nonzero], "toxic": toxic[nonzero]}
            )

    partial_counts = examples.mapInArrow(
        count_partition, "stripe bigint, counts binary"
    )
    return partial_counts.repartition("stripe").mapInArrow(
        merge_counts, "bucket long, clean long, toxic long"
    )


def _g_statistic(num_clean: int, num_toxic: int) -> Column:
    """Return twice the log-likelihood ratio of per-class versus pooled bucket frequencies."""

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        terms = (
            n * F.log(n / max(num_docs, 1)) for n in (doc_freq, num_docs - doc_freq)
        )
        return sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    clean, toxic = F.col("clean"), F.col("toxic")
    per_class_loglik = log_likelihood(clean, num_clean) + log_likelihood(
        toxic, num_toxic
    )
    return 2 * (per_class_loglik - log_likelihood(clean + toxic, num_clean + num_toxic))


def _fit_logistic(
    training_data: DataFrame, scales: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and bias.

    Two featureless pseudo-examples, one per class, keep the bias finite. A text can have thousands
    of features, so vectors stay on the executors and only losses and gradients are collected.
    Gradients are summed as fixed-point integers, so the fit does not depend on row order.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        scaled_weights = weights * scales

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            losses = []
            gradient = np.zeros(len(scaled_weights) + 1, np.int64)
            for batch in batches:
                for label, vector in zip(batch["label"].to_pylist(), batch["vector"]):
                    indices, counts = _decode_sparse_vector(vector.as_py())
                    values = _sublinear_tf(counts)
                    logit = bias + (scaled_weights[indices] * values).sum()
                    losses.append(np.logaddexp(0, logit) - label * logit)
                    error = (_sigmoid(logit) - label) * _FIXED_POINT_SCALE
                    np.add.at(gradient, indices, (error * values).astype(np.int64))
                    gradient[-1] += int(error)
            if losses:
                yield pa.record_batch({"losses": [losses], "slopes": [gradient]})

        partials = training_data.mapInArrow(
            evaluate_partition, "losses array<double>, slopes array<long>"
        ).toArrow()
        losses = partials["losses"].combine_chunks().flatten().to_numpy()
        loss = math.fsum(losses) + 2 * np.logaddexp(0, bias) - bias
        zeros = np.zeros(len(params), np.int64)
        gradient = (
            sum((partial.values.to_numpy() for partial in partials["slopes"]), zeros)
            / _FIXED_POINT_SCALE
        )
        reg_gradient = np.append(l2_penalty * weights, 2 * _sigmoid(bias) - 1)
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient * np.append(scales, 1) + reg_gradient,
        )

    *weights, bias = minimize(objective, len(scales) + 1)
    return np.array(weights), float(bias)


def _encode_sparse_vector(indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a sparse vector, delta-encoding the sorted ``indices`` for better compression."""
    payload = np.array([np.diff(indices, prepend=0), counts], np.int32)
    return zstandard.compress(payload.tobytes(), 1)


def _decode_sparse_vector(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zstandard.decompress(vector), np.int32).reshape(
        2, -1
    )
    return np.cumsum(deltas), counts


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
