"""Predefined jobs that run the training data operators on a directory of tables.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. A
``NAME.sql`` file next to this module defines a job's equivalent query in DuckDB SQL.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.documents import bloom_join_annotations
from tillwatch.llm.lines import dedup_lines
from tillwatch.llm.mixing import mix_sources, round_robin_weights
from tillwatch.llm.nearest import VoronoiJoin
from tillwatch.llm.packing import pack_pieces
from tillwatch.llm.pii import PII_RULES, find_pii, train_pii_tagger
from tillwatch.llm.pii_examples import generate_pii_examples
from tillwatch.llm.quality import assess_quality
from tillwatch.llm.secret_scan import SECRET_RULES, find_secrets
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.spans import VIA_PATTERN, format_spans
from tillwatch.llm.substrings import dedup_substrings
from tillwatch.llm.tokens import tokenize_documents
from tillwatch.llm.toxicity import train_toxicity
from tillwatch.session import configure
from tillwatch.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 4.
    """
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with a checksum to keep the shuffle small."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_documents(docs, path).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces.drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and output shards under ``standard_mix``."""
    mix = standard_mix(read_corpus_table(spark, data_dir), keep_text=False)
    shards = F.array_join(F.col("draws.shard").cast("array<string>"), ",").alias(
        "shards"
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def standard_mix(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Mix sources with round-robin weights of 5, 2 and 1.

    The budget is 150% of the corpus word count, with at most two epochs per source.
    """
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), 1.5, max_epochs=2, keep_text=keep_text
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, plus plaintext and encoded spans."""
    findings = find_secrets(read_corpus_table(spark, data_dir))
    return findings.select(
        "doc_id", *_summarize_spans(F.col("secrets"), list(SECRET_RULES))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every hundredth vector.

    Components are floored to multiples of 1/1024 and stored as integers, so scores are exact.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(1024 * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantized = vectors.withColumn("embedding", F.transform("embedding", quantize))
    return VoronoiJoin(k=10).search(
        quantized.filter(F.col("vec_id") % 100 == 0), quantized
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and removed line and word counts."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs).drop("text")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, returning the cleaned text and removed ranges.

    Every line is compared. Runs of boilerplate lines totalling fewer than 25 words, in a text that
    also has other words, are left to ``without_repeated_lines``.
    """
    deduplicated = dedup_substrings(read_corpus_table(spark, data_dir), min_words=25)
    removed_ranges = F.transform(
        "removed", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return deduplicated.select(
        "doc_id",
        "removed_chars",
        F.array_join(removed_ranges, ",").alias("removed"),
        "text",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, plus pattern and model spans."""
    findings = find_pii(
        read_corpus_table(spark, data_dir),
        train_pii_tagger(generate_pii_examples(spark)),
    )
    return findings.select("doc_id", *_summarize_spans(F.col("pii"), list(PII_RULES)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = train_toxicity(
        bloom_join_annotations(docs, labels.filter(~held_out), "doc_id")
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and report their line numbers."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir))
    line_numbers = F.array_join(F.col("removed_lines").cast("array<string>"), ",")
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select(
        "doc_id", n_removed, line_numbers.alias("removed_lines"), "text"
    )


def load_equivalent_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def _summarize_spans(spans: Column, kinds: list[str]) -> list[Column]:
    """Return per-kind counts and a digest of pattern matches, then a formatted list of all spans."""
    pattern_spans = F.filter(spans, lambda span: span.via == VIA_PATTERN)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return [
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
