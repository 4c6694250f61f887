"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All
stages except the last preserve the input columns and keep ``n_chars`` up to date.

Every stage supports texts of any length, nulls in any column and extra columns of any name, and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.documents import unwrap_columns, wrap_columns
from tillwatch.llm.lines import dedup_lines
from tillwatch.llm.mixing import explode_samples
from tillwatch.llm.quality import assess_quality
from tillwatch.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    standard_mix,
)
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.storage import scratch_folder, scratch_scope, write_new_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip menus, notices and noise, and filter out documents that fail the quality rules.

    Null and empty texts are rejected. Each row is evaluated independently, regardless of its id.
    """
    return _unwrap_with_updated_text(
        assess_quality(_wrap_unused_columns(docs)).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line.

    Documents are ordered by ascending id, nulls last. Duplicate rows get the same text. No rows are
    dropped: a null text, or one with all lines removed, is passed downstream as an empty string.
    """
    return _unwrap_with_updated_text(dedup_lines(_wrap_unused_columns(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form one group. Null ids sort last, and duplicate rows are reduced to a
    single row.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    The last document sampled from a source is truncated to its quota only if including it whole and
    excluding it both miss the target by more than a block. A null source is treated as a separate
    source, duplicate rows count individually, and null and empty texts are never sampled.
    """
    return _unwrap_with_updated_text(
        explode_samples(standard_mix(_wrap_unused_columns(docs, "source")))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token pieces of every row into sequences of at most 2,048 tokens.

    A null or empty text becomes one EOS token. Duplicate rows are each packed under the same id.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    Upstream intermediate tables are then deleted, so at most two corpus versions exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = scratch_folder(spark)
    for stage_index, (_, stage) in enumerate(STAGES):
        with scratch_scope():
            docs = write_new_table(
                stage(spark, docs, sf_dir), scratch_dir / f"stage-{stage_index}"
            )
        scratch_dir.remove(f"stage-{stage_index - 1}")
    return docs


def _wrap_unused_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Expose only the columns an operator reads, so its output cannot overwrite the others."""
    columns = {name: F.col(name) for name in ("doc_id", "text", *required_cols)}
    null_text = F.lit(None).cast("string")
    return wrap_columns(docs, **columns).withColumn(
        "row", F.col("row").withField("text", null_text)
    )


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    docs = unwrap_columns(wrapped_df, text=F.col("text"))
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("bigint"))
    return docs
