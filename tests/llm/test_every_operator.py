"""Contract tests for all operators and stages: empty input, column collisions and query plans."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillwatch import storage
from tillwatch.llm.lines import dedup_lines
from tillwatch.llm.nearest import VoronoiJoin
from tillwatch.llm.packing import pack_pieces
from tillwatch.llm.pii import find_pii, train_pii_tagger
from tillwatch.llm.pii_examples import generate_pii_examples
from tillwatch.llm.quality import assess_quality
from tillwatch.llm.queries import (
    quality_verdicts,
    source_mix,
    standard_mix,
    without_repeated_lines,
)
from tillwatch.llm.secret_scan import find_secrets
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.substrings import dedup_substrings
from tillwatch.llm.toxicity import train_toxicity
from tillwatch.session import temporary_settings

INTERMEDIATE_COLUMNS = (
    "row doc place digest key count lane lot line lines words measures numbers cuts copy first "
    "start fingerprint label group id vector draw a.b"
).split()
RESULT_COLUMNS = (
    "Kept size target removed removed_lines secrets pii score offset shard".split()
)


def search(docs):
    vectors_df = docs.withColumns(
        {"vec_id": F.col("doc_id"), "embedding": F.array(F.length("text"))}
    )
    return VoronoiJoin().search(vectors_df, vectors_df)


def stage(stage_fn):
    return lambda docs: stage_fn(docs.sparkSession, docs, "")


COLUMN_PRESERVING_OPERATORS = {
    "quality": assess_quality,
    "lines": dedup_lines,
    "substrings": dedup_substrings,
    "mixing": standard_mix,
    "secrets": find_secrets,
    "pii": lambda docs: find_pii(
        docs, train_pii_tagger(generate_pii_examples(docs.sparkSession, 20))
    ),
    "toxicity": lambda docs: train_toxicity(docs.withColumn("toxic", F.lit(1))).score(
        docs
    ),
    "packing": lambda docs: pack_pieces(
        docs.withColumn("length", F.length("text") % 2048)
    ),
    **{name: stage(stage_fn) for name, stage_fn in corpus_pipeline.STAGES[:-1]},
}
OPERATORS = {
    **COLUMN_PRESERVING_OPERATORS,
    "simhash": near_duplicate_groups,
    "search": search,
    "packing stage": stage(corpus_pipeline.pack_into_sequences),
}


def table(spark, rows):
    docs = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") < 9002, "web")
    )
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in INTERMEDIATE_COLUMNS + RESULT_COLUMNS),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_extra_columns(spark, name):
    rng = random.Random(1)
    valid_rows = [
        (1, f"{generate_text(rng, 20_000)}."),
        *[(None, f"{generate_text(rng, 90)}.")] * 2,
    ]

    result = OPERATORS[name](table(spark, valid_rows + EDGE_CASE_ROWS)).collect()

    assert result and len({column.lower() for column in result[0].asDict()}) == len(
        result[0]
    )
    preserved_cols = INTERMEDIATE_COLUMNS + RESULT_COLUMNS * (
        name in dict(corpus_pipeline.STAGES)
    )
    if name in COLUMN_PRESERVING_OPERATORS:
        assert all(row[column] == column for row in result for column in preserved_cols)


@pytest.mark.parametrize("job", [quality_verdicts, source_mix, without_repeated_lines])
def test_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, job, monkeypatch, capsys
):
    original_write = storage.write_new_table

    def explain_and_write(df, path):
        df.explain()
        return original_write(df, path)

    monkeypatch.setattr(storage, "write_new_table", explain_and_write)
    job(spark, sample_dir).explain()

    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name", ["lines", "substrings", "mixing", "simhash_near_dedup"]
)
def test_texts_are_shuffled_once_for_final_join(spark, name, capsys):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        OPERATORS[name](storage.materialize(table(spark, EDGE_CASE_ROWS))).explain()

    assert capsys.readouterr().out.count("Exchange") == 2
