"""Test held-out accuracy of the toxicity classifier. The insults are synthetic test data."""

from __future__ import annotations

import random
import shutil
import string
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, create_df
from tillwatch.llm.queries import toxicity_scores
from tillwatch.llm.toxicity import train_toxicity
from tillwatch.sources.tables import table_path

SCHEMA = "doc_id bigint, text string, toxic bigint"
INSULTS = ["blockhead", "nitwit", "dimbulb", "twerp"]


def generate_gibberish(rng, words):
    """Generate words of random letters that share almost no n-grams with other texts."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(words)
    )


def test_classifies_unseen_spellings_and_long_texts(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (n % 4 == 0)}",
            int(n % 4 == 0),
        )
        for n in range(800)
    ]
    unlabelled = [(*row, None) for row in EDGE_CASE_ROWS]
    model = train_toxicity(
        create_df(spark, SCHEMA, [*rows, *unlabelled]), max_examples=400
    )
    long_text = generate_text(rng, 60_000)
    toxic_texts = ["You NITWITS!", "what a blockheaded idea", f"{long_text} twerp"]

    scored = model.score(
        documents(spark, [*enumerate([*toxic_texts, long_text]), *EDGE_CASE_ROWS])
    ).collect()

    assert {row.text for row in scored if row.score >= 0.5} == set(toxic_texts)
    assert all(0 <= row.score <= 1 for row in scored)


def test_score_reflects_term_frequency(spark):
    rng = random.Random(2)
    term_counts = [rng.choice([0, 0, 0, 1, 6]) for _ in range(600)]
    rows = [
        (
            n,
            " pest ".join(
                generate_text(rng, 35 // (count + 1)) for _ in range(count + 1)
            ),
            int(count > 1),
        )
        for n, count in enumerate(term_counts)
    ]
    model = train_toxicity(create_df(spark, SCHEMA, rows[:500]))

    scored = model.score(create_df(spark, SCHEMA, rows[500:])).collect()

    assert all((row.score >= 0.5) == row.toxic for row in scored)


def test_duplicate_training_rows_do_not_affect_model(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (n % 4 == 0)}",
            int(n % 4 == 0),
        )
        for n in range(1000)
    ]
    toxic_text = f"{generate_gibberish(rng, 400)} twerp"
    duplicates = [(n, toxic_text, 1) for n in range(1000, 1400)]
    model = train_toxicity(create_df(spark, SCHEMA, [*rows[:800], *duplicates]))

    scored = model.score(create_df(spark, SCHEMA, rows[800:])).collect()

    assert all((row.score >= 0.5) == row.toxic for row in scored)
    baseline = train_toxicity(create_df(spark, SCHEMA, [*rows[:800], duplicates[0]]))
    assert model.buckets.tolist() == baseline.buckets.tolist()
    assert [model.bias, *model.weights] == pytest.approx(
        [baseline.bias, *baseline.weights]
    )


def test_all_predictive_ngrams_are_selected_as_features(spark):
    rng = random.Random(4)
    toxic_text = generate_gibberish(rng, 400)
    rows = [
        (n, f"{generate_text(rng, 20)} {toxic_text * (n % 2)}", n % 2)
        for n in range(60)
    ]

    model = train_toxicity(create_df(spark, SCHEMA, rows))

    assert len(set(model.grams.buckets(toxic_text)) & set(model.buckets)) > 10_000


def test_single_class_model_predicts_smoothed_prior(spark):
    model = train_toxicity(
        create_df(spark, SCHEMA, [(*row, 0) for row in EDGE_CASE_ROWS])
    )

    score = model.score(documents(spark, [(1, "any")])).first().score

    distinct_texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert score == pytest.approx(1 / (len(distinct_texts) + 2), abs=0.001)


def test_classifies_sample_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    held_out_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    flipped_labels = [
        1 - toxic if doc_id in held_out_ids else toxic
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        table_path(tmp_path, "labels"),
    )
    shutil.copy(table_path(sample_dir, "documents"), tmp_path)

    result = toxicity_scores(spark, sample_dir).collect()

    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    n_errors = sum(row.predicted != labels[row.doc_id] for row in held_out_rows)
    assert n_errors <= 0.5 * sum(labels[doc_id] for doc_id in held_out_ids)
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), result)
