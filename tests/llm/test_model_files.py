"""Tests that model predictions survive a save/load round trip. All text is synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df
from tillwatch.llm.pii import PiiTagger, train_pii_tagger
from tillwatch.llm.pii_examples import generate_pii_examples
from tillwatch.llm.toxicity import CharNgramHasher, ToxicityModel, train_toxicity


def test_loads_latest_toxicity_model_even_without_features(spark, out):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 20) + " nitwit" * (n % 2), n % 2) for n in range(60)]
    docs = documents(spark, [(1, "you nitwit"), *EDGE_CASE_ROWS])

    def collect_scores(model):
        return {row.text: row.score for row in model.score(docs).collect()}

    for examples in (rows, []):
        train_df = create_df(
            spark, "doc_id bigint, text string, toxic bigint", examples
        )
        model = train_toxicity(train_df, CharNgramHasher(3, 5, 18))
        model.save(spark, out)

        assert collect_scores(ToxicityModel.load(spark, out)) == collect_scores(model)


def test_tagger_round_trips_and_cannot_load_as_toxicity_model(spark, out):
    texts = [row.text for row in generate_pii_examples(spark, 200).collect()]
    tagger = train_pii_tagger(generate_pii_examples(spark, 100))

    tagger.save(spark, out)

    assert any(tagger.tag(texts)) and PiiTagger.load(spark, out).tag(
        texts
    ) == tagger.tag(texts)
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        ToxicityModel.load(spark, out)
