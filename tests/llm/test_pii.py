"""Tests for the linear-chain CRF against exhaustive search, and the PII tagger on held-out text.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_texts
from tillwatch.llm.crf import LinearChainCRF, viterbi
from tillwatch.llm.pii import find_pii, train_pii_tagger
from tillwatch.llm.pii_examples import generate_pii_examples
from tillwatch.llm.queries import personal_data_findings


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def score_all_paths(scores, transitions):
    def score_path(path):
        transition_score = sum(map(transitions.item, pairwise([0, *path, 0])))
        return transition_score + sum(map(scores.item, enumerate(path)))

    return {
        path: score_path(path)
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_pii_examples(spark))


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 80)
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += rng.choice([0, 2, 6], len(scores))

    scored_paths = (
        score_all_paths(emissions, transitions)
        for emissions in np.split(scores, np.cumsum(lengths))
    )
    expected = [label for paths in scored_paths for label in max(paths, key=paths.get)]

    assert viterbi(scores, transitions, lengths).tolist() == expected
    assert (
        LinearChainCRF(np.zeros((0, 3)), transitions).decode(scores, lengths).tolist()
        == expected
    )


def test_fit_maximizes_penalized_likelihood():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 4, 2, 4])
    features = rng.integers(5, size=(2, 14))
    labels = rng.integers(3, size=14)

    def compute_loss(params):
        scores = LinearChainCRF(params[:5], params[5:]).scores(features)
        total = (params**2).sum() / 2
        for indices in filter(len, np.split(np.arange(14), np.cumsum(lengths))):
            paths = score_all_paths(scores[indices], params[5:])
            total += (
                np.logaddexp.reduce(list(paths.values()))
                - paths[tuple(labels[indices])]
            )
        return total

    model = LinearChainCRF.fit(features, labels, lengths, (5, 3), 1.0, 1.0)

    fitted_params = np.vstack([model.weights, model.transitions]).astype(float)
    perturbations = np.vstack([np.eye(24), -np.eye(24)]).reshape(-1, 8, 3) * 0.05
    assert all(
        compute_loss(fitted_params + delta) > compute_loss(fitted_params)
        for delta in perturbations
    )


def test_exact_match_precision_and_recall_on_held_out_spans(spark, tagger):
    rows = generate_pii_examples(spark, 1000, seed=1).collect()

    predictions = tagger.tag([row.text for row in rows])

    actual = {(n, *span[:3]) for n, spans in enumerate(predictions) for span in spans}
    expected = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
    assert len(actual & expected) >= 0.93 * max(len(actual), len(expected))


def test_model_detects_pii_missed_by_patterns(spark, tagger):
    text = (
        "Yesterday Dr. Zoë Example of 12 Sample Street asked us to ring (555) 010-0199 about it. "
        "The form gave 000-12-3456 and then 1234 5678 9012 3456, or write to zoe@example.org. "
        "In 2019, New York had 8,336 visitors on 2019-05-04, who paid $12.50 for version 2.0.1."
    )

    spans = find_pii(documents(spark, [(1, text)]), tagger).first().pii

    assert [(span.kind, text[span.start : span.end], span.via) for span in spans] == [
        ("name", "Zoë Example", "model"),
        ("address", "12 Sample Street", "model"),
        ("phone", "(555) 010-0199", "model"),
        ("ssn", "000-12-3456", "model"),
        ("card", "1234 5678 9012 3456", "model"),
        ("email", "zoe@example.org", "pattern"),
    ]


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(3)
    fragments = [
        *"..@@+ -_(é",
        "a",
        "1",
        "255",
        "0256",
        "1.2.",
        "b.c",
        "4111 1111 1111 1111",
        "+4412345",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=16))) for n in range(4000)
    ] + EDGE_CASE_ROWS

    for row in find_pii(documents(spark, rows), tagger).collect():
        assert [
            span[:3] for span in row.pii if span.via == "pattern"
        ] == reference_spans(row.text)


def test_long_texts_and_character_runs_take_linear_time(spark, tagger):
    texts = [generate_text(random.Random(4), 100_000), "a" * 500_000, "7" * 500_000]
    docs = documents(spark, enumerate(f"{text} or me@example.org" for text in texts))

    for row in find_pii(docs, tagger).collect():
        assert tuple(row.pii[-1]) == (
            "email",
            len(row.text) - 14,
            len(row.text),
            "pattern",
        )


def test_tagger_trained_on_empty_data_returns_no_spans(spark):
    assert train_pii_tagger(generate_pii_examples(spark, 0)).tag(
        ["Dr. Ann Example", ""]
    ) == [[], []]


def test_sample_findings_include_pattern_matches_and_do_not_flag_clean_texts(
    spark, sample_dir
):
    texts = dict(read_sample_texts(sample_dir))

    for row in personal_data_findings(spark, sample_dir).collect():
        text = texts.pop(row.doc_id) or ""
        spans = reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"@|\d{16}|\d\.\d+\.\d|\d-\d{4}", text)
    assert not texts
