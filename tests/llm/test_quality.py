"""Test quality metrics against a pure-Python reference and line filters on handwritten texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    read_sample_texts,
    split_words,
)
from tests.support import assert_same_rows
from tillwatch.llm.quality import assess_quality
from tillwatch.llm.queries import quality_verdicts

MEASURES = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()


def measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_python_reference(spark, sample_dir):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "b ", "\n", "#\t"], [9, 5, 1, 1], k=n))
        for n in range(120)
    ]
    long_text = generate_text(rng, 60_000)
    rows = [
        *read_sample_texts(sample_dir),
        *enumerate([*noise, long_text, f"{long_text} {long_text}"]),
        *EDGE_CASE_ROWS,
    ]

    result = assess_quality(documents(spark, rows)).select("doc_id", *MEASURES)

    assert_same_rows(result, [(doc_id, *measures(text or "")) for doc_id, text in rows])


def test_line_filters_remove_only_matching_lines(spark):
    rng = random.Random(2)
    long_line = f"{generate_text(rng, 60)} on our privacy policy."
    valid_lines = [
        generate_text(rng, 60),
        "",
        "Short but whole.",
        '"Quoted, too!"',
        long_line,
        "Wow!!",
    ]
    navigation = ["Home | Shop | About us.", "« Next page", "News > World > Europe"]
    boilerplate = ["© 2020 Shop. All Rights Reserved.", "This site uses cookies."]
    noise = ["Untitled page 7", "WIN!! BIG!! NOW!! $$$ really, you can."]
    text = "\n".join(
        [*navigation, *valid_lines[:3], *boilerplate, *valid_lines[3:], *noise]
    )

    row = assess_quality(documents(spark, [(1, text)])).first()

    assert row.text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 2)
    assert row.n_removed_words == len(split_words(text)) - len(split_words(row.text))
    assert row.kept


def test_rejects_documents_that_are_too_short_or_lose_over_half_their_words(spark):
    rng = random.Random(3)
    fragments = "\n".join(generate_text(rng, 4) for _ in range(5))
    rows = [
        (n_retained, f"{generate_text(rng, n_retained)}.\n{fragments}")
        for n_retained in (19, 20)
    ]
    rows += [(100 + n_words, f"{generate_text(rng, n_words)}.") for n_words in (19, 20)]

    result = assess_quality(documents(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )

    expected = [
        (19, False, False),
        (20, False, True),
        (119, True, False),
        (120, False, True),
    ]
    assert_same_rows(result, expected)


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    verdicts = quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()

    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in verdicts if row.doc_id in labels
    )

    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
