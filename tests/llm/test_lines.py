"""Tests for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, by_id, documents, generate_text
from tests.support import assert_same_rows
from tillwatch.llm.documents import WHITESPACE_CHARS
from tillwatch.llm.lines import dedup_lines


def within(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return True
    left, right = left[first_mismatch:], right[first_mismatch:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return any(within(*pair, max_edits - 1) for pair in suffix_pairs)


def brute_force(rows, max_edits):
    seen_lines, results = set(), {}
    for doc_id, text in sorted(dict.fromkeys(rows), key=by_id):
        kept_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            stripped = line.strip(WHITESPACE_CHARS)
            if stripped and any(
                within(stripped, seen_line, max_edits) for seen_line in seen_lines
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen_lines |= {stripped} - {""}
        results[doc_id, text] = doc_id, "\n".join(kept_lines), removed_indices
    return [results[row] for row in rows]


def apply_random_edit(rng, line):
    pos = rng.choice(
        [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
    )
    return (
        line[:pos]
        + rng.choice(["", "a", "é", "\U0001f600"])
        + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize("edits, longest", [(0, 40), (1, 140), (2, 14)])
def test_result_matches_brute_force(spark, edits, longest):
    rng = random.Random(edits)
    lines = [generate_text(rng, 40)[: rng.randint(1, longest)] for _ in range(150)]
    for _ in range(600):
        lines.append(apply_random_edit(rng, rng.choice(lines)))
    lines += ["", " ", f" {lines[0]}\r"]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ] + EDGE_CASE_ROWS

    assert_same_rows(
        dedup_lines(documents(spark, rows), edits), brute_force(rows, edits)
    )


def test_detects_edit_at_every_position_across_line_lengths(spark):
    rng = random.Random(4)
    pairs = []
    for length in (15, 16, 17, 31, 32, 33, 48, 65):
        for pos in range(length):
            for replacement in ("", "#"):
                line = "".join(rng.choices("abcdefghijklmnöp", k=length))
                pairs.append(
                    rng.sample([line, line[:pos] + replacement + line[pos + 1 :]], 2)
                )

    result = dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))

    assert_same_rows(
        result, [(doc_id, pair[0], [1]) for doc_id, pair in enumerate(pairs)]
    )


def test_detects_edit_in_lines_with_subdivided_blocks(spark):
    rng = random.Random(6)
    lines = [generate_text(rng, 1500)[:length] for length in range(7100, 8400, 3)]
    pairs = [rng.sample([line, apply_random_edit(rng, line)], 2) for line in lines]
    rows = list(enumerate("\n".join(f"<{line}>" for line in pair) for pair in pairs))

    result = dedup_lines(documents(spark, rows)).select("doc_id", "removed_lines")

    assert_same_rows(result, [(doc_id, [1]) for doc_id, _ in rows])


def test_handles_very_long_and_high_frequency_lines(spark):
    long_line = generate_text(random.Random(5), 30_000)
    skewed_rows = [
        (doc_id, f"Visitor {chr(0x4E00 + doc_id)}\nWelcome")
        for doc_id in range(3, 3000)
    ]
    rows = [
        (0, long_line),
        (1, f"{long_line[:99_999]}#{long_line[100_000:]}"),
        (2, f"#{long_line}#"),
        *skewed_rows,
    ]

    result = dedup_lines(documents(spark, rows)).select("doc_id", "removed_lines")

    expected_duplicates = [(doc_id, [0, 1]) for doc_id in range(4, 3000)]
    assert_same_rows(
        result, [(0, []), (1, [0]), (2, []), (3, []), *expected_duplicates]
    )
