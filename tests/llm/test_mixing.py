"""Tests for source mixing: targets and quotas against iterative references, and sampled output."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df
from tillwatch.llm.mixing import (
    allocate_block_quotas,
    explode_samples,
    mix_sources,
    compute_source_targets,
    weights_by_name,
    round_robin_weights,
)
from tillwatch.llm.queries import source_mix
from tillwatch.session import temporary_settings

SCHEMA = "doc_id bigint, text string, source string"


def reference_source_targets(sizes, weights, budget=1.5, epochs=2):
    capped, word_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (word_budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: float(epochs * sizes[source]) for source in over_cap}


def make_mixed_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Zed", "é", "\U0001f600", "￮", "", None]
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), rng.choice(sources))
        for n in range(400)
    ]
    return [
        *rows,
        (400, generate_text(rng, 20_000), "hot"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.9, 5.0])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(2)
    rows = [
        (f"s{n}", rng.choice([0, 5, 80, 900]), rng.choice([0.0, 1, 2, 5]))
        for n in range(30)
    ]
    sources_df = create_df(
        spark, "source string, source_size bigint, weight double", rows
    )

    targets_df = compute_source_targets(sources_df, budget, 2).select(
        "source", "target"
    )

    sizes, weights = ({row[0]: row[column] for row in rows} for column in (1, 2))
    assert_same_rows(
        targets_df, reference_source_targets(sizes, weights, budget).items()
    )


def test_quotas_match_sequential_block_allocation(spark):
    targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 2400.0,
        "d": 800.0,
        "e": 0.0,
        "f": 4.0,
        None: 96.0,
    }
    rows = [(source, 0, target) for source, target in targets.items()]
    targets_df = create_df(
        spark, "source string, source_size bigint, target double", rows
    )

    quotas_df = allocate_block_quotas(targets_df, 10, 7).select(
        "source", "shard", "first_block", "blocks"
    )

    allocated, expected = Counter(), []
    for shard in range(7):
        previous = allocated.copy()
        while allocated.total() < 1100 * (shard + 1) // 7:
            allocated[
                max(
                    targets,
                    key=lambda source: targets[source] / (2 * allocated[source] + 1),
                )
            ] += 1
        expected += [
            (name, shard, previous[name], allocated[name] - previous[name])
            for name in targets
        ]
    assert_same_rows(quotas_df, expected)


def check_mix(result, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = reference_source_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )

    actual = [(row.doc_id, row.size, row.source_size, row.target) for row in result]
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows(actual, expected)
    for row in result:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 32 for source, target in targets.items()
    )


def test_sample_sources_are_within_one_block_of_target(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir)
    ]

    check_mix(source_mix(spark, sample_dir).collect(), rows)


def test_sampled_texts_match_reported_word_count(spark):
    rows = make_mixed_corpus()
    mix_df = mix_sources(
        create_df(spark, SCHEMA, rows), round_robin_weights(5, 2, 1), 1.5, 2
    )

    result = mix_df.collect()
    samples = explode_samples(mix_df).collect()

    check_mix(result, rows)
    assert sum(len(split_words(row.text)) for row in samples) == sum(
        row.taken for row in result
    )
    truncated_counts = Counter(
        row.source for row in samples if len(split_words(row.text)) < row.size
    )
    assert max(truncated_counts.values()) == 1


@pytest.mark.parametrize(
    ("size", "budget", "expected"),
    [
        (42, 2.0, [42] * 10),
        (100, 0.58, [100] * 3),
        (100, 0.42, [100] * 2),
        (100, 0.3, [60, 100]),
    ],
    ids=["two full passes", "taken", "left", "cut"],
)
def test_last_document_is_truncated_only_to_meet_target(spark, size, budget, expected):
    rng = random.Random(1)
    docs = create_df(
        spark, SCHEMA, [(n, generate_text(rng, size), "web") for n in range(5)]
    )

    samples = explode_samples(
        mix_sources(docs, round_robin_weights(1), budget, 2)
    ).collect()

    assert sorted(len(split_words(row.text)) for row in samples) == expected


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = create_df(spark, SCHEMA, make_mixed_corpus())

    def collect_samples(df, seed):
        mix_df = mix_sources(df, weights_by_name({"Zed": 1, None: 2}), 0.03, seed=seed)
        return Counter(
            map(repr, mix_df.filter("taken > 0").select("doc_id", "draws").collect())
        )

    baseline = collect_samples(docs, 1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_samples(docs.repartition(5), 1) == baseline
    assert collect_samples(docs, 2) != baseline
