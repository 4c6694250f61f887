"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    split_words,
)
from tests.support import assert_same_rows, create_df
from tillwatch.llm.queries import near_duplicates
from tillwatch.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = groups(distinct, find_close_pairs(distinct))

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        )
        return min(ids, default=None)

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force(read_sample_texts(sample_dir))

    result = near_duplicates(spark, sample_dir)

    assert_same_rows(
        result,
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )


@pytest.mark.parametrize(
    "simhash",
    [
        SimHash(),
        SimHash(part_rows=16),
        SimHash(key_blocks=4),
        SimHash(max_distance=6, key_blocks=1, pivots=3),
    ],
)
def test_links_yield_same_connected_components_as_brute_force(spark, simhash):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(1500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = set(fingerprints)
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]

    edges = simhash.links(create_df(spark, "fingerprint bigint", signed_rows)).collect()

    actual = groups(fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges])
    assert actual == groups(
        fingerprints, find_close_pairs(fingerprints, simhash.max_distance)
    )


@pytest.mark.parametrize(
    ("fingerprints", "key_blocks"),
    [(0, 2), (10**6, 2), (10**9, 3), (10**11, 4), (10**12, 5)],
)
def test_key_width_grows_with_fingerprint_count_to_limit_collisions(
    fingerprints, key_blocks
):
    assert SimHash().cheapest_key_blocks(fingerprints) == key_blocks
    assert fingerprints / 2 ** (64 * key_blocks / (4 + key_blocks)) < 32


def test_handles_edge_cases_long_texts_and_many_duplicates(spark):
    long_text = generate_text(random.Random(2), 50_000)
    duplicates = [(doc_id, "One two THREE four five") for doc_id in range(10, 400)]
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "one  two three\nfour five"),
        *duplicates,
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    expected = brute_force(rows)

    result = near_duplicate_groups(docs).collect()

    assert_same_rows(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in result],
        expected,
    )
    retained_ids = [(1,), (3,), (9001,), (None,), (9004,), (9004,), (-7,)]
    assert_same_rows(drop_near_duplicates(docs).select("doc_id"), retained_ids)
