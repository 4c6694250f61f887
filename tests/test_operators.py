"""Tests comparing every code path of the generic operators with brute-force results."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df
from tillwatch.functions.times import MINUTE
from tillwatch.operators.asof import asof_join
from tillwatch.operators.components import connected_components
from tillwatch.operators.itemsets import frequent_sets
from tillwatch.operators.similarity import find_similar_items
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.operators.timeline import Timeline
from tillwatch.operators.walks import compute_expected_visits
from tillwatch.session import temporary_settings


def test_profile_slices_hot_key_evenly_despite_clustered_timestamps(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(30_000).select(
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        F.when(is_hot, F.col("id")).otherwise(F.col("id") * 10**9).alias("at"),
    )

    timeline = Timeline.profile(df, ["key"], "at")

    slice_sizes_df = timeline.with_slice(df, "slice").groupBy("key", "slice").count()
    assert len(timeline.hot.hashes) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 10


@pytest.mark.parametrize("cuts", [(), (50.0,), tuple(map(float, range(0, 100, 3)))])
def test_timeline_results_do_not_depend_on_slice_boundaries(spark, cuts):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, None, None, rng.randrange(9)]))
        for key in (None, 1, 2)
        for position in sorted(rng.sample(range(100), 40))
    ]
    df = create_df(spark, "key bigint, at bigint, value bigint", rows)
    hot_hashes_df = (
        df.filter(F.col("key").isNull() | (F.col("key") == 1))
        .select(F.hash("key"))
        .distinct()
    )
    timeline = Timeline(
        HotKeys(("key",), tuple(row[0] for row in hot_hashes_df.collect())), "at", cuts
    )

    def get_values(key, in_frame):
        return [
            v
            for k, position, v in rows
            if k == key and v is not None and in_frame(position)
        ]

    value = F.col("value")
    assert_same_rows(
        timeline.preceding(df, value, "found"),
        [(*row, [None, *get_values(row[0], row[1].__gt__)][-1]) for row in rows],
    )
    assert_same_rows(
        timeline.following(df, value, "found"),
        [(*row, [*get_values(row[0], row[1].__lt__), None][0]) for row in rows],
    )
    assert_same_rows(
        timeline.running_sum(df, F.coalesce(value, F.lit(0)), "found"),
        [(*row, sum(get_values(row[0], row[1].__ge__))) for row in rows],
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    key = F.when(F.col("id") % 10 > 0, 7).otherwise(F.nullif(F.col("id"), F.lit(0)))
    skewed_df = spark.range(4000).select(key.alias("key"), "id")
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    with temporary_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()

    assert_same_rows(
        [row[:3] for row in rows], skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert len({row.task for row in rows if row.key == 7}) > 1


@pytest.mark.parametrize("edges_in_memory", [1, 10**6])
def test_connected_components_of_chain_star_and_cycle(spark, edges_in_memory):
    chain = random.Random(2).sample(range(-50, 50), 100)
    components = [chain, list(range(100, 140)), [2**62, 201, 202]]
    edges = [*itertools.pairwise(chain), *((139, n) for n in components[1]), (300, 300)]
    edges += 2 * list(itertools.permutations(components[2], 2))

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        labels_df = connected_components(
            create_df(spark, "a bigint, b bigint", edges), edges_in_memory
        )

    assert_same_rows(
        labels_df, [(node, min(nodes)) for nodes in components for node in nodes]
    )


def test_expected_visits_match_geometric_series(spark):
    transitions = [("a", "a", 0.05), ("a", "b", 0.5), ("c", "a", 1.0)]
    starts = [(1, "a", 1.0), (2, "c", 2.0), (2, "lonely", 1.0)]

    visits_df = compute_expected_visits(
        create_df(
            spark, "source string, target string, probability double", transitions
        ),
        create_df(spark, "walk bigint, node string, weight double", starts),
    )

    visits_to_a = 1 / 0.95
    first_walk = [(1, "a", visits_to_a), (1, "b", visits_to_a / 2)]
    second_walk = [
        (2, "c", 2.0),
        (2, "a", 2 * visits_to_a),
        (2, "b", visits_to_a),
        (2, "lonely", 1.0),
    ]
    assert_same_rows(visits_df, first_walk + second_walk)


def test_expected_visits_match_closed_form_on_periodic_graph(spark):
    # The weight oscillates between nodes 1 and 2, so its normalized distribution never converges.
    transitions = [(0, 1, 1.0), (1, 2, 0.1), (2, 1, 0.2), (3, 3, 0.99)]
    transitions_df = create_df(
        spark, "source bigint, target bigint, probability double", transitions
    )
    starts_df = create_df(
        spark, "walk bigint, node bigint, weight double", [(1, 0, 1.0), (2, 3, 1.0)]
    )

    visits_df = compute_expected_visits(transitions_df, starts_df)

    assert_same_rows(
        visits_df, [(1, 0, 1.0), (1, 1, 1 / 0.98), (1, 2, 0.1 / 0.98), (2, 3, 100.0)]
    )


@pytest.mark.parametrize(
    ("size", "tile", "heavy"), [(3, 3, 1), (3, 4, 9), (50, 3, 9), (50, 256, 9)]
)
def test_similar_items_are_exact_with_high_degree_members(spark, size, tile, heavy):
    rng = random.Random(3)
    interactions = [
        (member, rng.randrange(25)) for member in range(30) for _ in range(4)
    ]
    interactions += [(100, item) for item in range(40)] + [
        (101, item) for item in range(18, 33)
    ]
    members_by_item = defaultdict(set)
    for member, item in interactions:
        members_by_item[item].add(member)

    similar_df = find_similar_items(
        create_df(spark, "member bigint, item bigint", interactions), size, tile, heavy
    )

    expected = []
    for item, members in members_by_item.items():
        candidates = [
            (
                item,
                other,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other, other_members in members_by_item.items()
            if other != item and len(members & other_members) >= 2
        ]
        candidates.sort(key=lambda row: (-row[3], row[1]))
        expected += [
            (*row, rank) for rank, row in enumerate(candidates[:size], start=1)
        ]
    assert_same_rows(similar_df, expected)


def test_similar_items_are_exact_with_fifty_crawlers_on_distinct_large_item_sets(spark):
    # Enumerating the item pairs of these crawlers would produce 2.5 billion rows.
    incidence = (
        np.random.default_rng(1).random((20_000, 250)) < [0.5] * 50 + [0.001] * 200
    )
    interactions_df = spark.createDataFrame(
        pa.table(np.nonzero(incidence), ["item", "member"])
    )

    similar_df = find_similar_items(interactions_df, size=5).filter("item % 400 = 0")

    expected = []
    for item in range(0, len(incidence), 400):
        overlap = (incidence & incidence[item]).sum(axis=1)
        jaccard = overlap / (incidence | incidence[item]).sum(axis=1)
        ranked = [
            other for other in np.argsort(-jaccard, kind="stable")[:6] if other != item
        ]
        top_k = zip(
            map(int, ranked),
            overlap[ranked].tolist(),
            jaccard[ranked].tolist(),
            range(1, 6),
        )
        expected += [(item, *row) for row in top_k]
    assert_same_rows(similar_df, expected)


def test_similar_items_avoid_quadratic_cost_for_full_catalog_crawlers(spark):
    catalog_df = spark.range(200_000).toDF("item")
    interactions_df = catalog_df.withColumn("member", F.explode(F.lit([1, 2, 3])))

    similar_df = find_similar_items(interactions_df, size=2)

    assert_same_rows(
        similar_df.groupBy("other").count(), [(0, 199_999), (1, 199_999), (2, 2)]
    )


@pytest.mark.parametrize("lane_size", [2, 256])
def test_frequent_itemsets_match_brute_force(spark, lane_size):
    rng = random.Random(4)
    baskets = {
        (owner, day): sorted(rng.sample(range(12), 9 if owner == 0 else 3))
        for owner in range(8)
        for day in (-65, -1, 0, 63, 64)
    }
    rows = [(*basket, item) for basket, items in baskets.items() for item in items * 2]
    counts = Counter(
        subset
        for items in baskets.values()
        for size in range(1, 5)
        for subset in itertools.combinations(items, size)
    )

    baskets_df = create_df(spark, "owner bigint, basket bigint, item bigint", rows)
    itemsets_df = frequent_sets(baskets_df, 4, 3, Fraction(1, 10), lane_size)

    expected = [
        (
            list(items),
            n,
            n / 40,
            n / 40 / math.prod(counts[(item,)] / 40 for item in items),
        )
        for items, n in counts.items()
        if len(items) > 1 and n >= 4
    ]
    assert {len(row[0]) for row in expected} == {2, 3, 4}
    assert_same_rows(itemsets_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = random.Random(5)

    def make_random_rows(count):
        keys = [None, *range(40), *[7] * 20]
        times = [None, *(at("00:00") + n * MINUTE for n in range(12))]
        labels = [None, "a", "b"]
        return [tuple(map(rng.choice, (keys, times, labels))) for _ in range(count)]

    events = make_random_rows(300)
    candidates = make_random_rows(200)
    tolerance = 2 * MINUTE
    schema = "key bigint, event_time timestamp_ntz, label string"

    def find_nearest(key, time):
        eligible = [
            (t, label)
            for k, t, label in candidates
            if k == key and None not in (k, t, time)
        ]
        gaps = [
            (t - time if forward else time - t, not label, label, t)
            for t, label in eligible
        ]
        best = min(
            (gap for gap in gaps if 0 * MINUTE <= gap[0] <= tolerance),
            default=[None] * 4,
        )
        return best[3], best[2]

    matched_df = asof_join(
        create_df(spark, schema, events),
        create_df(spark, schema, candidates),
        ["key"],
        tolerance,
        forward=forward,
        take=["label"],
        amounts={"events": F.lit(1)},
    )

    totals_df = matched_df.groupBy(
        "key", "event_time", "match.event_time", "match.label"
    ).sum("events")
    expected = Counter((key, time, *find_nearest(key, time)) for key, time, _ in events)
    assert_same_rows(totals_df, [(*row, count) for row, count in expected.items()])
