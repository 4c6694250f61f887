"""Check the PageRank and Markov attribution reports against reference implementations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from tests.support import assert_same_rows, at, create_df, run_sql
from tillwatch.analytics.attribution import compute_removal_effects
from tillwatch.functions.times import SECOND
from tillwatch.plans.products import product_browse_rank
from tillwatch.plans.users import referrer_removal_effect

VIEWS_SQL = """
    SELECT DISTINCT user_id, event_time, product_id FROM view_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL
"""
JOURNEYS_SQL = """
    WITH touches AS (
        SELECT DISTINCT user_id, event_time, translate(
            regexp_extract(referrer, '(?i)^https?://([^/:?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM view_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND host NOT IN ('', 'shop.example')
    ), assigned AS (
        SELECT *, (SELECT min(o.event_time) FROM order_events AS o
                   WHERE o.user_id = t.user_id AND o.event_time >= t.event_time) AS ordered
        FROM touches AS t
    )
    SELECT list(host ORDER BY event_time, host), ordered IS NOT NULL
    FROM assigned GROUP BY user_id, ordered
"""


def sum_transitions_by(transitions, endpoint_index):
    totals = Counter()
    for transition, count in transitions.items():
        totals[transition[endpoint_index]] += count
    return totals


def test_browse_rank_matches_power_iteration(spark, data_dir):
    views = sorted(run_sql(VIEWS_SQL, data_dir)[1])
    transitions = Counter(
        (a[2], b[2])
        for a, b in itertools.pairwise(views)
        if a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= timedelta(minutes=30)
    )
    outgoing = sum_transitions_by(transitions, 0)
    incoming = sum_transitions_by(transitions, 1)
    products = {view[2] for view in views}
    ranks = dict.fromkeys(products, 1 / len(products))
    for _ in range(200):
        contributions = defaultdict(float)
        for (source, target), count in transitions.items():
            contributions[target] += 0.85 * ranks[source] * count / outgoing[source]
        teleport_prob = (1 - sum(contributions.values())) / len(products)
        ranks = {
            product: contributions[product] + teleport_prob for product in products
        }

    expected = [(p, incoming[p], outgoing[p], ranks[p]) for p in products]
    assert_same_rows(product_browse_rank(spark, data_dir), expected)


def test_removal_effect_matches_brute_force_host_removal(spark, data_dir):
    transitions = Counter(
        transition
        for hosts, converted in run_sql(JOURNEYS_SQL, data_dir)[1]
        for transition in itertools.pairwise([None, *hosts, converted])
    )
    outgoing = sum_transitions_by(transitions, 0)

    def conversion_prob(removed):
        probs = {}
        for _ in range(400):
            prev_probs = {**probs, True: 1.0, removed: 0.0}
            probs = defaultdict(float)
            for (source, target), count in transitions.items():
                probs[source] += prev_probs.get(target, 0.0) * count / outgoing[source]
        return probs[None]

    baseline = conversion_prob(removed=False)
    expected = [
        (host, n, 1 - conversion_prob(host) / baseline)
        for host, n in outgoing.items()
        if host
    ]
    assert_same_rows(referrer_removal_effect(spark, data_dir), expected)


def test_removal_effects_match_linear_solve_with_two_thousand_hosts(spark):
    rng = np.random.default_rng(1)
    paths = [
        rng.integers(2000, size=size).tolist()
        for size in [*rng.integers(1, 9, 4000), 9000]
    ]
    views = [
        {
            "user_id": user,
            "referrer": f"http://h{host}",
            "event_time": at("00:00") + n * SECOND,
        }
        for user, path in enumerate(paths)
        for n, host in enumerate(path)
    ]
    orders = [
        {"user_id": user, "event_time": at("23:00")} for user in range(0, len(paths), 3)
    ]

    effects = compute_removal_effects(
        create_df(spark, "order_events", orders), create_df(spark, "view_events", views)
    )

    start, conversion, dropoff = 2000, 2001, 2002
    counts = np.zeros((2003, 2003))
    for user, path in enumerate(paths):
        np.add.at(
            counts, ([start, *path], [*path, dropoff if user % 3 else conversion]), 1
        )

    def conversion_prob(removed):
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[removed] = 0
        return np.linalg.solve(
            np.eye(2003) - transition_matrix, np.eye(2003)[conversion]
        )[start]

    rows_by_host = {row.host: row for row in effects.collect()}
    baseline = conversion_prob(dropoff)
    hosts = sorted(set(paths[-1][:8]))
    expected = [
        (f"h{n}", int(counts[n].sum()), float(1 - conversion_prob(n) / baseline))
        for n in hosts
    ]
    assert len(rows_by_host) == len(set().union(*paths))
    assert_same_rows([rows_by_host[f"h{host}"] for host in hosts], expected)


def test_removal_effect_is_zero_for_non_converting_host_and_null_without_conversions(
    spark,
):
    views = [
        {"user_id": user, "referrer": f"http://{host}", "event_time": at("00:00")}
        for user, host in enumerate(["won", "start"])
    ]
    views = create_df(spark, "view_events", views)
    orders = create_df(
        spark, "order_events", [{"user_id": 0, "event_time": at("00:00")}]
    )

    assert_same_rows(
        compute_removal_effects(orders, views), [("won", 1, 1.0), ("start", 1, 0.0)]
    )
    without_orders = compute_removal_effects(orders.limit(0), views)
    assert_same_rows(without_orders, [("won", 1, None), ("start", 1, None)])
