"""Tests for model accuracy on held-out data, data leakage past the cutoff, and edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, run_sql, write_tables
from tillwatch.events import FUNNEL_STEPS
from tillwatch.functions.times import SECOND
from tillwatch.models.forecast import forecast_week, count_hourly_orders
from tillwatch.models.outliers import SessionAnomalyModel, compute_session_signals
from tillwatch.models.recommendations import ImplicitALSModel
from tillwatch.models.repeat_purchase import build_buyer_histories
from tillwatch.models.segments import SegmentModel
from tillwatch.plans import equivalent_sql, predictions

CUTOFF = datetime(2024, 3, 18)
INTERACTIONS_SQL = """
    SELECT DISTINCT user_id, product_id, event_time < TIMESTAMP '2024-03-18'
    FROM (FROM view_events UNION ALL BY NAME FROM order_events)
    SEMI JOIN products USING (product_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""


def area_under_curve(scored_pdf, label_col):
    positives = scored_pdf[label_col].sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored_pdf) - positives)
    )


def test_segments_explain_most_variance_and_match_nearest_saved_centroid(
    spark, sample_dir, out
):
    buyers_df = predictions.buyer_segments(spark, sample_dir, out)
    buyers_pdf = buyers_df.toPandas()

    log_features = np.log1p(buyers_pdf[["order_count", "order_days", "avg_amount"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(buyers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(buyers_pdf.segment) == set(range(5))
    assert inertia <= 0.35 * scaled.size

    centroids = np.array(SegmentModel.load(spark, f"{out}/segment_model").centres)
    distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers_pdf.segment).all()


def test_buyer_features_ignore_invalid_amounts(spark, awkward_dir):
    sql = """
        SELECT user_id, count(*), count(DISTINCT event_time::DATE),
               coalesce(avg(amount) FILTER (isfinite(amount) AND amount > 0), 0)
        FROM order_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    buyers_df = predictions.buyer_segments(spark, awkward_dir)

    assert_same_rows(buyers_df.drop("segment"), run_sql(sql, awkward_dir)[1])


def test_checkout_propensity_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored_pdf = predictions.checkout_propensity(spark, sample_dir).toPandas()

    assert area_under_curve(scored_pdf, "checked_out") >= 0.62
    assert abs(scored_pdf.probability.mean() - scored_pdf.checked_out.mean()) <= 0.1


def test_checkout_propensity_has_no_label_leakage(
    spark, awkward_tables, awkward_dir, tmp_path
):
    sql = """
        SELECT session_id, min(event_time), count(*) FILTER (event_type = 'checkout') > 0
        FROM activity_events WHERE session_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL HAVING min(event_time) >= TIMESTAMP '2024-03-18'
    """
    altered_events = [
        (
            {**row, "event_type": "checkout"}
            if (row["event_time"] or CUTOFF) >= CUTOFF
            else row
        )
        for row in awkward_tables["activity_events"]
    ]
    altered_dir = write_tables(tmp_path, activity_events=altered_events)

    scored_df = predictions.checkout_propensity(spark, awkward_dir)
    rescored_df = predictions.checkout_propensity(spark, altered_dir)

    assert_same_rows(scored_df.drop("probability"), run_sql(sql, awkward_dir)[1])
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())
    assert_same_rows(
        rescored_df.drop("checked_out"), scored_df.drop("checked_out").collect()
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_dir):
    scored_pdf = predictions.repeat_purchase_model(spark, sample_dir).toPandas()

    assert area_under_curve(scored_pdf, "ordered_again") >= 0.70


def test_repeat_purchase_model_ignores_orders_after_cutoff(
    spark, awkward_tables, awkward_dir, tmp_path
):
    past_orders = [
        row
        for row in awkward_tables["order_events"]
        if (row["event_time"] or CUTOFF) < CUTOFF
    ]

    scored_df = predictions.repeat_purchase_model(spark, awkward_dir)
    past_only_df = predictions.repeat_purchase_model(
        spark, write_tables(tmp_path, order_events=past_orders)
    )

    assert_same_rows(
        past_only_df.drop("ordered_again"), scored_df.drop("ordered_again").collect()
    )


def test_label_horizon_includes_start_and_excludes_end(spark):
    microsecond = timedelta(microseconds=1)
    end = CUTOFF + timedelta(days=14)
    times = {
        1: [CUTOFF - microsecond] * 2 + [CUTOFF],
        2: [CUTOFF - microsecond, end],
        3: [CUTOFF],
        None: [end],
    }
    orders = [
        {"user_id": user, "event_time": time} for user in times for time in times[user]
    ]

    histories_df = build_buyer_histories(
        create_df(spark, "order_events", orders), CUTOFF
    )

    labels_df = histories_df.select("user_id", "past_orders", "ordered_again")
    assert_same_rows(labels_df, [(1, 2, True), (2, 1, False)])


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for user, product, is_past in run_sql(INTERACTIONS_SQL, sample_dir)[1]:
        (seen if is_past else held_out)[user].add(product)
    popular = [
        product
        for product, _ in Counter(p for s in seen.values() for p in s).most_common()
    ]

    recommendations = defaultdict(list)
    for row in predictions.product_recommendations(spark, sample_dir).collect():
        recommendations[row.user_id].append(row.product_id)

    def count_hits(recommend):
        return sum(bool(held_out[user] & set(recommend(user))) for user in seen)

    assert recommendations.keys() == seen.keys()
    assert all(len(set(recommendations[user]) - seen[user]) == 10 for user in seen)
    assert count_hits(recommendations.get) > count_hits(
        lambda user: [p for p in popular if p not in seen[user]][:10]
    )


@pytest.mark.parametrize("block_size", [4, 100])
def test_recommends_top_unseen_products_for_any_block_size(spark, block_size):
    user_factors = {1: [1.0, 0.0], 2: [-1.0, 2.0], 2**40: [1.0, 1.0], 4: [1.0, 1.0]}
    item_factors = {
        product: [float(product % 4), float(product % 3)] for product in range(14)
    }
    seen = {1: [3], 2: [2, 8], 2**40: range(12), 4: range(14)}
    model = ImplicitALSModel(
        spark.createDataFrame(
            user_factors.items(), "user_id bigint, tastes array<float>"
        ),
        spark.createDataFrame(
            item_factors.items(), "product_id bigint, tastes array<float>"
        ),
        create_df(
            spark,
            "user_id bigint, product_id bigint",
            [(u, p) for u in seen for p in seen[u]],
        ),
    )

    expected = []
    for user, user_vector in user_factors.items():
        unseen = [
            (-np.dot(user_vector, v), p)
            for p, v in item_factors.items()
            if p not in seen[user]
        ]
        expected += [
            (user, n, p, float(-s)) for n, (s, p) in enumerate(sorted(unseen)[:5], 1)
        ]
    assert_same_rows(model.recommend(5, block_size), expected)


def test_als_scores_do_not_depend_on_training_block_size(spark):
    niche_events = [(user, 1 + user % 8) for user in range(400)]
    best_seller_events = [(user, 0) for user in range(16, 400)]
    events_df = create_df(
        spark, "user_id bigint, product_id bigint", niche_events + best_seller_events
    )
    catalog_df = spark.range(12).toDF("product_id")

    model, single_block_model = (
        ImplicitALSModel.train(events_df, catalog_df, rank=2, block_size=n)
        for n in (7, 10_000)
    )

    user_factors = np.array(
        [row.tastes for row in model.users.orderBy("user_id").collect()]
    )
    buyer_factors = user_factors[16:]
    normal_matrix = (
        user_factors.T @ user_factors
        + 10 * buyer_factors.T @ buyer_factors
        + len(buyer_factors) * np.eye(2)
    )
    expected_factors = np.linalg.solve(normal_matrix, 11 * buyer_factors.sum(axis=0))
    assert model.products.where("product_id = 0").first().tastes == pytest.approx(
        expected_factors
    )
    assert model.products.count() == 12
    score_dfs = [
        fitted.recommend(size=12).drop("product_rank")
        for fitted in (model, single_block_model)
    ]
    assert_same_rows(score_dfs[0], score_dfs[1].collect())


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = predictions.hourly_order_forecast(spark, sample_dir).toPandas()

    def compute_rmse(column):
        return math.sqrt(
            ((forecast_pdf[column] - forecast_pdf.actual_orders) ** 2).mean()
        )

    assert len(forecast_pdf) == 840 and (forecast_pdf.forecast_orders >= 0).all()
    assert compute_rmse("forecast_orders") < compute_rmse("week_ago_orders")


def test_forecast_is_robust_to_spikes_bad_timestamps_and_future_orders(spark):
    baseline = [
        at("12:00", day)
        for day in range(28)
        for _ in range(200 if day % 7 == 5 else 100)
    ]
    spike = [at("03:00", 24)] * 3000
    future = [at("03:00", 28)] * 1000
    times = [*baseline, *spike, *future, datetime(2001, 1, 1), None]
    orders_df = create_df(
        spark, "order_events", [{"category": "Books", "event_time": t} for t in times]
    )

    forecast_df = forecast_week(count_hourly_orders(orders_df), date(2024, 1, 29))

    books_forecast = dict(
        forecast_df.where(F.col("category") == "Books").drop("category").collect()
    )
    assert books_forecast[at("12:00", 31)] == pytest.approx(100, rel=0.15)
    assert books_forecast[at("12:00", 33)] == pytest.approx(200, rel=0.15)
    assert books_forecast[at("03:00", 31)] < 5


def test_flags_crawler_and_hijacked_sessions_as_anomalies(spark):
    def make_session(session_id, steps, users=(1,), interval_seconds=20):
        start = at("00:00")
        return [
            (
                None,
                users[n % len(users)],
                session_id,
                step,
                "mobile",
                None,
                start + n * interval_seconds * SECOND,
            )
            for n, step in enumerate(steps)
        ]

    normal = [
        row
        for n in range(500)
        for row in make_session(
            f"s{n}", FUNNEL_STEPS[: 1 + n % 5], interval_seconds=n % 90
        )
    ]
    anomalous = [
        *make_session("crawler", ["search"] * 200, interval_seconds=1),
        *make_session("hijacked", FUNNEL_STEPS, users=(1, 2)),
    ]
    missing_timestamp = [{"session_id": "untimed"}, {}]
    model = SessionAnomalyModel.train(
        compute_session_signals(create_df(spark, "activity_events", normal))
    )

    scored_df = model.score(
        compute_session_signals(
            create_df(spark, "activity_events", normal + anomalous + missing_timestamp)
        )
    )

    flagged = dict(
        scored_df.where("is_unusual").select("session_id", "main_reason").collect()
    )
    assert (
        flagged.keys() == {"crawler", "hijacked"}
        and flagged["hijacked"] == "changes_user"
    )
    assert scored_df.where(F.col("anomaly_score") >= 0).count() == 503


def test_flags_hijacked_sessions_even_when_common(spark):
    # Every twentieth session changes its user ID, and the one after it changes its device.
    events = [
        (
            None,
            position * (n % 20 == 0),
            f"s{n}",
            step,
            str(position * (n % 20 == 1)),
            None,
            at("00:00"),
        )
        for n in range(2000)
        for position, step in enumerate(FUNNEL_STEPS)
    ]
    signals_df = compute_session_signals(create_df(spark, "activity_events", events))

    flagged_df = (
        SessionAnomalyModel.train(signals_df).score(signals_df).where("is_unusual")
    )

    expected = [(f"s{n}", "changes_user") for n in range(0, 2000, 20)]
    assert_same_rows(flagged_df.select("session_id", "main_reason"), expected)
