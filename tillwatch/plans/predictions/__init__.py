"""Models trained on archived events. Jobs with a cutoff train only on rows before it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.products import select_product_interactions
from tillwatch.functions.times import timestamp_literal
from tillwatch.models.forecast import (
    join_actuals_and_baseline,
    forecast_week,
    count_hourly_orders,
)
from tillwatch.models.outliers import (
    SessionAnomalyModel,
    compute_session_signals,
    exclude_anomalous_sessions,
)
from tillwatch.models.propensity import CheckoutModel, compute_session_outcomes
from tillwatch.models.recommendations import ImplicitALSModel
from tillwatch.models.repeat_purchase import RepeatPurchaseModel, build_buyer_histories
from tillwatch.models.segments import SegmentModel, compute_buyer_features
from tillwatch.operators.summaries import ACTIVITY_SUMMARY
from tillwatch.sources.tables import read_table, read_tables
from tillwatch.storage import materialize, new_edition, output_folder, publish_table

_CUTOFF = datetime(2024, 3, 18)


def buyer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by order frequency and value.

    Runs k-means on the standardized logarithms of order count, days with an order and mean amount.
    The scaling parameters and centroids are saved so that ``SegmentModel`` can assign new buyers
    without retraining.

    Returns one row per buyer with the three features and a ``segment`` from 0 (least frequent
    buyers) to 4.
    """
    path = f"{output_folder(spark, out_dir)}/segment_model"
    features = materialize(
        compute_buyer_features(read_table(spark, data_dir, "order_events"))
    )
    with new_edition(spark, path) as staging_path:
        SegmentModel.train(features).save(spark, staging_path)
    return SegmentModel.load(spark, path).assign(features)


def checkout_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = _CUTOFF,
) -> DataFrame:
    """Predict the checkout probability at session start for each session from the cutoff on.

    Helps target offers at sessions that would not otherwise convert. The model uses only the first
    event's time and device and the user's earlier sessions. It is saved and reloaded for scoring.

    Returns one row per session with its start time, its ``probability`` and the ``checked_out``
    label for evaluation.
    """
    path = f"{output_folder(spark, out_dir)}/checkout_model"
    activity = read_table(spark, data_dir, "activity_events")
    with new_edition(spark, path) as staging_path:
        CheckoutModel.train(
            compute_session_outcomes(_filter_before_cutoff(activity, cutoff))
        ).save(staging_path)
    holdout = compute_session_outcomes(activity).filter(
        F.col("session_start") >= timestamp_literal(cutoff)
    )
    scored = CheckoutModel.load(spark, path).score(holdout)
    return scored.select("session_id", "session_start", "checked_out", "probability")


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = _CUTOFF,
) -> DataFrame:
    """Predict each buyer's probability of ordering again in the two weeks from the cutoff.

    Low scores indicate churn risk. The model is trained on the last two weeks before the cutoff to
    predict an order from frequency and recency. It is saved and reloaded for scoring.

    Returns one row per existing buyer with ``past_orders``, ``probability`` and the
    ``ordered_again`` label for evaluation.
    """
    path = f"{output_folder(spark, out_dir)}/repeat_purchase_model"
    orders = read_table(spark, data_dir, "order_events")
    with new_edition(spark, path) as staging_path:
        RepeatPurchaseModel.train(orders, cutoff).save(staging_path)
    scored = RepeatPurchaseModel.load(path).score(build_buyer_histories(orders, cutoff))
    return scored.select("user_id", "past_orders", "ordered_again", "probability")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = _CUTOFF,
) -> DataFrame:
    """Recommend ten unseen products per user based on views and orders.

    Uses collaborative filtering on interactions with catalog products before the cutoff. Every
    unseen product is scored for every user, and the recommendations are written to a table.

    Returns up to ten rows per user, by ``product_rank``, with the product and its ``score``.
    """
    views, orders, catalog = read_tables(
        spark, data_dir, "view_events", "order_events", "products"
    )
    interactions = _filter_before_cutoff(
        select_product_interactions(views).union(select_product_interactions(orders)),
        cutoff,
    )
    recommendations = ImplicitALSModel.train(interactions, catalog).recommend()
    return publish_table(
        recommendations, f"{output_folder(spark, out_dir)}/recommendations"
    )


def hourly_order_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = date(2024, 3, 25),
) -> DataFrame:
    """Forecast a week of hourly orders per category and compare it with actuals.

    Supports staffing and capacity planning. The forecast uses the daily and weekly seasonality
    before ``start_date``, with spikes and outages damped, and is written to a table.

    Returns one row per known category and hour with ``forecast_orders`` and, for evaluation, the
    actual orders and the prior-week baseline.
    """
    hourly_orders = materialize(
        count_hourly_orders(read_table(spark, data_dir, "order_events"))
    )
    path = f"{output_folder(spark, out_dir)}/order_forecast"
    return join_actuals_and_baseline(
        publish_table(forecast_week(hourly_orders, start_date), path), hourly_orders
    )


def unusual_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every session for anomalies, flagging likely crawlers and abused accounts.

    The saved model is unsupervised: it records how rare each level of volume, event rate,
    repetitiveness and identity switching is across all sessions.

    Returns one row per session with those signals, its ``anomaly_score`` (2 means as rare as one in
    a hundred), the ``is_unusual`` flag and, if flagged, the ``main_reason``.
    """
    path = f"{output_folder(spark, out_dir)}/session_model"
    signals = materialize(
        compute_session_signals(read_table(spark, data_dir, "activity_events"))
    )
    with new_edition(spark, path) as staging_path:
        SessionAnomalyModel.train(signals).save(spark, staging_path)
    return SessionAnomalyModel.load(spark, path).score(signals)


def screened_activity_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize archived activity, excluding events from crawlers and abused accounts.

    To report only human traffic, all events in sessions flagged by ``unusual_sessions`` are
    filtered out. Events without a session id are kept.

    Returns one row per group, with the same columns as ``activity_summary_job``.
    """
    scored = unusual_sessions(spark, data_dir, out_dir)
    activity = read_table(spark, data_dir, "activity_events")
    return ACTIVITY_SUMMARY.of_events(exclude_anomalous_sessions(activity, scored))


def _filter_before_cutoff(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(F.col("event_time") < timestamp_literal(cutoff))
