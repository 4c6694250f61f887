"""Streaming jobs for sessions, alerts, profiles and rankings, run on recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics.dashboards import join_reports_by_window
from tillwatch.events import ACTIVITY, ORDER, VIEW
from tillwatch.functions.times import HOUR
from tillwatch.sources.replay import replay
from tillwatch.sources.tables import TableStream, read_table
from tillwatch.sources.topics import backlog
from tillwatch.storage import output_folder
from tillwatch.streaming import audience, orders, revenue, sessions
from tillwatch.streaming.jobs import run_jobs
from tillwatch.streaming.summaries import deduplicated_orders


def product_view_summary_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream view counts and exact distinct viewers per window, category and device.

    Streaming aggregations do not support distinct counts, so views are stored per viewer and the
    groups affected by each batch are recomputed. Late views are never dropped.

    Returns one row per five-minute window, category and device with ``view_count`` and ``viewers``.
    """
    path = f"{output_folder(spark, out_dir)}/view_summary"
    return audience.view_summary(spark, backlog(data_dir, VIEW), path).catch_up(spark)


def trending_products_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the five most viewed products per window, with their previous window's view counts.

    Feeds a "trending now" list that is updated after every batch. A late view updates its own
    window and the comparison in the next window.

    Returns up to five rows per five-minute window, by ``product_rank``, with ``view_count`` and
    ``previous_count``.
    """
    path = f"{output_folder(spark, out_dir)}/trending"
    return audience.trending_products(spark, backlog(data_dir, VIEW), path).catch_up(
        spark
    )


def approx_live_audience_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream approximate distinct user and session counts per window, using fixed-size state.

    Exact counts would keep every user of a window in state. Two sketches need only 32 KB for an
    error of about 1%, even during traffic spikes.

    Returns one row per five-minute window with its exact event count and both estimates.
    """
    path = f"{output_folder(spark, out_dir)}/audience"
    return audience.estimated_audience(
        spark, backlog(data_dir, ACTIVITY), path
    ).catch_up(spark)


def session_summary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the activity stream, emitting each session after 30 minutes of inactivity.

    Streaming version of ``session_summary``. A longer gap starts a new session, and a session's
    state is evicted when it is written. The watermark delay is two minutes; after the initial
    backlog is processed, messages dropped as late go to the ``late_messages`` table.

    Returns one row per closed session and user with its start, end, event count and duration. Open
    sessions remain in checkpointed state.
    """
    path = f"{output_folder(spark, out_dir)}/sessions"
    return sessions.closed_sessions(spark, backlog(data_dir, ACTIVITY), path).catch_up(
        spark
    )


def session_funnel_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a funnel per login window, handling out-of-order events.

    Streaming version of ``session_funnel``, replayed in hourly batches. A session is assigned to
    the five-minute window of its first login, and is reassigned if an earlier login arrives late.

    Returns one row per window with the number of sessions that reached each of the five steps.
    """
    path = f"{output_folder(spark, out_dir)}/login_funnel"
    return sessions.login_funnel(
        spark, replay(data_dir, ACTIVITY, HOUR), path
    ).catch_up(spark)


def abandoned_carts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each cart with no add-to-cart or checkout event for 30 minutes.

    Alerts trigger reminders, so each is written once, and only after the watermark, two minutes
    behind the latest cart event, has passed its ``alert_time``. Pending carts remain in
    checkpointed state.

    Returns one row per abandoned cart with its session, ``cart_time``, ``alert_time`` and user.
    """
    path = f"{output_folder(spark, out_dir)}/carts"
    return sessions.abandoned_carts(spark, backlog(data_dir, ACTIVITY), path).catch_up(
        spark
    )


def deduplicated_order_summary_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the order summary, deduplicating messages by order id.

    The first message to reach the broker is kept, even if later ones differ. Deduplication state
    persists across batches and restarts. Orders without an id cannot be deduplicated and all count.

    Returns one current row per group, with the ``order_summary_job`` schema.
    """
    path = f"{output_folder(spark, out_dir)}/deduplicated"
    return deduplicated_orders(spark, replay(data_dir, ORDER, HOUR), path).catch_up(
        spark
    )


def sliding_revenue_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream revenue per category over 15-minute windows that slide every five minutes.

    Sliding windows give a smoother series than the five-minute summary. Each order falls in three
    windows, and late orders are never dropped.

    Returns one row per window and category with the order count and the sum, mean and maximum
    order amount.
    """
    path = f"{output_folder(spark, out_dir)}/sliding"
    return revenue.sliding_revenue(spark, backlog(data_dir, ORDER), path).catch_up(
        spark
    )


def catalog_checked_revenue_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream revenue by catalog category, flagging mismatches with the producer's category.

    The order summary does not validate categories. This streams the order archive and joins it to
    the catalog to measure how much revenue is misclassified.

    Returns orders and revenue per date, catalog category and ``status``: ``match``, ``mismatch``,
    ``missing`` if the order has no category, or ``unknown_product``.
    """
    path = f"{output_folder(spark, out_dir)}/catalog_check"
    source = TableStream(data_dir, "order_events")
    catalog_df = read_table(spark, data_dir, "products")
    return revenue.catalog_checked_revenue(spark, source, catalog_df, path).catch_up(
        spark
    )


def user_totals_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a profile per buyer, with running totals and the latest payment method.

    Builds the buyer lookup table for support and checkout pages, replayed in hourly batches. The
    latest method is chosen by event time, so an older order that arrives late updates the totals
    but not the method.

    Returns one row per user with orders, revenue, first and last order time and
    ``last_payment_method``.
    """
    path = f"{output_folder(spark, out_dir)}/profiles"
    return revenue.buyer_profiles(spark, replay(data_dir, ORDER, HOUR), path).catch_up(
        spark
    )


def order_burst_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a user places five or more orders within five minutes.

    Order bursts suggest a bot or a stolen card. Duplicate deliveries are ignored, and a late order
    can still complete a burst.

    Returns one row per user and order time that completes a burst, with its ``recent_orders`` and
    ``burst_start``.
    """
    path = f"{output_folder(spark, out_dir)}/bursts"
    return orders.order_bursts(spark, backlog(data_dir, ORDER), path).catch_up(spark)


def checkout_order_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each checkout to the order that follows it within ten minutes, if any.

    Unmatched checkouts indicate payment failures. A checkout matches the user's first order at or
    after the checkout time. It is written immediately and updated if the order arrives later.

    Returns one row per checkout message with its partition, offset, user and time, and the matched
    order's id, time and amount, which are null if there is no match.
    """
    path = f"{output_folder(spark, out_dir)}/checkouts"
    sources = backlog(data_dir, ACTIVITY), backlog(data_dir, ORDER)
    return orders.checkout_matches(spark, *sources, path).catch_up(spark)


def live_reports_local_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone: str = "Europe/London",
) -> DataFrame:
    """Run five streaming reports concurrently for producers that send activity in local time.

    Activity timestamps without an offset are parsed in ``zone`` and stored in UTC, so checkouts
    align with orders. Ambiguous local times resolve to the earlier instant, and nonexistent ones
    shift forward. Each report has its own table and checkpoint; if one fails, all are stopped.

    Returns one row per five-minute window with its events, the closed sessions and abandoned carts
    that began in it, its login-to-checkout funnel, and its total and matched checkouts.
    """
    base_dir = f"{output_folder(spark, out_dir)}/local_reports"
    activity_source = backlog(data_dir, ACTIVITY)
    order_source = backlog(data_dir, ORDER)
    reports = [
        audience.estimated_audience(
            spark, activity_source, f"{base_dir}/audience", zone=zone
        ),
        sessions.closed_sessions(
            spark, activity_source, f"{base_dir}/sessions", zone=zone
        ),
        sessions.abandoned_carts(
            spark, activity_source, f"{base_dir}/carts", zone=zone
        ),
        sessions.login_funnel(
            spark, activity_source, f"{base_dir}/login_funnel", zone=zone
        ),
        orders.checkout_matches(
            spark, activity_source, order_source, f"{base_dir}/checkouts", zone=zone
        ),
    ]
    run_jobs(spark, [report.job for report in reports])
    return join_reports_by_window(*(report.read() for report in reports))
