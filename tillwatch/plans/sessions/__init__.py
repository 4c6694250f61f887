"""Session analytics reports over archived events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import funnels, sessions
from tillwatch.sources.tables import read_table, read_tables


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, start, end and duration per session and user, across windows.

    The streaming activity summary splits sessions into five-minute windows. This groups by session
    id with no inactivity timeout. Events without a session id or timestamp are excluded.

    Returns one row per session and user, with the number of five-minute ``windows_touched``.
    """
    return sessions.compute_session_spans(
        read_table(spark, data_dir, "activity_events")
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel step from login to logout, ignoring event order.

    Producer clock skew can reorder steps, so a session reaches a step if it contains that step and
    all earlier ones, even if their timestamps are out of order or null.

    Returns one row per step with its ``sessions``, ``conversion`` from the first step and
    ``step_conversion`` from the previous step.
    """
    return funnels.compute_funnel(read_table(spark, data_dir, "activity_events"))


def ordered_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strictly ordered funnel per device, with the time taken to reach each step.

    Shows which steps and devices slow the path to checkout. A step counts only if it occurs at or
    after the time the previous step was reached. A session is attributed to the device of its
    first event.

    Returns five rows per device with ``sessions``, ``conversion`` from login and
    ``avg_seconds`` since login.
    """
    return funnels.compute_ordered_funnel(
        read_table(spark, data_dir, "activity_events")
    )


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of step transitions, including session entry and exit.

    Unlike a funnel, this also shows loops and skipped steps. Timestamp ties are broken by funnel
    order, and events are deduplicated.

    Returns one row per pair of consecutive steps, including synthetic ``start`` and ``end`` steps:
    the ``transitions``, their ``share`` of all transitions from the source step, and the mean gap
    in seconds.
    """
    return funnels.transitions(read_table(spark, data_dir, "activity_events"))


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of abandoned carts followed by an order within a day.

    This is the baseline that reminders from ``abandoned_carts_stream`` must beat. A cart is
    abandoned if its session has no checkout at or after the last add-to-cart. Any order by the same
    user counts as a recovery, so the rate is understated for the last day in the archive.

    Returns one row per date with abandoned and recovered cart counts, the recovery rate, and the
    mean seconds until the order.
    """
    return funnels.compute_cart_recovery(
        *read_tables(spark, data_dir, "activity_events", "order_events")
    )


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session duration percentiles and the bounce rate per day and device.

    A few sessions idle for hours and would skew the mean. A session is attributed to the date and
    device of its first event. A bounce is a single-event session.

    Returns one row per date and device with the session count, the median, 90th percentile and
    maximum duration in whole seconds, and ``bounce_share``.
    """
    return sessions.compute_duration_stats(
        read_table(spark, data_dir, "activity_events")
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for capacity planning.

    A session is open from its first to its last event, inclusive. Concurrency only increases when a
    session starts, so it is measured at session start times.

    Returns one row per hour in which sessions start: the number started, ``peak_open`` and the
    ``peak_time`` at which the peak was first reached.
    """
    return sessions.compute_hourly_concurrency(
        read_table(spark, data_dir, "activity_events")
    )


def session_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with multiple users, devices or locations, or with out-of-order steps.

    These suggest shared or stolen credentials, or clock skew. Steps are out of order if one first
    occurs before a step that should precede it.

    Returns one row per flagged session, with its distinct user, device and location counts
    and ``out_of_order``.
    """
    return sessions.find_inconsistent_sessions(
        read_table(spark, data_dir, "activity_events")
    )


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of whole sessions, keeping funnels unbiased.

    Row-level sampling would produce partial sessions. Sampling on a hash of the session id makes
    selection independent of the run and of other sessions.

    Returns all archived rows of the sampled sessions, unchanged.
    """
    return sessions.sample_sessions(read_table(spark, data_dir, "activity_events"))
