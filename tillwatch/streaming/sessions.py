"""Session-based streaming jobs: closed sessions, abandoned carts and the login funnel."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, FUNNEL_STEPS, WINDOW
from tillwatch.functions.ordering import nulls_last, all_not_null
from tillwatch.functions.times import (
    DAY,
    HALF_HOUR,
    MICROSECOND,
    to_micros,
    period_start,
    whole_seconds_between,
)
from tillwatch.operators.carts import (
    filter_cart_events,
    when_add_to_cart,
    find_abandoned_carts,
)
from tillwatch.operators.messages import decode_timestamped_events
from tillwatch.operators.summaries import ACTIVITY_SUMMARY
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import UpsertTable, partition_by_period
from tillwatch.sources.base import Source
from tillwatch.streaming.delivery import MergeWriter
from tillwatch.streaming.jobs import LARGE_STATE_SETTINGS, LiveTable, StreamJob
from tillwatch.streaming.session_windows import SessionWindows

_FUNNEL_COUNTS = ("logged_in", "searched", "carted", "checked_out", "logged_out")


def closed_sessions(
    spark: SparkSession,
    source: Source,
    path: str,
    idle: timedelta = HALF_HOUR,
    delay: timedelta = ACTIVITY_SUMMARY.delay,
    zone: str = "UTC",
) -> LiveTable:
    """Build a live table of closed user sessions.

    Each session is appended once, when the watermark reaches the end of its ``idle`` timeout.
    Messages dropped as late are written to ``path/late_messages``.
    """
    table = ParquetLog(
        spark,
        f"{path}/closed_sessions",
        "session_id string, user_id string, session_start timestamp_ntz, "
        "session_end timestamp_ntz, event_count bigint, session_duration_seconds bigint",
    )

    def decode_events(messages: DataFrame) -> DataFrame:
        return _decode_session_events(messages, zone, "user_id")

    def aggregate_sessions(sessions: GroupedData) -> DataFrame:
        start = F.min("event_time")
        end = F.max("event_time")
        return sessions.agg(
            start.alias("session_start"),
            end.alias("session_end"),
            F.count("*").alias("event_count"),
            whole_seconds_between(start, end).alias("session_duration_seconds"),
        )

    windows = SessionWindows(decode_events, ["session_id", "user_id"], idle, delay)
    job = windows.job(spark, source, aggregate_sessions, table, path)
    return LiveTable(job, lambda: table.read().drop("batch_id"))


def abandoned_carts(
    spark: SparkSession,
    source: Source,
    path: str,
    patience: timedelta = HALF_HOUR,
    delay: timedelta = ACTIVITY_SUMMARY.delay,
    zone: str = "UTC",
) -> LiveTable:
    """Build a live table of alerts for carts with no new item or checkout within ``patience``.

    Add-to-cart and checkout events are sessionized with ``patience`` as the inactivity gap, so a
    cart is abandoned if and only if the last event in its window is an add-to-cart. Messages
    dropped as late are written to ``path/late_messages``.
    """
    table = ParquetLog(
        spark,
        f"{path}/cart_alerts",
        "session_id string, cart_time timestamp_ntz, alert_time timestamp_ntz, user_id string",
    )

    def decode_cart_events(messages: DataFrame) -> DataFrame:
        return filter_cart_events(
            _decode_session_events(messages, zone, "user_id", "event_type")
        )

    def build_alerts(sessions: GroupedData) -> DataFrame:
        latest_first = F.struct(-to_micros("event_time"), nulls_last("user_id"))
        owner = F.min_by("user_id", when_add_to_cart(latest_first)).alias("user_id")
        return find_abandoned_carts(sessions, owner).withColumn(
            "alert_time", F.col("cart_time") + patience
        )

    # A window closes when the watermark reaches its end, but a checkout at exactly that time must
    # still prevent the alert. Shift windows one microsecond later without moving the watermark.
    windows = SessionWindows(
        decode_cart_events, ["session_id"], patience, delay, shift=MICROSECOND
    )
    job = windows.job(spark, source, build_alerts, table, path)
    return LiveTable(job, lambda: table.read().drop("batch_id"))


def login_funnel(
    spark: SparkSession,
    source: Source,
    path: str,
    period: timedelta = DAY,
    zone: str = "UTC",
) -> LiveTable:
    """Build a live table of session counts per funnel step, grouped by first-login window.

    Events may arrive in any order. The state store records the batch in which each step and login
    of a session arrived, giving the session's contribution before and after the current batch.
    Only the delta is merged into the table, including when a late-arriving earlier login moves the
    session to another window.
    """

    def sum_counts(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("window_start").agg(
            *[F.sum(c).alias(c) for c in _FUNNEL_COUNTS]
        )

    def compute_deltas(messages: DataFrame) -> DataFrame:
        # In a streaming query, now() is the batch timestamp, which is checkpointed for replays.
        events = _decode_session_events(messages, zone, "event_type").withColumn(
            "batch", F.now()
        )
        step = F.col("event_type")
        login = F.struct(
            period_start("event_time", WINDOW).alias("window_start"), "batch"
        )
        sessions = events.groupBy("session_id").agg(
            F.max("batch").alias("now"),
            F.collect_set(F.when(step == FUNNEL_STEPS[0], login)).alias("logins"),
            *[
                F.min(F.when(step == name, F.col("batch"))).alias(name)
                for name in FUNNEL_STEPS
            ],
        )
        now = F.col("now")
        deltas = F.array(
            _funnel_contribution(now, weight=1),
            _funnel_contribution(now - MICROSECOND, weight=-1),
        )
        return sessions.select(F.inline(deltas)).filter(all_not_null("window_start"))

    schema = ", ".join(
        ["window_start timestamp_ntz", *(f"{c} bigint" for c in _FUNNEL_COUNTS)]
    )
    funnel = UpsertTable(
        spark,
        f"{path}/funnel",
        schema,
        partition_by_period("window_start", period),
        sum_counts,
    )
    job = StreamJob(
        [source],
        compute_deltas,
        MergeWriter(funnel),
        f"{path}/checkpoint",
        "update",
        LARGE_STATE_SETTINGS,
    )
    return LiveTable(job, lambda: funnel.read().filter(F.col("logged_in") > 0))


def _funnel_contribution(batch_time: Column, weight: int) -> Column:
    """Return a session's first-login window and ``weight`` per step reached by ``batch_time``."""
    logins = F.filter("logins", lambda login: login.batch <= batch_time)
    step_seen = [F.col(step) <= batch_time for step in FUNNEL_STEPS]
    counts = [
        F.when(reduce(and_, step_seen[:step_number]), weight).otherwise(0).alias(name)
        for step_number, name in enumerate(_FUNNEL_COUNTS, start=1)
    ]
    return F.struct(F.array_min(logins.window_start).alias("window_start"), *counts)


def _decode_session_events(messages: DataFrame, zone: str, *fields: str) -> DataFrame:
    events = decode_timestamped_events(
        messages, ACTIVITY, ["session_id", *fields], zone
    )
    return events.filter(all_not_null("session_id"))
