"""Session analytics. A session is all activity with one session ID, with no inactivity timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.events import FUNNEL_STEPS, WINDOW
from tillwatch.functions.ordering import first_by, all_not_null
from tillwatch.functions.times import (
    HOUR,
    from_micros,
    to_micros,
    period_number,
    period_start,
    whole_seconds_between,
)
from tillwatch.operators.sieve import RepeatSieve
from tillwatch.operators.timeline import Timeline
from tillwatch.storage import materialize


def filter_valid_session_events(activity: DataFrame) -> DataFrame:
    return activity.filter(all_not_null("session_id", "event_time"))


def compute_session_spans(activity: DataFrame) -> DataFrame:
    """Compute event count, start, end, duration and active window count per session and user."""
    start = F.min("event_time")
    end = F.max("event_time")
    return (
        filter_valid_session_events(activity)
        .groupBy("session_id", "user_id")
        .agg(
            F.count("*").alias("event_count"),
            start.alias("session_start"),
            end.alias("session_end"),
            whole_seconds_between(start, end).alias("session_duration_seconds"),
            F.count_distinct(period_number("event_time", WINDOW)).alias(
                "windows_touched"
            ),
        )
    )


def compute_duration_stats(activity: DataFrame) -> DataFrame:
    """Compute exact session duration quantiles and the bounce rate per day and device.

    A bounce is a single-event session. Each session is attributed to the day and device of its
    first event. Quantiles come from a histogram of whole seconds, whose size is bounded by the time
    range rather than the session count.
    """
    sessions = (
        filter_valid_session_events(activity)
        .groupBy("session_id")
        .agg(
            first_by("event_time", "device").alias("first"),
            F.max("event_time").alias("end"),
            F.count("*").alias("events"),
        )
    )
    histogram = sessions.groupBy(
        F.to_date("first.event_time").alias("start_date"),
        F.col("first.device").alias("device"),
        whole_seconds_between("first.event_time", "end").alias("seconds"),
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("events") == 1).alias("bounces"),
    )
    day_device_window = Window.partitionBy("start_date", "device")
    cumulative_histogram = histogram.withColumns(
        {
            "at_most": F.sum("sessions").over(day_device_window.orderBy("seconds")),
            "all": F.sum("sessions").over(day_device_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("at_most") * 100 >= F.col("all") * percent, F.col("seconds"))
        )

    return cumulative_histogram.groupBy("start_date", "device").agg(
        F.sum("sessions").alias("sessions"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_share"),
    )


def compute_hourly_concurrency(activity: DataFrame) -> DataFrame:
    """Compute session starts per hour and the peak concurrency observed at those starts.

    Uses a sweep line: each session emits +1 at its first event and -1 just after its last, so
    concurrency is a running sum and needs no pairwise comparison of sessions.
    """
    events = filter_valid_session_events(activity).select(
        "session_id", to_micros("event_time").alias("at")
    )
    boundary_deltas = F.array(
        F.struct(F.min("at").alias("at"), F.lit(1).alias("change")),
        F.struct((F.max("at") + 1).alias("at"), F.lit(-1).alias("change")),
    )
    net_deltas = (
        events.groupBy("session_id")
        .agg(boundary_deltas.alias("changes"))
        .select(F.inline("changes"))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    concurrency = Timeline.profile(events, [], "at").running_sum(
        net_deltas, F.col("change"), "open"
    )
    return (
        concurrency.filter(F.col("started") > 0)
        .groupBy(period_start(from_micros("at"), HOUR).alias("hour_start"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max("open").alias("peak_open"),
            from_micros(F.min_by("at", F.struct(-F.col("open"), "at"))).alias(
                "peak_time"
            ),
        )
    )


def find_inconsistent_sessions(activity: DataFrame) -> DataFrame:
    """Find sessions with multiple users, devices or locations, or steps first seen out of order.

    Most sessions have one combination of user, device and location, and that row is checked without
    another shuffle. Only the rest need the distinct counts, which shuffle each row several times.
    """
    count_cols = {"users": "user_id", "devices": "device", "locations": "location"}
    combinations = materialize(
        activity.filter(all_not_null("session_id"))
        .groupBy("session_id", *count_cols.values())
        .agg(
            *[
                F.min(F.when(F.col("event_type") == step, F.col("event_time"))).alias(
                    step
                )
                for step in FUNNEL_STEPS
            ]
        )
    )
    duplicate_filter = RepeatSieve(combinations, "session_id")
    single_row_stats = duplicate_filter.singles(combinations).select(
        "session_id",
        *[
            all_not_null(column).cast("bigint").alias(name)
            for name, column in count_cols.items()
        ],
        *FUNNEL_STEPS,
    )
    candidate_stats = (
        duplicate_filter.suspects(combinations)
        .groupBy("session_id")
        .agg(
            *[
                F.count_distinct(column).alias(name)
                for name, column in count_cols.items()
            ],
            *[F.min(step).alias(step) for step in FUNNEL_STEPS],
        )
    )
    step_times = F.array_compact(F.array(*FUNNEL_STEPS))
    sessions = single_row_stats.unionByName(candidate_stats).select(
        "session_id",
        *count_cols,
        (step_times != F.sort_array(step_times)).alias("out_of_order"),
    )
    return sessions.filter((F.greatest(*count_cols) > 1) | F.col("out_of_order"))


def sample_sessions(
    activity: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows of about ``fraction`` of the sessions, by hashing ``seed`` and session ID."""
    num_buckets = 1 << 32
    bucket = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(num_buckets))
    return activity.filter(
        all_not_null("session_id") & (bucket < fraction * num_buckets)
    )
