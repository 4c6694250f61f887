"""Funnel analysis of sessions, from login to logout."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.analytics.sessions import filter_valid_session_events
from tillwatch.events import FUNNEL_STEPS
from tillwatch.functions.aggregates import total
from tillwatch.functions.ordering import first_by, all_not_null
from tillwatch.functions.steps import reached_step, step_number, step_bitmask
from tillwatch.functions.times import DAY, to_micros, seconds_between
from tillwatch.operators.asof import asof_join
from tillwatch.operators.carts import (
    filter_cart_events,
    when_add_to_cart,
    find_abandoned_carts,
)
from tillwatch.operators.timeline import Timeline
from tillwatch.storage import materialize


def compute_funnel(
    activity: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count the sessions that contain each step and all prior steps, regardless of event order."""
    sessions = activity.filter(all_not_null("session_id")).groupBy("session_id")
    step_masks = sessions.agg(step_bitmask(steps).alias("taken"))
    counts = [
        F.count_if(reached_step("taken", number + 1)) for number in range(len(steps))
    ]
    step_metrics = [
        F.struct(
            F.lit(number).alias("step_number"),
            F.lit(step).alias("step"),
            count.alias("sessions"),
            F.try_divide(count, counts[0]).alias("conversion"),
            F.try_divide(count, prev_count).alias("step_conversion"),
        )
        for number, (step, count, prev_count) in enumerate(
            zip(steps, counts, [F.lit(0), *counts]), 1
        )
    ]
    return step_masks.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )


def compute_ordered_funnel(
    activity: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the ordered funnel per first device, with the mean time since the first step.

    A session reaches a step at its earliest matching event at or after reaching the previous step.
    """
    events = filter_valid_session_events(activity).select(
        "session_id",
        "device",
        step_number(steps).alias("step"),
        to_micros("event_time").alias("at"),
    )
    events = _prune_skewed_sessions(events, len(steps))
    with_step_times = _with_step_times(
        events, Window.partitionBy("session_id"), [1], len(steps)
    )
    time_cols = [
        _step_time_column_name(1, number) for number in range(1, len(steps) + 1)
    ]
    sessions = with_step_times.groupBy("session_id").agg(
        first_by("at", "device")["device"].alias("device"),
        *[F.min(time_col).alias(time_col) for time_col in time_cols],
    )
    step_metrics = [
        F.struct(
            F.lit(number).alias("step_number"),
            F.lit(step).alias("step"),
            F.count(time_col).alias("sessions"),
            F.try_divide(F.count(time_col), F.count(time_cols[0])).alias("conversion"),
            (F.avg(F.col(time_col) - F.col(time_cols[0])) / 1e6).alias("avg_seconds"),
        )
        for number, (step, time_col) in enumerate(zip(steps, time_cols), start=1)
    ]
    per_device = sessions.groupBy("device").agg(F.array(*step_metrics).alias("steps"))
    return per_device.select("device", F.inline("steps"))


def _step_time_column_name(entry_step: int, step: int) -> str:
    return f"from_{entry_step}_to_{step}"


def _with_step_times(
    events: DataFrame,
    window_spec: WindowSpec,
    entry_steps: Sequence[int],
    last_step: int,
) -> DataFrame:
    """Add the time at which each window partition reaches each step from each entry step."""

    def step_reached_at(entry_step: int, step: int) -> Column:
        is_eligible = F.col("step") == step
        if step > entry_step:
            is_eligible &= F.col("at") >= F.col(
                _step_time_column_name(entry_step, step - 1)
            )
        return F.min(F.when(is_eligible, F.col("at"))).over(window_spec)

    for depth in range(last_step):
        step_pairs = [
            (entry, entry + depth)
            for entry in entry_steps
            if entry + depth <= last_step
        ]
        events = events.withColumns(
            {
                _step_time_column_name(*pair): step_reached_at(*pair)
                for pair in step_pairs
            }
        )
    return events


def _prune_skewed_sessions(events: DataFrame, last_step: int) -> DataFrame:
    """Prune sessions that are too large for one task to the rows that can affect the funnel.

    Whichever step a session needs next at the start of a time slice, it advances through the
    earliest in-order events from that step within the slice. Only those rows and the first row,
    which determines the device, can affect the result.
    """
    timeline = Timeline.profile(events, ["session_id"], "at")
    if not timeline.slices_keys:
        return events

    def filter_candidate_events(df: DataFrame) -> DataFrame:
        sliced = timeline.with_slice(df.distinct() if timeline.crowded else df, "slice")
        slice_window = Window.partitionBy("session_id", "slice")
        with_first_time = sliced.withColumn("opening", F.min("at").over(slice_window))
        with_step_times = _with_step_times(
            with_first_time, slice_window, range(1, last_step + 1), last_step
        )
        candidate_times = [
            F.col(name)
            for name in with_step_times.columns
            if name not in sliced.columns
        ]
        return (
            with_step_times.filter(F.col("at").isin(candidate_times))
            .select(df.columns)
            .distinct()
        )

    return timeline.hot.shrink(events, filter_candidate_events)


def transitions(activity: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Compute the frequency and mean gap of step transitions, including ``start`` and ``end``.

    Timestamp ties are broken by the order of ``steps``, and duplicate events count once.
    """
    events = (
        filter_valid_session_events(activity)
        .select(
            "session_id",
            step_number(steps).alias("step"),
            to_micros("event_time").alias("at"),
        )
        .filter(all_not_null("step"))
    )
    timeline = Timeline.profile(events, ["session_id"], "at")
    events = timeline.thin_crowds(events)
    event = F.struct("step", "at")
    with_previous = timeline.preceding(events, event, "before", ties=["step"])
    deduplicated = with_previous.filter(~event.eqNullSafe(F.col("before")))
    observed_transitions = deduplicated.groupBy(
        F.coalesce("before.step", F.lit(0)).alias("source"),
        F.col("step").alias("target"),
    ).agg(
        F.count("*").alias("moves"),
        F.avg(F.col("at") - F.col("before.at")).alias("gap"),
    )

    def build_transition(
        source_col: str, target: Column, count: Column, gap: Column
    ) -> Column:
        fields = {
            "source": F.col(source_col),
            "target": target,
            "moves": count,
            "gap": gap,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    # Sessions ending at a step equal its incoming transitions minus its outgoing transitions.
    end_step = F.lit(len(steps) + 1)
    count = F.col("moves")
    null_gap = F.lit(None).cast("double")
    with_exits = F.array(
        build_transition("source", F.col("target"), count, F.col("gap")),
        build_transition("target", end_step, count, null_gap),
        build_transition("source", end_step, -count, null_gap),
    )
    transition_stats = (
        observed_transitions.select(F.inline(with_exits))
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"), F.max("gap").alias("gap"))
        .filter(count > 0)
    )
    step_names = F.lit(["start", *steps, "end"])
    return transition_stats.select(
        step_names[F.col("source")].alias("from_step"),
        step_names[F.col("target")].alias("to_step"),
        count.alias("transitions"),
        (count / F.sum(count).over(Window.partitionBy("source"))).alias("share"),
        (F.col("gap") / 1e6).alias("avg_gap_seconds"),
    )


def compute_cart_recovery(
    activity: DataFrame, orders: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Count abandoned carts per day, and those whose user orders at most ``within`` later.

    A session is dated by its last add-to-cart event and attributed to the lowest user ID among its
    add-to-cart events.
    """
    sessions = filter_cart_events(filter_valid_session_events(activity)).groupBy(
        "session_id"
    )
    carts = find_abandoned_carts(
        sessions, F.min(when_add_to_cart(F.col("user_id"))).alias("user_id")
    )
    carts = materialize(carts.select("user_id", F.col("cart_time").alias("event_time")))
    matched = asof_join(
        carts, orders, ["user_id"], within, forward=True, amounts={"carts": F.lit(1)}
    )
    recovered_count = total(F.when(all_not_null("match"), F.col("carts")))
    total_delay_seconds = F.sum(
        F.col("carts") * seconds_between("event_time", "match.event_time")
    )
    return matched.groupBy(F.to_date("event_time").alias("cart_date")).agg(
        F.sum("carts").alias("abandoned_carts"),
        recovered_count.alias("recovered_carts"),
        (recovered_count / F.sum("carts")).alias("recovery_rate"),
        F.try_divide(total_delay_seconds, recovered_count).alias(
            "avg_seconds_to_order"
        ),
    )
