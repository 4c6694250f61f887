"""As-of join: match events to the nearest event in time in another table, without a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.ordering import nulls_last, all_not_null
from tillwatch.functions.times import MICROSECOND, to_micros
from tillwatch.operators.timeline import Timeline


def asof_join(
    events: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    tolerance: timedelta,
    *,
    forward: bool = False,
    take: Sequence[str] = (),
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Match each event on ``join_keys`` to the latest candidate at or before its ``event_time``.

    With ``forward``, match the earliest candidate at or after it instead. The time difference must
    not exceed ``tolerance``. Timestamp ties are broken by ``take``, ascending with nulls last.

    The result has the join keys, ``event_time``, the event's named ``amounts`` and a ``match``
    struct of the candidate's ``event_time`` and ``take`` columns. ``match`` is null if there is no
    candidate, or if the event has a null key or timestamp. Events with the same key and timestamp
    may be aggregated into a single row with their amounts summed.

    A range join pairs every event with every candidate in range, which is quadratic for a hot key.
    Instead, both sides are unioned, shuffled together and scanned once in time order.
    """
    amounts = amounts or {}
    # A backward join is a forward join on negated timestamps. Null timestamps get a placeholder
    # sort position; their time difference is still null, so they never match.
    event_micros = F.coalesce(to_micros("event_time"), F.lit(0))
    position = (event_micros if forward else -event_micros).alias("_position")
    left = events.select(
        *join_keys,
        position,
        "event_time",
        *[value.alias(name) for name, value in amounts.items()],
    )
    right = candidates.filter(all_not_null(*join_keys, "event_time")).select(
        *join_keys, position, nulls_last("event_time", *take).alias("_offer")
    )

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        # Only left rows have an event_time, so they group separately from candidates at that time.
        return df.groupBy(*join_keys, "_position", "event_time").agg(
            F.min("_offer").alias("_offer"),
            *[F.sum(name).alias(name) for name in amounts],
        )

    combined = left.unionByName(right, allowMissingColumns=True)
    timeline = Timeline.profile(combined, join_keys, "_position")
    combined = timeline.thin_crowds(combined, aggregate_by_timestamp)
    # Left rows have a null _offer, so they sort before candidates with the same timestamp.
    matched = timeline.following(combined, F.col("_offer"), "_nearest", ties=["_offer"])

    time_diff = F.abs(to_micros("_nearest.event_time") - to_micros("event_time"))
    nearest = F.struct(*[F.col(f"_nearest.{name}") for name in ("event_time", *take)])
    match = F.when(time_diff <= tolerance // MICROSECOND, nearest).alias("match")
    return matched.filter(F.isnull("_offer")).select(
        *join_keys, "event_time", *amounts, match
    )
