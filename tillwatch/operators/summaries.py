"""Windowed order and activity summaries for dashboards.

Each summary has a single definition shared by streaming jobs, batch rebuilds, table merges and
revision log readers, which keeps them consistent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, ORDER, WINDOW, EventKind
from tillwatch.functions.times import to_micros, whole_seconds_between
from tillwatch.operators.messages import decode
from tillwatch.operators.revisions import get_latest_revisions
from tillwatch.operators.windows import WINDOW_COLUMNS, group_by_window
from tillwatch.sources.tables import ACTIVITY_SUMMARY_SCHEMA, ORDER_SUMMARY_SCHEMA


@dataclass(frozen=True)
class Summary(ABC):
    """Measures aggregated by event-time window and ``dimensions``; null is a valid grouping key.

    ``delay`` is the watermark delay for late events, or None to accept them indefinitely. ``zone``
    is the time zone of message timestamps that have no offset.
    """

    delay: timedelta | None
    window: timedelta = WINDOW
    zone: str = "UTC"

    table: ClassVar[str]
    schema: ClassVar[str]
    kind: ClassVar[EventKind]
    fields: ClassVar[tuple[str, ...]]
    dimensions: ClassVar[tuple[str, ...]]
    counter: ClassVar[str]
    preview_rows: ClassVar[int]

    @property
    def keys(self) -> tuple[str, ...]:
        return (*WINDOW_COLUMNS, *self.dimensions)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self._totals())

    def of_messages(self, messages: DataFrame) -> DataFrame:
        return self.of_events(decode(messages, self.kind, self.fields, self.zone))

    def of_events(self, events: DataFrame) -> DataFrame:
        partials = events.select(
            "event_time",
            *[F.col(name).cast("string") for name in self.dimensions],
            *[expr.alias(name) for name, expr in self._one_event().items()],
        )
        return self._add_up(
            group_by_window(partials, self.dimensions, self.window, self.delay)
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge the partial aggregates of disjoint sets of events into one row per group."""
        return self._add_up(partials.groupBy(*self.keys))

    def newest(self, log_df: DataFrame) -> DataFrame:
        """Return each group's latest row in a log of running totals, with a ``revisions`` count.

        The counter increases with every revision, so it acts as a version even in logs without one.
        """
        return get_latest_revisions(
            log_df, self.keys, [self.counter, *self._tie_breaks()]
        )

    def current(self, log_df: DataFrame) -> DataFrame:
        """Return the current summary after applying all revisions in ``log_df``."""
        return self.newest(log_df.select(*self.columns)).drop("revisions")

    def current_per_run(self, log_df: DataFrame) -> DataFrame:
        """Return each group's latest revision per ``run_start`` in a log written by several runs.

        A run with a new checkpoint counts from zero. If the runs read disjoint sets of messages,
        ``combine`` merges these rows into the full summary.
        """
        order_by = [self.counter, *self._tie_breaks()]
        revisions = log_df.select(*self.columns, "run_start")
        return get_latest_revisions(
            revisions, [*self.keys, "run_start"], order_by
        ).drop("revisions")

    def _add_up(self, grouped: GroupedData) -> DataFrame:
        agg_exprs = self._totals()
        measures = [expr.alias(name) for name, expr in agg_exprs.items()]
        return grouped.agg(*measures).select(*self.keys, *agg_exprs)

    @abstractmethod
    def _one_event(self) -> dict[str, Column]:
        """Return the measure expressions for a single event."""

    @abstractmethod
    def _totals(self) -> dict[str, Column]:
        """Return the aggregate expressions that merge a group's partial measures."""

    @abstractmethod
    def _tie_breaks(self) -> list[Column | str]:
        """Return the tie-breakers for revisions with the same count; greater values are newer."""


@dataclass(frozen=True)
class OrderSummary(Summary):
    """Revenue and order count per window, category and payment method."""

    delay: timedelta | None = timedelta(minutes=10)

    table = "realtime_order_summary"
    schema = ORDER_SUMMARY_SCHEMA
    kind = ORDER
    fields = ("category", "payment_method", "amount")
    dimensions = ("category", "payment_method")
    counter = "order_count"
    preview_rows = 5

    def _one_event(self) -> dict[str, Column]:
        return {"total_revenue": F.col("amount"), "order_count": F.lit(1)}

    def _totals(self) -> dict[str, Column]:
        return {
            "total_revenue": F.sum("total_revenue"),
            "order_count": F.sum("order_count"),
        }

    def _tie_breaks(self) -> list[Column | str]:
        return ["total_revenue"]


@dataclass(frozen=True)
class ActivitySummary(Summary):
    """Event count and time span per window, user, device and location."""

    delay: timedelta | None = timedelta(minutes=2)

    table = "user_activity_summary"
    schema = ACTIVITY_SUMMARY_SCHEMA
    kind = ACTIVITY
    fields = ("user_id", "device", "location")
    dimensions = fields
    counter = "event_count"
    preview_rows = 20

    def _one_event(self) -> dict[str, Column]:
        event_time = F.col("event_time")
        return {
            "event_count": F.lit(1),
            "session_start": event_time,
            "session_end": event_time,
        }

    def _totals(self) -> dict[str, Column]:
        start = F.min("session_start")
        end = F.max("session_end")
        return {
            "event_count": F.sum("event_count"),
            "session_start": start,
            "session_end": end,
            "session_duration_seconds": whole_seconds_between(start, end),
        }

    def _tie_breaks(self) -> list[Column | str]:
        return ["session_end", -to_micros("session_start"), "session_duration_seconds"]


ORDER_SUMMARY = OrderSummary()
ACTIVITY_SUMMARY = ActivitySummary()
SUMMARIES = (ORDER_SUMMARY, ACTIVITY_SUMMARY)
