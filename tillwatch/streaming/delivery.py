"""Micro-batch writers for appends, upserts and incremental report refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROSECOND, floor_divide, period_number
from tillwatch.operators.revisions import get_latest_revisions
from tillwatch.sinks.base import AppendTable, Batch
from tillwatch.sinks.upsert import PartitionSpec, Transform, UpsertTable, unchanged
from tillwatch.storage import cached, materialize


@dataclass(frozen=True)
class AppendWriter:
    """Appends each non-empty batch to a table, printing up to ``preview_rows`` rows first."""

    table: AppendTable
    preview_rows: int = 0

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            # Unlike isEmpty(), count() evaluates every partition, so each one commits its state.
            row_count = rows.count()
            if row_count == 0:
                return
            if self.preview_rows:
                rows.show(self.preview_rows, truncate=False)
            self.table.append(rows.coalesce(self.table.writers(row_count)), batch)


@dataclass(frozen=True)
class MergeWriter:
    """Aggregates each batch with ``summarize`` and upserts the result into a table."""

    table: UpsertTable
    summarize: Transform = unchanged

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        if self.table.has(batch):
            # A replayed batch must still be evaluated so that each partition commits its state.
            rows.count()
        self.table.merge(self.summarize(rows), batch)


@dataclass(frozen=True)
class RefreshScope:
    """Defines which report rows a fact row can affect.

    Time is bucketed into slots of length ``slot``. A fact whose ``fact_time`` is in slot s affects
    report rows with the same ``keys`` whose ``report_time`` is in slot s + n, for each offset n in
    ``reach``. A cell is one combination of slot and key values.
    """

    keys: Sequence[str]
    fact_time: str
    report_time: str
    slot: timedelta
    reach: Sequence[int] = (0,)

    def cell(self, time_col: str) -> Column:
        return F.struct(period_number(time_col, self.slot).alias("slot"), *self.keys)

    def within(self, cells_df: DataFrame, time_col: str) -> Transform:
        """Return a transform that semi-joins to ``cells_df`` on the keys and ``time_col`` slot."""
        return lambda rows: rows.join(
            cells_df, self.cell(time_col) == F.col("cell"), "left_semi"
        )

    def periods(self, cells_df: DataFrame, period: timedelta) -> list[int]:
        """Return the period numbers that overlap the slots in ``cells_df``."""
        slot_micros = self.slot // MICROSECOND
        period_micros = period // MICROSECOND
        slot_start = F.col("cell.slot") * slot_micros
        slot_end = (F.col("cell.slot") + 1) * slot_micros - 1
        period_numbers = F.explode(
            F.sequence(
                floor_divide(slot_start, period_micros),
                floor_divide(slot_end, period_micros),
            )
        )
        return [
            number for (number,) in cells_df.select(period_numbers).distinct().collect()
        ]


@dataclass(frozen=True)
class RefreshWriter:
    """Merges each batch into a fact table and recomputes the report rows selected by ``influence``.

    This supports results that a streaming aggregation cannot maintain, such as ranks, distinct
    counts and as-of joins. There is no watermark, so arbitrarily late data updates the report.
    ``facts`` is partitioned by ``period`` on fact time, and ``report`` is a ``report_table``.
    """

    facts: UpsertTable
    report: UpsertTable
    derive: Transform
    influence: RefreshScope
    period: timedelta

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        if self.facts.is_empty():
            self.facts.merge(rows, batch)
            self._publish(self.derive(self.facts.read()), batch)
            return
        scope = self.influence
        with cached(rows):
            self.facts.merge(rows, batch)
            changed_cells_df = rows.select(scope.cell(scope.fact_time).alias("cell"))
            stale_cells_df = materialize(_shift_cells(changed_cells_df, scope.reach))
        input_cells_df = materialize(
            _shift_cells(stale_cells_df, [-offset for offset in scope.reach])
        )
        periods = scope.periods(input_cells_df, self.period)
        facts_df = self.facts.read(
            periods, scope.within(input_cells_df, scope.fact_time)
        )
        with cached(facts_df):
            updates_df = self.derive(facts_df).transform(
                scope.within(stale_cells_df, scope.report_time)
            )
            self._publish(updates_df, batch)

    def read(self) -> DataFrame:
        return self.report.read().drop("revision")

    def _publish(self, updates_df: DataFrame, batch: Batch) -> None:
        self.report.merge(
            updates_df.withColumn("revision", F.lit(self.report.version)), batch
        )


def report_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_spec: PartitionSpec,
) -> UpsertTable:
    """Return an upsert table for ``RefreshWriter`` that keeps the latest revision per ``keys``."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        return get_latest_revisions(rows, keys, ["revision"])

    return UpsertTable(
        spark, path, f"{schema}, revision bigint", partition_spec, deduplicate
    )


def _shift_cells(cells_df: DataFrame, offsets: Sequence[int]) -> DataFrame:
    shifted_cells = [
        F.col("cell").withField("slot", F.col("cell.slot") + offset)
        for offset in offsets
    ]
    return cells_df.select(F.explode(F.array(*shifted_cells)).alias("cell")).distinct()
