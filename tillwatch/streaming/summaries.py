"""Streaming jobs for the order and activity summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ORDER
from tillwatch.functions.times import DAY, timestamp_literal
from tillwatch.operators.messages import decode_timestamped_events
from tillwatch.operators.summaries import ORDER_SUMMARY, Summary
from tillwatch.operators.windows import with_window
from tillwatch.sinks.base import AppendTable
from tillwatch.sinks.database import Database, DatabaseTable
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import UpsertTable, partition_by_period, unchanged
from tillwatch.sources.base import Source
from tillwatch.storage import Folder
from tillwatch.streaming.delivery import AppendWriter, MergeWriter
from tillwatch.streaming.jobs import (
    LARGE_STATE_SETTINGS,
    LiveTable,
    StreamJob,
    run_jobs,
)


def summary_log(
    spark: SparkSession,
    summary: Summary,
    target: str | Database,
    name: str | None = None,
    connections: int = 1,
    column_types: Mapping[str, str] | None = None,
    rejects: str | None = None,
    track_runs: bool = False,
) -> AppendTable:
    """Return a summary's append-only revision log, backed by Parquet or a database.

    A new database table is created with ``column_types``. Revisions that do not fit the table's
    types are written to a table of the same name in the ``rejects`` directory. ``track_runs`` adds
    a ``run_start`` column.
    """
    name = name or summary.table
    schema = (
        f"{summary.schema}, run_start timestamp_ntz" if track_runs else summary.schema
    )
    if not isinstance(target, Database):
        return ParquetLog(spark, f"{target}/{name}", schema)
    reject_log = ParquetLog(spark, f"{rejects}/{name}", schema) if rejects else None
    return DatabaseTable(
        spark,
        target,
        name,
        schema,
        connections,
        column_types,
        reject_log,
        split_by="window_start",
    )


def summary_table(
    spark: SparkSession, summary: Summary, path: str, period: timedelta = DAY
) -> UpsertTable:
    """Return an upsert table with one current row per group. Merges write only changed groups."""
    partitioning = partition_by_period("window_start", period)
    return UpsertTable(spark, path, summary.schema, partitioning, summary.combine)


def summary_job(
    summary: Summary,
    source: Source,
    log: AppendTable,
    checkpoint: str,
    *,
    preview: bool = False,
    closed_only: bool = False,
    run_start: datetime | None = None,
) -> StreamJob:
    """Build a job that appends the running totals of each batch's changed groups to ``log``.

    With ``closed_only``, each group is instead written once, when the watermark closes its window.
    If given, ``run_start`` is stored with every revision, for logs that track runs.
    """

    def compute_revisions(messages: DataFrame) -> DataFrame:
        totals = summary.of_messages(messages)
        return (
            totals.withColumn("run_start", timestamp_literal(run_start))
            if run_start
            else totals
        )

    is_per_user = "user_id" in summary.dimensions
    return StreamJob(
        sources=[source],
        transform=compute_revisions,
        write=AppendWriter(log, summary.preview_rows if preview else 0),
        checkpoint=checkpoint,
        output_mode="append" if closed_only else "update",
        settings=LARGE_STATE_SETTINGS if is_per_user else {},
        few_groups=not is_per_user,
    )


def get_or_create_run_start(
    spark: SparkSession, checkpoint: str, now: datetime | None = None
) -> datetime:
    """Return the UTC run start time for ``checkpoint``, persisting ``now`` on first use."""
    folder = Folder(spark, checkpoint)
    if not folder.exists("run_start.txt"):
        folder.write_text(
            "run_start.txt", str(now or datetime.now(UTC).replace(tzinfo=None))
        )
    return datetime.fromisoformat(folder.read_text("run_start.txt"))


def catch_up(
    spark: SparkSession,
    summary: Summary,
    source: Source,
    path: str,
    log: AppendTable | None = None,
    preview: bool = False,
) -> DataFrame:
    """Run a summary job over the backlog and return the contents of its log.

    The checkpoint is stored under ``path``, as is the log unless ``log`` is provided.
    """
    log = log or summary_log(spark, summary, path)
    log.create()
    checkpoint = f"{path}/checkpoints/{summary.table}"
    summary_job(summary, source, log, checkpoint, preview=preview).run(spark)
    return log.read()


def upsert_job(
    summary: Summary, source: Source, table: UpsertTable, checkpoint: str
) -> StreamJob:
    """Build a job that upserts each batch's aggregates into ``table``.

    The table holds all state, so late messages are never dropped.
    """
    return StreamJob(
        [source], unchanged, MergeWriter(table, summary.of_messages), checkpoint
    )


def deduplicated_order_job(
    source: Source,
    table: UpsertTable,
    checkpoint: str,
    summary: Summary = ORDER_SUMMARY,
) -> StreamJob:
    """Build a job that deduplicates orders by ID and merges the first message into ``table``.

    ``dropDuplicates`` would keep an arbitrary message within a batch and shuffle all duplicates of
    an ID to one task. A streaming ``min`` picks the earliest and pre-aggregates duplicates before
    the shuffle. It re-emits an ID when a duplicate arrives, so the output is filtered to IDs seen
    in only one batch. Orders with a null ID are all counted; they are aggregated by batch and
    group to avoid per-order state.
    """

    def deduplicate(messages: DataFrame) -> DataFrame:
        events = decode_timestamped_events(
            messages, ORDER, ["order_id", *summary.fields], summary.zone
        )
        # In a streaming query, this is the batch timestamp, which is checkpointed for replays.
        orders = with_window(events, summary.window).withColumn(
            "batch_time", F.current_timestamp()
        )
        has_no_id = F.isnull("order_id")
        fallback_key = F.when(has_no_id, F.struct("batch_time", *summary.keys)).alias(
            "pool"
        )
        message = F.struct(
            "broker_time", "partition_id", "msg_offset", "amount", *summary.keys
        )
        order_state = orders.groupBy("order_id", fallback_key).agg(
            F.min(message).alias("first"),
            F.when(has_no_id, F.sum("amount"))
            .otherwise(F.min(message).amount)
            .alias("revenue"),
            F.when(has_no_id, F.count("*")).otherwise(1).alias("order_count"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        revenue = F.col("revenue").alias("total_revenue")
        return order_state.filter("is_new").select("first.*", revenue, "order_count")

    return StreamJob(
        [source],
        deduplicate,
        MergeWriter(table),
        checkpoint,
        "update",
        LARGE_STATE_SETTINGS,
    )


def deduplicated_orders(
    spark: SparkSession, source: Source, path: str, zone: str = "UTC"
) -> LiveTable:
    """Build a live order summary with one current row per group, deduplicated by order ID."""
    table = summary_table(spark, ORDER_SUMMARY, f"{path}/{ORDER_SUMMARY.table}")
    summary = replace(ORDER_SUMMARY, zone=zone)
    job = deduplicated_order_job(source, table, f"{path}/checkpoint", summary)
    return LiveTable(job, table.read)


@dataclass(frozen=True)
class LiveSummaries:
    """Summary jobs that share a configuration, each with its own source and checkpoint.

    ``column_types`` maps each event kind to the column types passed to ``summary_log``. With
    ``track_runs``, totals from a run on a new checkpoint are added to those of earlier runs, so it
    must not reprocess their messages. Otherwise, each group uses the run with the highest count,
    which is correct if the new run reads the topic from the beginning.
    """

    sources: Mapping[Summary, Source]
    target: str | Database
    checkpoints: str
    connections: int = 1
    preview: bool = False
    interval: timedelta | None = None
    column_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    rejects: str | None = None
    track_runs: bool = False

    def run(self, spark: SparkSession, until_stopped: bool = True) -> None:
        """Create missing tables and run all jobs. If one fails, stop the rest and re-raise."""
        logs = {summary: self.log(spark, summary) for summary in self.sources}
        set_up_tables(list(logs.values()))
        jobs = []
        for summary, source in self.sources.items():
            checkpoint = f"{self.checkpoints}/{summary.table}"
            run_start = (
                get_or_create_run_start(spark, checkpoint) if self.track_runs else None
            )
            options = {"preview": self.preview, "run_start": run_start}
            job = summary_job(summary, source, logs[summary], checkpoint, **options)
            jobs.append(replace(job, interval=self.interval))
        run_jobs(spark, jobs, until_stopped)

    def current(self, spark: SparkSession, summary: Summary) -> DataFrame:
        revisions = self.log(spark, summary).read()
        if self.track_runs:
            return summary.combine(summary.current_per_run(revisions))
        return summary.current(revisions)

    def log(self, spark: SparkSession, summary: Summary) -> AppendTable:
        return summary_log(
            spark,
            summary,
            self.target,
            connections=self.connections,
            column_types=self.column_types.get(summary.kind.name),
            rejects=self.rejects,
            track_runs=self.track_runs,
        )


def set_up_tables(logs: Sequence[AppendTable], reset: bool = False) -> None:
    """Create any missing log tables, clearing existing data only if ``reset`` is set.

    If all of them are database tables, they are set up and reset together.
    """
    if all(isinstance(log, DatabaseTable) for log in logs):
        DatabaseTable.set_up_together(logs, reset)
        return
    for log in logs:
        if reset:
            log.reset()
        else:
            log.create()
