"""Streaming order and activity summary jobs that run on recorded topics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.dashboards import join_order_and_activity_totals
from tillwatch.events import ACTIVITY, ORDER
from tillwatch.functions.aggregates import total
from tillwatch.functions.times import HALF_HOUR
from tillwatch.operators.summaries import (
    ACTIVITY_SUMMARY,
    ORDER_SUMMARY,
    SUMMARIES,
    Summary,
)
from tillwatch.sinks.database import Database, embedded_database
from tillwatch.sources.replay import replay
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import EARLIEST, LATEST, StartingOffsets, backlog
from tillwatch.storage import create_literal_df, output_folder
from tillwatch.streaming.summaries import (
    LiveSummaries,
    catch_up,
    set_up_tables,
    summary_job,
    summary_log,
)

_DEFAULT_COLUMN_TYPES: Mapping[str, str] = {}
# Column types that a database administrator might choose for the two tables.
_NARROW_ORDER_TYPES = {
    "category": "VARCHAR(50)",
    "payment_method": "VARCHAR(50)",
    "total_revenue": "DECIMAL(10,2)",
    "order_count": "INT",
}
_NARROW_ACTIVITY_TYPES = {
    "user_id": "INT",
    "device": "VARCHAR(20)",
    "location": "VARCHAR(100)",
    "event_count": "INT",
}


def order_summary_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: StartingOffsets = EARLIEST,
    preview: bool = False,
) -> DataFrame:
    """Stream revenue and order counts per window, category and payment method into their table.

    Feeds the sales dashboard. Each micro-batch appends the running totals of the five-minute groups
    it updated to ``realtime_order_summary``. The watermark delay is ten minutes, but the recording
    is read as a single batch, so no order is late here. A rerun with the same ``out_dir`` reads
    only new messages, regardless of ``start``. ``preview`` prints five rows of each batch.

    Returns each group's latest revision. ``order_count`` includes duplicates and orders without an
    amount, and ``total_revenue`` is null if all of a group's amounts are null.
    """
    topic = backlog(data_dir, ORDER, start)
    output_path = output_folder(spark, out_dir)
    return ORDER_SUMMARY.current(
        catch_up(spark, ORDER_SUMMARY, topic, output_path, preview=preview)
    )


def activity_summary_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: StartingOffsets = EARLIEST,
    preview: bool = False,
) -> DataFrame:
    """Stream event counts and time spans per window, user, device and location into their table.

    Feeds the traffic dashboard. Works like ``order_summary_job``, but writes
    ``user_activity_summary``, uses a two-minute watermark delay and previews twenty rows.

    Returns each group's latest revision: its ``event_count``, its first and last event time as
    ``session_start`` and ``session_end``, and the whole seconds between them. Despite these names,
    a group is bounded by its five-minute window; use ``session_summary`` for actual sessions.
    """
    topic = backlog(data_dir, ACTIVITY, start)
    output_path = output_folder(spark, out_dir)
    return ACTIVITY_SUMMARY.current(
        catch_up(spark, ACTIVITY_SUMMARY, topic, output_path, preview=preview)
    )


def both_summaries_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set up both tables, run both streams concurrently, and join order and activity totals.

    Matches ``tillwatch run`` in production, but stops once both recordings are consumed. Each
    stream has its own checkpoint. If one fails, the other is stopped and the error is raised.

    Returns one row per window in either table, with its orders, revenue, events and distinct users.
    Counts are 0 and revenue is null where a table has no rows for the window.
    """
    output_path = output_folder(spark, out_dir)
    sources = {summary: backlog(data_dir, summary.kind) for summary in SUMMARIES}
    pipeline = LiveSummaries(
        sources, target=output_path, checkpoints=f"{output_path}/checkpoints"
    )
    pipeline.run(spark, until_stopped=False)
    return join_order_and_activity_totals(
        *(pipeline.current(spark, summary) for summary in SUMMARIES)
    )


def summary_tables_setup(
    spark: SparkSession, data_dir: str, database: Database | str | None = None
) -> DataFrame:
    """Create, load, set up again and reset both summary tables, reading them after each stage.

    A trial migration of the existing revision logs into new tables, in a dedicated directory or in
    a ``database`` that does not have them yet. It shows that setup is idempotent and that only a
    reset empties the tables.

    Returns the ``row_count`` and ``column_names`` of each table after each of the four stages.
    """
    output_path = output_folder(spark)
    target = (
        _resolve_database(spark, database, output_path) if database else output_path
    )
    stage_stats = [
        (summary.table, stage, stored.count(), ",".join(stored.columns))
        for stage, summary, stored in _run_setup_stages(spark, data_dir, target)
    ]
    schema = "table_name string, stage string, row_count bigint, column_names string"
    return create_literal_df(spark, schema, *stage_stats)


def summary_database_setup(
    spark: SparkSession,
    data_dir: str,
    database: Database | str | None = None,
    connections: int = 4,
) -> DataFrame:
    """Create, load, set up again and reset both summary tables in a database, checking each stage.

    Runs the trial migration of ``summary_tables_setup`` against the dashboard database, which
    defaults to an embedded one. Both tables are created or reset in one transaction, and no other
    table is modified. Because the run ends with a reset, it fails if the summary tables already
    contain rows.

    Returns the row count, ``distinct_rows``, sum of counts and ``column_names`` of each table, as
    read from the database after each stage.
    """
    target = _resolve_database(spark, database, output_folder(spark))
    stage_stats = []
    for stage, summary, stored in _run_setup_stages(
        spark, data_dir, target, connections
    ):
        occurrences = F.col("count")
        aggregates = (
            total(occurrences),
            F.count("*"),
            total(occurrences * F.col(summary.counter)),
        )
        counts = stored.groupBy(stored.columns).count().agg(*aggregates).first()
        stage_stats.append((summary.table, stage, *counts, ",".join(stored.columns)))
    schema = (
        "table_name string, stage string, row_count bigint, distinct_rows bigint, "
        "total_count bigint, column_names string"
    )
    return create_literal_df(spark, schema, *stage_stats)


def summary_database_column_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | str | None = None,
    order_types: Mapping[str, str] = _NARROW_ORDER_TYPES,
    activity_types: Mapping[str, str] = _NARROW_ACTIVITY_TYPES,
    connections: int = 4,
) -> DataFrame:
    """Stream both summaries into database tables with the given types, quarantining invalid rows.

    Narrow columns are cheaper to index, but producers do not respect their limits. A revision with
    an oversized string, an id that is not a plain integer or an out-of-range sum is written
    unchanged to a Parquet table in ``rejects`` instead of being truncated, merged or dropped.
    Existing tables keep their types.

    Returns each group's latest revision from both tables, and whether it is ``stored`` in the
    database. ``total_count`` is its order or event count; columns of the other table are null.
    """
    output_path = output_folder(spark, out_dir)
    pipeline = LiveSummaries(
        sources={summary: backlog(data_dir, summary.kind) for summary in SUMMARIES},
        target=_resolve_database(spark, database, output_path),
        checkpoints=f"{output_path}/checkpoints",
        connections=connections,
        column_types={ORDER.name: order_types, ACTIVITY.name: activity_types},
        rejects=f"{output_path}/rejects",
    )
    pipeline.run(spark, until_stopped=False)

    tables = []
    for summary in SUMMARIES:
        stored = pipeline.log(spark, summary).read().withColumn("stored", F.lit(True))
        rejected = summary_log(spark, summary, pipeline.rejects).read()
        latest = summary.newest(
            stored.union(rejected.withColumn("stored", F.lit(False)))
        )
        labeled = latest.withColumn("table_name", F.lit(summary.table))
        tables.append(labeled.withColumnRenamed(summary.counter, "total_count"))
    return DataFrame.unionByName(*tables, allowMissingColumns=True).select(
        *(
            "table_name",
            "window_start",
            *ORDER_SUMMARY.dimensions,
            *ACTIVITY_SUMMARY.dimensions,
        ),
        *("total_count", "total_revenue", "session_duration_seconds", "stored"),
    )


def order_summary_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | str | None = None,
    table: str | None = None,
    connections: int = 1,
    column_types: Mapping[str, str] = _DEFAULT_COLUMN_TYPES,
) -> DataFrame:
    """Stream the order summary into a database table, by default in an embedded database.

    Dashboards read a relational database rather than files. ``database`` is a JDBC address or a
    ``Database`` with credentials, and ``table`` replaces the usual name. A missing table is
    created, with any ``column_types`` given. Batches are written, and the table is read, over at
    most ``connections`` connections, to spare a small server. The embedded default is seen only by
    the session's own process, so a cluster must name a database.

    Returns the rows of ``order_summary_job``, as read back from the database.
    """
    options = {"name": table, "connections": connections, "column_types": column_types}
    return _stream_to_database(
        spark, ORDER_SUMMARY, data_dir, out_dir, database, **options
    )


def activity_summary_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | str | None = None,
    table: str | None = None,
    connections: int = 1,
    column_types: Mapping[str, str] = _DEFAULT_COLUMN_TYPES,
) -> DataFrame:
    """Stream the activity summary into a database table, by default in an embedded database.

    The parameters are those of ``order_summary_database``. User ids and locations are stored as
    text of any length, so ids with leading zeros and very long names come back as they were sent.

    Returns the rows of ``activity_summary_job``, as read back from the database.
    """
    options = {"name": table, "connections": connections, "column_types": column_types}
    return _stream_to_database(
        spark, ACTIVITY_SUMMARY, data_dir, out_dir, database, **options
    )


def order_summary_from_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    started_at: datetime = datetime(2024, 4, 1, 22, 32),
) -> DataFrame:
    """Run the order job as if started at the topic's latest offsets, skipping the backlog.

    A new deployment usually should not process weeks of old messages. Each partition is read
    starting after its last offset before ``started_at``. The offsets are stored in the checkpoint,
    so a restart does not skip again.

    Returns the columns of ``order_summary_job``. Messages are skipped by offset rather than event
    time, so a late order can open a partial window from before the start.
    """
    topic = replace(backlog(data_dir, ORDER, LATEST), started_at=started_at)
    log = catch_up(spark, ORDER_SUMMARY, topic, output_folder(spark, out_dir))
    return ORDER_SUMMARY.current(log)


def order_revision_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_interval: timedelta = HALF_HOUR,
) -> DataFrame:
    """Replay the order topic in micro-batches and list every running total that the job emits.

    Shows what a dashboard would have displayed over time. There is one batch per ``batch_interval``
    of broker time that has messages. An order is dropped if its window ended at least ten minutes
    before the maximum event time seen as of two batches earlier.

    Returns one row per ``batch_id`` and updated group, with the totals up to that batch.
    """
    output_path = output_folder(spark, out_dir)
    log = catch_up(
        spark, ORDER_SUMMARY, replay(data_dir, ORDER, batch_interval), output_path
    )
    return log.select("batch_id", *ORDER_SUMMARY.columns)


def activity_revision_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_interval: timedelta = HALF_HOUR,
) -> DataFrame:
    """Replay the activity topic in micro-batches and list every revision that the job emits.

    Batching and late data work as in ``order_revision_log``, with a two-minute watermark delay.

    Returns one row per ``batch_id`` and updated group, with its running count and time span.
    """
    output_path = output_folder(spark, out_dir)
    log = catch_up(
        spark, ACTIVITY_SUMMARY, replay(data_dir, ACTIVITY, batch_interval), output_path
    )
    return log.select("batch_id", *ACTIVITY_SUMMARY.columns)


def closed_order_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_interval: timedelta = HALF_HOUR,
) -> DataFrame:
    """Replay the order topic and write each group once, when its window closes.

    This trades freshness for a table without revisions whose rows can be summed, which suits
    exports and simple consumers. Batching and late data work as in ``order_revision_log``.

    Returns the final totals of every window that the watermark has passed. Windows that are still
    open stay in the checkpoint.
    """
    output_path = output_folder(spark, out_dir)
    log = summary_log(spark, ORDER_SUMMARY, output_path, "closed_order_windows")
    source = replay(data_dir, ORDER, batch_interval)
    checkpoint = f"{output_path}/checkpoints/closed_order_windows"
    summary_job(ORDER_SUMMARY, source, log, checkpoint, closed_only=True).run(spark)
    return log.read().drop("batch_id")


def _stream_to_database(
    spark: SparkSession,
    summary: Summary,
    data_dir: str,
    out_dir: str | None,
    database: Database | str | None,
    **table_options: object,
) -> DataFrame:
    output_path = output_folder(spark, out_dir)
    log = summary_log(
        spark, summary, _resolve_database(spark, database, output_path), **table_options
    )
    return summary.current(
        catch_up(spark, summary, backlog(data_dir, summary.kind), output_path, log)
    )


def _resolve_database(
    spark: SparkSession, database: Database | str | None, output_path: str
) -> Database:
    if isinstance(database, str):
        return Database(url=database)
    return database or embedded_database(spark, output_path)


def _run_setup_stages(
    spark: SparkSession, data_dir: str, target: str | Database, connections: int = 1
) -> Iterator[tuple[str, Summary, DataFrame]]:
    """Yield both tables after each of the four stages. Evaluate each table before advancing."""
    logs = [
        summary_log(spark, summary, target, connections=connections)
        for summary in SUMMARIES
    ]

    def read_stage_tables(stage: str) -> Iterator[tuple[str, Summary, DataFrame]]:
        return (
            (stage, table_summary, log.read().drop("batch_id"))
            for table_summary, log in zip(SUMMARIES, logs)
        )

    set_up_tables(logs)
    if isinstance(target, Database) and not all(log.read().isEmpty() for log in logs):
        raise ValueError("the rehearsal would empty summary tables that are in use")
    yield from read_stage_tables("created")
    for summary, log in zip(SUMMARIES, logs):
        log.append(read_table(spark, data_dir, f"{summary.kind.name}_summary_log"))
    yield from read_stage_tables("loaded")
    set_up_tables(logs)
    yield from read_stage_tables("set_up_again")
    set_up_tables(logs, reset=True)
    yield from read_stage_tables("reset")
