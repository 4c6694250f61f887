"""Backfill, upsert, compaction and data quality jobs for the summary tables and the archive."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.quality import profile_field_quality
from tillwatch.archive import DailyClose, EventArchive
from tillwatch.events import ACTIVITY, KINDS, ORDER
from tillwatch.functions.times import HOUR
from tillwatch.maintenance import TieredSummary, backfill
from tillwatch.operators.summaries import (
    ACTIVITY_SUMMARY,
    ORDER_SUMMARY,
    SUMMARIES,
    Summary,
)
from tillwatch.sources.replay import replay
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import backlog
from tillwatch.storage import output_folder, publish_table
from tillwatch.streaming.summaries import summary_table, upsert_job


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order summary over the whole topic as a batch query, without writing it.

    Used for ad hoc analysis and as the reference result that the streaming table should match.

    Returns the same rows as ``order_summary_job``.
    """
    return ORDER_SUMMARY.of_messages(backlog(data_dir, ORDER).read(spark))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity summary over the whole topic as a batch query, without writing it.

    Used for ad hoc analysis and as the reference result that the streaming table should match.

    Returns the same rows as ``activity_summary_job``.
    """
    return ACTIVITY_SUMMARY.of_messages(backlog(data_dir, ACTIVITY).read(spark))


def order_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the order summary from the archive, overwriting the date partitions it covers.

    Use this for dates before the streaming job ran, or after an archive correction. It shares the
    streaming job's summary definition, so both give the same results. The table is partitioned by
    date, and partitions without archived orders are left unchanged.

    Returns the full table, one row per group, with the ``order_summary_job`` schema.
    """
    path = f"{output_folder(spark, out_dir)}/daily_order_summary"
    events_df = read_table(spark, data_dir, "order_events")
    return backfill(ORDER_SUMMARY, events_df, path, first_day, last_day)


def activity_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the activity summary from the archive, overwriting the date partitions it covers.

    Works like ``order_summary_backfill``. User ids are cast to string to match the streaming table.

    Returns the full table, one row per group, with the ``activity_summary_job`` schema.
    """
    path = f"{output_folder(spark, out_dir)}/daily_activity_summary"
    events_df = read_table(spark, data_dir, "activity_events")
    return backfill(ACTIVITY_SUMMARY, events_df, path, first_day, last_day)


def order_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the order summary from the archive, then upsert the topic in hourly batches.

    Historical and streamed orders share one table without revisions. The table is the job's only
    state, so late messages are never dropped. Each batch writes only the changed groups, and
    replays are idempotent. An order in both the archive and the topic is counted twice.

    Returns the full table, one row per group, with the ``order_summary_job`` schema.
    """
    return _run_summary_upsert(spark, ORDER_SUMMARY, data_dir, out_dir)


def activity_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the activity summary from the archive, then upsert the topic in hourly batches.

    Works like ``order_summary_upsert``: counts are summed and time ranges are extended.

    Returns the full table, one row per group, with the ``activity_summary_job`` schema.
    """
    return _run_summary_upsert(spark, ACTIVITY_SUMMARY, data_dir, out_dir)


def order_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the order topic into the order archive, keeping the latest version of each order.

    Producers resend orders, sometimes with a corrected time or amount. The version with the latest
    event time is kept; see ``EventArchive`` for tie-breaking. Versions without an id or timestamp
    go to a side table. The merge is idempotent.

    Returns one row per order id, with the ``origin`` of its version: ``archive`` or ``topic``.
    """
    archive = EventArchive(
        spark, ORDER, f"{output_folder(spark, out_dir)}/order_archive"
    )
    archive.merge_events(read_table(spark, data_dir, "order_events"))
    archive.merge_messages(backlog(data_dir, ORDER).read(spark))
    return archive.events.read()


def daily_close_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nightly merge of all topics into their archives and publish daily sales and traffic.

    Unlike the streaming tables, this deduplicates events to their latest version, as in
    ``order_archive_merge``. The first run loads the input archives and builds the daily table. The
    topics are then merged in, and dates with added or removed versions are republished only after
    all three merges complete. Reruns are idempotent, including after a failure.

    Returns one row per date with its orders, revenue, distinct buyers, activity events, distinct
    sessions, product views, and distinct ``visitors`` across all three event kinds.
    """
    daily_close = DailyClose(spark, f"{output_folder(spark, out_dir)}/daily_close")
    if uninitialized_kinds := [
        kind
        for kind, archive in daily_close.archives.items()
        if archive.events.version < 0
    ]:
        for kind in uninitialized_kinds:
            daily_close.archives[kind].merge_events(
                read_table(spark, data_dir, f"{kind.name}_events")
            )
        daily_close.publish()
    daily_close.close({kind: backlog(data_dir, kind).read(spark) for kind in KINDS})
    return daily_close.read()


def summary_retention_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_cutoff: date = date(2024, 1, 26),
    cutoff: date = date(2024, 1, 29),
) -> DataFrame:
    """Roll up five-minute groups before a cutoff to daily grain to keep both summaries small.

    Loads the latest revisions from both logs, then simulates two nightly rollups, up to
    ``first_cutoff`` and up to ``cutoff``. Daily totals are preserved, readers see each date at
    exactly one grain, and the rollup is idempotent. The source logs are not modified.

    Returns the rows of both tables by ``summary`` and ``grain`` (``window`` or ``day``), with each
    row's source group count and totals. Columns specific to the other summary are null.
    """
    base_dir = output_folder(spark, out_dir)
    summary_dfs = []
    for summary in SUMMARIES:
        name = summary.kind.name
        tiered_summary = TieredSummary(
            spark, summary, f"{base_dir}/retained_{name}_summary"
        )
        tiered_summary.load(
            summary.current(read_table(spark, data_dir, f"{name}_summary_log"))
        )
        tiered_summary.age(min(first_cutoff, cutoff))
        tiered_summary.age(cutoff)
        summary_dfs.append(
            tiered_summary.table.read().withColumn("summary", F.lit(name))
        )
    return DataFrame.unionByName(*summary_dfs, allowMissingColumns=True).select(
        *("summary", "grain", "period_start", "period_end"),
        *(ORDER_SUMMARY.dimensions + ACTIVITY_SUMMARY.dimensions),
        *("group_count", "total_count", "total_revenue", "active_seconds"),
    )


def current_order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the order revision log into a new table with the latest revision per group.

    The log has no primary key or version column, but a group's count only increases, so the highest
    count identifies the latest row. Counts can repeat after checkpoint loss; ties are broken by
    highest revenue. The source log is not modified.

    Returns one row per group, with its number of ``revisions`` in the log.
    """
    latest_df = ORDER_SUMMARY.newest(read_table(spark, data_dir, "order_summary_log"))
    return publish_table(
        latest_df, f"{output_folder(spark, out_dir)}/compacted_order_summary"
    )


def current_activity_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the activity revision log into a new table with the latest revision per group.

    Keeps the row with the highest count, as in ``current_order_summary``, breaking ties by latest
    end, earliest start and longest duration. All measures come from that row.

    Returns one row per group, with its number of ``revisions`` in the log.
    """
    latest_df = ACTIVITY_SUMMARY.newest(
        read_table(spark, data_dir, "activity_summary_log")
    )
    return publish_table(
        latest_df, f"{output_folder(spark, out_dir)}/compacted_activity_summary"
    )


def archive_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per field and day in the three archives.

    A spike in either count shows when a producer broke. Values are validated with the same rules
    as in the quarantine jobs.

    Returns one row per event ``kind``, date and field, with its ``events``, ``missing`` and
    ``invalid`` counts. Events without a timestamp are grouped under a null date.
    """
    profiles = [
        profile_field_quality(read_table(spark, data_dir, f"{kind.name}_events"), kind)
        for kind in KINDS
    ]
    return reduce(DataFrame.unionByName, profiles)


def _run_summary_upsert(
    spark: SparkSession, summary: Summary, data_dir: str, out_dir: str | None
) -> DataFrame:
    base_dir = output_folder(spark, out_dir)
    table_name = f"merged_{summary.table}"
    table = summary_table(spark, summary, f"{base_dir}/{table_name}")
    if table.is_empty():
        table.replace(
            summary.of_events(
                read_table(spark, data_dir, f"{summary.kind.name}_events")
            )
        )
    source = replay(data_dir, summary.kind, HOUR)
    upsert_job(summary, source, table, f"{base_dir}/checkpoints/{table_name}").run(
        spark
    )
    return table.read()
