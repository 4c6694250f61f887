"""Restart and failure simulations, and recovery of late data dropped by the watermark."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.topics import late_messages
from tillwatch.events import ORDER
from tillwatch.functions.aggregates import total
from tillwatch.functions.times import HALF_HOUR, timestamp_literal
from tillwatch.maintenance import repair
from tillwatch.operators.summaries import ACTIVITY_SUMMARY, ORDER_SUMMARY, Summary
from tillwatch.sinks.base import Batch
from tillwatch.sinks.files import ParquetLog
from tillwatch.sources.replay import replay
from tillwatch.sources.topics import EARLIEST, LATEST, RecordedTopic, backlog
from tillwatch.storage import output_folder, publish_table
from tillwatch.streaming.summaries import (
    catch_up,
    get_or_create_run_start,
    summary_job,
    summary_log,
    summary_table,
)


def order_summary_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 4, 2)
) -> DataFrame:
    """Stop the order job partway through the topic and resume it using only its checkpoint.

    Simulates a deployment. The first run reads messages with a broker time before ``stop_at`` and
    the second reads the rest. Offsets, aggregation state and the watermark are restored, so nothing
    is double-counted, and the second run drops orders for windows that the first had closed.

    Returns the latest revision per group across both runs, with the ``order_summary_job`` schema.
    """
    return _stop_and_resume(spark, ORDER_SUMMARY, data_dir, stop_at)


def activity_summary_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 4, 2, 0, 2)
) -> DataFrame:
    """Stop the activity job partway through the topic and resume it using only its checkpoint.

    Runs the ``order_summary_restart`` scenario on the job with large, disk-backed state.

    Returns the latest revision per group across runs, with the ``activity_summary_job`` schema.
    """
    return _stop_and_resume(spark, ACTIVITY_SUMMARY, data_dir, stop_at)


def order_summary_lost_checkpoint(
    spark: SparkSession,
    data_dir: str,
    lost_at: datetime = datetime(2024, 4, 2, 0, 2),
    restart_at: datetime = datetime(2024, 4, 2, 0, 3),
) -> DataFrame:
    """Simulate checkpoint loss, restart the order job at the latest offsets, and sum both runs.

    Exercises recovery with ``track_runs``. Aggregates and batch ids reset at ``restart_at``, so
    each revision is tagged with its run's start time, which identifies the run from the table
    alone. Neither run reads orders that arrived between ``lost_at`` and the restart.

    Returns one row per group with the sum of each run's latest revision, and those revisions'
    counts as ``first_run_count`` and ``second_run_count``.
    """
    base_dir = output_folder(spark)
    log = summary_log(spark, ORDER_SUMMARY, base_dir, track_runs=True)
    topic = backlog(data_dir, ORDER)
    pre_loss_topic = RecordedTopic(f"{base_dir}/inbox", start=EARLIEST)
    topic.read(spark).filter(
        F.col("broker_time") < timestamp_literal(lost_at)
    ).write.parquet(pre_loss_topic.path)
    runs = {
        datetime(1970, 1, 1): pre_loss_topic,
        restart_at: replace(topic, start=LATEST, started_at=restart_at),
    }
    for run_index, (now, source) in enumerate(runs.items()):
        checkpoint = f"{base_dir}/checkpoints/{run_index}"
        run_start = get_or_create_run_start(spark, checkpoint, now)
        summary_job(ORDER_SUMMARY, source, log, checkpoint, run_start=run_start).run(
            spark
        )

    is_second_run = F.col("run_start") == timestamp_literal(restart_at)
    grouped = ORDER_SUMMARY.current_per_run(log.read()).groupBy(*ORDER_SUMMARY.keys)
    return grouped.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
        total(F.when(~is_second_run, F.col("order_count"))).alias("first_run_count"),
        total(F.when(is_second_run, F.col("order_count"))).alias("second_run_count"),
    )


def order_summary_failed_write(
    spark: SparkSession,
    data_dir: str,
    failing_batch: int = 1,
    period: timedelta = HALF_HOUR,
) -> DataFrame:
    """Inject a failure after the order job writes a batch, then restart the job.

    Simulates the worst-case crash: ``failing_batch`` is written to the table but not committed to
    the checkpoint. The job must stop, and the replayed batch must overwrite the first attempt,
    producing the same table as ``order_revision_log``.

    Returns the latest revision per group with its ``last_batch_id``, and the number of stored
    ``revisions``, which would reveal a duplicated batch.
    """
    base_dir = output_folder(spark)
    failing_sink = _FailAfterWriteLog(spark, base_dir, ORDER_SUMMARY, failing_batch)
    try:
        catch_up(
            spark,
            ORDER_SUMMARY,
            replay(data_dir, ORDER, period),
            base_dir,
            failing_sink,
        )
    except StreamingQueryException:
        if not failing_sink.has_failed:
            raise
    log_df = catch_up(spark, ORDER_SUMMARY, replay(data_dir, ORDER, period), base_dir)
    return ORDER_SUMMARY.newest(log_df).withColumnRenamed("batch_id", "last_batch_id")


def late_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: timedelta = HALF_HOUR,
) -> DataFrame:
    """Write order messages dropped by the watermark to a side table, including their payloads.

    Spark silently drops late rows. This finds them in the recorded topic using the batching and
    lateness rule of ``order_revision_log``, so the dropped orders can be audited and resent.

    Returns one row per late message: its partition and offset, batch id, order id, amount, event
    time, window end and the ``watermark`` that caused the drop.
    """
    late_df = late_messages(backlog(data_dir, ORDER).read(spark), ORDER_SUMMARY, period)
    published_df = publish_table(
        late_df, f"{output_folder(spark, out_dir)}/late_orders"
    )
    metadata_cols = ["partition_id", "msg_offset", "batch_id"]
    order_cols = ["order_id", "amount", "event_time"]
    return published_df.select(*metadata_cols, *order_cols, "window_end", "watermark")


def late_activity_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: timedelta = HALF_HOUR,
) -> DataFrame:
    """Write the streamed activity summary, then repair groups that are missing late events.

    Nightly reconciliation of the streaming results. The table is initialized as in
    ``activity_revision_log``, unless it exists in ``out_dir``, then compared with a batch recompute
    of the whole topic. Only days that differ are rewritten, and the repair is idempotent.

    Returns the repaired groups with their recomputed values, ``streamed_count`` and ``action``:
    ``inserted`` if the group was missing, otherwise ``updated``.
    """
    return _stream_and_repair(spark, ACTIVITY_SUMMARY, data_dir, out_dir, period)


def late_order_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: timedelta = HALF_HOUR,
) -> DataFrame:
    """Write the streamed order summary, then repair groups that are missing late orders.

    Like ``late_activity_repair``, but the table is initialized as in ``order_revision_log``.

    Returns the repaired groups with their recomputed values, ``streamed_count`` and the ``action``
    taken.
    """
    return _stream_and_repair(spark, ORDER_SUMMARY, data_dir, out_dir, period)


class _FailAfterWriteLog(ParquetLog):
    """A summary log that raises after writing a given batch, simulating a lost connection."""

    def __init__(
        self, spark: SparkSession, path: str, summary: Summary, failing_batch: int
    ):
        super().__init__(spark, f"{path}/{summary.table}", summary.schema)
        self._failing_batch = failing_batch
        self.has_failed = False

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        super().append(df, batch)
        if batch and batch.number == self._failing_batch:
            self.has_failed = True
            raise ConnectionError(
                f"rehearsed failure after storing batch {batch.number}"
            )


def _stop_and_resume(
    spark: SparkSession, summary: Summary, data_dir: str, stop_at: datetime
) -> DataFrame:
    base_dir = output_folder(spark)
    messages_df = backlog(data_dir, summary.kind).read(spark)
    source = RecordedTopic(f"{base_dir}/inbox", start=EARLIEST)
    is_before_stop = F.col("broker_time") < timestamp_literal(stop_at)
    for run_filter in (is_before_stop, ~is_before_stop):
        messages_df.filter(run_filter).write.parquet(source.path, "append")
        log_df = catch_up(spark, summary, source, base_dir)
    return summary.current(log_df)


def _stream_and_repair(
    spark: SparkSession,
    summary: Summary,
    data_dir: str,
    out_dir: str | None,
    period: timedelta,
) -> DataFrame:
    base_dir = output_folder(spark, out_dir)
    table = summary_table(spark, summary, f"{base_dir}/current_{summary.table}")
    if table.is_empty():
        log_df = catch_up(
            spark, summary, replay(data_dir, summary.kind, period), base_dir
        )
        table.replace(summary.current(log_df))
    return repair(
        summary, table, summary.of_messages(backlog(data_dir, summary.kind).read(spark))
    )
