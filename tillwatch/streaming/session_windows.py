"""Streaming session windows that capture the late messages dropped by the watermark."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import format_interval
from tillwatch.sinks.base import AppendTable, Batch
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import Transform
from tillwatch.sources.base import Source
from tillwatch.sources.tables import MESSAGE_SCHEMA
from tillwatch.storage import Folder, cached
from tillwatch.streaming.delivery import AppendWriter
from tillwatch.streaming.jobs import LARGE_STATE_SETTINGS, StreamJob

# Merge sessions locally before the shuffle so a skewed session (e.g. a crawler's) does not send
# all of its events to one task.
_SETTINGS = {
    **LARGE_STATE_SETTINGS,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The initial watermark is the Unix epoch, so pre-1970 events would be dropped even on the first
# run. Offset event times by exactly 2,000 years to avoid this; only progress reports expose it.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def late_message_table(spark: SparkSession, path: str) -> ParquetLog:
    """Return the table of late messages, including payloads, for the job at ``path``."""
    return ParquetLog(
        spark, f"{path}/late_messages", f"{MESSAGE_SCHEMA}, event_time timestamp_ntz"
    )


@dataclass(frozen=True)
class SessionWindows:
    """Sessionizes the events decoded by ``events``, using ``keys`` and an inactivity ``gap``.

    A window closes once the maximum event time is ``delay`` past its end plus ``shift``.
    """

    events: Transform
    keys: Sequence[str]
    gap: timedelta
    delay: timedelta
    shift: timedelta = timedelta()

    def job(
        self,
        spark: SparkSession,
        source: Source,
        aggregate: Callable[[GroupedData], DataFrame],
        table: AppendTable,
        path: str,
    ) -> StreamJob:
        """Build a job that appends closed-window aggregates to ``table`` and logs late messages."""
        checkpoint = Folder(spark, f"{path}/checkpoint")

        def union_sessions_and_messages(messages: DataFrame) -> DataFrame:
            sessions = aggregate(self._grouped(self.events(messages))).drop(
                "session_window"
            )
            raw_messages = messages.select(F.struct("*").alias("message"))
            return sessions.unionByName(raw_messages, allowMissingColumns=True)

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            watermark = _read_late_event_watermark(checkpoint, batch.number)
            if watermark is None:
                AppendWriter(table)(batch_df.filter(F.isnull("message")), batch)
                return
            with cached(batch_df):
                AppendWriter(table)(batch_df.filter(F.isnull("message")), batch)
                messages = batch_df.filter(F.isnotnull("message")).select("message.*")
                AppendWriter(late_message_table(spark, path))(
                    self._dropped(messages, watermark), batch
                )

        transform = union_sessions_and_messages
        return StreamJob(
            [source], transform, write_batch, checkpoint.path, settings=_SETTINGS
        )

    def _grouped(self, events: DataFrame) -> GroupedData:
        offset_events = events.withColumn("clock", _clock())
        watermarked = offset_events.withWatermark("clock", format_interval(self.delay))
        watermark_metadata = watermarked.schema["clock"].metadata
        shifted_time = (F.col("clock") + self.shift).alias(
            "clock", metadata=watermark_metadata
        )
        window = F.session_window("clock", format_interval(self.gap))
        return watermarked.select(*events.columns, shifted_time).groupBy(
            *self.keys, window
        )

    def _dropped(self, messages: DataFrame, watermark: Column) -> DataFrame:
        """Return the messages in a micro-batch that Spark dropped as late.

        Spark merges each input partition's events into windows and drops windows ending at or
        before the watermark. An event behind the watermark is therefore counted only if no period
        of inactivity between it and the watermark exceeds the gap. Each group evaluated here is
        bounded by the size of one input partition.
        """
        events = self.events(messages.withColumn("task", F.spark_partition_id()))
        offset_events = events.withColumn("clock", _clock() + self.shift)
        late_candidates = offset_events.filter(F.col("clock") <= watermark)
        latest_first = Window.partitionBy("task", *self.keys).orderBy(F.desc("clock"))
        window_end = F.col("clock") + self.gap
        next_event_time = F.lag("clock").over(latest_first)
        ends_window = F.coalesce(next_event_time > window_end, window_end <= watermark)
        flagged_events = late_candidates.withColumn("ends_window", ends_window)
        is_late = F.max("ends_window").over(latest_first)
        return flagged_events.withColumn("is_late", is_late).filter("is_late")


def _clock() -> Column:
    return F.col("event_time").cast("timestamp") + _EVENT_TIME_OFFSET


def _read_late_event_watermark(checkpoint: Folder, batch_id: int) -> Column | None:
    """Read the late-event cutoff, which is the previous batch's watermark, from the offset log."""
    if batch_id == 0:
        return None
    _version, header, *_ = checkpoint.read_text(f"offsets/{batch_id - 1}").splitlines()
    watermark_ms = json.loads(header)["batchWatermarkMs"]
    return F.timestamp_millis(F.lit(watermark_ms)) if watermark_ms else None
