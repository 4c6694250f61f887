"""Replay a recorded topic with its original micro-batch boundaries."""

from __future__ import annotations

from collections import deque
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import EventKind
from tillwatch.functions.times import period_number
from tillwatch.sources.base import PacedSource
from tillwatch.sources.tables import MESSAGE_SCHEMA, stream_files
from tillwatch.sources.topics import (
    POSITION_SCHEMA,
    RecordedTopic,
    backlog,
    filter_after_offsets,
)
from tillwatch.storage import Folder, OwnedFolder

# A restart replays at most the last batch, so the messages of earlier ones are not read again.
_RETAINED_BATCHES = 3


class ReplaySource(PacedSource):
    """Streams a ``topic`` as one batch per non-empty, clock-aligned ``period`` of broker time.

    Which rows a watermark drops depends on batch boundaries, so reproducing a run exactly requires
    the same boundaries. Each start stages the messages after the last staged offsets, partitioning
    them by period inside the job's checkpoint in a single pass with no shuffle. The folders are
    then moved into the watched inbox one at a time, between batches, so the stream never sees a
    partial move. A run deletes the folders it staged once their batches are complete.
    """

    def __init__(self, topic: RecordedTopic, period: timedelta):
        self._topic = topic
        self._period = period
        self._inbox: Folder | None = None
        self._waiting: deque[tuple[Folder, int]] = deque()
        self._released: deque[Folder] = deque()

    def stream(self, spark: SparkSession, metadata_dir: str) -> DataFrame:
        metadata = Folder(spark, metadata_dir)
        names = [
            metadata.read_text(f"stage={stage_id}")
            for stage_id in metadata.numbers("stage")
        ]
        stages = [Folder(spark, metadata / name) for name in names]
        if new_stage := self._stage(spark, metadata, stages[-1] if stages else None):
            metadata.write_text(f"stage={len(stages)}", new_stage.name)
            stages.append(new_stage)
        self._waiting = deque(
            (stage, period)
            for stage in stages
            for period in stage.numbers("period", "waiting")
        )
        self._inbox = Folder(spark, metadata / "inbox")
        self.batch_written(max(self._inbox.numbers("after"), default=-1))
        return stream_files(spark, self._inbox.path, MESSAGE_SCHEMA)

    def batch_written(self, batch_id: int) -> None:
        batch_dir = f"after={batch_id}"
        self._inbox.make(batch_dir)
        if not self._waiting or self._inbox.names(batch_dir):
            return
        stage, period = self._waiting.popleft()
        released = stage.move_out(
            f"waiting/period={period}", self._inbox / f"{batch_dir}/messages"
        )
        if isinstance(released, OwnedFolder):
            self._released.append(released)
        if len(self._released) > _RETAINED_BATCHES:
            self._released.popleft().remove()

    def _stage(
        self, spark: SparkSession, metadata: Folder, last_stage: Folder | None
    ) -> OwnedFolder | None:
        """Stage the messages after ``last_stage`` and save the latest offset per partition."""
        messages_df = self._topic.read(spark)
        offset_dfs = []
        if last_stage:
            offset_dfs.append(
                spark.read.schema(POSITION_SCHEMA).parquet(last_stage / "offsets")
            )
            messages_df = filter_after_offsets(messages_df, offset_dfs[0])
        stage = OwnedFolder(spark, metadata.path, "replay")
        bucketed_df = messages_df.withColumn(
            "period", period_number("broker_time", self._period)
        )
        bucketed_df.write.parquet(stage / "waiting", partitionBy="period")
        if not stage.names("waiting"):
            stage.remove()
            return None
        staged_df = spark.read.schema(MESSAGE_SCHEMA).parquet(stage / "waiting")
        offsets_df = reduce(
            DataFrame.union, offset_dfs, staged_df.select("partition_id", "msg_offset")
        )
        max_offsets_df = offsets_df.groupBy("partition_id").agg(
            F.max("msg_offset").alias("last_skipped")
        )
        max_offsets_df.write.parquet(stage / "offsets")
        return stage


def replay(data_dir: str, kind: EventKind, period: timedelta) -> ReplaySource:
    """Return a source that replays the full recorded ``kind`` topic, one batch per ``period``."""
    return ReplaySource(backlog(data_dir, kind), period)
