"""Start streaming jobs and await their termination."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import format_interval
from tillwatch.session import get_shuffle_partitions, temporary_settings
from tillwatch.sinks.base import Batch
from tillwatch.sources.base import PacedSource, Source
from tillwatch.storage import Folder, scratch_scope

# Retain state for the last three batches and run state store maintenance every five minutes.
STATE_MAINTENANCE_SETTINGS = {
    "spark.sql.streaming.minBatchesToRetain": "3",
    "spark.sql.streaming.stateStore.maintenanceInterval": "300s",
}

_BATCH_SETTINGS = {
    # 1 MB of compressed messages is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # A batch is cached only during its write, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# State per user, session or order outgrows the heap; use RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint file manager spawns several shell commands per file commit.
_DISK_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

_POLL_SECONDS = 0.5
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Applies ``transform`` to the streaming ``sources`` and passes each micro-batch to ``write``.

    An error in ``write`` stops the job before the batch is committed to the checkpoint. The batch
    is replayed on restart, so ``write`` must be idempotent. ``settings`` holds per-job Spark config
    overrides, and ``interval`` is the trigger interval for a long-running job. ``few_groups``
    reduces the number of state partitions, since each one commits on every batch.
    """

    sources: Sequence[Source]
    transform: Callable[..., DataFrame]
    write: Callable[[DataFrame, Batch], None]
    checkpoint: str
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    interval: timedelta | None = None
    few_groups: bool = False

    def run(self, spark: SparkSession, until_stopped: bool = False) -> None:
        """Process all available data and return, or keep running if ``until_stopped`` is set."""
        run_jobs(spark, [self], until_stopped)

    def start(self, spark: SparkSession, until_stopped: bool = True) -> StreamingQuery:
        streams = [
            source.stream(spark, f"{self.checkpoint}/inputs/{index}")
            for index, source in enumerate(self.sources)
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .queryName(self.checkpoint)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        if not until_stopped and not self.paced_sources:
            writer = writer.trigger(availableNow=True)
        elif self.interval is not None:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        # A query copies the session config at startup, permanently fixing its shuffle partitions.
        num_partitions = (
            math.isqrt(get_shuffle_partitions(spark))
            if self.few_groups
            else get_shuffle_partitions(spark)
        )
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            **STATE_MAINTENANCE_SETTINGS,
            **_BATCH_SETTINGS,
        }
        if Folder(spark, self.checkpoint).is_on_disk():
            settings |= _DISK_CHECKPOINT_SETTINGS
        with _query_start_lock, temporary_settings(
            spark, {**settings, **self.settings}
        ):
            return writer.start()

    @property
    def paced_sources(self) -> list[PacedSource]:
        return [source for source in self.sources if isinstance(source, PacedSource)]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.write(batch_df, Batch(stream_id, batch_id))
        for source in self.paced_sources:
            source.batch_written(batch_id)


@dataclass(frozen=True)
class LiveTable:
    """Pairs a streaming job with a ``read`` function for the table it maintains."""

    job: StreamJob
    read: Callable[[], DataFrame]

    def catch_up(self, spark: SparkSession) -> DataFrame:
        """Process all available data and return the updated result."""
        self.job.run(spark)
        return self.read()


def run_jobs(
    spark: SparkSession, jobs: Sequence[StreamJob], until_stopped: bool = False
) -> None:
    """Run jobs concurrently. If one fails, stop the others and raise its error."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(spark, until_stopped))
        for job, query in zip(jobs, queries):
            if job.paced_sources and not until_stopped:
                query.processAllAvailable()
                query.stop()
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
