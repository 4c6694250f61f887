"""Kafka and file-backed topics of JSON messages.

All topics stream the columns ``partition_id``, ``msg_offset``, ``broker_time`` and ``payload``,
so a job runs unchanged against Kafka, a recorded topic or a folder of published events.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import EventKind
from tillwatch.functions.times import timestamp_literal
from tillwatch.session import configure, get_shuffle_partitions
from tillwatch.sources.base import Source
from tillwatch.sources.tables import MESSAGE_SCHEMA, stream_files, table_path
from tillwatch.storage import Folder, OwnedFolder, create_literal_df

EARLIEST = "earliest"
LATEST = "latest"

# Where a job without a checkpoint starts: EARLIEST, LATEST or a starting offset per partition.
StartingOffsets = str | Mapping[int, int]

POSITION_SCHEMA = "partition_id bigint, last_skipped bigint"


def filter_after_offsets(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Keep messages after their partition's offset. Partitions with no offset are kept in full."""
    return (
        messages_df.join(offsets_df, "partition_id", "left")
        .filter(
            F.isnull("last_skipped") | (F.col("msg_offset") > F.col("last_skipped"))
        )
        .drop("last_skipped")
    )


def _validate_starting_offsets(start: StartingOffsets) -> None:
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise ValueError(
            f"start must be {EARLIEST!r}, {LATEST!r} or offsets, not {start!r}"
        )


@dataclass(frozen=True)
class KafkaTopic(Source):
    """A Kafka topic. ``options``, e.g. security or rate limits, are passed to Spark's connector."""

    brokers: str
    name: str
    start: StartingOffsets = LATEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        _validate_starting_offsets(self.start)

    def read_options(self) -> dict[str, str]:
        start = self.start
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else json.dumps({self.name: start})
            ),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        destination = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        return {"format": "kafka", **destination, **self.options}

    def stream(self, spark: SparkSession, metadata_dir: str) -> DataFrame:
        # Without minPartitions, each Kafka partition is read by a single task regardless of skew.
        options = {
            "minPartitions": str(get_shuffle_partitions(spark)),
            **self.read_options(),
        }
        return self.as_messages(
            configure(spark).readStream.load(format="kafka", **options)
        )

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class _FolderTopic(Source):
    """A Parquet-backed topic with Kafka-style starting offsets.

    The offsets are resolved when a job first starts and saved in its checkpoint, which then takes
    precedence over ``start``. With ``started_at``, LATEST means the end of the topic at that time
    instead of now. Partitions with no saved offset are read from the beginning.
    """

    path: str
    start: StartingOffsets = LATEST
    started_at: datetime | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        _validate_starting_offsets(self.start)

    @property
    @abstractmethod
    def _file_schema(self) -> str: ...

    @abstractmethod
    def _as_messages(self, raw_df: DataFrame) -> DataFrame: ...

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages currently in the topic."""
        reader = configure(spark).read.schema(self._file_schema)
        return self._as_messages(reader.parquet(self.path, recursiveFileLookup=True))

    def stream(self, spark: SparkSession, metadata_dir: str) -> DataFrame:
        raw_df = stream_files(spark, self.path, self._file_schema, self.files_per_batch)
        messages_df = self._as_messages(raw_df)
        offsets_df = self._skipped_offsets(spark, Folder(spark, metadata_dir))
        return (
            messages_df
            if offsets_df is None
            else filter_after_offsets(messages_df, offsets_df)
        )

    def _skipped_offsets(
        self, spark: SparkSession, metadata: Folder
    ) -> DataFrame | None:
        if not metadata.exists("start.json"):
            offsets_path = None
            if self.start != EARLIEST:
                offsets_path = (
                    f"{OwnedFolder(spark, metadata.path, 'start').name}/offsets"
                )
                self._resolve_start(spark).write.parquet(metadata / offsets_path)
            metadata.write_text("start.json", json.dumps({"skipped": offsets_path}))
        offsets_path = json.loads(metadata.read_text("start.json"))["skipped"]
        return (
            spark.read.schema(POSITION_SCHEMA).parquet(metadata / offsets_path)
            if offsets_path
            else None
        )

    def _resolve_start(self, spark: SparkSession) -> DataFrame:
        if self.start != LATEST:
            offsets = [
                (int(partition), offset - 1) for partition, offset in self.start.items()
            ]
            return create_literal_df(spark, POSITION_SCHEMA, *offsets)
        backlog_df = self.read(spark)
        if self.started_at is not None:
            backlog_df = backlog_df.filter(
                F.col("broker_time") < timestamp_literal(self.started_at)
            )
        return backlog_df.groupBy("partition_id").agg(
            F.max("msg_offset").alias("last_skipped")
        )


class RecordedTopic(_FolderTopic):
    """A topic recorded to files that preserve each message's partition, offset and broker time."""

    _file_schema = MESSAGE_SCHEMA

    def _as_messages(self, raw_df: DataFrame) -> DataFrame:
        return raw_df


class PublishedTopic(_FolderTopic):
    """A folder of published events. Each file is a partition, with row indexes as offsets."""

    _file_schema = "value binary"

    def stream(self, spark: SparkSession, metadata_dir: str) -> DataFrame:
        # A job may start before anything has been published.
        Folder(spark, self.path).make()
        return super().stream(spark, metadata_dir)

    def _as_messages(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.xxhash64("_metadata.file_name").alias("partition_id"),
            F.col("_metadata.row_index").alias("msg_offset"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("broker_time"),
            F.col("value").alias("payload"),
        )

    def write_options(self) -> dict[str, str]:
        return {"format": "parquet", "path": self.path}


def backlog(
    data_dir: str, kind: EventKind, start: StartingOffsets = EARLIEST
) -> RecordedTopic:
    """Return the recorded ``kind`` topic as a single-batch source, so no message is late."""
    return RecordedTopic(table_path(data_dir, f"{kind.name}_messages"), start)
