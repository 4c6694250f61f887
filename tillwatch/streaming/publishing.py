"""Publish typed events to topics and archive raw topic messages to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.events import EventKind
from tillwatch.operators.messages import encode
from tillwatch.sources.base import Source
from tillwatch.sources.topics import KafkaTopic, PublishedTopic
from tillwatch.storage import Folder


def publish(
    events_df: DataFrame,
    kind: EventKind,
    topic: KafkaTopic | PublishedTopic,
    checkpoint: str | None = None,
    until_stopped: bool = False,
) -> None:
    """Publish each row of a batch or streaming DataFrame to ``topic`` as a keyless message.

    This does not shuffle. A stream requires a ``checkpoint``; restarting from it publishes only
    new rows.
    """
    if isinstance(topic, PublishedTopic):
        _check_no_mixed_writers(
            Folder(events_df.sparkSession, topic.path), events_df.isStreaming
        )
    messages_df = encode(events_df, kind)
    if not events_df.isStreaming:
        messages_df.write.save(mode="append", **topic.write_options())
        return
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint")
    _write_stream(messages_df, topic.write_options(), checkpoint, until_stopped)


def record(
    spark: SparkSession,
    topic: Source,
    path: str,
    checkpoint: str,
    until_stopped: bool = False,
) -> None:
    """Append each raw message from ``topic`` exactly once to a Parquet archive at ``path``.

    Broker retention is limited, so recomputations, audits and replays read this archive instead.
    """
    _check_no_mixed_writers(Folder(spark, path), streaming=True)
    messages_df = topic.stream(spark, f"{checkpoint}/inputs/0")
    _write_stream(
        messages_df, {"format": "parquet", "path": path}, checkpoint, until_stopped
    )


def _write_stream(
    df: DataFrame, sink_options: dict[str, str], checkpoint: str, until_stopped: bool
) -> None:
    writer = df.writeStream
    if not until_stopped:
        writer = writer.trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint, **sink_options).awaitTermination()


def _check_no_mixed_writers(folder: Folder, streaming: bool) -> None:
    """Raise if batch and streaming writes would share a directory.

    Spark reads streaming output through its ``_spark_metadata`` log and ignores any other files.
    """
    if folder.names() and folder.exists("_spark_metadata") != streaming:
        raise ValueError(f"tables and streams cannot both publish to {folder.path}")
