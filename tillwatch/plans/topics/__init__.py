"""Health and data quality reports for the recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import topics
from tillwatch.events import ACTIVITY, KINDS, ORDER, EventKind
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import backlog


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, skew and offset gaps for each partition of the three topics.

    Partition skew slows consumers down, and offset gaps may indicate lost messages.

    Returns one row per topic and partition: message count, share of the topic, offset range,
    missing offset count, longest gap, total bytes and empty message count.
    """
    messages_by_kind = {
        kind: read_table(spark, data_dir, f"{kind.name}_messages") for kind in KINDS
    }
    return topics.compute_partition_health(messages_by_kind)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, including undeclared ones.

    Decoding silently ignores a renamed field and nulls a quoted amount. This detects such schema
    drift in the order and activity topics and shows when it occurred.

    Returns one row per topic, top-level field and JSON type, with its message count, first and last
    seen times, and whether the field name is ``in_schema``.
    """
    return topics.detect_schema_drift(
        _read_recorded_topics(spark, data_dir, ORDER, ACTIVITY)
    )


def repeated_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of duplicate deliveries, and whether their payloads conflict.

    The summaries do not deduplicate. This measures the overcount, and how long a consumer would
    need to retain ids to catch every duplicate.

    Returns one row per topic and hour of first arrival: counts of distinct ids (``events``),
    messages, duplicated ids and ids with conflicting payloads, and the longest interval between
    an id's first and last message.
    """
    return topics.count_duplicate_deliveries(
        _read_recorded_topics(spark, data_dir, *KINDS)
    )


def window_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of five-minute windows at several delays after the window ends.

    The latest windows on a live chart are undercounted because late events are still in flight.
    Use this to decide how many of them to mark as provisional.

    Returns one row per topic and ``wait_minutes`` after the window end: the window count, the
    number complete by then, and the share of all messages that had arrived.
    """
    return topics.compute_window_completeness(
        _read_recorded_topics(spark, data_dir, *KINDS)
    )


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each candidate watermark delay would drop, for tuning the jobs.

    A longer delay drops fewer messages but keeps more state and closes windows later. The order and
    activity topics are simulated with one micro-batch per minute.

    Returns, per topic and delay of 0, 2, 10, 30 and 60 minutes, the count of messages with a
    parseable timestamp and the number and share of them that would be dropped.
    """
    return topics.simulate_watermark_drops(
        _read_recorded_topics(spark, data_dir, ORDER, ACTIVITY)
    )


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of event-to-broker latency per topic and hour.

    Rising tail latency is an early sign of producer problems. Negative and extreme latencies come
    from clock skew and are not filtered out.

    Returns one row per topic and arrival hour with the message count, the approximate 50th, 95th
    and 99th percentiles in seconds, and the exact maximum.
    """
    return topics.compute_ingest_latency(_read_recorded_topics(spark, data_dir, *KINDS))


def _read_recorded_topics(
    spark: SparkSession, data_dir: str, *kinds: EventKind
) -> topics.Topics:
    return {kind: backlog(data_dir, kind).read(spark) for kind in kinds}
