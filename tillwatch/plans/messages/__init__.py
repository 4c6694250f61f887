"""Decoding, validating, landing and publishing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ACTIVITY, ORDER, VIEW, EventKind
from tillwatch.operators.messages import decode
from tillwatch.sources.tables import TableStream, read_table
from tillwatch.sources.topics import PublishedTopic, backlog
from tillwatch.storage import output_folder
from tillwatch.streaming.intake import build_landing_router, validation
from tillwatch.streaming.publishing import publish

_OFFSET_COLUMNS = ("partition_id", "msg_offset")


def orders_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every order message into a typed row, with nulls for unparseable fields.

    All jobs read the topic through this decoder, so start here when a metric looks wrong. Ids and
    names become strings regardless of their JSON type. ``amount`` must be a JSON number. Timestamps
    are ISO-8601 strings (UTC unless they have an offset) or integer epoch seconds.

    Returns one row per partition and offset. An invalid field becomes null without affecting the
    others. If the payload is not a JSON object, all fields are null.
    """
    return _decode_backlog(spark, data_dir, ORDER)


def activity_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every activity message into a typed row, with nulls for unparseable fields.

    Uses the same rules as ``orders_decoded``. Strings are not trimmed or normalized.

    Returns one row per partition and offset, with the six string fields and ``event_time``.
    """
    return _decode_backlog(spark, data_dir, ACTIVITY)


def views_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every product view message into a typed row, with nulls for unparseable fields.

    Uses the same rules as ``orders_decoded``.

    Returns one row per partition and offset, with the six string fields and ``event_time``.
    """
    return _decode_backlog(spark, data_dir, VIEW)


def order_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the order stream and list the quarantined messages with their first failed check.

    Valid orders go to a typed table for downstream consumers. Invalid ones keep their payload in a
    quarantine table so they can be fixed and resent. A message must be a JSON object with a
    parseable timestamp, three ids, an amount from 5 to 500, a known category and a known payment
    method, checked in that order. Writes to both tables are idempotent when a batch is replayed.

    Returns each quarantined message's partition, offset, ``reason`` and size in bytes.
    """
    rejected = _run_quarantine(spark, data_dir, out_dir, ORDER)
    payload_size = F.octet_length("payload").cast("bigint")
    return rejected.select(
        *_OFFSET_COLUMNS, "reason", payload_size.alias("payload_bytes")
    )


def activity_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the activity stream and list the quarantined messages with all failed fields.

    Messages are routed as in ``order_quarantine``. The three ids and the location must be
    non-empty, step and device must be known values, and the timestamp must be parseable. All
    failures are reported so that a producer can fix them at once.

    Returns each quarantined message's partition, offset and comma-separated ``failed_fields``.
    """
    return _run_quarantine(spark, data_dir, out_dir, ACTIVITY).select(
        *_OFFSET_COLUMNS, "failed_fields"
    )


def view_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the product view stream and list the quarantined messages with all failed fields.

    Messages are routed as in ``order_quarantine``. A view needs its three ids, a known category and
    device and a parseable timestamp. The referrer is not validated, since direct visits have none.

    Returns each quarantined message's partition, offset and comma-separated ``failed_fields``.
    """
    return _run_quarantine(spark, data_dir, out_dir, VIEW).select(
        *_OFFSET_COLUMNS, "failed_fields"
    )


def activity_landing_local_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = "Asia/Kolkata",
) -> DataFrame:
    """Land activity with local timestamps by UTC date and hour, and count the events per hour.

    Activity timestamps have no UTC offset, so events from a producer in ``time_zone`` would land in
    the wrong hour. They are converted on ingestion; timestamps with an offset and epoch seconds are
    unaffected. Messages without a parseable timestamp go to a separate directory, and no message is
    dropped as late.

    Returns one row per stored hour, with its events, distinct sessions and first and last event.
    """
    output_path = f"{output_folder(spark, out_dir)}/activity_landing"
    router = build_landing_router(spark, ACTIVITY, output_path)
    router.job(backlog(data_dir, ACTIVITY), f"{output_path}/checkpoint", time_zone).run(
        spark
    )
    by_hour = router.accepted.read().groupBy("event_date", "event_hour")
    return by_hour.agg(
        F.count("*").alias("event_count"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def publish_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived orders as messages for replay, and read them back.

    Use it to backfill a new or rebuilt consumer. Every row becomes one keyless message with integer
    ids and a microsecond-precision timestamp with a UTC offset. Null fields and amounts that JSON
    cannot represent are omitted. The order job can read the output directory as its topic.

    Returns each ``message`` with its decoded fields, which match the source row.
    """
    return _publish_and_decode(spark, data_dir, out_dir, ORDER)


def publish_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived activity as a stream of messages for replay, and read them back.

    Like ``publish_orders``, but timestamps have no UTC offset, following this topic's convention.
    The archive is read as a checkpointed stream, so a rerun with the same ``out_dir`` publishes
    only new files.

    Returns each ``message`` with its decoded fields, which match the source row.
    """
    return _publish_and_decode(spark, data_dir, out_dir, ACTIVITY, as_stream=True)


def publish_product_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived product views as messages for replay, and read them back.

    Like ``publish_orders``, in the format of the product view topic.

    Returns each ``message`` with its decoded fields, which match the source row.
    """
    return _publish_and_decode(spark, data_dir, out_dir, VIEW)


def _decode_backlog(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    return decode(backlog(data_dir, kind).read(spark), kind).select(
        *_OFFSET_COLUMNS, *kind.columns
    )


def _run_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: EventKind
) -> DataFrame:
    path = f"{output_folder(spark, out_dir)}/{kind.name}_validation"
    return validation(spark, backlog(data_dir, kind), path, kind).catch_up(spark)


def _publish_and_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: EventKind,
    as_stream: bool = False,
) -> DataFrame:
    table_name = f"{kind.name}_events"
    if as_stream:
        events = TableStream(data_dir, table_name).stream(spark)
    else:
        events = read_table(spark, data_dir, table_name)
    output_path = output_folder(spark, out_dir)
    topic = PublishedTopic(f"{output_path}/{kind.topic}")
    publish(events, kind, topic, checkpoint=f"{output_path}/checkpoints/{kind.topic}")
    message = F.col("payload").cast("string").alias("message")
    return decode(topic.read(spark), kind).select(message, *kind.columns)
