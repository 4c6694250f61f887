"""Health of recorded topics: skew, offset gaps, schema drift, duplicates, latency and late data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.events import WINDOW, EventKind
from tillwatch.functions.aggregates import total
from tillwatch.functions.ordering import nulls_last, all_not_null
from tillwatch.functions.sketches import percentiles, quantile_sketch
from tillwatch.functions.times import (
    HOUR,
    MINUTE,
    period_end,
    period_number,
    period_start,
    seconds_between,
)
from tillwatch.functions.words import bit_mask, longest_inner_gap, word_index
from tillwatch.operators.messages import (
    decode,
    decode_timestamped_events,
    explode_top_level_fields,
)
from tillwatch.operators.skew import sketch_salt
from tillwatch.operators.summaries import Summary
from tillwatch.operators.timeline import Timeline
from tillwatch.storage import materialize

Topics = Mapping[EventKind, DataFrame]


def compute_partition_health(topics: Topics) -> DataFrame:
    """Compute volume, topic share and missing offsets for every partition of ``topics``.

    Offsets are packed into 64-bit bitmap words before the shuffle, and gaps are detected both
    within and between words.
    """
    messages = _union_topics(topics, lambda df, _: df)
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0))
    keys = ["topic", "partition_id"]
    word_stats = materialize(
        messages.groupBy(*keys, word_index("msg_offset").alias("word")).agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            longest_inner_gap(F.bit_or(bit_mask("msg_offset"))).alias("inner_hole"),
            F.sum(payload_size).alias("payload_bytes"),
            F.count_if(payload_size == 0).alias("empty_messages"),
        )
    )
    with_previous = Timeline.profile(word_stats, keys, "word").preceding(
        word_stats, F.col("last_offset"), "before"
    )
    count = F.sum("messages")
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    offset_gap = F.greatest("inner_hole", F.col("first_offset") - F.col("before") - 1)
    metrics = {
        "first_offset": first_offset,
        "last_offset": last_offset,
        "missing_offsets": last_offset - first_offset + 1 - count,
        "longest_hole": F.max(offset_gap),
        "payload_bytes": F.sum("payload_bytes"),
        "empty_messages": F.sum("empty_messages"),
    }
    partition_stats = with_previous.groupBy(keys).agg(
        count.alias("messages"), *[value.alias(name) for name, value in metrics.items()]
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *keys, "messages", share.alias("topic_share"), *metrics
    )


def detect_schema_drift(topics: Topics) -> DataFrame:
    """List the observed top-level fields and JSON types, and whether each field is declared."""

    def profile_fields(messages: DataFrame, kind: EventKind) -> DataFrame:
        return (
            explode_top_level_fields(messages)
            .groupBy("field_name", "json_type")
            .agg(
                F.count("*").alias("messages"),
                F.min("broker_time").alias("first_seen"),
                F.max("broker_time").alias("last_seen"),
            )
            .withColumn("in_schema", F.col("field_name").isin(*kind.wire_fields))
        )

    return _union_topics(topics, profile_fields)


def count_duplicate_deliveries(topics: Topics) -> DataFrame:
    """Count duplicate and conflicting event IDs per topic and hour of first arrival.

    An ID is conflicting if its messages differ in a decoded field. Only a 64-bit hash of those
    fields is shuffled, and duplicates of an ID are combined map-side first.
    """

    def hash_messages(messages: DataFrame, kind: EventKind) -> DataFrame:
        id_col, *content_cols = kind.columns
        digest = F.xxhash64(nulls_last(*content_cols)).alias("digest")
        events_with_id = decode(messages, kind).filter(all_not_null(id_col))
        return events_with_id.select(F.col(id_col).alias("id"), "broker_time", digest)

    first_seen = F.min("broker_time")
    last_seen = F.max("broker_time")
    by_id = _union_topics(topics, hash_messages).groupBy("topic", "id")
    events = by_id.agg(
        period_start(first_seen, HOUR).alias("hour_start"),
        F.count("*").alias("messages"),
        (F.min("digest") != F.max("digest")).alias("conflicts"),
        seconds_between(first_seen, last_seen).alias("seconds"),
    )
    return events.groupBy("topic", "hour_start").agg(
        F.count("*").alias("events"),
        F.sum("messages").alias("messages"),
        F.count_if(F.col("messages") > 1).alias("repeated_events"),
        F.count_if("conflicts").alias("conflicting_events"),
        F.max("seconds").alias("longest_repeat_seconds"),
    )


def compute_window_completeness(
    topics: Topics,
    wait_minutes: Sequence[int] = (0, 1, 2, 5, 10, 30, 60),
    window: timedelta = WINDOW,
) -> DataFrame:
    """Report complete windows and the share of messages received for each wait after window end."""
    events = _union_topics(
        topics, lambda messages, kind: decode_timestamped_events(messages, kind, [])
    )
    lag = seconds_between("window_end", "broker_time")
    windows = (
        events.withColumn("window_end", period_end("event_time", window))
        .groupBy("topic", "window_end")
        .agg(
            F.count("*").alias("messages"),
            F.array(*[F.count_if(lag <= 60 * wait) for wait in wait_minutes]).alias(
                "arrivals"
            ),
        )
    )
    arrivals_by_wait = F.explode(
        F.map_from_arrays(F.lit(list(wait_minutes)), "arrivals")
    )
    return (
        windows.select(
            "topic", "messages", arrivals_by_wait.alias("wait_minutes", "arrived")
        )
        .groupBy("topic", "wait_minutes")
        .agg(
            F.count("*").alias("windows"),
            F.count_if(F.col("arrived") == F.col("messages")).alias("complete_windows"),
            F.sum("messages").alias("timed_messages"),
            (F.sum("arrived") / F.sum("messages")).alias("arrived_share"),
        )
    )


def compute_ingest_latency(topics: Topics) -> DataFrame:
    """Estimate percentiles of event-to-broker latency in seconds, per topic and hour."""
    latency = seconds_between("event_time", "broker_time")
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    events = _union_topics(
        topics, lambda messages, kind: decode_timestamped_events(messages, kind, [])
    )
    hour = period_start("broker_time", HOUR).alias("hour_start")
    partial_sketches = events.groupBy("topic", hour, sketch_salt(events)).agg(
        F.count("*").alias("rows"),
        quantile_sketch(latency).alias("delays"),
        F.max(latency).alias("most"),
    )
    return partial_sketches.groupBy("topic", "hour_start").agg(
        F.sum("rows").alias("messages"),
        *percentiles("delays", quantiles),
        F.max("most").alias("max_seconds"),
    )


def simulate_watermark_drops(
    topics: Topics,
    delay_minutes: Sequence[int] = (0, 2, 10, 30, 60),
    trigger_interval: timedelta = MINUTE,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Count the messages each watermark delay would drop at one batch per ``trigger_interval``."""
    decoded = _union_topics(
        topics, lambda messages, kind: decode(messages, kind, fields=[])
    )
    arrivals = materialize(
        decoded.groupBy(
            "topic",
            period_number("broker_time", trigger_interval).alias("period"),
            period_end("event_time", window).alias("window_end"),
        ).agg(
            F.count("event_time").alias("timed"),
            F.max("event_time").alias("event_time"),
        )
    )
    with_watermarks = arrivals.join(
        _compute_batch_watermarks(arrivals, "topic"), ["topic", "period"]
    )
    topic_names = F.explode(F.lit([kind.name for kind in topics])).alias("topic")
    all_topics = arrivals.sparkSession.range(1).select(topic_names)

    def build_drop_metrics(minutes: int) -> Column:
        is_dropped = F.col("window_end") <= F.col("clock") - minutes * MINUTE
        dropped_count = total(F.when(is_dropped, F.col("timed")))
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            total("timed").alias("timed_messages"),
            dropped_count.alias("lost_messages"),
            F.try_divide(dropped_count, total("timed")).alias("lost_share"),
        )

    return (
        with_watermarks.unionByName(all_topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(F.array(*map(build_drop_metrics, delay_minutes)).alias("outcomes"))
        .select("topic", F.inline("outcomes"))
    )


def late_messages(
    messages: DataFrame, summary: Summary, trigger_interval: timedelta
) -> DataFrame:
    """Return the decoded messages a summary's job drops at one batch per ``trigger_interval``.

    Each row includes its ``batch_id``, its ``window_end`` and the ``watermark`` that made it late.
    """
    arrivals = messages.withColumn(
        "period", period_number("broker_time", trigger_interval)
    )
    batch_watermarks = _compute_batch_watermarks(
        decode(arrivals, summary.kind, [], summary.zone)
    )
    return (
        decode(arrivals, summary.kind, zone=summary.zone)
        .join(materialize(batch_watermarks), "period")
        .withColumn("window_end", period_end("event_time", summary.window))
        .withColumn("watermark", F.col("clock") - summary.delay)
        .filter(F.col("window_end") <= F.col("watermark"))
        .drop("period", "clock", "is_object")
    )


def _compute_batch_watermarks(arrivals: DataFrame, *keys: str) -> DataFrame:
    """Assign each period a batch ID and a ``clock``, its late-event watermark at zero delay.

    A batch's maximum event time sets the next batch's watermark, and Spark filters late rows by the
    previous batch's watermark, so ``clock`` lags by two batches. The window has one row per batch.
    """
    batch_window = Window.partitionBy(*keys).orderBy("period")
    periods = arrivals.groupBy(*keys, "period").agg(
        F.max("event_time").alias("greatest")
    )
    return periods.select(
        *keys,
        "period",
        (F.row_number().over(batch_window) - 1).cast("bigint").alias("batch_id"),
        F.max("greatest")
        .over(batch_window.rowsBetween(Window.unboundedPreceding, -2))
        .alias("clock"),
    )


def _union_topics(
    topics: Topics, transform: Callable[[DataFrame, EventKind], DataFrame]
) -> DataFrame:
    topic_dfs = [
        transform(messages, kind).select(F.lit(kind.name).alias("topic"), "*")
        for kind, messages in topics.items()
    ]
    return reduce(DataFrame.unionByName, topic_dfs)
