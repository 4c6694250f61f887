"""Streaming summary jobs, run one micro-batch at a time with synthetic messages."""

from __future__ import annotations

import json
import threading
import time
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import FakeTopic, assert_same_rows, at, create_df, payload
from tillwatch.events import ORDER
from tillwatch.maintenance import compact
from tillwatch.operators.summaries import ACTIVITY_SUMMARY, ORDER_SUMMARY
from tillwatch.sinks.files import ParquetLog
from tillwatch.sources.topics import (
    EARLIEST,
    LATEST,
    KafkaTopic,
    PublishedTopic,
    RecordedTopic,
)
from tillwatch.storage import Folder
from tillwatch.streaming.progress import ProgressLogger
from tillwatch.streaming.publishing import publish
from tillwatch.streaming.summaries import (
    LiveSummaries,
    catch_up,
    summary_job,
    summary_log,
)


def order(time_str, amount=1):
    return payload(at(time_str), category="Books", payment_method="card", amount=amount)


def totals(log):
    return ORDER_SUMMARY.current(log).select(
        "window_start", "total_revenue", "order_count"
    )


def test_lateness_is_determined_by_window_end(spark, inbox, out):
    inbox.send(order("00:01", 10), order("00:02", 20), order("00:15"))
    catch_up(spark, ORDER_SUMMARY, inbox.source, out)
    inbox.send(order("00:04:59.999999", 1000), order("00:05", 7))

    log = catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    expected = [(at("00:00"), 30.0, 2), (at("00:05"), 7.0, 1), (at("00:15"), 1.0, 1)]
    assert_same_rows(totals(log), expected)


def test_log_stores_running_totals_and_rerun_is_idempotent(spark, inbox, out, tmp_path):
    inbox.send(order("00:01", 10))
    catch_up(spark, ORDER_SUMMARY, inbox.source, out)
    inbox.send(order("00:02", 5))
    catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    log = catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    assert_same_rows(log.select("batch_id", "total_revenue"), [(0, 10.0), (2, 15.0)])
    partitions = {path.name for path in tmp_path.rglob("batch_id=*")}
    assert partitions == {"batch_id=-1", "batch_id=0", "batch_id=2"}


def test_job_resumes_on_a_compacted_log(spark, inbox, out):
    for amount in (10, 5):
        inbox.send(order("00:01", amount))
        catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    compact(ORDER_SUMMARY, summary_log(spark, ORDER_SUMMARY, out))
    inbox.send(order("00:02", 1))
    log = catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    assert_same_rows(log.select("total_revenue", "order_count"), [(15.0, 2), (16.0, 3)])


def test_backlog_keeps_events_before_unix_epoch(spark, inbox, out):
    inbox.send(payload(datetime(1969, 12, 31, 23, 59, 59), amount=3), order("00:00"))

    log = catch_up(spark, ORDER_SUMMARY, inbox.source, out)

    assert_same_rows(
        totals(log), [(datetime(1969, 12, 31, 23, 55), 3.0, 1), (at("00:00"), 1.0, 1)]
    )


def test_closed_windows_are_evicted_from_state(spark, inbox, out):
    inbox.send(order("00:00"), order("00:05"), order("01:00"))
    log = summary_log(spark, ORDER_SUMMARY, out)
    job = summary_job(ORDER_SUMMARY, inbox.source, log, f"{out}/c")

    query = job.start(spark, until_stopped=False)
    query.awaitTermination()

    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [3, 1]
    assert spark.conf.get("spark.sql.streaming.minBatchesToRetain", None) is None


def test_job_retains_three_checkpoint_batches_and_runs_maintenance_every_five_minutes(
    spark, inbox, out
):
    intervals = set()

    def record_interval(batch_df, _batch):
        batch_df.count()
        intervals.add(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.maintenanceInterval"
            )
        )

    for _ in range(8):
        inbox.send(order("00:01"))
    job = summary_job(
        ORDER_SUMMARY, replace(inbox.source, files_per_batch=1), Mock(), out
    )
    sync_purge_conf = {"spark.sql.streaming.asyncLogPurge.enabled": "false"}
    replace(job, write=record_interval, settings=sync_purge_conf).run(spark)

    assert intervals == {"300s"}
    assert Folder(spark, out).names("commits") == ["4", "5", "6", "7"]


@pytest.mark.parametrize(("start", "track_runs"), [(EARLIEST, False), (LATEST, True)])
def test_totals_are_correct_after_checkpoint_reset(
    spark, inbox, out, start, track_runs
):
    def run(source, checkpoint_dir):
        summaries = LiveSummaries(
            {ORDER_SUMMARY: source}, out, checkpoint_dir, track_runs=track_runs
        )
        summaries.run(spark, until_stopped=False)
        return summaries

    inbox.send(order("00:01", 10), order("00:02", 20))
    run(inbox.source, f"{out}/lost")
    run(replace(inbox.source, start=start), f"{out}/new")
    inbox.send(order("00:03", 5))
    summaries = run(inbox.source, f"{out}/new")
    compact(ORDER_SUMMARY, summaries.log(spark, ORDER_SUMMARY))

    assert_same_rows(
        totals(summaries.current(spark, ORDER_SUMMARY)), [(at("00:00"), 35.0, 3)]
    )


def test_duration_truncates_start_and_end_to_seconds(spark):
    events = [{"event_time": at("00:00:00.9")}, {"event_time": at("00:00:01.1")}]

    summary = ACTIVITY_SUMMARY.of_events(create_df(spark, "activity_events", events))

    assert summary.select("event_count", "session_duration_seconds").collect() == [
        (2, 1)
    ]


@pytest.mark.parametrize(
    ("summary", "shown"), [(ORDER_SUMMARY, 5), (ACTIVITY_SUMMARY, 20)]
)
def test_preview_limits_rows_without_truncating_values(
    spark, inbox, out, capsys, summary, shown
):
    name = "a name that is far longer than twenty characters"
    fields = {"category": name, "location": name}
    inbox.send(
        *[
            payload(at("00:00"), **fields, payment_method=n, user_id=n)
            for n in range(28)
        ]
    )
    log = summary_log(spark, summary, out)

    summary_job(summary, inbox.source, log, f"{out}/c", preview=True).run(spark)

    assert capsys.readouterr().out.count(name) == shown
    assert log.read().count() == 28


def test_latest_skips_backlog_and_checkpoint_overrides_starting_offsets(
    spark, inbox, out
):
    inbox.send(order("00:01", 100))
    assert catch_up(
        spark, ORDER_SUMMARY, RecordedTopic(inbox.source.path), out
    ).isEmpty()

    inbox.send(order("00:02", 1))
    catch_up(spark, ORDER_SUMMARY, replace(inbox.source, start=LATEST), out)
    inbox.send(order("00:03", 2), partition=1)
    log = catch_up(spark, ORDER_SUMMARY, replace(inbox.source, start=EARLIEST), out)

    assert_same_rows(totals(log), [(at("00:00"), 3.0, 2)])


def test_explicit_starting_offsets_are_inclusive(spark, inbox, out):
    inbox.send(order("00:01", 100), order("00:01", 10), order("00:01", 1))

    log = catch_up(spark, ORDER_SUMMARY, replace(inbox.source, start={0: 1}), out)

    assert_same_rows(totals(log), [(at("00:00"), 11.0, 2)])


def test_job_reads_messages_published_after_first_start(spark, out):
    topic = PublishedTopic(f"{out}/topic")
    orders = create_df(
        spark, "order_events", [{"amount": 2.5, "event_time": at("00:01")}] * 2
    )
    catch_up(spark, ORDER_SUMMARY, topic, out)

    publish(orders, ORDER, topic)
    publish(orders, ORDER, topic)

    assert_same_rows(
        totals(catch_up(spark, ORDER_SUMMARY, topic, out)), [(at("00:00"), 10.0, 4)]
    )


def test_live_summaries_run_until_stopped(spark, inbox, out):
    summaries = LiveSummaries({ORDER_SUMMARY: inbox.source}, out, f"{out}/checkpoints")
    runner = threading.Thread(target=summaries.run, args=[spark], daemon=True)
    runner.start()
    try:
        for sent_count in (1, 2):
            inbox.send(order("00:01"))
            deadline = time.monotonic() + 60
            while summaries.current(spark, ORDER_SUMMARY).select(
                "order_count"
            ).collect() != [(sent_count,)]:
                assert runner.is_alive() and time.monotonic() < deadline
    finally:
        for query in spark.streams.active:
            query.stop()
    runner.join(30)
    assert not runner.is_alive()


def test_failure_of_one_stream_stops_the_other(
    spark, inbox, out, tmp_path, monkeypatch
):
    def failing_append(_table, _df, batch=None):
        if batch:
            raise OSError("disk full")

    monkeypatch.setattr(ParquetLog, "append", failing_append)
    inbox.send(payload(at("00:00"), user_id=1))
    sources = {
        ORDER_SUMMARY: FakeTopic(tmp_path / "quiet").source,
        ACTIVITY_SUMMARY: inbox.source,
    }

    with pytest.raises(StreamingQueryException, match="disk full"):
        LiveSummaries(sources, out, f"{out}/checkpoints").run(spark)
    assert not spark.streams.active


def test_kafka_topic_passes_starting_offsets_and_options_to_connector():
    topic = KafkaTopic("broker.example:9092", "orders", options={"minPartitions": "8"})

    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "minPartitions": "8",
    }
    offsets = replace(topic, start={0: 5, 1: 9}).read_options()["startingOffsets"]
    assert json.loads(offsets) == {"orders": {"0": 5, "1": 9}}
    with pytest.raises(ValueError, match="start must be"):
        replace(topic, start="yesterday")


def test_job_reads_records_from_kafka_connector(spark, inbox, out, monkeypatch):
    inbox.send(order("00:01", 10), order("00:02", 5), partition=3)
    # No broker is available, so mock the connector with a file stream that has its columns.
    records = inbox.source.stream(spark, f"{out}/notes").selectExpr(
        "payload AS value",
        "int(partition_id) AS partition",
        "msg_offset AS offset",
        "timestamp(broker_time) AS timestamp",
    )
    connector = Mock(return_value=records)
    monkeypatch.setattr(DataStreamReader, "load", connector)

    log = catch_up(
        spark, ORDER_SUMMARY, KafkaTopic("broker.example:9092", "orders"), out
    )

    assert_same_rows(totals(log), [(at("00:00"), 15.0, 2)])
    assert (
        connector.call_args.kwargs.items()
        >= {"format": "kafka", "minPartitions": "4"}.items()
    )
    assert KafkaTopic.as_messages(records).dtypes == inbox.source.read(spark).dtypes


def test_publish_passes_topic_to_kafka_connector(spark, monkeypatch):
    connector = Mock()
    monkeypatch.setattr(DataFrameWriter, "save", connector)

    publish(
        create_df(spark, "order_events", [{}]),
        ORDER,
        KafkaTopic("broker.example:9092", "orders"),
    )

    options = {"kafka.bootstrap.servers": "broker.example:9092"}
    connector.assert_called_once_with(
        format="kafka", mode="append", topic="orders", **options
    )


def test_progress_log_warns_of_dropped_messages(spark, inbox, out, caplog):
    inbox.send(order("01:00"))
    catch_up(spark, ORDER_SUMMARY, inbox.source, out)
    inbox.send(order("00:00"))
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        catch_up(spark, ORDER_SUMMARY, inbox.source, out)
        deadline = time.monotonic() + 30
        while "1 late groups dropped" not in caplog.text:
            assert time.monotonic() < deadline
            time.sleep(0.05)
    finally:
        spark.streams.removeListener(listener)
