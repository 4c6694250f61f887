"""Test the I/O cost and correctness of archive merges. Events and messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_step_metrics,
    create_df,
    payload,
    write_tables,
)
from tillwatch.archive import EventArchive
from tillwatch.events import ORDER, VIEW
from tillwatch.operators.sieve import RepeatSieve
from tillwatch.session import build_session
from tillwatch.sources.tables import MESSAGE_SCHEMA, read_table

VIEWS, REFERRER_BYTES = 2000, 1000


def messages(spark, *payloads):
    return create_df(
        spark,
        MESSAGE_SCHEMA,
        [(0, n, at("12:00"), body) for n, body in enumerate(payloads)],
    )


def bytes_shuffled_by_step(folder):
    """Return the shuffle bytes for loading wide view events and for merging one more.

    Runs in a new session with event logging enabled.
    """
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Simulate a topic with too many IDs for a broadcast join.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    random_bytes = partial(random.Random(1).randbytes, REFERRER_BYTES // 2)
    views = [
        {
            "view_id": str(n),
            "referrer": random_bytes().hex(),
            "event_time": at("10:00", n % 5),
        }
        for n in range(VIEWS)
    ]
    with build_session("tillwatch-tests", "local[2]", spark_conf) as spark:
        event_log = folder / spark.sparkContext.applicationId
        archive = EventArchive(spark, VIEW, str(folder / "archive"))
        spark.sparkContext.setLocalProperty("step", "load")
        archive.merge_events(create_df(spark, "view_events", views))
        spark.sparkContext.setLocalProperty("step", "merge")
        archive.merge_messages(messages(spark, payload(at("10:00", 9), view_id="new")))
        assert archive.events.read().count() == VIEWS + 1

    step_by_stage, shuffle_bytes = {}, Counter()
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            step_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"]["step"]
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            bytes_written = event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_bytes[step_by_stage[event["Stage ID"]]] += bytes_written
    return shuffle_bytes


def test_load_shuffles_once_and_merge_does_not_shuffle_unchanged_partitions(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        shuffle_bytes = pool.submit(bytes_shuffled_by_step, tmp_path).result()

    shuffle_passes = {
        step: size / (VIEWS * REFERRER_BYTES) for step, size in shuffle_bytes.items()
    }
    assert shuffle_passes == pytest.approx({"load": 1, "merge": 0}, abs=0.2)


def load_views_and_correct_two(spark, folder, step):
    archive = EventArchive(spark, VIEW, str(folder / "archive"))
    step("load")
    archive.merge_events(read_table(spark, folder, "view_events"))
    step("merge")
    corrections = [payload(at("11:00", day), view_id=str(day)) for day in (0, 24)]
    archive.merge_messages(messages(spark, *corrections))


def test_load_scans_three_times_and_merge_scans_unchanged_partitions_once(tmp_path):
    views = [
        {"view_id": str(n), "event_time": at("10:00", n % 25)} for n in range(VIEWS)
    ]
    write_tables(tmp_path, view_events=[*views, views[0], {"view_id": "no time"}])

    metrics = collect_step_metrics(load_views_and_correct_two, tmp_path)

    assert metrics["load"]["rows_read"] < 3.1 * VIEWS
    assert metrics["merge"]["rows_read"] < 1.2 * VIEWS


@pytest.mark.parametrize("words", [1, 2**20], ids=["full sieve", "sparse sieve"])
def test_merge_keeps_latest_version_per_id_and_preserves_other_partitions(
    spark, out, monkeypatch, words
):
    monkeypatch.setattr(
        "tillwatch.archive.RepeatSieve", partial(RepeatSieve, words=words)
    )
    retained = [
        ("alone", 0),
        ("tied", 0),
        ("newer", 1),
        ("far", 5),
        ("far and newer", 5),
    ]
    stored = [*retained, ("moved", 0), ("last of its day", 2), ("newer", 0)]
    upserted = [
        ("moved", 1),
        ("last of its day", 3),
        ("fresh", 4),
        *[(str(n), 4) for n in range(99)],
    ]
    incoming = [
        *upserted,
        *upserted[3:],
        ("tied", 0),
        ("newer", 0),
        ("far and newer", 1),
        ("moved", -1),
    ]
    archive = EventArchive(spark, ORDER, out)
    events = [
        {"order_id": order_id, "event_time": at("10:00", day)}
        for order_id, day in stored
    ]
    archive.merge_events(create_df(spark, "order_events", events))
    last_partition_stamp = max(archive.events.stamps().items())

    payloads = [
        payload(at("10:00", day), order_id=order_id) for order_id, day in incoming
    ]
    archive.merge_messages(messages(spark, *payloads))

    assert_same_rows(
        archive.events.read().select("order_id", "event_time", "origin"),
        [(order_id, at("10:00", day), "archive") for order_id, day in retained]
        + [(order_id, at("10:00", day), "topic") for order_id, day in upserted],
    )
    assert max(archive.events.stamps().items()) == last_partition_stamp


@pytest.mark.parametrize("words", [1, 2**20], ids=["full sieve", "sparse sieve"])
def test_invalid_versions_and_new_ids_do_not_overwrite_stored_events(
    spark, out, monkeypatch, words
):
    monkeypatch.setattr(
        "tillwatch.archive.RepeatSieve", partial(RepeatSieve, words=words)
    )
    event_time = at("10:00")
    stored = [
        ("a", event_time, 1.0),
        ("a", None, 2.0),
        ("a", None, 2.0),
        ("a", None, 3.0),
    ]
    stored += [(None, event_time, 4.0), (None, None, None)]
    archive = EventArchive(spark, ORDER, out)
    columns = ["order_id", "event_time", "amount"]
    archive.merge_events(
        create_df(spark, "order_events", [dict(zip(columns, row)) for row in stored])
    )
    new_payloads = [payload(event_time, order_id=str(n)) for n in range(99)]

    archive.merge_messages(
        messages(
            spark, *new_payloads, *new_payloads, payload(order_id="a", amount=5), None
        )
    )
    archive.merge_messages(messages(spark))

    assert_same_rows(
        archive.events.read().select(columns),
        [("a", event_time, 1.0), *[(str(n), event_time, None) for n in range(99)]],
    )
    assert_same_rows(
        archive.set_aside.read().select(*columns, "origin", "copies"),
        [(*row, "archive", copies) for row, copies in Counter(stored[1:]).items()]
        + [("a", None, 5.0, "topic", 1), (None, None, None, "topic", 1)],
    )


def test_duplicate_filter_reports_partitions_with_duplicate_keys(spark):
    stored_df = create_df(
        spark, "key string, part bigint", [("alone", 0), ("early", -3), ("late", 5)]
    )
    incoming_df = create_df(
        spark, "key string", [(key,) for key in ("early", "late", "late", "new", "new")]
    )

    assert RepeatSieve(incoming_df, "key", stored=stored_df).parts_with_repeats == {
        -3,
        5,
    }


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(1, 1102), (8, 400), (2**20, 202)]
)
def test_duplicate_filter_preserves_rows_and_has_no_false_negatives(
    spark, words, most_suspects
):
    keys = [*map(str, range(1000)), *map(str, range(100)), None, None]
    df = create_df(spark, "key string", [(key,) for key in keys])

    duplicate_filter = RepeatSieve(df, "key", words)

    candidate_counts = Counter(
        row.key for row in duplicate_filter.suspects(df).collect()
    )
    unique_counts = Counter(row.key for row in duplicate_filter.singles(df).collect())
    assert candidate_counts + unique_counts == Counter(keys)
    assert all(keys.count(key) == 1 for key in unique_counts)
    assert candidate_counts.total() <= most_suspects
