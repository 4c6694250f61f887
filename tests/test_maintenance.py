"""Test backfilling, repairing and merging stored tables. The messages are synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, at, create_df, payload
from tillwatch.archive import DailyClose, EventArchive
from tillwatch.events import ORDER, VIEW
from tillwatch.maintenance import TieredSummary, backfill, repair
from tillwatch.operators.summaries import ORDER_SUMMARY
from tillwatch.streaming.summaries import summary_table


def orders(spark, *days_and_amounts):
    rows = [
        {"event_time": at("10:00", day), "amount": amount}
        for day, amount in days_and_amounts
    ]
    return create_df(spark, "order_events", rows)


def test_backfill_overwrites_only_days_in_input(spark, out):
    backfill(ORDER_SUMMARY, orders(spark, (0, 1.0), (1, 2.0), (1, 2.0)), out)

    result = backfill(ORDER_SUMMARY, orders(spark, (1, 9.0), (2, 3.0)), out)

    expected = [
        (at("10:00", day), revenue) for day, revenue in enumerate([1.0, 9.0, 3.0])
    ]
    assert_same_rows(result.select("window_start", "total_revenue"), expected)


def test_backfill_can_be_limited_to_date_range(spark, out):
    backfill(ORDER_SUMMARY, orders(spark, *[(day, 1.0) for day in range(4)]), out)
    corrected_df = orders(spark, *[(day, 2.0) for day in range(4)])

    result = backfill(
        ORDER_SUMMARY, corrected_df, out, at("00:00", 1).date(), at("00:00", 2).date()
    )

    expected = [
        (at("10:00", day), revenue) for day, revenue in enumerate([1.0, 2.0, 2.0, 1.0])
    ]
    assert_same_rows(result.select("window_start", "total_revenue"), expected)


def test_repair_upserts_recomputed_rows_and_is_idempotent(spark, out):
    table = summary_table(spark, ORDER_SUMMARY, out)
    table.replace(ORDER_SUMMARY.of_events(orders(spark, (0, 1.0), (1, 1.0))))
    recomputed_df = ORDER_SUMMARY.of_events(
        orders(spark, (0, 1.0), (1, 1.0), (1, 5.0), (2, 7.0))
    )

    repaired_df = repair(ORDER_SUMMARY, table, recomputed_df)

    changes = repaired_df.select("total_revenue", "streamed_count", "action")
    assert_same_rows(changes, [(6.0, 1, "updated"), (7.0, 0, "inserted")])
    assert_same_rows(table.read(), recomputed_df.collect())
    files_before = table.read().inputFiles()
    assert repair(ORDER_SUMMARY, table, recomputed_df).isEmpty()
    assert table.read().inputFiles() == files_before


def test_archive_merge_moves_corrected_order_and_is_idempotent(spark, out):
    archive = EventArchive(spark, ORDER, out)
    stored = [
        {"order_id": "a", "event_time": at("23:59")},
        {"order_id": "b"},
        {"order_id": "b"},
    ]
    archive.merge_events(create_df(spark, "order_events", stored))
    payloads = [
        payload(at("00:01", day=1), order_id="a"),
        payload(at("00:01")),
        b"ping",
    ]
    message_rows = [
        (0, offset, at("12:00"), body) for offset, body in enumerate(payloads)
    ]
    messages = create_df(spark, "order_messages", message_rows)

    for _ in range(2):
        archive.merge_messages(messages)

    merged_df = archive.events.read().select("order_id", "event_time", "origin")
    assert merged_df.collect() == [("a", at("00:01", day=1), "topic")]
    assert_same_rows(
        archive.set_aside.read().select("order_id", "payload", "copies"),
        [("b", None, 2), (None, payloads[1], 1), (None, b"ping", 1)],
    )


def test_daily_close_publishes_only_changed_days_after_all_merges_succeed(spark, out):
    daily_close = DailyClose(spark, out)
    stored = [
        {"order_id": str(day), "event_time": at("23:59", day)} for day in (0, 1, 5)
    ]
    daily_close.archives[ORDER].merge_events(create_df(spark, "order_events", stored))
    daily_close.publish()
    rows_before = daily_close.read().collect()
    stamps_before = daily_close.archives[ORDER].events.stamps()
    payloads = [
        payload(at("00:01", day), order_id=order_id)
        for day, order_id in ((1, "0"), (5, "5"))
    ]
    messages = create_df(
        spark,
        "order_messages",
        [(0, n, at("12:00"), body) for n, body in enumerate(payloads)],
    )

    with pytest.raises(AttributeError):
        daily_close.close({ORDER: messages, VIEW: None})
    assert_same_rows(daily_close.read(), rows_before)
    DailyClose(spark, out).close({ORDER: messages})

    expected = [(at("00:00", 1).date(), 2), (at("00:00", 5).date(), 1)]
    assert_same_rows(daily_close.read().select("event_date", "order_count"), expected)
    assert max(daily_close.archives[ORDER].events.stamps().items()) == max(
        stamps_before.items()
    )


def test_age_rolls_up_only_days_before_cutoff_and_is_idempotent(spark, out):
    times = [at("00:00"), at("23:59:59.999999"), at("00:00", 1), at("10:00", 1)]
    events = create_df(
        spark, "order_events", [{"event_time": time, "amount": 2.0} for time in times]
    )
    summary = TieredSummary(spark, ORDER_SUMMARY, out)
    summary.load(ORDER_SUMMARY.of_events(events))
    last_partition_stamp = max(summary.table.stamps().items())

    summary.age(at("00:00", 1).date())
    version = summary.table.version
    summary.age(at("00:00", 1).date())

    assert_same_rows(
        summary.table.read().drop(*ORDER_SUMMARY.dimensions),
        [
            ("day", at("00:00"), at("00:00", 1), 2, 2, 4.0),
            ("window", at("00:00", 1), at("00:05", 1), 1, 1, 2.0),
            ("window", at("10:00", 1), at("10:05", 1), 1, 1, 2.0),
        ],
    )
    assert (summary.table.version, max(summary.table.stamps().items())) == (
        version,
        last_partition_stamp,
    )
