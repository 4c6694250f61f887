"""Streaming jobs across micro-batches and restarts, using synthetic and malformed messages."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    delete_last_commits,
    payload,
    write_tables,
)
from tillwatch.events import ACTIVITY, ORDER
from tillwatch.functions.times import MINUTE
from tillwatch.operators.summaries import ORDER_SUMMARY
from tillwatch.operators.validation import order_validation_error
from tillwatch.plans import all_jobs, equivalent_sql
from tillwatch.streaming import orders, revenue, sessions
from tillwatch.streaming.intake import build_landing_router, build_quarantine_router
from tillwatch.streaming.session_windows import late_message_table
from tillwatch.streaming.summaries import deduplicated_order_job, summary_table


def step(time_str, event_type, session_id="s", user_id=1):
    return payload(
        at(time_str), event_type=event_type, session_id=session_id, user_id=user_id
    )


def test_order_deduplication_keeps_first_message_across_restarts(spark, inbox, out):
    table = summary_table(spark, ORDER_SUMMARY, f"{out}/table")
    first_order = payload(at("00:01"), order_id="a", amount=2)
    order_without_id = payload(at("00:01"), amount=100)
    batches = [
        [first_order, payload(at("00:00"), order_id="a", amount=1)],
        [
            payload(at("00:01"), order_id="a", amount=4),
            order_without_id,
            order_without_id,
        ],
        [payload(at("00:02"), order_id="b", amount=10)],
    ]

    for batch in batches:
        inbox.send(*batch)
        deduplicated_order_job(inbox.source, table, f"{out}/checkpoint").run(spark)
        delete_last_commits(out)

    assert table.read().select("total_revenue", "order_count").collect() == [(212.0, 4)]


def test_late_arriving_earlier_login_reassigns_session_window(spark, inbox, out):
    def send_and_run(*messages):
        inbox.send(*messages)
        return sessions.login_funnel(spark, inbox.source, out).catch_up(spark).collect()

    assert send_and_run(step("05:00", "add_to_cart")) == []
    assert send_and_run(step("03:00", "login")) == [(at("03:00"), 1, 0, 0, 0, 0)]
    assert send_and_run(step("09:00", "search")) == [(at("03:00"), 1, 1, 1, 0, 0)]
    delete_last_commits(out)
    assert send_and_run(step("01:07", "login")) == [(at("01:05"), 1, 1, 1, 0, 0)]


def test_open_session_persists_in_checkpoint_and_is_emitted_once(spark, inbox, out):
    def send_and_run(*messages):
        inbox.send(*messages)
        closed = sessions.closed_sessions(spark, inbox.source, out).catch_up(spark)
        return closed.select(
            "session_id", "session_start", "session_end", "event_count"
        ).collect()

    expected = [("s", at("00:00"), at("00:30"), 2)]
    assert send_and_run(step("00:00", "login")) == []
    assert (
        send_and_run(step("00:30", "search"), step("01:01:59.999", "login", "other"))
        == []
    )
    assert send_and_run(step("01:02", "search", "other")) == expected
    assert send_and_run(step("01:03", "search", "other")) == expected


def test_every_message_is_sessionized_or_recorded_as_late(spark, inbox, out):
    def run():
        closed = sessions.closed_sessions(spark, inbox.source, out).catch_up(spark)
        return closed.filter("session_id != 'clock'").collect()

    rng = random.Random(1)
    inbox.send(step("04:02", "login", "clock"))
    run()
    for _ in range(3):
        times = [at("02:00") + rng.randrange(15) * 10 * MINUTE for _ in range(100)]
        inbox.send(*[payload(time, session_id=rng.randrange(25)) for time in times])
    late_message = step("03:30", "login", "too late")
    inbox.send(
        late_message,
        step("03:30:00.000001", "login", "in time"),
        step("09:00", "login", "clock"),
    )
    run()
    delete_last_commits(out)

    closed = run()
    late = late_message_table(spark, out).read().collect()

    assert sum(session.event_count for session in closed) + len(late) == 302
    assert late_message in [message.payload for message in late]
    assert max(message.event_time for message in late) == at("03:30")


def test_reports_match_for_equivalent_local_and_utc_timestamps(spark, tmp_path):
    # DST ended in London at 01:00 UTC on 27 October 2024, so 01:50 local time is ambiguous.
    times_by_zone = {
        "local": ["01:50", "01:51", "01:52", "03:00"],
        "utc": ["00:50Z", "00:51Z", "00:52Z", "03:00Z"],
    }
    events = [
        ("s", "login"),
        ("left", "add_to_cart"),
        ("s", "checkout"),
        ("t", "checkout"),
    ]
    order = payload(user_id=1, timestamp="2024-10-27T00:55:00")
    expected = [
        (datetime(2024, 10, 27, 0, 50), 3, 2, 1, 1, 0, 1, 1),
        (datetime(2024, 10, 27, 3, 0), 1, 0, 0, 0, 0, 1, 0),
    ]

    for zone, times in times_by_zone.items():
        payloads = [
            payload(
                user_id=1,
                session_id=session,
                event_type=kind,
                timestamp=f"2024-10-27T{time_str}",
            )
            for (session, kind), time_str in zip(events, times)
        ]
        activity_rows = [
            (0, offset, at("12:00"), body) for offset, body in enumerate(payloads)
        ]
        (tmp_path / zone).mkdir()
        order_rows = [(0, 0, at("12:00"), order)]
        tables = write_tables(
            tmp_path / zone, activity_messages=activity_rows, order_messages=order_rows
        )
        assert_same_rows(all_jobs()["live_reports_local_zone"](spark, tables), expected)


def test_cart_is_pending_until_watermark_passes_timeout(spark, inbox, out):
    def send_and_run(*messages):
        inbox.send(*messages)
        return (
            sessions.abandoned_carts(spark, inbox.source, out).catch_up(spark).collect()
        )

    carts = [step("00:00", "add_to_cart", "left", user) for user in (None, 9, 10)]
    carts.append(step("00:00", "add_to_cart", "saved"))
    assert send_and_run(*carts, step("00:32", "checkout", "other")) == []

    alerts = send_and_run(
        step("00:30", "checkout", "saved"), step("00:33", "checkout", "other")
    )

    assert alerts == [("left", at("00:00"), at("00:30"), "10")]


def test_backlog_keeps_session_spanning_unix_epoch(spark, inbox, out):
    times = [
        datetime(1969, 12, 31, 23, 20),
        datetime(1969, 12, 31, 23, 40),
        datetime(1970, 1, 1),
    ]
    inbox.send(
        *[payload(time, session_id="reset") for time in times], step("00:00", "login")
    )

    closed = sessions.closed_sessions(spark, inbox.source, out).catch_up(spark)

    assert closed.collect() == [("reset", None, times[0], times[-1], 3, 2400)]


def test_late_checkout_prevents_abandonment_alert_for_pending_cart(spark, inbox, out):
    batches = [
        [step("00:00", "add_to_cart"), step("00:20", "checkout", "other")],
        [step("00:05", "checkout"), step("02:00", "checkout", "other")],
    ]

    for batch in batches:
        inbox.send(*batch)
        alerts = sessions.abandoned_carts(spark, inbox.source, out).catch_up(spark)

    assert alerts.isEmpty()


def test_older_order_does_not_overwrite_last_payment_method(spark, inbox, out):
    for time_str, method in (("02:00", None), ("01:00", "cod")):
        inbox.send(payload(at(time_str), user_id=1, amount=5, payment_method=method))
        profiles = revenue.buyer_profiles(spark, inbox.source, out).catch_up(spark)
        delete_last_commits(out)

    assert profiles.collect() == [("1", 2, 10.0, at("01:00"), at("02:00"), None)]


def test_late_order_triggers_burst_alert_in_next_period(spark, inbox, out):
    for times in (["01:00", "01:01", "01:01", "01:02", "00:57"], ["00:57:00.000001"]):
        inbox.send(
            *[
                payload(at(time_str), user_id=1, order_id=n)
                for n, time_str in enumerate(times)
            ]
        )
        alerts = orders.order_bursts(spark, inbox.source, out).catch_up(spark)

    expected = [
        ("1", at("01:01"), 5, at("00:57")),
        ("1", at("01:02"), 5, at("00:57:00.000001")),
    ]
    assert_same_rows(alerts, expected)


def test_every_message_is_valid_or_quarantined_with_its_payload(spark, inbox, out):
    fields = {"order_id": "a", "user_id": 1, "product_id": 2, "category": "Books"}
    valid_order = payload(at("00:00"), **fields, payment_method="cod", amount=5)
    below_min_order = payload(at("00:00"), **fields, payment_method="cod", amount=4.99)
    inbox.send(valid_order, below_min_order, b"\xff", None)
    router = build_quarantine_router(spark, ORDER, out, order_validation_error())

    router.job(inbox.source, f"{out}/checkpoint").run(spark)

    valid_df = router.accepted.read().select(*ORDER.columns)
    assert valid_df.collect() == [("a", "1", "2", "Books", 5.0, "cod", at("00:00"))]
    assert_same_rows(
        router.rejected.read().select("payload", "reason"),
        [
            (below_min_order, "bad_amount"),
            (b"\xff", "not_an_object"),
            (None, "not_an_object"),
        ],
    )


def test_landing_partitions_by_utc_hour_and_rejects_missing_timestamps(
    spark, inbox, out
):
    inbox.send(step("05:29", "login"), b"{}")
    router = build_landing_router(spark, ACTIVITY, out)

    router.job(inbox.source, f"{out}/checkpoint", zone="Asia/Kolkata").run(spark)

    (file,) = router.accepted.read().inputFiles()
    assert "/event_date=2023-12-31/event_hour=23/" in file
    assert router.rejected.read().select("payload").collect() == [(b"{}",)]
