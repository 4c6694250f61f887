"""Check jobs against hand-computed results on small inputs covering ties and boundary values."""

from __future__ import annotations

import math

import pytest

from tests.support import assert_same_rows, at, payload, write_tables
from tillwatch.functions.times import SECOND
from tillwatch.plans import all_jobs

WINDOW = at("00:00"), at("00:05")
ORDER_LOG = [
    (*WINDOW, "Books", "card", 99.0, 1),
    (*WINDOW, "Books", "card", 30.0, 2),
    (*WINDOW, "Books", "card", 30.0, 2),
    (*WINDOW, "Books", "card", None, 2),
    (*WINDOW, "Books", None, 10.0, 3),
    (*WINDOW, None, "card", None, 1),
]
ACTIVITY_LOG = [
    (*WINDOW, "1", "mobile", "Oslo", 1, at("00:04"), at("00:04"), 0),
    (*WINDOW, "1", "mobile", "Oslo", 2, at("00:00"), at("00:02"), 120),
    (*WINDOW, "1", "mobile", "Oslo", 2, at("00:02"), at("00:03"), 60),
    (*WINDOW, "1", "mobile", "Oslo", 2, at("00:01"), at("00:03"), 120),
    (*WINDOW, "1", "mobile", None, 1, at("00:01"), at("00:01"), 0),
    (*WINDOW, None, None, None, 4, at("00:01"), at("00:02"), 60),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_jobs()[name](
        spark, write_tables(tmp_path, **tables)
    )


def day(offset=0):
    return at("00:00", offset).date()


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def steps(*rows):
    parsed_rows = [
        (session, kind, time_str and at(time_str), *rest)
        for session, kind, time_str, *rest in rows
    ]
    return make_records(
        "session_id event_type event_time device user_id location", *parsed_rows
    )


def make_messages(*times_and_payloads):
    return [
        (0, n, at(time_str), body)
        for n, (time_str, body) in enumerate(times_and_payloads)
    ]


LATE_ARRIVAL_MESSAGES = make_messages(
    ("00:00", payload(at("00:15"), amount=1)),
    ("00:30", payload(at("00:01"), amount=2)),
    ("02:00", payload(at("00:04:59.999999"), order_id="late", amount=4)),
    ("02:00", payload(at("00:05"), amount=8)),
    ("02:29", payload(at("00:20"), amount=16)),
    ("02:29", b"{}"),
)


def test_current_order_summary(run):
    log = [
        *ORDER_LOG,
        (*WINDOW, None, "card", math.nan, 1),
        (*WINDOW, None, "card", math.inf, 1),
    ]
    expected = [
        ("Books", "card", 30.0, 2, 4),
        ("Books", None, 10.0, 3, 1),
        (None, "card", math.nan, 1, 3),
    ]

    result = run("current_order_summary", order_summary_log=log)

    assert_same_rows(result, [(*WINDOW, *row) for row in expected])


def test_current_activity_summary(run):
    result = run("current_activity_summary", activity_summary_log=ACTIVITY_LOG)

    assert_same_rows(
        result, [(*ACTIVITY_LOG[3], 4), (*ACTIVITY_LOG[4], 1), (*ACTIVITY_LOG[5], 1)]
    )


def test_revenue_rollup(run):
    expected = [
        (0, "Books", "card", 30.0, 2, 15.0),
        (0, "Books", None, 10.0, 3, 10 / 3),
        (0, None, "card", None, 1, None),
        (1, "Books", None, 40.0, 5, 8.0),
        (1, None, None, None, 1, None),
        (2, None, "card", 30.0, 3, 10.0),
        (2, None, None, 10.0, 3, 10 / 3),
        (3, None, None, 40.0, 6, 40 / 6),
    ]
    assert_same_rows(run("revenue_rollup", order_summary_log=ORDER_LOG), expected)


def test_activity_rollup(run):
    expected = [
        (0, day(), "mobile", "Oslo", 2, 1, 120.0),
        (0, day(), "mobile", None, 1, 1, 0.0),
        (0, day(), None, None, 4, 0, 60.0),
        (1, day(), "mobile", None, 3, 1, 60.0),
        (1, day(), None, None, 4, 0, 60.0),
        (2, day(), None, None, 7, 1, 60.0),
        (3, None, None, None, 7, 1, 60.0),
    ]
    assert_same_rows(
        run("activity_rollup", activity_summary_log=ACTIVITY_LOG), expected
    )


def test_summary_overcount_audit(run):
    logs = {"order_summary_log": ORDER_LOG, "activity_summary_log": ACTIVITY_LOG}
    expected = [
        ("order", day(), 6, 1, 3, 11, 6, 1),
        ("activity", day(), 6, 0, 3, 12, 7, 1),
    ]

    assert_same_rows(run("summary_overcount_audit", **logs), expected)


def test_daily_payment_mix(run):
    payments = [
        (" CARD ", 10.0),
        ("card", -1.0),
        ("cod", math.inf),
        ("\tcod", 2.0),
        (None, 3.0),
    ]
    orders = make_records(
        "payment_method amount event_time",
        *[(*row, at("23:59")) for row in payments],
        (),
    )

    result = run("daily_payment_mix", order_events=orders)

    assert_same_rows(result, [(day(), None, 9.0, 0.0, 0.0, 5.0, 5, 0.2)])


def test_hourly_revenue_trend(run):
    orders = make_records(
        "amount event_time",
        (1.0, at("05:59")),
        (2.0, at("04:00", 1)),
        (4.0, at("05:00", 7)),
    )

    result = run("hourly_revenue_trend", order_events=orders)

    expected = [
        (at("04:00"), None, 0, 0.0, 0.0, 0.0, 0.0),
        (at("05:00"), None, 1, 1.0, 1.0, 1.0, 0.0),
        (at("04:00", 1), None, 1, 2.0, 3.0, 2.0, 0.0),
        (at("05:00", 1), None, 0, 0.0, 2.0, 2.0, 0.0),
        (at("04:00", 7), None, 0, 0.0, 0.0, 0.0, 0.0),
        (at("05:00", 7), None, 1, 4.0, 4.0, 4.0, 1.0),
    ]
    assert result.count() == 72
    assert_same_rows(result.filter("hour(hour_start) IN (4, 5)"), expected)


def test_order_volume_anomalies(run):
    counts = [1, 2, 3, 4, 5, 6, 7, 12, 13]
    orders = [
        {"event_time": at("10:00", n)}
        for n, count in enumerate(counts)
        for _ in range(count)
    ]

    result = run("order_volume_anomalies", order_events=orders).filter(
        "order_count >= 7"
    )

    expected = [(7, None, None, None), (12, 4.0, 2.0, False), (13, 4.5, 2.0, True)]
    assert_same_rows(result.drop("hour_start"), expected)


def test_session_funnel(run):
    events = steps(
        *[("a", kind, None) for kind in ("search", "login", "add_to_cart", "logout")],
        *[("b", kind, None) for kind in ("login", "login", "Search", "add_to_cart")],
        (None, "login", "00:00"),
    )
    expected = [
        (1, "login", 2, 1.0, None),
        (2, "search", 1, 0.5, 0.5),
        (3, "add_to_cart", 1, 0.5, 1.0),
        (4, "checkout", 0, 0.0, 0.0),
        (5, "logout", 0, 0.0, None),
    ]
    assert_same_rows(run("session_funnel", activity_events=events), expected)


def test_ordered_funnel_by_device(run):
    events = steps(
        ("a", "login", "00:01", None),
        ("a", "search", "00:01", "mobile"),
        ("a", "checkout", "00:01:10", "desktop"),
        ("a", "add_to_cart", "00:01:30.5", "desktop"),
        ("b", "search", "00:00", "mobile"),
        ("b", "login", "00:01", "tablet"),
    )
    expected = [
        (1, 2, 1.0, 0.0),
        (2, 1, 0.5, 0.0),
        (3, 1, 0.5, 30.5),
        (4, 0, 0.0, None),
        (5, 0, 0.0, None),
    ]

    result = run("ordered_funnel_by_device", activity_events=events)

    assert_same_rows(result.drop("step"), [("mobile", *row) for row in expected])


def test_step_transitions(run):
    events = steps(
        *[("a", kind, "00:00") for kind in ("search", "login", "search", "other")],
        ("a", "search", "00:00:01.5"),
        ("b", "search", "00:00"),
    )
    expected = [
        ("start", "login", 1, 0.5, None),
        ("start", "search", 1, 0.5, None),
        ("login", "search", 1, 1.0, 0.0),
        ("search", "search", 1, 1 / 3, 1.5),
        ("search", "end", 2, 2 / 3, None),
    ]
    assert_same_rows(run("step_transitions", activity_events=events), expected)


def test_session_duration_stats(run):
    starts = [(str(n), at("23:59:59.9")) for n in range(10)]
    ends = [(str(n), at("23:59:59.1") + n * SECOND) for n in range(1, 10)]

    result = run(
        "session_duration_stats",
        activity_events=make_records("session_id event_time", *starts, *ends),
    )

    assert_same_rows(result, [(day(), None, 10, 4, 8, 9, 0.1)])


def test_concurrent_sessions(run):
    times_by_session = {
        "a": ["00:10", "01:20"],
        "b": ["01:20", "01:40"],
        "c": ["01:30"],
        "d": ["01:40:00.000001"],
    }
    events = steps(
        *[
            (session, None, time_str)
            for session, times in times_by_session.items()
            for time_str in times
        ]
    )

    result = run("concurrent_sessions", activity_events=events)

    assert_same_rows(
        result, [(at("00:00"), 1, 1, at("00:10")), (at("01:00"), 3, 2, at("01:20"))]
    )


def test_session_consistency_audit(run):
    events = steps(
        ("tied", "login", "00:01", "mobile", 1),
        ("tied", "search", "00:01", None, None),
        ("backwards", "login", "00:02"),
        ("backwards", "logout", "00:01"),
        ("moved", None, None, "mobile", 1, "Oslo"),
        ("moved", None, None, "mobile", 1, "Oslo "),
    )
    expected = [("backwards", 0, 0, 0, True), ("moved", 1, 1, 2, False)]

    assert_same_rows(run("session_consistency_audit", activity_events=events), expected)


def test_rolling_active_users(run):
    visits = [(1, 0), (2, 6), (2, 7), (3, 27), (3, 28), (3, 28)]
    events = make_records(
        "user_id event_time", *[(user, at("12:00", n)) for user, n in visits]
    )
    expected = [
        (day(0), 1, 1, 1, 1, 1.0),
        (day(6), 1, 1, 2, 2, 0.5),
        (day(7), 0, 1, 1, 2, 0.5),
        (day(27), 1, 1, 1, 3, 1 / 3),
        (day(28), 0, 1, 1, 2, 0.5),
    ]
    assert_same_rows(run("rolling_active_users", activity_events=events), expected)


def test_buyer_cohort_retention(run):
    orders = [
        (1, at("23:59", 6), 5.0),
        (1, at("00:00", 7), math.nan),
        (2, at("00:00"), -1.0),
    ]

    result = run(
        "buyer_cohort_retention",
        order_events=make_records("user_id event_time amount", *orders),
    )

    assert_same_rows(result, [(day(), 0, 2, 2, 1.0, 4.0), (day(), 1, 1, 2, 0.5, 0.0)])


def test_buyer_value_scores(run):
    orders = [
        (1, at("01:00"), 0.1),
        (1, at("03:00"), 0.2),
        (2, at("02:00"), 0.3),
        (3, at("01:00"), 9.004),
    ]
    expected = [
        (1, at("03:00"), 2, 0.3, 4, 4, 1),
        (2, at("02:00"), 1, 0.3, 2, 1, 1),
        (3, at("01:00"), 1, 9.0, 1, 1, 4),
    ]

    result = run(
        "buyer_value_scores",
        order_events=make_records("user_id event_time amount", *orders),
    )

    assert_same_rows(result, expected)


def test_weekly_audience_overlap(run):
    result = run(
        "weekly_audience_overlap",
        activity_events=make_records(
            "user_id event_time", (1, at("00:00")), (None, at("00:00"))
        ),
        view_events=make_records(
            "user_id event_time", *[(user, at("23:59", 6)) for user in (1, 2, 2, 3)]
        ),
        order_events=make_records("user_id event_time", (1, at("00:00", 7))),
    )
    expected = [
        (day(), True, True, False, 1),
        (day(), False, True, False, 2),
        (day(7), False, False, True, 1),
    ]
    assert_same_rows(result, expected)


def test_top_products_by_category(run):
    sales = [(n, 0.3) for n in range(1, 12)] + [
        (12, 0.1),
        (12, 0.2),
        (11, 0.01),
        (99, 500.0),
    ]
    orders = make_records(
        "product_id amount category event_time",
        *[(*row, "Beauty", at("00:00")) for row in sales],
    )

    result = run(
        "top_products_by_category",
        order_events=orders,
        products=[(n, "Books") for n in range(13)],
    )

    expected = [(1, 11, 0.31, 2), *((n + 1, n, 0.3, 1) for n in range(1, 10))]
    assert_same_rows(result, [(day(), "Books", *row) for row in expected])


def test_topic_partition_health(run):
    records = [(0, 62, None), (0, 64, b""), (0, 200, b"abc"), (1, 5, b"x")]
    messages = [
        (partition, offset, at("00:00"), body) for partition, offset, body in records
    ]
    expected = [
        ("view", 0, 3, 0.75, 62, 200, 136, 135, 3, 2),
        ("view", 1, 1, 0.25, 5, 5, 0, 0, 1, 0),
    ]

    assert_same_rows(run("topic_partition_health", view_messages=messages), expected)


def test_watermark_delay_losses(run):
    dropped_by_delay = {0: 2, 2: 2, 10: 1, 30: 0, 60: 0}
    expected = [("order", delay, 5, n, n / 5) for delay, n in dropped_by_delay.items()]
    expected += [("activity", delay, 0, 0, None) for delay in dropped_by_delay]

    assert_same_rows(
        run("watermark_delay_losses", order_messages=LATE_ARRIVAL_MESSAGES), expected
    )


def test_late_orders(run):
    expected = [(0, 2, 2, "late", 4.0, at("00:04:59.999999"), at("00:05"), at("00:05"))]

    assert_same_rows(run("late_orders", order_messages=LATE_ARRIVAL_MESSAGES), expected)


def test_closed_order_windows(run):
    expected = [
        (*WINDOW, None, None, 2.0, 1),
        (at("00:05"), at("00:10"), None, None, 8.0, 1),
    ]

    assert_same_rows(
        run("closed_order_windows", order_messages=LATE_ARRIVAL_MESSAGES), expected
    )


def test_catalog_checked_revenue_stream(run):
    sales = [
        (1, "Books", 1.0),
        (1, "Books", 1.0),
        (1, "books", 4.0),
        (1, None, None),
        (2, None, 8.0),
    ]
    orders = make_records(
        "product_id category amount event_time",
        *[(*row, at("00:00")) for row in sales],
        sales[0],
    )
    expected = [
        (day(), "Books", "match", 2, 2.0),
        (day(), "Books", "mismatch", 1, 4.0),
        (day(), "Books", "missing", 1, None),
        (day(), None, "unknown_product", 1, 8.0),
    ]

    result = run(
        "catalog_checked_revenue_stream", order_events=orders, products=[(1, "Books")]
    )

    assert_same_rows(result, expected)


def test_activity_quarantine(run):
    valid_fields = dict(
        event_id=0,
        user_id=" ",
        session_id="s",
        event_type="login",
        device="mobile",
        location="X",
    )
    payloads = [
        payload(at("00:00"), **valid_fields),
        payload(**valid_fields | {"user_id": "", "device": "Mobile"}),
        b"[]",
    ]

    result = run(
        "activity_quarantine",
        activity_messages=make_messages(*[("00:00", body) for body in payloads]),
    )

    all_fields = "event_id,user_id,session_id,event_type,device,location,timestamp"
    assert_same_rows(result, [(0, 1, "user_id,device,timestamp"), (0, 2, all_fields)])


def test_view_quarantine(run):
    valid_fields = dict(
        view_id="v", user_id=1, product_id=2, category="Books", device="tablet"
    )
    payloads = [
        payload(at("00:00"), **valid_fields | overrides)
        for overrides in ({}, {"view_id": "", "category": "Toys"})
    ]

    result = run(
        "view_quarantine",
        view_messages=make_messages(*[("00:00", body) for body in payloads]),
    )

    assert_same_rows(result, [(0, 1, "view_id,category")])


def test_repeated_delivery_audit(run):
    messages = make_messages(
        ("00:59", payload(order_id="again", amount=5)),
        ("01:01", payload(amount=5.0, order_id="again")),
        ("00:00", payload(order_id="changed", amount=5)),
        ("00:00", payload(order_id="changed")),
        ("00:00", payload(order_id="once")),
        ("00:00", payload()),
    )

    result = run("repeated_delivery_audit", order_messages=messages)

    assert_same_rows(result, [("order", at("00:00"), 3, 5, 2, 1, 120.0)])


def test_window_settling(run):
    arrival_times = ("00:05", "00:06", "00:06:00.001")
    messages = make_messages(
        *[(time_str, payload(at("00:00"))) for time_str in arrival_times]
    )

    result = run("window_settling", order_messages=messages).filter("wait_minutes <= 2")

    expected = [(0, 1, 0, 3, 1 / 3), (1, 1, 0, 3, 2 / 3), (2, 1, 1, 3, 1.0)]
    assert_same_rows(result.drop("topic"), expected)


def test_archive_field_quality(run):
    amounts = [5.0, 500.0, 4.99, math.nan, None]
    orders = make_records(
        "amount event_time", *[(amount, at("00:00")) for amount in amounts], (501.0,)
    )

    result = run("archive_field_quality", order_events=orders).filter(
        "field_name = 'amount'"
    )

    assert_same_rows(
        result.drop("kind", "field_name"), [(day(), 5, 1, 2), (None, 1, 0, 1)]
    )


def test_abandoned_cart_recovery(run):
    carts = [(str(user), "add_to_cart", "10:00", None, user) for user in (1, 2, 3)]
    events = steps(*carts, ("1", "checkout", "09:59"), ("3", "checkout", "10:00"))
    orders = make_records(
        "user_id event_time", (1, at("10:00", 1)), (2, at("10:00:00.000001", 1))
    )

    result = run("abandoned_cart_recovery", activity_events=events, order_events=orders)

    assert_same_rows(result, [(day(), 2, 1, 0.5, 86400.0)])
