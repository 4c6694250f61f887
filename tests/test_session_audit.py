"""Tests for the session audit's shuffle volume and edge cases. All events are synthetic."""

from __future__ import annotations

import random
from functools import partial

import pytest

from tests.support import assert_same_rows, at, collect_step_metrics, create_df
from tillwatch.analytics.sessions import find_inconsistent_sessions
from tillwatch.operators.sieve import RepeatSieve

SESSIONS, ID_BYTES = 1000, 1000


def audit_sessions_with_long_ids(spark, folder, step):
    random_bytes = partial(random.Random(1).randbytes, ID_BYTES // 2)
    events = [
        {"session_id": random_bytes().hex(), "user_id": n} for n in range(SESSIONS)
    ]
    activity_df = create_df(
        spark, "activity_events", [*events, events[0] | {"user_id": -1}]
    )
    step("audit")
    assert find_inconsistent_sessions(activity_df).collect() == [
        (events[0]["session_id"], 2, 0, 0, False)
    ]


def test_consistent_sessions_are_shuffled_once(tmp_path):
    metrics = collect_step_metrics(audit_sessions_with_long_ids, tmp_path)

    assert metrics["audit"]["bytes_shuffled"] < 1.2 * SESSIONS * ID_BYTES


@pytest.mark.parametrize("words", [1, 2**20], ids=["full sieve", "sparse sieve"])
def test_nulls_and_duplicates_do_not_flag_sessions_as_inconsistent(
    spark, monkeypatch, words
):
    sieve_factory = partial(RepeatSieve, words=words)
    monkeypatch.setattr("tillwatch.analytics.sessions.RepeatSieve", sieve_factory)
    early, late = at("10:00"), at("10:01")
    events = [
        (1, "backwards", "login", "", None, late),
        (1, "backwards", "logout", "", None, early),
        (1, "backwards in part", "login", None, "Oslo", late),
        (None, "backwards in part", "search", "mobile", None, early),
        (1, "shared", None, "mobile", "Oslo", None),
        (2, "shared", None, "Mobile", None, None),
        (1, "untimed", "login", None, None, None),
        (1, "untimed", "logout", None, None, early),
        (1, None, "login", None, None, late),
        (2, None, "logout", None, None, early),
        *[
            (user, str(n), "login", None, None, early)
            for n in range(99)
            for user in (1, None)
        ],
    ]
    activity_df = create_df(
        spark, "activity_events", [(None, *event) for event in events] * 2
    )

    assert_same_rows(
        find_inconsistent_sessions(activity_df),
        [
            ("backwards", 1, 1, 0, True),
            ("backwards in part", 1, 1, 1, True),
            ("shared", 2, 2, 1, False),
        ],
    )


def test_empty_input_returns_no_sessions(spark):
    assert (
        find_inconsistent_sessions(create_df(spark, "activity_events", [])).collect()
        == []
    )
