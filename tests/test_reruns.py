"""Tests for rerunning jobs against their existing output. All messages are synthetic."""

from __future__ import annotations

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    delete_last_commits,
    payload,
)
from tillwatch.functions.times import SECOND
from tillwatch.operators.summaries import ACTIVITY_SUMMARY
from tillwatch.plans import all_jobs
from tillwatch.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path
from tillwatch.streaming import audience, orders, revenue, sessions
from tillwatch.streaming.jobs import LiveTable
from tillwatch.streaming.summaries import summary_table, upsert_job

JOBS = all_jobs()
WRITER_JOBS = [
    name for name, job in JOBS.items() if "out_dir" in inspect.signature(job).parameters
]
# Rerunning a repair is a no-op, while republishing a table sends every row again.
RERUN_ROW_MULTIPLIERS = {
    "late_activity_repair": 0,
    "late_order_repair": 0,
    "publish_orders": 2,
    "publish_product_views": 2,
}


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_rerun_on_same_output_dir_gives_consistent_results(
    spark, awkward_dir, out, name
):
    first_run = JOBS[name](spark, awkward_dir, out).collect()

    second_run = JOBS[name](spark, awkward_dir, out).collect()

    assert_same_rows(second_run, first_run * RERUN_ROW_MULTIPLIERS.get(name, 1))


@pytest.mark.parametrize(
    ("name", "column", "counts"),
    [
        ("order_revision_log", "order_count", [1, 3, 4]),
        ("activity_revision_log", "event_count", [1, 3, 4]),
        ("closed_order_windows", "order_count", [0, 2, 3]),
        ("order_summary_upsert", "order_count", [1, 3, 4]),
        ("activity_summary_upsert", "event_count", [1, 3, 4]),
        ("deduplicated_order_summary_stream", "order_count", [1, 3, 4]),
        ("user_totals_stream", "order_count", [1, 3, 4]),
        ("session_funnel_stream", "logged_in", [1, 3, 4]),
    ],
)
def test_replayed_job_counts_messages_added_since_last_run(
    spark, tmp_path, out, name, column, counts
):
    for kind in ("order", "activity"):
        pq.write_table(
            create_arrow_table(SCHEMAS[f"{kind}_events"], []),
            table_path(tmp_path, f"{kind}_events"),
        )
        Path(table_path(tmp_path, f"{kind}_messages")).mkdir()

    def make_message(hour):
        time = at(f"{hour:02}:00")
        body = payload(
            time, order_id=hour, session_id=hour, user_id=1, event_type="login"
        )
        return hour % 2, hour, time, body

    for hours, expected_count in zip([[0], [3, 6], [9]], counts):
        for kind in ("order", "activity"):
            file_path = f"{table_path(tmp_path, f'{kind}_messages')}/{hours[0]}.parquet"
            pq.write_table(
                create_arrow_table(MESSAGE_SCHEMA, map(make_message, hours)), file_path
            )
        rows = JOBS[name](spark, str(tmp_path), out).collect()
        delete_last_commits(out)
        assert sum(row[column] for row in rows) == expected_count
    if name.endswith("_log"):
        assert len({row.batch_id for row in rows}) == 4


def merged_activity(spark, source, path):
    table = summary_table(spark, ACTIVITY_SUMMARY, f"{path}/table")
    return LiveTable(
        upsert_job(ACTIVITY_SUMMARY, source, table, f"{path}/checkpoint"), table.read
    )


def checkout_matches(spark, source, path):
    return orders.checkout_matches(spark, source, source, path)


@pytest.mark.parametrize(
    "build",
    [
        revenue.buyer_profiles,
        merged_activity,
        checkout_matches,
        orders.order_bursts,
        audience.view_summary,
        sessions.login_funnel,
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, inbox, out, build):
    def ingest_and_count_stored_rows(users, event_type):
        records = (
            {"user_id": n, "session_id": n, "order_id": f"{event_type}{n}"}
            for n in users
        )
        times = (at("00:00") + n % 3600 * SECOND for n in users)
        inbox.send(
            *[
                payload(time, **record, event_type=event_type)
                for time, record in zip(times, records)
            ]
        )
        build(spark, inbox.source, out).catch_up(spark)
        return sum(
            pq.read_metadata(file).num_rows for file in Path(out).rglob("*.parquet")
        )

    first_type, second_type = (
        ("checkout",) * 2 if build is checkout_matches else ("login", "search")
    )
    initial_count = ingest_and_count_stored_rows(range(20_000), first_type)
    delete_last_commits(out)

    written_count = (
        ingest_and_count_stored_rows(range(0, 20_000, 500), second_type) - initial_count
    )

    assert initial_count >= 12 and 0 < written_count <= 4 * 40
