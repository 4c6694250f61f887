"""The summary tables in an embedded database. All messages are made up."""

from __future__ import annotations

import math
from unittest.mock import Mock, patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    delete_last_commits,
    create_df,
    payload,
)
from tillwatch.config import Config
from tillwatch.functions.times import MINUTE
from tillwatch.operators.summaries import ORDER_SUMMARY, SUMMARIES
from tillwatch.plans import equivalent_sql
from tillwatch.sinks.base import Batch
from tillwatch.sinks.database import DatabaseTable, embedded_database
from tillwatch.sinks.files import ParquetLog
from tillwatch.streaming.delivery import AppendWriter
from tillwatch.streaming.summaries import catch_up, set_up_tables, summary_log


@pytest.fixture
def database(spark, out):
    return embedded_database(spark, out)


def revisions(spark, count):
    window_starts = [
        None,
        at("00:00", -9000),
        *(at("00:00") + n * MINUTE for n in range(count - 2)),
    ]
    return create_df(
        spark,
        ORDER_SUMMARY.schema,
        [{"window_start": t, "order_count": 1} for t in window_starts],
    )


@pytest.mark.parametrize("connections", [1, 3])
def test_batch_write_uses_one_partition_per_allowed_connection(
    spark, database, connections, monkeypatch
):
    log = summary_log(spark, ORDER_SUMMARY, database, connections=connections)
    log.create()
    partition_spy = Mock()
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **_: partition_spy(writer._df.rdd.getNumPartitions()),
    )

    AppendWriter(log)(revisions(spark, 40).repartition(8), Batch("a", 0))

    partition_spy.assert_called_once_with(connections)


@pytest.mark.parametrize(
    ("connections", "waves"), [(1, [1, 1, 1]), (2, [2, 1]), (4, [4])]
)
def test_read_uses_balanced_partitions_within_connection_limit(
    spark, database, connections, waves, monkeypatch
):
    log = summary_log(spark, ORDER_SUMMARY, database, connections=connections)
    log.create()
    log.append(revisions(spark, 101))
    monkeypatch.setattr("tillwatch.sinks.database._ROWS_PER_READER", 40)

    with patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=DataFrameReader.jdbc
    ) as jdbc_spy:
        partition_counts = log.read().groupBy(F.input_file_name()).count().collect()

    sizes = [row["count"] for row in partition_counts]
    assert [len(call.kwargs["predicates"]) for call in jdbc_spy.call_args_list] == waves
    assert (
        len(sizes) == sum(waves) and sum(sizes) == 101 and max(sizes) - min(sizes) <= 2
    )


def test_replayed_batch_leaves_latest_revisions_unchanged(spark, database, inbox, out):
    summary = type(ORDER_SUMMARY)(delay=None)
    log = summary_log(spark, summary, database)
    for amount in (10, 5):
        inbox.send(payload(at("00:01"), amount=amount))
        stored_df = catch_up(spark, summary, inbox.source, out, log)
        delete_last_commits(out)

    assert stored_df.count() == 3
    assert summary.current(stored_df).select(
        "total_revenue", "order_count"
    ).collect() == [(15.0, 2)]


def test_failed_reset_leaves_both_tables_unchanged(spark, database):
    logs = [summary_log(spark, summary, database) for summary in SUMMARIES]
    set_up_tables(logs)
    logs[0].append(revisions(spark, 3))
    invalid_log = summary_log(
        spark, SUMMARIES[1], database, column_types={"device": "VARCHAR(99999)"}
    )

    with pytest.raises(Py4JJavaError):
        set_up_tables([logs[0], invalid_log], reset=True)

    assert [log.read().count() for log in logs] == [3, 0]


def test_values_that_do_not_fit_column_types_are_rejected_not_truncated(
    spark, database, out
):
    schema = "id string, name string, revenue double, count bigint"
    column_types = {
        "id": "INT",
        "name": "VARCHAR(3)",
        "revenue": "DECIMAL(4,2)",
        "count": "INT",
    }
    valid_rows = [
        ("-7", "ab ", 99.99, 2**31 - 1),
        ("0", "a\U0001f600", -0.5, 0),
        (None,) * 4,
    ]
    invalid_rows = [
        {"id": text} for text in ("007", "+7", "", " 7", "-0", "7.0", "2147483648")
    ]
    invalid_rows += [{"name": text} for text in ("abc ", "ab\U0001f600")] + [
        {"count": 2**31}
    ]
    invalid_rows += [
        {"revenue": value} for value in (99.996, float("nan"), float("inf"))
    ]
    rejects = ParquetLog(spark, f"{out}/rejects", schema)
    DatabaseTable(spark, database, "narrow", schema, column_types=column_types).create()
    table = DatabaseTable(
        spark, database, "narrow", schema, 1, {"id": "BIGINT"}, rejects
    )
    table.create()

    for _ in range(2):
        table.append(create_df(spark, schema, valid_rows + invalid_rows), Batch("a", 0))

    assert_same_rows(table.read().drop("batch_id").distinct(), valid_rows)
    assert_same_rows(
        rejects.read().drop("batch_id"),
        create_df(spark, schema, invalid_rows).collect(),
    )
    with pytest.raises(ValueError, match="does not fit"):
        DatabaseTable(spark, database, "narrow", schema).append(
            create_df(spark, schema, invalid_rows)
        )


def test_rejects_type_override_for_unknown_column(spark, database):
    config = Config(
        f'[tables]\nurl = "{database.url}"\n[order]\ncolumn_types = {{ window = "INT" }}'
    )

    with pytest.raises(ValueError, match="no column window"):
        config.summary_tables().log(spark, ORDER_SUMMARY)
