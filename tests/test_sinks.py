"""Tests for how sinks handle batch replays, resets, write failures and merges."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df
from tillwatch.sinks.base import NO_BATCH, Batch
from tillwatch.sinks.database import Database, DatabaseTable, embedded_database
from tillwatch.sinks.files import ParquetLog
from tillwatch.sinks.upsert import (
    PartitionSpec,
    UpsertTable,
    partition_by_hash,
    find_obsolete_folders,
)
from tillwatch.storage import Folder, new_edition, publish_table

SCHEMA = "key bigint, total bigint"


def make_key_layout():
    return PartitionSpec(F.col("key"), "key")


def rows(spark, *values):
    return create_df(spark, SCHEMA, values)


def add_up(parts):
    return parts.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture(params=["folder", "database"])
def open_table(request, spark, out):
    if request.param == "folder":
        return lambda schema: ParquetLog(spark, out, schema)
    return lambda schema: DatabaseTable(
        spark, embedded_database(spark, out), "totals", schema
    )


def test_create_preserves_existing_rows_and_reset_truncates(spark, open_table):
    table = open_table(SCHEMA)
    table.create()
    assert table.read().dtypes == [
        ("key", "bigint"),
        ("total", "bigint"),
        ("batch_id", "bigint"),
    ]

    table.append(rows(spark, (1, 1)))
    table.append(rows(spark, (1, 1)))
    table.append(rows(spark, (1, 2)), Batch("a", 0))
    table.create()
    assert_same_rows(table.read(), [(1, 1, NO_BATCH), (1, 1, NO_BATCH), (1, 2, 0)])

    table.reset()
    assert open_table(SCHEMA).read().isEmpty()


def test_values_round_trip_unchanged(spark, open_table):
    schema = "text string, time timestamp_ntz, amount double, count bigint"
    texts = [None, "", "007", "Oslo ", "Ås", "😀", "x" * 40_000]
    values = [(text, at("02:30:00.000001", day=69), 0.1 + 0.2, 2**62) for text in texts]
    table = open_table(schema)
    table.create()

    table.append(create_df(spark, schema, [*values, (None,) * 4]))

    assert set(map(tuple, table.read().drop("batch_id").collect())) == {
        *values,
        (None,) * 4,
    }


def test_log_deduplicates_replayed_batches_per_stream(spark, out):
    log = ParquetLog(spark, out, SCHEMA)

    for batch in (Batch("a", 0), Batch("a", 0), Batch("b", 0)):
        log.append(rows(spark, (1, 1)), batch)

    assert log.read().count() == 2


def test_log_rewrite_preserves_partitioning(spark, out):
    log = ParquetLog(spark, out, SCHEMA, partition_by=["key"])
    log.create()
    log.append(rows(spark, (1, 1), (1, 2)), Batch("a", 0))

    log.rewrite(add_up(log.read()))
    log.append(rows(spark, (2, 5)), Batch("a", 1))

    assert_same_rows(log.read(), [(1, 3, NO_BATCH), (2, 5, 1)])


def test_supports_existing_database_table_without_batch_id(spark, out):
    database = embedded_database(spark, out)
    rows(spark, (1, 1)).write.jdbc(database.url, "older")
    table = DatabaseTable(spark, database, "older", SCHEMA)
    table.create()

    table.append(rows(spark, (1, 2)), Batch("a", 5))

    assert_same_rows(table.read(), [(1, 1, NO_BATCH), (1, 2, NO_BATCH)])


def test_column_type_overrides_apply_to_new_database_table(spark, out):
    database = embedded_database(spark, out)
    table = DatabaseTable(
        spark, database, "money", SCHEMA, column_types={"total": "DECIMAL(18,2)"}
    )
    table.create()

    table.append(rows(spark, (1, 2)))

    assert (
        dict(spark.read.jdbc(database.url, "money").dtypes)["total"] == "decimal(18,2)"
    )
    assert table.read().collect() == [(1, 2, NO_BATCH)]


def test_password_is_in_connector_options_but_not_in_repr():
    # These are dummy credentials for the test.
    database = Database(
        "jdbc:postgresql://db.example/shop", "reader", "not-a-real-secret"
    )

    assert database.connector_options()["password"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(database)


def test_merge_skips_unaffected_partitions_and_replayed_batches(spark, out):
    table = UpsertTable(
        spark, out, SCHEMA, PartitionSpec(F.col("key") % 2, "odd and even"), add_up
    )
    table.merge(rows(spark, (1, 10), (2, 20)), Batch("a", 0))
    unaffected_files = table.read([0]).inputFiles()

    for writer in (table, UpsertTable(spark, out, SCHEMA, table.layout, add_up)):
        writer.merge(rows(spark, (1, 1), (3, 3)), Batch("a", 1))

    assert_same_rows(table.read(), [(1, 11), (2, 20), (3, 3)])
    assert table.read([0]).inputFiles() == unaffected_files


def test_repeated_merges_are_compacted(spark, out):
    table = UpsertTable(
        spark, out, SCHEMA, partition_by_hash("key", 1), add_up, fan_in=2
    )

    for i in range(9):
        table.merge(rows(spark, (i % 3, 1)))

    assert_same_rows(table.read(), [(0, 3), (1, 3), (2, 3)])
    assert len(table.read().inputFiles()) == 2


def test_merge_failure_before_commit_leaves_table_unchanged(spark, out, monkeypatch):
    def fail_write(*_):
        raise OSError("connection lost")

    table = UpsertTable(spark, out, SCHEMA, make_key_layout(), add_up)
    table.replace(rows(spark, (1, 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_write)
        table.merge(rows(spark, (1, 1)), Batch("a", 0))
    assert table.read().collect() == [(1, 10)]

    table.merge(rows(spark, (1, 1)), Batch("a", 0))

    assert table.read().collect() == [(1, 11)]


def test_partition_emptied_by_replace_is_empty_for_other_readers(spark, out):
    writer, reader = (
        UpsertTable(spark, out, SCHEMA, make_key_layout()) for _ in range(2)
    )
    writer.replace(rows(spark, (-1, 1), (2, 2)))
    assert reader.read().count() == 2

    writer.replace(rows(spark), partitions=[2])

    assert reader.read().collect() == [(-1, 1)]


def test_table_rejects_mismatched_partition_spec(spark, out):
    UpsertTable(spark, out, SCHEMA, partition_by_hash("key", 2)).replace(
        rows(spark, (1, 1))
    )

    with pytest.raises(ValueError, match="key in 2 buckets"):
        UpsertTable(spark, out, SCHEMA, partition_by_hash("key", 4)).merge(
            rows(spark, (1, 1))
        )


def test_writer_deletes_own_obsolete_folders_and_others_are_only_listed(spark, out):
    UpsertTable(spark, out, SCHEMA, make_key_layout()).replace(
        rows(spark, (1, 1), (3, 1))
    )
    table = UpsertTable(spark, out, SCHEMA, make_key_layout(), keep_versions=1)
    table.replace(rows(spark, (1, 2), (2, 1)))

    for total in (3, 4, 5):
        table.replace(rows(spark, (1, total)))

    folder = Folder(spark, out)
    partitions_by_version = {
        name.split("-")[0]: folder.numbers("part", name) for name in folder.names()
    }
    assert partitions_by_version == {"v0": [1, 3], "v1": [2], "v3": [1], "v4": [1]}
    assert list(find_obsolete_folders(spark, out, 1)) == [
        folder / f"{folder.names()[0]}/part=1"
    ]
    assert_same_rows(table.read(), [(1, 5), (2, 1), (3, 1)])


def test_plain_parquet_reads_match_log_after_rewrite_and_reset(spark, out):
    log = ParquetLog(spark, f"{out}/log", SCHEMA)
    log.append(rows(spark, (1, 1), (1, 2)), Batch("a", 0))

    log.rewrite(add_up(log.read()))
    assert spark.read.parquet(f"{out}/log").select("key", "total").collect() == [(1, 3)]
    log.reset()

    assert (
        spark.read.parquet(f"{out}/log").isEmpty()
        and not pq.read_table(f"{out}/log").num_rows
    )
    assert list(find_obsolete_folders(spark, out)) == [f"{out}/log/_retired"]


def test_failed_staged_write_leaves_published_table_unchanged(spark, out):
    publish_table(rows(spark, (1, 1)), f"{out}/table")

    with pytest.raises(OSError), new_edition(spark, f"{out}/table") as staging_path:
        rows(spark, (1, 2)).write.parquet(staging_path)
        raise OSError("connection lost")

    assert spark.read.parquet(f"{out}/table").collect() == [(1, 1)]
    assert publish_table(rows(spark, (1, 3)), f"{out}/table").collect() == [(1, 3)]
