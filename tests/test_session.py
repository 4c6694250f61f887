"""Tests for the library's SparkSession requirements and its side effects on the session."""

from __future__ import annotations

import pytest

from tests.support import at, write_tables
from tillwatch.plans import equivalent_sql
from tillwatch.plans.sessions import session_summary
from tillwatch.session import temporary_settings
from tillwatch.sinks.database import embedded_database
from tillwatch.storage import Folder, materialize, scratch_scope, shared_root


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    names_before = Folder(spark, shared_root(spark)).names()

    with scratch_scope():
        assert materialize(outer_df).count() == 1

    assert (
        Folder(spark, shared_root(spark)).names() == names_before
        and outer_df.count() == 1
    )


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database(
    spark, out, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(spark)
    with pytest.raises(RuntimeError, match="embedded database"):
        embedded_database(spark, out)


def test_temporary_settings_restores_config_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_values = [spark.conf.get(key, None) for key in settings]

    with pytest.raises(KeyError), temporary_settings(spark, settings):
        raise KeyError

    assert [spark.conf.get(key, None) for key in settings] == original_values


def test_results_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    # Daylight saving time starts in New York between these two timestamps, skipping an hour.
    events = [
        {"session_id": "s", "event_time": at(time, day=69)}
        for time in ("01:30", "03:30")
    ]
    tables_dir = write_tables(tmp_path, activity_events=events)

    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        (summary,) = session_summary(spark, tables_dir).collect()

    assert summary.session_duration_seconds == 7200
