"""Tests for the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillwatch.functions.times import HOUR, from_micros
from tillwatch.operators.asof import asof_join
from tillwatch.plans import all_jobs
from tillwatch.session import temporary_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns", "expected_shuffles"),
    [
        ("order_summary", {"payload"}, 1),
        ("activity_summary", {"payload"}, 1),
        ("orders_decoded", {"partition_id", "msg_offset", "payload"}, 0),
        ("session_funnel", {"session_id", "event_type"}, 2),
        ("session_summary", {"session_id", "user_id", "event_time"}, 2),
        ("weekly_audience_overlap", {"user_id", "event_time"}, 2),
        ("approx_heavy_hitters", {"user_id", "session_id", "location"}, 2),
    ],
)
def test_job_prunes_columns_and_has_expected_shuffle_count(
    spark, awkward_dir, plan_of, name, columns, expected_shuffles
):
    plan = plan_of(all_jobs()[name](spark, awkward_dir))

    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert count_shuffles(plan) == expected_shuffles


@pytest.mark.parametrize("name", ["revenue_rollup", "activity_rollup"])
def test_rollup_scans_source_once(spark, awkward_dir, plan_of, name):
    assert plan_of(all_jobs()[name](spark, awkward_dir)).count("ReadSchema") == 1


def test_timeline_with_hot_key_scans_each_source_once(spark, sample_dir, plan_of):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        plan = plan_of(all_jobs()["revenue_by_device_location"](spark, sample_dir))

    assert "_slice" in plan
    assert (
        plan.count("order_events.parquet") == plan.count("activity_events.parquet") == 1
    )


def test_asof_join_without_hot_keys_has_one_shuffle_and_no_join_operator(
    spark, plan_of
):
    events_df = (
        spark.range(5000).toDF("key").withColumn("event_time", from_micros("key"))
    )

    plan = plan_of(asof_join(events_df, events_df, ["key"], HOUR))

    assert count_shuffles(plan) == 1 and "Join" not in plan


@pytest.mark.parametrize("copies", [False, True], ids=["busy key", "copies of one row"])
def test_asof_join_avoids_partition_skew_with_hot_key(spark, copies):
    is_hot = F.col("id") % 3 == 0
    events_df = spark.range(30_000).select(
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        from_micros(F.when(is_hot & copies, 0).otherwise(F.col("id"))).alias(
            "event_time"
        ),
    )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }

    with temporary_settings(spark, fixed_partitions_conf):
        matched_df = asof_join(
            events_df, events_df, ["key"], HOUR, amounts={"events": F.lit(1)}
        )
        matched_pdf = matched_df.select(
            "*", F.spark_partition_id().alias("task")
        ).toPandas()

    assert matched_pdf.events.sum() == 30_000 and matched_pdf.match.notna().all()
    assert matched_pdf.task.value_counts().max() < 30_000 / 10
