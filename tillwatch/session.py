"""Spark session setup."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Stored timestamps are timezone-naive UTC; Spark converts them using the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams reuse their plans every batch, but generate more classes than the default 100 cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tillwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on. Every source calls this before it reads."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose it."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_single_process(spark):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions
