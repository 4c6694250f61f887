"""Detect duplicate text segments across a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import profile, salted_join
from tillwatch.storage import materialize


def with_first_occurrence(segments: DataFrame) -> DataFrame:
    """Add ``first``, the minimum ``place`` per ``digest``, to the materialized ``segments``.

    Nearly all digests are rare and are handled by a window with a single shuffle. Hot keys that
    would skew a task are pre-aggregated map-side and joined back with a salted join.
    """
    hot_keys, _ = profile(segments, ["digest"])
    first_position = F.min("place").over(Window.partitionBy("digest"))
    cold_rows = segments.filter(~hot_keys.match()).withColumn("first", first_position)
    if not hot_keys.hashes:
        return cold_rows
    hot_rows = materialize(segments.filter(hot_keys.match()))
    first_occurrences = hot_rows.groupBy("digest").agg(F.min("place").alias("first"))
    return cold_rows.unionByName(salted_join(hot_rows, first_occurrences, ["digest"]))
