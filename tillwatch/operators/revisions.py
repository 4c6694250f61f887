"""Reading logs in which a group has one row for every time that it changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_revisions(
    log: DataFrame, keys: Sequence[str], recency: Sequence[Column | str]
) -> DataFrame:
    """Each group's row with the greatest ``recency``, and the group's number of ``revisions``.

    Nulls are least and NaN is greatest; the remaining columns break ties. This is an aggregate
    and not a ranking window, so a group with very many rows shrinks before the shuffle.
    """
    others = [name for name in log.columns if name not in keys]
    candidate = F.struct(F.struct(*recency).alias("_recency"), *others)
    groups = log.groupBy(*keys).agg(
        F.max(candidate).alias("_newest"), F.count("*").alias("revisions")
    )
    columns = [name if name in keys else f"_newest.{name}" for name in log.columns]
    return groups.select(*columns, "revisions")
