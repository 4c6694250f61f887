"""Sort keys, and aggregates that use them to select one row per group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by each of ``columns`` in turn, with nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def first_by(*columns: str) -> Column:
    """Return a struct of ``columns`` from the group's first row when sorted by them, nulls last."""
    return F.min(nulls_last(*columns))


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null, using a predicate that file scans can push down."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition
