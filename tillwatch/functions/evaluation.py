"""Helpers that prevent Spark from re-evaluating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter, but cannot push the filter
    below a generator. Use the result as a top-level column, not nested in another expression.
    """
    return F.explode(F.array(expr))
