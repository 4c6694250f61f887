"""Helpers for summing order amounts while ignoring NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.aggregates import total


def finite_or_null(amount_col: str) -> Column:
    """Return the amount, or null if it is infinite or NaN."""
    return F.when(F.abs(amount_col) < math.inf, F.col(amount_col))


def exact_sum(amount_col: str) -> Column:
    """Sum the finite amounts in a group, rounding each to the nearest cent.

    Whole cents sum exactly in a double (up to 90 trillion currency units), so the result is
    independent of summation order and safe to rank by.
    """
    cents = F.round(finite_or_null(amount_col) * 100)
    return total(cents) / 100
