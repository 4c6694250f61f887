"""Abandoned cart detection, shared by streaming alerts and batch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.functions.ordering import all_not_null

_ADDITION, _CHECKOUT = "add_to_cart", "checkout"


def filter_cart_events(activity: DataFrame) -> DataFrame:
    return activity.filter(F.col("event_type").isin(_ADDITION, _CHECKOUT))


def when_add_to_cart(value: Column) -> Column:
    """Return ``value`` for add-to-cart events and null otherwise."""
    return F.when(F.col("event_type") == _ADDITION, value)


def find_abandoned_carts(sessions: GroupedData, *measures: Column) -> DataFrame:
    """Return the groups with no checkout at or after their last add-to-cart (``cart_time``)."""
    event_time = F.col("event_time")
    carts = sessions.agg(
        F.max(when_add_to_cart(event_time)).alias("cart_time"),
        F.max(F.when(F.col("event_type") == _CHECKOUT, event_time)).alias(
            "checkout_time"
        ),
        *measures,
    )
    is_abandoned = F.isnull("checkout_time") | (
        F.col("checkout_time") < F.col("cart_time")
    )
    return carts.filter(all_not_null("cart_time") & is_abandoned).drop("checkout_time")
