"""Validation rules for decoded messages. Strings must match exactly, and null fails every rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.events import (
    AMOUNT_RANGE,
    CATEGORIES,
    DEVICES,
    PAYMENT_METHODS,
    FUNNEL_STEPS,
    EventKind,
)

_ALLOWED_VALUES = {
    "category": CATEGORIES,
    "payment_method": PAYMENT_METHODS,
    "event_type": FUNNEL_STEPS,
    "device": DEVICES,
}
_OPTIONAL_FIELDS = ("referrer",)


def is_invalid(field: str) -> Column:
    """Return whether ``field``, named as in the JSON payload, fails validation. Never null."""
    if field == "timestamp":
        is_valid = F.col("event_time").isNotNull()
    elif field == "amount":
        is_valid = F.col(field).between(*AMOUNT_RANGE)
    elif field in _ALLOWED_VALUES:
        is_valid = F.col(field).isin(*_ALLOWED_VALUES[field])
    else:
        is_valid = F.col(field) != ""
    return ~is_valid.eqNullSafe(True)


def order_validation_error() -> Column:
    """Return the first validation error for an order message, or null if it is valid."""
    return (
        F.when(~F.col("is_object"), "not_an_object")
        .when(is_invalid("timestamp"), "bad_timestamp")
        .when(
            is_invalid("order_id") | is_invalid("user_id") | is_invalid("product_id"),
            "missing_id",
        )
        .when(is_invalid("amount"), "bad_amount")
        .when(is_invalid("category"), "bad_category")
        .when(is_invalid("payment_method"), "bad_payment_method")
    )


def failed_fields(kind: EventKind) -> Column:
    """Return the comma-separated names of all invalid fields, or null if the message is valid."""
    names = [
        F.when(is_invalid(name), name)
        for name in kind.wire_fields
        if name not in _OPTIONAL_FIELDS
    ]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
