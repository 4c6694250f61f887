"""Data quality profiling for archived events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.events import EventKind, field_type
from tillwatch.functions.ordering import all_not_null
from tillwatch.operators.validation import is_invalid


def profile_field_quality(events: DataFrame, kind: EventKind) -> DataFrame:
    """Count missing values and values that fail ingestion validation, per day and field.

    All fields are counted in one pass. Events without an event time are grouped under a null date.
    """

    def build_field_counts(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count("*").alias("events"),
            F.count_if(F.isnull(field)).alias("missing"),
            F.count_if(all_not_null(field) & is_invalid(field)).alias("invalid"),
        )

    typed_cols = {name: F.col(name).cast(field_type(name)) for name in kind.fields}
    return (
        events.withColumns(typed_cols)
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.array(*map(build_field_counts, kind.fields)).alias("fields"))
        .select(F.lit(kind.name).alias("kind"), "event_date", F.inline("fields"))
    )
