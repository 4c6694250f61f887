"""Ingestion jobs that store a topic as typed events and quarantine invalid messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.events import ORDER, EventKind
from tillwatch.operators.messages import decode
from tillwatch.operators.validation import failed_fields, order_validation_error
from tillwatch.sinks.base import AppendTable, Batch
from tillwatch.sinks.files import ParquetLog
from tillwatch.sources.base import Source
from tillwatch.sources.tables import MESSAGE_SCHEMA
from tillwatch.storage import cached
from tillwatch.streaming.jobs import LiveTable, StreamJob


@dataclass(frozen=True)
class MessageRouter:
    """Sends each message to exactly one of two tables.

    Where ``fault`` is null it goes to ``accepted`` as a typed event. Otherwise it goes to
    ``rejected`` with its payload unchanged and the fault in the column ``fault_name``.
    """

    kind: EventKind
    accepted: AppendTable
    rejected: AppendTable
    fault: Column
    fault_name: str

    def job(self, source: Source, checkpoint: str, zone: str = "UTC") -> StreamJob:
        """Build the routing job. Timestamps without a UTC offset are interpreted in ``zone``."""

        def validate_messages(messages_df: DataFrame) -> DataFrame:
            validated_df = decode(messages_df, self.kind, zone=zone).withColumn(
                self.fault_name, self.fault
            )
            return validated_df.withColumns(
                {
                    "payload": F.when(
                        F.col(self.fault_name).isNotNull(), F.col("payload")
                    ),
                    "event_date": F.to_date("event_time"),
                    "event_hour": F.hour("event_time"),
                }
            )

        return StreamJob([source], validate_messages, self._divide, checkpoint)

    def _divide(self, validated_df: DataFrame, batch: Batch) -> None:
        is_valid = F.isnull(self.fault_name)
        with cached(validated_df):
            self.accepted.append(validated_df.filter(is_valid), batch)
            self.rejected.append(validated_df.filter(~is_valid), batch)


def build_quarantine_router(
    spark: SparkSession,
    kind: EventKind,
    path: str,
    error_expr: Column,
    error_col: str = "reason",
) -> MessageRouter:
    """Route valid events to ``path/valid`` and messages with an error to ``path/quarantine``."""
    valid_table = _event_table(spark, kind, f"{path}/valid")
    quarantine_table = ParquetLog(
        spark, f"{path}/quarantine", f"{MESSAGE_SCHEMA}, {error_col} string"
    )
    return MessageRouter(kind, valid_table, quarantine_table, error_expr, error_col)


def validation(
    spark: SparkSession, source: Source, path: str, kind: EventKind, zone: str = "UTC"
) -> LiveTable:
    """Validate a topic against the business rules and expose its quarantine table.

    Invalid orders record the first failure as ``reason``; other events list all ``failed_fields``.
    """
    if kind == ORDER:
        router = build_quarantine_router(spark, kind, path, order_validation_error())
    else:
        router = build_quarantine_router(
            spark, kind, path, failed_fields(kind), "failed_fields"
        )
    return LiveTable(
        router.job(source, f"{path}/checkpoint", zone), router.rejected.read
    )


def build_landing_router(
    spark: SparkSession, kind: EventKind, path: str
) -> MessageRouter:
    """Route events to ``path/events``, partitioned by UTC date and hour.

    Messages without a valid timestamp go to ``path/untimed``.
    """
    events_table = _event_table(
        spark, kind, f"{path}/events", ["event_date", "event_hour"]
    )
    rejected_table = ParquetLog(
        spark, f"{path}/untimed", f"{MESSAGE_SCHEMA}, reason string"
    )
    return MessageRouter(
        kind,
        events_table,
        rejected_table,
        F.when(F.isnull("event_time"), "bad_timestamp"),
        "reason",
    )


def _event_table(
    spark: SparkSession, kind: EventKind, path: str, partition_by: Sequence[str] = ()
) -> ParquetLog:
    schema = f"partition_id bigint, msg_offset bigint, {kind.schema}, event_date date, event_hour int"
    return ParquetLog(spark, path, schema, partition_by)
