"""The shop's source tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import configure
from tillwatch.sources.base import Source

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_time timestamp_ntz, payload binary"
)
ORDER_SUMMARY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, category string, "
    "payment_method string, total_revenue double, order_count bigint"
)
ACTIVITY_SUMMARY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, user_id string, device string, "
    "location string, event_count bigint, session_start timestamp_ntz, "
    "session_end timestamp_ntz, session_duration_seconds bigint"
)
SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "activity_messages": MESSAGE_SCHEMA,
    "view_messages": MESSAGE_SCHEMA,
    "order_events": (
        "order_id string, user_id bigint, product_id bigint, category string, amount double, "
        "payment_method string, event_time timestamp_ntz"
    ),
    "activity_events": (
        "event_id string, user_id bigint, session_id string, event_type string, device string, "
        "location string, event_time timestamp_ntz"
    ),
    "view_events": (
        "view_id string, user_id bigint, product_id bigint, category string, device string, "
        "referrer string, event_time timestamp_ntz"
    ),
    "order_summary_log": ORDER_SUMMARY_SCHEMA,
    "activity_summary_log": ACTIVITY_SUMMARY_SCHEMA,
    "products": "product_id bigint, category string",
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a folder, recursively."""
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", True)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class TableStream(Source):
    """Streams a table's existing rows, followed by the rows of any files added later."""

    data_dir: str
    name: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, metadata_dir: str | None = None) -> DataFrame:
        path = table_path(self.data_dir, self.name)
        return stream_files(spark, path, SCHEMAS[self.name], self.files_per_batch)
