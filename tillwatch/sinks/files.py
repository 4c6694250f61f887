"""Parquet sinks that append micro-batches or overwrite daily partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sinks.base import NO_BATCH, AppendTable, Batch
from tillwatch.storage import Folder, OwnedFolder, create_empty_df

_BULK_LOAD_BATCH = Batch("none", NO_BATCH)
_ROWS_PER_FILE = 250_000


class ParquetLog(AppendTable):
    """An append-only Parquet table with idempotent micro-batch writes.

    Files are stored under ``generation=G/[partition_by=.../]stream_id=S/batch_id=N``. A replayed
    batch overwrites its earlier attempt, while a job with a new checkpoint keeps the existing rows.
    A reset or rewrite starts a new generation and moves the old one to ``_retired``, which Parquet
    readers skip. Nothing is deleted, so an accidental reset can be undone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = tuple(partition_by)

    def create(self) -> None:
        if not self._folder.numbers("generation"):
            self.reset()

    def reset(self) -> None:
        self.rewrite(create_empty_df(self._spark, self._schema))

    def rewrite(self, df: DataFrame) -> None:
        """Start a new generation containing only ``df``. Must not run while a job is appending."""
        old_generations = self._folder.numbers("generation")
        staging = OwnedFolder(self._spark, self._folder.path, "_draft")
        self._write(df, staging.path)
        self._folder.rename(
            staging.name, f"generation={max(old_generations, default=-1) + 1}"
        )
        for generation in old_generations:
            self._folder.retire(f"generation={generation}")

    def writers(self, row_count: int) -> int:
        return math.ceil(row_count / _ROWS_PER_FILE)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df, self._folder / self._generation(), batch)

    def read(self) -> DataFrame:
        schema = f"{self._schema}, batch_id bigint"
        generation = self._generation()
        if not self._folder.exists(generation):
            return create_empty_df(self._spark, schema)
        df = self._spark.read.schema(schema).parquet(self._folder / generation)
        return df.select(*self._columns, "batch_id")

    def _write(self, df: DataFrame, location: str, batch: Batch | None = None) -> None:
        stream_id, batch_id = batch or _BULK_LOAD_BATCH
        mode = "overwrite" if batch else "append"
        df = df.select(self._columns)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
            df = df.withColumns(
                {"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id)}
            )
            _write_partitions(
                df, location, [*self._partition_by, "stream_id", "batch_id"], mode
            )
        else:
            df.write.parquet(
                f"{location}/stream_id={stream_id}/batch_id={batch_id}", mode
            )

    def _generation(self) -> str:
        return f"generation={max(self._folder.numbers('generation'), default=0)}"


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    _write_partitions(
        df.hint("rebalance", partition_col), path, [partition_col], "overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str
) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode, list(partition_cols)
    )
