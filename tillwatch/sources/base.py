"""Interfaces for streaming sources."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession


class Source(ABC):
    """An input that can be read as a stream."""

    @abstractmethod
    def stream(self, spark: SparkSession, metadata_dir: str) -> DataFrame:
        """Open the stream. ``metadata_dir`` is this source's folder in the job's checkpoint."""


class PacedSource(Source):
    """A bounded source that releases each batch only after the previous one is written."""

    @abstractmethod
    def batch_written(self, batch_id: int) -> None:
        """Called after each batch, and again if that batch is replayed."""
