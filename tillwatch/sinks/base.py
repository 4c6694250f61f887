"""Interface for the append-only tables that streaming jobs write to."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame

# The batch_id of rows that were bulk loaded rather than written by a stream.
NO_BATCH = -1


class Batch(NamedTuple):
    """Identifies a micro-batch. A new checkpoint has a new ``stream_id`` and restarts numbering."""

    stream_id: str
    number: int


class AppendTable(ABC):
    """An append-only table with no primary key."""

    @abstractmethod
    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""

    @abstractmethod
    def reset(self) -> None:
        """Replace the table with an empty one."""

    @abstractmethod
    def writers(self, row_count: int) -> int:
        """Return the maximum number of write tasks to use for ``row_count`` rows."""

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` as a micro-batch, or as a bulk load if ``batch`` is omitted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, with the declared columns followed by ``batch_id``."""
