"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

from __future__ import annotations

import copy
import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillwatch.session import is_single_process, temporary_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_scratch: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Folder:
    """A directory accessed through the Hadoop FileSystem API (HDFS, S3, local disk, ...)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def is_on_disk(self) -> bool:
        """Return whether the directory is on a local or mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._to_path(self / name))

    def names(self, name: str = "", folders_only: bool = False) -> list[str]:
        """Return the sorted entry names in a subdirectory, skipping those hidden from Spark."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._to_path(self / name))
        matching_entries = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        names = (entry.getPath().getName() for entry in matching_entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, column: str, name: str = "") -> list[int]:
        """Return the sorted integer partition values of a subdirectory's ``column=N`` entries."""
        split_names = (entry.partition("=") for entry in self.names(name))
        return sorted(int(value) for key, _, value in split_names if key == column)

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._to_path(self / name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(
            self._to_path(self / old_name), self._to_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / old_name} to {self / new_name}")

    def move_out(self, name: str, destination: str) -> Self:
        """Move a subdirectory to ``destination`` and return it as an instance of the same class."""
        if not self._files.rename(
            self._to_path(self / name), self._to_path(destination)
        ):
            raise OSError(f"could not rename {self / name} to {destination}")
        moved_folder = copy.copy(self)
        moved_folder.path, moved_folder.name = destination, posixpath.basename(
            destination
        )
        return moved_folder

    def retire(self, name: str) -> None:
        """Archive an entry under ``_retired``, where it is hidden from readers but recoverable."""
        self.make("_retired")
        self.rename(name, f"_retired/{name}-{time.time_ns()}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = posixpath.join(posixpath.dirname(name), f"_{uuid.uuid4().hex}")
        stream = self._files.create(self._to_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class OwnedFolder(Folder):
    """A uniquely named directory that this process created and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, posixpath.join(parent, self.name))
        self.make()

    def remove(self, name: str = "") -> None:
        self._files.delete(self._to_path(self / name), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._to_path(self.path))


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = OwnedFolder(spark, tempfile.gettempdir(), "tillwatch")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` for a job's tables and checkpoints, defaulting to a new shared directory."""
    return (
        OwnedFolder(spark, shared_root(spark), "output").path
        if path is None
        else str(path)
    )


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared directory, deleted when the active ``scratch_scope`` ends or else at exit."""
    folder = OwnedFolder(spark, shared_root(spark), "scratch")
    scoped_folders = _scoped_scratch.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    folders: list[OwnedFolder] = []
    token = _scoped_scratch.set(folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads the copy.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the data only if it is small, and otherwise uses a
    shuffle join whose skewed partitions adaptive query execution (AQE) can split.
    """
    return write_new_table(rows, scratch_folder(rows.sparkSession) / "rows")


def write_new_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read the table back.

    Spark cleans up the shuffle files immediately, so a sequence of these writes needs only as
    much local disk as its largest step.
    """
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block succeeds.

    Any previous version is archived in the sibling ``_retired`` directory rather than deleted.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    parent_folder = Folder(spark, parent)
    staging_folder = OwnedFolder(spark, parent, "_draft")
    try:
        yield staging_folder / name
        if parent_folder.exists(name):
            parent_folder.retire(name)
        parent_folder.rename(f"{staging_folder.name}/{name}", name)
    finally:
        staging_folder.remove()


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish ``rows`` as the new version of the Parquet table at ``path`` and read it back."""
    with new_edition(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, schema: StructType | str, *rows: Sequence
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = F.array(*[F.struct(*map(F.lit, row)).cast(schema) for row in rows])
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(values.cast(ArrayType(schema)))).limit(
        len(rows)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
