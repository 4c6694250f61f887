"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.times import format_interval, period_number
from tillwatch.sinks.base import Batch
from tillwatch.storage import Folder, OwnedFolder, create_empty_df

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class PartitionSpec(NamedTuple):
    """A non-null integer partition expression (``number``) and a ``name`` that identifies it."""

    number: Column
    name: str


def partition_by_period(column: str, period: timedelta) -> PartitionSpec:
    return PartitionSpec(
        period_number(column, period), f"{column} by {format_interval(period)}"
    )


def partition_by_hash(column: str, buckets: int) -> PartitionSpec:
    return PartitionSpec(
        F.pmod(F.xxhash64(column), F.lit(buckets)), f"{column} in {buckets} buckets"
    )


@dataclass(frozen=True)
class _Manifest:
    """Tracks each partition's folders (oldest first) and tiers, and each stream's last batch."""

    layout: str
    number: int = -1
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class UpsertTable:
    """A single-writer table with one row per key.

    Plain Parquet has no MERGE, and overwriting in place loses rows if the job fails mid-write. A
    merge therefore writes only its changes to a new folder, then commits a small manifest that
    references the folder and records the batch, making replays idempotent. Reads merge the rows of
    each key with ``combine``. Once a partition has ``fan_in`` folders in one tier, they are
    compacted into one folder in the next tier, which keeps write amplification logarithmic.

    Folders written by this instance are deleted ``keep_versions`` commits after being superseded,
    giving readers time to finish. Use ``find_obsolete_folders`` to list those from earlier runs.
    The partition spec (``layout``) is fixed by the first write, and any other is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionSpec,
        combine: Transform = unchanged,
        fan_in: int = 8,
        keep_versions: int = 20,
    ):
        self.layout = layout
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._fan_in = fan_in
        self._keep_versions = keep_versions
        self._version = _Manifest(layout.name)
        self._written: dict[str, OwnedFolder] = {}
        self._superseded: deque[set[tuple[str, str]]] = deque()

    @property
    def version(self) -> int:
        """The current table version, incremented on every commit."""
        return self._current().number

    def is_empty(self) -> bool:
        return not self._current().folders

    def has(self, batch: Batch) -> bool:
        return self._current().batches.get(batch.stream_id, -1) >= batch.number

    def stamps(self) -> dict[int, str]:
        """Return a version token per partition that changes whenever its rows change."""
        return {
            int(part): [*names][-1] for part, names in self._current().folders.items()
        }

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Transform = unchanged,
    ) -> DataFrame:
        """Return a snapshot of ``partitions`` (default: all). Later commits are not visible.

        ``key_filter`` runs before rows are combined and must keep or drop all rows of a key.
        """
        folders = self._current().folders
        selected = (
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        to_merge = {part: folders[part] for part in selected if len(folders[part]) > 1}
        compacted_df = key_filter(
            self._scan(
                {part: folders[part] for part in selected if part not in to_merge}
            )
        )
        if not to_merge:
            return compacted_df
        return compacted_df.union(
            self._combine(key_filter(self._scan(to_merge))).select(self._schema.names)
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        return {
            part for (part,) in rows.select(self.layout.number).distinct().collect()
        }

    def merge(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``changes_df``, unless ``batch`` has already been committed."""
        if batch and self.has(batch):
            return
        folders = self._current().folders
        name, written_parts = self._store(self._combine(changes_df))
        self._commit(
            {part: folders.get(part, {}) | {name: 0} for part in written_parts}, batch
        )
        for tier in count():
            if not self._compact(tier):
                break

    def replace(self, rows: DataFrame, partitions: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        name, written_parts = self._store(rows)
        self._commit(
            {str(part): {} for part in partitions}
            | {part: {name: 1} for part in written_parts}
        )

    def _compact(self, tier: int) -> bool:
        """Compact ``tier`` in partitions with enough folders; return whether there were any."""
        to_compact, retained = {}, {}
        for part, tiers in self._current().folders.items():
            names = [name for name in tiers if tiers[name] == tier]
            if len(names) >= self._fan_in:
                to_compact[part], retained[part] = names, {
                    n: t for n, t in tiers.items() if t != tier
                }
        if to_compact:
            name, written_parts = self._store(self._combine(self._scan(to_compact)))
            self._commit(
                retained
                | {part: retained[part] | {name: tier + 1} for part in written_parts}
            )
        return bool(to_compact)

    def _scan(self, folders: Mapping[str, Iterable[str]]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        paths = [
            self._folder / "/".join(loc)
            for loc in sorted(_partition_locations(folders))
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _store(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write ``rows`` to a new folder, and return its name and the partitions written."""
        target = OwnedFolder(self._spark, self._folder.path, f"v{self.version + 1}")
        typed_columns = [
            F.col(column.name).cast(column.dataType) for column in self._schema
        ]
        output_df = rows.select(*typed_columns, self.layout.number.alias("part"))
        output_df.hint("rebalance", "part").write.parquet(target.path, "append", "part")
        if written_parts := target.numbers("part"):
            self._written[target.name] = target
        else:
            target.remove()
        return target.name, list(map(str, written_parts))

    def _commit(
        self, updates: dict[str, dict[str, int]], batch: Batch | None = None
    ) -> None:
        previous = self._current()
        manifest = _Manifest(
            layout=previous.layout,
            number=previous.number + 1,
            folders={
                part: names
                for part, names in (previous.folders | updates).items()
                if names
            },
            batches=previous.batches | dict([batch] if batch else []),
        )
        self._folder.write_text(
            _manifest_path(manifest.number), json.dumps(asdict(manifest))
        )
        self._version = manifest
        self._superseded.append(
            _partition_locations(previous.folders)
            - _partition_locations(manifest.folders)
        )
        if len(self._superseded) > self._keep_versions:
            self._remove_own(self._superseded.popleft())

    def _remove_own(self, locations: set[tuple[str, str]]) -> None:
        for name, part in locations:
            if folder := self._written.get(name):
                folder.remove(part)
                if not folder.names():
                    self._written.pop(name).remove()

    def _current(self) -> _Manifest:
        """Find the latest manifest by exponential search, to avoid listing every version."""
        version, step = self._version.number, 1
        while step:
            exists = self._folder.exists(_manifest_path(version + step))
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        if version != self._version.number:
            manifest_json = self._folder.read_text(_manifest_path(version))
            self._version = _Manifest(**json.loads(manifest_json))
        if self._version.layout != self.layout.name:
            raise ValueError(
                f"{self._folder.path} is laid out as {self._version.layout}"
            )
        return self._version


def find_obsolete_folders(
    spark: SparkSession, path: str, keep_versions: int = 20
) -> Iterator[str]:
    """Recursively yield the folders under ``path`` that no table needs. Nothing is deleted.

    These are retired generations, and upsert table partition folders that were superseded, or
    orphaned by a failed write, more than ``keep_versions`` commits ago.
    """
    folder = Folder(spark, path)
    if folder.exists("_retired"):
        yield folder / "_retired"
    if not folder.exists("_versions"):
        for name in folder.names(folders_only=True):
            if "=" not in name and not name.startswith("checkpoint"):
                yield from find_obsolete_folders(spark, folder / name, keep_versions)
        return
    retained = range(len(folder.names("_versions")))[-keep_versions - 1 :]
    manifests = (
        json.loads(folder.read_text(_manifest_path(version))) for version in retained
    )
    referenced = set().union(
        *(_partition_locations(manifest["folders"]) for manifest in manifests)
    )
    for name in folder.names():
        version_match = re.fullmatch(r"v(\d+)-\w+", name)
        if version_match and int(version_match[1]) <= retained.start:
            parts = (
                part for part in folder.names(name) if (name, part) not in referenced
            )
            yield from (folder / f"{name}/{part}" for part in parts)


def _partition_locations(folders: Mapping[str, Iterable[str]]) -> set[tuple[str, str]]:
    return {(name, f"part={part}") for part, names in folders.items() for name in names}


def _manifest_path(version: int) -> str:
    return f"_versions/{version}.json"
