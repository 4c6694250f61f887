"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from multiprocessing import get_context
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import build_session
from tillwatch.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path
from tillwatch.sources.topics import EARLIEST, RecordedTopic

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Sequence | Mapping]


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return ``time_of_day`` on Monday, 1 January 2024, offset by ``day`` days."""
    return datetime.fromisoformat(f"2024-01-01T{time_of_day}") + timedelta(days=day)


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    columns = [column.split() for column in schema.split(",")]
    fields = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all shop tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def payload(event_time: datetime | None = None, **fields: object) -> bytes:
    timestamp_field = (
        {} if event_time is None else {"timestamp": event_time.isoformat()}
    )
    return json.dumps({**fields, **timestamp_field}).encode()


class FakeTopic:
    """A file-backed test topic that writes one Parquet file per ``send`` call."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.source = RecordedTopic(str(folder), start=EARLIEST)
        self._sent = 0

    def send(self, *payloads: bytes | None, partition: int = 0) -> None:
        offsets = range(self._sent, self._sent + len(payloads))
        self._sent += len(payloads)
        rows = [
            (partition, offset, at("12:00") + timedelta(seconds=offset), body)
            for offset, body in zip(offsets, payloads)
        ]
        staging_path = Path(self.source.path) / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(create_arrow_table(MESSAGE_SCHEMA, rows), staging_path)
        staging_path.rename(staging_path.with_name(staging_path.name[1:]))


def delete_last_commits(folder):
    """Delete the last commit of each checkpoint under ``folder`` to simulate a crash and replay."""
    for commits_dir in Path(folder).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            file.unlink()


def collect_step_metrics(job: Callable, folder: Path) -> dict[str, Counter]:
    """Run ``job(spark, folder, step)`` in a new session and return task metrics for each step.

    Calling ``step(name)`` starts a step. The metrics are ``rows_read`` and ``bytes_shuffled``.
    """
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        event_log = pool.submit(_run_with_event_log, job, folder).result()
    step_by_stage = {}
    metrics_by_step = defaultdict(Counter)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            step_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("step")
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            totals = metrics_by_step[step_by_stage[event["Stage ID"]]]
            task_metrics = event["Task Metrics"]
            totals["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            totals["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return dict(metrics_by_step)


def _run_with_event_log(job: Callable, folder: Path) -> Path:
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Disable automatic broadcast joins to get the query plans used for large tables.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    with build_session("tillwatch-tests", "local[2]", spark_conf) as spark:
        job(spark, folder, partial(spark.sparkContext.setLocalProperty, "step"))
        return folder / spark.sparkContext.applicationId


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, tolerating float error from summation order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, from {unmatched[0]} on"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.5e}" for value in row if isinstance(value, float)]
