"""Relational database tables, accessed through Spark's JDBC connector."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwatch.session import is_single_process
from tillwatch.sinks.base import NO_BATCH, AppendTable, Batch
from tillwatch.sinks.column_types import fits_column_types, get_max_text_length
from tillwatch.storage import Folder, scratch_folder

_ROWS_PER_REQUEST = 10_000
_ROWS_PER_READER = 2_000_000
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its credentials. ``options`` are passed through to Spark's connector."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            **self.options,
        }
        return {key: str(value) for key, value in options.items() if value is not None}


def embedded_database(spark: SparkSession, path: str) -> Database:
    """Return a Derby database embedded in the driver JVM, for trying jobs without a server."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors in other processes cannot see an embedded database; name a Database"
        )
    Folder(spark, path).make()
    location = urlparse(path).path
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{location}/derby.log"
    )
    return Database(f"jdbc:derby:{location}/database;create=true")


class DatabaseTable(AppendTable):
    """An append-only database table, read and written over at most ``connections`` connections.

    Spark maps the schema to native database types: unbounded text, 64-bit integers, double
    precision and timestamps without time zone. ``column_types`` overrides these for a new table,
    e.g. ``{"total_revenue": "DECIMAL(18,2)"}``. An existing table is used as is, even if it has no
    ``batch_id`` column. Values are never truncated: a row that does not fit the column types goes
    to ``rejects``, or fails the write if that is not set. A replayed batch is inserted again, so
    readers select each group's latest revision, which duplicates do not affect. Reads are range
    partitioned on the timestamp column ``split_by``, with a few million rows per range and at most
    ``connections`` ranges read at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        connections: int = 1,
        column_types: Mapping[str, str] | None = None,
        rejects: AppendTable | None = None,
        split_by: str | None = None,
    ):
        self._spark = spark
        self._name = name
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._connections = connections
        self._rejects = rejects
        self._split_by = split_by
        self._options = {
            "dbtable": name,
            "numPartitions": str(connections),
            "batchsize": str(_ROWS_PER_REQUEST),
            "fetchsize": str(_ROWS_PER_REQUEST),
            "preferTimestampNTZ": "true",
            **database.connector_options(),
        }
        if unknown := sorted((column_types or {}).keys() - self._schema.names):
            raise ValueError(
                f"{name} has no column {', '.join(unknown)} to give a type to"
            )
        if column_types:
            self._options["createTableColumnTypes"] = ", ".join(
                map(" ".join, column_types.items())
            )

    @staticmethod
    def set_up_together(tables: Sequence[DatabaseTable], reset: bool = False) -> None:
        """Create any missing ``tables`` in one database, or recreate them all if ``reset`` is set.

        Runs in a single transaction, so on databases with transactional DDL, such as PostgreSQL and
        Derby, a failure leaves every table unchanged.
        """
        jdbc = tables[0]._jdbc_package().JdbcUtils
        with tables[0]._connection() as connection:
            exists_flags = [
                jdbc.tableExists(connection, table._java_options()) for table in tables
            ]
            connection.setAutoCommit(False)
            try:
                for table, exists in zip(tables, exists_flags):
                    if exists and reset:
                        jdbc.dropTable(connection, table._name, table._java_options())
                    if reset or not exists:
                        schema = table._spark._jsparkSession.parseDataType(
                            table._schema.json()
                        )
                        jdbc.createTable(
                            connection,
                            table._name,
                            schema,
                            False,
                            table._java_options(),
                        )
                connection.commit()
            finally:
                connection.rollback()

    def create(self) -> None:
        self.set_up_together([self])

    def reset(self) -> None:
        self.set_up_together([self], reset=True)

    def writers(self, row_count: int) -> int:
        return min(row_count, self._connections)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        batch_id = F.lit(batch.number if batch else NO_BATCH).cast("bigint")
        df = df.withColumn("batch_id", batch_id).select(self._schema.names)
        db_fields = {column.name.lower(): column for column in self._load().schema}
        fields = [
            db_fields[name]
            for name in df.columns
            if name != "batch_id" or name in db_fields
        ]

        is_valid = fits_column_types(df.schema, fields)
        if is_valid is not None:
            rejected_df, df = df.filter(~is_valid), df.filter(is_valid)
            if not rejected_df.isEmpty():
                if self._rejects is None:
                    raise ValueError(
                        f"{rejected_df.first()} does not fit the types of {self._name}"
                    )
                self._rejects.append(rejected_df, batch)
        typed_df = df.select(
            [F.col(c.name).cast(c.dataType).alias(c.name) for c in fields]
        )
        for subset_df in _split_by_null_varchar(typed_df, fields):
            subset_df.write.save(format="jdbc", mode="append", **self._options)

    def read(self) -> DataFrame:
        """Return a copy staged in shared scratch storage, so later actions need no connections."""
        staging_path = scratch_folder(self._spark).path
        ranges = self._even_ranges()
        for start in range(0, len(ranges), self._connections):
            url = self._options["url"]
            chunk = ranges[start : start + self._connections]
            df = self._spark.read.jdbc(
                url, self._name, predicates=chunk, properties=self._options
            )
            if "batch_id" not in map(str.lower, df.columns):
                df = df.withColumn("batch_id", F.lit(NO_BATCH))
            typed_columns = [
                F.col(c.name).cast(c.dataType).alias(c.name) for c in self._schema
            ]
            df.select(typed_columns).write.parquet(staging_path, "append")
        return self._spark.read.schema(self._schema).parquet(staging_path)

    def _even_ranges(self) -> list[str]:
        """Build balanced range predicates from the database's row counts per timestamp."""
        if self._split_by is None:
            return [_ALL_ROWS_PREDICATE]
        db_column = next(
            name for name in self._load().columns if name.lower() == self._split_by
        )
        ts_col = self._dialect().quoteIdentifier(db_column)
        query = f"SELECT {ts_col}, COUNT(*) AS n FROM {self._name} GROUP BY {ts_col}"
        counts = sorted(self._load(dbtable=f"({query}) counts").dropna().collect())
        *offsets, total_rows = accumulate(
            (row_count for _, row_count in counts), initial=0
        )
        num_ranges = max(self._connections, math.ceil(total_rows / _ROWS_PER_READER))
        ends = {
            offset * num_ranges // total_rows: ts
            for offset, (ts, _) in zip(offsets, counts)
        }
        bounds = [f"{{ts '{ts.isoformat(' ')}'}}" for ts in ends.values()][:-1]
        if not bounds:
            return [_ALL_ROWS_PREDICATE]
        middle = [
            f"{ts_col} > {low} AND {ts_col} <= {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{ts_col} <= {bounds[0]} OR {ts_col} IS NULL",
            *middle,
            f"{ts_col} > {bounds[-1]}",
        ]

    def _load(self, **options: str) -> DataFrame:
        return self._spark.read.load(format="jdbc", **self._options | options)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        connection = (
            self._dialect().createConnectionFactory(self._java_options()).apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _java_options(self) -> JavaObject:
        scala_options = self._spark._jvm.PythonUtils.toScalaMap(self._options)
        return self._jdbc_package().JdbcOptionsInWrite(scala_options)

    def _dialect(self) -> JavaObject:
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _jdbc_package(self) -> JavaObject:
        return self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _split_by_null_varchar(
    df: DataFrame, fields: Sequence[StructField]
) -> Iterator[DataFrame]:
    """Split ``df`` by which VARCHAR columns are null, and drop those columns from each subset.

    On some databases Spark binds null strings as CLOB, which is rejected for a VARCHAR column.
    """
    varchar_cols = [column.name for column in fields if get_max_text_length(column)]
    if not varchar_cols:
        yield df
        return
    null_cols = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in varchar_cols])
    )
    for (names,) in df.select(null_cols).distinct().collect():
        yield df.filter(null_cols == F.lit(names).cast("array<string>")).drop(*names)
