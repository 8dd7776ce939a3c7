"""Database backends for the catalog and account tables."""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Any, Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from studylake.functions.columns import column
from studylake.session import is_local
from studylake.sources.files import Files
from studylake.workspace import new_temp_path, get_shared_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.studylake.jdbc.url"

# Column types that support range partitioning, mapped to their JDBC literal formats.
_PARTITION_LITERAL_FORMATS = {
    "int": "{}",
    "bigint": "{}",
    "timestamp_ntz": "{{ts '{}'}}",
}
_WRITE_ATTEMPTS = 3


class Database(Protocol):
    """A store of tables that are written by full overwrite."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table with predicate pushdown and column pruning."""

    def look_up(self, table: str, name: str, value: object) -> DataFrame:
        """Return the rows where column ``name`` equals ``value``. Intended for small results."""

    def replace(
        self, table: str, rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``, leaving it unchanged on failure. Pass
        ``row_count`` if it is already known."""


@dataclass(frozen=True)
class JdbcDatabase:
    """One schema of a PostgreSQL or Derby database.

    Attributes:
        properties: JDBC connection properties, such as ``user`` and ``password``.
        connections: Maximum number of connections per read or write.
        rows_per_connection: Target rows per connection, used to choose the parallelism.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "public"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_connection: int = 50_000

    def __post_init__(self) -> None:
        if self.spark._jvm.java.util.TimeZone.getDefault().observesDaylightTime():
            log.warning(
                "JDBC shifts times near a clock change; run Spark's JVMs with TZ=UTC"
            )

    def create_schema(self) -> None:
        self._execute(f"CREATE SCHEMA {_identifier(self.schema)}")

    def has(self, table: str) -> bool:
        with self._connection() as connection:
            result = connection.getMetaData().getTables(None, self.schema, table, None)
            with closing(result):
                while result.next():
                    names = (
                        result.getString("TABLE_SCHEM"),
                        result.getString("TABLE_NAME"),
                    )
                    if names == (self.schema, table):
                        return True
        return False

    def read(self, table: str) -> DataFrame:
        """Read a large table in equal-sized range partitions of its first integer or timestamp
        column, which :meth:`replace` has indexed. Other tables use a single connection.
        """
        unpartitioned_df = self._over_one_connection(table)
        partition_spec = _find_partition_column(unpartitioned_df)
        predicates = self._ranges(table, *partition_spec) if partition_spec else []
        if len(predicates) < 2:
            return unpartitioned_df
        options = self._options(table)
        return self.spark.read.jdbc(
            self.url, options["dbtable"], predicates=predicates, properties=options
        )

    def look_up(self, table: str, name: str, value: object) -> DataFrame:
        return self._over_one_connection(table).filter(column(name) == value)

    def replace(
        self, table: str, rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Load and validate a staging table, then swap it in within one transaction. Readers see
        either the old or the new rows, and a failure leaves the old table intact."""
        staging = f"{table}_loading"
        row_count = rows.count() if row_count is None else row_count
        self._fill(staging, rows, row_count)
        old_name = self._qualified(staging)
        new_name = _identifier(table)
        if row_count > self.rows_per_connection and (
            partition_spec := _find_partition_column(rows)
        ):
            index = _identifier(f"split_{uuid.uuid4().hex}")
            self._execute(f"CREATE INDEX {index} ON {old_name} ({partition_spec[0]})")
        if self.url.startswith("jdbc:derby:"):
            rename = f"RENAME TABLE {old_name} TO {new_name}"
        else:
            rename = f"ALTER TABLE {old_name} RENAME TO {new_name}"
        drop = [f"DROP TABLE {self._qualified(table)}"] if self.has(table) else []
        self._execute(*drop, rename)

    def _fill(self, table: str, rows: DataFrame, row_count: int) -> None:
        """Overwrite the table, retrying on a row count mismatch. If an executor is lost just after
        a task commits, Spark reruns the task and writes duplicate rows."""
        repartitioned_df = rows.repartition(self._connections_for(row_count))
        for _ in range(_WRITE_ATTEMPTS):
            repartitioned_df.write.save(
                format="jdbc", mode="overwrite", **self._options(table)
            )
            written_count = self._count(table)
            if written_count == row_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, written_count, row_count
            )
        raise RuntimeError(f"could not write exactly {row_count} rows to {table}")

    def _over_one_connection(self, table: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options(table))

    def _connections_for(self, row_count: int) -> int:
        return max(
            1, min(self.connections, math.ceil(row_count / self.rows_per_connection))
        )

    def _ranges(self, table: str, split: str, literal_format: str) -> list[str]:
        """Build disjoint predicates covering all rows, bounded by quantiles of the indexed column
        ``split``."""
        non_null_sql = f"FROM {self._qualified(table)} WHERE {split} IS NOT NULL"
        count = int(self._value(f"SELECT COUNT(*) {non_null_sql}"))
        partitions = self._connections_for(count)
        query = f"SELECT {split} {non_null_sql} ORDER BY {split}"
        quantiles = (
            self._value(
                f"{query} OFFSET {count * i // partitions} ROWS FETCH FIRST 1 ROW ONLY"
            )
            for i in range(1, partitions)
        )
        if not (
            bounds := [
                literal_format.format(value) for value in dict.fromkeys(quantiles)
            ]
        ):
            return []
        inner = (
            f"{split} >= {low} AND {split} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{split} < {bounds[0]} OR {split} IS NULL",
            *inner,
            f"{split} >= {bounds[-1]}",
        ]

    def _count(self, table: str) -> int:
        return int(self._value(f"SELECT COUNT(*) FROM {self._qualified(table)}"))

    def _value(self, query: str) -> str:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            result.next()
            return result.getString(1)

    def _execute(self, *commands: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            for command in commands:
                statement.executeUpdate(command)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a connection whose transaction is rolled back unless the caller commits it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _options(self, table: str) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": self._qualified(table),
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            "fetchsize": "10000",
        }

    def _qualified(self, table: str) -> str:
        return f"{_identifier(self.schema)}.{_identifier(table)}"


@dataclass(frozen=True)
class ParquetDatabase:
    """A Parquet-backed :class:`Database` for clusters without a database server."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        return Files(self.spark).exists(f"{self.folder}/{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def look_up(self, table: str, name: str, value: object) -> DataFrame:
        return self.read(table).filter(column(name) == value)

    def replace(
        self, table: str, rows: DataFrame, row_count: int | None = None
    ) -> None:
        with Files(self.spark).replacing(f"{self.folder}/{table}") as staging_dir:
            rows.write.parquet(staging_dir)
            written_df = self.spark.read.schema(rows.schema).parquet(staging_dir)
            if row_count is not None and written_df.count() != row_count:
                raise RuntimeError(
                    f"could not write exactly {row_count} rows to {table}"
                )


def new_database(spark: SparkSession) -> Database:
    """Create an empty database for one run.

    If ``spark.studylake.jdbc.url`` is set, create a new schema in that database. Otherwise, local
    sessions use embedded Derby. Cluster executors cannot reach an embedded database, so clusters
    fall back to Parquet tables in the shared directory.
    """
    url = spark.conf.get(URL_SETTING, None) or _embedded_url(spark)
    if url is None:
        log.warning(
            "%s is not set, so this run's tables are Parquet folders", URL_SETTING
        )
        return ParquetDatabase(spark, new_temp_path(spark, "database"))
    database = JdbcDatabase(spark, url, schema=f"run_{uuid.uuid4().hex}")
    database.create_schema()
    return database


def _embedded_url(spark: SparkSession) -> str | None:
    base_uri = urlparse(get_shared_folder(spark))
    if not is_local(spark) or base_uri.scheme not in ("", "file"):
        return None
    Path(base_uri.path).mkdir(parents=True, exist_ok=True)
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{base_uri.path}/derby.log"
    )
    return f"jdbc:derby:{base_uri.path}/derby;create=true"


def _find_partition_column(rows: DataFrame) -> tuple[str, str] | None:
    """Return the quoted name and literal format of the first range-partitionable column, if any."""
    candidates = (
        (name, dtype)
        for name, dtype in rows.dtypes
        if dtype in _PARTITION_LITERAL_FORMATS
    )
    return next(
        (
            (_identifier(name), _PARTITION_LITERAL_FORMATS[dtype])
            for name, dtype in candidates
        ),
        None,
    )


def _identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
