"""Helpers for writing test tables and comparing results."""

import itertools
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.operators.combine import create_literal_df
from studylake.registry import with_shared_inputs
from studylake.sources.tables import SCHEMAS, table_path
from studylake.workspace import get_shared_folder


def write_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write every table to the folder. Omitted tables are empty and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = pa.Table.from_pylist(
            list(rows.get(name, [])), to_arrow_schema(spark_schema)
        )
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Query the folder's tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Return the rows of a query, which may reference the library's shared SQL inputs."""
    return run_sql(folder, with_shared_inputs(statement))[1]


def create_payload_df(spark: SparkSession, payloads: Iterable[str]) -> DataFrame:
    return create_literal_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(func: Callable, call_number: int) -> Callable:
    """Wrap ``func`` to raise :class:`Stopped` on call ``call_number`` (1-based)."""
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stopped
        return func(*args, **kwargs)

    return wrapper


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def list_data_files(folder: str | Path) -> set[Path]:
    """Return the folder's Parquet files, excluding hidden paths that readers skip."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        path
        for path in root.rglob("*.parquet")
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }


def read_latest_report(spark: SparkSession, name: str) -> dict:
    """Return the metrics from the latest report with this name in any query's folder."""
    report_paths = Path(get_shared_folder(spark).removeprefix("file:")).glob(
        f"*/_reports/{name}/*.json"
    )
    return json.loads(max(report_paths, key=lambda path: path.name).read_text())


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in rows.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total size of the shuffle files it leaves on disk (local mode)."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for folder in disk_manager.localDirsString():
            for path in Path(folder).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in sizes_before
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
