"""The batch entry point and its three modes.

``etl`` overwrites a database table from an export, ``datalake`` appends JSON lines to a lake, and
``pivot`` builds the feature snapshot from a lake. Each returns the number of rows written.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, zeroifnull

from studylake.operators.pivot import pivot_counts
from studylake.operators.records import (
    DeclaredSchema,
    explode_array_records,
    drop_blank_lines,
    parse_arrays,
    parse_and_rename_records,
)
from studylake.plans.features.accesses import CATEGORY, SNAPSHOT_FILES, TOTAL, USER
from studylake.sources.database import Database
from studylake.sources.files import read_lines
from studylake.sources.lake import Lake
from studylake.sources.reports import Reports
from studylake.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


class ExportRejectedError(ValueError):
    """Raised when an export contains malformed lines. No rows are loaded."""


@dataclass(frozen=True)
class Destination:
    """Output targets for a batch run, and the run date used for its snapshots."""

    spark: SparkSession
    run_date: date
    lake_root: str | None = None
    database: Database | None = None

    def tables(self) -> Database:
        if self.database is None:
            raise ValueError("this job needs a database")
        return self.database

    def lake(self, name: str, schema: DeclaredSchema) -> Lake:
        return Lake(self.spark, f"{self._root()}/{name}", schema)

    def snapshots(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.spark, self._root(), name)

    def reports(self) -> Reports:
        return Reports(self.spark, self._root())

    def report(self, name: str, **metrics: object) -> None:
        """Save metrics for the output ``name`` under the lake root, or log them if it is unset."""
        if self.lake_root is None:
            log.info("%s: %s", name, metrics)
        else:
            self.reports().add(name, run_date=self.run_date, **metrics)

    def _root(self) -> str:
        if self.lake_root is None:
            raise ValueError("this job needs a lake root")
        return self.lake_root


def load_table(
    source: str,
    name: str,
    destination: Destination,
    schema: DeclaredSchema,
    whole_files: bool = False,
) -> int:
    """Overwrite the table ``name`` with the records in ``source``, which contains one JSON array
    per line, or one per file if ``whole_files`` is set.

    Raises:
        ExportRejectedError: A line is not an array of objects matching the schema. A full
            overwrite would silently lose that line's rows, so the table is left unchanged.
    """
    lines = read_lines(destination.spark, source, whole_files)
    records = col("records")
    malformed_count, row_count = (
        parse_arrays(lines, schema.for_validation())
        .agg(count_if(records.isNull()), zeroifnull(F.sum(array_size(records))))
        .first()
    )
    if malformed_count:
        destination.report(
            name, mode="etl", source=source, refused_lines=malformed_count
        )
        raise ExportRejectedError(
            f"{source} has {malformed_count} faulty line(s); {name} is unchanged"
        )
    destination.tables().replace(name, explode_array_records(lines, schema), row_count)
    return row_count


def load_lake(
    source: str,
    name: str,
    destination: Destination,
    schema: DeclaredSchema,
    load_id: str | None = None,
) -> int:
    """Append non-blank lines in ``source`` to the lake ``name``. Malformed lines become null rows.

    With a ``load_id``, the load is idempotent and resumable, and is rejected if the input has
    changed between attempts. Without one, every call appends.
    """
    parsed_df = parse_and_rename_records(
        drop_blank_lines(read_lines(destination.spark, source)), schema
    )
    return destination.lake(name, schema).append_once(
        parsed_df, load_id or uuid.uuid4().hex
    )


def build_features(
    source: str,
    name: str,
    destination: Destination,
    schema: DeclaredSchema | None = None,
    user_column: str = USER,
    category_column: str = CATEGORY,
    max_files: int | None = SNAPSHOT_FILES,
) -> int:
    """Pivot event counts from ``source`` by user and category into the run's snapshot ``name``.

    ``schema`` is only required if the lake may have no files to infer it from.
    """
    reader = destination.spark.read
    events = (reader.schema(schema.stored_type) if schema else reader).parquet(source)
    features_df = pivot_counts(events, user_column, category_column, TOTAL)
    return (
        destination.snapshots(name)
        .write(features_df, destination.run_date, max_files)
        .count()
    )


MODES = {"etl": load_table, "datalake": load_lake, "pivot": build_features}


def run_batch(
    mode: str, source: str, name: str, destination: Destination, **options: Any
) -> int:
    """Run one mode on ``source`` to produce the output ``name``, and report its row count."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use {', '.join(MODES)}")
    row_count = MODES[mode](source, name, destination, **options)
    destination.report(name, mode=mode, source=source, rows=row_count)
    return row_count
