"""A Parquet table partitioned by the year, month and day of each row's event time."""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, make_date, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from studylake.functions.columns import column, require_distinct_names
from studylake.functions.times import DATE_PARTS, add_date_parts, date_literal
from studylake.operators.combine import create_empty_df
from studylake.operators.records import DeclaredSchema
from studylake.session import overriding
from studylake.sources.files import Files
from studylake.sources.reports import Reports

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_PARTITION_GLOB = "year=*/month=*/day=*"


def partition_date() -> Column:
    """Return a row's partition date, or null for undated rows. Filters on it prune partitions."""
    return make_date(*DATE_PARTS)


@dataclass(frozen=True)
class Lake:
    """The date-partitioned table for one feed. Rows without a timestamp go to the null partition.

    The feed's schema may evolve between writes; see :meth:`declare`.

    Attributes:
        extra_columns: DDL for the columns that a job stores in addition to the feed's.
    """

    spark: SparkSession
    path: str
    schema: DeclaredSchema
    extra_columns: str | None = None

    def __post_init__(self) -> None:
        if self.schema.date_column is None:
            raise ValueError(
                "a lake is partitioned by date, so its schema needs a date column"
            )

    @property
    def row_type(self) -> StructType:
        """The data schema, excluding partition columns."""
        extra_fields = (
            StructType.fromDDL(self.extra_columns) if self.extra_columns else []
        )
        return StructType([*self.schema.stored_type, *extra_fields])

    @property
    def compaction_note(self) -> str:
        """The path of the marker file that is non-empty while compaction overwrites partitions."""
        return f"{self.path}/_compaction/unfinished"

    @property
    def reports(self) -> Reports:
        return Reports(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, including the ``year``, ``month`` and ``day`` partition columns."""
        parts = [StructField(part, IntegerType()) for part in DATE_PARTS]
        return self.spark.read.schema(StructType([*self.row_type, *parts])).parquet(
            self.path
        )

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning all other partitions."""
        return self.read().filter(partition_date().between(start_date, end_date))

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the partitions for the given days. None selects the null partition."""
        predicate = partition_date().isin(
            [date_literal(day) for day in days if day is not None]
        )
        return self.read().filter(
            predicate | partition_date().isNull() if None in days else predicate
        )

    def list_files(self) -> DataFrame:
        """List the partition values and ``size`` of each data file without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        # An empty lake has no directories to infer the partition columns from.
        parts = (
            (col(part) if part in files_df.columns else lit(None))
            .cast("int")
            .alias(part)
            for part in DATE_PARTS
        )
        return files_df.select(*parts, col("length").alias("size"))

    def append(self, rows: DataFrame) -> None:
        """Append rows to their date partitions."""
        self.declare()
        self._by_day(rows).write.parquet(
            self.path, mode="append", partitionBy=DATE_PARTS
        )

    def append_once(self, rows: DataFrame, load_id: str) -> int:
        """Append rows idempotently, keyed by ``load_id``, and return the row count.

        Files are staged, marked complete and then moved into the lake. A load interrupted before
        the marker is written starts over; one interrupted afterwards moves the remaining files.

        Raises:
            ValueError: ``load_id`` was already used for different rows. New data needs a new ID.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(f"a load id must be a plain folder name, not {load_id!r}")
        self.declare()
        files = Files(self.spark)
        staging_dir = f"{self.path}/_loads/{load_id}"
        if marker := files.read_note(f"{staging_dir}/_content"):
            stats = json.loads(marker)
            input_stats = _count_and_checksum(rows)
            if input_stats != stats:
                detail = f"{stats['rows']} rows, and these {input_stats['rows']} are not the same"
                raise ValueError(f"the load {load_id!r} has been made with {detail}")
        else:
            partitioned_df = self._by_day(rows)
            writer = partitioned_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(staging_dir, mode="overwrite", partitionBy=DATE_PARTS)
            stats = _count_and_checksum(
                self.spark.read.schema(partitioned_df.schema).parquet(staging_dir)
            )
            files.write_note(f"{staging_dir}/_content", json.dumps(stats))
        self.move_in(staging_dir)
        return stats["rows"]

    def move_in(self, staging_dir: str) -> None:
        """Move staged data with the lake's partition layout into the lake. New partitions move as
        whole directories, and the remaining files move concurrently. Rerun if interrupted.
        """
        files = Files(self.spark)
        new_partitions = set(files.find(staging_dir, _DAY_PARTITION_GLOB)) - set(
            files.find(self.path, _DAY_PARTITION_GLOB)
        )
        files.move_all(staging_dir, self.path, sorted(new_partitions))
        files.move_all(
            staging_dir,
            self.path,
            files.find(staging_dir, f"{_DAY_PARTITION_GLOB}/*.parquet"),
        )

    def declare(self) -> None:
        """Merge the declared schema into the stored schema without rewriting data files.

        Columns may be added or omitted, and integers may widen to doubles.
        ``spark.read.parquet(path)`` then returns every column, null in rows written without it.

        Raises:
            ValueError: A column's declared type is incompatible with its stored type.
        """
        self.require_writable()
        stored_schema = self._stored_type()
        types = {field.name: field.dataType for field in stored_schema}
        for field in self.row_type:
            old_type = types.get(field.name, field.dataType)
            new_type = field.dataType
            if old_type != new_type and (old_type, new_type) != (
                IntegerType(),
                DoubleType(),
            ):
                detail = f"{old_type.simpleString()} and cannot become {new_type.simpleString()}"
                raise ValueError(
                    f"column {field.name!r} of {self.path} is stored as {detail}"
                )
            types[field.name] = new_type
        require_distinct_names(types)
        merged_schema = StructType([StructField(*field) for field in types.items()])
        files = Files(self.spark)
        has_changed = merged_schema != stored_schema
        has_mixed_schemas = stored_schema.names and (
            has_changed or len(stored_schema) > len(self.row_type)
        )
        if has_mixed_schemas and (
            has_changed or not files.exists(f"{self.path}/_common_metadata")
        ):
            self._write_summary(merged_schema)
        if has_changed:
            files.write_note(f"{self.path}/_columns.json", merged_schema.json())

    def replace_days(self, rows: DataFrame, file_by_file: bool = False) -> None:
        """Overwrite the date partitions present in ``rows``, leaving all others unchanged.

        Args:
            file_by_file: Skip the shuffle for rows that are read from a lake and so are already
                partitioned by date. Each task streams one input file, or a split of a large one,
                into a new file.
        """
        self.declare()
        if not file_by_file:
            self.overwrite_partitions(self._by_day(rows))
            return
        with (
            # A high open cost stops Spark packing files, possibly of different days, into one task.
            overriding(self.spark, "spark.sql.files.openCostInBytes", "1t"),
            # Skip the partition sort: a task's rows share one date, so it would only waste memory.
            overriding(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
        ):
            self.overwrite_partitions(
                add_date_parts(rows, self.schema.stored_date_column)
            )

    def overwrite_partitions(self, partitioned_df: DataFrame) -> None:
        """Overwrite partitions like :meth:`replace_days`, for rows that already have partition
        columns and are distributed across tasks."""
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=DATE_PARTS)

    def replace_with_nothing(self, day: date | None) -> None:
        """Truncate one date partition, which :meth:`replace_days` cannot do."""
        self.require_writable()
        values = (
            (day.year, day.month, day.day)
            if day
            else [_NULL_PARTITION] * len(DATE_PARTS)
        )
        partition_dir = "/".join(
            f"{part}={value}" for part, value in zip(DATE_PARTS, values)
        )
        empty_df = create_empty_df(self.spark, self.row_type)
        empty_df.write.parquet(f"{self.path}/{partition_dir}", mode="overwrite")

    def leftovers(self) -> list[str]:
        """List staging directories with uncommitted data from interrupted loads and compactions."""
        files = Files(self.spark)
        staged_globs = (
            f"{run}/{_DAY_PARTITION_GLOB}/*.parquet"
            for run in ("_loads/*", "_compaction/*/*")
        )
        patterns = ("_loads/*/_temporary", "_compaction/*/_temporary", *staged_globs)
        paths = (
            name.split("/")
            for pattern in patterns
            for name in files.find(self.path, pattern)
        )
        return sorted(
            {f"{self.path}/{operation}/{run_id}" for operation, run_id, *_ in paths}
        )

    def require_declared_columns(self) -> None:
        """Raise if stored columns are missing from the declared schema. Such a schema does not
        match this lake, and a rewrite would drop those columns."""
        if missing := sorted(set(self._stored_type().names) - set(self.row_type.names)):
            raise ValueError(
                f"the schema given for {self.path} would drop its columns {missing}"
            )

    def require_writable(self) -> None:
        """Raise if a compaction is unfinished or the path is a streaming sink, since new rows
        would be lost or invisible to readers."""
        files = Files(self.spark)
        if files.read_note(self.compaction_note):
            raise RuntimeError(
                f"finish the interrupted compaction of {self.path} before writing"
            )
        if files.exists(f"{self.path}/_spark_metadata"):
            raise RuntimeError(
                f"{self.path} is a stream's sink, whose readers ignore other files"
            )

    def _stored_type(self) -> StructType:
        """Return the schema of all columns ever declared, or infer it if none was recorded."""
        files = Files(self.spark)
        if schema_json := files.read_note(f"{self.path}/_columns.json"):
            return StructType.fromJson(json.loads(schema_json))
        if files.find(self.path, "year=*"):
            return self.spark.read.parquet(self.path).drop(*DATE_PARTS).schema
        return StructType()

    def _write_summary(self, schema: StructType) -> None:
        """Write ``_common_metadata``, which Parquet schema inference prefers over data files."""
        files = Files(self.spark)
        with files.scratch_folder(f"{self.path}/_loads") as temp_dir:
            create_empty_df(self.spark, schema).write.parquet(temp_dir, mode="append")
            footer = files.read_bytes(
                f"{temp_dir}/{files.find(temp_dir, '*.parquet')[0]}"
            )
            files.write_bytes(f"{self.path}/_common_metadata", footer)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return add_date_parts(rows, self.schema.stored_date_column).hint(
            "rebalance", *DATE_PARTS
        )


def _count_and_checksum(rows: DataFrame) -> dict[str, int]:
    """Return the row count and an order-independent checksum."""
    data_columns = [*map(column, rows.drop(*DATE_PARTS).columns)]
    # xxhash64 skips nulls, so include null flags to distinguish which column holds a value.
    hashes = xxhash64(*data_columns, *map(isnull, data_columns)).cast("decimal(20, 0)")
    count, checksum = rows.agg(F.count(lit(1)), F.sum(hashes)).first()
    return {"rows": count, "checksum": int(checksum or 0)}
