"""Compact the small files left by frequent appends into fewer, larger files.

The lake is already partitioned by day, so each task merges whole files from one partition into a
single file. A partition is shuffled only if its files must be split to approach the target size.
"""

import heapq
import json
import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from studylake.functions.times import DATE_PARTS, date_literal
from studylake.operators.combine import create_empty_df, create_literal_df, union_all
from studylake.plans.lake.counts import count_by_day
from studylake.session import overriding
from studylake.sources.files import Files
from studylake.sources.lake import Lake, partition_date
from studylake.workspace import checkpoint

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Merge whole files only if no output file would exceed this multiple of the target size.
_FILE_SIZE_TOLERANCE = 1.25
# Each merged file adds a scan to the query plan, so a large lake is staged in several jobs.
_FILES_PER_JOB = 128
# Used for both maxPartitionBytes and openCostInBytes so that each task reads one whole file.
_WHOLE_FILE_SPLIT_SIZE = "1t"

_FILE_NUMBER = "target_file_number"
_IS_FIRST = "first_of_day"
_TO_REPLACE = "_to_replace"


@dataclass(frozen=True)
class _PartitionPlan:
    """Compaction plan for one daily partition, including its target file count.

    Attributes:
        merges: Input file names for each output file. Empty if the input files must be split.
    """

    day: date | None
    rows: int
    files: int
    merges: list[list[str]]


def compact(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with more files than their size requires. Returns pre-compaction stats.

    New files are staged and their row counts verified before they replace the old ones. The next
    call resumes an interrupted compaction; until then the lake rejects other writes.
    Concurrent writes during compaction are not supported.
    """
    resume_compaction(lake)
    stats_df = checkpoint(_partition_stats_with_files(lake))
    target_file_count = _files_needed(target_file_bytes)
    to_compact_df = stats_df.filter(col("files") > target_file_count).select(
        partition_date(), "rows", target_file_count, "listing"
    )
    plans = [
        _PartitionPlan(
            day,
            rows,
            files,
            _bin_pack_files(listing, files, _FILE_SIZE_TOLERANCE * target_file_bytes),
        )
        for day, rows, files, listing in to_compact_df.collect()
    ]
    if plans:
        _rewrite_partitions(lake, plans)
    lake.reports.add(
        "compaction", days=len(plans), files=sum(plan.files for plan in plans)
    )
    return stats_df.drop("listing")


def _files_needed(target_file_bytes: int) -> Column:
    return ceil(col("bytes") / target_file_bytes)


def compute_partition_stats(
    lake: Lake,
    prior_stats: DataFrame | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return ``rows``, ``files`` and ``bytes`` per partition without reading any data columns.

    Args:
        prior_stats: Stats just returned by :func:`compact` for ``target_file_bytes``. Compaction
            has verified the rewritten partitions' row counts, so only a file listing is needed.
    """
    if prior_stats is None:
        return _partition_stats_with_files(lake).drop("listing")
    file_stats_df = (
        lake.list_files()
        .groupBy(partition_date().alias("date"))
        .agg(
            F.count(lit(1)).cast("int").alias("files_now"),
            F.sum("size").alias("bytes_now"),
        )
    )
    # Untouched partitions keep their prior stats, which, unlike the listing, exclude empty files.
    was_rewritten = col("files") > _files_needed(target_file_bytes)
    return file_stats_df.join(
        broadcast(prior_stats), partition_date().eqNullSafe(col("date"))
    ).select(
        *DATE_PARTS,
        "rows",
        when(was_rewritten, col("files_now")).otherwise(col("files")).alias("files"),
        when(was_rewritten, col("bytes_now")).otherwise(col("bytes")).alias("bytes"),
    )


def _partition_stats_with_files(lake: Lake) -> DataFrame:
    size = col("_metadata.file_size").alias("size")
    file_stats_df = (
        lake.read().groupBy(*DATE_PARTS, "_metadata.file_name", size).count()
    )
    return file_stats_df.groupBy(*DATE_PARTS).agg(
        F.sum("count").alias("rows"),
        F.count(lit(1)).cast("int").alias("files"),
        F.sum("size").alias("bytes"),
        collect_list(struct("size", "file_name")).alias("listing"),
    )


def compact_and_report(
    lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the click lake and return daily row, event and before/after file counts."""
    prior_stats = compact(lake, target_file_bytes)
    before_df = prior_stats.select(
        partition_date().alias("date"), col("files").alias("files_before")
    )
    after_df = compute_partition_stats(lake, prior_stats, target_file_bytes).select(
        partition_date().alias("date_after"), col("files").alias("files_after")
    )
    return (
        count_by_day(lake.read())
        .join(broadcast(before_df), partition_date().eqNullSafe(col("date")))
        .join(broadcast(after_df), partition_date().eqNullSafe(col("date_after")))
        .drop("date", "date_after")
    )


def resume_compaction(lake: Lake) -> None:
    """Resume a compaction that was interrupted while publishing partitions, if there is one."""
    if marker := Files(lake.spark).read_note(lake.compaction_note):
        log.warning("finishing an interrupted compaction of %s", lake.path)
        _publish(lake, json.loads(marker))


def _bin_pack_files(
    listing: list[tuple[int, str]], files: int, max_bytes: float
) -> list[list[str]]:
    """Greedily assign input files, largest first, to the smallest of ``files`` bins. Returns the
    file names per bin, or an empty list if any bin would exceed ``max_bytes``."""
    bins = [(0, bin_index, []) for bin_index in range(files)]
    for size, name in sorted(listing, reverse=True):
        bin_bytes, bin_index, names = bins[0]
        if bin_bytes + size > max_bytes:
            return []
        names.append(name)
        heapq.heapreplace(bins, (bin_bytes + size, bin_index, names))
    return [names for _, _, names in bins]


def _rewrite_partitions(lake: Lake, days: list[_PartitionPlan]) -> None:
    lake.require_declared_columns()
    lake.declare()
    expected = {str(plan.day or ""): plan.rows for plan in days}
    files_per_job = max(_FILES_PER_JOB, lake.spark.sparkContext.defaultParallelism)
    with _one_task_per_file(lake.spark):
        for batch_index, batch in enumerate(_batch_partitions(days, files_per_job)):
            partitioned_df = _with_file_numbers(lake, batch)
            flagged_df = partitioned_df.withColumn(
                _IS_FIRST, col(_FILE_NUMBER) == 0
            ).drop(_FILE_NUMBER)
            _stage(lake, flagged_df, "append" if batch_index else "overwrite")
    with _footer_count_pushdown(lake.spark):
        _verify(_staging_lake(lake).read(), expected)
    fs = Files(lake.spark)
    fs.write_note(
        _staging_lake(lake, _TO_REPLACE).path, "the days still have their old files"
    )
    fs.write_note(lake.compaction_note, json.dumps(expected))
    _publish(lake, expected)


def _staging_lake(lake: Lake, part: str = "") -> Lake:
    return replace(lake, path=f"{lake.path}/_compaction/new/{part}")


def _stage(lake: Lake, laid_out: DataFrame, mode: str = "overwrite") -> None:
    writer = laid_out.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        _staging_lake(lake).path, mode=mode, partitionBy=[_IS_FIRST, *DATE_PARTS]
    )


def _batch_partitions(
    days: list[_PartitionPlan], files: int
) -> list[list[_PartitionPlan]]:
    """Group consecutive partition plans into batches of roughly ``files`` output files."""
    batches: dict[int, list[_PartitionPlan]] = {}
    for plan, offset in zip(days, accumulate((plan.files for plan in days), initial=0)):
        batches.setdefault(offset // files, []).append(plan)
    return list(batches.values())


@contextmanager
def _one_task_per_file(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark so that each write task streams its rows into one file."""
    with (
        # Skip the sort by partition: a task's rows all share one day, so it would only spill.
        overriding(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
        # A union of single-partition DataFrames would otherwise run as a single task.
        overriding(spark, "spark.sql.unionOutputPartitioning", "false"),
        # Let the branches of the union reuse the same generated code.
        overriding(spark, "spark.sql.codegen.useIdInClassName", "false"),
    ):
        yield


def _with_file_numbers(lake: Lake, days: list[_PartitionPlan]) -> DataFrame:
    """Read the days into one Spark partition per output file, numbering each day's files from 0."""
    lake_df = lake.read()
    day = partition_date()
    file_name = col("_metadata.file_name")
    dfs = [
        lake_df.filter(
            day.eqNullSafe(date_literal(plan.day)) & file_name.isin(input_files)
        )
        .withColumn(_FILE_NUMBER, lit(file_number))
        .coalesce(1)
        for plan in days
        for file_number, input_files in enumerate(plan.merges)
    ]
    if plans_to_split := [plan for plan in days if not plan.merges]:
        dfs.append(_distribute_rows(lake, plans_to_split))
    return union_all(dfs)


def _distribute_rows(lake: Lake, days: list[_PartitionPlan]) -> DataFrame:
    """Hash-partition each day's rows by source file and row index, so duplicates cause no skew."""
    offsets = accumulate((plan.files for plan in days), initial=0)
    plan_df = create_literal_df(
        lake.spark,
        [
            (date_literal(plan.day), offset, plan.files)
            for plan, offset in zip(days, offsets)
        ],
        "_day date, _first_file int, _files int",
    )
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    partition_id = col("_first_file") + col(_FILE_NUMBER)
    return (
        lake.read_days([plan.day for plan in days])
        .withColumn(_FILE_NUMBER, position_hash)
        .join(broadcast(plan_df), partition_date().eqNullSafe(col("_day")))
        .withColumn(_FILE_NUMBER, pmod(_FILE_NUMBER, "_files").cast("int"))
        .repartitionById(sum(plan.files for plan in days), partition_id)
        .drop(*plan_df.columns)
    )


def _publish(lake: Lake, expected: dict[str, int]) -> None:
    """Overwrite each partition with its first staged file, move in the rest and verify row counts.
    Safe to resume repeatedly; no rows remain in the staging directory on completion.

    The library never deletes data directly, so the first step uses Spark's partition overwrite.
    Only that step rewrites rows, and it writes at most one file per partition regardless of size.
    """
    fs = Files(lake.spark)
    marker_path = _staging_lake(lake, _TO_REPLACE).path
    if fs.read_note(marker_path):
        with (
            _one_task_per_file(lake.spark),
            overriding(
                lake.spark, "spark.sql.files.maxPartitionBytes", _WHOLE_FILE_SPLIT_SIZE
            ),
            overriding(
                lake.spark, "spark.sql.files.openCostInBytes", _WHOLE_FILE_SPLIT_SIZE
            ),
        ):
            lake.overwrite_partitions(_staging_lake(lake, f"{_IS_FIRST}=true").read())
        fs.write_note(marker_path, "")
    lake.move_in(_staging_lake(lake, f"{_IS_FIRST}=false").path)
    days = [date.fromisoformat(day) if day else None for day in expected]
    with _footer_count_pushdown(lake.spark):
        _verify(lake.read_days(days), expected)
    _stage(
        lake,
        create_empty_df(lake.spark, lake.read().schema).withColumn(
            _IS_FIRST, lit(True)
        ),
    )
    fs.write_note(lake.compaction_note, "")


@contextmanager
def _footer_count_pushdown(spark: SparkSession) -> Iterator[None]:
    """Enable aggregate pushdown so that row counts come from Parquet footers. Applies only to
    DataFrames that are both created and counted inside the context."""
    with (
        overriding(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        # Only the DataSource V2 Parquet reader supports aggregate pushdown.
        overriding(spark, "spark.sql.sources.useV1SourceList", ""),
    ):
        yield


def _verify(rows: DataFrame, expected: dict[str, int]) -> None:
    """Check daily row counts against ``expected``, keyed by ISO date (empty string for null)."""
    # Count pushdown requires grouping by exactly the partition columns.
    by_partition = rows.groupBy(
        *(name for name in (_IS_FIRST, *DATE_PARTS) if name in rows.columns)
    )
    actual: Counter[str] = Counter()
    for day, count in by_partition.count().select(partition_date(), "count").collect():
        actual[str(day or "")] += count
    if actual != expected:
        mismatched_days = sorted(
            {day or "no date" for day, _ in actual.items() ^ expected.items()}
        )
        raise RuntimeError(
            f"compaction changed the row count of {', '.join(mismatched_days)}"
        )
