"""Build a globally sorted index of WARC archives with an external merge sort.

1. Each task reads its archives and sorts their captures into *runs* of bounded length.
2. Spark range-partitions all runs by the sort key. The key ends with the record's file offset, so
   even captures with the same URL and timestamp can be spread across partitions.
3. Each task merges the run segments in its partition with a loser tree and numbers the rows.
4. One summary row per partition provides the offsets that turn local numbers into global ones.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, when

from studylake.llm.tasks import Batches, map_batches
from studylake.llm.warc.archives import CAPTURES_SCHEMA, list_archives, scan_archives
from studylake.llm.warc.loser_tree import merge_runs
from studylake.llm.words import flag_run_starts
from studylake.workspace import ScratchSpace

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 250_000

_SORT_KEYS = ["url_key", "timestamp", "file", "offset"]
_READ_AHEAD = 64
_ROWS_PER_BATCH = 10_000


def build_capture_index(
    spark: SparkSession,
    archive_dir: str,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Index every response and revisit record in a directory of archives.

    Returns the ``CAPTURES_SCHEMA`` columns plus ``position``, the global row number, and
    ``capture_number``, the row number within each ``url_key``. Both are 1-based and ordered by URL
    key and timestamp, with ties broken by file and offset. Duplicate records are retained, and
    records without a URL sort first. A directory with no archives yields an empty DataFrame.
    ``run_captures`` and ``range_captures`` bound per-task memory and do not affect the result.
    """
    sort_runs = partial(_generate_sorted_runs, run_captures)
    with ScratchSpace(spark) as scratch:
        runs_df = scratch.write(
            map_batches(
                list_archives(spark, archive_dir),
                sort_runs,
                f"{CAPTURES_SCHEMA}, run long, place int",
            )
        )
        num_partitions = max(
            -(-runs_df.count() // range_captures), spark.sparkContext.defaultParallelism
        )
        segments_df = runs_df.repartitionByRange(
            num_partitions, *_SORT_KEYS
        ).sortWithinPartitions("run", "place")
        merged_schema = (
            f"{CAPTURES_SCHEMA}, range int, position long, capture_number long"
        )
        merged_df = scratch.keep(
            scratch.write(map_batches(segments_df, _merge_range, merged_schema))
        )
    return _number_across_ranges(merged_df)


def _generate_sorted_runs(run_captures: int, listed: Batches) -> Iterator[list]:
    captures = (capture for capture, _ in scan_archives(listed))
    run_id = TaskContext.get().partitionId() << 32
    while run := sorted(islice(captures, run_captures)):
        yield [*map(list, zip(*run)), np.full(len(run), run_id), np.arange(len(run))]
        run_id += 1


def _merge_range(batches: Batches) -> Iterator[list]:
    if not (batches := list(batches)):
        return
    segments = pa.concat_batches(batches)
    run_bounds = [
        *np.flatnonzero(flag_run_starts(segments["run"].to_numpy())).tolist(),
        len(segments),
    ]

    def iter_keys_with_index(start: int, stop: int) -> Iterator[tuple]:
        for chunk_start in range(start, stop, _READ_AHEAD):
            row_indices = range(chunk_start, min(chunk_start + _READ_AHEAD, stop))
            yield from zip(
                *(
                    segments[key].slice(chunk_start, len(row_indices)).to_pylist()
                    for key in _SORT_KEYS
                ),
                row_indices,
            )

    merged_keys = merge_runs([*map(iter_keys_with_index, run_bounds, run_bounds[1:])])
    url_groups = (group for _, group in groupby(merged_keys, key=itemgetter(0)))
    numbered_rows = (
        (key[-1], number) for group in url_groups for number, key in enumerate(group, 1)
    )
    captures = segments.drop_columns(["run", "place"])
    position = 1
    while chunk := list(islice(numbered_rows, _ROWS_PER_BATCH)):
        row_indices, capture_numbers = np.array(chunk).T
        range_ids = np.full(len(row_indices), TaskContext.get().partitionId())
        yield [
            *captures.take(row_indices).columns,
            range_ids,
            position + np.arange(len(row_indices)),
            capture_numbers,
        ]
        position += len(row_indices)


def _number_across_ranges(merged_df: DataFrame) -> DataFrame:
    range_stats_df = merged_df.groupBy("range").agg(
        count("*").alias("captures"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        max_by("capture_number", "position").alias("last_number"),
    )
    range_window = Window.orderBy("range")
    running_key_count = F.sum("last_number").over(
        Window.partitionBy("last_key").orderBy("range")
    )
    continues_previous_key = lag("last_key").over(range_window) == col("first_key")
    offsets_df = range_stats_df.withColumn("so_far", running_key_count).select(
        "range",
        (F.sum("captures").over(range_window) - col("captures")).alias("all_before"),
        when(continues_previous_key, lag("so_far").over(range_window))
        .otherwise(0)
        .alias("same_before"),
    )
    is_first_key = (col("capture_number") == col("position")).cast("int")
    global_numbers = {
        "capture_number": col("capture_number") + col("same_before") * is_first_key,
        "position": col("position") + col("all_before"),
    }
    return (
        merged_df.join(offsets_df, "range")
        .withColumns(global_numbers)
        .drop(*offsets_df.columns)
    )
