"""Replay archived lines through a streaming job to backfill its table or test a change.

The lines are split into batches by arrival time. Each batch is moved into the job's input folder,
and the job resumes from its checkpoint, processes the available data and stops.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

from studylake.functions.times import epoch_micros
from studylake.operators.combine import union_all
from studylake.session import overriding
from studylake.sources.files import Files
from studylake.sources.landing import payload_as_single_line
from studylake.streaming.runner import (
    StreamJob,
    StreamRun,
    read_archive_stream,
    read_line_stream,
)
from studylake.workspace import new_temp_path

_LINES_PER_PARTITION = 100_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def draining_run(spark: SparkSession) -> StreamRun:
    """Create a run in a new temporary folder that stops after processing all available data."""
    folder = new_temp_path(spark, "stream")
    return StreamRun(spark, f"{folder}/table", f"{folder}/checkpoint", drain=True)


def replay(
    job: StreamJob, *archives: DataFrame, deliveries: int = 2, as_text: bool = False
) -> DataFrame:
    """Replay the archives through a draining job in ``received_at`` order and return its result.

    Args:
        deliveries: Number of roughly equal batches. It does not affect the result, but all groups
            in a batch are held in state at once, so use more batches for a large archive.
        as_text: Write only the payloads as text files, instead of all columns as Parquet.
    """
    if not job.run.drain:
        raise ValueError("only a job that drains can be replayed")
    spark = job.run.spark
    line_count, cutoffs = _compute_batch_boundaries(archives, deliveries)
    for streams in replay_in_batches(
        archives, [_arrival_micros() <= cutoff for cutoff in cutoffs], as_text
    ):
        with overriding(
            spark,
            _SHUFFLE_PARTITIONS_SETTING,
            str(_state_partitions(spark, line_count)),
        ):
            query = job.start(*streams)
        query.awaitTermination()
    return job.result()


def replay_in_batches(
    archives: Sequence[DataFrame],
    cutoff_conditions: Sequence[Column],
    as_text: bool = False,
) -> Iterator[list[DataFrame]]:
    """Create one stream per archive and yield the streams after publishing each batch. A line goes
    in the batch of its first match in ``cutoff_conditions``, or in the final batch if none match.
    """
    spark = archives[0].sparkSession
    batch_cases = (
        when(condition, batch_index)
        for batch_index, condition in enumerate(cutoff_conditions)
    )
    assigned_batch = coalesce(*batch_cases, lit(len(cutoff_conditions)))
    folders = [new_temp_path(spark, "replay") for _ in archives]
    streams = [
        _stage_batches(lines.withColumn("delivery", assigned_batch), folder, as_text)
        for lines, folder in zip(archives, folders)
    ]
    for batch_index in range(len(cutoff_conditions) + 1):
        for folder in folders:
            _publish_batch(Files(spark), folder, batch_index)
        yield streams


def _arrival_micros() -> Column:
    return epoch_micros(col("received_at"))


def _compute_batch_boundaries(
    archives: Sequence[DataFrame], deliveries: int
) -> tuple[int, list[int]]:
    """Return the line count and the arrival-time cutoff of every batch except the last."""
    fractions = [batch_index / deliveries for batch_index in range(deliveries)]
    arrivals = union_all(
        lines.select(_arrival_micros().alias("arrival")) for lines in archives
    )
    count, quantiles = arrivals.agg(
        F.count("*"), percentile_approx("arrival", fractions)
    ).first()
    return count, (quantiles or [])[1:]


def _state_partitions(spark: SparkSession, line_count: int) -> int:
    """Choose the number of state partitions: at least one per core, capped at the session setting.
    Spark cannot coalesce state partitions and commits each one in every batch, so a small archive
    gets fewer."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, line_count // _LINES_PER_PARTITION
    )
    return min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))


def _publish_batch(fs: Files, folder: str, batch_index: int) -> None:
    staging_path = f"{folder}/pending/delivery={batch_index}"
    if fs.exists(staging_path):
        fs.move(staging_path, f"{folder}/inbox/{batch_index}")


def _stage_batches(lines: DataFrame, folder: str, as_text: bool) -> DataFrame:
    """Stage all batches in one pass and return the stream that will read them once published."""
    spark = lines.sparkSession
    staging_path = f"{folder}/pending"
    input_path = f"{folder}/inbox"
    Files(spark).make_folder(input_path)
    if as_text:
        lines.select("delivery", payload_as_single_line()).write.partitionBy(
            "delivery"
        ).text(staging_path)
        return read_line_stream(spark, "text", path=input_path)
    lines.write.partitionBy("delivery").parquet(staging_path)
    return read_archive_stream(spark, input_path)
