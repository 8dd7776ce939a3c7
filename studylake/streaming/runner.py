"""Streaming sources, run configuration and the base class for streaming jobs."""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from studylake.operators.records import PAYLOAD
from studylake.sources.files import Files
from studylake.sources.tables import STREAM_LINES_SCHEMA

BATCH_INTERVAL = "1 minute"

_SOURCE_DEFAULTS = {
    "text": {"lineSep": "\n", "recursiveFileLookup": "true"},
    "socket": {"host": "localhost", "port": "9999"},
}


def read_line_stream(
    spark: SparkSession, source: str = "text", **options: str
) -> DataFrame:
    """Stream text lines into a ``payload`` column from any Spark source with a ``value`` column.

    ``text`` watches the folder ``path``, ``socket`` connects to ``host`` and ``port``, and
    ``kafka`` takes that connector's options. The socket source is not replayable, so only the other
    two survive a restart without data loss.
    """
    reader = spark.readStream.format(source).options(
        **_SOURCE_DEFAULTS.get(source, {}) | options
    )
    return reader.load().select(col("value").cast("string").alias(PAYLOAD))


def read_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines with ``line_id`` and ``received_at`` from Parquet files arriving in a folder."""
    return spark.readStream.schema(STREAM_LINES_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class StreamRun:
    """The output folder, checkpoint location and trigger settings of a streaming query.

    Attributes:
        interval: The trigger interval between micro-batches.
        drain: Process all available data and then stop, instead of running indefinitely.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    interval: str = BATCH_INTERVAL
    drain: bool = False

    def start(self, writer: DataStreamWriter, layout: str = "") -> StreamingQuery:
        """Start the query. Its checkpoint is bound to the output folder and its ``layout``."""
        self._claim_checkpoint(self.output + layout)
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def last_batch(self) -> int:
        """Return the ID of the last batch committed to the checkpoint, or -1 if there is none."""
        commits = Files(self.spark).find(f"{self.checkpoint}/commits", "[0-9]*")
        return max((int(name) for name in commits if name.isdigit()), default=-1)

    def stream_id(self) -> str:
        """Return a started query's ID, which is stable across restarts from the same checkpoint."""
        return json.loads(Files(self.spark).read_note(f"{self.checkpoint}/metadata"))[
            "id"
        ]

    def _claim_checkpoint(self, output: str) -> None:
        """Bind the checkpoint to ``output``, or raise if it is bound to another. Resuming into a
        different folder would skip all lines that were already processed."""
        fs = Files(self.spark)
        marker_path = f"{self.checkpoint}/output_folder"
        bound_output = fs.read_note(marker_path)
        if not bound_output:
            fs.write_note(marker_path, output)
        elif bound_output != output:
            raise ValueError(
                f"{self.checkpoint} is the checkpoint of {bound_output}, not {output}"
            )


class StreamJob(ABC):
    """Base class for a streaming job that maintains an output table."""

    def __init__(self, run: StreamRun) -> None:
        self.run = run

    @abstractmethod
    def start(self, *lines: DataFrame) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Write any rows that are not yet final, and return the output table."""
