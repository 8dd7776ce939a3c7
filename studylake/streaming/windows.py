"""Event-time window aggregations that use a watermark to bound their state."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from studylake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_instant,
    seconds,
    to_instant,
)
from studylake.operators.combine import create_empty_df
from studylake.operators.records import DeclaredSchema, parse_and_rename_records
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import ProvisionalTable

EVENT_TIME = "event_time"

# Maximum skew between event time and arrival time before the sender's clock is deemed unreliable.
CLOCK_TOLERANCE = HOUR

# The watermark starts at the Unix epoch and drops all events up to it, so shift event times past
# 1970. Shifting by whole days preserves window alignment.
_EVENT_TIME_OFFSET = 720_000 * DAY


def is_on_time(event_time: Column, tolerance: int = CLOCK_TOLERANCE) -> Column:
    """Check whether ``event_time`` is within ``tolerance`` seconds of ``received_at``."""
    return F.abs(event_time - col("received_at")) <= seconds(tolerance)


def parse_on_time_records(
    lines: DataFrame,
    schema: DeclaredSchema,
    tolerance: int = CLOCK_TOLERANCE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse ``lines`` and return records with a valid, on-time timestamp, keeping ``received_at``."""
    records = parse_and_rename_records(lines, schema, keep=["received_at", *keep])
    return records.filter(is_on_time(col(schema.stored_date_column), tolerance))


def parse_watermarked_records(
    lines: DataFrame, schema: DeclaredSchema, tolerance: int = CLOCK_TOLERANCE
) -> DataFrame:
    """Apply :func:`parse_on_time_records` and add a shifted, watermarked ``event_time`` column.

    If lines are processed in arrival order, an on-time record is at most twice the tolerance older
    than any preceding record. The watermark delay is slightly longer, so none are dropped.
    """
    records = parse_on_time_records(lines, schema, tolerance)
    shifted_time = to_instant(
        col(schema.stored_date_column) + seconds(_EVENT_TIME_OFFSET)
    )
    delay = f"{2 * tolerance + MINUTE} seconds"
    return records.withColumn(EVENT_TIME, shifted_time).withWatermark(EVENT_TIME, delay)


def event_time_to_utc(column_name: str) -> Column:
    """Convert a shifted ``event_time`` or window boundary back to its actual UTC time."""
    return from_instant(column_name) - seconds(_EVENT_TIME_OFFSET)


class WindowedJob(StreamJob):
    """A windowed streaming aggregation followed by a batch step that finalizes each window.

    All groups of a window are emitted in the batch in which the watermark passes it, so the batch
    step can use distinct counts and ranking, which streaming does not support. Open windows are
    read from the checkpoint with Spark's state data source and go through the same step.
    """

    schema: str

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        self.table = ProvisionalTable(run.spark, run.output, self.schema)

    @abstractmethod
    def aggregate(self, lines: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def open_groups(self, state: DataFrame) -> DataFrame:
        """Convert the state store's ``key`` and ``value`` to the aggregation's output format."""

    @abstractmethod
    def finish(self, groups: DataFrame) -> DataFrame:
        """Compute the output rows for the windows in ``groups``."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        def write_batch(groups: DataFrame, batch_id: int) -> None:
            self.table.final.append(self.finish(groups), batch_id)

        return self.run.start(
            self.aggregate(lines).writeStream.foreachBatch(write_batch)
        )

    def result(self) -> DataFrame:
        """Snapshot the open windows and return all windows. Safe to call while the query runs."""
        batch_id = self.run.last_batch()
        if batch_id < 0:
            return create_empty_df(self.run.spark, self.schema)
        state = self.run.spark.read.format("statestore").load(
            self.run.checkpoint, batchId=batch_id
        )
        return self.table.complete(self.finish(self.open_groups(state)), batch_id)
