"""Join the follow and session streams to find the session in which each follow occurred.

A stream-stream join would pair each follow with all of the student's recent sessions in one task.
Instead, each micro-batch runs an as-of join over its own rows and those still buffered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, when
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.functions.columns import all_not_null
from studylake.functions.times import DAY, MICROS_PER_SECOND, MINUTE, epoch_micros
from studylake.operators.combine import create_empty_df
from studylake.operators.sequences import as_of_join
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import BatchStateStore, ProvisionalTable
from studylake.streaming.windows import CLOCK_TOLERANCE, parse_on_time_records
from studylake.workspace import cached

_SESSION_LOOKBACK = 30 * MINUTE
_EVENT_TIME_COLUMNS = ("followed_at", "started_at")
_MIN_TIMESTAMP = -(2**62)
_PENDING_SCHEMA = (
    "received_at timestamp_ntz, line_id bigint, student_id string, "
    "followed_at timestamp_ntz, subject_id int, started_at timestamp_ntz, client string"
)


class FollowsWithSession(StreamJob):
    """Joins each on-time follow to the student's latest on-time session in the prior 30 minutes.

    A follow is buffered until no matching session can arrive, and a session until no follow can
    match it. Each stream's watermark is based on its latest arrival time, so either may lag the
    other by up to ``max_lag_seconds``. Beyond that, the lagging watermark is advanced so that an
    idle stream cannot cause unbounded state. A row that arrives behind its watermark fails the job.
    """

    def __init__(self, run: StreamRun, max_lag_seconds: int = DAY) -> None:
        super().__init__(run)
        self.max_lag_seconds = max_lag_seconds
        self._waiting = BatchStateStore(
            run.spark, f"{run.output}/waiting", _PENDING_SCHEMA
        )
        schema = (
            "line_id bigint, student_id string, subject_id int, followed_at timestamp_ntz, "
            "session_started_at timestamp_ntz, client string"
        )
        self.table = ProvisionalTable(run.spark, run.output, schema)

    def start(
        self, follow_lines: DataFrame, session_lines: DataFrame
    ) -> StreamingQuery:
        follows = parse_on_time_records(follow_lines, feeds.FOLLOWS, keep=["line_id"])
        sessions = parse_on_time_records(
            session_lines, feeds.SESSIONS, keep=["line_id"]
        )
        events = follows.unionByName(sessions, allowMissingColumns=True)
        writer = events.filter(all_not_null("student_id")).writeStream.foreachBatch(
            self._settle
        )
        return self.run.start(writer)

    def result(self) -> DataFrame:
        """Store provisional session matches for the pending follows, and return all follows."""
        batch_id = self.run.last_batch()
        if batch_id < 0:
            return create_empty_df(self.run.spark, self.table.schema)
        pending = self.waiting_after(batch_id)
        return self.table.complete(
            _join_follows_to_sessions(pending, pending), batch_id
        )

    def waiting_after(self, batch_id: int) -> DataFrame:
        """Return the rows buffered after a batch, which must be one of the last two."""
        return self._waiting.rows(batch_id)

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_watermarks = self._waiting.note(batch_id - 1) or dict.fromkeys(
            _EVENT_TIME_COLUMNS, _MIN_TIMESTAMP
        )
        with cached(batch_df):
            watermarks = self._earliest_to_come(batch_df, prev_watermarks)
            events = self.waiting_after(batch_id - 1).unionByName(batch_df)
            retention_cutoff = (
                min(watermarks.values()) - _SESSION_LOOKBACK * MICROS_PER_SECOND
            )
            is_final = epoch_micros(col("followed_at")) < watermarks["started_at"]
            is_retained = epoch_micros(col("started_at")) >= retention_cutoff
            self.table.final.append(
                _join_follows_to_sessions(events.filter(is_final), events), batch_id
            )
            self._waiting.store(events.filter(~is_final | is_retained), batch_id)
        self._waiting.store_note(watermarks, batch_id)

    def _earliest_to_come(
        self, batch_df: DataFrame, prev_watermarks: dict[str, int]
    ) -> dict[str, int]:
        """Return each stream's watermark: the minimum event time of future rows, in microseconds."""
        stream_key = when(all_not_null("followed_at"), "followed_at").otherwise(
            "started_at"
        )
        event_time = epoch_micros(coalesce(*_EVENT_TIME_COLUMNS))
        arrival_time = epoch_micros(col("received_at"))
        time_bounds = batch_df.groupBy(stream_key).agg(
            F.min(event_time), F.max(arrival_time)
        )
        watermarks = dict(prev_watermarks)
        for column, min_event_time, max_arrival_time in time_bounds.collect():
            if min_event_time < prev_watermarks[column]:
                seconds_late = (
                    prev_watermarks[column] - min_event_time
                ) / MICROS_PER_SECOND
                raise ValueError(
                    f"a line with {column} came {seconds_late:.0f} s too late to be matched"
                )
            watermarks[column] = max(
                prev_watermarks[column],
                max_arrival_time - CLOCK_TOLERANCE * MICROS_PER_SECOND,
            )
        watermark_floor = (
            max(watermarks.values()) - self.max_lag_seconds * MICROS_PER_SECOND
        )
        return {
            column: max(watermark, watermark_floor)
            for column, watermark in watermarks.items()
        }


def _join_follows_to_sessions(
    follow_side: DataFrame, session_side: DataFrame
) -> DataFrame:
    follows = follow_side.filter(all_not_null("followed_at")).select(
        "line_id", "student_id", "subject_id", "followed_at"
    )
    sessions = (
        session_side.filter(all_not_null("started_at"))
        .groupBy("student_id", col("started_at").alias("session_started_at"))
        .agg(min_by("client", "line_id").alias("client"))
    )
    time_columns = ("followed_at", "session_started_at")
    return as_of_join(follows, sessions, "student_id", *time_columns, _SESSION_LOOKBACK)
