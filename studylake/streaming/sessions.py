"""Streaming aggregations over session start events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    session_window,
    struct,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from studylake import feeds
from studylake.functions.columns import all_not_null
from studylake.operators.membership import apply_bloom_filter
from studylake.operators.records import parse_and_rename_records
from studylake.plans.students.accounts import get_catalog_names
from studylake.session import overriding
from studylake.streaming.runner import StreamJob, StreamRun
from studylake.streaming.tables import KeyedTable
from studylake.streaming.windows import (
    EVENT_TIME,
    WindowedJob,
    event_time_to_utc,
    parse_watermarked_records,
)
from studylake.workspace import cached, materialize

_SESSION_START_SCHEMA = feeds.SESSIONS.only("StudentId", "SessionStartTime")


class HourlySessions(WindowedJob):
    """Count sessions and exact distinct students per hour and client, using on-time records."""

    schema = (
        "window_start timestamp_ntz, client string, sessions bigint, students bigint"
    )

    def aggregate(self, lines: DataFrame) -> DataFrame:
        sessions = parse_watermarked_records(lines, feeds.SESSIONS)
        return sessions.groupBy(
            window(EVENT_TIME, "1 hour"), "client", "student_id"
        ).count()

    def open_groups(self, state: DataFrame) -> DataFrame:
        return state.select("key.*", "value.count")

    def finish(self, groups: DataFrame) -> DataFrame:
        return groups.groupBy(
            event_time_to_utc("window.start").alias("window_start"), "client"
        ).agg(F.sum("count").alias("sessions"), count("student_id").alias("students"))


class StudyPeriods(WindowedJob):
    """Sessionize each student's on-time session starts using a 30-minute inactivity gap."""

    schema = "student_id string, first_start timestamp_ntz, last_start timestamp_ntz, sessions bigint"

    def start(self, lines: DataFrame) -> StreamingQuery:
        # Merge sessions within each partition first to reduce shuffle skew from very active students.
        conf_key = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        with overriding(self.run.spark, conf_key, "true"):
            return super().start(lines)

    def aggregate(self, lines: DataFrame) -> DataFrame:
        sessions = parse_watermarked_records(lines, _SESSION_START_SCHEMA).filter(
            all_not_null("student_id")
        )
        return sessions.groupBy(
            session_window(EVENT_TIME, "30 minutes"), "student_id"
        ).agg(
            F.min("started_at").alias("min"),
            F.max("started_at").alias("max"),
            count(lit(1)).alias("count"),
        )

    def open_groups(self, state: DataFrame) -> DataFrame:
        return state.select("value.*")

    def finish(self, groups: DataFrame) -> DataFrame:
        periods = groups.select("student_id", "min", "max", "count")
        return periods.toDF("student_id", "first_start", "last_start", "sessions")


class LastSeen(StreamJob):
    """Track each student's latest session and session count, including late-arriving records.

    Sessions whose ``started_at`` is later than their ``received_at`` are ignored.
    """

    def __init__(self, run: StreamRun) -> None:
        super().__init__(run)
        schema = "student_id string, last_seen timestamp_ntz, last_client string, sessions bigint"
        self.table = KeyedTable(run.spark, run.output, schema, keys=["student_id"])

    def start(self, lines: DataFrame) -> StreamingQuery:
        student_activity = (
            parse_and_rename_records(
                lines, feeds.SESSIONS, keep=["line_id", "received_at"]
            )
            .filter(
                all_not_null("student_id") & (col("started_at") <= col("received_at"))
            )
            .groupBy("student_id")
            .agg(
                F.max("started_at").alias("last_seen"),
                max_by("client", struct("started_at", "line_id")).alias("last_client"),
                count(lit(1)).alias("sessions"),
            )
        )
        writer = student_activity.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )
        return self.run.start(writer)

    def result(self) -> DataFrame:
        return self.table.read()


class SessionsByCourse(StreamJob):
    """Count daily sessions per course name, including late-arriving and future-dated records."""

    def __init__(self, run: StreamRun, students: DataFrame, courses: DataFrame) -> None:
        super().__init__(run)
        self.course_names = materialize(get_catalog_names(students, courses, "course"))
        schema = "session_date date, course_name string, sessions bigint"
        self.table = KeyedTable(
            run.spark, run.output, schema, keys=["session_date", "course_name"]
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        sessions = parse_and_rename_records(lines, _SESSION_START_SCHEMA).filter(
            all_not_null("student_id", "started_at")
        )
        return self.run.start(sessions.writeStream.foreachBatch(self._count))

    def _count(self, sessions: DataFrame, batch_id: int) -> None:
        # The stream cannot chain two aggregations, so pre-aggregate by student here, before the join.
        grouped = sessions.groupBy(
            "student_id", to_date("started_at").alias("session_date")
        )
        with cached(grouped.agg(count(lit(1)).alias("sessions"))) as counts:
            course_names = apply_bloom_filter(self.course_names, counts, ["student_id"])
            self.table.add(
                counts.join(course_names, "student_id").drop("student_id"), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read()
