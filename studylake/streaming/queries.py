"""Queries that replay the streaming jobs over the archived lines in a folder of tables.

Every replay stops partway through the input and resumes from its checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studylake import feeds
from studylake.functions.times import day_start
from studylake.operators.combine import union_all
from studylake.operators.records import DeclaredSchema
from studylake.plans.lake.counts import count_users_by_day
from studylake.sources.tables import (
    LATEST_RUN_DATE,
    TRACKING_START,
    read_table,
    read_tables,
)
from studylake.streaming.drift import DriftingTiers
from studylake.streaming.follows import TrendingSubjects, UniqueFollows
from studylake.streaming.health import FeedHealth
from studylake.streaming.ingest import stream_ingest
from studylake.streaming.matching import FollowsWithSession
from studylake.streaming.replay import replay_in_batches, draining_run, replay
from studylake.streaming.sessions import (
    HourlySessions,
    LastSeen,
    SessionsByCourse,
    StudyPeriods,
)
from studylake.streaming.tiers import UserTiers
from studylake.workspace import new_temp_path


def stream_sessions_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the session lines into the run date's folder and return its rows."""
    lines = read_table(spark, sf_dir, "session_lines")
    return _ingest(lines, "sessions", feeds.SESSIONS, LATEST_RUN_DATE)


def stream_follows_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the follow lines into the run date's folder and return its rows."""
    lines = read_table(spark, sf_dir, "follow_lines")
    return _ingest(lines, "student_follow_subject", feeds.FOLLOWS, LATEST_RUN_DATE)


def stream_resume_on_later_day(
    spark: SparkSession,
    sf_dir: str,
    run_dates: Sequence[date] = (TRACKING_START, date(2024, 2, 1), LATEST_RUN_DATE),
    stops: Sequence[date] = (date(2024, 1, 31), date(2024, 3, 9)),
) -> DataFrame:
    """Stream the session lines in several runs, each writing to its own run date's folder."""
    roots = new_temp_path(spark, "lake"), new_temp_path(spark, "checkpoints")
    jobs = {
        run_date: stream_ingest(
            spark, "sessions", feeds.SESSIONS, *roots, run_date, drain=True
        )
        for run_date in run_dates
    }
    cutoff_conditions = [col("received_at") < day_start(cutoff) for cutoff in stops]
    batches = replay_in_batches(
        [read_table(spark, sf_dir, "session_lines")], cutoff_conditions, as_text=True
    )
    for run_date, streams in zip(run_dates, batches, strict=True):
        jobs[run_date].start(*streams).awaitTermination()
    return union_all(
        job.result().select(lit(run_date).alias("run_date"), "*")
        for run_date, job in jobs.items()
    )


def stream_events_by_event_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the click files into the lake, partitioned by event date, and return daily counts."""
    lines = read_table(spark, sf_dir, "event_lines")
    return count_users_by_day(_ingest(lines, "events", feeds.CLICKS, run_date=None))


def stream_sessions_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions and students per client in hourly event-time windows."""
    return replay(
        HourlySessions(draining_run(spark)), read_table(spark, sf_dir, "session_lines")
    )


def stream_study_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each student's closely spaced session starts into study periods."""
    return replay(
        StudyPeriods(draining_run(spark)), read_table(spark, sf_dir, "session_lines")
    )


def stream_student_last_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of each student's latest session from the stream."""
    return replay(
        LastSeen(draining_run(spark)), read_table(spark, sf_dir, "session_lines")
    )


def stream_sessions_by_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily sessions per course by joining the stream to the stored tables."""
    job = SessionsByCourse(
        draining_run(spark), *read_tables(spark, sf_dir, "students", "courses")
    )
    return replay(job, read_table(spark, sf_dir, "session_lines"))


def stream_dedupe_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate follows, which the producer may send more than once."""
    return replay(
        UniqueFollows(draining_run(spark)), read_table(spark, sf_dir, "follow_lines")
    )


def stream_trending_subjects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five subjects by followers in 24-hour windows sliding every six hours."""
    return replay(
        TrendingSubjects(draining_run(spark)), read_table(spark, sf_dir, "follow_lines")
    )


def stream_follows_with_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each follow to the session in which it occurred."""
    archives = read_tables(spark, sf_dir, "follow_lines", "session_lines")
    return replay(FollowsWithSession(draining_run(spark)), *archives)


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed, undated, late, early and on-time lines per day for both streams."""
    archives = read_tables(spark, sf_dir, "session_lines", "follow_lines")
    return replay(FeedHealth(draining_run(spark)), *archives)


def stream_user_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update users' totals and stored tiers as clicks arrive, starting from the lake's counts."""
    events, lines = read_tables(spark, sf_dir, "page_events", "event_lines")
    return replay(UserTiers(draining_run(spark), events), lines)


def stream_adapt_tier_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the tier centers from the click stream and return their values after each day."""
    events, lines = read_tables(spark, sf_dir, "page_events", "event_lines")
    return replay(DriftingTiers(draining_run(spark), events), lines)


def _ingest(
    lines: DataFrame, name: str, schema: DeclaredSchema, run_date: date | None
) -> DataFrame:
    spark = lines.sparkSession
    lake_root = new_temp_path(spark, "lake")
    checkpoint_root = new_temp_path(spark, "checkpoints")
    job = stream_ingest(
        spark, name, schema, lake_root, checkpoint_root, run_date, drain=True
    )
    return replay(job, lines, as_text=True)
