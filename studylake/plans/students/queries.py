"""Entry points that run the student reports on a table directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from studylake.functions.keys import extract_student_id
from studylake.plans.students import accounts, activity, payments
from studylake.plans.students.mart import ActivitySource, ActivityMart
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import (
    LATEST_RUN_DATE,
    STORED_RUN_DATE,
    TRACKING_START,
    read_follows,
    read_sessions,
    read_table,
    read_tables,
)
from studylake.workspace import new_temp_path

_LAST_STORED_DAY = STORED_RUN_DATE - timedelta(days=1)
_LAST_STREAMED_DAY = LATEST_RUN_DATE - timedelta(days=1)


def students_with_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join students to their course names, parsing the string course ID for the join."""
    return accounts.join_courses(*read_tables(spark, sf_dir, "students", "courses"))


def students_by_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count students and paying students by city, with state subtotals and a grand total."""
    return accounts.count_by_place(
        *read_tables(spark, sf_dir, "students", "subscriptions")
    )


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each foreign key, count the rows that a join would silently drop or duplicate."""
    table_names = (
        "students",
        "courses",
        "universities",
        "subscriptions",
        "page_events",
        "subjects",
    )
    return accounts.check_referential_integrity(
        *read_tables(spark, sf_dir, *table_names), read_follows(spark, sf_dir)
    )


def payments_by_month_and_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly payments, payers and first-time payers for each plan."""
    return payments.count_by_month_and_plan(read_table(spark, sf_dir, "subscriptions"))


def active_subscribers_by_day(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2021, 1, 1),
    last_day: date = _LAST_STORED_DAY,
) -> DataFrame:
    """Count active, newly started and lapsed subscribers per day."""
    subscriptions = read_table(spark, sf_dir, "subscriptions")
    return payments.count_subscribers(subscriptions, first_day, last_day)


def signup_cohort_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report paid conversions and time to convert by signup month and source."""
    return payments.cohort_conversion(
        *read_tables(spark, sf_dir, "students", "subscriptions")
    )


def student_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a snapshot of one profile per student from the database, the lake and both streams."""
    profiles = activity.profile_students(
        *read_tables(spark, sf_dir, "students", "subscriptions", "page_events"),
        read_sessions(spark, sf_dir),
        read_follows(spark, sf_dir),
    )
    profile_store = SnapshotStore(
        spark, new_temp_path(spark, "lake"), "student_profiles"
    )
    return profile_store.write(profiles, LATEST_RUN_DATE)


def batch_and_stream_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily active students between the click lake and the session stream."""
    events = read_table(spark, sf_dir, "page_events")
    return activity.compare_clicks_and_sessions(events, read_sessions(spark, sf_dir))


def active_students_rolling(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = TRACKING_START,
    last_day: date = _LAST_STREAMED_DAY,
) -> DataFrame:
    """Count daily, 7-day and 28-day active students from the session records."""
    return activity.count_active_students(
        read_sessions(spark, sf_dir), first_day, last_day
    )


def weekly_retention(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = TRACKING_START,
    last_day: date = _LAST_STREAMED_DAY,
) -> DataFrame:
    """Compute the share of each weekly registration cohort with a session in each later week."""
    students = read_table(spark, sf_dir, "students")
    sessions = read_sessions(spark, sf_dir)
    return activity.weekly_retention(students, sessions, first_day, last_day)


def build_activity_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema of daily activity by course and university, and return its facts."""
    clicks, subscriptions = read_tables(spark, sf_dir, "page_events", "subscriptions")
    session_lines, follow_lines = read_tables(
        spark, sf_dir, "session_lines", "follow_lines"
    )
    sessions = read_sessions(spark, sf_dir)
    follows = read_follows(spark, sf_dir, dated=True)
    activities = {
        "accesses": ActivitySource(
            clicks, clicks.select(extract_student_id("user_key"), "event_at")
        ),
        "sessions": ActivitySource(
            session_lines, sessions.select("student_id", "started_at")
        ),
        "follows": ActivitySource(
            follow_lines, follows.select("student_id", "followed_at")
        ),
        "payments": ActivitySource(
            subscriptions, subscriptions.select("student_id", "payment_date")
        ),
    }
    mart = ActivityMart(spark, f"{new_temp_path(spark, 'lake')}/activity_mart")
    mart.rebuild(
        activities, *read_tables(spark, sf_dir, "students", "courses", "universities")
    )
    return mart.named_facts()
