"""Student activity metrics from the click lake and the streaming feeds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    some,
    to_date,
    try_divide,
    zeroifnull,
)

from studylake.functions.columns import all_not_null
from studylake.functions.keys import extract_student_id
from studylake.functions.times import week_start
from studylake.operators.coverage import count_rolling_active


def profile_students(
    students: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    sessions: DataFrame,
    follows: DataFrame,
) -> DataFrame:
    """Return one row per known student, with counts from every source. Each source is aggregated
    to one row per student before the joins."""
    metric_dfs = [
        events.groupBy(extract_student_id("user_key").alias("student_id")).agg(
            count(lit(1)).alias("accesses")
        ),
        sessions.groupBy("student_id").agg(
            count_distinct("started_at").alias("sessions")
        ),
        follows.groupBy("student_id").agg(
            count_distinct("subject_id").alias("subjects_followed")
        ),
        subscriptions.groupBy("student_id").agg(
            count_distinct("payment_date").alias("payments"),
            F.max("payment_date").alias("last_payment"),
        ),
    ]
    profiles = get_registration_dates(students)
    for metric_df in metric_dfs:
        profiles = profiles.join(metric_df, "student_id", "left")
    return profiles.fillna(0)


def get_registration_dates(students: DataFrame) -> DataFrame:
    """Return each student's earliest ``registered_date``."""
    valid_df = students.filter(col("student_id").isNotNull())
    return valid_df.groupBy("student_id").agg(
        F.min("registered_date").alias("registered_date")
    )


def compare_clicks_and_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the students per day who appear only in clicks, only in sessions, and in both."""
    clicks = events.select(
        extract_student_id("user_key"), to_date("event_at"), lit(True)
    )
    session_starts = sessions.select("student_id", to_date("started_at"), lit(False))
    activity = clicks.union(session_starts).toDF(
        "student_id", "activity_date", "is_click"
    )
    daily_flags = (
        activity.filter(all_not_null("student_id", "activity_date"))
        .groupBy("activity_date", "student_id")
        .agg(some("is_click").alias("clicked"), some(~col("is_click")).alias("started"))
    )
    has_click = col("clicked")
    has_session = col("started")
    return daily_flags.groupBy("activity_date").agg(
        count_if(~has_session).alias("click_only"),
        count_if(~has_click).alias("session_only"),
        count_if(has_click & has_session).alias("in_both"),
        count(lit(1)).alias("active_students"),
    )


def count_active_students(
    sessions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count daily, 7-day and 28-day active students, and compute stickiness (daily / 28-day)."""
    activity = sessions.select("student_id", to_date("started_at").alias("day"))
    return (
        count_rolling_active(activity, "student_id", (1, 7, 28), first_day, last_day)
        .withColumnRenamed("day", "activity_date")
        .withColumn("stickiness", try_divide("active_1d", "active_28d"))
    )


def weekly_retention(
    students: DataFrame, sessions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the share of each weekly registration cohort with a session in that week and each
    later week. Covers all weeks that overlap the date range."""
    first_week, last_week = (
        day - timedelta(days=day.weekday()) for day in (first_day, last_day)
    )
    cohorts = (
        get_registration_dates(students)
        .select("student_id", week_start("registered_date").alias("cohort_week"))
        .filter(col("cohort_week").between(first_week, last_week))
    )
    active_counts = (
        sessions.select("student_id", week_start("started_at").alias("week"))
        .filter(col("week").between(first_week, last_week))
        .distinct()
        .join(cohorts, "student_id")
        .groupBy("cohort_week", "week")
        .count()
    )
    retention_weeks = sequence("cohort_week", lit(last_week), expr("INTERVAL 7 DAYS"))
    cohort_sizes = cohorts.groupBy("cohort_week").agg(
        count(lit(1)).alias("cohort_size")
    )
    return (
        cohort_sizes.withColumn("week", explode(retention_weeks))
        .join(active_counts, ["cohort_week", "week"], "left")
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            "cohort_size",
            zeroifnull("count").alias("active_students"),
            (zeroifnull("count") / col("cohort_size")).alias("retention"),
        )
    )
