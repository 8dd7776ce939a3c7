"""Clickstream report queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from studylake.plans.traffic import audiences, estimates, journeys, visits
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import STORED_RUN_DATE, read_table, read_tables
from studylake.workspace import new_temp_path


def visit_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each tracked visit: start and end times, page count, entry and exit categories."""
    return visits.summarize_visits(read_table(spark, sf_dir, "page_events"))


def sessionize_user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of over 30 minutes."""
    return visits.user_sessions(read_table(spark, sf_dir, "page_events"))


def category_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transitions between consecutive page categories within a visit."""
    return visits.category_transitions(read_table(spark, sf_dir, "page_events"))


def subject_file_payment_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each student's conversion funnel from first subject page to file page to payment."""
    return journeys.payment_funnel(
        *read_tables(spark, sf_dir, "page_events", "subscriptions")
    )


def campaign_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each payment to the student's last marketing touchpoint in the prior seven days."""
    return journeys.attribute_payments(
        *read_tables(spark, sf_dir, "subscriptions", "page_events")
    )


def linked_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group student accounts that are linked through shared devices."""
    return journeys.link_accounts(read_table(spark, sf_dir, "page_events"))


def traffic_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accesses, users and visits by platform, marketing medium and user type, with
    subtotals."""
    return audiences.break_down_traffic(read_table(spark, sf_dir, "page_events"))


def top_pages_per_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five pages with the most readers per week and category."""
    return audiences.top_pages_per_week(read_table(spark, sf_dir, "page_events"))


def approx_access_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of accesses per user in each page category."""
    return estimates.access_quantiles(read_table(spark, sf_dir, "page_events"))


def approx_distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct users per day, week and month."""
    daily_summaries = estimates.summarize_days(read_table(spark, sf_dir, "page_events"))
    snapshots = SnapshotStore(
        spark, new_temp_path(spark, "lake"), "daily_user_sketches"
    )
    return estimates.estimate_users_by_period(
        snapshots.write(daily_summaries, STORED_RUN_DATE)
    )


def approx_category_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of page categories."""
    return estimates.estimate_category_overlap(read_table(spark, sf_dir, "page_events"))


def approx_heavy_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages that receive at least 0.1% of all traffic."""
    return estimates.find_heavy_hitter_pages(read_table(spark, sf_dir, "page_events"))
