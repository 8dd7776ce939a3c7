"""Tests for the physical plan properties that determine job performance at scale."""

import pytest
from pyspark.sql.functions import expr

from studylake import feeds
from studylake.plans.features import queries as features
from studylake.plans.lake import queries as lake
from studylake.plans.loads import queries as loads
from studylake.plans.students import queries as students
from studylake.plans.students.accounts import join_courses
from studylake.plans.tiers import queries as tiers
from studylake.plans.traffic import queries as traffic
from studylake.sources.lake import Lake
from studylake.sources.tables import read_table
from tests.support import list_data_files, get_executed_plan


@pytest.fixture
def cramped(spark):
    """Return a session that simulates large tables with tiny partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_features_read_two_columns_in_one_scan_and_one_shuffle(spark, generated_tables):
    plan = get_executed_plan(features.preview_user_features(spark, generated_tables))
    assert "ReadSchema: struct<page_category:string,user_key:string>" in plan
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "TakeOrderedAndProject" in plan


def test_time_range_filter_is_pushed_down_to_scan(spark, generated_tables):
    plan = get_executed_plan(tiers.tier_migration(spark, generated_tables))
    assert "GreaterThanOrEqual(event_at" in plan


def test_date_range_filter_prunes_partitions(spark, generated_tables):
    plan = get_executed_plan(lake.lake_date_range_counts(spark, generated_tables))
    assert "make_date" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_lookup_filter_is_pushed_down_to_database(spark, generated_tables):
    assert "*EqualTo(Id,1199555)" in get_executed_plan(
        loads.course_lookup(spark, generated_tables)
    )


def test_filters_do_not_duplicate_json_or_timestamp_parsing(spark, generated_tables):
    plan = get_executed_plan(students.active_students_rolling(spark, generated_tables))
    assert (plan.count("from_json("), plan.count("gettimestamp(")) == (1, 1)


def test_window_group_limit_is_applied_before_shuffle(spark, generated_tables):
    plan = get_executed_plan(traffic.top_pages_per_week(spark, generated_tables))
    assert "row_number(), 5, Partial" in plan


def test_subtotals_are_computed_after_ids_are_shuffled(spark, generated_tables):
    plan = get_executed_plan(traffic.traffic_breakdown(spark, generated_tables))
    assert plan.split("Generate explode")[0].count("Exchange") == 1


def test_transitions_scan_clicks_once(spark, generated_tables):
    plan = get_executed_plan(traffic.category_transitions(spark, generated_tables))
    assert plan.count("FileScan") == 1


def test_course_join_splits_skewed_partition(cramped):
    students_df = cramped.range(30_000, numPartitions=8).selectExpr(
        "md5(CAST(id AS string)) AS student_id",
        "NULL AS registered_date",
        "NULL AS signup_source",
        "CAST(IF(id % 3 = 0, 0, id % 1000) AS string) AS course_id",
    )
    courses_df = cramped.range(1000).selectExpr(
        "id + 0 * id AS course_id", "'Law' AS course_name"
    )
    assert "skew=true" in get_executed_plan(join_courses(students_df, courses_df))


def test_large_partition_is_written_by_multiple_tasks(
    cramped, generated_tables, tmp_path
):
    clicks_df = read_table(cramped, generated_tables, "page_events").repartition(8)
    single_day_df = clicks_df.withColumn("event_at", expr("TIMESTAMP_NTZ '2024-01-01'"))
    Lake(cramped, str(tmp_path), feeds.CLICKS).append(single_day_df)
    assert len(list_data_files(tmp_path)) == 8
