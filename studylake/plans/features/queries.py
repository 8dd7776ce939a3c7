"""Queries that build and profile the user feature table from a directory of input tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studylake import feeds
from studylake.operators.combine import union_all
from studylake.operators.outliers import split_outliers
from studylake.operators.pivot import unpivot_counts
from studylake.operators.profiling import describe_features, histogram
from studylake.operators.records import parse_and_rename_records
from studylake.plans.features import accesses
from studylake.plans.features.accesses import (
    CATEGORY,
    FEATURE_TABLE_NAME,
    MAIN_FEATURES,
    SNAPSHOT_FILES,
    TOTAL,
    USER,
    count_features,
)
from studylake.plans.features.guests import attribute_guests
from studylake.plans.features.inputs import build_user_features, store_feature_table
from studylake.plans.features.shifts import feature_shifts, build_plain_feature_table
from studylake.session import run_concurrently
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import LATEST_RUN_DATE, STORED_RUN_DATE, read_table
from studylake.workspace import new_temp_path

LAST_TEN_MONDAYS = tuple(
    STORED_RUN_DATE - timedelta(weeks=weeks) for weeks in range(10)
)


def user_category_features(
    spark: SparkSession, sf_dir: str, max_files: int | None = SNAPSHOT_FILES
) -> DataFrame:
    """Write a snapshot of access counts by user and page category, and return it in long format."""
    features_df = store_feature_table(spark, sf_dir, max_files).read(STORED_RUN_DATE)
    return unpivot_counts(features_df, CATEGORY, "accesses").select(
        USER, CATEGORY, "accesses", TOTAL
    )


def incremental_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the next snapshot incrementally from new clicks and compare it to the previous one."""
    snapshots = store_feature_table(spark, sf_dir)
    previous_df = snapshots.read(STORED_RUN_DATE)
    updated_df = accesses.update_snapshot(
        snapshots, _read_new_clicks(spark, sf_dir), LATEST_RUN_DATE
    )
    return accesses.compare_feature_tables(previous_df, updated_df)


def compare_feature_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between snapshots taken before and after adding the new clicks."""
    stored_df = read_table(spark, sf_dir, "page_events").select(USER, CATEGORY)
    combined_df = stored_df.unionByName(_read_new_clicks(spark, sf_dir))
    clicks_by_date = {STORED_RUN_DATE: stored_df, LATEST_RUN_DATE: combined_df}
    snapshots = SnapshotStore(spark, new_temp_path(spark, "lake"), FEATURE_TABLE_NAME)
    run_concurrently(
        spark,
        lambda day: snapshots.write(
            build_plain_feature_table(clicks_by_date[day]), day
        ),
        clicks_by_date,
    )
    drift_df = feature_shifts(*map(snapshots.read, clicks_by_date))
    return SnapshotStore(spark, snapshots.root, "feature_shifts").write(
        drift_df, LATEST_RUN_DATE
    )


def attribute_guest_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute guest clicks to users by visit or device, and rebuild the features."""
    events = read_table(spark, sf_dir, "page_events")
    return attribute_guests(events, new_temp_path(spark, "lake"), STORED_RUN_DATE)


def backfill_feature_snapshots(
    spark: SparkSession, sf_dir: str, run_dates: Sequence[date] = LAST_TEN_MONDAYS
) -> DataFrame:
    """Backfill point-in-time snapshots for the run dates and return their main features."""
    snapshots = SnapshotStore(spark, new_temp_path(spark, "lake"), FEATURE_TABLE_NAME)
    backfilled = accesses.backfill(
        read_table(spark, sf_dir, "page_events"), snapshots, run_dates
    )
    return union_all(
        accesses.select_features(df, MAIN_FEATURES).select(
            lit(run_date).alias("run_date"), "*"
        )
        for run_date, df in backfilled.items()
    )


def preview_user_features(
    spark: SparkSession, sf_dir: str, rows: int = 10
) -> DataFrame:
    """Return the main features of the first ``rows`` users in key order, as a sanity check."""
    features_df = count_features(
        read_table(spark, sf_dir, "page_events"), MAIN_FEATURES
    )
    return features_df.orderBy(USER).limit(rows)


def describe_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per main feature."""
    features_df = count_features(
        read_table(spark, sf_dir, "page_events"), MAIN_FEATURES
    )
    return describe_features(features_df, MAIN_FEATURES, size="users")


def access_histogram(spark: SparkSession, sf_dir: str, bins: int = 30) -> DataFrame:
    """Compute a histogram of accesses per user, excluding outliers."""
    inliers_df = split_outliers(build_user_features(spark, sf_dir), [TOTAL]).kept
    return histogram(inliers_df, TOTAL, bins, size="users")


def outlier_users(spark: SparkSession, sf_dir: str, factor: float = 2) -> DataFrame:
    """Return the high-activity outliers excluded from segmentation, with the cutoff they exceed."""
    split = split_outliers(
        build_user_features(spark, sf_dir, MAIN_FEATURES), [TOTAL], factor
    )
    return split.outliers.withColumn("cutoff", split.limit(TOTAL))


def trim_outliers(spark: SparkSession, sf_dir: str, factor: float = 2) -> DataFrame:
    """Return the users retained for segmentation, with the outlier cutoff."""
    split = split_outliers(
        build_user_features(spark, sf_dir, MAIN_FEATURES), [TOTAL], factor
    )
    return split.kept.withColumn("cutoff", split.limit(TOTAL))


def trim_outliers_multi(
    spark: SparkSession,
    sf_dir: str,
    features: Sequence[str] = MAIN_FEATURES,
    factor: float = 2,
) -> DataFrame:
    """Filter out users who are outliers in any of the given features."""
    return split_outliers(
        build_user_features(spark, sf_dir, features), features, factor
    ).kept


def trim_outliers_around_mean(
    spark: SparkSession, sf_dir: str, factor: float = 2, center: str = "mean"
) -> DataFrame:
    """Filter out outliers using a cutoff measured from the mean rather than from zero."""
    split = split_outliers(build_user_features(spark, sf_dir), [TOTAL], factor, center)
    return split.kept.withColumn("cutoff", split.limit(TOTAL))


def accesses_per_student(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's total accesses across clients and their most-used client."""
    return accesses.aggregate_by_student(
        count_features(read_table(spark, sf_dir, "page_events"))
    )


def _read_new_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = feeds.CLICKS.only("studentId_clientType", "Page Category")
    return parse_and_rename_records(read_table(spark, sf_dir, "event_lines"), schema)
