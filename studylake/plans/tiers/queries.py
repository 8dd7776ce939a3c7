"""Entry points that run segmentation and tier reports on a directory of tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studylake.plans.features.accesses import (
    MAIN_FEATURES,
    SUBJECT_PAGES,
    TOTAL,
    count_features,
    select_features,
)
from studylake.plans.features.inputs import build_user_features, store_feature_table
from studylake.plans.loads.batch import Destination
from studylake.plans.loads.stored import read_for_reports, restore_database
from studylake.plans.tiers import reports, segmentation
from studylake.plans.tiers.analysis import analyze_usage
from studylake.plans.tiers.mixes import segment_by_mix
from studylake.plans.tiers.model import STORED_TIERS, TierModel
from studylake.plans.tiers.segmentation import Segmentation, segment
from studylake.session import run_jobs_concurrently
from studylake.sources.reports import Reports
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import STORED_RUN_DATE, read_table, read_tables
from studylake.workspace import new_temp_path


def segment_users(
    spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 1
) -> DataFrame:
    """Exclude outliers, cluster the remaining users into tiers and evaluate the clustering."""
    fitted = segment(
        select_features(_build_feature_table(spark, sf_dir)), k=k, seed=seed
    )
    outlier_store = _new_snapshots(spark, "outlier_users")
    silhouette, _ = run_jobs_concurrently(
        spark,
        lambda: fitted.report(Reports(spark, outlier_store.root)),
        lambda: outlier_store.write(fitted.split.outliers, STORED_RUN_DATE),
    )
    return fitted.assignments().withColumns(
        {
            "tier": fitted.tiers.tier(),
            "center": fitted.tiers.center(),
            "silhouette": lit(silhouette).cast("double"),
        }
    )


def tier_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the center, user count and access statistics of each fitted usage tier."""
    return segment(_users(spark, sf_dir)).tier_profile()


def segment_users_three_features(
    spark: SparkSession, sf_dir: str, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Cluster users into three segments using multiple access count features."""
    fitted = segment(build_user_features(spark, sf_dir, features), features)
    fitted.report(Reports(spark, new_temp_path(spark, "lake")))
    return fitted.assignments()


def segment_by_category_mix(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """Cluster users by page category mix, regardless of usage volume."""
    fitted = segment_by_mix(_build_feature_table(spark, sf_dir), k)
    fitted.report(Reports(spark, new_temp_path(spark, "lake")))
    return fitted.assignments()


def category_mix_profile(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """Return each category mix segment's user count and mean share per page category."""
    return segment_by_mix(_build_feature_table(spark, sf_dir), k).mean_mixes()


def choose_tier_count(
    spark: SparkSession, sf_dir: str, choices: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Compare silhouette scores across tier counts to validate the choice of three tiers."""
    return segmentation.compare_tier_counts(_users(spark, sf_dir), choices)


def refit_tier_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the tiers from the stored centers and save the new centers for the next run."""
    return segmentation.refit_tiers(_users(spark, sf_dir), _save_tier_model(spark))


def assign_stored_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all users with the stored tier model and write the result as a snapshot."""
    model = TierModel.load(spark, _save_tier_model(spark))
    scored = model.score(_users(spark, sf_dir))
    return _new_snapshots(spark, "user_tiers").write(scored, STORED_RUN_DATE)


def stored_tier_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute silhouette scores for the stored tier model on current users."""
    return segmentation.tier_silhouettes(_users(spark, sf_dir), STORED_TIERS)


def top_courses_of_frequent_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit tiers from click events and return the top ten courses by Frequent tier accesses."""
    return reports.top_courses_of_frequent_users(
        *_prepare_course_report_inputs(spark, sf_dir)
    )


def engagement_by_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit tiers from click events and return each course's accesses by tier, in name order."""
    return reports.engagement_by_course(*_prepare_course_report_inputs(spark, sf_dir))


def analyze_chosen_features(
    spark: SparkSession,
    sf_dir: str,
    features: Sequence[str] = (SUBJECT_PAGES, TOTAL),
    k: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Run the full analysis with ``features`` and ``k``; return accesses by course and cluster."""
    snapshots, database = run_jobs_concurrently(
        spark,
        lambda: store_feature_table(spark, sf_dir),
        lambda: restore_database(spark, sf_dir, "students", "courses"),
    )
    destination = Destination(spark, STORED_RUN_DATE, snapshots.root, database)
    analyze_usage(destination, snapshots.name, features, k, seed)
    return destination.snapshots("course_clusters").read(STORED_RUN_DATE)


def top_courses_per_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten courses by accesses in each stored tier."""
    user_tiers = STORED_TIERS.tiered(_users(spark, sf_dir))
    students, courses = read_tables(spark, sf_dir, "students", "courses")
    return reports.top_courses_per_tier(
        reports.accesses_by_course(user_tiers, students, courses)
    )


def engagement_by_university(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each university's student count and its accesses by stored tier."""
    user_tiers = STORED_TIERS.tiered(_users(spark, sf_dir))
    students, universities = read_tables(spark, sf_dir, "students", "universities")
    return reports.accesses_by_university(user_tiers, students, universities)


def paying_share_by_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of students in each stored tier who have ever paid."""
    students, payments = read_tables(spark, sf_dir, "students", "subscriptions")
    return reports.paying_share_by_tier(
        _users(spark, sf_dir), students, payments, STORED_TIERS
    )


def tier_migration(
    spark: SparkSession, sf_dir: str, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Count month-over-month user transitions between the stored tiers."""
    return reports.tier_migration(
        read_table(spark, sf_dir, "page_events"), STORED_TIERS, month
    )


def sample_users_per_tier(
    spark: SparkSession, sf_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of each stored tier, small enough to plot."""
    return reports.sample_tiers(
        build_user_features(spark, sf_dir), STORED_TIERS, size, seed
    )


def _users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_features(read_table(spark, sf_dir, "page_events"))


def _build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store_feature_table(spark, sf_dir).read(STORED_RUN_DATE)


def _prepare_course_report_inputs(
    spark: SparkSession, sf_dir: str
) -> tuple[Segmentation, DataFrame, DataFrame]:
    fitted, database = run_jobs_concurrently(
        spark,
        lambda: segment(select_features(_build_feature_table(spark, sf_dir))),
        lambda: restore_database(spark, sf_dir, "students", "courses"),
    )
    return (
        fitted,
        read_for_reports(database, "students"),
        read_for_reports(database, "courses"),
    )


def _new_snapshots(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, new_temp_path(spark, "lake"), name)


def _save_tier_model(spark: SparkSession) -> str:
    path = f"{new_temp_path(spark, 'models')}/tiers.json"
    STORED_TIERS.save(spark, path)
    return path
