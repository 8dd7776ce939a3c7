"""Entry points that run the subject follow reports on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.plans.subjects import follows, suggestions
from studylake.sources.reports import Reports
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import read_follows, read_table, read_tables
from studylake.workspace import checkpoint, new_temp_path


def top_subjects_per_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most followed subjects among each course's students."""
    tables = read_tables(spark, sf_dir, "students", "courses", "subjects")
    return follows.top_subjects_per_course(read_follows(spark, sf_dir), *tables)


def subjects_followed_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most similar subjects for each subject, based on follower overlap."""
    pairs = checkpoint(follows.distinct_follows(read_follows(spark, sf_dir)))
    return follows.find_similar_subjects(pairs)


def recommend_subjects(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Recommend ten subjects per student, training on the follows before ``cutoff``."""
    dated_follows = read_follows(spark, sf_dir, dated=True)
    recommendations = suggestions.recommend_top_subjects(
        dated_follows, read_table(spark, sf_dir, "subjects"), cutoff
    )
    snapshots = SnapshotStore(spark, new_temp_path(spark, "lake"), "suggested_subjects")
    snapshot_df = snapshots.write(recommendations, cutoff)
    suggestions.report_hit_rate(
        snapshot_df, dated_follows, cutoff, Reports(spark, snapshots.root)
    )
    return snapshot_df
