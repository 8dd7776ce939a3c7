"""Tests for feature snapshot storage and consistency across rebuilds, updates and backfills."""

from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from studylake.functions.times import day_start
from studylake.operators.combine import create_literal_df
from studylake.operators.pivot import pivot_counts, unpivot_counts
from studylake.plans.features.accesses import (
    CATEGORY,
    MAIN_FEATURES,
    TOTAL,
    USER,
    add_clicks,
    backfill,
    select_features,
    update_snapshot,
)
from studylake.plans.features.shifts import feature_shifts, build_plain_feature_table
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import read_table
from tests.support import assert_same_rows, list_data_files

EARLY, LATE = date(1970, 1, 1), date(2024, 3, 4)


@pytest.fixture
def clicks(spark, awkward_tables):
    return read_table(spark, awkward_tables, "page_events")


@pytest.fixture
def snapshots(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path), "user_categories")


def assert_counts_match_rebuild(actual_df, clicks) -> None:
    rebuilt_df = pivot_counts(clicks, USER, CATEGORY, TOTAL)
    assert_same_rows(
        unpivot_counts(actual_df, "kind", "n"), unpivot_counts(rebuilt_df, "kind", "n")
    )


def test_rerun_overwrites_only_its_date_and_respects_max_files(
    spark, snapshots, tmp_path
):
    snapshots.write(spark.range(5), EARLY)
    snapshots.write(spark.range(7), LATE)
    snapshots.write(spark.range(100, numPartitions=20), LATE, max_files=3)
    assert snapshots.dates() == [EARLY, LATE]
    assert [snapshots.read(day).count() for day in (EARLY, LATE)] == [5, 100]
    assert len(list_data_files(tmp_path / "user_categories/2024/03/04")) == 3


def test_failed_write_preserves_existing_snapshot(spark, snapshots):
    snapshots.write(spark.range(5), LATE)
    with pytest.raises(Exception, match="lost"):
        snapshots.write(
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()), LATE
        )
    assert_same_rows(snapshots.read(LATE), spark.range(5))


def test_select_features_falls_back_to_column_names_without_metadata(spark):
    schema = "arquivo int, count_all_access int, user_key string, disciplina int"
    df = create_literal_df(spark, [(2, 9, "u", 5)], schema)
    assert_same_rows(
        select_features(df, [*MAIN_FEATURES, "absent"]), [("u", 5, 2, 9, 0)]
    )


def test_tables_without_metadata_are_compared_by_exact_column_name(spark, snapshots):
    clicks = [
        ("u", " A.b "),
        ("u", "a.b"),
        ("u", ""),
        ("v", "É x"),
        ("v", "User_Key"),
        (None, "z"),
    ]
    features_df = build_plain_feature_table(
        create_literal_df(spark, clicks, "user_key string, page_category string")
    )
    snapshots.write(features_df, EARLY)
    old_df = snapshots.read(EARLY)
    assert old_df.columns == [USER, "a.b", "é x", TOTAL]
    assert not any(field.metadata for field in old_df.schema)

    new_df = create_literal_df(
        spark, [(3, 1, "u", 2)], f"{TOTAL} int, `É X` int, {USER} string, `a.b` int"
    )
    expected = [
        *[("a.b", False, 1.0, 2.0, 0.5), ("é x", False, 0.5, 0.0, 0.5)],
        *[("É X", True, 0.0, 1.0, 1.0), (TOTAL, False, 2.5, 3.0, 0.5)],
    ]
    assert_same_rows(feature_shifts(old_df, new_df), expected)


def test_update_snapshot_is_idempotent(spark, snapshots):
    def create_clicks_df(*rows):
        return create_literal_df(spark, rows, "user_key string, page_category string")

    snapshots.write(
        pivot_counts(create_clicks_df(("u", "a")), USER, CATEGORY, TOTAL), EARLY
    )
    for _ in range(2):
        update_snapshot(snapshots, create_clicks_df(("u", "a"), ("v", "b")), LATE)
    assert_same_rows(snapshots.read(LATE), [("u", 2, 0, 2), ("v", 0, 1, 1)])
    assert_same_rows(snapshots.read(EARLY), [("u", 1, 1)])


def test_incremental_update_matches_full_rebuild(snapshots, clicks):
    is_new = col(CATEGORY).eqNullSafe("arquivo") | col("platform").isNull()
    old_df = snapshots.write(
        pivot_counts(clicks.filter(~is_new), USER, CATEGORY, TOTAL), EARLY
    )
    assert_counts_match_rebuild(add_clicks(old_df, clicks.filter(is_new)), clicks)


def test_backfill_matches_point_in_time_rebuild(snapshots, clicks):
    backfill(clicks, snapshots, [LATE, EARLY, date(1960, 1, 1)])
    assert len(snapshots.read(EARLY).columns) < len(snapshots.read(LATE).columns)
    for day in snapshots.dates():
        assert_counts_match_rebuild(
            snapshots.read(day), clicks.filter(col("event_at") < day_start(day))
        )

    files_before = list_data_files(snapshots.path(EARLY))
    backfill(clicks, snapshots, [LATE])
    assert list_data_files(snapshots.path(EARLY)) == files_before
