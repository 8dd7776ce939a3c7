"""Tests for clustering and sampling queries, checked against bounds rather than fixed results."""

import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from studylake.plans.features.inputs import build_user_features
from studylake.plans.tiers import queries
from studylake.plans.tiers.model import STORED_TIERS, TIERS, TierModel
from studylake.plans.tiers.reports import sample_tiers
from studylake.plans.tiers.segmentation import refit_tiers
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_latest_report,
    fetch_sql_rows,
    write_tables,
)

LEARNING_QUERIES = [
    queries.segment_users,
    queries.tier_profile,
    queries.segment_users_three_features,
    queries.segment_by_category_mix,
    queries.category_mix_profile,
    queries.choose_tier_count,
    queries.top_courses_of_frequent_users,
    queries.engagement_by_course,
    queries.analyze_chosen_features,
    queries.sample_users_per_tier,
]
INLIER_USERS_SQL = """
    SELECT user_key, count_all_access FROM user_features
    QUALIFY count_all_access <= 2 * stddev_samp(count_all_access) OVER ()"""


def write_tables_with_counts(path, counts) -> str:
    clicks = [
        {"user_key": f"s{n}@site"}
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    students = [{"student_id": f"s{n}", "course_id": "1"} for n in range(len(counts))]
    return write_tables(
        path, page_events=clicks, students=students, courses=[{"course_id": 1}]
    )


def test_tiers_are_near_optimal_with_correct_silhouette(spark, filled_tables):
    users = queries.segment_users(spark, filled_tables).collect()
    assert_same_rows(
        [user[:2] for user in users], fetch_sql_rows(filled_tables, INLIER_USERS_SQL)
    )
    counts = [user.count_all_access for user in users]
    labels = [user.prediction for user in users]
    centers = sorted({user.center for user in users})
    for user in users:
        assert user.center == min(
            centers, key=lambda center: abs(center - user.count_all_access)
        )
        assert (user.center, user.tier) == (
            centers[user.prediction],
            TIERS[user.prediction],
        )
    sse = sum((user.count_all_access - user.center) ** 2 for user in users)
    assert sse <= 1.25 * brute_force.min_range_partition_sse(counts, 3)
    assert users[0].silhouette == pytest.approx(brute_force.silhouette(counts, labels))
    assert read_latest_report(spark, "segmentation") == {
        "features": ["count_all_access"],
        "centers": [[center] for center in centers],
        "silhouette": users[0].silhouette,
    }

    clusters = [
        [n for n, label in zip(counts, labels) if label == tier] for tier in range(3)
    ]
    expected_profile = [
        (
            tier,
            TIERS[tier],
            centers[tier],
            len(vals),
            min(vals),
            statistics.mean(vals),
            max(vals),
        )
        for tier, vals in enumerate(clusters)
    ]
    assert_same_rows(queries.tier_profile(spark, filled_tables), expected_profile)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([1, 1, 1, 1, 1, 40], {(1, 0, "Infrequent", 1.0, None)}),
        (
            [1, 1, 1, 1, 3, 40],
            {(1, 0, "Infrequent", 1.0, 0.8), (3, 1, "Moderated", 3.0, 0.8)},
        ),
        ([7], set()),
    ],
)
def test_fewer_than_three_distinct_counts_get_one_tier_each(
    spark, tmp_path, counts, expected
):
    tables_dir = write_tables_with_counts(tmp_path, counts)
    assert {
        user[1:] for user in queries.segment_users(spark, tables_dir).collect()
    } == expected
    assert queries.engagement_by_course(spark, tables_dir).isEmpty()
    assert queries.analyze_chosen_features(spark, tables_dir).isEmpty()
    fits = queries.choose_tier_count(spark, tables_dir).collect()
    assert [fit.k for fit in fits] == list(range(2, len(expected) + 1))


@pytest.mark.parametrize(
    "features",
    [("disciplina", "arquivo", "count_all_access"), ("disciplina", "count_all_access")],
)
def test_multi_feature_sse_is_comparable_to_best_range_partition(
    spark, filled_tables, features
):
    users = queries.segment_users_three_features(
        spark, filled_tables, features
    ).collect()
    predicate = " AND ".join(
        f"{name} <= 2 * stddev_samp({name}) OVER ()" for name in features
    )
    inliers_sql = (
        f"SELECT user_key, {', '.join(features)} FROM user_features QUALIFY {predicate}"
    )
    assert_same_rows(
        [user[:-1] for user in users], fetch_sql_rows(filled_tables, inliers_sql)
    )

    points = np.array([user[1:-1] for user in users])
    labels = np.array([user.prediction for user in users])
    baseline_sse = brute_force.min_range_partition_sse(points, 3)
    assert brute_force.squared_error(points, labels) <= 1.25 * baseline_sse
    means = [points[labels == label, -1].mean() for label in range(3)]
    assert means == sorted(means)


def test_category_mix_is_assigned_to_nearest_segment_center(spark, filled_tables):
    clicks = fetch_sql_rows(
        filled_tables, "SELECT user_key, page_category FROM page_events"
    )
    counts = Counter(clicks)
    categories = list({category for _, category in clicks})
    users = queries.segment_by_category_mix(spark, filled_tables).collect()
    assert {user.user_key for user in users} == {user for user, _ in clicks} - {None}

    shares = np.array(
        [[counts[user[0], cat] / user[1] for cat in categories] for user in users]
    )
    labels = np.array([user.segment for user in users])
    centers = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(shares[:, None] - centers, axis=2)
    assert [user.distance for user in users] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    sizes = np.bincount(labels).tolist()
    assert sizes == sorted(sizes, reverse=True)
    assert [
        segment["users"]
        for segment in read_latest_report(spark, "mix_segments")["segments"]
    ] == sizes

    expected_profile = [
        (n, cat, sizes[n], centers[n, i])
        for n in range(4)
        for i, cat in enumerate(categories)
    ]
    assert_same_rows(
        queries.category_mix_profile(spark, filled_tables), expected_profile
    )


def test_choose_tier_count_fits_and_scores_each_k(spark, filled_tables):
    counts = [count for _, count in fetch_sql_rows(filled_tables, INLIER_USERS_SQL)]
    fits = sorted(queries.choose_tier_count(spark, filled_tables).collect())
    assert (
        [len(fit.tier_starts) for fit in fits]
        == [fit.k for fit in fits]
        == [2, 3, 4, 5, 6]
    )
    for fit in fits:
        labels = np.searchsorted(fit.tier_starts, counts, side="right")
        assert fit.squared_error == pytest.approx(
            brute_force.squared_error(counts, labels)
        )
        assert fit.squared_error <= 1.5 * brute_force.min_range_partition_sse(
            counts, fit.k
        )
        assert fit.silhouette == pytest.approx(brute_force.silhouette(counts, labels))
    assert [fit for fit in fits if fit.chosen] == [
        max(fits, key=lambda fit: fit.silhouette)
    ]


def test_refit_matches_lloyds_algorithm_in_exact_arithmetic(spark, tables):
    counts = [count for _, count in fetch_sql_rows(tables, INLIER_USERS_SQL)]
    centers, previous_centers, iterations = (
        [Fraction(4), Fraction(16), Fraction(38)],
        None,
        0,
    )
    while centers != previous_centers and iterations < 20:
        clusters = [[], [], []]
        for count in counts:
            clusters[
                min(range(3), key=lambda index: abs(count - centers[index]))
            ].append(count)
        previous_centers = centers
        iterations = iterations + 1
        centers = [
            Fraction(sum(vals), len(vals)) if vals else center
            for vals, center in zip(clusters, centers)
        ]
    expected = zip(TIERS, map(float, centers), map(len, clusters), [iterations] * 3)
    assert_same_rows(queries.refit_tier_centers(spark, tables), expected)


def test_refit_warm_starts_from_saved_centers(spark, generated_tables, tmp_path):
    path = str(tmp_path / "tiers.json")
    users = build_user_features(spark, generated_tables)
    STORED_TIERS.save(spark, path)
    first_fit = refit_tiers(users, path).collect()
    assert TierModel.load(spark, path).centers == tuple(
        tier.center for tier in first_fit
    )
    assert_same_rows(refit_tiers(users, path), [(*tier[:3], 1) for tier in first_fit])


def test_course_reports_use_fitted_tier_boundaries(spark, filled_tables):
    report = queries.engagement_by_course(spark, filled_tables).collect()
    tiers = queries.tier_profile(spark, filled_tables).collect()
    bounds = sorted(tier.min_accesses for tier in tiers)
    course_accesses_sql = f"""
        SELECT course_name, count_all_access FROM ({INLIER_USERS_SQL})
        JOIN numbered_students ON student_id = split_part(user_key, '@', 1)
        JOIN courses ON course_number = courses.course_id"""
    sums = defaultdict(lambda: [0, 0, 0])
    for name, count in fetch_sql_rows(filled_tables, course_accesses_sql):
        sums[name][sum(count >= lower_bound for lower_bound in bounds) - 1] += count

    names = sorted(sums, key=lambda name: (name is not None, name))
    expected = [
        (n, name, *sums[name], *bounds[1:]) for n, name in enumerate(names, start=1)
    ]
    assert [tuple(row) for row in report] == expected

    names = sorted(sums, key=lambda name: (-sums[name][2], name is None, name))[:10]
    top_courses = [
        (n, name, sums[name][2], bounds[2])
        for n, name in enumerate(names, 1)
        if sums[name][2]
    ]
    assert_same_rows(
        queries.top_courses_of_frequent_users(spark, filled_tables), top_courses
    )


def test_chosen_feature_course_reports_use_a_single_fit(spark, filled_tables):
    rows = queries.analyze_chosen_features(spark, filled_tables).collect()
    centers = np.array(read_latest_report(spark, "segmentation")["centers"])
    assert centers[:, ::-1].tolist() == sorted(centers[:, ::-1].tolist())
    inliers_sql = """
        SELECT disciplina, count_all_access, user_key FROM user_features
        QUALIFY disciplina <= 2 * stddev_samp(disciplina) OVER ()
            AND count_all_access <= 2 * stddev_samp(count_all_access) OVER ()"""
    points = np.array([user[:2] for user in fetch_sql_rows(filled_tables, inliers_sql)])
    sq_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert sq_distances.min(axis=1).sum() <= 1.25 * brute_force.min_range_partition_sse(
        points, 4
    )

    course_features_sql = f"""
        SELECT course_name, disciplina, count_all_access FROM ({inliers_sql})
        JOIN numbered_students ON student_id = split_part(user_key, '@', 1)
        JOIN courses ON course_number = courses.course_id"""
    sums = defaultdict(lambda: [0] * 4)
    sizes = np.bincount(sq_distances.argmin(axis=1))
    for name, *point in fetch_sql_rows(filled_tables, course_features_sql):
        sums[name][((centers - point) ** 2).sum(axis=1).argmin()] += point[1]
    expected = [
        (name, n, sums[name][n], list(centers[n]), sizes[n])
        for name in sums
        for n in range(4)
    ]
    assert_same_rows(rows, expected)


def test_stratified_sample_is_deterministic_and_representative(spark, large_tables):
    population = fetch_sql_rows(
        large_tables, "SELECT user_key, tier, count_all_access FROM tiered_users"
    )
    sample = queries.sample_users_per_tier(spark, large_tables).collect()
    assert len({user[:3] for user in sample} & set(population)) == 400
    for tier in TIERS:
        counts = [count for _, name, count in population if name == tier]
        tier_sample = [user for user in sample if user.tier == tier]
        assert {user.tier_users for user in tier_sample} == {len(counts)}
        mean = statistics.mean(user.count_all_access for user in tier_sample)
        assert math.isclose(
            mean, statistics.mean(counts), abs_tol=statistics.pstdev(counts) / 2
        )

    repartitioned_df = build_user_features(spark, large_tables).repartition(5)
    assert_same_rows(sample_tiers(repartitioned_df, STORED_TIERS, 100, seed=1), sample)
    assert set(
        sample_tiers(repartitioned_df, STORED_TIERS, 100, seed=2).collect()
    ) != set(sample)


@pytest.mark.parametrize("query", LEARNING_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
