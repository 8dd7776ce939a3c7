"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import bisect
import itertools
from collections import defaultdict

import pytest

from studylake.plans.traffic import estimates, queries
from tests.support import fetch_sql_rows


def allowed_error(cardinality: int) -> float:
    return max(2, 0.05 * cardinality)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    counts_sql = (
        "SELECT page_category, count(*) FROM page_events WHERE user_key IS NOT NULL"
    )
    sorted_counts = defaultdict(list)
    for category, count in fetch_sql_rows(
        tables, f"{counts_sql} GROUP BY page_category, user_key"
    ):
        bisect.insort(sorted_counts[category], count)
    rows = queries.approx_access_quantiles(spark, tables).collect()
    assert {row[:2] for row in rows} == set(
        itertools.product(sorted_counts, [25, 50, 75, 90, 99])
    )
    for category, percentile, user_count, access_count in rows:
        assert user_count == len(sorted_counts[category])
        ranks = (
            rank
            for rank, value in enumerate(sorted_counts[category], start=1)
            if value == access_count
        )
        assert (
            min(abs(rank - user_count * percentile / 100) for rank in ranks)
            <= 0.005 * user_count + 1
        )


def test_approx_distinct_users_per_period_is_within_error_bound(spark, tables):
    exact_sql = """
        SELECT period, date_trunc(period, event_at)::DATE, count(*), count(DISTINCT user_key)
        FROM page_events, unnest(['day', 'week', 'month']) t(period)
        WHERE user_key IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL"""
    expected = {row[:3]: row[3] for row in fetch_sql_rows(tables, exact_sql)}
    actual = {
        row[:3]: row.users
        for row in queries.approx_distinct_users(spark, tables).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= allowed_error(count)
        for key, count in expected.items()
    )


def test_pairwise_category_overlap_is_within_error_bound(spark, tables):
    users_by_category = defaultdict(set)
    for category, user in fetch_sql_rows(
        tables, "SELECT page_category, user_key FROM page_events"
    ):
        if None not in (category, user):
            users_by_category[category].add(user)
    rows = queries.approx_category_overlap(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(users_by_category), 2)
    )
    for left, right, approx_union, approx_intersection in rows:
        exact_union = len(users_by_category[left] | users_by_category[right])
        assert abs(approx_union - exact_union) <= allowed_error(exact_union)
        assert abs(
            approx_intersection
            - len(users_by_category[left] & users_by_category[right])
        ) <= allowed_error(exact_union)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "CAST(id % 400000 AS string) AS user_key",
        "IF(id < 300000, 'a', 'b') AS page_category",
        "make_timestamp_ntz(2024, 1, 1 + CAST(id % 3 AS int), 0, 0, 0) AS event_at",
    )
    overlap = estimates.estimate_category_overlap(events_df).first()
    assert overlap[2:] == pytest.approx((400_000, 200_000), abs=allowed_error(400_000))
    weekly_df = estimates.estimate_users_by_period(
        estimates.summarize_days(events_df)
    ).filter("period_type = 'week'")
    assert weekly_df.first().users == pytest.approx(400_000, rel=0.05)
