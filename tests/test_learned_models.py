"""Tests that forecasts and recommendations beat baselines on held-out weeks without leakage."""

import random
from collections import Counter, defaultdict
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from studylake.functions.times import day_start
from studylake.plans.forecasts.learning import forecast, evaluate_forecast, score
from studylake.plans.forecasts.queries import (
    predict_first_payment,
    predict_inactive_students,
)
from studylake.plans.forecasts.questions import FirstPaymentTask, InactivityTask
from studylake.plans.subjects.queries import recommend_subjects
from studylake.plans.subjects.suggestions import recommend_top_subjects
from studylake.sources.reports import Reports
from studylake.sources.tables import (
    read_follows,
    read_sessions,
    read_table,
    read_tables,
)
from tests.support import (
    assert_same_rows,
    read_latest_report,
    measure_shuffle_bytes,
    fetch_sql_rows,
)

FORECAST_CUTOFF = date(2024, 2, 12)
SUGGESTION_CUTOFF = date(2024, 2, 26)

# Both queries return (student_id, baseline score, label) for each student to be scored.
UNPAID_STUDENTS_SQL = """
    SELECT student_id,
           (SELECT count(*) FROM student_clicks c WHERE c.student_id = s.student_id
            AND event_at >= '2024-01-22' AND event_at < '2024-02-12'),
           coalesce(first_payment < '2024-03-04', false)
    FROM (SELECT DISTINCT student_id FROM students WHERE registered_date < '2024-02-12') s
    LEFT JOIN (SELECT student_id, min(payment_date) AS first_payment FROM subscriptions GROUP BY 1)
        USING (student_id)
    WHERE student_id IS NOT NULL AND coalesce(first_payment >= '2024-02-12', true)"""
ACTIVE_STUDENTS_SQL = """
    SELECT student_id, -count(*) FILTER (started_at < '2024-02-12'), max(started_at) < '2024-02-12'
    FROM session_records
    WHERE student_id IS NOT NULL AND started_at >= '2024-01-22' AND started_at < '2024-03-04'
    GROUP BY student_id HAVING min(started_at) < '2024-02-12'"""
FORECAST_CASES = pytest.mark.parametrize(
    ("query", "truth"),
    [
        (predict_first_payment, UNPAID_STUDENTS_SQL),
        (predict_inactive_students, ACTIVE_STUDENTS_SQL),
    ],
    ids=["first_payment", "inactivity"],
)


def area_under_roc(scores, labels: np.ndarray) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def before(df, time_col: str, cutoff: date = FORECAST_CUTOFF):
    return df.where(col(time_col) < day_start(cutoff))


def followed(data_dir: str, operator: str) -> dict[str, set[int]]:
    sql = f"""
        SELECT student_id, list(subject_id)
        FROM follow_records SEMI JOIN subjects USING (subject_id)
        WHERE student_id IS NOT NULL AND followed_at {operator} '2024-02-26' GROUP BY student_id"""
    return defaultdict(
        set, {student: set(ids) for student, ids in fetch_sql_rows(data_dir, sql)}
    )


@FORECAST_CASES
def test_forecast_beats_heuristic_and_constant_baselines(
    spark, large_tables, query, truth
):
    scores = dict(query(spark, large_tables).collect())
    students, baseline, labels = map(
        np.array, zip(*fetch_sql_rows(large_tables, truth))
    )
    probabilities = np.array([scores[student] for student in students])
    assert area_under_roc(probabilities, labels) > area_under_roc(baseline, labels)
    assert ((probabilities - labels) ** 2).mean() < labels.var()
    assert 0.5 < probabilities.mean() / labels.mean() < 2


@FORECAST_CASES
def test_forecast_scores_exactly_the_eligible_students(spark, tables, query, truth):
    scores = query(spark, tables).collect()
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in fetch_sql_rows(tables, truth)]
    )
    assert all(0 <= row.probability <= 1 for row in scores)


def test_forecast_ignores_post_cutoff_and_undated_rows(
    spark, generated_tables, tmp_path
):
    table_names = ("students", "subscriptions", "page_events")
    students_df, payments_df, events_df = read_tables(
        spark, generated_tables, *table_names
    )
    clicks_df = before(events_df, "event_at")
    pre_cutoff_tasks = {
        predict_first_payment: FirstPaymentTask(
            before(students_df, "registered_date"),
            before(payments_df, "payment_date"),
            clicks_df,
        ),
        predict_inactive_students: InactivityTask(
            before(read_sessions(spark, generated_tables), "started_at"), clicks_df
        ),
    }
    for query, task in pre_cutoff_tasks.items():
        scores_df = forecast(task, FORECAST_CUTOFF, str(tmp_path / query.__name__))
        assert_same_rows(scores_df, query(spark, generated_tables))


def test_constant_model_is_saved_and_loaded(spark, generated_tables, tmp_path):
    students_df, payments_df, events_df = read_tables(
        spark, generated_tables, "students", "subscriptions", "page_events"
    )
    scores_df = forecast(
        FirstPaymentTask(students_df, payments_df.limit(0), events_df),
        FORECAST_CUTOFF,
        str(tmp_path),
    )
    assert 0 < scores_df.first().probability < 0.01
    assert_same_rows(score(scores_df, str(tmp_path)), scores_df)


def test_reported_metrics_match_direct_computation(spark, generated_tables, tmp_path):
    students, baseline, labels = map(
        np.array, zip(*fetch_sql_rows(generated_tables, ACTIVE_STUDENTS_SQL))
    )
    probabilities = -1 / baseline
    rows = list(zip(students.tolist(), probabilities.tolist()))
    scores_df = spark.createDataFrame(rows, "student_id string, probability double")
    events_df = read_table(spark, generated_tables, "page_events")
    task = InactivityTask(read_sessions(spark, generated_tables), events_df)
    reports = Reports(spark, str(tmp_path))
    metrics = evaluate_forecast(task, scores_df, FORECAST_CUTOFF, reports)
    assert reports.read("forecast_quality") == [
        {"cutoff": "2024-02-12", **vars(metrics)}
    ]
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels)
    )
    assert metrics.mean_squared_error == pytest.approx(
        ((probabilities - labels) ** 2).mean()
    )


def test_recommends_up_to_ten_new_subjects_per_student(spark, tables):
    train_follows = followed(tables, "<")
    candidates = set().union(*train_follows.values())
    recommendations = defaultdict(list)
    for row in sorted(recommend_subjects(spark, tables).collect()):
        recommendations[row.student_id].append(row)
    assert recommendations.keys() <= train_follows.keys()
    for student, seen in train_follows.items():
        rows, expected_count = recommendations[student], min(10, len(candidates - seen))
        assert [row.ranking for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.subject_id for row in rows} & (candidates - seen))
            == expected_count
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.subject_id))


def test_recommendation_scores_match_brute_force(spark):
    rng = random.Random(1)
    follows = {
        f"s{n}": set(rng.sample(range(60), rng.randint(1, 25))) for n in range(40)
    }
    follows |= {f"busy{n}": {n, *range(100, 1600 + 40 * n)} for n in range(3)}
    follows |= {
        "part": {100, 101},
        "nearly all": set(range(3, 1680)) - set(range(60, 100)),
    }
    followers = defaultdict(set)
    for student, subjects in follows.items():
        for subject in subjects:
            followers[subject].add(student)

    @cache
    def compute_score(student: str, follower_ids: frozenset) -> float:
        follower_sets = (followers[subject] for subject in follows[student])
        similarities = (
            len(follower_ids & ids) / len(follower_ids | ids)
            for ids in follower_sets
            if len(follower_ids & ids) > 1
        )
        return sum(int(x * 10**9) for x in similarities) / 10**9 + len(
            follower_ids
        ) / len(follows)

    expected = []
    for student, subjects in follows.items():
        candidates = followers.keys() - subjects
        top = sorted(
            (-compute_score(student, frozenset(followers[item])), item)
            for item in candidates
        )[:10]
        expected += [
            (student, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top, start=1)
        ]
    pairs = [
        (student, subject)
        for student, subjects in follows.items()
        for subject in subjects
    ]
    follows_df = spark.createDataFrame(pairs, "student_id string, subject_id int")
    dated_df = follows_df.withColumn("followed_at", day_start(FORECAST_CUTOFF))
    catalog_df = spark.range(2000).toDF("subject_id")
    assert_same_rows(
        recommend_top_subjects(dated_df, catalog_df, SUGGESTION_CUTOFF), expected
    )


def generate_random_follows(spark, students: int, subjects: int):
    """Return eight follows per student, skewed toward low subject IDs, and the subject catalog."""
    follows_df = spark.range(8 * students).select(
        expr("string(id div 8) AS student_id"),
        expr(
            f"int({subjects} * pow(pmod(xxhash64(id), 9973) / 9973, 2)) AS subject_id"
        ),
        day_start(FORECAST_CUTOFF).alias("followed_at"),
    )
    return follows_df, spark.range(subjects).toDF("subject_id")


def test_recommendation_shuffle_size_is_bounded_by_follow_count(spark):
    follows_df, catalog_df = generate_random_follows(spark, students=5000, subjects=400)
    rows = []

    def collect_recommendations():
        rows.extend(
            recommend_top_subjects(follows_df, catalog_df, SUGGESTION_CUTOFF).collect()
        )

    assert (
        measure_shuffle_bytes(spark, collect_recommendations) < 300 * follows_df.count()
    )
    assert len(rows) == 10 * 5000


@pytest.mark.parametrize(("subjects", "part_entries"), [(15, 10), (3000, 200)])
def test_recommendations_are_independent_of_block_size(
    spark, monkeypatch, subjects, part_entries
):
    follows_df, catalog_df = generate_random_follows(spark, 1000, subjects)
    expected = sorted(
        recommend_top_subjects(follows_df, catalog_df, SUGGESTION_CUTOFF).collect()
    )
    monkeypatch.setattr("studylake.plans.subjects.suggestions._BLOCK_FOLLOWS", 3000)
    monkeypatch.setattr(
        "studylake.plans.subjects.suggestions._PART_ENTRIES", part_entries
    )
    assert (
        sorted(
            recommend_top_subjects(follows_df, catalog_df, SUGGESTION_CUTOFF).collect()
        )
        == expected
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_tables):
    train_follows = followed(large_tables, "<")
    test_follows = followed(large_tables, ">=")
    follower_counts = Counter(
        subject for seen in train_follows.values() for subject in seen
    )
    popular = sorted(
        follower_counts, key=lambda subject: (-follower_counts[subject], subject)
    )
    baseline_hit_count = sum(
        not test_follows[student].isdisjoint(
            [item for item in popular if item not in seen][:10]
        )
        for student, seen in train_follows.items()
    )
    result_df = recommend_subjects(spark, large_tables)
    hits = {
        student
        for student, _, subject, _ in result_df.collect()
        if subject in test_follows[student]
    }
    assert len(hits) > baseline_hit_count
    assert read_latest_report(spark, "suggestion_hits")["share"] == len(hits) / len(
        train_follows
    )


def test_recommendations_ignore_post_cutoff_follows(spark, generated_tables):
    dated_df = read_follows(spark, generated_tables, dated=True)
    train_df = before(dated_df, "followed_at", SUGGESTION_CUTOFF)
    subjects_df = read_table(spark, generated_tables, "subjects")
    result_df = recommend_top_subjects(
        train_df.repartition(3), subjects_df, SUGGESTION_CUTOFF
    )
    assert sorted(result_df.collect()) == sorted(
        recommend_subjects(spark, generated_tables).collect()
    )
