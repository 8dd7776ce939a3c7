"""Edge-case tests for report rules, using handwritten synthetic rows and expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from studylake.operators.coverage import count_daily_coverage, count_rolling_active
from studylake.operators.records import DeclaredSchema
from studylake.plans.features.guests import attribute_guests
from studylake.plans.loads.drift import field_drift
from studylake.plans.students.mart import ActivitySource, ActivityMart
from studylake.plans.traffic import queries as traffic
from studylake.sources.reports import Reports
from studylake.sources.snapshots import SnapshotStore
from studylake.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, write_tables


def at(**offset: float) -> datetime:
    return datetime(2024, 3, 9, 12) + timedelta(**offset)


def march(day: int) -> date:
    return date(2024, 3, day)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark, tmp_path):
    times = [at(), at(minutes=30), at(minutes=60, seconds=1)]
    clicks = make_rows("user_key event_at page_category", *zip("uuu", times, "aba"))
    sessions = traffic.sessionize_user_events(
        spark, write_tables(tmp_path, page_events=clicks)
    )
    assert_same_rows(
        sessions, [("u", 1, *times[:2], 2, 2), ("u", 2, times[2], times[2], 1, 1)]
    )


def test_seven_day_attribution_window_is_inclusive(spark, tmp_path):
    contacts = {
        "a": at(hours=-168),
        "b": at(hours=-168, seconds=-1),
        "c": at(),
        "d": at(seconds=1),
    }
    tables_dir = write_tables(
        tmp_path,
        page_events=make_rows(
            "user_key event_at marketing_source",
            *((*item, "ads") for item in contacts.items()),
        ),
        subscriptions=make_rows(
            "student_id payment_date", *((student, at()) for student in contacts)
        ),
    )
    attributed = traffic.campaign_attribution(spark, tables_dir).select(
        "student_id", "contact_at"
    )
    assert_same_rows(attributed, (contacts | {"b": None, "d": None}).items())


def test_funnel_steps_require_strictly_increasing_timestamps(spark, tmp_path):
    first = at()
    second = at(seconds=1)
    third = at(days=3)
    file_views = [("a", first), ("b", first), ("b", second), ("c", second)]
    tables_dir = write_tables(
        tmp_path,
        page_events=make_rows(
            "user_key event_at page_category",
            *((student, first, "disciplina") for student in "abc"),
            *((*view, "arquivo") for view in file_views),
        ),
        subscriptions=make_rows(
            "student_id payment_date",
            ("a", third),
            ("b", second),
            ("c", second),
            ("c", third),
        ),
    )
    expected = [
        ("a", first, None, None, 1),
        ("b", first, second, None, 2),
        ("c", first, second, third, 3),
    ]
    assert_same_rows(traffic.subject_file_payment_funnel(spark, tables_dir), expected)


def test_transitions_break_timestamp_ties_by_id_with_nulls_last(spark, tmp_path):
    steps = [
        (at(), None, "c"),
        (at(), "2", "a"),
        (at(), "2", "a"),
        (at(), "1", "b"),
        (at(days=9), "0", "b"),
    ]
    clicks = make_rows(
        "event_at event_uuid page_category session_uuid",
        *((*step, "v") for step in steps),
    )
    transitions = traffic.category_transitions(
        spark, write_tables(tmp_path, page_events=clicks)
    )
    assert_same_rows(
        transitions, [("b", "a", 1, 1.0), ("a", "c", 1, 1.0), ("c", "b", 1, 1.0)]
    )


def test_contiguous_subscriptions_count_as_continuous_coverage(spark):
    intervals = [
        ("renews", 1, 3),
        ("renews", 3, 5),
        ("pauses", 2, 3),
        ("pauses", 4, 9),
        ("pauses", 4, 5),
    ]
    rows = [(key, march(start), march(end)) for key, start, end in intervals]
    daily_coverage = count_daily_coverage(
        spark.createDataFrame(rows, "key string, start date, end date"),
        "key",
        march(2),
        march(5),
    )
    expected = [(2, 2, 1, 0), (3, 1, 0, 1), (4, 2, 1, 0), (5, 1, 0, 1)]
    assert_same_rows(
        daily_coverage, [(march(day), *counts) for day, *counts in expected]
    )


def test_rolling_count_includes_key_for_exact_window_length(spark):
    activity = spark.createDataFrame(
        [("a", march(1)), ("a", march(2)), ("b", march(4))], "key string, day date"
    )
    active_counts = count_rolling_active(activity, "key", [1, 3], march(2), march(5))
    assert_same_rows(
        active_counts, zip(map(march, range(2, 6)), [1, 0, 1, 0], [1, 1, 2, 1])
    )


def test_guest_clicks_are_attributed_by_visit_then_device_or_left_null(spark, tmp_path):
    clicks = make_rows(
        "user_key session_uuid install_uuid page_category",
        *[
            ("a", "own", "shared", "x"),
            ("a", "both", None, "x"),
            ("b", "both", "shared", "x"),
        ],
        *[
            ("b", None, "phone", "x"),
            (None, "own", "phone", "y"),
            (None, "both", "phone", "y"),
        ],
        *[(None, "both", "shared", "y"), (None, None, None, "y")],
    )
    events = read_table(
        spark, write_tables(tmp_path, page_events=clicks), "page_events"
    )
    users = attribute_guests(events, str(tmp_path), march(4))
    assert_same_rows(users, [("a", 2, 1, 0, 3), ("b", 2, 0, 1, 3), (None, 2, 0, 0, 2)])
    expected_snapshots = {
        "visit_owners": [("own", "a", 1)],
        "device_owners": [("phone", "b", 2)],
        "user_categories": [("a", 2, 1, 3), ("b", 2, 1, 3)],
    }
    for name, rows in expected_snapshots.items():
        assert_same_rows(SnapshotStore(spark, str(tmp_path), name).read(march(4)), rows)


def test_change_exactly_at_threshold_is_not_flagged_as_drift(spark):
    values = {
        0: [1] * 50,
        7: [1] * 49 + ["1"],
        14: [1] * 47 + [None, 1.0, 2**31],
        22: [None],
    }
    lines = [
        (at(days=day), json.dumps({"a.b": value}))
        for day in values
        for value in values[day]
    ]
    lines_df = spark.createDataFrame(
        [*lines, (at(), "[1]"), (at(), "{")],
        "received_at timestamp_ntz, payload string",
    )
    drift_df = field_drift(lines_df, DeclaredSchema({"a.b": "integer"})).orderBy(
        "received_date"
    )
    assert [row[2:] for row in drift_df.collect()] == [
        (50, 0, 0, 50, None, False),
        (50, 0, 1, 49, 1.0, False),
        (50, 1, 2, 47, 0.98, True),
        (1, 1, 0, 0, None, False),
    ]


def test_mart_is_replaced_only_when_totals_reconcile(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        students=make_rows(
            "student_id course_id", ("s", "1"), ("s", " 2 "), ("s", "3")
        ),
        courses=make_rows(
            "course_id course_name", (1, "Art"), (2, "Law"), (2, "Civil law"), (2, None)
        ),
        subscriptions=make_rows(
            "student_id payment_date", ("s", at()), ("s", at()), ("unknown", None)
        ),
    )
    payments, *dimensions = read_tables(
        spark, tables_dir, "subscriptions", "students", "courses", "universities"
    )
    mart = ActivityMart(spark, f"{tables_dir}/mart")
    events = payments.select("student_id", "payment_date")
    mart.rebuild(
        {"payments": ActivitySource(payments.limit(0), events.limit(0))}, *dimensions
    )
    mart.rebuild({"payments": ActivitySource(payments, events)}, *dimensions)
    with pytest.raises(RuntimeError, match="do not add up"):
        mart.rebuild(
            {"payments": ActivitySource(payments, events.distinct())}, *dimensions
        )
    assert_same_rows(
        mart.named_facts(),
        [(march(9), 2, None, "Civil law", None, 2), (*[None] * 5, 1)],
    )
    assert Reports(spark, mart.path).read("totals") == [
        {"payments": {"counted": 3, "source_rows": 3}}
    ]
