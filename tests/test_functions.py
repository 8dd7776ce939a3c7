"""Tests for the key and timestamp column expressions."""

from datetime import datetime

from pyspark.sql.functions import col, struct

from studylake.functions.keys import catalog_id, extract_client, extract_student_id
from studylake.functions.times import (
    HOUR,
    from_instant,
    parse_time,
    time_bucket,
    to_instant,
)
from studylake.operators.combine import create_literal_df

# Timestamps in a DST gap or overlap of the session time zone, as wall-clock times or as instants.
DST_TIMESTAMPS = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-11-03 06:30:00"]


def evaluate(spark, column_fn, inputs) -> dict:
    df = create_literal_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_user_key_splits_on_first_at_sign(spark):
    cases = {
        "s1@web": ("s1", "web"),
        "s1": ("s1", ""),
        "@web": ("", "web"),
        "😀@a@b": ("😀", "a@b"),
        None: (None, None),
    }
    assert (
        evaluate(
            spark,
            lambda key: struct(extract_student_id(key), extract_client(key)),
            cases,
        )
        == cases
    )


def test_catalog_id_parses_integer_or_returns_null(spark):
    valid_cases = {
        " 007 ": 7,
        "+7": 7,
        "-7": -7,
        "98765432101": 98765432101,
        "0" * 30 + "7": 7,
    }
    cases = valid_cases | dict.fromkeys(
        ["", "7b", "7.0", "7e0", "\t7", "7\n", "9" * 30, None]
    )
    assert evaluate(spark, catalog_id, cases) == cases


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = [*DST_TIMESTAMPS, "0001-01-01 00:00:00", "1582-10-10 00:00:00"]
    invalid = [
        *[
            "2024-02-30 00:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-03-10",
            "",
        ],
        *["2024-03-10 02:30:00.1", "2024-03-10 02:30:00 ", "0000-01-01 00:00:00", None],
        *["-2024-03-10 02:30:00", "+02024-03-10 02:30:00", "+999999999-03-10 02:30:00"],
    ]
    cases = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parse_time, cases) == cases


def test_parse_time_converts_zone_offset_to_utc(spark):
    cases = {
        "2024-03-10T02:30:00-03:00": datetime(2024, 3, 10, 5, 30),
        "2024-03-10T02:30:00": None,
    }
    offset_format = "yyyy-MM-dd'T'HH:mm:ssXXX"
    assert evaluate(spark, lambda text: parse_time(text, offset_format), cases) == cases


def test_instants_round_trip_across_dst_transitions(spark):
    cases = {text: datetime.fromisoformat(text) for text in DST_TIMESTAMPS}
    assert (
        evaluate(spark, lambda text: from_instant(to_instant(parse_time(text))), cases)
        == cases
    )


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    cases = {
        "1969-12-31 22:59:59": -2,
        "1969-12-31 23:00:00": -1,
        "1970-01-01 00:59:59": 0,
    }
    assert (
        evaluate(spark, lambda text: time_bucket(parse_time(text), HOUR), cases)
        == cases
    )
