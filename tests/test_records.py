"""Tests for parsing JSON with a declared schema, using synthetic and often malformed lines."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from studylake import feeds
from studylake.operators.records import (
    DeclaredSchema,
    explode_array_records,
    drop_blank_lines,
    parse_arrays,
    parse_records,
    parse_and_rename_records,
)
from tests.support import create_payload_df

SCHEMA = DeclaredSchema.from_json(
    '{"s": "String", "i": "INTEGER", "d": "double", "b": "boolean"}'
)
NULL_ROW = (None, None, None, None)


def test_parse_records_returns_values_and_status(spark):
    cases = {
        '{"b":true,"d":2,"i":-1,"s":"\\u00e9 "}': ("é ", -1, 2.0, True, "sound"),
        '{"s":12345678901234567890123}': (
            "12345678901234567890123",
            None,
            None,
            None,
            "sound",
        ),
        '{"S":"a","other":{"s":"inner"}}': (*NULL_ROW, "sound"),
        '{"i":"7","d":"NaN","b":"true","s":"a"}': ("a", None, None, None, "mistyped"),
        '{"i":7.0,"d":1e3}': (None, None, 1000.0, None, "mistyped"),
        '{"i":2147483648,"b":false}': (None, None, None, False, "mistyped"),
        '{"i":{"s":"inner"},"s":"outer"}': ("outer", None, None, None, "mistyped"),
        '{"i":5,"s":"bad escape \\u12"}': (*NULL_ROW, "broken"),
        '{"s":"cut off","i":1': (*NULL_ROW, "broken"),
        '{"s":"a",}': (*NULL_ROW, "broken"),
        '{"s":"a","d":NaN}': (*NULL_ROW, "broken"),
        '[{"s":"a"}]': (*NULL_ROW, "broken"),
        "null": (*NULL_ROW, "broken"),
        "": (*NULL_ROW, "blank"),
        " \t\r": (*NULL_ROW, "blank"),
    }
    parsed = parse_records(
        create_payload_df(spark, cases), SCHEMA, keep=["payload"], status="status"
    )
    assert {row[0]: row[1:] for row in parsed.collect()} == cases


def generate_corrupted_lines(line: str, count: int = 20_000) -> list[tuple[str]]:
    """Generate distinct variants of a line by inserting, replacing or deleting a few characters."""
    rng, lines = random.Random(1), set()
    while len(lines) < count:
        chars = list(line)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ \t0e.-/u']
            )
        lines.add("".join(chars))
    return [(payload,) for payload in lines]


def parse_json_prefix(line: str) -> tuple[object, str]:
    """Return the leading JSON value and the remaining text, or (None, "") if parsing fails."""
    try:
        value, end = json.JSONDecoder().raw_decode(line.strip())
    except ValueError:
        return None, ""
    return value, line.strip()[end:]


def test_corrupted_object_parsing_matches_stdlib_json(spark):
    line = '{"i":12,"x":{"i":[1,"}"]},"s":"a\\u00e9\\"b","d":-1.5,"b":true}'
    lines = spark.createDataFrame(generate_corrupted_lines(line), "payload string")
    for row in parse_records(
        lines, SCHEMA, keep=["payload"], status="status"
    ).collect():
        record, _ = parse_json_prefix(row.payload)
        assert (row.status != "broken") == isinstance(record, dict), row.payload
        for name, allowed_types in {"i": [int], "d": [int, float], "b": [bool]}.items():
            value = record.get(name) if isinstance(record, dict) else None
            assert row[name] == (
                value if type(value) in allowed_types else None
            ), row.payload


@pytest.mark.parametrize("schema", [feeds.COURSES, feeds.COURSES.for_validation()])
def test_corrupted_array_rejection_matches_stdlib_json(spark, schema):
    line = '[{"Id":12,"Name":"a\\u00e9\\"b"},{},{"x":[1,"]"],"Id":null}]'
    lines = spark.createDataFrame(generate_corrupted_lines(line), "payload string")
    for row in parse_arrays(lines, schema, keep=["payload"]).collect():
        array, trailing_text = parse_json_prefix(row.payload)
        matches_schema = isinstance(array, list) and all(
            isinstance(item, dict) and type(item.get("Id")) in (int, type(None))
            for item in array
        )
        assert (row.records is not None) == (
            matches_schema and not trailing_text
        ), row.payload


def test_drops_only_blank_lines(spark):
    non_blank_df = drop_blank_lines(create_payload_df(spark, ["", " \t", " x", "{"]))
    assert [row.payload for row in non_blank_df.collect()] == [" x", "{"]


def test_only_date_column_is_parsed_as_timestamp_and_placed_first(spark):
    types = {"a.b": "timestamp", "Start Time": "timestamp"}
    schema = DeclaredSchema(types, "Start Time", "dd/MM/yyyy")
    lines = create_payload_df(spark, ['{"a.b":"never","Start Time":"09/03/2024"}'])
    parsed = parse_and_rename_records(lines, schema)
    assert parsed.columns == ["Start_Time", "a.b"]
    assert tuple(parsed.first()) == (datetime(2024, 3, 9), "never")


def test_array_is_valid_only_if_all_elements_match_schema(spark):
    valid = ["[]", "[{}]", ' [{"i":null,"s":5}, {"x":[]}] ']
    invalid = [
        "",
        "null",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        '[{"i":"1"}]',
        '[{"i":1},',
        '[{"i":1.0}]',
    ]
    arrays = parse_arrays(
        create_payload_df(spark, valid + invalid), SCHEMA, keep=["payload"]
    )
    assert [
        row.payload for row in arrays.filter(col("records").isNull()).collect()
    ] == invalid
    assert explode_array_records(create_payload_df(spark, valid), SCHEMA).count() == 3


@pytest.mark.parametrize(
    ("declaration", "date_column", "message"),
    [
        ('{"id": "integer", "price": "money"}', None, "'price'"),
        ('{"id": 4}', None, "'id'"),
        ('{"id": "string", "ID": "string"}', None, "collide"),
        ('{"id": "integer"}', "id", "date column 'id'"),
        ('{"id": "string"}', "at", "date column 'at'"),
        ("[]", None, "at least one column"),
    ],
)
def test_rejects_invalid_schema_declaration(declaration, date_column, message):
    with pytest.raises(ValueError, match=message):
        DeclaredSchema.from_json(declaration, date_column)


def test_rejects_column_names_that_collide_after_normalization(spark):
    schema = DeclaredSchema({"a b": "string", "a_b": "string"})
    with pytest.raises(ValueError, match="collide"):
        parse_and_rename_records(create_payload_df(spark, ["{}"]), schema)
