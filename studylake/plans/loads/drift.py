"""Detect drift between a feed and its declared schema."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    lower,
    map_from_arrays,
    schema_of_variant,
    to_date,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_date,
    when,
)

from studylake.functions.times import parse_time
from studylake.operators.records import PAYLOAD, DeclaredSchema, find_undeclared_keys

_BASELINE_DAYS = 7


def count_undeclared_fields(lines: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Return the line count and first and last arrival time of each JSON key that the loads drop.
    ``resembles`` names the declared field, if any, that differs from the key only in case.
    """
    declared_fields = list(schema.types)
    fields_by_lowercase_name = map_from_arrays(
        lit([name.lower() for name in declared_fields]), lit(declared_fields)
    )
    return (
        find_undeclared_keys(lines, schema, keep=["received_at"])
        .groupBy("json_key")
        .agg(
            F.count(lit(1)).alias("line_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn(
            "resembles", try_element_at(fields_by_lowercase_name, lower("json_key"))
        )
    )


def field_drift(
    lines: DataFrame, schema: DeclaredSchema, threshold: float = 0.02
) -> DataFrame:
    """Count the ``records`` per arrival date in which each declared field is ``missing``,
    ``mistyped`` or valid (``sound``). Only lines that are JSON objects count as records.

    ``usual_share`` is the valid ratio over the previous seven days. A field is ``drifted`` if the
    day's ratio differs from that baseline by more than ``threshold``. The comparison uses exact
    integer arithmetic.
    """
    fields = try_variant_get(try_parse_json(PAYLOAD), "$", "map<string, variant>")
    received_date = to_date("received_at").alias("received_date")
    # Drop nulls with explode, because a filter would make Spark parse each line twice.
    records = lines.select(
        received_date, explode(array_compact(array(fields))).alias("fields")
    )
    declared_types = map_from_arrays(
        lit(list(schema.types)),
        lit([type_name.lower() for type_name in schema.types.values()]),
    )
    field_values = records.select(
        "*", explode(declared_types).alias("field", "declared")
    )
    field_values = field_values.withColumn("value", try_element_at("fields", "field"))
    typed_values = field_values.withColumn(
        "found", coalesce(schema_of_variant("value"), lit("VOID"))
    )
    counts = typed_values.groupBy("received_date", "field").agg(
        F.count(lit(1)).alias("records"),
        count_if(col("found") == "VOID").alias("missing"),
        count_if(_matches_declared_type(schema.date_format)).alias("sound"),
    )

    field_window = Window.partitionBy("field").orderBy(unix_date("received_date"))
    valid_count = col("sound")
    total_count = col("records")
    baseline_valid, baseline_total = (
        F.sum(count).over(field_window.rangeBetween(-_BASELINE_DAYS, -1))
        for count in (valid_count, total_count)
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    valid_decimal, total_decimal = (
        count.cast("decimal(38, 0)") for count in (valid_count, total_count)
    )
    scaled_diff = F.abs(valid_decimal * baseline_total - total_decimal * baseline_valid)
    return counts.select(
        *("received_date", "field", "records", "missing"),
        (total_count - col("missing") - valid_count).alias("mistyped"),
        valid_count,
        (baseline_valid / baseline_total).alias("usual_share"),
        coalesce(
            scaled_diff * denominator > total_decimal * baseline_total * numerator,
            lit(False),
        ).alias("drifted"),
    )


def _matches_declared_type(time_format: str) -> Column:
    """Check whether ``value``, with inferred type ``found``, conforms to the ``declared`` type."""
    declared_type = col("declared")
    inferred_type = col("found")
    string_value = when(
        inferred_type == "STRING", try_variant_get("value", "$", "string")
    )
    int_value = when(inferred_type == "BIGINT", try_variant_get("value", "$", "int"))
    # Integers that exceed 64 bits are inferred as decimals with a precision of at least 19.
    is_string_compatible = inferred_type.isin("STRING", "BIGINT") | inferred_type.rlike(
        r"\ADECIMAL\((19|[23]\d),0\)"
    )
    return (
        when(declared_type == "string", is_string_compatible)
        .when(declared_type == "integer", int_value.isNotNull())
        .when(
            declared_type == "double", inferred_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
        )
        .when(declared_type == "boolean", inferred_type == "BOOLEAN")
        .otherwise(parse_time(string_value, time_format).isNotNull())
    )
