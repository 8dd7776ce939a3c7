"""Parse JSON lines into typed rows using a declared schema, for both batch and streaming.

Keys are case-sensitive, undeclared keys are dropped and missing keys become null. Malformed input
never raises an error.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    forall,
    inline,
    json_object_keys,
    lit,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from studylake.functions.columns import (
    normalize_column_names,
    require_distinct_names,
    normalize_column_name,
)
from studylake.functions.times import TIME_FORMAT, parse_time

PAYLOAD = "payload"

# Parse statuses, in order: an object that matches the schema, an object with a type mismatch,
# an empty or whitespace-only line, and any other (malformed) input.
SOUND = "sound"
MISTYPED = "mistyped"
BLANK = "blank"
BROKEN = "broken"

# Supported type names and the Spark types used to read them from JSON. A timestamp stays a string
# unless it is the schema's date column.
_JSON_TYPES = {
    "string": StringType(),
    "integer": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": StringType(),
}

_CORRUPT_RECORD_COLUMN = "_faulty_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class DeclaredSchema:
    """The declared schema of a JSON feed.

    Attributes:
        types: Maps JSON keys to case-insensitive type names, in column order.
        date_column: The field to parse as a timestamp and place first, if any.
        date_format: The Spark datetime pattern of that field.
        stored_names: Maps JSON keys to column names, for fields renamed in the analysis tables.
    """

    types: Mapping[str, str]
    date_column: str | None = None
    date_format: str = TIME_FORMAT
    stored_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not isinstance(self.types, Mapping) or not self.types:
            raise ValueError("a schema maps at least one column to a type name")
        for name, type_name in self.types.items():
            if str(type_name).lower() not in _JSON_TYPES:
                supported = ", ".join(_JSON_TYPES)
                raise ValueError(
                    f"column {name!r} has unknown type {type_name!r}; use {supported}"
                )
        require_distinct_names(self.types)
        if self.date_column is not None and self.date_column not in self.text_fields:
            raise ValueError(
                f"date column {self.date_column!r} is not declared as text or time"
            )

    @classmethod
    def from_json(
        cls,
        schema_json: str,
        date_column: str | None = None,
        date_format: str = TIME_FORMAT,
    ) -> "DeclaredSchema":
        """Parse a schema definition such as ``{"Id": "integer", "Name": "string"}``."""
        return cls(json.loads(schema_json), date_column, date_format)

    @property
    def json_type(self) -> StructType:
        """The Spark schema used to read the JSON, with timestamps as strings."""
        return StructType(
            [
                StructField(name, _JSON_TYPES[dtype.lower()])
                for name, dtype in self.types.items()
            ]
        )

    @property
    def row_type(self) -> StructType:
        """The Spark schema of parsed rows, with the date column first and typed as a timestamp."""
        other_fields = [f for f in self.json_type if f.name != self.date_column]
        date_fields = (
            [StructField(self.date_column, TimestampNTZType())]
            if self.date_column
            else []
        )
        return StructType(date_fields + other_fields)

    @property
    def stored_type(self) -> StructType:
        """:attr:`row_type` with fields renamed to their stored column names."""
        return StructType(
            [
                StructField(
                    normalize_column_name(f.name, self.stored_names), f.dataType
                )
                for f in self.row_type
            ]
        )

    @property
    def stored_date_column(self) -> str:
        """The stored name of the date column."""
        if self.date_column is None:
            raise ValueError("this job needs a schema with a date column")
        return normalize_column_name(self.date_column, self.stored_names)

    @property
    def text_fields(self) -> list[str]:
        """The names of fields read as strings, which can never have a type mismatch."""
        return [f.name for f in self.json_type if f.dataType == StringType()]

    def only(self, *names: str) -> "DeclaredSchema":
        """Return the schema pruned to ``names``, so that parsing skips unused fields."""
        return replace(
            self,
            types={name: self.types[name] for name in names},
            date_column=self.date_column if self.date_column in names else None,
        )

    def for_validation(self, *extra_fields: str) -> "DeclaredSchema":
        """Return the minimal schema that detects the same errors, plus ``extra_fields`` as text."""
        text_fields = self.text_fields
        names = [
            *(name for name in self.types if name not in text_fields),
            *extra_fields,
        ]
        return replace(self.only(*(names or text_fields[:1])), date_column=None)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return line.rlike(r"\A\s*\z")


def drop_blank_lines(df: DataFrame) -> DataFrame:
    """Filter out empty and whitespace-only lines."""
    line = col(PAYLOAD)
    return df.filter(line.startswith("{") | ~is_blank(line))


def parse_records(
    df: DataFrame,
    schema: DeclaredSchema,
    keep: Sequence[str] = (),
    status: str | None = None,
) -> DataFrame:
    """Parse each ``payload`` as a JSON object, returning one typed row per line.

    A type mismatch nulls only that field. If the line is not a complete object, all are null.

    Args:
        keep: Columns of ``df`` to pass through, placed before the parsed fields.
        status: Optional name of an output column for the parse status: ``SOUND``, ``MISTYPED``,
            ``BLANK`` or ``BROKEN``.
    """
    line, record = col(PAYLOAD), col("_record")
    parsed = F.from_json(
        line,
        schema.json_type.add(_CORRUPT_RECORD_COLUMN, StringType()),
        _STRICT_JSON_OPTIONS,
    )
    # Spark marks both type mismatches and syntax errors as corrupt. Only those lines are reparsed.
    parse_status = (
        when(record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull(), SOUND)
        .when(is_blank(line), BLANK)
        .when(_is_json_object(line), MISTYPED)
        .otherwise(BROKEN)
    )
    parsed_df = df.withColumn("_record", parsed).withColumn("_status", parse_status)
    fields = _typed_fields(record, schema, col("_status") != BROKEN)
    if status:
        fields.append(col("_status").alias(status))
    return parsed_df.select(*keep, _pushdown_barrier(fields))


def parse_and_rename_records(
    df: DataFrame,
    schema: DeclaredSchema,
    keep: Sequence[str] = (),
    status: str | None = None,
) -> DataFrame:
    """Apply :func:`parse_records` and rename the fields to their stored column names."""
    return normalize_column_names(
        parse_records(df, schema, keep, status), schema.stored_names
    )


def parse_arrays(
    df: DataFrame, schema: DeclaredSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``payload`` as a JSON array of objects into the ``records`` column.

    ``records`` is null if the payload is not an array of objects or contains a type mismatch.
    """
    # Spark reports corrupt records only for objects, so wrap the array in one. The trailing
    # sentinel field verifies that no unbalanced bracket in the payload closed the wrapper early.
    wrapped_json = concat(lit('{"records":'), PAYLOAD, lit(',"complete":true}'))
    wrapper_schema = StructType().add("records", ArrayType(schema.json_type))
    wrapper_schema = wrapper_schema.add("complete", "boolean").add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    wrapper = col("_line")
    records = col("_line.records")
    all_objects = forall(records, lambda record: record.isNotNull())
    is_valid = (
        wrapper[_CORRUPT_RECORD_COLUMN].isNull() & wrapper["complete"] & all_objects
    )
    parsed_df = df.withColumn(
        "_line", F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.select(
        *keep, _pushdown_barrier([when(is_valid, records).alias("records")])
    )


def explode_array_records(
    df: DataFrame, schema: DeclaredSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each array accepted by :func:`parse_arrays` into one typed row per element."""
    arrays_df = parse_arrays(df, schema, keep)
    exploded_df = arrays_df.select(*keep, explode("records").alias("_record"))
    return exploded_df.select(*keep, *_typed_fields(col("_record"), schema, lit(True)))


def parse_fields_as_strings(line: Column, schema: DeclaredSchema) -> Column:
    """Parse a line's declared fields into a struct of strings, regardless of their types. A field
    is null only if it is missing or JSON null."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.types]
    )
    return F.from_json(line, string_schema, _STRICT_JSON_OPTIONS)


def find_undeclared_keys(
    df: DataFrame, schema: DeclaredSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a ``json_key`` row for each top-level key in a line that is not in the schema."""
    undeclared_keys = array_except(json_object_keys(PAYLOAD), lit(list(schema.types)))
    objects_df = df.filter(_is_json_object(col(PAYLOAD)))
    return objects_df.select(*keep, explode(undeclared_keys).alias("json_key"))


def _is_json_object(line: Column) -> Column:
    return line.rlike(r"\A\s*\{") & try_parse_json(line).isNotNull()


def _typed_fields(
    record: Column, schema: DeclaredSchema, is_parsable: Column
) -> list[Column]:
    fields = []
    for name in schema.row_type.names:
        value = when(is_parsable, record[name])
        if name == schema.date_column:
            value = parse_time(value, schema.date_format)
        fields.append(value.alias(name))
    return fields


def _pushdown_barrier(fields: Sequence[Column]) -> Column:
    """Wrap ``fields`` in a single-row generator to block predicate pushdown, which would reparse
    the line for each filter condition."""
    return inline(array(struct(*fields)))
