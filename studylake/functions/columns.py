"""Helpers for data-derived or caller-supplied column names and multi-column sort keys."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return col(quoted(name))


def all_not_null(*names: str) -> Column:
    """Return a predicate that is true when all named columns are non-null. Unlike ``dropna``, it
    supports predicate pushdown."""
    return reduce(and_, (column(name).isNotNull() for name in names))


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if two column names collide under Spark's case-insensitive matching."""
    seen: dict[str, str] = {}
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"columns {seen[name.lower()]!r} and {name!r} collide")
        seen[name.lower()] = name


def normalize_column_name(name: str, renames: Mapping[str, str]) -> str:
    """Look up ``name`` in ``renames``, falling back to replacing its spaces with underscores."""
    return renames.get(name, name.replace(" ", "_"))


def normalize_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply :func:`normalize_column_name` to every column. Raise if the new names collide."""
    names = [normalize_column_name(name, renames or {}) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def nulls_last_sort_key(*names: str) -> Column:
    """Build a struct sort key that orders by the named columns from left to right, nulls last.

    Aggregating this key with ``min`` selects the first row per group without a window function,
    which would shuffle the entire group to a single task.
    """
    fields = []
    for name in names:
        fields += [column(name).isNull().alias(f"{name}_is_null"), column(name)]
    return struct(*fields)
