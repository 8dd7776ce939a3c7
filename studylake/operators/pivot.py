"""Pivot category counts into wide tables with data-driven columns.

Each count column stores its original category in column metadata, which Parquet preserves. Readers
therefore never depend on column names, which get a suffix when they would otherwise collide.
"""

import itertools
import json
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, inline, lit

from studylake.functions.columns import column, quoted

Category = str | None

_CATEGORY_METADATA_KEY = "category"


def distinct_categories(df: DataFrame, category_col: str) -> list[Category]:
    """Collect a string column's distinct values, including null. Raises if too many to pivot."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        df.select(column(category_col)).distinct().limit(limit + 1).collect()
    )
    if len(distinct_rows) > limit:
        raise ValueError(
            f"{category_col!r} has more than spark.sql.pivotMaxValues={limit} values"
        )
    return [row[0] for row in distinct_rows]


def pivot_counts(
    df: DataFrame,
    key: str,
    category_col: str,
    total_col: str,
    categories: Iterable[Category] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per non-null ``key``, with zero-filled category counts and their total.

    Args:
        categories: The categories to pivot on. Defaults to all distinct values. Rows in other
            categories are not counted.
        weight: A column of frequency weights: the number of rows each row represents.
    """
    if categories is None:
        categories = distinct_categories(df, category_col)
    pivot_values = sorted(set(categories), key=_category_sort_key)
    keyed_df = df.filter(column(key).isNotNull())
    if not pivot_values:
        return keyed_df.select(
            column(key), lit(0).cast("bigint").alias(total_col)
        ).distinct()

    agg_expr = F.count(lit(1)) if weight is None else F.sum(column(weight))
    pivoted_df = (
        keyed_df.groupBy(column(key))
        .pivot(quoted(category_col), pivot_values)
        .agg(agg_expr)
    )
    names = _build_unique_column_names(pivot_values, reserved=[key, total_col])
    counts = [coalesce(column(name), lit(0)) for name in names]
    annotated_counts = [
        count.alias(name, metadata={_CATEGORY_METADATA_KEY: json.dumps(value)})
        for count, name, value in zip(counts, names, pivot_values)
    ]
    return pivoted_df.toDF(key, *names).select(
        column(key), *annotated_counts, _balanced_sum(counts).alias(total_col)
    )


def get_category_columns(wide_df: DataFrame) -> dict[Category, str]:
    """Map each category to its column name in the output of :func:`pivot_counts`."""
    return {
        json.loads(field.metadata[_CATEGORY_METADATA_KEY]): field.name
        for field in wide_df.schema
        if _CATEGORY_METADATA_KEY in field.metadata
    }


def unpivot_counts(wide_df: DataFrame, category_col: str, count_col: str) -> DataFrame:
    """Unpivot :func:`pivot_counts` output to long format, keeping zero counts and other columns."""
    category_columns = get_category_columns(wide_df)
    id_columns = [
        column(name)
        for name in wide_df.columns
        if name not in category_columns.values()
    ]
    pairs = arrays_zip(
        array(*map(lit, category_columns)).cast("array<string>"),
        array(*map(column, category_columns.values())).cast("array<bigint>"),
    )
    return wide_df.select(*id_columns, inline(pairs).alias(category_col, count_col))


def _category_sort_key(value: Category) -> tuple[bool, str, str]:
    # Sort null first and lowercase before uppercase, so they get the unsuffixed name on collision.
    return value is not None, (value or "").swapcase(), value or ""


def _build_unique_column_names(
    values: Sequence[Category], reserved: Sequence[str]
) -> list[str]:
    """Build a column name per value, adding a numeric suffix if its normalized form is in use."""
    used_names = {_normalize_for_comparison(name) for name in reserved}
    names = []
    for value in values:
        base_name = "null" if value is None else value or "empty"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
        )
        names.append(
            next(
                name
                for name in candidates
                if _normalize_for_comparison(name) not in used_names
            )
        )
        used_names.add(_normalize_for_comparison(names[-1]))
    return names


def _normalize_for_comparison(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name.upper().casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum as a balanced tree, since thousands of chained additions overflow the analyzer stack."""
    midpoint = len(terms) // 2
    return (
        _balanced_sum(terms[:midpoint]) + _balanced_sum(terms[midpoint:])
        if midpoint
        else terms[0]
    )
