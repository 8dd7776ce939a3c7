"""Column expressions for word-level text processing, and helpers for adding output columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    transform,
)

from studylake.functions.columns import column

# Words are delimited only by spaces and the ASCII control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark would otherwise re-evaluate it
    for every reference, and for every array element when it is referenced inside a lambda.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_ngrams(words: Column, width: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each n-gram of ``width`` words. A shorter array counts as one n-gram."""
    starts = sequence(lit(1), greatest(size(words) - (width - 1), lit(1)))
    return transform(starts, lambda start: func(F.slice(words, start, width)))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name
