"""Date and timestamp helpers.

All timestamps in the library are ``timestamp_ntz`` values interpreted as UTC, and these helpers are
independent of the session and system time zones. They therefore avoid ``date_trunc``,
``unix_timestamp`` and plain casts to ``timestamp``, which use the session time zone.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    expr,
    greatest,
    lit,
    month,
    nullif,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from studylake.functions.columns import column, require_distinct_names

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_PARTS = ("year", "month", "day")

_BEFORE_YEAR_ONE_MICROS = (
    date.min - date(1970, 1, 1)
).days * DAY * MICROS_PER_SECOND - 1
# Matches signed years of five or more digits, which Spark's parser either accepts or overflows on.
_EXTENDED_YEAR_PATTERN = r"(?<![0-9])[+-][0-9]{5}"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def date_literal(day: date | None) -> Column:
    """Build a date literal via its ISO string. Passing a date directly to ``F.lit`` shifts or
    rejects the very old dates produced by faulty clocks."""
    return lit(day.isoformat() if day else None).cast("date")


def day_start(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return date_literal(day).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", ts - _epoch(), expr("INTERVAL '0.000001' SECOND"))


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``. Indices are consecutive."""
    micros = epoch_micros(ts)
    width_micros = lit(width_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def time_bucket_start(bucket: Column, width_seconds: int) -> Column:
    """Return the start timestamp for a :func:`time_bucket` index."""
    return timestamp_add(
        "MICROSECOND", bucket * (width_seconds * MICROS_PER_SECOND), _epoch()
    )


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time_bucket_start(time_bucket(ts, 1), 1)


def to_instant(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a timestamp string with a Spark datetime pattern, returning null for invalid input.

    Values are interpreted as UTC unless the pattern includes a time zone.
    """
    text = when(~text.rlike(_EXTENDED_YEAR_PATTERN), text)
    pattern_letters = re.sub(r"'[^']*'", "", time_format)
    if not re.search("[VzOXxZ]", pattern_letters):
        text = concat(text, lit(" Z"))
        time_format = f"{time_format} X"
    micros = unix_micros(try_to_timestamp(text, lit(time_format)))
    # Null out years before 1. Reference the parsed value only once to avoid parsing it twice.
    floor = lit(_BEFORE_YEAR_ONE_MICROS)
    return timestamp_add(
        "MICROSECOND", nullif(greatest(micros, floor), floor), _epoch()
    )


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return trunc(to_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(to_date(ts), "month")


def add_date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` columns, which are null for null dates."""
    require_distinct_names([*df.columns, *DATE_PARTS])
    ts = column(date_column)
    return df.withColumns({"year": year(ts), "month": month(ts), "day": F.day(ts)})


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, name: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, in column ``name``."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(name)
    )
