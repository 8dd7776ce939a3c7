"""Daily counts over rows read from the click lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from studylake.functions.times import DATE_PARTS


def count_by_day(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``row_count`` and ``distinct_events`` per day, followed by any extra aggregates."""
    return events.groupBy(*DATE_PARTS).agg(
        count(lit(1)).alias("row_count"),
        count_distinct("event_uuid").alias("distinct_events"),
        *extra_aggs,
    )


def count_users_by_day(events: DataFrame) -> DataFrame:
    """Extend :func:`count_by_day` with a daily count of distinct ``users``."""
    return count_by_day(events, count_distinct("user_key").alias("users"))


def count_by_day_and_category(events: DataFrame) -> DataFrame:
    """Count ``accesses`` and distinct ``users`` by day and page category."""
    return events.groupBy(*DATE_PARTS, "page_category").agg(
        count(lit(1)).alias("accesses"), count_distinct("user_key").alias("users")
    )
