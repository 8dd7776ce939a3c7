"""Exact daily distinct key counts over a date range, without exploding to a row per key and day.

Rows are reduced to one per key and day before a key's rows are shuffled to a single task.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from studylake.functions.columns import all_not_null
from studylake.functions.times import build_date_spine


def count_daily_coverage(
    intervals_df: DataFrame, key: str, first_day: date, last_day: date
) -> DataFrame:
    """Given half-open intervals ``[start, end)``, count for each ``day`` the keys that are
    ``covered`` and the keys whose coverage ``started`` or ``lapsed`` on that day."""
    longest_intervals_df = (
        intervals_df.filter(
            all_not_null(key, "start", "end") & (col("start") <= last_day)
        )
        .groupBy(key, "start")
        .agg(F.max("end").alias("end"))
    )
    key_window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end = F.max("end").over(key_window)
    boundaries_df = longest_intervals_df.select(
        when(col("start") <= prev_max_end, None).otherwise(col("start")).alias("opens"),
        when(lead("start").over(key_window) <= max_end, None)
        .otherwise(max_end)
        .alias("closes"),
    )
    changes_df = boundaries_df.selectExpr(
        "stack(2, opens, 1, 0, closes, 0, 1) AS (day, started, lapsed)"
    )
    date_spine_df = build_date_spine(
        intervals_df.sparkSession, first_day, last_day, "day"
    )

    # Clamp earlier changes to the day before the range, so the running sum scans no older days.
    baseline_day = lit(first_day - timedelta(days=1))
    daily_df = (
        changes_df.filter(col("day") <= last_day)
        .union(date_spine_df.select("day", lit(0), lit(0)))
        .groupBy(greatest("day", baseline_day).alias("day"))
        .agg(F.sum("started").alias("started"), F.sum("lapsed").alias("lapsed"))
    )
    covered = F.sum(col("started") - col("lapsed")).over(Window.orderBy("day"))
    totals_df = daily_df.select("day", covered.alias("covered"), "started", "lapsed")
    return totals_df.filter(col("day") > baseline_day)


def count_rolling_active(
    activity_df: DataFrame,
    key: str,
    widths: Sequence[int],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Given rows with a key and a ``day``, count the distinct keys active in the trailing window
    ending on each day, inclusive. Returns one ``active_<width>d`` column per window width.
    """
    day, max_width = col("day"), max(widths)
    in_range = day.between(first_day - timedelta(days=max_width - 1), last_day)
    active_days_df = (
        activity_df.filter(col(key).isNotNull() & in_range)
        .select(key, "day")
        .distinct()
    )

    # Each active day counts only until the key's next active day, which avoids double counting.
    days_until_next = datediff(
        lead(day).over(Window.partitionBy(key).orderBy(day)), day
    )
    intervals_df = active_days_df.withColumn(
        "length", least(days_until_next, lit(max_width))
    )
    counts_by_age_df = (
        intervals_df.groupBy("day", "length")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .select(date_add(day, "age").alias("day"), "age", "count")
    )
    date_spine_df = build_date_spine(
        activity_df.sparkSession, first_day, last_day, "day"
    )
    active_counts = (
        F.sum(when(col("age") < width, col("count"))).alias(f"active_{width}d")
        for width in widths
    )
    padded_df = counts_by_age_df.union(date_spine_df.select("day", lit(0), lit(0)))
    return (
        padded_df.filter(day.between(first_day, last_day))
        .groupBy("day")
        .agg(*active_counts)
    )
