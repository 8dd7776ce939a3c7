"""Sketch-based estimates that shuffle a fixed amount per group, regardless of event volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    xxhash64,
)

from studylake.functions.columns import all_not_null
from studylake.functions.times import month_start, week_start
from studylake.operators.skew import join_in_blocks
from studylake.workspace import checkpoint

# Sketches of 2^14 entries have a standard error below 1%.
_SKETCH_BITS = 14
_SKETCHES_PER_BLOCK = 64
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def access_quantiles(
    events: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of accesses per user among the users of each page category."""
    counts = (
        events.filter(all_not_null("user_key"))
        .groupBy("page_category", "user_key")
        .count()
    )
    fractions = [percent / 100 for percent in percents]
    summaries = counts.groupBy("page_category").agg(
        count(lit(1)).alias("users"),
        percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    pairs = inline(arrays_zip(lit(list(percents)), "quantiles")).alias(
        "percent", "accesses"
    )
    return summaries.select("*", pairs).select(
        "page_category", "percent", "users", "accesses"
    )


def summarize_days(events: DataFrame) -> DataFrame:
    """Aggregate events by ``day`` into exact ``accesses`` and a HyperLogLog ``sketch`` of users."""
    return (
        events.filter(all_not_null("user_key", "event_at"))
        .groupBy(to_date("event_at").alias("day"))
        .agg(
            count(lit(1)).alias("accesses"),
            hll_sketch_agg(_user_hash(), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_users_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up :func:`summarize_days` into accesses and estimated users per day, week and month."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    periods = daily_summaries.withColumns(period_starts).unpivot(
        ["accesses", "sketch"], list(period_starts), "period_type", "period_start"
    )
    return periods.groupBy("period_type", "period_start").agg(
        F.sum("accesses").alias("accesses"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )


def estimate_category_overlap(events: DataFrame) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of page categories.

    The self-join runs on per-category theta sketches rather than user-level rows.
    """
    sketches = checkpoint(
        events.filter(all_not_null("user_key", "page_category"))
        .groupBy("page_category")
        .agg(theta_sketch_agg(_user_hash(), _SKETCH_BITS))
    )
    num_blocks = sketches.count() // _SKETCHES_PER_BLOCK + 1
    left, right = (
        sketches.toDF(f"category_{side}", f"sketch_{side}").withColumn(
            "blocks", lit(num_blocks)
        )
        for side in "ab"
    )
    pairs = join_in_blocks(left, right, [], "blocks", "category_a").filter(
        "category_a < category_b"
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("users_either"),
        least(intersection_size, union_size).alias("users_both"),
    )


def find_heavy_hitter_pages(
    events: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return pages with at least ``1 / inverse_support`` of all accesses to named pages.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates with no false negatives.
    A second scan counts each candidate exactly and groups all other pages into one bucket.
    """
    page = col("page_name")
    pages = events.filter(page.isNotNull()).select(page)
    summary = pages.stat.freqItems(["page_name"], support=0.5 / inverse_support)
    candidates = summary.select(explode("page_name_freqItems").alias("candidate"))
    counts = (
        pages.join(broadcast(candidates), page == col("candidate"), "left")
        .groupBy(col("candidate").alias("page_name"))
        .agg(count(lit(1)).alias("accesses"))
    )
    with_total = counts.withColumn(
        "total_accesses", F.sum("accesses").over(Window.partitionBy())
    )
    is_heavy_hitter = col("accesses") * inverse_support >= col("total_accesses")
    return with_total.filter(page.isNotNull() & is_heavy_hitter)


def _user_hash() -> Column:
    # Hash first: sketches ignore empty strings, but an empty user key is valid.
    return xxhash64("user_key")
