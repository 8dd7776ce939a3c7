"""Exact audience counts by traffic dimension and page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    when,
)

from studylake.functions.columns import all_not_null
from studylake.functions.times import week_start
from studylake.operators.ranking import top_k_per_group

_DIMENSIONS = ("platform", "marketing_medium", "user_type")


def break_down_traffic(events: DataFrame) -> DataFrame:
    """Count accesses, users and visits over a cube of platform, marketing medium and user type.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4, 2 and 1 respectively.
    """
    visitor_keys = ["is_user", "id"]
    unpivoted = events.selectExpr(
        *_DIMENSIONS, "stack(2, true, user_key, false, session_uuid) AS (is_user, id)"
    )
    # A cube with distinct counts would shuffle each ID once per grouping set. Repartitioning by ID
    # first lets the grouping sets be expanded and aggregated per ID without another shuffle.
    visitor_counts = (
        unpivoted.groupBy(*visitor_keys, *_DIMENSIONS)
        .count()
        .repartition(*visitor_keys)
    )
    grouping_id = explode(lit(list(range(2 ** len(_DIMENSIONS)))))
    masked_dimensions = {
        name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(_DIMENSIONS))
    }
    is_user = col("is_user")
    has_id = col("id").isNotNull()
    return (
        visitor_counts.withColumn("rolled_up", grouping_id)
        .withColumns(masked_dimensions)
        .groupBy(*visitor_keys, "rolled_up", *_DIMENSIONS)
        .agg(F.sum("count").alias("count"))
        .groupBy("rolled_up", *_DIMENSIONS)
        .agg(
            F.sum(when(is_user, col("count"))).alias("accesses"),
            count_if(is_user & has_id).alias("users"),
            count_if(~is_user & has_id).alias("visits"),
        )
    )


def top_pages_per_week(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pages by distinct users for each week and page category."""
    page_counts = (
        events.filter(all_not_null("event_at", "page_name"))
        .groupBy(
            week_start("event_at").alias("week_start"), "page_category", "page_name"
        )
        .agg(count_distinct("user_key").alias("users"), count(lit(1)).alias("accesses"))
    )
    order_by = [desc("users"), desc("accesses"), "page_name"]
    return top_k_per_group(page_counts, ["week_start", "page_category"], order_by, k)
