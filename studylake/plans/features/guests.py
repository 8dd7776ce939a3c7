"""Attribute anonymous (guest) clicks to the signed-in user of the same visit or device."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from studylake.operators.pivot import pivot_counts
from studylake.operators.skew import look_up
from studylake.plans.features.accesses import CATEGORY, FEATURE_TABLE_NAME, TOTAL, USER
from studylake.session import run_concurrently
from studylake.sources.snapshots import SnapshotStore
from studylake.workspace import checkpoint

# Maps each attribution method to its join key, in priority order.
_ATTRIBUTION_KEYS = {"visit": "session_uuid", "device": "install_uuid"}


def find_single_user_keys(events_df: DataFrame, key: str) -> DataFrame:
    """Return each value of ``key`` that has exactly one signed-in user, with that user as
    ``owner`` and the count of ``guest_clicks``."""
    grouped_events = events_df.filter(col(key).isNotNull()).groupBy(key)
    key_stats_df = grouped_events.agg(
        F.min(USER).alias("owner"),
        F.max(USER).alias("last_user"),
        count_if(col(USER).isNull()).alias("guest_clicks"),
    )
    return key_stats_df.filter("owner = last_user").drop("last_user")


def attribute_guests(events_df: DataFrame, lake_root: str, run_date: date) -> DataFrame:
    """Write the ``visit_owners`` and ``device_owners`` snapshots, and the feature table including
    attributed guest clicks. Returns each user's ``own_accesses`` and those attributed ``by_visit``
    and ``by_device``. Unattributed clicks count as ``own_accesses`` of the null user.
    """
    spark = events_df.sparkSession

    def write_snapshot(name: str, df: DataFrame) -> DataFrame:
        return SnapshotStore(spark, lake_root, name).write(df, run_date)

    owner_dfs = run_concurrently(
        spark,
        lambda method: write_snapshot(
            f"{method}_owners",
            find_single_user_keys(events_df, _ATTRIBUTION_KEYS[method]),
        ),
        _ATTRIBUTION_KEYS,
    )
    guests_df = (
        events_df.filter(col(USER).isNull())
        .groupBy(*_ATTRIBUTION_KEYS.values(), CATEGORY)
        .count()
    )
    salt = struct(*guests_df.columns)
    for (method, key), owner_df in zip(_ATTRIBUTION_KEYS.items(), owner_dfs):
        lookup_df = owner_df.withColumnRenamed("owner", method)
        guests_df = look_up(guests_df, lookup_df, key, "guest_clicks", salt).drop(
            "guest_clicks"
        )

    matched_method = coalesce(
        *(when(col(method).isNotNull(), method) for method in _ATTRIBUTION_KEYS)
    )
    attributed_df = guests_df.select(
        coalesce(*_ATTRIBUTION_KEYS).alias(USER),
        CATEGORY,
        "count",
        matched_method.alias("way"),
    )
    signed_in_df = (
        events_df.filter(col(USER).isNotNull()).groupBy(USER, CATEGORY).count()
    )
    clicks_df = attributed_df.unionByName(signed_in_df, allowMissingColumns=True)
    counts_df = checkpoint(
        clicks_df.groupBy(USER, CATEGORY, "way").agg(F.sum("count").alias("count"))
    )
    write_snapshot(
        FEATURE_TABLE_NAME,
        pivot_counts(counts_df, USER, CATEGORY, TOTAL, weight="count"),
    )

    method_by_col = {
        "own_accesses": None,
        **{f"by_{method}": method for method in _ATTRIBUTION_KEYS},
    }
    sum_exprs = (
        F.sum(when(col("way").eqNullSafe(method), col("count")).otherwise(0)).alias(
            name
        )
        for name, method in method_by_col.items()
    )
    return counts_df.groupBy(USER).agg(*sum_exprs, F.sum("count").alias(TOTAL))
