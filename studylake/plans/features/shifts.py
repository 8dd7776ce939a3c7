"""Measure feature drift between two wide feature tables, regardless of which tool wrote them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from studylake.functions.columns import column
from studylake.functions.keys import normalize_label
from studylake.operators.combine import create_literal_df
from studylake.operators.pivot import get_category_columns, pivot_counts
from studylake.plans.features.accesses import CATEGORY, TOTAL, USER
from studylake.workspace import checkpoint


def build_plain_feature_table(clicks: DataFrame) -> DataFrame:
    """Build a feature table that other tools can read without metadata. Column names are the
    trimmed, lowercased categories. Null, blank and reserved names only count toward the total.
    """
    label = normalize_label(CATEGORY)
    valid_category = when(~label.isin("", USER, TOTAL), label).alias(CATEGORY)
    counts_df = checkpoint(
        clicks.filter(col(USER).isNotNull()).groupBy(USER, valid_category).count()
    )
    pivoted_df = pivot_counts(counts_df, USER, CATEGORY, TOTAL, weight="count")
    columns = get_category_columns(pivoted_df).items()
    features = (
        zeroifnull(column(name)).alias(value) for value, name in columns if value
    )
    return pivoted_df.select(USER, *features, TOTAL)


def feature_shifts(old_df: DataFrame, new_df: DataFrame, key: str = USER) -> DataFrame:
    """Compute drift metrics for every column in either table except ``key``: ``is_new``,
    ``mean_before``, ``mean_after`` and ``shift``, the two-sample Kolmogorov-Smirnov statistic.

    Columns are matched by exact name. Missing columns and nulls are treated as 0. An empty table
    yields null means and shifts. Only each feature's aggregated value counts are shuffled.
    """
    features = [
        name
        for name in dict.fromkeys([*old_df.columns, *new_df.columns])
        if name != key
    ]
    feature_lookup_df = create_literal_df(
        old_df.sparkSession,
        [
            (index, name, name not in old_df.columns)
            for index, name in enumerate(features)
        ],
        "place int, feature string, is_new boolean",
    )
    before_df = _unpivot_features(old_df, features).selectExpr(
        "*", "1 AS before", "0 AS after"
    )
    counts_df = (
        before_df.union(_unpivot_features(new_df, features).selectExpr("*", "0", "1"))
        .groupBy("place", "value")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    feature_window = Window.partitionBy("place")

    def empirical_cdf(side: str) -> Column:
        user_count = F.sum(side)
        return try_divide(
            user_count.over(feature_window.orderBy("value")),
            user_count.over(feature_window),
        )

    def mean(side: str) -> Column:
        return try_divide(F.sum(col("value") * col(side)), F.sum(side)).alias(
            f"mean_{side}"
        )

    cdf_diff_df = counts_df.withColumn(
        "gap", F.abs(empirical_cdf("before") - empirical_cdf("after"))
    )
    metrics_df = cdf_diff_df.groupBy("place").agg(
        mean("before"), mean("after"), F.max("gap").alias("shift")
    )
    return feature_lookup_df.join(metrics_df, "place", "left").drop("place")


def _unpivot_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Unpivot to rows of feature index (``place``) and ``value``. Columns are aliased by position
    because Spark resolves names case-insensitively."""
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    values = (
        zeroifnull(aliases[name]) if name in aliases else lit(0) for name in features
    )
    exploded = posexplode(array(*values).cast("array<double>")).alias("place", "value")
    return df.toDF(*aliases.values()).select(exploded)
