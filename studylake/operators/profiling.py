"""Exact column profiling: summary statistics, histograms, medians and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    percentile,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StringType

from studylake.functions.columns import column
from studylake.workspace import materialize


def describe_features(
    df: DataFrame, features: Sequence[str], size: str = "rows"
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and interpolated quartiles of each feature.

    Quartiles are exact. Their aggregation buffer holds one entry per distinct value, and a count
    feature that sums to N has fewer than ``sqrt(2 N) + 1`` distinct values.
    """
    summaries = []
    for feature in features:
        value = column(feature)
        quartiles = percentile(value, [0.25, 0.5, 0.75])
        summaries.append(
            struct(
                lit(feature).alias("feature"),
                F.count(value).alias(size),
                avg(value).alias("mean_value"),
                stddev_samp(value).alias("std_value"),
                F.min(value).alias("min_value"),
                quartiles[0].alias("p25"),
                quartiles[1].alias("p50"),
                quartiles[2].alias("p75"),
                F.max(value).alias("max_value"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def histogram(df: DataFrame, feature: str, bins: int, size: str = "rows") -> DataFrame:
    """Count rows in ``bins`` equal-width bins over the feature's range, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A zero-width
    range is widened by 0.5 on each side. Returns no bins if there are no non-null values.
    """
    value = column(feature).cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    num_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5

    bin_index = least(floor((value - low) * bins / (high - low)), lit(bins - 1))
    binned_df = df.filter(value.isNotNull()).select(
        bin_index.alias("bin"), lit(1).alias("one")
    )
    all_bins_df = df.sparkSession.range(num_output_bins, numPartitions=1).select(
        "id", lit(0)
    )
    counts_df = (
        binned_df.union(all_bins_df).groupBy("bin").agg(F.sum("one").alias(size))
    )
    return counts_df.select(
        col("bin").cast("int"),
        (low + col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        size,
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, step: float
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, for high-cardinality columns.

    Uses two passes to avoid buffering every distinct value. The first counts values in buckets of
    width ``step`` and finds the one or two buckets that contain the median. The second sorts the
    distinct values of those buckets only. Choose ``step`` so that both the number of buckets and
    the number of values per bucket stay moderate.
    """
    values_df = df.filter(column(value_col).isNotNull()).select(
        struct(*group_by).alias("group"),
        floor(column(value_col) / step).alias("bucket"),
        column(value_col).alias("value"),
    )
    count = col("count")
    offset = col("before")
    group_size = col("size")
    spans_median = (offset <= group_size / 2) & (offset + count >= group_size / 2)

    group_window = Window.partitionBy("group")
    buckets_df = values_df.groupBy("group", "bucket").count()
    mid_buckets_df = buckets_df.withColumns(
        {
            "before": F.sum(count).over(group_window.orderBy("bucket")) - count,
            "size": F.sum(count).over(group_window),
        }
    ).filter(spans_median)

    candidates_df = values_df.join(
        materialize(mid_buckets_df.drop("count")), ["group", "bucket"]
    )
    value_counts_df = candidates_df.groupBy(
        "group", "bucket", "before", "size", "value"
    ).count()
    cum_count = F.sum(count).over(
        Window.partitionBy("group", "bucket").orderBy("value")
    )
    mid_df = value_counts_df.withColumn("before", offset + cum_count - count).filter(
        spans_median
    )
    return (
        mid_df.groupBy("group")
        .agg(avg("value").alias("median"))
        .select("group.*", "median")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, highest value frequency and, for strings,
    maximum length. All columns are profiled in a single scan."""
    column_names = lit(df.columns)
    is_string = lit([isinstance(field.dataType, StringType) for field in df.schema])
    string_values = array(*(column(name).cast("string") for name in df.columns))
    frequencies_df = (
        df.select(posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    all_columns_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    is_null = col("value").isNull()
    return (
        frequencies_df.union(all_columns_df)
        .groupBy(get(column_names, "position").alias("column_name"))
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
            F.max(when(get(is_string, "position"), length("value"))).alias(
                "max_length"
            ),
        )
    )
