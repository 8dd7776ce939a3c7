"""Top-k, row numbering and sampling operators that avoid sending a large group to a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from studylake.workspace import checkpoint

RANKING = "ranking"

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``ranking``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(RANKING), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows sorted by ``order_by``, with a 1-based ``ranking``.

    Spark limits each group to ``k`` rows per task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranking = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_by]
    return df.select(*group_by, ranking.alias(RANKING), *other_cols).filter(
        col(RANKING) <= k
    )


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each group. The sample depends only on the unique
    ``key`` and the seed, not on row order or partitioning."""
    hash_order = [xxhash64(lit(seed), key), key]
    return top_k_per_group(df, group_by, hash_order, sample_size).select(*df.columns)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Sort all rows and prepend a 1-based row number as ``output_col``.

    Each range partition is numbered independently, then offset by the preceding partitions' sizes.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    ordered_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = lit(list(itertools.accumulate(ordered_counts, initial=0)))
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    global_row_number = get(offsets, "_range") + local_row_number
    return sorted_df.select(global_row_number.alias(output_col), *df.columns).orderBy(
        output_col
    )


def with_share(df: DataFrame, group_by: Sequence[str], metric: str) -> DataFrame:
    """Add each row's ``share`` of its group total. Expects an already aggregated DataFrame."""
    return df.withColumn(
        "share", col(metric) / F.sum(metric).over(Window.partitionBy(*group_by))
    )
