"""Joins for skewed data, where a few hot keys account for a large share of the rows.

Hot keys are identified from counts that the caller has already computed. At most ``MAX_HOT_KEYS``
are broadcast, regardless of data size, and their rows are salted to spread them across all tasks.
Every other key is below the hot key threshold or has less than ``1 / MAX_HOT_KEYS`` of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 4096
HOT_KEY_ROWS = 256


def select_hot_keys(counts_df: DataFrame, key: str, weight: str) -> DataFrame:
    """Return the rows of ``counts_df`` for the most frequent keys, with a broadcast hint."""
    hot_df = counts_df.filter(col(weight) >= HOT_KEY_ROWS)
    return broadcast(hot_df.orderBy(desc(weight), key).limit(MAX_HOT_KEYS))


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight: str,
    spread_by: Column | str,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have one row per ``key``.

    ``weight`` is the column of ``lookup_df`` that holds each key's row count. Hot keys are resolved
    with a broadcast join. Rows with a hot or null key are salted by ``spread_by``, which should
    vary within a key. ``lookup_df`` is read twice, so it should be materialized or aggregated.
    """
    # Align the key types, because equal numbers of different types hash differently.
    lookup_df = lookup_df.withColumn(key, col(key).cast(rows.schema[key].dataType))
    value_cols = [name for name in lookup_df.columns if name != key]
    hot_df = select_hot_keys(lookup_df, key, weight).select(
        key, struct(*value_cols).alias("_hot")
    )
    cold_df = lookup_df.select(
        key, xxhash64(key).alias("_route"), struct(*value_cols).alias("_cold")
    )
    needs_salt = col("_hot").isNotNull() | col(key).isNull()
    salted_key = xxhash64(key, when(needs_salt, xxhash64(spread_by)))
    salted_df = rows.join(hot_df, key, "left").withColumn("_route", salted_key)
    matched_values = coalesce("_hot", "_cold")
    return salted_df.join(cold_df, [key, "_route"], "left").select(
        *rows.columns, *(matched_values[name].alias(name) for name in value_cols)
    )


def count_and_look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Count the rows per key, then apply :func:`look_up`. ``rows`` is read twice."""
    counts_df = rows.groupBy(key).agg(count(lit(1)).alias("_rows"))
    return look_up(
        rows, counts_df.join(lookup_df, key, "left"), key, "_rows", spread_by
    ).drop("_rows")


def join_in_blocks(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], blocks: str, spread_by: str
) -> DataFrame:
    """Join two skewed DataFrames by salting ``rows`` and replicating ``others`` for each salt
    value. The ``blocks`` column, present on both sides, gives the number of salts per key.
    """
    salted_df = rows.withColumn(blocks, pmod(xxhash64(spread_by), blocks))
    replicated_df = others.withColumn(
        blocks, explode(sequence(lit(0), col(blocks).cast("long") - 1))
    )
    # The join has a high fan-out, so AQE must not coalesce its partitions based on input size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*keys, blocks]
    return (
        salted_df.repartition(num_partitions, *keys)
        .join(replicated_df.repartition(num_partitions, *keys), keys)
        .drop(blocks)
    )
