"""Bloom filters that prune a large table by a smaller one's keys at scan time, before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The false positive rate is about 3% at 30 million keys, and near zero for smaller key sets.
BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df`` (null-safe), plus a few false positives.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), in which each key sets bits in
    one 64-bit word. At most ``words`` words are broadcast, regardless of the number of keys.
    """
    bloom_df, join_condition = _build_bloom_filter(keys_df, keys, words)
    return df.join(bloom_df, join_condition, "left_semi")


def flag_bloom_matches(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that :func:`apply_bloom_filter` would keep."""
    bloom_df, join_condition = _build_bloom_filter(keys_df, keys, words)
    joined_df = df.join(bloom_df, join_condition, "left")
    return joined_df.withColumn(flag_col, col("_word").isNotNull()).drop(
        *bloom_df.columns
    )


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return the filter's words with a broadcast hint, and the join condition that probes them."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(words))
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return broadcast(bloom_df), join_condition
