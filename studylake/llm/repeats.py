"""Find rows with duplicate keys in a single shuffle, without skew from hot keys.

Nearly all keys in a corpus are unique, so counting them and joining the counts back would shuffle
everything twice. Instead, rows are sorted by key and compared with adjacent rows. The upstream task
flags every occurrence after the second in a batch as ``surplus``. These rows are known duplicates
and need not be co-located, so they can go to any partition. However frequent a key is, at most two
of its rows per batch are partitioned by that key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from studylake.llm.tasks import Batches, map_batches
from studylake.llm.words import flag_run_starts


def surplus(*keys: np.ndarray) -> np.ndarray:
    """Flag rows whose composite key has already occurred at least twice.

    The flags determine a row's partition, so a retried task must reproduce them. The input order
    must therefore be deterministic.
    """
    keys_pdf = pd.DataFrame(dict(enumerate(keys)), copy=False)
    flags = keys_pdf.duplicated().to_numpy(copy=True)
    flags[flags.nonzero()] = keys_pdf[flags].duplicated().to_numpy()
    return flags


def find_all_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer ``key`` is duplicated. Requires and drops ``surplus``."""
    return _find_adjacent_duplicates(df, [key], order=[], with_first=True)


def find_duplicates_after_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate integer ``keys``, excluding the first occurrence by ``order``.
    The ``surplus`` column must have been computed in that same order."""
    return _find_adjacent_duplicates(df, keys, order, with_first=False)


def _find_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], with_first: bool
) -> DataFrame:
    def emit_duplicates(batches: Batches) -> Iterator[list]:
        # Carry over the last row of each batch, since its key may continue in the next batch.
        pending_row, pending_is_duplicate = None, False
        for batch in batches:
            is_surplus = batch["surplus"].to_numpy(zero_copy_only=False)
            batch = batch.drop_columns("surplus")
            yield batch.filter(is_surplus).columns
            if is_surplus.all():
                continue
            batch = batch.filter(~is_surplus)
            batch = (
                batch
                if pending_row is None
                else pa.concat_batches([pending_row, batch])
            )
            is_duplicate = ~flag_run_starts(*(batch[key].to_numpy() for key in keys))
            is_duplicate[0] = pending_is_duplicate
            emit_mask = (
                is_duplicate[:-1] | is_duplicate[1:]
                if with_first
                else is_duplicate[:-1]
            )
            yield batch.slice(0, len(batch) - 1).filter(emit_mask).columns
            pending_row = batch.slice(len(batch) - 1)
            pending_is_duplicate = is_duplicate[-1]
        if pending_is_duplicate:
            yield pending_row.columns

    partition_key = when(col("surplus"), xxhash64(*df.columns)).otherwise(col(keys[0]))
    sorted_df = df.repartition(partition_key).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, emit_duplicates, df.drop("surplus").schema)
