"""Mix sources to target weights, meeting each source's exact token budget with whole documents.

Each source is first repeated for as many full epochs as fit its target. To fill the remainder,
documents are counted by exact length, a knapsack solver decides how many of each length to add, and
a seeded hash selects them. Only a source's length histogram is gathered in a single task, and it is
small: n tokens have at most sqrt(2n) distinct document lengths.

The selection reduces to one *cutoff* per source and length: the hash up to which documents are
added. Cutoffs are computed from hashes alone, so the texts can be filtered without a shuffle.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from studylake.functions.columns import column
from studylake.llm.columns import (
    columns_except,
    text_or_empty,
    unique_column_name,
    word_count,
)
from studylake.llm.knapsack import fit_budget
from studylake.llm.tasks import ship_library
from studylake.operators.skew import look_up
from studylake.workspace import ScratchSpace

_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
_LENGTH_KEYS = ["source", "size"]
_SHARD_KEYS = [*_LENGTH_KEYS, "shard"]
_PLAN_SCHEMA = """
    source string, size long, n_documents long, source_size long, target double, epochs long,
    quota long
"""

# In-memory size of one cutoff row, excluding the source name.
_CUTOFF_BYTES = 96

# Documents with the same source and length are ranked in 2 ** _SHARD_BITS separate shards.
_SHARD_BITS = 10


@dataclass(frozen=True)
class Mixture:
    """Allocate a budget of ``share`` times the corpus size across sources by ``weights``. Each
    source is capped at ``max_epochs`` times its own size; the excess is redistributed by weight.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order. Null counts as a source and
    sorts last.

    A document's size is the value of the ``tokens`` column if set, otherwise the word count of its
    ``text``; null and negative sizes count as 0. Documents are sampled by a hash of ``seed`` and
    the nullable ``identity`` columns, so the selection is independent of partitioning. Rows with
    equal hashes are counted individually and ordered by a hash of all columns. Empty input produces
    empty output.

    The cutoffs are broadcast if they fit in ``max_broadcast_bytes``. Otherwise a skew-aware shuffle
    join spreads common lengths across all tasks and produces the same result.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    source: str = "source"
    text: str = "text"
    tokens: str | None = None
    identity: Sequence[str] = ("doc_id",)
    max_broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs, self.seed) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )

    def plan(self, df: DataFrame) -> DataFrame:
        """Add the document's ``size``, its source's ``source_size`` and ``target``, its number of
        ``copies`` in the mix and their total size, ``taken``. Existing columns with these names are
        replaced."""
        temp_col = unique_column_name(df, "mix")
        plan_df = self._planned(df).select(
            "document.*", struct(*_OUTPUT_COLUMNS).alias(temp_col)
        )
        return plan_df.select(*columns_except(df, _OUTPUT_COLUMNS), f"{temp_col}.*")

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the mixed dataset: one row per planned copy, with exactly the input columns."""
        repeated = array_repeat("document", col("copies").cast("int"))
        return self._planned(df).select(inline(repeated))

    def _planned(self, df: DataFrame) -> DataFrame:
        size = (
            column(self.tokens) if self.tokens else word_count(text_or_empty(self.text))
        )
        sample_hash = xxhash64(lit(self.seed), *map(column, self.identity))
        # Encode each source as a non-null string that preserves the sort order.
        source = coalesce(
            concat(lit("+"), column(self.source).cast("string")), lit("~")
        )
        hashed_df = df.select(
            source.alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            sample_hash.alias("draw"),
            struct("*").alias("document"),
        )
        cutoffs_df = self._cuts(hashed_df.drop("document"))
        needs_tiebreak = col("quota").between(1, col("count") - 1)
        cutoff_bytes, num_tiebreaks = cutoffs_df.agg(
            zeroifnull(F.sum(octet_length("source") + _CUTOFF_BYTES)),
            count_if(needs_tiebreak),
        ).first()
        if cutoff_bytes <= self.max_broadcast_bytes:
            joined_df = hashed_df.join(broadcast(cutoffs_df), _LENGTH_KEYS)
        else:
            join_key = concat_ws(" ", "size", "source")
            lookup_df = cutoffs_df.withColumn("key", join_key).drop(*_LENGTH_KEYS)
            joined_df = look_up(
                hashed_df.withColumn("key", join_key),
                lookup_df,
                "key",
                "n_documents",
                "draw",
            )

        at_cutoff = col("draw") == col("cut")
        ranked_df = joined_df.withColumn("place", lit(1))
        if num_tiebreaks:
            window = Window.partitionBy(*_LENGTH_KEYS).orderBy(_content_hash(df))
            is_tied = at_cutoff & needs_tiebreak
            tied_df = joined_df.filter(is_tied).withColumn(
                "place", row_number().over(window)
            )
            ranked_df = ranked_df.filter(~is_tied).union(tied_df)
        is_sampled = (col("draw") < col("cut")) | (
            at_cutoff & (col("place") <= col("quota"))
        )
        plan_df = ranked_df.withColumn(
            "copies", col("epochs") + is_sampled.cast("long")
        )
        return plan_df.withColumn("taken", col("copies") * col("size"))

    def _cuts(self, hashed_df: DataFrame) -> DataFrame:
        """Return the plan for each source and length, with its cutoff hash (``cut``), the number of
        rows with exactly that hash (``count``) and how many of those to select (``quota``).
        """
        ship_library(hashed_df.sparkSession)
        with ScratchSpace(hashed_df.sparkSession) as scratch:
            sharded_df = scratch.write(hashed_df).withColumn(
                "shard", shiftright("draw", 64 - _SHARD_BITS)
            )
            shard_counts_df = scratch.write(sharded_df.groupBy(*_SHARD_KEYS).count())
            length_counts_df = shard_counts_df.groupBy(*_LENGTH_KEYS).agg(
                F.sum("count").alias("n_documents")
            )
            source_sizes_df = shard_counts_df.groupBy("source").agg(
                expr("sum(size * count) AS source_size")
            )
            by_source = length_counts_df.join(
                self._targets(source_sizes_df), "source"
            ).groupBy("source")
            quotas_df = by_source.applyInArrow(
                lambda histogram: self._fit(histogram), _PLAN_SCHEMA
            )

            cutoff_shards_df = _find_quota_cutoffs(
                shard_counts_df.join(quotas_df, _LENGTH_KEYS), "shard"
            ).drop("count")
            hash_counts_df = (
                sharded_df.join(cutoff_shards_df, _SHARD_KEYS)
                .groupBy(*quotas_df.columns, "draw")
                .count()
            )
            cutoffs_df = _find_quota_cutoffs(hash_counts_df, "draw").withColumnRenamed(
                "draw", "cut"
            )
            return scratch.keep(scratch.write(cutoffs_df))

    def _targets(self, source_sizes_df: DataFrame) -> DataFrame:
        """Add each source's ``target`` by water-filling. Expects one row per source.

        Sources saturate in order of their cap-to-weight ratio. For each source, assuming that only
        the preceding sources are saturated gives a candidate allocation per unit of weight for the
        rest. The largest candidate is the correct level.
        """
        weight = col("weight")
        cap = col("source_size") * self.max_epochs
        window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        budget = F.sum("source_size").over(all_rows) * float(self.share)
        level = try_divide(
            budget - zeroifnull(F.sum(cap).over(preceding_rows)),
            F.sum(weight).over(all_rows)
            - zeroifnull(F.sum(weight).over(preceding_rows)),
        )
        weighted_df = source_sizes_df.withColumn("weight", self._weight())
        levels_df = weighted_df.withColumn("level", when(weight > 0, level))
        target = least(weight * zeroifnull(F.max("level").over(all_rows)), cap)
        return levels_df.select("source", "source_size", target.alias("target"))

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            source_keys = ["~" if name is None else f"+{name}" for name in self.weights]
            weight_map = map_from_arrays(
                lit(source_keys), lit([*map(float, self.weights.values())])
            )
            return coalesce(weight_map[col("source")], lit(0.0))
        weight_index = (row_number().over(Window.orderBy("source")) - 1) % len(
            self.weights
        )
        return lit([*map(float, self.weights)])[weight_index]

    def _fit(self, histogram: pa.Table) -> pa.Table:
        """Add ``epochs`` and the per-length ``quota`` to one source's length histogram."""
        histogram = histogram.sort_by("size")
        [first_row] = histogram.slice(0, 1).to_pylist()
        epochs, budget = divmod(
            round(first_row["target"]), max(first_row["source_size"], 1)
        )
        lengths = histogram["size"].to_numpy()
        counts = histogram["n_documents"].to_numpy()
        rng = np.random.default_rng(
            [self.seed, zlib.crc32(first_row["source"].encode())]
        )
        quota = np.zeros_like(counts)
        quota[lengths > 0] = fit_budget(
            lengths[lengths > 0], counts[lengths > 0], budget, rng
        )
        with_epochs = histogram.append_column("epochs", [np.full_like(quota, epochs)])
        return with_epochs.append_column("quota", [quota])


def _find_quota_cutoffs(counts_df: DataFrame, order_col: str) -> DataFrame:
    """For each source and length, return the row where the running count over ``order_col`` reaches
    ``quota``, with the quota remaining for that row. A quota of zero selects the first row.
    """
    running_count = F.sum("count").over(
        Window.partitionBy(*_LENGTH_KEYS).orderBy(order_col)
    )
    cumulative_df = counts_df.withColumn("passed", running_count - col("count"))
    cutoffs_df = cumulative_df.filter("greatest(quota, 1) - passed BETWEEN 1 AND count")
    return cutoffs_df.withColumn("quota", col("quota") - col("passed")).drop("passed")


def _content_hash(df: DataFrame) -> Column:
    """Hash the ``document`` struct. Spark cannot hash maps, so they are cast to strings."""
    fields = (
        (
            col("document")[name].cast("string")
            if "map<" in dtype
            else col("document")[name]
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*fields)
