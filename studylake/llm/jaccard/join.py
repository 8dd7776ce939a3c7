"""Find all documents with similar word shingle sets, with no false negatives.

1. Each document emits the blocks of its parity sketch for each of its size bands. Blocks that no
   other document shares are dropped, which eliminates most documents.
2. A document shares more than ``spare`` blocks with any match, so that many of its most frequent
   blocks are pruned (prefix filtering). This keeps boilerplate from generating candidates.
3. Documents that share a block go to a *bucket* (the ``circle`` column) keyed by their smallest id.
   Near-duplicates share hundreds of blocks but few buckets, which limits text replication.
4. Buckets are split into *chunks* of bounded size (counted by ``lots``). Each task compares the
   sets in a *tile* of one or two chunks, first by sketch Hamming distance and then exactly.

Identical sets are represented by a single document. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from studylake.functions.columns import column
from studylake.llm.columns import text_or_empty, unique_column_name
from studylake.llm.jaccard.sketches import ShingleSets, find_similar_pairs
from studylake.llm.repeats import find_all_duplicates, surplus
from studylake.llm.tasks import Batches, map_batches, slice_batches
from studylake.operators.components import connected_components
from studylake.operators.skew import count_and_look_up, look_up
from studylake.workspace import ScratchSpace

_SETS_SCHEMA = "id long, size long, digest binary"
_BLOCKS_SCHEMA = "key long, id long, band byte, spare int, surplus boolean"


class JaccardJoinResult(NamedTuple):
    """``members`` has ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with
    the same shingle set. ``pairs`` has two representative ids, ``left_id`` < ``right_id``, and
    their ``jaccard`` similarity."""

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Chunks are capped at roughly ``lot_documents`` documents or ``lot_shingles``
    shingles; these settings bound per-task memory and do not affect results.

    Full texts are compared, with ASCII letters lowercased. A text with fewer than ``width`` words
    is a single shingle. Rows with null or blank text, or a null id, never match. Rows that share
    an id are treated as one document with the matches of all its texts. Other columns are not
    read, and empty input gives empty results.
    """

    threshold: float = 0.75
    width: int = 5
    doc_id: str = "doc_id"
    text: str = "text"
    lot_documents: int = 512
    lot_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle needs a word or more"
            )

    def links(self, documents: DataFrame) -> JaccardJoinResult:
        """Return every pair of distinct, similar sets. The pair count can be quadratic in the size
        of a near-duplicate cluster; :meth:`components` avoids generating all pairs."""
        with ScratchSpace(documents.sparkSession) as scratch:
            members, buckets, texts = self._candidates(documents, scratch)
            singletons = buckets.withColumns(
                {"class": col("id"), "in_core": lit(False)}
            )
            tiles = _build_all_pair_tiles(
                singletons.withColumn("outer_lots", col("lots"))
            )
            pairs = _group_by_tile(tiles, texts).applyInArrow(
                lambda tile: self._all_pairs(tile),
                "left_id long, right_id long, jaccard double",
            )
            return JaccardJoinResult(
                scratch.keep(members).toDF("doc_id", "n_shingles", "representative_id"),
                scratch.keep(scratch.write(pairs.distinct())),
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row. ``component_id`` is
        the smallest id in the row's connected component, including its own.

        Each chunk is first compared only with the next, which connects most of a large cluster in
        linear time. The remaining pairs in a bucket are then compared, unless both documents are
        in its largest component.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            members, buckets, texts = self._candidates(documents, scratch)
            edges = self._merges(
                _build_adjacent_tiles(buckets.withColumn("class", col("id"))), texts
            )
            roots = connected_components(
                edges.union(members.select("id", "representative"))
            )
            result = _relabel(
                scratch.keep(members).withColumn("class", col("id")), roots
            )

            large_buckets = buckets.filter("lots > 2").withColumn("class", col("id"))
            if not large_buckets.isEmpty():
                tiles = _build_all_pair_tiles(
                    _mark_core_classes(scratch.write(_relabel(large_buckets, roots)))
                )
                result = _relabel(
                    result, connected_components(self._merges(tiles, texts))
                )
        return result.select("id", "size", "class").toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, plus all rows with a null id. The
        input columns are preserved, and ties on id are broken deterministically."""
        id_col = column(self.doc_id)
        temp_name = unique_column_name(documents, "place")
        duplicates = self.components(documents).filter("doc_id != component_id")
        window = Window.partitionBy(id_col).orderBy(xxhash64(to_json(struct("*"))))
        docs_with_id = documents.filter(id_col.isNotNull())
        first_per_id = docs_with_id.withColumn(
            temp_name, row_number().over(window)
        ).filter(col(temp_name) == 1)
        deduplicated = first_per_id.drop(temp_name).join(
            duplicates.select(col("doc_id").alias(temp_name)),
            id_col == col(temp_name),
            "left_anti",
        )
        return deduplicated.union(documents.filter(id_col.isNull()))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _candidates(
        self, documents: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return three DataFrames: each row's set size and representative, the bucket assignments
        with their chunk counts, and the texts of the bucketed documents."""
        id_col = column(self.doc_id).cast("long").alias("id")
        texts = documents.select(id_col, text_or_empty(self.text).alias("text"))
        sets = scratch.write(map_batches(texts, self._describe, _SETS_SCHEMA))
        members = scratch.write(_with_representatives(sets))

        sorted_texts = texts.filter("id IS NOT NULL").sortWithinPartitions("id", "text")
        blocks = map_batches(sorted_texts, self._post_blocks, _BLOCKS_SCHEMA)
        shared_blocks = scratch.write(find_all_duplicates(blocks, "key"))
        sizes = (
            members.filter("id = representative")
            .groupBy("id")
            .agg(F.max("size").alias("size"))
        )
        assignments = scratch.write(_assign_buckets(shared_blocks).join(sizes, "id"))
        scratch.drop(shared_blocks)

        load_factor = greatest(
            count("id") / self.lot_documents, F.sum("size") / self.lot_shingles
        )
        bucket_stats = assignments.groupBy("circle").agg(
            count("id").alias("seats"), ceil(load_factor).alias("lots")
        )
        with_stats = look_up(
            assignments.drop("size"),
            bucket_stats,
            "circle",
            weight="seats",
            spread_by="id",
        )
        buckets = scratch.write(with_stats.filter("seats > 1"))
        return (
            members,
            buckets,
            scratch.write(texts.join(buckets, "id", "left_semi").distinct()),
        )

    def _describe(self, batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], self.width)
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(batch))]
            yield [batch["id"], sets.sizes, digests]

    def _post_blocks(self, batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], self.width)
            for keys, row_indices, bands, prunable_counts in sets.blocks(self._ratio):
                yield [
                    keys,
                    batch["id"].take(row_indices),
                    bands,
                    prunable_counts,
                    surplus(keys),
                ]

    def _merges(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges between component labels to merge, at most one per document in each tile."""

        def merge_components(tile: pa.Table) -> pa.Table:
            old_labels = tile["class"].to_numpy()
            labels = old_labels.copy()
            sets = ShingleSets.of(tile["text"], self.width)
            for left, right, _ in find_similar_pairs(sets, self._ratio, labels):
                low, high = sorted((labels[left], labels[right]))
                labels[labels == high] = low
            return pa.table({"before": old_labels, "after": labels}).filter(
                old_labels != labels
            )

        return _group_by_tile(tiles, texts).applyInArrow(
            merge_components, "before long, after long"
        )

    def _all_pairs(self, tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        sets = ShingleSets.of(tile["text"], self.width)
        pairs = np.fromiter(find_similar_pairs(sets, self._ratio, ids), "i8, i8, f8")
        left, right = np.sort([ids[pairs["f0"]], ids[pairs["f1"]]], axis=0)
        return pa.table({"left_id": left, "right_id": right, "jaccard": pairs["f2"]})


def _with_representatives(sets: DataFrame) -> DataFrame:
    digest_stats = sets.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    with_stats = look_up(
        sets,
        digest_stats.filter("copies > 1"),
        "digest",
        weight="copies",
        spread_by="id",
    )
    can_match = col("id").isNotNull() & (col("size") > 0)
    representative = coalesce(when(can_match, col("first")), "id")
    return with_stats.select("id", "size", representative.alias("representative"))


def _assign_buckets(shared_blocks: DataFrame) -> DataFrame:
    """Assign documents to buckets after pruning their ``spare`` most frequent blocks. Blocks have
    a single global ordering, so two similar documents both keep the rarest block they share.
    """
    block_stats = shared_blocks.groupBy("key").agg(
        count("*").alias("holders"), F.min("id").alias("circle")
    )
    with_stats = look_up(
        shared_blocks, block_stats, "key", weight="holders", spread_by="id"
    )
    by_frequency = Window.partitionBy("id", "band", "spare").orderBy(
        desc("holders"), "key"
    )
    ranked = with_stats.withColumn("place", row_number().over(by_frequency))
    return ranked.filter("place > spare").select("circle", "id").distinct()


def _assign_chunk(num_chunks: Column) -> Column:
    return pmod(xxhash64("circle", "id"), num_chunks)


def _build_adjacent_tiles(buckets: DataFrame) -> DataFrame:
    """Build tiles that pair each chunk with the previous and next chunks in its bucket."""
    chunk = _assign_chunk(col("lots"))
    last_tile = greatest(col("lots") - 2, lit(0))
    tiles = sequence(greatest(chunk - 1, lit(0)), least(chunk, last_tile))
    return buckets.select("circle", "id", "class", tiles.alias("tiles"))


def _mark_core_classes(buckets: DataFrame) -> DataFrame:
    """Add ``in_core``, which flags each bucket's largest component, and ``outer_lots``, the number
    of chunks needed for the remaining documents. Buckets with a single component are dropped.
    """
    component_sizes = buckets.groupBy("circle", "class").count()
    cores = component_sizes.groupBy("circle").agg(
        F.max(struct("count", "class")).alias("core"), F.sum("count").alias("members")
    )
    with_core = look_up(buckets, cores, "circle", weight="members", spread_by="id")
    non_core_count = col("members") - col("core.count")
    return with_core.filter(non_core_count > 0).withColumns(
        {
            "in_core": col("class") == col("core.class"),
            "outer_lots": ceil(col("lots") * non_core_count / col("members")),
        }
    )


def _build_all_pair_tiles(buckets: DataFrame) -> DataFrame:
    """Pair each non-core chunk with every other chunk. Core chunks are numbered last."""
    num_non_core_chunks = col("outer_lots")
    last_chunk = col("lots")
    core_chunk = num_non_core_chunks + _assign_chunk(
        last_chunk + 1 - num_non_core_chunks
    )
    chunk = when(col("in_core"), core_chunk).otherwise(
        _assign_chunk(num_non_core_chunks)
    )
    last_peer = when(col("in_core"), num_non_core_chunks - 1).otherwise(last_chunk)
    peers = array_remove(sequence(lit(0), last_peer), chunk)
    tiles = transform(
        peers,
        lambda peer: least(chunk, peer) * (last_chunk + 1) + greatest(chunk, peer),
    )
    return buckets.select("circle", "id", "class", tiles.alias("tiles"))


def _group_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    exploded = tiles.join(texts, "id").withColumn("tile", explode("tiles"))
    return exploded.drop("tiles").groupBy("circle", "tile")


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``class`` label with the root of its connected component."""
    with_roots = count_and_look_up(
        df, roots.toDF("class", "root"), "class", spread_by="id"
    )
    return with_roots.withColumn("class", coalesce("root", "class")).select(df.columns)
