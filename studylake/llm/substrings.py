"""Deduplicate passages using anchors sampled at the positions of a difference cover.

A difference cover modulo a period is a set of residues whose differences take every value
(Burkhardt and Kärkkäinen, 2003). Wherever two copies of a window start, they therefore reach a
cover position at the same offset, which is less than the period. The n-gram at that offset, the
*anchor*, is identical in both. For 20-word windows, 8-word anchors at 4 of every 13 positions give
no false negatives.

1. Hash all anchors in the corpus and keep the duplicates.
2. Expand each to the full windows that contain it. Windows are compared by 128-bit hashes in one
   sort, so a passage with a million copies costs a million rows, with no pairwise comparison.
3. Merge the windows that have an earlier occurrence into spans, and remove those from the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from studylake.functions.columns import column
from studylake.llm.columns import (
    evaluate_once,
    columns_except,
    text_or_empty,
    unique_column_name,
)
from studylake.llm.repeats import (
    find_duplicates_after_first,
    find_all_duplicates,
    surplus,
)
from studylake.llm.tasks import Batches, map_batches, slice_batches
from studylake.llm.words import WordBatch, enumerate_group_elements, hash_windows
from studylake.workspace import ScratchSpace

WINDOW_WORDS = 20

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors would match by chance in ordinary prose and be expanded unnecessarily.
_MIN_ANCHOR_WORDS = 8

_ANCHORS_SCHEMA = "key long, id long, start int, surplus boolean"
_WINDOWS_SCHEMA = (
    "key long, check long, id long, variant long, start int, surplus boolean"
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_OUTPUT_SCHEMA = (
    f"removed_spans {_SPANS_TYPE}, n_words long, n_removed long, kept_text string"
)


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions that guarantee identical windows of ``window`` words share an anchor."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> Self:
        if window < 1:
            raise ValueError("a window needs one word or more")
        valid_periods = (
            period
            for period in DIFFERENCE_COVERS
            if window - period + 1 >= _MIN_ANCHOR_WORDS
        )
        return cls(window, max(valid_periods, default=1))

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller id or earlier in
    the same text. Duplicates are detected on the original input, not on the text after removal.

    Adds ``removed_spans`` (zero-based word positions, ``stop`` exclusive), ``n_words``,
    ``n_removed`` and ``kept_text`` (the remaining words, joined by single spaces), overwriting any
    columns with those names. All rows are returned. Null text is treated as empty, and texts
    shorter than a window keep all their words. Rows with a null id cannot be ordered and are
    excluded from matching. Rows with the same id and text count as one document; other ties on id
    are broken by text hash.
    """
    cover = DifferenceCover.for_window(window)
    id_expr = column(doc_id).cast("long")
    text_expr = text_or_empty(text)
    texts = documents.select(id_expr.alias("id"), text_expr.alias("text")).filter(
        "id IS NOT NULL"
    )
    spans = _find_repeated_spans(texts, cover)

    result_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    key_col, source_col, spans_col = (
        unique_column_name(documents, name) for name in ("key", "source", "found")
    )
    with_spans = documents.join(
        spans.toDF(key_col, spans_col), id_expr == col(key_col), "left"
    ).select(
        *columns_except(documents, result_schema.names),
        coalesce(col(spans_col)[xxhash64(text_expr)], array().cast(_SPANS_TYPE)).alias(
            spans_col
        ),
        text_expr.alias(source_col),
    )

    def apply_removals(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, source_col):
            results = map(
                _remove_spans,
                batch[source_col].cast(pa.binary()).to_pylist(),
                batch[spans_col].to_pylist(),
            )
            yield [*batch.columns[:-1], *map(list, zip(*results))]

    return map_batches(
        with_spans,
        apply_removals,
        StructType(with_spans.schema.fields[:-2] + result_schema.fields),
    )


def _find_repeated_spans(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """For each id with duplicate passages, return a map from text hash to the spans to remove."""
    with ScratchSpace(texts.sparkSession) as scratch:
        sorted_df = texts.sortWithinPartitions("id", "text")
        anchors = find_all_duplicates(
            map_batches(sorted_df, partial(_generate_anchors, cover), _ANCHORS_SCHEMA),
            "key",
        )
        anchors_by_id = scratch.write(
            anchors.groupBy("id").agg(collect_set("start").alias("anchors"))
        )

        variants = texts.join(anchors_by_id, "id").withColumn(
            "variant", xxhash64("text")
        )
        candidates = scratch.write(variants.dropDuplicates(["id", "variant"]))
        sorted_df = candidates.sortWithinPartitions("id", "variant")
        windows = map_batches(
            sorted_df, partial(_expand_anchors_to_windows, cover), _WINDOWS_SCHEMA
        )
        duplicates = find_duplicates_after_first(
            windows, ["key", "check"], order=["id", "variant", "start"]
        )

        starts = sort_array(collect_list("start"))
        spans = duplicates.groupBy("id", "variant").agg(
            evaluate_once(starts, partial(_merge_windows, cover.window)).alias("spans")
        )
        spans_by_variant = map_from_entries(collect_list(struct("variant", "spans")))
        return scratch.keep(
            scratch.write(spans.groupBy("id").agg(spans_by_variant.alias("spans")))
        )


def _generate_anchors(cover: DifferenceCover, batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "text"):
        words = WordBatch.of(batch["text"])
        row_indices, starts = enumerate_group_elements(
            np.where(words.counts < cover.window, 0, words.counts - cover.anchor + 1)
        )
        in_cover = cover.holds(starts)
        row_indices = row_indices[in_cover]
        starts = starts[in_cover]
        batch_offsets = words.first[row_indices] + starts
        keys = hash_windows(words.hashes(), batch_offsets, cover.anchor).view(np.int64)
        yield [
            keys,
            batch["id"].take(row_indices),
            starts.astype(np.int32),
            surplus(keys),
        ]


def _expand_anchors_to_windows(
    cover: DifferenceCover, batches: Batches
) -> Iterator[list]:
    """Emit each window that contains a duplicate anchor exactly once."""
    for batch in slice_batches(batches, "text"):
        words = WordBatch.of(batch["text"])
        anchor_rows, _ = enumerate_group_elements(
            pc.list_value_length(batch["anchors"]).to_numpy()
        )
        anchors = batch["anchors"].flatten().to_numpy()
        doc_offsets = words.first[anchor_rows]
        last_start = words.counts[anchor_rows] - cover.window
        is_window_start = np.zeros(len(words.starts), bool)
        for anchor_offset in range(cover.period):
            starts = anchors - anchor_offset
            is_window_start[
                (doc_offsets + starts)[(starts >= 0) & (starts <= last_start)]
            ] = True

        batch_offsets, hashes = np.flatnonzero(is_window_start), words.hashes()
        row_indices = np.searchsorted(words.first, batch_offsets, side="right") - 1
        keys = [
            hash_windows(hashes, batch_offsets, cover.window, seed).view(np.int64)
            for seed in (0, 1)
        ]
        starts = (batch_offsets - words.first[row_indices]).astype(np.int32)
        yield [
            *keys,
            batch["id"].take(row_indices),
            batch["variant"].take(row_indices),
            starts,
            surplus(*keys),
        ]


def _merge_windows(window: int, starts: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted ascending."""

    def is_span_boundary(distance: Column) -> Column:
        return coalesce(distance > window, lit(True))

    first_starts = F.filter(
        starts, lambda start, i: is_span_boundary(start - get(starts, i - 1))
    )
    last_starts = F.filter(
        starts, lambda start, i: is_span_boundary(get(starts, i + 1) - start)
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + window).alias("stop")),
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[int, int, bytes]:
    words, kept_words, cursor = text.split(), [], 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = span["stop"]
    kept_words += words[cursor:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words)
