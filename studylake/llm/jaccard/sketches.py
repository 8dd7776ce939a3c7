"""Shingle sets and their parity sketches, computed for the texts within a single task.

Each shingle toggles the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so
the Hamming distance between two sketches is a lower bound on the size of the symmetric difference.
If that size is at most d, at most d blocks differ, and any d + 1 blocks include a matching one.

The join needs a low block collision rate, so it uses a sketch with one bit per 64-bit hash value
and identifies each block by the XOR of its hashes. For distance checks, the sketch is XOR-folded to
a few bits per shingle, which never increases the Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from studylake.llm.words import (
    WordBatch,
    enumerate_group_elements,
    mix,
    flag_run_starts,
    hash_windows,
)

# Extra blocks per sketch, so that small sets rarely hash into too few distinct blocks.
_EXTRA_BLOCKS = 32
_FOLDED_BITS_PER_SHINGLE = 4


class SketchBlocks(NamedTuple):
    """Non-empty sketch blocks. Within a ``band``, a set shares more than ``spare`` blocks with
    every similar set that it is compared against in that band."""

    key: np.ndarray
    row: np.ndarray
    band: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """Hashed shingle sets. Set ``i`` is ``hashes[first[i]:first[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Self:
        """Build the set of ``width``-word shingles for each text, lowercasing ASCII letters. A text
        with fewer words yields a single shingle, and a text with no words yields an empty set.
        """
        words = WordBatch.of(texts, lower=True)
        word_hashes = words.hashes()
        word_counts = words.counts
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        rows, starts = enumerate_group_elements(shingle_counts)
        widths = np.minimum(word_counts, width)
        offsets = words.first[rows] + starts
        hashes = np.empty(len(rows), np.uint64)
        for length in np.unique(widths):
            mask = np.repeat(widths == length, shingle_counts)
            hashes[mask] = hash_windows(word_hashes, offsets[mask], length)
        for row_hashes in np.split(hashes, np.cumsum(shingle_counts)[:-1]):
            row_hashes.sort()
        distinct = flag_run_starts(rows, hashes)
        return cls(
            hashes[distinct],
            np.searchsorted(rows[distinct], np.arange(len(shingle_counts) + 1)),
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.first[row] : self.first[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def overlap(self, left: int, right: int) -> int:
        return len(np.intersect1d(self[left], self[right], assume_unique=True))

    def folded_sketches(self) -> np.ndarray:
        """Return the folded sketches as equal-length rows of 64-bit words, one row per set."""
        num_words = int(self.sizes.max(initial=0)) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
        sketches = np.zeros(len(self.sizes) * num_words, np.uint64)
        rows, _ = enumerate_group_elements(self.sizes)
        indices = rows * num_words + ((self.hashes >> 6) % np.uint64(num_words)).astype(
            np.int64
        )
        np.bitwise_xor.at(
            sketches, indices, np.uint64(1) << (self.hashes & np.uint64(63))
        )
        return sketches.reshape(-1, num_words)

    def blocks(self, threshold: Fraction) -> Iterator[SketchBlocks]:
        """Yield each set's sketch blocks for every size band in which it may have a match.

        Band b covers sizes with bit length b. A pair is compared in the band of its smaller set.
        """
        sizes = self.sizes
        min_match_size = -(-sizes * threshold.numerator // threshold.denominator)
        size_band = np.frexp(sizes)[1]
        min_band = np.frexp(min_match_size)[1]
        for offset in range(int((size_band - min_band).max(initial=0)) + 1):
            rows = np.flatnonzero((size_band - offset >= min_band) & (sizes > 0))
            if len(rows):
                yield self._blocks_in(
                    rows, (size_band[rows] - offset).astype(np.int64), threshold
                )

    def _blocks_in(
        self, rows: np.ndarray, bands: np.ndarray, threshold: Fraction
    ) -> SketchBlocks:
        sizes = self.sizes[rows]
        band_max = (1 << bands) - 1
        max_similar_size = sizes * threshold.denominator // threshold.numerator
        max_match_size = np.where(sizes > band_max, band_max, max_similar_size)
        max_distance = max_symmetric_difference(sizes + max_match_size, threshold)

        set_ids, offsets = enumerate_group_elements(sizes)
        hashes = self.hashes[self.first[rows][set_ids] + offsets]
        block_count = (band_max // 2 + _EXTRA_BLOCKS).astype(np.uint64)
        if threshold < Fraction(3, 4):
            block_count *= np.uint64(np.ceil(3 * (1 - threshold) / threshold))
        block_starts = np.flatnonzero(
            flag_run_starts(set_ids, (hashes >> 32) * block_count[set_ids] >> 32)
        )
        block_hashes = np.bitwise_xor.reduceat(mix(hashes), block_starts)
        set_ids = set_ids[block_starts]

        # Two similar sets can match solely on empty blocks only if neither has more non-empty
        # blocks than are allowed to differ. Emit the empty-block key so that such sets still join.
        slack = np.bincount(set_ids, minlength=len(rows)) - max_distance - 1
        sparse_set_ids = np.flatnonzero(slack < 0)
        block_hashes = np.concatenate(
            [block_hashes, np.zeros(len(sparse_set_ids), np.uint64)]
        )
        set_ids = np.concatenate([set_ids, sparse_set_ids])
        join_keys = block_hashes.view(np.int64) + bands[set_ids]
        return SketchBlocks(
            join_keys, rows[set_ids], bands[set_ids], np.maximum(slack, 0)[set_ids]
        )


def max_symmetric_difference(
    total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the largest symmetric difference at which two sets with a combined size of
    ``total_size`` still meet the Jaccard ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return total_size * (denominator - numerator) // (denominator + numerator)


def find_similar_pairs(
    sets: ShingleSets, threshold: Fraction, cluster_ids: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of similar sets in different clusters, with their Jaccard similarity.

    The caller may merge clusters by updating ``cluster_ids`` in place between results. Pairs that
    end up in the same cluster are then skipped.
    """
    sketches = sets.folded_sketches()
    sizes = sets.sizes
    for row in range(1, len(sizes)):
        other_rows = np.flatnonzero(cluster_ids[:row] != cluster_ids[row])
        hamming = np.bitwise_count(sketches[other_rows] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        lower_bound = np.maximum(hamming, np.abs(sizes[other_rows] - sizes[row]))
        candidates = other_rows[
            lower_bound
            <= max_symmetric_difference(sizes[other_rows] + sizes[row], threshold)
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            total_size = sizes[row] + sizes[candidate]
            overlap = sets.overlap(row, candidate)
            if total_size - 2 * overlap <= max_symmetric_difference(
                total_size, threshold
            ):
                yield candidate, row, overlap / (total_size - overlap)
                candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
