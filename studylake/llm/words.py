"""Vectorized word tokenization of text batches into NumPy byte offsets and 64-bit hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finalizer, and its increment.
_FIRST, _SECOND, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def enumerate_group_elements(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and index within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any key array."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the ``width`` word hashes at each start index. ``seed`` selects the hash function."""
    state = mix(np.full(len(starts), seed + 1, np.uint64) * _GOLDEN)
    for offset in range(width):
        state ^= hashes[offset:][starts]
        state *= _FIRST
        state ^= state >> 29
    return mix(state)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order. Text ``i`` spans word indices
    ``first[i]:first[i + 1]``, and word ``j`` is ``data[starts[j]:ends[j]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Self:
        """Split texts, which must be non-null, on ASCII whitespace. ``lower`` affects only A-Z."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so an 8-byte read from any offset in a word stays in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = word_bounds[0::2].copy()
        ends = word_bounds[1::2].copy()
        text_bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Hash every word in 8-byte chunks, falling back to xxHash for long words."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(prefixes + lengths.astype(np.uint64) * _GOLDEN)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending_indices] - offset
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = mix(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
