"""Vectorized tokenization and word shingling for batches of texts, using flat arrays.

A word is a run of characters other than space and the control characters U+0009 to U+000D. Words and
shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows of numbers, stored as a flat array with row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of UTF-8 bytes per text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def rows(self, start: int, stop: int) -> RaggedArray:
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_rows:
            values.sort()
        unique_indices = np.flatnonzero(sorted_rows.changes())
        return RaggedArray(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.offsets),
        )


def hash_words(texts: pa.Array, translation: bytes | None = None) -> RaggedArray:
    """Hash each text's words, in order, after mapping its bytes through the ``translation`` table."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    prefixed = RaggedArray.of_bytes(
        pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
    )
    data = np.frombuffer(
        (prefixed.values.tobytes() + b" " * 8).translate(translation), np.uint8
    )
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words eight bytes at a time through an overlapping uint64 view with a one-byte stride.
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_STEP
    )
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = (
            u64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, np.cumsum(chunk_counts) - chunk_counts
        )
    return RaggedArray(mix64(hashes), np.searchsorted(starts, prefixed.offsets))


def hash_ngrams(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` consecutive tokens within each row."""
    num_windows = max(len(tokens.values) - width + 1, 0)
    hashes = tokens.values[:num_windows].copy()
    for shift in range(1, width):
        hashes *= HASH_STEP
        hashes += tokens.values[shift : shift + num_windows]
    sizes = np.maximum(tokens.sizes - width + 1, 0)
    return RaggedArray.of(hashes[concat_ranges(tokens.offsets[:-1], sizes)], sizes)


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has none.
    """
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return hash_ngrams(
        RaggedArray.of(padded, words.sizes + pad_sizes), width
    ).distinct()
