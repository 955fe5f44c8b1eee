"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartweave.llm.kernels.arrays import (
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    segmented_sum,
)

# Target bytes of text that a task expands into arrays at a time. A longer text is never split.
SLICE_BYTES = 1024 * 1024

# The base of the rolling hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, the concatenated bytes of all texts.

    Text ``i`` covers bytes ``offsets[i]:offsets[i + 1]`` and words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and all its bytes, in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += segmented_sum(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix64(hashes + lengths.view(np.uint64))


class RollingHash:
    """A polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.full(len(symbols), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(len(symbols), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash non-empty spans. Equal spans get equal hashes regardless of position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def split_words(texts: pa.Array) -> WordSpans:
    """Find the word spans of each text. Null texts have no words."""
    data, offsets = get_bytes_and_offsets(texts)
    # The uint8 subtraction wraps around, so only tab through carriage return end up below 5.
    is_space = (data == 32) | (data - 9 < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[:-1] | is_space[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
    return WordSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into consecutive slices of whole texts, about ``slice_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))
