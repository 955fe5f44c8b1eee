"""NumPy and Arrow utilities for hashing, ragged arrays and varint encoding."""

import numpy as np
import pyarrow as pa

# The smallest values whose varint encoding needs 2, 3, ..., 10 bytes (7 payload bits each).
_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changed)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of integers in [0, 2**31) and return them in ascending order."""
    pairs = np.sort(first << 32 | second)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment delimited by ``offsets``."""
    parts = offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)
    buffers = [None, *map(pa.py_buffer, parts)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as LEB128 varints and return the bytes and each value's byte offset."""
    remaining = values.astype(np.int64, copy=False).ravel().view(np.uint64)
    widths = np.ones(len(remaining), np.int8)
    multibyte = np.flatnonzero(remaining >= 128)
    widths[multibyte] = (
        np.searchsorted(_VARINT_THRESHOLDS, remaining[multibyte], side="right") + 1
    )
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = remaining >= 128
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`encode_varints` back into integers."""
    last_byte_positions = np.flatnonzero(data < 128)
    values = data[last_byte_positions].astype(np.uint64)
    multibyte = np.flatnonzero(data[last_byte_positions - 1] >= 128)
    positions = last_byte_positions[multibyte] - 1
    while len(multibyte):
        values[multibyte] = values[multibyte] << 7 | data[positions] & 127
        has_more = data[positions - 1] >= 128
        multibyte = multibyte[has_more]
        positions = positions[has_more] - 1
    return values.view(np.int64)
