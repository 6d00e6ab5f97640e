"""NumPy helpers for ragged arrays and hashing. A ragged array is a flat array plus the start ``offsets`` of its rows."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an array of non-null strings, without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. Inverse of ``to_byte_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. For integers, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the multiset intersection size of two sorted arrays. Each value contributes the lower of its two counts."""
    right_indices = np.searchsorted(right, left)
    duplicate_indices = np.flatnonzero(left[1:] == left[:-1]) + 1
    right_indices[duplicate_indices] += duplicate_indices - np.searchsorted(
        left, left[duplicate_indices]
    )
    in_bounds = right_indices < len(right)
    return int(np.count_nonzero(right[right_indices[in_bounds]] == left[in_bounds]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, which is bijective."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def extend_hash(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next item to get the hash of the extended sequence."""
    return (sequences ^ (sequences >> np.uint64(29))) * _GOLDEN_RATIO + items
