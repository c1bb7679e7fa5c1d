"""NumPy and Arrow helpers shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_columns(columns: Iterable[np.ndarray], seed: int = 1) -> np.ndarray:
    """Compute an unsigned 64-bit hash per row of equal-length integer columns. Column order matters."""
    state = np.full(1, seed, np.uint64)
    for column in columns:
        state = state + column.astype(np.uint64, copy=False)
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert group offsets to the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the half-open ranges, along with the index of its range."""
    offsets = sizes_to_offsets(stops - starts)
    range_ids = offsets_to_group_ids(offsets)
    return np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids], range_ids


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two integer columns and their counts. Values must be in [0, 2^32)."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    starts = np.flatnonzero(run_starts(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of 64-bit integer keys and each key's index into them.

    If the keys are small enough, their original indices are packed into the low bits: sort is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.view(np.uint64).max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = keys << index_bits
    indices = np.arange(len(keys))
    packed |= indices
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=indices)
    packed >>= index_bits
    is_start = run_starts(packed)
    distinct = packed.compress(is_start)
    is_start[:1] = False
    packed[indices] = is_start.cumsum()
    return distinct, packed


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted keys, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
