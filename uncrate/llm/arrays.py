"""NumPy helpers for working with ragged arrays within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(values: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Deterministically hash each integer to a bucket in ``[0, n_buckets)``."""
    return (mix64(values) >> 1).astype(np.int64) % n_buckets


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return list_indices, np.arange(len(list_indices)) - offsets_of(counts)[list_indices]


def get_list_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def make_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened items."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
