"""Search for many byte strings at once (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

The text is split into stripes with one cursor each, and all cursors advance in a single vectorized operation.
"""

from __future__ import annotations

import numpy as np

from uncrate.llm.arrays import GOLDEN_GAMMA, expand_counts
from uncrate.llm.texts import sliding_uint64

_STRIPE_BYTES = 512
_MAX_SHIFT = 255
# The shortest pattern limits every shift, so patterns are searched in separate groups split at these lengths.
_LENGTH_CLASSES = (8, 32)


class _ShiftTable:
    """Shift table that finds candidate matches of pattern prefixes, limited to the length of the shortest pattern."""

    def __init__(
        self,
        packed_bytes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        prefix_length = min(int(lengths.min()), _MAX_SHIFT)
        self.block_bytes = min(8, (prefix_length + 1) // 2)
        self.last_block = prefix_length - self.block_bytes
        self.slot_bits = (
            min(len(packed_bytes), len(starts) * prefix_length).bit_length() + 3
        )
        self.shifts = np.full(1 << self.slot_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(packed_bytes, starts + offset)] = (
                self.last_block - offset
            )
        keys = self._bucket_keys(packed_bytes, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order]

    def _block_hashes(
        self, packed_bytes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            packed_bytes[positions] & np.uint64((1 << 8 * self.block_bytes) - 1)
        ) * GOLDEN_GAMMA

    def _slots(self, packed_bytes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._block_hashes(packed_bytes, positions) >> (64 - self.slot_bits)
        ).view(np.int64)

    def _bucket_keys(self, packed_bytes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return keys that bucket patterns by suffix block hash and sort each bucket by prefix block hash."""
        suffix_hashes, prefix_hashes = (
            self._block_hashes(packed_bytes, starts + offset) >> 32
            for offset in (self.last_block, 0)
        )
        return suffix_hashes << 32 | prefix_hashes

    def candidates(self, packed_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of each candidate match in a text."""
        n_positions = len(packed_bytes) - self.last_block - self.block_bytes
        cursors = np.arange(0, n_positions, _STRIPE_BYTES)
        limits = np.minimum(cursors + _STRIPE_BYTES, n_positions)
        hits = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(packed_bytes, cursors + self.last_block)]
            hits.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        positions = np.concatenate(hits)
        keys = self._bucket_keys(packed_bytes, positions)
        range_starts = np.searchsorted(self.keys, keys)
        hit_idx, offsets = expand_counts(
            np.searchsorted(self.keys, keys, side="right") - range_starts
        )
        return positions[hit_idx], self.numbers[range_starts[hit_idx] + offsets]


class PatternSet:
    """Byte patterns, where pattern ``p`` is ``data[starts[p]:ends[p]]``. Patterns may overlap but must be non-empty."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data.tobytes()
        self.starts = starts
        self.ends = ends
        packed_bytes = sliding_uint64(data)
        lengths = ends - starts
        length_classes = np.digitize(lengths, _LENGTH_CLASSES)
        groups = (
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        )
        self.tables = [
            _ShiftTable(packed_bytes, starts[ids], lengths[ids], ids) for ids in groups
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern id of every match in ``data``, including overlapping matches."""
        text = data.tobytes()
        packed_bytes = sliding_uint64(data)
        matches = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            positions, pattern_ids = table.candidates(packed_bytes)
            candidates = zip(
                positions.tolist(),
                self.starts[pattern_ids].tolist(),
                self.ends[pattern_ids].tolist(),
            )
            is_match = np.fromiter(
                (
                    text.startswith(self.data[start:end], pos)
                    for pos, start, end in candidates
                ),
                bool,
            )
            matches.append(np.stack([positions[is_match], pattern_ids[is_match]]))
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids
