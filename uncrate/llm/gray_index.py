"""A hierarchical index for Hamming distance search over 64-bit codes.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015.
Codes that are adjacent in Gray order share many bits. Each node stores, as a mask and a pattern, the bits common to
all codes in its subtree that no ancestor already stores. A top-down search therefore counts each differing bit once,
and prunes a subtree as soon as the accumulated distance exceeds the threshold.
"""

from __future__ import annotations

import numpy as np

_FANOUT = 4
_ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


def _group_by_parent(values: np.ndarray, fill_value: np.uint64) -> np.ndarray:
    return np.concatenate(
        [values, np.full(-len(values) % _FANOUT, fill_value)]
    ).reshape(-1, _FANOUT)


class GrayIndex:
    """A Hamming distance index over a non-empty array of unsigned codes."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        masks = np.full(len(codes), _ALL_BITS)
        patterns = codes[self.order]
        while len(masks) > 1:
            group_starts = np.arange(0, len(masks), _FANOUT)
            varying_bits = np.bitwise_and.reduceat(
                patterns, group_starts
            ) ^ np.bitwise_or.reduceat(patterns, group_starts)
            shared_bits = np.bitwise_and.reduceat(masks, group_starts) & ~varying_bits
            self._add_level(
                masks & ~np.repeat(shared_bits, _FANOUT)[: len(masks)], patterns
            )
            masks = shared_bits
            patterns = patterns[group_starts]
        self._add_level(masks, patterns)

    def _add_level(self, masks: np.ndarray, patterns: np.ndarray) -> None:
        # Padding nodes differ from every query in all 64 bits, so they never match.
        self.levels.insert(
            0,
            (
                _group_by_parent(masks, np.uint64(0)),
                _group_by_parent(patterns & masks, _ALL_BITS),
            ),
        )

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and code indices of all pairs within ``max_distance`` bits, which must be less than 64."""
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        distances = np.zeros(len(queries), np.uint8)
        for masks, patterns in self.levels:
            differing_bits = (
                queries[query_indices, None] & masks.take(nodes, axis=0)
            ) ^ patterns.take(nodes, axis=0)
            child_distances = (
                distances[:, None] + np.bitwise_count(differing_bits)
            ).ravel()
            candidates = np.flatnonzero(child_distances <= max_distance)
            parents = candidates // _FANOUT
            query_indices = query_indices[parents]
            nodes = (nodes[parents] - parents) * _FANOUT + candidates
            distances = child_distances[candidates]
        return query_indices, self.order[nodes]
