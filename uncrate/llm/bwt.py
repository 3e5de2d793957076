"""Sort all suffixes of a collection of short strings, column by column, using sequential file I/O.

Based on Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very Large Collections of Strings",
2016. The suffixes processed so far are stored in sorted order in a file with two bytes per suffix: the preceding
symbol, which forms the Burrows-Wheeler transform (BWT), and the length of the longest common prefix (LCP) with the
previous suffix. Each pass copies that file sequentially while inserting the next longer suffix of every string.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from uncrate.decode.storage import resolve_uri
from uncrate.llm.arrays import offsets_of
from uncrate.llm.texts import Texts

MAX_LENGTH = 254

_CHUNK = 1 << 16
_UNBOUNDED = 255
_ALPHABET = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class _SuffixBatch:
    """The suffixes inserted in one pass, ordered by position, and their LCPs with the previous and next suffix."""

    strings: np.ndarray
    positions: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]``.

    Ranges are processed in reverse order so that ``reduceat`` skips the gaps between them.
    """
    order = starts.astype(np.uint16).argsort(kind="stable")[::-1]
    bounds = np.empty(2 * len(order), np.intp)
    minima = np.empty(len(order), np.int16)
    bounds[::2], bounds[1::2] = starts[order], stops[order]
    minima[order] = np.minimum.reduceat(np.concatenate([values, values[:1]]), bounds)[
        ::2
    ]
    minima[starts == stops] = _UNBOUNDED
    return minima


class _SymbolRankTracker:
    """Per-pass statistics on the BWT symbol of each inserted suffix, used to position the next suffix.

    Tracks the symbol's rank among equal symbols, and the minimum LCP back to its previous occurrence and forward to
    its next occurrence. An LCP of -1 means there is no such occurrence.
    """

    def __init__(self, n_inserted: int):
        self.ranks = np.empty(n_inserted, np.int64)
        self.back = np.empty(n_inserted, np.int16)
        self.onward = np.full(n_inserted + 1, -1, np.int16)
        self.counts = np.zeros(256, np.int64)
        # For each symbol: the minimum LCP since its last occurrence, and the suffix inserted there, if any.
        self.since_last = np.full(256, -1, np.int16)
        self.last_inserted = np.full(256, -1)

    def read(
        self, symbols: np.ndarray, lcp: np.ndarray, inserted: np.ndarray, offset: int
    ) -> None:
        order = symbols.argsort(kind="stable")
        is_inserted = np.zeros(len(symbols), bool)
        is_inserted[inserted] = True
        (slots,), batch_idx = is_inserted.take(order, mode="wrap").nonzero(), symbols[
            inserted
        ].argsort(kind="stable")
        bounds = np.zeros(257, np.intp)
        bounds[1:] = symbols.searchsorted(_ALPHABET, "right", order)
        counts = bounds[1:] - bounds[:-1]
        codes = symbols[inserted[batch_idx]].astype(np.intp)
        batch_idx = offset + batch_idx
        (present,), ranks, is_last = (
            counts.nonzero(),
            slots - bounds[codes],
            slots + 1 == bounds[codes + 1],
        )

        # Find the minimum LCP in the gaps around each inserted symbol, and between each symbol and both chunk ends.
        ends = np.concatenate(
            [slots, slots + ~is_last, bounds[present], bounds[present + 1] - 1]
        )
        starts = order[ends - 1] + 1
        stops = order[ends] + 1
        starts[-2 * len(present) : -len(present)], starts[-len(present) :] = (
            0,
            stops[-len(present) :],
        )
        stops[-len(present) :] = len(symbols)
        minima = _range_minima(lcp, starts, stops)
        prev_lcp, next_lcp = minima[: 2 * len(slots)].reshape(2, -1)
        head_lcp, tail_lcp = minima[2 * len(slots) :].reshape(2, -1)

        cross_chunk_lcp = self.since_last.copy()
        cross_chunk_lcp[present] = np.minimum(cross_chunk_lcp[present], head_lcp)
        self.onward[self.last_inserted[present]] = cross_chunk_lcp[present]
        self.ranks[batch_idx] = self.counts[codes] + ranks
        self.back[batch_idx] = np.where(ranks == 0, cross_chunk_lcp[codes], prev_lcp)
        self.onward[batch_idx] = np.where(is_last, -1, next_lcp)

        self.counts += counts
        self.since_last = np.minimum(self.since_last, lcp.min())
        self.since_last[present] = tail_lcp
        self.last_inserted[present] = -1
        self.last_inserted[codes[is_last]] = batch_idx[is_last]

    def extend(
        self, suffixes: _SuffixBatch, symbols: np.ndarray, n_strings: int
    ) -> _SuffixBatch:
        """Prepend each suffix's BWT symbol to it, and add an empty suffix for each new string up to ``n_strings``."""
        order = np.argsort(symbols, kind="stable")
        positions = (
            n_strings + offsets_of(self.counts)[symbols[order]] + self.ranks[order]
        )
        new_strings = np.arange(len(symbols), n_strings)
        zero_lcp = np.zeros(len(new_strings), np.uint8)
        return _SuffixBatch(
            np.concatenate([new_strings, suffixes.strings[order]]),
            np.concatenate([new_strings, positions]),
            np.concatenate([zero_lcp, self.back[order] + 1]),
            np.concatenate([zero_lcp, self.onward[order] + 1]),
        )


def _merge_suffixes(
    source: BinaryIO,
    n_entries: int,
    suffixes: _SuffixBatch,
    symbols: np.ndarray,
    tracker: _SymbolRankTracker,
) -> Iterator[np.ndarray]:
    """Merge ``suffixes`` into the entries of ``source``, yielding each chunk after updating ``tracker`` with it."""
    for start in range(0, n_entries, _CHUNK):
        stop = min(start + _CHUNK, n_entries)
        prev_first, first, prev_last, last = np.searchsorted(
            suffixes.positions, [start - 1, start, stop - 1, stop]
        )
        inserted = suffixes.positions[first:last] - start
        is_existing = np.ones(stop - start, bool)
        is_existing[inserted] = False
        entries = np.empty(stop - start, "<u2")
        entries[is_existing] = np.frombuffer(
            source.read(2 * (len(entries) - len(inserted))), "<u2"
        )
        bwt, lcp = entries.view(np.uint8).reshape(-1, 2).T
        lcp[suffixes.positions[prev_first:prev_last] + 1 - start] = suffixes.with_next[
            prev_first:prev_last
        ]
        bwt[inserted], lcp[inserted] = (
            symbols[first:last],
            suffixes.with_previous[first:last],
        )
        tracker.read(
            entries.astype(np.uint8), (entries >> 8).astype(np.uint8), inserted, first
        )
        yield entries


@dataclass(frozen=True)
class SuffixOrder:
    """All suffixes in sorted order, beginning with the empty suffix of each string.

    ``common[i]`` is the LCP length of suffixes i - 1 and i, ``whole[s]`` is the position of the full string s, and
    ``shorter[i]`` is the position of suffix i with its first symbol removed.
    """

    common: np.ndarray
    whole: np.ndarray
    shorter: np.ndarray


def sort_suffixes(strings: Texts, scratch_folder: str) -> SuffixOrder:
    """Sort the suffixes of one or more strings of at most ``MAX_LENGTH`` bytes each.

    Temporary files are written to a unique folder under ``scratch_folder``, so task attempts never conflict.
    """
    by_length = np.argsort(-strings.lengths, kind="stable")
    starts = strings.offsets[by_length]
    lengths = strings.lengths[by_length]
    filesystem, folder = resolve_uri(f"{scratch_folder}/{uuid.uuid4().hex}")
    filesystem.create_dir(folder)
    symbols = np.zeros(0, np.uint8)
    tracker = _SymbolRankTracker(0)
    n_entries = 0
    source = io.BytesIO()
    suffixes = _SuffixBatch(*[np.zeros(0, np.int64)] * 4)
    try:
        # Shorter strings start in later passes, so all strings finish in the same pass and no end marker is stored.
        for column in range(lengths[0], -1, -1):
            suffixes = tracker.extend(
                suffixes, symbols, np.count_nonzero(lengths >= column)
            )
            n_inserted = len(suffixes.strings)
            symbols = (
                strings.data[starts[suffixes.strings] + column - 1]
                if column
                else np.zeros(n_inserted, np.uint8)
            )
            tracker, n_entries = _SymbolRankTracker(n_inserted), n_entries + n_inserted
            with source, filesystem.open_output_stream(f"{folder}/{column}") as target:
                for entries in _merge_suffixes(
                    source, n_entries, suffixes, symbols, tracker
                ):
                    target.write(entries)
            if column < lengths[0]:
                filesystem.delete_file(f"{folder}/{column + 1}")
            source = filesystem.open_input_stream(f"{folder}/{column}")
        bwt, lcp = np.frombuffer(source.read(2 * n_entries), np.uint8).reshape(-1, 2).T
    finally:
        source.close()
        filesystem.delete_dir(folder)

    string_positions = np.empty(len(strings), np.int64)
    string_positions[by_length[suffixes.strings]] = suffixes.positions
    inner = np.delete(np.arange(n_entries, dtype=np.int32), string_positions)
    suffix_links = np.concatenate(
        [
            np.arange(len(strings), dtype=np.int32),
            inner[np.argsort(bwt[inner], kind="stable")],
        ]
    )
    return SuffixOrder(lcp, string_positions, suffix_links)
