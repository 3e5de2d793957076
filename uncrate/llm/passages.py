"""Remove passages that are near-duplicates of a passage in an earlier document.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation", 2023, with word shingles as tokens. For a given hash function, each node of the Cartesian tree over a
text's token hashes is a *compact window*: all subsequences that lie within its range and include its token have that
token as their min-hash. Subsequences whose windows match for enough hash functions become candidates for verification.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from uncrate.llm.arrays import (
    mark_run_starts,
    make_list_array,
    merge_spans,
    mix64,
    offsets_of,
    get_list_indices,
    hash_to_bucket,
    expand_counts,
    make_struct_array,
)
from uncrate.llm.blocks import BLOCK_BYTES, NO_ID, Block, Blocks, Occurrences
from uncrate.llm.documents import select_id_and_text
from uncrate.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    extract_spans,
    shingle_hashes,
)
from uncrate.operators.graph import connected_components
from uncrate.operators.skew import balanced_join, split_by_bloom_filter
from uncrate.scratch import MaterializedTable, materialize, store, run_stages

# Multiplying positions by an odd number is an invertible permutation. Using it to break ties keeps the Cartesian tree
# of a repetitive text as shallow as any other.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)

# Estimated size of one excerpt in the peer index, excluding its text.
_INDEX_BYTES = 1024
# Approximate number of (peer, shingle) pairs per chunk when prefiltering an excerpt against its peers.
_PREFILTER_CELLS = 1 << 18
# Prefiltering the spans of many peers costs about as much as verifying this many peers.
_SCREEN_COST = 3

_EXCERPT_SCHEMA = "batch int, source_id bigint, rank bigint, text_hash bigint, first bigint, text binary, has_peers boolean"
# A row is a verified passage or, if ``text`` is set, a pending excerpt not yet compared with its peers (the other
# candidates of its source). ``rank`` and ``text_hash`` identify the document; ``is_removed`` has one byte per word.
_MATCH_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "first": pa.int64(),
        "stop": pa.int64(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
        "rank": pa.int64(),
        "text": pa.binary(),
        "is_removed": pa.binary(),
    }
)
_SUBGROUP_SCHEMA = pa.schema(
    [*_MATCH_SCHEMA, ("heat", pa.int64()), ("n_rivals", pa.int64())]
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "passages array<struct<start: bigint, end: bigint, source_id: bigint, similarity: double>>, text string"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds and MinHash parameters for detecting near-duplicate passages.

    A duplicate passage has at least ``min_words`` words and a shingle Jaccard similarity of at least ``threshold``
    with its source, which must also contain its first and last word. It becomes a candidate if ``min_votes`` of
    ``n_hashes`` min-hashes match. With the defaults, candidate recall is 99% at the threshold and 100% for exact
    duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 8
    min_votes: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_votes <= self.n_hashes
        ):
            raise ValueError(
                "A passage needs more words than a shingle, and no more votes than there are hashes"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


@dataclass(frozen=True)
class _CompactWindows(Occurrences):
    """Compact windows, whose minimum-length passages start at word positions in ``[firsts, stops)``."""

    firsts: np.ndarray
    stops: np.ndarray
    words: Words


def find_compact_windows(
    hashes: np.ndarray, ranges: np.ndarray, min_width: int
) -> np.ndarray:
    """Return ``(left, centre, stop)`` for each Cartesian tree node over ``ranges`` that is at least ``min_width`` wide.

    The 32-bit ``hashes`` of each ``(left, stop)`` range are repeatedly split at their minimum, one level at a time.
    """
    packed_keys = np.zeros(len(hashes) + 1, np.uint64)
    packed_keys[:-1] = hashes << 32 | np.arange(
        len(hashes), dtype=np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    levels = [np.zeros((3, 0), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= min_width]):
        centres = np.minimum.reduceat(packed_keys, ranges.ravel())[::2].astype(
            np.uint32
        ) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        levels.append(np.stack([ranges[:, 0], centres, ranges[:, 1]]))
        ranges = np.column_stack(
            [ranges[:, 0], centres, centres + 1, ranges[:, 1]]
        ).reshape(-1, 2)
    return np.hstack(levels)


def _build_windows(block: Block, likeness: SimilarityConfig) -> _CompactWindows:
    words = block.texts.words(NOT_ALPHANUMERIC)
    width = likeness.min_shingles
    shingles = shingle_hashes(words.hashes(), likeness.shingle_words)
    ranges = np.column_stack(
        [words.offsets[:-1], words.offsets[1:] - likeness.shingle_words + 1]
    )
    nodes, keys = [], []
    for multiplier in mix64(np.arange(1, likeness.n_hashes + 1)) | 1:
        nodes.append(find_compact_windows(shingles * multiplier >> 32, ranges, width))
        keys.append(mix64(shingles[nodes[-1][1]] ^ multiplier))
    lefts, centres, stops = np.hstack(nodes)
    rows = get_list_indices(centres, words.offsets)
    firsts = np.maximum(lefts, centres - width + 1)
    lasts = np.minimum(centres, stops - width)
    return _CompactWindows(
        np.concatenate(keys), rows, block.ranks[rows], firsts, lasts + 1, words
    )


def _has_enough_votes(
    windows: _CompactWindows, is_voting: np.ndarray, min_votes: int
) -> np.ndarray:
    """Flag the voting windows that contain a passage with at least ``min_votes`` votes (an interval join)."""
    n_words = len(windows.words.starts)
    n_opened, n_closed = (
        np.bincount(bounds[is_voting], minlength=n_words + 1)
        for bounds in (windows.firsts, windows.stops)
    )
    cum_candidates = offsets_of(np.cumsum(n_opened - n_closed) >= min_votes)
    return is_voting & (cum_candidates[windows.stops] > cum_candidates[windows.firsts])


def _generate_candidates(
    block: Block,
    windows: _CompactWindows,
    n_documents: np.ndarray,
    earliest: np.ndarray,
    likeness: SimilarityConfig,
    batch_size: int,
    n_batches: int,
) -> pa.Table:
    """Return candidate and source passages, keyed by the earliest document that has their min-hashes.

    Heavily duplicated sources are salted: candidates are spread over batches and source passages replicated to each.
    """
    words = windows.words
    ranks = block.ranks[windows.rows]
    is_copy = _has_enough_votes(windows, earliest < ranks, likeness.min_votes)
    is_source = _has_enough_votes(windows, n_documents > 1, likeness.min_votes) & (
        earliest == ranks
    )
    selected = np.flatnonzero(is_copy | is_source)
    source_ids, source_idx = np.unique(earliest[selected], return_inverse=True)
    # Offset each source into a disjoint range of positions, so that only windows with the same source are merged.
    stride = len(words.starts) + 1
    starts = source_idx * stride + windows.firsts[selected]
    firsts, lasts = merge_spans(
        starts, source_idx * stride + windows.stops[selected] + likeness.min_words - 2
    )
    group_sizes = np.zeros(len(source_ids), np.int64)
    np.maximum.at(group_sizes, source_idx, n_documents[selected])
    n_salts = np.minimum(
        np.ceil(np.minimum(group_sizes / batch_size, 4 * np.sqrt(group_sizes))),
        n_batches,
    ).astype(np.int64)

    source_idx = firsts // stride
    firsts = firsts % stride
    lasts = lasts % stride
    rows = get_list_indices(firsts, words.offsets)
    is_source = source_ids[source_idx] == block.ranks[rows]
    passages, salts = expand_counts(np.where(is_source, n_salts[source_idx], 1))
    salts += np.where(
        is_source, 0, hash_to_bucket(block.number << 32 | rows, n_salts[source_idx])
    )[passages]
    return pa.table(
        {
            "batch": pa.array(
                (hash_to_bucket(source_ids, n_batches)[source_idx[passages]] + salts)
                % n_batches,
                pa.int32(),
            ),
            "source_id": source_ids[source_idx[passages]],
            "rank": block.ranks[rows[passages]],
            "text_hash": block.rows["text_hash"].take(rows[passages]),
            "first": (firsts - words.offsets[rows])[passages],
            "text": extract_spans(
                block.texts.data, words.starts[firsts], words.ends[lasts]
            ).take(passages),
            "has_peers": group_sizes[source_idx[passages]] > 2,
        }
    )


def _jaccard(left: Set[int], right: Set[int]) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = offsets_of(values)
    return prefix_sums[width:] - prefix_sums[:-width]


def _distinct_counts(
    shingles: np.ndarray, is_shared: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct shingles in each minimum-length passage, and the shared ones for each row of ``is_shared``."""
    order = np.argsort(shingles, kind="stable")
    starts = np.arange(len(shingles) - width + 1)
    # Count a shingle from the first passage that includes it but not its previous occurrence.
    previous = np.concatenate([order[:1], order[:-1]])
    entry_starts = np.maximum(
        order - width + 1, np.where(mark_run_starts(shingles[order]), 0, previous + 1)
    )
    entry_order = np.argsort(entry_starts)
    n_entered = np.searchsorted(entry_starts[entry_order], starts, side="right")
    shared_entered = is_shared[..., order[entry_order]].cumsum(-1, np.int32)
    shared_exited = is_shared.cumsum(-1, np.int32) - is_shared
    return (
        n_entered - starts,
        shared_entered[..., n_entered - 1] - shared_exited[..., starts],
    )


def _may_reach_threshold(
    shingles: np.ndarray, is_shared: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Flag the minimum-length passages that share enough shingles to possibly reach the threshold."""
    n_distinct, n_shared = _distinct_counts(shingles, is_shared, likeness.min_shingles)
    return n_shared / n_distinct >= likeness.threshold


@dataclass(frozen=True)
class _Tokens:
    """An excerpt's shingles, and the *frame* of each minimum-length passage: a hash of its first and last word."""

    shingles: np.ndarray
    frames: np.ndarray

    @cached_property
    def uses(self) -> np.ndarray:
        """Each shingle's frequency, stored at its first occurrence; zero elsewhere."""
        _, first_positions, counts = np.unique(
            self.shingles, return_index=True, return_counts=True
        )
        frequencies = np.zeros(len(self.shingles), np.int32)
        frequencies[first_positions] = counts
        return frequencies

    @cached_property
    def n_seen(self) -> np.ndarray:
        """The number of distinct shingles before each position."""
        return offsets_of(self.uses > 0)


class _SourceIndex:
    """A shingle index over the passages of a source document."""

    def __init__(self, tokens: list[_Tokens]):
        self.tokens = tokens
        # A sentinel shingle that matches nothing keeps binary search results in bounds.
        passages = [
            *(passage.shingles for passage in tokens),
            np.array([2**64 - 1], np.uint64),
        ]
        self.shingles = np.concatenate(passages)
        self.offsets = offsets_of(np.array([len(passage) for passage in passages]))
        self.packed = bytes(8).join(passage.tobytes() for passage in passages)
        self.distinct, self.places, self.counts = np.unique(
            self.shingles, return_index=True, return_counts=True
        )
        self._framed: dict[int, set[frozenset[int]]] = {}

    def has(self, shingles: np.ndarray) -> bool:
        return shingles.tobytes() in self.packed

    @cached_property
    def n_seen(self) -> np.ndarray:
        return offsets_of(np.bincount(self.places, minlength=len(self.shingles)))

    def matches(
        self, own: _Tokens, is_removed: np.ndarray, likeness: SimilarityConfig
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, stop, similarity)`` for the spans of ``own.shingles`` that match within one source passage.

        A span starts and ends on a shared shingle and contains a word that is not yet removed. A span below the
        threshold is split where it diverges most from the source, and both parts are retried.
        """
        shingles = own.shingles
        slots = np.searchsorted(self.distinct, own.shingles)
        pending = [np.flatnonzero(self.distinct[slots] == shingles)]
        while pending:
            shared = pending.pop()
            if not len(shared) or shared[-1] + 1 - shared[0] < likeness.min_shingles:
                continue
            start, stop, source_slots = (
                int(shared[0]),
                int(shared[-1]) + 1,
                slots[shared],
            )
            if is_removed[start : stop + likeness.shingle_words - 1].all():
                continue
            if len(shared) == stop - start and self.has(shingles[start:stop]):
                yield start, stop, 1.0
                continue
            # Align on the source's rarest shingles, since only they locate the span reliably.
            shifts, counts = (
                self.places[source_slots] - shared,
                self.counts[source_slots],
            )
            first, last = counts.argmin(), -1 - counts[::-1].argmin()
            passage = get_list_indices(self.places[source_slots[first]], self.offsets)
            low, high = self.offsets[passage : passage + 2].tolist()
            low, high = (
                min(max(bound, low), high)
                for bound in (start + shifts[first], stop + shifts[last])
            )
            min_distinct = (
                own.n_seen[stop] - own.n_seen[start],
                self.n_seen[high] - self.n_seen[low],
            )
            if (
                len(shared)
                / (sum(max(count, len(shared)) for count in min_distinct) - len(shared))
                >= likeness.threshold
            ):
                similarity = _jaccard(
                    set(shingles[start:stop].tolist()),
                    set(self.shingles[low:high].tolist()),
                )
                if similarity >= likeness.threshold:
                    yield start, stop, similarity
                    continue
            gaps = shared[1:] - shared[:-1]
            splits = np.flatnonzero(gaps == gaps.max()) + 1
            midpoint_proximity = -np.abs(2 * shared[splits] - start - stop)
            split = splits[
                np.lexsort(
                    [midpoint_proximity, np.abs(shifts[splits] - shifts[splits - 1])]
                )[-1]
            ]
            pending += [shared[:split], shared[split:]]

    @cached_property
    def frames(self) -> np.ndarray:
        """The sorted frames of the minimum-length passages, followed by a sentinel."""
        return np.sort(
            np.concatenate(
                [*(passage.frames for passage in self.tokens), self.shingles[-1:]]
            )
        )

    @cached_property
    def shortest(self) -> np.ndarray:
        """Start, stop and distinct shingle count of each minimum-length passage, sorted by frame and then by count."""
        width = len(self.tokens[0].shingles) - len(self.tokens[0].frames) + 1
        starts = np.concatenate(
            [
                offset + np.arange(len(passage.frames))
                for offset, passage in zip(self.offsets, self.tokens)
            ]
        )
        sizes = _distinct_counts(
            self.shingles, np.ones(len(self.shingles), bool), width
        )[0][starts]
        order = np.lexsort(
            [sizes, np.concatenate([passage.frames for passage in self.tokens])]
        )
        return np.column_stack([starts, starts + width, sizes])[order]

    def framed(self, frame: int) -> set[frozenset[int]]:
        """Return the distinct shingle sets of the minimum-length passages with this frame."""
        if frame not in self._framed:
            first, stop = (
                self.frames.searchsorted(np.uint64(frame), side)
                for side in ("left", "right")
            )
            spans = self.shortest[first:stop, :2].tolist()
            self._framed[frame] = {
                frozenset(self.shingles[slice(*span)].tolist()) for span in spans
            }
        return self._framed[frame]

    def shortest_matches(
        self, own: _Tokens, is_removed: np.ndarray, likeness: SimilarityConfig
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, stop, similarity)`` for pending minimum-length passages matching one with the same frame."""
        width = likeness.min_shingles
        slots = self.frames.searchsorted(own.frames)
        best_similarity = {}
        is_candidate = self.frames[slots] == own.frames
        if is_candidate.any():
            is_candidate &= _sliding_sums(~is_removed, likeness.min_words) > 0
        if not is_candidate.any():
            return
        is_shared = (
            self.distinct[np.searchsorted(self.distinct, own.shingles)] == own.shingles
        )
        n_distinct, n_shared = _distinct_counts(own.shingles, is_shared, width)
        n_source_only = np.maximum(self.shortest[slots * is_candidate, 2] - n_shared, 0)
        for start in np.flatnonzero(
            is_candidate
            & (n_shared / (n_distinct + n_source_only) >= likeness.threshold)
        ).tolist():
            key = frame, shingle_set = int(own.frames[start]), frozenset(
                own.shingles[start : start + width].tolist()
            )
            if key not in best_similarity:
                best_similarity[key] = max(
                    _jaccard(shingle_set, source_set)
                    for source_set in self.framed(frame)
                )
            if best_similarity[key] >= likeness.threshold:
                yield start, start + width, best_similarity[key]


class _BitmapIndex:
    """An inverted index from each key to a bitmap of the excerpts that contain it."""

    def __init__(self, keys: list[np.ndarray]):
        counts = np.array([len(excerpt_keys) for excerpt_keys in keys])
        _, slots, frequencies = np.unique(
            np.concatenate(keys), return_inverse=True, return_counts=True
        )
        # All keys that occur only once share the first row, which stays empty.
        self.rows = (np.cumsum(frequencies > 1) * (frequencies > 1))[slots]
        self.offsets = offsets_of(counts)
        self.bits = np.zeros((self.rows.max() + 1, len(keys) // 64 + 1), "<u8")
        excerpt_indices = expand_counts(counts)[0][self.rows > 0].astype(np.uint64)
        np.bitwise_or.at(
            self.bits,
            (self.rows[self.rows > 0], excerpt_indices >> 6),
            1 << (excerpt_indices & 63),
        )

    def rows_of(self, excerpt_idx: int) -> np.ndarray:
        return self.rows[self.offsets[excerpt_idx] : self.offsets[excerpt_idx + 1]]

    def before(self, n_earlier: int, excerpt_idx: int) -> np.ndarray:
        """Return the bitmap for each key of an excerpt, restricted to the first ``n_earlier`` excerpts."""
        bits = self.bits[self.rows_of(excerpt_idx), : n_earlier // 64 + 1]
        bits[:, -1] &= np.uint64((1 << n_earlier % 64) - 1)
        return bits


def _tokenize_excerpts(texts: Texts, likeness: SimilarityConfig) -> Iterator[_Tokens]:
    for chunk in texts.slices():
        words = chunk.words(NOT_ALPHANUMERIC)
        hashes = words.hashes()
        last_offset = likeness.min_words - 1
        shingles = shingle_hashes(hashes, likeness.shingle_words)
        frames = mix64(hashes[:-last_offset]) ^ hashes[last_offset:]
        for first, stop in pairwise(words.offsets):
            yield _Tokens(
                shingles[first : stop - likeness.shingle_words + 1],
                frames[first : stop - last_offset],
            )


def _judge(
    excerpt: dict,
    own: _Tokens,
    is_removed: np.ndarray,
    source_id: int,
    source: _SourceIndex,
    likeness: SimilarityConfig,
) -> list[dict]:
    """Verify a candidate against a source and return the matches that remove new words. Updates ``is_removed``."""
    verified = []
    match_keys = {
        "rank": excerpt["rank"],
        "text_hash": excerpt["text_hash"],
        "source_id": source_id,
    }

    def record_matches(matches: Iterator[tuple[int, int, float]]) -> None:
        for start, stop, similarity in matches:
            stop += likeness.shingle_words - 1
            if not is_removed[start:stop].all():
                is_removed[start:stop] = True
                span = {
                    "first": excerpt["first"] + start,
                    "stop": excerpt["first"] + stop,
                }
                verified.append(match_keys | span | {"similarity": similarity})

    record_matches(source.matches(own, is_removed, likeness))
    if not is_removed.all():
        record_matches(source.shortest_matches(own, is_removed, likeness))
    return verified


def _verify_candidates(batch: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return matches against the earliest sources, plus deduplicated pending excerpts that differ from their source."""
    batch = batch.sort_by(
        [(name, "ascending") for name in ("source_id", "rank", "text")]
    )
    rows = zip(batch.to_pylist(), _tokenize_excerpts(Texts.of(batch["text"]), likeness))
    results = []
    for source_id, source_group in groupby(rows, key=lambda row: row[0]["source_id"]):
        source, first_rank_by_text = _SourceIndex([]), {}
        for rank, doc_group in groupby(source_group, key=lambda row: row[0]["rank"]):
            if rank == source_id:
                source = _SourceIndex([tokens for _, tokens in doc_group])
                continue
            for excerpt, tokens in doc_group:
                is_removed = np.zeros(
                    len(tokens.shingles) + likeness.shingle_words - 1, bool
                )
                results += _judge(
                    excerpt, tokens, is_removed, source_id, source, likeness
                )
                if not excerpt["has_peers"] or source.has(tokens.shingles):
                    continue
                first_rank = first_rank_by_text.setdefault(excerpt["text"], rank)
                if first_rank == rank:
                    results.append(excerpt | {"is_removed": is_removed.tobytes()})
                elif not is_removed.all():
                    results += _judge(
                        excerpt,
                        tokens,
                        is_removed,
                        first_rank,
                        _SourceIndex([tokens]),
                        likeness,
                    )
    return pa.Table.from_pylist(results, _MATCH_SCHEMA)


def _unpack_bitmaps(
    bits: np.ndarray, excerpt_indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Unpack per-key bitmaps into one boolean row for each of ``excerpt_indices``."""
    return (
        np.unpackbits(
            np.ascontiguousarray(bits).view(np.uint8), axis=-1, bitorder="little"
        )
        .view(bool)
        .T[excerpt_indices]
    )


def _similarity_upper_bounds(
    shingles: np.ndarray,
    held: np.ndarray,
    bits: np.ndarray,
    starts: np.ndarray,
    min_distinct: np.ndarray,
    likeness: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two upper bounds on the similarity of the minimum-length passages at ``starts`` to each peer.

    The first applies to peer passages of any length, the second to those of the same length. A peer contains the
    shingles with its bit set in ``held``, and at least ``min_distinct`` distinct ones in every minimum-length passage.
    """
    width = likeness.min_shingles
    is_start = np.zeros(len(shingles) + width - 1, bool)
    is_start[starts + width - 1] = True
    covered = np.flatnonzero(_sliding_sums(is_start, width))
    counts = _distinct_counts(
        shingles[covered], _unpack_bitmaps(held[covered], bits), width
    )
    n_distinct, n_shared = (
        count[..., np.searchsorted(covered, starts)] for count in counts
    )
    n_peer_only = np.maximum(min_distinct[:, None] - n_shared, 0)
    # If words were inserted, the only shingles unique to the peer may be those that span the insertion point.
    return n_shared / (
        n_distinct + np.minimum(n_peer_only, likeness.shingle_words - 1)
    ), n_shared / (n_distinct + n_peer_only)


def _find_first_positions(
    shingle_index: _BitmapIndex,
    excerpt_idx: int,
    peer_indices: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Return each excerpt shingle's first position per peer in the concatenated peers, or -1. Each row ends in -1."""
    excerpt_keys = shingle_index.rows_of(excerpt_idx)
    peer_keys = [shingle_index.rows_of(peer_idx) for peer_idx in peer_indices]
    columns = np.full(len(shingle_index.bits), len(excerpt_keys), np.int32)
    columns[excerpt_keys], columns[0] = np.arange(len(excerpt_keys)), len(excerpt_keys)
    positions = np.full((len(peer_indices), len(excerpt_keys) + 1), -1, np.int32)
    peer_rows = np.repeat(np.arange(len(peer_indices)), list(map(len, peer_keys)))
    positions[peer_rows, columns[np.concatenate(peer_keys) * (frequencies > 0)]] = (
        np.arange(len(frequencies), dtype=np.int32)
    )
    positions[:, -1] = -1
    return positions.take(columns[np.append(excerpt_keys, 0)], axis=1)


def _find_candidate_ranges(
    own: _Tokens,
    positions: np.ndarray,
    frequencies: np.ndarray,
    is_removed: np.ndarray,
    likeness: SimilarityConfig,
) -> dict[int, list[slice]]:
    """For each peer (a row of ``positions``), return word ranges outside which ``_SourceIndex.matches`` finds nothing.

    This makes the same splits for all peers at once, between *runs* of shingles that are consecutive in both texts,
    but only computes an upper bound on each span's similarity. The bound is exact if no shingle is repeated.
    """
    flat = positions.ravel()
    continues_run = np.concatenate(
        [[False], (flat[:-1] >= 0) & (flat[1:] == flat[:-1] + 1), [False]]
    )
    firsts, lasts = (
        np.flatnonzero((flat >= 0) & ~is_inner)
        for is_inner in (continues_run[:-1], continues_run[1:])
    )
    (peer_rows, starts), lengths = (
        np.divmod(firsts, positions.shape[1]),
        lasts + 1 - firsts,
    )
    stops = starts + lengths
    shifts = flat[firsts] - starts
    cum_distinct, (cum_remaining, cum_peer_distinct, cum_peer_singletons) = (
        own.n_seen,
        map(offsets_of, (~is_removed, frequencies > 0, frequencies == 1)),
    )
    cum_shared = offsets_of(lengths)
    cum_shared_distinct = offsets_of(cum_distinct[stops] - cum_distinct[starts])
    has_anchor = (
        cum_peer_singletons[stops + shifts] > cum_peer_singletons[starts + shifts]
    )
    lefts = np.flatnonzero(mark_run_starts(peer_rows))
    rights, ranges_by_peer = np.append(lefts, len(peer_rows))[1:] - 1, {}
    while len(lefts):
        start, stop = starts[lefts], stops[rights]
        end = stop + likeness.shingle_words - 1
        is_candidate = (end - start >= likeness.min_words) & (
            cum_remaining[end] > cum_remaining[start]
        )
        n_shared = cum_shared[rights + 1] - cum_shared[lefts]
        n_excerpt_only = (
            cum_distinct[stop]
            - cum_distinct[start]
            - (cum_shared_distinct[rights + 1] - cum_shared_distinct[lefts])
        )
        n_peer_distinct = (
            cum_peer_distinct[stop + shifts[rights]]
            - cum_peer_distinct[start + shifts[lefts]]
        )
        n_peer_distinct = np.maximum(
            n_peer_distinct * (has_anchor[lefts] & has_anchor[rights]), n_shared
        )
        may_match = n_shared / (n_excerpt_only + n_peer_distinct) >= likeness.threshold
        for peer_row, *word_range in np.column_stack([peer_rows[lefts], start, end])[
            is_candidate & may_match
        ].tolist():
            ranges_by_peer.setdefault(peer_row, []).append(slice(*word_range))
        lefts, rights, endpoint_sums = (
            column[is_candidate & ~may_match]
            for column in (lefts, rights, start + stop)
        )
        span_idx, gap_idx = expand_counts(rights - lefts)
        splits = lefts[span_idx] + gap_idx + 1
        midpoint_proximity = -np.abs(2 * starts[splits] - endpoint_sums[span_idx])
        sort_keys = [
            midpoint_proximity,
            np.abs(shifts[splits] - shifts[splits - 1]),
            starts[splits] - stops[splits - 1],
        ]
        splits = splits[
            np.lexsort([*sort_keys, span_idx])[np.cumsum(rights - lefts) - 1]
        ]
        lefts, rights = np.concatenate([lefts, splits]), np.concatenate(
            [splits - 1, rights]
        )
    return ranges_by_peer


def _match_peers(
    peers: list[dict], tokens: list[_Tokens], likeness: SimilarityConfig
) -> Iterator[dict]:
    """Compare each excerpt, in rank order, with every earlier peer that could match one of its remaining words.

    Updates each excerpt's ``is_removed``. If the peers come from two subgroups (``heat``), pairs within a subgroup
    have already been compared and are skipped.
    """
    width = likeness.min_shingles
    ranks = [excerpt["rank"] for excerpt in peers]
    if ranks[0] == ranks[-1]:
        return
    shingle_index = _BitmapIndex([peer.shingles for peer in tokens])
    frame_index = _BitmapIndex([peer.frames for peer in tokens])
    min_distinct = np.zeros(len(peers), np.int32)
    subgroups = [excerpt["heat"] for excerpt in peers]
    in_last_subgroup = np.packbits(
        np.resize(subgroups, 64 * shingle_index.bits.shape[1]) > min(subgroups),
        bitorder="little",
    ).view("<u8")
    peer_masks = {min(subgroups): in_last_subgroup, max(subgroups): ~in_last_subgroup}

    @lru_cache(256)
    def get_source_index(peer_idx: int) -> _SourceIndex:
        return _SourceIndex([tokens[peer_idx]])

    def get_min_distinct(peer_indices: np.ndarray) -> np.ndarray:
        for peer_idx in peer_indices[min_distinct[peer_indices] == 0]:
            peer_shingles = tokens[peer_idx].shingles
            min_distinct[peer_idx] = _distinct_counts(
                peer_shingles, np.ones(len(peer_shingles), bool), width
            )[0].min()
        return min_distinct[peer_indices]

    def verify_peers(
        excerpt_idx: int,
        is_removed: np.ndarray,
        peer_indices: np.ndarray,
        starts: np.ndarray,
        may_match: np.ndarray,
    ) -> list:
        """Verify the pending passages at ``starts`` against peers that ``may_match`` at any or at the same length."""
        excerpt_tokens, matches, n_misses, candidate_ranges = (
            tokens[excerpt_idx],
            [],
            0,
            None,
        )
        is_candidate, pending = np.ones(len(starts), bool), np.flatnonzero(
            may_match[0].any(axis=1)
        )
        while len(pending):
            if candidate_ranges is None and min(n_misses, len(pending)) >= _SCREEN_COST:
                frequencies = np.concatenate(
                    [tokens[peer_idx].uses for peer_idx in peer_indices[pending]]
                )
                positions = _find_first_positions(
                    shingle_index, excerpt_idx, peer_indices[pending], frequencies
                )
                ranges_by_row = _find_candidate_ranges(
                    excerpt_tokens, positions, frequencies, is_removed, likeness
                )
                candidate_ranges = {
                    pending[row]: word_ranges
                    for row, word_ranges in ranges_by_row.items()
                }
                pending = pending[
                    may_match[1, pending].any(axis=1)
                    | np.isin(pending, list(candidate_ranges))
                ]
                continue
            current, pending = pending[0], pending[1:]
            ranges_exhausted = candidate_ranges is not None and all(
                is_removed[word_range].all()
                for word_range in candidate_ranges.get(current, ())
            )
            if ranges_exhausted and not may_match[1, current, is_candidate].any():
                continue
            passages = _judge(
                peers[excerpt_idx],
                excerpt_tokens,
                is_removed,
                ranks[peer_indices[current]],
                get_source_index(peer_indices[current]),
                likeness,
            )
            n_misses += not passages
            if passages:
                matches += passages
                is_candidate = (
                    _sliding_sums(~is_removed, likeness.min_words)[starts] > 0
                )
                pending = pending[(may_match[0, pending] & is_candidate).any(axis=1)]
        return matches

    for excerpt_idx, n_earlier in enumerate(np.searchsorted(ranks, ranks).tolist()):
        excerpt_tokens, is_removed = (
            tokens[excerpt_idx],
            np.frombuffer(peers[excerpt_idx]["is_removed"], bool).copy(),
        )
        if not n_earlier or is_removed.all():
            continue
        peer_mask = peer_masks[subgroups[excerpt_idx]][: n_earlier // 64 + 1]
        shingle_bits, frame_bits = (
            shingle_index.before(n_earlier, excerpt_idx) & peer_mask,
            frame_index.before(n_earlier, excerpt_idx) & peer_mask,
        )
        # A source must contain both endpoints of a passage.
        endpoint_bits = (
            shingle_bits[: len(shingle_bits) - width + 1] & shingle_bits[width - 1 :]
            | frame_bits
        )
        is_candidate = endpoint_bits.any(axis=1) & (
            _sliding_sums(~is_removed, likeness.min_words) > 0
        )
        if not is_candidate.any():
            continue
        is_candidate &= _may_reach_threshold(
            excerpt_tokens.shingles, shingle_bits.any(axis=1), likeness
        )
        # The earliest peers usually resolve an excerpt, so process the first bitmap column as its own chunk.
        chunk_offsets = [
            0,
            *range(
                1,
                shingle_bits.shape[1],
                _PREFILTER_CELLS // (64 * len(shingle_bits)) + 1,
            ),
            shingle_bits.shape[1],
        ]
        for first, stop in pairwise(chunk_offsets):
            starts = np.flatnonzero(
                is_candidate & endpoint_bits[:, first:stop].any(axis=1)
            )
            if not len(starts):
                continue
            bits = np.flatnonzero(
                _unpack_bitmaps(np.bitwise_or.reduce(endpoint_bits[starts, first:stop]))
            )
            peer_indices = 64 * first + bits
            bounds = _similarity_upper_bounds(
                excerpt_tokens.shingles,
                shingle_bits[:, first:stop],
                bits,
                starts,
                get_min_distinct(peer_indices),
                likeness,
            )
            endpoint_masks = (
                _unpack_bitmaps(bitmaps[starts, first:stop], bits)
                for bitmaps in (endpoint_bits, frame_bits)
            )
            may_match = np.array(
                [
                    (bound >= likeness.threshold) & has_endpoints
                    for bound, has_endpoints in zip(bounds, endpoint_masks)
                ]
            )
            if matches := verify_peers(
                excerpt_idx, is_removed, peer_indices, starts, may_match
            ):
                yield from matches
                peers[excerpt_idx]["is_removed"] = is_removed.tobytes()
                is_candidate &= _sliding_sums(~is_removed, likeness.min_words) > 0


def _verify_open(cell: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return the matches among the peers in a cell, plus the excerpts still to be compared with other subgroups."""
    pending = cell.sort_by(
        [(name, "ascending") for name in ("source_id", "rank", "text")]
    )
    results = []
    rows = zip(
        pending.to_pylist(), _tokenize_excerpts(Texts.of(pending["text"]), likeness)
    )
    for _, source_group in groupby(rows, key=lambda row: row[0]["source_id"]):
        peers, tokens = map(list, zip(*source_group))
        results += _match_peers(peers, tokens, likeness)
        results += [excerpt for excerpt in peers if excerpt["n_rivals"]]
    return pa.Table.from_pylist(results, _SUBGROUP_SCHEMA)


def _select_rare_shingles(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    is_removed: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Select rare shingles for prefix filtering: any match of a pending minimum-length passage contains one."""
    is_pending = _sliding_sums(~is_removed, likeness.min_words) > 0
    starts = np.flatnonzero(
        is_pending & _may_reach_threshold(shingles, doc_freqs > 0, likeness)
    )
    if not len(starts):
        return shingles[:0]
    order = np.lexsort([shingles, doc_freqs])
    is_first = mark_run_starts(shingles[order])
    freq_ranks = np.empty(len(order), np.int32)
    freq_ranks[order] = np.cumsum(is_first) - 1
    passages = np.sort(sliding_window_view(freq_ranks, likeness.min_shingles)[starts])
    n_rarer = (np.diff(passages, prepend=passages[:, :1]) > 0).cumsum(1, np.int32)
    n_distinct = n_rarer[:, -1:] + 1
    selected = order[is_first][
        np.unique(passages[(n_distinct - n_rarer) / n_distinct >= likeness.threshold])
    ]
    return shingles[selected[doc_freqs[selected] > 0]]


def _extract_shingles(block: Block, likeness: SimilarityConfig) -> Occurrences:
    """Return the shingles of a block of excerpts, with keys scoped by source so that only peers share them."""
    shingles = [tokens.shingles for tokens in _tokenize_excerpts(block.texts, likeness)]
    rows = np.repeat(np.arange(len(shingles)), list(map(len, shingles)))
    keys = np.concatenate(shingles) ^ mix64(block.rows["source_id"].to_numpy())[rows]
    return Occurrences(keys, rows, block.ranks[rows])


def _emit_blocking_keys(
    block: Block,
    shingles: Occurrences,
    n_documents: np.ndarray,
    earliest: np.ndarray,
    likeness: SimilarityConfig,
) -> pa.Table:
    """Return each excerpt's shared shingles (``held``) and probe keys (``sought``), of which any source has one."""
    doc_freqs = np.where(earliest < shingles.labels, n_documents, 0)
    shared_keys = []
    probe_keys = []
    spans = pairwise(np.searchsorted(shingles.rows, np.arange(len(block.ranks) + 1)))
    for (first, stop), is_removed in zip(spans, block.rows["is_removed"].to_pylist()):
        keys = shingles.keys[first:stop].view(np.int64)
        shared_keys.append(keys[n_documents[first:stop] > 1])
        probe_keys.append(
            _select_rare_shingles(
                keys, doc_freqs[first:stop], np.frombuffer(is_removed, bool), likeness
            )
        )
    return pa.table(
        {"peer": block.rows["peer"], "held": shared_keys, "sought": probe_keys}
    )


def _cluster_excerpts(
    crowds: DataFrame, block_bytes: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return the excerpts that may match a peer, with ``source_id`` replaced by their connected component id.

    Excerpts are linked through their rarest shingles, so that common boilerplate does not connect them.
    """
    crowds = crowds.withColumn("peer", F.xxhash64("source_id", "rank", "first"))
    blocks = Blocks(
        crowds.withColumnRenamed("rank", "doc_id"),
        block_bytes,
        ["peer", "source_id", "is_removed"],
    )
    steps = partial(_extract_shingles, likeness=likeness), partial(
        _emit_blocking_keys, likeness=likeness
    )
    blocking_keys = materialize(
        blocks.with_shared(
            *steps, "peer bigint, held array<bigint>, sought array<bigint>"
        )
    )
    key_columns = (
        F.explode(F.array_distinct(name)).alias("key") for name in ("held", "sought")
    )
    shared_keys, probe_keys = (blocking_keys.select("peer", key) for key in key_columns)
    edges = balanced_join(
        shared_keys, probe_keys.groupBy("key").agg(F.min("peer").alias("seeker")), "key"
    )
    components = connected_components(edges.select("peer", "seeker")).toDF(
        "peer", "circle"
    )
    roots = components.select(F.col("circle").alias("peer"), "circle").distinct()
    clustered = balanced_join(crowds, components.union(roots), "peer")
    return clustered.withColumn("source_id", F.col("circle")).select(
        *_MATCH_SCHEMA.names
    )


def _find_skewed_sources(unsettled: DataFrame, block_bytes: int) -> MaterializedTable:
    """Return ``(source_id, n_heats)`` for the sources whose pending excerpts need more than two blocks."""
    n_blocks = F.ceil(F.sum(F.octet_length("text") + _INDEX_BYTES) / block_bytes)
    return store(
        unsettled.groupBy("source_id")
        .agg(n_blocks.alias("n_heats"))
        .where(F.col("n_heats") > 2)
    )


def _assign_subgroups(
    unsettled: DataFrame, block_bytes: int, likeness: SimilarityConfig
) -> DataFrame:
    """Add each pending excerpt's subgroup (``heat``) and the number of other subgroups to compare with (``n_rivals``).

    All excerpts with the same min-hash are candidates of the same source, which can cause skew. A skewed group is
    clustered first, and only a cluster that is still too large is split into several subgroups.
    """
    if (skewed_sources := _find_skewed_sources(unsettled, block_bytes)).n_rows:
        skewed, non_skewed = (
            balanced_join(unsettled, skewed_sources, "source_id", how)
            for how in ("left_semi", "left_anti")
        )
        clustered = run_stages(
            skewed,
            partial(_cluster_excerpts, block_bytes=block_bytes, likeness=likeness),
        )
        unsettled, skewed_sources = non_skewed.unionByName(
            clustered
        ), _find_skewed_sources(clustered, block_bytes)
    n_subgroups = F.coalesce("n_heats", F.lit(1))
    subgroup = F.pmod(F.xxhash64("text"), n_subgroups).alias("heat")
    n_other_subgroups = (n_subgroups - 1).alias("n_rivals")
    return balanced_join(unsettled, skewed_sources, "source_id", "left").select(
        *_MATCH_SCHEMA.names, subgroup, n_other_subgroups
    )


def _resolve_pending_excerpts(
    matches: DataFrame, blocks: Blocks, block_bytes: int, likeness: SimilarityConfig
) -> DataFrame:
    """Replace the pending excerpts with the passages verified against their peers.

    Excerpts are first compared within each subgroup. The remaining words are then compared across every pair of
    subgroups in a cluster, with one ``cell`` per pair.
    """

    def verify_cells(unsettled: DataFrame, low: Column, high: Column) -> DataFrame:
        batch = F.pmod(F.hash("source_id") + F.col("cell"), F.lit(blocks.count)).cast(
            "int"
        )
        batched = unsettled.withColumn(
            "cell", F.shiftright(high * (high + 1), 1) + low
        ).withColumn("batch", batch)
        cells = batched.repartitionById(blocks.n_tasks, "batch").groupBy(
            "batch", "cell"
        )
        return cells.applyInArrow(
            lambda rows: _verify_open(rows, likeness),
            from_arrow_schema(_SUBGROUP_SCHEMA),
        )

    materialized = materialize(matches)
    is_pending = F.col("text").isNotNull()
    subgroup = F.col("heat")
    other_subgroup = F.col("rival")
    within_subgroups = materialize(
        verify_cells(
            _assign_subgroups(materialized.where(is_pending), block_bytes, likeness),
            subgroup,
            subgroup,
        )
    )
    paired = (
        within_subgroups.where(is_pending)
        .withColumn("rival", F.explode(F.sequence(F.lit(0), "n_rivals")))
        .where(subgroup != other_subgroup)
    )
    across_subgroups = verify_cells(
        paired.withColumn("n_rivals", F.lit(0)),
        F.least(subgroup, other_subgroup),
        F.greatest(subgroup, other_subgroup),
    )
    combined = materialized.unionByName(
        within_subgroups.unionByName(across_subgroups), allowMissingColumns=True
    )
    return combined.where(~is_pending).drop("text", "is_removed", "heat", "n_rivals")


def _merge_matches(matches: pa.Table, min_words: int) -> list[np.ndarray]:
    """Merge consecutive sliding-window matches and return each passage's start, stop, source and similarity, sorted."""
    matches = matches.sort_by(
        [(name, "ascending") for name in ("source_id", "similarity")]
    )
    firsts, stops, source_ids, similarities = (
        column.to_numpy() for column in matches.columns
    )
    is_group_start = mark_run_starts(source_ids, similarities)
    stride = stops.max(initial=0) + 1
    group_offsets = (np.cumsum(is_group_start) - 1) * stride
    firsts, stops = merge_spans(
        group_offsets + firsts, group_offsets + stops - min_words + 1
    )
    group_rows = np.flatnonzero(is_group_start)[firsts // stride]
    merged = (
        firsts % stride,
        stops % stride + min_words - 1,
        source_ids[group_rows],
        similarities[group_rows],
    )
    return [column[np.lexsort(merged[::-1])] for column in merged]


def _remove_passages(
    documents: pa.RecordBatch, texts: Texts, min_words: int
) -> pa.RecordBatch:
    words = texts.words(NOT_ALPHANUMERIC)
    matches = pa.Table.from_struct_array(documents["matches"].flatten())
    doc_offsets = np.repeat(words.offsets[:-1], documents["matches"].value_lengths())
    for column_idx, name in enumerate(("first", "stop")):
        matches = matches.set_column(
            column_idx, name, pa.array(matches[name].to_numpy() + doc_offsets)
        )
    firsts, stops, source_ids, similarities = _merge_matches(matches, min_words)
    doc_offsets = words.offsets[get_list_indices(firsts, words.offsets)]
    passages = make_struct_array(
        start=firsts - doc_offsets,
        end=stops - doc_offsets,
        source_id=source_ids,
        similarity=similarities,
    )
    passages = make_list_array(np.searchsorted(firsts, words.offsets), passages)
    firsts, lasts = merge_spans(firsts, stops - 1)
    rows = get_list_indices(firsts, words.offsets)
    next_word_starts = np.minimum(
        np.append(words.starts, len(texts.data))[lasts + 1], texts.offsets[rows + 1]
    )
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(rows, lasts + 1 - firsts, len(texts)).astype(
                np.int64
            ),
            "passages": passages,
            "text": texts.without(words.starts[firsts], next_word_starts).view(
                pa.string()
            ),
        }
    )


def _remove_verified_matches(
    documents: DataFrame, matches: DataFrame, min_words: int
) -> DataFrame:
    """Remove each document's verified passages. A Bloom filter lets almost all unmatched documents skip the shuffle."""

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for remaining in batches:
            for texts in Texts.of(remaining["text"]).slices():
                yield _remove_passages(remaining[: len(texts)], texts, min_words)
                remaining = remaining[len(texts) :]

    join_key = F.struct("rank", "text_hash").alias("owner")
    passage = F.struct("first", "stop", "source_id", "similarity")
    matches_by_doc = store(
        matches.groupBy(join_key).agg(F.collect_set(passage).alias("matches"))
    )
    keyed_docs = documents.withColumn(
        "rank", F.coalesce("doc_id", F.lit(NO_ID))
    ).select(join_key, "doc_id", "text")
    maybe_matched, unmatched = split_by_bloom_filter(
        keyed_docs, matches_by_doc, "owner"
    )
    joined = maybe_matched.join(
        matches_by_doc.frame.hint("merge"), "owner", "left"
    ).unionByName(unmatched, allowMissingColumns=True)
    return joined.select(
        "doc_id", "text", F.coalesce("matches", F.array()).alias("matches")
    ).mapInArrow(remove_from_batches, _RESULT_SCHEMA)


def remove_repeated_passages(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    batch_size: int = 64,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, passages, text)`` per row, with duplicate passages removed from ``text``.

    Words are runs of letters and digits, with A to Z lowercased. Each entry of ``passages`` covers the words in
    ``[start, end)`` and has the given ``similarity`` to a passage of ``source_id``, a document with a smaller id.
    Passages from different sources may overlap; ``n_removed`` counts each word once. Duplicates within a document, or
    among rows with the same id, are kept. A null id sorts last. Nothing is removed from null, empty or short texts.

    A window is first compared with the earliest document that has its min-hash, so n copies cost n comparisons. Its
    remaining words are then compared with all other earlier documents with that min-hash. As a result, no run of
    ``min_words`` words is left verbatim in two documents; see ``SimilarityConfig`` for near-duplicate recall.
    ``block_bytes`` and ``batch_size`` (the number of copies above which a source is salted) control how the work is
    partitioned, and can affect which of several sources is matched.
    """
    documents = select_id_and_text(documents).withColumn(
        "text_hash", F.xxhash64("text")
    )
    blocks = Blocks(documents, block_bytes, ["text_hash"])
    generate_candidates = partial(
        _generate_candidates,
        likeness=likeness,
        batch_size=batch_size,
        n_batches=blocks.count,
    )
    candidates = blocks.with_shared(
        partial(_build_windows, likeness=likeness), generate_candidates, _EXCERPT_SCHEMA
    )
    matches = blocks.regroup(
        candidates,
        "batch",
        partial(_verify_candidates, likeness=likeness),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    return _remove_verified_matches(
        documents,
        _resolve_pending_excerpts(matches, blocks, block_bytes, likeness),
        likeness.min_words,
    )
