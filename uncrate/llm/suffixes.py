"""Remove byte sequences that occur in an earlier document, using suffix sorting for exact substring deduplication.

A whole corpus is too large to suffix-sort on one machine, and column-wise construction takes one pass per symbol of
the longest string. The corpus is therefore split into short, overlapping pieces and partitioned into many small
collections, so that identical byte windows always end up in the same collection:

1. Each window has an *anchor* (minimizer), a substring chosen from its content alone. Adjacent windows usually share one.
2. A window whose anchor occurs in no other document cannot be a duplicate, so it is not shuffled.
3. The remaining windows are partitioned by anchor, and each collection sorts its suffixes (``llm.bwt``).
4. A skewed anchor is salted across several collections (``n_heats`` is the number of salt buckets). The first
   occurrences of each window in those buckets are then merged in one collection, still as pieces. If there are too
   many buckets for that, single windows are repartitioned by content hash in further rounds until one bucket is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from uncrate.llm.arrays import (
    GOLDEN_GAMMA,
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
from uncrate.llm.blocks import BLOCK_BYTES, Block, Blocks, Occurrences
from uncrate.llm.bwt import MAX_LENGTH, sort_suffixes
from uncrate.llm.texts import Texts, sliding_uint64, extract_spans, hash_spans
from uncrate.scratch import scratch_path

WINDOW_BYTES = 50

_PIECE_WINDOWS = 80
_SEGMENT_BYTES = 4096
_SCAN_WINDOWS = 65000
_HEATS_PER_HEAT = 256
_LABELS_PER_BLOCK = 256

# A row holds a document piece and its start offsets in the block or, if ``piece`` is null, spans to remove from a block.
# Consecutive pieces are merged into one row for the shuffle; each byte of ``cuts`` is the window count of one piece.
_ROW_SCHEMA = pa.schema(
    {
        "collection": pa.int32(),
        "block": pa.int32(),
        "rank": pa.int64(),
        "piece": pa.binary(),
        "cuts": pa.binary(),
        "n_heats": pa.int32(),
        "starts": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class _Anchors(Occurrences):
    """Anchor occurrences, each covering the windows that start at block offsets in ``[firsts, stops)``."""

    firsts: np.ndarray
    stops: np.ndarray


def _make_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    nulls = pa.nulls(len(columns["block"]))
    # Default to empty lists: Spark takes quadratic time to pass a long run of null lists to Python.
    columns.setdefault(
        "ends",
        make_list_array(np.zeros(len(nulls) + 1, np.int64), np.zeros(0, np.int64)),
    )
    return pa.table(
        {name: columns.get(name, nulls) for name in _ROW_SCHEMA.names}
    ).cast(_ROW_SCHEMA)


def _find_anchor_positions(
    packed_bytes: np.ndarray, n_candidates: int, tmer_bytes: int
) -> np.ndarray:
    """Return each window's anchor start: the position of its lowest-hash t-mer, modulo ``n_candidates`` within the window.

    This is the mod-minimizer of Groot Koerkamp and Pibiri (2024), which changes less often than a plain minimizer.
    """
    hashes = (
        (packed_bytes & np.uint64((1 << 8 * tmer_bytes) - 1)) * GOLDEN_GAMMA >> 48
    ).astype(np.uint32)
    positions = np.arange(len(packed_bytes), dtype=np.uint32)
    minima, covered = hashes << 16 | positions, 1
    while covered < 2 * n_candidates:
        step = min(covered, 2 * n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    minima &= 0xFFFF
    return minima - np.uint32(n_candidates) * (
        minima - positions[: len(minima)] >= n_candidates
    )


def _find_anchor_runs(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Return the anchor key, text index, start and stop of each run of windows sharing an anchor, in order."""
    n_candidates = (window - 4) // 2
    packed_bytes = sliding_uint64(texts.data)
    n_windows = len(texts.data) - window + 1
    is_boundary = np.zeros(len(packed_bytes), bool)
    is_boundary[texts.offsets] = is_boundary[
        np.maximum(texts.offsets - window + 1, 0)
    ] = True
    runs = [np.zeros((2, 0), np.int64)]
    for start in range(0, n_windows, _SCAN_WINDOWS):
        stop = min(start + _SCAN_WINDOWS, n_windows)
        positions = _find_anchor_positions(
            packed_bytes[start : stop + 2 * n_candidates - 1],
            n_candidates,
            window - 2 * n_candidates + 1,
        )
        run_starts = np.flatnonzero(
            mark_run_starts(positions) | is_boundary[start:stop]
        )
        runs.append(start + np.stack([run_starts, positions[run_starts]]))
    run_starts, positions = np.hstack(runs)
    run_stops = np.append(run_starts, n_windows)[1:]
    rows = get_list_indices(run_starts, texts.offsets)
    in_bounds = run_starts + window <= texts.offsets[rows + 1]
    run_starts = run_starts[in_bounds]
    run_stops = run_stops[in_bounds]
    positions = positions[in_bounds]
    rows = rows[in_bounds]
    return (
        hash_spans(texts.data, positions, positions + window - n_candidates + 1),
        rows,
        run_starts,
        run_stops,
    )


def _build_anchors(block: Block, window: int) -> _Anchors:
    keys, rows, run_starts, run_stops = _find_anchor_runs(block.texts, window)
    # Nearby anchors get the same label, so a duplicated passage is shuffled to one collection in long pieces.
    segment_ids = (
        mix64(block.ranks)[rows].view(np.int64)
        + (run_starts - block.texts.offsets[rows]) // _SEGMENT_BYTES
    )
    return _Anchors(
        keys,
        rows,
        hash_to_bucket(segment_ids, _LABELS_PER_BLOCK),
        run_starts,
        run_stops,
    )


def _corpus_labels(blocks: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return hash_to_bucket(blocks.astype(np.int64) * _LABELS_PER_BLOCK + labels, 1 << 32)


def _extract_pieces(
    block: Block,
    anchors: _Anchors,
    n_documents: np.ndarray,
    labels: np.ndarray,
    window: int,
    heat_size: int,
    n_collections: int,
) -> pa.Table:
    shared = np.flatnonzero(n_documents > 1)
    keys, rows, starts, stops = (
        values[shared]
        for values in (anchors.keys, anchors.rows, anchors.firsts, anchors.stops)
    )
    n_salts = 1 << np.ceil(
        np.log2(np.maximum(n_documents[shared] / heat_size, 1))
    ).astype(np.int64)
    collections = (
        hash_to_bucket(labels[shared], n_collections)
        + hash_to_bucket(block.number << 32 | rows, n_salts)
    ) % n_collections
    is_row_start = mark_run_starts(collections, n_salts)
    is_row_start[1:] |= starts[1:] != stops[:-1]
    # Content-defined chunking splits copies of a passage into identical pieces, which are sorted only once.
    is_chunk_start = is_row_start | (mark_run_starts(keys) & (keys % 4 == 0))
    n_windows = stops[np.roll(is_chunk_start, -1)] - starts[is_chunk_start]
    chunk_idx, piece_idx = expand_counts(-(-n_windows // _PIECE_WINDOWS))
    window_counts = np.minimum(
        n_windows[chunk_idx] - piece_idx * _PIECE_WINDOWS, _PIECE_WINDOWS
    ).astype(np.uint8)
    bounds = np.append(
        np.flatnonzero(is_row_start[is_chunk_start][chunk_idx] & (piece_idx == 0)),
        len(window_counts),
    )
    return _make_table(
        collection=collections[is_row_start],
        block=np.full(len(bounds) - 1, block.number),
        rank=block.ranks[rows[is_row_start]],
        piece=extract_spans(
            block.texts.data,
            starts[is_row_start],
            stops[np.roll(is_row_start, -1)] + window - 1,
        ),
        cuts=extract_spans(window_counts, bounds[:-1], bounds[1:]),
        n_heats=n_salts[is_row_start],
        starts=make_list_array(np.arange(len(bounds)), starts[is_row_start]),
    )


def _split_merged_pieces(merged: pa.Table, window: int) -> pa.Table:
    """Explode rows that were merged for the shuffle into one row per overlapping piece."""
    texts = Texts.of(merged["piece"])
    window_counts = Texts.of(merged["cuts"])
    rows = expand_counts(window_counts.lengths)[0]
    n_windows = window_counts.data.astype(np.int64)
    cumulative_windows = offsets_of(n_windows)
    window_offsets = (
        cumulative_windows[:-1] - cumulative_windows[window_counts.offsets[rows]]
    )
    byte_starts = texts.offsets[rows] + window_offsets
    return _make_table(
        **{
            name: merged[name].to_numpy()[rows]
            for name in ("collection", "block", "rank", "n_heats")
        },
        piece=extract_spans(
            texts.data, byte_starts, byte_starts + n_windows + window - 1
        ),
        starts=make_list_array(
            np.arange(len(rows) + 1),
            _get_window_positions(merged, rows, window_offsets)[1],
        ),
    )


def _assign_window_ids(pieces: Texts, window: int, scratch_folder: str) -> np.ndarray:
    """Return an id for each window of the distinct pieces, in order. Two ids match exactly when their windows do.

    Suffixes that start with the same window are adjacent in sorted order, with a common prefix of at least ``window``
    bytes. Sorting is skipped if all pieces are single windows, and excludes pieces whose anchors occur nowhere else.
    """
    offsets = offsets_of(pieces.lengths - window + 1)
    window_ids = np.arange(offsets[-1], dtype=np.int32)
    if len(window_ids) == len(pieces):
        return window_ids
    keys, rows, _, _ = _find_anchor_runs(pieces, window)
    _, anchor_ids, anchor_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    has_shared_anchor = (
        np.bincount(rows[anchor_counts[anchor_ids] > 1], minlength=len(pieces)) > 0
    )
    if not has_shared_anchor.any():
        return window_ids
    candidates = Texts(
        pieces.data[np.repeat(has_shared_anchor, pieces.lengths)],
        offsets_of(pieces.lengths[has_shared_anchor]),
    )
    suffix_order = sort_suffixes(candidates, scratch_folder)
    id_by_suffix = len(window_ids) + np.cumsum(
        suffix_order.common < window, dtype=np.int32
    )
    indices = offsets[:-1][has_shared_anchor]
    stops = offsets[1:][has_shared_anchor]
    positions = suffix_order.whole
    while len(indices):
        window_ids[indices] = id_by_suffix[positions]
        has_next = indices + 1 < stops
        indices = indices[has_next] + 1
        stops = stops[has_next]
        positions = suffix_order.shorter[positions[has_next]]
    return window_ids


def _get_window_positions(
    pieces: pa.Table, rows: np.ndarray, window_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and block offset of every occurrence of the windows, given by row and offset in the piece."""
    starts = pc.take(pieces["starts"], rows).combine_chunks()
    window_idx = starts.value_parent_indices().to_numpy()
    return window_idx, starts.flatten().to_numpy() + window_offsets[window_idx]


def _spans_to_remove(
    pieces: pa.Table, rows: np.ndarray, window_offsets: np.ndarray, window: int
) -> pa.Table:
    """Merge consecutive windows into spans and return one row per block. The windows must be sorted."""
    run_starts = np.flatnonzero(
        mark_run_starts(rows, window_offsets - np.arange(len(window_offsets)))
    )
    run_idx, starts = _get_window_positions(
        pieces, rows[run_starts], window_offsets[run_starts]
    )
    # Pack the block number into the high bits to keep blocks separate. Windows of different texts are never consecutive.
    starts += (
        pieces["block"].to_numpy()[rows[run_starts[run_idx]]].astype(np.int64) << 32
    )
    starts, stops = merge_spans(
        starts, starts + np.diff(run_starts, append=len(rows))[run_idx]
    )
    blocks, counts = np.unique(starts >> 32, return_counts=True)
    starts, ends = (
        make_list_array(offsets_of(counts), positions & 0xFFFFFFFF)
        for positions in (starts, stops + window - 1)
    )
    return _make_table(collection=blocks, block=blocks, starts=starts, ends=ends)


def _build_final_round_pieces(
    pieces: pa.Table,
    rows: np.ndarray,
    window_offsets: np.ndarray,
    window: int,
    n_collections: int,
) -> pa.Table:
    """Group windows into pieces, partitioned by anchor without salting. The windows must be sorted."""
    unique_rows, text_idx = np.unique(rows, return_inverse=True)
    texts = Texts.of(pieces["piece"].take(unique_rows))
    keys, _, run_starts, _ = _find_anchor_runs(texts, window)
    byte_starts = texts.offsets[text_idx] + window_offsets
    collections = hash_to_bucket(keys, n_collections)[
        get_list_indices(byte_starts, run_starts)
    ]
    run_starts = np.flatnonzero(
        mark_run_starts(collections, byte_starts - np.arange(len(byte_starts)))
    )
    n_windows = np.diff(run_starts, append=len(byte_starts))
    offsets = np.arange(len(run_starts) + 1)
    return _make_table(
        collection=collections[run_starts],
        **{
            name: pieces[name].to_numpy()[rows[run_starts]]
            for name in ("block", "rank")
        },
        piece=extract_spans(
            texts.data,
            byte_starts[run_starts],
            byte_starts[run_starts] + n_windows + window - 1,
        ),
        cuts=extract_spans(n_windows.astype(np.uint8), offsets[:-1], offsets[1:]),
        n_heats=np.ones(len(run_starts), np.int32),
        starts=make_list_array(
            offsets,
            _get_window_positions(pieces, rows[run_starts], window_offsets[run_starts])[
                1
            ],
        ),
    )


def _search_collection(
    rows: pa.Table, window: int, scratch_folder: str, n_collections: int
) -> pa.Table:
    """Mark windows that duplicate an earlier document in this collection, and forward first occurrences of salted ones."""
    is_merged = rows["cuts"].is_valid().to_numpy()
    is_resolved = rows["piece"].is_null().to_numpy()
    # Single windows and pieces have different anchors, so they can be deduplicated separately.
    groups = {
        False: _split_merged_pieces(rows.filter(is_merged), window),
        True: rows.filter(~is_merged & ~is_resolved),
    }
    results = (
        _resolve_duplicate_windows(
            group, is_single, window, scratch_folder, n_collections
        )
        for is_single, group in groups.items()
        if group
    )
    return pa.concat_tables([rows.filter(is_resolved).cast(_ROW_SCHEMA), *results])


def _resolve_duplicate_windows(
    pieces: pa.Table,
    is_single_window: bool,
    window: int,
    scratch_folder: str,
    n_collections: int,
) -> pa.Table:
    encoded = pieces["piece"].combine_chunks().dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    piece_ids = encoded.indices.to_numpy()
    n_windows = distinct.lengths - window + 1
    window_ids = _assign_window_ids(distinct, window, scratch_folder)
    rows, window_offsets = expand_counts(n_windows[piece_ids])
    window_ids = window_ids[offsets_of(n_windows)[piece_ids][rows] + window_offsets]
    blocks = pieces["block"].to_numpy()
    ranks = pieces["rank"].to_numpy()[rows]
    min_ranks = np.full(window_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, window_ids, ranks)
    is_duplicate = min_ranks[window_ids] < ranks
    spans = _spans_to_remove(
        pieces, rows[is_duplicate], window_offsets[is_duplicate], window
    )

    n_salts = pieces["n_heats"].to_numpy()
    forward_idx = np.flatnonzero((n_salts > 1)[rows] & ~is_duplicate)
    emit_as_single = (n_salts[rows[forward_idx]] > _HEATS_PER_HEAT) | is_single_window
    forward_idx, final_idx = forward_idx[emit_as_single], forward_idx[~emit_as_single]
    final_round_pieces = _build_final_round_pieces(
        pieces, rows[final_idx], window_offsets[final_idx], window, n_collections
    )
    forward_idx = forward_idx[np.argsort(window_ids[forward_idx], kind="stable")]
    group_starts = np.flatnonzero(
        mark_run_starts(window_ids[forward_idx], blocks[rows[forward_idx]])
    )
    window_idx, positions = _get_window_positions(
        pieces, rows[forward_idx], window_offsets[forward_idx]
    )
    first_idx = forward_idx[group_starts]
    byte_starts = (
        distinct.offsets[piece_ids[rows[first_idx]]] + window_offsets[first_idx]
    )
    n_next_salts = -(
        -np.minimum(n_salts[rows[first_idx]], n_collections) // _HEATS_PER_HEAT
    )
    salt = pieces["collection"][0].as_py() % n_next_salts
    next_round_windows = _make_table(
        collection=(
            hash_to_bucket(
                hash_spans(distinct.data, byte_starts, byte_starts + window),
                n_collections,
            )
            + salt
        )
        % n_collections,
        block=blocks[rows[first_idx]],
        rank=ranks[first_idx],
        piece=extract_spans(distinct.data, byte_starts, byte_starts + window),
        n_heats=n_next_salts,
        starts=make_list_array(
            np.append(np.searchsorted(window_idx, group_starts), len(positions)),
            positions,
        ),
    )
    return pa.concat_tables([spans, final_round_pieces, next_round_windows])


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    texts = block.texts
    starts, ends = (
        spans[name].combine_chunks().flatten().to_numpy() for name in ("starts", "ends")
    )
    # Add a one-byte gap after each text so that spans of adjacent texts are not merged.
    rows = get_list_indices(starts, texts.offsets)
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = get_list_indices(starts, texts.offsets + np.arange(len(texts) + 1))
    starts, ends = starts - rows, ends - rows
    removed = make_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": texts.lengths,
            "removed": make_list_array(
                np.searchsorted(rows, np.arange(len(texts) + 1)), removed
            ),
            "kept": texts.without(starts, ends),
        }
    )


def remove_repeated_bytes(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    heat_size: int = 128,
) -> DataFrame:
    """Deduplicate the texts as UTF-8 bytes and return ``(doc_id, n_bytes, removed, kept)`` for every row.

    A byte is removed if it lies in a window of ``window_bytes`` that also occurs in a document with a smaller id,
    whether or not that document keeps it. ``removed`` lists the maximal spans ``(start, end)``; ``kept`` is binary
    because a span may end inside a character. Duplicates within a document, or among rows with the same id, are kept.
    Null ids sort last. Nothing is removed from null or empty texts, or from texts shorter than a window.

    ``block_bytes`` and ``heat_size`` (the document count above which an anchor is salted) only affect task sizes.
    """
    if not 8 <= window_bytes <= MAX_LENGTH - _PIECE_WINDOWS:
        raise ValueError(
            f"window_bytes must be from 8 to {MAX_LENGTH - _PIECE_WINDOWS}"
        )
    blocks = Blocks(documents, block_bytes)
    schema = from_arrow_schema(_ROW_SCHEMA)
    size_kwargs = {"window": window_bytes, "n_collections": blocks.count}
    search = partial(
        _search_collection,
        scratch_folder=scratch_path(documents.sparkSession, "suffixes"),
        **size_kwargs,
    )
    extract = partial(_extract_pieces, heat_size=heat_size, **size_kwargs)
    rows = blocks.with_shared(
        partial(_build_anchors, window=window_bytes), extract, schema, _corpus_labels
    )
    n_salts = blocks.count
    while n_salts > 1:
        n_salts = -(-n_salts // _HEATS_PER_HEAT)
        rows = blocks.regroup(rows, "collection", search, schema)
    rows = blocks.regroup(rows, "collection", search, schema)
    return blocks.revisit(
        rows.select("block", "starts", "ends"), _remove_spans, _RESULT_SCHEMA
    )
