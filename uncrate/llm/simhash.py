"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.llm.arrays import offsets_of, expand_counts
from uncrate.llm.documents import (
    identity_key,
    select_id_and_text,
    deduplicate_groups,
    get_shuffle_partitions,
)
from uncrate.llm.gray_index import GrayIndex
from uncrate.llm.texts import WHITE_SPACE, Texts, map_texts
from uncrate.operators.graph import connected_components, local_connected_components
from uncrate.operators.skew import balanced_join
from uncrate.scratch import MaterializedTable, materialize, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 1 << 15

_QUERY_BATCH_SIZE = 512


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = texts.words(WHITE_SPACE).joined()
    rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[rows], shingle_words)
    n_shingles = words.counts[rows] - widths + 1
    row_idx, shingle_idx = expand_counts(n_shingles)
    word_idx = words.offsets[rows][row_idx] + shingle_idx
    data = words.data.tobytes()
    spans = zip(
        words.starts[word_idx].data, words.ends[word_idx + widths[row_idx] - 1].data
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], 42) for start, end in spans),
        np.uint64,
        len(word_idx),
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_offsets = offsets_of(n_shingles)[:-1]
    for bit in range(64):
        n_set = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[rows[2 * n_set > n_shingles]] |= np.uint64(1 << bit)
    return pa.array(fingerprints.view(np.int64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the text's XXH64 shingle hashes (seed 42).

    Words are split on ASCII whitespace, lowercased (A to Z only) and joined with single spaces. A text with fewer
    than ``shingle_words`` words forms one shingle; a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        text,
        "bigint",
        lambda batches: (
            _compute_fingerprints(texts, shingle_words) for texts in batches
        ),
    )


def _refine_mask(mask: int, n_parts: int) -> list[int]:
    """Split the unmasked bits into ``n_parts`` bands and return ``mask`` plus each. All masks are signed 64-bit."""
    unmasked_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & value
    ]
    return [mask + sum(unmasked_bits[part::n_parts]) for part in range(n_parts)]


def _shard_fingerprints(
    distinct: MaterializedTable, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(shard, fingerprint)`` rows such that every pair within ``max_distance`` shares at least one shard.

    Fingerprints that differ in d bits agree on at least one of d + 1 bands, so each is bucketed once per band. Buckets
    larger than ``shard_size`` are split the same way on the remaining bits, which also preserves every pair.
    """
    entries, masks = distinct.frame.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    ), [0]
    finished = []
    n_pending = distinct.n_rows
    n_entries = 0
    while masks:
        refined_masks = [
            F.lit(_refine_mask(mask, max_distance + 1)).cast("array<bigint>")
            for mask in masks
        ]
        lookup = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"), F.array(*refined_masks)
        )
        entries = entries.select(
            "fingerprint", F.explode(lookup[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = entries.groupBy("mask", "pattern").count()
        oversized = store(
            sizes.filter(F.col("count") > shard_size),
            masks=F.collect_set("mask"),
            n_open=F.sum("count"),
        )
        finished.append(
            balanced_join(entries, oversized, ["mask", "pattern"], "left_anti")
        )
        entries = balanced_join(entries, oversized, ["mask", "pattern"], "left_semi")
        n_entries += n_pending * (max_distance + 1)
        masks, n_pending = list(oversized.metrics["masks"]), oversized.metrics["n_open"]
    n_tasks = max(
        get_shuffle_partitions(entries.sparkSession), n_entries // (64 * shard_size)
    )
    shard = F.pmod(
        F.xxhash64("mask", "pattern"), F.lit(max(n_tasks, n_entries // shard_size))
    ).cast("int")
    sharded = reduce(DataFrame.union, finished).select(
        shard.alias("shard"), "fingerprint"
    )
    return sharded.repartitionById(n_tasks, "shard")


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest in its connected component, rather than emitting every matching pair."""
    codes = np.unique(shard["fingerprint"].to_numpy())
    index = GrayIndex(codes.view(np.uint64))
    roots = np.arange(len(codes))
    for start in range(0, len(codes), _QUERY_BATCH_SIZE):
        queries, matches = index.search(
            codes[start : start + _QUERY_BATCH_SIZE].view(np.uint64), max_distance
        )
        roots = local_connected_components(
            len(codes), roots[start + queries], roots[matches]
        )[roots]
    is_linked = roots != np.arange(len(codes))
    return pa.table({"fingerprint": codes[is_linked], "near": codes[roots[is_linked]]})


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, fingerprint, component_id, identity)`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all of its ids are null. Texts with no words
    have fingerprint 0, which is matched like any other. Duplicate rows share a component.

    The search is exact. Fingerprints are deduplicated, then partitioned into shards of about ``shard_size``, and each
    shard is searched with a ``GrayIndex``.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, max_distance, shard_size
    ).drop("group")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the ``find_near_duplicates`` result with an extra ``group`` column.

    ``group`` is null for singletons and distinguishes components whose ids are all null.
    """
    if not 0 <= max_distance < shard_size.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of shard_size"
        )
    fingerprints = materialize(
        select_id_and_text(documents).select(
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            identity_key().alias("identity"),
        )
    )
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    shards = _shard_fingerprints(distinct, max_distance, shard_size).groupBy("shard")
    edges = shards.applyInArrow(
        lambda shard: _link_shard(shard, max_distance),
        "fingerprint bigint, near bigint",
    )

    clustered = distinct.frame.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    members = balanced_join(clustered, groups.filter(F.col("size") > 1), "component")
    members = members.select(
        "fingerprint", "component_id", F.col("component").alias("group")
    )
    return balanced_join(fingerprints, members, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "identity",
        "group",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component.

    The row with the smallest id is kept, with nulls sorted last. See ``deduplicate_groups`` for tie-breaking.
    """
    members = _assign_duplicate_groups(
        documents, shingle_words, max_distance, SHARD_SIZE
    ).dropna(subset="group")
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return deduplicate_groups(
        documents, members.select("identity", "group", is_representative.alias("kept"))
    )
