"""Partition documents into blocks of a few megabytes and find the fingerprints shared by multiple documents.

The substring operators produce tens of millions of fingerprints per gigabyte, and most occur only once. Stored as rows,
they would be many times larger than the corpus. Instead, each block pre-aggregates its fingerprints, shuffles them to
buckets as packed arrays, and receives results only for the shared ones. The texts are compressed and shuffled into
blocks just once, and Spark reuses that shuffle for every pass over them within a job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate.llm.arrays import mark_run_starts
from uncrate.llm.documents import get_shuffle_partitions, text_or_empty
from uncrate.llm.texts import Texts, map_texts

BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max

_BLOCKS_PER_TASK = 32
_CODEC = "zstd"
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("n_documents", "<i8"), ("label", "<i8")])
_PACKED_COUNTS_SCHEMA = "block int, bucket int, tallies binary"


@dataclass(frozen=True)
class Block:
    """The documents in one block, in the same order on every pass. Null ids sort last in ``ranks``."""

    number: int
    doc_ids: pa.ChunkedArray
    ranks: np.ndarray
    texts: Texts
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        decompress = partial(pa.Codec(_CODEC).decompress, asbytes=True)
        texts = pa.array(
            map(decompress, rows["packed"].to_pylist(), rows["n_bytes"].to_pylist()),
            pa.large_binary(),
        )
        rows = rows.drop_columns("packed").append_column("text", texts)
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ranks = rows["doc_id"].fill_null(NO_ID).to_numpy()
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"],
            ranks,
            Texts.of(rows["text"]),
            rows,
        )


@dataclass(frozen=True)
class Occurrences:
    """Fingerprint occurrences in a block, each with a 64-bit key, a row index and a caller-defined label."""

    keys: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def _compress_texts(slices: Iterator[Texts]) -> Iterator[pa.Array]:
    """Compress each text individually, which is still far more compact than the default shuffle compression."""
    codec = pa.Codec(_CODEC)
    for texts in slices:
        yield pa.array(
            [codec.compress(text, asbytes=True) for text in texts], pa.binary()
        )


def _pack_counts(
    counts: np.ndarray, blocks: np.ndarray, buckets: np.ndarray
) -> pa.Table:
    """Serialize counts into one row per (block, bucket) run, split into byte planes for better compression."""
    run_starts = np.flatnonzero(mark_run_starts(blocks, buckets))
    planes = counts.view(np.uint8).reshape(-1, _KEY_COUNT_DTYPE.itemsize).T
    packed = [
        planes[:, start:stop].tobytes()
        for start, stop in pairwise([*run_starts, len(counts)])
    ]
    return pa.table(
        {
            "block": pa.array(blocks[run_starts], pa.int32()),
            "bucket": pa.array(buckets[run_starts], pa.int32()),
            "tallies": pa.array(packed, pa.binary()),
        }
    )


def _unpack_counts(
    parcels: pa.Table, source_column: str
) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(parcels["tallies"])
    planes = [
        np.frombuffer(payload, np.uint8).reshape(_KEY_COUNT_DTYPE.itemsize, -1)
        for payload in (b"", *packed)
    ]
    counts = np.ascontiguousarray(np.hstack(planes).T).view(_KEY_COUNT_DTYPE).ravel()
    return counts, np.repeat(
        parcels[source_column].to_numpy(), packed.lengths // _KEY_COUNT_DTYPE.itemsize
    )


def _get_bucket_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Combine each key's bucket id (high bits) with the low 32 bits that are sent to that bucket.

    Bucket size does not grow with the corpus, so 32 bits are always enough.
    """
    return (keys >> 32) % np.uint64(n_buckets) << 32 | keys & 0xFFFFFFFF


def _count_block_keys(
    block_id: int, occurrences: Occurrences, n_buckets: int
) -> pa.Table:
    bucket_keys, key_indices = np.unique(
        _get_bucket_keys(occurrences.keys, n_buckets), return_inverse=True
    )
    key_row_pairs = np.sort(key_indices << 32 | occurrences.rows)
    labels = np.full(len(bucket_keys), NO_ID)
    np.minimum.at(labels, key_indices, occurrences.labels)
    counts = np.empty(len(bucket_keys), _KEY_COUNT_DTYPE)
    counts["key"], counts["label"] = bucket_keys, labels
    counts["n_documents"] = np.bincount(
        key_row_pairs[mark_run_starts(key_row_pairs)] >> 32
    )
    return _pack_counts(counts, np.full(len(counts), block_id), bucket_keys >> 32)


def _merge_bucket_counts(
    parcels: pa.Table, widen: Callable[[np.ndarray, np.ndarray], np.ndarray] | None
) -> pa.Table:
    counts, blocks = _unpack_counts(parcels, "block")
    if widen:
        counts["label"] = widen(blocks, counts["label"])
    keys, key_indices = np.unique(counts["key"], return_inverse=True)
    labels = np.full(len(keys), NO_ID)
    np.minimum.at(labels, key_indices, counts["label"].copy())
    n_documents = np.bincount(key_indices, counts["n_documents"])[key_indices]
    shared = np.flatnonzero(n_documents > 1)
    totals = counts[shared]
    totals["n_documents"], totals["label"] = (
        n_documents[shared],
        labels[key_indices[shared]],
    )
    return _pack_counts(
        totals, blocks[shared], np.full(len(shared), parcels["bucket"][0].as_py())
    )


def _look_up_counts(
    keys: np.ndarray, parcels: pa.Table, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    totals, buckets = _unpack_counts(parcels.sort_by("bucket"), "bucket")
    shared_keys = np.append(
        buckets.astype(np.uint64) << 32 | totals["key"], np.uint64(NO_ID)
    )
    lookup_keys = _get_bucket_keys(keys, n_buckets)
    key_indices = np.searchsorted(shared_keys, lookup_keys)
    key_indices[shared_keys[key_indices] != lookup_keys] = len(totals)
    return (
        np.append(totals["n_documents"], 1)[key_indices],
        np.append(totals["label"], NO_ID)[key_indices],
    )


class Blocks:
    """Documents and their ``extra_columns``, hash-partitioned into ``count`` blocks based on their total size."""

    def __init__(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        extra_columns: Sequence[str] = (),
    ):
        texts = documents.select(
            F.col("doc_id").cast("bigint"),
            text_or_empty().alias("text"),
            *extra_columns,
        )
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        self.n_tasks = max(
            get_shuffle_partitions(texts.sparkSession),
            n_bytes // (block_bytes * _BLOCKS_PER_TASK),
        )
        self.count = self.n_tasks * (n_bytes // (block_bytes * self.n_tasks) + 1)
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        packed = {
            "packed": map_texts(F.col("text"), "binary", _compress_texts),
            "n_bytes": F.octet_length("text"),
        }
        self._dealt = (
            texts.withColumns({"block": block, **packed})
            .drop("text")
            .repartitionById(self.n_tasks, "block")
        )

    def regroup(
        self, df: DataFrame, by: str, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each group of ``df``. Group ids are below ``count`` and spread evenly across partitions."""
        return (
            df.repartitionById(self.n_tasks, by)
            .groupBy(by)
            .applyInArrow(lambda group: func(group), schema)
        )

    def revisit(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` on ``block``, and apply ``func`` to each block and its matching rows."""
        cogrouped = self._dealt.groupBy("block").cogroup(
            df.repartitionById(self.n_tasks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda documents, rows: func(Block.of(documents), rows), schema
        )

    def with_shared(
        self,
        fingerprint: Callable[[Block], Occurrences],
        func: Callable[[Block, Occurrences, np.ndarray, np.ndarray], pa.Table],
        schema: str,
        widen: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Call ``func`` with each block, its fingerprints, and two corpus-wide aggregates per fingerprint.

        The aggregates are the key's document count and, if that exceeds one, its minimum label. Equal keys always get
        the same results. About one key in ten thousand collides with another, so ``func`` must verify matches.
        Small labels are cheaper to shuffle; ``widen`` converts block ids and these labels into the labels to compare.
        """
        n_buckets = self.count

        def count_keys(documents: pa.Table) -> pa.Table:
            block = Block.of(documents)
            return _count_block_keys(block.number, fingerprint(block), n_buckets)

        def apply_with_counts(block: Block, parcels: pa.Table) -> pa.Table:
            occurrences = fingerprint(block)
            return func(
                block,
                occurrences,
                *_look_up_counts(occurrences.keys, parcels, n_buckets),
            )

        block_counts = self._dealt.groupBy("block").applyInArrow(
            count_keys, _PACKED_COUNTS_SCHEMA
        )
        totals = self.regroup(
            block_counts,
            "bucket",
            partial(_merge_bucket_counts, widen=widen),
            _PACKED_COUNTS_SCHEMA,
        )
        return self.revisit(totals, apply_with_counts, schema)
