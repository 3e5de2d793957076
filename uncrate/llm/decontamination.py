"""Detect documents that contain benchmark passages, to keep test data from leaking into the training set."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.llm.arrays import (
    make_list_array,
    merge_spans,
    offsets_of,
    get_list_indices,
    expand_counts,
    make_struct_array,
)
from uncrate.llm.documents import nest_with_identity, broadcast_model, text_or_empty
from uncrate.llm.texts import NOT_ALPHANUMERIC, Texts, extract_spans, map_texts
from uncrate.llm.wu_manber import PatternSet
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 8 << 20


class _WindowIndex:
    """Searchable inverted index from distinct word windows (n-grams) to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Texts.of(items["text"]).words(NOT_ALPHANUMERIC).joined()
        widths = np.minimum(words.counts, window_words)
        item_indices, window_positions = expand_counts(
            np.where(widths > 0, words.counts - widths + 1, 0)
        )
        first_words = words.offsets[item_indices] + window_positions
        # Include the surrounding spaces in each pattern so that only whole words match.
        starts = words.starts[first_words] - 1
        ends = words.ends[first_words + widths[item_indices] - 1] + 1
        pattern_ids = (
            extract_spans(words.data, starts, ends)
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, unique_indices, counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        self.patterns = PatternSet(
            words.data, starts[unique_indices], ends[unique_indices]
        )
        self.widths = widths[item_indices[unique_indices]]
        self.item_offsets = offsets_of(counts)
        self.items = item_indices[np.argsort(pattern_ids)]
        self.item_ids = items["item_id"].combine_chunks()

    def search(self, texts: Texts) -> pa.StructArray:
        words = texts.words(NOT_ALPHANUMERIC).joined()
        positions, pattern_ids = self.patterns.find(words.data)
        starts = np.searchsorted(words.starts, positions)
        ends = starts + self.widths[pattern_ids]
        rows = get_list_indices(starts, words.offsets)
        is_within_text = ends <= words.offsets[rows + 1]
        starts, ends = merge_spans(starts[is_within_text], ends[is_within_text])
        span_indices, local_offsets = expand_counts(ends - starts)
        hits = starts[span_indices] + local_offsets
        hit_words = make_list_array(
            np.searchsorted(hits, words.offsets),
            hits - words.offsets[get_list_indices(hits, words.offsets)],
        )

        rows, pattern_ids = np.unique(
            [rows[is_within_text], pattern_ids[is_within_text]], axis=1
        )
        match_indices, local_offsets = expand_counts(
            np.diff(self.item_offsets)[pattern_ids]
        )
        rows, item_indices = np.unique(
            [
                rows[match_indices],
                self.items[
                    self.item_offsets[pattern_ids[match_indices]] + local_offsets
                ],
            ],
            axis=1,
        )
        item_ids = make_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            self.item_ids.take(item_indices),
        )
        return make_struct_array(
            n_words=words.counts, hit_words=hit_words, item_ids=item_ids
        )


def _search_benchmark_windows(items: DataFrame, window_words: int) -> Column:
    load_index = broadcast_model(
        items.sparkSession, _WindowIndex(items.toArrow(), window_words)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    result_type = f"n_words bigint, hit_words array<bigint>, item_ids array<{id_type}>"
    return map_texts(
        F.col("row.text"),
        result_type,
        lambda batches: map(load_index().search, batches),
    )


def _shard_benchmark(items: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the items so that each shard's measured size is within ``shard_bytes``, unless it has one item."""
    n_shards = 1
    n_bytes = F.sum(F.octet_length("text") + 8).alias("n_bytes")
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)).alias("shard")
        shard_sizes = items.groupBy(shard).agg(n_bytes, F.count("*").alias("n_items"))
        largest_shard_bytes = (
            shard_sizes.filter(F.col("n_items") > 1).agg(F.max("n_bytes")).first()[0]
            or 0
        )
        if largest_shard_bytes <= shard_bytes:
            shard_ids = (
                sorted(row.shard for row in shard_sizes.select("shard").collect())
                if n_shards > 1
                else [0]
            )
            return (items.filter(shard == shard_id) for shard_id in shard_ids)
        n_shards = -(-n_shards * largest_shard_bytes // shard_bytes)


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    first_shard, *remaining_shards = _shard_benchmark(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct(),
        shard_bytes,
    )

    def search_shard(shard: DataFrame) -> DataFrame:
        return (
            nest_with_identity(documents)
            .withColumn("found", _search_benchmark_windows(shard, window_words))
            .select("identity", "row", "found.*")
        )

    results = search_shard(first_shard)
    if remaining_shards:
        # Search each remaining shard in a separate job so that an executor holds only one shard at a time.
        shard_results = (
            materialize(search_shard(shard).drop("row", "n_words"))
            for shard in remaining_shards
        )
        grouped_hits = (
            reduce(DataFrame.union, shard_results)
            .filter(F.size("hit_words") > 0)
            .groupBy("identity")
        )
        hit_columns = ("hit_words", "item_ids")
        additional_hits = grouped_hits.agg(
            *(
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in hit_columns
            )
        )
        merged_columns = {
            name: F.array_union(name, F.coalesce(f"more_{name}", F.array()))
            for name in hit_columns
        }
        results = balanced_join(
            results, additional_hits, "identity", "left"
        ).withColumns(merged_columns)
    return results


def _is_contaminated(min_hit_percent: float) -> Column:
    n_hit_words = F.size("hit_words").cast("bigint")
    return (n_hit_words > 0) & (100 * n_hit_words >= min_hit_percent * F.col("n_words"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Check documents for n-gram overlap with a benchmark of ``(item_id, text)`` items.

    Returns ``(doc_id, n_words, hit_words, item_ids, contaminated)`` for every input row.

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``hit_words`` holds the
    zero-based positions of the words covered by any matched window, and ``item_ids`` holds the distinct IDs of the
    matched items; both are sorted. A document is contaminated if it has a match and at least ``min_hit_percent``
    percent of its words are covered. Items without words match nothing, duplicate items count once, and a null
    ``item_id`` is treated like any other ID.

    The benchmark is broadcast as Wu-Manber tables, so the corpus is searched without a shuffle.
    A benchmark larger than ``shard_bytes`` is searched in multiple passes, which does not change the result.
    """
    return _with_hits(
        documents.select("doc_id", "text"), benchmark, window_words, shard_bytes
    ).select(
        "row.doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    results = _with_hits(documents, benchmark, window_words, shard_bytes)
    return results.filter(~_is_contaminated(min_hit_percent)).select("row.*")
