"""Joins for skewed data, where one join key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from uncrate.scratch import MaterializedTable, store

BROADCAST_BYTES_CONF = "spark.uncrate.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# Keys with at least this fraction of the rows are salted, so there are at most 500 of them.
_HOT_KEY_FRACTION = 0.002
_MAX_SALTS = 2048
# Maximum Bloom filter size in 64-bit words, enough for about ten million keys. It is broadcast regardless of the threshold.
_MAX_FILTER_WORDS = 1 << 20
PAIRS_PER_TASK = 10_000_000


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the measured size of ``table`` is within ``spark.uncrate.broadcastBytes``."""
    threshold = table.frame.sparkSession.conf.get(
        BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
    )
    return table.n_bytes <= int(threshold)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def row_salt(rows: DataFrame, n_salts: Column | int) -> Column:
    """Return a salt in ``[0, n_salts)`` that is deterministic across task retries.

    Hashing the row's content distributes a key confined to one partition; hashing the partition ID distributes duplicates.
    """
    quoted_cols = (
        "`" + field.name.replace("`", "``") + "`"
        for field in rows.schema
        if _is_hashable(field.dataType)
    )
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *quoted_cols), F.lit(n_salts)
    ).cast("int")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their types in ``rows``, so both sides agree even if their key types differ."""
    schema = rows.schema.toNullable()
    return F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))


def balanced_join(
    rows: DataFrame,
    other: DataFrame | MaterializedTable,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to ``other``. Supports inner, left, left_semi and left_anti.

    ``other`` is materialized and measured first. If it is small, it is broadcast and ``rows`` is not shuffled.
    Otherwise one scan of ``rows`` finds the hot keys; their rows are salted across many tasks,
    and only the matching rows of ``other`` are replicated for each salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    table = other if isinstance(other, MaterializedTable) else store(other)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.frame), keys, how)

    key_hash = _key_hash(rows, keys)
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    n_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    salted = rows.withColumn(
        "_salt", F.when(is_hot, row_salt(rows, n_salts)).otherwise(0)
    )
    replicated = table.frame.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, other: MaterializedTable, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, using a broadcast Bloom filter of ``other``."""
    key_hash = _key_hash(rows, [on])
    word_index = F.pmod(
        F.shiftright(key_hash, 24), F.lit(min(other.n_rows + 1, _MAX_FILTER_WORDS))
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = F.broadcast(
        other.frame.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(bloom_filter, may_match, "left_semi"), rows.join(
        bloom_filter, may_match, "left_anti"
    )


def bloom_filtered_join(
    rows: DataFrame, other: MaterializedTable, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left_semi or left_anti ``balanced_join`` that avoids shuffling nearly all unmatched ``rows``.

    Use it when ``rows`` is large and mostly unmatched. If ``other`` is too large to broadcast, a Bloom filter of its
    keys is broadcast instead.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if fits_broadcast(other):
        return balanced_join(rows, other, on, how)
    candidates, unmatched = split_by_bloom_filter(rows, other, on)
    joined = balanced_join(candidates, other, on, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Run an inner join whose output may be far larger than its input, with hot keys on either or both sides.

    Output pairs are counted per key first. A key with too many for one task is partitioned into a grid: each left row is
    replicated across one grid row and each right row across one grid column, so every pair is joined in exactly one cell.
    """
    key_counts = (
        left.groupBy(on)
        .count()
        .toDF(on, "n_left")
        .join(right.groupBy(on).count().toDF(on, "n_right"), on)
    )
    n_pairs = F.col("n_left").cast("double") * F.col("n_right")
    n_cells = F.ceil(4 * n_pairs / pairs_per_task)
    key_bytes = F.octet_length(F.col(on).cast("string")) + 40
    key_counts = store(
        key_counts,
        n_pairs=F.sum(n_pairs),
        grid_bytes=F.sum(F.when(n_cells > 1, key_bytes)),
    )
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_tasks, int((key_counts.metrics["n_pairs"] or 0) / pairs_per_task))
    if not key_counts.metrics["grid_bytes"]:
        return left.repartition(n_tasks, on).join(right, on)

    height = F.least(
        F.ceil(F.sqrt(n_cells * F.col("n_left") / F.col("n_right"))), "n_left", n_cells
    )
    cell_keys = [on, "_height", "_width"]
    grid_shapes = key_counts.frame.filter(n_cells > 1).select(
        on, height.cast("int"), F.ceil(n_cells / height).cast("int")
    )
    grids = replace(
        key_counts,
        frame=grid_shapes.toDF(*cell_keys),
        n_bytes=key_counts.metrics["grid_bytes"],
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        replica_index = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
            replica_col
        )
        with_grid = balanced_join(df, grids, on, "left").fillna(
            1, [salt_col, replica_col]
        )
        return with_grid.select(
            *df.columns, row_salt(df, F.col(salt_col)).alias(salt_col), replica_index
        ).repartition(n_tasks, *cell_keys)

    return (
        salt_and_replicate(left, "_height", "_width")
        .join(salt_and_replicate(right, "_width", "_height"), cell_keys)
        .drop("_height", "_width")
    )
