"""Exact deduplication using a 128-bit content hash, verified by byte comparison. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.text import ascii_lower
from uncrate.llm.documents import identity_key, select_id_and_text, deduplicate_groups
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize, store

KeepStrategy = Literal["smallest", "largest"]
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def _md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    ignore_case: bool = False,
    content_hash: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Group identical texts and return ``(doc_id, keep_id, group_size, kept, text_sha256, identity)`` for every row.

    Each group keeps its smallest or largest ``doc_id``, according to ``keep``. ``ignore_case`` lowercases A-Z before
    comparing texts and computing ``text_sha256``. Null and empty texts form one group. A null ID is kept only if all
    IDs in its group are null. Identical rows each count towards ``group_size`` and share the same ``kept`` value.

    Rows are first grouped by hash alone, and only texts with a duplicate hash are compared. Both steps use partial
    aggregation, which reduces a skewed group to one row per task before the shuffle.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def add_hashes(df: DataFrame) -> DataFrame:
        normalized = (
            with_column_evaluated_once(df, "text", ascii_lower(F.col("text")))
            if ignore_case
            else df
        )
        return normalized.withColumns(
            {"digest": content_hash(F.col("text")), "text_sha256": F.sha2("text", 256)}
        )

    texts = select_id_and_text(documents).withColumn("identity", identity_key())
    digests = materialize(add_hashes(texts).drop("text"))
    duplicate_digests = (
        digests.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    candidate_keys = balanced_join(
        digests, duplicate_digests, "digest", "left_semi"
    ).select("identity")
    candidates = add_hashes(
        balanced_join(texts, candidate_keys, "identity", "left_semi")
    )
    groups = materialize(
        candidates.groupBy("digest", "text").agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("n_rows"),
        )
    )

    # Join rows to their groups on the digest. For hash collisions, add the full text to the join key.
    collisions = store(
        groups.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    non_colliding_rows = balanced_join(digests, collisions, "digest", "left_anti")
    group_assignments = balanced_join(
        non_colliding_rows, groups.drop("text"), "digest", "left"
    )
    if collisions.n_rows:
        colliding_rows = balanced_join(candidates, collisions, "digest", "left_semi")
        group_assignments = group_assignments.unionByName(
            balanced_join(colliding_rows, groups, ["digest", "text"]).drop("text")
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return group_assignments.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest", ignore_case: bool = False
) -> DataFrame:
    """Keep exactly one full row per ``find_exact_duplicates`` group. See ``deduplicate_groups`` for tie-breaking."""
    group_members = find_exact_duplicates(documents, keep, ignore_case).filter(
        F.col("group_size") > 1
    )
    return deduplicate_groups(
        documents,
        group_members.select("identity", F.col("text_sha256").alias("group"), "kept"),
    )
