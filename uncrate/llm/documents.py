"""Shared helpers for operators that process document DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uncrate.operators.skew import balanced_join
from uncrate.scratch import MaterializedTable, materialize, store

Model = TypeVar("Model")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with intermediate columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def identity_key() -> Column:
    """Build a compact row key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def nest_with_identity(documents: DataFrame) -> DataFrame:
    """Return each document's ``identity`` key, with its columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(
        identity_key().alias("identity"), F.struct("*").alias("row")
    )


def without(
    documents: DataFrame, excluded_keys: DataFrame | MaterializedTable
) -> DataFrame:
    """Anti-join the documents against ``excluded_keys`` on ``identity``, preserving all columns."""
    return balanced_join(
        nest_with_identity(documents), excluded_keys, "identity", "left_anti"
    ).select("row.*")


def deduplicate_groups(documents: DataFrame, group_members: DataFrame) -> DataFrame:
    """Drop all but one row of each duplicate group, preserving all columns.

    ``group_members`` holds ``(identity, group, kept)`` for each row that has a duplicate. If several rows in a group
    are marked ``kept`` because their IDs are equal, the row with the smallest text hash is retained. Any remaining
    tie is broken arbitrarily.
    """
    group_members = materialize(group_members)
    retained_documents = without(
        documents, group_members.filter(~F.col("kept")).select("identity")
    )
    kept_members = group_members.filter("kept")
    representatives = kept_members.groupBy("group").agg(
        F.min("identity").alias("identity"), F.count("*").alias("n_rows")
    )
    tied_groups = store(representatives.filter(F.col("n_rows") > 1))
    if not tied_groups.n_rows:
        return retained_documents
    tied_keys = (
        balanced_join(kept_members, tied_groups, "group", "left_semi")
        .select("identity")
        .distinct()
    )
    resolved_ties = balanced_join(
        nest_with_identity(documents), tied_groups, "identity", "left_semi"
    ).dropDuplicates(["identity"])
    return without(retained_documents, tied_keys).union(resolved_ties.select("row.*"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast an object of bounded size and return a function that tasks call to load it.

    Its classes are serialized with it, so executors do not need this package installed.
    """
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast_var.value)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return ``(label, text)`` for a reproducible stratified random sample of the documents labelled 0 or 1.

    ``labels`` holds ``(doc_id, label)``. Each label is limited to half of ``max_examples`` rows and half of
    ``max_bytes`` of text, so the majority class cannot displace the minority class. Texts are never truncated; any
    text larger than a tenth of its label's byte budget is excluded. Null IDs, other labels and documents with
    conflicting labels are ignored, and duplicate rows count once.
    """
    binary_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("int")
    ).filter(F.col("label").isin(0, 1))
    consistent_labels = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = consistent_labels.filter(
        F.col("label") == F.col("highest")
    ).select("doc_id", "label")
    texts = select_id_and_text(documents).withColumn("identity", identity_key())
    text_sizes = texts.select(
        "doc_id", "identity", F.octet_length("text").alias("n_bytes")
    )
    candidates = (
        text_sizes.filter(F.col("n_bytes") <= max_bytes // 20)
        .distinct()
        .join(consistent_labels, "doc_id")
    )
    sample_order = [F.xxhash64("identity"), "identity"]
    negatives, positives = (
        candidates.filter(F.col("label") == label)
        .orderBy(*sample_order)
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy(*sample_order)
    )
    sampled_keys = (
        negatives.union(positives)
        .withColumn("fits", cumulative_bytes <= max_bytes // 2)
        .filter("fits")
    )
    sample = texts.join(
        F.broadcast(sampled_keys.select("identity", "label")), "identity"
    )
    return sample.dropDuplicates(["identity"]).select("label", "text")
