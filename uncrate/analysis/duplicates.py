"""Detect duplicate images and archives using the ``hash`` and ``pixel_hash`` in their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis.series import instance_uid
from uncrate.functions import header
from uncrate.functions.paths import MEMBER_SEPARATOR, get_archive_path
from uncrate.operators.graph import connected_components
from uncrate.operators.similarity import find_similar_sets
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize


def _zipfile_column() -> Column:
    return get_archive_path(F.col("path")).alias("zipfile")


def _hash_columns() -> list[Column]:
    return [header.fingerprint(key).alias(key) for key in header.HASH_KEYS]


def _filter_multivalued_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the rows whose key has two or more distinct values.

    Nearly all keys have a single value, and filtering them out first is far cheaper than a distinct count per key.
    """
    df = materialize(df)
    multivalued_keys = (
        df.groupBy(key_col)
        .agg((F.min(value_col) != F.max(value_col)).alias("varies"))
        .filter("varies")
    )
    return balanced_join(df, multivalued_keys.select(key_col), key_col, "left_semi")


def find_pixel_duplicates(catalog: DataFrame) -> DataFrame:
    """Find pixel data stored under multiple paths, with distinct archive, file and patient counts."""
    images = header.filter_parsable(catalog).select(
        "path", *_hash_columns(), header.text(tags.PATIENT_ID).alias("patient_id")
    )
    return (
        _filter_multivalued_keys(
            images.dropna(subset="pixel_hash"), "pixel_hash", "path"
        )
        .groupBy("pixel_hash")
        .agg(
            F.count_distinct("path").alias("n_paths"),
            F.count_distinct(get_archive_path(F.col("path"))).alias("n_archives"),
            F.count_distinct("hash").alias("n_files"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.min("path").alias("first_path"),
        )
    )


def find_uid_conflicts(catalog: DataFrame) -> DataFrame:
    """Find instance UIDs shared by different files, and report whether the pixels or only the headers differ."""
    images = (
        header.filter_parsable(catalog)
        .select(instance_uid(), "path", *_hash_columns())
        .dropna(subset=["instance_uid", "hash"])
    )
    conflicts = (
        _filter_multivalued_keys(images, "instance_uid", "hash")
        .groupBy("instance_uid")
        .agg(
            F.count_distinct("hash").alias("n_files"),
            F.count_distinct("pixel_hash").alias("n_pictures"),
            F.count_distinct("path").alias("n_paths"),
        )
    )
    return conflicts.withColumn(
        "kind",
        F.when(F.col("n_pictures") > 1, "pixels_differ").otherwise("header_only"),
    )


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``kept_path``, the smallest path with the same hash, and ``is_copy`` to a table of ``(path, hash)``."""
    hash_counts = (
        files.dropna(subset="hash")
        .groupBy("hash")
        .agg(F.min("path").alias("first_path"), F.count("*").alias("n"))
    )
    joined = balanced_join(
        files, hash_counts.filter(F.col("n") > 1).drop("n"), "hash", "left"
    )
    canonical_path = F.coalesce("first_path", "path")
    return joined.select(
        "path",
        "hash",
        canonical_path.alias("kept_path"),
        (canonical_path != F.col("path")).alias("is_copy"),
    )


def find_similar_archives(catalog: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all archive pairs whose pixel hash sets have a Jaccard similarity of at least ``threshold``."""
    archived_images = header.filter_parsable(
        catalog.filter(F.col("path").contains(MEMBER_SEPARATOR))
    )
    pixel_hashes = archived_images.select(
        _zipfile_column(), header.fingerprint("pixel_hash").alias("pixel_hash")
    ).dropna()
    return find_similar_sets(pixel_hashes, threshold).toDF(
        "zipfile_a", "zipfile_b", "n_shared", "jaccard"
    )


def cluster_archives(catalog: DataFrame) -> DataFrame:
    """Cluster archives that share a file, directly or transitively; the smallest archive path is the cluster ID."""
    files = materialize(
        header.with_header(catalog).select(
            _zipfile_column(), header.fingerprint().alias("hash")
        )
    )
    # Linking each archive to the first one with the same file gives the same connected components as linking all pairs.
    archive_bounds = (
        files.dropna()
        .groupBy("hash")
        .agg(F.min("zipfile").alias("first"), F.max("zipfile").alias("last"))
    )
    shared_hashes = archive_bounds.filter(F.col("first") != F.col("last")).drop("last")
    edges = balanced_join(files, shared_hashes, "hash").select("zipfile", "first")

    components = connected_components(edges).toDF("zipfile", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    cluster_roots = cluster_sizes.withColumn("zipfile", F.col("cluster_id"))
    clustered_archives = balanced_join(
        components, cluster_sizes, "cluster_id"
    ).unionByName(cluster_roots)
    return (
        files.select("zipfile")
        .distinct()
        .join(clustered_archives, "zipfile", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "zipfile"))
        .fillna(1, "cluster_size")
    )
