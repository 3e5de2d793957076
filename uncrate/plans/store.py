"""Queries on the file listings ``store_listing`` and ``imaging_files``; file content is never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.analysis import store
from uncrate.functions.paths import get_archive_path
from uncrate.plans.data import catalog, image_files, load


def drop_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives in ``imaging_files`` without the ``content`` column, which is pruned from the scan."""
    return image_files(spark, data_dir).drop("content")


def archive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archives in ``imaging_files``."""
    return image_files(spark, data_dir).agg(F.count("*").alias("archives"))


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file, archive and byte totals for every directory in the store."""
    return store.summarize_folders(load(spark, data_dir, "store_listing"))


def archive_size_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the maximum and median archive sizes in each top-level directory of the store."""
    return store.compute_size_skew(load(spark, data_dir, "store_listing"))


def listing_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify archives that were never ingested, were modified after ingestion, or are missing from the store."""
    return store.reconcile(
        load(spark, data_dir, "store_listing"), catalog(spark, data_dir)
    )


def scan_path_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which paths in ``imaging_files`` and which archives in the catalog are valid scan inputs."""
    loaded_archives = catalog(spark, data_dir).select(get_archive_path(F.col("path")))
    return store.check_load_paths(
        load(spark, data_dir, "imaging_files"), loaded_archives
    )
