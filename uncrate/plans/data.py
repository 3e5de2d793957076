"""Schemas and loaders for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from uncrate.filesystem import escape_glob
from uncrate.functions.paths import ARCHIVE_PATTERN, archive_buckets
from uncrate.scratch import scratch_table
from uncrate.sinks.tables import Layout, replace_table
from uncrate.sources.dicom import HEADER_SCHEMA, ScanOptions
from uncrate.sources.dictionary import StandardDictionary, load_dictionary
from uncrate.sources.files import select_files
from uncrate.sources.synthetic import TRANSACTION_SCHEMA

_LISTING = "path string, modification_time timestamp_ntz, length bigint"

SCHEMAS = {
    # Download directories, one row per file: archives and standalone images, and zipped text exports.
    "imaging_files": f"{_LISTING}, content binary",
    "text_archives": f"{_LISTING}, content binary",
    # Archives from scanners in many countries, with large and multi-frame images.
    "scanner_files": f"{_LISTING}, content binary",
    # Delivered versions of image archives.
    "archive_deliveries": (
        "delivery_id bigint, path string, modification_time timestamp_ntz, received_at timestamp_ntz, content binary"
    ),
    # The header table written by previous ingestion runs, and a file listing of their source store.
    "image_catalog": f"{HEADER_SCHEMA}, collection string, ingested_at timestamp_ntz",
    "store_listing": _LISTING,
    "card_transactions": TRANSACTION_SCHEMA,
    # The loader's tag dictionary, and a larger subset of the DICOM standard.
    "tag_dictionary": "tag string, vr string, tag_name string",
    "standard_tags": "tag string, vr string",
}

LAST_TRANSACTION_DATE = dt.date(2025, 1, 1)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the header table ``image_catalog``."""
    return load(spark, data_dir, "image_catalog")


def image_files(
    spark: SparkSession, data_dir: str, pattern: str = ARCHIVE_PATTERN
) -> DataFrame:
    """Load the non-hidden files in ``imaging_files`` that match ``pattern``."""
    return select_files(load(spark, data_dir, "imaging_files"), pattern)


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-hidden archives in ``text_archives``."""
    return select_files(load(spark, data_dir, "text_archives"))


def tolerant_scan(spark: SparkSession, data_dir: str, **options) -> ScanOptions:
    """Build scan options that skip corrupt data and resolve implicit VRs using the ``tag_dictionary`` table."""
    return ScanOptions(
        strict=False,
        dictionary=load_dictionary(load(spark, data_dir, "tag_dictionary")),
        **options,
    )


def standard_scan(spark: SparkSession, data_dir: str) -> ScanOptions:
    """Build scan options that skip corrupt data and resolve implicit VRs using both tag tables and the DICOM rules."""
    loader_tags, standard_tags = (
        load_dictionary(load(spark, data_dir, name))
        for name in ("tag_dictionary", "standard_tags")
    )
    return ScanOptions(
        strict=False, dictionary=StandardDictionary(loader_tags | standard_tags)
    )


def create_scratch_copy(df: DataFrame, prefix: str, layout: Layout = Layout()) -> str:
    """Copy ``df`` to a scratch table and return its name, for jobs that update a table in place."""
    table = scratch_table(df.sparkSession, prefix)
    replace_table(
        df.withColumns(archive_buckets(layout.partition_by or ())), table, layout=layout
    )
    return table
