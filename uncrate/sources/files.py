"""File tables: one row per file, with ``path``, ``modification_time``, ``length`` and ``uri`` or ``content``.

``list_files`` and ``watch_files`` build one from a directory tree without reading file content. ``select_files``
applies the same filters to an existing table of files. Every scan accepts either kind.
"""

from __future__ import annotations

import posixpath
import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.filesystem import escape_glob, path_status, qualify_path
from uncrate.functions.paths import ARCHIVE_PATTERN, is_visible, name_matches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark file streams ignore files over a week older than the newest one unless maxFileAge is increased.
ANY_FILE_AGE = "3650000d"
# Maximum micro-batch size when processing a backlog, so a restart reprocesses at most one such batch.
BYTES_PER_BATCH = 64 << 30


def select_files(
    files: DataFrame, pattern: str = ARCHIVE_PATTERN, recursive: bool = True
) -> DataFrame:
    """Filter a file table to visible files whose name matches ``pattern``. Paths must be relative to its root."""
    return files.filter(is_selected(pattern, recursive))


def is_selected(pattern: str, recursive: bool = True) -> Column:
    """Return the filter predicate used by ``select_files``."""
    path = F.col("path")
    predicate = is_visible(path, F.col("length")) & name_matches(path, pattern)
    return predicate if recursive else predicate & ~path.contains("/")


def normalize_path(path: str) -> str:
    """Normalize ``./`` and repeated or trailing slashes without qualifying the path. URIs only lose trailing slashes."""
    return (
        path.rstrip("/") if re.match(r"[\w+.-]+:/", path) else posixpath.normpath(path)
    )


def _display_root(spark: SparkSession, path: str, base: str | None) -> str:
    if base is None:
        return normalize_path(path)
    path_uri, base_uri = (
        qualify_path(spark, location).rstrip("/") + "/" for location in (path, base)
    )
    if not path_uri.startswith(base_uri):
        raise ValueError(f"{path} does not lie beneath {base}")
    return path_uri[len(base_uri) : -1]


def _build_file_table(
    listing_df: DataFrame, root_uri: str, display_root: str
) -> DataFrame:
    relative_path = F.substr(F.col("path"), F.lit(len(root_uri.rstrip("/")) + 2))
    prefix = display_root.rstrip("/") + "/" if display_root else ""
    return listing_df.filter(is_visible(relative_path, F.col("length"))).select(
        F.concat(F.lit(prefix), relative_path).alias("path"),
        _utc_time(F.unix_millis("modificationTime")).alias("modification_time"),
        "length",
        F.col("path").alias("uri"),
    )


def _utc_time(epoch_millis: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", epoch_millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_now() -> Column:
    """Return the current UTC timestamp, captured at call time and comparable with ``modification_time``."""
    return _utc_time(F.lit(time.time_ns() // 1_000_000))


def list_files(
    spark: SparkSession,
    path: str,
    pattern: str = ARCHIVE_PATTERN,
    *,
    recursive: bool = True,
    base: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """List the visible files under a directory whose name matches ``pattern``, or the single file at ``path``.

    Output paths are relative to the ``base`` directory if given; otherwise they start with ``path`` as passed in.
    A missing path raises an error unless ``missing_ok`` is set, in which case the result is empty.
    """
    if not path:
        raise ValueError("The path to load is not set")
    status = path_status(spark, path)
    if status is None and not missing_ok:
        raise FileNotFoundError(f"Path does not exist: {path}")
    display_root = _display_root(spark, path, base)
    if status is None or not status.is_folder:
        uri, _, length, modified_millis = status or ("", False, 0, 0)
        return spark.range(0, 1 if status else 0, numPartitions=1).select(
            F.lit(display_root or posixpath.basename(uri)).alias("path"),
            _utc_time(F.lit(modified_millis)).alias("modification_time"),
            F.lit(length).cast("bigint").alias("length"),
            F.lit(uri).alias("uri"),
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # Spark sizes partitions as if file content will be read; a metadata-only listing needs far fewer tasks.
    listing_df = (
        reader.load(escape_glob(status.uri))
        .drop("content")
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    if not recursive:
        listing_df = listing_df.filter(
            F.locate("/", "path", len(status.uri.rstrip("/")) + 2) == 0
        )
    return _build_file_table(listing_df, status.uri, display_root)


def watch_files(
    spark: SparkSession,
    root: str,
    pattern: str = ARCHIVE_PATTERN,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the matching files under ``root``, with relative paths. Each file is emitted once, regardless of age.

    Files must appear atomically: upload them under a hidden or non-matching name, then rename them.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        maxFileAge=ANY_FILE_AGE,
        maxBytesPerTrigger=bytes_per_batch,
    )
    root_uri = qualify_path(spark, root)
    return _build_file_table(reader.load(escape_glob(root_uri)), root_uri, "")


def files_from_inventory(inventory_df: DataFrame, root: str) -> DataFrame:
    """Build a file table from a storage inventory ``(path, modification_time, length)`` with paths relative to ``root``.

    Spark holds file listings in driver memory. For tens of millions of files, scan the inventory instead.
    """
    root_uri = qualify_path(inventory_df.sparkSession, root).rstrip("/")
    return inventory_df.withColumn("uri", F.concat(F.lit(f"{root_uri}/"), "path"))


def largest_file(files: DataFrame) -> str | None:
    """Return the path of the largest file, breaking ties by ascending path, or None if there are no files."""
    row = files.orderBy(F.desc("length"), "path").select("path").first()
    return row and row["path"]
