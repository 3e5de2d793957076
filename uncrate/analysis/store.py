"""Queries over a file store listing with the schema ``(path, modification_time, length)``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate.functions.paths import (
    ARCHIVE_PATTERN,
    MEMBER_SEPARATOR,
    get_archive_path,
    get_ancestor_folders,
    has_suffix,
    name_matches,
)
from uncrate.operators.ordering import with_group_position
from uncrate.operators.skew import balanced_join
from uncrate.sources.dicom import LOADABLE_SUFFIXES
from uncrate.sources.files import is_selected, select_files


class FileSearch(NamedTuple):
    """A file name pattern and whether to search recursively."""

    pattern: str
    recursive: bool = True


def find_files(listing: DataFrame, searches: Mapping[str, FileSearch]) -> DataFrame:
    """Run several named searches over one listing, numbering each search's matches in path order."""
    matched = F.array_compact(
        F.array(
            *(F.when(is_selected(*search), name) for name, search in searches.items())
        )
    )
    return with_group_position(
        listing.select(F.explode(matched).alias("search"), "path", "length"),
        ["search"],
        ["path"],
    )


def summarize_folders(listing: DataFrame) -> DataFrame:
    """Compute recursive file, archive and byte totals per folder, including hidden and empty files."""
    files = listing.select(
        "*", name_matches(F.col("path"), ARCHIVE_PATTERN).alias("is_archive")
    )
    exploded = files.select(
        "*", F.posexplode(get_ancestor_folders(F.col("path"))).alias("depth", "folder")
    )
    return (
        exploded.filter((F.col("depth") == 0) | (F.col("folder") != ""))
        .groupBy("folder", "depth")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("is_archive").alias("n_archives"),
            F.sum("length").alias("total_bytes"),
            F.max("modification_time").alias("last_modified"),
        )
    )


def compute_size_skew(listing: DataFrame) -> DataFrame:
    """Compute archive size skew per top-level folder, as the maximum size divided by the exact median.

    Spark's built-in exact median collects a whole group in one task, so the middle rows are found by position instead.
    """
    path = F.col("path")
    top_folder = F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(
        ""
    )
    archives = select_files(listing).select(
        top_folder.alias("top_folder"), "path", "length"
    )
    totals = archives.groupBy("top_folder").agg(
        F.count("*").alias("n_archives"),
        F.sum("length").alias("total_bytes"),
        F.max("length").alias("max_bytes"),
        F.min(F.struct(-F.col("length"), "path"))["path"].alias("largest_archive"),
    )
    ranked = balanced_join(
        with_group_position(archives.drop("path"), ["top_folder"], ["length"]),
        totals,
        "top_folder",
    )
    median_rows = ranked.filter(
        (2 * F.col("position") - F.col("n_archives")).between(0, 2)
    )
    return (
        median_rows.groupBy(*totals.columns)
        .agg(F.avg("length").alias("median_bytes"))
        .select(
            "top_folder",
            "n_archives",
            "total_bytes",
            "median_bytes",
            "max_bytes",
            "largest_archive",
            (F.col("max_bytes") / F.col("median_bytes")).alias("skew"),
        )
    )


def reconcile(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each archive's ``state`` as ``not_loaded``, ``gone`` (from the store), ``stale`` or ``current``."""
    listed = select_files(listing).select(
        F.col("path").alias("zipfile"), "modification_time"
    )
    loaded = (
        catalog.filter(F.col("path").contains(MEMBER_SEPARATOR))
        .groupBy(get_archive_path(F.col("path")).alias("zipfile"))
        .agg(
            F.max("ingested_at").alias("last_ingested"),
            F.count_distinct("path").alias("n_paths"),
        )
    )
    state = (
        F.when(F.col("n_paths").isNull(), "not_loaded")
        .when(F.col("modification_time").isNull(), "gone")
        .when(F.col("modification_time") > F.col("last_ingested"), "stale")
        .otherwise("current")
    )
    return listed.join(loaded, "zipfile", "full").select(
        "zipfile",
        state.alias("state"),
        "modification_time",
        "last_ingested",
        F.zeroifnull("n_paths").alias("n_paths"),
    )


def check_load_paths(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each requested path, and each file and folder in the listing, as a DICOM scan would.

    The ``outcome`` is ``folder``, ``file``, ``bad_extension`` or ``not_found``; a scan rejects the last two.
    """
    folders = listing.select(
        F.explode(get_ancestor_folders(F.col("path"))).alias("request")
    ).filter(F.col("request") != "")
    tagged_paths = (
        folders.withColumn("seen_as", F.lit("folder"))
        .union(listing.select("path", F.lit("file")))
        .union(requests.select("*", F.lit("request")))
    )
    outcome = (
        F.when(F.bool_or(F.col("seen_as") == "folder"), "folder")
        .when(~F.bool_or(F.col("seen_as") == "file"), "not_found")
        .when(has_suffix(F.col("request"), *LOADABLE_SUFFIXES), "file")
        .otherwise("bad_extension")
    )
    return tagged_paths.groupBy("request").agg(outcome.alias("outcome"))
