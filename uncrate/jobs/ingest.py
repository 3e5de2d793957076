"""Load image headers, image frames and log events from archives into named tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from uncrate.analysis import holdings
from uncrate.analysis.archives import check_strict_scan
from uncrate.decode.damage import DamagedInput
from uncrate.functions.paths import archive_buckets
from uncrate.jobs import load_log
from uncrate.scratch import materialize, scratch_scope, store
from uncrate.session import run_concurrently
from uncrate.sinks.tables import (
    Layout,
    drop_table,
    read_table,
    replace_table,
    table_exists,
)
from uncrate.sources import frames, logs
from uncrate.sources.dicom import (
    ScanOptions,
    select_corrupt_items,
    list_image_files,
    scan_with_rowids,
    filter_valid_images,
)
from uncrate.sources.files import list_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: one row of totals, all archives ranked by image count, and a preview of the rows."""

    totals: DataFrame
    ranking: DataFrame
    preview: list[Row]


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """List the archives under ``root`` with modification time and size, and log the count. No content is read."""
    archives = list_files(spark, root, base=root).drop("uri")
    logger.info("%d archives lie beneath %s", archives.count(), root)
    return archives


def load_table(
    files: DataFrame,
    table: str,
    options: ScanOptions = ScanOptions(),
    layout: Layout = Layout(),
    collection: Column | str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the headers from ``files``, and update the load log for ``ingest_incrementally``.

    The table keeps its other columns and, unless overridden by ``layout``, its format and partitioning.
    ``collection`` is either a collection name for all rows or an expression over the archive path column, ``zipfile``.
    """
    spark = files.sparkSession
    existing_columns = (
        read_table(spark, table).columns if table_exists(spark, table) else []
    )
    derived = archive_buckets([*existing_columns, *(layout.partition_by or ())])
    if collection is not None:
        derived["collection"] = F.lit(collection)
    with scratch_scope(spark):
        headers = filter_valid_images(scan_with_rowids(files, options)).withColumns(
            derived
        )
        saved = replace_table(
            headers.select("rowid", "path", "meta", *derived),
            table,
            merge_schema=True,
            layout=layout,
        )
    load_log.record_loaded_files(files, table, afresh=True)
    return saved


def ingest_to_table(
    spark: SparkSession,
    root: str,
    table: str,
    options: ScanOptions = ScanOptions(),
    layout: Layout = Layout(),
) -> DataFrame:
    """Run ``load_table`` on all archives under ``root``."""
    return load_table(list_image_files(spark, root, base=root), table, options, layout)


def ingest_and_report(
    spark: SparkSession,
    root: str,
    table: str,
    options: ScanOptions = ScanOptions(),
    layout: Layout = Layout(),
) -> LoadReport:
    """Count the archives under ``root``, drop and rebuild ``table``, and return a load report."""
    archives = store(list_image_files(spark, root, base=root))
    drop_table(spark, load_log.get_log_table_name(table))
    drop_table(spark, table)
    saved = load_table(archives.frame, table, options, layout)

    ranking, preview = run_concurrently(
        spark, partial(holdings.rank_archives, saved), holdings.preview(saved).collect
    )
    top_archive = ranking.first()
    totals = holdings.summarize(saved).select(
        F.lit(archives.n_rows).cast("bigint").alias("archives"),
        "*",
        F.lit(top_archive and top_archive.zipfile).cast("string").alias("top_archive"),
        F.lit(top_archive and top_archive.n_images).cast("bigint").alias("top_images"),
    )
    return LoadReport(totals, ranking, preview)


def ingest_with_quarantine(
    files: DataFrame,
    table: str,
    quarantine_table: str,
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Load valid images and quarantine corrupt items with a reason, in a single scan. Return the quarantine table."""
    with scratch_scope(files.sparkSession):
        scan = materialize(scan_with_rowids(files, replace(options, strict=False)))
        replace_table(filter_valid_images(scan).select("rowid", "path", "meta"), table)
        load_log.record_loaded_files(files, table, afresh=True)
        return replace_table(select_corrupt_items(scan), quarantine_table)


def ingest_frames(
    files: DataFrame,
    table: str,
    quarantine_table: str,
    options: ScanOptions = ScanOptions(),
) -> DataFrame:
    """Overwrite ``table`` with the frames of all images, including their bytes, and return the table.

    Corrupt items and images that cannot be split are written to ``quarantine_table`` with a reason.
    """
    with scratch_scope(files.sparkSession):
        image_frames = materialize(
            frames.split_frames(files, replace(options, strict=False))
        )
        replace_table(select_corrupt_items(image_frames), quarantine_table)
        return replace_table(frames.select_valid_frames(image_frames), table)


def ingest_logs(files: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Overwrite ``table`` with the events from all zipped logs and return the table.

    Non-empty lines that are not part of an event are written to ``quarantine_table`` with their source location.
    """
    with scratch_scope(files.sparkSession):
        entries = materialize(logs.read_log_entries(files))
        replace_table(logs.select_unparsed_lines(entries), quarantine_table)
        return replace_table(logs.parse_events(entries), table)


def dry_run_strict_load(
    files: DataFrame, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Report whether each archive would pass a strict scan, without loading any table.

    Valid input is read once. Otherwise the error that stops the load is logged, and a permissive scan finds the rest.
    """
    try:
        return materialize(check_strict_scan(files, replace(options, strict=True)))
    except (PySparkException, Py4JJavaError) as error:
        _, is_corrupt_input, message = str(error).rpartition(
            f"{DamagedInput.__name__}: "
        )
        if not is_corrupt_input:
            raise
        logger.warning("A strict load stops at %s", message.splitlines()[0])
    return check_strict_scan(files, replace(options, strict=False))


def check_unique_rowids(spark: SparkSession, name: str) -> None:
    """Raise ``ValueError`` if the named table or view has duplicate or null row ids."""
    query = "SELECT count(*) - count(DISTINCT rowid) FROM IDENTIFIER(:name)"
    (n_violations,) = spark.sql(query, args={"name": name}).first()
    if n_violations:
        raise ValueError(f"{n_violations} rows of {name} have no row id of their own")
