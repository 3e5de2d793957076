"""Export headers, text and images from archives to folders. ``mode`` is Spark's save mode for the folder."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.decode.archive import DigestDecoder
from uncrate.decode.images import ImageDecoder
from uncrate.functions import header
from uncrate.functions.paths import build_image_path
from uncrate.operators.members import expand_members
from uncrate.scratch import materialize, store
from uncrate.sinks.folders import (
    log_preview,
    read_csv,
    read_lines,
    write_archives,
    write_csv,
    write_files,
    write_lines,
)
from uncrate.sinks.tables import replace_table
from uncrate.sources import text
from uncrate.sources.dicom import (
    HEADER_SCHEMA,
    ScanOptions,
    select_corrupt_items,
    read_dicom,
    scan_images,
    filter_valid_images,
)
from uncrate.sources.files import list_files

logger = logging.getLogger(__name__)


def export_headers(
    spark: SparkSession,
    root: str,
    folder: str,
    options: ScanOptions = ScanOptions(),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the headers of all zipped images under ``root`` as CSV and return the records read back from the output.

    If no images are found, ``root`` is probably wrong, so a warning is logged and any existing export is preserved.
    """
    headers = store(read_dicom(spark, root, options, base=root))
    # Headers contain patient identifiers, which must not be logged.
    if not log_preview(headers.frame.select("rowid", "path"), 20):
        logger.warning("Nothing was exported: there is no image beneath %s", root)
        return headers.frame
    write_csv(
        headers.frame, folder, mode, record_bytes=headers.n_bytes // headers.n_rows
    )
    return read_csv(spark, folder, HEADER_SCHEMA)


def export_text(
    spark: SparkSession,
    root: str,
    folder: str,
    tasks: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write every zipped text line under ``root``, labelled with its source, and return the lines read back.

    Malformed input is skipped and its counts are logged. A missing root produces an empty export.
    """
    metrics = Observation()
    blocks = text.scan_blocks(
        list_files(spark, root, base=root, missing_ok=True), tasks=tasks
    )
    blocks = blocks.observe(
        metrics, *(value.alias(name) for name, value in text.scan_counters().items())
    )
    write_lines(text.with_label(text.decode_lines(blocks)), folder, mode)
    has_skipped = any(
        count for name, count in metrics.get.items() if name.startswith("n_bad")
    )
    logger.log(
        logging.WARNING if has_skipped else logging.INFO,
        "Exported the text beneath %s: %s",
        root,
        metrics.get,
    )
    return read_lines(spark, folder)


def dry_run_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Report what ``export_text`` would read and drop per archive under ``root``. A missing root returns no rows."""
    return text.summarize_by_archive(
        text.scan_blocks(list_files(spark, root, base=root, missing_ok=True))
    )


def extract_images(
    files: DataFrame,
    folder: str,
    options: ScanOptions = ScanOptions(),
    modality: str = "CT",
    max_thickness_mm: float = 2.5,
    mode: str = "errorifexists",
) -> DataFrame:
    """Extract the thin-slice images of one modality as ``<SHA-1>.dcm`` files, deduplicated by content.

    Returns the manifest ``(file_name, length, n_copies, source_path)``; the folder contains only the images.
    Each archive is opened once, and the task that extracts an image also writes it, so image bytes are never shuffled.
    """
    is_match = (header.code(tags.MODALITY) == modality) & (
        header.number(tags.SLICE_THICKNESS) <= max_thickness_mm
    )
    scan = scan_images(
        files,
        options,
        only_keys=[tags.MODALITY, tags.SLICE_THICKNESS],
        decoder=ImageDecoder,
    )
    selected = header.filter_parsable(filter_valid_images(scan)).filter(is_match)
    written = write_files(
        selected.select(_hash_filename("file_name"), "size", "path", "content"),
        folder,
        mode,
    )
    return written.groupBy("file_name", F.col("size").alias("length")).agg(
        *_duplicate_aggregates()
    )


def _hash_filename(column: str) -> Column:
    return F.concat("hash", F.lit(".dcm")).alias(column)


def _duplicate_aggregates() -> list[Column]:
    return [F.count("*").alias("n_copies"), F.min("path").alias("source_path")]


def repack_by_series(
    files: DataFrame,
    folder: str,
    quarantine_table: str,
    options: ScanOptions = ScanOptions(),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write one ``<SHA-1 of the UID>.zip`` archive per series, containing its deduplicated images as ``<SHA-1>.dcm``.

    Images without a series go to ``unknown.zip``, and corrupt items go to ``quarantine_table``. The archives are then
    read back, and any missing, unexpected or modified member raises an error. Returns ``(zipfile, member, series_uid,
    size, n_copies, source_path)`` for each member. The expected members come from a header scan, so image bytes are
    transferred only once.
    """

    def with_output_paths(scan: DataFrame) -> DataFrame:
        series_uid = F.nullif(header.text(tags.SERIES_UID), F.lit(""))
        archive_name = F.concat(
            F.coalesce(F.sha1("series_uid"), F.lit("unknown")), F.lit(".zip")
        )
        images = header.with_header(filter_valid_images(scan)).withColumn(
            "series_uid", series_uid
        )
        return images.withColumns(
            {"zipfile": archive_name, "member": _hash_filename("member")}
        )

    scan = partial(
        scan_images, files, replace(options, strict=False), only_keys=[tags.SERIES_UID]
    )
    headers = materialize(scan())
    replace_table(select_corrupt_items(headers), quarantine_table)
    write_archives(
        with_output_paths(scan(decoder=ImageDecoder).dropna(subset="content")),
        folder,
        mode,
    )

    expected = (
        with_output_paths(headers)
        .groupBy("zipfile", "member", "series_uid", "hash")
        .agg(*_duplicate_aggregates())
    )
    actual = expand_members(
        list_files(files.sparkSession, folder, base=folder),
        DigestDecoder(),
        strict=True,
    )
    joined = actual.dropna(subset="member").join(
        expected, ["zipfile", "member"], "full"
    )
    is_mismatch = ~F.col("sha1").eqNullSafe(F.col("hash"))
    result = store(
        joined,
        first_fault=F.min(
            F.when(is_mismatch, build_image_path(F.col("zipfile"), F.col("member")))
        ),
    )
    if result.metrics["first_fault"]:
        raise RuntimeError(
            f"{result.metrics['first_fault']} does not read back as it was planned"
        )
    return result.frame.select(
        "zipfile", "member", "series_uid", "size", "n_copies", "source_path"
    )
