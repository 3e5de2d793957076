"""Scans of archives and images stored as table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis import archives, deliveries
from uncrate.functions.paths import has_suffix, build_image_path
from uncrate.jobs import exports, ingest
from uncrate.operators.members import list_members
from uncrate.plans.data import image_files, load, standard_scan, tolerant_scan
from uncrate.scratch import materialize, scratch_path, scratch_table
from uncrate.sources.dicom import (
    ScanOptions,
    read_elements,
    scan_images,
    scan_with_rowids,
    filter_valid_images,
)
from uncrate.sources.files import select_files

_ARCHIVES_AND_IMAGES = "*.{zip,dcm}"

# Keys must match exactly, so the last two (one lowercase, one unknown) have no effect.
_CUSTOM_KEY_FILTER = "7FE00010,00100010,00100030,00283006,hash,0020000d,99999999"


def _scan_valid_images(spark: SparkSession, data_dir: str, **scan_kwargs) -> DataFrame:
    files = image_files(spark, data_dir, _ARCHIVES_AND_IMAGES)
    return filter_valid_images(
        scan_images(files, tolerant_scan(spark, data_dir), **scan_kwargs)
    )


def zip_member_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every valid archive member with its binary content."""
    return archives.extract_members(image_files(spark, data_dir))


def zip_directory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive's central directory to estimate data volume before ingestion."""
    return archives.summarize_directories(image_files(spark, data_dir))


def member_suffix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members that an image scan would open, using only the ZIP central directories."""
    members = list_members(image_files(spark, data_dir))
    return members.filter(has_suffix(F.col("member"), ".dcm")).select(
        "zipfile", "entry_no", "member", "size"
    )


def provenance_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog path of each zipped or standalone image, along with its source file and member."""
    images = _scan_valid_images(spark, data_dir, only_keys=()).select(
        "zipfile", "entry_no", "member"
    )
    return images.withColumn(
        "path", build_image_path(F.col("zipfile"), F.col("member"))
    )


def dicom_header_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON header of every zipped or standalone image."""
    return _scan_valid_images(spark, data_dir).select("path", "entry_no", "meta")


def dicom_file_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-1 of every image without serializing any tags."""
    return _scan_valid_images(spark, data_dir, only_keys=()).select(
        "path", "entry_no", "size", "hash"
    )


def dicom_pixel_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-1 of every image's stored pixel data, or null if it has none."""
    return _scan_valid_images(spark, data_dir, only_keys=()).select(
        "path", "entry_no", "pixel_bytes", "pixel_hash"
    )


def scan_is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive with a flag indicating whether its scan yields no images."""
    return archives.flag_empty_files(
        image_files(spark, data_dir), tolerant_scan(spark, data_dir)
    )


def dicom_header_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data elements of all zipped images in long format, one row per value."""
    return read_elements(image_files(spark, data_dir), tolerant_scan(spark, data_dir))


def dicom_key_filter(
    spark: SparkSession, data_dir: str, key_filter: str = _CUSTOM_KEY_FILTER
) -> DataFrame:
    """Drop the keys in ``key_filter`` from each header and list the retained keys."""
    return archives.list_retained_keys(
        image_files(spark, data_dir),
        tolerant_scan(spark, data_dir, key_filter=key_filter),
    )


def dicom_any_encoding_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan headers from both stores in any standard character set, resolving implicit VRs per the DICOM standard."""
    downloaded_files, scanner_files = (
        select_files(load(spark, data_dir, name), "*").withColumn("store", F.lit(name))
        for name in ("imaging_files", "scanner_files")
    )
    images = archives.scan_with_unresolved_counts(
        downloaded_files.union(scanner_files), standard_scan(spark, data_dir)
    )
    return images.select(
        "store",
        "path",
        "entry_no",
        "transfer_syntax",
        "meta",
        "hash",
        "pixel_hash",
        "n_unresolved",
    )


def dicom_frames_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every frame of the zipped images in ``scanner_files`` and return the table without ``content``."""
    files = select_files(load(spark, data_dir, "scanner_files"))
    tables = scratch_table(spark, "frames"), scratch_table(spark, "quarantine")
    return ingest.ingest_frames(files, *tables, standard_scan(spark, data_dir)).drop(
        "content"
    )


def dicom_encoding_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transfer syntaxes and character sets used by the zipped images."""
    return archives.summarize_encodings(
        image_files(spark, data_dir), ScanOptions(strict=False)
    )


def pixel_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each image's pixel data length matches the length expected from its header."""
    return archives.check_pixel_lengths(
        image_files(spark, data_dir), tolerant_scan(spark, data_dir)
    )


def dicom_rowid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's row ID from two scans with different task counts, to verify that IDs are deterministic."""

    def scan_rowids(n_tasks: int) -> DataFrame:
        images = scan_with_rowids(
            image_files(spark, data_dir),
            ScanOptions(strict=False, tasks=n_tasks),
            only_keys=(),
        )
        return filter_valid_images(images).select(
            "zipfile", "entry_no", "member", "rowid"
        )

    parallelism = spark.sparkContext.defaultParallelism
    first_scan = materialize(scan_rowids(2 * parallelism))
    first_scan.createOrReplaceTempView("scanned_images")
    ingest.check_unique_rowids(spark, "scanned_images")
    return first_scan.join(
        scan_rowids(3 * parallelism).withColumnRenamed("rowid", "rowid_again"),
        ["zipfile", "entry_no", "member"],
    )


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images and archives per modality using SQL on a temp view, without persisting the scan."""
    _scan_valid_images(
        spark, data_dir, only_keys=[tags.MODALITY]
    ).createOrReplaceTempView("scanned_headers")
    return spark.sql("""
        SELECT get_json_object(meta, '$.00080060.Value[0]') AS modality,
               count(*) AS n_images,
               count(DISTINCT zipfile) AS n_files
        FROM scanned_headers
        GROUP BY modality
    """)


def dicom_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid images and list every corrupt file, member and image with its failure reason."""
    files = image_files(spark, data_dir, _ARCHIVES_AND_IMAGES)
    tables = scratch_table(spark, "headers"), scratch_table(spark, "quarantine")
    return ingest.ingest_with_quarantine(files, *tables, tolerant_scan(spark, data_dir))


def cohort_image_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct thin-slice CT images as standalone files and list them."""
    files = image_files(spark, data_dir)
    output_dir = scratch_path(spark, "cohort")
    return exports.extract_images(
        files, output_dir, tolerant_scan(spark, data_dir), mode="overwrite"
    )


def series_zip_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack all zipped and standalone images into one archive per series, then read back and list the members."""
    files = image_files(spark, data_dir, _ARCHIVES_AND_IMAGES)
    quarantine_table = scratch_table(spark, "quarantine")
    output_dir = scratch_path(spark, "series")
    return exports.repack_by_series(
        files,
        output_dir,
        quarantine_table,
        tolerant_scan(spark, data_dir),
        mode="overwrite",
    )


def delivery_member_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the members of each delivered archive version against the previous version."""
    return deliveries.diff_members(load(spark, data_dir, "archive_deliveries"))
