"""Reports on the contents of the archives in a file table, for use before or instead of ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.decode.archive import Decoder
from uncrate.decode.header import IMPLICIT_SYNTAX
from uncrate.decode.images import FirstImageDecoder, KeyListDecoder
from uncrate.functions import header
from uncrate.functions.paths import has_suffix
from uncrate.operators.members import expand_members, list_members
from uncrate.sources.dicom import ScanOptions, scan_images, filter_valid_images

_UNKNOWN_STANDARD_TAG = r'"[0-9A-F]{3}[02468ACE][0-9A-F]{4}":\{"vr":"UN"'


def extract_members(files: DataFrame) -> DataFrame:
    """Return one row per valid member, regardless of name, with its uncompressed content, size and SHA-1."""
    return (
        expand_members(files, Decoder())
        .filter(F.col("content").isNotNull())
        .select("zipfile", "entry_no", "member", "content")
        .withColumns(
            {
                "size": F.octet_length("content").cast("bigint"),
                "sha1": F.sha1("content"),
            }
        )
    )


def summarize_directories(files: DataFrame) -> DataFrame:
    """Summarize each archive's declared member counts and sizes; the metrics are null for unreadable archives."""
    member_stats = (
        list_members(files)
        .groupBy("zipfile", "member")
        .agg(
            F.count("damage").alias("n_damaged"),
            F.count("member").alias("n_entries"),
            F.sum("packed_size").alias("packed_size"),
            F.sum("size").alias("size"),
        )
    )

    def count_entries_with_suffix(suffix: str) -> Column:
        return F.sum(F.when(has_suffix(F.col("member"), suffix), F.col("n_entries")))

    metrics = {
        "n_members": F.sum("n_entries"),
        "n_dcm": count_entries_with_suffix(".dcm"),
        "n_inner_zips": count_entries_with_suffix(".zip"),
        "n_repeated": F.sum("n_entries") - F.count("member"),
        "packed_bytes": F.sum("packed_size"),
        "unpacked_bytes": F.sum("size"),
    }
    is_readable = F.sum("n_damaged") == 0
    return member_stats.groupBy("zipfile").agg(
        is_readable.alias("readable"),
        *(
            F.when(is_readable, F.zeroifnull(value)).alias(name)
            for name, value in metrics.items()
        ),
    )


def check_strict_scan(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Report the outcome a strict scan would have per archive: ``ok`` with an image count, or ``failed`` with the error."""
    scan = scan_images(files, options, only_keys=())
    first_error = F.min_by(
        F.concat_ws(": ", "damage", "path"),
        F.when(F.col("damage").isNotNull(), F.col("entry_no")),
    )
    archives = scan.groupBy("zipfile").agg(
        F.count("meta").alias("n_images"), first_error.alias("error")
    )
    is_ok = F.col("error").isNull()
    return archives.select(
        "zipfile",
        F.when(is_ok, "ok").otherwise("failed").alias("outcome"),
        F.when(is_ok, F.col("n_images")).alias("n_images"),
        "error",
    )


def summarize_encodings(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Count images, archives and bytes by transfer syntax and character set."""
    images = header.with_header(
        filter_valid_images(scan_images(files, options, only_keys=[tags.CHARACTER_SET]))
    )
    return images.groupBy(
        "transfer_syntax", header.text(tags.CHARACTER_SET).alias("character_set")
    ).agg(
        F.count("*").alias("n_images"),
        F.count_distinct("zipfile").alias("n_archives"),
        F.sum("size").alias("image_bytes"),
    )


def check_pixel_lengths(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Compare each image's stored pixel data length with the length expected from its header."""
    dimension_tags = (
        tags.PIXEL_ROWS,
        tags.PIXEL_COLUMNS,
        tags.SAMPLES_PER_PIXEL,
        tags.BITS_ALLOCATED,
    )
    scan = scan_images(files, options, only_keys=[tags.FRAME_COUNT, *dimension_tags])
    frames = bits = F.coalesce(header.get_integer(tags.FRAME_COUNT), F.lit(1))
    for tag in dimension_tags:
        bits = F.try_multiply(bits, header.get_integer(tag))
    images = header.with_header(scan.filter(F.col("pixel_bytes").isNotNull())).select(
        "path",
        "entry_no",
        frames.alias("frames"),
        (F.shiftright(F.try_add(bits, F.lit(15)), 4) * 2).alias("expected_bytes"),
        F.col("pixel_bytes").alias("stored_bytes"),
        "encapsulated",
    )
    status = (
        F.when(F.col("encapsulated"), "encapsulated")
        .when(F.col("expected_bytes").isNull(), "unknown")
        .when(F.col("stored_bytes") < F.col("expected_bytes"), "short")
        .when(F.col("stored_bytes") > F.col("expected_bytes"), "long")
        .otherwise("ok")
    )
    return images.withColumn("verdict", status).drop("encapsulated")


def list_retained_keys(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Return each image's header after key filtering, with its retained top-level keys and nested element count."""
    images = filter_valid_images(scan_images(files, options, decoder=KeyListDecoder))
    retained_keys = F.array_join(F.array_sort("keys"), ",").alias("kept_keys")
    return images.select("path", "entry_no", "meta", retained_keys, "n_nested")


def flag_empty_files(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Flag files that contain no valid image; extraction stops at the first valid image in each file."""
    scan = scan_images(files, options, only_keys=(), decoder=FirstImageDecoder)
    return scan.groupBy("zipfile").agg((F.count("meta") == 0).alias("is_empty"))


def scan_with_unresolved_counts(files: DataFrame, options: ScanOptions) -> DataFrame:
    """Scan valid images and add ``n_unresolved``, the number of standard tags left as bytes due to an unknown VR.

    A nonzero count means the dictionary is missing tags; an unresolved person name would bypass identifier removal.
    """
    n_unknown = F.regexp_count("meta", F.lit(_UNKNOWN_STANDARD_TAG))
    n_unresolved = F.when(
        F.col("transfer_syntax") == IMPLICIT_SYNTAX, n_unknown
    ).otherwise(0)
    return filter_valid_images(scan_images(files, options)).withColumn(
        "n_unresolved", n_unresolved
    )
