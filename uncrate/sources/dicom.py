"""Read DICOM image headers directly from ZIP archives and standalone files."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.decode.images import HeaderDecoder, ValueListDecoder
from uncrate.filesystem import path_status
from uncrate.functions.paths import ARCHIVE_PATTERN, build_image_path
from uncrate.operators.members import validate_task_count, expand_members
from uncrate.operators.ordering import with_position
from uncrate.operators.skew import balanced_join, fits_broadcast
from uncrate.scratch import materialize, store
from uncrate.sources.dictionary import StandardDictionary
from uncrate.sources.files import list_files

HEADER_SCHEMA = "rowid bigint, path string, meta string"
LOADABLE_SUFFIXES = (".zip", ".dcm")

# Bulk data excluded by default: overlay data, pixel data, the VOI LUT sequence and LUT data.
DEFAULT_KEY_FILTER = "60003000,7FE00010,00283010,00283006"

# rowid = file rank * ROWIDS_PER_FILE + entry number.
ROWIDS_PER_FILE = 1 << 32


@dataclass(frozen=True)
class ScanOptions:
    """Options for scanning images.

    ``strict`` fails on the first corrupt item and reports its file; otherwise only the corrupt item is skipped.
    ``tasks`` is the maximum number of read tasks; by default it is derived from the input size.
    ``key_filter`` lists top-level header keys to exclude, by exact match; an empty string keeps all keys.
    ``dictionary`` maps tags to VRs for implicit VR images; unknown tags are kept as bytes.
    """

    strict: bool = True
    tasks: int | None = None
    key_filter: str = DEFAULT_KEY_FILTER
    dictionary: Mapping[str, str] = field(
        default_factory=StandardDictionary, repr=False
    )

    def __post_init__(self) -> None:
        validate_task_count(self.tasks)

    @property
    def drop_keys(self) -> list[str]:
        return self.key_filter.split(",")


def check_suffix(path: str) -> None:
    """Raise ``ValueError`` unless a single-file path has a ``.zip`` or ``.dcm`` extension."""
    if not path.lower().endswith(LOADABLE_SUFFIXES):
        raise ValueError(f"Only .zip and .dcm files can be loaded by name, not {path}")


def list_image_files(
    spark: SparkSession,
    path: str,
    pattern: str = ARCHIVE_PATTERN,
    *,
    recursive: bool = True,
    base: str | None = None,
) -> DataFrame:
    """List files like ``list_files``, failing before any scan starts if the path is unset, missing or unsupported."""
    files = list_files(spark, path, pattern, recursive=recursive, base=base)
    if not path_status(spark, path).is_folder:
        check_suffix(path)
    return files


def scan_images(
    files: DataFrame,
    options: ScanOptions = ScanOptions(),
    *,
    only_keys: Collection[str] | None = None,
    decoder: type[HeaderDecoder] = HeaderDecoder,
    expand: Callable[..., DataFrame] = expand_members,
) -> DataFrame:
    """Scan a file table for images. Split the result with ``filter_valid_images`` and ``select_corrupt_items``.

    A ``.dcm`` file is read as one image. Any other file is opened as an archive whose ``.dcm`` members are images.
    Returns the rows of ``expand_members`` with the image ``path`` and the ``decoder`` fields. If only a few tags are
    needed, pass them in ``only_keys`` to skip serializing the rest.
    """
    image_decoder = decoder(options.dictionary, options.drop_keys, only_keys)
    scan_df = expand(files, image_decoder, strict=options.strict, tasks=options.tasks)
    return scan_df.withColumn(
        "path", build_image_path(F.col("zipfile"), F.col("member"))
    )


def scan_with_rowids(
    files: DataFrame, options: ScanOptions = ScanOptions(), **scan_kwargs
) -> DataFrame:
    """Run ``scan_images`` and add a unique, positive ``rowid`` ordered by file path, then entry number.

    Only the file listing is sorted, never the images, and the IDs do not depend on how the scan is partitioned.
    """
    if "content" in files.columns:
        # Sorting these rows would shuffle the file content, so join the file ranks to the headers after the scan.
        ranks_df = store(
            with_position(
                files.select(F.col("path").alias("zipfile")), ["zipfile"], "file_no"
            )
        )
        scan_df = scan_images(files, options, **scan_kwargs)
        scan_df = balanced_join(
            scan_df if fits_broadcast(ranks_df) else materialize(scan_df),
            ranks_df,
            "zipfile",
        )
    else:
        scan_df = scan_images(
            with_position(files, ["path"], "file_no"), options, **scan_kwargs
        )
    return scan_df.withColumn(
        "rowid", F.col("file_no") * ROWIDS_PER_FILE + F.col("entry_no")
    ).drop("file_no")


def filter_valid_images(scan_df: DataFrame) -> DataFrame:
    """Return the scan rows for successfully decoded images."""
    return scan_df.filter(F.col("meta").isNotNull())


def select_corrupt_items(scan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per corrupt file, member or image. File-level errors have entry number 0 and a null member."""
    return scan_df.filter(F.col("damage").isNotNull()).select(
        *extra_columns,
        F.col("zipfile").alias("file_path"),
        "entry_no",
        "member",
        F.col("damage").alias("reason"),
    )


def read_headers(files: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """One ``(rowid, path, meta)`` row per sound image of a file table."""
    return filter_valid_images(scan_with_rowids(files, options)).select(
        "rowid", "path", "meta"
    )


def read_dicom(
    spark: SparkSession,
    path: str,
    options: ScanOptions = ScanOptions(),
    *,
    pattern: str = ARCHIVE_PATTERN,
    recursive: bool = True,
    base: str | None = None,
) -> DataFrame:
    """One ``(rowid, path, meta)`` row per image beneath a folder, or in one named ``.zip`` or ``.dcm`` file.

    ``meta`` is the header in the DICOM JSON model, plus the SHA-1 of the image under ``hash`` and that of its stored
    pixel bytes under ``pixel_hash``. ``pattern`` selects files in a folder and is ignored for a named file.
    """
    return read_headers(
        list_image_files(spark, path, pattern, recursive=recursive, base=base), options
    )


def read_elements(files: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Return a long-format table with one typed row per element value, at any depth. No keys are filtered out.

    ``location`` is the tag prefixed by its parent tags and item numbers, e.g. ``00081140/1/00081155``.
    A sequence or an empty element produces one row with ``value_no`` 0.
    """
    return scan_images(files, options, decoder=ValueListDecoder).select(
        "path", "entry_no", F.inline("values")
    )
