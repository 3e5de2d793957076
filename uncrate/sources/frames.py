"""Split the stored pixel bytes of images into frames (DICOM PS3.5 8.2 and A.4). Nothing is decoded or byte-swapped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.decode.images import PixelDecoder
from uncrate.functions import header
from uncrate.functions.columns import with_column_evaluated_once, let, running_totals
from uncrate.sources.dicom import ScanOptions, scan_images

_DIMENSIONS = (
    tags.PIXEL_ROWS,
    tags.PIXEL_COLUMNS,
    tags.SAMPLES_PER_PIXEL,
    tags.BITS_ALLOCATED,
)
_ITEM_HEADER_BYTES = 8


def split_frames(files: DataFrame, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Return one row per frame and one per corrupt item, without a shuffle.

    Split the result with ``select_valid_frames`` and ``select_corrupt_items``. An image that does not contain exactly
    its declared number of complete, non-empty frames yields none, and its ``damage`` is set to ``bad_frame_count``,
    ``bad_frame_size``, ``short_pixels`` or ``bad_fragments``. Images without pixel data are skipped.
    """
    scan_df = scan_images(
        files, options, only_keys=[tags.FRAME_COUNT, *_DIMENSIONS], decoder=PixelDecoder
    )
    dimensions = [header.get_integer(tag) for tag in _DIMENSIONS]
    frame_bits = reduce(F.try_multiply, dimensions)
    has_frame_count = (
        header.text(tags.FRAME_COUNT).isNotNull()
        | header.number(tags.FRAME_COUNT).isNotNull()
    )
    shape = F.struct(
        F.when(has_frame_count, header.get_integer(tags.FRAME_COUNT).try_cast("int"))
        .otherwise(1)
        .alias("n_frames"),
        F.when(
            (F.least(*dimensions) > 0) & (frame_bits % 8 == 0),
            F.shiftright(frame_bits, 3),
        ).alias("frame_bytes"),
    )
    images_df = header.with_header(scan_df.dropna("all", subset=["meta", "damage"]))
    images_df = with_column_evaluated_once(images_df, "shape", shape).select(
        "*", "shape.*"
    )

    n_frames = F.col("n_frames")
    frame_bytes = F.col("frame_bytes")
    is_native = F.col("pixels").isNotNull()
    error_reason = (
        F.when(F.col("damage").isNotNull(), F.col("damage"))
        .when(F.zeroifnull(n_frames) < 1, "bad_frame_count")
        .when(is_native & frame_bytes.isNull(), "bad_frame_size")
        .when(is_native & (frame_bytes > F.length("pixels") / n_frames), "short_pixels")
    )
    frames = F.when(is_native, let(F.col("pixels"), _split_native_frames)).otherwise(
        let(F.col("items"), _assemble_encapsulated_frames)
    )
    frames_df = with_column_evaluated_once(
        images_df, "frames", F.when(error_reason.isNull(), frames)
    ).select(
        "path",
        "zipfile",
        "entry_no",
        "member",
        "n_frames",
        F.coalesce(
            error_reason, F.when(F.col("frames").isNull(), "bad_fragments")
        ).alias("damage"),
        F.posexplode_outer("frames").alias("frame_index", "content"),
    )
    return frames_df.withColumn("frame_no", F.col("frame_index") + 1).drop(
        "frame_index"
    )


def select_valid_frames(frames_df: DataFrame) -> DataFrame:
    """Return ``(path, entry_no, frame_no, n_frames, size, frame_hash, content)`` per valid frame, numbered from 1."""
    size = F.length("content").cast("bigint").alias("size")
    frame_hash = F.sha1("content").alias("frame_hash")
    valid_df = frames_df.dropna(subset="content")
    return valid_df.select(
        "path", "entry_no", "frame_no", "n_frames", size, frame_hash, "content"
    )


def _split_native_frames(pixels: Column) -> Column:
    size = F.col("frame_bytes").cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.col("n_frames") - 1),
        lambda i: F.substring(pixels, i * size + 1, size),
    )


def _frame_start_indices(offset_table: Column, fragments: Column) -> Column:
    """Return the 1-based index of each frame's first fragment, or 0 if its offset is not on a fragment boundary."""

    def resolve_offsets(boundaries: Column) -> Column:
        def find_fragment_index(entry: Column) -> Column:
            big_endian_hex = F.concat(
                *(F.substring(entry, pos, 2) for pos in (7, 5, 3, 1))
            )
            return F.array_position(
                boundaries, F.conv(big_endian_hex, 16, 10).cast("bigint")
            ).cast("int")

        return F.transform(
            F.regexp_extract_all(F.hex(offset_table), F.lit(".{8}"), 0),
            find_fragment_index,
        )

    item_sizes = F.transform(
        fragments, lambda fragment: F.length(fragment) + _ITEM_HEADER_BYTES
    )
    default_indices = F.sequence(
        F.lit(1), F.when(F.col("n_frames") == 1, 1).otherwise(F.size(fragments))
    )
    resolved_indices = let(
        let(F.array_prepend(item_sizes, 0), running_totals), resolve_offsets
    )
    return F.when(F.length(offset_table) == 0, default_indices).when(
        F.length(offset_table) % 4 == 0, resolved_indices
    )


def _assemble_encapsulated_frames(items: Column) -> Column:
    """Assemble frames from encapsulated pixel items (offset table first). Return null unless all frames are present."""

    def concat_fragments(start_indices: Column) -> Column:
        def build_frame(start: Column, index: Column) -> Column:
            n_fragments = (
                F.coalesce(F.get(start_indices, index + 1), F.size(items)) - start
            )
            fragments = F.when(
                (start > 0) & (n_fragments > 0), F.slice(items, start + 1, n_fragments)
            )
            return F.concat_ws("", fragments.cast("array<string>")).cast("binary")

        return F.transform(start_indices, build_frame)

    def null_if_incomplete(frames: Column) -> Column:
        all_non_empty = F.forall(frames, lambda frame: F.length(frame) > 0)
        return F.when((F.size(frames) == F.col("n_frames")) & all_non_empty, frames)

    start_indices = _frame_start_indices(items[0], F.slice(items, 2, F.size(items)))
    return F.when(
        F.size(items) > 1, let(let(start_indices, concat_fragments), null_if_incomplete)
    )
