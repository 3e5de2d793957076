"""Read the CSV files inside ZIP archives, resolving columns by each file's header. Multiline records are unsupported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate.decode.lines import FirstLineDecoder, LineBlockDecoder
from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.csv_line import parse_header_names, split_raw_fields, unquoted
from uncrate.functions.text import decode_line
from uncrate.operators.members import expand_members
from uncrate.sources.text import explode_blocks, scan_blocks

CSV_SUFFIX = ".csv"


def parse_csv_lines(
    files: DataFrame, columns: Sequence[str], decoder: LineBlockDecoder | None = None
) -> DataFrame:
    """Parse each non-empty CSV data line into a row with its source location and archive ``modification_time``.

    Valid records have a null ``reason`` and their values in ``columns``, null where empty or missing. Rejected lines
    have their ``raw`` bytes and a ``reason``: ``no_header``, ``not_utf8``, ``bad_quoting`` or ``field_count``.
    """
    blocks = scan_blocks(files, decoder=decoder or LineBlockDecoder(CSV_SUFFIX))
    blocks = with_column_evaluated_once(
        blocks, "names", parse_header_names(F.col("first_line"))
    )
    layout = F.struct(
        F.array_size("names").alias("width"),
        F.array(
            *((F.array_position("names", name) - 1).cast("int") for name in columns)
        ).alias("indexes"),
    )
    lines = explode_blocks(
        with_column_evaluated_once(blocks, "layout", layout),
        "modification_time",
        "layout",
    )
    lines = with_column_evaluated_once(
        lines.filter(F.col("line_no") > 1), "text", decode_line(F.col("raw"))
    )
    lines = with_column_evaluated_once(
        lines.filter(~F.col("text").eqNullSafe("")),
        "fields",
        split_raw_fields(F.col("text")),
    )

    reason = (
        F.when(F.col("layout.width").isNull(), "no_header")
        .when(F.col("text").isNull(), "not_utf8")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.array_size("fields") != F.col("layout.width"), "field_count")
    )
    is_valid = F.col("reason").isNull()
    values = [
        F.when(
            is_valid,
            F.nullif(
                unquoted(F.get("fields", F.col("layout.indexes")[index])), F.lit("")
            ),
        ).alias(name)
        for index, name in enumerate(columns)
    ]
    source_cols = ["zipfile", "entry_no", "member", "line_no", "modification_time"]
    raw = F.when(~is_valid, F.col("raw")).alias("raw")
    return lines.withColumn("reason", reason).select(
        *source_cols, *values, "reason", raw
    )


def select_valid_records(lines: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return lines.filter(F.col("reason").isNull()).drop("reason", "raw")


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source location, rejection reason and raw bytes."""
    return lines.filter(F.col("reason").isNotNull()).select(
        "zipfile", "entry_no", "member", "line_no", "reason", "raw"
    )


def detect_header_drift(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Return each distinct CSV header layout with its usage counts and its ``missing`` and ``extra`` columns.

    Members without a parsable header are grouped under a null layout.
    """
    members = expand_members(files, FirstLineDecoder(CSV_SUFFIX)).filter(
        F.col("first_line").isNotNull()
    )
    headers = with_column_evaluated_once(
        members, "names", parse_header_names(F.col("first_line"))
    )
    layouts = headers.groupBy(F.array_join("names", ",").alias("layout")).agg(
        F.count("*").alias("n_members"),
        F.count_distinct("zipfile").alias("n_archives"),
        F.min("modification_time").alias("first_seen"),
        F.min("names").alias("names"),
    )
    expected_names = F.lit(list(expected_columns))
    return layouts.withColumns(
        {
            "missing": F.array_join(
                F.array_sort(F.array_except(expected_names, "names")), ","
            ),
            "extra": F.array_join(
                F.array_sort(F.array_except("names", expected_names)), ","
            ),
        }
    ).drop("names")
