"""Read the text lines inside ZIP archives.

The decoder only decompresses members and splits them on LF. UTF-8 validation, line numbering, labelling and search
are Spark expressions over the resulting line blocks, and none of them requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.decode.damage import BAD_ARCHIVE, BAD_MEMBER
from uncrate.decode.lines import LineBlockDecoder
from uncrate.functions.paths import build_image_path, format_line_with_source
from uncrate.functions.text import decode_line, regex_literal
from uncrate.operators.members import expand_members
from uncrate.sources.files import list_files

LINE_SCHEMA = "line string"


def scan_blocks(
    files: DataFrame,
    *,
    strict: bool = False,
    tasks: int | None = None,
    decoder: LineBlockDecoder | None = None,
) -> DataFrame:
    """Read every member of the listed archives as blocks of raw lines, with error rows for corrupt input."""
    decoder = decoder or LineBlockDecoder()
    return expand_members(
        files, decoder, strict=strict, tasks=tasks, spread_large_members=tasks is None
    )


def explode_blocks(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per line, valid or not, with its source location, ``extra_cols`` and ``raw`` bytes."""
    lines = blocks.select(
        "zipfile",
        "entry_no",
        "member",
        *extra_cols,
        "lines_before",
        F.posexplode("lines"),
    )
    line_no = F.col("lines_before") + F.col("pos") + 1
    return lines.select(
        "zipfile",
        "entry_no",
        "member",
        *extra_cols,
        line_no.alias("line_no"),
        F.col("col").alias("raw"),
    )


def _is_valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_lines(
    blocks: DataFrame, *, keep_endings: bool = False, strict: bool = False
) -> DataFrame:
    """Return ``(zipfile, entry_no, member, line_no, text)`` for each line that is valid UTF-8.

    Invalid lines are dropped but still count towards line numbers. With ``strict``, they fail the job.
    """
    is_valid = _is_valid_utf8(F.col("raw"))
    if strict:
        member_path = build_image_path(F.col("zipfile"), F.col("member"))
        error_message = F.format_string(
            "Line %d of %s is not valid UTF-8", "line_no", member_path
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    lines = explode_blocks(blocks).filter(is_valid)
    return lines.withColumn("text", decode_line(F.col("raw"), keep_endings)).drop("raw")


def with_label(lines: DataFrame) -> DataFrame:
    """Add a ``line`` column containing the text labelled with its source archive and member."""
    return lines.withColumn(
        "line",
        format_line_with_source(F.col("zipfile"), F.col("member"), F.col("text")),
    )


def read_zip_text(
    spark: SparkSession,
    path: str,
    *,
    base: str | None = None,
    keep_endings: bool = False,
    strict: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Read the lines of one archive, or all archives under a folder, with source location and labelled ``line``.

    Unless ``strict`` is set, corrupt input never fails the scan and a missing path returns no rows.
    """
    files = list_files(spark, path, base=base, missing_ok=not strict)
    blocks = scan_blocks(files, strict=strict, tasks=tasks)
    return with_label(decode_lines(blocks, keep_endings=keep_endings, strict=strict))


def scan_counters() -> dict[str, Column]:
    """Return aggregate expressions over blocks that count the input a scan read and skipped."""
    n_valid = F.array_size(F.filter("lines", _is_valid_utf8))
    starts_member = (F.col("lines_before") == 0) | (F.col("damage") == BAD_MEMBER)
    return {
        "n_bad_archives": F.count_if(F.col("damage") == BAD_ARCHIVE),
        "n_members": F.count_if(starts_member),
        "n_bad_members": F.count_if(F.col("damage") == BAD_MEMBER),
        "n_lines": F.coalesce(F.sum(n_valid), F.lit(0)),
        "n_bad_lines": F.coalesce(
            F.sum(F.array_size("lines")) - F.sum(n_valid), F.lit(0)
        ),
    }


def summarize_by_archive(blocks: DataFrame) -> DataFrame:
    """Report whether each archive is readable and how many of its members and lines were read or dropped."""
    counts = blocks.groupBy("zipfile").agg(
        *(value.alias(name) for name, value in scan_counters().items())
    )
    readable = (F.col("n_bad_archives") == 0).alias("readable")
    return counts.select(
        "zipfile", readable, "n_members", "n_bad_members", "n_lines", "n_bad_lines"
    )


def search_lines(blocks: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return valid lines containing any keyword (ASCII case-insensitive), each with its previous and next line."""
    if not keywords:
        raise ValueError("Give at least one word to search for")
    pattern = "(?i)" + "|".join(map(regex_literal, keywords))
    lines = F.col("lines")

    def match_line(raw: Column, index: Column) -> Column:
        line_with_context = F.struct(
            (F.col("lines_before") + index + 1).alias("line_no"),
            decode_line(raw).alias("text"),
            decode_line(
                F.coalesce(F.get(lines, index - 1), F.col("previous_line"))
            ).alias("line_before"),
            decode_line(F.coalesce(F.get(lines, index + 1), F.col("next_line"))).alias(
                "line_after"
            ),
        )
        return F.when(
            raw.cast("string").rlike(pattern) & _is_valid_utf8(raw), line_with_context
        )

    return blocks.select(
        "zipfile",
        "entry_no",
        "member",
        F.inline(F.array_compact(F.transform(lines, match_line))),
    )
