"""Parse the transfer logs inside ZIP archives into events.

An event is a line ``2024-03-09T17:05:00Z LEVEL node message`` plus any tab-indented continuation lines directly after
it. Line blocks are split only at entry boundaries, so multiline events are assembled without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.decode.lines import BLOCK_BYTES, LineBlockDecoder
from uncrate.functions.columns import with_column_evaluated_once, map_runs
from uncrate.functions.text import decode_line, full_match
from uncrate.sources.text import scan_blocks

LOG_SUFFIX = ".log"

_BYTE_ORDER_MARK = "\ufeff".encode()
_EVENT_LINE = (
    r"(?s)(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ [^ ]+ [^ ]+ .*"
)


def _group_multiline_entries(lines: Column) -> Column:
    """Group each line without a leading tab with its continuation lines, as ``(index, raw_lines)`` structs."""
    return map_runs(
        lines,
        lambda index: F.substring(lines[index], 1, 1) != b"\t",
        lambda index, raw_lines: F.struct(
            index.alias("index"), raw_lines.alias("raw_lines")
        ),
    )


def _strip_bom(raw: Column, line_no: Column) -> Column:
    has_bom = (line_no == 1) & (
        F.substring(raw, 1, len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK
    )
    return F.when(has_bom, F.substr(raw, F.lit(len(_BYTE_ORDER_MARK) + 1))).otherwise(
        raw
    )


def read_log_entries(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read all lines of every ``.log`` member as entries, for ``parse_events`` and ``select_unparsed_lines``."""
    blocks = scan_blocks(
        files, decoder=LineBlockDecoder(LOG_SUFFIX, block_bytes, continuation=b"\t")
    )
    source_cols = ["zipfile", "entry_no", "member"]
    entries = blocks.select(
        *source_cols, "lines_before", F.inline(_group_multiline_entries(F.col("lines")))
    )
    entries = entries.select(
        *source_cols,
        (F.col("lines_before") + F.col("index") + 1).alias("line_no"),
        "raw_lines",
    )
    entries = with_column_evaluated_once(
        entries,
        "head",
        decode_line(_strip_bom(F.col("raw_lines")[0], F.col("line_no"))),
    )
    logged_at = F.when(
        full_match(F.col("head"), _EVENT_LINE),
        F.left("head", F.lit(19)).try_cast("timestamp_ntz"),
    )
    # A line with invalid UTF-8 ends the event, even if it starts with a tab.
    is_valid_utf8 = F.array_append(
        F.transform("raw_lines", lambda raw: F.is_valid_utf8(raw.cast("string"))), False
    )
    n_event_lines = F.when(
        F.col("logged_at").isNotNull(), F.array_position(is_valid_utf8, False) - 1
    ).otherwise(0)
    timestamped = entries.withColumn("logged_at", logged_at).drop("head")
    return timestamped.withColumn("n_event_lines", n_event_lines.cast("int"))


def parse_events(entries: DataFrame) -> DataFrame:
    """Parse entries into ``(zipfile, entry_no, line_no, logged_at, level, node, message, detail)``, with UTC times.

    ``detail`` concatenates the continuation lines, each stripped of its first tab, and is null if there are none.
    """
    fields = F.split(decode_line(F.col("raw_lines")[0]), " ", 4)
    continuation_lines = F.slice("raw_lines", 2, F.col("n_event_lines") - 1)
    detail = F.array_join(
        F.transform(
            continuation_lines, lambda raw: F.substr(decode_line(raw), F.lit(2))
        ),
        "\n",
    )
    return with_column_evaluated_once(
        entries.dropna(subset="logged_at"), "fields", fields
    ).select(
        "zipfile",
        "entry_no",
        "line_no",
        "logged_at",
        *(
            F.col("fields")[index].alias(name)
            for index, name in enumerate(("level", "node", "message"), 1)
        ),
        F.when(F.col("n_event_lines") > 1, detail).alias("detail"),
    )


def select_unparsed_lines(entries: DataFrame) -> DataFrame:
    """Return ``(zipfile, entry_no, member, line_no, raw)`` for each non-empty line that is not part of an event."""
    lines = entries.filter(F.size("raw_lines") > F.col("n_event_lines")).select(
        "*", F.posexplode("raw_lines")
    )
    unparsed = lines.filter(F.col("pos") >= F.col("n_event_lines")).select(
        "zipfile",
        "entry_no",
        "member",
        (F.col("line_no") + F.col("pos")).alias("line_no"),
        F.col("col").alias("raw"),
    )
    return unparsed.filter(
        ~decode_line(_strip_bom(F.col("raw"), F.col("line_no"))).eqNullSafe("")
    )
