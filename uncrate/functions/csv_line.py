"""Strict parsing of single CSV lines. Spark's CSV parser silently repairs bad quoting, which hides malformed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uncrate.functions.text import ascii_lower, decode_line, full_match

_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_BYTE_ORDER_MARK = "\ufeff"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes.

    Returns null if a quoted field is unterminated or is followed by a character other than a comma.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    is_well_formed = full_match(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_raw_fields``."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header_names(raw_line: Column) -> Column:
    """Parse a header line into trimmed, lowercase names, or null if it is missing, empty, not UTF-8 or malformed."""
    line = F.nullif(
        F.regexp_replace(decode_line(raw_line), rf"\A{_BYTE_ORDER_MARK}", ""), F.lit("")
    )
    return F.transform(
        split_raw_fields(line), lambda field: ascii_lower(F.trim(unquoted(field)))
    )
