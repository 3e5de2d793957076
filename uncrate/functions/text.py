"""Shared text helpers. Throughout the library, trimming removes only spaces and case conversion is ASCII-only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def regex_literal(text: str) -> str:
    """Escape ``text`` so that it matches literally in both Java and Python regular expressions."""
    return "".join(
        "\\" + char if char in string.punctuation and char != "_" else char
        for char in text
    )


def full_match(text: Column, regex: str) -> Column:
    """Return whether all of ``text`` matches ``regex``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{regex})\z")


def parse_date(text: Column, separator: str = "") -> Column:
    """Strictly parse yyyy, MM and dd joined by ``separator`` as a date in years 1 to 9999. Return null if invalid."""
    n_sep = len(separator)
    pattern = regex_literal(separator).join(
        ["(?!0000)[0-9]{4}", "[0-9]{2}", "[0-9]{2}"]
    )
    iso = F.concat_ws(
        "-",
        F.substring(text, 1, 4),
        F.substring(text, 5 + n_sep, 2),
        F.substring(text, 7 + 2 * n_sep, 2),
    )
    return F.when(full_match(text, pattern), iso.try_cast("date"))


def decode_line(raw: Column, keep_ending: bool = False) -> Column:
    """Decode a raw line as UTF-8, or return null if invalid. Strip the trailing LF or CRLF unless ``keep_ending``."""
    if not keep_ending:
        as_text = raw.cast("string")
        ending_length = (
            F.when(as_text.endswith("\r\n"), 2)
            .when(as_text.endswith("\n"), 1)
            .otherwise(0)
        )
        raw = raw.substr(F.lit(1), F.octet_length(raw) - ending_length)
    return F.try_validate_utf8(raw.cast("string"))
