"""Column expressions for file paths and for image paths of the form ``<archive>::<member>``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from uncrate.functions.text import full_match, regex_literal

MEMBER_SEPARATOR = "::"
HIDDEN_SEGMENT = r"(?:^|/)[_.]"
ARCHIVE_PATTERN = "*.zip"

_ARCHIVE_BUCKET = re.compile("archive_bucket_([1-9][0-9]*)")

_PATTERN_TOKEN = re.compile(r"\\.|\[[!^]?[^\]]+\]|.", re.DOTALL)


def build_image_path(zipfile: Column, member: Column) -> Column:
    """Build an image's source path. A standalone file has a null member and keeps its own path."""
    return F.concat_ws(MEMBER_SEPARATOR, zipfile, member)


def get_archive_path(path: Column) -> Column:
    """Return the text before the first ``::``, or the full path for a standalone file."""
    return F.substring_index(path, MEMBER_SEPARATOR, 1)


def archive_buckets(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column named ``archive_bucket_<n>`` to an expression that hashes the archive path into n buckets.

    Partitioning a header table by such a column puts all rows of an archive in the same partition.
    """
    matches = filter(None, map(_ARCHIVE_BUCKET.fullmatch, columns))
    return {
        m[0]: F.pmod(
            F.xxhash64(get_archive_path(F.col("path"))), F.lit(int(m[1]))
        ).cast("int")
        for m in matches
    }


def get_member_name(path: Column) -> Column:
    """Return all text after the first ``::``, or null for a standalone file."""
    separator_pos = F.instr(path, MEMBER_SEPARATOR)
    return F.when(
        separator_pos > 0, F.substr(path, separator_pos + len(MEMBER_SEPARATOR))
    )


def get_top_folder(path: Column) -> Column:
    """Return the text before the first ``/`` of a file's path, or null for a file in the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def format_line_with_source(zipfile: Column, member: Column, text: Column) -> Column:
    """Prefix a line with its source: ``<archive>, <member> <text>``."""
    return F.concat(zipfile, F.lit(", "), member, F.lit(" "), text)


def has_suffix(path: Column, *suffixes: str) -> Column:
    """Check whether the path ends with any of the suffixes (case-insensitive)."""
    return path.rlike(rf"(?i)(?:{'|'.join(map(regex_literal, suffixes))})\z")


def is_visible(path: Column, length: Column) -> Column:
    """Check Spark's rule for data files: the file is non-empty and no path segment starts with ``_`` or ``.``."""
    return (length > 0) & ~path.rlike(HIDDEN_SEGMENT)


def glob_to_regex(pattern: str) -> str:
    """Convert a filename glob (``*``, ``?``, ``[a-c]``, ``[!a]``, ``{a,b}``) to a regex valid in Java and Python."""
    parts, open_braces = [], 0
    for token in _PATTERN_TOKEN.findall(pattern):
        if token in ("*", "?"):
            parts.append("[^/]*" if token == "*" else "[^/]")
        elif token == "{" or (open_braces and token in (",", "}")):
            open_braces += {"{": 1, ",": 0, "}": -1}[token]
            parts.append({"{": "(?:", ",": "|", "}": ")"}[token])
        elif len(token) > 2:
            negated = token[1] in "!^" and len(token) > 3
            ranges = "-".join(map(regex_literal, token[1 + negated : -1].split("-")))
            parts.append(f"[{'^' if negated else ''}{ranges}]")
        else:
            parts.append(regex_literal(token[-1]))
    return "".join(parts)


def name_matches(path: Column, pattern: str) -> Column:
    """Check whether the last path segment matches the glob pattern (case-sensitive)."""
    return full_match(F.substring_index(path, "/", -1), glob_to_regex(pattern))


def get_ancestor_folders(path: Column) -> Column:
    """Return a file's ancestor folders, starting at the root (an empty string). A folder's index is its depth."""
    segments = F.split(path, "/")
    return F.transform(
        segments,
        lambda _, depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )
