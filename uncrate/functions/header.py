"""Typed accessors for header documents, evaluated entirely in the JVM.

``with_header`` or ``filter_parsable`` parses the ``meta`` string of each row once, into a column named ``header``.
The other functions read from that column and return null for values that are missing, empty or of the wrong JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.text import ascii_upper, parse_date

HASH_KEYS = ("hash", "pixel_hash")

_HEADER_COLUMN = "header"
_ROOT_PATH = "$[0]"

# Spark's JSON parser limits on string length and nesting depth. The depth limit is also its digit limit for numbers.
_PARSER_CHARS = 20_000_000
_PARSER_DEPTH = 1000
_BULK_CHARS = 1 << 16
_BULK_VALUE = rf'"InlineBinary"[ \t\r\n]*:[ \t\r\n]*"(?=[^"]{{{_BULK_CHARS}}})((?:[A-Za-z0-9+/=]++|\\/)++)"'
_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'
# Match a pair of brackets nested at most this deep, counting the outer pair.
_SHALLOW_DEPTH = 12
_SHALLOW = (
    r"[\[{](?:[^\[\]{}]++|" * _SHALLOW_DEPTH + "(?!)" + r")*+[\]}]" * _SHALLOW_DEPTH
)


def may_contain_tag(tag: str) -> Column:
    """Return false only if ``meta`` definitely lacks the tag, allowing for Unicode-escaped hex digits in the JSON."""
    meta = F.col("meta")
    return meta.contains(tag) | meta.contains("\\u003") | meta.contains("\\u004")


def hash_bulk_data(meta: Column) -> Column:
    """Replace each large binary value with its digest, so that any two documents can be parsed and compared."""

    def append_digest(prefix: Column, bulk_value: Column) -> Column:
        replacement = F.concat(
            F.lit('"InlineBinary":"'),
            F.sha1(F.replace(bulk_value, F.lit("\\"))),
            F.lit('"'),
        )
        return F.concat_ws("", prefix, replacement)

    parts = F.zip_with(
        F.split(meta, _BULK_VALUE),
        F.regexp_extract_all(meta, F.lit(_BULK_VALUE), 1),
        append_digest,
    )
    return F.array_join(parts, "")


def _strip_bulk_data(meta: Column) -> Column:
    """Replace large binary values with a placeholder before parsing, since analyses only check for their presence."""
    stripped = F.regexp_replace(meta, _BULK_VALUE, '"InlineBinary":"AAAA"')
    return F.when(F.octet_length(meta) > _BULK_CHARS, stripped).otherwise(meta)


def _exceeds_parser_limits(meta: Column) -> Column:
    """Check whether rejected text may be a valid document that exceeds the parser's limits."""
    structure = F.regexp_replace(meta, _STRING, "")
    n_deep_levels = F.regexp_count(
        F.regexp_replace(structure, _SHALLOW, ""), F.lit(r"[\[{]")
    )
    return meta.rlike(r'(?s)\A\s*\{\s*".*\}\s*+\z') & (
        (F.octet_length(_strip_bulk_data(meta)) >= _PARSER_CHARS)
        | (n_deep_levels >= _PARSER_DEPTH - _SHALLOW_DEPTH)
        | structure.rlike(f"[0-9.]{{{_PARSER_DEPTH}}}")
    )


def _parse(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``df`` with a ``header`` column, and a predicate that is true if it holds exactly one strict JSON object.

    Spark's parser stops after the first value and ignores trailing text. To detect this, the document is
    parsed as the first item of an array whose second item, a checksum, is only reached if there is no trailing text.
    A document that exceeds the parser's limits fails the job instead of being treated as corrupt.
    """
    source = F.col("path") if "path" in df.columns else F.lit("a row")
    limit_error = F.raise_error(
        F.format_string(
            "The header of %s is too large or too deep to be parsed", source
        )
    )
    meta = F.col("meta")
    wrapped_json = F.concat(
        F.lit("["),
        _strip_bulk_data(meta),
        F.lit(","),
        F.col("_seal").cast("string"),
        F.lit("]"),
    )
    document = F.coalesce(
        F.try_parse_json(wrapped_json),
        F.when(_exceeds_parser_limits(meta), limit_error),
    )
    parsed_df = with_column_evaluated_once(
        df.withColumn("_seal", F.crc32(meta.cast("binary"))), _HEADER_COLUMN, document
    )
    checksum_matches = F.try_variant_get(_HEADER_COLUMN, "$[1]", "bigint") == F.col(
        "_seal"
    )
    return (
        parsed_df,
        checksum_matches
        & F.try_variant_get(_HEADER_COLUMN, _ROOT_PATH, "struct<>").isNotNull(),
    )


def with_header(df: DataFrame) -> DataFrame:
    """Add ``header``, which is null unless ``meta`` is exactly one strict JSON object with no duplicate keys."""
    parsed_df, is_valid = _parse(df)
    return parsed_df.withColumn(
        _HEADER_COLUMN, F.when(is_valid, F.col(_HEADER_COLUMN))
    ).drop("_seal")


def filter_parsable(df: DataFrame, mentioning: str | None = None) -> DataFrame:
    """Filter to rows with a parsable header and add the ``header`` column.

    Pass a tag as ``mentioning`` if only rows with that tag are needed. Most other rows are then dropped before parsing.
    """
    parsed_df, is_valid = _parse(
        df.filter(may_contain_tag(mentioning)) if mentioning else df
    )
    return parsed_df.filter(is_valid).drop("_seal")


def is_parsable() -> Column:
    """Check whether ``with_header`` successfully parsed the row's ``meta``."""
    return F.col(_HEADER_COLUMN).isNotNull()


def _as_text(variant: Column | str, path: str) -> Column:
    # Of all JSON types, only a string can be cast to binary.
    return F.try_variant_get(variant, path, "binary").cast("string")


def _as_number(variant: Column | str, path: str) -> Column:
    # A boolean also casts to 0.0 or 1.0, but unlike those numbers it does not cast to a timestamp.
    value = F.try_variant_get(variant, path, "double")
    is_boolean = (
        value.isin(0.0, 1.0) & F.try_variant_get(variant, path, "timestamp").isNull()
    )
    return F.when(_as_text(variant, path).isNull() & ~is_boolean, value)


def _first_value_path(*tags: str) -> str:
    return _ROOT_PATH + "".join(f"['{tag}'].Value[0]" for tag in tags)


def text(*tags: str) -> Column:
    """Return a tag's first value if it is a string. Multiple tags form a path through each sequence's first item."""
    return _as_text(_HEADER_COLUMN, _first_value_path(*tags))


def code(tag: str) -> Column:
    """Return a tag's text, trimmed and uppercased for comparing coded values such as the modality."""
    return ascii_upper(F.trim(text(tag)))


def number(tag: str) -> Column:
    """Return a tag's first value if it is a number."""
    return _as_number(_HEADER_COLUMN, _first_value_path(tag))


def get_integer(tag: str) -> Column:
    """Return a tag's first value if it is an integer, in any numeric notation, that fits in 64 bits."""
    decimal_value = F.try_variant_get(
        _HEADER_COLUMN, _first_value_path(tag), "decimal(38,19)"
    )
    return F.when(
        (number(tag) % 1 == 0) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def date(tag: str) -> Column:
    """Parse a tag's text as a date if it is a valid eight-digit calendar date."""
    return parse_date(text(tag))


def get_person_name(tag: str) -> Column:
    """Return the alphabetic group of a tag's first person name."""
    return _as_text(_HEADER_COLUMN, _first_value_path(tag) + ".Alphabetic")


def fingerprint(key: str = "hash") -> Column:
    """Return the string stored under ``hash`` or ``pixel_hash``."""
    return _as_text(_HEADER_COLUMN, f"{_ROOT_PATH}['{key}']")


def _get_tag_values(tag: str) -> Column:
    return F.try_variant_get(
        _HEADER_COLUMN, f"{_ROOT_PATH}['{tag}'].Value", "array<variant>"
    )


def texts(tag: str) -> Column:
    """Return all values of a tag, with null for non-string values."""
    return F.try_variant_get(
        _HEADER_COLUMN, f"{_ROOT_PATH}['{tag}'].Value", "array<binary>"
    ).cast("array<string>")


def numbers(tag: str) -> Column:
    """Return all values of a tag, with null for non-numeric values."""
    return F.transform(_get_tag_values(tag), value_number)


def get_sequence_texts(sequence_tag: str, tag: str) -> Column:
    """Return the text of ``tag`` in each item of a top-level sequence."""
    return F.transform(
        _get_tag_values(sequence_tag),
        lambda item: _as_text(item, f"$['{tag}'].Value[0]"),
    )


def top_level_map(value_type: str) -> Column:
    """Return the document as a map from its keys to ``value_type``. Values that cannot be cast are null."""
    return F.try_variant_get(_HEADER_COLUMN, _ROOT_PATH, f"map<string, {value_type}>")


def explode_texts(parsed_df: DataFrame) -> DataFrame:
    """Return one ``(tag, text)`` row for each top-level tag whose first value is a string."""
    return (
        parsed_df.select(
            F.explode(top_level_map("struct<Value: array<binary>>")).alias(
                "tag", "element"
            )
        )
        .select("tag", F.get("element.Value", 0).cast("string").alias("text"))
        .filter(F.col("text").isNotNull() & ~F.col("tag").isin(*HASH_KEYS))
    )


def value_text(value: Column) -> Column:
    """Return an item of an element's ``Value`` if it is a string."""
    return _as_text(value, "$")


def value_number(value: Column) -> Column:
    """Return an item of an element's ``Value`` if it is a number."""
    return _as_number(value, "$")


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add ``hash``, ``pixel_hash`` and ``n_tags`` (the count of other top-level keys) from freshly scanned ``meta``."""
    keys = F.json_object_keys("meta")
    return df.select(
        "*",
        F.json_tuple("meta", *HASH_KEYS).alias(*HASH_KEYS),
        F.array_size(F.array_except(keys, F.lit(list(HASH_KEYS)))).alias("n_tags"),
    )
