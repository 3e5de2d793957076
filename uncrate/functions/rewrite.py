"""Arrow UDFs for the two header transformations that Spark's JSON functions cannot express."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"

_LEGACY_TOKEN = re.compile(
    r"""'((?:[^'\\]++|\\.)*+)'|"((?:[^"\\]++|\\.)*+)"|None""", re.DOTALL
)
_LEGACY_ESCAPE = re.compile(r"""\\(x[0-9A-Fa-f]{2}|U[0-9A-Fa-f]{8}|.)|\"""", re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_ODD_DIGITS = frozenset("13579BDFbdf")
# Numbers are parsed as strings wrapped in this sentinel so that their exact formatting survives the round trip.
_NUMBER_SENTINEL = uuid.uuid4().hex


def _wrap_number(number: str) -> str:
    return _NUMBER_SENTINEL + number + _NUMBER_SENTINEL


def _load(text: str) -> dict | None:
    """Parse ``text`` as a single strict JSON object. Return None if it is invalid or has duplicate keys."""
    try:
        document = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_wrap_number,
            parse_int=_wrap_number,
            parse_constant=int,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _dump(document: dict) -> str:
    text = json.dumps(
        document, ensure_ascii=False, separators=(",", ":"), check_circular=False
    )
    text = text.replace('"' + _NUMBER_SENTINEL, "").replace(_NUMBER_SENTINEL + '"', "")
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub(lambda found: json.dumps(found[0])[1:-1], text)
    )


def _convert_legacy_escape(found: re.Match) -> str:
    escape = found[1]
    if escape is None:
        return '\\"'
    if len(escape) > 1:
        return json.dumps(chr(int(escape[1:], 16)))[1:-1]
    return "'" if escape == "'" else found[0]


def _convert_legacy_token(found: re.Match) -> str:
    if found.lastindex is None:
        return "null"
    return (
        '"' + _LEGACY_ESCAPE.sub(_convert_legacy_escape, found[found.lastindex]) + '"'
    )


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    document = dict(pairs)
    if len(document) != len(pairs):
        raise ValueError("a key is repeated")
    return document


def repair_legacy_text(text: str) -> str | None:
    """Convert legacy-format text to strict JSON. Return None unless it is a single complete object.

    The legacy format allows single quotes, ``None`` and the escapes ``\\'``, ``\\xNN`` and ``\\UNNNNNNNN``. The legacy
    writer hashed empty input, so a ``hash`` equal to ``EMPTY_SHA1`` is dropped.
    """
    try:
        document = _load(_LEGACY_TOKEN.sub(_convert_legacy_token, text))
    except (ValueError, OverflowError):
        return None
    if document is None:
        return None
    if document.get("hash") == EMPTY_SHA1:
        del document["hash"]
    return _dump(document)


def _apply_rewrite(
    rewrite: Callable[[str], object], paths: pa.Array, texts: pa.Array
) -> Iterator:
    """Yield ``rewrite(text)`` for each text that could be a complete object, and None for the rest."""
    for index, text in enumerate(texts.to_pylist()):
        try:
            yield rewrite(text) if text and text.rstrip().endswith("}") else None
        except RecursionError:
            raise ValueError(
                f"The header of {paths[index]} is too deep to be rewritten"
            ) from None


def legacy_to_json(path: Column, meta: Column) -> Column:
    """Apply ``repair_legacy_text`` to the ``meta`` column."""

    @F.arrow_udf("string")
    def repair(paths: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(_apply_rewrite(repair_legacy_text, paths, texts), pa.string())

    return repair(path, meta)


def _prune(document: dict, tags: Collection[str], keep_parent: bool) -> tuple[int, int]:
    """Remove identifying elements in place and return the counts of retained and removed elements."""
    n_left = n_removed = 0
    for tag, element in list(document.items()):
        if not isinstance(element, dict):
            continue
        vr = element.get("vr")
        keep = keep_parent and not (
            vr == "PN" or tag in tags or tag[3:4] in _ODD_DIGITS
        )
        if keep:
            n_left += 1
        else:
            n_removed += 1
            del document[tag]
        if vr == "SQ" and isinstance(element.get("Value"), list):
            for item in element["Value"]:
                nested_left, nested_removed = (
                    _prune(item, tags, keep) if isinstance(item, dict) else (0, 0)
                )
                n_left = n_left + nested_left
                n_removed = n_removed + nested_removed
    return n_left, n_removed


def without_identifiers(path: Column, meta: Column, tags: Collection[str]) -> Column:
    """De-identify a header by removing person names, private tags and ``tags``.

    Returns a ``(meta, n_left, n_removed)`` struct, or null if the header cannot be parsed.
    """
    tags_to_remove = frozenset(tags)
    result_type = pa.struct(
        [("meta", pa.string()), ("n_left", pa.int32()), ("n_removed", pa.int32())]
    )

    def deidentify(text: str) -> tuple | None:
        if (document := _load(text)) is None:
            return None
        counts = _prune(document, tags_to_remove, True)
        return _dump(document), *counts

    @F.arrow_udf("meta string, n_left int, n_removed int")
    def prune(paths: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(_apply_rewrite(deidentify, paths, texts), result_type)

    return prune(path, meta)
