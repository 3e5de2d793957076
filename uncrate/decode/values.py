"""Render the raw bytes of DICOM elements as DICOM JSON (PS3.18 Annex F) or as a list of values."""

from __future__ import annotations

import base64
import math
import re
import struct
from collections.abc import Iterable
from itertools import chain
from json.encoder import encode_basestring

from uncrate.decode.charsets import decode_text

# Value representations (VR), grouped by how they are decoded.
_NUMBER_FORMATS = {
    "FD": "d",
    "FL": "f",
    "SL": "i",
    "SS": "h",
    "SV": "q",
    "UL": "I",
    "US": "H",
    "UV": "Q",
}
_BINARY_VRS = frozenset("OB OD OF OL OV OW UN".split())
_SINGLE_VALUE_TEXT_VRS = frozenset("LT ST UR UT".split())
_MULTI_VALUE_TEXT_VRS = frozenset("AE AS CS DA DS DT IS LO PN SH TM UC UI".split())
KNOWN_VRS = frozenset(
    {
        "AT",
        "SQ",
        *_NUMBER_FORMATS,
        *_BINARY_VRS,
        *_SINGLE_VALUE_TEXT_VRS,
        *_MULTI_VALUE_TEXT_VRS,
    }
)

NAME_GROUPS = ("Alphabetic", "Ideographic", "Phonetic")

_PADDING = " \0"
_INTEGER = re.compile(r" *[+-]?[0-9]{1,64}")
_DECIMAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _finite_or_none(number: float) -> float | None:
    return number if math.isfinite(number) else None


def _unpack(fmt: str, raw: bytes):
    return struct.iter_unpack(fmt, raw[: len(raw) - len(raw) % struct.calcsize(fmt)])


def _parse_text_value(vr: str, text: str):
    """Parse one value of a text element. Non-numeric text in a numeric VR stays a string to avoid data loss."""
    if not text:
        return None
    if vr == "PN":
        return {
            group: name for group, name in zip(NAME_GROUPS, text.split("=", 2)) if name
        } or None
    if vr == "IS" and _INTEGER.fullmatch(text):
        return int(text)
    if vr in ("DS", "IS") and _DECIMAL.fullmatch(text):
        return _finite_or_none(float(text))
    if vr in ("DS", "IS") and text.lstrip(" +-").lower() in ("nan", "inf", "infinity"):
        return None
    return text


def _decode_values(vr: str, raw: bytes, byte_order: str, codec: str) -> list:
    if vr in _NUMBER_FORMATS:
        return [
            _finite_or_none(number)
            for (number,) in _unpack(byte_order + _NUMBER_FORMATS[vr], raw)
        ]
    if vr == "AT":
        return [
            f"{group:04X}{element:04X}"
            for group, element in _unpack(byte_order + "HH", raw)
        ]
    delimiters = (
        b"" if vr in _SINGLE_VALUE_TEXT_VRS else b"\\^=" if vr == "PN" else b"\\"
    )
    text = decode_text(raw, codec, delimiters).rstrip(_PADDING)
    if not text:
        return []
    if vr in _SINGLE_VALUE_TEXT_VRS:
        return [text]
    return [_parse_text_value(vr, part.rstrip(_PADDING)) for part in text.split("\\")]


def _value_to_json(value) -> str:
    """Serialize a value to JSON. Several times faster than a generic encoder, whose setup dominates at this size."""
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f'"{group}":{encode_basestring(name)}' for group, name in value.items()
            )
            + "}"
        )
    return "null" if value is None else repr(value)


class JsonRenderer:
    """Renders each element as the string ``"tag":{...}``, and a sequence item or full header as a JSON object."""

    def element(
        self, tag: str, vr: str, raw: bytes, byte_order: str, codec: str
    ) -> str:
        """Render a non-sequence element. Never raises on malformed content."""
        if vr in _BINARY_VRS:
            content = (
                f',"InlineBinary":"{base64.b64encode(raw).decode()}"' if raw else ""
            )
        else:
            values = _decode_values(vr, raw, byte_order, codec)
            content = (
                ',"Value":[' + ",".join(map(_value_to_json, values)) + "]"
                if values
                else ""
            )
        return f'"{tag}":{{"vr":"{vr}"{content}}}'

    def sequence(self, tag: str, items: list[str]) -> str:
        content = f',"Value":[{",".join(items)}]' if items else ""
        return f'"{tag}":{{"vr":"SQ"{content}}}'

    def document(self, elements: Iterable[str]) -> str:
        return "{" + ",".join(elements) + "}"


class ValueListRenderer:
    """Renders elements as lists of ``(location, value_no, vr, text, number)``, with ``value_no`` 0 for no value."""

    def element(
        self, tag: str, vr: str, raw: bytes, byte_order: str, codec: str
    ) -> list[tuple]:
        values = (
            [base64.b64encode(raw).decode()] * bool(raw)
            if vr in _BINARY_VRS
            else _decode_values(vr, raw, byte_order, codec)
        )
        rows = [
            (tag, value_no, vr, *_text_and_number(value))
            for value_no, value in enumerate(values, 1)
        ]
        return rows or [(tag, 0, vr, None, None)]

    def sequence(self, tag: str, items: list[list[tuple]]) -> list[tuple]:
        nested = (
            (f"{tag}/{item_no}/{path}", *rest)
            for item_no, item in enumerate(items, 1)
            for path, *rest in item
        )
        return [(tag, 0, "SQ", None, None), *nested]

    def document(self, elements: Iterable[list[tuple]]) -> list[tuple]:
        return list(chain.from_iterable(elements))


Renderer = JsonRenderer | ValueListRenderer


def _text_and_number(value) -> tuple[str | None, float | None]:
    if isinstance(value, dict):
        return "=".join(value.get(group, "") for group in NAME_GROUPS).rstrip("="), None
    return (
        (value, None)
        if value is None or isinstance(value, str)
        else (None, float(value))
    )
