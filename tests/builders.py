"""Build DICOM files, ZIP archives, directory trees and header rows. All names and values are synthetic."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import struct
import warnings
import zipfile
import zlib
from pathlib import Path

IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
EXPLICIT_SYNTAX = IMPLICIT_SYNTAX + ".1"
DEFLATED_SYNTAX = IMPLICIT_SYNTAX + ".1.99"
BIG_ENDIAN_SYNTAX = IMPLICIT_SYNTAX + ".2"
ENCAPSULATED_SYNTAX = IMPLICIT_SYNTAX + ".4.90"

BASE_TIMESTAMP = dt.datetime(2024, 6, 1, 12)
CATALOG_SCHEMA = "rowid bigint, path string, meta string, collection string, ingested_at timestamp_ntz"

_UNDEFINED_LENGTH = 0xFFFFFFFF
_NUMBER_FORMATS = {
    "US": "H",
    "SS": "h",
    "UL": "I",
    "SL": "i",
    "UV": "Q",
    "SV": "q",
    "FL": "f",
    "FD": "d",
    "AT": "H",
}


def encode_dataset(
    elements: dict, syntax: str = EXPLICIT_SYNTAX, undefined_lengths: bool = False
) -> bytes:
    """Encode ``{tag: (vr, value)}``. A value is text, bytes, numbers, sequence items or pixel fragments."""
    byte_order = ">" if syntax == BIG_ENDIAN_SYNTAX else "<"

    def pack_marker(element: int, length: int) -> bytes:
        return struct.pack(byte_order + "HHI", 0xFFFE, element, length)

    encoded = b""
    for tag, (vr, value) in sorted(elements.items()):
        is_delimited = False
        if vr == "SQ":
            items = [encode_dataset(item, syntax, undefined_lengths) for item in value]
            is_delimited = undefined_lengths
            body = b"".join(
                (
                    pack_marker(0xE000, _UNDEFINED_LENGTH)
                    + item
                    + pack_marker(0xE00D, 0)
                    if is_delimited
                    else pack_marker(0xE000, len(item)) + item
                )
                for item in items
            )
        elif isinstance(value, list) and vr == "OB":
            is_delimited, body = True, b"".join(
                pack_marker(0xE000, len(fragment)) + fragment for fragment in value
            )
        elif isinstance(value, list):
            body = struct.pack(byte_order + _NUMBER_FORMATS[vr] * len(value), *value)
        else:
            body = value.encode() if isinstance(value, str) else value
            body += (b"\0" if vr in ("UI", "OB", "UN") else b" ") * (len(body) % 2)
        length = _UNDEFINED_LENGTH if is_delimited else len(body)
        encoded += struct.pack(byte_order + "HH", int(tag[:4], 16), int(tag[4:], 16))
        if syntax == IMPLICIT_SYNTAX:
            encoded += struct.pack("<I", length)
        elif vr in "OB OD OF OL OV OW SQ SV UC UN UR UT UV".split():
            encoded += vr.encode() + struct.pack(byte_order + "HI", 0, length)
        else:
            encoded += vr.encode() + struct.pack(byte_order + "H", length)
        encoded += body + (pack_marker(0xE0DD, 0) if is_delimited else b"")
    return encoded


def make_dicom_file(
    elements: dict, syntax: str = EXPLICIT_SYNTAX, undefined_lengths: bool = False
) -> bytes:
    meta = encode_dataset({"00020010": ("UI", syntax)})
    body = encode_dataset(elements, syntax, undefined_lengths)
    if syntax == DEFLATED_SYNTAX:
        body = zlib.compress(body, wbits=-15)
    return (
        bytes(128)
        + b"DICM"
        + encode_dataset({"00020000": ("UL", [len(meta)])})
        + meta
        + body
    )


def make_image(
    image_id: int = 1, syntax: str = EXPLICIT_SYNTAX, more: dict | None = None
) -> bytes:
    """Build a small thin-slice CT image with its UID and pixel data derived from ``image_id``.

    ``more`` adds or overrides elements; a None value removes the tag.
    """
    elements = {
        "00080018": ("UI", f"2.25.{image_id}"),
        "00080060": ("CS", "CT"),
        "00100010": ("PN", "Madeup^Mia"),
        "00180050": ("DS", "1.25"),
        "00280002": ("US", [1]),
        "00280010": ("US", [2]),
        "00280011": ("US", [2]),
        "00280100": ("US", [16]),
        "7FE00010": ("OW", struct.pack("<Q", image_id)),
        **(more or {}),
    }
    return make_dicom_file(
        {tag: element for tag, element in elements.items() if element}, syntax
    )


def make_archive(
    *members: tuple[str, bytes],
    method: int = zipfile.ZIP_DEFLATED,
    bad_crc=(),
    encrypted=(),
) -> bytes:
    """Build a ZIP archive; ``bad_crc`` and ``encrypted`` list the 1-based entries to corrupt or flag as encrypted."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as writer:
        for entry_no, (name, content) in enumerate(members, 1):
            info = zipfile.ZipInfo(name)
            writer.writestr(info, content, method)
            info.CRC ^= entry_no in bad_crc
            info.flag_bits |= entry_no in encrypted
    return buffer.getvalue()


def make_series_archive(first_id: int, n_images: int) -> bytes:
    return make_archive(
        *(
            (f"{image_id}.dcm", make_image(image_id))
            for image_id in range(first_id, first_id + n_images)
        )
    )


def write_tree(
    root: Path, files: dict[str, bytes], modified: dt.datetime = BASE_TIMESTAMP
) -> str:
    root.mkdir(parents=True, exist_ok=True)
    mtime = modified.replace(tzinfo=dt.UTC).timestamp()
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (mtime, mtime))
    return str(root)


def document(values: dict) -> dict:
    """Build a DICOM JSON header from ``{key: value}``. Lists hold multiple values; tuples hold sequence items."""
    header = {}
    for key, value in values.items():
        if key.endswith("hash") or isinstance(value, dict):
            header[key] = value
        elif isinstance(value, tuple):
            header[key] = {"vr": "SQ", "Value": [document(item) for item in value]}
        else:
            items = value if isinstance(value, list) else [value]
            header[key] = {
                "vr": "DS" if items and isinstance(items[0], (int, float)) else "CS",
                "Value": items,
            }
    return header


def meta(values: dict) -> str:
    return json.dumps(document(values))
