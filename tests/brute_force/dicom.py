"""A deliberately naive reference DICOM parser that reads a stream byte by byte."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
import struct
import zlib
from types import SimpleNamespace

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
}
# Python codec for each DICOM character set, keyed by the last word of its name or by its escape sequence.
_CODECS = {
    **{
        name: f"iso8859-{part}"
        for part, name in enumerate("100 101 109 110 144 127 126 138 148".split(), 1)
    },
    "166": "tis-620",
    "13": "shift_jis",
    "192": "utf-8",
    "GB18030": "gb18030",
    "GBK": "gbk",
    "149": "euc_kr",
    "58": "gb2312",
    ")I": "shift_jis",
    "$)C": "euc_kr",
    "$)A": "gb2312",
    "-A": "iso8859-1",
    "-B": "iso8859-2",
    "-F": "iso8859-7",
    "-L": "iso8859-5",
}


def sha1(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()


class _Stream(io.BytesIO):
    def __init__(
        self, content: bytes, byte_order: str = "<", dictionary: dict | None = None
    ):
        super().__init__(content)
        self.size = len(content)
        self.order = byte_order
        self.dictionary = dictionary

    def take(self, n_bytes: int) -> bytes:
        if self.tell() + n_bytes > self.size:
            raise EOFError
        return self.read(n_bytes)

    def number(self, format_char: str) -> int:
        return struct.unpack(
            self.order + format_char,
            self.take(struct.calcsize(self.order + format_char)),
        )[0]

    def part(self, length: int) -> _Stream:
        return (
            self
            if length == _UNDEFINED_LENGTH
            else _Stream(self.take(length), self.order, self.dictionary)
        )

    def elements(self):
        """Yield ``(tag, vr, bytes or items, has_undefined_length)`` until EOF or an item delimiter."""
        while self.tell() < self.size:
            tag = f"{self.number('H'):04X}{self.number('H'):04X}"
            if tag == "FFFEE00D":
                self.take(4)
                return
            if self.dictionary is not None:
                length = self.number("I")
                vr = self.dictionary.get(
                    tag, "SQ" if length == _UNDEFINED_LENGTH else "UN"
                )
            else:
                vr, length = self.take(2).decode(), self.number("H")
                if vr[0] == "O" or vr in ("SQ", "SV", "UC", "UN", "UR", "UT", "UV"):
                    length = self.number("I")
            if vr == "SQ":
                yield tag, vr, [
                    list(item.elements()) for item in self.part(length).items(length)
                ], length == _UNDEFINED_LENGTH
            elif length == _UNDEFINED_LENGTH:
                start = self.tell()
                list(self.items(length))
                yield tag, vr, self.getvalue()[start : self.tell() - 8], True
            else:
                yield tag, vr, self.take(length), False

    def items(self, length: int):
        while length == _UNDEFINED_LENGTH or self.tell() < self.size:
            _ = self.number("H")
            marker = self.number("H")
            item_length = self.number("I")
            if marker == 0xE0DD:
                return
            yield self.part(item_length)


def _decode_text(raw: bytes, character_set: bytes, delimiters: str) -> str:
    """Decode text, using separate lower (G0) and upper (G1) codecs per character if it has ISO 2022 escapes."""
    first_charset = character_set.split(b"\\")[0].strip().split(b" ")[-1].decode()
    g1_codec = initial_codec = _CODECS.get(first_charset, "latin-1")
    if b"\x1b" not in raw:
        return raw.decode(initial_codec)
    text, kanji_prefix = "", None
    while raw:
        if escape := re.match(rb"\x1b([$()-]+.)", raw):
            sequence, raw = escape[1].decode(), raw[escape.end() :]
            g1_codec = _CODECS.get(sequence, g1_codec)
            kanji_prefix = (
                kanji_prefix
                if sequence in _CODECS
                else {"$B": b"", "$(D": b"\x8f"}.get(sequence)
            )
        elif kanji_prefix is not None and 0x20 < raw[0] < 0x7F:
            text, raw = (
                text
                + (kanji_prefix + bytes(byte | 0x80 for byte in raw[:2])).decode(
                    "euc_jp"
                ),
                raw[2:],
            )
        else:
            width = 2 if raw[0] > 0x7F and g1_codec in ("euc_kr", "gb2312") else 1
            text, raw = text + raw[:width].decode(g1_codec), raw[width:]
            g1_codec = initial_codec if text[-1] in delimiters else g1_codec
    return text


def _build_document(elements: list, byte_order: str, parent_context: dict) -> dict:
    document = {}
    context = parent_context | {tag: raw for tag, _, raw, _ in elements}
    for tag, vr, raw, _ in elements:
        key = "Value"
        if " or " in vr:
            vr = (
                "OW"
                if "OW" in vr
                else "SS" if context.get("00280103") == b"\1\0" else "US"
            )
        if vr == "SQ":
            value = [_build_document(item, byte_order, context) for item in raw]
        elif vr[0] == "O" or vr == "UN":
            key, value = "InlineBinary", base64.b64encode(raw).decode()
        elif vr in _NUMBER_FORMATS:
            value = [
                x if math.isfinite(x) else None
                for (x,) in struct.iter_unpack(byte_order + _NUMBER_FORMATS[vr], raw)
            ]
        elif vr == "AT":
            value = [
                "{:04X}{:04X}".format(*pair)
                for pair in struct.iter_unpack(byte_order + "HH", raw)
            ]
        else:
            is_single_valued = vr in ("LT", "ST", "UR", "UT")
            delimiters = "\r\n" + "\\" * (not is_single_valued) + "^=" * (vr == "PN")
            text = _decode_text(raw, context.get("00080005", b""), delimiters).rstrip(
                "\0 "
            )
            value = text and (
                [text]
                if is_single_valued
                else [part.rstrip("\0 ") or None for part in text.split("\\")]
            )
            if vr in ("DS", "IS"):
                value = [
                    part if part.isalpha() else (float if vr == "DS" else int)(part)
                    for part in value
                ]
            elif vr == "PN":
                groups = ("Alphabetic", "Ideographic", "Phonetic")
                value = [
                    {
                        group: part
                        for group, part in zip(groups, name.split("="))
                        if part
                    }
                    for name in value
                ]
        document[tag] = {"vr": vr, key: value} if value else {"vr": vr}
    return document


def read_image(content: bytes, dictionary: dict) -> SimpleNamespace | str:
    """Return the parsed image with its unfiltered document, or an error code if the file is invalid."""
    if content[128:132] != b"DICM":
        return "not_dicom"
    try:
        body_offset = 144 + _Stream(content[140:144]).number("I")
        meta = {
            tag: raw for tag, _, raw, _ in _Stream(content[132:body_offset]).elements()
        }
        syntax = meta["00020010"].decode().rstrip("\0 ")
        body = (
            zlib.decompress(content[body_offset:], -15)
            if syntax.endswith(".1.99")
            else content[body_offset:]
        )
        byte_order = ">" if syntax == "1.2.840.10008.1.2.2" else "<"
        elements = list(
            _Stream(
                body, byte_order, dictionary if syntax == "1.2.840.10008.1.2" else None
            ).elements()
        )
    except (EOFError, KeyError, zlib.error):
        return "bad_dicom"
    top_level_elements = {
        tag: (raw, has_undefined_length)
        for tag, _, raw, has_undefined_length in elements
    }
    document = _build_document(elements, byte_order, {})
    pixels, encapsulated = top_level_elements.get("7FE00010", (None, None))
    hashes = {
        "hash": sha1(content),
        "pixel_hash": None if pixels is None else sha1(pixels),
    }
    document |= {key: digest for key, digest in hashes.items() if digest}
    return SimpleNamespace(
        document=document,
        syntax=syntax,
        pixels=pixels,
        encapsulated=encapsulated,
        **hashes,
    )
