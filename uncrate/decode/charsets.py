"""Decode DICOM text according to Specific Character Set, tag 00080005 (PS3.3 C.12.1.1.2)."""

from __future__ import annotations

import re

# DICOM character sets: the last word of the defined term, the escape sequence that selects the set
# for the upper half of the code table, and the Python codec.
_CHARACTER_SETS = (
    ("100", b"-A", "latin_1"),
    ("101", b"-B", "iso8859_2"),
    ("109", b"-C", "iso8859_3"),
    ("110", b"-D", "iso8859_4"),
    ("144", b"-L", "iso8859_5"),
    ("127", b"-G", "iso8859_6"),
    ("126", b"-F", "iso8859_7"),
    ("138", b"-H", "iso8859_8"),
    ("148", b"-M", "iso8859_9"),
    ("203", b"-b", "iso8859_15"),
    ("166", b"-T", "tis_620"),
    ("13", b")I", "shift_jis"),
    ("149", b"$)C", "euc_kr"),
    ("58", b"$)A", "gb2312"),
    ("192", None, "utf_8"),
    ("GB18030", None, "gb18030"),
    ("GBK", None, "gbk"),
)
_CODEC_BY_TERM = {term: codec for term, _, codec in _CHARACTER_SETS}
_CODEC_BY_ESCAPE = {escape: codec for _, escape, codec in _CHARACTER_SETS if escape}
_CODECS_WITHOUT_EXTENSIONS = {
    codec for _, escape, codec in _CHARACTER_SETS if not escape
}

# Escape sequences that switch the lower half of the code table to two-byte kanji, and back.
_KANJI_ESCAPES = (b"$B", b"$(D")
_ROMAN_ESCAPES = (b"(B", b"(J")
_ESCAPE = re.compile(
    b"\x1b(%b)"
    % b"|".join(map(re.escape, (*_CODEC_BY_ESCAPE, *_KANJI_ESCAPES, *_ROMAN_ESCAPES)))
)
_BYTE_RANGE_RUN = re.compile(rb"[\x21-\x7e]+|[\x80-\xff]+|[\x00-\x20\x7f]+")
_LINE_ENDS = b"\n\f\r"

# The default repertoire is ASCII. Latin-1 is a superset that preserves any non-ASCII bytes a scanner writes.
DEFAULT_CODEC = "latin_1"


def initial_codec(character_set: bytes) -> str:
    """Return the codec that is active at the start of every value, given the raw bytes of tag 00080005."""
    words = re.findall(
        r"[A-Z0-9]+", character_set.partition(b"\\")[0].decode("latin_1").upper()
    )
    return _CODEC_BY_TERM.get(words[-1], DEFAULT_CODEC) if words else DEFAULT_CODEC


def decode_text(raw: bytes, codec: str, delimiters: bytes = b"") -> str:
    """Decode one element, following ISO 2022 escape sequences. Undecodable bytes become U+FFFD.

    The active codec resets to ``codec`` after each line ending and each of the ``delimiters``.
    """
    if b"\x1b" not in raw or codec in _CODECS_WITHOUT_EXTENSIONS:
        return raw.decode(codec, "replace")
    prefix, *tokens = _ESCAPE.split(raw)
    parts = [prefix.decode(codec, "replace")]
    active_codec = codec
    kanji_escape = None
    reset_bytes = set(delimiters + _LINE_ENDS)
    for escape, segment in zip(tokens[::2], tokens[1::2]):
        if escape in _CODEC_BY_ESCAPE:
            active_codec = _CODEC_BY_ESCAPE[escape]
        else:
            kanji_escape = escape if escape in _KANJI_ESCAPES else None
        for byte_run in _BYTE_RANGE_RUN.findall(segment):
            if kanji_escape and 0x21 <= byte_run[0] <= 0x7E:
                parts.append(
                    (b"\x1b" + kanji_escape + byte_run).decode(
                        "iso2022_jp_2", "replace"
                    )
                )
            else:
                parts.append(byte_run.decode(active_codec, "replace"))
                active_codec = (
                    active_codec if reset_bytes.isdisjoint(byte_run) else codec
                )
    return "".join(parts)
