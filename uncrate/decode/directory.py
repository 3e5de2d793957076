"""Stream the central directory of a ZIP archive (PKWARE APPNOTE 4.3.12 to 4.3.16).

Python's ``zipfile`` loads the whole directory into memory, which does not scale to many millions of members.
"""

from __future__ import annotations

import io
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from uncrate.decode.damage import BAD_ARCHIVE, DamagedInput

# These struct formats unpack only the required fields: sizes and offsets, plus flags, method and CRC for entries.
_END, _END_MARK = "<12xLL2x", b"PK\x05\x06"
_END_64 = "<4s36xQQ4s16x"
_END_64_MARKS = (b"PK\x06\x06", b"PK\x06\x07")
_ENTRY = "<4s4xHH4xLLLHHH8xL"
_ENTRY_MARK = b"PK\x01\x02"
_END_BYTES, _END_64_BYTES, _ENTRY_BYTES = map(struct.calcsize, (_END, _END_64, _ENTRY))

_MAX_FIELD_BYTES = 0xFFFF
_MAX_ENTRY_BYTES = _ENTRY_BYTES + 3 * _MAX_FIELD_BYTES
_MAX_MEMBER_BYTES = 1 << 62
_ZIP64_SENTINEL = 0xFFFFFFFF
_UTF8_FLAG = 0x800

CHUNK_BYTES = 8 << 20
# Sentinel for a member whose declared offset lies outside the archive.
INVALID_OFFSET = -1


class Entry(NamedTuple):
    """A member's central directory metadata, sufficient to decompress it in any task."""

    entry_no: int
    name: str
    offset: int
    method: int
    flags: int
    crc: int
    packed_size: int
    size: int


def read_directory(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterable[Entry]:
    """Return the entries of an archive. Folder entries are skipped but still consume an entry number.

    The whole directory is validated eagerly, so corruption raises from this call rather than during iteration.
    """
    try:
        start, end, prefix_size = _locate_directory(stream)
        if end - start <= chunk_bytes:
            return list(_iter_entries(stream, start, end, prefix_size, chunk_bytes))
        deque(_iter_entries(stream, start, end, prefix_size, chunk_bytes), maxlen=0)
    except (ValueError, struct.error) as error:
        raise DamagedInput(BAD_ARCHIVE, error) from error
    return _iter_entries(stream, start, end, prefix_size, chunk_bytes)


def _locate_directory(stream: BinaryIO) -> tuple[int, int, int]:
    """Return the central directory's start and end offsets, and the number of bytes prepended to the archive."""
    tail_start = max(
        0, stream.seek(0, io.SEEK_END) - _MAX_FIELD_BYTES - _END_BYTES - _END_64_BYTES
    )
    stream.seek(tail_start)
    tail = stream.read()
    eocd_offset = tail.rfind(
        _END_MARK, 0, max(0, len(tail) - _END_BYTES + len(_END_MARK))
    )
    if eocd_offset < 0:
        raise ValueError("there is no ZIP directory")
    size, declared_start = struct.unpack_from(_END, tail, eocd_offset)
    if eocd_offset >= _END_64_BYTES:
        signature, size_64, start_64, locator_signature = struct.unpack_from(
            _END_64, tail, eocd_offset - _END_64_BYTES
        )
        if (signature, locator_signature) == _END_64_MARKS:
            eocd_offset = eocd_offset - _END_64_BYTES
            size = size_64
            declared_start = start_64
    end = tail_start + eocd_offset
    if size > end:
        raise ValueError("the ZIP directory is longer than the file")
    return end - size, end, end - size - declared_start


def _iter_entries(
    stream: BinaryIO, start: int, end: int, prefix_size: int, chunk_bytes: int
) -> Iterator[Entry]:
    entry_no = 0
    while start < end:
        stream.seek(start)
        chunk = stream.read(min(end - start, chunk_bytes + _MAX_ENTRY_BYTES))
        position = 0
        while position < min(end - start, chunk_bytes):
            signature, flags, method, crc, packed_size, size, *lengths, offset = (
                struct.unpack_from(_ENTRY, chunk, position)
            )
            name_start = position + _ENTRY_BYTES
            name_end = name_start + lengths[0]
            position = name_start + sum(lengths)
            if _ZIP64_SENTINEL in (size, packed_size, offset):
                size, packed_size, offset = _apply_zip64_extra(
                    chunk[name_end : name_end + lengths[1]], size, packed_size, offset
                )
            if signature != _ENTRY_MARK or max(size, packed_size) > _MAX_MEMBER_BYTES:
                raise ValueError("the ZIP directory is garbled")
            name = chunk[name_start:name_end]
            entry_no += 1
            if not name.endswith(b"/"):
                encoding = "utf-8" if flags & _UTF8_FLAG or name.isascii() else "cp437"
                offset = (
                    offset + prefix_size
                    if 0 <= offset + prefix_size < end
                    else INVALID_OFFSET
                )
                yield Entry(
                    entry_no,
                    name.decode(encoding),
                    offset,
                    method,
                    flags,
                    crc,
                    packed_size,
                    size,
                )
        start += position


def _apply_zip64_extra(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while struct.unpack_from("<H", extra) != (1,):
        extra = extra[4 + struct.unpack_from("<H", extra, 2)[0] :]
    zip64_values = iter(
        struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
    )
    return [
        next(zip64_values) if value == _ZIP64_SENTINEL else value for value in values
    ]
