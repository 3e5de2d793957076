"""Iterate over the members of a ZIP archive, or of one split of it, and pass each to a decoder."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from uncrate.decode.damage import BAD_MEMBER, DamagedInput
from uncrate.decode.directory import INVALID_OFFSET, Entry, read_directory

MEMBER_METADATA_FIELDS = (
    ("entry_no", pa.int32()),
    ("member", pa.string()),
    ("damage", pa.string()),
)

_LOCAL_HEADER_BYTES = 30
_ENCRYPTED_FLAGS = 0x41
_FORMAT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    NotImplementedError,
    OverflowError,
    ValueError,
)
# Only the bzip2 decompressor reports corrupt data as an OSError, with this message.
_CORRUPT_BZIP2 = "Invalid data stream"

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 4096


def seek_compressed_data(stream: BinaryIO, entry: Entry) -> int:
    """Seek past a member's local header and return the offset of its compressed data."""
    header = b""
    if entry.offset != INVALID_OFFSET:
        stream.seek(entry.offset)
        header = stream.read(_LOCAL_HEADER_BYTES)
    if len(header) < _LOCAL_HEADER_BYTES or not header.startswith(b"PK\x03\x04"):
        raise DamagedInput(BAD_MEMBER, "the local header is missing")
    return stream.seek(sum(struct.unpack_from("<HH", header, 26)), io.SEEK_CUR)


class Member(NamedTuple):
    """A member of an open archive, or a standalone file if ``entry`` is None."""

    stream: BinaryIO
    entry: Entry | None

    @contextmanager
    def open(self) -> Iterator[BinaryIO]:
        """Open a stream of the decompressed bytes. The checksum is verified at EOF."""
        entry = self.entry
        if entry is None:
            yield self.stream
            return
        if entry.flags & _ENCRYPTED_FLAGS:
            raise DamagedInput(BAD_MEMBER, "the member is encrypted")
        info = zipfile.ZipInfo(entry.name)
        info.compress_type, info.CRC = entry.method, entry.crc
        info.compress_size, info.file_size = entry.packed_size, entry.size
        try:
            seek_compressed_data(self.stream, entry)
            yield zipfile.ZipExtFile(self.stream, "r", info)
        except _FORMAT_ERRORS as error:
            raise DamagedInput(BAD_MEMBER, error) from error
        except OSError as error:
            if str(error) != _CORRUPT_BZIP2:
                raise
            raise DamagedInput(BAD_MEMBER, error) from error

    def read(self) -> bytes:
        with self.open() as decompressed:
            return decompressed.read()


class Decoder:
    """Decodes a member into rows with the schema ``fields``. This base class returns the member's raw bytes."""

    fields: tuple[tuple[str, pa.DataType], ...] = (("content", pa.binary()),)
    # Whether to stop reading a file after its first decoded row.
    stops_early = False

    def __init__(self, suffix: str = ""):
        self.suffix = suffix.lower()

    def wants(self, member_name: str) -> bool:
        """Return whether the name ends with the suffix, ignoring case. Other members are never decompressed."""
        return member_name.lower().endswith(self.suffix)

    def is_loose(self, path: str) -> bool:
        """Return whether to decode this file directly instead of opening it as an archive."""
        return False

    def rows(self, member: Member) -> Iterable[tuple]:
        """Decode the member into rows. Any ``DamagedInput`` must be raised before the first row."""
        return [(member.read(),)]

    def weigh(self, row: tuple) -> int:
        """Estimate a row's size in bytes, for limiting batch sizes."""
        return sum(len(value) for value in row if isinstance(value, (str, bytes)))


class DigestDecoder(Decoder):
    """Returns one row per member with its SHA-1 and size. The content is streamed and never leaves the task."""

    fields = (("sha1", pa.string()), ("size", pa.int64()))

    def rows(self, member: Member) -> list[tuple]:
        digest, size = hashlib.sha1(), 0
        with member.open() as decompressed:
            while block := decompressed.read(_BATCH_BYTES):
                digest.update(block)
                size += len(block)
        return [(digest.hexdigest(), size)]


def select_entries(stream: BinaryIO, decoder: Decoder) -> Iterator[Entry]:
    """Return the entries that the decoder accepts. Raises immediately if the central directory is corrupt."""
    return filter(lambda entry: decoder.wants(entry.name), read_directory(stream))


DecodeResult = tuple[int, str | None, str | None, tuple | None]


def decode_file(
    path: str,
    stream: BinaryIO,
    decoder: Decoder,
    strict: bool,
    entries: Iterable[Entry] | None = None,
) -> Iterator[DecodeResult]:
    """Yield ``(entry_no, member, damage, row)`` for a whole file, or only for the given entries.

    Decoding a whole file always yields a result with entry number 0, so that empty and unreadable archives can be
    tracked. A corrupt archive or member is reported and skipped, or raises an error if ``strict`` is set.
    """

    def handle_corruption(
        entry_no: int, name: str | None, error: DamagedInput
    ) -> DecodeResult:
        if strict:
            location = path if name is None else f"{path}::{name}"
            raise DamagedInput(error.reason, f"{location} ({error.detail})") from error
        return entry_no, name, error.reason, None

    members: Iterable[Entry | None] = entries or ()
    if entries is None and decoder.is_loose(path):
        members = [None]
    elif entries is None:
        try:
            members = select_entries(stream, decoder)
            yield 0, None, None, None
        except DamagedInput as error:
            yield handle_corruption(0, None, error)

    for entry in members:
        entry_no, name = (entry.entry_no, entry.name) if entry else (0, None)
        try:
            for row in decoder.rows(Member(stream, entry)):
                yield entry_no, name, None, row
                if decoder.stops_early:
                    return
        except DamagedInput as error:
            yield handle_corruption(entry_no, name, error)


def iter_batches(
    items: Iterable,
    estimate_size: Callable[..., int],
    max_bytes: int = _BATCH_BYTES,
    max_items: int = _BATCH_ROWS,
) -> Iterator[list]:
    """Group items into batches, flushing each once it reaches ``max_bytes`` or ``max_items``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += estimate_size(item)
        if size >= max_bytes or len(batch) >= max_items:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
