"""Test the streaming ZIP central directory reader against Python's ``zipfile``."""

import io
import struct
import tracemalloc
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_archive
from uncrate.decode.archive import Member
from uncrate.decode.damage import DamagedInput
from uncrate.decode.directory import INVALID_OFFSET, read_directory


def list_with_zipfile(content: bytes) -> list[tuple]:
    fields = (
        "orig_filename",
        "header_offset",
        "compress_type",
        "flag_bits",
        "CRC",
        "compress_size",
        "file_size",
    )
    return [
        (entry_no, *(getattr(info, field) for field in fields))
        for entry_no, info in enumerate(
            zipfile.ZipFile(io.BytesIO(content)).infolist(), 1
        )
        if not info.orig_filename.endswith("/")
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("a/é画 ", min_size=1)),
    st.binary(max_size=50),
    st.integers(0, 0xFFFF),
    st.integers(1, 300),
)
def test_matches_zipfile_for_any_prefix_comment_and_chunk_size(
    names, prefix, comment_length, chunk_bytes
):
    base_archive = make_archive(*((name, name.encode()) for name in names))
    content = (
        prefix
        + base_archive[:-2]
        + struct.pack("<H", comment_length)
        + b"c" * comment_length
    )
    assert list(read_directory(io.BytesIO(content), chunk_bytes)) == list_with_zipfile(
        content
    )


def test_reads_zip64_sizes_and_offsets(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    members = [("small", b"1"), ("large", b"2" * 100), ("late", b"3")]
    stream = io.BytesIO(make_archive(*members))
    assert b"PK\x06\x06" in stream.getvalue()
    assert [
        (entry.name, Member(stream, entry).read())
        for entry in read_directory(stream, 1)
    ] == members


@settings(max_examples=2000, deadline=None, database=None)
@given(st.integers(0, 200), st.integers(0, 255))
def test_matches_zipfile_on_readable_fuzzed_archives(position, value):
    content = bytearray(make_archive(("a", b"1"), ("é/", b""), ("b", b"2")))
    content[-1 - position] = value
    try:
        expected = list_with_zipfile(bytes(content))
    except (zipfile.BadZipFile, NotImplementedError, ValueError):
        return
    end_record_offset = content.rfind(b"PK\x05\x06")
    assert list(read_directory(io.BytesIO(content))) == [
        (
            entry_no,
            name,
            offset if 0 <= offset < end_record_offset else INVALID_OFFSET,
            *rest,
        )
        for entry_no, name, offset, *rest in expected
    ]


def test_corrupt_last_directory_entry_raises_before_iteration():
    content = bytearray(make_archive(*((str(i), b"") for i in range(50))))
    content[content.rfind(b"PK\x01\x02")] = 0
    with pytest.raises(DamagedInput, match="bad_archive"):
        read_directory(io.BytesIO(content), chunk_bytes=100)


def test_memory_usage_is_bounded_for_large_directory():
    stream = io.BytesIO(
        make_archive(*((str(i), b"") for i in range(70_000)), method=zipfile.ZIP_STORED)
    )
    tracemalloc.start()
    try:
        n_members = sum(1 for _ in read_directory(stream, chunk_bytes=10_000))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_members == 70_000
    assert peak_bytes < 1_000_000
