"""File access from inside a task, so that payloads never pass through the JVM or a shuffle."""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_READ_AHEAD_BYTES = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 16

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, whose path is not percent-encoded, to a file system and path."""
    match = _URI.fullmatch(uri)
    if match is None:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    scheme, authority, path = match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + path


def open_file(uri: str) -> BinaryIO:
    """Open a file for seekable reading. Small files are fetched in a single request."""
    filesystem, path = resolve_uri(uri)
    source = filesystem.open_input_file(path)
    if source.size() > _READ_AHEAD_BYTES:
        return io.BufferedReader(source, _READ_AHEAD_BYTES)
    with source:
        return io.BytesIO(source.read())


def file_exists(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).is_file


@contextmanager
def publishing(uri: str, staging_uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file under ``staging_uri``, so that retries are safe."""
    filesystem, temp_path = resolve_uri(f"{staging_uri}/{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolve_uri(uri)[1])
