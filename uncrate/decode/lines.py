"""Split archive members into blocks of raw lines. Decoding, line numbering and further processing run in Spark."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa

from uncrate.decode.archive import Decoder, Member

BLOCK_BYTES = 256 << 10
IN_MEMORY_BYTES = 64 << 20


def _read_to_end(stream) -> None:
    while stream.read(BLOCK_BYTES):
        pass


class FirstLineDecoder(Decoder):
    """Emits one row per valid member with its first line, which is empty for an empty member."""

    fields = (("first_line", pa.binary()),)

    def rows(self, member: Member) -> list[tuple]:
        with member.open() as stream:
            first_line = stream.readline()
            _read_to_end(stream)
        return [(first_line,)]


class LineBlockDecoder(Decoder):
    """Emits blocks of lines, preserving line endings. An empty member produces one empty block.

    Each block also includes the lines just before and after it, and the member's first line. A search or CSV load
    can therefore process blocks independently, without a shuffle to group lines by member.
    A line that starts with ``continuation`` stays in the same block as the previous line.
    """

    fields = (
        ("lines", pa.list_(pa.binary())),
        ("lines_before", pa.int64()),
        ("first_line", pa.binary()),
        ("previous_line", pa.binary()),
        ("next_line", pa.binary()),
    )

    def __init__(
        self,
        suffix: str = "",
        block_bytes: int = BLOCK_BYTES,
        in_memory_bytes: int = IN_MEMORY_BYTES,
        continuation: bytes | None = None,
    ):
        super().__init__(suffix)
        self.continuation = continuation
        self.block_bytes = block_bytes
        self.in_memory_bytes = in_memory_bytes

    def rows(self, member: Member) -> Iterator[tuple]:
        if member.entry.size <= self.in_memory_bytes:
            yield from self._blocks(io.BytesIO(member.read()))
            return
        # A corrupt member must emit no lines, but the checksum needs a full read. Verify it first, then stream.
        with member.open() as stream:
            _read_to_end(stream)
        with member.open() as stream:
            yield from self._blocks(io.BufferedReader(stream, BLOCK_BYTES))

    def weigh(self, row: tuple) -> int:
        return sum(map(len, row[0])) + super().weigh(row)

    def _blocks(self, stream) -> Iterator[tuple]:
        lines = stream.readlines(self.block_bytes)
        lines_before = 0
        first_line = lines[0] if lines else None
        previous_line = None
        while True:
            while (
                (line := stream.readline())
                and self.continuation
                and line.startswith(self.continuation)
            ):
                lines.append(line)
            next_block = line and [line, *stream.readlines(self.block_bytes)]
            yield lines, lines_before, first_line, previous_line, (
                next_block[0] if next_block else None
            )
            if not next_block:
                return
            lines_before += len(lines)
            previous_line, lines = lines[-1], next_block
