"""Represent a text column within a task as one UTF-8 byte array, for vectorized tokenization without a row loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from uncrate.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    mix64,
    offsets_of,
    expand_counts,
)

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Limit the slice size so that the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_SLICE_TEXTS = 2048


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span. Spans must be non-empty."""
    n_chunks = (ends - starts + 7) >> 3
    span_idx, chunk_idx = expand_counts(n_chunks)
    positions = starts[span_idx] + 8 * chunk_idx
    excess_bits = 8 * np.maximum(positions + 8 - ends[span_idx], 0).astype(np.uint64)
    hashes = mix64(
        (sliding_uint64(data)[positions] << excess_bits)
        + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    return np.add.reduceat(hashes, offsets_of(n_chunks)[:-1])


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a binary array with the bytes of each span."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def joined(self) -> Words:
        """Return the words joined by single spaces, with one leading and one trailing space."""
        space_positions = offsets_of(self.ends - self.starts + 1)
        is_word_byte = np.ones(space_positions[-1] + 1, bool)
        is_word_byte[space_positions] = False
        data = np.full(len(is_word_byte), SPACE, np.uint8)
        data[is_word_byte] = np.frombuffer(
            self.data.tobytes().translate(None, b" "), np.uint8
        )
        return Words(data, space_positions[:-1] + 1, space_positions[1:], self.offsets)


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a hash of every sequence of ``shingle_size`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer: text ``t`` is ``data[offsets[t]:offsets[t + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slices(self) -> Iterator[Texts]:
        """Yield the texts in order, in slices of about a megabyte, without splitting any text."""
        slice_starts = np.flatnonzero(
            mark_run_starts(
                self.offsets[:-1] // _SLICE_BYTES, np.arange(len(self)) // _SLICE_TEXTS
            )
        )
        for start, stop in pairwise([*slice_starts, len(self)]):
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def words(self, separators: bytes) -> Words:
        """Split the texts on ``separators``, which must include the space, and lowercase ASCII letters."""
        translation_table = bytes(
            SPACE if byte in separators else byte for byte in range(256)
        ).lower()
        data = np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)
        is_word_byte = data != SPACE
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Remove the spans and return a binary array. Spans must be sorted, disjoint, and each within one text."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        remaining_bytes = self.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        offsets = (
            self.offsets
            - offsets_of(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def map_texts(
    text: Column,
    result_type: str,
    func: Callable[[Iterator[Texts]], Iterator[pa.Array]],
) -> Column:
    """Map each text to one value with an Arrow UDF. ``func`` is called once per task and yields an array per slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            text_slice for batch in batches for text_slice in Texts.of(batch).slices()
        )

    return F.arrow_udf(apply, result_type)(text.cast("string"))
