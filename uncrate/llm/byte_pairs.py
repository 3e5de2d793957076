"""Byte-level BPE tokenization with tiktoken, using ranks from a local file and no special tokens."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from uncrate.llm.arrays import make_list_array, offsets_of, make_struct_array
from uncrate.llm.texts import Texts, map_texts

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks ahead across the start of whitespace or the end of a run of letters.
_SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z一-龥])(?=[0-9.,;:、。，])"
_SEGMENT_CHARS = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a BPE rank file, with one base64-encoded token and its ID per line."""

    rank_lines: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read the rank file once on the driver. Its contents are sent to executors with the tasks."""
        return cls(Path(path).read_bytes())


def split_at_token_boundaries(
    text: str, segment_chars: int = _SEGMENT_CHARS
) -> Iterator[str]:
    """Split ``text`` into segments of about ``segment_chars`` characters without changing its tokenization."""
    start = 0
    while len(text) - start > segment_chars and (
        boundary := regex.search(_SAFE_BOUNDARY, text, pos=start + segment_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    def __init__(self, vocabulary: Vocabulary):
        fields = vocabulary.rank_lines.split()
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        self.encodings: dict[str, tiktoken.Encoding] = {}

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self.encodings:
            self.encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self.encodings[pattern]

    def _encode_segment(self, segment: str) -> list[int]:
        if len(segment) <= 4 * _SEGMENT_CHARS:
            return self._splitting_by(SPLIT_PATTERN).encode_ordinary(segment)
        # Pre-tokenize in Python: a very long run of whitespace would overflow the stack in tiktoken's regex engine.
        no_split_encoding = self._splitting_by(r"(?s).+")
        return [
            token
            for match in regex.finditer(SPLIT_PATTERN, segment)
            for token in no_split_encoding.encode_ordinary(match[0])
        ]

    def encode(self, text: bytes) -> np.ndarray:
        segments = split_at_token_boundaries(text.decode(errors="replace"))
        return np.concatenate(
            [np.array(self._encode_segment(segment), np.int32) for segment in segments]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        return self._splitting_by(SPLIT_PATTERN).decode_bytes(ids.tolist())

    def encode_all(self, texts: Texts) -> pa.ListArray:
        encoded = [self.encode(text) for text in texts]
        return make_list_array(
            offsets_of(np.array([len(ids) for ids in encoded])), np.concatenate(encoded)
        )

    def decode_all(self, column: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                self.decode(ids.values.to_numpy()) if ids.is_valid else b""
                for ids in column
            ],
            pa.binary(),
        )

    def round_trip(self, texts: Texts) -> pa.StructArray:
        encoded = [self.encode(text) for text in texts]
        return make_struct_array(
            packed_ids=pa.array(
                [ids.astype("<u4").tobytes() for ids in encoded], pa.binary()
            ),
            decoded=pa.array([self.decode(ids) for ids in encoded], pa.binary()),
        )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text as token IDs. Null or empty text yields no tokens, and invalid UTF-8 becomes U+FFFD."""
    return map_texts(
        text, "array<int>", lambda batches: map(_Codec(vocabulary).encode_all, batches)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to raw bytes, which may end mid-character. Null yields empty bytes; unknown IDs raise."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(vocabulary).decode_all, batches)

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one pass, returning ``packed_ids`` (little-endian uint32) and the ``decoded`` bytes."""
    result_type = "packed_ids binary, decoded binary"
    return map_texts(
        text, result_type, lambda batches: map(_Codec(vocabulary).round_trip, batches)
    )
