"""Decoders that convert ``.dcm`` archive members and standalone ``.dcm`` files into rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa

from uncrate.decode.archive import Decoder, Member
from uncrate.decode.header import Header, HeaderReader
from uncrate.decode.values import JsonRenderer, Renderer, ValueListRenderer

_DEDUP_CACHE_SIZE = 100_000


class HeaderDecoder(Decoder):
    """Emits one row per image. The header document excludes ``drop_keys`` and is limited to ``only_keys`` if set."""

    fields = (
        ("meta", pa.string()),
        ("hash", pa.string()),
        ("pixel_hash", pa.string()),
        ("size", pa.int64()),
        ("transfer_syntax", pa.string()),
        ("pixel_bytes", pa.int64()),
        ("encapsulated", pa.bool_()),
    )
    renderer: Renderer = JsonRenderer()

    def __init__(
        self,
        dictionary: Mapping[str, str],
        drop_keys: Collection[str] = (),
        only_keys: Collection[str] | None = None,
    ):
        super().__init__(".dcm")
        self.dictionary = dictionary
        self.drop_keys = frozenset(drop_keys)
        self.only_keys = None if only_keys is None else frozenset(only_keys)
        self._reader: HeaderReader | None = None

    def is_loose(self, path: str) -> bool:
        return self.wants(path)

    def rows(self, member: Member) -> list[tuple]:
        return [self.header(member.read())[: len(self.fields)]]

    def header(self, image: bytes) -> Header:
        # The reader holds caches, so each task lazily creates its own.
        if self._reader is None:
            self._reader = HeaderReader(self.dictionary, self._keeps, self.renderer)
        return self._reader.read(image)

    def _keeps(self, key: str) -> bool:
        return key not in self.drop_keys and (
            self.only_keys is None or key in self.only_keys
        )


class FirstImageDecoder(HeaderDecoder):
    """Emits one row for the first valid image in each file, without decompressing later members."""

    stops_early = True


class ImageDecoder(HeaderDecoder):
    """Emits one row per image with its header and original bytes.

    ``content`` is null for a duplicate of an image that the task recently emitted, to avoid repeating the payload.
    """

    fields = (*HeaderDecoder.fields, ("content", pa.binary()))

    def __init__(self, *args):
        super().__init__(*args)
        self._given: set[str] = set()

    def rows(self, member: Member) -> list[tuple]:
        image = member.read()
        header = self.header(image)
        content = None if header.hash in self._given else image
        if len(self._given) >= _DEDUP_CACHE_SIZE:
            self._given.clear()
        self._given.add(header.hash)
        return [(*header[: len(HeaderDecoder.fields)], content)]


class KeyListDecoder(HeaderDecoder):
    """Emits one row per image with its header document, top-level keys and nested element count."""

    fields = (
        ("meta", pa.string()),
        ("keys", pa.list_(pa.string())),
        ("n_nested", pa.int32()),
    )

    def rows(self, member: Member) -> list[tuple]:
        header = self.header(member.read())
        return [(header.meta, list(header.keys), header.n_nested)]


class ValueListDecoder(HeaderDecoder):
    """Emits one row per image with a flat list of all its values, including nested ones."""

    _value = pa.struct(
        [
            ("location", pa.string()),
            ("value_no", pa.int32()),
            ("vr", pa.string()),
            ("text_value", pa.string()),
            ("number_value", pa.float64()),
        ]
    )
    fields = (("values", pa.list_(_value)), ("size", pa.int64()))
    renderer = ValueListRenderer()

    def rows(self, member: Member) -> list[tuple]:
        header = self.header(member.read())
        return [(header.meta, header.size)]

    def weigh(self, row: tuple) -> int:
        values, size = row
        return 2 * size + 64 * len(values)

    def _keeps(self, key: str) -> bool:
        return not key.endswith("hash")


class PixelDecoder(HeaderDecoder):
    """Emits one row per image that has pixel data: the raw bytes or, if encapsulated, the payload of each item."""

    fields = (
        ("meta", pa.string()),
        ("pixels", pa.binary()),
        ("items", pa.list_(pa.binary())),
    )

    def rows(self, member: Member) -> list[tuple]:
        header = self.header(member.read())
        if header.pixels is None:
            return []
        if not header.encapsulated:
            return [(header.meta, bytes(header.pixels), None)]
        items, remaining = [], header.pixels
        while remaining:
            end = 8 + int.from_bytes(remaining[4:8], "little")
            items.append(bytes(remaining[8:end]))
            remaining = remaining[end:]
        return [(header.meta, None, items)]

    def weigh(self, row: tuple) -> int:
        return sum(map(len, row[2] or ())) + super().weigh(row)
