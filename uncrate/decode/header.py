"""Parse the elements of a DICOM file (PS3.10, PS3.5). Pixel data is located and hashed, but never decoded."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Callable, Collection, Generator, Mapping
from functools import cache, lru_cache, partial
from typing import NamedTuple

from uncrate.decode.charsets import DEFAULT_CODEC, initial_codec
from uncrate.decode.damage import BAD_DICOM, NOT_DICOM, DamagedInput
from uncrate.decode.values import KNOWN_VRS, Renderer
from uncrate.tags import (
    CHARACTER_SET,
    META_LENGTH,
    PIXEL_DATA,
    PIXEL_REPRESENTATION,
    TRANSFER_SYNTAX,
)

# Transfer syntaxes that are not plain explicit VR little endian.
IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
_BIG_ENDIAN_SYNTAX = "1.2.840.10008.1.2.2"
_DEFLATED_SYNTAXES = (
    "1.2.840.10008.1.2.1.99",
    "1.2.840.10008.1.2.4.95",
    "1.2.840.10008.1.2.4.205",
)

_ITEM = "FFFEE000"
_ITEM_END = "FFFEE00D"
_SEQUENCE_END = "FFFEE0DD"
_UNDEFINED_LENGTH = 0xFFFFFFFF
_LONG_LENGTH_VRS = frozenset("OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())

# The parser needs the values of these elements, so they bypass the element cache.
_TRACKED_TAGS = (CHARACTER_SET, PIXEL_REPRESENTATION, PIXEL_DATA)

_MAX_CACHED_ELEMENTS = 4096
_MAX_CACHED_ELEMENT_BYTES = 128


class Header(NamedTuple):
    """An image's header document, plus file metadata that the document does not include."""

    meta: str | list[tuple]
    hash: str
    pixel_hash: str | None
    size: int
    transfer_syntax: str
    pixel_bytes: int | None
    encapsulated: bool | None
    keys: Collection[str]
    n_nested: int
    pixels: memoryview | None


class _Encoding:
    """Element parser for one encoding. Results are cached because a series repeats most elements byte for byte."""

    def __init__(
        self, reader: HeaderReader, order: str, implicit: bool, codec: str, signed: bool
    ):
        self.reader = reader
        self.order = order
        self.implicit = implicit
        self.codec = codec
        self.signed = signed
        self.head = lru_cache(_MAX_CACHED_ELEMENTS)(self._head)
        self.simple_element = lru_cache(_MAX_CACHED_ELEMENTS)(self._simple_element)

    def _head(self, head: bytes) -> tuple[str, str | None, int | None, bool, bool]:
        """Parse an element's first 8 bytes into ``(tag, vr, length, is_selected, is_cacheable)``.

        ``vr`` is None for item and delimiter tags. ``length`` is None if it is stored in the next 4 bytes.
        """
        group, element, length = struct.unpack(self.order + "HHI", head)
        tag = f"{group:04X}{element:04X}"
        if group == 0xFFFE:
            return tag, None, length, False, False
        if self.implicit:
            dict_vr = self.reader.dictionary.get(tag) or ""
            vr = (
                "OW"
                if "OW" in dict_vr
                else (
                    ("SS" if self.signed else "US")
                    if dict_vr == "US or SS"
                    else dict_vr
                )
            )
            vr = vr if vr in KNOWN_VRS else "UN"
        else:
            vr = head[4:6].decode("latin_1")
            if vr not in KNOWN_VRS:
                raise ValueError(f"element {tag} has no valid VR")
            length = (
                None
                if vr in _LONG_LENGTH_VRS
                else struct.unpack(self.order + "H", head[6:])[0]
            )
        is_short = length is not None and length <= _MAX_CACHED_ELEMENT_BYTES
        return (
            tag,
            vr,
            length,
            self.reader.keeps(tag),
            is_short and vr != "SQ" and tag not in _TRACKED_TAGS,
        )

    def _simple_element(self, element: bytes) -> str | list[tuple]:
        tag, vr, *_ = self.head(element[:8])
        return self.reader.renderer.element(
            tag, vr, element[8:], self.order, self.codec
        )


def _run_trampoline(generator: Generator) -> tuple:
    """Run a generator that yields subgenerators and receives their results, avoiding Python's recursion limit."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class HeaderReader:
    """Reads header documents. ``dictionary`` maps tags to VRs for implicit VR; ``key_filter`` selects top-level keys.

    Excluded elements are still traversed, so an image's validity never depends on the filter.
    """

    def __init__(
        self,
        dictionary: Mapping[str, str],
        key_filter: Callable[[str], bool],
        renderer: Renderer,
    ):
        self.dictionary = dictionary
        self.keeps = key_filter
        self.renderer = renderer
        self._encoding = cache(partial(_Encoding, self))
        self._pixels: tuple[memoryview | None, bool | None] = (None, None)
        # Pixel signedness, keyed by the start offset of each data set that declares it.
        self._signs: dict[int, bool] = {}

    def read(self, image: bytes) -> Header:
        if image[128:132] != b"DICM":
            raise DamagedInput(NOT_DICOM, "no DICM marker at offset 128")
        self._pixels, self._signs = (None, None), {}
        try:
            syntax, offset = self._file_meta(image)
            data = image
            if syntax in _DEFLATED_SYNTAXES:
                data, offset = (
                    zlib.decompress(memoryview(image)[offset:], -zlib.MAX_WBITS),
                    0,
                )
            byte_order = ">" if syntax == _BIG_ENDIAN_SYNTAX else "<"
            encoding = self._encoding(
                byte_order, syntax == IMPLICIT_SYNTAX, DEFAULT_CODEC, False
            )
            elements, n_nested, _ = _run_trampoline(
                self._dataset(data, offset, len(data), encoding, is_nested=False)
            )
            if any(self._signs.values()):
                # Parse again, because signedness also determines the VR of earlier elements.
                elements, n_nested, _ = _run_trampoline(
                    self._dataset(data, offset, len(data), encoding, is_nested=False)
                )
        except (ValueError, struct.error, zlib.error) as error:
            raise DamagedInput(BAD_DICOM, error) from error
        file_hash, (pixels, encapsulated) = (
            hashlib.sha1(image).hexdigest(),
            self._pixels,
        )
        pixel_hash, pixel_bytes = (
            (None, None)
            if pixels is None
            else (hashlib.sha1(pixels).hexdigest(), len(pixels))
        )
        for key, digest in (("hash", file_hash), ("pixel_hash", pixel_hash)):
            if digest and self.keeps(key):
                elements[key] = f'"{key}":"{digest}"'
        meta = self.renderer.document(elements.values())
        return Header(
            meta,
            file_hash,
            pixel_hash,
            len(image),
            syntax,
            pixel_bytes,
            encapsulated,
            elements,
            n_nested,
            pixels,
        )

    def _file_meta(self, image: bytes) -> tuple[str, int]:
        """Return the transfer syntax and the start offset of the data set."""
        parse_head = self._encoding("<", False, DEFAULT_CODEC, False).head
        offset, declared_end, syntax = 132, None, None
        while image[offset : offset + 2] == b"\x02\x00":
            # Deflated data can start with bytes that look like another file meta element.
            if offset == declared_end and syntax in _DEFLATED_SYNTAXES:
                break
            start = offset + 8
            tag, _, length, _, _ = parse_head(image[offset:start])
            if length is None:
                (length,), start = struct.unpack_from("<I", image, start), start + 4
            offset = start + length
            if tag == META_LENGTH:
                declared_end = offset + int.from_bytes(image[start:offset], "little")
            elif tag == TRANSFER_SYNTAX:
                syntax = image[start:offset].decode("latin_1").rstrip(" \0")
        if not syntax:
            raise ValueError("the transfer syntax is missing")
        return syntax, offset

    def _dataset(
        self,
        data: bytes,
        offset: int,
        end: int | None,
        encoding: _Encoding,
        is_nested: bool,
    ) -> Generator:
        """Parse a data set up to ``end``, or up to an item delimiter if ``end`` is None.

        Returns the rendered elements keyed by tag, the nested element count, and the end offset.
        """
        elements, n_nested, dataset_start = {}, 0, offset
        if dataset_start in self._signs:
            encoding = self._encoding(
                encoding.order,
                encoding.implicit,
                encoding.codec,
                self._signs[dataset_start],
            )
        while end is None or offset < end:
            start = offset + 8
            tag, vr, length, is_selected, is_cacheable = encoding.head(
                data[offset:start]
            )
            if is_cacheable:
                if is_selected or is_nested:
                    elements[tag] = encoding.simple_element(
                        data[offset : start + length]
                    )
                offset = start + length
                continue

            if tag == _ITEM_END and end is None:
                return elements, n_nested, start
            if vr is None:
                raise ValueError(f"delimiter {tag} is out of place")
            if length is None:
                (length,), start = (
                    struct.unpack_from(encoding.order + "I", data, start),
                    start + 4,
                )

            if vr == "SQ" or (length == _UNDEFINED_LENGTH and tag != PIXEL_DATA):
                # A sequence with VR UN is always encoded as implicit VR little endian.
                item_encoding = (
                    self._encoding("<", True, encoding.codec, encoding.signed)
                    if vr == "UN"
                    else encoding
                )
                items, n_elements, offset = yield self._items(
                    data, start, length, item_encoding
                )
                if is_selected or is_nested:
                    elements[tag], n_nested = (
                        self.renderer.sequence(tag, items),
                        n_nested + n_elements,
                    )
                continue

            if length == _UNDEFINED_LENGTH:
                stop = _find_fragments_end(data, start, encoding)
                offset = stop + 8
            else:
                stop = offset = start + length
            if tag == CHARACTER_SET:
                codec = initial_codec(data[start:stop])
                encoding = self._encoding(
                    encoding.order, encoding.implicit, codec, encoding.signed
                )
            elif tag == PIXEL_REPRESENTATION and encoding.implicit:
                self._signs[dataset_start] = data.startswith(b"\x01\x00", start, stop)
            elif tag == PIXEL_DATA and not is_nested:
                self._pixels = (
                    memoryview(data)[start:stop],
                    length == _UNDEFINED_LENGTH,
                )
            if is_selected or is_nested:
                elements[tag] = self.renderer.element(
                    tag, vr, data[start:stop], encoding.order, encoding.codec
                )
        if offset != end:
            raise ValueError("an element runs past the end of the data")
        return elements, n_nested, offset

    def _items(
        self, data: bytes, offset: int, length: int, encoding: _Encoding
    ) -> Generator:
        """Parse a sequence and return its rendered items, their total element count, and the end offset."""
        items = []
        n_elements = 0
        end = None if length == _UNDEFINED_LENGTH else offset + length
        while end is None or offset < end:
            tag, _, item_length, _, _ = encoding.head(data[offset : offset + 8])
            offset += 8
            if tag == _SEQUENCE_END and end is None:
                return items, n_elements, offset
            if tag != _ITEM:
                raise ValueError(f"found {tag} in place of a sequence item")
            item_end = (
                None if item_length == _UNDEFINED_LENGTH else offset + item_length
            )
            elements, n_nested, offset = yield self._dataset(
                data, offset, item_end, encoding, is_nested=True
            )
            items.append(self.renderer.document(elements.values()))
            n_elements += len(elements) + n_nested
        if offset != end:
            raise ValueError("an item runs past the end of its sequence")
        return items, n_elements, offset


def _find_fragments_end(data: bytes, offset: int, encoding: _Encoding) -> int:
    """Return the offset of the delimiter that terminates encapsulated pixel data."""
    while True:
        tag, _, length, _, _ = encoding.head(data[offset : offset + 8])
        if tag == _SEQUENCE_END:
            return offset
        if tag != _ITEM:
            raise ValueError(f"found {tag} in place of a pixel fragment")
        offset += 8 + length
