"""Reference implementations of the archive, image and delivery queries."""

from __future__ import annotations

import fnmatch
import io
import itertools
import math
import struct
import zipfile
from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.brute_force import catalog, group_by, lower, table, upper
from tests.brute_force.catalog import first, walk_elements
from tests.brute_force.dicom import read_image, sha1

BULK_DATA_TAGS = ("60003000", "7FE00010", "00283010", "00283006")
ZIP_AND_DICOM_GLOBS = ("*.zip", "*.dcm")


def files(data_dir, name="imaging_files", patterns=("*.zip",)):
    return [
        file
        for file in table(data_dir, name)
        if file.length > 0
        and not any(segment.startswith(("_", ".")) for segment in file.path.split("/"))
        and any(
            fnmatch.fnmatchcase(file.path.split("/")[-1], pattern)
            for pattern in patterns
        )
    ]


@cache
def members(content: bytes) -> list[SimpleNamespace] | None:
    """Return an archive's members, or None if the archive is corrupt. Unreadable members have ``content=None``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_member(info):
        try:
            return archive.read(info)
        except Exception:
            return None

    return [
        SimpleNamespace(
            entry_no=entry_no, name=info.filename, info=info, content=read_member(info)
        )
        for entry_no, info in enumerate(archive.infolist(), 1)
        if not info.filename.endswith("/")
    ]


def valid_members(content: bytes | None):
    return [
        member for member in members(content or b"") or [] if member.content is not None
    ]


class _StandardDictionary(dict):
    def get(self, tag, default):
        if int(tag[:4], 16) % 2:
            return "LO" if "0010" <= tag[4:] <= "00FF" else default
        return super().get("60xx" + tag[4:] if tag.startswith("60") else tag, default)


@cache
def standard_images(data_dir, name, pattern):
    """Return the valid images in a file table, resolving implicit VRs with the standard DICOM dictionary."""
    dictionary = _StandardDictionary(
        {row.tag: row.vr for row in table(data_dir, "standard_tags")}
    )
    results = (
        result
        for file in files(data_dir, name, (pattern,))
        for result in scan(data_dir, file, dictionary)
    )
    return [result for result in results if not result.damage]


def scan(data_dir, file, dictionary=None) -> list[SimpleNamespace]:
    """Scan a file for DICOM images. Each result has either an error code in ``damage`` or the parsed image fields."""
    dictionary = dictionary or {
        row.tag: row.vr for row in table(data_dir, "tag_dictionary")
    }
    if lower(file.path).endswith(".dcm"):
        candidates = [(0, None, file.content)]
    elif members(file.content) is None:
        return [
            SimpleNamespace(file=file, entry_no=0, member=None, damage="bad_archive")
        ]
    else:
        candidates = [
            (m.entry_no, m.name, m.content)
            for m in members(file.content)
            if lower(m.name).endswith(".dcm")
        ]
    results = []
    for entry_no, name, content in candidates:
        image = "bad_member" if content is None else read_image(content, dictionary)
        fields = (
            {"damage": image}
            if isinstance(image, str)
            else {"damage": None, **vars(image)}
        )
        path = file.path if name is None else f"{file.path}::{name}"
        results.append(
            SimpleNamespace(
                file=file,
                entry_no=entry_no,
                member=name,
                path=path,
                content=content,
                **fields,
            )
        )
    return results


def valid_images(data_dir, file):
    return (
        []
        if file.content is None
        else [result for result in scan(data_dir, file) if not result.damage]
    )


@cache
def images(data_dir, patterns=("*.zip",)):
    return [
        image
        for file in files(data_dir, patterns=patterns)
        for image in valid_images(data_dir, file)
    ]


def drop_header_keys(image, keys=BULK_DATA_TAGS) -> dict:
    return {key: value for key, value in image.document.items() if key not in keys}


def fingerprinted(image) -> tuple:
    return (
        image.path,
        drop_header_keys(image),
        image.hash,
        image.pixel_hash,
        len(drop_header_keys(image).keys() - {"hash", "pixel_hash"}),
    )


def zip_member_explode(data_dir):
    for file in files(data_dir):
        for member in valid_members(file.content):
            yield file.path, member.entry_no, member.name, member.content, len(
                member.content
            ), sha1(member.content)


def zip_directory_report(data_dir):
    for file in files(data_dir):
        zip_members = members(file.content)
        if zip_members is None:
            yield file.path, False, *(None,) * 6
            continue
        suffix_counts = Counter(lower(member.name)[-4:] for member in zip_members)
        yield (
            file.path,
            True,
            len(zip_members),
            suffix_counts[".dcm"],
            suffix_counts[".zip"],
            len(zip_members) - len({m.name for m in zip_members}),
            sum(member.info.compress_size for member in zip_members),
            sum(member.info.file_size for member in zip_members),
        )


def member_suffix_filter(data_dir):
    for file in files(data_dir):
        for member in members(file.content) or []:
            if lower(member.name).endswith(".dcm"):
                yield file.path, member.entry_no, member.name, member.info.file_size


def provenance_path(data_dir):
    return [
        (image.file.path, image.entry_no, image.member, image.path)
        for image in images(data_dir, ZIP_AND_DICOM_GLOBS)
    ]


def dicom_header_json(data_dir):
    return [
        (image.path, image.entry_no, drop_header_keys(image))
        for image in images(data_dir, ZIP_AND_DICOM_GLOBS)
    ]


def dicom_file_hash(data_dir):
    return [
        (image.path, image.entry_no, len(image.content), image.hash)
        for image in images(data_dir, ZIP_AND_DICOM_GLOBS)
    ]


def dicom_pixel_hash(data_dir):
    for image in images(data_dir, ZIP_AND_DICOM_GLOBS):
        yield image.path, image.entry_no, (
            None if image.pixels is None else len(image.pixels)
        ), image.pixel_hash


def scan_is_empty(data_dir):
    return [(file.path, not valid_images(data_dir, file)) for file in files(data_dir)]


def dicom_header_elements(data_dir):
    def flatten_header(document, path_prefix):
        for tag in document.keys() - {"hash", "pixel_hash"}:
            element = document[tag]
            values = (
                element.get("Value") or [element["InlineBinary"]]
                if len(element) > 1
                else []
            )
            if element["vr"] == "SQ" or not values:
                yield path_prefix + tag, 0, element["vr"], None, None
            for value_no, value in enumerate(values, 1):
                if element["vr"] == "SQ":
                    yield from flatten_header(value, f"{path_prefix}{tag}/{value_no}/")
                    continue
                if element["vr"] == "PN":
                    value = "=".join(
                        value.get(group, "")
                        for group in ("Alphabetic", "Ideographic", "Phonetic")
                    ).rstrip("=")
                yield path_prefix + tag, value_no, element["vr"], catalog.as_text(
                    value
                ), catalog.as_number(value)

    return [
        (image.path, image.entry_no, *row)
        for image in images(data_dir)
        for row in flatten_header(image.document, "")
    ]


def dicom_key_filter(data_dir):
    for image in images(data_dir):
        document = drop_header_keys(
            image, ("7FE00010", "00100010", "00100030", "00283006", "hash")
        )
        n_nested = sum(
            path_prefix != "" for path_prefix, _, _ in walk_elements(document)
        )
        yield image.path, image.entry_no, document, ",".join(sorted(document)), n_nested


def dicom_any_encoding_scan(data_dir):
    for store in ("imaging_files", "scanner_files"):
        for image in standard_images(data_dir, store, "*"):
            yield store, image.path, image.entry_no, image.syntax, drop_header_keys(
                image
            ), image.hash, image.pixel_hash, 0


def _frames(image, n_frames: int) -> list[bytes]:
    if not image.encapsulated:
        frame_bits = math.prod(
            first(image.document, tag) or 0
            for tag in ("00280010", "00280011", "00280002", "00280100")
        )
        frame_size = frame_bits // 8
        has_complete_frames = frame_bits % 8 == 0 and 0 < frame_size * n_frames <= len(
            image.pixels
        )
        return (
            [
                image.pixels[frame_size * index :][:frame_size]
                for index in range(n_frames)
            ]
            if has_complete_frames
            else []
        )
    stream, items = io.BytesIO(image.pixels), []
    while item_header := stream.read(8):
        items.append(stream.read(int.from_bytes(item_header[4:], "little")))
    offset_table, *fragments = items or [b""]
    if not offset_table:
        return [b"".join(fragments)] if n_frames == 1 else fragments
    offsets = [0, *itertools.accumulate(8 + len(fragment) for fragment in fragments)]
    try:
        starts = [
            offsets.index(offset)
            for (offset,) in struct.iter_unpack("<I", offset_table)
        ]
    except (ValueError, struct.error):
        return []
    return [
        b"".join(fragments[start:stop])
        for start, stop in itertools.pairwise([*starts, None])
    ]


def dicom_frames_to_table(data_dir):
    for image in standard_images(data_dir, "scanner_files", "*.zip"):
        n_frames = (
            1
            if first(image.document, "00280008") is None
            else first(image.document, "00280008")
        )
        frames = (
            _frames(image, n_frames)
            if image.pixels is not None and isinstance(n_frames, int)
            else []
        )
        for frame_no, frame in enumerate(
            frames if len(frames) == n_frames and all(frames) else [], 1
        ):
            yield image.path, image.entry_no, frame_no, n_frames, len(frame), sha1(
                frame
            )


def series_zip_repack(data_dir):
    for content, copies in group_by(
        images(data_dir, ZIP_AND_DICOM_GLOBS), lambda image: image.content
    ).items():
        series_uid = first(copies[0].document, "0020000E") or None
        name = sha1(series_uid.encode()) if series_uid else "unknown"
        yield f"{name}.zip", f"{sha1(content)}.dcm", series_uid, len(content), len(
            copies
        ), min(image.path for image in copies)


def dicom_encoding_census(data_dir):
    for key, group in group_by(
        images(data_dir),
        lambda image: (image.syntax, first(image.document, "00080005")),
    ).items():
        yield *key, len(group), len({image.file.path for image in group}), sum(
            len(image.content) for image in group
        )


def pixel_length_check(data_dir):
    for image in images(data_dir):
        if image.pixels is None:
            continue
        n_frames = first(image.document, "00280008")
        n_frames = 1 if n_frames is None else n_frames
        factors = [
            first(image.document, tag)
            for tag in ("00280010", "00280011", "00280002", "00280100")
        ]
        expected_length = (
            None
            if None in factors
            else math.ceil(n_frames * math.prod(factors) / 16) * 2
        )
        actual_length = len(image.pixels)
        if image.encapsulated or expected_length is None:
            status = "encapsulated" if image.encapsulated else "unknown"
        else:
            status = (
                "short"
                if actual_length < expected_length
                else "long" if actual_length > expected_length else "ok"
            )
        yield image.path, image.entry_no, n_frames, expected_length, actual_length, status


def temp_view_sql(data_dir):
    for modality, group in group_by(
        images(data_dir, ZIP_AND_DICOM_GLOBS),
        lambda image: first(image.document, "00080060"),
    ).items():
        yield modality, len(group), len({image.file.path for image in group})


def dicom_scan_quarantine(data_dir):
    results = (
        result
        for file in files(data_dir, patterns=ZIP_AND_DICOM_GLOBS)
        for result in scan(data_dir, file)
    )
    return [
        (result.file.path, result.entry_no, result.member, result.damage)
        for result in results
        if result.damage
    ]


def cohort_image_extract(data_dir):
    def is_in_cohort(image):
        modality = first(image.document, "00080060")
        thickness = first(image.document, "00180050")
        return (
            upper(modality or "").strip(" ") == "CT"
            and thickness is not None
            and thickness <= 2.5
        )

    for content, copies in group_by(
        filter(is_in_cohort, images(data_dir)), lambda image: image.content
    ).items():
        yield sha1(content) + ".dcm", len(content), len(copies), min(
            image.path for image in copies
        )


def deliveries(data_dir):
    return list(
        {row.delivery_id: row for row in table(data_dir, "archive_deliveries")}.values()
    )


def versions_by_path(data_dir) -> dict:
    valid_deliveries = [
        row
        for row in deliveries(data_dir)
        if row.content is None or members(row.content) is not None
    ]
    return group_by(
        sorted(
            valid_deliveries, key=lambda row: (row.modification_time, row.delivery_id)
        ),
        lambda row: row.path,
    )


def latest_images(data_dir) -> dict:
    return {
        image.path: image
        for history in versions_by_path(data_dir).values()
        for image in valid_images(data_dir, history[-1])
    }


def delivery_member_diff(data_dir):
    for path, history in versions_by_path(data_dir).items():
        for pair in itertools.pairwise(history):
            old_hashes, new_hashes = (
                {
                    member.name: sha1(member.content)
                    for member in valid_members(row.content)
                }
                for row in pair
            )
            for name in old_hashes.keys() | new_hashes.keys():
                if old_hashes.get(name) != new_hashes.get(name):
                    change_type = (
                        "added"
                        if name not in old_hashes
                        else "removed" if name not in new_hashes else "changed"
                    )
                    yield pair[1].delivery_id, name, path, change_type, old_hashes.get(
                        name
                    ), new_hashes.get(name)


def dicom_incremental_ingest(data_dir):
    existing = group_by(catalog.all_rows(data_dir), lambda row: row.zipfile)
    for file in files(data_dir):
        needs_ingest = all(
            file.modification_time > row.ingested_at
            for row in existing.get(file.path, [])
        )
        if needs_ingest and members(file.content) is not None:
            existing.pop(file.path, None)
            yield from (
                (image.path, "loaded", image.hash)
                for image in valid_images(data_dir, file)
            )
    yield from (
        (row.path, "kept", row.hash) for rows in existing.values() for row in rows
    )


def catalog_merge_deliveries(data_dir):
    existing = {
        path: catalog.latest(rows)
        for path, rows in catalog.group_by_path(catalog.all_rows(data_dir)).items()
    }
    incoming = latest_images(data_dir)
    delivered_archives = versions_by_path(data_dir)
    for path in existing.keys() | incoming.keys():
        if path in incoming:
            yield path, "updated" if path in existing else "inserted", incoming[
                path
            ].hash
        else:
            yield (
                (path, "deleted", None)
                if existing[path].zipfile in delivered_archives
                else (path, "kept", existing[path].hash)
            )
