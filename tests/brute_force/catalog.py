"""Brute-force reference implementations of the image catalog queries."""

from __future__ import annotations

import ast
import datetime as dt
import itertools
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import numpy as np

from tests.brute_force import distinct, group_by, table, upper

IDENTIFYING_TAGS = ("00080050", "00080080", "00080081", "00100020", "00100030")
INSTANCE = "00080018"
SERIES = "0020000E"
STUDY = "0020000D"
PATIENT = "00100020"
MODALITY = "00080060"


def parse_header(meta: str | None) -> dict | None:
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        parsed = json.loads(
            meta or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_text(value):
    return value if isinstance(value, str) else None


def as_number(value):
    return value if type(value) in (int, float) else None


def first(document: dict | None, tag: str):
    return next(iter((document or {}).get(tag, {}).get("Value", [])), None)


def walk_elements(document: dict, parents: str = ""):
    for tag, element in document.items():
        if isinstance(element, dict):
            yield parents, tag, element
            for item in element.get("Value", []) if element["vr"] == "SQ" else []:
                yield from walk_elements(item, f"{parents}{tag}/")


class Image:
    def __init__(self, row):
        vars(self).update(vars(row))
        self.document = parse_header(row.meta)
        self.zipfile, separator, member = row.path.partition("::")
        self.member = member if separator else None
        self.hash, self.pixel_hash = (
            as_text((self.document or {}).get(key)) for key in ("hash", "pixel_hash")
        )
        null_safe_keys = [
            (value is not None, value or "") for value in (row.meta, row.collection)
        ]
        self.recency = (row.ingested_at, row.rowid, row.path, *null_safe_keys)

    def values(self, tag):
        return (self.document or {}).get(tag, {}).get("Value")

    def text(self, tag):
        return as_text(first(self.document, tag))

    def code(self, tag):
        return None if self.text(tag) is None else upper(self.text(tag).strip(" "))

    def number(self, tag):
        return as_number(first(self.document, tag))

    def whole(self, tag, bits):
        number = self.number(tag)
        is_valid_int = (
            number is not None
            and number == int(number)
            and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        )
        return int(number) if is_valid_int else None

    def date(self, tag):
        match = re.fullmatch("([0-9]{4})([0-9]{2})([0-9]{2})", self.text(tag) or "")
        try:
            return match and dt.date(*map(int, match.groups()))
        except ValueError:
            return None


@cache
def all_rows(data_dir) -> list[Image]:
    return [Image(row) for row in table(data_dir, "image_catalog")]


def parsable_rows(data_dir) -> list[Image]:
    return [row for row in all_rows(data_dir) if row.document is not None]


def latest(rows) -> Image:
    return max(rows, key=lambda row: row.recency)


def group_by_tag(rows, tag) -> dict:
    return {
        uid: group
        for uid, group in group_by(rows, lambda row: row.text(tag)).items()
        if uid is not None
    }


def group_by_path(rows) -> dict:
    return group_by(rows, lambda row: row.path)


def spot_check_values(document):
    name = (first(document, "00100010") or {}).get("Alphabetic")
    return (
        as_text((document or {}).get("hash")) or None,
        name or None,
        as_text(first(document, "00204000")) or None,
    )


def collection_modality_rollup(data_dir):
    grains = {
        "modality": lambda row: (row.collection, row.code(MODALITY)),
        "collection": lambda row: (row.collection, None),
        "total": lambda row: (None, None),
    }
    for grain, key_fn in grains.items():
        for key, rows in group_by(parsable_rows(data_dir), key_fn).items():
            yield grain, *key, *(
                len(group_by_tag(rows, tag)) for tag in (PATIENT, STUDY, SERIES)
            ), len(group_by_path(rows))


def dicom_typed_columns(data_dir):
    for row in all_rows(data_dir):
        image_type = row.values("00080008")
        spacing = row.values("00280030")
        yield (
            row.rowid,
            row.path,
            row.text(INSTANCE),
            row.text(MODALITY),
            row.date("00080020"),
            (first(row.document, "00100010") or {}).get("Alphabetic"),
            row.whole("00200013", 64),
            row.number("00180050"),
            list(map(as_text, image_type or [])) or None,
            list(map(as_number, spacing or [])) or None,
            as_text(first(first(row.document, "00081140"), "00081155")),
        )


def dicom_tag_profile(data_dir):
    occurrences = [
        (
            parents + tag,
            element["vr"],
            row_index,
            len(element.get("Value", [])) + ("InlineBinary" in element),
        )
        for row_index, row in enumerate(parsable_rows(data_dir))
        for parents, tag, element in walk_elements(row.document)
    ]
    for key, group in group_by(occurrences, lambda entry: entry[:2]).items():
        value_counts = [entry[3] for entry in group]
        yield *key, len({entry[2] for entry in group}), len(
            value_counts
        ), value_counts.count(0), max(value_counts)


def header_change_log(data_dir):
    for rows in group_by_path(parsable_rows(data_dir)).values():
        for old, new in itertools.pairwise(sorted(rows, key=lambda row: row.recency)):
            for key in old.document.keys() | new.document.keys():
                change = (
                    "added"
                    if key not in old.document
                    else "removed" if key not in new.document else "changed"
                )
                if change != "changed" or old.document[key] != new.document[key]:
                    yield new.path, new.ingested_at, new.rowid, key, change


def identifier_audit(data_dir):
    identifiers = [
        (row.collection, row.code("00120062") == "YES", tag, row, parents)
        for row in parsable_rows(data_dir)
        for parents, tag, element in walk_elements(row.document)
        if (element["vr"] == "PN" or tag in IDENTIFYING_TAGS)
        and any(value is not None for value in element.get("Value", []))
    ]
    for key, group in group_by(identifiers, lambda entry: entry[:3]).items():
        nested_paths = {row.path for *_, row, parents in group if parents}
        yield *key, len({entry[3].path for entry in group}), len(nested_paths), len(
            {entry[3].zipfile for entry in group}
        )


def series_index(data_dir):
    for uid, rows in group_by_tag(
        [row for row in parsable_rows(data_dir) if row.text(INSTANCE) is not None],
        SERIES,
    ).items():
        rows_by_number = group_by(rows, lambda row: row.whole("00200013", 32))
        numbers = sorted(distinct(rows_by_number))
        range_stats = (
            (numbers[0], numbers[-1], numbers[-1] - numbers[0] + 1 - len(numbers))
            if numbers
            else (None,) * 3
        )
        yield (
            uid,
            min(group_by_tag(rows, STUDY), default=None),
            min(distinct(row.code(MODALITY) for row in rows), default=None),
            len(group_by_tag(rows, INSTANCE)),
            len({row.zipfile for row in rows}),
            *range_stats,
            sum(
                len(group_by_tag(rows_by_number[number], INSTANCE)) > 1
                for number in numbers
            ),
        )


def series_slice_spacing(data_dir):
    def compute_slice_offset(row):
        position = row.values("00200032") or []
        axes = row.values("00200037") or []
        if (len(position), len(axes)) != (3, 6) or any(
            as_number(v) is None or abs(v) > 10000 for v in position + axes
        ):
            return None
        distance = np.dot(position, np.cross(axes[:3], axes[3:]))
        return int(Decimal(float(distance) * 1000).to_integral_value(ROUND_HALF_UP))

    for uid, rows in group_by_tag(parsable_rows(data_dir), SERIES).items():
        offsets = sorted(distinct(map(compute_slice_offset, rows)))
        gaps = [current - previous for previous, current in itertools.pairwise(offsets)]
        if offsets:
            yield uid, len(offsets), *(
                (min(gaps), max(gaps), max(gaps) - min(gaps) > 10)
                if gaps
                else (None,) * 3
            )


def cohort_manifest(data_dir):
    def is_eligible(row):
        thickness = row.number("00180050")
        codes = [row.code(tag) for tag in (MODALITY, "00180015", "00080008")]
        return (
            codes == ["CT", "CHEST", "ORIGINAL"]
            and thickness is not None
            and thickness <= 2.5
        )

    for uid, rows in group_by_tag(
        filter(is_eligible, parsable_rows(data_dir)), SERIES
    ).items():
        instances = group_by_tag(rows, INSTANCE)
        for instance_uid, versions in instances.items() if len(instances) >= 10 else ():
            yield uid, instance_uid, latest(versions).zipfile, latest(
                versions
            ).member, len(instances)


def patient_study_timeline(data_dir):
    for patient, rows in group_by_tag(
        [row for row in parsable_rows(data_dir) if row.date("00080020")], PATIENT
    ).items():
        studies = sorted(
            (
                min(row.date("00080020") for row in images),
                uid,
                len(group_by_tag(images, SERIES)),
            )
            for uid, images in group_by_tag(rows, STUDY).items()
        )
        for index, (date, uid, n_series) in enumerate(studies):
            yield patient, uid, date, n_series, index + 1, (
                (date - studies[index - 1][0]).days if index else None
            )


def study_header_conflicts(data_dir):
    for uid, rows in group_by_tag(parsable_rows(data_dir), STUDY).items():
        for tag in (PATIENT, "00100030", "00100040", "00080020"):
            paths_by_value = {
                value: set(group_by_path(group))
                for value, group in group_by_tag(rows, tag).items()
            }
            if len(paths_by_value) > 1:
                _, most_common = min(
                    (-len(paths), value) for value, paths in paths_by_value.items()
                )
                conflict_paths = set().union(
                    *(
                        paths
                        for value, paths in paths_by_value.items()
                        if value != most_common
                    )
                )
                yield uid, tag, len(paths_by_value), most_common, len(conflict_paths)


def dangling_image_references(data_dir):
    loaded_instances = group_by_tag(parsable_rows(data_dir), INSTANCE)
    references = [
        (as_text(first({tag: element}, tag)), row)
        for row in parsable_rows(data_dir)
        for _, tag, element in walk_elements(row.document)
        if tag == "00081155"
    ]
    for uid, group in group_by(references, lambda reference: reference[0]).items():
        rows = [row for _, row in group]
        if uid is not None and uid not in loaded_instances:
            yield uid, len(group_by_path(rows)), len(group_by_tag(rows, SERIES)), min(
                group_by_path(rows)
            )


def nearest_root(sources: dict, start):
    visited, frontier = {start}, {start}
    for depth in itertools.count(1):
        frontier = {source for node in frontier for source in sources[node]} - visited
        roots = [node for node in frontier if not sources.get(node)]
        if roots or not frontier:
            return (min(roots), depth) if roots else None
        visited |= frontier


def derived_image_lineage(data_dir):
    sources = {
        uid: distinct(
            as_text(first(item, "00081155"))
            for row in rows
            for item in row.values("00082112") or []
        )
        for uid, rows in group_by_tag(parsable_rows(data_dir), INSTANCE).items()
    }
    for uid in filter(sources.get, sources):
        root_and_depth = nearest_root(sources, uid)
        yield (
            (uid, *root_and_depth, root_and_depth[0] in sources)
            if root_and_depth
            else (uid, None, None, None)
        )


def duplicate_pixel_groups(data_dir):
    for pixel_hash, rows in group_by(
        parsable_rows(data_dir), lambda row: row.pixel_hash
    ).items():
        if pixel_hash is not None and len(group_by_path(rows)) > 1:
            archives = {row.zipfile for row in rows}
            file_hashes = distinct(row.hash for row in rows)
            yield pixel_hash, len(group_by_path(rows)), len(archives), len(
                file_hashes
            ), len(group_by_tag(rows, PATIENT)), min(group_by_path(rows))


def instance_uid_conflicts(data_dir):
    for uid, rows in group_by_tag(
        [row for row in parsable_rows(data_dir) if row.hash is not None], INSTANCE
    ).items():
        file_hashes = {row.hash for row in rows}
        pixel_hashes = distinct(row.pixel_hash for row in rows)
        if len(file_hashes) > 1:
            conflict_type = "pixels_differ" if len(pixel_hashes) > 1 else "header_only"
            yield uid, len(file_hashes), len(pixel_hashes), len(
                group_by_path(rows)
            ), conflict_type


def similar_pairs(sets: dict, threshold: float):
    for (left, left_set), (right, right_set) in itertools.combinations(
        sorted(sets.items()), 2
    ):
        if (
            not left_set.isdisjoint(right_set)
            and len(left_set & right_set) / len(left_set | right_set) >= threshold
        ):
            yield left, right, len(left_set & right_set), len(
                left_set & right_set
            ) / len(left_set | right_set)


def similar_archives(data_dir):
    archives = group_by(
        [row for row in parsable_rows(data_dir) if row.member is not None],
        lambda row: row.zipfile,
    )
    return similar_pairs(
        {
            name: distinct(row.pixel_hash for row in rows)
            for name, rows in archives.items()
        },
        0.5,
    )


def connected_components(groups) -> dict:
    """Merge overlapping groups and map each member to its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def archive_duplicate_clusters(data_dir):
    rows_by_hash = group_by(
        all_rows(data_dir), lambda row: (row.zipfile,) if row.hash is None else row.hash
    )
    components = connected_components(
        {row.zipfile for row in rows} for rows in rows_by_hash.values()
    )
    return [(name, min(cluster), len(cluster)) for name, cluster in components.items()]


def ct_dose_model(data_dir):
    images = [
        latest(rows)
        for rows in group_by_tag(parsable_rows(data_dir), INSTANCE).values()
    ]
    complete_rows = [
        row
        for row in images
        if None not in map(row.number, ("00180060", "00181151", "00189345"))
    ]
    for key, rows in group_by(
        complete_rows, lambda row: (row.code("00080070"), row.number("00180060"))
    ).items():
        currents, doses = (
            [row.number(tag) for row in rows] for tag in ("00181151", "00189345")
        )
        coefficients = (
            np.polyfit(currents, doses, 1) if len(set(currents)) > 1 else None
        )
        yield *key, len(rows), *(
            (None, None)
            if coefficients is None
            else (coefficients[0], np.polyval(coefficients, 200))
        )


def catalog_compaction(data_dir):
    for row_number, (path, rows) in enumerate(
        sorted(group_by_path(all_rows(data_dir)).items()), 1
    ):
        latest_row = latest(rows)
        yield path, row_number, latest_row.rowid, latest_row.meta, latest_row.collection, latest_row.ingested_at, len(
            rows
        )


def legacy_meta_repair(data_dir):
    for row in all_rows(data_dir):
        state, document = "json", row.document
        if document is None:
            state = "repaired"
            document = _parse_legacy_meta(row.meta)
        if document is None:
            yield row.rowid, row.path, "lost", *(None,) * 5
        else:
            yield row.rowid, row.path, state, document, len(
                document
            ), *spot_check_values(document)


def _parse_legacy_meta(meta: str | None) -> dict | None:
    if not (meta or "").startswith("{'"):
        return None
    try:
        tree = ast.parse(meta, mode="eval")
    except SyntaxError:
        return None
    has_unsupported_escape = any(
        escape not in "\\/'\"bfnrtuUx" for escape in re.findall(r"\\(.)", meta)
    )
    if has_unsupported_escape or any(
        isinstance(getattr(node, "value", None), bool) for node in ast.walk(tree)
    ):
        return None
    document = ast.literal_eval(tree)
    return {
        key: value
        for key, value in document.items()
        if (key, value) != ("hash", "da39a3ee5e6b4b0d3255bfef95601890afd80709")
    }


def header_identifier_removal(data_dir):
    def redact(document):
        redacted = {}
        for tag, element in document.items():
            if not isinstance(element, dict):
                redacted[tag] = element
            elif (
                element["vr"] != "PN"
                and tag not in IDENTIFYING_TAGS
                and int(tag[:4], 16) % 2 == 0
            ):
                has_items = element["vr"] == "SQ" and "Value" in element
                redacted[tag] = (
                    {**element, "Value": list(map(redact, element["Value"]))}
                    if has_items
                    else element
                )
        return redacted

    for row in parsable_rows(data_dir):
        n_before, n_after = (
            len(list(walk_elements(document)))
            for document in (row.document, redact(row.document))
        )
        yield row.rowid, row.path, redact(row.document), n_after, n_before - n_after


def duplicate_file_removal(data_dir):
    for file_hash, rows in group_by(
        map(latest, group_by_path(all_rows(data_dir)).values()), lambda row: row.hash
    ).items():
        min_path = min(row.path for row in rows)
        for row in rows:
            canonical_path = row.path if file_hash is None else min_path
            yield row.path, file_hash, canonical_path, canonical_path != row.path


def table_drop_by_name(data_dir):
    return [
        (row.rowid, row.path, row.collection, row.ingested_at)
        for row in all_rows(data_dir)
    ]


def hourly_rates(data_dir):
    def get_group_key(row):
        return row.collection, row.ingested_at.replace(
            minute=0, second=0, microsecond=0
        )

    for key, rows in group_by(all_rows(data_dir), get_group_key).items():
        yield *key, len(rows), sum(row.document is None for row in rows), max(
            row.ingested_at for row in rows
        )


def load_sessions(data_dir):
    for name, rows in group_by(all_rows(data_dir), lambda row: row.zipfile).items():
        sessions = []
        for timestamp in sorted(row.ingested_at for row in rows):
            if not sessions or timestamp - sessions[-1][-1] > dt.timedelta(minutes=15):
                sessions.append([])
            sessions[-1].append(timestamp)
        yield from (
            (name, timestamps[0], timestamps[-1], len(timestamps))
            for timestamps in sessions
        )
