"""Edge-case rows for every table. All data is synthetic, and many rows are intentionally corrupted."""

from __future__ import annotations

import datetime as dt
import itertools
import struct
import zipfile

from tests.builders import (
    BIG_ENDIAN_SYNTAX,
    DEFLATED_SYNTAX,
    ENCAPSULATED_SYNTAX,
    IMPLICIT_SYNTAX,
    BASE_TIMESTAMP,
    make_archive,
    document,
    make_image,
    meta,
    make_series_archive,
)
from uncrate import tags


def offset_timestamp(**timedelta_kwargs) -> dt.datetime:
    return BASE_TIMESTAMP + dt.timedelta(**timedelta_kwargs)


def _file_rows(files: dict[str, bytes]) -> list[tuple]:
    return [
        (path, offset_timestamp(days=index % 3), len(content), content)
        for index, (path, content) in enumerate(files.items())
    ]


def imaging_files() -> list[tuple]:
    nested_elements = {
        "00081140": (
            "SQ",
            [
                {
                    "00100010": ("PN", "Inner^Ida"),
                    "00081140": ("SQ", [{}, {"00081155": ("UI", "1")}]),
                }
            ],
        )
    }
    text_elements = {
        "00080005": ("CS", "ISO_IR 192"),
        "00204000": ("LT", ' a,"b"\\c\r\nd\ne 画'),
        "00100010": ("PN", "=山^川"),
    }
    mixed_members = [
        ("dir/", b""),
        ("cut.dcm", make_image(901)[:-3]),
        ("same.dcm", make_image(902)),
        ("same.dcm", make_image(903, IMPLICIT_SYNTAX, nested_elements)),
        ("empty.dcm", b""),
        ("crc.dcm", make_image(904)),
        ("locked.dcm", make_image(905)),
        ("a::b/LOUD.DCM", make_image(906, DEFLATED_SYNTAX, text_elements)),
        ("inner.zip", make_series_archive(907, 1)),
        ('q"uote, d.dcm', make_image(902)),
        ("notes.txt", b"made up"),
    ]
    pixel_length_members = [
        ("frames.dcm", make_image(910, BIG_ENDIAN_SYNTAX, {"00280008": ("IS", "3")})),
        (
            "bits.dcm",
            make_image(911, more={"00280100": ("US", [1]), "00280008": ("IS", "")}),
        ),
        (
            "norows.dcm",
            make_image(912, more={"00280010": ("US", []), "00180050": ("DS", "")}),
        ),
        (
            "nopixels.dcm",
            make_image(913, more={"7FE00010": None, "00080060": ("CS", " ct")}),
        ),
        (
            "packed.dcm",
            make_image(
                914,
                ENCAPSULATED_SYNTAX,
                {"7FE00010": ("OB", [b"", b"abcd"]), "00180050": ("DS", "2.5")},
            ),
        ),
    ]
    return _file_rows(
        {
            "odd/mixed.zip": make_archive(
                *mixed_members, bad_crc=[6, 11], encrypted=[7]
            ),
            "odd/[a]{b}*/sizes ü 100%25.zip": make_archive(
                *pixel_length_members, method=zipfile.ZIP_STORED
            ),
            "odd/k=v/at 10:30.zip": make_archive(
                ("b.dcm", make_image(915)), method=zipfile.ZIP_BZIP2
            ),
            "odd/prefixed.zip": b"#!stub\n"
            + make_archive(("l.dcm", make_image(916)), method=zipfile.ZIP_LZMA),
            "odd/only notes damaged.zip": make_archive(
                ("notes.txt", b"x"), ("1.dcm", make_image(917)), bad_crc=[1]
            ),
            "odd/nothing.zip": make_archive(),
            "odd/tiny.zip": b"P",
            "odd/folder.zip/1-é.dcm": make_image(918),
            "odd/cut.dcm": make_image(919)[:150],
            "odd/LOUD.DCM": make_image(920),
            "odd/archive.bin": make_series_archive(921, 2),
            "odd/_k=v/hidden.zip": make_series_archive(923, 1),
            "odd/_metadata.zip": make_series_archive(924, 1),
            "odd/.trash/hidden.zip": make_series_archive(925, 1),
            "odd/empty.zip": b"",
            "odd\U0001f600.zip": make_series_archive(926, 1),
            "odd\uffe0.zip": make_series_archive(927, 1),
        }
    )


def text_archives() -> list[tuple]:
    csv_header = (
        b"transaction_id,card_id,transaction_amount,transaction_date,merchant,status\n"
    )
    log_prefix = b"2024-02-29T23:59:59Z WARN node1 "
    quoting_csv = csv_header + (
        b'odd-1,1,1.0,2020-01-01,"A, ""B"" \\",approved\r\n'
        b'odd-2,2,2.0,2020-01-02,in"side,\n'
        b'odd-3,3,3.0,2020-01-03,"open,approved\n'
        b'odd-4,4,4.0,2020-01-04,"shut"x,approved\n'
        b"\n\r\n \n"
        b',5,5.0,2020-01-05,"",approved\n'
        b"odd-6,6\n"
        b"odd-7,7,7.0,2020-01-07,Caf\xe9,approved\n"
        b'odd-1,8,8.0,2020-01-08, "spaced" ,lone\rreturn'
    )
    return _file_rows(
        {
            "odd/lines.zip": make_archive(
                (
                    "log.txt",
                    b"\xef\xbb\xbfFAILED first\r\n\xff bad\ntimeout\n\nlone\rreturn\r\r\n\xff failed\nlast TimeOut\r",
                ),
                ("log.txt", "faİled\nfailed failed \x85\x0b\x00\n".encode()),
                ("empty.txt", b""),
                ("dir/", b""),
                ("crc.txt", b"failed\n"),
                ("breaks.txt", b"\n\n"),
                ("stump.txt", b"cut \xe2\x82\r\nafter timeout"),
                bad_crc=[5],
            ),
            "odd/exports.zip": make_archive(
                ("quoting.csv", quoting_csv),
                (
                    "LAYOUT.CSV",
                    b'\xef\xbb\xbf"Status", TRANSACTION_ID ,Note,status,,\xc3\x84\nx,odd-2,n,y,,\n',
                ),
                ("blank.csv", b"\nodd-8\n"),
                ("mark.csv", b"\xef\xbb\xbf\nodd-8\n"),
                ("open.csv", b'"transaction_id\nodd-9\n'),
                ("latin.csv", b"transaction_id,\xe9\nodd-9,1\n"),
                ("empty.csv", b""),
            ),
            "odd/logs.zip": make_archive(
                (
                    "a.LOG",
                    b"\xef\xbb\xbf"
                    + log_prefix
                    + b"\r\n\tone\r\n\t\ttwo\n\t\n\n\tafter a gap\n"
                    + log_prefix
                    + b"a  b\rc ",
                ),
                (
                    "a.LOG",
                    b"\tfirst\n\tsecond\n"
                    + log_prefix
                    + b"x\n\tkept\n\t\xff\n\tlost\n\xef\xbb\xbf"
                    + log_prefix,
                ),
                (
                    "times.log",
                    b"\n".join(
                        timestamp + b" INFO n m"
                        for timestamp in (
                            b"2023-02-29T10:00:00Z",
                            b"2024-01-01T24:00:00Z",
                            b"2024-01-01T10:00:60Z",
                            b"0000-01-01T00:00:00Z",
                            b"0001-01-01T00:00:00Z",
                            b"2024-03-10T02:30:00Z",
                            b"2024-1-01T10:00:00Z",
                            b"2024-01-01T10:00:00Z ",
                        )
                    ),
                ),
                (
                    "short.log",
                    b"\xef\xbb\xbf\n"
                    + log_prefix.strip()
                    + b"\n"
                    + log_prefix
                    + b"\xff\n\tlost",
                ),
                ("empty.log", b""),
            ),
            "odd/breaks.zip": make_archive(("two\nlines.txt", b"split")),
            "odd/newer.zip": make_archive(
                ("again.csv", b"transaction_id\nodd-2\nodd-twice\n")
            ),
            "odd/nothing.zip": make_archive(),
            "odd/cut.zip": make_archive(("a.txt", b"failed"))[:-5],
            "odd/_hidden.zip": make_archive(("a.txt", b"failed")),
        }
    )


def archive_deliveries() -> list[tuple]:
    first_archive = make_archive(
        ("a.dcm", make_image(931)), ("b.dcm", make_image(932)), ("n.txt", b"1")
    )
    second_archive = make_archive(
        ("a.dcm", make_image(931)),
        ("a.dcm", make_image(933)),
        ("a.dcm", make_image(934)),
        ("c.dcm", b"junk"),
        bad_crc=[3],
    )
    versions = [
        (9001, "odd/story.zip", 2, second_archive),
        (9002, "odd/story.zip", 1, first_archive),
        (9003, "odd/story.zip", 3, b"junk"),
        (9001, "odd/story.zip", 2, second_archive),
        (9004, "odd/gone.zip", 1, first_archive),
        (9005, "odd/gone.zip", 1, None),
        (9006, "odd/gone.zip", 0, second_archive),
        (9007, "odd/back.zip", 1, None),
        (9008, "odd/back.zip", 2, first_archive),
        (9009, "odd/emptied.zip", 1, first_archive),
        (9010, "odd/emptied.zip", 2, make_archive()),
        (9011, "odd/never.zip", 1, b""),
    ]
    return [
        (
            delivery_id,
            path,
            offset_timestamp(days=day),
            offset_timestamp(days=9),
            content,
        )
        for delivery_id, path, day, content in versions
    ]


def _invalid_headers() -> list[str | None]:
    valid = meta({tags.SERIES_UID: "odd.never", "hash": "never"})
    return [
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '"text"',
        valid[:-1],
        valid + " x",
        valid + valid,
        valid + "]",
        f"{valid},{valid}",
        "\ufeff" + valid,
        '{"hash":"a","hash":"b"}',
        '{"00080060":{"vr":"CS","vr":"CS"}}',
        '{"hash":"a",}',
        '{"00180050":{"vr":"DS","Value":[NaN]}}',
        "{'hash': True}",
        "{'hash': 'cut",
        "{'hash': 'a'} x",
        "{'hash': '\\q'}",
        repr(
            document(
                {
                    tags.IMAGE_COMMENTS: 'it\'s "None" \\x \x07\x85 \U000e0001\né',
                    tags.CT_DOSE_INDEX: [None],
                }
            )
        ),
        repr(
            document(
                {
                    tags.IMAGE_COMMENTS: "it's",
                    "hash": "da39a3ee5e6b4b0d3255bfef95601890afd80709",
                }
            )
        ),
        repr(
            document(
                {
                    tags.PATIENT_NAME: {
                        "vr": "PN",
                        "Value": [{"Alphabetic": "O'Madeup"}],
                    },
                    "hash": "real",
                }
            )
        ),
    ]


def _mistyped_headers() -> list[str]:
    patient_name = {"vr": "PN", "Value": [{"Alphabetic": "Deep^Dot"}]}
    nested_elements = {
        tags.REFERENCED_INSTANCE_UID: "odd.deep",
        tags.PATIENT_NAME: patient_name,
    }
    for _ in range(30):
        nested_elements = {"0040A730": (nested_elements, {})}
    number_tag = tags.INSTANCE_NUMBER
    date_tag = tags.STUDY_DATE
    modality_tag = tags.MODALITY
    return [
        "{}",
        " \n"
        + meta(
            {
                modality_tag: 7,
                tags.SLICE_THICKNESS: "1.5",
                number_tag: 3.0,
                date_tag: "00000101",
            }
        )
        + "\n",
        meta(
            {
                modality_tag: "",
                tags.SLICE_THICKNESS: True,
                number_tag: 2.5,
                date_tag: "20230229",
            }
        ),
        meta(
            {
                modality_tag: " çt\t",
                number_tag: 2**63 - 1,
                date_tag: "20240229\n",
                tags.ECHO_TIME: False,
            }
        ),
        meta(
            {
                number_tag: 2**63,
                date_tag: "15821010",
                tags.IMAGE_TYPE: ["A", 1, None],
                tags.ECHO_TIME: 0,
            }
        ),
        meta(
            {
                number_tag: 1e-30,
                tags.PIXEL_SPACING: [1, "2", None, True, 0.5],
                tags.IMAGE_TYPE: [],
            }
        ),
        meta(
            {
                number_tag: True,
                tags.PATIENT_ID: [None],
                tags.IDENTITY_REMOVED: " yes",
                tags.BIRTH_DATE: "x",
                "hash": 5,
            }
        ),
        '{"00200013":{"vr":"IS","Value":[1e3]},"\\u00300081155":{"vr":"UI","Value":["odd.\\u0065scaped"]}}',
        meta(nested_elements),
        meta(
            {
                "00091001": ({tags.MODALITY: "CT", tags.PATIENT_ID: "in"},),
                tags.PATIENT_NAME: {"vr": "PN"},
            }
        ),
    ]


def _series_and_studies() -> list[str]:
    def make_slice_header(
        series_uid: str, instance_number, z_offset, **overrides
    ) -> str:
        return meta(
            {
                tags.SERIES_UID: series_uid,
                tags.INSTANCE_UID: f"{series_uid}.{instance_number}.{z_offset}",
                tags.INSTANCE_NUMBER: instance_number,
                tags.IMAGE_POSITION: [0, 0, z_offset],
                tags.IMAGE_ORIENTATION: [1, 0, 0, 0, 1, 0],
                tags.STUDY_UID: series_uid,
                tags.MODALITY: " ct",
                tags.BODY_REGION: "Chest ",
                tags.IMAGE_TYPE: "original",
                tags.SLICE_THICKNESS: 2.5,
                tags.PATIENT_ID: "",
                tags.STUDY_DATE: "20200101",
                **overrides,
            }
        )

    return [
        *(make_slice_header("odd.ten", index, index * 1.5) for index in range(10)),
        *(
            make_slice_header("odd.nine", index // 2 * 3, index * 0.0625 - 0.25)
            for index in range(9)
        ),
        make_slice_header(
            "odd.wide",
            -(2**31),
            10_000,
            **{tags.STUDY_DATE: "00010101", tags.PATIENT_SEX: "F"},
        ),
        make_slice_header(
            "odd.wide",
            2**31 - 1,
            10_001,
            **{tags.STUDY_DATE: "99991231", tags.PATIENT_SEX: "f"},
        ),
        make_slice_header("odd.wide", 2**31, "5"),
        make_slice_header("odd.bare", "one", None),
    ]


def _derived_images() -> list[str]:
    sources = {f"odd.chain.{step}": [f"odd.chain.{step - 1}"] for step in range(1, 20)}
    sources |= {
        "odd.c1": ["odd.c2"],
        "odd.c2": ["odd.c3"],
        "odd.c3": ["odd.c1"],
        "odd.self": ["odd.self"],
    }
    sources |= {
        "odd.l1": ["odd.l2"],
        "odd.l2": ["odd.l1", "odd.chain.3"],
        "odd.tie": ["odd.rb", "odd.ra", "odd.c1", 4],
    }
    return [
        meta(
            {
                tags.INSTANCE_UID: uid,
                tags.SOURCE_IMAGES: tuple(
                    {tags.REFERENCED_INSTANCE_UID: source_uid}
                    for source_uid in source_uids
                ),
            }
        )
        for uid, source_uids in sources.items()
    ]


def _overlapping_archives() -> list[tuple[str, str]]:
    image_sets = [
        "B",
        "B",
        "B",
        "Ba",
        "Bb",
        "Bab",
        "cdef",
        "cd",
        "cdeg",
        "hij",
        "jkl",
        "lmn",
    ]
    return [
        (
            f"odd/set{index}.zip::{image_id}.dcm",
            meta({"hash": f"odd-{image_id}", "pixel_hash": f"odd-{image_id}"}),
        )
        for index, image_ids in enumerate(image_sets)
        for image_id in image_ids
    ]


def image_catalog() -> list[tuple]:
    headers = [
        *_invalid_headers(),
        *_mistyped_headers(),
        *_series_and_studies(),
        *_derived_images(),
    ]
    entries = [
        (f"odd/all.zip::{index}.dcm", header) for index, header in enumerate(headers)
    ] + _overlapping_archives()
    entries += [
        (path, "{}")
        for path in (
            "",
            "::",
            "odd/x.zip::",
            "odd/x.zip:::a::b",
            "odd/tiny.zip::kept.dcm",
            "odd/gone.zip",
        )
    ]
    entries += [
        (f"odd/{name}.zip::a.dcm", "{}")
        for name in ("story", "gone", "emptied", "never", "nothing", "mixed")
    ]
    collections = itertools.cycle(["odd", None, ""])
    rows = [
        (-index, path, header, next(collections), BASE_TIMESTAMP)
        for index, (path, header) in enumerate(entries)
    ]

    reloaded_headers = [
        '{"00180050":{"vr":"DS","Value":[100,-0.0]},"00080060":{"vr":"CS","Value":["é1"]},"hash":"r1"}',
        '{"hash":"r1", "00080060":{"Value":["\\u00e91"],"vr":"CS"}, "00180050":{"vr":"DS","Value":[1.00e2,-0e0]}}',
        "{'cut",
        '{"00180050":{"vr":"DS","Value":[0,100]},"00080060":{"vr":"CS","Value":["é1.0"]},"pixel_hash":null}',
        '{"00200013":{"vr":"IS","Value":[9007199254740992]}}',
        '{"00200013":{"vr":"IS","Value":[9007199254740993]}}',
    ]
    offsets_seconds = [0, 15 * 60, 30 * 60 + 1e-6, 45 * 60, 45 * 60, 86_400]
    rows += [
        (7, "odd/reloaded.zip::1.dcm", header, "odd", offset_timestamp(seconds=offset))
        for header, offset in zip(reloaded_headers, offsets_seconds)
    ]

    def make_tied_header(first_value: str, region: str, dose: float) -> str:
        return meta(
            {
                "00080001": first_value,
                tags.SERIES_UID: "odd.tied",
                tags.INSTANCE_UID: "odd.tied.1",
                tags.BODY_REGION: region,
                tags.TUBE_VOLTAGE: 1,
                tags.TUBE_CURRENT: 1,
                tags.CT_DOSE_INDEX: dose,
                tags.MANUFACTURER: region,
                "hash": region,
            }
        )

    ties = [
        (make_tied_header("a", "SPINE", 9), "z"),
        (make_tied_header("b", "HEAD", 1), None),
        (make_tied_header("b", "HEAD", 1), "odd"),
        (None, "z"),
    ]
    rows += [
        (8, "odd/tied.zip::1.dcm", header, collection, BASE_TIMESTAMP)
        for header, collection in ties * 2
    ]
    # This timestamp falls in the daylight saving time gap in New York.
    return [*rows, (9, "odd/spring.dcm", "{}", "odd", dt.datetime(2024, 3, 10, 2, 30))]


def store_listing() -> list[tuple]:
    lengths = {
        "odd/x.zip": 1,
        "odd/a/b/c/d.zip": 2**40,
        "odd/b.zip": 2**40,
        "odd/c.zip": 4,
        "odd/C.ZIP": 9,
        "odd/.h/e.zip": 9,
    }
    return [
        (path, BASE_TIMESTAMP, length)
        for path, length in {
            **lengths,
            "odd/all.zip": 0,
            "odd": 3,
            "odd.zip": 5,
        }.items()
    ]


def card_transactions() -> list[tuple]:
    valid_row = ["odd-twice", "7", "10.5", "2024-02-29", "Madeup & Co", "approved"]
    variants = [
        ["", " padded ", "\ufeffmark", "#comment"],
        ["0", "2000", "2001", "0" * 50 + "7", " 7 ", "+7", "7\n", "٧", "9" * 30, None],
        [
            "0.0",
            "0.1",
            "10000",
            "10000.1",
            "0" * 50 + "1.5",
            "1.",
            ".5",
            "1.50",
            "1e2",
            "\t1.0",
            "9" * 50,
            "",
        ],
        [
            "1999-12-31",
            "2025-01-01",
            "2025-01-02",
            "2023-02-29",
            "0000-01-01",
            "0001-01-01",
            "2024-2-9",
            " 2024-01-01 ",
        ],
        [
            " ",
            '"',
            '""',
            "\\",
            '\\"',
            "a\r\nb",
            "a\rb",
            "a\n",
            "\x00",
            "null",
            "\\N",
            ",",
            "\U0001f600",
            "x" * 70_000,
        ],
        ["DECLINED", " Approved ", "declİned", "pending", None],
    ]
    variant_rows = [
        (*valid_row[:column], value, *valid_row[column + 1 :])
        for column, values in enumerate(variants)
        for value in values
    ]
    return [
        tuple(valid_row),
        tuple(valid_row),
        ("", None, None, None, None, None),
        *variant_rows,
    ]


def tag_dictionary() -> list[tuple]:
    return []


def standard_tags() -> list[tuple]:
    return []


def scanner_files() -> list[tuple]:
    def make_native_image(n_frames: str, n_bytes: int, **overrides) -> bytes:
        return make_image(
            more={
                "00280008": ("IS", n_frames),
                "7FE00010": ("OW", bytes(range(n_bytes))),
                **overrides,
            }
        )

    def make_encapsulated_image(
        n_frames: str, offsets: list[int] | bytes, *fragments: bytes
    ) -> bytes:
        offset_table = (
            offsets
            if isinstance(offsets, bytes)
            else struct.pack(f"<{len(offsets)}I", *offsets)
        )
        return make_image(
            1,
            ENCAPSULATED_SYNTAX,
            {
                "00280008": ("IS", n_frames),
                "7FE00010": ("OB", [offset_table, *fragments]),
            },
        )

    sample_fragments = (b"\xff\xd8", b"\x00\xe2\x82\xff", b"ef")
    images = [
        *(
            make_native_image(n_frames, 20)
            for n_frames in ("", "2", "3", "0", "-1", "two", "9" * 12)
        ),
        make_native_image("1", 0),
        make_native_image("2", 20, **{"00280100": ("US", [1])}),
        make_native_image("1", 20, **{"00280010": ("US", [0])}),
        make_native_image("1", 20, **{"00280011": None}),
        make_image(more={"7FE00010": None}),
        make_image(1, ENCAPSULATED_SYNTAX, {"7FE00010": ("OB", [])}),
        *(
            make_encapsulated_image(n_frames, [], *sample_fragments)
            for n_frames in "123"
        ),
        *(
            make_encapsulated_image("2", offsets, *sample_fragments)
            for offsets in ([0, 22], [0, 12], [10, 0], [0, 0], [0, 32], [0], bytes(6))
        ),
        make_encapsulated_image("1", []),
        make_encapsulated_image("2", [], b"ab", b""),
        make_image()[:-1],
    ]
    members = ((f"{index % 20}.dcm", content) for index, content in enumerate(images))
    return _file_rows({"odd/frames.zip": make_archive(*members), "odd/cut.zip": b"PK"})
