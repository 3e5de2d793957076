"""Tests for reading DICOM headers from directories with both read_dicom and the zipdcm data source."""

import json
import os

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.brute_force import archives as expected
from tests.builders import (
    EXPLICIT_SYNTAX,
    IMPLICIT_SYNTAX,
    make_archive,
    make_image,
    make_series_archive,
    write_tree,
)
from tests.compare import assert_same_rows, assert_unique_rowids
from uncrate.analysis.archives import scan_with_unresolved_counts, list_retained_keys
from uncrate.functions.header import with_fingerprints
from uncrate.plans.data import tolerant_scan
from uncrate.sources.dicom import ScanOptions, read_dicom
from uncrate.sources.dictionary import MAX_TAGS, load_dictionary
from uncrate.sources.files import list_files
from uncrate.sources.formats import register_formats
from uncrate.sources.formats.archives import serialize_tag_dictionary


@pytest.fixture(params=["function", "format"])
def load(request, spark):
    def load_with_function(path, pattern="*.zip", recursive=True, base=None, **options):
        return read_dicom(
            spark,
            path,
            ScanOptions(**options),
            pattern=pattern,
            recursive=recursive,
            base=base,
        )

    def load_with_format(
        path,
        pattern=None,
        recursive=None,
        base=None,
        strict=True,
        tasks=None,
        key_filter=None,
        dictionary=None,
    ):
        register_formats(spark)
        options = {
            "pathGlobFilter": pattern,
            "recursiveFileLookup": recursive,
            "basePath": base,
            "mode": None if strict else "DROPMALFORMED",
            "numPartitions": tasks,
            "dicomKeysFilter": key_filter,
            "tagDictionary": dictionary and serialize_tag_dictionary(dictionary),
        }
        return spark.read.format("zipdcm").load(
            path,
            **{name: value for name, value in options.items() if value is not None},
        )

    return load_with_function if request.param == "function" else load_with_format


@pytest.fixture
def small_tree(tmp_path):
    archives = {
        name: make_archive(("1.dcm", make_image(len(name))), ("terms.txt", b"made up"))
        for name in ("a.zip", "x/bb.zip")
    }
    return write_tree(
        tmp_path,
        {
            **archives,
            "x/1-1.dcm": make_image(1),
            "y/1-1.DCM": make_image(2),
            "notes.txt": b"made up",
        },
    )


def collect_paths(headers_df) -> list[str]:
    return sorted(row.path for row in headers_df.collect())


@pytest.mark.parametrize("pattern", ["*.zip", "*.dcm", "*"])
def test_tolerant_scan_matches_brute_force(spark, data_dir, image_tree, load, pattern):
    dictionary = tolerant_scan(spark, data_dir).dictionary
    headers_df = load(
        image_tree,
        pattern=pattern,
        base=image_tree,
        strict=False,
        dictionary=dictionary,
    )
    assert headers_df.dtypes == [
        ("rowid", "bigint"),
        ("path", "string"),
        ("meta", "string"),
    ]
    assert_unique_rowids(headers_df)
    assert_same_rows(
        with_fingerprints(headers_df.drop("rowid")),
        map(expected.fingerprinted, expected.images(data_dir, (pattern,))),
    )


def test_paths_keep_input_prefix_unless_base_is_set(load, small_tree):
    assert collect_paths(load(f"{small_tree}/./")) == [
        f"{small_tree}/a.zip::1.dcm",
        f"{small_tree}/x/bb.zip::1.dcm",
    ]
    assert collect_paths(load(small_tree, recursive=False, base=small_tree)) == [
        "a.zip::1.dcm"
    ]


def test_relative_path_stays_relative(load, small_tree):
    relative_path = os.path.relpath(f"{small_tree}/x/1-1.dcm")
    assert collect_paths(load(f"./{relative_path}")) == [relative_path]


def test_format_raises_analysis_exception_for_missing_path(spark, small_tree):
    register_formats(spark)
    with pytest.raises(AnalysisException, match="does not exist"):
        spark.read.format("zipdcm").load(f"{small_tree}/missing.zip").collect()


def test_explicit_file_path_ignores_glob_filter(load, small_tree):
    assert collect_paths(load(f"{small_tree}/a.zip", pattern="*.dcm")) == [
        f"{small_tree}/a.zip::1.dcm"
    ]
    assert collect_paths(load(f"{small_tree}/y/1-1.DCM", base=small_tree)) == [
        "y/1-1.DCM"
    ]


def test_returns_empty_dataframe_when_no_files_match(load, small_tree):
    assert load(small_tree, pattern="*.tar").isEmpty()


@pytest.mark.parametrize("name", ["missing.zip", "missing", "notes.txt", None])
def test_rejects_invalid_paths(load, small_tree, name):
    with pytest.raises(
        (AnalysisException, ValueError, FileNotFoundError), match=name or "not set"
    ):
        load(name and f"{small_tree}/{name}").collect()


def test_rejects_task_count_below_one(load, small_tree):
    with pytest.raises((AnalysisException, ValueError), match="at least 1"):
        load(small_tree, tasks=0).collect()


@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"made-up junk", "bad_archive: .*bad.zip"),
        (
            make_archive(("1.dcm", make_image()), bad_crc=[1]),
            "bad_member: .*bad.zip::1.dcm",
        ),
    ],
    ids=["archive", "member"],
)
def test_corrupt_input_fails_scan_by_default(load, tmp_path, content, complaint):
    with pytest.raises(PythonException, match=complaint):
        load(
            write_tree(
                tmp_path, {"good.zip": make_series_archive(1, 2), "bad.zip": content}
            )
        ).collect()


def test_empty_key_filter_retains_pixel_data(load, small_tree):
    assert "7FE00010" in json.loads(
        load(f"{small_tree}/a.zip", key_filter="").first().meta
    )


def test_rows_and_ids_are_independent_of_entry_point_and_task_count(spark, tmp_path):
    padding_tags = {"7FE00010": ("OW", bytes(20_000))}
    large_archive = make_archive(
        *((f"{i}.dcm", make_image(i, more=padding_tags)) for i in range(150)), method=0
    )
    root = write_tree(
        tmp_path,
        {
            "a.zip": make_series_archive(1, 3),
            "b.zip": large_archive,
            "c.zip": make_series_archive(4, 3),
        },
    )
    register_formats(spark)
    single_task_rows = sorted(read_dicom(spark, root, ScanOptions(tasks=1)).collect())
    assert len({row.rowid for row in single_task_rows}) == 156
    for tasks in (2, 32):
        for headers_df in (
            read_dicom(spark, root, ScanOptions(tasks=tasks)),
            spark.read.load(root, "zipdcm", numPartitions=tasks),
        ):
            assert 2 <= headers_df.rdd.getNumPartitions() <= tasks
            assert sorted(headers_df.collect()) == single_task_rows


def test_rejects_dictionary_exceeding_max_tags(spark):
    with pytest.raises(ValueError, match="at most"):
        load_dictionary(
            spark.range(MAX_TAGS + 1).selectExpr("hex(id) AS tag", "'UN' AS vr")
        )


def test_format_reads_files_from_inventory(spark, data_dir, image_tree):
    register_formats(spark)
    options = {
        "inventory": f"{data_dir}/imaging_files.parquet",
        "basePath": image_tree,
        "mode": "DROPMALFORMED",
    }
    headers_df = spark.read.load(image_tree, "zipdcm", numPartitions=3, **options)
    assert_unique_rowids(headers_df)
    assert collect_paths(headers_df) == sorted(
        image.path for image in expected.images(data_dir)
    )


def test_counts_nested_elements_with_large_pixel_data(spark, tmp_path):
    extra_tags = {
        "00081140": ("SQ", [{"00081155": ("UI", "1")}]),
        "7FE00010": ("OW", bytes(16 << 20)),
    }
    files_df = list_files(
        spark,
        write_tree(
            tmp_path, {"a.zip": make_archive(("1.dcm", make_image(more=extra_tags)))}
        ),
    )
    assert list_retained_keys(files_df, ScanOptions(key_filter="")).select(
        "n_nested"
    ).collect() == [(1,)]


def test_implicit_vr_matches_explicit_vr_and_counts_unresolved_tags(spark, tmp_path):
    known_tags = {
        "00080005": ("CS", "\\ISO 2022 IR 87"),
        "00080061": ("CS", "CT\\PT"),
        "00180089": ("IS", "128"),
        "00280106": ("US", [7]),
        "00321032": ("PN", b"Madeup=\x1b$B;3ED\x1b(B"),
        "00540016": ("SQ", [{}]),
    }
    unknown_tags = {"00541001": ("CS", "BQML"), "00551001": ("CS", "private")}
    members = [
        ("1.dcm", make_image(1, syntax, tags))
        for tags in (known_tags, unknown_tags)
        for syntax in (IMPLICIT_SYNTAX, EXPLICIT_SYNTAX)
    ]
    files_df = list_files(
        spark, write_tree(tmp_path, {"a.zip": make_archive(*members)})
    )
    rows = (
        scan_with_unresolved_counts(files_df, ScanOptions(key_filter="hash"))
        .orderBy("entry_no")
        .collect()
    )
    assert rows[0].meta == rows[1].meta and "山田" in rows[0].meta
    assert [row.n_unresolved for row in rows] == [0, 0, 1, 0]
