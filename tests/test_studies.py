"""Test detection of header conflicts within studies. All IDs and dates are synthetic."""

import hashlib

from tests.builders import meta
from tests.compare import assert_same_rows, physical_plan, shuffle_write_bytes
from uncrate.analysis.studies import find_conflicts
from uncrate.tags import BIRTH_DATE, PATIENT_ID, PATIENT_SEX, STUDY_DATE, STUDY_UID

SCHEMA = "path string, meta string"


def make_header(study_uid, patient_id, sex=None) -> str:
    return meta(
        {
            STUDY_UID: study_uid,
            PATIENT_ID: patient_id,
            PATIENT_SEX: sex,
            BIRTH_DATE: "19700101",
            STUDY_DATE: "2024",
        }
    )


def test_paths_are_shuffled_once_and_no_shuffle_partitions_by_study_alone(spark):
    plan = physical_plan(
        find_conflicts(spark.createDataFrame([("a", make_header("s", "x"))], SCHEMA))
    )
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert sum("path#" in line for line in exchanges) == 1
    assert all("hashpartitioning" in line and line.count("#") > 1 for line in exchanges)


def test_each_path_is_shuffled_once_across_tags_and_duplicates(spark):
    paths = [hashlib.shake_128(bytes([i])).hexdigest(1000) for i in range(100)]
    rows = [
        (path, make_header("s", "x" if i else "y", "F")) for i, path in enumerate(paths)
    ] * 3
    conflicts_df = find_conflicts(spark.sparkContext.parallelize(rows, 1).toDF(SCHEMA))
    assert_same_rows(conflicts_df, [("s", PATIENT_ID, 2, "x", 1)])
    assert 0 < shuffle_write_bytes(conflicts_df) < 1.5 * sum(map(len, paths))


def test_reloaded_path_counts_toward_each_value_but_as_one_mismatch(spark):
    records = [
        ("a", "x", "F"),
        ("a", "y", "F"),
        ("a", "z", None),
        ("b", "y", "M"),
        ("b", None, "M"),
        ("c", "y", None),
    ]
    rows = [
        (path, make_header("s", patient_id, sex)) for path, patient_id, sex in records
    ] * 2
    rows += [("a", make_header("other", patient_id)) for patient_id in ("é", "z", "Z")]
    assert_same_rows(
        find_conflicts(spark.createDataFrame(rows, SCHEMA)),
        [
            ("s", PATIENT_ID, 3, "y", 1),
            ("s", PATIENT_SEX, 2, "F", 1),
            ("other", PATIENT_ID, 3, "Z", 1),
        ],
    )


def test_ignores_nulls_and_invalid_headers_but_not_empty_strings(spark):
    rows = [
        ("a", make_header("s", "x")),
        ("b", make_header("s", None)),
        ("c", make_header("s", 7)),
        (None, make_header("s", "y")),
        ("d", make_header(None, "x")),
        ("e", make_header(None, "y")),
        ("f", meta({STUDY_UID: "s"})),
        ("g", None),
        ("h", ""),
        ("i", make_header("s", "y")[:-1]),
        ("", make_header("", "")),
        ("j", make_header("", " ")),
    ]
    assert_same_rows(
        find_conflicts(spark.createDataFrame(rows, SCHEMA)),
        [("", PATIENT_ID, 2, "", 1)],
    )
    assert find_conflicts(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_checks_only_requested_tags_and_deduplicates_them(spark):
    catalog = spark.createDataFrame(
        [("a", make_header("s", "x", "F")), ("b", make_header("s", "y", "M"))], SCHEMA
    )
    assert_same_rows(
        find_conflicts(catalog, [PATIENT_SEX, PATIENT_SEX]),
        [("s", PATIENT_SEX, 2, "F", 1)],
    )
