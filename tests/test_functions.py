"""Tests for column expressions and text rewrites, using exhaustive short inputs or generated ones. All text is synthetic."""

import itertools
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force.text import fields
from tests.compare import assert_same_rows, physical_plan
from uncrate.analysis.headers import build_change_log, profile_tags
from uncrate.analysis.privacy import remove_identifiers
from uncrate.analysis.series import index_series
from uncrate.functions import header
from uncrate.functions.csv_line import split_raw_fields, unquoted
from uncrate.functions.rewrite import repair_legacy_text
from uncrate.plans.data import catalog

json_values = st.recursive(
    st.none()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.text(), json_values, max_size=4), st.integers(1, 50))
def test_repairs_legacy_text_unless_truncated(document, n_truncated_chars):
    assert json.loads(repair_legacy_text(repr(document))) == document
    assert repair_legacy_text(repr(document)[:-n_truncated_chars]) is None


def test_field_splitting_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    fields_col = F.transform(split_raw_fields(F.col("line")), unquoted)
    assert_same_rows(
        spark.createDataFrame(zip(lines), "line string").select("line", fields_col),
        zip(lines, map(fields, lines)),
    )


def test_long_quoted_line_does_not_overflow_stack(spark):
    line = F.concat(
        F.lit('"'),
        F.repeat(F.lit('a""'), 200_000),
        F.lit('"'),
        F.repeat(F.lit(',""'), 200_000),
    )
    assert spark.range(1).select(F.array_size(split_raw_fields(line))).first() == (
        200_001,
    )


def test_header_is_parsed_once_for_multiple_tags(spark, data_dir):
    assert physical_plan(index_series(catalog(spark, data_dir))).count("parseJson") == 1


def test_multi_megabyte_header_is_parsable(spark):
    text = F.concat(
        F.lit('{"00204000":{"vr":"LT","Value":["'),
        F.repeat(F.lit("x"), 10_000_000),
        F.lit('"]}}'),
    )
    large_df = spark.range(1).select(F.when(F.col("id") == 0, text).alias("meta"))
    assert header.filter_parsable(large_df).select(
        F.length(header.text("00204000"))
    ).collect() == [(10_000_000,)]


def generate_headers(
    spark, n_rows: int, prefix: str, fragment: str, n_repeats: int, suffix: str
):
    """Generate header rows that share one path. The text is built in Spark, with the row ID just before ``suffix``."""
    body = F.repeat(F.when(F.col("id") >= 0, fragment), n_repeats)
    text = F.concat(F.lit(prefix), body, F.col("id"), F.lit(suffix))
    columns = {
        "path": F.lit("a.zip::1.dcm"),
        "rowid": F.col("id"),
        "ingested_at": F.col("id"),
        "meta": text,
    }
    return spark.range(0, n_rows, 1, 1).withColumns(columns)


def test_large_binary_values_are_profiled_and_compared(spark):
    prefix = '{"60003000": {"vr": "OW", "InlineBinary" : "'
    suffix = '"}}'
    large_df = generate_headers(spark, 1, prefix, "AA\\/A", 8_000_000, suffix)
    assert_same_rows(profile_tags(large_df), [("60003000", "OW", 1, 1, 0, 1)])
    reloaded_df = generate_headers(spark, 2, prefix, "A", 100_000, suffix)
    assert [row.change for row in build_change_log(reloaded_df).collect()] == [
        "changed"
    ]


@pytest.mark.parametrize(
    "start, repeated, times, end",
    [
        ('{"00204000":{"vr":"LT","Value":["', "x", 21_000_000, '"]}}'),
        ('{"a":', "[", 1100, "]" * 1100 + "}"),
        ('{"a":', "1", 1100, "}"),
    ],
    ids=["text", "depth", "digits"],
)
def test_header_exceeding_parser_limits_raises_with_path_unless_truncated(
    spark, start, repeated, times, end
):
    with pytest.raises(Exception, match="a.zip::1.dcm is too large or too deep"):
        header.filter_parsable(
            generate_headers(spark, 1, start, repeated, times, end)
        ).count()
    assert (
        header.filter_parsable(
            generate_headers(spark, 1, start, repeated, times, "")
        ).count()
        == 0
    )


def test_rewrites_preserve_numeric_literals(spark):
    prefix = '{"00180050":{"vr":"DS","Value":[1e400,-0,"1.50",0.'
    suffix = "]}}"
    expected_json = prefix + "12" * 20 + "0" + suffix
    assert (
        remove_identifiers(generate_headers(spark, 1, prefix, "12", 20, suffix))
        .first()
        .meta
        == expected_json
    )
    assert repair_legacy_text(expected_json.replace('"', "'")) == expected_json
