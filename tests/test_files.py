"""Tests for listing files in directory trees."""

import re

import pytest

from tests.brute_force import archives as expected
from tests.brute_force import table
from tests.builders import BASE_TIMESTAMP, write_tree
from tests.compare import assert_same_rows, physical_plan
from uncrate.analysis.store import FileSearch, find_files
from uncrate.functions.paths import glob_to_regex
from uncrate.jobs.ingest import list_archives
from uncrate.plans.store import drop_content
from uncrate.sources.files import (
    largest_file,
    list_files,
    files_from_inventory,
    select_files,
)


def collect_paths(files_df) -> list[str]:
    return sorted(row.path for row in files_df.collect())


def test_inventory_lists_visible_archives(spark, data_dir, image_tree, caplog):
    archives = expected.files(data_dir)
    with caplog.at_level("INFO", "uncrate"):
        assert_same_rows(
            list_archives(spark, image_tree),
            [(file.path, BASE_TIMESTAMP, file.length) for file in archives],
        )
    assert f"{len(archives)} archives" in caplog.text


def test_listings_prune_content_column(spark, data_dir, image_tree):
    for listing_df in (list_files(spark, image_tree), drop_content(spark, data_dir)):
        assert (
            "content" not in re.search("ReadSchema: .*", physical_plan(listing_df))[0]
        )


def test_find_files_numbers_matches_in_path_order(spark, data_dir, image_tree):
    searches = {
        "zips": FileSearch("*.zip"),
        "top": FileSearch("*.zip", False),
        "first": FileSearch("1-?.dcm"),
        "none": FileSearch("x"),
    }
    expected_rows = []
    for name, (pattern, recursive) in searches.items():
        matches = sorted(
            (file.path, file.length)
            for file in expected.files(data_dir, patterns=(pattern,))
        )
        matches = [match for match in matches if recursive or "/" not in match[0]]
        expected_rows += [
            (name, *match, position) for position, match in enumerate(matches, 1)
        ]
    assert_same_rows(
        find_files(list_files(spark, image_tree, "*", base=image_tree), searches),
        expected_rows,
    )


@pytest.mark.parametrize(
    "pattern, matches",
    [
        ("*.zip", ["a.zip", "ab.zip", "b (1).zip", "d/c.zip"]),
        ("?.{zip,dcm}", ["a.zip", "c.dcm", "d/c.zip"]),
        ("[!a-b].*", ["c.dcm", "d/c.zip"]),
        ("b (1).zip", ["b (1).zip"]),
    ],
)
def test_glob_matching_is_consistent_across_directories_tables_and_formats(
    spark, tmp_path, pattern, matches
):
    names = ["a.zip", "ab.zip", "b (1).zip", "b.ZIP", "c.dcm", "d/c.zip", "azip"]
    root = write_tree(tmp_path, dict.fromkeys(names, b"x"))
    assert collect_paths(list_files(spark, root, pattern, base=root)) == matches
    assert (
        collect_paths(select_files(list_files(spark, root, "*", base=root), pattern))
        == matches
    )
    assert [
        name
        for name in names
        if re.fullmatch(glob_to_regex(pattern), name.split("/")[-1])
    ] == matches


def test_non_recursive_listing_returns_only_top_level_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "_[odd] root", {"a.zip": b"x", "k=v/b.zip": b"x", "d/e/c.zip": b"x"}
    )
    assert collect_paths(list_files(spark, root, recursive=False)) == [f"{root}/a.zip"]
    assert collect_paths(list_files(spark, f"{root}/d/", base=root)) == ["d/e/c.zip"]


def test_rejects_path_outside_base(spark, tmp_path):
    with pytest.raises(ValueError, match="beneath"):
        list_files(spark, write_tree(tmp_path / "ab", {}), base=str(tmp_path / "a"))


def test_files_from_inventory_matches_directory_listing(spark, data_dir, image_tree):
    files_df = files_from_inventory(drop_content(spark, data_dir), image_tree)
    assert_same_rows(
        files_df.select("path", "uri"),
        list_files(spark, image_tree, base=image_tree).select("path", "uri").collect(),
    )


def test_largest_file(spark, data_dir, image_tree):
    visible_paths = {file.path for file in expected.files(data_dir)}
    _, path = min(
        (-file.length, file.path)
        for file in table(data_dir, "imaging_files")
        if file.path in visible_paths
    )
    assert largest_file(list_files(spark, image_tree, base=image_tree)) == path
    assert largest_file(list_files(spark, image_tree, "nothing")) is None
