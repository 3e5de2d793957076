"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm.brute_force import folded, sha256
from tests.llm.corpus import frame, ids_and_texts, edge_case_documents
from uncrate.llm.exact import find_exact_duplicates, drop_exact_duplicates

CASES = [
    (20, "Straße É"),
    (21, "sTRAßE É"),
    (22, "straße é"),
    (23, "Straße É "),
    (24, "Tie"),
    (24, "tie"),
]


def expected_groups(documents, select_id, normalise):
    for text, rows in group_by(documents, lambda row: normalise(row[1] or "")).items():
        keep_id = select_id(
            (doc_id for doc_id, _ in rows if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(rows), doc_id == keep_id, sha256(text))
            for doc_id, _ in rows
        )


def test_handles_edge_cases_without_python_udfs(spark, written_plans):
    documents = edge_case_documents() + CASES
    assert_same_rows(
        find_exact_duplicates(frame(spark, documents)).drop("identity"),
        expected_groups(documents, min, str),
    )
    assert written_plans and not any(
        "Python" in plan or "InArrow" in plan for plan in written_plans
    )


def test_large_data_path_handles_hash_collisions_and_skew(spark, as_large_data):
    documents = (
        edge_case_documents() + CASES + [(100 + i, "The same") for i in range(3000)]
    )
    groups_df = find_exact_duplicates(
        frame(spark, documents),
        "largest",
        True,
        content_hash=lambda text: F.length(text) % 5,
    )
    assert_same_rows(
        groups_df.drop("identity"), expected_groups(documents, max, folded)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    documents = edge_case_documents() + CASES
    retained = ids_and_texts(
        drop_exact_duplicates(frame(spark, documents), ignore_case=True)
    )
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in expected_groups(documents, min, folded)
    }
    assert (
        len(retained) == len(expected)
        and {(doc_id, sha256(folded(text))) for doc_id, text in retained} == expected
    )
    assert set(retained) <= set(documents)


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(frame(spark, []), keep="first")
