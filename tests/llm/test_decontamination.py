"""Tests for multi-pattern search and benchmark decontamination."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    frame,
    ids_and_texts,
    edge_case_documents,
    generate_text,
    sample_dir,
)
from uncrate.llm import queries
from uncrate.llm.decontamination import drop_contaminated, find_contamination
from uncrate.llm.texts import Texts
from uncrate.llm.wu_manber import PatternSet

QUESTION = generate_text("question", 20).split()
BENCHMARK = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[3:16])),
    (2, "Two words"),
    (3, "x"),
    (4, None),
    (5, "?!"),
    (None, generate_text("d", 15)),
    (6, "again " * 14),
]
CONTAMINATED_DOCUMENTS = [
    (
        30,
        ", ".join(QUESTION[:13]).title().replace("Ä", "ä")
        + " "
        + generate_text(1, 247),
    ),
    (31, generate_text(2, 248) + "\n" + " ".join(QUESTION[7:])),
    (32, generate_text(3, 5) + " " + " ".join(QUESTION[:12])),
    (33, " ".join(QUESTION[12:]) + " two"),
    (34, "words xx two wordsmith"),
    (35, "two  WORDS " + " ".join(QUESTION * 2)),
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=90),
    st.lists(st.tuples(st.integers(0, 89), st.integers(1, 300)), min_size=1),
)
def test_finds_all_occurrences_of_all_patterns(base_text, pattern_spans):
    text = (base_text + "c" + base_text).encode() * 12
    patterns = [
        text[start % len(text) :][:length] for start, length in pattern_spans
    ] + [b"ab" * 20 + b"d", b"d"]
    packed = Texts.of(pa.array(patterns))
    matches = PatternSet(packed.data, packed.offsets[:-1], packed.offsets[1:]).find(
        np.frombuffer(text, np.uint8)
    )
    assert sorted(zip(*matches)) == [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 400], ids=["one pass", "several passes"]
)
def test_edge_cases_and_short_benchmark_items_match_brute_force(spark, shard_bytes):
    documents = edge_case_documents() + CONTAMINATED_DOCUMENTS
    contamination_df = find_contamination(
        frame(spark, documents),
        frame(spark, BENCHMARK, "item_id"),
        shard_bytes=shard_bytes,
    )
    assert_same_rows(contamination_df, brute_force.contamination(documents, BENCHMARK))


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    retained = ids_and_texts(
        drop_contaminated(
            frame(spark, CONTAMINATED_DOCUMENTS).coalesce(1),
            frame(spark, BENCHMARK, "item_id"),
        )
    )
    assert [doc_id for doc_id, _ in retained] == [31, 32, 33, 34]


def test_empty_benchmark_drops_no_documents(spark):
    retained_df = drop_contaminated(
        frame(spark, edge_case_documents()), frame(spark, [], "item_id")
    )
    assert ids_and_texts(retained_df) == sorted(edge_case_documents(), key=repr)


def test_corpus_is_searched_once_without_shuffle(spark):
    plan = physical_plan(queries.benchmark_contamination(spark, sample_dir()))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
