"""Tests for compact windows and near-duplicate passage removal."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, edge_case_documents, generate_text
from uncrate.llm import passages
from uncrate.llm.passages import (
    SimilarityConfig,
    find_compact_windows,
    remove_repeated_passages,
)
from uncrate.llm.texts import Texts


@pytest.mark.parametrize("n_values", [1, 3, 1 << 32])
def test_each_long_subsequence_is_covered_by_one_window_with_its_min_hash(n_values):
    hashes = np.random.default_rng(1).integers(0, n_values, 90, np.uint64)
    ranges = [(0, 50), (54, 58), (60, 90)]
    covered = [
        (start, stop)
        for left, centre, right in find_compact_windows(hashes, np.array(ranges), 7).T
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + 7), right + 1)
        if hashes[centre] == hashes[start:stop].min()
    ]
    assert sorted(covered) == [
        (start, stop)
        for left, right in ranges
        for start in range(left, right)
        for stop in range(start + 7, right + 1)
    ]


def test_removes_exact_and_near_duplicates_but_keeps_matches_below_thresholds(spark):
    passage = generate_text("passage", 200).split()

    def edit_passage(interval: int) -> list[str]:
        return [
            f"edit{interval}" if i % interval == interval // 2 else word
            for i, word in enumerate(passage)
        ]

    bodies = [
        passage,
        passage[20:70],
        passage[100:149],
        edit_passage(70),
        edit_passage(12),
        generate_text("own", 60).split() * 2,
    ]
    documents = [
        (n, f"{generate_text(n, 30)} {' '.join(body)}. {generate_text(-n - 50, 30)}")
        for n, body in enumerate(bodies)
    ]
    similarity = brute_force.jaccard(passage, edit_passage(70))
    assert 0.8 < similarity < 0.9
    assert_same_rows(
        remove_repeated_passages(frame(spark, documents)),
        [
            (0, 260, 0, [], documents[0][1]),
            (
                1,
                110,
                50,
                [(30, 80, 0, 1.0)],
                f"{generate_text(1, 30)} {generate_text(-51, 30)}",
            ),
            (2, 109, 0, [], documents[2][1]),
            (
                3,
                260,
                200,
                [(30, 230, 0, similarity)],
                f"{generate_text(3, 30)} {generate_text(-53, 30)}",
            ),
            (4, 260, 0, [], documents[4][1]),
            (5, 180, 0, [], documents[5][1]),
        ],
    )


def test_handles_edge_cases(spark):
    def build_expected_row(doc_id, text):
        n_words = len(brute_force.words(text))
        if (doc_id, text) in [
            (None, generate_text("b", 70)),
            (2**63 - 2, generate_text("e", 60)),
        ]:
            return doc_id, n_words, n_words, ""
        return (
            (12, 71, 70, "a" * 70 + " ")
            if doc_id == 12
            else (doc_id, n_words, 0, text or "")
        )

    result_df = remove_repeated_passages(frame(spark, edge_case_documents()))
    assert_same_rows(
        result_df.drop("passages"),
        [build_expected_row(*row) for row in edge_case_documents()],
    )


def test_finds_all_duplicates_of_high_frequency_passage(spark):
    documents = [
        (doc_id, f"start{doc_id} {generate_text('hot', 51)} end{doc_id}")
        for doc_id in range(1500)
    ]
    result_df = remove_repeated_passages(
        frame(spark, documents), block_bytes=50_000, batch_size=10
    )
    assert_same_rows(
        result_df.select("doc_id", "passages"),
        [(n, [(1, 52, 0, 1.0)] * (n > 0)) for n, _ in documents],
    )


def test_finds_duplicate_when_all_its_shingles_occur_in_earlier_fragments(spark):
    passage = generate_text("passage", 60).split()
    bodies = [passage[:45], passage[15:], passage, passage, passage]
    documents = [
        (n, f"{generate_text(n, 60)} {' '.join(body)} {generate_text(-n - 50, 60)}")
        for n, body in enumerate(bodies)
    ]
    result_df = remove_repeated_passages(
        frame(spark, documents), SimilarityConfig(n_hashes=2, min_votes=1)
    )
    assert_same_rows(
        result_df.select("doc_id", "passages"),
        [(n, [(60, 120, 2, 1.0)] * (n > 2)) for n in range(5)],
    )


def make_edit_chains(
    n_chains: int, edit_positions: tuple[int, ...]
) -> list[tuple[int, str]]:
    """Generate chains of 60-word documents, each differing from its predecessor by one word."""
    texts = []
    for chain in range(n_chains):
        words = generate_text(f"chain{chain}", 60).split()
        texts.append(" ".join(words))
        for position in edit_positions:
            words[position] = f"edit{position}"
            texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "batch_size": 1}])
def test_finds_near_duplicates_throughout_edit_chains(spark, sizes):
    documents = make_edit_chains(100, (20, 40, 30, 10))
    expected = {
        n
        for n, text in documents
        if any(
            brute_force.jaccard(text.split(), earlier_text.split()) >= 0.8
            for _, earlier_text in documents[n - n % 5 : n]
        )
    }
    result_df = remove_repeated_passages(frame(spark, documents), **sizes)
    actual = {row.doc_id for row in result_df.collect() if row.n_removed}
    print(f"Found {len(actual & expected)} of {len(expected)} near copies")
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_finds_passages_edited_near_boundary_or_on_both_sides_of_midpoint(spark):
    documents = []
    for n_words, edit_positions in [(52, {3}), (89, {29, 59})]:
        words = generate_text(n_words, n_words).split()
        edited_words = [
            "edit" if i in edit_positions else word for i, word in enumerate(words)
        ]
        documents += [(n_words, " ".join(words)), (n_words + 1, " ".join(edited_words))]
    result_df = remove_repeated_passages(frame(spark, documents))
    assert_same_rows(
        result_df.select("doc_id", "n_removed"), [(52, 0), (53, 52), (89, 0), (90, 89)]
    )


def match_near_duplicates(n_copies: int, words: list[str]) -> list[dict]:
    """Return the matches among copies of ``words`` with random word substitutions, insertions and deletions."""
    rng, candidates = random.Random(1), []
    for rank in range(n_copies):
        edited_words = (
            rng.choice(["", f"x{rank}", f"{word} y"]) if rng.random() < 0.03 else word
            for word in words
        )
        text = " ".join(edited_words)
        metadata = {"rank": rank, "text_hash": 0, "first": 0, "heat": 0}
        candidates.append(
            metadata | {"text": text, "is_removed": bytes(len(text.split()))}
        )
    tokens = passages._tokenize_excerpts(
        Texts.of(pa.array([candidate["text"] for candidate in candidates])),
        SimilarityConfig(),
    )
    return list(passages._match_peers(candidates, list(tokens), SimilarityConfig()))


def test_near_duplicates_are_verified_against_few_candidates(monkeypatch):
    original_judge, calls = passages._judge, []
    monkeypatch.setattr(
        passages, "_judge", lambda *args: calls.append(1) or original_judge(*args)
    )
    assert (
        len(
            {
                match["rank"]
                for match in match_near_duplicates(
                    200, generate_text("crowd", 300).split()
                )
            }
        )
        >= 195
    )
    assert len(calls) < 200 * 15


@pytest.mark.parametrize(
    "text",
    [generate_text("crowd", 300), f"{generate_text('verse', 40)} {'la ' * 30}" * 3],
    ids=["plain", "song"],
)
def test_candidate_prefiltering_preserves_matches(monkeypatch, text):
    monkeypatch.setattr(passages, "_SCREEN_COST", 0)
    prefiltered_matches = match_near_duplicates(100, text.split())
    monkeypatch.setattr(passages, "_SCREEN_COST", 1000)
    assert prefiltered_matches == match_near_duplicates(100, text.split())


def test_documents_sharing_only_one_line_are_not_all_verified(spark, monkeypatch):
    original_verify = passages._verify_open
    n_verified = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        passages,
        "_verify_open",
        lambda group, config: n_verified.add(len(group))
        or original_verify(group, config),
    )
    documents = [
        (n, f"{generate_text(n, 30)} {generate_text('line', 30)}") for n in range(300)
    ]
    words = documents[200][1].split()
    documents.append((300, " ".join([*words[:15], "edit", *words[16:]])))
    result_df = remove_repeated_passages(frame(spark, documents), block_bytes=20_000)
    assert_same_rows(
        result_df.select("doc_id", "n_removed"),
        [(n, 60 * (n == 300)) for n in range(301)],
    )
    assert 0 < n_verified.value < len(documents)


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(min_votes=9)
