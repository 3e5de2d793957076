"""Validate each query on the sample tables against a brute-force reference, DuckDB or held-out labels."""

import struct
import zlib

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import sample_dir, sample_rows
from uncrate.llm import queries


@pytest.fixture(scope="module")
def documents():
    return sample_rows("documents", "doc_id", "text")


def test_exact_duplicates_match_duckdb(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_copies(spark, sample_dir()),
            connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
        )


def test_secret_spans(spark, documents):
    assert_same_rows(
        queries.secret_spans(spark, sample_dir()).drop("spans"),
        brute_force.secret_report(documents),
    )


def test_benchmark_contamination(spark, documents):
    expected = [
        (
            doc_id,
            n_words,
            len(matched_words),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, n_words, matched_words, item_ids, is_contaminated in brute_force.contamination(
            documents, sample_rows("benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir()), expected)


def test_near_duplicates_match_brute_force(spark, documents):
    components = brute_force.simhash_components(
        [(doc_id, brute_force.simhash(text)) for doc_id, text in documents]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in components
    ]
    assert_same_rows(queries.near_copies(spark, sample_dir()), expected)


def test_token_round_trip(spark, documents):
    encoded = brute_force.tokenizer().encode_ordinary_batch(
        [text or "" for _, text in documents]
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        )
        for (doc_id, text), ids in zip(documents, encoded)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir()), expected)


def test_repeated_bytes(spark, documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.repeated_bytes(
            documents
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir()), expected)


def test_repeated_passages_cover_exact_duplicates_without_false_positives(
    spark, documents
):
    words_by_doc = {
        doc_id: brute_force.words(text) for doc_id, text in sorted(documents)
    }
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id, words in words_by_doc.items():
        for offset in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[offset : offset + 50])), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, position) for position in range(offset, offset + 50)
                )
    removed_positions = set()
    for row in queries.repeated_passages(spark, sample_dir()).collect():
        for start, end, source_id, _ in row.passages:
            shingles = set(brute_force.windows(words_by_doc[row.doc_id][start:end], 5))
            assert source_id < row.doc_id and end - start >= 50
            assert len(
                shingles & set(brute_force.windows(words_by_doc[source_id], 5))
            ) >= 0.8 * len(shingles)
            removed_positions.update(
                (row.doc_id, position) for position in range(start, end)
            )
        retained_words = [
            word
            for offset, word in enumerate(words_by_doc[row.doc_id])
            if (row.doc_id, offset) not in removed_positions
        ]
        assert brute_force.words(
            row.text
        ) == retained_words and row.n_removed == row.n_words - len(retained_words)
    assert duplicate_positions and len(duplicate_positions - removed_positions) == 0


@pytest.mark.parametrize(
    "query, scale, label, n_folds, fold, least_recall",
    [
        (queries.quality_scores, "sf0.01", "quality", 3, 1, 0.95),
        (queries.toxicity_scores, "sf0.1", "toxic", 5, 0, 0.8),
        pytest.param(
            queries.toxicity_scores,
            "sf0.01",
            "toxic",
            5,
            0,
            0.8,
            marks=pytest.mark.xfail(
                reason="finds 4 of 6: three or four toxic examples of a language are too few"
            ),
        ),
    ],
)
def test_classifiers_meet_minimum_recall_on_held_out_documents(
    spark, query, scale, label, n_folds, fold, least_recall
):
    rows = query(spark, sample_dir(scale)).collect()
    true_labels = dict(sample_rows("labels", "doc_id", label, scale=scale))
    assert sorted(row[:1] for row in rows) == sorted(
        sample_rows("documents", "doc_id", scale=scale)
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for class_label in (0, 1):
        is_correct = [
            row.predicted == class_label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert sum(is_correct) >= least_recall * len(is_correct) > 0
