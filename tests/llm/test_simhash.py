"""Tests for the Gray-order index and SimHash near-duplicate clustering."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, ids_and_texts, edge_case_documents, generate_text
from uncrate.llm import simhash
from uncrate.llm.gray_index import GrayIndex, gray_rank


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def make_clustered_fingerprints(n_fingerprints: int) -> list[int]:
    """Generate chains of similar fingerprints, plus a cluster that differs only in the low nine bits to skew one bucket."""
    rng, fingerprints = random.Random(1), [2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 1, 2, 2, 3, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if len(fingerprints) % 3
            else rng.getrandbits(9)
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("n_codes", [1, 2, 5, 1000])
@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_index_matches_brute_force_hamming_search(n_codes, max_distance):
    fingerprints = np.array(make_clustered_fingerprints(n_codes), np.uint64)
    expected = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert sorted(
        zip(*GrayIndex(fingerprints).search(fingerprints, max_distance))
    ) == sorted(zip(*expected))


def test_splitting_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    fingerprints = list(enumerate(make_clustered_fingerprints(600)))
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("bigint"))
    documents_df = frame(
        spark,
        [(doc_id, str(signed(fingerprint))) for doc_id, fingerprint in fingerprints],
    )
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in brute_force.simhash_components(
            fingerprints
        )
    ]
    assert_same_rows(
        simhash.find_near_duplicates(documents_df, shard_size=24).drop("identity"),
        expected,
    )


def test_handles_edge_cases(spark, as_large_data):
    documents = edge_case_documents() + [
        (20, "two words"),
        (21, "TWO\twords "),
        (22, generate_text("long", 30_000) + " more"),
    ]
    components = brute_force.simhash_components(
        [(doc_id, brute_force.simhash(text)) for doc_id, text in documents]
    )
    assert (22, 9) in [(doc_id, component) for doc_id, _, component in components]
    expected = [
        row
        for row, (doc_id, _, component) in zip(documents, components)
        if doc_id == component
    ]
    assert ids_and_texts(
        simhash.drop_near_duplicates(frame(spark, documents))
    ) == sorted(set(expected), key=repr)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    originals = [
        (None, generate_text("x", 40)),
        (None, generate_text("y", 40)),
        (7, generate_text("z", 40)),
        (7, generate_text("w", 40)),
    ]
    documents = [
        (doc_id, text.replace(" ", separator))
        for doc_id, text in originals
        for separator in (" ", " ", "  ", "\t")
    ]
    retained = ids_and_texts(simhash.drop_near_duplicates(frame(spark, documents)))
    assert sorted(
        ((doc_id, " ".join(text.split())) for doc_id, text in retained), key=repr
    ) == sorted(originals, key=repr)
    assert (
        ids_and_texts(simhash.drop_near_duplicates(frame(spark, documents[::-1])))
        == retained
    )
