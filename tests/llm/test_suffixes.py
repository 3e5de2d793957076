"""Tests for column-wise suffix sorting and exact substring deduplication."""

import os
import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, physical_plan, shuffle_write_bytes
from tests.llm import brute_force
from tests.llm.corpus import frame, edge_case_documents, generate_text
from uncrate.llm import bwt, suffixes
from uncrate.llm.texts import Texts


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00\xff", b"abcdefgh"])
def test_suffix_order_and_lcp_array(tmp_path, monkeypatch, chunk, alphabet):
    monkeypatch.setattr(bwt, "_CHUNK", chunk)
    rng = random.Random(chunk)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(25)]
    order = bwt.sort_suffixes(Texts.of(pa.array(strings)), str(tmp_path))
    suffix_by_rank = {}
    for string, rank in zip(strings, order.whole):
        for start in range(len(string) + 1):
            suffix_by_rank[rank], rank = string[start:], order.shorter[rank]
    sorted_suffixes = [suffix_by_rank[rank] for rank in range(len(order.common))]
    assert sorted_suffixes == sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    assert order.common.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert not list(tmp_path.iterdir())


def test_handles_edge_cases_and_window_boundaries(spark):
    passage = generate_text("passage", 40).encode("ascii", "ignore").decode()
    documents = edge_case_documents() + [
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage[:50]}>{passage[60:110]}"),
        (23, passage[-25:]),
        (24, "ä" + passage[100:160] + "ä"),
        (25, "Ĥ" + passage[100:160] + "ö"),
        (26, generate_text("twice", 20) * 2),
    ]
    result_df = suffixes.remove_repeated_bytes(frame(spark, documents))
    assert_same_rows(result_df, brute_force.repeated_bytes(documents))
    assert physical_plan(result_df).count("ReusedExchange") == 2


def test_deduplicates_high_frequency_passages_across_batches(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_HEATS_PER_HEAT", 3)
    rng = random.Random(1)
    line = generate_text("line", 6)
    documents = [
        (
            doc_id,
            "".join(rng.choices("ab", k=rng.randint(0, 30)))
            + line * rng.randint(0, 3)
            + str(doc_id % 7),
        )
        for doc_id in rng.sample(range(1000), 300)
    ]
    result_df = suffixes.remove_repeated_bytes(
        frame(spark, documents), window_bytes=11, block_bytes=3000, heat_size=4
    )
    assert_same_rows(result_df, brute_force.repeated_bytes(documents, 11))


def test_shuffle_write_for_duplicated_corpus_is_under_twice_input_size(spark):
    documents = [(doc_id, generate_text(doc_id % 10, 1000)) for doc_id in range(300)]
    sizes = [len(text.encode()) for _, text in documents]
    corpus_df = frame(spark, documents).localCheckpoint()
    result_df = suffixes.remove_repeated_bytes(corpus_df, heat_size=16).select(
        "doc_id", "removed"
    )
    assert sorted(result_df.collect()) == [
        (n, [(0, size)] * (n >= 10)) for n, size in enumerate(sizes)
    ]
    assert 0 < shuffle_write_bytes(result_df) / sum(sizes) < 2
