"""Tests for byte-level BPE tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import frame, edge_case_documents
from uncrate.llm import byte_pairs, tables


@pytest.fixture(scope="module")
def tokenizer():
    return brute_force.tokenizer()


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.text("as'lt1. \n\r\t\x1f\x85\xa0　é漢，😀", max_size=40),
    length=st.integers(1, 5),
)
def test_splitting_at_token_boundaries_preserves_tokens(tokenizer, text, length):
    segments = list(byte_pairs.split_at_token_boundaries(text, length))
    assert sum(
        map(tokenizer.encode_ordinary, segments), []
    ) == tokenizer.encode_ordinary(text)


def test_edge_cases_match_reference_tokenizer_and_round_trip(spark, tokenizer):
    documents = edge_case_documents() + [
        (20, "<|endoftext|> isn't special"),
        (21, "é€" * 40_000),
    ]
    vocabulary = tables.load_vocabulary()
    encoded_df = frame(spark, documents).select(
        "doc_id", byte_pairs.encode(F.col("text"), vocabulary).alias("ids")
    )
    assert_same_rows(
        encoded_df.withColumn("decoded", byte_pairs.decode(F.col("ids"), vocabulary)),
        [
            (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in documents
        ],
    )


def test_round_trips_whitespace_run_too_long_for_reference_tokenizer(spark):
    text = "a" + " " * 1_200_000 + "b"
    tokens = byte_pairs.round_trip(F.col("text"), tables.load_vocabulary())
    assert (
        frame(spark, [(1, text)]).select(tokens["decoded"]).first()[0] == text.encode()
    )


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [([tokenizer.encode_single_token(b"\xf0")],), (None,)], "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(byte_pairs.decode(F.col("ids"), tables.load_vocabulary())),
        [(b"\xf0",), (b"",)],
    )
