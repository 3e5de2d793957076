"""Tests for tokenizing a text column into words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from uncrate.llm.texts import NOT_ALPHANUMERIC, Texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB9é \n.\x00😀", max_size=30), max_size=6),
    st.integers(0, 2),
)
def test_words_respect_text_boundaries_and_hash_by_content(texts, n_skipped):
    expected = [
        [word.encode() for word in brute_force.words(text)]
        for text in texts[n_skipped:]
    ]
    flat_words = sum(expected, [])
    actual = Texts.of(pa.array(texts, pa.string())[n_skipped:]).words(NOT_ALPHANUMERIC)
    for words in (actual, actual.joined()):
        assert words.counts.tolist() == list(map(len, expected))
        assert [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts, words.ends)
        ] == flat_words
        assert (
            len(set(zip(flat_words, words.hashes())))
            == len(set(flat_words))
            == len(np.unique(words.hashes()))
        )
    assert actual.joined().data.tobytes() == b" ".join([b"", *flat_words, b""])


def test_slices_do_not_split_texts():
    texts = [b"", b"a" * 3_000_000, *[b"b" * 400] * 5000, b""]
    slices = list(Texts.of(pa.array(texts)).slices())
    assert len(slices) > 3 and [text for batch in slices for text in batch] == texts
