"""Score document toxicity with a recurrent network over overlapping windows of words.

Each word's input is its word embedding concatenated with a character n-gram embedding, which also covers
out-of-vocabulary words. A document's score is the maximum over its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.llm.arrays import mark_run_starts, offsets_of, expand_counts
from uncrate.llm.documents import broadcast_model, sample_labelled_documents
from uncrate.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from uncrate.llm.texts import NOT_ALPHANUMERIC, SPACE, Texts, sliding_uint64, map_texts

WINDOW_WORDS = 32
STRIDE_WORDS = 24

_GRAM_BYTES = 6
_EMBEDDING_SIZE = 8
_HIDDEN_SIZE = 12
_COMMON_TERMS = 500
_MIN_SUSPECT_SCORE = 2.5
# Weight of a term's occurrence in a clean document relative to a toxic one, where it may be incidental.
_CLEAN_WEIGHT = 10
_INPUT_NOISE = 0.2
_EMBEDDING_LR_SCALE = 2
_SCORING_WINDOWS = 512
_BATCH_DOCUMENTS = 64
_BATCH_WINDOWS_PER_DOCUMENT = 3


class _TokenizedTexts:
    """Texts encoded as word id sequences, with character n-grams per distinct word and sliding windows per text."""

    def __init__(self, texts: Texts):
        words = texts.words(NOT_ALPHANUMERIC)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.sequence = encoded.indices.to_numpy()
        self.word_keys = encoded.dictionary.to_numpy()
        self.offsets = words.offsets
        occurrence_idx = np.empty(len(self.word_keys), np.int64)
        occurrence_idx[self.sequence] = np.arange(len(self.sequence))

        # The n-grams include a space on either side of the word.
        lengths = (words.ends - words.starts)[occurrence_idx]
        padded_offsets = offsets_of(lengths + _GRAM_BYTES)
        padded, (word_ids, char_idx) = np.full(
            padded_offsets[-1], SPACE, np.uint8
        ), expand_counts(lengths)
        padded[padded_offsets[word_ids] + 1 + char_idx] = words.data[
            words.starts[occurrence_idx][word_ids] + char_idx
        ]
        self.n_grams = np.maximum(lengths + 3 - _GRAM_BYTES, 1)
        word_ids, char_idx = expand_counts(self.n_grams)
        self.gram_keys = sliding_uint64(padded)[
            padded_offsets[word_ids] + char_idx
        ] & np.uint64((1 << 8 * _GRAM_BYTES) - 1)
        self.gram_offsets = offsets_of(self.n_grams)

        n_extra_windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS)
        self.n_windows = np.where(words.counts > 0, 1 + n_extra_windows, 0)

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``word_ids`` and ``gram_keys`` for each n-gram of the given words."""
        word_idx, gram_idx = expand_counts(self.n_grams[word_ids])
        return word_idx, self.gram_offsets[word_ids][word_idx] + gram_idx

    def windows(
        self, rows: np.ndarray, window_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and a mask that is false for padding, both indexed by ``(position, window)``."""
        positions = (
            self.offsets[rows]
            + window_idx * STRIDE_WORDS
            + np.arange(WINDOW_WORDS)[:, None]
        )
        return (
            self.sequence.take(positions, mode="clip"),
            positions < self.offsets[rows + 1],
        )


def _slots(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the embedding row of each key. Out-of-vocabulary keys share the last row."""
    return pc.index_in(keys, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    ).astype(np.float32)


class _Embedder:
    """Embedding layer for the distinct words of a batch of tokenized texts."""

    def __init__(self, model: ToxicityModel, tokenized: _TokenizedTexts):
        self.weights = model.weights
        self.reading = tokenized
        self.word_slots = _slots(model.words, tokenized.word_keys)
        self.gram_slots = _slots(model.grams, tokenized.gram_keys)

    def embed(self, word_ids: np.ndarray) -> np.ndarray:
        word_idx, gram_idx = self.reading.grams_of(word_ids)
        gram_sums = _sum_by(
            word_idx, self.weights["grams"][self.gram_slots[gram_idx]], len(word_ids)
        )
        gram_means = gram_sums / self.reading.n_grams[word_ids, None].astype(np.float32)
        return np.hstack([self.weights["words"][self.word_slots[word_ids]], gram_means])

    def gradients(self, word_ids: np.ndarray, input_grads: np.ndarray) -> Weights:
        word_idx, gram_idx = self.reading.grams_of(word_ids)
        word_grads, gram_mean_grads = np.hsplit(input_grads, 2)
        gram_grads = (gram_mean_grads / self.reading.n_grams[word_ids, None])[word_idx]
        return {
            "words": _sum_by(
                self.word_slots[word_ids], word_grads, len(self.weights["words"])
            ),
            "grams": _sum_by(
                self.gram_slots[gram_idx], gram_grads, len(self.weights["grams"])
            ),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabulary keys and model weights. All are empty if the training data lacked either class."""

    words: np.ndarray
    grams: np.ndarray
    weights: Weights

    def read(self, texts: Texts) -> pa.Array:
        tokenized = _TokenizedTexts(texts)
        scores = np.zeros(len(texts))
        if self.weights:
            inputs = _Embedder(self, tokenized).embed(
                np.arange(len(tokenized.word_keys))
            )
            rows, window_idx = expand_counts(tokenized.n_windows)
            for start in range(0, len(rows), _SCORING_WINDOWS):
                batch = slice(start, start + _SCORING_WINDOWS)
                word_ids, word_mask = tokenized.windows(rows[batch], window_idx[batch])
                logits = ForwardPass(
                    self.weights, inputs.take(word_ids, axis=0), word_mask
                ).logits
                np.maximum.at(scores, rows[batch], sigmoid(logits.astype(np.float64)))
        return pa.array(scores)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the maximum probability of label 1 over a text's windows, from 0 to 1. Texts without words score 0."""
        get_model = broadcast_model(spark, self)
        return map_texts(text, "double", lambda slices: map(get_model().read, slices))


def _distinct_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | terms)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _is_suspect(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that are likely to be toxic, given the distinct terms of each document.

    A term qualifies if it is rare in clean documents and either occurs in significantly more toxic documents than
    expected by chance or has a high attribution score. Attribution is iterative: each toxic document credits its
    terms relative to its current top-scoring term, which down-weights terms that merely co-occur with toxic ones.
    """
    n_documents = np.bincount(terms)
    is_toxic = labels[rows] == 1
    rows, terms = rows[is_toxic], terms[is_toxic]
    attribution = n_toxic = np.bincount(terms, minlength=len(n_documents))
    weighted_counts = n_toxic + (n_documents - n_toxic + 1) * _CLEAN_WEIGHT
    for _ in range(30):
        term_scores = (attribution / weighted_counts)[terms] + 1e-12
        max_scores = np.zeros(len(labels))
        np.maximum.at(max_scores, rows, term_scores)
        attribution = np.bincount(
            terms, term_scores / max_scores[rows], len(n_documents)
        )
    is_significant = (len(n_documents) * is_toxic.mean() ** n_toxic < 0.01) & (
        n_toxic >= 0.95 * n_documents
    )
    return is_significant | (
        attribution >= np.maximum(_MIN_SUSPECT_SCORE, 0.1 * weighted_counts)
    )


def _init_model(
    tokenized: _TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize a model that embeds only frequent and likely toxic terms, to avoid overfitting.

    Likely toxic terms start with a higher first embedding dimension, so one word can be detected in a long document.
    """
    weights = init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    vocabularies = []
    rows, word_ids = _distinct_pairs(
        expand_counts(np.diff(tokenized.offsets))[0], tokenized.sequence
    )
    gram_keys, gram_ids = np.unique(tokenized.gram_keys, return_inverse=True)
    word_idx, gram_idx = tokenized.grams_of(word_ids)
    feature_groups = {
        "words": (tokenized.word_keys, rows, word_ids),
        "grams": (gram_keys, *_distinct_pairs(rows[word_idx], gram_ids[gram_idx])),
    }
    for name, (keys, rows, terms) in feature_groups.items():
        is_likely_toxic = _is_suspect(rows, terms, labels)
        selected = np.union1d(
            np.flatnonzero(is_likely_toxic),
            np.argsort(np.bincount(terms), kind="stable")[-_COMMON_TERMS:],
        )
        weights[name] = rng.normal(
            0, 0.01, (len(selected) + 1, _EMBEDDING_SIZE)
        ).astype(np.float32)
        weights[name][:-1, 0] += 2 * is_likely_toxic[selected]
        vocabularies.append(keys[selected])
    return ToxicityModel(*vocabularies, weights)


def train(texts: Texts, labels: np.ndarray, n_steps: int) -> ToxicityModel:
    """Train a model. Labels are per document, so each step uses its top-scoring window so far and a few random ones."""
    tokenized = _TokenizedTexts(texts)
    rng = np.random.default_rng(0)
    rows_by_class = [
        np.flatnonzero((labels == label) & (tokenized.n_windows > 0))
        for label in (0, 1)
    ]
    if not all(map(len, rows_by_class)):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.uint64), {})
    model = _init_model(tokenized, labels, rng)
    embedder = _Embedder(model, tokenized)
    optimiser = Adam(model.weights)
    window_offsets = offsets_of(tokenized.n_windows)
    word_ids, word_mask = tokenized.windows(*expand_counts(tokenized.n_windows))
    prior_scores = embedder.embed(np.arange(len(tokenized.word_keys)))[
        :, ::_EMBEDDING_SIZE
    ].sum(axis=1)
    latest_logits = 4 * (prior_scores[word_ids] * word_mask).max(axis=0) - 4
    for step in range(n_steps):
        rows = np.concatenate(
            [
                rng.choice(class_rows, _BATCH_DOCUMENTS // 2)
                for class_rows in rows_by_class
            ]
        )
        window_idx = rng.integers(
            tokenized.n_windows[rows], size=(_BATCH_WINDOWS_PER_DOCUMENT, len(rows))
        )
        window_idx[0] = [
            latest_logits[window_offsets[row] : window_offsets[row + 1]].argmax()
            for row in rows
        ]
        word_ids, word_mask = tokenized.windows(
            np.tile(rows, _BATCH_WINDOWS_PER_DOCUMENT), window_idx.ravel()
        )
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        inputs = embedder.embed(unique_ids)
        inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
        forward = ForwardPass(model.weights, inputs[inverse], word_mask)

        latest_logits[window_offsets[rows] + window_idx] = logits = (
            forward.logits.reshape(window_idx.shape)
        )
        doc_logits = np.logaddexp.reduce(logits)
        logit_grads = (
            (sigmoid(doc_logits) - labels[rows])
            * np.exp(logits - doc_logits)
            / len(rows)
        )
        gradients, input_grads = forward.gradients(
            logit_grads.ravel().astype(np.float32)
        )
        word_grads = _sum_by(
            inverse.ravel(), input_grads.reshape(inverse.size, -1), len(unique_ids)
        )
        learning_rate = 0.03 * (1 - step / n_steps)
        optimiser.step(gradients, learning_rate)
        # Use plain SGD for embeddings: unlike Adam, it keeps updates small for terms with little evidence.
        for name, gradient in embedder.gradients(unique_ids, word_grads).items():
            model.weights[name] -= _EMBEDDING_LR_SCALE * learning_rate * gradient
    return model


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_steps: int = 200,
    max_examples: int = 4000,
    max_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, label)`` rows, where 1 is toxic, using only the document text as input.

    ``sample_labelled_documents`` draws the training set, capped by ``max_examples`` and ``max_bytes``. Training is
    deterministic for the same rows. If either class has no example containing words, the model scores every text 0.
    """
    examples = sample_labelled_documents(
        documents, labels, max_examples, max_bytes
    ).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("text", "ascending")])
    return train(Texts.of(examples["text"]), examples["label"].to_numpy(), n_steps)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, regardless of its id, without a shuffle. See ``ToxicityModel.score``."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession, F.col("text")).alias("score")
    )
