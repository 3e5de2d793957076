"""Score the quality of documents by the labels of their nearest neighbours in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.llm.arrays import make_list_array, hash_to_bucket, expand_counts
from uncrate.llm.documents import broadcast_model, sample_labelled_documents
from uncrate.llm.texts import WHITE_SPACE, Texts, Words, map_texts, shingle_hashes

# Number of buckets for each feature family: words, word shapes, and distances between repeats.
_FAMILY_WIDTHS = (512, 256, 32)
_N_TERMS = sum(_FAMILY_WIDTHS)
_BLOCK_ROWS = 128
_EPSILON = 1e-9


def _word_shapes(texts: Texts, words: Words) -> np.ndarray:
    """Encode each word's length bucket and the character classes of its first, second and last byte.

    Each ASCII punctuation mark is its own class.
    """
    char_classes = np.minimum(np.arange(256), 128)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    shapes = np.digitize(words.ends - words.starts, (4, 6, 16))
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | char_classes[texts.data[positions]]
    return shapes


def _repeat_distances(word_hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each word's log2-bucketed distance to the previous occurrence of its trigram in the text, or 0 if none."""
    trigrams = shingle_hashes(word_hashes, 3)
    positions = np.flatnonzero(rows[2:] == rows[: len(trigrams)])
    n_bits = len(rows).bit_length()
    sorted_keys = np.sort(trigrams[positions] << n_bits | positions.astype(np.uint64))
    positions = (sorted_keys & np.uint64((1 << n_bits) - 1)).astype(np.int64)
    is_repeat = (sorted_keys[1:] >> n_bits == sorted_keys[:-1] >> n_bits) & (
        rows[positions[1:]] == rows[positions[:-1]]
    )
    distances = np.zeros(len(rows), np.int64)
    distances[positions[1:][is_repeat]] = np.log2(np.diff(positions)[is_repeat]) + 1
    return distances


def _term_weights(texts: Texts) -> np.ndarray:
    """Return a document-term matrix holding the square root of each term's relative frequency."""
    words = texts.words(WHITE_SPACE)
    hashes, (rows, _) = words.hashes(), expand_counts(words.counts)
    word_width, shape_width, _ = _FAMILY_WIDTHS
    families = (
        hash_to_bucket(hashes, word_width),
        hash_to_bucket(_word_shapes(texts, words), shape_width),
        _repeat_distances(hashes, rows),
    )
    counts = [
        np.bincount(rows * width + terms, minlength=len(texts) * width).reshape(
            -1, width
        )
        for terms, width in zip(families, _FAMILY_WIDTHS)
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )


def _term_vectors(texts: Texts) -> pa.ListArray:
    return make_list_array(
        np.arange(len(texts) + 1) * _N_TERMS, _term_weights(texts).ravel()
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: a projection from terms to the latent space, and the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def embed(self, texts: Texts) -> np.ndarray:
        return _normalize_rows(_term_weights(texts) @ self.projection)

    def vote(self, texts: Texts) -> pa.Array:
        scores = np.full(len(texts), 0.5)
        queries = self.embed(texts)
        kth = max(len(self.labels) - self.n_neighbours, 0)
        for offset in range(0, len(texts) if len(self.labels) else 0, _BLOCK_ROWS):
            similarities = queries[offset : offset + _BLOCK_ROWS] @ self.vectors.T
            cutoffs = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None] - _EPSILON,
                _EPSILON,
            )
            rows, neighbours = np.divmod(
                np.flatnonzero(similarities >= cutoffs), len(self.labels)
            )
            weights = similarities[rows, neighbours]
            total_weights = np.bincount(rows, weights)
            positive_weights = np.bincount(rows, weights * self.labels[neighbours])
            scored_rows = np.flatnonzero(total_weights)
            scores[offset + scored_rows] = (
                positive_weights[scored_rows] / total_weights[scored_rows]
            )
        return pa.array(scores.round(9))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a score from 0 to 1: the fraction of nearest neighbours with label 1, weighted by cosine similarity.

        The search is exhaustive, and includes all examples tied with the k-th neighbour. A text with no similar
        example, such as a null or empty one, scores 0.5, as does every text if there are no examples.
        """
        get_model = broadcast_model(spark, self)
        return map_texts(text, "double", lambda slices: map(get_model().vote, slices))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    n_neighbours: int = 5,
    max_examples: int = 6000,
    max_bytes: int = 1 << 30,
) -> QualityModel:
    """Fit a model on ``(doc_id, label)`` rows, where 1 means high quality, using only text features.

    Training examples are drawn by ``sample_labelled_documents`` within ``max_examples`` and ``max_bytes``, which bounds
    the model at ``max_examples * dimensions`` values. The latent space is spanned by the leading singular vectors of
    their document-term matrix.
    """
    if dimensions < 1 or n_neighbours < 1:
        raise ValueError("dimensions and n_neighbours must be at least 1")
    terms = map_texts(
        F.col("text"), "array<float>", lambda slices: map(_term_vectors, slices)
    ).alias("terms")
    sample = sample_labelled_documents(documents, labels, max_examples, max_bytes)
    examples = sample.select("label", F.md5("text").alias("digest"), terms).toArrow()
    examples = examples.sort_by([("digest", "ascending"), ("label", "ascending")])
    matrix = (
        examples["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_TERMS)
        .astype(np.float64)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    projection = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    return QualityModel(
        projection,
        _normalize_rows(matrix @ projection),
        examples["label"].to_numpy(),
        n_neighbours,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, regardless of its id, without a shuffle; see ``QualityModel.score``."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession, F.col("text")).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) >= min_score
    )
