"""Tests for the quality and toxicity classifiers. All texts, including the toxic word, are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    frame,
    ids_and_texts,
    labels,
    edge_case_documents,
    generate_text,
)
from uncrate.llm.documents import sample_labelled_documents
from uncrate.llm.quality import drop_low_quality, fit_quality, score_quality
from uncrate.llm.recurrent import ForwardPass, init_weights
from uncrate.llm.texts import Texts
from uncrate.llm.toxicity import fit_toxicity, score_toxicity

EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 7),
    (3, 1),
    (4, 0),
    (4, 1),
    (8, 0),
    (8, 0),
    (999, 1),
]


def make_uppercase_text(seed) -> str:
    return "!! ".join(generate_text(seed, 60).upper().split())


def make_toxic_text(seed, n_before: int = 20, n_after: int = 20) -> str:
    return (
        f"{generate_text(seed, n_before)} grumblewort {generate_text(-seed, n_after)}"
    )


def test_sample_is_capped_per_label_and_deterministic(spark):
    documents_df = frame(
        spark, edge_case_documents() + [(100 + i, f"{i:0100}") for i in range(300)]
    )
    labels_df = labels(
        spark, EDGE_CASE_LABELS + [(100 + i, 1) for i in range(300)] + [(9, 0)]
    )
    for limits, allowed_positive_counts in (
        ((20, 100_000), {10}),
        ((1000, 4000), {20, 21}),
    ):
        sample = sample_labelled_documents(documents_df, labels_df, *limits).collect()
        assert [row.text for row in sample if row.label == 0] == ["x"] and len(
            sample
        ) - 1 in allowed_positive_counts
    assert_same_rows(
        sample_labelled_documents(documents_df.repartition(7), labels_df, *limits),
        sample,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    examples = [
        (100 + n, generate_text(n, 60) if n % 3 else make_uppercase_text(n))
        for n in range(90)
    ] + [(200, generate_text(1, 60))]
    label_rows = EDGE_CASE_LABELS + [
        (doc_id, int(text.islower())) for doc_id, text in examples
    ]
    return fit_quality(
        frame(spark, examples + edge_case_documents()), labels(spark, label_rows)
    )


def test_quality_scores_match_brute_force_knn(spark, quality_model):
    documents = edge_case_documents() + [
        (n, f"{generate_text(n, n)} {make_uppercase_text(n)}") for n in range(20, 220)
    ]
    vectors = quality_model.embed(Texts.of(pa.array([text for _, text in documents])))

    def compute_knn_score(vector):
        similarities = quality_model.vectors @ vector
        weights = np.where(
            (similarities >= sorted(similarities)[-5] - 1e-9) & (similarities > 0),
            similarities,
            0,
        )
        return (
            np.average(quality_model.labels, weights=weights) if weights.any() else 0.5
        )

    expected = sorted(
        (
            (doc_id or 0, compute_knn_score(vector))
            for (doc_id, _), vector in zip(documents, vectors)
        )
    )
    actual = sorted(
        score_quality(frame(spark, documents), quality_model)
        .fillna(0, "doc_id")
        .collect()
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-6)
    assert dict(actual)[1] == dict(actual)[2] == 0.5


def test_drops_only_low_quality_documents(spark, quality_model):
    acceptable = [
        (1, None),
        (2, generate_text("new", 40)),
        (None, generate_text("long", 20_000)),
    ]
    low_quality = [
        (3, make_uppercase_text("new")),
        (4, generate_text("start", 30) + " " + make_uppercase_text("end") * 50),
    ]
    assert (
        ids_and_texts(
            drop_low_quality(frame(spark, acceptable + low_quality), quality_model)
        )
        == acceptable
    )


def test_detects_single_toxic_word_at_any_position(spark):
    examples = [
        (100 + n, generate_text(n, 41) if n % 4 else make_toxic_text(n))
        for n in range(1, 161)
    ]
    label_rows = EDGE_CASE_LABELS + [
        (doc_id, int("grumblewort" in text)) for doc_id, text in examples
    ]
    model = fit_toxicity(
        frame(spark, examples + edge_case_documents()), labels(spark, label_rows)
    )
    toxic_documents = [
        (1000 + n, make_toxic_text(500 + n, n, 70 - n)) for n in range(71)
    ] + [(2000, make_toxic_text(7, 30_000, 0))]
    scores = score_toxicity(
        frame(spark, edge_case_documents() + toxic_documents), model
    ).collect()
    assert len(scores) == len(edge_case_documents() + toxic_documents)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {
        doc_id for doc_id, _ in toxic_documents
    }
    assert {row.score for row in scores if row.doc_id in (1, 2, 3)} == {0}


@pytest.mark.parametrize(
    "fit, score, constant",
    [(fit_quality, score_quality, 0.5), (fit_toxicity, score_toxicity, 0)],
)
def test_scores_are_constant_without_labels(spark, fit, score, constant):
    documents_df = frame(spark, edge_case_documents())
    assert_same_rows(
        score(documents_df, fit(documents_df, labels(spark, []))),
        [(n, constant) for n, _ in edge_case_documents()],
    )


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(1)
    shapes = {name: values.shape for name, values in init_weights(3, 2, rng).items()}
    weights = {
        name: rng.normal(0, 0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    inputs = rng.normal(0, 1, (5, 3, 3)).astype(np.float32)
    word_mask = np.arange(5)[:, None] < [5, 3, 1]
    forward = ForwardPass(weights, inputs, word_mask)
    assert forward.logits[1] == pytest.approx(
        ForwardPass(weights, inputs[:3, 1:2], word_mask[:3, 1:2]).logits[0], abs=1e-6
    )
    weight_gradients, input_gradients = forward.gradients(np.ones(3, np.float32))
    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            original, logit_sums = values[index], []
            for values[index] in (original + 0.01, original - 0.01, original):
                logit_sums.append(ForwardPass(weights, inputs, word_mask).logits.sum())
            assert gradient[index] == pytest.approx(
                (logit_sums[0] - logit_sums[1]) / 0.02, abs=2e-3
            )
