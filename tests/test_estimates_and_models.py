"""Tests for approximate queries and models, using error bounds, holdout accuracy and injected anomalies."""

import bisect
import random
from collections import Counter

import numpy as np

from tests.brute_force import group_by
from tests.brute_force.catalog import (
    MODALITY,
    SERIES,
    all_rows,
    group_by_tag,
    latest,
    parsable_rows,
)
from tests.builders import CATALOG_SCHEMA, BASE_TIMESTAMP, meta
from tests.compare import assert_same_rows, physical_plan
from uncrate import tags
from uncrate.analysis import anomalies, models, series
from uncrate.plans import catalog, data


def make_catalog(spark, headers):
    rows = [
        (rowid, f"a.zip::{rowid}.dcm", meta(values), None, BASE_TIMESTAMP)
        for rowid, values in enumerate(headers)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def is_close_count(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def texts_by_tag(data_dir) -> dict[str, Counter]:
    tag_texts = [
        (tag, row.text(tag))
        for row in parsable_rows(data_dir)
        for tag in row.document
        if not tag.endswith("hash")
    ]
    pairs_by_tag = group_by(
        [pair for pair in tag_texts if pair[1] is not None], lambda pair: pair[0]
    )
    return {
        tag: Counter(text for _, text in pairs) for tag, pairs in pairs_by_tag.items()
    }


def latest_by_series(data_dir) -> dict:
    return {
        uid: latest(rows)
        for uid, rows in group_by_tag(parsable_rows(data_dir), SERIES).items()
    }


def test_approx_collection_counts_within_tolerance(spark, data_dir):
    groups = group_by(all_rows(data_dir), lambda row: (False, row.collection)) | {
        (True, None): all_rows(data_dir)
    }
    estimates = catalog.approx_collection_counts(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in estimates:
        for estimate, field in zip(row[3:], ("path", "zipfile", "rowid"), strict=True):
            assert is_close_count(
                estimate, len({getattr(record, field) for record in groups[row[:2]]})
            )


def test_approx_tag_cardinality_within_tolerance(spark, data_dir):
    exact_counts = texts_by_tag(data_dir)
    estimates = catalog.approx_tag_cardinality(spark, data_dir).collect()
    assert {row.tag: row.n_rows for row in estimates} == {
        tag: counts.total() for tag, counts in exact_counts.items()
    }
    assert all(
        row.n_distinct >= 1
        and is_close_count(row.n_distinct, len(exact_counts[row.tag]))
        for row in estimates
    )


def test_approx_frequent_values_within_tolerance(spark, data_dir):
    exact_counts = texts_by_tag(data_dir)
    estimates = catalog.approx_frequent_tag_values(spark, data_dir).collect()
    heavy_hitters = {
        (tag, text)
        for tag, counts in exact_counts.items()
        for text, count in counts.most_common(50)
        if count * 50 >= counts.total()
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for tag, text, estimate, n_tag_rows in estimates:
        assert n_tag_rows == exact_counts[tag].total()
        assert (
            exact_counts[tag][text]
            >= 0.01 * n_tag_rows
            >= abs(estimate - exact_counts[tag][text])
        )


def test_approx_acquisition_quantiles_within_tolerance(spark, data_dir):
    numeric_tags = ("00180050", "00180080", "00180081", "00181151", "00189345")
    records = [
        (row.code(MODALITY), tag, row.number(tag))
        for row in parsable_rows(data_dir)
        for tag in numeric_tags
    ]
    groups = group_by(
        [record for record in records if record[2] is not None],
        lambda record: record[:2],
    )
    estimates = catalog.approx_acquisition_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        values = sorted(record[2] for record in groups[row[:2]])
        for probability, quantile in zip((0.05, 0.5, 0.95), row[3:], strict=True):
            assert quantile in values
            assert (
                bisect.bisect_left(values, quantile) / len(values) <= probability + 0.01
            )
            assert (
                bisect.bisect_right(values, quantile) / len(values)
                >= probability - 0.01
            )


def test_samples_up_to_five_series_per_collection_deterministically(spark, data_dir):
    sample_df = catalog.series_review_sample(spark, data_dir)
    assert "Partial" in physical_plan(sample_df)
    samples_by_collection = group_by(sample_df.collect(), lambda row: row.collection)
    for collection, rows in group_by(
        parsable_rows(data_dir), lambda row: row.collection
    ).items():
        rows_by_series, sampled_rows = group_by_tag(
            rows, SERIES
        ), samples_by_collection.get(collection, [])
        assert sorted(row.pick_no for row in sampled_rows) == list(
            range(1, min(5, len(rows_by_series)) + 1)
        )
        assert len(
            {row.series_uid for row in sampled_rows} & rows_by_series.keys()
        ) == len(sampled_rows)
        assert all(row.n_series == len(rows_by_series) for row in sampled_rows)
    catalog_df = data.catalog(spark, data_dir)
    assert_same_rows(
        series.sample_series(catalog_df.union(catalog_df).repartition(5)),
        sample_df.collect(),
    )
    assert set(series.sample_series(catalog_df, seed=7).collect()) != set(
        sample_df.collect()
    )


def test_body_region_imputation_beats_majority_class_baseline(spark, data_dir, caplog):
    with caplog.at_level("INFO", "uncrate"):
        result_df = catalog.body_region_imputation(spark, data_dir)
    labels = {
        uid: row.code("00180015") or None
        for uid, row in latest_by_series(data_dir).items()
    }
    assert_same_rows(
        result_df.drop("predicted"),
        [
            (
                uid,
                label,
                (
                    "unlabelled"
                    if label is None
                    else "held_out" if uid.endswith(("0", "1")) else "train"
                ),
            )
            for uid, label in labels.items()
        ],
    )
    splits = group_by(result_df.collect(), lambda row: row.role)
    train_label_counts = Counter(row.label for row in splits["train"])
    accuracy = np.mean([row.predicted == row.label for row in splits["held_out"]])
    assert {row.predicted for row in result_df.collect()} <= train_label_counts.keys()
    assert accuracy > 0.3 + np.mean(
        [
            row.label == train_label_counts.most_common(1)[0][0]
            for row in splits["held_out"]
        ]
    )
    assert f"{accuracy:.3f}" in caplog.text


def test_holdout_labels_do_not_leak_into_training(spark):
    def make_header(uid, label, description):
        return {
            SERIES: uid,
            tags.BODY_REGION: label,
            tags.SERIES_DESCRIPTION: description,
        }

    holdout = [make_header(f"{i}1", "KNEE", "lung") for i in range(20)]
    predictions_df = models.impute_body_regions(
        make_catalog(
            spark,
            [
                *holdout,
                make_header("2", "CHEST", "LUNG"),
                make_header("3", "HEAD", "x"),
            ],
        )
    )
    assert Counter(row.predicted for row in predictions_df.collect()) == {
        "CHEST": 21,
        "HEAD": 1,
    }
    assert {
        row.predicted
        for row in models.impute_body_regions(make_catalog(spark, holdout)).collect()
    } == {None}


def test_imputation_handles_high_cardinality_labels(spark):
    headers = [
        {
            SERIES: f"{n}.2",
            tags.BODY_REGION: f"R{n}",
            tags.SERIES_DESCRIPTION: f"word{n}",
            MODALITY: f"M{n % 100}",
        }
        for n in range(5000)
    ]
    assert all(
        row.predicted == row.label
        for row in models.impute_body_regions(make_catalog(spark, headers)).collect()
    )


def test_single_training_label_is_predicted_for_all_series(spark):
    headers = [{SERIES: "2", tags.BODY_REGION: "knee"}, {SERIES: "3"}]
    assert [
        row.predicted
        for row in models.impute_body_regions(make_catalog(spark, headers)).collect()
    ] == ["KNEE"] * 2


def test_mr_protocol_clusters_are_compact_and_deterministic(spark, data_dir):
    result_df = catalog.mr_protocol_clusters(spark, data_dir)
    acquisition_params = [
        (uid, *map(row.number, ("00180080", "00180081", "00181314")))
        for uid, row in latest_by_series(data_dir).items()
        if row.code(MODALITY) == "MR"
    ]
    assert_same_rows(
        result_df.drop("cluster"),
        [row for row in acquisition_params if None not in row],
    )
    rows = result_df.collect()
    points, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row.cluster for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    squared_distances = (
        (points[:, None] - [points[clusters == i].mean(axis=0) for i in range(5)]) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(rows)), clusters].sum()
        <= 0.15 * (points**2).sum()
    )
    assert_same_rows(
        models.cluster_mr_protocols(data.catalog(spark, data_dir).repartition(5)), rows
    )


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(4)

    def make_normal_header(uid, modality="CT"):
        thickness = rng.uniform(1, 5) * (100 if modality == "US" else 1)
        return {
            SERIES: uid,
            MODALITY: modality,
            tags.SLICE_THICKNESS: thickness,
            tags.PATIENT_SEX: rng.choice("FM"),
        }

    anomalous = {
        "thick": {**make_normal_header("thick"), tags.SLICE_THICKNESS: 300},
        "wordy": {
            **make_normal_header("wordy"),
            tags.SLICE_THICKNESS: {"vr": "DS", "Value": ["thin"]},
        },
        "coded": {**make_normal_header("coded"), tags.PATIENT_SEX: "?"},
        "extra": {**make_normal_header("extra"), tags.ECHO_TIME: 5},
        "bare": {SERIES: "bare", MODALITY: "CT", tags.PATIENT_SEX: "F"},
    }
    normal = [
        make_normal_header(f"{modality}{i}", modality)
        for modality in ("CT", "US")
        for i in range(100)
    ]
    ranked = (
        anomalies.score_series(make_catalog(spark, [*normal, *anomalous.values()]))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert {(row.series_uid, row.top_tag, row.top_finding) for row in ranked[:5]} == {
        ("thick", tags.SLICE_THICKNESS, "outlying number"),
        ("wordy", tags.SLICE_THICKNESS, "rarely not a number"),
        ("coded", tags.PATIENT_SEX, "rarely code ?"),
        ("extra", tags.ECHO_TIME, "rare tag"),
        ("bare", tags.SLICE_THICKNESS, "missing tag"),
    }
    assert {row.score for row in ranked[5:]} == {0}


def test_detects_anomalies_in_earlier_images_and_multivalued_and_nested_tags(spark):
    def make_series_headers(uid, model="A", **overrides):
        baseline = {
            SERIES: uid,
            MODALITY: "CT",
            tags.MODEL_NAME: model,
            tags.SLICE_THICKNESS: 2 if model == "A" else 9000,
            tags.PIXEL_SPACING: [500, 0.5],
            tags.REFERENCED_IMAGES: ({tags.REFERENCED_INSTANCE_UID: "1"},),
        }
        return [
            {tag: value for tag, value in (baseline | overrides).items() if value},
            baseline,
            baseline,
        ]

    nested_prefix = tags.REFERENCED_IMAGES + "/"
    overrides_by_tag = {
        tags.SLICE_THICKNESS: {tags.SLICE_THICKNESS: 9000},
        tags.PIXEL_SPACING: {tags.PIXEL_SPACING: [500, 500]},
        tags.MODEL_NAME: {tags.MODEL_NAME: None},
        nested_prefix
        + tags.ECHO_TIME: {
            tags.REFERENCED_IMAGES: (
                {tags.REFERENCED_INSTANCE_UID: "1", tags.ECHO_TIME: 5},
            )
        },
        nested_prefix + tags.REFERENCED_INSTANCE_UID: {tags.REFERENCED_IMAGES: ({},)},
    }
    unique_model_series = [
        make_series_headers("alone", "C", **{tags.ECHO_TIME: echo_time})[0]
        for echo_time in (1e308, 1)
    ]
    anomalous = [
        unique_model_series,
        *(
            make_series_headers(tag, **overrides)
            for tag, overrides in overrides_by_tag.items()
        ),
    ]
    normal = [
        make_series_headers(f"{model}{i}", model) for model in "AB" for i in range(40)
    ]
    ranked = (
        anomalies.score_series(make_catalog(spark, sum(anomalous + normal, [])))
        .orderBy("anomaly_rank")
        .collect()
    )
    top_tag_by_series = {row.series_uid: row.top_tag for row in ranked if row.score}
    assert top_tag_by_series == {"alone": tags.ECHO_TIME} | {
        tag: tag for tag in overrides_by_tag
    }


def test_every_series_gets_an_anomaly_rank(spark, data_dir):
    ranked = (
        catalog.header_anomaly_scores(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    assert sorted(row.series_uid for row in ranked) == sorted(
        latest_by_series(data_dir)
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
