"""Models fitted to headers: body region classification, MR protocol clustering and CT dose regression."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.functions import header
from uncrate.functions.text import ascii_upper
from uncrate.operators import kmeans
from uncrate.operators.latest import latest_values
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize, store

logger = logging.getLogger(__name__)

# Additive smoothing pseudocount per term, distributed across labels in proportion to their frequency.
_SMOOTHING = 0.5

_PROTOCOL_FEATURES = {
    "repetition_time": tags.REPETITION_TIME,
    "echo_time": tags.ECHO_TIME,
    "flip_angle": tags.FLIP_ANGLE,
}


def latest_by_uid(
    catalog: DataFrame, key_col: str, uid_tag: str, values: dict[str, Column]
) -> DataFrame:
    """Return one row per UID, in column ``key_col``, with the header ``values`` from its latest parsable row."""

    def extract_values(df: DataFrame) -> DataFrame:
        return (
            header.filter_parsable(df)
            .withColumns({key_col: header.text(uid_tag), **values})
            .dropna(subset=key_col)
        )

    return latest_values(catalog, extract_values, key_col, list(values))


def impute_body_regions(catalog: DataFrame) -> DataFrame:
    """Predict each series' body region from its modality and description tokens using naive Bayes.

    Labelled series whose UID ends in 0 or 1 are held out of training, and the holdout accuracy is logged.
    """
    description = F.concat_ws(
        " ", header.text(tags.STUDY_DESCRIPTION), header.text(tags.SERIES_DESCRIPTION)
    )
    series = latest_by_uid(
        catalog,
        "series_uid",
        tags.SERIES_UID,
        {
            "label": F.nullif(header.code(tags.BODY_REGION), F.lit("")),
            "modality": header.code(tags.MODALITY),
            "description": description,
        },
    )
    tokens = F.regexp_extract_all(
        ascii_upper(F.col("description")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.right("series_uid", F.lit(1)).isin("0", "1"), "held_out")
        .otherwise("train")
    )
    terms = F.array_union(
        tokens, F.array(F.concat_ws("=", F.lit("modality"), "modality"))
    )
    series = materialize(
        series.select("series_uid", "label", role.alias("role"), terms.alias("terms"))
    )

    is_held_out = F.col("role") == "held_out"
    result = store(
        _classify(series, F.col("role") == "train").select(
            "series_uid", "label", "role", "predicted"
        ),
        n_held_out=F.count_if(is_held_out),
        accuracy=F.avg(
            F.when(
                is_held_out,
                F.col("predicted").eqNullSafe(F.col("label")).cast("double"),
            )
        ),
    )
    if result.metrics["n_held_out"]:
        logger.info(
            "Body region accuracy on %(n_held_out)d held-out series: %(accuracy).3f",
            result.metrics,
        )
    return result.frame


def _classify(df: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted``, learned from the ``terms`` and ``label`` of the training rows; null if there are none.

    The model is a label-term co-occurrence table with no size limit. Each distinct set of terms is scored once,
    against the labels it shares a term with; if there are none, it falls back to the most frequent label.
    """
    train_df = df.filter(is_training)
    most_frequent_label = F.max(F.struct("count", "label"))["label"]
    label_counts = store(
        train_df.groupBy("label").count(), n_all=F.sum("count"), top=most_frequent_label
    )
    cooccurrences = train_df.select("label", F.explode("terms").alias("term")).groupBy(
        "label", "term"
    )
    prior = F.col("count") / (label_counts.metrics["n_all"] or 1)
    # Decimal sums are order-independent, which keeps predictions deterministic across runs.
    weights = balanced_join(
        cooccurrences.agg(F.count("*").alias("n_together")), label_counts, "label"
    ).select(
        "label",
        "term",
        F.log(prior).cast("decimal(18,9)").alias("log_prior"),
        F.log1p(F.col("n_together") / (_SMOOTHING * prior))
        .cast("decimal(18,9)")
        .alias("weight"),
    )
    terms = df.select("terms").distinct().withColumn("term", F.explode("terms"))
    scores = balanced_join(terms, weights, "term").groupBy("terms", "label")
    scores = scores.agg((F.sum("weight") + F.min("log_prior")).alias("score"))
    best_labels = scores.groupBy("terms").agg(
        F.max(F.struct("score", "label"))["label"].alias("best")
    )
    predicted = F.coalesce("best", F.lit(label_counts.metrics["top"]))
    return balanced_join(df, best_labels, "terms", "left").withColumn(
        "predicted", predicted
    )


def cluster_mr_protocols(catalog: DataFrame, n_protocols: int = 5) -> DataFrame:
    """Cluster MR series with k-means on repetition time, echo time and flip angle, ignoring their descriptions."""
    is_mr = header.code(tags.MODALITY) == "MR"
    features = {
        name: F.when(is_mr, header.number(tag))
        for name, tag in _PROTOCOL_FEATURES.items()
    }
    series = latest_by_uid(catalog, "series_uid", tags.SERIES_UID, features).dropna()
    return kmeans.cluster(materialize(series), list(features), n_protocols)


def fit_ct_dose(catalog: DataFrame) -> DataFrame:
    """Fit a least-squares regression of dose on tube current per manufacturer and voltage; predict the dose at 200 mA."""
    images = latest_by_uid(
        catalog,
        "instance_uid",
        tags.INSTANCE_UID,
        {
            "manufacturer": header.code(tags.MANUFACTURER),
            "voltage": header.number(tags.TUBE_VOLTAGE),
            "current": header.number(tags.TUBE_CURRENT),
            "dose": header.number(tags.CT_DOSE_INDEX),
        },
    )
    slope = F.when(F.min("current") < F.max("current"), F.regr_slope("dose", "current"))
    return (
        images.dropna(subset=["voltage", "current", "dose"])
        .groupBy("manufacturer", "voltage")
        .agg(
            F.count("*").alias("n_images"),
            slope.alias("slope"),
            (F.avg("dose") + slope * (200 - F.avg("current"))).alias("dose_at_200"),
        )
    )
