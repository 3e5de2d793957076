"""Build per-patient study timelines and check study-level tags for consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis.series import series_uid
from uncrate.functions import header
from uncrate.operators.ordering import with_group_position

STUDY_LEVEL_TAGS = (tags.PATIENT_ID, tags.BIRTH_DATE, tags.PATIENT_SEX, tags.STUDY_DATE)


def build_study_timeline(catalog: DataFrame) -> DataFrame:
    """Number each patient's studies in date order and compute the days since the previous study."""
    images = header.filter_parsable(catalog).select(
        header.text(tags.PATIENT_ID).alias("patient_id"),
        header.text(tags.STUDY_UID).alias("study_uid"),
        header.date(tags.STUDY_DATE).alias("study_date"),
        series_uid(),
    )
    studies = (
        images.dropna(subset=["patient_id", "study_uid", "study_date"])
        .groupBy("patient_id", "study_uid")
        .agg(
            F.min("study_date").alias("study_date"),
            F.count_distinct("series_uid").alias("n_series"),
        )
    )
    # Avoid a plain window: a placeholder patient ID such as ANON can be a heavily skewed partition key.
    return with_group_position(
        studies, ["patient_id"], ["study_date", "study_uid"], previous=["study_date"]
    ).select(
        *studies.columns,
        F.col("position").alias("study_no"),
        F.date_diff("study_date", "previous.study_date").alias("days_since_previous"),
    )


def find_conflicts(
    catalog: DataFrame, checked_tags: Sequence[str] = STUDY_LEVEL_TAGS
) -> DataFrame:
    """Return conflicting tags per study, with the most common value and the number of paths that have another value."""
    tag_cols = list(dict.fromkeys(checked_tags))
    images = header.filter_parsable(catalog).select(
        header.text(tags.STUDY_UID).alias("study_uid"),
        "path",
        *(header.text(tag).alias(tag) for tag in tag_cols),
    )
    # Paths dominate the data size, so shuffle them once for all tags and carry only counts downstream.
    paths = (
        images.dropna(subset=["study_uid", "path"])
        .groupBy("study_uid", "path")
        .agg(*(F.sort_array(F.collect_set(tag)).alias(tag) for tag in tag_cols))
    )
    path_counts = paths.groupBy("study_uid", *tag_cols).agg(
        F.count("*").alias("n_alike")
    )
    by_tag = path_counts.unpivot(["study_uid", "n_alike"], tag_cols, "tag", "texts")
    tag_values = by_tag.select("*", F.posexplode("texts").alias("position", "text"))
    # A path conflicts unless the most common value is the only one it ever had (counted in n_loyal). n_paths counts
    # each path once, under its smallest value, so subtraction gives the number of conflicting paths without a join.
    path_count = F.col("n_alike")
    value_counts = tag_values.groupBy("study_uid", "tag", "text").agg(
        F.sum(path_count).alias("n_holders"),
        F.sum(F.when(F.col("position") == 0, path_count).otherwise(0)).alias("n_paths"),
        F.sum(F.when(F.size("texts") == 1, path_count).otherwise(0)).alias("n_loyal"),
    )
    most_common = F.min(F.struct(-F.col("n_holders"), "text", "n_loyal"))
    studies = value_counts.groupBy("study_uid", "tag").agg(
        F.count("*").alias("n_values"),
        most_common["text"].alias("commonest"),
        (F.sum("n_paths") - most_common["n_loyal"]).alias("n_other_paths"),
    )
    return studies.filter(F.col("n_values") > 1)
