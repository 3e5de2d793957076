"""Check image series for completeness and even slice spacing, and select cohorts and samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis.holdings import split_paths
from uncrate.functions import header
from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.paths import get_archive_path
from uncrate.operators.latest import greatest_rows
from uncrate.operators.ordering import with_group_position
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize

_MAX_COORDINATE = 10_000
_MICROMETRES_PER_MM = 1000


@dataclass(frozen=True)
class CohortCriteria:
    """Filter criteria for original images, and the minimum number of distinct matching images per series."""

    modality: str = "CT"
    body_region: str = "CHEST"
    max_thickness_mm: float = 2.5
    min_instances: int = 10


def series_uid() -> Column:
    return header.text(tags.SERIES_UID).alias("series_uid")


def instance_uid() -> Column:
    return header.text(tags.INSTANCE_UID).alias("instance_uid")


def index_series(catalog: DataFrame) -> DataFrame:
    """Return one row per series, with counts of instances, archives, and missing or reused instance numbers."""
    images = header.filter_parsable(catalog).select(
        series_uid(),
        instance_uid(),
        header.text(tags.STUDY_UID).alias("study_uid"),
        header.code(tags.MODALITY).alias("modality"),
        get_archive_path(F.col("path")).alias("zipfile"),
        header.get_integer(tags.INSTANCE_NUMBER)
        .try_cast("int")
        .cast("bigint")
        .alias("number"),
    )
    images = images.dropna(subset=["series_uid", "instance_uid"]).withColumn(
        "holder", F.col("instance_uid")
    )
    # Grouping sets deduplicate each series' instances, archives and instance numbers in a single shuffle.
    group_cols = ["instance_uid", "zipfile", "number"]
    distinct_values = images.groupingSets(
        [["series_uid", name] for name in group_cols], "series_uid", *group_cols
    ).agg(
        F.min("study_uid").alias("study_uid"),
        F.min("modality").alias("modality"),
        (F.min("holder") != F.max("holder")).alias("is_shared"),
    )
    return distinct_values.groupBy("series_uid").agg(
        F.min("study_uid").alias("study_uid"),
        F.min("modality").alias("modality"),
        F.count("instance_uid").alias("n_instances"),
        F.count("zipfile").alias("n_archives"),
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
        (F.max("number") - F.min("number") + 1 - F.count("number")).alias("n_missing"),
        F.count_if(F.col("number").isNotNull() & F.col("is_shared")).alias("n_reused"),
    )


def _project_onto_normal(position: Column, axes: Column) -> Column:
    """Return the dot product of ``position`` with the cross product of the two direction vectors in ``axes``."""
    x, y, z = (F.get(position, index) for index in range(3))
    ax, ay, az, bx, by, bz = (F.get(axes, index) for index in range(6))
    return x * (ay * bz - az * by) + y * (az * bx - ax * bz) + z * (ax * by - ay * bx)


def compute_slice_spacing(catalog: DataFrame, tolerance_um: int = 10) -> DataFrame:
    """Compute the minimum and maximum gap between adjacent slices per series, along the image plane normal."""
    geometry = F.struct(
        header.numbers(tags.IMAGE_POSITION).alias("position"),
        header.numbers(tags.IMAGE_ORIENTATION).alias("axes"),
    )
    slices = with_column_evaluated_once(
        header.filter_parsable(catalog, mentioning=tags.IMAGE_POSITION),
        "geometry",
        geometry,
    )
    position = F.col("geometry.position")
    axes = F.col("geometry.axes")
    is_valid = (
        (F.array_size(position) == 3)
        & (F.array_size(axes) == 6)
        & F.forall(
            F.concat(position, axes), lambda value: F.abs(value) <= _MAX_COORDINATE
        )
    )
    offset = (
        F.round(_project_onto_normal(position, axes) * _MICROMETRES_PER_MM)
        .cast("bigint")
        .alias("offset")
    )
    offsets = (
        slices.filter(is_valid)
        .select(series_uid(), offset)
        .dropna(subset="series_uid")
        .distinct()
    )
    gap = F.col("offset") - F.col("previous.offset")
    return (
        with_group_position(offsets, ["series_uid"], ["offset"], previous=["offset"])
        .groupBy("series_uid")
        .agg(
            F.count("*").alias("n_positions"),
            F.min(gap).alias("min_gap_um"),
            F.max(gap).alias("max_gap_um"),
            (F.max(gap) - F.min(gap) > tolerance_um).alias("uneven"),
        )
    )


def select_cohort(
    catalog: DataFrame, criteria: CohortCriteria = CohortCriteria()
) -> DataFrame:
    """Return the most recently ingested archive member for each matching image in the qualifying series."""
    matching_rows = header.filter_parsable(catalog, mentioning=tags.BODY_REGION).filter(
        (header.code(tags.MODALITY) == criteria.modality)
        & (header.code(tags.BODY_REGION) == criteria.body_region)
        & (header.code(tags.IMAGE_TYPE) == "ORIGINAL")
        & (header.number(tags.SLICE_THICKNESS) <= criteria.max_thickness_mm)
    )
    records = matching_rows.select(
        series_uid(), instance_uid(), "ingested_at", "rowid", "path"
    ).dropna()
    latest_images = materialize(
        greatest_rows(
            records, ["series_uid", "instance_uid"], ["ingested_at", "rowid", "path"]
        )
    )
    counts = latest_images.groupBy("series_uid").agg(F.count("*").alias("n_instances"))
    cohort = balanced_join(
        latest_images,
        counts.filter(F.col("n_instances") >= criteria.min_instances),
        "series_uid",
    )
    return split_paths(cohort).select(
        "series_uid", "instance_uid", "zipfile", "dcmfile", "n_instances"
    )


def sample_series(
    catalog: DataFrame, per_collection: int = 5, seed: int = 42
) -> DataFrame:
    """Return a deterministic, uniform sample of series per collection by taking the smallest seeded hashes.

    Spark applies the rank limit on both sides of the shuffle, so a large collection shuffles only a few rows per task.
    """
    series = (
        header.filter_parsable(catalog)
        .select("collection", series_uid())
        .dropna(subset="series_uid")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "collection", "series_uid")
    window = Window.partitionBy("collection").orderBy(sample_hash, "series_uid")
    sampled = series.withColumn("pick_no", F.row_number().over(window)).filter(
        F.col("pick_no") <= per_collection
    )
    counts = series.groupBy(F.col("collection").alias("counted")).agg(
        F.count("*").alias("n_series")
    )
    joined = sampled.join(counts, F.col("collection").eqNullSafe(F.col("counted")))
    return joined.select("collection", "pick_no", "series_uid", "n_series")
