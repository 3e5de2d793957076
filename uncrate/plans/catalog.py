"""Read-only queries on the header table ``image_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.analysis import (
    anomalies,
    duplicates,
    estimates,
    headers,
    holdings,
    lineage,
    models,
    privacy,
    series,
    studies,
)
from uncrate.plans.data import catalog
from uncrate.sinks.tables import read_table


def table_scan(
    spark: SparkSession, data_dir: str, name: str = "saved_headers"
) -> DataFrame:
    """Read the full catalog through a temp view whose name is bound as a SQL parameter."""
    catalog(spark, data_dir).createOrReplaceTempView(name)
    return read_table(spark, name)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct paths, archives and row IDs alongside the total record count."""
    return holdings.summarize(table_scan(spark, data_dir))


def distinct_rowid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct row IDs assigned during ingestion."""
    return catalog(spark, data_dir).agg(F.count_distinct("rowid").alias("rowids"))


def provenance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalog path into its archive and member."""
    return holdings.split_paths(catalog(spark, data_dir).select("rowid", "path"))


def images_per_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct images per archive."""
    return holdings.count_images(catalog(spark, data_dir))


def rank_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archives by distinct image count, descending."""
    return holdings.rank_archives(catalog(spark, data_dir))


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 100-row preview of the catalog."""
    return holdings.preview(catalog(spark, data_dir))


def order_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position when sorted by path, descending."""
    return holdings.sort_by_path(catalog(spark, data_dir))


def collection_modality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalog by collection and modality, with subtotals and a grand total."""
    return holdings.rollup_by_modality(catalog(spark, data_dir))


def dicom_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commonly queried tags as typed columns."""
    return headers.extract_typed_columns(catalog(spark, data_dir))


def dicom_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tags by nesting depth, including how often they are empty or multi-valued."""
    return headers.profile_tags(catalog(spark, data_dir))


def header_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header changes between consecutive loads of each path."""
    return headers.build_change_log(catalog(spark, data_dir))


def identifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit headers for residual names and other identifiers, including in images marked as de-identified."""
    return privacy.audit_identifiers(catalog(spark, data_dir))


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series, with its missing and duplicate instance numbers."""
    return series.index_series(catalog(spark, data_dir))


def series_slice_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' slice spacing is uniform enough to reconstruct a volume."""
    return series.compute_slice_spacing(catalog(spark, data_dir))


def cohort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members that belong to thin-slice chest CT series."""
    return series.select_cohort(catalog(spark, data_dir))


def series_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five series per collection for manual quality review."""
    return series.sample_series(catalog(spark, data_dir))


def patient_study_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's studies in date order, with the number of days between them."""
    return studies.build_study_timeline(catalog(spark, data_dir))


def study_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find studies whose images have conflicting values for patient ID, birth date, sex or study date."""
    return studies.find_conflicts(catalog(spark, data_dir))


def dangling_image_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images that are referenced by other images but were never ingested."""
    return lineage.find_dangling_uids(catalog(spark, data_dir))


def derived_image_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each derived image to its nearest original image."""
    return lineage.trace_to_originals(catalog(spark, data_dir))


def duplicate_pixel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pixel data stored under multiple paths, possibly for different patients."""
    return duplicates.find_pixel_duplicates(catalog(spark, data_dir))


def instance_uid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instance UIDs that map to more than one file."""
    return duplicates.find_uid_conflicts(catalog(spark, data_dir))


def similar_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of archives that share at least half of their combined distinct images."""
    return duplicates.find_similar_archives(catalog(spark, data_dir))


def archive_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archives that overlap directly or transitively and could be consolidated."""
    return duplicates.cluster_archives(catalog(spark, data_dir))


def approx_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of paths, archives and row IDs, per collection and overall."""
    return estimates.estimate_collection_counts(catalog(spark, data_dir))


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per tag."""
    return estimates.estimate_tag_cardinality(catalog(spark, data_dir))


def approx_frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that occur in at least 2% of a tag's rows."""
    return estimates.find_frequent_values(catalog(spark, data_dir))


def approx_acquisition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of slice thickness, timing, tube current and dose per modality."""
    return estimates.estimate_acquisition_quantiles(catalog(spark, data_dir))


def body_region_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a body region for every series, using a model trained on the labeled series."""
    return models.impute_body_regions(catalog(spark, data_dir))


def mr_protocol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MR series into five acquisition protocols."""
    return models.cluster_mr_protocols(catalog(spark, data_dir))


def ct_dose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of CT dose on tube current to compare scanners at equal settings."""
    return models.fit_ct_dose(catalog(spark, data_dir))


def header_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by header anomaly score, relative to their modality and scanner."""
    return anomalies.score_series(catalog(spark, data_dir))
