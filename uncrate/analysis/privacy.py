"""Audit and remove the identifiers remaining in headers.

This is not full de-identification: dates, UIDs, free text and paths are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.functions import elements, header
from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.paths import get_archive_path
from uncrate.functions.rewrite import without_identifiers

IDENTIFYING_TAGS = (
    tags.ACCESSION_NUMBER,
    tags.INSTITUTION,
    tags.INSTITUTION_ADDRESS,
    tags.PATIENT_ID,
    tags.BIRTH_DATE,
)


def audit_identifiers(
    catalog: DataFrame, identifying_tags: Sequence[str] = IDENTIFYING_TAGS
) -> DataFrame:
    """Report populated person names and identifying tags by collection and tag, without returning their values.

    ``declared_clean`` marks images whose header declares that the patient's identity was removed.
    """
    declared_clean = header.code(tags.IDENTITY_REMOVED).eqNullSafe("YES")
    images = header.filter_parsable(catalog).withColumn(
        "declared_clean", declared_clean
    )
    identifiers = (
        elements.explode_elements(images, "collection", "declared_clean", "path")
        .filter((F.col("vr") == "PN") | F.col("tag").isin(*identifying_tags))
        .filter(
            F.exists(
                "Value", lambda value: value.isNotNull() & ~F.is_variant_null(value)
            )
        )
    )
    group_cols = ["collection", "declared_clean", "tag"]
    paths = identifiers.groupBy(*group_cols, "path").agg(
        F.bool_or(F.col("parents") != "").alias("is_nested")
    )
    return paths.groupBy(*group_cols).agg(
        F.count("*").alias("n_paths"),
        F.count_if("is_nested").alias("n_nested_paths"),
        F.count_distinct(get_archive_path(F.col("path"))).alias("n_archives"),
    )


def remove_identifiers(
    catalog: DataFrame, identifying_tags: Sequence[str] = IDENTIFYING_TAGS
) -> DataFrame:
    """Remove person names, private tags and identifying tags from headers, at any nesting depth.

    Unparsable rows cannot be cleaned and are dropped.
    """
    cleaned = with_column_evaluated_once(
        catalog,
        "cleaned",
        without_identifiers(F.col("path"), F.col("meta"), identifying_tags),
    )
    return cleaned.filter(F.col("cleaned.meta").isNotNull()).select(
        "rowid", "path", "cleaned.*"
    )
