"""Trace image lineage through instance UID references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis.series import instance_uid, series_uid
from uncrate.functions import elements, header
from uncrate.operators.graph import nearest_roots
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize, run_stages


def find_dangling_uids(catalog: DataFrame) -> DataFrame:
    """Find UIDs that are referenced in headers, at any nesting depth, but match no loaded image."""
    tag = tags.REFERENCED_INSTANCE_UID
    headers_with_items = elements.with_items(
        header.filter_parsable(catalog), mentioning=tag
    )
    nested_uids = F.transform(
        "items",
        lambda item: header.value_text(F.get(item["elements"][tag]["Value"], 0)),
    )
    referenced_uids = F.array_distinct(F.array_append(nested_uids, header.text(tag)))
    images = materialize(
        headers_with_items.select(
            "path", instance_uid(), series_uid(), referenced_uids.alias("targets")
        )
    )
    references = images.select(
        "path", "series_uid", F.explode("targets").alias("missing_uid")
    )
    loaded_uids = images.select(F.col("instance_uid").alias("missing_uid")).distinct()
    missing_uids = (
        references.select("missing_uid")
        .dropna()
        .distinct()
        .join(loaded_uids, "missing_uid", "left_anti")
    )
    return (
        balanced_join(references, missing_uids, "missing_uid", "left_semi")
        .groupBy("missing_uid")
        .agg(
            F.count_distinct("path").alias("n_paths"),
            F.count_distinct("series_uid").alias("n_series"),
            F.min("path").alias("first_path"),
        )
    )


def trace_to_originals(catalog: DataFrame) -> DataFrame:
    """Return each derived image's nearest root (an image with no sources), the depth, and whether the root was loaded.

    All three are null when the source references lead only to cycles.
    """
    sources = header.get_sequence_texts(
        tags.SOURCE_IMAGES, tags.REFERENCED_INSTANCE_UID
    ).alias("sources")
    images = materialize(
        header.filter_parsable(catalog)
        .select(instance_uid(), sources)
        .dropna(subset="instance_uid")
    )
    edges = images.select("instance_uid", F.explode("sources").alias("source")).dropna()

    roots = run_stages(edges, nearest_roots).toDF("instance_uid", "root_uid", "depth")
    loaded_uids = images.select(
        F.col("instance_uid").alias("root_uid"), F.lit(True).alias("is_loaded")
    ).distinct()
    root_status = (
        roots.select("root_uid")
        .distinct()
        .join(loaded_uids, "root_uid", "left")
        .select("root_uid", F.col("is_loaded").isNotNull().alias("root_loaded"))
    )
    return (
        edges.select("instance_uid")
        .distinct()
        .join(balanced_join(roots, root_status, "root_uid"), "instance_uid", "left")
        .select("instance_uid", "root_uid", F.col("depth").cast("int"), "root_loaded")
    )
