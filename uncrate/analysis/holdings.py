"""Summary statistics for a header table, overall and by archive, collection and modality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.functions import header
from uncrate.functions.paths import get_archive_path, get_member_name
from uncrate.operators.ordering import with_position
from uncrate.scratch import materialize

PREVIEW_ROWS = 100


def split_paths(catalog: DataFrame) -> DataFrame:
    """Add each path's archive as ``zipfile`` and its member name as ``dcmfile`` (null for standalone files)."""
    return catalog.withColumns(
        {
            "zipfile": get_archive_path(F.col("path")),
            "dcmfile": get_member_name(F.col("path")),
        }
    )


def summarize(catalog: DataFrame) -> DataFrame:
    """Count records and distinct paths, archives and row IDs; discrepancies indicate reloads and ID collisions."""
    return catalog.agg(
        F.count_distinct("path").alias("paths"),
        F.count_distinct(get_archive_path(F.col("path"))).alias("zipfiles"),
        F.count_distinct("rowid").alias("rowids"),
        F.count("*").alias("records"),
    )


def count_images(catalog: DataFrame) -> DataFrame:
    """Count the distinct member names in each archive; the count is 0 for standalone files."""
    return (
        split_paths(catalog)
        .groupBy("zipfile")
        .agg(F.count_distinct("dcmfile").alias("n_images"))
    )


def rank_archives(catalog: DataFrame) -> DataFrame:
    """Return ``count_images`` with a ``size_rank``, ordered by image count descending; ties share a rank.

    Ranks are computed over the distinct sizes. Sizes that sum to n images have fewer than sqrt(2n) + 1 distinct values
    (under 150,000 for ten billion images), so that table is safe to use in an unpartitioned window and to broadcast.
    """
    image_counts = materialize(count_images(catalog))
    rank_window = Window.orderBy(F.desc("n_images"))
    ranks = image_counts.groupBy("n_images").count()
    ranks = ranks.select(
        "n_images",
        (F.sum("count").over(rank_window) - F.col("count") + 1).alias("size_rank"),
    )
    ranked = image_counts.join(F.broadcast(ranks), "n_images").select(
        "zipfile", "n_images", "size_rank"
    )
    return ranked.orderBy(F.desc("n_images"), "zipfile")


def sort_by_path(catalog: DataFrame) -> DataFrame:
    """Assign each row a ``position`` by path descending, then row ID, and split its path into archive and member."""
    numbered = with_position(catalog.select("rowid", "path"), [F.desc("path"), "rowid"])
    return split_paths(numbered.select("position", "rowid", "path"))


def preview(catalog: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows, scanning only as much of the table as needed."""
    return catalog.limit(n_rows)


def rollup_by_modality(catalog: DataFrame) -> DataFrame:
    """Count distinct patients, studies, series and paths by collection and modality, by collection, and overall.

    The first shuffle key includes the counted value, so neither a large collection nor the grand total is a hot key.
    """
    measures = {
        "n_patients": header.text(tags.PATIENT_ID),
        "n_studies": header.text(tags.STUDY_UID),
        "n_series": header.text(tags.SERIES_UID),
        "n_paths": F.col("path"),
    }
    grains = {
        "modality": ["collection", "modality"],
        "collection": ["collection"],
        "total": [],
    }
    grain = F.get(
        F.lit(list(grains)), F.grouping("collection") + F.grouping("modality")
    )
    distinct_values = (
        header.filter_parsable(catalog)
        .select(
            "collection",
            header.code(tags.MODALITY).alias("modality"),
            F.array(*measures.values()).alias("all"),
        )
        .select("collection", "modality", F.posexplode("all").alias("measure", "value"))
        .groupingSets(
            [[*keys, "measure", "value"] for keys in grains.values()],
            "collection",
            "modality",
            "measure",
            "value",
        )
        .agg(grain.alias("grain"))
    )
    return distinct_values.groupBy("grain", "collection", "modality").agg(
        *(
            F.count(F.when(F.col("measure") == index, F.col("value"))).alias(name)
            for index, name in enumerate(measures)
        )
    )
