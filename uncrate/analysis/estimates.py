"""Single-pass approximate aggregations over a header table. Only fixed-size sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.functions import header
from uncrate.functions.paths import get_archive_path

ACQUISITION_TAGS = (
    tags.SLICE_THICKNESS,
    tags.REPETITION_TIME,
    tags.ECHO_TIME,
    tags.TUBE_CURRENT,
    tags.CT_DOSE_INDEX,
)

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _hll_sketch(value: Column) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_LG_CONFIG_K)


def estimate_collection_counts(catalog: DataFrame) -> DataFrame:
    """Count records exactly and estimate distinct paths, archives and row IDs, per collection and overall."""
    measures = {
        "paths": F.col("path"),
        "zipfiles": get_archive_path(F.col("path")),
        "rowids": F.col("rowid"),
    }
    sketches = catalog.groupBy("collection").agg(
        F.count("*").alias("records"),
        *(_hll_sketch(value).alias(name) for name, value in measures.items()),
    )
    estimates = sketches.rollup("collection").agg(
        (F.grouping("collection") == 1).alias("is_total"),
        F.sum("records").alias("records"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in measures
        ),
    )
    return estimates.select("is_total", "collection", "records", *measures)


def estimate_tag_cardinality(catalog: DataFrame) -> DataFrame:
    """Estimate the distinct text values per top-level tag, to distinguish categorical tags from identifiers."""
    return (
        header.explode_texts(header.filter_parsable(catalog))
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(_hll_sketch(F.col("text"))).alias("n_distinct"),
        )
    )


def find_frequent_values(catalog: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find each tag's frequent values: all with a row fraction of at least ``min_support``, and none below half that."""
    top_k = math.ceil(2 / min_support)
    # The count error is at most 3.5 / max_items_tracked of the tag's rows, here under a tenth of min_support.
    max_items_tracked = 20 * top_k
    top_values = (
        header.explode_texts(header.filter_parsable(catalog))
        .groupBy("tag")
        .agg(
            F.count("*").alias("tag_rows"),
            F.call_function(
                "approx_top_k", F.col("text"), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
    )
    value_counts = top_values.select(
        "tag", F.inline("top").alias("tag_value", "n_rows"), "tag_rows"
    )
    return value_counts.filter(
        F.col("n_rows") >= 0.75 * min_support * F.col("tag_rows")
    )


def estimate_acquisition_quantiles(
    catalog: DataFrame, numeric_tags: Sequence[str] = ACQUISITION_TAGS
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each acquisition setting per modality."""
    settings = F.array(
        *(
            F.struct(F.lit(tag).alias("tag"), header.number(tag).alias("value"))
            for tag in numeric_tags
        )
    )
    images = header.filter_parsable(catalog).select(
        header.code(tags.MODALITY).alias("modality"), settings.alias("settings")
    )
    values = images.select("modality", F.inline("settings")).dropna(subset="value")
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return values.groupBy("modality", "tag").agg(
        F.count("*").alias("n_values"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )
