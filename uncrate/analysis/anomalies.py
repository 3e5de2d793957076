"""Rank series by header anomaly score relative to peers with the same modality, manufacturer and model.

All values of all images are included, at any nesting depth. Baselines are weighted by series, so one very large series
cannot dominate them. Findings are scored in bits of surprisal, so missing tags, rare codes and outliers can be summed.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate import tags
from uncrate.analysis.series import series_uid
from uncrate.functions import elements, header
from uncrate.operators.ordering import with_position
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize, store, run_stages
from uncrate.session import run_concurrently

_NUMERIC_VRS = ("DS", "FD", "FL", "IS", "SL", "SS", "SV", "UL", "US", "UV")
_SCANNER_TAGS = {
    "modality": tags.MODALITY,
    "manufacturer": tags.MANUFACTURER,
    "model": tags.MODEL_NAME,
}
# Report a finding only when the typical case is at least 2**4 times as frequent.
_MIN_BITS = 4.0
# These tags only encode an image's position in its series, so they are excluded from outlier detection.
_POSITION_TAGS = (tags.INSTANCE_NUMBER, tags.SLICE_LOCATION)
_TAG_KEY_COLUMNS = ["scanner", "parents", "tag"]


def score_series(catalog: DataFrame) -> DataFrame:
    """Return one row per series with its ``score``, ``anomaly_rank`` and highest-scoring finding.

    Nested tags are prefixed with their parent tags, as in ``00081140/00081155``.
    """
    return with_position(
        run_stages(catalog, _compute_scores),
        [F.desc("score"), "series_uid"],
        "anomaly_rank",
    )


def _compute_scores(catalog: DataFrame) -> DataFrame:
    profiles = materialize(_profile_series(catalog))
    # Resolve scanner codes per series, so an image with a missing code stays in the same peer group.
    scanner = F.struct(*(F.max(name).alias(name) for name in _SCANNER_TAGS)).alias(
        "scanner"
    )
    series = store(profiles.groupBy("series_uid").agg(scanner))
    merged_profiles = profiles.groupBy(
        "series_uid", "parents", "tag", "slot", "state"
    ).agg(
        F.sum("n_values").alias("n_values"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    traits = materialize(balanced_join(merged_profiles, series, "series_uid"))

    detectors = [
        partial(detector, traits)
        for detector in (_find_tag_anomalies, _find_rare_states, _find_numeric_outliers)
    ]
    peer_counts, *finding_dfs = run_concurrently(
        catalog.sparkSession, partial(_with_peer_counts, series.frame), *detectors
    )
    findings = reduce(DataFrame.unionByName, finding_dfs)
    top_finding = F.max(
        F.struct("bits", F.concat("parents", "tag").alias("tag"), "finding")
    )
    scores = (
        findings.filter(F.col("bits") >= _MIN_BITS)
        .groupBy("series_uid")
        .agg(
            # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
            F.sum(F.col("bits").cast("decimal(12,3)")).cast("double").alias("score"),
            F.count("*").alias("n_findings"),
            top_finding["tag"].alias("top_tag"),
            top_finding["finding"].alias("top_finding"),
        )
    )
    return peer_counts.join(scores, "series_uid", "left").fillna(
        0, ["score", "n_findings"]
    )


def _with_peer_counts(series: DataFrame) -> DataFrame:
    peer_counts = series.groupBy("scanner").agg(F.count("*").alias("n_peers"))
    return balanced_join(series, peer_counts, "scanner").select(
        "series_uid", "scanner.*", "n_peers"
    )


def _profile_series(catalog: DataFrame) -> DataFrame:
    """Compute the value count and ``lowest`` and ``highest`` number per series, tag, value index and ``state``.

    For free text and identifiers, the state only records whether they are populated.
    """
    scanner_cols = {name: header.code(tag) for name, tag in _SCANNER_TAGS.items()}
    images = (
        header.filter_parsable(catalog)
        .withColumns({"series_uid": series_uid(), **scanner_cols})
        .dropna(subset="series_uid")
    )
    element_rows = elements.explode_elements(
        images, "series_uid", *scanner_cols, item_rows=True
    )
    values = element_rows.select("*", F.posexplode_outer("Value").alias("slot", "item"))
    value = F.col("item")
    is_numeric = F.col("vr").isin(*_NUMERIC_VRS)
    number = F.when(is_numeric, header.value_number(value))
    state = (
        F.when(F.abs(number) < float("inf"), "number")
        .when(value.isNull() & F.col("InlineBinary").isNull(), "empty")
        .when(is_numeric, "not a number")
        .when(
            F.col("vr") == "CS",
            F.concat_ws(" ", F.lit("code"), F.upper(F.trim(header.value_text(value)))),
        )
        .otherwise("filled")
    )
    group_cols = [
        "series_uid",
        *scanner_cols,
        "parents",
        "tag",
        F.zeroifnull("slot").alias("slot"),
    ]
    return values.groupBy(*group_cols, state.alias("state")).agg(
        F.count("*").alias("n_values"),
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
    )


def _find_tag_anomalies(traits: DataFrame) -> DataFrame:
    """Find tags that are rare among peers, and tags missing from an image or item that nearly all peers always have."""
    counts = (
        traits.filter(F.col("slot") == 0)
        .groupBy("series_uid", *_TAG_KEY_COLUMNS)
        .agg(F.sum("n_values").alias("n_elements"))
    )
    is_item = F.col("tag") == elements.ITEM_TAG
    item_counts = counts.filter(is_item).select(
        "series_uid", "scanner", "parents", F.col("n_elements").alias("n_items")
    )
    present_tags = materialize(
        counts.filter(~is_item).join(item_counts, ["series_uid", "scanner", "parents"])
    )
    is_always_present = F.col("n_elements") == F.col("n_items")
    tag_usage = present_tags.groupBy(*_TAG_KEY_COLUMNS).agg(
        F.count("*").alias("n_ever"), F.count_if(is_always_present).alias("n_always")
    )
    peer_counts = item_counts.groupBy("scanner", "parents").agg(
        F.count("*").alias("n_peers")
    )
    baselines = store(
        balanced_join(tag_usage, peer_counts, ["scanner", "parents"]).select(
            *_TAG_KEY_COLUMNS,
            F.log2((F.col("n_peers") - F.col("n_ever")) / F.col("n_ever")).alias(
                "rare_bits"
            ),
            F.log2(
                F.try_divide("n_always", F.col("n_peers") - F.col("n_always"))
            ).alias("missing_bits"),
        )
    )
    rare_tags = balanced_join(present_tags, baselines, _TAG_KEY_COLUMNS).withColumns(
        {"finding": F.lit("rare tag"), "bits": F.col("rare_bits")}
    )
    # Only tags that nearly all peers have can count as missing, so join fan-out per item is bounded by header size.
    expected_tags = baselines.frame.filter(F.col("missing_bits") >= _MIN_BITS)
    missing_tags = (
        balanced_join(item_counts, expected_tags, ["scanner", "parents"])
        .join(
            present_tags.filter(is_always_present),
            ["series_uid", "parents", "tag"],
            "left_anti",
        )
        .withColumns({"finding": F.lit("missing tag"), "bits": F.col("missing_bits")})
    )
    return _select_findings(rare_tags).union(_select_findings(missing_tags))


def _find_rare_states(traits: DataFrame) -> DataFrame:
    states = traits.select("series_uid", *_TAG_KEY_COLUMNS, "state").distinct()
    counts = materialize(states.groupBy(*_TAG_KEY_COLUMNS, "state").count())
    max_counts = counts.groupBy(*_TAG_KEY_COLUMNS).agg(
        F.max("count").alias("n_commonest")
    )
    rarity_scores = balanced_join(counts, max_counts, _TAG_KEY_COLUMNS).withColumn(
        "bits", F.log2(F.col("n_commonest") / F.col("count"))
    )
    rare_states = balanced_join(
        states,
        rarity_scores.filter(F.col("bits") >= _MIN_BITS),
        [*_TAG_KEY_COLUMNS, "state"],
    )
    return _select_findings(
        rare_states.withColumn("finding", F.concat(F.lit("rarely "), "state"))
    )


def _find_numeric_outliers(traits: DataFrame) -> DataFrame:
    """Score numeric values by their scaled distance from the baseline range.

    The range is computed from each series' value closest to zero, so one image with an extreme value never widens it,
    even in a small peer group. The scale also accounts for the median within-series span. Values are divided by 4
    so that their differences cannot overflow.
    """
    numeric_traits = traits.filter(
        (F.col("state") == "number") & ~F.col("tag").isin(*_POSITION_TAGS)
    )
    series_min = F.col("lowest") / 4
    series_max = F.col("highest") / 4
    bounds = F.percentile_approx(
        F.when(F.abs(series_min) < F.abs(series_max), series_min).otherwise(series_max),
        [0.05, 0.95],
    )
    median_span = F.when(
        F.count("*") > 1, F.percentile_approx(series_max - series_min, 0.5)
    )
    ranges = numeric_traits.groupBy(*_TAG_KEY_COLUMNS, "slot").agg(
        bounds[0].alias("low"), bounds[1].alias("high"), median_span.alias("span")
    )
    low, high = F.col("low"), F.col("high")
    scale = F.coalesce(
        F.nullifzero(F.greatest("span", high - low, (F.abs(high) + F.abs(low)) / 2)),
        F.lit(0.25),
    )
    bits = 2 * (
        F.log2(scale + F.greatest(series_max - high, low - series_min, F.lit(0.0)))
        - F.log2(scale)
    )
    joined = balanced_join(numeric_traits, ranges, [*_TAG_KEY_COLUMNS, "slot"])
    return _select_findings(
        joined.withColumns({"finding": F.lit("outlying number"), "bits": bits})
    )


def _select_findings(df: DataFrame) -> DataFrame:
    return df.select("series_uid", "parents", "tag", "finding", "bits")
