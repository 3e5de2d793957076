"""Deterministic k-means: the result depends only on the points, not on their order or partitioning."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.scratch import materialize

_N_TRIALS = 16
_TRIAL_PASSES = 2

Centres = list[list[float]]


def cluster(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 42,
    max_passes: int = 1000,
) -> DataFrame:
    """Add a ``cluster`` column, from 0 to ``k - 1``, by k-means on features standardised to mean 0 and variance 1.

    Several k-means++ initialisations run their first iterations together, and the lowest-cost trial continues until it
    converges. Raises ``RuntimeError`` if that takes more than ``max_passes`` iterations. Every step is an aggregation
    over all distinct points.
    """
    scaled = points.withColumn("_point", _standard_scores(points, features))
    weighted_points = materialize(
        scaled.groupBy("_point").agg(F.count("*").alias("weight"))
    )
    trials = _init_centres(weighted_points, k, seed)
    if not trials[0]:
        return points.withColumn("cluster", F.lit(0))
    for iteration in range(1, max_passes + 1):
        results = _run_lloyd_iteration(weighted_points, trials, k)
        updated_trials = [
            centres
            for _, centres in (results if iteration < _TRIAL_PASSES else [min(results)])
        ]
        if updated_trials == trials and len(trials) == 1:
            return _with_nearest_centre(scaled, trials).select(
                *points.columns, "cluster"
            )
        trials = updated_trials
    raise RuntimeError(f"The clusters were still moving after {max_passes} passes")


def _round_for_determinism(value: float) -> float:
    """Round to 10 significant digits, since the trailing digits depend on Spark's summation order."""
    return float(f"{value:.10g}")


def _standard_scores(points: DataFrame, features: Sequence[str]) -> Column:
    stats = points.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in features
        )
    )
    return F.array(
        *(
            (
                (F.col(name) - _round_for_determinism(mean))
                / _round_for_determinism(stddev)
                if varies and 0 < stddev < math.inf
                else F.lit(0.0)
            )
            for name, (mean, stddev, varies) in zip(features, stats.first())
        )
    )


def _with_nearest_centre(df: DataFrame, trials: list[Centres]) -> DataFrame:
    """Return each row once per trial (``attempt``), with its nearest ``cluster`` and squared ``distance`` to that centre."""

    def score_centre(centre: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with("_point", centre, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster"))

    trials_array = F.from_json(F.lit(json.dumps(trials)), "array<array<array<double>>>")
    nearest = F.transform(
        trials_array, lambda centres: F.array_min(F.transform(centres, score_centre))
    )
    return df.select("*", F.posexplode(nearest).alias("attempt", "nearest")).select(
        "*", "nearest.*"
    )


def _init_centres(weighted_points: DataFrame, k: int, seed: int) -> list[Centres]:
    """Sample each trial's centres with k-means++, with probability proportional to weight times squared distance.

    For determinism, each step picks the point with the smallest exponential variate derived from a hash.
    """
    trials = [[] for _ in range(_N_TRIALS)]
    for step in range(k):
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), "attempt", "_point"),
                F.lit(1 << 52),
            )
            + 0.5
        ) / (1 << 52)
        sampling_weight = F.col("weight") * F.coalesce("distance", F.lit(1.0))
        sampled_point = F.min(F.struct(-F.log(uniform) / sampling_weight, "_point"))[
            "_point"
        ]
        for trial_id, point in (
            _with_nearest_centre(weighted_points, trials)
            .filter(sampling_weight > 0)
            .groupBy("attempt")
            .agg(sampled_point)
            .collect()
        ):
            trials[trial_id].append(point)
    return trials


def _run_lloyd_iteration(
    weighted_points: DataFrame, trials: list[Centres], k: int
) -> list[tuple[float, Centres]]:
    """Return the cost and updated centres of each trial. Sums use decimals so that they are order-independent."""

    def weighted_sum(value: Column) -> Column:
        return F.sum((value * F.col("weight")).cast("decimal(38,18)")).cast("double")

    cluster_stats = (
        _with_nearest_centre(weighted_points, trials)
        .groupBy("attempt", "cluster")
        .agg(
            F.array(
                *(
                    weighted_sum(F.col("_point")[axis]) / F.sum("weight")
                    for axis in range(len(trials[0][0]))
                )
            ).alias("mean"),
            weighted_sum(F.col("distance")).alias("cost"),
            F.when(F.count("*") > 1, F.max(F.struct("distance", "_point"))).alias(
                "farthest"
            ),
        )
    )
    results = []
    rows = sorted(cluster_stats.collect())
    for trial_id in range(len(trials)):
        clusters = [row for row in rows if row.attempt == trial_id]
        # Reseed empty clusters with the points farthest from their assigned centres.
        outliers = sorted(
            (row.farthest for row in clusters if row.farthest), reverse=True
        )[: k - len(clusters)]
        centres = [row.mean for row in clusters] + [point for _, point in outliers]
        results.append((sum(row.cost for row in clusters), centres))
    return results
