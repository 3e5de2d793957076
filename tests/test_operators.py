"""Test the skew-resistant operators against brute-force results, using their large-data code paths."""

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by
from tests.brute_force.catalog import connected_components, nearest_root, similar_pairs
from tests.compare import assert_same_rows, physical_plan, shuffle_write_bytes
from uncrate.filesystem import path_status
from uncrate.operators import graph, kmeans, similarity, skew
from uncrate.operators.ordering import with_group_position, with_position
from uncrate.operators.skew import (
    BROADCAST_BYTES_CONF,
    balanced_join,
    bloom_filtered_join,
    many_to_many_join,
)
from uncrate.scratch import store

pytestmark = pytest.mark.usefixtures("as_large_data")


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, two thirds of which have a null or 0 key."""
    return spark.range(0, 9000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 700 END AS key", "id"
    )


def largest_partition_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def record_calls(monkeypatch, module, name) -> list:
    """Spy on a module's function and return the list that collects its return values."""
    results, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right_df = spark.range(500).selectExpr(
        "CAST(id DIV 2 AS INT) AS key", "id AS partner"
    )
    joined_df = balanced_join(skewed, right_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(right_df, "key", how).collect())


def test_salted_join_splits_hot_keys(spark, skewed):
    right_df = spark.range(700).selectExpr("id AS key", "id AS partner")
    assert largest_partition_share(skewed.join(right_df, "key", "left")) > 0.33
    assert (
        largest_partition_share(balanced_join(skewed, right_df, "key", "left")) < 0.25
    )


def test_salted_join_splits_hot_key_from_single_partition(spark, skewed):
    coalesced_df = skewed.coalesce(1).withColumn("unhashable", F.create_map("id", "id"))
    assert (
        largest_partition_share(
            balanced_join(coalesced_df, spark.range(700).toDF("key"), "key", "left")
        )
        < 0.25
    )


def test_bloom_filtered_join_drops_unmatched_rows_before_shuffle(
    spark, skewed, monkeypatch
):
    stored_keys = store(spark.range(0, 20_000, 100).selectExpr("CAST(id AS INT) AS id"))
    assert_same_rows(
        bloom_filtered_join(skewed, stored_keys, "id", "left_semi").select("id"),
        zip(range(0, 9000, 100)),
    )
    monkeypatch.setattr(skew, "balanced_join", lambda df, *_: df)
    prefiltered_df = bloom_filtered_join(skewed, stored_keys, "id")
    assert prefiltered_df.count() < 100 and "BroadcastHashJoin" in physical_plan(
        prefiltered_df
    )


def test_bloom_filtered_anti_join_keeps_unmatched_rows_without_shuffling_them(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id, 1) AS id", "sha2(string(id), 512) AS payload"
    )
    unmatched_df = bloom_filtered_join(
        df, store(spark.range(0, 5000, 500)), "id", "left_anti"
    )
    assert_same_rows(
        unmatched_df, [row for row in df.collect() if row.id is None or row.id % 500]
    )
    assert 0 < shuffle_write_bytes(unmatched_df) < 500 * 128


def test_many_to_many_join_splits_hot_keys_on_either_side(spark):
    left_df = spark.range(0, 103, 1, 1).selectExpr("greatest(id, 99) AS key", "id AS a")
    right_df = spark.range(0, 4100, 1, 1).selectExpr(
        "IF(id < 40, 99, IF(id < 4090, 100, 101)) AS key", "id"
    )
    joined_df = many_to_many_join(left_df, right_df, "key", pairs_per_task=1000)
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    assert largest_partition_share(joined_df) < 0.3


def test_salted_join_handles_empty_input(spark, skewed):
    assert balanced_join(
        skewed.filter("id < 0"), spark.range(3).toDF("key"), "key"
    ).isEmpty()


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, configure
):
    configure({BROADCAST_BYTES_CONF: "10000"})
    assert "Broadcast" in physical_plan(
        balanced_join(skewed, spark.range(10).toDF("key"), "key")
    )
    assert "Broadcast" not in physical_plan(
        balanced_join(skewed, spark.range(10_000).toDF("key"), "key")
    )


def test_positions_are_consecutive_across_partitions(skewed):
    numbered_df = with_position(skewed.select("key"), [F.desc("key")])
    keys = sorted(
        (row.key for row in skewed.collect()),
        key=lambda key: -1 if key is None else key,
        reverse=True,
    )
    assert_same_rows(
        numbered_df, [(key, position) for position, key in enumerate(keys, 1)]
    )


def test_group_positions_span_multiple_sorted_runs(skewed):
    expected = [
        (*row, index + 1, rows[index - 1].id if index else None)
        for rows in group_by(
            skewed.orderBy(F.desc("id")).collect(), lambda row: row.key
        ).values()
        for index, row in enumerate(rows)
    ]
    numbered_df = with_group_position(skewed, ["key"], [F.desc("id")], previous=["id"])
    assert_same_rows(
        numbered_df.select("key", "id", "position", "previous.id"), expected
    )


def test_ordering_handles_empty_input(skewed):
    assert with_position(skewed.limit(0), ["id"]).isEmpty()
    assert with_group_position(skewed.limit(0), ["key"], ["id"]).isEmpty()


def test_connected_components_of_long_chain_star_and_random_edges(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    stored_tables = record_calls(monkeypatch, graph, "store")
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group))
            for node, group in connected_components(edges).items()
            if node != min(group)
        ],
    )
    assert sum("unsettled" in table.metrics for table in stored_tables) < 20
    assert (
        sum(
            path_status(spark, table.frame.inputFiles()[0]) is not None
            for table in stored_tables
        )
        == 2
    )


def test_nearest_roots_in_long_chain_and_cyclic_graph(spark, monkeypatch):
    rng = random.Random(2)
    edges = [(node, node - 1) for node in range(1, 300)] + [
        (node, node - 2) for node in range(10, 300, 17)
    ]
    edges += [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1105)) for _ in range(220)
    ]
    edges += [(2000 + node, 2000 + (node + 1) % 7) for node in range(7)]
    sources = {
        node: {source for _, source in group}
        for node, group in group_by(edges, lambda edge: edge[0]).items()
    }
    stored_tables = record_calls(monkeypatch, graph, "store")
    roots_df = graph.nearest_roots(
        spark.createDataFrame(edges, "node bigint, source bigint")
    )
    assert_same_rows(
        roots_df,
        [
            (node, *nearest_root(sources, node))
            for node in sources
            if nearest_root(sources, node)
        ],
    )
    assert len(stored_tables) < 20


def test_nearest_roots_converges_quickly_on_branching_chain(spark, monkeypatch):
    edges = [
        (node, 2 * (node // 2 - 1) + branch)
        for node in range(2, 2002)
        for branch in (0, 1)
    ]
    stored_tables = record_calls(monkeypatch, graph, "store")
    roots_df = graph.nearest_roots(
        spark.createDataFrame(edges, "node bigint, source bigint")
    )
    assert_same_rows(roots_df, [(node, 0, node // 2) for node in range(2, 2002)])
    assert len(stored_tables) <= 12


def make_set_members(spark, sets: dict):
    return spark.createDataFrame(
        [(owner, item) for owner, items in sets.items() for item in items],
        "owner int, item int",
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(3)
    sets = {
        owner: {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 12))}
        for owner in range(150)
    }
    assert_same_rows(
        similarity.find_similar_sets(make_set_members(spark, sets), threshold),
        similar_pairs(sets, threshold),
    )


def test_item_common_to_all_sets_generates_no_candidate_pairs(spark, monkeypatch):
    sets = {owner: {-1, owner} for owner in range(2000)} | {2000: {-1, 0, 1}}
    candidates = record_calls(monkeypatch, similarity, "_candidates")
    assert_same_rows(
        similarity.find_similar_sets(make_set_members(spark, sets), 0.5),
        [(0, 2000, 2, 2 / 3), (1, 2000, 2, 2 / 3)],
    )
    assert candidates[0].count() == 2


@pytest.mark.parametrize(
    "points, n_clusters",
    [
        ([], 0),
        ([(1.0, 1.0)] * 3, 1),
        ([(1e308, 1.0), (-1e308, 2.0)], 2),
        ([(0.0, 1.0), (1.0, 1.0), (0.0, 1.0)], 2),
        ([(float(x), 1.0) for x in range(60)] + [(1e9, 1.0)], 5),
    ],
)
def test_kmeans_handles_degenerate_points(spark, points, n_clusters):
    clustered = kmeans.cluster(
        spark.createDataFrame(points, "x double, y double"), ["x", "y"], 5
    ).collect()
    assert {row.cluster for row in clustered} == set(range(n_clusters))
    assert len(set(clustered)) == len(set(points))


def test_kmeans_finds_small_outlier_clusters_and_raises_on_non_convergence(spark):
    feature_exprs = (
        f"hash(id, {axis}) / 2e9 + IF(id % 500 = {axis}, 300, 0) AS x{axis}"
        for axis in range(3)
    )
    points_df = spark.range(20_000).selectExpr(
        *feature_exprs, "least(id % 500, 3) AS kind"
    )
    assert (
        kmeans.cluster(points_df, points_df.columns[:3], 4)
        .select("kind", "cluster")
        .distinct()
        .count()
        == 4
    )
    with pytest.raises(RuntimeError, match="still moving"):
        kmeans.cluster(
            points_df.filter("kind = 3"), points_df.columns[:3], 2, max_passes=2
        )
