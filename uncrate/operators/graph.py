"""Graph algorithms as iterative joins. Each iteration is persisted to shared storage, so executor loss costs only one."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate.operators.skew import balanced_join
from uncrate.scratch import MaterializedTable, materialize, store

# No graph has this many nodes: a path this long has been doubling around a cycle and would soon overflow.
_CYCLE_STEPS = 1 << 61
# To limit fan-out, a path is not extended through a node while that node has more open paths than this.
_MAX_JUMP_WIDTH = 32


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, in memory within one task."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with direct edges from every node to the smallest node in its local component."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        labels = local_connected_components(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in batch.columns),
        )
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(labels[non_roots])],
            names=batch.schema.names,
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge table, where ``component`` is the smallest connected node.

    That smallest node has no row itself. This is the alternating large-star and small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014): the edge count never grows, and the iteration count grows
    with the logarithm of the longest chain. A combiner that contracts each batch's edges saves some iterations.
    """
    src_col, dst_col = edges.columns
    current_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    current_edges = current_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    previous_tables: tuple[MaterializedTable, ...] = ()
    for is_large_star in itertools.cycle((True, False)):
        contracted = store(
            current_edges.distinct().mapInArrow(_contract_edges, current_edges.schema)
        )
        for table in previous_tables:
            table.discard()
        current_edges = contracted.frame
        endpoints = current_edges.select(
            F.stack(F.lit(2), "high", "low", "low", F.lit(None)).alias("node", "below")
        )
        # A component has converged once it is a star: no node has two smaller neighbours, or a smaller and a larger one.
        nodes = endpoints.groupBy("node").agg(
            F.min("below").alias("lowest"),
            (
                (F.min("below") != F.max("below")) | (F.count("below") != F.count("*"))
            ).alias("is_unsettled"),
        )
        min_neighbours = store(
            nodes.filter(F.col("lowest").isNotNull()),
            unsettled=F.bool_or("is_unsettled"),
        )
        if not min_neighbours.metrics["unsettled"]:
            return min_neighbours.frame.select(
                "node", F.col("lowest").alias("component")
            )
        previous_tables = (contracted, min_neighbours)
        if is_large_star:
            joined = balanced_join(
                current_edges.withColumn("node", F.col("low")),
                min_neighbours,
                "node",
                "left",
            )
            current_edges = joined.select(
                "high", F.coalesce("lowest", "low").alias("low")
            )
        else:
            joined = balanced_join(
                current_edges.withColumn("node", F.col("high")), min_neighbours, "node"
            )
            new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
                F.col("low")
            )
            current_edges = joined.select(
                new_high.alias("high"), F.col("lowest").alias("low")
            )


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, steps)`` for each node in the ``(node, source)`` edges that can reach a root.

    A root is a node without sources. The nearest is chosen, with ties broken by the smallest. Each node tracks its best
    ``root`` so far and its open paths, each ``via`` some other node. In each iteration, a path inherits the best root
    of its ``via`` node and is extended along that node's open paths (pointer jumping); paths with the same endpoints
    are deduplicated. Chains therefore halve in every iteration, even if they branch, and only nodes that are still
    endpoints of open paths are carried forward. The search ends when no node finds a better root, so it also
    terminates on cycles.
    """
    edges = materialize(edges.toDF("node", "via").distinct())
    non_roots = edges.select(
        F.col("node").alias("via"), F.lit(True).alias("is_derived")
    ).distinct()
    paths = balanced_join(edges, non_roots, "via", "left").select(
        "node",
        F.when(F.col("is_derived"), F.col("via")).alias("via"),
        F.lit(1).cast("bigint").alias("steps"),
        F.when(F.col("is_derived").isNull(), F.col("via")).alias("root"),
        F.lit(True).alias("is_new"),
    )
    is_open = F.col("via").isNotNull()
    root_candidates = []
    while True:
        grouped_paths = paths.filter(~F.col("via").eqNullSafe(F.col("node"))).groupBy(
            "node", "via"
        )
        state = store(
            grouped_paths.agg(
                F.min(F.struct("steps", "root", "is_new")).alias("best")
            ).select("node", "via", "best.*"),
            improved=F.bool_or(F.col("is_new") & ~is_open),
            has_open=F.bool_or(is_open),
        )
        resolved = state.frame.filter(~is_open)
        frontier = state.frame.filter(is_open)
        root_candidates.append(resolved.filter("is_new"))
        if not (state.metrics["improved"] and state.metrics["has_open"]):
            break
        active_nodes = frontier.select(
            F.explode(F.array("node", "via")).alias("node")
        ).distinct()
        retained = resolved.join(active_nodes, "node", "left_semi").withColumn(
            "is_new", F.lit(False)
        )
        paths = retained.unionByName(_advance_frontier(frontier, state))
    best = (
        reduce(DataFrame.union, root_candidates)
        .groupBy("node")
        .agg(F.min(F.struct("steps", "root")).alias("best"))
    )
    return best.select("node", "best.root", "best.steps")


def _advance_frontier(frontier: DataFrame, state: MaterializedTable) -> DataFrame:
    """Extend each open path with the best root and the open paths of its ``via`` node."""
    high_fanout_nodes = (
        frontier.groupBy("node")
        .count()
        .filter(F.col("count") > _MAX_JUMP_WIDTH)
        .select("node")
    )
    # In both joins the right side is no larger than the state, so reuse its size instead of measuring again.
    low_fanout_paths = balanced_join(
        frontier, replace(state, frame=high_fanout_nodes), "node", "left_anti"
    )
    self_loops = high_fanout_nodes.select(
        "node", F.col("node").alias("via"), F.lit(0).cast("bigint").alias("steps")
    )
    next_hops = (
        state.frame.filter(F.col("via").isNull())
        .unionByName(low_fanout_paths)
        .unionByName(self_loops, allowMissingColumns=True)
    )
    next_hops = next_hops.select(
        F.col("node").alias("via"), F.struct("via", "steps", "root").alias("next")
    )
    steps = (F.col("steps") + F.col("next.steps")).alias("steps")
    extended = balanced_join(frontier, replace(state, frame=next_hops), "via")
    extended = extended.select(
        "node", "next.via", steps, "next.root", F.lit(True).alias("is_new")
    )
    return extended.filter(F.col("steps") < _CYCLE_STEPS)
