"""An exact Jaccard similarity join that avoids comparing every pair of sets that share an item."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uncrate.operators.ordering import with_group_position
from uncrate.operators.skew import balanced_join, many_to_many_join
from uncrate.scratch import materialize, store


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(owner_a < owner_b, n_shared, jaccard)`` for all pairs of ``(owner, item)`` sets at or above ``threshold``.

    Identical sets are deduplicated before the search and expanded back to their owners afterwards, so duplicates
    cost nothing beyond the rows they add to the output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    members = materialize(members.toDF("owner", "item").distinct())

    # Identify each set by its size and an order-independent 128-bit digest of its items.
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2)]
    set_id = F.concat_ws(":", F.count("*"), *digest)
    owners = store(
        members.groupBy("owner").agg(F.count("*").alias("size"), set_id.alias("set_id"))
    )
    items = materialize(
        balanced_join(members, owners, "owner")
        .select("set_id", "size", "item")
        .distinct()
    )
    frequencies = (
        items.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    shared_items = materialize(balanced_join(items, frequencies, "item"))

    overlaps = _count_overlaps(_candidates(shared_items, threshold_ratio), shared_items)
    union_size = F.col("size_x") + F.col("size_y") - F.col("n_shared")
    similar_pairs = overlaps.filter(
        F.col("n_shared") * threshold_ratio.denominator
        >= union_size * threshold_ratio.numerator
    )
    duplicate_sets = (
        owners.frame.groupBy("set_id", "size").count().filter(F.col("count") > 1)
    )
    set_pairs = similar_pairs.select(
        "x", "y", "n_shared", (F.col("n_shared") / union_size).alias("jaccard")
    ).union(duplicate_sets.select("set_id", "set_id", "size", F.lit(1.0)))
    return _expand_owner_pairs(set_pairs, owners.frame)


def _candidates(shared_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate set pairs that pass the prefix, size and positional filters, with ``x`` the larger set.

    See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008. With each set's items ordered
    from rare to common, the overlap of two sets is bounded by the ``suffix_length`` from their first shared item on.
    Very common items come last, where the suffix is too short to reach the threshold, so they generate candidates
    only for sets that contain little else.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    ranked = with_group_position(
        shared_items, ["set_id"], [F.desc("frequency"), F.desc("item")]
    )
    suffix_length = F.col("position")
    size = F.col("size")
    prefixes = materialize(
        ranked.filter(suffix_length * denominator >= size * numerator).select(
            "item", "set_id", "size", "position"
        )
    )
    larger = prefixes.toDF("item", "x", "size_x", "rest_x")
    smaller = prefixes.filter(
        suffix_length * (numerator + denominator) >= size * 2 * numerator
    ).toDF("item", "y", "size_y", "rest_y")
    size_x, size_y = F.col("size_x"), F.col("size_y")
    return (
        many_to_many_join(larger, smaller, "item")
        .filter((size_y < size_x) | ((size_y == size_x) & (F.col("y") < F.col("x"))))
        .filter(
            F.least("rest_x", "rest_y") * (numerator + denominator)
            >= (size_x + size_y) * numerator
        )
        .select("x", "y", "size_x", "size_y")
        .distinct()
    )


def _count_overlaps(candidates: DataFrame, shared_items: DataFrame) -> DataFrame:
    """Count each candidate pair's shared items by looking up the smaller set's items in the larger set."""
    probes = many_to_many_join(
        shared_items.select(F.col("set_id").alias("y"), "item"),
        materialize(candidates),
        "y",
    )
    matches = probes.join(
        shared_items.select(F.col("set_id").alias("x"), "item"),
        ["x", "item"],
        "left_semi",
    )
    return matches.groupBy("x", "y", "size_x", "size_y").agg(
        F.count("*").alias("n_shared")
    )


def _expand_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    owners_x = owners.select(
        F.col("set_id").alias("x"), F.col("owner").alias("owner_x")
    )
    pairs_with_owner_x = many_to_many_join(owners_x, materialize(set_pairs), "x")
    owners_y = owners.select(
        F.col("set_id").alias("y"), F.col("owner").alias("owner_y")
    )
    pairs = many_to_many_join(owners_y, pairs_with_owner_x, "y")
    return pairs.filter(
        (F.col("x") != F.col("y")) | (F.col("owner_x") < F.col("owner_y"))
    ).select(
        F.least("owner_x", "owner_y").alias("owner_a"),
        F.greatest("owner_x", "owner_y").alias("owner_b"),
        "n_shared",
        "jaccard",
    )
