"""Helpers for controlling expression evaluation and working with array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, which Catalyst does not inline into filters as it does a projection."""
    return df.withColumn(name, F.explode(F.array(value)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty integer array in O(n log n), doubling the offset at each step."""
    steps = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))

    def add_shifted(totals: Column, step: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total
            + F.zeroifnull(F.get(totals, i - (2**step).cast("int"))),
        )

    return F.aggregate(steps, numbers.cast("array<bigint>"), add_shifted)


def map_runs(
    items: Column,
    is_start: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Split an array before each index where ``is_start`` is true, and map each run to ``func(start_index, run)``."""

    def transform_runs(starts: Column) -> Column:
        def apply_to_run(start: Column, run_no: Column) -> Column:
            return func(
                start,
                F.slice(
                    items,
                    start + 1,
                    F.coalesce(F.get(starts, run_no + 1), F.size(items)) - start,
                ),
            )

        return F.transform(starts, apply_to_run)

    start_indices = F.transform(
        items, lambda _, index: F.when((index == 0) | is_start(index), index)
    )
    return let(F.array_compact(start_indices), transform_runs)
