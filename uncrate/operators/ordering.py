"""Distributed ``row_number`` and ``lag`` that avoid sending a whole table or group to one task.

A window function needs all rows of its partition in one task. Here the rows are range-partitioned into sorted
runs instead, so a large group can span several runs. The state carried between runs is a table with
one row per run, and there are no more runs than shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncrate.operators.skew import balanced_join
from uncrate.scratch import MaterializedTable, store


def _sorted_runs(df: DataFrame, order_by: Sequence[Column | str]) -> MaterializedTable:
    """Sort ``df`` and add ``_run``, the partition ID, and ``_row``, a row ID that is consecutive within a run.

    The result is materialized because range boundaries are sampled and would differ if it were recomputed.
    Using the input partition ID as the last sort key distributes even rows that tie on every other key.
    """
    runs = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_run"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    return store(
        runs,
        several_runs=F.min("_run") < F.max("_run"),
        last_run=F.max("_run"),
        first_row=F.min("_row"),
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``; tied rows get consecutive numbers."""
    runs = _sorted_runs(df, order_by)
    if not runs.metrics["several_runs"]:
        return runs.frame.select(
            *df.columns,
            (F.col("_row") - (runs.metrics["first_row"] or 0) + 1).alias(output_col),
        )
    run_sizes = runs.frame.groupBy("_run").agg(
        F.count("*").alias("n_rows"), F.max("_row").alias("last_row")
    )
    offsets = run_sizes.select(
        "_run",
        (F.sum("n_rows").over(Window.orderBy("_run")) - F.col("last_row")).alias(
            "_shift"
        ),
    )
    joined = runs.frame.join(F.broadcast(offsets), "_run")
    return joined.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, ordered by ``order_by``.

    If ``previous`` lists columns, also add a ``previous`` struct with their values from the group's preceding row,
    or null for its first row. Null group keys are treated like any other value.
    """
    runs = _sorted_runs(df, [*group_cols, *order_by])
    keyed_rows = runs.frame.withColumns(
        {"_group": F.struct(*group_cols), "_values": F.struct(*(previous or ["_run"]))}
    )
    run_window = Window.partitionBy("_run", *group_cols).orderBy("_row")
    numbered = keyed_rows.repartitionById(
        (runs.metrics["last_run"] or 0) + 1, "_run"
    ).withColumns(
        {
            "position": F.row_number().over(run_window).cast("bigint"),
            "previous": F.lag("_values").over(run_window),
        }
    )
    if runs.metrics["several_runs"]:
        numbered = balanced_join(
            numbered, _get_run_carryover(keyed_rows), ["_run", "_group"], "left"
        ).withColumns(
            {
                "position": F.col("position") + F.coalesce("_earlier_rows", F.lit(0)),
                "previous": F.coalesce("previous", "_last_values"),
            }
        )
    return numbered.select(*df.columns, "position", *(["previous"] if previous else []))


def _get_run_carryover(keyed_rows: DataFrame) -> DataFrame:
    """For each run, return the previous run's last group, with that group's cumulative row count and last values."""
    last_rows = keyed_rows.groupBy("_run").agg(
        F.max_by(F.struct("_group", "_values"), "_row").alias("last")
    )
    run_ends = last_rows.select(
        "_run", "last._group", F.col("last._values").alias("_last_values")
    )
    last_groups = F.broadcast(run_ends.select("_run", "_group"))
    last_group_sizes = (
        keyed_rows.join(last_groups, ["_run", "_group"], "left_semi")
        .groupBy("_run")
        .count()
    )
    carryover = last_group_sizes.join(run_ends, "_run").select(
        F.lead("_run").over(Window.orderBy("_run")).alias("_next_run"),
        "_group",
        F.sum("count")
        .over(Window.partitionBy("_group").orderBy("_run"))
        .alias("_earlier_rows"),
        "_last_values",
    )
    return carryover.withColumnRenamed("_next_run", "_run")
