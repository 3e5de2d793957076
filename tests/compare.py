"""Compare results as multisets of rows."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.brute_force.catalog import parse_header


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order.

    Where an expected column holds dicts, the actual column must hold strict JSON with the same content.
    """
    expected = list(expected)
    json_columns = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, dict)
    }
    actual_counts = Counter(
        _normalize_value(
            [
                parse_header(value) if index in json_columns else value
                for index, value in enumerate(row)
            ]
        )
        for row in actual_df.collect()
    )
    expected_counts = Counter(map(_normalize_value, expected))
    extra, missing = (
        sorted(map(repr, rows.elements()))
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra or missing:
        diff_lines = [f"+ {row[:400]}" for row in extra[:5]] + [
            f"- {row[:400]}" for row in missing[:5]
        ]
        raise AssertionError(
            "\n".join(
                [f"{len(extra)} surplus and {len(missing)} missing rows", *diff_lines]
            )
        )


def assert_unique_rowids(df: DataFrame) -> None:
    rowids = [row.rowid for row in df.select("rowid").collect()]
    assert len(set(rowids)) == len(rowids)
    assert all(rowid >= 1 for rowid in rowids)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def shuffle_write_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written, from the plan metrics of an already collected ``df``."""
    n_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            n_bytes += node.metrics().apply("shuffleBytesWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return n_bytes
