"""Test that scratch data is cleaned up after use, including data written by concurrent steps."""

import threading

import pytest

from uncrate.filesystem import path_status
from uncrate.jobs import ingest
from uncrate.plans.data import image_files
from uncrate.scratch import materialize, run_stages
from uncrate.session import run_concurrently


def is_on_disk(frame) -> bool:
    return path_status(frame.sparkSession, frame.inputFiles()[0]) is not None


def test_run_stages_retains_only_input_and_final_result(spark):
    barrier = threading.Barrier(2, timeout=30)
    tracked_dfs = []

    def run_step():
        barrier.wait()
        return materialize(spark.range(3))

    def run_stage(df):
        first_df, second_df = run_concurrently(spark, run_step, run_step)
        tracked_dfs.extend([df, first_df, second_df])
        return df.union(first_df).union(second_df)

    assert run_stages(materialize(spark.range(1)), run_stage, run_stage).count() == 13
    assert list(map(is_on_disk, tracked_dfs)) == [True] + [False] * 5


def test_run_concurrently_preserves_order_and_propagates_scheduler_pool_and_errors(
    spark,
):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty(pool_key), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty(pool_key, None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_ingest_cleans_up_materialized_scan(
    spark, data_dir, table, quarantine, monkeypatch
):
    scans = []
    monkeypatch.setattr(
        ingest,
        "materialize",
        lambda frame: scans.append(materialize(frame)) or scans[-1],
    )
    errors_df = ingest.ingest_with_quarantine(
        image_files(spark, data_dir), table, quarantine
    )
    assert errors_df.count() and spark.table(table).count()
    assert [is_on_disk(scan) for scan in scans] == [False]
