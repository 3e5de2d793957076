"""SparkSession settings tuned for archive scans and header tables, and a helper for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Headers compress about 20x, so even a small Parquet split justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    # A row may hold a whole archive; the default of 4,096 rows per batch can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The streaming queries accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession and apply each recommended setting that is not already set.

    The settings only affect performance and memory usage: job results are the same in any session.
    """
    # Capturing the call site of each column expression takes longer than building the expression.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    builder = builder.appName("uncrate").config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small Spark jobs do not leave cores idle, and return their results.

    Each step inherits the caller's job group and scratch scope. Exceptions propagate only after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
