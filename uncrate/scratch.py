"""Intermediate tables persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from uncrate.filesystem import hadoop_path, escape_glob

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="uncrate-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if cache_key not in _run_folders:
        filesystem, run_dir = hadoop_path(
            spark, f"{cache_key[1]}/uncrate-{uuid.uuid4().hex}"
        )
        filesystem.mkdirs(run_dir)
        filesystem.deleteOnExit(run_dir)
        _run_folders[cache_key] = run_dir.toString()
    return _run_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the active scratch scope or the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this module allocated with ``scratch_path``."""
    filesystem, scratch_dir = hadoop_path(spark, path)
    filesystem.delete(scratch_dir, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit, so that it does not accumulate in long-running applications."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_path(spark, scope_dir)


def scratch_table(spark: SparkSession, prefix: str) -> str:
    """Return a unique table name in a database located in this application's scratch directory."""
    run_dir = _get_run_folder(spark)
    database = "uncrate_scratch_" + run_dir.rpartition("-")[2]
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={"database": database, "location": f"{run_dir}/tables"},
    )
    return f"{database}.{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the scratch directory created by ``store``. The table must not be read afterwards."""
        _delete_scratch_path(self.frame.sparkSession, self._folder)


def _estimate_memory_bytes(column: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: 8 bytes, plus the content size for variable-length types."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_memory_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_memory_bytes(F.to_json(column), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)).cast("bigint") + 8
    return F.lit(8)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which avoids recomputation and truncates its lineage."""
    return _write_and_read(df, scratch_path(df.sparkSession, "table"))


def run_stages(df: DataFrame, *stages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply each stage to the materialized output of the previous one. Only the final output remains on disk.

    A stage's intermediate tables are deleted when it completes, and its output when the next stage completes.
    """
    spark, previous_path = df.sparkSession, None
    for stage in stages:
        path = scratch_path(spark, "table")
        with scratch_scope(spark):
            df = _write_and_read(stage(df), path)
        if previous_path:
            _delete_scratch_path(spark, previous_path)
        previous_path = path
    return df


def store(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``df``, collecting its row count, estimated size and any additional ``metrics`` in the same pass."""
    row_bytes = sum(
        (_estimate_memory_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(8),
    )
    aggregates = {"n_rows": F.count(F.lit(1)), "n_bytes": F.sum(row_bytes), **metrics}
    observation = Observation()
    path = scratch_path(df.sparkSession, "table")
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized = _write_and_read(observed, path)
    stats = observation.get
    return MaterializedTable(
        materialized,
        stats["n_rows"],
        stats["n_bytes"] or 0,
        {name: stats[name] for name in metrics},
        path,
    )
