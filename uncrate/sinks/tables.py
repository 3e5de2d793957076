"""Catalog table utilities. Table names are always bound as parameters, never interpolated into SQL."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREVIOUS = "__uncrate_previous"
_PENDING = "__uncrate_pending"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULT_OPEN_FILES = 8


class Layout(NamedTuple):
    """File format and partitioning. None keeps the current setting; new tables default to unpartitioned Parquet."""

    file_format: str | None = None
    partition_by: Sequence[str] | None = None


def get_table_layout(spark: SparkSession, name: str) -> Layout:
    """Return a table's file format and partition columns from the catalog."""
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    labels = [label for label, *_ in metadata]
    partition_info = (
        labels[labels.index("# Partition Information") + 2 :]
        if "# Partition Information" in labels
        else []
    )
    file_format = {label: value for label, value, _ in metadata}["Provider"].lower()
    return Layout(file_format, tuple(takewhile(bool, partition_info)))


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def companion_table_name(name: str, suffix: str) -> str:
    """Append ``suffix`` to a table name to get the name of a companion table in the same database."""
    return name[:-1] + suffix + "`" if name.endswith("`") else name + suffix


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Enable concurrent file writers so that tasks writing only a few partitions avoid sorting and spilling."""
    return (
        nullcontext()
        if int(spark.conf.get(_OPEN_FILES))
        else _temporary_conf(spark, _OPEN_FILES, str(_DEFAULT_OPEN_FILES))
    )


def _rename_table(spark: SparkSession, old: str, new: str, layout: Layout) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        args={"old": old, "new": new},
    )
    if (
        layout.partition_by
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        # The in-memory catalog moves the table directory on rename but leaves the partition locations stale.
        spark.sql("REPAIR TABLE IDENTIFIER(:new) SYNC PARTITIONS", args={"new": new})


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def _recover_interrupted_replace(spark: SparkSession, name: str) -> None:
    """Roll back a ``replace_table`` interrupted between its renames, or complete a pending ``replace_partitions``."""
    backup_table = companion_table_name(name, _PREVIOUS)
    if spark.catalog.tableExists(name):
        if spark.catalog.tableExists(companion_table_name(name, _PENDING)):
            _apply_pending(spark, name)
    elif spark.catalog.tableExists(backup_table):
        _rename_table(spark, backup_table, name, get_table_layout(spark, backup_table))


def table_exists(spark: SparkSession, name: str) -> bool:
    _recover_interrupted_replace(spark, name)
    return spark.catalog.tableExists(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Return all rows of a table or view."""
    _recover_interrupted_replace(spark, name)
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name})
    return dict(properties.collect()).get(key)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    statement = "ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES (:key = :value)"
    spark.sql(statement, args={"name": name, "key": key, "value": value})


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists."""
    _recover_interrupted_replace(spark, name)
    _drop_if_exists(spark, name)


def merge_schemas(rows: DataFrame, old: StructType) -> DataFrame:
    """Align ``rows`` to the column order and types of ``old``. Missing columns are null and new columns come last."""
    merged_df = (
        rows.sparkSession.createDataFrame([], old)
        .limit(0)
        .unionByName(rows, allowMissingColumns=True)
    )
    return merged_df.to(StructType([*old.toNullable(), *merged_df.schema[len(old) :]]))


def add_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add any missing columns from ``schema`` without rewriting data files. They are null for existing rows."""
    existing_columns = {column.lower() for column in read_table(spark, name).columns}
    if new_fields := [
        field
        for field in schema.toNullable()
        if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(new_fields).toDDL()})",
            args={"name": name},
        )


def replace_table(
    rows: DataFrame, name: str, *, merge_schema: bool = False, layout: Layout = Layout()
) -> DataFrame:
    """Create or replace a managed table with ``rows`` and return the table.

    The data is written to a staging table and swapped in by renaming. The existing table is untouched until the
    write completes, so a failed job loses no data and ``rows`` may be derived from the table being replaced.
    With ``merge_schema``, existing columns missing from ``rows`` are retained. Unless overridden by ``layout``, the
    table keeps its file format and stays partitioned by the partition columns that are still present.
    """
    spark = rows.sparkSession
    exists = table_exists(spark, name)
    if exists and merge_schema:
        rows = merge_schemas(rows, read_table(spark, name).schema)
    old_layout = get_table_layout(spark, name) if exists else Layout("parquet", ())
    retained_keys = [
        column
        for column in old_layout.partition_by
        if column.lower() in map(str.lower, rows.columns)
    ]
    partition_by = retained_keys if layout.partition_by is None else layout.partition_by
    new_layout = Layout(layout.file_format or old_layout.file_format, partition_by)
    staging_table = companion_table_name(name, f"__uncrate_{uuid.uuid4().hex[:12]}")
    backup_table = companion_table_name(name, _PREVIOUS)
    if new_layout.partition_by:
        # Rebalance to avoid one small file per task in every partition. Spark splits oversized partitions again.
        rows = rows.hint("rebalance", *map(_quote_identifier, new_layout.partition_by))
    with _unsorted_writes(spark):
        rows.write.saveAsTable(
            staging_table,
            new_layout.file_format,
            partitionBy=list(new_layout.partition_by) or None,
        )
    if exists:
        _drop_if_exists(spark, backup_table)
        _rename_table(spark, name, backup_table, old_layout)
    _rename_table(spark, staging_table, name, new_layout)
    if exists:
        _drop_if_exists(spark, backup_table)
    return read_table(spark, name)


def _partition_values(columns: Sequence[str]) -> Column:
    """Return a row's partition values as strings. Spark writes empty strings to the null partition."""
    return F.array(
        *(
            F.nullif(F.col(_quote_identifier(column)).cast("string"), F.lit(""))
            for column in columns
        )
    )


def partition_key(columns: Sequence[str]) -> Column:
    """Return a string key identifying a row's partition. Filters on this key alone allow partition pruning."""
    return F.to_json(_partition_values(columns))


def replace_partitions(rows: DataFrame, name: str, partitions: DataFrame) -> None:
    """Overwrite only the partitions present in ``rows``, and drop those listed in ``partitions`` that get no rows.

    The full change set is first staged in a separate table. If applying it is interrupted, it is reapplied the next
    time the table is accessed through this module.
    """
    changes_df = rows.withColumn("_is_row", F.lit(True)).unionByName(
        partitions, allowMissingColumns=True
    )
    replace_table(changes_df, companion_table_name(name, _PENDING))
    _apply_pending(rows.sparkSession, name)


def _apply_pending(spark: SparkSession, name: str) -> None:
    changes_df = spark.table(companion_table_name(name, _PENDING))
    partition_columns = get_table_layout(spark, name).partition_by
    partition_values = _partition_values(partition_columns)
    observation = Observation()
    rows = changes_df.filter("_is_row").observe(
        observation, F.collect_set(partition_values).alias("partitions")
    )
    with _temporary_conf(spark, _OVERWRITE_MODE, "dynamic"), _unsorted_writes(spark):
        rows.select(
            *map(_quote_identifier, spark.table(name).columns)
        ).write.insertInto(name, overwrite=True)
    # Parquet null-count statistics let this scan skip the files that contain only data rows.
    target_partitions = {
        tuple(values)
        for (values,) in changes_df.filter(F.col("_is_row").isNull())
        .select(partition_values)
        .collect()
    }
    partitions_to_drop = target_partitions - set(
        map(tuple, observation.get["partitions"])
    )
    partition_spec = ", ".join(
        f"{_quote_identifier(key)} = :value{i}"
        for i, key in enumerate(partition_columns)
    )
    for values in partitions_to_drop:
        sql_args = {"name": name} | {
            f"value{i}": value for i, value in enumerate(values)
        }
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({partition_spec})",
            args=sql_args,
        )
    _drop_if_exists(spark, companion_table_name(name, _PENDING))
