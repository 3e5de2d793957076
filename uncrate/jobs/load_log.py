"""The load log: a companion to each header table that tracks which version of each archive has been processed.

Corrupt archives and archives without images are also logged, so they are not reprocessed until they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uncrate.operators.latest import greatest_rows
from uncrate.sinks.tables import companion_table_name, read_table, table_exists
from uncrate.sources.files import utc_now

_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, logged_at timestamp_ntz"


def get_log_table_name(table: str) -> str:
    return companion_table_name(table, "_loads")


def record_loaded_files(files: DataFrame, table: str, *, afresh: bool = False) -> None:
    """Append ``files`` to the load log of ``table``. Set ``afresh`` to overwrite the log after a full load.

    The write does not need to be atomic: a lost entry only causes its archive to be reloaded.
    """
    entries = files.select(
        "path", "modification_time", "length", utc_now().alias("logged_at")
    )
    entries.write.saveAsTable(
        get_log_table_name(table), "parquet", "overwrite" if afresh else "append"
    )


def get_logged_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest ``(path, modification_time, length, logged_at)`` log entry for each archive."""
    if not table_exists(spark, get_log_table_name(table)):
        return spark.createDataFrame([], _SCHEMA).limit(0)
    return greatest_rows(
        read_table(spark, get_log_table_name(table)), ["path"], ["logged_at"]
    )
