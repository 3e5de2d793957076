"""Monitor loads through the header rows they write, using ``ingested_at`` as the event time.

Both streams keep running totals per key and time window in Spark's state store, and write only the totals that a batch
updated. The aggregates are order-independent, so late rows are always counted in the correct window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uncrate.functions import header
from uncrate.functions.paths import get_archive_path
from uncrate.operators.latest import greatest_rows
from uncrate.streaming.target import StreamTarget, read_output, write_batch

SESSION_GAP = dt.timedelta(minutes=15)

_HOURLY_RATES_SCHEMA = "collection string, hour_start timestamp_ntz, n_rows bigint, n_unparsable bigint, last_ingested timestamp_ntz"
_SLOTS_SCHEMA = "zipfile string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, n_rows bigint"


def _slot_start(duration: dt.timedelta) -> Column:
    return F.window("ingested_at", f"{int(duration.total_seconds())} seconds")["start"]


def _write_changes(totals: DataFrame, target: StreamTarget) -> StreamingQuery:
    writer = totals.writeStream.outputMode("update")
    return target.for_each_batch(
        writer, lambda batch, batch_id: write_batch(batch, target.folder, batch_id)
    )


def _read_latest_totals(
    spark: SparkSession, target: StreamTarget, schema: str, keys: list[str]
) -> DataFrame:
    changes = read_output(spark, target.folder, f"{schema}, batch_id bigint")
    return greatest_rows(changes, keys, ["batch_id"]).drop("batch_id")


def start_hourly_rates(header_rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Count ingested rows and unparsable headers per collection and UTC hour."""
    hour_start = _slot_start(dt.timedelta(hours=1)).alias("hour_start")
    totals = (
        header.with_header(header_rows)
        .groupBy("collection", hour_start)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~header.is_parsable()).alias("n_unparsable"),
            F.max("ingested_at").alias("last_ingested"),
        )
    )
    return _write_changes(totals, target)


def read_hourly_rates(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the latest counts written by ``start_hourly_rates``."""
    return _read_latest_totals(
        spark, target, _HOURLY_RATES_SCHEMA, ["collection", "hour_start"]
    )


def start_load_sessions(header_rows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Track each archive's ingestion times in tumbling windows (slots) of length ``SESSION_GAP``.

    Spark's session windows would require a watermark and shuffle all rows of a huge archive to one task. Rows in a slot
    always share a session, so its min time, max time and count are sufficient, and support partial aggregation.
    """
    slots = header_rows.groupBy(
        get_archive_path(F.col("path")).alias("zipfile"),
        _slot_start(SESSION_GAP).alias("slot"),
    ).agg(
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.count("*").alias("n_rows"),
    )
    return _write_changes(slots, target)


def read_load_sessions(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return each archive's sessions, including open ones. An archive of any size has at most 96 slots per day."""
    slots = _read_latest_totals(spark, target, _SLOTS_SCHEMA, ["zipfile", "slot"])
    archive_window = Window.partitionBy("zipfile").orderBy("slot")
    flagged = slots.withColumn(
        "follows_gap",
        F.col("first_at") - F.lag("last_at").over(archive_window) > F.lit(SESSION_GAP),
    )
    sessionized = flagged.withColumn(
        "session_no", F.count_if("follows_gap").over(archive_window)
    )
    return (
        sessionized.groupBy("zipfile", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session_no")
    )
