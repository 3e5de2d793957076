"""A replayable stream of synthetic card transactions. Each row is determined by its offset, which is its row number."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uncrate.sources.synthetic import (
    DEFAULT_SEED,
    TRANSACTION_SCHEMA,
    check_length,
    build_transactions,
)
from uncrate.streaming.target import StreamTarget, read_output


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for a feed of ``length`` transactions, identical to those from ``generate_transactions``.

    ``rows_per_batch`` may change between restarts; the other fields must stay the same for a given checkpoint.
    """

    length: int
    rows_per_batch: int
    end_date: dt.date
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        check_length(self.length)
        if self.rows_per_batch < 1:
            raise ValueError(f"A batch needs at least 1 row, not {self.rows_per_batch}")


def start_feed(
    spark: SparkSession, config: FeedConfig, target: StreamTarget
) -> StreamingQuery:
    """Append one batch per trigger interval, or only the next batch if the target has no interval.

    Batches beyond the feed's length are empty.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", config.rows_per_batch)
        .load()
    )
    row_ids = rate_stream.select(F.col("value").alias("id")).filter(
        F.col("id") < config.length
    )
    return target.append(
        build_transactions(row_ids, config.seed, config.end_date).writeStream
    )


def finish_feed(
    spark: SparkSession, config: FeedConfig, target: StreamTarget
) -> DataFrame:
    """Append all remaining batches, ignoring the trigger interval, and return the output table."""
    available_now_target = StreamTarget(target.folder, target.checkpoint)
    n_emitted = 0
    while n_emitted < config.length:
        query = start_feed(spark, config, available_now_target)
        query.awaitTermination()
        n_emitted = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][
            "offset"
        ]
    return read_output(spark, target.folder, TRANSACTION_SCHEMA)
