"""Source, sink and trigger helpers for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from uncrate.filesystem import escape_glob, path_status
from uncrate.scratch import scratch_scope
from uncrate.sources.files import ANY_FILE_AGE, BYTES_PER_BATCH


@dataclass(frozen=True)
class StreamTarget:
    """An output folder and its checkpoint location. Both must be on storage accessible to every executor.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it processes the available
    data and stops.
    """

    folder: str
    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )

    def append(
        self, writer: DataStreamWriter, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append to the folder using Spark's file sink, whose metadata log provides exactly-once semantics."""
        return self.start(writer.format(file_format).option("path", self.folder))

    def for_each_batch(
        self, writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on every micro-batch. It must be idempotent, as a restart can replay a batch."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                process_batch(batch, batch_id)

        return self.start(writer.foreachBatch(process_with_cleanup))


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=ANY_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.parquet(escape_glob(folder))


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Overwrite the ``batch_id`` partition with ``rows``, so that replaying a batch is idempotent."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if no batch has run yet."""
    if path_status(spark, folder) is None:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(escape_glob(folder))
