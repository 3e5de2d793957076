"""Export zipped text as archives arrive in a directory tree."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from uncrate.sources.files import BYTES_PER_BATCH, watch_files
from uncrate.sources.text import scan_blocks, decode_lines, with_label
from uncrate.streaming.target import StreamTarget


def start_text_export(
    spark: SparkSession,
    root: str,
    target: StreamTarget,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Append the labelled lines of each new archive under ``root`` to a text sink; read them with ``read_lines``."""
    lines = with_label(
        decode_lines(
            scan_blocks(watch_files(spark, root, bytes_per_batch=bytes_per_batch))
        )
    )
    return target.append(
        lines.select("line").writeStream.option("lineSep", "\n"), "text"
    )
