"""Scans of zipped text files stored as rows of ``text_archives``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from uncrate.jobs.ingest import ingest_logs
from uncrate.plans.data import text_files
from uncrate.scratch import scratch_path, scratch_table
from uncrate.sinks.folders import read_lines, write_lines
from uncrate.sources import text


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.scan_blocks(text_files(spark, data_dir))


def zip_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid line with its archive, member and line number."""
    return text.decode_lines(_blocks(spark, data_dir))


def zip_line_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every valid line as a single string prefixed with its archive and member."""
    return text.with_label(zip_text_scan(spark, data_dir)).select("line")


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the formatted lines to text files and read them back."""
    output_dir = scratch_path(spark, "lines")
    write_lines(zip_line_format(spark, data_dir), output_dir, mode="overwrite")
    return read_lines(spark, output_dir)


def zip_text_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("timeout", "failed")
) -> DataFrame:
    """Search for ``words`` and return each matching line with its context lines."""
    return text.search_lines(_blocks(spark, data_dir), words)


def zip_logs_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the events from all zipped transfer logs and return the resulting table."""
    return ingest_logs(
        text_files(spark, data_dir),
        scratch_table(spark, "events"),
        scratch_table(spark, "quarantine"),
    )
