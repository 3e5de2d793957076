"""Lossless CSV and text readers and writers, plus writers for standalone files and ZIP archives.

``mode`` is Spark's save mode. By default, an existing directory is an error; pass ``"overwrite"`` to replace it.
"""

from __future__ import annotations

import logging
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from uncrate.decode.storage import file_exists, publishing
from uncrate.filesystem import hadoop_path, escape_glob, qualify_path
from uncrate.scratch import materialize

logger = logging.getLogger(__name__)

# Spark's defaults trim spaces, treat backslashes and NULs as escapes and rewrite line breaks inside quotes.
_LOSSLESS_CSV = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so limit the file size.
_BYTES_PER_CSV_FILE = 128 << 20


def log_preview(df: DataFrame, n_rows: int) -> list[Row]:
    """Log and return the first ``n_rows`` rows."""
    first_rows = df.take(n_rows)
    logger.info("First %d rows:\n%s", len(first_rows), "\n".join(map(str, first_rows)))
    return first_rows


def write_csv(
    df: DataFrame, folder: str, mode: str = "errorifexists", record_bytes: int = 128
) -> None:
    """Write headerless CSV that preserves arbitrary strings. Empty strings and nulls both read back as null.

    ``record_bytes`` is the average record size, which determines the maximum number of records per file.
    """
    records_per_file = _BYTES_PER_CSV_FILE // record_bytes + 1
    writer = df.write.options(
        **_LOSSLESS_CSV, quoteAll=True, maxRecordsPerFile=records_per_file
    )
    writer.format("csv").mode(mode).save(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    reader = spark.read.options(**_LOSSLESS_CSV, multiLine=True, mode="FAILFAST")
    return reader.format("csv").schema(schema).load(escape_glob(folder))


def write_lines(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the column ``line`` as text files with LF endings."""
    lines.select("line").write.mode(mode).text(folder, lineSep="\n")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files into a ``line`` column. LF is the only line separator, so CR characters are preserved."""
    return spark.read.text(escape_glob(folder), lineSep="\n").toDF("line")


@contextmanager
def _staged_output(
    spark: SparkSession, folder: str, mode: str
) -> Iterator[tuple[str, str]]:
    """Apply the save mode to ``folder``, then yield its URI and the URI of a staging directory deleted on exit."""
    # An empty partitioned write with the _SUCCESS marker disabled creates no files.
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "partitionOverwriteMode": "static",
    }
    spark.range(0).selectExpr("id", "id AS part").write.options(**options).parquet(
        folder, mode, "part"
    )
    filesystem, staging_dir = hadoop_path(
        spark, f"{folder}/_unfinished-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(staging_dir)
    try:
        yield qualify_path(spark, folder), staging_dir.toString()
    finally:
        filesystem.delete(staging_dir, True)


def write_files(
    files: DataFrame, folder: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write each ``(file_name, content)`` row from its executor and return the materialized rows without ``content``.

    Rows with null content or an existing file name are skipped, so names should be derived from the content.
    """
    output_schema = files.drop("content").schema
    with _staged_output(files.sparkSession, folder, mode) as (folder_uri, staging_uri):

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    if content.is_valid and not file_exists(f"{folder_uri}/{name}"):
                        with publishing(f"{folder_uri}/{name}", staging_uri) as stream:
                            stream.write(content.as_buffer())
                yield batch.drop_columns("content")

        return materialize(files.mapInArrow(write_partition, output_schema))


def write_archives(
    members: DataFrame, folder: str, mode: str = "errorifexists", level: int = 1
) -> None:
    """Write ``(zipfile, member, content)`` rows as ZIP archives, deduplicating on ``(zipfile, member)``.

    A ZIP file must be written as a single stream. Spark sorts the rows on disk and a task streams them one at a time,
    so only the central directory stays in memory, regardless of archive size. Identical rows produce identical bytes.
    ``level`` is the DEFLATE compression level; at 0, writing even a very large archive is as fast as copying it.
    """
    with _staged_output(members.sparkSession, folder, mode) as (
        folder_uri,
        staging_uri,
    ):

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
            )
            for name, archive_rows in groupby(rows, itemgetter(0)):
                with publishing(
                    f"{folder_uri}/{name}", staging_uri
                ) as stream, zipfile.ZipFile(stream, "w") as archive:
                    for member, member_rows in groupby(archive_rows, itemgetter(1)):
                        archive.writestr(
                            zipfile.ZipInfo(member),
                            next(member_rows)[2].as_py(),
                            zipfile.ZIP_DEFLATED,
                            level,
                        )
                yield pa.record_batch({"zipfile": [name]})

        partitioned = members.select("zipfile", "member", "content").repartition(
            "zipfile"
        )
        written = partitioned.sortWithinPartitions("zipfile", "member").mapInArrow(
            write_partition, "zipfile string"
        )
        written.write.format("noop").mode("append").save()
