"""Python data sources for use with ``spark.read.format(...)`` and SQL.

They return the same rows as ``read_dicom``, ``read_zip_text`` and ``generate_transactions``. Prefer those functions
for very large archives: a data source cannot run DataFrame code, so each file is read by a single task. One process
lists the directory, unless the ``inventory`` option points to a Parquet table ``(path, length)`` of its files. In that
case each task reads its own split of the inventory, and row IDs follow the inventory order.
A path without a scheme must refer to a directory mounted on every node.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from uncrate.sources.formats.archives import DicomFormat, ZipTextFormat
from uncrate.sources.formats.transactions import TransactionFormat


def register_formats(spark: SparkSession) -> None:
    """Register the ``zipdcm``, ``Zip`` and ``fake`` data sources with a session."""
    for source in (DicomFormat, ZipTextFormat, TransactionFormat):
        spark.dataSource.register(source)
