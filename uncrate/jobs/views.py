"""Expose directory trees and synthetic transactions as SQL views over the registered formats."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from uncrate.sources.formats import register_formats
from uncrate.sources.formats.archives import serialize_tag_dictionary

# Maps each source to its view name and key column.
VIEWS = {
    "dicom": ("dicom_headers", "path"),
    "text": ("zipped_lines", "line"),
    "transactions": ("synthetic_transactions", "transaction_id"),
}

_DESCRIBE_VIEW = """
SELECT :source AS source,
       :column_names AS column_names,
       count(*) AS n_rows,
       count(DISTINCT IDENTIFIER(:key)) AS n_distinct
FROM IDENTIFIER(:view)
"""


def create_views(
    spark: SparkSession,
    image_root: str,
    text_root: str,
    n_transactions: int,
    dictionary: Mapping[str, str] | None = None,
) -> None:
    """Register the formats and create the temporary views named in ``VIEWS``. Corrupt input is skipped."""
    register_formats(spark)
    n_partitions = spark.sparkContext.defaultParallelism
    tag_options = (
        {}
        if dictionary is None
        else {"tagDictionary": serialize_tag_dictionary(dictionary)}
    )
    archive_options = {"numPartitions": n_partitions, "mode": "DROPMALFORMED"}
    source_dfs = {
        "dicom": spark.read.format("zipdcm").load(
            image_root, basePath=image_root, **archive_options, **tag_options
        ),
        "text": spark.read.format("Zip").load(
            text_root, basePath=text_root, **archive_options
        ),
        "transactions": spark.read.format("fake").load(
            length=n_transactions, partitions=n_partitions
        ),
    }
    for source, (view, _) in VIEWS.items():
        source_dfs[source].createOrReplaceTempView(view)


def describe_views(spark: SparkSession) -> DataFrame:
    """Return one row per source with its view's column names, row count and distinct key count."""
    summaries = (
        spark.sql(
            _DESCRIBE_VIEW,
            args={
                "source": source,
                "column_names": ",".join(spark.table(view).columns),
                "key": key,
                "view": view,
            },
        )
        for source, (view, key) in VIEWS.items()
    )
    return reduce(DataFrame.union, summaries)
