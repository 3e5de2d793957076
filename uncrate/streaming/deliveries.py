"""Streaming jobs over incoming archives; see ``uncrate.analysis.deliveries`` for the definition of a delivery.

Each batch's content is read once and extracted immediately, so downstream steps handle only ids, hashes and headers.
State is kept in tables alongside the output, partitioned by batch; replaying a batch overwrites its partition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uncrate.analysis.deliveries import (
    VERSION_ORDER,
    images_of,
    newest_versions,
    scan_deliveries,
)
from uncrate.filesystem import path_status
from uncrate.functions import header
from uncrate.operators.latest import greatest_rows
from uncrate.operators.skew import balanced_join, bloom_filtered_join
from uncrate.scratch import materialize, store
from uncrate.sources.dicom import ScanOptions, select_corrupt_items, filter_valid_images
from uncrate.streaming.target import StreamTarget, read_output, write_batch

_IMAGES_SCHEMA = (
    "delivery_id bigint, entry_no int, path string, meta string, batch_id bigint"
)
_QUARANTINE_SCHEMA = "delivery_id bigint, file_path string, entry_no int, member string, reason string, batch_id bigint"
_RECEIPTS_SCHEMA = "delivery_id bigint, batch_id bigint"
_NEW_PIXEL_HASHES_SCHEMA = (
    "pixel_hash string, delivery_id bigint, path string, batch_id bigint"
)
_MIRROR_HEADERS_SCHEMA = "path string, zipfile string, delivery_id bigint, meta string, hash string, batch_id bigint"
_MIRROR_VERSIONS_SCHEMA = "zipfile string, modification_time timestamp_ntz, delivery_id bigint, batch_id bigint"

# Most duplicates arrive soon after the original. Broadcast recent receipts (up to 8 MB of ids) to skip extracting them.
_RECENT_BATCHES = 16
_RECENT_RECEIPTS = 1_000_000


def start_ingest(
    deliveries: DataFrame, target: StreamTarget, options: ScanOptions = ScanOptions()
) -> StreamingQuery:
    """Deduplicate deliveries, append their headers exactly once, and quarantine corrupt items.

    The stream records one receipt per delivery. Duplicates of recent deliveries are dropped before extraction, and
    all others afterwards. Headers are shuffled only for deliveries that are duplicated within a batch.
    """
    images_path, quarantine_path, receipts_path = (
        f"{target.folder}/{name}" for name in ("images", "quarantine", "receipts")
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        prior_receipts = read_output(
            batch.sparkSession, receipts_path, _RECEIPTS_SCHEMA
        ).filter(F.col("batch_id") < batch_id)
        recent_receipts = prior_receipts.filter(
            F.col("batch_id") >= batch_id - _RECENT_BATCHES
        ).limit(_RECENT_RECEIPTS)
        candidates = batch.join(
            F.broadcast(recent_receipts.select("delivery_id")),
            "delivery_id",
            "left_anti",
        )
        scan = scan_deliveries(candidates, replace(options, strict=False))
        arrival_counts = (
            scan.filter(F.col("entry_no") == 0)
            .groupBy("delivery_id")
            .agg(F.count("*").alias("n_arrivals"))
        )
        arrival_counts = store(
            arrival_counts, lowest=F.min("delivery_id"), highest=F.max("delivery_id")
        )
        is_in_range = F.col("delivery_id").between(
            arrival_counts.metrics["lowest"], arrival_counts.metrics["highest"]
        )
        already_ingested = bloom_filtered_join(
            prior_receipts.filter(is_in_range),
            arrival_counts,
            "delivery_id",
            "left_semi",
        )
        new_deliveries = store(
            arrival_counts.frame.join(already_ingested, "delivery_id", "left_anti")
        )

        new_rows = balanced_join(scan, new_deliveries, "delivery_id")
        is_duplicate = F.col("n_arrivals") > 1
        deduplicated = new_rows.filter(~is_duplicate).union(
            new_rows.filter(is_duplicate).dropDuplicates(["delivery_id", "entry_no"])
        )
        write_batch(
            filter_valid_images(deduplicated).select(
                "delivery_id", "entry_no", "path", "meta"
            ),
            images_path,
            batch_id,
        )
        write_batch(
            select_corrupt_items(deduplicated, "delivery_id"), quarantine_path, batch_id
        )
        write_batch(new_deliveries.frame.select("delivery_id"), receipts_path, batch_id)

    return target.for_each_batch(deliveries.writeStream, ingest_batch)


def read_ingested_images(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the headers that ``start_ingest`` has appended so far."""
    return read_output(spark, f"{target.folder}/images", _IMAGES_SCHEMA).drop(
        "batch_id"
    )


def read_quarantined_items(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the corrupt items that ``start_ingest`` has quarantined so far."""
    return read_output(spark, f"{target.folder}/quarantine", _QUARANTINE_SCHEMA).drop(
        "batch_id"
    )


def snapshot_pixel_hashes(catalog: DataFrame) -> DataFrame:
    """Materialize the distinct pixel hashes of a header table to avoid reparsing its headers in every batch."""
    return materialize(
        header.filter_parsable(catalog)
        .select(header.fingerprint("pixel_hash").alias("pixel_hash"))
        .distinct()
    )


def start_pixel_deduplication(
    deliveries: DataFrame,
    known_hashes: DataFrame,
    target: StreamTarget,
    options: ScanOptions = ScanOptions(),
) -> StreamingQuery:
    """Emit each incoming pixel hash once, unless it is in ``known_hashes`` (see ``snapshot_pixel_hashes``).

    The output table tracks which hashes were emitted, so the query is stateless. Duplicates within a batch are reduced
    map-side before the shuffle, because the hash of a blank image can be a hot key.
    """

    def write_new_hashes(batch: DataFrame, batch_id: int) -> None:
        scan = scan_deliveries(batch, replace(options, strict=False), only_keys=())
        image_hashes = scan.select("pixel_hash", "delivery_id", "path").dropna()
        batch_hashes = store(
            greatest_rows(image_hashes, ["pixel_hash"], ["delivery_id"])
        )
        emitted = read_output(
            batch.sparkSession, target.folder, _NEW_PIXEL_HASHES_SCHEMA
        ).filter(F.col("batch_id") < batch_id)
        # All existing hashes are scanned, but only possible matches are shuffled, regardless of batch size.
        existing_hashes = bloom_filtered_join(
            emitted.select("pixel_hash").union(known_hashes),
            batch_hashes,
            "pixel_hash",
            "left_semi",
        )
        write_batch(
            batch_hashes.frame.join(existing_hashes, "pixel_hash", "left_anti"),
            target.folder,
            batch_id,
        )

    return target.for_each_batch(deliveries.writeStream, write_new_hashes)


def read_new_pixel_hashes(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the hashes that ``start_pixel_deduplication`` has emitted so far, each with one representative image."""
    return read_output(spark, target.folder, _NEW_PIXEL_HASHES_SCHEMA).drop("batch_id")


def start_mirror(
    deliveries: DataFrame, target: StreamTarget, options: ScanOptions = ScanOptions()
) -> StreamingQuery:
    """Maintain a merge-on-read mirror of each archive's latest version; query it with ``read_mirrored_images``.

    Each batch appends its latest versions, including tombstones, and their headers, without reading or rewriting
    earlier batches. The latest version is resolved at read time, so a late-arriving older version cannot overwrite a
    newer one or restore a deleted archive. ``compact_mirror`` reclaims the space used by superseded headers.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        scan = scan_deliveries(batch, replace(options, strict=False))
        batch_versions = store(newest_versions(scan))
        write_batch(
            images_of(scan, batch_versions), f"{target.folder}/headers", batch_id
        )
        write_batch(batch_versions.frame, f"{target.folder}/versions", batch_id)

    return target.for_each_batch(deliveries.writeStream, append_batch)


def _read_mirror_tables(
    spark: SparkSession, target: StreamTarget
) -> tuple[DataFrame, DataFrame]:
    """Return all appended headers and the ``(delivery_id, batch_id)`` of each archive's latest version."""
    versions = read_output(spark, f"{target.folder}/versions", _MIRROR_VERSIONS_SCHEMA)
    latest_keys = greatest_rows(
        versions, ["zipfile"], [*VERSION_ORDER, "batch_id"]
    ).select("delivery_id", "batch_id")
    return (
        read_output(spark, f"{target.folder}/headers", _MIRROR_HEADERS_SCHEMA),
        latest_keys,
    )


def read_mirrored_images(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return ``(path, delivery_id, meta, hash)`` for each image in the latest versions written by ``start_mirror``."""
    headers, latest_keys = _read_mirror_tables(spark, target)
    return balanced_join(headers, latest_keys, latest_keys.columns, "left_semi").select(
        "path", "delivery_id", "meta", "hash"
    )


def compact_mirror(
    spark: SparkSession, target: StreamTarget, min_superseded: float = 0.5
) -> None:
    """Rewrite the batch partitions whose fraction of superseded headers is at least ``min_superseded``.

    Run only while the stream is idle. Partition overwrites are not atomic, so the live headers are staged first.
    If compaction is interrupted, run it again.
    """
    staging = f"{target.folder}/rewrite"
    _finish_compaction(spark, target, staging)
    headers, latest_keys = _read_mirror_tables(spark, target)
    flagged = balanced_join(
        headers,
        latest_keys.withColumn("is_live", F.lit(True)),
        latest_keys.columns,
        "left",
    )
    superseded_ratios = flagged.groupBy("batch_id").agg(
        F.avg(F.col("is_live").isNull().cast("double")).alias("superseded")
    )
    stale_batches = store(
        superseded_ratios.filter(F.col("superseded") >= min_superseded).select(
            "batch_id"
        ),
        ids=F.collect_set("batch_id"),
    )
    live_headers = flagged.filter(
        F.col("is_live") & F.col("batch_id").isin(list(stale_batches.metrics["ids"]))
    ).drop("is_live")
    # Add a placeholder row with a null path for each batch, in case it has no live headers.
    live_headers.unionByName(
        stale_batches.frame, allowMissingColumns=True
    ).write.parquet(staging, "overwrite")
    _finish_compaction(spark, target, staging)


def _finish_compaction(spark: SparkSession, target: StreamTarget, staging: str) -> None:
    if path_status(spark, f"{staging}/_SUCCESS") is None:
        return
    staged = read_output(spark, staging, _MIRROR_HEADERS_SCHEMA)
    headers_path = f"{target.folder}/headers"
    live_headers = staged.dropna(subset="path")
    live_headers.write.option("partitionOverwriteMode", "dynamic").parquet(
        headers_path, "overwrite", "batch_id"
    )
    empty_df = spark.createDataFrame([], _MIRROR_HEADERS_SCHEMA).limit(0)
    for empty_batch_id, _ in (
        staged.groupBy("batch_id")
        .agg(F.count("path").alias("n_rows"))
        .filter("n_rows = 0")
        .collect()
    ):
        write_batch(empty_df.drop("batch_id"), headers_path, empty_batch_id)
    empty_df.write.parquet(staging, "overwrite")
