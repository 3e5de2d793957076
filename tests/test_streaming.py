"""Test streams with out-of-order input batches, a restart per batch, and one batch replayed after a simulated crash."""

import datetime as dt
import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.brute_force import archives as expected
from tests.brute_force import catalog as expected_catalog
from tests.brute_force import table
from tests.brute_force import text as expected_text
from tests.builders import BASE_TIMESTAMP, make_series_archive, write_tree
from tests.compare import assert_same_rows
from uncrate.functions.header import with_fingerprints
from uncrate.plans.data import SCHEMAS, catalog, tolerant_scan
from uncrate.sinks.folders import read_lines
from uncrate.sources.synthetic import generate_transactions
from uncrate.streaming import deliveries, loads
from uncrate.streaming.target import StreamTarget, watch_table
from uncrate.streaming.text import start_text_export
from uncrate.streaming.transactions import FeedConfig, finish_feed, start_feed


@pytest.fixture
def target(tmp_path):
    return StreamTarget(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


def run_and_replay_batch(start_query, target: StreamTarget) -> None:
    """Run the next batch, then replay it as if the stream had crashed before committing it to the checkpoint."""
    previous_checkpoint = shutil.copytree(
        target.checkpoint, f"{target.checkpoint}-earlier"
    )
    start_query(target).awaitTermination()
    start_query(replace(target, checkpoint=previous_checkpoint)).awaitTermination()


@pytest.fixture
def replay(spark, data_dir, tmp_path, target):
    def run(table_name: str, start_query) -> None:
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        input_dir = write_tree(tmp_path / "inbox", {})
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        for batch_index in range(3):
            pq.write_table(
                rows.take(shuffled_indices[batch_index::3]),
                f"{input_dir}/{batch_index}.parquet",
            )
            stream = watch_table(spark, input_dir, SCHEMAS[table_name])
            if batch_index == 1:
                run_and_replay_batch(
                    lambda sink, stream=stream: start_query(stream, sink), target
                )
            else:
                start_query(stream, target).awaitTermination()

    return run


def test_each_delivery_is_ingested_once(spark, data_dir, replay, target):
    replay(
        "archive_deliveries",
        lambda df, sink: deliveries.start_ingest(
            df, sink, tolerant_scan(spark, data_dir)
        ),
    )
    scanned_items = [
        item
        for row in expected.deliveries(data_dir)
        if row.content is not None
        for item in expected.scan(data_dir, row)
    ]
    assert_same_rows(
        with_fingerprints(deliveries.read_ingested_images(spark, target)),
        [
            (item.file.delivery_id, item.entry_no, *expected.fingerprinted(item))
            for item in scanned_items
            if not item.damage
        ],
    )
    assert_same_rows(
        deliveries.read_quarantined_items(spark, target),
        [
            (
                item.file.delivery_id,
                item.file.path,
                item.entry_no,
                item.member,
                item.damage,
            )
            for item in scanned_items
            if item.damage
        ],
    )
    assert spark.read.parquet(f"{target.folder}/receipts").count() == len(
        expected.deliveries(data_dir)
    )


@pytest.mark.parametrize(
    "n_recent_batches, n_unpacked", [(1, [2, 1, 1]), (16, [2, 1, 0])]
)
def test_recent_duplicates_are_not_scanned_and_older_duplicates_are_not_appended(
    spark, tmp_path, target, monkeypatch, n_recent_batches, n_unpacked
):
    counts = []
    scan_deliveries = deliveries.scan_deliveries

    def scan_and_count(batch, options):
        scan_df = scan_deliveries(batch, options)
        counts.append(scan_df.count())
        return scan_df

    monkeypatch.setattr(deliveries, "scan_deliveries", scan_and_count)
    monkeypatch.setattr(deliveries, "_RECENT_BATCHES", n_recent_batches)
    input_dir = str(tmp_path / "inbox")
    schema = SCHEMAS["archive_deliveries"]
    for ids in ([1, 2], [2, 3], [1]):
        # The content is deliberately corrupt so that each delivery yields exactly one row.
        rows = [
            (
                delivery_id,
                f"{delivery_id}.zip",
                BASE_TIMESTAMP,
                BASE_TIMESTAMP,
                b"no archive",
            )
            for delivery_id in ids
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            input_dir, "append"
        )
        deliveries.start_ingest(
            watch_table(spark, input_dir, schema), target
        ).awaitTermination()
    assert counts == n_unpacked
    assert_same_rows(
        deliveries.read_quarantined_items(spark, target).select("delivery_id"),
        [(1,), (2,), (3,)],
    )


def test_mirror_contains_latest_versions(spark, data_dir, replay, target):
    replay(
        "archive_deliveries",
        lambda df, sink: deliveries.start_mirror(
            df, sink, tolerant_scan(spark, data_dir)
        ),
    )
    assert_same_rows(
        deliveries.read_mirrored_images(spark, target),
        [
            (path, image.file.delivery_id, expected.drop_header_keys(image), image.hash)
            for path, image in expected.latest_images(data_dir).items()
        ],
    )


def test_mirror_updates_are_append_only_and_compaction_recovers_from_crash(
    spark, tmp_path, target, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    headers_dir = f"{target.folder}/headers"
    write_batch = deliveries.write_batch

    def apply_deliveries(*versions):
        rows = [
            (
                delivery_id,
                path,
                BASE_TIMESTAMP + dt.timedelta(days=day),
                BASE_TIMESTAMP,
                content,
            )
            for delivery_id, path, day, content in versions
        ]
        spark.createDataFrame(rows, SCHEMAS["archive_deliveries"]).coalesce(
            1
        ).write.parquet(input_dir, "append")
        deliveries.start_mirror(
            watch_table(spark, input_dir, SCHEMAS["archive_deliveries"]), target
        ).awaitTermination()
        return sorted(
            row.path for row in deliveries.read_mirrored_images(spark, target).collect()
        )

    def truncate_partition_and_fail(df, folder, batch_id):
        write_batch(df.limit(0), folder, 0)
        raise OSError("made-up stop")

    apply_deliveries(
        (1, "a.zip", 1, make_series_archive(1, 1)),
        (2, "b.zip", 1, make_series_archive(2, 1)),
    )
    initial_files = set(spark.read.parquet(headers_dir).inputFiles())
    apply_deliveries((3, "a.zip", 3, None))
    assert apply_deliveries((4, "a.zip", 2, make_series_archive(4, 1))) == [
        "b.zip::2.dcm"
    ]
    assert initial_files < set(spark.read.parquet(headers_dir).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(deliveries, "write_batch", truncate_partition_and_fail)
        deliveries.compact_mirror(spark, target)
    deliveries.compact_mirror(spark, target)
    assert [row.path for row in spark.read.parquet(headers_dir).collect()] == [
        "b.zip::2.dcm"
    ]
    assert apply_deliveries((5, "b.zip", 2, None)) == []


def test_each_new_pixel_hash_is_reported_once(spark, data_dir, replay, target):
    known_hashes = deliveries.snapshot_pixel_hashes(catalog(spark, data_dir))
    replay(
        "archive_deliveries",
        lambda df, sink: deliveries.start_pixel_deduplication(df, known_hashes, sink),
    )
    images = [
        image
        for row in expected.deliveries(data_dir)
        for image in expected.valid_images(data_dir, row)
    ]
    new_hashes = {image.pixel_hash for image in images} - {
        None,
        *(row.pixel_hash for row in expected_catalog.all_rows(data_dir)),
    }
    reported = deliveries.read_new_pixel_hashes(spark, target).collect()
    assert sorted(row.pixel_hash for row in reported) == sorted(new_hashes)
    assert set(map(tuple, reported)) <= {
        (image.pixel_hash, image.file.delivery_id, image.path) for image in images
    }


def test_hourly_rates_include_late_rows(spark, data_dir, replay, target):
    assert loads.read_hourly_rates(spark, target).isEmpty()
    replay("image_catalog", loads.start_hourly_rates)
    assert_same_rows(
        loads.read_hourly_rates(spark, target), expected_catalog.hourly_rates(data_dir)
    )


def test_late_rows_merge_sessions(spark, data_dir, replay, target):
    replay("image_catalog", loads.start_load_sessions)
    assert_same_rows(
        loads.read_load_sessions(spark, target),
        expected_catalog.load_sessions(data_dir),
    )


def test_text_export_processes_archives_regardless_of_modification_time(
    spark, data_dir, tmp_path, target
):
    files = [(file.path, file.content) for file in table(data_dir, "text_archives")]
    root = write_tree(tmp_path / "in [box]", dict(files[::2]))
    start_text_export(
        spark,
        root,
        target,
        bytes_per_batch=sum(len(content) for _, content in files) // 3,
    ).awaitTermination()
    write_tree(
        tmp_path / "in [box]", dict(files[1::2]), modified=dt.datetime(1990, 1, 1)
    )
    run_and_replay_batch(lambda sink: start_text_export(spark, root, sink), target)
    assert_same_rows(
        read_lines(spark, target.folder), expected_text.sink_text(data_dir)
    )


def test_feed_matches_batch_generator(spark, target):
    config = FeedConfig(length=1003, rows_per_batch=100, end_date=dt.date(2025, 1, 1))
    start_feed(spark, config, target).awaitTermination()
    run_and_replay_batch(lambda sink: start_feed(spark, config, sink), target)
    assert spark.read.parquet(target.folder).count() == 200
    expected_rows = generate_transactions(
        spark, config.length, end_date=config.end_date
    ).collect()
    for _ in range(2):
        assert_same_rows(
            finish_feed(spark, replace(config, rows_per_batch=450), target),
            expected_rows,
        )
