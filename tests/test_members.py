"""Tests for decoding archives and distributing their members across tasks."""

import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import archives as expected
from tests.builders import make_archive, make_image, make_series_archive, write_tree
from tests.compare import assert_same_rows, physical_plan
from uncrate.analysis.archives import extract_members
from uncrate.decode.archive import Decoder, decode_file
from uncrate.decode.images import FirstImageDecoder
from uncrate.operators.members import PIECE_BYTES_CONF, expand_members, store_members
from uncrate.plans.data import image_files
from uncrate.sources.files import list_files

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]


class FailingStorage(io.BytesIO):
    def __init__(self, content: bytes, n_good_reads: int):
        super().__init__(content)
        self.n_good_reads = n_good_reads

    def read(self, size=-1):
        self.n_good_reads -= 1
        if self.n_good_reads == -1:
            raise OSError("the storage is unreachable")
        return super().read(size)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sampled_from(COMPRESSION_METHODS),
    st.integers(0, 330),
    st.binary(min_size=1, max_size=8),
)
def test_tolerant_scan_does_not_raise_on_corrupt_archives(method, offset, noise):
    content = make_archive(("a", b"made up " * 5), ("b", b"too"), method=method)
    corrupted = content[:offset] + noise + content[offset + len(noise) :]
    outcomes = list(
        decode_file("x.zip", io.BytesIO(corrupted), Decoder(), strict=False)
    )
    assert [entry_no for entry_no, *_ in outcomes].count(0) == 1


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
def test_io_error_is_not_reported_as_corruption(method):
    for n_good_reads in range(20):
        stream = FailingStorage(
            make_archive(("a", b"1"), ("b", b"2"), method=method), n_good_reads
        )
        try:
            outcomes = list(decode_file("x.zip", stream, Decoder(), strict=False))
        except OSError:
            continue
        assert [row for *_, row in outcomes] == [None, (b"1",), (b"2",)]


def test_splitting_archives_preserves_rows(spark, data_dir, as_large_data):
    assert_same_rows(
        extract_members(image_files(spark, data_dir)),
        expected.zip_member_explode(data_dir),
    )
    file_status_df = (
        expand_members(image_files(spark, data_dir), Decoder())
        .filter("entry_no = 0")
        .select("zipfile", "damage")
    )
    assert_same_rows(
        file_status_df,
        [
            (
                file.path,
                "bad_archive" if expected.members(file.content) is None else None,
            )
            for file in expected.files(data_dir)
        ],
    )


@pytest.mark.parametrize("is_stored_inline", [False, True])
def test_large_archive_is_split_across_tasks(
    spark, tmp_path, configure, is_stored_inline
):
    configure({PIECE_BYTES_CONF: "2000"})
    content = make_series_archive(1, 300)
    files_df = list_files(spark, write_tree(tmp_path, {"large.zip": content}))
    if is_stored_inline:
        files_df = files_df.drop("uri").withColumn("content", F.lit(content))
    members_df = expand_members(files_df, Decoder(), tasks=4).filter("entry_no > 0")
    rows_per_partition = [
        row["count"]
        for row in members_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 300
    assert 3 <= len(rows_per_partition) <= 4
    assert max(rows_per_partition) <= 160


def test_splits_unknown_length_archive_with_many_members(spark):
    content = make_archive(
        *((str(i), bytes(300)) for i in range(4000)), method=zipfile.ZIP_STORED
    )
    files_df = spark.createDataFrame(
        [("a.zip", content), ("b.zip", b"")], "path string, content binary"
    ).coalesce(1)
    members_df = expand_members(files_df, Decoder())
    rows_per_partition = [
        row["count"]
        for row in members_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 4002
    assert max(rows_per_partition) < 4000 or spark.sparkContext.defaultParallelism == 1


def test_inline_archives_below_split_size_are_not_shuffled(spark, data_dir, configure):
    configure({PIECE_BYTES_CONF: str(1 << 30)})
    assert "Exchange" not in physical_plan(
        extract_members(image_files(spark, data_dir))
    )


def test_small_archive_table_uses_requested_task_count(spark, data_dir):
    scans = (
        expand_members(image_files(spark, data_dir), Decoder(), tasks=tasks)
        for tasks in (8, 12)
    )
    assert [scan_df.rdd.getNumPartitions() for scan_df in scans] == [8, 12]


def test_archives_of_unknown_length_are_read_once(spark, configure):
    configure({PIECE_BYTES_CONF: "2000"})
    rows = [
        ("large.zip", make_series_archive(1, 50)),
        ("small.zip", make_series_archive(1, 1)),
        ("junk.zip", bytes(3000)),
    ]
    files_df = spark.createDataFrame(rows, "path string, content binary")
    n_read = spark.sparkContext.accumulator(0)
    instrumented_df = files_df.mapInArrow(
        lambda batches: (n_read.add(len(batch)) or batch for batch in batches),
        files_df.schema,
    )
    assert_same_rows(
        store_members(instrumented_df, Decoder()),
        expand_members(files_df, Decoder()).collect(),
    )
    assert n_read.value == len(rows)


def test_first_image_decoder_stops_at_first_valid_image():
    content = make_archive(
        ("1.dcm", b""), ("2.dcm", make_image()), ("3.dcm", b""), ("4.dcm", make_image())
    )
    outcomes = decode_file(
        "a.zip", io.BytesIO(content), FirstImageDecoder({}), strict=False
    )
    assert [entry_no for entry_no, *_ in outcomes] == [0, 1, 2]


def peak_python_bytes(
    spark, monkeypatch, contents: list[bytes], decoder: Decoder
) -> tuple[int, int]:
    """Return the output row count and peak Python memory in bytes for a task decoding one batch of archives."""
    files_df = spark.createDataFrame([], "path string, length bigint, content binary")
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda df, func, _: captured_funcs.append(func) or df,
    )
    captured_funcs = []
    paths = [f"{i}.zip" for i in range(len(contents))]
    expand_members(files_df, decoder)
    batch = pa.record_batch(
        {"path": paths, "length": list(map(len, contents)), "content": contents}
    )
    tracemalloc.start()
    try:
        return (
            sum(map(len, captured_funcs[0]([batch]))),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_task_copies_one_archive_at_a_time(spark, monkeypatch):
    content = make_archive(
        ("a.txt", b"line"), ("b.bin", bytes(200_000)), method=zipfile.ZIP_STORED
    )
    n_rows, peak_bytes = peak_python_bytes(
        spark, monkeypatch, [content] * 100, Decoder(".txt")
    )
    assert n_rows == 200 and peak_bytes < 10 * len(content)


def test_task_uses_bounded_memory_for_decoded_rows(spark, monkeypatch):
    content = make_archive(*((f"{i}.txt", bytes(100_000)) for i in range(400)))
    n_rows, peak_bytes = peak_python_bytes(
        spark, monkeypatch, [content], Decoder(".txt")
    )
    assert n_rows == 401 and peak_bytes < 50 * 100_000
