"""Test the table, CSV and text sinks, and scratch storage."""

import itertools
import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, count_rows_read
from uncrate.filesystem import path_status, qualify_path
from uncrate.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_dir,
    store,
)
from uncrate.sinks import tables
from uncrate.sinks.folders import read_csv, read_lines, write_csv, write_lines
from uncrate.sinks.tables import (
    Layout,
    drop_table,
    read_table,
    replace_table,
    get_table_layout,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\r", "\n", " ", "#", "\x00", "\ufeff", "é"]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(None, None), *((value, value) for value in values)]
    write_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "[csv]")
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "[csv]"), "a string, b string"), rows
    )


def test_writing_to_existing_folder_requires_overwrite_mode(spark, tmp_path):
    folder = str(tmp_path / "text")
    lines = [("",), ("lone\rreturn\r",), (" \ufeff ",)]
    write_lines(spark.range(9).selectExpr("'old' AS line"), folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_lines(spark.createDataFrame(lines, "line string"), folder)
    write_lines(spark.createDataFrame(lines, "line string"), folder, mode="overwrite")
    assert_same_rows(read_lines(spark, folder), lines)


def test_merge_schema_preserves_existing_columns_and_types(spark, table):
    replace_table(spark.sql("SELECT 1L AS id, 'old' AS gone"), table)
    for _ in range(2):
        merged_df = replace_table(
            spark.sql("SELECT 'new' AS added, 2 AS ID"), table, merge_schema=True
        )
        assert merged_df.dtypes == [
            ("id", "bigint"),
            ("gone", "string"),
            ("added", "string"),
        ]
        assert_same_rows(merged_df, [(2, None, "new")])


def test_replace_table_supports_self_referencing_query(spark, table):
    replace_table(spark.range(3), table)
    assert_same_rows(
        replace_table(read_table(spark, table).selectExpr("id + 1 AS id"), table),
        [(1,), (2,), (3,)],
    )


def test_replacing_partitioned_table_preserves_new_rows_and_layout(spark, table):
    spark.sql("SELECT 1 AS id, 'a' AS collection").write.partitionBy(
        "collection"
    ).saveAsTable(table)
    assert replace_table(
        spark.sql("SELECT 2 AS id, 'a' AS collection"), table
    ).collect() == [(2, "a")]
    assert get_table_layout(spark, table) == ("parquet", ("collection",))


def test_interrupted_partition_replacement_completes_on_next_read(
    spark, table, monkeypatch
):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, part string")
    replace_table(df, table, layout=Layout(partition_by=["part"]))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_apply_pending", lambda *_: None)
        tables.replace_partitions(
            spark.sql("SELECT 4 AS id, 'a' AS part"),
            table,
            df.filter("id != 2").select("part"),
        )
    assert_same_rows(read_table(spark, table), [(4, "a"), (2, "b")])


def test_replace_partitions_reads_staged_rows_once(spark, table):
    df = spark.createDataFrame([(i, i % 3) for i in range(3000)], "id int, part int")
    replace_table(df, table, layout=Layout(partition_by=["part"]))
    replacement_df = df.filter("part > 0")
    partitions_df = df.select("part").distinct()
    assert (
        2000
        <= count_rows_read(
            spark,
            lambda: tables.replace_partitions(replacement_df, table, partitions_df),
        )
        < 2100
    )
    assert_same_rows(read_table(spark, table), replacement_df.collect())


def test_drops_only_listed_partitions_without_replacement_rows(spark, table):
    schema = "id int, part string, number int"
    old_df = spark.createDataFrame(
        [(1, "a", 1), (2, "a", None), (3, None, 1), (4, None, 2), (5, "it's/=", 1)],
        schema,
    )
    replace_table(old_df, table, layout=Layout(partition_by=["part", "number"]))
    partitions_df = old_df.union(old_df).filter("id > 1").drop("id")
    tables.replace_partitions(
        spark.createDataFrame([(6, None, 1), (7, "b", 1)], schema), table, partitions_df
    )
    assert_same_rows(read_table(spark, table), [(1, "a", 1), (6, None, 1), (7, "b", 1)])
    tables.replace_partitions(old_df.limit(0), table, old_df.drop("id"))
    assert_same_rows(read_table(spark, table), [(7, "b", 1)])


def test_empty_string_maps_to_null_partition(spark, table):
    old_df = spark.createDataFrame([(1, None)], "id int, part string")
    replace_table(old_df, table, layout=Layout(partition_by=["part"]))
    tables.replace_partitions(
        spark.sql("SELECT 2 AS id, '' AS part"), table, old_df.drop("id")
    )
    assert_same_rows(read_table(spark, table), [(2, None)])


def test_failed_write_preserves_existing_rows(spark, table):
    replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(
            spark.range(3).filter(
                F.assert_true(F.col("id") < 2, "made-up failure").isNull()
            ),
            table,
        )
    assert read_table(spark, table).count() == 3


def test_table_swap_interrupted_between_renames_is_rolled_back(spark, table):
    replace_table(spark.range(3), table)
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__uncrate_previous")
    assert read_table(spark, table).count() == 3


def test_drop_table_is_idempotent_and_rejects_sql_injection(spark, table):
    replace_table(spark.range(1), table)
    with pytest.raises(AnalysisException):
        drop_table(spark, f"other; DROP TABLE {table}")
    assert spark.catalog.tableExists(table)
    for _ in range(2):
        drop_table(spark, table)
    assert not spark.catalog.tableExists(table)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(
        qualify_path(spark, get_checkpoint_dir(spark)) + "/"
    )


def test_cluster_requires_explicit_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:/shared"
    assert get_checkpoint_dir(fake_spark) == "hdfs:/shared"


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_dir = os.path.dirname(materialize(spark.range(2)).inputFiles()[0])
    assert path_status(spark, scoped_dir) is None
    assert outer_df.count() == 2


def test_store_measures_uncompressed_size(spark):
    stored = store(
        spark.range(100).select(
            F.struct(F.repeat(F.lit("é"), 500).alias("text")).alias("wrapped")
        )
    )
    assert stored.n_rows == 100
    assert 100_000 < stored.n_bytes < 110_000
    assert store(spark.range(0), top=F.max("id")).metrics == {"top": None}
