"""Tests for the tables and files written by batch jobs, including after reruns and failures."""

import datetime as dt
import hashlib
import zipfile

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.brute_force import archives as expected
from tests.brute_force import group_by
from tests.brute_force import text as expected_text
from tests.brute_force.catalog import spot_check_values
from tests.builders import (
    CATALOG_SCHEMA,
    BASE_TIMESTAMP,
    make_archive,
    make_image,
    meta,
    make_series_archive,
    write_tree,
)
from tests.compare import assert_same_rows, assert_unique_rowids
from uncrate import cli
from uncrate.analysis.headers import with_spot_check_columns
from uncrate.jobs import exports, ingest, transactions, views
from uncrate.plans.data import tolerant_scan
from uncrate.sinks.folders import read_lines
from uncrate.sinks.tables import read_table, replace_table, get_table_layout
from uncrate.sources.files import list_files
from uncrate.sources.synthetic import TRANSACTION_SCHEMA

DAY = dt.timedelta(days=1)


def make_catalog(spark, *paths_and_headers):
    rows = [
        (rowid, path, header, "old", BASE_TIMESTAMP)
        for rowid, (path, header) in enumerate(paths_and_headers, 1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def read_table_paths(spark, table) -> list[str]:
    return sorted(row.path for row in read_table(spark, table).collect())


def test_ingest_overwrites_table_only_after_successful_scan(spark, tmp_path, table):
    replace_table(make_catalog(spark, ("old.dcm", "{}")), table)
    root = write_tree(tmp_path, {"a.zip": make_series_archive(1, 2)})
    loaded_rows = ingest.ingest_to_table(spark, root, table).collect()
    assert sorted((row.path, row.collection) for row in loaded_rows) == [
        ("a.zip::1.dcm", None),
        ("a.zip::2.dcm", None),
    ]
    assert_same_rows(ingest.ingest_to_table(spark, root, table), loaded_rows)
    with pytest.raises(PythonException, match="b.zip"):
        ingest.ingest_to_table(
            spark, write_tree(tmp_path, {"b.zip": b"made-up junk"}), table
        )
    assert_same_rows(read_table(spark, table), loaded_rows)


def test_load_report(spark, data_dir, image_tree, table):
    replace_table(spark.range(3), table)
    report = ingest.ingest_and_report(
        spark, image_tree, table, tolerant_scan(spark, data_dir)
    )
    images = expected.images(data_dir)
    path_counts = {
        name: len({image.path for image in group})
        for name, group in group_by(images, lambda image: image.file.path).items()
    }
    largest_archive = max(sorted(path_counts), key=path_counts.get)
    n_archives = len(expected.files(data_dir))
    assert report.totals.collect() == [
        (
            n_archives,
            sum(path_counts.values()),
            len(path_counts),
            len(images),
            len(images),
            largest_archive,
            path_counts[largest_archive],
        )
    ]
    assert_same_rows(report.ranking.drop("size_rank"), path_counts.items())
    assert len(report.preview) == min(100, len(images))
    assert read_table(spark, table).columns == ["rowid", "path", "meta"]


def test_load_report_for_empty_directory(spark, tmp_path, table):
    assert ingest.ingest_and_report(spark, str(tmp_path), table).totals.collect() == [
        (0, 0, 0, 0, 0, None, None)
    ]


def test_every_image_is_loaded_or_quarantined(spark, tmp_path, table, quarantine):
    root = write_tree(
        tmp_path,
        {
            "a.zip": make_archive(("1.dcm", b""), ("2.dcm", make_image())),
            "b.dcm": make_image()[:-1],
        },
    )
    quarantined_df = ingest.ingest_with_quarantine(
        list_files(spark, root, "*", base=root), table, quarantine
    )
    assert_same_rows(
        quarantined_df,
        [("a.zip", 1, "1.dcm", "not_dicom"), ("b.dcm", 0, None, "bad_dicom")],
    )
    assert read_table_paths(spark, table) == ["a.zip::2.dcm"]


def test_dry_run_reports_failing_archives(spark, data_dir, image_tree, caplog):
    outcomes_df = ingest.dry_run_strict_load(
        list_files(spark, image_tree, base=image_tree)
    )
    scans = {
        file.path: expected.scan(data_dir, file) for file in expected.files(data_dir)
    }
    failed_paths = {
        path for path, items in scans.items() if any(item.damage for item in items)
    }
    assert_same_rows(
        outcomes_df.selectExpr(
            "zipfile", "outcome", "n_images", "contains(error, zipfile)"
        ),
        [
            (
                (path, "failed", None, True)
                if path in failed_paths
                else (path, "ok", len(items), None)
            )
            for path, items in scans.items()
        ],
    )
    assert any(path in caplog.text for path in failed_paths)


def test_dry_run_logs_no_warning_for_loadable_archives(spark, tmp_path, caplog):
    root = write_tree(
        tmp_path,
        {
            "a.zip": make_archive(
                ("notes.txt", b"x"), ("1.dcm", make_image()), bad_crc=[1]
            )
        },
    )
    assert ingest.dry_run_strict_load(list_files(spark, root, base=root)).collect() == [
        ("a.zip", "ok", 1, None)
    ]
    assert "strict" not in caplog.text


def test_detects_duplicate_row_ids(spark):
    spark.range(3).selectExpr("id % 2 AS rowid").createOrReplaceTempView("colliding")
    with pytest.raises(ValueError, match="1 rows"):
        ingest.check_unique_rowids(spark, "colliding")


def test_header_export_round_trips(spark, data_dir, image_tree, tmp_path):
    output_dir = write_tree(tmp_path, {"stale.csv": b"1,stale,{}"})
    exported_df = exports.export_headers(
        spark, image_tree, output_dir, tolerant_scan(spark, data_dir), mode="overwrite"
    )
    assert_unique_rowids(exported_df)
    assert_same_rows(
        with_spot_check_columns(exported_df).drop("rowid"),
        [
            (
                image.path,
                expected.drop_header_keys(image),
                *spot_check_values(image.document),
            )
            for image in expected.images(data_dir)
        ],
    )


def test_empty_input_preserves_previous_export(spark, tmp_path, caplog):
    output_dir = write_tree(tmp_path / "out", {"earlier.csv": b"1,a.dcm,{}"})
    assert exports.export_headers(
        spark, write_tree(tmp_path / "in", {}), output_dir, mode="overwrite"
    ).isEmpty()
    assert (tmp_path / "out/earlier.csv").exists() and "no image" in caplog.text


def test_repack_outputs_only_series_archives_and_detects_missing_members(
    spark, tmp_path, quarantine, monkeypatch
):
    series_image = make_image(2, more={"0020000E": ("UI", "1.2")})
    root = write_tree(
        tmp_path / "in",
        {
            "a.zip": make_archive(("1.dcm", make_image()), ("2.dcm", b"")),
            "b.dcm": series_image,
        },
    )
    files_df = list_files(spark, root, "*", base=root)
    output_dir = write_tree(tmp_path / "out", {"stale.zip": b"made up"})
    with pytest.raises(AnalysisException, match="already exists"):
        exports.repack_by_series(files_df, output_dir, quarantine)
    exports.repack_by_series(
        files_df.union(files_df), output_dir, quarantine, mode="overwrite"
    )
    output_archives = {
        file.name: zipfile.ZipFile(file) for file in (tmp_path / "out").iterdir()
    }
    assert {
        name: list(map(archive.read, archive.infolist()))
        for name, archive in output_archives.items()
    } == {
        "unknown.zip": [make_image()],
        hashlib.sha1(b"1.2").hexdigest() + ".zip": [series_image],
    }
    assert set(spark.table(quarantine).collect()) == {
        ("a.zip", 2, "2.dcm", "not_dicom")
    }
    original_write = exports.write_archives
    monkeypatch.setattr(
        exports,
        "write_archives",
        lambda df, *args: original_write(df.dropna(subset="series_uid"), *args),
    )
    with pytest.raises(RuntimeError, match="unknown.zip::"):
        exports.repack_by_series(files_df, output_dir, quarantine, mode="overwrite")


def test_images_failing_frame_extraction_are_quarantined(
    spark, tmp_path, table, quarantine
):
    overrides_by_case = {
        "sound": {},
        "bad_frame_count": {"00280008": ("IS", "0")},
        "bad_frame_size": {"00280010": None},
        "short_pixels": {"00280008": ("IS", "2")},
        "bad_fragments": {"7FE00010": ("OB", [b""])},
    }
    members = [
        (f"{name}.dcm", make_image(more=overrides))
        for name, overrides in overrides_by_case.items()
    ]
    root = write_tree(
        tmp_path, {"a.zip": make_archive(*members, ("not_dicom.dcm", b""))}
    )
    cli.main(["ingest-frames", root, table, quarantine])
    assert [row.content for row in spark.table(table).collect()] == [make_image()[-8:]]
    expected_rows = [
        (f"{reason}.dcm", reason) for reason in [*overrides_by_case, "not_dicom"][1:]
    ]
    assert_same_rows(spark.table(quarantine).select("member", "reason"), expected_rows)


def test_text_export_logs_skipped_line_count(
    spark, data_dir, text_tree, tmp_path, caplog
):
    with caplog.at_level("INFO", "uncrate"):
        assert_same_rows(
            exports.export_text(spark, text_tree, str(tmp_path / "out")),
            expected_text.sink_text(data_dir),
        )
    assert (
        f"'n_bad_lines': {sum(row[5] for row in expected_text.scan_tolerant(data_dir))}"
        in caplog.text
    )
    assert exports.export_text(
        spark, str(tmp_path / "missing"), str(tmp_path / "out"), mode="overwrite"
    ).isEmpty()


def test_text_export_dry_run_reports_every_archive(
    spark, data_dir, text_tree, tmp_path
):
    assert_same_rows(
        exports.dry_run_text_export(spark, text_tree),
        expected_text.scan_tolerant(data_dir),
    )
    assert exports.dry_run_text_export(spark, str(tmp_path / "missing")).isEmpty()


def test_extracted_images_are_deduplicated_and_unchanged(spark, tmp_path):
    thick_slice = make_image(3, more={"00180050": ("DS", "5")})
    root = write_tree(
        tmp_path / "in",
        {
            "a.zip": make_series_archive(1, 2),
            "b.zip": make_archive(("1.dcm", make_image(1)), ("3.dcm", thick_slice)),
        },
    )
    output_dir = write_tree(tmp_path / "out", {"stale.dcm": b"made up"})
    for _ in range(2):
        exports.extract_images(list_files(spark, root), output_dir, mode="overwrite")
        output_files = {
            file.name: file.read_bytes() for file in (tmp_path / "out").iterdir()
        }
        assert output_files == {
            hashlib.sha1(content).hexdigest() + ".dcm": content
            for content in (make_image(1), make_image(2))
        }


def test_invalid_transactions_are_quarantined_with_raw_values(spark, table, quarantine):
    valid_row = ("a", " 07", "1.5", "2020-01-01", "Madeup", "APPROVED")
    invalid_row = ("b", "0", "1.5", "2020-01-01", " ", "approved")
    transactions.load_typed(
        spark.createDataFrame([valid_row, invalid_row], TRANSACTION_SCHEMA),
        table,
        quarantine,
        dt.date(2025, 1, 1),
    )
    assert spark.table(table).collect() == [
        ("a", 7, 1.5, dt.date(2020, 1, 1), "Madeup", "approved")
    ]
    assert spark.table(quarantine).collect() == [(*invalid_row, "card_id,merchant")]


def test_upsert_zipped_csv_is_idempotent(spark, tmp_path, table):
    replace_table(
        spark.createDataFrame([(key, *"12345") for key in "aab"], TRANSACTION_SCHEMA),
        table,
    )
    files_df = list_files(
        spark,
        write_tree(
            tmp_path,
            {"a.zip": make_archive(("a.csv", b"status,transaction_id\nx,a\ny,a\nz,c"))},
        ),
    )
    for _ in range(2):
        transactions.upsert_zipped_csv(files_df, table)
        assert_same_rows(
            read_table(spark, table).select("transaction_id", "status"),
            [("a", "y"), ("b", "5"), ("c", "z")],
        )


def test_creates_sql_views_for_all_three_formats(
    spark, data_dir, image_tree, text_tree
):
    views.create_views(spark, image_tree, text_tree, 11)
    paths = [image.path for image in expected.images(data_dir)]
    lines = expected_text.zip_line_format(data_dir)
    assert_same_rows(
        views.describe_views(spark),
        [
            ("dicom", "rowid,path,meta", len(paths), len(set(paths))),
            ("text", "line", len(lines), len(set(lines))),
            ("transactions", ",".join(expected_text.COLUMNS), 11, 11),
        ],
    )


def test_cli_commands(spark, tmp_path, table, quarantine, capsys):
    root = write_tree(tmp_path / "in", {"a.zip": make_series_archive(1, 2)})
    output_dir = tmp_path / "out"
    cli.main(["ingest", root, table, "--tasks", "2"])
    assert "a.zip" in capsys.readouterr().out
    write_tree(
        tmp_path / "in",
        {"b.zip": make_series_archive(3, 1), "t/c.zip": make_archive(("m", b"hello"))},
    )
    cli.main(["refresh", root, table, quarantine])
    assert read_table_paths(spark, table) == [
        "a.zip::1.dcm",
        "a.zip::2.dcm",
        "b.zip::3.dcm",
    ]

    cli.main(
        [
            "reload",
            root,
            table,
            "--format",
            "orc",
            "--partition-by",
            "collection",
            "--collection-by-folder",
        ]
    )
    assert (
        get_table_layout(spark, table) == ("orc", ("collection",))
        and len(read_table_paths(spark, table)) == 3
    )

    cli.main(["export-headers", root, str(output_dir)])
    assert spark.read.text(str(output_dir)).count() == 3
    cli.main(["extract-images", root, str(output_dir), "--overwrite"])
    assert len(list(output_dir.glob("*.dcm"))) == 3
    cli.main(["repack", root, str(output_dir), quarantine, "--overwrite"])
    assert [file.name for file in output_dir.iterdir()] == ["unknown.zip"]
    cli.main(["ingest-logs", root, table, quarantine])
    assert read_table(spark, table).isEmpty()
    cli.main(["generate", str(output_dir), "--rows", "7", "--overwrite"])
    assert spark.read.text(str(output_dir)).count() == 7
    cli.main(["export-text", f"{root}/t", str(output_dir), "--overwrite"])
    cli.main(
        [
            "watch-text",
            f"{root}/t",
            str(tmp_path / "watched"),
            str(tmp_path / "checkpoint"),
        ]
    )
    for directory in (output_dir, tmp_path / "watched"):
        assert read_lines(spark, str(directory)).collect() == [("c.zip, m hello",)]
