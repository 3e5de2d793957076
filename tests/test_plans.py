"""Test every exact-result query against DuckDB or a brute-force reference, on sample data plus edge cases."""

import duckdb
import pytest

from tests.brute_force import archives as expected_archives
from tests.brute_force import catalog as expected_catalog
from tests.brute_force import text as expected_text
from tests.compare import assert_same_rows
from uncrate.plans import catalog, images, store, text, transactions

SQL_ONLY_QUERIES = [
    catalog.distinct_rowid_count,
    catalog.images_per_archive,
    catalog.ingest_summary,
    catalog.order_by_path,
    catalog.provenance_split,
    catalog.rank_archives,
    catalog.table_scan,
    store.archive_count,
    store.archive_size_skew,
    store.drop_content,
    store.folder_size_rollup,
    store.listing_catalog_reconcile,
    store.scan_path_validation,
    transactions.card_monthly_totals,
    transactions.transactions_typed_load,
]
HEADER_QUERIES = [
    catalog.archive_duplicate_clusters,
    catalog.cohort_manifest,
    catalog.collection_modality_rollup,
    catalog.ct_dose_model,
    catalog.dangling_image_references,
    catalog.derived_image_lineage,
    catalog.dicom_tag_profile,
    catalog.dicom_typed_columns,
    catalog.duplicate_pixel_groups,
    catalog.header_change_log,
    catalog.identifier_audit,
    catalog.instance_uid_conflicts,
    catalog.patient_study_timeline,
    catalog.series_index,
    catalog.series_slice_spacing,
    catalog.similar_archives,
    catalog.study_header_conflicts,
]
IMAGE_QUERIES = [
    images.cohort_image_extract,
    images.delivery_member_diff,
    images.dicom_any_encoding_scan,
    images.dicom_encoding_census,
    images.dicom_file_hash,
    images.dicom_frames_to_table,
    images.dicom_header_elements,
    images.dicom_header_json,
    images.dicom_key_filter,
    images.dicom_pixel_hash,
    images.dicom_scan_quarantine,
    images.member_suffix_filter,
    images.pixel_length_check,
    images.provenance_path,
    images.scan_is_empty,
    images.series_zip_repack,
    images.temp_view_sql,
    images.zip_directory_report,
    images.zip_member_explode,
]
TEXT_QUERIES = [
    text.sink_text,
    text.zip_line_format,
    text.zip_logs_to_table,
    text.zip_text_scan,
    text.zip_text_search,
    transactions.sink_csv,
    transactions.transactions_csv_round_trip,
    transactions.zip_csv_header_drift,
    transactions.zip_csv_records,
    transactions.zip_csv_upsert,
]


@pytest.mark.parametrize("query", HEADER_QUERIES)
def test_header_query_matches_brute_force(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(expected_catalog, query.__name__)(data_dir)
    )


@pytest.mark.parametrize("query", IMAGE_QUERIES)
def test_image_query_matches_brute_force(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(expected_archives, query.__name__)(data_dir)
    )


@pytest.mark.parametrize("query", TEXT_QUERIES)
def test_text_query_matches_brute_force(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(expected_text, query.__name__)(data_dir)
    )


def test_rank_archives_sorts_by_image_count_descending(spark, data_dir):
    image_counts = [
        row.n_images for row in catalog.rank_archives(spark, data_dir).collect()
    ]
    assert image_counts == sorted(image_counts, reverse=True)


def test_preview_returns_100_unmodified_rows(spark, data_dir):
    catalog_rows = {
        (row.rowid, row.path, row.meta, row.collection, row.ingested_at)
        for row in expected_catalog.all_rows(data_dir)
    }
    preview_rows = catalog.preview_limit(spark, data_dir).collect()
    assert len(preview_rows) == 100
    assert set(map(tuple, preview_rows)) <= catalog_rows


def test_row_ids_are_stable_and_ordered_by_path_and_entry(spark, data_dir):
    rows = sorted(images.dicom_rowid(spark, data_dir).collect())
    expected_keys = sorted(
        (image.file.path, image.entry_no, image.member)
        for image in expected_archives.images(data_dir)
    )
    assert [row[:3] for row in rows] == expected_keys
    assert [row.rowid for row in rows] == sorted({row.rowid_again for row in rows})
    assert rows[0].rowid >= 1
