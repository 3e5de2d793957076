"""Queries and jobs for the ``card_transactions`` table, its zipped CSV exports, and synthetic transaction data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.analysis.transactions import compute_monthly_totals
from uncrate.jobs import transactions as jobs
from uncrate.operators.skew import balanced_join
from uncrate.plans.data import (
    LAST_TRANSACTION_DATE,
    load,
    text_files,
    create_scratch_copy,
)
from uncrate.scratch import scratch_path, scratch_table
from uncrate.sinks.tables import read_table
from uncrate.sources.synthetic import TRANSACTION_COLUMNS, generate_transactions
from uncrate.sources.zipped_csv import (
    select_valid_records,
    detect_header_drift,
    parse_csv_lines,
)


def _load_recorded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "card_transactions")


def card_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved spending and declined transactions by card and month."""
    return compute_monthly_totals(_load_recorded_transactions(spark, data_dir))


def transactions_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate the transactions, save valid rows, quarantine invalid ones, and return all rows."""
    tables = scratch_table(spark, "transactions"), scratch_table(spark, "quarantine")
    return jobs.load_typed(
        _load_recorded_transactions(spark, data_dir), *tables, LAST_TRANSACTION_DATE
    )


def transactions_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as headerless CSV and read it back, preserving special characters."""
    return jobs.save_as_csv(
        _load_recorded_transactions(spark, data_dir),
        scratch_path(spark, "csv"),
        mode="overwrite",
    )


def zip_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions from the zipped CSV exports, with the source location of each record."""
    return jobs.load_zipped_csv(
        text_files(spark, data_dir), scratch_table(spark, "quarantine")
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the zipped exports to a common schema, write them to one CSV directory and read them back."""
    records = select_valid_records(
        parse_csv_lines(text_files(spark, data_dir), TRANSACTION_COLUMNS)
    )
    return jobs.save_as_csv(records, scratch_path(spark, "csv"), mode="overwrite")


def zip_csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column layouts of the zipped exports and how each differs from the transaction schema."""
    return detect_header_drift(text_files(spark, data_dir), TRANSACTION_COLUMNS)


def zip_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zipped exports into a copy of the table and label each row ``kept``, ``inserted`` or ``updated``."""
    table = create_scratch_copy(
        _load_recorded_transactions(spark, data_dir), "transactions"
    )
    changes = jobs.upsert_zipped_csv(text_files(spark, data_dir), table)
    return balanced_join(
        read_table(spark, table), changes, "transaction_id", "left"
    ).fillna("kept", "action")


def fake_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic transactions with the same row count as ``card_transactions``."""
    return generate_transactions(
        spark,
        _load_recorded_transactions(spark, data_dir).count(),
        end_date=LAST_TRANSACTION_DATE,
    )


def fake_transactions_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic transactions, write them as CSV and read them back."""
    n_rows = _load_recorded_transactions(spark, data_dir).count()
    output_dir = scratch_path(spark, "csv")
    return jobs.generate_to_csv(
        spark, n_rows, output_dir, end_date=LAST_TRANSACTION_DATE, mode="overwrite"
    )


def _compare_bucket_counts(
    spark: SparkSession, data_dir: str, bucket: Column
) -> DataFrame:
    """Count synthetic and recorded rows per bucket to compare their distributions."""
    synthetic = fake_transactions(spark, data_dir).withColumn(
        "is_synthetic", F.lit(True)
    )
    combined = synthetic.union(
        _load_recorded_transactions(spark, data_dir).withColumn(
            "is_synthetic", F.lit(False)
        )
    )
    return combined.groupBy(bucket).agg(
        F.count_if("is_synthetic").alias("n_synthetic"),
        F.count_if(~F.col("is_synthetic")).alias("n_recorded"),
    )


def fake_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by the version and variant digits of the transaction UUID."""
    digits = F.concat(
        F.substring("transaction_id", 15, 1), F.substring("transaction_id", 20, 1)
    )
    return _compare_bucket_counts(spark, data_dir, digits.alias("version_and_variant"))


def fake_card_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by card."""
    return _compare_bucket_counts(spark, data_dir, F.col("card_id"))


def fake_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by amount, in buckets of 1,000."""
    amount_bucket = F.floor(
        F.col("transaction_amount").try_cast("decimal(12,1)") / 1000
    ).cast("bigint")
    return _compare_bucket_counts(spark, data_dir, amount_bucket.alias("thousands"))


def fake_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by transaction date."""
    return _compare_bucket_counts(spark, data_dir, F.col("transaction_date"))


def fake_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by merchant; the two sets of names should not overlap."""
    return _compare_bucket_counts(spark, data_dir, F.col("merchant"))


def fake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and recorded row counts by status."""
    return _compare_bucket_counts(spark, data_dir, F.col("status"))
