"""Generate, load and update tables of card transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.analysis.transactions import validate
from uncrate.operators.latest import greatest_rows
from uncrate.operators.skew import balanced_join
from uncrate.scratch import materialize
from uncrate.sinks.folders import log_preview, read_csv, write_csv
from uncrate.sinks.tables import read_table, replace_table
from uncrate.sources.synthetic import (
    DEFAULT_SEED,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    generate_transactions,
)
from uncrate.sources.zipped_csv import (
    select_valid_records,
    parse_csv_lines,
    select_rejected_lines,
)

_EXPORT_ORDER = ("modification_time", "zipfile", "entry_no", "line_no")


def save_as_csv(
    transactions: DataFrame, folder: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write transactions as headerless CSV and return the records read back from the output."""
    write_csv(transactions.select(*TRANSACTION_COLUMNS), folder, mode)
    return read_csv(transactions.sparkSession, folder, TRANSACTION_SCHEMA)


def generate_to_csv(
    spark: SparkSession,
    n_rows: int,
    folder: str,
    tasks: int | None = None,
    seed: int = DEFAULT_SEED,
    end_date: dt.date | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Generate ``n_rows`` synthetic transactions, log a preview, and save them all as CSV."""
    transactions = generate_transactions(spark, n_rows, tasks, seed, end_date)
    log_preview(transactions, 10)
    return save_as_csv(transactions, folder, mode)


def load_typed(
    transactions: DataFrame, table: str, quarantine_table: str, last_date: dt.date
) -> DataFrame:
    """Write valid rows to ``table`` with typed columns, and quarantine invalid rows with their raw values.

    Returns all rows, typed, with their validation errors in ``problems``.
    """
    validated = materialize(validate(transactions, last_date))
    is_valid = F.col("problems") == ""
    replace_table(validated.filter(is_valid).select(*TRANSACTION_COLUMNS), table)
    replace_table(
        validated.filter(~is_valid).select("raw.*", "problems"), quarantine_table
    )
    return validated.drop("raw")


def load_zipped_csv(files: DataFrame, quarantine_table: str) -> DataFrame:
    """Read transactions from the CSV members of ``files``, writing malformed lines to ``quarantine_table``."""
    lines = materialize(parse_csv_lines(files, TRANSACTION_COLUMNS))
    replace_table(select_rejected_lines(lines), quarantine_table)
    return select_valid_records(lines).select(
        "zipfile", "entry_no", "line_no", *TRANSACTION_COLUMNS
    )


def upsert_zipped_csv(files: DataFrame, table: str) -> DataFrame:
    """Upsert transactions from zipped CSV exports, keeping the last record from the newest archive for each id.

    Returns ``(transaction_id, action)`` for the ids that were ``inserted`` or ``updated``.
    """
    target = read_table(files.sparkSession, table)
    records = select_valid_records(parse_csv_lines(files, TRANSACTION_COLUMNS)).dropna(
        subset="transaction_id"
    )
    latest = greatest_rows(
        records.drop("member"), ["transaction_id"], _EXPORT_ORDER
    ).select(*TRANSACTION_COLUMNS)
    existing_ids = target.select(
        "transaction_id", F.lit("updated").alias("action")
    ).distinct()
    changes = materialize(
        latest.join(existing_ids, "transaction_id", "left").fillna("inserted", "action")
    )
    unchanged = balanced_join(
        target, changes.select("transaction_id"), "transaction_id", "left_anti"
    )
    replace_table(
        unchanged.select(*target.columns).unionByName(
            changes.drop("action"), allowMissingColumns=True
        ),
        table,
    )
    return changes.select("transaction_id", "action")
