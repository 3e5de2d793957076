"""Test the synthetic transaction generator."""

import datetime as dt
import hashlib
import math
import uuid
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import table
from tests.compare import assert_same_rows, physical_plan
from uncrate.plans import transactions
from uncrate.sources.formats import register_formats
from uncrate.sources.synthetic import generate_transactions

END_DATE = dt.date(2025, 1, 1)
N_ROWS = 30_011


@pytest.fixture(scope="module")
def rows(spark):
    return generate_transactions(spark, N_ROWS, 7, end_date=END_DATE).collect()


def test_ids_are_unique_version_4_uuids(rows):
    ids = {row.transaction_id for row in rows}
    assert len(ids) == N_ROWS
    assert all(
        str(uuid.UUID(transaction_id, version=4)) == transaction_id
        for transaction_id in ids
    )


def test_values_are_uniform_and_independent(rows):
    start_date = dt.date(2000, 1, 1)
    normalized = np.array(
        [
            [(int(row.card_id) - 1) / 2000 for row in rows],
            [(round(float(row.transaction_amount) * 10) - 1) / 100_000 for row in rows],
            [
                (dt.date.fromisoformat(row.transaction_date) - start_date).days
                / ((END_DATE - start_date).days + 1)
                for row in rows
            ],
        ]
    )
    tolerance = 2 / math.sqrt(N_ROWS)
    assert 0 <= normalized.min() and normalized.max() < 1
    assert all(
        np.abs(np.histogram(column, 10, (0, 1))[0] / N_ROWS - 0.1).max() < tolerance
        for column in normalized
    )
    assert np.abs(np.corrcoef(normalized) - np.eye(3)).max() < 2 * tolerance
    status_counts = Counter(row.status for row in rows)
    assert status_counts.keys() == {"approved", "declined"}
    assert abs(status_counts["declined"] / N_ROWS - 1 / 11) < tolerance
    assert all(
        row.transaction_amount == f"{float(row.transaction_amount):.1f}" for row in rows
    )
    assert {"1", "2000"} <= {row.card_id for row in rows}
    assert len({row.merchant for row in rows}) > 1000


def test_card_id_is_derived_from_hash_of_seed_and_row_index(rows):
    for index in (0, 1, N_ROWS - 1):
        assert (
            int(rows[index].card_id)
            == int(hashlib.sha512(b"42:%d" % index).hexdigest()[40:48], 16) % 2000 + 1
        )


def test_rows_depend_on_seed_but_not_partition_count(spark, rows):
    assert generate_transactions(spark, 10, 3, end_date=END_DATE).collect() == rows[:10]
    assert not set(
        generate_transactions(spark, 10, 3, seed=-1, end_date=END_DATE).collect()
    ) & set(rows)


def test_date_range_is_inclusive(spark):
    dates_df = (
        generate_transactions(spark, 100, end_date=dt.date(2000, 1, 2))
        .select("transaction_date")
        .distinct()
    )
    assert_same_rows(dates_df, [("2000-01-01",), ("2000-01-02",)])


def test_fake_data_source_matches_generator(spark, rows):
    register_formats(spark)
    assert (
        spark.read.format("fake")
        .load("ignored", length=N_ROWS, partitions=4, endDate=str(END_DATE))
        .collect()
        == rows
    )
    assert (
        spark.read.format("fake").load(length=5, seed=-1).collect()
        == generate_transactions(spark, 5, seed=-1).collect()
    )
    assert spark.read.format("fake").load().isEmpty()


def test_generation_runs_in_jvm_without_shuffle(spark):
    plan = physical_plan(generate_transactions(spark, 10))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize(
    "arguments",
    [
        {"length": -1},
        {"length": 1, "tasks": 0},
        {"length": 1, "end_date": dt.date(1999, 1, 1)},
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        generate_transactions(spark, **arguments)


def test_csv_has_one_synthetic_row_per_recorded_transaction(spark, data_dir, rows):
    assert_same_rows(
        transactions.fake_transactions_to_csv(spark, data_dir),
        rows[: len(table(data_dir, "card_transactions"))],
    )


@pytest.mark.parametrize(
    "query, bucket",
    [
        (
            transactions.fake_transaction_id,
            lambda row: row.transaction_id[14] + row.transaction_id[19],
        ),
        (transactions.fake_card_id, lambda row: row.card_id),
        (transactions.fake_amount, lambda row: float(row.transaction_amount) // 1000),
        (transactions.fake_date, lambda row: row.transaction_date),
        (transactions.fake_merchant, lambda row: row.merchant),
        (transactions.fake_status, lambda row: row.status),
    ],
)
def test_comparisons_count_all_synthetic_and_recorded_rows(
    spark, data_dir, rows, query, bucket
):
    n_recorded = len(table(data_dir, "card_transactions"))
    counts = query(spark, data_dir).collect()
    assert {row[0]: row.n_synthetic for row in counts if row.n_synthetic} == Counter(
        map(bucket, rows[:n_recorded])
    )
    assert sum(row.n_recorded for row in counts) == n_recorded
