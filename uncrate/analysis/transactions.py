"""Validate and aggregate card transactions that arrive as string columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once
from uncrate.functions.text import ascii_lower, parse_date, full_match
from uncrate.sources.synthetic import (
    FIRST_DATE,
    MAX_AMOUNT_TENTHS,
    N_CARDS,
    TRANSACTION_COLUMNS,
)


def _null_if_out_of_range(value: Column, low: object, high: object) -> Column:
    return F.when(value.between(low, high), value)


def _parse_number(col_name: str, pattern: str, data_type: str) -> Column:
    text = F.trim(col_name)
    return F.when(full_match(text, pattern), text.try_cast(data_type))


def _typed_values() -> dict[str, Column]:
    """Return expressions that trim and parse each string column. Invalid values become null."""
    status = ascii_lower(F.trim("status"))
    amount = _parse_number("transaction_amount", r"[0-9]+(\.[0-9])?", "decimal(6,1)")
    return {
        "card_id": _null_if_out_of_range(
            _parse_number("card_id", "[0-9]+", "int"), 1, N_CARDS
        ),
        "transaction_amount": _null_if_out_of_range(
            amount, Decimal("0.1"), Decimal(MAX_AMOUNT_TENTHS) / 10
        ),
        "transaction_date": parse_date(F.trim("transaction_date"), "-"),
        "merchant": F.nullif(F.trim("merchant"), F.lit("")),
        "status": F.when(status.isin("approved", "declined"), status),
    }


def _with_typed_values(transactions: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return with_column_evaluated_once(
        transactions,
        "typed",
        F.struct(*(expr.alias(name) for name, expr in exprs.items())),
    )


def validate(transactions: DataFrame, last_date: dt.date) -> DataFrame:
    """Parse transactions, listing invalid columns in ``problems`` and keeping the original invalid rows in ``raw``."""
    exprs = _typed_values()
    bounds = (F.lit(day.isoformat()).cast("date") for day in (FIRST_DATE, last_date))
    exprs["transaction_date"] = _null_if_out_of_range(
        exprs["transaction_date"], *bounds
    )
    invalid_cols = F.concat_ws(
        ",", *(F.when(F.col("typed")[name].isNull(), name) for name in exprs)
    )
    raw = F.when(invalid_cols != "", F.struct(*TRANSACTION_COLUMNS))
    typed = _with_typed_values(transactions, exprs)
    return typed.select(
        "transaction_id", "typed.*", invalid_cols.alias("problems"), raw.alias("raw")
    )


def compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate approved spending and declines per card and month, dropping exact duplicates and invalid rows."""
    exprs = {name: expr for name, expr in _typed_values().items() if name != "merchant"}
    valid_rows = (
        _with_typed_values(transactions.distinct(), exprs).select("typed.*").dropna()
    )
    is_approved = F.col("status") == "approved"
    approved_amount = F.sum(
        F.when(is_approved, F.col("transaction_amount")).otherwise(Decimal("0.0"))
    )
    return valid_rows.groupBy(
        "card_id", F.trunc("transaction_date", "month").alias("month_start")
    ).agg(
        F.count_if(is_approved).alias("n_approved"),
        F.count_if(~is_approved).alias("n_declined"),
        approved_amount.cast("decimal(20,1)").alias("approved_amount"),
    )
