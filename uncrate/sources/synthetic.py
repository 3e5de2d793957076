"""Synthetic card transactions, generated entirely in the JVM.

Each row is derived from the SHA-512 digest of ``<seed>:<row number>``. The output is therefore independent of the
number of tasks, task retries are deterministic, and a stream can resume at any row.
"""

from __future__ import annotations

import datetime as dt
import enum
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once
from uncrate.operators.members import validate_task_count

TRANSACTION_COLUMNS = (
    "transaction_id",
    "card_id",
    "transaction_amount",
    "transaction_date",
    "merchant",
    "status",
)
TRANSACTION_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)

# Value ranges: card ids start at 1, amounts at 0.1 in steps of 0.1, and dates at FIRST_DATE.
N_CARDS = 2000
MAX_AMOUNT_TENTHS = 100_000
FIRST_DATE = dt.date(2000, 1, 1)
DECLINED_ONE_IN = 11

DEFAULT_SEED = 42

# A merchant name concatenates one value from each of these tuples.
MERCHANT_PARTS = (
    (
        "Alder",
        "Bram",
        "Cald",
        "Dun",
        "Elm",
        "Fen",
        "Gar",
        "Hollin",
        "Iver",
        "Kes",
        "Lark",
        "Mar",
        "Nor",
        "Oster",
        "Pen",
        "Quen",
        "Rad",
        "Sel",
        "Thorn",
        "Wil",
    ),
    (
        "bourne",
        "brook",
        "combe",
        "croft",
        "dale",
        "field",
        "gate",
        "holt",
        "mere",
        "stead",
        "vale",
        "wick",
    ),
    (
        " Bakery",
        " Books",
        " Cycles",
        " Electric",
        " Foods",
        " Freight",
        " Garden",
        " Hardware",
        " Motors",
        " Outfitters",
        " Pharmacy",
        " Travel",
    ),
    ("", " & Co", " Partners", " Trading", " Ltd", ", Inc."),
)


class DigestWord(enum.IntEnum):
    """Index of the 32-bit digest word used for each field. The id uses four words, and the merchant one per part."""

    ID = 0
    ID_VARIANT = 4
    CARD = 5
    AMOUNT = 6
    DATE = 7
    STATUS = 8
    MERCHANT = 9


def count_days(end_date: dt.date | None) -> int:
    """Count the days from ``FIRST_DATE`` to ``end_date`` inclusive. ``end_date`` defaults to tomorrow."""
    end_date = end_date or dt.date.today() + dt.timedelta(days=1)
    if end_date < FIRST_DATE:
        raise ValueError(f"The end date must not be before {FIRST_DATE}")
    return (end_date - FIRST_DATE).days + 1


def check_length(length: int) -> None:
    if length < 0:
        raise ValueError(f"The number of rows must not be negative, but is {length}")


def build_transactions(
    row_ids: DataFrame, seed: int = DEFAULT_SEED, end_date: dt.date | None = None
) -> DataFrame:
    """Build one transaction for each row number in the ``id`` column of a batch or streaming DataFrame."""

    def random_int(bound: int, word_index: int) -> Column:
        return (
            F.conv(F.substring("digits", 8 * word_index + 1, 8), 16, 10).cast("bigint")
            % bound
        ).cast("int")

    def random_choice(choices: Sequence[str], word_index: int) -> Column:
        return F.get(F.lit(list(choices)), random_int(len(choices), word_index))

    hashed = with_column_evaluated_once(
        row_ids,
        "digits",
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 512),
    )
    digest = F.col("digits")
    amount_tenths = random_int(MAX_AMOUNT_TENTHS, DigestWord.AMOUNT) + 1
    uuid = F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-4"),
        digest.substr(13, 3),
        F.lit("-"),
        random_choice("89ab", DigestWord.ID_VARIANT),
        digest.substr(16, 3),
        F.lit("-"),
        digest.substr(19, 12),
    )
    values = (
        uuid,
        random_int(N_CARDS, DigestWord.CARD) + 1,
        F.concat_ws(".", (amount_tenths / 10).cast("int"), amount_tenths % 10),
        F.date_add(
            F.lit(FIRST_DATE.isoformat()).cast("date"),
            random_int(count_days(end_date), DigestWord.DATE),
        ),
        F.concat(
            *(
                random_choice(choices, DigestWord.MERCHANT + index)
                for index, choices in enumerate(MERCHANT_PARTS)
            )
        ),
        F.when(
            random_int(DECLINED_ONE_IN, DigestWord.STATUS) == 0, "declined"
        ).otherwise("approved"),
    )
    return hashed.select(
        *(
            value.cast("string").alias(name)
            for name, value in zip(TRANSACTION_COLUMNS, values)
        )
    )


def generate_transactions(
    spark: SparkSession,
    length: int,
    tasks: int | None = None,
    seed: int = DEFAULT_SEED,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Generate exactly ``length`` transactions, with all columns as strings."""
    check_length(length)
    validate_task_count(tasks)
    return build_transactions(
        spark.range(0, length, numPartitions=tasks), seed, end_date
    )
