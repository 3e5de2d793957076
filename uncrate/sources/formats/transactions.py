"""Data source for synthetic transactions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uncrate.sources.formats.common import MIN_TASKS, to_record_batch, parse_task_count
from uncrate.sources.synthetic import (
    DECLINED_ONE_IN,
    DEFAULT_SEED,
    FIRST_DATE,
    MAX_AMOUNT_TENTHS,
    MERCHANT_PARTS,
    N_CARDS,
    TRANSACTION_SCHEMA,
    DigestWord,
    check_length,
    count_days,
)

_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BATCH = 65_536


class TransactionFormat(DataSource):
    """Data source for synthetic card transactions. Options: ``length``, ``partitions``, ``seed`` and ``endDate``."""

    @classmethod
    def name(cls) -> str:
        return "fake"

    def schema(self) -> str:
        return TRANSACTION_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TransactionReader(schema, self.options)


class _TransactionReader(DataSourceReader):
    """Vectorized implementation of ``build_transactions`` that produces Arrow batches."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.arrow_schema = to_arrow_schema(schema)
        self.length = int(options.get("length", "0"))
        check_length(self.length)
        self.tasks = parse_task_count(options, "partitions") or max(
            MIN_TASKS, math.ceil(self.length / _ROWS_PER_TASK)
        )
        self.seed = int(options.get("seed", DEFAULT_SEED))
        self.n_days = count_days(
            dt.date.fromisoformat(options["endDate"]) if "endDate" in options else None
        )

    def partitions(self) -> list[InputPartition]:
        bounds = [self.length * i // self.tasks for i in range(self.tasks + 1)]
        return [
            InputPartition(range(start, stop))
            for start, stop in zip(bounds, bounds[1:])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for start in partition.value[::_ROWS_PER_BATCH]:
            row_ids = range(start, min(start + _ROWS_PER_BATCH, partition.value.stop))
            yield to_record_batch(self._columns(row_ids), self.arrow_schema)

    def _columns(self, row_ids: range) -> list[pa.Array]:
        digests = b"".join(
            [
                hashlib.sha512(b"%d:%d" % (self.seed, row_id)).digest()
                for row_id in row_ids
            ]
        )
        words = np.frombuffer(digests, ">u4").reshape(len(row_ids), -1)

        def get_digest_word(word_index: int) -> np.ndarray:
            return words[:, word_index].astype(np.int64)

        def to_strings(values: np.ndarray) -> pa.Array:
            return pa.array(values).cast(pa.string())

        def sample(choices: Sequence[str], word_index: int) -> pa.Array:
            return pa.array(list(choices)).take(
                get_digest_word(word_index) % len(choices)
            )

        def concat(*parts) -> pa.Array:
            return pc.binary_join_element_wise(*parts, "")

        hex_digits = to_strings(
            np.frombuffer(
                words[:, DigestWord.ID : DigestWord.ID_VARIANT]
                .tobytes()
                .hex()
                .encode(),
                "S32",
            )
        )
        groups = [
            pc.utf8_slice_codeunits(hex_digits, start, stop)
            for start, stop in pairwise((0, 8, 12, 15, 18, 30))
        ]
        uuid_variant = sample("89ab", DigestWord.ID_VARIANT)
        amount_tenths = get_digest_word(DigestWord.AMOUNT) % MAX_AMOUNT_TENTHS + 1
        return [
            concat(
                groups[0],
                "-",
                groups[1],
                "-4",
                groups[2],
                "-",
                uuid_variant,
                groups[3],
                "-",
                groups[4],
            ),
            to_strings(get_digest_word(DigestWord.CARD) % N_CARDS + 1),
            concat(
                to_strings(amount_tenths // 10), ".", to_strings(amount_tenths % 10)
            ),
            to_strings(
                np.datetime64(FIRST_DATE)
                + get_digest_word(DigestWord.DATE) % self.n_days
            ),
            concat(
                *(
                    sample(choices, DigestWord.MERCHANT + i)
                    for i, choices in enumerate(MERCHANT_PARTS)
                )
            ),
            pc.if_else(
                pa.array(get_digest_word(DigestWord.STATUS) % DECLINED_ONE_IN == 0),
                "declined",
                "approved",
            ),
        ]
