"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Documents

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    "identity",
    "row",
    "_salt",
    "block",
    "digest",
    "fingerprint",
    "found",
    "score",
    "label",
    "kept",
    "count",
    "a.b",
)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "su",
        "ren",
        "tä",
        "vo",
        "ni",
        "bé",
        "dor",
        "fu",
        "zi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> Documents:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, extreme ids, and all UTF-8 widths."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text("a", 80)),
        (4, generate_text("a", 80)),
        (5, generate_text("a", 80).upper()),
        (6, generate_text("b", 70)),
        (6, generate_text("c", 70)),
        (None, generate_text("b", 70)),
        (None, generate_text("d", 60)),
        (None, None),
        (7, "nul\x00byte \x00\x00 😀 İstanbul ΟΔΟΣ   \x85 \x1f 漢字 " * 4),
        (8, "x"),
        (9, generate_text("long", 30_000)),
        (10, "a" * 100_000),
        (11, "again " * 20_000),
        (12, "a" * 70 + " " + "again " * 70),
        (-(2**63), generate_text("e", 60)),
        (2**63 - 2, generate_text("e", 60)),
    ]


def frame(
    spark: SparkSession, documents: Documents, id_column: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from the documents, with ``COLLIDING_COLUMNS`` added."""
    table = pa.table(
        {
            id_column: pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": pa.array([text for _, text in documents], pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def ids_and_texts(filtered_df: DataFrame) -> list[tuple]:
    """Return a filter's output as sorted (doc_id, text) pairs, asserting that the other columns are preserved."""
    assert filtered_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    rows = filtered_df.collect()
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return sorted((row[:2] for row in rows), key=repr)


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
