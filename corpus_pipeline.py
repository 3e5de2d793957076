"""Prepare a training corpus: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``uncrate.llm.tables`` tables. All but the
last filter ``docs`` and preserve its schema. Null and empty texts score 0.5 and so pass the quality filter; one of
them remains after exact deduplication and produces no tokens. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.llm import byte_pairs, tables
from uncrate.llm.decontamination import drop_contaminated
from uncrate.llm.exact import drop_exact_duplicates
from uncrate.llm.quality import drop_low_quality, fit_quality
from uncrate.llm.simhash import drop_near_duplicates
from uncrate.scratch import run_stages


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a nearest-neighbour classifier fitted on the labelled documents in ``sf_dir``.

    All rows are kept if there are no labels.
    """
    model = fit_quality(
        tables.load(spark, sf_dir, "documents"),
        tables.QUALITY_SPLIT.training_labels(spark, sf_dir),
    )
    return drop_low_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id (nulls sort lowest)."""
    return drop_exact_duplicates(docs, keep="largest", ignore_case=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate SimHash clusters linked by Hamming distance <= 2, keeping the smallest id (nulls sort highest)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Each document is evaluated independently."""
    return drop_contaminated(docs, tables.load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and return ``(doc_id, token_ids, n_tokens)``."""
    encoded = docs.select(
        "doc_id",
        byte_pairs.encode(F.col("text"), tables.load_vocabulary()).alias("token_ids"),
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet and reading it back.

    Each output is deleted once the next is written, so at most two are stored at a time.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(tables.load(spark, sf_dir, "documents"), *stages)
