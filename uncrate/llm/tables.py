"""Loaders for the corpus tables, each stored as ``<name>.parquet``, and train/test splits of the labels."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.filesystem import escape_glob
from uncrate.llm.byte_pairs import Vocabulary

# Schemas: documents (doc_id, text, ...), labels (doc_id, quality, toxic), benchmark (item_id, text), and
# conversations (conv_id, turn, role, text).
TABLE_NAMES = ("documents", "labels", "benchmark", "conversations")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_NAMES`` from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


class Split(NamedTuple):
    """A train/test split: the target column in ``labels`` and the fold of document ids held out from training."""

    label: str
    n_folds: int
    test_fold: int

    def held_out(self) -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % self.n_folds == self.test_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = load(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))


QUALITY_SPLIT = Split("quality", 3, 1)
TOXICITY_SPLIT = Split("toxic", 5, 0)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE ranks from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )
