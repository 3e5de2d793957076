"""Ready-to-run report queries over the tables in ``llm.tables``. Each takes ``(spark, data_dir)``.

When an operator's output is as large as the corpus, the report returns counts and SHA-256 digests instead, which can
be used to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uncrate.llm import byte_pairs, tables
from uncrate.llm.decontamination import find_contamination
from uncrate.llm.exact import find_exact_duplicates
from uncrate.llm.passages import remove_repeated_passages
from uncrate.llm.quality import fit_quality, score_quality
from uncrate.llm.secret_scan import BASE_RULES, find_secrets
from uncrate.llm.simhash import find_near_duplicates
from uncrate.llm.suffixes import remove_repeated_bytes
from uncrate.llm.toxicity import fit_toxicity, score_toxicity

# DuckDB equivalent of ``exact_copies``, used as an independent check.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "documents")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def _select_predictions(scores: DataFrame, split: tables.Split) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        split.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of text in an earlier document."""
    return remove_repeated_passages(_load_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items matched."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _load_documents(spark, data_dir), tables.load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    hex_digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(_load_documents(spark, data_dir)).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = _load_documents(spark, data_dir)
    model = fit_quality(
        documents, tables.QUALITY_SPLIT.training_labels(spark, data_dir)
    )
    return _select_predictions(score_quality(documents, model), tables.QUALITY_SPLIT)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    tokens = byte_pairs.round_trip(F.col("text"), tables.load_vocabulary())
    return (
        _load_documents(spark, data_dir)
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            (F.length("tokens.packed_ids") / 4).cast("bigint").alias("n_tokens"),
            F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest document in each group as kept."""
    return find_exact_duplicates(
        _load_documents(spark, data_dir), keep="largest", ignore_case=True
    ).drop("identity")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = _load_documents(spark, data_dir)
    model = fit_toxicity(
        documents, tables.TOXICITY_SPLIT.training_labels(spark, data_dir)
    )
    return _select_predictions(score_toxicity(documents, model), tables.TOXICITY_SPLIT)
