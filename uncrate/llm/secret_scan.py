"""Scan for credentials entirely in the JVM: a trigram index selects candidates, and each rule's regex verifies them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once, let, running_totals
from uncrate.llm import trigrams
from uncrate.llm.documents import select_id_and_text
from uncrate.operators.skew import balanced_join


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. The full match is reported, but only if capture group ``group`` has
    at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access keys and long hex strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in well-known public formats. With the index, each additional rule adds very little cost.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]{6,}@"),
)


def _find_match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Compute a rule's spans from cumulative match and gap lengths, since Spark does not return match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def build_spans(sizes: Column) -> Column:
        gaps = get_lengths(F.slice(F.split(text, rule.pattern), 1, F.size(sizes)))
        matches = F.arrays_zip(
            let(
                F.zip_with(gaps, sizes, lambda gap, size: gap + size), running_totals
            ).alias("end"),
            sizes.alias("size"),
            get_lengths(
                F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            ).alias("judged"),
        )
        return F.transform(
            F.filter(matches, lambda match: match["judged"] >= rule.min_length), to_span
        )

    def to_span(match: Column) -> Column:
        fields = {
            "start": match["end"] - match["size"],
            "rank": rank,
            "end": match["end"],
            "kind": rule.kind,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    match_lengths = get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0))
    return let(
        match_lengths, lambda sizes: F.when(F.size(sizes) > 0, build_spans(sizes))
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, with a ``(kind, start, end)`` span for each detected credential.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start and then by rule order, and
    spans from different rules may overlap. Null or empty text has no spans. Rows with null or duplicate ids are
    scanned independently.

    A rule runs only on documents whose postings satisfy its trigram query, or on all documents if it has no required
    trigrams. Pass a saved ``trigrams.build_index`` result for these documents as ``index`` to reuse it when rules
    change. Otherwise, only the trigrams needed by ``rules`` are indexed.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each its own kind")
    texts = select_id_and_text(documents)
    queries = {rule.kind: trigrams.regex_to_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index_queries:
        if index is None:
            index = trigrams.build_index(
                texts,
                set().union(*(query.trigrams() for query in index_queries.values())),
            )
        join_key = F.struct("doc_id").alias("null_safe_id")
        candidates = trigrams.candidates(index, index_queries).select(join_key, "names")
        texts = balanced_join(
            texts.select("*", join_key), candidates, "null_safe_id", "left"
        )

    def apply_rule(rank: int, rule: Rule) -> Column:
        is_candidate = (
            F.array_contains("names", rule.kind)
            if rule.kind in index_queries
            else F.lit(True)
        )
        return F.when(is_candidate, _find_match_spans(F.col("text"), rule, rank))

    scanned = with_column_evaluated_once(
        texts,
        "by_rule",
        F.array(*(apply_rule(rank, rule) for rank, rule in enumerate(rules))),
    )
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact("by_rule"))),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))
