"""Build an inverted trigram index and derive the trigrams that any match of a regular expression must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. A trigram is three lowercased ASCII
characters, so one index supports patterns in either case.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncrate.functions.columns import let
from uncrate.llm.documents import select_id_and_text

# A subpattern that matches more strings than this is treated as a wildcard, which only adds candidates.
_MAX_STRINGS = 12
_CHUNK_BYTES = 4096
# Java and Python both accept nested classes, class intersections and \v, but interpret them differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\\v")


class Query(NamedTuple):
    """A boolean AND (if ``needs_all``) or OR over ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a boolean column that is true where the trigram array satisfies the query."""
        conditions = (
            (
                F.array_contains(doc_trigrams, p)
                if isinstance(p, str)
                else p.holds(doc_trigrams)
            )
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = Query(True, frozenset())


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _to_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_char_class(members: list[tuple]) -> set[str] | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    chars = {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}
    return (
        chars
        if len(chars) <= _MAX_STRINGS and all(map(str.isascii, chars))
        else MATCH_ALL
    )


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    clauses, strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            clauses += [strings, part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            clauses.append(strings)
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return (
        Query(True, frozenset(map(_to_query, [*clauses, strings])) - {MATCH_ALL})
        if clauses
        else strings
    )


def _analyze_node(opcode: object, value: object) -> set[str] | Query:
    """Return the strings a parsed regex node can match if there are few, otherwise a query that its matches satisfy."""
    if opcode in (syntax.LITERAL, syntax.IN):
        return _analyze_char_class(value if opcode is syntax.IN else [(opcode, value)])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_nodes(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_nodes(branch) for branch in value[1]]
        if (
            all(isinstance(branch, set) for branch in branches)
            and sum(map(len, branches)) <= _MAX_STRINGS
        ):
            return set().union(*branches)
        return _any_of(map(_to_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, operand = *value[:2], _analyze_nodes(value[2])
        if (min_count, max_count) == (0, 1) and isinstance(operand, set):
            return operand | {""}
        return _analyze_concatenation(
            [operand] * min(min_count, 3)
            + [MATCH_ALL] * (max_count > min(min_count, 3))
        )
    return MATCH_ALL


def _analyze_nodes(nodes: Iterable[tuple]) -> set[str] | Query:
    return _analyze_concatenation(_analyze_node(*node) for node in nodes)


def regex_to_query(pattern: str) -> Query:
    """Return a query satisfied by every text matching the Java ``pattern``, or ``MATCH_ALL`` if none can be derived."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_nodes(syntax.parse(pattern.encode())))
    except re.error:
        return MATCH_ALL


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct ``(trigram, doc_id)`` postings of the full texts, optionally restricted to ``trigrams``."""

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_BYTES + 2)
        )

    # Bytes, unlike characters, can be indexed in constant time. Chunking keeps rows small regardless of text length.
    chunk = F.explode(let(F.lower("text").cast("binary"), split_into_chunks)).alias(
        "chunk"
    )
    chunks_df = select_id_and_text(documents).select("doc_id", chunk)
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("chunk") - 2, F.lit(1)))
    )
    trigram = F.substring("chunk", F.col("at"), 3).cast("string")
    should_index = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return (
        chunks_df.withColumn("at", positions)
        .filter(should_index)
        .select(trigram.alias("trigram"), "doc_id")
        .distinct()
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``(doc_id, names)`` for documents whose postings satisfy at least one of the named queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("present")
    )
    names = F.array_compact(
        F.array(
            *(
                F.when(query.holds(F.col("present")), name)
                for name, query in queries.items()
            )
        )
    )
    return doc_trigrams.select("doc_id", names.alias("names")).filter(
        F.size("names") > 0
    )
