"""Convert email and forum topics into chat conversations, linking replies by quoted text. Runs entirely in the JVM.

*Messages* are rows of ``conv_id`` (the topic), ``turn`` (the posting order), ``role`` and ``text``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uncrate.functions.columns import with_column_evaluated_once, let, map_runs
from uncrate.llm.documents import text_or_empty
from uncrate.operators.ordering import with_group_position, with_position
from uncrate.operators.skew import balanced_join, many_to_many_join
from uncrate.scratch import MaterializedTable, materialize, store

PART_MESSAGES = 256

# Messages per lookup page. Paging limits skew when many messages in a topic share the same text.
_PAGE_MESSAGES = 1024

_QUOTE_MARKS = r"(?:[ \t]*+>)*+"
_SAME_QUOTE_PREFIX_LINES = rf"(?md)^({_QUOTE_MARKS}).*+(?:\n\1(?![ \t]*+>).*+)*+"
# Matches attribution lines such as "On Monday, Kim wrote:" in English, German, French or Spanish. The lookahead checks
# the last character first, which skips the verb search for nearly all other lines.
_ATTRIBUTION = (
    r"(?md)^(?=.*+(?<=[: \t]))"
    r".*(?:wrote|writes|schrieb|a écrit|escribió)[^:\n]{0,80}:[ \t]*+\n(?=[ \t\n]*+>)"
)
_SENTENCE_END = r"[.!?]"
_NEITHER_WORD_NOR_BREAK = r"[^\p{L}\p{N}.!?\n]++"


def _split_quote_blocks(text: Column) -> Column:
    """Split text into ``(level, body)`` blocks of consecutive lines with the same quote prefix.

    ``level`` is the number of quote markers, which remain in ``body``. Attribution lines are removed.
    """

    def parse_block(body: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(body, _QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(level.alias("level"), body.alias("body"))

    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    cleaned = F.regexp_replace(normalized, _ATTRIBUTION, "")
    return F.transform(
        F.regexp_extract_all(cleaned, F.lit(_SAME_QUOTE_PREFIX_LINES), 0), parse_block
    )


def _merge_blocks_by_level(stretches: Column) -> Column:
    """Merge consecutive blocks with the same quote level into ``(level, body)`` runs, ignoring marker spacing."""
    return map_runs(
        stretches,
        lambda i: stretches[i]["level"] != F.get(stretches, i - 1)["level"],
        lambda i, run: F.struct(
            stretches[i]["level"].alias("level"),
            F.array_join(run["body"], "\n").alias("body"),
        ),
    )


def _hash_sentences(run: Column) -> Column:
    """Return ``(level, hash, size)`` for each sentence in a run. A blank line also ends a sentence.

    Hashes ignore case, whitespace, quote markers and punctuation, so partial or rewrapped quotations still match.
    """
    normalized = F.regexp_replace(
        F.lower(F.replace(run["body"], F.lit(" "))), _NEITHER_WORD_NOR_BREAK, ""
    )
    unwrapped = F.replace(F.replace(normalized, F.lit("\n\n"), F.lit(".")), F.lit("\n"))

    def hash_sentence(sentence: Column) -> Column:
        fields = {
            "level": run["level"],
            "hash": F.xxhash64(sentence),
            "size": F.length(sentence),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(
        F.array_remove(F.split(unwrapped, _SENTENCE_END), ""), hash_sentence
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return ``(row, message, text, written, quotes)``: the unquoted text, its sentence hashes and quoted sentences.

    The result is materialized to keep the ``row`` id stable, since later steps identify a message by that id alone.
    """

    def hash_runs(runs: Column) -> Column:
        return F.flatten(F.transform(runs, _hash_sentences))

    message = F.struct(
        "conv_id", "turn", "role", F.unhex(F.md5(text_or_empty())).alias("digest")
    ).alias("message")
    keyed = messages.select(message, text_or_empty().alias("text"))
    unquoted = F.filter("runs", lambda run: run["level"] == 0)
    quoted = F.filter("runs", lambda run: run["level"] > 0)
    parsed = with_column_evaluated_once(
        keyed, "runs", let(_split_quote_blocks(F.col("text")), _merge_blocks_by_level)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "message",
        F.btrim(
            F.regexp_replace(F.array_join(unquoted["body"], "\n"), r"\n{3,}", "\n\n"),
            F.lit(" \t\n"),
        ).alias("text"),
        F.array_distinct(hash_runs(unquoted)["hash"]).alias("written"),
        hash_runs(quoted).alias("quotes"),
    )
    return materialize(parsed)


def _topic_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a null-safe join key."""
    return F.struct("message.conv_id").alias("topic")


def _content_key() -> Column:
    """Return the join key that identifies a sentence or passage within a topic."""
    return F.struct("topic", "hash").alias("key")


def _assign_node_ids(parsed: DataFrame) -> MaterializedTable:
    """Deduplicate messages and return ``(row, node, opens)``, with ``node`` ids sequential across all topics."""
    deduplicated = parsed.groupBy("message").agg(F.min("row").alias("row"))
    numbered = with_position(
        deduplicated,
        ["message.conv_id", F.asc_nulls_last("message.turn"), "message"],
        "node",
    )
    roots = numbered.groupBy("message.conv_id").agg(
        F.min("node").alias("node"), F.lit(True).alias("opens")
    )
    return store(numbered.join(roots, "node", "left").select("row", "node", "opens"))


def _with_latest_source(occurrences: DataFrame) -> DataFrame:
    """Return the quotation rows with ``quoted`` set to the latest earlier source node for their key, or null.

    Input rows are ``(key, node, level, ...)``. Rows with a level are quotations; rows with a null level are sources.
    """
    paged = occurrences.withColumn("page", F.floor(F.col("node") / _PAGE_MESSAGES))
    latest_source = F.max(F.when(F.col("level").isNull(), F.col("node")))
    page_window = (
        Window.partitionBy("key", "page")
        .orderBy("node")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_pages = (
        Window.partitionBy("key")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = paged.groupBy("key", "page").agg(latest_source.alias("carried"))
    carryover = pages.withColumn("carried", F.max("carried").over(prior_pages)).filter(
        F.col("carried").isNotNull()
    )
    quotations = paged.withColumn("quoted", latest_source.over(page_window)).filter(
        F.col("level").isNotNull()
    )
    joined = quotations.join(carryover.hint("merge"), ["key", "page"], "left")
    return joined.withColumn("quoted", F.coalesce("quoted", "carried")).drop(
        "page", "carried"
    )


def _match_full_quotations(messages: DataFrame) -> DataFrame:
    """Return ``(node, level, quoted)`` for the shallowest level whose sentence set equals an earlier message's."""

    def hash_passage(hashes: Column, level: Column) -> Column:
        return F.struct(
            F.xxhash64(F.sort_array(F.array_distinct(hashes))).alias("hash"),
            level.alias("level"),
        )

    def hash_quotation(level: Column) -> Column:
        return hash_passage(
            F.filter("quotes", lambda quote: quote["level"] == level)["hash"], level
        )

    quotations = F.transform(F.array_distinct("quotes.level"), hash_quotation)
    passages = F.array_append(
        quotations, hash_passage(F.col("written"), F.lit(None).cast("int"))
    )
    occurrences = messages.select("node", "topic", F.inline(passages)).select(
        _content_key(), "node", "level"
    )
    links = _with_latest_source(materialize(occurrences)).filter(
        F.col("quoted").isNotNull()
    )
    return links.groupBy("node").agg(
        F.min("level").alias("level"), F.min_by("quoted", "level").alias("quoted")
    )


def _match_partial_quotations(messages: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(node, level, quoted)``: the earlier message best matching the ``(node, level, key, size)`` sentences.

    The latest source of the rarest sentence is scored first. If it is missing any sentences, all earlier sources of
    the rarer sentences are scored too, until the total size of the remaining sentences is too small to tie its score.
    """
    quote_keys = ["node", "level"]
    is_earlier = F.col("quoted") < F.col("node")
    unquoted = messages.select(
        "topic", F.col("node").alias("quoted"), F.explode("written").alias("hash")
    )
    sources = store(
        balanced_join(
            unquoted.select(_content_key(), "quoted"),
            queries.select("key").distinct(),
            "key",
            "left_semi",
        )
    )
    counts = sources.frame.groupBy("key").agg(
        F.count("quoted").alias("n_writers"), F.min("quoted").alias("quoted")
    )
    by_rarity = Window.partitionBy(*quote_keys).orderBy("n_writers", "key")
    remaining = F.sum("size").over(
        Window.partitionBy(*quote_keys).orderBy(F.desc("n_writers"), F.desc("key"))
    )
    matched = balanced_join(queries, counts, "key").filter(is_earlier).drop("quoted")
    matched = materialize(
        matched.withColumns(
            {"remaining": remaining, "is_rarest": F.row_number().over(by_rarity) == 1}
        )
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        sentences = (
            candidates.select(*quote_keys, "quoted")
            .distinct()
            .join(matched, quote_keys)
        )
        overlap = balanced_join(sentences, sources, ["key", "quoted"], "left_semi")
        return overlap.groupBy(*quote_keys, "quoted").agg(F.sum("size").alias("score"))

    rarest = matched.filter("is_rarest").select("key", *quote_keys)
    occurrences = rarest.unionByName(
        sources.frame.withColumnRenamed("quoted", "node"), allowMissingColumns=True
    )
    scores = materialize(score_candidates(_with_latest_source(occurrences)))
    bounds = matched.join(scores.drop("quoted"), quote_keys)
    unresolved = bounds.filter(
        F.col("is_rarest") & (F.col("score") < F.col("remaining"))
    ).select(*quote_keys)
    probes = store(
        bounds.filter(F.col("score") <= F.col("remaining")).join(
            unresolved, quote_keys, "left_semi"
        )
    )
    if probes.n_rows:
        alternatives = many_to_many_join(
            probes.frame.select("key", *quote_keys), sources.frame, "key"
        ).filter(is_earlier)
        scores = scores.unionByName(score_candidates(alternatives))
    return scores.groupBy(*quote_keys).agg(
        F.max(F.struct("score", "quoted"))["quoted"].alias("quoted")
    )


def _resolve_quoted_messages(parsed: DataFrame, nodes: MaterializedTable) -> DataFrame:
    """Return ``(node, quoted, quoted_turn)``: each message's most-quoted source at its shallowest matched level.

    Each quoted sentence adds its size to the score of every earlier message in the topic that contains it unquoted.
    """
    messages = balanced_join(
        parsed.select("row", _topic_key(), "message.turn", "written", "quotes"),
        nodes,
        "row",
    )
    full_matches = materialize(_match_full_quotations(messages))
    joined = balanced_join(
        messages,
        full_matches.select("node", F.col("level").alias("settled")),
        "node",
        "left",
    )
    unresolved = F.filter(
        "quotes",
        lambda quote: F.col("settled").isNull() | (quote["level"] < F.col("settled")),
    )
    sentences = joined.select("node", "topic", F.inline(unresolved))
    queries = store(
        sentences.groupBy("node", "level", _content_key()).agg(
            F.sum("size").alias("size")
        )
    )
    links = full_matches
    if queries.n_rows:
        links = full_matches.unionByName(
            _match_partial_quotations(messages, queries.frame)
        )
        links = materialize(
            links.groupBy("node").agg(F.min_by("quoted", "level").alias("quoted"))
        )
    turns = messages.select(
        F.col("node").alias("quoted"), F.col("turn").alias("quoted_turn")
    )
    return balanced_join(links.select("node", "quoted"), turns, "quoted")


def _depth_first_order(tree: DataFrame) -> DataFrame:
    """Return preorder ``(node, position, depth)`` for a ``(node, parent)`` forest, zero-based within each tree.

    Siblings are visited in ascending order. The Euler tour enters node n at step 2n and exits at step 2n + 1. Each
    step points ``back`` to its predecessor, and pointer doubling computes the cumulative entry and exit counts. No two
    steps share a predecessor, so the joins have no hot key, and O(log n) joins suffice for any tree depth or width.
    """
    children = tree.filter(F.col("parent").isNotNull())
    prev_siblings = with_group_position(
        children, ["parent"], ["node"], ["node"]
    ).select("node", F.col("previous.node").alias("elder"))
    last_children = (
        children.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    node = F.col("node")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    entry_step = [
        2 * node,
        F.coalesce(2 * F.col("elder") + 1, 2 * F.col("parent")),
        one,
        zero,
    ]
    exit_step = [
        2 * node + 1,
        F.coalesce(2 * F.col("youngest") + 1, 2 * node),
        zero,
        one,
    ]
    columns = ["step", "back", "entries", "exits", "is_new"]
    is_new = F.lit(True)
    node_links = tree.join(prev_siblings, "node", "left").join(
        last_children, "node", "left"
    )
    steps = node_links.select(
        F.stack(F.lit(2), *entry_step, is_new, *exit_step, is_new).alias(*columns)
    )

    is_entry = F.col("step") % 2 == 0
    is_pending = F.col("back").isNotNull()
    finished = []
    while True:
        state = store(steps, goes_on=F.bool_or(is_entry & is_pending))
        finished.append(state.frame.filter(is_entry & ~is_pending & F.col("is_new")))
        if not state.metrics["goes_on"]:
            break
        predecessors = state.frame.select(
            F.col("step").alias("back"), F.struct(*columns[1:4]).alias("behind")
        )
        counts = [
            F.col(name) + F.col(f"behind.{name}") for name in ("entries", "exits")
        ]
        # Retain a finished step only while a pending step still points to it.
        advanced = ["step", "behind.back", *counts, is_new]
        retained = ["back", "behind.back", "behind.entries", "behind.exits", ~is_new]
        stacked = F.stack(F.lit(2), *advanced, *retained)
        steps = (
            state.frame.join(predecessors, "back")
            .select(stacked.alias(*columns))
            .filter(F.col("is_new") | ~is_pending)
        )
    return reduce(DataFrame.union, finished).select(
        F.shiftright("step", 1).alias("node"),
        (F.col("entries") - 1).alias("position"),
        (F.col("entries") - F.col("exits") - 1).alias("depth"),
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return ``(conv_id, position, depth, turn, quoted_turn, role, text)`` per message, with quoted text removed.

    A message's parent is the message it quotes in the same topic, given by ``quoted_turn``. If no quotation matches,
    ``quoted_turn`` is null and the parent is the previous message. ``position`` is the depth-first order, oldest reply
    first, and ``depth`` is the number of ancestors. When two messages are quoted equally, the tie goes to one that
    exactly matches the quotation, and otherwise to the later one.

    Duplicate rows and extra columns are dropped. A null ``conv_id`` is treated as a regular topic. Null turns sort
    last, and equal turns are ordered by role and text hash. Null roles are preserved. A message that is null, empty or
    only quoted text keeps its position, with an empty text. Empty input produces an empty result.
    """
    parsed = _parse_messages(messages)
    nodes = _assign_node_ids(parsed)
    links = nodes.frame.join(_resolve_quoted_messages(parsed, nodes), "node", "left")
    parent = F.when(F.col("opens").isNull(), F.coalesce("quoted", F.col("node") - 1))
    tree = materialize(
        links.select("row", "node", parent.alias("parent"), "quoted_turn")
    )
    positions = tree.join(
        _depth_first_order(tree.select("node", "parent")), "node"
    ).drop("node", "parent")
    replies = balanced_join(
        parsed.select("row", "message.*", "text").drop("digest"), positions, "row"
    )
    return replies.select(
        "conv_id", "position", "depth", "turn", "quoted_turn", "role", "text"
    )


def format_conversations(
    replies: DataFrame, part_messages: int = PART_MESSAGES
) -> DataFrame:
    """Format ``link_replies`` output as ``(conv_id, part, messages, transcript)``, splitting long conversations.

    Each message is rendered as ``<|role|>``, a newline, its text and ``<|end|>``. A null role renders as ``unknown``.
    """
    message = F.struct("position", "depth", "turn", "quoted_turn", "role", "text")
    parts = replies.groupBy(
        "conv_id", F.floor(F.col("position") / part_messages).alias("part")
    )

    def render_message(item: Column) -> Column:
        return F.format_string(
            "<|%s|>\n%s<|end|>",
            F.coalesce(item["role"], F.lit("unknown")),
            item["text"],
        )

    ordered = parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return ordered.withColumn(
        "transcript", F.array_join(F.transform("messages", render_message), "\n")
    )
