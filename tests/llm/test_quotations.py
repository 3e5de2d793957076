"""Tests for linking replies to the messages they quote. All messages are synthetic."""

import random

from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import generate_text
from uncrate.llm.quotations import format_conversations, link_replies


def make_messages(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return messages_df.selectExpr(
        "*", "'extra' AS node", "'extra' AS position", "'extra' AS level"
    )


def test_links_partial_rewrapped_and_nested_quotes_without_python_udfs(
    spark, written_plans
):
    rows = [
        (1, 0, "ann", "Which kettle is best? Mine has started to leak at the base."),
        (
            1,
            1,
            "bo",
            "On Monday, Ann wrote:\r\n> WHICH kettle\r\n> is best?\r\n\r\nThe steel one.",
        ),
        (
            1,
            2,
            "cy",
            "> Mine has started to leak\n>   at the base.\nThat can be mended: 2 > 1.",
        ),
        (
            1,
            3,
            "ann",
            "Thanks!\nBo wrote:\n> The steel one.\n> Ann wrote:\n> > Mine has started to leak at the base.",
        ),
        (
            1,
            4,
            "di",
            "> Something from a lost message.\n>> That can be mended: 2 > 1.\nAgreed.",
        ),
        (1, 5, "ed", "No quotation, as the manual wrote:\n\nnone."),
        (1, 6, "flo", "> A later message.\nToo early."),
        (1, 7, "gil", "A later message."),
        (2, 0, "hal", "> The steel one.\nAnother topic."),
    ]
    replies_df = link_replies(make_messages(spark, rows))
    assert_same_rows(
        replies_df,
        [
            (1, 0, 0, 0, None, "ann", rows[0][3]),
            (1, 1, 1, 1, 0, "bo", "The steel one."),
            (1, 2, 2, 3, 1, "ann", "Thanks!"),
            (1, 3, 1, 2, 0, "cy", "That can be mended: 2 > 1."),
            (1, 4, 2, 4, 2, "di", "Agreed."),
            (1, 5, 3, 5, None, "ed", rows[5][3]),
            (1, 6, 4, 6, None, "flo", "Too early."),
            (1, 7, 5, 7, None, "gil", "A later message."),
            (2, 0, 0, 0, None, "hal", "Another topic."),
        ],
    )
    assert not any(
        "Python" in plan or "InArrow" in plan
        for plan in [*written_plans, physical_plan(replies_df)]
    )


def test_matches_multiline_sentence_with_inconsistent_quote_marker_spacing(spark):
    rows = [
        (1, 0, "ann", "The lid does not close any more."),
        (1, 1, "bo", "Unrelated."),
        (
            1,
            2,
            "cy",
            "Ann wrote: \t\r>> The lid does\r > > not close\r>\t> any more.\r\rOil it.\n> Lost.\n\n>\nGently.",
        ),
    ]
    assert_same_rows(
        link_replies(make_messages(spark, rows)).select("turn", "quoted_turn", "text"),
        [(0, None, rows[0][3]), (1, None, "Unrelated."), (2, 0, "Oil it.\n\nGently.")],
    )


def test_shared_sentence_counts_towards_every_source_message(spark, monkeypatch):
    monkeypatch.setattr("uncrate.llm.quotations._PAGE_MESSAGES", 4, raising=False)
    # The footer and the turns are synthetic.
    footer = "This message is meant only for the members of the kettle club."
    texts_and_quoted_turns = [
        (f"Hello. {footer}", None),
        (f"Yes, Friday. {footer}", None),
        (f"Bring tea. And cups. {footer}", None),
        ("Odd.", None),
        ("Bring tea. Soon.", None),
        (f"> Yes, Friday. {footer}\nWhole.", 1),
        (f"> And cups. {footer}\n>> Odd.\nPartial.", 2),
        (f"> Odd. Bring tea. {footer}\nThe rarest sentence misleads.", 2),
        (f"> Not yet written. {footer}\nA tie.", 2),
        (f"Not yet written. {footer}", None),
    ]
    rows = [
        (1, turn, "user", text) for turn, (text, _) in enumerate(texts_and_quoted_turns)
    ]
    assert_same_rows(
        link_replies(make_messages(spark, rows)).select("turn", "quoted_turn"),
        [
            (turn, quoted_turn)
            for turn, (_, quoted_turn) in enumerate(texts_and_quoted_turns)
        ],
    )


def test_handles_edge_cases_and_splits_conversations_into_parts(spark):
    long_text = ".\n".join(generate_text(seed, 8) for seed in range(5000))
    rows = [
        (None, None, None, None),
        (None, 0, "user", "Hi."),
        (None, 0, "user", "Hi."),
        (None, 0, "bot", ""),
        (3, 1, "user", long_text),
        (3, 2, "bot", "> " + long_text.replace("\n", "\n> ")),
    ]
    conversations_df = format_conversations(
        link_replies(make_messages(spark, rows)), part_messages=2
    )
    assert_same_rows(
        conversations_df.select(
            "conv_id", "part", "messages.quoted_turn", "transcript"
        ),
        [
            (None, 0, [None, None], "<|bot|>\n<|end|>\n<|user|>\nHi.<|end|>"),
            (None, 1, [None], "<|unknown|>\n<|end|>"),
            (3, 0, [None, 1], f"<|user|>\n{long_text}<|end|>\n<|bot|>\n<|end|>"),
        ],
    )


def test_deduplicates_replies_to_frequently_quoted_message_without_broadcast(
    spark, as_large_data
):
    reply_rows = [
        (None, turn, "user", f"> Who is coming?\nNumber {turn} is.")
        for turn in range(1, 7)
    ]
    replies_df = link_replies(
        make_messages(spark, [(None, 0, "host", "Who is coming?"), *reply_rows] * 3)
    )
    assert_same_rows(
        replies_df.select("position", "depth", "quoted_turn", "text"),
        [
            (0, 0, None, "Who is coming?"),
            *((turn, 1, 0, f"Number {turn} is.") for turn in range(1, 7)),
        ],
    )


def test_deep_and_wide_thread_is_ordered_depth_first(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    parents = {
        turn: turn - 1 if turn < 40 else rng.choice([0, rng.randrange(turn)])
        for turn in range(1, 120)
    }
    rows = [
        (1, turn, "user", f"Note {turn}.\n> Note {parents.get(turn)}.")
        for turn in range(120)
    ]

    def traverse(turn, depth):
        yield depth, turn
        for child in (child for child, parent in parents.items() if parent == turn):
            yield from traverse(child, depth + 1)

    replies_df = link_replies(make_messages(spark, rows)).select(
        "position", "depth", "turn"
    )
    assert_same_rows(
        replies_df, [(position, *node) for position, node in enumerate(traverse(0, 0))]
    )


def test_returns_no_conversations_for_empty_input(spark):
    assert format_conversations(link_replies(make_messages(spark, []))).collect() == []
