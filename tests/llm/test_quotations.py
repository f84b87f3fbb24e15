import random
import re
from collections import defaultdict

import pytest

from docketry.llm.quotations import format_conversations, link_replies
from docketry.llm.reply_order import (
    MAX_COLLECTED_MESSAGES,
    order_depth_first,
    order_short_conversations,
)
from docketry.operators.workspace import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, plan_of

# All chat turns are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    "Shall we meet on Monday at noon? Bring the slides.",
    "The printer is broken again.",
    "Ada wrote:\r\n> shall we meet on\r\n> MONDAY at noon?\r\n\r\nMonday suits me well.",
    "I have called the repair desk.",
    ">> The printer is broken again.\n > I have called the repair desk.\nThank you for that.",
    "> > Bring the slides.\n> Monday suits me well.\nSee you there.\n> Ok.\nBye 2 > 1",
    "> Nobody here ever said this.\nWho said that?",
    "> This is only said later on.\nStrange.",
    "This is only said later on.",
]


@pytest.mark.parametrize(
    "max_gathered", [MAX_COLLECTED_MESSAGES, 2], ids=["all short", "some long"]
)
def test_quotes_determine_reply_order_and_are_stripped(spark, max_gathered):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [
        rows[2],
        (2, 0, "user", "Hello there."),
        (2, 5, "bot", "> Bring the slides.\nWhich?"),
    ]
    rows += [
        (None, None, None, None),
        (None, 3, "user", EDGE_CASE_TEXTS[-1]),
        (None, 4, "user", ">"),
    ]
    messages = with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "position", "parent", "lines"
    )
    replies = link_replies(messages, max_gathered=max_gathered)
    assert not re.search("Python|Pandas|Arrow", plan_of(replies))
    assert_same_rows(
        replies.drop("role"),
        [
            (1, 0, 0, 0, None, False, THREAD[0]),
            (1, 1, 1, 1, 0, False, THREAD[1]),
            # Turn 3 has no quote, so its parent is inferred from the nested quote in turn 4.
            (1, 2, 2, 3, 1, True, THREAD[3]),
            (1, 3, 3, 4, 3, True, "Thank you for that."),
            (1, 4, 1, 2, 0, True, "Monday suits me well."),
            (1, 5, 2, 5, 2, True, "See you there.\nBye 2 > 1"),
            (1, 6, 3, 6, 5, False, "Who said that?"),
            (1, 7, 4, 7, 6, False, "Strange."),
            (1, 8, 5, 8, 7, False, THREAD[8]),
            (2, 0, 0, 0, None, False, "Hello there."),
            (2, 1, 1, 5, 0, False, "Which?"),
            (None, 0, 0, None, None, False, ""),
            (None, 1, 1, 3, None, False, EDGE_CASE_TEXTS[-1]),
            (None, 2, 2, 4, 3, False, ""),
        ],
    )

    parts = format_conversations(replies, "%.1s:%.5s|", messages_per_part=6)
    assert_same_rows(
        parts.drop("reply_to"),
        [
            (
                1,
                0,
                6,
                4,
                [0, 1, 3, 4, 2, 5],
                "u:Shall|u:The p|u:I hav|u:Thank|u:Monda|u:See y|",
            ),
            (1, 1, 3, 0, [6, 7, 8], "u:Who s|u:Stran|u:This |"),
            (2, 0, 2, 0, [0, 5], "u:Hello|b:Which|"),
            (None, 0, 3, 0, [None, 3, 4], "u:|u:long0|u:|"),
        ],
    )


def test_same_turn_messages_stay_distinct_and_ties_resolve_to_latest_source(spark):
    rows = [(1, 0, "user", "First point."), (1, 1, "user", "Other point.")]
    rows += [(1, 2, role, "> First point. Other point.") for role in ("user", "bot")]
    replies = link_replies(table(spark, rows, MESSAGES_SCHEMA)).select(
        "position", "turn", "reply_to"
    )
    assert_same_rows(replies, [(0, 0, None), (1, 1, 0), (2, 2, 1), (3, 2, 1)])


@pytest.mark.parametrize(
    "max_gathered", [MAX_COLLECTED_MESSAGES, 2], ids=["short", "long"]
)
def test_links_quote_of_any_length_to_unique_source(spark, max_gathered):
    # Synthetic cases: (earlier turns, text quoted by the reply, expected source turn or None).
    cases = [
        (["No y con.\nMore on that."], "No y con.", 0),
        (["Well. No y con. Fine."], "no y\n> CON", 0),
        (["Nt lyes. On.\nMore.", "On. Nt lyes."], "Nt lyes. On.", 0),
        (["No.", "No.", "Yes.", "Yes.", "Well. No. Yes. Fine."], "No. Yes.", 4),
        (["a\nc", "b\nc", "x\na\nb\ny"], "a\n>\n> b", 2),
        (["👍", "?!"], "👍", 0),
        (["Bring the slides.", "Bring the slides. Ok."], "Bring the slides. Ok.", 1),
        (["Ok."], "Ok.", 0),
        (["Ok.", "Ok."], "Ok.", None),
        (["So. No. Yes.", "No. Yes. So."], "No. Yes.", None),
        (["Hi."], "Ok.", None),
        (["Ok."], "Nobody here ever said this. Ok.", None),
    ]
    rows, expected = [], []
    for conv_id, (earlier_texts, quote, source_turn) in zip(
        [None, *range(len(cases))], cases
    ):
        texts = [*earlier_texts, "Something else.", f"> {quote}\nOk.", "Ok."]
        reply_turn = len(earlier_texts) + 1
        rows += [
            (conv_id, turn, "bot" if turn == reply_turn else "user", text)
            for turn, text in enumerate(texts)
        ]
        expected.append(
            (
                conv_id,
                reply_turn - 1 if source_turn is None else source_turn,
                source_turn is not None,
            )
        )
    replies = link_replies(
        table(spark, rows, MESSAGES_SCHEMA), max_gathered=max_gathered
    )
    actual = replies.where("role = 'bot'").select("conv_id", "reply_to", "linked")
    assert_same_rows(actual, expected)


def test_links_very_long_quote_to_source_message(spark):
    lines = [f"This is line {i}." for i in range(30_000)]
    texts = [
        "\n".join(lines),
        "Something else.",
        "".join(f"> {line}\n" for line in lines) + "Yes.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    replies = link_replies(table(spark, rows, MESSAGES_SCHEMA)).select(
        "turn", "reply_to", "text"
    )
    assert_same_rows(replies, [(0, None, texts[0]), (1, 0, texts[1]), (2, 0, "Yes.")])


def test_short_conversations_are_shuffled_once(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(THREAD)
    ]
    conversations = format_conversations(
        link_replies(table(spark, rows, MESSAGES_SCHEMA))
    )
    assert len(re.findall(r"\+- Exchange", plan_of(conversations))) == 1


def test_handles_empty_input(spark):
    assert (
        format_conversations(link_replies(table(spark, [], MESSAGES_SCHEMA))).count()
        == 0
    )


def test_deep_and_wide_trees_are_traversed_depth_first(spark):
    rng = random.Random(0)
    parents = {0: None, 1: None}
    children = defaultdict(list)
    for node in range(2, 120):
        parents[node] = rng.choice([0, node - 1, node - 1, rng.randrange(node)])
        children[parents[node]].append(node)

    def traverse(node, depth):
        yield node, depth
        for child in children[node]:
            yield from traverse(child, depth + 1)

    traversals = [enumerate(traverse(root, 0)) for root in (0, 1)]
    expected = [
        (node, position, depth)
        for traversal in traversals
        for position, (node, depth) in traversal
    ]
    with Workspace() as workspace:
        nodes = table(spark, parents.items(), "id long, parent long")
        assert_same_rows(order_depth_first(nodes, workspace), expected)

        roots = {node: root for root in (0, 1) for node, _ in traverse(root, 0)}
        rows = [(roots[node], node, parent) for node, parent in parents.items()]
        ordered_nodes = order_short_conversations(
            table(spark, rows, "conv_id long, id long, parent long")
        )
        assert_same_rows(ordered_nodes.select("id", "position", "depth"), expected)
