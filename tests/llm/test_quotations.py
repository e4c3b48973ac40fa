"""Test quotation linking and reply ordering. All chat turns are synthetic."""

import random

import pytest

from codeloom.llm.quotations import (
    group_conversations,
    link_quotations,
    parse_quote_levels,
)
from codeloom.llm.reply_trees import reply_order
from codeloom.operators.relational import MAX_GROUP_ROWS
from tests.llm.support import VERY_LONG_TEXT, table, with_conflicting_columns
from tests.support.tables import assert_same_rows, settings, collect_tuples

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_parses_quote_levels():
    text = "Kim wrote:\n\n> Lee wrote:\n>> deep\n > > spaced\n> near\n1 > 0\n```\n>>> code\n```\nThe list:\n> item"
    assert parse_quote_levels(text) == [
        (0, ""),
        (2, "deep"),
        (2, "spaced"),
        (1, "near"),
        (0, "1 > 0"),
        (0, "```"),
        (0, ">>> code"),
        (0, "```"),
        (0, "The list:"),
        (1, "item"),
    ]


def test_sorts_branching_thread_in_reply_order_and_strips_quotes(spark):
    thread = [
        "Which tea should we order? The shop closes at five, so\nplease answer soon.",
        "> WHICH TEA   should we order?\n\nGreen, I think.",
        "On Monday, Kim wrote:\r\n> The shop closes at\r\n> five, so please answer soon.\r\n\r\nIt closes at six.",
        "> > Which tea should we order?\n> Green, I think.\nToo bitter.\n> words from elsewhere\nBlack, please.",
        "Fine with me.",
        "> It closes at six.\n> > please answer soon.",
    ]
    rows = [(1, 10 * n, "user", text) for n, text in enumerate(thread)]
    other_thread_rows = [
        (2, 0, "user", "> Later words.\nHello."),
        (2, 1, "user", "> Green, I think.\nLater words."),
    ]
    linked = link_quotations(
        table(spark, MESSAGE_SCHEMA, other_thread_rows + rows[::-1])
    )
    columns = "index", "parent", "depth", "quoted", "n_quotes", "text"
    assert collect_tuples(linked.orderBy("conv_id", "position"), *columns) == [
        (0, None, 0, [], 0, thread[0]),
        (1, 0, 1, [0], 1, "Green, I think."),
        (3, 1, 2, [0, 1], 3, "Too bitter.\n\nBlack, please."),
        (4, 3, 3, [], 0, "Fine with me."),
        (2, 0, 1, [0], 1, "It closes at six."),
        (5, 2, 2, [0, 2], 2, ""),
        (0, None, 0, [], 1, "Hello."),
        (1, 0, 1, [], 1, "Later words."),
    ]
    parts = collect_tuples(
        group_conversations(linked, part_messages=4).orderBy("conv_id", "part"),
        "messages",
    )
    assert [[message["index"] for message in part] for (part,) in parts] == [
        [0, 1, 3, 4],
        [2, 5],
        [0, 1],
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, 0, "user", f"{VERY_LONG_TEXT}\nThe very end.", 0, None),
        (None, 1, None, None, 1, 0),
        (None, 1, "user", "", 2, 1),
        (None, None, "user", "> the very end.", 3, 0),
        (7, 0, "user", "Twice.", 0, None),
        (7, 0, "user", "Twice.", 1, 0),
        (7, 1, "user", "> Twice.", 2, 0),
    ]
    linked = link_quotations(
        with_conflicting_columns(
            table(spark, MESSAGE_SCHEMA, rows),
            "message",
            "parent",
            "position",
            "thread",
        )
    )
    expected = [
        (*row[:3], "" if ">" in (row[3] or "") else row[3], *row[4:]) for row in rows
    ]
    assert_same_rows(
        collect_tuples(linked, "conv_id", "turn", "role", "text", "index", "parent"),
        expected,
    )


def test_empty_input(spark):
    assert (
        collect_tuples(
            group_conversations(link_quotations(table(spark, MESSAGE_SCHEMA, [])))
        )
        == []
    )


@pytest.mark.parametrize("task_rows", ["1000", "1"])
def test_in_task_and_join_based_reply_order_match_preorder_traversal(spark, task_rows):
    rng, nodes, expected = random.Random(0), [], []
    for size, choose_parent in [
        (1, None),
        (16, lambda n: n - 1),
        (15, lambda n: 0),
        (16, rng.randrange),
    ]:
        root = len(nodes)
        parents = {
            root + n: root + choose_parent(n) if n else None for n in range(size)
        }
        nodes += [(message, parent, root, size) for message, parent in parents.items()]
        stack = [(root, 0)]
        for position in range(size):
            message, depth = stack.pop()
            expected.append((message, position, depth))
            stack += [
                (child, depth + 1)
                for child in reversed(parents)
                if parents[child] == message
            ]
    with settings(spark, {MAX_GROUP_ROWS: task_rows}):
        result = collect_tuples(
            reply_order(
                table(spark, "message long, parent long, root long, size long", nodes)
            )
        )
    assert_same_rows(result, expected)
