import random
from collections import Counter

import pytest

from cardwatch.llm import chats
from cardwatch.llm.trees import depth_first_positions
from cardwatch.session import materialize, create_small_df
from tests.llm.support import generate_text, table

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
CODE = "Try:\n```\n>>> print(1)\n```\nDone."
LONG_TEXT = generate_text(0, 50_000)
# All turns are synthetic test data.
ROWS = [
    (1, 0, "ann", "Where shall we meet? The café is closed on Mondays."),
    (1, 1, "bob", "The library has a room."),
    (
        1,
        2,
        "cy",
        "On Monday, Ann wrote:\n> the CAFÉ is closed\n>  on Mondays.\n\nNot in summer.",
    ),
    (1, 3, "ann", "> > Where shall we meet?\n> The library has a room.\nBooked it."),
    (1, 3, "ann", "> > Where shall we meet?\n> The library has a room.\nBooked it."),
    (1, 4, "dee", "Since when?"),
    (1, 5, "cy", ">> Not in summer.\n> Since when?\nSince May."),
    (2, 0, None, CODE),
    (2, 1, "bob", "> The library has a room."),
    (2, None, "cy", None),
    (None, 7, "ann", LONG_TEXT),
    (None, 8, "bob", f"> {LONG_TEXT.splitlines()[-1]}\r\nAgreed."),
    (3, 0, "ann", "tied"),
    (3, 0, "bob", ""),
]


@pytest.fixture(scope="module")
def threaded(spark):
    return materialize(
        chats.thread_messages(table(spark, ROWS, CHAT_SCHEMA)), "threads"
    )


def get_ordered_turns(threaded_df, conv_id) -> list[tuple]:
    rows = sorted(
        (row for row in threaded_df.collect() if row.conv_id == conv_id),
        key=lambda row: row.position,
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    return [(row.turn, row.reply_to, row.linked_by, row.text) for row in rows]


def test_replies_are_threaded_under_quoted_messages(threaded):
    assert get_ordered_turns(threaded, 1) == [
        (0, None, None, ROWS[0][3]),
        (1, 0, "nested quote", "The library has a room."),
        (3, 1, "quote", "Booked it."),
        (2, 0, "quote", "Not in summer."),
        (4, 2, "nested quote", "Since when?"),
        (5, 4, "quote", "Since May."),
    ]


def test_handles_code_blocks_cross_conversation_quotes_nulls_ties_and_long_texts(
    threaded,
):
    assert get_ordered_turns(threaded, 2) == [
        (0, None, None, CODE),
        (1, 0, "order", ""),
        (None, 1, "order", ""),
    ]
    assert get_ordered_turns(threaded, None) == [
        (7, None, None, LONG_TEXT),
        (8, 0, "quote", "Agreed."),
    ]
    assert {text for *_, text in get_ordered_turns(threaded, 3)} == {"tied", ""}


def test_long_conversations_are_formatted_in_parts(threaded):
    parts = {
        (row.conv_id, row.part): row
        for row in chats.format_chats(threaded, messages_per_part=4).collect()
    }
    assert Counter(conv_id for conv_id, _ in parts) == {1: 2, 2: 1, 3: 1, None: 1}
    assert parts[1, 1][2:] == (
        [4, 5],
        2,
        "<|dee|>\nSince when?<|end|>\n<|cy|>\nSince May.<|end|>\n",
    )
    assert parts[2, 0].text.startswith("<|unknown|>\nTry:")


def test_depth_first_positions_match_recursive_traversal(spark):
    rng = random.Random(0)
    parents = {
        node: rng.choice([0, node - 1, rng.randrange(node)]) if node % 70 else None
        for node in range(140)
    }

    def traverse(node):
        return [
            node,
            *(
                descendant
                for child in parents
                if parents[child] == node
                for descendant in traverse(child)
            ),
        ]

    result_df = depth_first_positions(
        create_small_df(spark, list(parents.items()), "node long, parent long")
    )
    assert dict(result_df.collect()) == {
        node: position
        for root in (0, 70)
        for position, node in enumerate(traverse(root))
    }


def test_handles_empty_input(spark):
    assert (
        chats.format_chats(
            chats.thread_messages(table(spark, [], CHAT_SCHEMA))
        ).collect()
        == []
    )
