"""Conversations rebuilt from made-up messages that quote each other."""

from __future__ import annotations

from shelfscan.llm.quotes import conversations_from_quotes, roots
from tests.llm.conftest import ODD_ROWS

SCHEMA = "message_id long, sent long, text string"
# Made-up messages: a thread of four with a branch, a common phrase, and a stranger.
MESSAGES = [
    (1, 1, "Shall we meet on Monday?\n\nThanks"),
    (2, 2, "> Shall we  meet on monday?\n>\n> Thanks\n\nTuesday suits me better."),
    (3, 3, "> > Shall we meet on Monday?\n>\n> Tuesday suits me better.\n\nThen Tuesday it is."),
    (4, 4, ">> Tuesday suits me better.\n> Then Tuesday it is.\n\nGreat."),
    (5, 5, "> Tuesday suits me better.\n\nNot for me."),
    (6, 6, "Something else.\n\nThanks"),
    (7, 7, "> A text nobody wrote\n\nWho said this?"),
]


def test_replies_follow_quotes(spark):
    found = {r.message_id: r for r in conversations_from_quotes(spark.createDataFrame(MESSAGES, SCHEMA)).collect()}
    assert {n: r.parent_id for n, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: 2, 6: None, 7: None}
    assert {n: (r.conversation_id, r.depth) for n, r in found.items()} == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 2), 6: (6, 0), 7: (7, 0)}
    assert found[3].text == "Then Tuesday it is."
    assert found[1].text == "Shall we meet on Monday?\n\nThanks"


def test_common_passages_lead_to_their_own_conversation(spark):
    # Made-up messages: short answers that several threads share, told apart by what else is quoted.
    messages = [
        (1, 1, "Is the red shelf full?"),
        (2, 1, "Is the blue shelf full?"),
        (3, 2, "> Is the red shelf full?\n\nYes"),
        (4, 2, "> Is the blue shelf full?\n\nYes"),
        (5, 3, "> > Is the red shelf full?\n> Yes\n\nThanks"),
        (6, 3, "> > Is the blue shelf full?\n> Yes\n\nThanks"),
        (7, 4, "> > > Is the blue shelf full?\n> > Yes\n> Thanks\n\nBye"),
        # Only all three passages together name the writer.
        (10, 1, "One\n\nTwo"),
        (11, 1, "Two\n\nThree"),
        (12, 1, "One\n\nThree"),
        (13, 1, "One\n\nTwo\n\nThree"),
        (14, 2, "> One\n>\n> Two\n>\n> Three\n\nFour"),
        # Nothing else is quoted, so the earliest writer counts.
        (20, 5, "> Yes\n\nReally?"),
    ]
    found = {r.message_id: r for r in conversations_from_quotes(spark.createDataFrame(messages, SCHEMA)).collect()}
    parents = {3: 1, 4: 2, 5: 3, 6: 4, 7: 6, 14: 13, 20: 3}
    assert {n: r.parent_id for n, r in found.items()} == {n: parents.get(n) for n, *_ in messages}
    assert (found[7].conversation_id, found[7].depth) == (2, 3)


def test_odd_rows(odd, empty):
    def built(rows):
        return conversations_from_quotes(rows.withColumnRenamed("doc_id", "message_id").selectExpr("*", "CAST(NULL AS long) AS sent"))

    found = built(odd).collect()
    assert sorted(r.message_id for r in found) == sorted({i for i, _ in ODD_ROWS if i is not None})
    assert all(r.conversation_id == r.message_id and r.depth == 0 for r in found)
    assert built(empty).count() == 0


def test_long_and_short_threads_lead_to_their_first_message(spark):
    # Made-up links: a thread of 37 messages, two branches off it, and a pair.
    parents = {n: n - 1 for n in range(2, 38)} | {50: 5, 51: 50, 61: 60}
    found = {r.id: (r.root, r.depth) for r in roots(spark.createDataFrame(list(parents.items()), "id long, parent long")).collect()}
    expected = {}
    for message in parents:
        at, depth = message, 0
        while at in parents:
            at, depth = parents[at], depth + 1
        expected[message] = (at, depth)
    assert found == expected
