"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import pytest

from keepline.functions.literals import create_literal_df
from keepline.llm.quotations import build_chats, link_quotations
from keepline.sources.scratch import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

QUESTION = (
    "Does the night train stop at the harbour? I could not find it in the timetable."
)
MESSAGES = {
    1: QUESTION,
    2: "Ann wrote:\n\n> Does the night train stop\n> at the HARBOUR? I could not find it in the timetable.\n\nIt does.",
    3: "Is the library open on Sundays in winter?",
    4: "> Is the library open on Sundays in winter?\r\nIt does.",
    5: f"Thanks!\n> Ann wrote:\n>> {QUESTION}\n> It does.",
    6: "First.\n> I could not find it in the timetable.\nSecond, as I wrote:\nsee page two.",
    7: "> A message that never arrived.\n> > Is the library open on Sundays in winter?\nAgreed.",
    8: "> Said only later, by someone else entirely.\nWhat?",
    9: "Said only later, by someone else entirely.",
    10: "> It does.\nWhich?",
}


def run_link_quotations(spark, rows):
    schema = "message_id bigint, sent_at int, text string, role string"
    messages_df = create_literal_df(spark, [(*row, "user") for row in rows], schema)
    return materialize(link_quotations(with_clashing_columns(messages_df)).drop("a.b"))


@pytest.fixture(scope="module")
def board(spark):
    rows = [(message_id, message_id, text) for message_id, text in MESSAGES.items()]
    rows += [
        rows[1],
        (None, 11, "> Which?\nThat one."),
        (12, 12, "> That one.\nI see."),
    ]
    return run_link_quotations(
        spark, rows + [(100 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_links_replies_to_parents_and_strips_quotes(board):
    columns = (
        "message_id",
        "parent_id",
        "conversation_id",
        "reply_depth",
        "turn",
        "text",
    )
    assert collect_sorted_rows(board.filter("sent_at IS NOT NULL"), *columns) == [
        (1, None, 1, 0, 0, QUESTION),
        (2, 1, 1, 1, 1, "It does."),
        (3, None, 3, 0, 0, MESSAGES[3]),
        (4, 3, 3, 1, 1, "It does."),
        (5, 2, 1, 2, 2, "Thanks!"),
        (6, 1, 1, 1, 3, "First.\n\nSecond, as I wrote:\nsee page two."),
        (7, 3, 3, 1, 2, "Agreed."),
        (8, None, 8, 0, 0, "What?"),
        (9, None, 9, 0, 0, MESSAGES[9]),
        (10, 4, 3, 2, 3, "Which?"),
        (12, None, 3, 4, 5, "I see."),
        (None, 10, 3, 3, 4, "That one."),
    ]


def test_edge_case_messages_form_separate_conversations(board):
    edge_case_rows = collect_sorted_rows(
        board.filter("sent_at IS NULL"), "message_id", "conversation_id", "turn"
    )
    assert edge_case_rows == [
        (100 + i, 100 + i, 0) for i in range(len(EDGE_CASE_TEXTS))
    ]


def test_long_conversations_are_split_at_max_turns(board):
    chats = collect_sorted_rows(
        build_chats(board.filter("conversation_id = 1"), max_turns=3),
        "part",
        "messages",
    )
    assert [[message.content[:7] for message in messages] for _, messages in chats] == [
        ["Does th", "It does", "Thanks!"],
        ["First.\n"],
    ]


def test_handles_deep_threads_long_messages_and_common_prefixes(spark):
    texts = [generate_text(20_000 if n == 3 else 8, n) for n in range(12)]
    thread = [(n, 0, f"{texts[n]}\n> {texts[n - 1] if n else ''}") for n in range(12)]
    greetings = [
        (n, 1, f"> Hello there.\nAnswer {n}" if n % 2 else "Hello there.")
        for n in range(100, 300)
    ]
    assert collect_sorted_rows(
        run_link_quotations(spark, thread + greetings),
        "message_id",
        "conversation_id",
        "reply_depth",
    ) == [
        *((n, 0, n) for n in range(12)),
        *((n, n - n % 2, n % 2) for n in range(100, 300)),
    ]


def test_link_quotations_handles_empty_input(spark):
    assert run_link_quotations(spark, []).collect() == []
