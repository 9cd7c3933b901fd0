"""Tests for quotation-based reply threading. All messages are synthetic."""

import random

from spendline.llm.quotations import format_chats, link_by_quotation
from tests.llm.support import generate_words
from tests.support import to_multiset, make_df

MESSAGES_SCHEMA = "message_id long, sent long, role string, text string"
QUESTION = (
    "How do I rotate the logs on this server? They fill the whole disk every week."
)


def collect_reply_parents(spark, texts: list[str]) -> dict[int, int]:
    """Map each reply ID to its parent ID, using each text's index as its message ID and send time."""
    messages = [(index, index, "user", text) for index, text in enumerate(texts)]
    turns_df = link_by_quotation(make_df(spark, messages, MESSAGES_SCHEMA))
    return dict(
        turns_df.filter("parent_id IS NOT NULL")
        .select("message_id", "parent_id")
        .collect()
    )


def test_links_replies_to_quoted_messages(spark):
    rewrapped_quote = "> how do I rotate the logs\r\n> on this   server? They fill the whole disk every week.\r\n"
    messages = [
        (9, 1, "user", QUESTION),
        (
            8,
            2,
            "assistant",
            f"On Monday, Kim wrote:\r\n\r\n{rewrapped_quote}\r\nUse a timer.\r\n\r\n  Or cron.",
        ),
        (7, 3, "user", f"Thanks!\n\n> Kim wrote:\n> > {QUESTION}\n>\n> Use a timer."),
        (
            6,
            4,
            "assistant",
            ">They fill the whole disk every week.\nBuy a larger disk.",
        ),
        (
            5,
            5,
            "user",
            ">> Buy a larger disk.\n> This message is missing from the archive.\nAgreed, 2 > 1.",
        ),
        (4, 0, "user", "> Use a timer.\nQuoted before it was written."),
    ]
    turns_df = link_by_quotation(make_df(spark, messages, MESSAGES_SCHEMA))
    assert to_multiset(
        turns_df, "conversation_id", "turn", "message_id", "parent_id", "text"
    ) == to_multiset(
        [
            (9, 0, 9, None, QUESTION),
            (9, 1, 8, 9, "Use a timer.\n\n  Or cron."),
            (9, 2, 7, 8, "Thanks!"),
            (6, 0, 9, None, QUESTION),
            (6, 1, 6, 9, "Buy a larger disk."),
            (6, 2, 5, 6, "Agreed, 2 > 1."),
            (4, 0, 4, None, "Quoted before it was written."),
        ]
    )
    assert to_multiset(
        format_chats(turns_df, max_turns=2).filter("conversation_id = 6"),
        "part",
        "chat",
    ) == to_multiset(
        [
            (
                0,
                f"<|im_start|>user\n{QUESTION}<|im_end|>\n<|im_start|>assistant\nBuy a larger disk.<|im_end|>\n",
            ),
            (1, "<|im_start|>user\nAgreed, 2 > 1.<|im_end|>\n"),
        ]
    )


def test_reconstructs_long_thread_with_fully_quoted_history(spark):
    rng, messages, history = random.Random(4), [], ""
    turn_texts = [
        " ".join(generate_words(rng, 50_000 if turn == 18 else 6)) for turn in range(20)
    ]
    for turn, text in enumerate(turn_texts):
        history = "\n".join([text, *(f"> {line}" for line in history.splitlines())])
        messages.append((-turn, turn, "user", history))
    chat_rows = format_chats(
        link_by_quotation(make_df(spark, messages, MESSAGES_SCHEMA))
    ).collect()
    assert [[message.text for message in row.messages] for row in chat_rows] == [
        turn_texts
    ]


def test_handles_edge_case_rows_threads_and_column_name_collisions(spark):
    messages = [
        (1, None, None, "Hello.", None),
        (1, None, None, "Hello.", None),
        (2, 5, "user", "Hello.", None),
        (3, 7, "user", "> Hello.\nFirst of a tie.", None),
        (4, 7, "user", "> Hello.\nSecond of a tie.", None),
        (5, 8, "user", "> Hello.\nAnother list.", "other"),
        (6, 9, "user", None, None),
        (None, 9, "user", "No id.", None),
    ]
    messages_df = make_df(spark, messages, f"{MESSAGES_SCHEMA}, id string")
    chats_df = format_chats(
        link_by_quotation(messages_df, thread_column="id"), template="%s: %s|"
    )
    assert dict(chats_df.select("conversation_id", "chat").collect()) == {
        1: "unknown: Hello.|user: First of a tie.|",
        2: "user: Hello.|",
        4: "unknown: Hello.|user: Second of a tie.|",
        5: "user: Another list.|",
        6: "user: |",
    }
    assert format_chats(link_by_quotation(messages_df.limit(0))).collect() == []


def test_nested_quotes_disambiguate_conversations_with_identical_turns(spark):
    texts = [
        "My printer jams.",
        "My screen is dark.",
        "Restart it.\n> My printer jams.",
        "Restart it.\n> My screen is dark.",
        "No change.\n> Restart it.\n>> My screen is dark.",
        "No change.\n> Restart it.\n>> My printer jams.",
        "Use thinner paper.\n> No change.\n>> Restart it.\n>>> My printer jams.",
        "Check the cable.\n> No change.\n>> Restart it.\n>>> My screen is dark.",
        "> Check the cable.",
        "Your message was empty.\n>> Check the cable.",
    ]
    assert collect_reply_parents(spark, texts) == {
        2: 0,
        3: 1,
        4: 3,
        5: 2,
        6: 5,
        7: 4,
        8: 7,
        9: 8,
    }


def test_prefers_full_quote_match_over_shared_passage(spark):
    footer = "This message is confidential and meant only for the people that it names."
    advice = "Try a timer."
    texts = [
        f"Hello.\n\n{footer}",
        f"{advice}\n\nGood luck.",
        f"Use cron.\n\n{footer}",
        f"> {QUESTION}\n{advice}\n\nOr buy a disk.\n\n{footer}",
        f"Goodbye.\n\n{footer}",
        f"Quotes all.\n> Use cron.\n>\n> {footer}",
        f"Quotes two passages that others wrote first.\n> {advice}\n>\n> {footer}",
        f"Quotes the footer and what it answered.\n> {footer}\n>> {QUESTION}",
    ]
    assert collect_reply_parents(spark, texts) == {5: 2, 6: 3, 7: 3}


def test_repeated_prompt_gets_its_own_replies(spark):
    answer = f"> {QUESTION}\nUse a timer."
    texts = [
        QUESTION,
        answer,
        QUESTION,
        answer,
        answer,
        QUESTION,
        QUESTION,
        QUESTION,
        answer,
        answer,
        QUESTION,
    ]
    assert collect_reply_parents(spark, texts) == {1: 0, 3: 2, 4: 2, 8: 6, 9: 7}


def test_reconstructs_duplicate_conversations_separately(spark):
    conversation = [
        ("user", QUESTION),
        ("assistant", f"> {QUESTION}\nUse cron."),
        ("user", f">> {QUESTION}\n> Use cron.\nOK."),
    ]
    messages = [
        (10 * copy_index + turn, turn, *conversation[turn])
        for copy_index in range(30)
        for turn in range(3)
    ]
    turns_df = link_by_quotation(make_df(spark, messages, MESSAGES_SCHEMA))
    expected = [
        (message_id - turn, turn, message_id) for message_id, turn, *_ in messages
    ]
    assert to_multiset(
        turns_df, "conversation_id", "turn", "message_id"
    ) == to_multiset(expected)


def test_links_short_and_partial_quotes_but_not_common_phrases(spark):
    texts = [
        "The backup failed again last night. Disk is full. Any ideas?",
        "Our printer jams whenever the tray is more than half full of paper. Any ideas?",
        "> Disk is full.\nA short sentence.",
        "> printer jams whenever the tray is\nA cut line.",
        "> backup failed\nFewer words than a shingle.",
        "> Any ideas?\nTwo people asked that.",
        "> A lost message that is more than half about other things altogether\nOnly a phrase is shared.",
        "> Yet another lost message, at some length. Disk is full.\n>> A cut line.\nThe ancestor is known.",
        "> ...\nNo words are quoted.",
    ]
    assert collect_reply_parents(spark, texts) == {2: 0, 3: 1, 4: 0, 7: 3}
