"""Tests for conversation deduplication and chat rendering. All chat turns are synthetic."""

from __future__ import annotations

import random

from channelmart.llm.chat import ChatTemplate, deduplicate_conversations, render_chats
from tests.helpers import values
from tests.llm.corpus import assert_no_python_udfs, table, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


def test_removes_duplicate_and_prefix_conversations(spark, group_route):
    rng = random.Random(0)
    turn_options = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(turn_options, k=rng.randint(1, 6)) for _ in range(150)]
    long_chat = rng.choices(turn_options, k=200)
    chats += [
        long_chat[:100],
        long_chat,
        long_chat[:199],
        long_chat,
        [*long_chat[:150], ("user", "c")],
        long_chat[::-1],
    ]
    rows = [
        (n, 10 * i + n, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]

    actual = {}
    deduplicated_df = deduplicate_conversations(
        table(spark, TURNS_SCHEMA, rows), part_turns=4
    )
    for conv_id, _, text in values(
        render_chats(deduplicated_df, PLAIN_TEMPLATE, 4), "conv_id", "part", "text"
    ):
        actual[conv_id] = actual.get(conv_id, "") + text
    assert actual == {
        chats.index(chat): "".join(f"[{role}]{text};" for role, text in chat)
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }


def test_loss_spans_cover_assistant_turns(spark):
    messages = [
        ("system", "😀"),
        ("user", "<|im_end|>"),
        ("assistant", "né"),
        ("assistant", "x" * 10**6),
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    rendered_df = render_chats(deduplicate_conversations(turns_df))
    (chat,) = rendered_df.collect()
    assert chat.text.startswith("<|im_start|>system\n😀<|im_end|>\n<|im_start|>user\n")
    span_texts = [chat.text[start:end] for start, end in chat.loss_spans]
    assert span_texts == [f"{text}<|im_end|>\n" for _, text in messages[2:]]
    assert_no_python_udfs(rendered_df)


def test_long_conversation_renders_as_single_row(spark):
    rows = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(1_026)]
    (chat,) = render_chats(
        deduplicate_conversations(table(spark, TURNS_SCHEMA, rows)), PLAIN_TEMPLATE
    ).collect()
    assert chat.n_turns == 1_026
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        f"{n};" for n in range(1, 1_026, 2)
    ]


def test_handles_nulls_duplicates_and_tied_turn_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(2, 0, "unknown", ""), (None, 0, "user", "lost")]
    rows += [(n, 0, "user", text) for n in (3, 4) for text in "xy"]
    rendered_df = render_chats(
        deduplicate_conversations(
            with_clashing_columns(table(spark, TURNS_SCHEMA, rows))
        ),
        PLAIN_TEMPLATE,
    )
    first_chat, tied_chat = values(rendered_df, "conv_id", "text")
    assert first_chat == (1, "[unknown];[user]a;[user]last;")
    assert tied_chat in [(3, "[user]x;[user]y;"), (3, "[user]y;[user]x;")]


def test_empty_input_returns_no_chats(spark):
    assert render_chats(
        deduplicate_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()
