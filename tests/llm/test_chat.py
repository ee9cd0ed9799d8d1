"""Tests for chat formatting. All turns and attachments are synthetic."""

import random

from pyspark.sql.functions import col

from barotick.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.builders import create_file_backed_df, collect_tuples
from tests.llm.builders import get_physical_plan, with_conflicting_columns

TURN_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "|",
    ">",
    "\n",
    "$1",
    "😀",
    "\ufeff",
    "<|end|>",
    "<|body|>",
    "<\\|turn|>",
    "</s>",
    "[INST]",
]


def said(text):
    return {"type": "text", "text": text}


def collect_conversations(formatted_df):
    turns_col = parse_turns(col("formatted"))
    loss_text_col = extract_loss_text(col("formatted"), col("loss_spans"))
    rows = collect_tuples(
        formatted_df.select("conv_id", "segment", turns_col, loss_text_col)
    )
    return {
        (conv_id, segment): ([tuple(turn.values()) for turn in turns], loss_text)
        for conv_id, segment, turns, loss_text in rows
    }


def test_flattens_all_part_types_in_order(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    turns = [
        (1, 1, "assistant", [said("Look:"), document, said("<|image|>")]),
        (1, 0, "user", [image, said("Hi"), audio]),
    ]
    [row] = format_conversations(
        create_file_backed_df(spark, turns, TURN_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<s><|turn|>user<|body|><|image|>\nHi\n<|audio|><|end|>"
        "<|turn|>assistant<|body|>Look:\n<|document|>\n<\\|image|><|end|></s>"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 1024),
    ]
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Look:",
        "<\\|image|>",
    ]
    assert row.expanded_tokens == 2 + 2 * (4 + 2) + (3 + 38 + 1024) + (1 + 2 + 3)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    turns = [
        (conv_id, turn_index, role, [said(body)])
        for conv_id, chat in chats.items()
        for turn_index, (role, body) in enumerate(chat)
    ]
    formatted_df = format_conversations(
        create_file_backed_df(spark, rng.sample(turns, len(turns)), TURN_SCHEMA)
    )
    assert collect_conversations(formatted_df) == {
        (conv_id, 0): (
            chat,
            "".join(body for role, body in chat if role == "assistant"),
        )
        for conv_id, chat in chats.items()
    }
    assert all(
        text.count("</s>") == 1 and "[INST]" not in text
        for (text,) in collect_tuples(formatted_df, "formatted")
    )


def test_formats_edge_cases_with_one_shuffle_and_no_python_udfs(spark):
    long_text = "<" + "\\" * 500_000 + "é" * 500_000
    turns = [
        (1, None, "assistant", [said("last")]),
        (1, 0, "user", [said("b")]),
        *[(1, 0, "user", [said("a")])] * 2,
    ]
    turns += [(None, 0, None, None), (None, 1, "user", [])]
    turns += [(None, 2, "assistant", [None]), (None, 3, "x", [said(None)])]
    turns_df = with_conflicting_columns(
        create_file_backed_df(
            spark, [*turns, (2, 0, "assistant", [said(long_text)])], TURN_SCHEMA
        )
    )
    plan = get_physical_plan(format_conversations(turns_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert collect_conversations(format_conversations(turns_df)) == {
        (1, 0): (
            [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "last")],
            "last",
        ),
        (None, 0): ([("", ""), ("user", ""), ("assistant", ""), ("x", "")], ""),
        (2, 0): ([("assistant", long_text)], long_text),
    }


def test_missing_or_invalid_attachment_sizes_use_fallback_token_count(spark):
    parts = [
        {"type": "image"},
        {"type": "image", "width": -90, "height": -90},
        {"type": "document", "pages": 0},
    ]
    parts += [
        {"type": "audio", "seconds": seconds}
        for seconds in (float("nan"), float("inf"), -1.0)
    ]
    [row] = format_conversations(
        create_file_backed_df(spark, [(1, 0, "user", parts)], TURN_SCHEMA),
        PartVisitor(unsized_tokens=7),
    ).collect()
    assert [attachment.tokens for attachment in row.attachments] == [7] * 6


def test_splits_long_conversation_into_segments(spark):
    turns_df = create_file_backed_df(
        spark,
        [
            (1, turn_index, "assistant", [said(str(turn_index))])
            for turn_index in range(5)
        ],
        TURN_SCHEMA,
    )
    segments = collect_conversations(format_conversations(turns_df, segment_turns=2))
    assert {key: loss_text for key, (_, loss_text) in segments.items()} == {
        (1, 0): "01",
        (1, 1): "23",
        (1, 2): "4",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            format_conversations(create_file_backed_df(spark, [], TURN_SCHEMA))
        )
        == []
    )
