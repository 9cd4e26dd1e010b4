"""Tests for chat layout parsing and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_native_plan
from tests.shop import make_df_from_tuples
from tillflow.llm.chat_layouts import ChatLayout, FixedRoleSpec, with_turns
from tillflow.llm.chat_template import (
    ChatTemplate,
    format_chats,
    extract_masked_texts,
    parse_turns,
    compute_round_trip_digests,
)

RECORDS_SCHEMA = "conv_id bigint, turn bigint, record string"
EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORDS_BY_LAYOUT = {
    "messages": {
        "id": 1,
        "messages": [
            {"content": "Hi", "role": "user"},
            {"role": "assistant", "content": "Hello"},
        ],
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "prompt": {
        "completion": "Hello",
        "prompt": "Hi",
        "meta": {"tags": ["a", {"b": 1}]},
    },
    "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    "question": {"question": "Hi", "answer": "Hello"},
}


def make_turn_json(role: str | None, text: str | None) -> str:
    return json.dumps({"role": role, "text": text})


def converted(spark, records: list, **options) -> list:
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    records_df = make_df_from_tuples(
        spark,
        RECORDS_SCHEMA,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
    )
    return sorted(
        with_turns(records_df.withColumn("turns", lit("mine")), **options).collect()
    )


def test_all_layouts_parse_to_same_turns(spark):
    actual = converted(spark, list(RECORDS_BY_LAYOUT.values()))
    assert [(row.layout, row.turns) for row in actual] == [
        (name, EXPECTED_TURNS) for name in RECORDS_BY_LAYOUT
    ]


def test_concatenates_optional_fields_and_content_parts(spark):
    parts = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "tool", "content": None},
                {"content": "c"},
            ]
        },
    ]
    assert [row.turns for row in converted(spark, records)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("user", "a\nb"), ("tool", ""), ("", "c")],
    ]


def test_unknown_layout_keeps_row_and_fingerprint_and_parses_once_declared(spark):
    records = [
        {"q": {"body": "Hi"}, "a": "Hello"},
        {"a": "x", "q": {"body": "y"}},
        {"q": "z"},
        '{"cut',
        None,
        "[1]",
    ]
    actual = converted(spark, records)
    assert {(row.layout, row.turns) for row in actual} == {(None, None)} and len(
        actual
    ) == len(records)
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint

    forum_layout = ChatLayout(
        "forum",
        (FixedRoleSpec("user", ("q.body",)), FixedRoleSpec("assistant", ("a",))),
    )
    assert converted(spark, records, layouts=[forum_layout])[0].turns == EXPECTED_TURNS


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("[x]",)),
    ],
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&#",
        "&#60;",
        "&#38;#",
        "&",
        "#",
        "<",
        "/s>",
        "<|",
        *"\n\\\ufeff\U0001f600a",
    ]
    roles = ["user", "assistant", "assistant", "</s><|text|>", ""]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(num_turns)
        ]
        for num_turns in [*range(1, 20), 5000]
    ]
    chats.append([("assistant", "é" * 2_000_000)])
    rows = [
        (conv_id, turn, make_turn_json(*message))
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        make_df_from_tuples(spark, RECORDS_SCHEMA, rows), template
    )
    assert_native_plan(formatted_df)

    text = col("formatted")
    mask = col("loss_mask")
    parsed_df = formatted_df.select(
        "conv_id",
        text,
        mask,
        parse_turns(text, template),
        extract_masked_texts(text, mask, template),
    )
    for chat, (_, formatted_text, spans, turns, target_texts) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert turns == chat
        assert target_texts == [
            content for role, content in chat if role == "assistant"
        ]
        assert list(map(formatted_text.count, template.controls)) == [len(chat)] * 3 + [
            0
        ] * len(template.reserved)
        assert all(
            formatted_text.startswith(template.turn_end, span.end) for span in spans
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, make_turn_json("assistant", "last")),
        (1, 0, make_turn_json("user", "b")),
        (1, 0, make_turn_json("user", "a")),
        (1, 1, make_turn_json("assistant", None)),
        *[(1, 2, make_turn_json(None, "twice"))] * 2,
        (None, 0, "not JSON"),
    ]
    digests_df = compute_round_trip_digests(
        format_chats(make_df_from_tuples(spark, RECORDS_SCHEMA, rows))
    ).drop("formatted_chars")
    serialized_turns = (
        b"user\na\nuser\nb\nassistant\n\n\ntwice\n\ntwice\nassistant\nlast\n"
    )
    empty_digest = sha256().hexdigest()
    expected = [
        (1, 6, sha256(serialized_turns).hexdigest(), 4, sha256(b"last").hexdigest(), 0),
        (None, 0, empty_digest, 0, empty_digest, 1),
    ]
    assert_same_rows(digests_df, expected)


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_df_from_tuples(spark, RECORDS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "controls",
    [
        ("<a>", "a>", "</s>"),
        ("<<", "<b>", "</s>"),
        ("<a", "<ab", "</s>"),
        ("", "<b>", "<c>"),
    ],
)
def test_template_rejects_overlapping_control_tokens(controls):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(*controls, reserved=())
