"""Tests for chat normalization and formatting. All chat records are synthetic."""

import json
import random

import pytest

from tests.llm.corpus import add_conflicting_columns, create_df
from tests.support import get_physical_plan, collect_tuples
from tillsift.llm.chat import (
    CHAT_LAYOUTS,
    ChatTemplate,
    normalize_turns,
    format_conversations,
    audit_conversations,
)

RECORDS_SCHEMA = "conv_id long, position long, record string"
SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def messages(turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_detects_layout_from_json_paths_and_normalizes_turns(spark):
    parts = [
        {"type": "text", "text": "A"},
        {"type": "image"},
        {"type": "text", "text": "!"},
    ]
    cases = [
        (messages(SAMPLE_TURNS), "messages", SAMPLE_TURNS),
        (messages([(None, None)]), "messages", [("", "")]),
        (
            messages([("user", "Q"), ("assistant", parts)]),
            "messages",
            [("user", "Q"), ("assistant", "A!")],
        ),
        (
            '{"conversations": [{"from": "human", "value": "Q"}, {"value": "A", "from": "gpt"}]}',
            "from_value",
            SAMPLE_TURNS,
        ),
        ('{"prompt": "Q", "completion": "A"}', "prompt_completion", SAMPLE_TURNS),
        (
            '{"meta": {"prompt": [1]}, "completion": "A", "prompt": "Q"}',
            "prompt_completion",
            SAMPLE_TURNS,
        ),
        (
            '{"instruction": "Q", "input": "", "output": "A", "system": null}',
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            '{"system": "S", "instruction": "Q", "input": "I", "output": 7}',
            "instruction_output",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "7")],
        ),
        ('{"prompt": "Q"}', None, []),
        ('{"nested": {"prompt": "Q", "completion": "A"}}', None, []),
        ("[1, {}]", None, []),
        ("{not json", None, []),
        (None, None, []),
    ]
    records_df = add_conflicting_columns(
        create_df(
            spark, RECORDS_SCHEMA, [(i, 0, case[0]) for i, case in enumerate(cases)]
        )
    )
    actual = (
        normalize_turns(records_df.selectExpr("*", "1 AS turns", "2 AS layout"))
        .orderBy("conv_id")
        .collect()
    )
    assert [
        (row.record, row.layout, [*map(tuple, row.turns)]) for row in actual
    ] == cases
    assert actual[4].fingerprint == actual[5].fingerprint != actual[6].fingerprint


def test_adversarial_text_round_trips_and_loss_mask_covers_only_assistant_turns(
    any_spark,
):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<|im_",
        "|>",
        "\n",
        "é",
        "😀",
        "$1",
        "x",
    ]
    roles = ["user", "assistant", "<|im_sep|>assistant", "", "a\nb"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in zip([None, *range(20)], [3, 90, *[4] * 19])
    }
    conversations[20] = [("assistant", "long </s> " * 50_000)]
    rows = [
        (conv_id, i, messages(turns[i : i + 3]))
        for conv_id, turns in conversations.items()
        for i in range(0, len(turns), 3)
    ]
    formatted_df = format_conversations(
        add_conflicting_columns(create_df(any_spark, RECORDS_SCHEMA, rows[::-1])),
        part_chars=1000,
    )
    parts = (
        formatted_df.withColumn("turns", template.parse(formatted_df.text))
        .orderBy("part")
        .collect()
    )

    for conv_id, turns in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == turns
        assert not any(
            token in part.text for part in conv_parts for token in template.reserved
        )
    assert sum(part.conv_id == 0 for part in parts) > 3
    assert dict(
        collect_tuples(audit_conversations(formatted_df), "conv_id", "loss_chars")
    ) == {
        conv_id: sum(len(text) for role, text in turns if role == "assistant")
        for conv_id, turns in conversations.items()
    }
    assert "Python" not in get_physical_plan(formatted_df)


def test_order_is_deterministic_with_duplicates_ties_and_null_positions(spark):
    last_record = messages([("user", "last")])
    tied_record = messages([("user", "R")])
    rows = [
        (1, None, last_record),
        (1, 0, tied_record),
        (1, 0, messages(SAMPLE_TURNS)),
        (1, 0, messages(SAMPLE_TURNS)),
        (2, 0, "{}"),
    ]
    [row] = format_conversations(
        create_df(spark, RECORDS_SCHEMA, rows),
        template=ChatTemplate("<a>", "<b>", "<c>"),
    ).collect()
    assert (
        row.text
        == "<a>user<b>Q<c><a>assistant<b>A<c>" * 2 + "<a>user<b>R<c><a>user<b>last<c>"
    )
    assert [*map(tuple, row.loss_spans)] == [(29, 1), (62, 1)]


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(create_df(spark, RECORDS_SCHEMA, []))
    ).isEmpty()


def test_rejects_ambiguous_templates_and_layouts(spark):
    with pytest.raises(ValueError, match="could complete"):
        ChatTemplate(end="##")
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            create_df(spark, RECORDS_SCHEMA, []), (*CHAT_LAYOUTS, CHAT_LAYOUTS[0])
        )
