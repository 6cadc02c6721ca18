"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchledger.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from pitchledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PYTHON_OPERATORS,
    add_conflicting_columns,
)
from tests.support import get_final_plan, make_df

TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n")]


def round_trip(spark, rows, template=ChatTemplate()):
    formatted_df = format_conversations(
        add_conflicting_columns(make_df(spark, SCHEMAS["conversations"], rows)),
        template,
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": extract_loss_text(
                F.col("formatted"), F.col("loss_spans"), template
            ),
        }
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 2, "user", "&#60; <"),
    ]
    assert round_trip(spark, rows)[1].formatted == (
        "[INST]user[/INST]a < b & [c]</s>"
        "[INST]assistant[/INST]&#60;/s>&#91;INST] ok &#91;/INST]</s>"
        "[INST]user[/INST]&#38;#60; &#60;</s>"
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_turns_round_trip_exactly(spark, template):
    rng = random.Random(1)
    markers = [template.open, template.separator, template.close]
    fragments = [
        *markers,
        *(marker[:3] for marker in markers),
        *(marker[3:] for marker in markers),
    ]
    fragments += ["&", "#60;", "&#60;", "&#38;", "&#91;", "\n", "😀", "\\", "x"]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(1, 5))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("assistant", text or "") for text in (*EDGE_CASE_TEXTS, LONG_TEXT)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    results = round_trip(spark, rng.sample(rows, len(rows)), template)
    for conv_id, turns in conversations.items():
        example = results[conv_id]
        assert [tuple(turn) for turn in example.turns] == turns
        assert example.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [example.formatted.count(marker) for marker in markers] == [
            len(turns)
        ] * 3
        for start, length, byte_start, byte_length in example.loss_spans:
            span_bytes = example.formatted.encode()[
                byte_start : byte_start + byte_length
            ]
            assert example.formatted[start : start + length].encode() == span_bytes


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    results = round_trip(
        spark, [*rows, (1, 0, None, None), (None, 0, "assistant", None)]
    )
    assert [turn.role + ":" + turn.text for turn in results[1].turns] == [
        ":",
        "user:a",
        "user:a",
        "user:b",
        "user:last",
    ]
    assert (
        results[1].loss_spans,
        results[None].trained,
        len(results[None].loss_spans),
    ) == ([], "", 1)


def test_malformed_text_parses_to_null(spark):
    malformed = [
        "x",
        "[INST]a[/INST]b",
        "x[INST]a[/INST]b</s>",
        "[INST]a[INST]b</s>",
        "[INST]a[/INST]b[/INST]</s>",
        None,
    ]
    texts_df = make_df(spark, "text string", [(text,) for text in malformed])
    assert [
        row[0] for row in texts_df.select(ChatTemplate().parse(F.col("text"))).collect()
    ] == [None] * len(malformed)


@pytest.mark.parametrize("markers", [("", "b", "c"), ("a", "a", "c"), ("&a", "b", "c")])
def test_template_rejects_invalid_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_input_returns_no_examples(spark):
    assert round_trip(spark, []) == {}


def test_formatting_uses_one_shuffle_and_no_python_operators(spark):
    plan = get_final_plan(
        format_conversations(
            make_df(spark, SCHEMAS["conversations"], [(1, 0, "user", "hi")])
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1 and not PYTHON_OPERATORS.search(
        plan
    )
