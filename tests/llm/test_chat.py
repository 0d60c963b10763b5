"""Tests for conversation formatting. All turns defined here are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_executed_plan, generate_text
from tiergate.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tiergate.llm.queries import CONVERSATIONS_SCHEMA, read_conversations
from tiergate.sources.literals import literal_frame


def formatted(spark, rows, **options):
    result = format_conversations(
        literal_frame(spark, rows, CONVERSATIONS_SCHEMA), **options
    )
    parsed_columns = {
        "turns": parse_turns("text", "continued_role"),
        "loss": extract_loss_texts("text", "loss_spans"),
    }
    return result.withColumns(parsed_columns).orderBy("conv_id", "segment").collect()


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 3, "assistant", "é🙂"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "</s>"),
    ]
    (row,) = formatted(spark, rows)
    assert (
        row.text == r"<s><|user|>Hi<|part|><\/s></s><s><|assistant|>Yes<|part|>é🙂</s>"
    )
    assert (row.n_turns, row.n_blocks) == (4, 2)
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes", "é🙂"]


def test_control_strings_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        *CONTROL_STRINGS,
        "<|part|>",
        "\\",
        "\\\\",
        "<",
        ">",
        "|",
        "/s",
        "$1",
        "\n",
        "🙂",
        "a",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    for row, turns in zip(
        formatted(spark, rng.sample(rows, len(rows))), conversations, strict=True
    ):
        assert row.turns == turns
        assert row.loss == [text for role, text in turns if role == "assistant"]
        assert (
            row.text.count("<s>") == row.text.count("</s>") == row.n_blocks
            and "[INST]" not in row.text
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, None, "assistant", long_text),
    ]
    result = formatted(spark, [*rows, (None, 0, "assistant", None)])
    assert [(row.conv_id, row.turns, row.loss) for row in result] == [
        (None, [("assistant", "")], [""]),
        (
            1,
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", ""),
                ("assistant", long_text),
            ],
            [long_text],
        ),
    ]


def test_segments_respect_max_turns(spark):
    rows = [(1, i, "user", f"{i:02}") for i in range(10)] + [
        (2, 0, "user", f"{i:02}") for i in range(10)
    ]
    result = formatted(spark, rows, max_turns=4)
    assert [row.n_turns for row in result] == [4, 4, 2] * 2
    assert [turn.text for row in result for turn in row.turns] == [
        text for *_, text in rows
    ]


def test_short_conversation_is_one_row_regardless_of_turn_indices(spark):
    # Synthetic turns.
    rows = [
        (1, turn_index, "user", text)
        for turn_index, text in zip([-1, 1000, 2000, None], "abcd")
    ]
    (row,) = formatted(spark, rows)
    assert (row.text, row.n_blocks) == (
        "<s><|user|>a<|part|>b<|part|>c<|part|>d</s>",
        1,
    )


@pytest.mark.parametrize("max_turns", [1, 4])
def test_concatenated_segments_match_unsplit_conversation(spark, setting, max_turns):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic turns.
    rng = random.Random(5)
    turn_indices = [None, 0, 0, 0, *range(-5000, 20_000, 999)]
    roles = ["user", "assistant", "assistant", None, "<|part"]
    texts = [None, "a", "b\n", "é🙂", "<|part|>", "</s", "<", "\\", *CONTROL_STRINGS]
    turn_counts = {None: 150, 1: 1, 2: 4, 3: 5, 4: 8, 5: 151}
    rows = [
        (conv_id, *map(rng.choice, (turn_indices, roles, texts)))
        for conv_id in turn_counts
        for _ in range(turn_counts[conv_id])
    ]
    segments = formatted(spark, rows, max_turns=max_turns)
    for unsplit, n_turns in zip(
        formatted(spark, rows), turn_counts.values(), strict=True
    ):
        conv_segments = [row for row in segments if row.conv_id == unsplit.conv_id]
        assert [row.n_turns for row in conv_segments] == [
            min(max_turns, n_turns - i) for i in range(0, n_turns, max_turns)
        ]
        assert {row.is_whole for row in conv_segments} == {n_turns <= max_turns}
        assert "".join(row.text for row in conv_segments) == unsplit.text
        assert sum(row.n_blocks for row in conv_segments) == unsplit.n_blocks
        assert [turn for row in conv_segments for turn in row.turns] == unsplit.turns
        assert [text for row in conv_segments for text in row.loss] == unsplit.loss


def test_handles_empty_input_and_extra_columns(spark):
    assert formatted(spark, []) == []
    turns_df = literal_frame(spark, [(1, 0, "user", "a")], CONVERSATIONS_SCHEMA)
    extra_columns_df = turns_df.withColumns(
        {
            name: F.lit("x")
            for name in ("said", "stretch", "turns", "segment", "loss_spans")
        }
    )
    assert (
        format_conversations(extra_columns_df).collect()
        == format_conversations(turns_df).collect()
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        format_conversations(read_conversations(spark, sample_dir))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
