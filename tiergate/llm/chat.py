"""Format chat turns as training text with a loss mask, using only native Spark expressions.

    <s><|user|>Hello<|part|>Anyone there?</s><s><|assistant|>Yes.</s>

Consecutive turns with the same role share a block. Control strings in a text or role are escaped with
a backslash after their first character, and backslashes are doubled. This prevents turn injection
and lets `parse_turns` recover every turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.rows import left_join_as_struct, checkpoint
from tiergate.llm.text import let, null_to_empty
from tiergate.operators.narrowing import MAX_BROADCAST_KEYS

BLOCK_START = "<s><|"
ROLE_END = "|>"
NEXT_PART = "<|part|>"
BLOCK_END = "</s>"

# This template's delimiters, plus special tokens reserved by common chat model tokenizers.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

MAX_TURNS = 1024


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into a training `text` with `loss_spans`.

    Spans are half-open code point ranges covering exactly the texts of `trained_role`.
    Each output row has at most `max_turns` turns, so no conversation has to fit in a single task.
    A conversation within that limit yields one row with `is_whole` set, regardless of its turn numbers.
    A longer one yields several rows, whose texts concatenate in `segment` order to the unsplit text.
    If a block crosses a segment boundary, the later row sets `continued_role` and excludes the block from
    `n_blocks`. Turns are counted eagerly without reading their text, and only long conversations are pre-sorted.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    if max_turns < 1:
        raise InvalidRequest("a segment needs room for at least one turn")
    turn = F.col("turn").cast("long")
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    turn_struct = F.struct(
        turn.isNull().alias("unnumbered"), turn.alias("turn"), role, text
    )
    segments = _build_segments(
        turns.select("conv_id", turn_struct.alias("said")), max_turns
    )
    starts_mid_block = F.col("role_before").eqNullSafe(F.element_at("turns", 1)["role"])
    ends_mid_block = F.col("role_after").eqNullSafe(F.element_at("turns", -1)["role"])
    merged = _merge_adjacent(F.col("turns"))
    rendered = let(
        merged,
        lambda blocks: _render(blocks, trained_role, starts_mid_block, ends_mid_block),
    )
    return segments.select(
        "conv_id",
        "segment",
        "is_whole",
        F.when(starts_mid_block, F.col("role_before")).alias("continued_role"),
        F.size("turns").cast("long").alias("n_turns"),
        F.inline(F.array(rendered)),
    )


def parse_turns(
    formatted: Column | str, continued_role: Column | str | None = None
) -> Column:
    """Parse formatted text back into its original turns, as an array of `role` and `text` structs.

    If the text starts mid-block, that block's turns get `continued_role`, or a null role if it is not given.
    """

    def parse_block(block: Column) -> Column:
        def build_turns(role_and_body: Column) -> Column:
            role = F.when(~block.startswith(NEXT_PART), unescape(role_and_body[0]))
            if continued_role is not None:
                role = F.coalesce(role, continued_role)
            parts = F.split(role_and_body[1], re.escape(NEXT_PART))
            return F.transform(
                parts,
                lambda part: F.struct(role.alias("role"), unescape(part).alias("text")),
            )

        return let(F.split(block, re.escape(ROLE_END), 2), build_turns)

    start_pattern = rf"{re.escape(BLOCK_START)}|\A(?={re.escape(NEXT_PART)})"
    # The last block may be unterminated; a redundant end marker matches nothing.
    terminated = F.concat(formatted, F.lit(BLOCK_END))
    blocks = F.regexp_extract_all(
        terminated, F.lit(f"(?s)(?:{start_pattern})(.*?){BLOCK_END}"), 1
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return F.regexp_replace(text, rf"\\|(?={control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Return each segment's sorted `turns`, with the roles of the turns just before and after it."""
    turn_counts = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = checkpoint(
        turn_counts.where(F.col("count") > max_turns).select("long_id"),
        "long_conversations",
    )
    n_long = long_ids.count()
    if not n_long:
        return _group_whole_conversations(df)
    if n_long <= MAX_BROADCAST_KEYS:
        long_ids = F.broadcast(long_ids)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    split_segments = _split_conversations(
        _with_turn_positions(df.join(long_ids, is_long, "left_semi")), max_turns
    )
    return _group_whole_conversations(
        df.join(long_ids, is_long, "left_anti")
    ).unionByName(split_segments)


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    no_role = F.lit(None).cast("string")
    defaults = {
        "segment": F.lit(0).cast("long"),
        "role_before": no_role,
        "role_after": no_role,
        "is_whole": F.lit(True),
    }
    return (
        df.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .withColumns(defaults)
    )


def _split_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into segments by `place`, copying each boundary turn's role to the adjacent segment."""
    segment = F.expr(f"place div {max_turns:d}")
    pos = F.col("place") % max_turns
    role = F.col("said.role")
    segment_turns = df.select("conv_id", segment.alias("segment"), "said")
    last = df.where(pos == max_turns - 1).select(
        "conv_id", (segment + 1).alias("segment"), role.alias("role_before")
    )
    first = df.where(pos == 0).select(
        "conv_id", (segment - 1).alias("segment"), role.alias("role_after")
    )
    adjacent_roles = [F.max(name).alias(name) for name in ("role_before", "role_after")]
    return (
        segment_turns.unionByName(last, allowMissingColumns=True)
        .unionByName(first, allowMissingColumns=True)
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"), *adjacent_roles)
        .where(F.size("turns") > 0)
        .withColumn("is_whole", F.lit(False))
    )


def _with_turn_positions(df: DataFrame) -> DataFrame:
    """Add `place`, each turn's zero-based position in its conversation, using a distributed sort."""
    sorted_df = df.repartitionByRange("conv_id", "said").sortWithinPartitions(
        "conv_id", "said"
    )
    id_columns = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Checkpoint because recomputation could choose different range partition boundaries.
    indexed = checkpoint(sorted_df.withColumns(id_columns), "sorted_turns")
    partition_stats = indexed.groupBy("conv_id", "task").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("task")
    ) - F.col("size")
    join_key = F.struct("conv_id", "task")
    offsets = partition_stats.select(
        join_key.alias("key"), (n_preceding - F.col("first")).alias("shift")
    )
    joined, offset_col = left_join_as_struct(
        indexed, checkpoint(offsets, "turn_shifts"), join_key
    )
    return joined.select(
        "conv_id", "said", (F.col("serial") + F.col(offset_col)["shift"]).alias("place")
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of `role` and `texts`."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return F.when(last_block["role"] == turn["role"], merged).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render(
    blocks: Column, trained_role: str, starts_mid_block: Column, ends_mid_block: Column
) -> Column:
    def make_fragment(text: Column, in_loss_mask: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), in_loss_mask.alias("trained"))

    def render_block(block: Column, block_index: Column) -> Column:
        header = F.concat(F.lit(BLOCK_START), escape(block["role"]), F.lit(ROLE_END))
        needs_header = (block_index > 0) | ~starts_mid_block
        end_marker = F.when(
            ends_mid_block & (block_index == F.size(blocks) - 1), ""
        ).otherwise(BLOCK_END)

        def render_turn(text: Column, turn_index: Column) -> Column:
            marker = F.when((turn_index == 0) & needs_header, header).otherwise(
                NEXT_PART
            )
            return F.array(
                make_fragment(marker),
                make_fragment(escape(text), block["role"] == trained_role),
            )

        return F.array_append(
            F.flatten(F.transform(block["texts"], render_turn)),
            make_fragment(end_marker),
        )

    def update_spans(acc: Column, fragment: Column) -> Column:
        end = acc["length"] + F.length(fragment["text"])
        spans = F.array_append(
            acc["spans"], F.struct(acc["length"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("length"),
            F.when(fragment["trained"], spans).otherwise(acc["spans"]).alias("spans"),
        )

    def concat_fragments(fragments: Column) -> Column:
        no_spans = F.array().cast("array<struct<start: int, end: int>>")
        spans = F.aggregate(
            fragments,
            F.struct(F.lit(0).alias("length"), no_spans.alias("spans")),
            update_spans,
        )["spans"]
        n_blocks = (F.size(blocks) - starts_mid_block.cast("long")).alias("n_blocks")
        return F.struct(
            n_blocks,
            F.array_join(fragments["text"], "").alias("text"),
            spans.alias("loss_spans"),
        )

    return let(F.flatten(F.transform(blocks, render_block)), concat_fragments)
