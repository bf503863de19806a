"""Format pairs of chosen and rejected conversations for preference training.

The leading turns shared by both conversations are rendered once, as the prompt. The remaining turns
on each side form its completion, with a loss mask that is 1 on the assistant tokens to train on.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starstream.llm import arrays, corpus
from starstream.llm.tokenizing import BroadcastTokenizer
from starstream.operators.rows import join_aggregate

SECTION_TURNS = 1024

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as: opening, role, newline, text, closing, newline.

    The opening and closing special tokens use the first two ids after the tokenizer's vocabulary,
    so input text cannot inject them.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def _normalize_turns(side: str, template: ChatTemplate) -> Column:
    def normalize_field(turn: Column, name: str, default: str) -> Column:
        return make_valid_utf8(coalesce(turn[name], lit(default))).alias(name)

    return transform(
        coalesce(side, array()),
        lambda turn: struct(
            normalize_field(turn, "role", template.unknown_role),
            normalize_field(turn, "text", ""),
        ),
    )


def _count_shared_turns(chosen: str, rejected: str) -> Column:
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _apply_chat_template(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        opening = lit(template.opening)
        closing = lit(f"{template.closing}\n")
        return concat(opening, turn["role"], lit("\n"), turn["text"], closing)

    return array_join(transform(turns, render_turn), "")


def _encode_turns(
    conversations: pa.Array, tokenizer: BroadcastTokenizer, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask of each conversation.

    Roles and texts are encoded separately, so no token crosses a mask boundary.
    """
    turns = conversations.flatten()
    roles, n_turns = turns.field("role"), len(turns)
    strings = pa.concat_arrays(
        [roles, turns.field("text"), pa.array(["\n"], roles.type)]
    )
    ids, offsets = tokenizer.encoder().encode(strings)
    ids = np.append(ids, [tokenizer.size, tokenizer.size + 1]).astype(np.int32)
    offsets = np.append(offsets, offsets[-1] + [1, 2])

    role = np.arange(n_turns)
    text = np.arange(n_turns, 2 * n_turns)
    newline, opening, closing = (np.full(n_turns, 2 * n_turns + n) for n in range(3))
    layout = np.column_stack([opening, role, newline, text, closing, newline]).ravel()
    is_trained = pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False)
    loss_mask = np.outer(is_trained, [0, 0, 0, 1, 1, 0]).astype(np.int8)

    lengths = np.diff(offsets)[layout]
    turn_offsets = arrays.lengths_to_offsets(lengths)[:: loss_mask.shape[1]]
    bounds = turn_offsets[
        arrays.lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    ]
    bounds = pa.array(bounds, pa.int32())
    return (
        pa.ListArray.from_arrays(
            bounds, ids[arrays.expand_ranges(offsets[layout], lengths)]
        ),
        pa.ListArray.from_arrays(bounds, np.repeat(loss_mask.ravel(), lengths)),
    )


def _encode_pairs(
    *parts: pa.Array, tokenizer: BroadcastTokenizer, template: ChatTemplate
) -> corpus.Columns:
    columns = {}
    for name, turns in zip(_PARTS, parts):
        columns[f"{name}_ids"], columns[f"{name}_mask"] = _encode_turns(
            turns, tokenizer, template
        )
    return columns


def format_preferences(
    pairs: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    diverged: Column | bool = False,
) -> DataFrame:
    """Format rows whose ``chosen`` and ``rejected`` are arrays of (role, text), without a shuffle.

    Adds ``n_shared_turns``; ``prompt_text``, ``chosen_text`` and ``rejected_text`` with their
    ``*_ids``; ``chosen_mask`` and ``rejected_mask``, which cover the text and closing token of the
    trained role's turns; and ``usable``, true if both completions have such a turn. Rows where
    ``diverged`` is true continue conversations that already differ, so they have no prompt.

    A null conversation has no turns, null text becomes empty and a null role becomes
    ``template.unknown_role``. If the conversations are identical, or one is a prefix of the other,
    the pair is returned with an empty completion and is not usable. The package's rules for
    malformed input apply.
    """
    tokenizer = BroadcastTokenizer(pairs.sparkSession, tokenizer_file)
    temp_cols = [corpus.temp_column_name() for _ in _SIDES]
    chosen, rejected = map(col, temp_cols)
    n_shared = col("n_shared_turns")
    parts = [
        F.slice(chosen, 1, n_shared),
        *(
            F.slice(side, n_shared + 1, size(side) - n_shared)
            for side in (chosen, rejected)
        ),
    ]
    has_response = [
        array_contains(part["role"], template.trained_role) for part in parts[1:]
    ]
    rendered = (
        pairs.withColumns(
            {
                name: _normalize_turns(side, template)
                for name, side in zip(temp_cols, _SIDES)
            }
        )
        .withColumn(
            "n_shared_turns",
            when(lit(diverged), 0).otherwise(_count_shared_turns(*temp_cols)),
        )
        .withColumn("usable", has_response[0] & has_response[1])
        .withColumns(
            {
                f"{name}_text": _apply_chat_template(part, template)
                for name, part in zip(_PARTS, parts)
            }
        )
    )
    return corpus.with_arrow_columns(
        rendered,
        partial(_encode_pairs, tokenizer=tokenizer, template=template),
        parts,
        "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<tinyint>,"
        " rejected_ids array<int>, rejected_mask array<tinyint>",
        portion_bytes=None,
    ).drop(*temp_cols)


def _group_turns_by_section(
    chosen: DataFrame, rejected: DataFrame, section_turns: int
) -> DataFrame:
    """Collect each side's turns into an array, with one row per conversation and turn range."""
    turn_number = coalesce(col("turn").cast("long"), lit(0))
    section = floor(turn_number / section_turns).alias("section")
    turn = struct(turn_number.alias("turn"), "role", "text").alias("turn")
    sides = [
        turns.select("conv_id", section, lit(side).alias("side"), turn)
        for side, turns in zip(_SIDES, (chosen, rejected))
    ]

    def collect_turns(side: str) -> Column:
        turns = sort_array(collect_set(when(col("side") == side, col("turn"))))
        return transform(turns, lambda turn: turn.dropFields("turn")).alias(side)

    all_turns = sides[0].unionByName(sides[1]).filter("conv_id IS NOT NULL")
    return all_turns.groupBy("conv_id", "section").agg(*map(collect_turns, _SIDES))


def format_conversations(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Apply :func:`format_preferences` to two tables of (conv_id, turn, role, text).

    Both tables must use the same turn numbering. A pair normally produces one row, with ``section``
    0. To bound task memory on very long conversations, each further range of ``section_turns`` turn
    numbers gets its own row, whose prompt and completions continue those of the previous section.

    A null turn number is treated as 0, and ties are broken by role and text. Rows are deduplicated,
    and a missing side has no turns. Turns with a null ``conv_id`` are dropped, as are all other
    columns.
    """
    sections = _group_turns_by_section(chosen, rejected, section_turns)
    differs = _normalize_turns("chosen", template) != _normalize_turns(
        "rejected", template
    )
    divergence_points = sections.groupBy("conv_id").agg(
        F.min(when(differs, col("section"))).alias("fork"),
        F.max("section").alias("last"),
    )
    joined = join_aggregate(
        sections, divergence_points.filter("fork < last"), "conv_id"
    )
    formatted = format_preferences(
        joined, tokenizer_file, template, expr("fork < section")
    )
    return formatted.drop(*_SIDES, "fork", "last")
