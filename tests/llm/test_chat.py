"""Test chat formatting round trips and role order validation. All turns are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starmill.llm.chat import (
    CHATML_TEMPLATE,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    formatted_text,
    loss_text,
    parse_turns,
)
from tests.llm.support import get_physical_plan, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_format_chats_emits_segments_with_loss_flags(frame):
    turns_df = frame(
        [(1, 1, "assistant", "Fine.</s>"), (1, 0, "user", "How?")], TURNS_SCHEMA
    )
    [part] = format_chats(
        turns_df, replace(DEFAULT_TEMPLATE, loss_on_turn_end=True)
    ).collect()
    assert [tuple(segment) for segment in part.segments] == [
        ("<s>", False),
        ("<|user|>\n", False),
        ("How?", False),
        ("</s>\n", False),
        ("<|assistant|>\n", False),
        ("Fine.\\04", True),
        ("</s>\n", True),
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CHATML_TEMPLATE])
def test_text_containing_control_tokens_round_trips(frame, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<|>/s\n 01\\𝄞",
        "\\00",
        "\\04",
        "[INST",
        template.turn_end,
        template.role_end,
    ]

    def generate_adversarial_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (
            n // 7,
            n % 7,
            rng.choice(["user", "assistant", generate_adversarial_text(4)]),
            generate_adversarial_text(12),
        )
        for n in range(700)
    ]
    rows.append((100, 0, "assistant", "long </s> " * 200_000))
    parts_df = format_chats(
        frame(rng.sample(rows, len(rows)), TURNS_SCHEMA), template, turns_per_part=3
    )
    text_col = formatted_text(F.col("segments"))
    loss_text_col = loss_text(F.col("segments"), template)
    parsed_df = parts_df.orderBy("conv_id", "part").select(
        text_col, parse_turns(text_col, template), loss_text_col
    )
    texts, parsed_turns, loss_texts = zip(*parsed_df.collect())
    assert [tuple(turn) for part_turns in parsed_turns for turn in part_turns] == [
        row[2:] for row in rows
    ]
    assert "".join(loss_texts) == "".join(
        row[3] for row in rows if row[2] == "assistant"
    )
    full_text = "".join(texts)
    assert (
        full_text.count(template.turn_end.strip()) == len(rows)
        and "[INST]" not in full_text
    )
    assert not template.opening or full_text.count(template.opening) == 101


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_role_validation_accepts_only_alternating_conversations(frame, turns_per_part):
    role_sequences = [
        "u",
        "ua",
        "suaua",
        "s",
        "a",
        "uu",
        "uaa",
        "usa",
        "ssua",
        "uat",
        "ua" * 400,
        "ua" * 200 + "a" + "ua" * 9,
    ]
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    parts_df = format_chats(frame(rows, TURNS_SCHEMA), turns_per_part=turns_per_part)
    actual = (
        parts_df.groupBy("conv_id", "valid")
        .agg(F.sum("turns_in_order"), F.max("n_turns"))
        .sort("conv_id")
        .collect()
    )
    assert [row.valid for row in actual] == [
        bool(re.fullmatch("s?u(au)*a?", roles)) for roles in role_sequences
    ]
    assert [row[2] for row in actual] == [
        re.match("s?(ua)*u?", roles).end() for roles in role_sequences
    ]
    assert max(row[3] for row in actual) == turns_per_part


def test_handles_nulls_ties_and_duplicate_rows(frame, capsys):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    parts_df = format_chats(
        add_conflicting_columns(
            frame([*rows, (None, -(2**40), None, None)], TURNS_SCHEMA)
        )
    )
    parsed_turns = (
        parts_df.orderBy("part")
        .select(F.inline(parse_turns(formatted_text(F.col("segments")))))
        .collect()
    )
    assert [tuple(turn) for turn in parsed_turns] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert "Python" not in get_physical_plan(parts_df, capsys)


@pytest.mark.parametrize("crowded_turn", [5, None])
def test_rows_with_same_turn_number_are_split_into_bounded_parts(
    frame, as_if_large, crowded_turn
):
    tied_turns = [("assistant", "same")] * 700 + [
        ("user", f"{n:03}") for n in range(700)
    ]
    rows = [
        (1, 0, "user", "first"),
        *((1, crowded_turn, *turn) for turn in tied_turns),
        (2, 0, "user", "alone"),
    ]
    parts_df = format_chats(
        frame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA).repartition(8),
        turns_per_part=4,
    )
    text_col = formatted_text(F.col("segments"))
    parts = (
        parts_df.withColumns({"text": text_col, "turns": parse_turns(text_col)})
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]
    assert max(part.n_turns for part in parts) == 4
    assert [
        index for index, part in enumerate(parts) if part.text.startswith("<s>")
    ] == [0, len(parts) - 1]
    assert {(part.conv_id, part.valid) for part in parts} == {(1, False), (2, True)}
    assert sum(part.turns_in_order for part in parts if part.conv_id == 1) == 2


def test_empty_table(frame):
    assert format_chats(frame([], TURNS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "fault",
    [{"escape": "<"}, {"turn_end": "###"}, {"turn_start": ""}, {"reserved": ("<x0>",)}],
)
def test_rejects_templates_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
