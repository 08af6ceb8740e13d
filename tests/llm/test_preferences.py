"""Test preference pair prompts, completions and loss masks against hand-computed values. Chat turns are synthetic."""

from __future__ import annotations

import re

from tallario.llm.preferences import SIDES, ChatTemplate, format_preferences
from tallario.workspace import literal_table
from tests.llm.support import with_clashing_columns
from tests.support import physical_plan, collect_sorted_rows

TEMPLATE = ChatTemplate(opening="[", after_role=":", closing="]", trained_role="a")


def make_turns_df(spark, rows):
    schema = "pair_id long, side string, turn int, role string, text string"
    return with_clashing_columns(literal_table(spark, rows, schema))


def make_pair_rows(pair_id, *conversations):
    sides = zip(SIDES, conversations)
    return [
        (pair_id, side, n, *turn.split(":"))
        for side, conversation in sides
        for n, turn in enumerate(conversation.split())
    ]


def get_trained_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_prompt_ends_at_first_differing_turn(spark):
    rows = [
        *make_pair_rows(1, "s:be u:hi a:😀yes u:more a:ok", "s:be u:hi a:no u:more"),
        *make_pair_rows(2, "u:same a:same", "u:same a:same") * 2,
        *make_pair_rows(3, "u:x", "a:x"),
        *make_pair_rows(4, "u:x", "u:x a:longer"),
        *make_pair_rows(5, "u:alone"),
        *[
            (6, "chosen", 0, None, None),
            (6, "rejected", 0, "unknown", ""),
            (6, "chosen", 1, "a", "p"),
        ],
        *[(6, "chosen", 1, "a", "q"), (6, "chosen", None, "a", "z")],
        *[(6, None, 2, "a", "z"), (None, "chosen", 0, "a", "z")],
    ]
    formatted_df = format_preferences(make_turns_df(spark, rows[::-1]), TEMPLATE)
    assert not re.search("Python|Arrow|Pandas", physical_plan(formatted_df))
    actual = {
        row.pair_id: (*row[2:6], *(get_trained_spans(row, side) for side in SIDES))
        for row in formatted_df.collect()
    }
    assert actual == {
        1: (
            2,
            "[s:be][u:hi]",
            "[a:😀yes][u:more][a:ok]",
            "[a:no][u:more]",
            ["😀yes]", "ok]"],
            ["no]"],
        ),
        2: (2, "[u:same][a:same]", "", "", [], []),
        3: (0, "", "[u:x]", "[a:x]", [], ["x]"]),
        4: (1, "[u:x]", "", "[a:longer]", [], ["longer]"]),
        5: (0, "", "[u:alone]", "", [], []),
        6: (1, "[unknown:]", "[a:q]", "", ["q]"], []),
    }


def test_splits_long_conversation_without_data_loss(spark):
    chosen = [f"{'ua'[n % 2]}:{n}" for n in range(3_000)] + ["a:" + "x" * 500_000]
    rejected = [*chosen[:1_501], "a:worse", *chosen[1_502:2_500]]
    parts = sorted(
        format_preferences(
            make_turns_df(
                spark, make_pair_rows(1, " ".join(chosen), " ".join(rejected))
            ),
            TEMPLATE,
        ).collect()
    )
    assert [row.part for row in parts] == [0, 1, 2]
    for column, turns in (
        ("prompt", chosen[:1_501]),
        ("chosen", chosen[1_501:]),
        ("rejected", rejected[1_501:]),
    ):
        assert "".join(row[column] for row in parts) == "".join(
            f"[{turn}]" for turn in turns
        )
    trained_spans = [text for row in parts for text in get_trained_spans(row, "chosen")]
    assert trained_spans == [
        f"{turn[2:]}]" for turn in chosen[1_501:] if turn[0] == "a"
    ]


def test_deduplicates_skewed_turn_key(spark):
    duplicate_turns = [(1, "chosen", 1, "a", f"{n:04}") for n in range(3_000)]
    rows = [
        *make_pair_rows(1, "u:hi", "u:hi a:no"),
        *duplicate_turns,
        *make_pair_rows(2, "u:x a:y", "u:x a:z"),
    ]
    formatted_df = format_preferences(make_turns_df(spark, rows), TEMPLATE)
    assert collect_sorted_rows(formatted_df, "pair_id", "prompt", *SIDES) == [
        (1, "[u:hi]", "[a:2999]", "[a:no]"),
        (2, "[u:x]", "[a:y]", "[a:z]"),
    ]


def test_empty_input(spark):
    assert format_preferences(make_turns_df(spark, [])).collect() == []
