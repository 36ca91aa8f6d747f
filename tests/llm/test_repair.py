"""Tests for conversation repair. All chat turns are synthetic, and many are intentionally malformed."""

import random
from hashlib import sha256
from itertools import product

import pytest

from deedhouse.llm import derivation
from deedhouse.llm.derivation import (
    GOAL,
    START,
    EditCosts,
    find_min_cost_derivations,
    build_row_axioms,
)
from deedhouse.llm.repair import repair_conversations
from tests.llm.corpus import sort_rows, collect_sorted, with_conflicting_columns
from tests.llm.plain_repair import (
    detect_faults,
    reference_report,
    repair_brute_force,
    repair_dynamic_programming,
)

ROLES = ["system", "user", "assistant", "tool"]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns_df).selectExpr(
        "*", "1 AS digest", "2 AS fault", "3 AS kind", "4 AS slot"
    )


def build_axioms(rows):
    return [
        build_row_axioms(
            role[:1], fault, index == 0, index == len(rows) - 1, EditCosts()
        )
        for index, ((role, _), fault) in enumerate(zip(rows, detect_faults(rows)))
    ]


def derive(rows):
    axioms = build_axioms(rows)
    ((goal, premises),) = find_min_cost_derivations(
        [[item for item, _ in row_axioms] for row_axioms in axioms]
    )
    assert goal[:2] == (START, GOAL)
    return goal.cost, "".join(
        edit.edit
        for row_axioms, index in zip(axioms, premises)
        for edit in row_axioms[index][1]
    )


def test_agenda_search_matches_brute_force():
    turn_variants = list(product(ROLES, ["", "cut", "Whole."]))
    short_conversations = [
        *product(turn_variants, repeat=1),
        *product(turn_variants, repeat=2),
    ]
    for rows in [
        *short_conversations,
        *random.Random(0).sample(list(product(turn_variants, repeat=3)), 25),
    ]:
        expected = repair_brute_force(rows)
        assert (
            derive(rows) == expected[:2]
            and repair_dynamic_programming(rows) == expected
        )


def test_agenda_search_stops_at_goal_without_expanding_higher_cost_items(monkeypatch):
    popped, original_pop = [], derivation.heappop
    monkeypatch.setattr(
        derivation,
        "heappop",
        lambda agenda: popped.append(original_pop(agenda)) or popped[-1],
    )
    assert derive([(ROLES[1 + n % 2], f"Turn {n}.") for n in range(100)]) == (
        0,
        "K" * 100,
    )
    assert len(popped) == 101 and popped == sorted(popped)


def test_repair_applies_each_edit_type(spark):
    rows = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because"),
    ]
    repair = repair_conversations(
        make_turns_df(spark, [(7, 2 * n, *row) for n, row in enumerate(rows)])
    )
    assert collect_sorted(repair.findings()) == [(7, 4, 0, 1, 1, 3, 13)]
    edits_df = (
        repair.edits()
        .orderBy("position", "step")
        .select("edit", "cost", "turn", "fault", "role", "text")
    )
    assert list(map(tuple, edits_df.collect())) == [
        ("K", 0, 0, None, "system", "Be brief."),
        ("I", 3, None, None, "user", ""),
        ("K", 0, 2, None, "assistant", "Hello!"),
        ("K", 0, 4, None, "user", "Why?"),
        ("D", 4, 6, "duplicate", "user", None),
        ("R", 6, 8, "truncated", "assistant", "Because"),
    ]
    assert repair.turns().count() == 5


@pytest.mark.parametrize("run_length", [1024, 7])
def test_report_matches_reference_regardless_of_run_length(spark, run_length):
    rng = random.Random(1)

    def generate_turn(n):
        text = rng.choice(
            [None, " \t\x0b", "Again.", f"cut {n}", f"é{n}? \n", *[f"Turn {n}."] * 6]
        )
        role = rng.choice([None, "", "unknown", *ROLES, *ROLES[1:3]])
        return rng.choice([None, 3, *[n * 1000] * 8]), role, text

    conversations = [
        [generate_turn(n) for n in range(length)]
        for length in [700, *rng.choices(range(1, 12), k=200)]
    ]
    turns_df = make_turns_df(
        spark,
        [(conv_id, *row) for conv_id, rows in enumerate(conversations) for row in rows],
    ).repartition(5)
    expected = [
        reference_report(conv_id, rows) for conv_id, rows in enumerate(conversations)
    ]
    assert collect_sorted(
        repair_conversations(turns_df, run_length=run_length).report()
    ) == sort_rows(expected)


def test_custom_edit_costs_change_repair(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "One."), (1, 1, "user", "Two.")])
    assert collect_sorted(
        repair_conversations(turns_df, EditCosts(insert=1))
        .report()
        .select("cost", "audit")
    ) == [(2, "KIKI")]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_handles_edge_case_rows_and_empty_conversations(spark):
    long_turns = [(0, "user", "long " * 200_000 + ".")]
    null_turns = [(None, None, None)] * 3
    rows = [
        (None, 0, "user", "Lost."),
        (1, *long_turns[0]),
        *[(2, *turn) for turn in null_turns],
    ]
    rows += [(3, -(2**63), "user", "First."), (3, 2**63 - 1, "assistant", "Last.")]
    report_df = repair_conversations(make_turns_df(spark, rows)).report(
        conv_ids=spark.range(1, 5).toDF("conv_id")
    )
    assert collect_sorted(report_df) == [
        reference_report(1, long_turns),
        reference_report(2, null_turns),
        (
            3,
            None,
            0,
            0,
            0,
            0,
            0,
            "KK",
            sha256(b"user:First.\nassistant:Last.").hexdigest(),
        ),
        (4, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()),
    ]


def test_handles_empty_input(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert repair.turns().isEmpty() and repair.report().isEmpty()
