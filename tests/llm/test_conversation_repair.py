"""Tests for conversation repair. All conversations are synthetic and deliberately malformed."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reviewsieve.llm import conversation_repair, queries
from reviewsieve.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
)
from reviewsieve.llm.edit_lattice import EditCosts, choose_crossings, crossings
from reviewsieve.llm.frames import Workspace
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_table,
    collect_rows,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


def create_turns_df(spark, rows: list[tuple]):
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns_df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "step", "edit", "fault", "place"]
        ),
    )


def find_best_repair_exhaustively(role_codes: str, faults: str) -> tuple[int, str]:
    """Return the minimum (cost, edit script) over all scripts with up to two insertions per position."""
    insertions = [
        (5 * len(inserted), "I" * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua", "au")
    ]
    scripts = insertions
    for role_code, fault in zip(role_codes, faults):
        penalty, edits = 5 * (fault == "t"), [(2, "D", "")]
        if fault not in "bd":
            edits += [
                (penalty, "K", role_code),
                (1 + penalty, "R", "u"),
                (1 + penalty, "R", "a"),
            ]
        scripts = [
            tuple(a + b + c for a, b, c in zip(*parts))
            for parts in product(scripts, edits, insertions)
        ]
        scripts = [script for script in scripts if re.fullmatch("s?(ua)*u?", script[2])]
    return min(
        (cost, edit_script)
        for cost, edit_script, roles in scripts
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def find_best_repair_recursively(role_codes: str, faults: str) -> tuple[int, str]:
    @cache
    def repair_suffix(index: int, prev_role: str, num_inserted: int) -> tuple[int, str]:
        expected_role = "a" if prev_role == "u" else "u"
        candidates = []
        if num_inserted < 2:
            candidates.append(
                (5, "I", repair_suffix(index, expected_role, num_inserted + 1))
            )
        if index == len(role_codes):
            candidates.append((0 if prev_role in ("", "a") else 10**9, "", (0, "")))
        else:
            penalty = 5 * (faults[index] == "t")
            candidates.append((2, "D", repair_suffix(index + 1, prev_role, 0)))
            if faults[index] not in "bd":
                candidates.append(
                    (1 + penalty, "R", repair_suffix(index + 1, expected_role, 0))
                )
                if role_codes[index] == expected_role or (
                    role_codes[index],
                    prev_role,
                ) == ("s", ""):
                    candidates.append(
                        (penalty, "K", repair_suffix(index + 1, role_codes[index], 0))
                    )
        return min(
            (edit_cost + cost, edit + edit_script)
            for edit_cost, edit, (cost, edit_script) in candidates
        )

    for index, prev_role in product(
        reversed(range(len(role_codes))), ("", "s", "u", "a")
    ):
        repair_suffix(index, prev_role, 0)
    return repair_suffix(0, "", 0)


def compute_expected_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Compute the expected report row from one conversation's (turn, role, text) tuples."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    faults, seen = "", set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else " " if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    role_codes = "".join(role[:1] or " " for _, role, _ in rows)
    cost, edit_script = find_best_repair_recursively(role_codes, faults)

    remaining, lines = iter(rows), []
    for edit in edit_script:
        _, role, text = (None, None, "") if edit == "I" else next(remaining)
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        lines += [] if edit == "D" else [f"{role}:{text}"]
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )


def compute_expected_reports(rows: list[tuple], conv_ids: set) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: str(row[0]))
    grouped = {
        conv_id: [row[1:] for row in group]
        for conv_id, group in groupby(sorted_rows, key=lambda row: row[0])
    }
    return [
        compute_expected_report(conv_id, grouped.get(conv_id, []))
        for conv_id in conv_ids | grouped.keys()
    ]


def conversation_shape_strategy(max_turns: int):
    rows = st.lists(
        st.tuples(st.sampled_from("suuaax"), st.sampled_from("   bdt")),
        max_size=max_turns,
    )
    return rows.map(
        lambda turns: (
            "".join(row[0] for row in turns),
            "".join(row[1] for row in turns),
        )
    )


@settings(deadline=None)
@given(conversation_shape_strategy(4))
def test_search_finds_minimum_cost_edit_script(shape):
    (result,) = crossings(*shape, True, True, EditCosts())
    assert (
        (result.cost, result.audit)
        == find_best_repair_exhaustively(*shape)
        == find_best_repair_recursively(*shape)
    )


@settings(deadline=None, max_examples=300)
@given(conversation_shape_strategy(40), st.integers(1, 45))
def test_segmented_repair_matches_full_conversation_repair(shape, size):
    role_codes, faults = shape
    segments = [
        crossings(
            role_codes[i : i + size],
            faults[i : i + size],
            i == 0,
            i + size > len(role_codes),
            EditCosts(),
        )
        for i in range(0, len(role_codes) + 1, size)
    ]
    choices = choose_crossings(
        [[(path.entry, path.exit, path.cost) for path in paths] for paths in segments]
    )
    chosen = [paths[choice] for paths, choice in zip(segments, choices)]
    assert (
        sum(path.cost for path in chosen),
        "".join(path.audit for path in chosen),
    ) == find_best_repair_recursively(*shape)


def test_edits_match_hand_computed_example(spark):
    """The script KKDRDKDI also costs 8, but loses the lexicographic tie-break."""
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello!"),
        ("tool", " "),
    ]
    messages += [("user", "So."), ("assistant", "It was cut")]
    edits = repair_conversations(
        create_turns_df(spark, [(1, turn, *row) for turn, row in enumerate(messages)]),
        EditCosts(insert=1),
    )
    assert collect_rows(
        edits.orderBy("step").select("edit", "cost", "turn", "fault", "role", "text")
    ) == [
        ("K", 0, 0, None, "system", "Be brief."),
        ("K", 0, 1, None, "user", "Hi?"),
        ("D", 2, 2, "duplicate", None, None),
        ("I", 1, None, None, "assistant", ""),
        ("K", 0, 3, None, "user", "Hello!"),
        ("D", 2, 4, "blank", None, None),
        ("R", 1, 5, None, "assistant", "So."),
        ("D", 2, 6, "truncated", None, None),
    ]


@pytest.mark.parametrize(
    "stretch_rows, most_spread", [(3, 1000), (3, 20), (512, 1000), (2048, 1000)]
)
def test_edge_cases_and_skewed_conversation_match_brute_force(
    spark, monkeypatch, stretch_rows, most_spread
):
    monkeypatch.setattr(conversation_repair, "_MOST_SPREAD", most_spread)
    rng = random.Random(1)
    roles = (
        ["user"] * 6 + ["assistant"] * 6 + ["system", "admin", "User", "😋", "", None]
    )

    def generate_row(conv_id: int | None, num_turns: int) -> tuple:
        text = rng.choice(
            [f"Text {rng.randrange(10**6)}."] * 6
            + ["Again!\n", "cut", "é.\xa0", "", "\x0b", None]
        )
        return conv_id, rng.choice([None, *range(num_turns)]), rng.choice(roles), text

    rows = [
        generate_row(conv_id, 12)
        for conv_id in [None, *range(300)]
        for _ in range(rng.randint(1, 12))
    ]
    rows += [generate_row(-1, 700) for _ in range(1024)] + [
        (-2, 0, "user", "long " * 200_000 + "?")
    ] * 3
    edits = repair_conversations(
        create_turns_df(spark, rows), stretch_rows=stretch_rows
    )
    assert_same_rows(
        build_repair_report(edits, spark.range(298, 302)),
        compute_expected_reports(rows, {300, 301}),
    )


def test_short_conversations_use_one_shuffle_and_one_udf_pass(spark, monkeypatch):
    plans, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda self, df: plans.append(get_executed_plan(df)) or original_save(self, df),
    )
    turns_df = spark.range(40).selectExpr(
        "id div 4 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    repair_conversations(turns_df)
    assert (
        len(plans) == 2
        and plans[1].count("Exchange") == plans[1].count("ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            build_repair_report(repair_conversations(create_turns_df(spark, [])))
        )
        == []
    )


def test_report_on_sample_conversations_matches_brute_force(spark, larger_sample_dir):
    turns_df = queries.load(spark, larger_sample_dir, "conversations")
    rows = read_table(larger_sample_dir, "conversations")
    report = queries.conversation_repairs(
        turns_df.filter(col("turn") > 1), turns_df.select("conv_id")
    )
    assert_same_rows(
        report,
        compute_expected_reports(
            [row for row in rows if row[1] > 1], {row[0] for row in rows}
        ),
    )
