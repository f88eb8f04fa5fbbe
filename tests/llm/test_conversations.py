"""Test conversation repair against exhaustive search. All turns are synthetic."""

import random
import re
from itertools import pairwise, product

import pytest

from linemine.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from linemine.llm.edit_search import (
    END,
    START,
    EditCosts,
    find_min_cost_path,
    suffix_lower_bounds,
)
from linemine.storage import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = "user", "assistant"


def enumerate_repairs(kinds: str, cost: int = 0, audit: str = "", roles: str = ""):
    """Yield ``(cost, audit)`` for each edit sequence that produces a well-formed conversation."""
    if not re.fullmatch("s?(ua)*u?", roles) or audit.count("I") > 4:
        return
    if not kinds and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    edits = [("I", 3, role) for role in "ua"]
    penalty = 3 * kinds[:1].isupper()
    if kinds:
        edits.append(("D", 4, ""))
    if kinds[:1].isalpha():
        edits += [
            ("K", penalty, kinds[0].lower()),
            *(("R", 3 + penalty, role) for role in "ua"),
        ]
    for edit, edit_cost, role in edits:
        yield from enumerate_repairs(
            kinds[edit != "I" :], cost + edit_cost, audit + edit, roles + role
        )


def repair_with_dp(rows: list[tuple]) -> tuple:
    """Repair ``(turn, role, text)`` rows by dynamic programming; return counts, cost, audit and lines."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = (text or "").strip(" \t\n\v\f\r")[-1:]
        checks = not last_char, (role, text) in seen, last_char not in ".!?", True
        defects.append(checks.index(True))
        seen.add((role, text))
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", []), "a": (0, "", [])}
    for index in reversed(range(len(rows) + 1)):
        if index < len(rows):
            (_, role, text), defect, suffix_best = rows[index], defects[index], best
            keep_edits = [
                ("K", 0, role or "?"),
                *(("R", 3, new_role) for new_role in ROLES),
            ] * (defect > 1)
            best = {}
            for state, allowed in transitions.items():
                candidates = [
                    (
                        4 + suffix_best[state][0],
                        "D" + suffix_best[state][1],
                        suffix_best[state][2],
                    )
                ]
                for edit, edit_cost, new_role in keep_edits:
                    if new_role[0] in allowed:
                        cost, audit, lines = suffix_best[new_role[0]]
                        edit_cost += 3 * (defect == 2)
                        candidates.append(
                            (
                                edit_cost + cost,
                                edit + audit,
                                [f"{new_role}:{text}", *lines],
                            )
                        )
                best[state] = min(candidates)
        for _, state, new_role in product(range(3), transitions, ROLES):
            if new_role[0] in transitions[state] and new_role[0] in best:
                cost, audit, lines = best[new_role[0]]
                candidate = 3 + cost, "I" + audit, [f"{new_role}:", *lines]
                best[state] = min(best.get(state, candidate), candidate)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_codes = [(role or "?")[0] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes))
    return gaps, *map(defects.count, range(3)), illegal, *best[""]


def assert_repaired(spark, rows: list[tuple], **options) -> list:
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA).repartition(3)
    )
    repaired_df = repair_conversations(turns_df, **options).cache()
    segments = repaired_df.orderBy("segment").collect()
    expected = {
        conv_id: repair_with_dp([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in {row[0] for row in rows}
    }
    assert_rows_equal(
        build_repair_report(repaired_df),
        [(conv_id, *result[:-1]) for conv_id, result in expected.items()],
    )
    for conv_id, (*_, lines) in expected.items():
        actual_turns = [
            turn
            for segment in segments
            if segment.conv_id == conv_id
            for turn in segment.turns
        ]
        assert [f"{turn.role}:{turn.text}" for turn in actual_turns] == lines
    repaired_df.unpersist()
    return segments


def make_random_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(f"{conv_id} {count}")
    roles = [*ROLES * 5, "system", "tool", None]
    templates = ["{}.", "{}? \n", "{}!", "{}.", "{}", "again.", " \v", None]
    return [
        (
            conv_id,
            rng.choice([n, n, n + 1, None]),
            rng.choice(roles),
            template and template.format(n),
        )
        for n, template in enumerate(rng.choices(templates, k=count))
    ]


def test_min_cost_path_matches_exhaustive_search():
    steps = EditCosts().steps()
    for kinds in (
        "".join(chars)
        for size in range(4)
        for chars in product("suaxSUA-", repeat=size)
    ):
        turn_steps = [steps[kind] for kind in kinds + "$"]
        cost, audit, _ = find_min_cost_path(turn_steps, START, END)
        assert (cost, audit) == min(enumerate_repairs(kinds)) and suffix_lower_bounds(
            turn_steps
        )[0] <= cost


def test_cost_ties_do_not_cause_exponential_search():
    steps = EditCosts().steps()
    cost, audit, _ = find_min_cost_path(
        [steps[kind] for kind in "uua" * 100 + "$"], START, END
    )
    rows = [(turn, ROLES[turn % 3 == 2], f"{turn}.") for turn in range(300)]
    assert (cost, audit) == repair_with_dp(rows)[5:7]


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
    ]
    rows += [(1, 4, "user", "Because"), (1, 5, "user", "Thanks!")]
    (segment,) = assert_repaired(spark, rows)
    assert (segment.gaps, segment.duplicate, segment.truncated, segment.illegal) == (
        2,
        1,
        1,
        3,
    )
    assert (segment.cost, segment.audit) == (11, "KKDDR")
    assert [turn.turn for turn in segment.turns] == [0, 1, 5]


def test_handles_edge_case_rows(spark):
    rows = [
        row
        for conv_id in (None, *range(150))
        for row in make_random_turns(conv_id, 1 + (conv_id or 5) % 9)
    ]
    rows += [
        (900, None, None, None),
        (901, 0, "", "é "),
        (902, 0, "user", "y" * 2_000_000),
    ]
    assert_repaired(spark, rows + rows[:20])


@pytest.mark.parametrize("segment_turns", [7, 64])
def test_segmented_repair_matches_unsegmented_repair(spark, segment_turns):
    rows = (
        make_random_turns(1, 700)
        + make_random_turns(None, 128)
        + make_random_turns(2, 7)
    )
    rows += [(3, 5, "user", "The same row.")] * 300 + [
        (4, n, "user", f"{n}.") for n in range(131)
    ]
    segments = assert_repaired(spark, rows, segment_turns=segment_turns)
    assert (
        max(len(segment.audit.replace("I", "")) for segment in segments)
        == segment_turns
    )


def test_renumbers_repaired_turns_across_segments(spark):
    rows = (
        make_random_turns(1, 40)
        + make_random_turns(None, 20)
        + [(2, 7, "assistant", "Hello.")]
    )
    rows += [(3, 0, "user", None)] + [(4, 5, "user", "The same row.")] * 30
    turns_df = with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
    segments_df = materialize(
        repair_conversations(turns_df, segment_turns=8), "segments"
    )
    actual = explode_repaired_turns(segments_df).collect()
    expected = [
        (conv_id, *numbered_line)
        for conv_id in {row[0] for row in rows}
        for numbered_line in enumerate(
            repair_with_dp([row[1:] for row in rows if row[0] == conv_id])[-1]
        )
    ]
    assert_rows_equal(
        [(row.conv_id, row.turn, f"{row.role}:{row.text}") for row in actual], expected
    )
    assert {row.turn: row.source_turn for row in actual if row.conv_id == 2} == {
        0: None,
        1: 7,
    }
    assert explode_repaired_turns(segments_df.limit(0)).isEmpty()


def test_edit_costs_are_configurable(spark):
    turns_df = make_df(spark, [(1, 0, "user", "Anyone there?")], TURN_SCHEMA)
    assert repair_conversations(turns_df).first().audit == "KI"
    assert repair_conversations(turns_df, EditCosts(insert=9)).first().audit == "D"


def test_handles_empty_input(spark):
    assert assert_repaired(spark, []) == []
