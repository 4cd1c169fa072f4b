"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from dataclasses import replace
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from demandcast.llm.conversations import (
    CHAT_RULES,
    CHAT_WITH_TOOLS_RULES,
    repair_conversations,
    summarise_repairs,
    explode_repaired_turns,
)
from demandcast.llm.kernels.turn_edits import RepairRules
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# The same edit can lead to two states here, so the lexicographically smallest audit string cannot be built greedily.
BRANCHING_RULES = RepairRules(
    ({"u": 1, "t": 2}, {"a": 0, "s": 3}, {"t": 3, "u": 0}, {"a": 0}),
    (0,),
    ("user", "assistant", "tool"),
    1,
    2,
    1,
    0,
)


def reference_violations(turns):
    seen, violations = set(), []
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        truncation = None if last_char in ".!?" else "truncated"
        violations.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation
        )
        seen.add((role, text))
    return violations


def reference_repair(turns, rules):
    """Return the cheapest repair's cost, audit and messages, breaking ties by comparing full audit strings."""
    violations = reference_violations(turns)
    queue = [(0, "", (), 0, 0, ())]
    visited = set()
    while True:
        cost, audit, choices, position, state, messages = heapq.heappop(queue)
        if position == len(turns) and state in rules.complete:
            return cost, audit, messages
        if (position, state, len(audit)) in visited:
            continue
        visited.add((position, state, len(audit)))
        transitions = rules.moves[state]
        allowed_roles = [role for role in rules.roles if role[0] in transitions]
        edits = [
            (rules.insert, "I", 0, transitions[role[0]], ((role, ""),))
            for role in allowed_roles
        ]
        if position < len(turns):
            (role, text), penalty = turns[position], rules.truncated * (
                violations[position] == "truncated"
            )
            edits.append((rules.delete, "D", 1, state, ()))
            if violations[position] not in ("blank", "duplicate"):
                edits += [
                    (
                        rules.rerole + penalty,
                        "R",
                        1,
                        transitions[new_role[0]],
                        ((new_role, text),),
                    )
                    for new_role in allowed_roles
                ]
                edits += (
                    [(penalty, "K", 1, transitions[role[:1]], ((role, text),))]
                    if role[:1] in transitions
                    else []
                )
        for choice, (edit_cost, opcode, consumed, next_state, emitted) in enumerate(
            edits
        ):
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + opcode,
                    (*choices, choice),
                    position + consumed,
                    next_state,
                    messages + emitted,
                ),
            )


def reference_summaries(rows, rules=CHAT_RULES, conv_ids=()):
    valid_pairs = {
        first + second
        for transitions in rules.moves
        for first, state in transitions.items()
        for second in rules.moves[state]
    }
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, *message in rows:
        filled = [" " if value is None else value for value in message]
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, *filled)
        )
    summaries = []
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            reference_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            previous[0][:1] + current[0][:1] not in valid_pairs
            for previous, current in pairwise(turns)
        )
        cost, audit, messages = reference_repair(turns, rules)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in messages).encode()
        ).hexdigest()
        summaries.append(
            (conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest)
        )
    return sort_rows(summaries)


def random_turns(seed, lengths):
    rng, rows = random.Random(seed), []
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "tool", "agent", "User", "", "é", None]
    )
    for conv_id, length in enumerate(lengths):
        for turn in range(length):
            text = rng.choice(
                [f"Line {turn}{suffix}" for suffix in (".", "!", "?\n", ". ", ".", "")]
                + ["Yes.", "\t", None]
            )
            turn_number = rng.choice([turn] * 8 + [turn - 1, 2 * turn, None])
            rows += [
                (conv_id or None, turn_number, rng.choice(roles), text)
            ] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def compute_summaries(spark, rows, *settings, **limits):
    return collect_sorted(
        summarise_repairs(
            repair_conversations(
                make_df(spark, rows, TURNS_SCHEMA).repartition(3), *settings, **limits
            )
        )
    )


def test_reference_repair_finds_optimal_edit_script():
    def enumerate_valid_repairs(turns):
        edits = [
            [("D", 2, ""), ("K", 0, role[0]), ("R", 1, "u"), ("R", 1, "a")]
            for role, _ in turns
        ]
        insertions = [("", 0, ""), ("I", 1, "u"), ("I", 1, "a"), ("II", 2, "ua")]
        for script in product(
            insertions,
            *(options for turn_edits in edits for options in (turn_edits, insertions)),
        ):
            opcodes, costs, role_initials = zip(*script)
            if re.fullmatch("(s?(ua)+)?", "".join(role_initials)):
                yield sum(costs), "".join(opcodes)

    for roles in (
        roles
        for size in range(4)
        for roles in product(["system", "user", "assistant"], repeat=size)
    ):
        turns = [(role, f"{position}.") for position, role in enumerate(roles)]
        assert reference_repair(turns, replace(CHAT_RULES, insert=1))[:2] == min(
            enumerate_valid_repairs(turns)
        )


@pytest.mark.parametrize(
    "rules",
    [CHAT_RULES, replace(CHAT_RULES, insert=1), CHAT_WITH_TOOLS_RULES, BRANCHING_RULES],
)
def test_repairs_match_reference(spark, set_conf, rules):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rows = random_turns(1, [size % 12 + 1 for size in range(400)] + [90])
    assert compute_summaries(spark, rows, rules) == reference_summaries(rows, rules)


@pytest.mark.parametrize(
    ("rules", "limits"),
    [(CHAT_RULES, {"segment_bytes": 40}), (BRANCHING_RULES, {"segment_turns": 4})],
)
def test_segmentation_does_not_change_repairs(spark, rules, limits):
    rows = random_turns(2, [30, 100] + [size % 25 + 1 for size in range(100)])
    assert compute_summaries(spark, rows, rules, **limits) == reference_summaries(
        rows, rules
    )


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    turns_df = make_df(
        spark,
        [(7, 2 * turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    [result] = repair_conversations(turns_df).collect()
    assert result[:-1] == (7, 0, True, 4, 0, 1, 1, 3, 5, "KKDRD")
    assert [tuple(message) for message in result.messages] == [
        *messages[:2],
        ("assistant", "Hello."),
    ]


def test_skewed_conversation_is_distributed_across_tasks(spark, work_of, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(8000)
    ]
    rows, summaries = rows + rows[:1] * 8000, []
    metrics = work_of(
        lambda: summaries.extend(compute_summaries(spark, rows, segment_turns=128))
    )
    assert summaries[0][:8] == (
        1,
        0,
        0,
        8000,
        0,
        8000,
        16000,
        "K" + "D" * 8000 + "K" * 7999,
    )
    assert metrics.largest_task < len(rows) / 2


def test_handles_long_texts_conflicting_columns_and_empty_conversations(spark):
    rows = [
        (1, 0, "user", "word " * 2_000_000 + "?"),
        (1, 1, "assistant", "Größe 😀."),
        (2, None, None, None),
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)).withColumns(
        {"segment": F.lit(1), "cost": F.lit("x")}
    )
    conv_ids_df = make_df(spark, [(2,), (3,), (3,)], "conv_id bigint")
    assert collect_sorted(
        summarise_repairs(repair_conversations(turns_df), conv_ids_df)
    ) == reference_summaries(rows, conv_ids=[3])
    assert compute_summaries(spark, []) == []


@pytest.mark.parametrize("change", [{"insert": 0}, {"delete": -1}, {"complete": (3,)}])
def test_rejects_rules_without_optimal_repair(change):
    with pytest.raises(ValueError):
        replace(CHAT_RULES, **change)


def test_repaired_turns_are_numbered_across_segments(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(12)
    ]
    rows = [
        (conv_id, 3 * turn, *messages[turn])
        for conv_id in (None, 1)
        for turn in range(12)
    ]
    rows += [rows[0]] * 9 + [
        (2, 5, "user", "Hello."),
        (2, 9, "user", "Welcome!"),
        (3, 0, None, None),
    ]
    turns_df = explode_repaired_turns(
        repair_conversations(
            with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)),
            segment_turns=8,
        )
    )
    expected = [
        (conv_id, turn, *messages[turn]) for conv_id in (None, 1) for turn in range(12)
    ]
    assert collect_sorted(turns_df) == [
        *expected,
        (2, 0, "user", "Hello."),
        (2, 1, "assistant", "Welcome!"),
    ]
    assert explode_repaired_turns(
        repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
