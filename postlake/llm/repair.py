"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation may open with a system turn and goes on with pairs of a user
and an assistant turn.  Broken ones are brought into this form by the cheapest
edits: turns are kept, deleted, given the other role, or inserted empty.

The cheapest edits are found by depth-first branch and bound.  Edits are tried in
the order of their letters, so the first of several equally cheap solutions is the
one whose letters come first.  A partial solution is dropped when the least cost
that its remaining turns can have takes it beyond the best solution found, or when
the same place was reached before at no higher cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.pieces import small_batches

DELETE, RELABEL, INSERT = 4, 3, 3  # costs of edits; keeping a turn is free
TRUNCATED = 3  # a turn that stays although its text breaks off

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# How far a conversation has come: nothing yet, after its system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  # 'blank', 'duplicate', 'truncated' or None


def with_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each (role, text) with its first fault: no text, an exact repeat of an earlier turn, or text that breaks off."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        fault = ("blank" if not text else "duplicate" if turn in seen else
                 None if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
        out.append(Turn(*turn, fault))
    return out


def _edits(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's letter, its cost and the state after it."""
    edits = [("D", DELETE, state)]
    if turn.fault not in ("blank", "duplicate"):
        cost = TRUNCATED if turn.fault else 0
        if (state, turn.role[:1]) in AFTER:
            edits.append(("K", cost, AFTER[state, turn.role[:1]]))
        edits.append(("R", cost + RELABEL, AFTER[state, NEXT_ROLE[state][0]]))
    return edits


def _least_costs(turns: list[Turn]) -> list[list[int]]:
    """For every place and state, a cost that no way to finish from there can undercut.

    It is the exact cost but for one rule that it leaves out: a system turn needs a pair after it.
    """
    costs = [[0, 0, INSERT, 0]]
    for turn in reversed(turns):
        here = [min(cost + costs[-1][after] for _, cost, after in _edits(turn, state)) for state in range(4)]
        costs.append([min(here[s], INSERT + here[AFTER[s, NEXT_ROLE[s][0]]]) for s in range(4)])
    return costs[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: K keep, D delete, R relabel, I insert; the first in ASCII order of equal ones."""
    least = _least_costs(turns)
    best, found = least[0][ANSWERED] + 1, None  # repairing without a system turn is always possible
    reached = [[best] * 4 for _ in least]
    stack = [(0, START, 0, None)]
    while stack:
        place, state, cost, trail = stack.pop()
        if cost + least[place][state] >= best or cost >= reached[place][state]:
            continue
        reached[place][state] = cost
        if place == len(turns) and state in (START, ANSWERED):
            best, found = cost, trail
            continue
        edits = [(letter, place + 1, more, after) for letter, more, after in (_edits(turns[place], state) if place < len(turns) else [])]
        edits.append(("I", place, INSERT, AFTER[state, NEXT_ROLE[state][0]]))
        for letter, to, more, after in sorted(edits, reverse=True):
            stack.append((to, after, cost + more, (letter, trail)))
    letters = []
    while found:
        letter, found = found
        letters.append(letter)
    return best, "".join(reversed(letters))


def apply_edits(turns: list[Turn], letters: str) -> list[dict]:
    """The repaired turns."""
    rest, state, out = iter(turns), START, []
    for letter in letters:
        turn = Turn("", "", None) if letter == "I" else next(rest)
        if letter != "D":
            role = turn.role if letter == "K" else NEXT_ROLE[state]
            out.append({"role": role, "text": turn.text})
            state = AFTER[state, role[:1]]
    return out


_ROWS = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                   ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repaired(conv_id: int | None, rows: list[dict]) -> dict:
    turns = with_faults([(row["role"], row["text"]) for row in rows])
    numbers = {row["turn"] for row in rows} - {None}
    faults = [turn.fault for turn in turns]
    initials = [turn.role[:1] for turn in turns]
    cost, audit = cheapest_edits(turns)
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": apply_edits(turns, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Turns follow their number, a NULL number first; equal numbers are ordered by
    role and text.  NULL roles and texts count as empty, and rows without a
    conv_id form one conversation.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    that may not follow each other.  ``cost`` and ``audit`` tell the edits (see
    ``cheapest_edits``).  A conversation is one row of the result, so it has to
    fit into one task.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            yield pa.RecordBatch.from_pylist([_repaired(*row.values()) for row in rows.to_pylist()], schema=_ROWS)

    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return grouped.mapInArrow(repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string, turns array<struct<role: string, text: string>>")
