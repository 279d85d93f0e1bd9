"""Repair of damaged chat logs with the fewest edits.

A usable conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another
role, deleted or inserted; a search finds the cheapest edits. It goes depth
first, tries the edits in alphabetical order and gives up paths whose cost so
far plus a lower bound for the rest exceeds a limit, which grows until a path
gets through. The first one is then the cheapest, and among equally cheap ones
the first in alphabetical order. States that failed are remembered, so none is
searched twice at the same cost or more.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# What a conversation has so far: nothing, a system turn, an unanswered user turn, whole exchanges.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
ENDS = (EMPTY, ANSWERED)
# A user or assistant turn must come next, and leads to this state.
NEXT_ROLE = {EMPTY: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Longer conversations are searched in parts of this many turns.
PART = 24
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _edits(row: tuple[str, str] | None, state: int, inserts: bool):
    """Possible edits before or at a turn (role initial, fault) as ``(edit, cost, turns used, next state)``,
    in alphabetical order."""
    if row is not None:
        yield "D", DELETE, 1, state
    if inserts:
        yield "I", INSERT, 0, AFTER[NEXT_ROLE[state]]
    if row is not None and row[1] in ".t":
        extra = CUT_OFF if row[1] == "t" else 0
        if row[0] == NEXT_ROLE[state] or (row[0] == "s" and state == EMPTY):
            yield "K", extra, 1, AFTER[row[0]]
        yield "R", REROLE + extra, 1, AFTER[NEXT_ROLE[state]]


def _least_costs(rows: tuple[tuple[str, str], ...]) -> list[int]:
    """A lower bound for the cost of the turns from each one on: every faulty turn costs a deletion at
    least, and an edit mends at most two places where sound neighbours have the same role."""
    costs, faulty, clashes, following = [0], 0, 0, ""
    for role, fault in reversed(rows):
        if fault == ".":
            clashes += role == following
            following = role
        else:
            faulty += 1
        costs.append(DELETE * faulty + (clashes + 1) // 2 * REROLE)
    return costs[::-1]


@cache
def _search(rows: tuple[tuple[str, str], ...], start: int, goals: tuple[int, ...], last: bool) -> tuple[int, str]:
    """Cost and edits of the cheapest way from ``start`` over all ``rows`` to one of ``goals``.

    Turns may be inserted behind the last row only in the ``last`` part, so that no edit belongs to two parts.
    """
    if not rows and start in goals:
        return 0, ""
    rest = _least_costs(rows)
    limit = rest[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = None
        path, stack = [], [(0, start, 0, _edits(rows[0] if rows else None, start, True))]
        while stack:
            at, state, cost, edits = stack[-1]
            for edit, price, used, then in edits:
                place, total = at + used, cost + price
                if total + rest[place] > limit:
                    beyond = min(beyond or total + rest[place], total + rest[place])
                elif place == len(rows) and then in goals:
                    return total, "".join(path) + edit
                elif failed.get((place, then), total + 1) > total:
                    row = rows[place] if place < len(rows) else None
                    path.append(edit)
                    stack.append((place, then, total, _edits(row, then, last or row is not None)))
                    break
            else:
                failed[at, state] = cost
                stack.pop()
                if path:
                    path.pop()
        limit = beyond


def _reachable(start: int, goal: int, rows: tuple[tuple[str, str], ...]) -> bool:
    if goal in (ASKED, ANSWERED) or goal == start:
        return True
    return goal == OPENED and start == EMPTY and any(role == "s" and fault in ".t" for role, fault in rows)


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) that repair a conversation of ``(role initial, fault)`` turns.

    Faults are ``b`` blank, ``d`` duplicate, ``t`` truncated and ``.`` none. The best way to each state
    at the end of a part is all that later parts need, since no way over a part begins with another one.
    """
    parts = [tuple(rows[k:k + PART]) for k in range(0, len(rows), PART)] or [()]
    ways = {EMPTY: (0, "")}
    for part in parts[:-1]:
        found: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in ways.items():
            for goal in (EMPTY, OPENED, ASKED, ANSWERED):
                if _reachable(start, goal, part):
                    more, then = _search(part, start, (goal,), False)
                    found[goal] = min(found.get(goal, (cost + more, edits + then)), (cost + more, edits + then))
        ways = found
    return min((cost + more, edits + then) for start, (cost, edits) in ways.items()
               for more, then in [_search(parts[-1], start, ENDS, True)])


def _turn_plan(rows: list[tuple[str, str]], edits: str) -> list[dict]:
    """The repaired turns: the ``turn`` each one comes from (null if inserted) and its new ``role`` (null if kept)."""
    plan, at, state = [], 0, EMPTY
    for edit in edits:
        if edit != "D":
            initial = rows[at][0] if edit == "K" else NEXT_ROLE[state]
            role = None if edit == "K" else {"u": "user", "a": "assistant"}[initial]
            plan.append({"turn": None if edit == "I" else at, "role": role})
            state = AFTER[initial]
        at += edit != "I"
    return plan


REPORT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "plan array<struct<turn: int, role: string>>")
ARROW_REPORT = pa.struct([
    *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("plan", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))])


def _report(marks: str, said: list[str]) -> dict:
    """Faults and repair of a conversation from two marks (role initial, fault) and a digest per turn."""
    rows, seen = [], set()
    for role, fault, key in zip(marks[::2], marks[1::2], said):
        rows.append((role, "d" if fault != "b" and key in seen else fault))
        seen.add(key)
    faults = [fault for _, fault in rows]
    roles = marks[::2]
    cost, audit = cheapest_edits(rows)
    return {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "plan": _turn_plan(rows, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored. Turns are taken by number, unnumbered ones first, ties by role
    and text. Rows without a conversation id are left out; a null role or text
    reads as empty. The first fault of a turn counts: ``blank`` (only white
    space), ``duplicate`` (role and text seen earlier), ``truncated`` (does not end
    with ``.``, ``!`` or ``?``). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles cannot follow each other.

    ``audit`` has a letter per edit: K keeps a turn, R makes it a user's or
    assistant's (cost 1), D deletes it (2; the only choice for blank and duplicate
    turns), I inserts an empty one (5). A truncated turn that stays costs 5 more.
    ``repaired`` is the result, an array of ``role`` and ``text``.
    """
    spaces = F.lit(WHITE_SPACE)

    def marks(turn):
        end = F.right(F.rtrim(turn["text"], spaces), F.lit(1))
        initial = F.left(turn["role"], F.lit(1))
        return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
                        F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t"))

    @F.arrow_udf(REPORT)
    def report(marks: pa.Array, said: pa.Array) -> pa.Array:
        found = pa.array([_report(m.as_py(), s.as_py()) for m, s in zip(marks, said)], ARROW_REPORT)
        _search.cache_clear()
        return found

    empty = F.lit("")
    read = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("t"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    said = F.transform("turns", lambda t: F.md5(F.concat(t["role"], F.lit("\0"), t["text"])))
    judged = whole.withColumn("r", report(F.array_join(F.transform("turns", marks), ""), said))
    repaired = F.transform("r.plan", lambda p: F.struct(
        F.coalesce(p["role"], F.get("turns", p["turn"])["role"]).alias("role"),
        F.coalesce(F.get("turns", p["turn"])["text"], empty).alias("text")))
    return judged.select("conv_id", gaps.alias("gaps"), "r.blank", "r.duplicate", "r.truncated", "r.illegal", "r.cost",
                         "r.audit", repaired.alias("repaired"))
