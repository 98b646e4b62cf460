"""Repair of chat transcripts whose turns are missing, repeated, empty or out of order.

A transcript should hold an optional system turn and then pairs of user and
assistant.  The cheapest edits that bring it there are found by iterative
deepening A*: a depth-first search that tries edits in alphabetical order under
a bound on the cost, which rises until a path is accepted.  States that failed
are remembered with what was left to spend, so the first accepted path is the
cheapest, and the first in alphabetical order among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import bound_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Turns that are searched at a time; longer transcripts are searched in stretches, which are then joined exactly.
STRETCH = 8

# What came last: nothing, the system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A role's initial and the state it leads to, by the state before it.
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_WHOLE = frozenset((START, ASSISTANT))
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A turn that must go, whatever its role.
GONE = "-"

_WHITE = " \t\n\v\f\r"
SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>, repaired_sha256 string"
)


def _wanted(state: int) -> int:
    """The state that a new or renamed turn leads to."""
    return ASSISTANT if state == USER else USER


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, ends: frozenset[int], last: bool) -> tuple[int, str] | None:
    """Cost and edits of the best way through ``turns`` from one state to one of ``ends``; None if there is none.

    A turn is the initial of its role, in upper case if its text is cut off, or
    :data:`GONE`.  After the last turn, new ones are added only if ``last``.
    """
    n = len(turns)
    least = [0] * (n + 1)  # what the turns from each place on cost at least
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE_COST if turns[i] == GONE or turns[i].isupper() else 0)
    bound, beyond = least[0], None
    failed: dict[tuple[int, int], int] = {}

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield DELETE, DELETE_COST, i + 1, state
        if i < n or last:
            yield INSERT, INSERT_COST, i, _wanted(state)
        if i < n and turns[i] != GONE:
            extra = TRUNCATED_COST if turns[i].isupper() else 0
            after = _NEXT[state].get(turns[i].lower())
            if after is not None:
                yield KEEP, extra, i + 1, after
            yield REROLE, REROLE_COST + extra, i + 1, _wanted(state)

    while True:
        beyond, path, spent = None, "", 0
        failed.clear()
        trail = [(0, start, 0, edits(0, start))]
        if n == 0 and start in ends:
            return 0, ""
        while trail:
            i, state, spent, ways = trail[-1]
            for edit, cost, j, after in ways:
                total = spent + cost
                if after > max(ends) and max(ends) < USER:
                    continue  # nothing leads back to the opening
                if total + least[j] > bound:
                    beyond = min(beyond or total + least[j], total + least[j])
                elif failed.get((j, after), -1) < bound - total:
                    if j == n and after in ends:
                        return total, path + edit
                    path += edit
                    trail.append((j, after, total, edits(j, after)))
                    break
            else:
                failed[i, state] = max(failed.get((i, state), -1), bound - spent)
                trail.pop()
                path = path[:-1]
        if beyond is None:
            return None
        bound = beyond


def best_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that turn ``turns`` into a whole transcript.

    Edits of a stretch end with its last turn, so none is the beginning of
    another.  The best edits of the whole are therefore the best ones of a
    stretch followed by the best ones of the rest.
    """
    cuts = range(0, max(len(turns), 1), STRETCH)
    rest: dict[int, tuple[int, str, int]] = {}
    steps = []
    for cut in reversed(cuts):
        last, here = cut == cuts[-1], {}
        for start in (START,) if cut == 0 else range(4):
            ways = []
            for ends in (_WHOLE,) if last else map(frozenset, ((START,), (SYSTEM,), (USER,), (ASSISTANT,))):
                found = cheapest(turns[cut : cut + STRETCH], start, ends, last)
                if found and (last or min(ends) in rest):
                    ways.append((found[0] + (0 if last else rest[min(ends)][0]), found[1], min(ends)))
            if ways:
                here[start] = min(ways)
        steps.append(here)
        rest = here
    state, audit = START, []
    for step in reversed(steps):
        _, edits, state = step[state]
        audit.append(edits)
    return rest[START][0], "".join(audit)


def _edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    out, state, at = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(at)
        if edit == DELETE:
            continue
        state = _NEXT[state][role[0]] if edit == KEEP else _wanted(state)
        out.append((role if edit == KEEP else _NAMES[state], text))
    return out


def repaired(conv_id: int, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The faults, edits and repaired turns of one transcript, whose rows are in order."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        solid = text.rstrip(_WHITE)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen else
                 "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            faults[fault] += 1
    initials = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = best_edits("".join(codes))
    turns = _edited(turns, audit)
    return {
        "conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in turns],
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    }


def repair(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every transcript with its faults, the cheapest edits and its repaired turns.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row a turn;
    other columns are ignored.  Turns are put in order by number, those without
    one first, and by role and text where numbers are equal.  A null role or text
    counts as one space, and rows without a ``conv_id`` are one transcript.
    Each ``conv_id`` of ``conversations`` is in the result, too; without rows it
    has no faults, no edits and no turns.  One task holds a transcript while it
    is repaired, as its result is one row.
    """
    bound_batches(rows.sparkSession)
    named = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        named = named.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    schema = pa.schema([
        *[(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("repaired_sha256", pa.string())])

    def transcripts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        last, numbers, turns = None, [], []
        for batch in batches:
            for conv_id, number, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if last != (conv_id,):
                    if last:
                        yield *last, numbers, turns
                    last, numbers, turns = (conv_id,), [], []
                if role is not None:
                    numbers.append(number)
                    turns.append((role, text))
        if last:
            yield *last, numbers, turns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conv_id, numbers, turns in transcripts(batches):
            done.append(repaired(conv_id, numbers, turns))
            size += sum(len(text) for _, text in turns)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return named.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, SCHEMA)
