"""Repairs the structure of conversations by lightest derivations.

A sound conversation is empty, or has user and assistant by turns, from a user to
an assistant, after at most one system turn.  Of all edits that lead there, the
cheapest are taken: an agenda of deductions finalises ever heavier items until the
goal comes up (Knuth, "A generalization of Dijkstra's algorithm", 1977).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from jobshore.llm.turns import batched, grouped, in_order, together
from jobshore.session import ship_package

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

# Conversations are derived in stretches of this many rows.
STRETCH = 256

# Where a conversation stands, by the last turn's role, and where a turn leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
MADE = [USER, USER, ASSISTANT, USER]  # the one turn of a user or assistant that fits
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Weight(NamedTuple):
    """Weights compare by cost, then by the edits so far: those before this stretch, by rank, and its own."""
    cost: int
    rank: int
    audit: str


class Deduction(NamedTuple):
    """Items that together give another, and how their weights give its weight: a
    superior function, never less than any of them and growing with each."""
    antecedents: tuple[Hashable, ...]
    conclusion: Hashable
    weigh: Callable[..., Weight]


def lightest(axioms: Iterable[tuple[Hashable, Weight]], using: Callable[[Hashable], Iterable[Deduction]],
             goal: Hashable = None) -> dict[Hashable, Weight]:
    """Each item's lightest weight, final in the order of weights, up to the goal.

    ``using`` lists the deductions that an item takes part in; one is drawn as
    soon as all its antecedents are final."""
    final: dict[Hashable, Weight] = {}
    number = count()  # equal weights: first come, first served
    agenda: list[tuple[Weight, int, Hashable]] = []
    for item, weight in axioms:
        heappush(agenda, (weight, next(number), item))
    while agenda and goal not in final:
        weight, _, item = heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        for antecedents, conclusion, weigh in using(item):
            if conclusion not in final and all(a in final for a in antecedents):
                heappush(agenda, (weigh(*[final[a] for a in antecedents]), next(number), conclusion))
    return final


def _edit(name: str, cost: int) -> Callable[..., Weight]:
    return lambda so_far, *row: Weight(so_far.cost + cost, so_far.rank, so_far.audit + name)


@lru_cache(maxsize=1 << 16)
def _stretch(rows: str, seeds: tuple[tuple[int, Weight], ...], last: bool) -> dict[int, Weight]:
    """The lightest repairs of some rows, from where those before left off, by
    where they lead; for the last rows only the goal, as ASSISTANT.

    Items are a row's number, and (rows repaired, where that leads).  Rows are
    written as the first letter of their role, in upper case if they are
    truncated, or ``x`` if they must go.
    """
    def using(item: Hashable) -> Iterator[Deduction]:
        if item == "sound":
            return
        n, states = (item, range(4)) if isinstance(item, int) else (item[0], (item[1],))
        for state in states:
            here = (n, state)
            if n == len(rows):
                if last and state in (START, ASSISTANT):
                    yield Deduction((here,), "sound", lambda so_far: so_far)
                if not last:
                    continue  # turns are put in before the next stretch's first row
            else:
                row, more = rows[n], TRUNCATED * rows[n].isupper()
                yield Deduction((here, n), (n + 1, state), _edit("D", DELETE))
                if row != "x":
                    if (kept := AFTER.get(row.lower(), {}).get(state)) is not None:
                        yield Deduction((here, n), (n + 1, kept), _edit("K", more))
                    yield Deduction((here, n), (n + 1, MADE[state]), _edit("R", REROLE + more))
            if here == item:
                yield Deduction((here,), (n, MADE[state]), _edit("I", INSERT))

    axioms = [*((n, Weight(0, -1, "")) for n in range(len(rows))), *(((0, state), w) for state, w in seeds)]
    final = lightest(axioms, using, "sound" if last else None)
    if last:
        return {ASSISTANT: final["sound"]}
    return {state: final[len(rows), state] for state in range(4) if (len(rows), state) in final}


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (keep, rerole, delete, insert) that
    make a conversation sound; of equally cheap ones, the first in ASCII order.

    Repairs of as many rows that end with a row's own edit are never one
    another's beginning, so their ranks stand for their letters in the next stretch.
    """
    # By state: cost, edits of the last stretch, what came before them, and its rank.
    reached = {START: (0, "", None, 0)}
    for at in range(0, max(len(rows), 1), STRETCH):
        seeds = sorted(reached, key=lambda state: (reached[state][3], reached[state][1]))
        least = min(cost for cost, *_ in reached.values())
        found = _stretch(rows[at:at + STRETCH],
                         tuple((s, Weight(reached[s][0] - least, rank, "")) for rank, s in enumerate(seeds)),
                         at + STRETCH >= len(rows))
        reached = {state: (w.cost + least, w.audit, reached[seeds[w.rank]], w.rank) for state, w in found.items()}
    last = reached[ASSISTANT]
    cost, edits = last[0], []
    while last:
        edits.append(last[1])
        last = last[2]
    return cost, "".join(reversed(edits))


# Over tables ----------------------------------------------------------------------------

FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _diagnose(id_type: pa.DataType):
    """Numbers each conversation's rows from 1; its figures and edits are row 0."""
    def figures(conversation, rows) -> Iterator[tuple]:
        codes = bytearray()
        blank = duplicate = truncated = illegal = turns = 0
        first = before = last_role = None
        for _, present, turn, role, text, repeated in rows:
            if not present:
                continue
            words = text.rstrip(BLANKS)
            code = role[:1] if role[:1] in AFTER else "o"
            if not words or repeated:
                blank, duplicate, code = blank + (not words), duplicate + bool(words), "x"
            elif words[-1] not in ".!?":
                truncated, code = truncated + 1, code.upper()
            codes += code.encode()
            if turn is not None and turn != before:
                turns, before = turns + 1, turn
                first = turn if first is None else first
            if last_role is not None and last_role + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            last_role = role[:1]
            yield conversation, len(codes), role, "" if code == "x" else text, None
        cost, audit = cheapest_edits(codes.decode())
        gaps = before - first + 1 - turns if turns else 0
        yield conversation, 0, "", audit, [gaps, blank, duplicate, truncated, illegal, cost]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", id_type), ("row", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                            ("figures", pa.list_(pa.int64()))])
        return batched((row for c, rows in grouped(batches) for row in figures(c, rows)), schema)
    return run


def _diagnosed(turns: DataFrame, conversations: DataFrame | None, **columns: str) -> DataFrame:
    ship_package(turns.sparkSession)
    rows = together(turns, conversations, **columns)
    same = Window.partitionBy("id", "present", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = in_order(rows.withColumn("repeated", F.row_number().over(same) > 1), "repeated")
    kind = rows.schema["id"].dataType
    found = rows.mapInArrow(_diagnose(to_arrow_type(kind)), f"id {kind.simpleString()}, row long, role string, "
                                                            "text string, figures array<long>")
    # Still in the same partitions: a conversation's edits now come before its rows.
    return found.sortWithinPartitions("id", "row")


def _sound(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn after the edits."""
    state = START
    for edit in audit:
        role, text = next(rows)[2:4] if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = AFTER[role[0]][state] if edit == "K" else MADE[state]
        yield edit, role if edit == "K" else ROLES[state], text


def _turns(id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", id_type), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                            ("text", pa.string())])
        return batched(((c, n, *turn) for c, rows in grouped(batches)
                        for n, turn in enumerate(_sound(next(rows)[3], rows))), schema)
    return run


def _reports(id_type: pa.DataType):
    def report(conversation, rows) -> tuple:
        _, _, _, audit, figures = next(rows)
        digest = sha256()
        for n, (_, role, text) in enumerate(_sound(audit, rows)):
            digest.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
        return conversation, *figures, audit, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", id_type), *[(name, pa.int64()) for name in FAULTS], ("audit", pa.string()),
                            ("repaired_sha256", pa.string())])
        return batched((report(c, rows) for c, rows in grouped(batches)), schema)
    return run


def repair_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """The turns of all conversations after the cheapest edits that make them
    sound: ``id``, ``turn`` (from 0), ``edit`` (K kept, R role changed, I put in,
    with an empty text), ``role`` and ``text``.

    Rows go by turn (null turns first, ties by role and text); a null role or
    text is empty, and rows without an id are left out.  Blank turns and those
    that repeat an earlier one always go.  A conversation of which nothing is
    left has no rows.  ``columns`` names the columns as in ``turns.together``.
    """
    found = _diagnosed(turns, None, **columns)
    kind = found.schema["id"].dataType
    return found.mapInArrow(_turns(to_arrow_type(kind)), f"id {kind.simpleString()}, turn long, edit string, "
                                                         "role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), ``blank``,
    ``duplicate`` and ``truncated`` turns, neighbours whose roles may not follow
    each other (``illegal``), the ``cost`` and ``audit`` (initials) of the edits of
    ``repair_conversations``, and a digest of the turns that they give.

    ``conversations`` adds the ids of conversations that may have no turns.
    """
    found = _diagnosed(turns, conversations, **columns)
    kind = found.schema["id"].dataType
    return found.mapInArrow(_reports(to_arrow_type(kind)), f"id {kind.simpleString()}, " + "".join(
        f"{name} long, " for name in FAULTS) + "audit string, repaired_sha256 string")
