"""Repair of conversations whose turns are lost, repeated, cut off or misattributed.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant. The cheapest edits that lead there are found by
a Viterbi search over the last role so far. Each role keeps one survivor, and
survivors share their history in a tree of steps that point back. A step nobody
continues is taken out of the tree, and as soon as all survivors descend from
one step, that step is settled and its edits are handed on. So a conversation
streams through: only turns whose edits are still open are held, and that is a
handful unless a long run of turns has roles that fit neither speaker.

Among equally cheap edits, the alphabetically first series of their initials
wins. Survivors carry the order of their complete open edits, which settles a tie
at once however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SPEAKERS = {"u": "user", "a": "assistant"}
# Initials of the roles that may follow a role; nothing has been said after "".
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
# A survivor that is dearer than another by more than this cannot win any more:
# two inserted turns and a deleted one take any history to where another is.
SPARE = 2 * INSERT + DELETE
EDIT_FIELDS = "turn long, edit string, fault string, found_role string, role string, text string, cost long"
AUDIT_FIELDS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "repaired_sha256 string")
FLUSH_ROWS, FLUSH_CHARS = 4096, 1 << 22


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str | None
    fault: str | None


class Edit(NamedTuple):
    """A turn as found and as repaired; what does not apply is None."""

    turn: int | None
    edit: str
    fault: str | None
    found_role: str | None
    role: str | None
    text: str | None
    cost: int


class _Step:
    """Edits up to and including one turn, and the steps that go on from here."""

    __slots__ = ("before", "edits", "turn", "after")

    def __init__(self, before: _Step | None, edits: str, turn: Turn | None):
        self.before, self.edits, self.turn, self.after = before, edits, turn, []


def _speaker_after(state: str) -> str:
    return FOLLOWERS[state][-1]


@cache
def _moves(state: str, initial: str, must_go: bool) -> list[tuple[str, str, int]]:
    """Ways past a turn, as (edits, role reached, cost). Turns are inserted before kept ones only: later is alphabetically first."""
    moves = [("D", state, DELETE)]
    for inserted in () if must_go else range(3):
        edits, cost = "I" * inserted, INSERT * inserted
        if initial and initial in FOLLOWERS[state]:
            moves.append((edits + "K", initial, cost))
        speaker = _speaker_after(state)
        moves.append((edits + "R", speaker, cost + REROLE))
        state = speaker
    return moves


def repaired_turns(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, each as soon as it is certain."""
    settled = _Step(None, "", None)
    last = ""

    def edits_of(step: _Step) -> Iterator[Edit]:
        nonlocal last
        for letter in step.edits:
            if letter == "I":
                last = _speaker_after(last)
                yield Edit(None, letter, None, None, SPEAKERS[last], "", INSERT)
                continue
            turn, role, text, fault = step.turn
            if letter == "D":
                yield Edit(turn, letter, fault, role, None, None, DELETE)
                continue
            cut = TRUNCATED if fault == "truncated" else 0
            if letter == "K":
                last = role[:1]
                yield Edit(turn, letter, fault, role, role, text, cut)
            else:
                last = _speaker_after(last)
                yield Edit(turn, letter, fault, role, SPEAKERS[last], text, REROLE + cut)

    # Role reached: cost, place in the order of open edits, step.
    survivors = {"": (0, 0, settled)}
    for turn in turns:
        must_go = turn.fault in ("blank", "duplicate")
        cut = TRUNCATED if turn.fault == "truncated" else 0
        best: dict[str, tuple] = {}
        for state, (cost, place, step) in survivors.items():
            for edits, reached, price in _moves(state, turn.role[:1], must_go):
                way = (cost + price + (cut if edits != "D" else 0), place, edits, step)
                if reached not in best or way[:3] < best[reached][:3]:
                    best[reached] = way
        limit = min(way[0] for way in best.values()) + SPARE
        ways = sorted(((place, edits, cost, reached, step) for reached, (cost, place, edits, step) in best.items()
                       if cost <= limit), key=itemgetter(0, 1))
        left = [step for _, _, step in survivors.values()]
        survivors = {}
        held = turn._replace(text=None) if must_go else turn
        for place, (_, edits, cost, reached, step) in enumerate(ways):
            step.after.append(_Step(step, edits, held))
            survivors[reached] = cost, place, step.after[-1]
        for step in left:
            while not step.after and step is not settled:
                step.before.after.remove(step)
                step = step.before
        while len(settled.after) == 1:
            settled = settled.after[0]
            settled.before = None
            yield from edits_of(settled)

    ends = {"": "", "a": "", "s": "II", "u": "I"}
    _, _, edits, step = min(((cost + INSERT * len(ends[state]), place, ends[state], step)
                             for state, (cost, place, step) in survivors.items()), key=itemgetter(0, 1, 2))
    path = []
    while step is not settled:
        path.append(step)
        step = step.before
    for step in reversed(path):
        yield from edits_of(step)
    yield from edits_of(_Step(None, edits, None))


def _per_conversation(fields: str, make: Callable[[Iterator[tuple]], Iterable[tuple]]) -> Callable:
    """A function for ``mapInArrow`` that gives ``make`` the rows of one conversation after another.

    Conversations may go on over several batches. What ``make`` returns has the
    columns ``fields``. Batches returned are of bounded size, however long texts are.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([first.schema.field("conv_id")] + [
                (name, {"long": pa.int64(), "string": pa.string()}[kind])
                for name, kind in map(str.split, fields.split(", "))])
            held, chars = [], 0
            for conv_id, of_one in groupby(rows(chain([first], batches)), key=itemgetter(0)):
                for row in make(of_one):
                    held.append((conv_id, *row))
                    chars += sum(len(value) for value in row if isinstance(value, str))
                    if len(held) >= FLUSH_ROWS or chars >= FLUSH_CHARS:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)
                        held, chars = [], 0
            if held:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)

    return run


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with the first ``fault`` that applies to each, or null.

    ``blank`` has nothing but white space, ``duplicate`` repeats the role and
    text of an earlier turn, and ``truncated`` does not end in ``.``, ``!`` or
    ``?``. ``copy`` numbers turns with equal role and text.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    written = F.btrim("text", F.lit(WHITE_SPACE))
    return known.withColumn("copy", F.row_number().over(alike)).withColumn(
        "fault", F.when(written == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated"))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``turns(conv_id, turn, role, text)``.

    Returns a row per edit, in order within a conversation: ``conv_id``,
    ``turn``, ``edit`` (``K`` keep, ``R`` give another role, ``D`` delete, ``I``
    insert an empty turn), ``fault``, ``found_role``, ``role``, ``text`` and
    ``cost``. Deleted turns have no role and text, inserted ones no turn.

    Turns are taken by number, those without one first, and by role and text
    where numbers repeat. A null role or text counts as one space. Turns without
    a ``conv_id`` form one conversation. Blank and duplicate turns always go.
    An empty table gives none. Other columns are not read.

    A conversation passes through one task, because its turns depend on each
    other in order, but is never held as a whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (with_faults(turns).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
               .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "fault"))

    fix = lambda rows: repaired_turns(Turn(*row[1:]) for row in rows)
    return ordered.mapInArrow(_per_conversation(EDIT_FIELDS, fix), f"conv_id {kind}, {EDIT_FIELDS}")


def _audit(edits: Iterable[Edit]) -> tuple:
    """The values of ``AUDIT_FIELDS`` for the edits of one conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = turn = role = None
    numbers = illegal = cost = 0
    letters, digest, joint = [], hashlib.sha256(), ""
    for edit in edits:
        letters.append(edit.edit)
        cost += edit.cost
        if edit.fault:
            faults[edit.fault] += 1
        if edit.edit != "I":
            initial = edit.found_role[:1]
            illegal += role is not None and role + initial not in ("su", "ua", "au")
            role = initial
            if edit.turn is not None and edit.turn != turn:
                first = edit.turn if first is None else first
                turn = edit.turn
                numbers += 1
        if edit.edit != "D":
            digest.update(f"{joint}{edit.role}:{edit.text}".encode())
            joint = "\n"
    gaps = turn - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: what was found, and the edits of :func:`repair`.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` neighbours whose roles do not follow
    each other. ``cost`` and ``audit`` (the edits' initials) describe the repair,
    and ``repaired_sha256`` is the digest of its lines ``role:text``.
    """
    repaired = repair(turns)
    kind = repaired.schema["conv_id"].dataType.simpleString()

    look = lambda rows: [_audit(Edit(*row[1:]) for row in rows)]
    return repaired.mapInArrow(_per_conversation(AUDIT_FIELDS, look), f"conv_id {kind}, {AUDIT_FIELDS}")
