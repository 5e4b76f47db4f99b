"""Conversation repair against a search through all edits.

The turns here are made up for the tests and broken on purpose.
"""

import hashlib
import random
import re

from salesgrid.llm.dialogue import Turn, audit, repair, repaired_turns
from tests.conftest import spark

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def all_edits(turns, most):
    """Every series of edits that costs ``most`` or less, with the initials it leads to."""
    def go(rest, letters, initials, cost):
        if cost > most:
            return
        if not rest:
            yield letters, initials, cost
        for speaker in "ua":
            yield from go(rest, letters + "I", initials + speaker, cost + 2)
        if rest:
            turn, cut = rest[0], rest[0].fault == "truncated"
            yield from go(rest[1:], letters + "D", initials, cost + 3)
            if turn.fault not in ("blank", "duplicate"):
                yield from go(rest[1:], letters + "K", initials + (turn.role[:1] or "?"), cost + cut)
                for speaker in "ua":
                    yield from go(rest[1:], letters + "R", initials + speaker, cost + 2 + cut)
    return go(turns, "", "", 0)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(250):
        turns = [Turn(i, rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool", ""]), f"text {i}.",
                      rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(rng.randrange(5))]
        got = list(repaired_turns(turns))
        cost = sum(edit.cost for edit in got)
        sound = [(price, letters) for letters, initials, price in all_edits(turns, cost) if SOUND.fullmatch(initials)]
        assert min(sound) == (cost, "".join(edit.edit for edit in got)), turns
        assert SOUND.fullmatch("".join(edit.role[0] for edit in got if edit.role))


def test_edits_are_handed_on_early():
    taken = 0

    def turns():
        nonlocal taken
        for i in range(100_000):
            taken = i
            yield Turn(i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), "Yes.", None)

    for n, edit in enumerate(repaired_turns(turns())):
        assert edit.edit == "K" and taken - n < 5


def test_long_run_of_unknown_roles():
    got = "".join(e.edit for e in repaired_turns(Turn(i, " ", "Yes.", None) for i in range(20_001)))
    assert got == "D" + "R" * 20_000


def test_rows_and_audit(spark):
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello"), (1, 2, "user", "Hello"), (1, 5, "assistant", "Hi!"),
            (2, None, None, None), (2, None, "user", " \t\n"),
            (3, 1, "user", "word " * 50_000 + "."), (None, 1, "assistant", "Lost."), (None, 1, "assistant", "Lost.")]
    turns = spark.createDataFrame([r + ("x",) for r in rows], SCHEMA + ", copy string")
    got = {r.conv_id: r for r in audit(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be kind.", "user:Hello", "assistant:Hi!"))
    assert tuple(got[2])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest(""))
    assert got[3].audit == "KI" and got[3].repaired_sha256 == digest("user:" + rows[6][3], "assistant:")
    assert got[None].audit == "IKD" and len(got) == 4
    edits = repair(turns).where("conv_id = 1").collect()
    assert [(e.edit, e.fault, e.role, e.text) for e in edits] == [
        ("K", None, "system", "Be kind."), ("K", "truncated", "user", "Hello"), ("D", "duplicate", None, None),
        ("K", None, "assistant", "Hi!")]
    assert audit(turns.limit(0)).count() == 0
