"""The cheapest repair of a conversation, against all possible edits.  All turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

from eventflow.llm import conversations
from eventflow.llm.conversations import Parses, repair_report, repaired

NAMES = {"u": "user", "a": "assistant"}


@cache
def _all_edits(turns, inserts):
    """Every way to edit ``turns`` with at most ``inserts`` new ones: cost, letters, roles."""
    ways = [] if turns else [(0, "", "")]
    if inserts:
        ways += [(c + 2, "I" + e, r + s) for c, e, s in _all_edits(turns, inserts - 1) for r in "ua"]
    if turns:
        (role, fault), rest = turns[0], _all_edits(turns[1:], inserts)
        extra = fault == "truncated"
        ways += [(c + 3, "D" + e, s) for c, e, s in rest]
        if fault not in ("blank", "duplicate"):
            ways += [(c + extra, "K" + e, role + s) for c, e, s in rest if role]
            ways += [(c + 2 + extra, "R" + e, r + s) for c, e, s in rest for r in "ua"]
    return ways


def _parsed(turns):
    parses = Parses()
    for role, fault in turns:
        parses.read(role, fault)
    return parses.edits()


def test_no_cheaper_edits_exist():
    rng = random.Random(5)
    for _ in range(150):
        turns = tuple((rng.choice("uuaasx") if rng.random() < 0.95 else "", rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(1, 4)))
        valid = [(c, e) for c, e, roles in _all_edits(turns, 3) if re.fullmatch("(s?(ua)+)?", roles)]
        assert _parsed(turns) == min(valid)[1], turns


def test_letters_set_apart_change_nothing(monkeypatch):
    rng = random.Random(6)
    talks = [[(rng.choice("uuuas"), rng.choice([None, None, "truncated", "blank"])) for _ in range(80)] for _ in range(60)]
    whole = [_parsed(t) for t in talks]
    monkeypatch.setattr(conversations, "LETTERS", 3)
    assert [_parsed(t) for t in talks] == whole


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "assistant", "Yes."), (2, 3, "user", "  "), (2, 3, "user", "So?"), (2, 4, "user", "So?"),
        (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    edits = repaired(turns)
    kept = {}
    for r in sorted(edits.where("edit <> 'D'").collect(), key=lambda r: (r["place"], r["step"])):
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert kept[1] == [r[2:] for r in rows[:3]] and kept[None] == [r[2:] for r in rows[8:]]
    assert kept[2] == [("user", ""), ("assistant", "Yes."), ("user", "So?"), ("assistant", "")] and 3 not in kept
    report = {r["conv_id"]: tuple(r)[1:] for r in repair_report(edits).collect()}
    text = "\n".join(":".join(turn) for turn in kept[2])
    assert report[2] == (2, 1, 1, 0, 2, 10, "IKDKDI", hashlib.sha256(text.encode()).hexdigest())
    assert report[3] == (0, 1, 0, 0, 0, 3, "D", hashlib.sha256().hexdigest())
    assert repair_report(repaired(turns.where("false"))).count() == 0
