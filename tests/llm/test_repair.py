"""Conversation repair against every possible chain of edits, on made-up turns."""

import random
import re
from itertools import product

from topicpulse.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def every_repair(roles, faults):
    """The best ``(cost, audit)`` of all chains with up to two inserted turns, tried one by one."""
    best = None
    for length in range(len(roles) + 3):
        for audit in map("".join, product("DIKR", repeat=length)):
            if length - audit.count("I") != len(roles):
                continue
            rows, cost, choices = iter(zip(roles, faults, strict=True)), 0, []
            for letter in audit:
                role, fault = ("", "") if letter == "I" else next(rows)
                if letter != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": 2, "I": 5, "K": 0, "R": 1}[letter] + (5 if letter != "D" and fault == "truncated" else 0)
                choices.append({"D": [""], "K": [role[:1] or "-"]}.get(letter, ["u", "a"]))
            else:
                if (best is None or (cost, audit) < best) and any(SOUND.fullmatch("".join(c)) for c in product(*choices)):
                    best = cost, audit
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(3)
    cases = [([], [])] + [([rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]) for _ in range(n)],
                           [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]) for n in (1, 2, 3, 4) for _ in range(25)]
    for roles, faults in cases:
        assert repair.cheapest_edits(roles, faults) == every_repair(roles, faults), (roles, faults)


def test_inserting_is_chosen_where_it_is_cheap(monkeypatch):
    monkeypatch.setattr(repair, "DELETE_COST", 50)
    assert repair.cheapest_edits(["assistant"], [""]) == (5, "IK")
    assert repair.cheapest_edits(["system"], [""]) == (6, "IR")
    assert repair.apply_edits([("system", "x")], "KII") == [("system", "x"), ("user", ""), ("assistant", "")]


def test_report_of_odd_conversations(spark):
    # Made-up turns with each kind of fault.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "So it is.  \n"),
            (2, 1, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, "assistant", " \t"), (2, 3, "assistant", "and then"), (2, 5, "assistant", "Yes!"),
            (3, None, None, None), (3, None, "user", "One."), (None, 7, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, cost int")
    ids = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_conversations(turns, ids).collect()}
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {
        1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 3, 6, "KDDDK"), 3: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 2, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hello."), ("assistant", "Yes!")]
    assert repair.repair_conversations(turns.where("false")).count() == 0


def test_very_long_conversation():
    roles = ["system"] + ["user", "assistant"] * 2500
    assert repair.cheapest_edits(roles, [""] * 5001) == (0, "K" * 5001)
    # Deleting any one user turn costs the same; the first letters decide.
    assert repair.cheapest_edits(["user", *roles[1:]], [""] * 5001) == (2, "D" + "K" * 5000)
