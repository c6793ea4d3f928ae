"""Repairs against the cheapest of all edit sequences, tried one by one. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from epitrend.llm import conversation_repair as cr


def brute_force(roles, texts):
    """Cost, audit and turns of the cheapest repair, ties to the ASCII-least audit."""
    faults = cr.find_faults(roles, texts)
    best = None
    todo = [(0, "", 0, ())]
    while todo:
        cost, audit, row, turns = todo.pop()
        if best and cost > best[0]:
            continue
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)):
            best = min(best or (cost, audit, turns), (cost, audit, turns))
        if audit[-2:] != "II":
            todo += [(cost + 3, audit + "I", row, (*turns, (who, ""))) for who in ("user", "assistant")]
        if row < len(roles):
            todo.append((cost + 4, audit + "D", row + 1, turns))
            if faults[row] not in ("blank", "duplicate"):
                more = cost + (3 if faults[row] else 0)
                todo.append((more, audit + "K", row + 1, (*turns, (roles[row], texts[row]))))
                todo += [(more + 3, audit + "R", row + 1, (*turns, (who, texts[row]))) for who in ("user", "assistant")]
    return best


def test_repair_is_the_cheapest_and_least():
    random.seed(5)
    short = [list(c) for n in range(4) for c in itertools.product(("user", "assistant", "system"), repeat=n)]
    longer = [random.choices(("user", "assistant", "system", "tool"), k=4) for _ in range(60)]
    cases = [(roles, random.choices(["Yes.", "No!", "cut", " ", "So?"], k=len(roles))) for roles in short + longer]
    for (roles, texts), got in zip(cases, cr.repair(cases)):
        cost, audit, turns = brute_force(roles, texts)
        assert (got["cost"], got["audit"], tuple(got["turns"])) == (cost, audit, turns), (roles, texts)


def test_very_long_conversation():
    roles = ["user", "assistant"] * 5000 + ["user"]
    got = cr.repair([(roles, [f"{i}." for i in range(len(roles))]), ([], [])])
    assert got[0]["audit"] == "K" * 10001 + "I" and got[0]["cost"] == 3
    assert got[1]["audit"] == "" and got[1]["turns"] == []


def test_table_of_odd_turns(spark):
    turns = spark.createDataFrame(
        [(1, 2, "assistant", "Fine."), (1, None, "user", "Hello."), (1, 9, None, None), (None, 1, "user", "Hi."),
         (2, 1, "user", "Same."), (2, 1, "user", "Same."), (2, 5, "user", "open end")],
        "conv_id long, turn long, role string, text string",
    ).selectExpr("*", "'other' AS lines", "0 AS gaps")
    ids = spark.createDataFrame([(1,), (3,)], "conv_id long")
    got = {r["conv_id"]: r for r in cr.repair_conversations(turns, ids).collect()}
    assert set(got) == {None, 1, 2, 3}
    assert (got[1]["audit"], got[1]["gaps"], got[1]["blank"], got[1]["illegal"]) == ("KKD", 6, 1, 1)
    assert got[1]["repaired"] == "user:Hello.\nassistant:Fine."
    assert (got[None]["audit"], got[None]["repaired"]) == ("KI", "user:Hi.\nassistant:")
    assert (got[2]["duplicate"], got[2]["truncated"], got[2]["gaps"]) == (1, 1, 3)
    assert (got[3]["cost"], got[3]["audit"], got[3]["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())
    assert cr.repair_conversations(turns.limit(0)).count() == 0
