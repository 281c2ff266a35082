"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from enginesense.llm.turns import repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, rows string"


def every_edit(turns: str) -> tuple[int, str, str]:
    """Cost, audit and roles of the best of all edits, found by trying each one."""
    found = []

    def go(i: int, cost: int, audit: str, roles: str) -> None:
        if cost > 2 * len(turns):
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit, roles))
        if i < len(turns):
            go(i + 1, cost + 2, audit + "D", roles)
            if turns[i] != "x":
                more = cost + 5 * turns[i].isupper()
                go(i + 1, more, audit + "K", roles + turns[i].lower())
                for role in "ua":
                    go(i + 1, more + 1, audit + "R", roles + role)
        for role in "ua":
            go(i, cost + 5, audit + "I", roles + role)

    go(0, 0, "", "")
    return min(found)


def test_cheapest_audit():
    draw = random.Random(5)
    for _ in range(400):
        turns = "".join(draw.choices("uuuaaasUASxo", k=draw.randint(0, 5)))
        cost, audit, roles = repair(turns)
        assert (cost, audit, roles.replace("-", "")) == every_edit(turns), turns


def test_long_conversation():
    cost, audit, roles = repair("s" + "ua" * 700 + "x" + "ua" * 700)
    assert (cost, audit.count("D"), len(audit)) == (2, 1, 2802)
    assert SOUND.fullmatch(roles.replace("-", ""))


@pytest.mark.parametrize("turns, want", [
    # Kept as it is; a third turn is missing.
    ([(0, "user", "Hi."), (1, "assistant", "Yes!"), (3, "user", "So?"), (4, "assistant", "No.")],
     (1, 0, 0, 0, 0, 0, "KKKK", ["user:Hi.", "assistant:Yes!", "user:So?", "assistant:No."])),
    # Blank, repeated and cut-off turns, one without a number.
    ([(2, "assistant", "b."), (1, "user", "a."), (1, "user", "a."), (3, "user", " \t"), (4, "user", "cut"),
      (None, "system", "s.")],
     (0, 1, 1, 1, 2, 6, "KKDKDD", ["system:s.", "user:a.", "assistant:b."])),
    # NULL roles can be replaced, NULL texts go.
    ([(0, None, "a."), (1, "assistant", "b."), (2, "user", None)],
     (0, 1, 0, 0, 1, 3, "RKD", ["user:a.", "assistant:b."])),
])
def test_repaired_rows(spark, turns, want):
    rows = [(7, *t, "x") for t in turns] + [(None, 0, "user", "é" * 50_000 + ".", "y")]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[7]
    assert (*one[1:8], [f"{t['role']}:{t['text']}" for t in one["turns"]]) == want
    assert (got[None]["audit"], got[None]["cost"], got[None]["gaps"]) == ("D", 2, 0)


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
