"""Repair of chat structure against all edits tried out, and on made-up damaged chats."""

import random
import re
from itertools import product

import pytest

from quadsift.llm import turn_repair
from quadsift.llm.turn_repair import audited, cheapest_edits, repaired

SCHEMA = "conv_id long, turn long, role string, text string"


def every_edit(codes: str) -> tuple[int, str]:
    """The cheapest edits among all with at most two turns inserted at each place."""
    places = [("", 0, ""), *(("I", 2, x) for x in "ua"), *(("II", 4, x + y) for x, y in product("ua", repeat=2))]
    rows = []
    for code in codes:
        cut = int(code.isupper())
        rows.append([("D", 3, "")] + ([] if code == "x" else [("K", cut, code.lower()), ("R", 2 + cut, "u"), ("R", 2 + cut, "a")]))
    steps = [places] + [x for r in rows for x in (r, places)]
    return min((sum(c for _, c, _ in way), "".join(a for a, _, _ in way)) for way in product(*steps)
               if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in way)))


def by_table(codes: str) -> tuple[int, str]:
    """The cheapest edits from the costs of all endings of the conversation."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for code in reversed(codes):
        cut, now = int(code.isupper()), {}
        for state in after:
            ways = [(3, "D", state)]
            if code != "x":
                ways += [(2 + cut, "R", after[state])] + [(cut, "K", code.lower())] * (code.lower() == after[state] or (state, code.lower()) == ("", "s"))
            now[state] = min((c + best[x][0], a + best[x][1]) for c, a, x in ways)
        best = {s: min(now[s], (2 + now[after[s]][0], "I" + now[after[s]][1]), (4 + now[after[after[s]]][0], "II" + now[after[after[s]]][1])) for s in after}
    return best[""]


def test_every_short_conversation():
    for n in range(3):
        for codes in map("".join, product("suaoSUAOx", repeat=n)):
            assert cheapest_edits(codes) == every_edit(codes) == by_table(codes), codes


@pytest.mark.parametrize("section", [1, 3, 32])
def test_long_conversations(monkeypatch, section):
    monkeypatch.setattr(turn_repair, "SECTION", section)
    cheapest_edits.cache_clear()
    rng = random.Random(section)
    for _ in range(300):
        codes = "".join(rng.choice("suauauaUAox") for _ in range(rng.randrange(3, 70)))
        assert cheapest_edits(codes) == by_table(codes), codes
    cheapest_edits.cache_clear()


def test_damaged_chats(spark):
    # Made-up chats: 1 is sound, 2 has every fault, 3 is long, 4 holds nulls only, 5 has equal rows in one turn.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),
            (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", " \t"), (2, 5, "assistant", "cut of"), (2, None, "user", "first."),
            (4, None, None, None), (5, 0, "user", "b."), (5, 0, "assistant", "a."), (5, 0, "user", "b."), (None, 0, "user", "x")]
    rows += [(3, t, ("user", "assistant")[t % 2], f"turn {t}.") for t in range(2001)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS start", "2 AS part").repartition(4)
    audit = audited(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in audit.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, *by_table("uuxxA")), 3: (0, 0, 0, 0, 0, 2, "K" * 2001 + "I"),
        4: (0, 1, 0, 0, 0, 3, "D"), 5: (0, 0, 1, 0, 1, *by_table("aux"))}
    mended = {}
    for r in repaired(turns, audit).orderBy("conv_id", "turn").collect():
        mended.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"], r["edit"]))
    assert mended[1] == [(0, "system", "Be brief.", "K"), (1, "user", "Hi!", "K"), (2, "assistant", "Hello.\n", "K")]
    assert len(mended[3]) == 2002 and mended[3][-1] == (2001, "assistant", "", "I") and 4 not in mended
    for own in mended.values():
        assert re.fullmatch("s?(ua)+", "".join(r[1][0] for r in own)) and [r[0] for r in own] == list(range(len(own)))


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert audited(nothing).count() == 0 and repaired(nothing, audited(nothing)).count() == 0
