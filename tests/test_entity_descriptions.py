"""Descriptions of things with nested parts against a search from each root."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tables import data_root, duck_for
from quadsift.jobs.entities import entity_descriptions as job
from quadsift.plans.entities import entity_descriptions
from quadsift.plans.sql_common import SPO_CTE, with_quads


def described(statements: set[tuple]) -> set[tuple]:
    pages = defaultdict(lambda: defaultdict(set))
    for g, s, p, o in statements:
        pages[g][s].add((p, o))
    found = set()
    for g, things in pages.items():
        leads = {s: {o for _, o in own if o.startswith("_:") and o in things} for s, own in things.items()}

        def depths(root: str) -> dict[str, int]:
            known, ahead = {root: 0}, [root]
            for s in ahead:
                for o in leads[s] - known.keys():
                    known[o] = known[s] + 1
                    ahead.append(o)
            return known

        roots = {s for s in things if not s.startswith("_:") or not any(s in leads[x] for x in things if x != s)}
        roots |= things.keys() - {s for r in roots for s in depths(r)}
        found |= {(g, r, s, p, o, d) for r in roots for s, d in depths(r).items() for p, o in things[s]}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_descriptions_of_a_corpus(spark, scale):
    folder = os.path.join(data_root(), scale)
    statements = set(duck_for(folder).execute(with_quads("SELECT DISTINCT graph, subject, predicate, object FROM spo", SPO_CTE)).fetchall())
    got = job(spark, folder).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == described(statements)


def test_nested_shared_and_circular_parts(spark):
    # Made-up statements: a chain with a short cut, a part of two things, a thing that names itself, and a circle on its own.
    pairs = [("<a>", "_:1"), ("_:1", "_:2"), ("_:2", "_:3"), ("<a>", "_:3"), ("<b>", "_:3"), ("_:3", '"end"'), ("_:s", "_:s"), ("_:x", "_:y"), ("_:y", "_:x"), ("_:y", "<a>")]
    table = spark.createDataFrame([(i, f"{s} <p> {o} <{g}> .") for i, (s, o, g) in enumerate((s, o, g) for s, o in pairs for g in "gh")], "line_id long, line string")
    assert {tuple(r) for r in entity_descriptions(table).collect()} == described({(g, s, "<p>", o) for s, o in pairs for g in "gh"})
