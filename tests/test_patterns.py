"""Predicate patterns against all intersections of the entities' predicate sets."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from tables import data_root, duck_for
from quadsift.jobs.entities import predicate_patterns as job
from quadsift.plans import patterns
from quadsift.plans.profile import RDF_TYPE
from quadsift.plans.sql_common import SPO_CTE, with_quads


def all_patterns(statements: set[tuple], min_share: float = 0.1) -> set[tuple]:
    """From (page, subject, predicate, object) to class, pattern, entities and share."""
    classes, predicates = defaultdict(set), defaultdict(set)
    for g, s, p, o in statements:
        if p != RDF_TYPE:
            predicates[g, s].add(p)
        elif o.startswith("<") and o.endswith(">"):
            classes[o].add((g, s))
    found = set()
    for name, entities in classes.items():
        sets = Counter(frozenset(predicates[e]) for e in entities)
        closed, ahead = set(sets), list(sets)
        while ahead:
            a = ahead.pop()
            for b in sets:
                if a & b not in closed:
                    closed.add(a & b)
                    ahead.append(a & b)
        for p in closed:
            n = sum(k for s, k in sets.items() if p <= s)
            if len(p) >= 2 and n / len(entities) >= min_share:
                found.add((name, " ".join(sorted(p)), n, n / len(entities)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_patterns_of_a_corpus(spark, scale):
    folder = os.path.join(data_root(), scale)
    statements = set(duck_for(folder).execute(with_quads("SELECT DISTINCT graph, subject, predicate, object FROM spo", SPO_CTE)).fetchall())
    got = job(spark, folder).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == all_patterns(statements)


@pytest.mark.parametrize("share", [0.1, 0.34])
def test_more_predicates_than_fit_one_number(spark, monkeypatch, share):
    monkeypatch.setattr(patterns, "_BITS", 3)
    rng = random.Random(2)
    lines, statements = [], set()
    for e in range(80):  # made-up entities of two classes, some of both
        own = [(RDF_TYPE, f"<c{c}>") for c in rng.choice(([0], [1], [0, 1]))] + [(f"<p{i}>", '"x"') for i in range(9) if rng.random() < 0.5]
        statements |= {(f"h{e % 5}", f"_:{e}", p, o) for p, o in own}
        lines += [f"_:{e} {p} {o} <h{e % 5}> ." for p, o in own]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = patterns.predicate_patterns(table, share).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == all_patterns(statements, share)


def test_no_lines(spark):
    assert patterns.predicate_patterns(spark.createDataFrame([], "line_id long, line string")).count() == 0
