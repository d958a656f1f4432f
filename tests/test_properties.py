"""Property tests: the Spark expressions against a direct Python statement of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quadsift.functions import graph_of, host_of, is_quad, triple_of
from quadsift.functions.terms import SpoParts

# Made-up text: characters that matter to the rules, and a few that do not.
TOKENS = st.sampled_from(list('<> "._:#/?@[]ax\\é\U0001F600\r') + ["http://", "<p>", "_:b", '"o"'])
LINES = st.lists(st.lists(TOKENS, max_size=30).map("".join), min_size=1, max_size=60)
GRAPH_TOKENS = st.sampled_from(list("aZ.-:/?#@[]_% é") + ["http://", "https://", "u:p@", "[::1]"])


def graph_rule(line: str):
    lt = line.rfind("<")
    if lt < 0:
        return None
    gt = line.rfind(">")
    if gt < lt:
        return None
    return line[lt + 1:gt]


def triple_rule(line: str):
    if graph_rule(line) is None:
        return None
    lt = line.rfind("<")
    return line[:lt - 1] if lt >= 2 else None


def spo_rule(triple: str):
    if triple.startswith("<"):
        end = triple.find(">")
        if end < 0:
            return None
        subject = triple[:end + 1]
    else:
        space = triple.find(" ")
        subject = triple if space < 0 else triple[:space]
    rest = triple[len(subject):]
    if not rest.startswith(" <"):
        return None
    end = rest.find(">", 1)
    if end < 0:
        return None
    predicate = rest[1:end + 1]
    after = rest[end + 1:]
    if not after.startswith(" "):
        return None
    return subject, predicate, after[1:]


def host_rule(graph: str) -> str:
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://", graph)
    if not m:
        return ""
    rest = graph[m.end():]
    cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0], default=len(rest))
    at = rest.find("@")
    if 0 <= at < cut:
        rest = rest[at + 1:]
    if rest.startswith("["):
        close = rest.find("]")
        return rest[:close + 1] if close >= 0 else rest[:min(
            [i for i in (rest.find("/"), rest.find("?"), rest.find("#"), rest.find(":")) if i >= 0],
            default=len(rest))]
    stops = [i for i in (rest.find("/"), rest.find("?"), rest.find("#"), rest.find(":")) if i >= 0]
    return rest[:min(stops, default=len(rest))]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_line_parts_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select("line", graph_of("line").alias("g"), triple_of("line").alias("t"),
                     is_quad("line").alias("q")).collect()
    for r in rows:
        assert r.g == graph_rule(r.line), r.line
        assert r.t == triple_rule(r.line), r.line
        assert r.q == (triple_rule(r.line) is not None), r.line


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_subject_predicate_object_follow_the_rules(spark, triples):
    df = spark.createDataFrame([(s,) for s in triples], "triple string")
    spo = SpoParts("triple")
    rows = df.select("triple", spo.valid.alias("v"), spo.subject.alias("s"), spo.predicate.alias("p"),
                     spo.object.alias("o")).collect()
    for r in rows:
        want = spo_rule(r.triple)
        assert r.v == (want is not None), r.triple
        assert (r.s, r.p, r.o) == (want if want else (None, None, None)), r.triple


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(GRAPH_TOKENS, max_size=25).map("".join), min_size=1, max_size=60))
def test_hosts_follow_the_rules(spark, graphs):
    df = spark.createDataFrame([(g,) for g in graphs], "graph string")
    for r in df.select("graph", host_of("graph").alias("h")).collect():
        assert r.h == host_rule(r.graph), r.graph


# Made-up statement parts: terms, and literals holding the separator, brackets and escapes.
TERMS = st.sampled_from(["<s>", "_:b1", "<http://x/p>", '"a . b"', '"x<y>"', '"q\\" . "', '"plain"@en',
                         "<o . o>", '"t"^^<http://x/d>', "_:b2", "_:a\rb", "_:a\u2028b", '"a\rb"'])
STATEMENTS = st.lists(st.tuples(TERMS, TERMS, TERMS).map(" ".join), min_size=1, max_size=8)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STATEMENTS, min_size=1, max_size=5))
def test_documents_split_back_into_the_same_bag(spark, pages):
    from collections import Counter

    from quadsift.operators.documents import documents_of_lines, ungroup

    rows = [(i * 100 + j, f"http://g{i}.example/", t) for i, page in enumerate(pages) for j, t in enumerate(page)]
    quads = spark.createDataFrame(rows, "line_id bigint, graph string, triple string")
    back = ungroup(documents_of_lines(quads)).collect()
    assert Counter((r.graph, r.triple) for r in back) == Counter((g, t) for _, g, t in rows)


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from tables import data_root
    from quadsift.plans import profile, stages

    lines = spark.read.parquet(os.path.join(data_root(), "odd", "quad_lines.parquet"))
    for job in (stages.index_graphs, profile.triples_per_graph, profile.predicate_usage, stages.place_report):
        one = sorted(tuple(r) for r in job(lines.repartition(1)).collect())
        many = sorted(tuple(r) for r in job(lines.repartition(13, "line_no")).collect())
        assert one == many, job.__name__
