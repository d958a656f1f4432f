"""Round trips and brute-force checks of the jobs that have no SQL statement."""

from __future__ import annotations

import os
import re
from collections import Counter

from tables import data_root, duck_for
from quadsift.jobs import profile as profile_jobs
from quadsift.plans import profile, stages


def _folder(scale: str = "odd") -> str:
    return os.path.join(data_root(), scale)


def _balanced(triple: str) -> bool:
    """Quotes (with backslash escapes) close, and '<' '>' pair up outside them."""
    in_quote, escaped, depth = False, False, 0
    for ch in triple:
        if in_quote:
            if escaped:
                escaped = False
            elif ch == "\\":
                escaped = True
            elif ch == '"':
                in_quote = False
        elif ch == '"':
            in_quote = True
        elif ch == "<":
            depth += 1
        elif ch == ">":
            if depth == 0:
                return False
            depth -= 1
    return not in_quote and depth == 0


def test_documents_split_back_into_their_statements(spark):
    folder = _folder()
    lines = spark.read.parquet(os.path.join(folder, "quad_lines.parquet"))
    pieces = profile.documents_to_quads(lines).collect()
    quads = profile.split_quads(lines).collect()
    got = Counter((r.graph, r.triple) for r in pieces)
    want = Counter((r.graph, r.triple) for r in quads)
    balanced_graphs = {g for g in {r.graph for r in quads}}
    for r in quads:
        if not _balanced(r.triple):
            balanced_graphs.discard(r.graph)
    assert balanced_graphs
    for g in balanced_graphs:
        assert {k: v for k, v in got.items() if k[0] == g} == {k: v for k, v in want.items() if k[0] == g}


def test_rendering_splits_back_to_the_same_pair(spark):
    folder = _folder()
    lines = spark.read.parquet(os.path.join(folder, "quad_lines.parquet"))
    rendered = profile.render_quad_lines(lines)
    again = profile.split_quads(rendered.withColumn("file_id", rendered.line_id))
    original = {(r.line_id, r.graph, r.triple) for r in profile.split_quads(lines).collect()}
    assert {(r.line_id, r.graph, r.triple) for r in again.collect()} == original
    # Rendering a rendered line changes nothing.
    twice = profile.render_quad_lines(rendered.withColumn("file_id", rendered.line_id))
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in rendered.collect()}


# Legacy document exports split a body on: space, one character other than a line terminator, space.
_LEGACY = re.compile(" [^\n\r\u0085\u2028\u2029] ")


def _legacy_pieces(body: str) -> int:
    parts = _LEGACY.split(body)
    if len(parts) == 1:
        return 1
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


def test_legacy_piece_count_matches_a_direct_split(spark):
    folder = _folder()
    con = duck_for(folder)
    bodies = {g: b for g, _, b in con.execute(stages.GRAPH_DOCUMENTS_SQL).fetchall()}
    got = {r.graph: (r.n_triples, r.n_pieces) for r in profile_jobs.legacy_document_pieces(spark, folder).collect()}
    assert set(got) == set(bodies)
    assert any(p > n for n, p in got.values())
    for g, body in bodies.items():
        assert got[g][1] == _legacy_pieces(body), g


def test_distinct_quads_is_idempotent(spark):
    folder = _folder()
    once = profile_jobs.distinct_quads(spark, folder)
    lines = once.selectExpr("line", "monotonically_increasing_id() AS line_id")
    twice = profile.distinct_quads(lines)
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in once.collect()}
