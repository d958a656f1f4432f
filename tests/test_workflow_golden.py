"""The extraction workflow on a small hand-made corpus with known answers."""

from __future__ import annotations

import pytest

from quadsift.plans import stages

# Made-up statements: two food pages (one mentions Nantes, one a 44 postal code
# and France), an Ohio page with a US code starting 44, a Lyon page whose URL
# names NANTES, one repeated statement and one broken line.
GOLDEN = [
    '_:a <http://schema.org/name> "Salt X Pepper . Nantes"@fr <http://food.example/1>   .',
    '_:b <http://www.w3.org/2006/vcard/ns#country-name> "France"@fr <http://food.example/1>   .',
    "_:a <http://schema.org/url> <http://other.example/> <http://food.example/1>   .",
    "_:a <http://schema.org/url> <http://other.example/> <http://food.example/1>   .",
    "<broken> .",
    '_:c <https://schema.org/postalCode> "44101" <http://ohio.example/>   .',
    '_:d <http://www.w3.org/2006/vcard/ns#postal-code> "44300" <http://food.example/2>   .',
    '_:d <http://www.w3.org/2006/vcard/ns#country-name> "France" <http://food.example/2>   .',
    '_:e <http://www.w3.org/2006/vcard/ns#country-name> "France" <http://lyon.example/NANTES>   .',
]


@pytest.fixture()
def lines(spark):
    rows = [(i + 1, 1, i + 1, text) for i, text in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, line string")


def _one_space(line: str) -> str:
    return line.replace(">   .", "> .")


def test_find_graphs(lines):
    got = sorted(r.graph for r in stages.find_graphs(lines).collect())
    assert got == ["http://food.example/1", "http://food.example/2", "http://ohio.example/"]


def test_extract_graphs_keeps_lines_unchanged(lines, spark):
    graphs = stages.find_graphs(lines)
    got = sorted((r.line_id, r.line) for r in stages.extract_graphs(lines, graphs).collect())
    want = [(i + 1, GOLDEN[i]) for i in (0, 1, 2, 3, 5, 6, 7)]
    assert got == want


def test_index_graphs(lines):
    docs = {r.graph: (r.n_triples, r.body) for r in stages.index_graphs(lines).collect()}
    assert {g: n for g, (n, _) in docs.items()} == {
        "http://food.example/1": 4, "http://food.example/2": 2,
        "http://ohio.example/": 1, "http://lyon.example/NANTES": 1}
    body = docs["http://food.example/1"][1]
    assert body.count("_:a <http://schema.org/url> <http://other.example/>") == 2
    assert not body.endswith(".")


def test_refine_graphs(lines):
    got = sorted(r.line for r in stages.refine_graphs(lines).collect())
    want = sorted(_one_space(GOLDEN[i]) for i in (0, 1, 2, 3, 6, 7, 8))
    assert got == want


def test_host_report(lines):
    got = sorted(tuple(r) for r in stages.host_report(lines).collect())
    assert got == [("food.example", 6), ("lyon.example", 1)]


def test_place_report(lines):
    got = sorted(tuple(r) for r in stages.place_report(lines).collect())
    assert got == [("food.example", 6)]


def test_fail_mode_raises_on_mentioning_line_without_graph(spark):
    # Made-up broken line that mentions the place but has no graph.
    rows = [(1, 1, 1, '_:x <http://schema.org/name> "Nantes <b" .'),
            (2, 1, 2, '_:y <p> "Nantes" <http://g.example/>   .')]
    bad = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, line string")
    assert [r.graph for r in stages.find_graphs(bad).collect()] == ["http://g.example/"]
    with pytest.raises(Exception, match="no graph"):
        stages.find_graphs(bad, on_malformed="fail").collect()


def test_results_do_not_depend_on_partitioning(spark, lines):
    one = sorted(tuple(r) for r in stages.place_report(lines.repartition(1)).collect())
    many = sorted(tuple(r) for r in stages.place_report(lines.repartition(7)).collect())
    assert one == many


def test_document_filter_and_legacy_split(spark, lines):
    from quadsift.operators.documents import ungroup
    from quadsift.operators.filters import distinct_graphs, filter_graphs, filter_keywords, filter_place, filter_postal_prefix

    docs = stages.index_graphs(lines)
    kept = sorted(r.graph for r in filter_graphs(docs).collect())
    assert kept == ["http://food.example/1", "http://food.example/2", "http://lyon.example/NANTES"]
    # The literal "Salt X Pepper . Nantes" is cut by the legacy split, not by the safe one.
    food1 = docs.where("graph = 'http://food.example/1'")
    assert ungroup(food1).count() == 4
    assert ungroup(food1, legacy_split=True).count() > 4
    assert filter_keywords(lines).count() == 1
    assert filter_postal_prefix(lines).count() == 2
    assert filter_place(lines).count() == 3
    assert distinct_graphs(stages.find_graphs(lines)).count() == 3


def test_fail_mode_of_index_stage(spark, lines):
    with pytest.raises(Exception, match="not an N-Quads statement"):
        stages.index_graphs(lines, on_malformed="fail").collect()


def test_manifest_gate_names_incomplete_files(spark):
    from quadsift.plans.quality import require_complete_dump_files

    # Made-up manifest: file 1 declares three lines but two were delivered.
    manifest = spark.createDataFrame(
        [(1, "dump-1.nq.gz", 3), (2, "dump-2.nq.gz", 1), (3, "dump-3.nq.gz", None)],
        "file_id bigint, file_name string, declared_lines bigint")
    rows = [(1, 1, 1, "a"), (2, 1, 2, "b"), (2, 1, 2, "b"), (3, 2, 1, "c")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, line string")
    with pytest.raises(ValueError, match="dump-1.nq.gz"):
        require_complete_dump_files(manifest, lines)
    require_complete_dump_files(manifest, lines, accept=("ok", "undeclared", "short"))



def test_reconciliation_statuses(spark):
    from quadsift.plans.quality import dump_file_reconciliation

    # Made-up manifest covering every status, and a file with no lines at all.
    manifest = spark.createDataFrame(
        [(1, "ok.nq.gz", 2), (2, "short.nq.gz", 5), (3, "long.nq.gz", 1), (4, "none.nq.gz", None),
         (5, "empty.nq.gz", 3)],
        "file_id bigint, file_name string, declared_lines bigint")
    rows = [(1, 1, 1, "a"), (2, 1, 2, "b"), (2, 1, 2, "b"), (3, 2, 1, "c"), (4, 3, 1, "d"), (5, 3, 2, "e"),
            (6, 4, 1, "f"), (7, 9, 1, "not in the manifest")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint, line string")
    got = sorted((r.file_id, r.actual_lines, r.status) for r in dump_file_reconciliation(manifest, lines).collect())
    assert got == [(1, 2, "ok"), (2, 1, "short"), (3, 2, "long"), (4, 1, "undeclared"), (5, 0, "short")]
