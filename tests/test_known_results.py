"""Profiles, checks and place reports on a small made-up corpus whose answers were worked out by hand."""

from __future__ import annotations

import os

import pytest

from quadsift.jobs import profile as profile_jobs
from quadsift.jobs import stages as stage_jobs
from quadsift.plans import places, profile, quality

VCARD = "http://www.w3.org/2006/vcard/ns#"
TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
# Made-up statements.  Pages 1 and 2 are on one host, page 3 names no host, page 4 mirrors page 3.
LINES = [
    f"_:a {TYPE} <http://schema.org/Place> <http://h.example/1>   .",
    f"_:a {TYPE} <http://schema.org/Place> <http://h.example/1>   .",       # the same text on another line
    f'_:a <{VCARD}locality> "Nantes" <http://h.example/1>   .',
    f'_:a <{VCARD}locality> "Angers" <http://h.example/1>   .',             # the smaller value counts
    f'_:a <{VCARD}country-name> "France" <http://h.example/1>   .',
    f'_:a <http://schema.org/postalCode> "75001" <http://h.example/2>   .',  # same label, another page
    f"_:b {TYPE} <http://schema.org/Place> <http://h.example/2>   .",
    f'_:b {TYPE} "no class" <http://h.example/2>   .',
    "unparsable <http://h.example/2>   .",
    '<http://x.example/s> <p> "o" <urn:page:3>   .',
    '<http://x.example/s> <q> "o" <urn:page:3>   .',
    '<http://x.example/s> <q> "o" <urn:page:4>   .',
    '<http://x.example/s> <p> "o" <urn:page:4>   .',
    "no graph at all",
]


@pytest.fixture()
def lines(spark):
    rows = [(i, 1, i, text) for i, text in enumerate(LINES)]
    return spark.createDataFrame(rows + rows[2:5] + rows[9:10], "line_id bigint, file_id bigint, line_no bigint, line string")


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_predicate_usage(lines):
    got = {r[0]: r[1:] for r in found(profile.predicate_usage(lines))}
    assert got == {TYPE: (4, 2, 1), f"<{VCARD}locality>": (2, 1, 1), f"<{VCARD}country-name>": (1, 1, 1),
                   "<http://schema.org/postalCode>": (1, 1, 1), "<p>": (2, 2, 1), "<q>": (2, 2, 1)}


def test_subjects_per_graph(lines):
    assert found(profile.subjects_per_graph(lines)) == [
        ("http://h.example/1", 1, 5), ("http://h.example/2", 2, 4), ("urn:page:3", 1, 2), ("urn:page:4", 1, 2)]


def test_type_class_counts(lines):
    assert found(profile.type_class_counts(lines)) == [("<http://schema.org/Place>", 2, 2)]


def test_address_records(lines):
    assert found(profile.address_records(lines)) == [
        ("http://h.example/1", "_:a", '"Angers"', None, '"France"', None),
        ("http://h.example/2", "_:a", None, '"75001"', None, None)]


def test_duplicates(lines):
    assert found(quality.exact_duplicate_pages(lines)) == [("urn:page:3", "urn:page:3", 2), ("urn:page:4", "urn:page:3", 2)]
    assert found(quality.duplicate_quads(lines)) == [("http://h.example/1", f"_:a {TYPE} <http://schema.org/Place>", 2)]
    assert [(r["line_id"], r["n_rows"]) for r in sorted(quality.redelivered_lines(lines).collect())] == [(2, 2), (3, 2), (4, 2), (9, 2)]


def test_place_summary_with_very_many_terms(lines, spark):
    # Made-up search terms: two places of interest among more than ten thousand.
    terms = [(0, "Nantes", "keyword", None, "Nantes"), (1, "Nantes", "country", f"<{VCARD}country-name>", "France"),
             (2, "Paris", "postal_prefix", None, "75")] + [(i, f"place {i}", "keyword", None, f"nowhere {i}") for i in range(3, 10_300)]
    table = spark.createDataFrame(terms, "term_id long, place string, kind string, predicate string, term string")
    got = {r["place"]: tuple(r)[1:] for r in places.place_summary_by_place(lines, table).collect()}
    assert got["Nantes"] == (1, 1, 5, 1) and got["Paris"] == (1, 0, 0, 0) and got["place 77"] == (0, 0, 0, 0)
    assert len(got) == 10_299
    assert found(places.place_graphs_by_place(lines, table)) == [("Nantes", "http://h.example/1"), ("Paris", "http://h.example/2")]


def test_all_stages_through_files(spark, scratch_dir):
    """Each stage reads the text that the one before saved; no table is involved."""
    raw = os.path.join(scratch_dir, "raw.nq")
    with open(raw, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in LINES))
    pages, quads, refined, hosts, docs = (os.path.join(scratch_dir, x) for x in ("pages", "quads", "refined", "hosts", "docs"))
    stage_jobs.find_place_graphs(spark, "", text_paths=raw, output=pages)
    stage_jobs.extract_listed_graphs(spark, "", graph_list_paths=pages, text_paths=raw, output=quads)
    assert stage_jobs.index_graph_documents(spark, "", text_paths=quads, output=docs).collect()[0]["n_triples"] == 5
    assert stage_jobs.refine_country_quads(spark, "", text_paths=quads, output=refined).count() == 5
    assert found(stage_jobs.country_host_report(spark, "", text_paths=refined, output=hosts)) == [("h.example", 5)]
    back = profile_jobs.documents_to_quads(spark, "", documents=docs)
    assert sorted(r["triple"] for r in back.collect()) == sorted(x.split(" <http://h.example/1>")[0] for x in LINES[:5])


def test_only_repeated_lines_are_moved(lines):
    """Splitting statements shuffles ids and repeated lines; the other text stays where it is read."""
    plan = profile.split_quads(lines)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and plan.count("keys=[line_id") <= 2
