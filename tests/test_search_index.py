"""Word index: literals, escapes and words against plain Python, and searches of a stored index."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import regex

from tables import data_root, duck_for
from quadsift.functions.literals import literal_text, unescaped, words_of
from quadsift.jobs.entities import page_search_index
from quadsift.plans.search_index import page_words, pages_with, store_index, suggested_keywords
from quadsift.plans.sql_common import SPO_CTE, with_quads


def decoded(text: str) -> str:
    """The text with N-Quads escapes decoded, one after the other."""
    units = regex.sub(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\(.)", lambda m: (
        chr(int(m[1], 16)) if m[1] else chr(int(m[2], 16)) if m[2] else dict(zip("tbnrf", "\t\b\n\r\f")).get(m[3], m[3])), text, flags=regex.DOTALL)
    return units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_of_a_corpus(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = Counter()
    for graph, text in duck_for(folder).execute(with_quads(
            """SELECT graph, regexp_extract(object, '(?s)^"(.*)"', 1) FROM spo WHERE regexp_matches(object, '(?s)^".*"')""", SPO_CTE)).fetchall():
        want.update((w.lower(), graph) for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", decoded(text)))
    got = {(r["word"], r["graph"]): r["n_uses"] for r in page_search_index(spark, folder).collect()}
    assert got == want


def test_literals(spark):
    # Made-up terms and their text, decoded.
    terms = {
        '"plain"@fr': "plain", '"a \\"quoted\\" b"': 'a "quoted" b', '"caf\\u00E9 \\\\u00e9"': "café \\u00e9", '"\\uD83D\\uDEB2\\U0001F6B2"': "🚲🚲", '""': "",
        '"lone \\uD83D end"': "lone \\uD83D end", '"\\U00110000"': "\\U00110000", '"tab\\tline\\n"': "tab\tline\n", '"open': None, "<http://a.example/>": None, '"end\\"': "end\\"}
    rows = spark.createDataFrame([(t,) for t in terms], "term string").select("term", unescaped(literal_text("term")).alias("text")).collect()
    assert {r["term"]: r["text"] for r in rows} == terms


def test_words(spark):
    rows = spark.createDataFrame([("L'Été—NANTES 44000 Кафе ét市場_x",), ("--",), (None,)], "text string").select(words_of("text").alias("w")).collect()
    assert [r["w"] for r in rows] == [["l", "été", "nantes", "44000", "кафе", "ét市場", "x"], [], None]


def _gathered_in_small_parts(words) -> bool:
    """Whether literals are spread over all tasks of a shuffle before they are taken apart into words."""
    plan = words._jdf.queryExecution().executedPlan().toString()
    tasks = words.sparkSession.conf.get("spark.sql.shuffle.partitions")
    above, _, below = plan.partition("Generate explode(")
    return bool(below) and bool(regex.search(rf"Exchange hashpartitioning\(block#\d+L, {tasks}\)", below)) and "hashpartitioning(block" not in above


def test_words_are_gathered_in_small_parts(spark):
    # Made-up statements: neighbours and lines far apart on one page, a copy, an empty text, a term that is no literal.
    rows = [(i, f"_:a <p> {o} <{g}>   .") for i, o, g in ((1, '"Thé vert"', "a"), (2, '"thé"', "a"), (5_000, '"THÉ"@fr', "a"), (2**62, '"thé"', "b"), (7, '""', "b"), (8, "<thé>", "b"))]
    words = page_words(spark.createDataFrame([*rows, rows[1]], "line_id long, line string"))
    assert _gathered_in_small_parts(words)
    assert sorted(map(tuple, words.collect())) == [("thé", "a", 3), ("thé", "b", 1), ("vert", "a", 1)]


def test_suggested_words_are_gathered_in_small_parts(spark):
    # Made-up statements: a word in neighbouring and in distant lines of a page counts once for it, as do copies.
    rows = [(i, f"_:a <p> {o} <{g}>   .") for i, o, g in ((1, '"Thé thé"', "a"), (5_000, '"THÉ vert"@fr', "a"), (2**62, '"thé"', "b"), (7, '"noir"', "b"))]
    labels = spark.createDataFrame([(1, "a", 1)], "label_id long, graph string, about_place int").selectExpr("*", "timestamp '2020-01-01' AS labeled_at")
    words = suggested_keywords(spark.createDataFrame([*rows, rows[1]], "line_id long, line string"), labels)
    assert _gathered_in_small_parts(words)
    assert sorted(map(tuple, words.collect())) == [("thé", 2, 1, 1, 1.0), ("vert", 1, 1, 1, 1.0)]


def test_search(spark, scratch_dir):
    # Made-up statements; line 1 was delivered twice.
    texts = ["Grand Marché de Nantes", "marché, marché et café", "Nantes"]
    rows = [(i, f'_:a <http://schema.org/name> "{t}" <http://h.example/{i % 2}>   .') for i, t in enumerate(texts)]
    store_index(page_words(spark.createDataFrame(rows + rows[1:2], "line_id long, line string")), f"{scratch_dir}/index")
    found = lambda *words: sorted(map(tuple, pages_with(spark, f"{scratch_dir}/index", words).collect()))
    assert found("MARCHÉ") == [("http://h.example/0", 1), ("http://h.example/1", 2)]
    assert found("nantes", "marché") == [("http://h.example/0", 3)] and found("nantes", "lyon") == []
    plan = pages_with(spark, f"{scratch_dir}/index", ["nantes"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan or "PartitionFilters: [(folder" in plan, plan
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,nantes)]" in plan or "In(word" in plan or "EqualTo(word" in plan
