"""Lines are cut once, runs stay few, and only short rows are moved, however large the corpus is."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quadsift.functions.literals import literal_text
from quadsift.functions.terms import SPO_PATTERN, graph_of, triple_of
from quadsift.operators.graphs import connected_components
from quadsift.operators.lines import split_quads, split_triples
from quadsift.plans import approx, entities, learn, links, places, search_index


def _lines(spark, n=40, files=1):
    # Pages and statements made up for the test.
    line = F.expr("""concat('_:a', id, ' <http://schema.org/name> "Word ', id, '" <http://site', id % 7, '.test/', id % 5, '> .')""")
    return spark.range(n).select(F.col("id").alias("line_id"), (F.col("id") % files).alias("file_id"),
                                 F.floor(F.col("id") / files).alias("line_no"), line.alias("line"))


def _filters(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [x for x in plan.splitlines() if re.search(r"(^|[ +:-])Filter ", x)]


def test_filters_on_parts_do_not_cut_the_line_again(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    lines = spark.read.parquet(f"{scratch_dir}/lines")
    for df in (search_index.page_words(lines), entities.merged_ntriples(lines), links.cross_host_links(lines)):
        assert _filters(df) and not any("substring(line" in x for x in _filters(df))


def test_place_texts_are_put_together_once(spark):
    terms = spark.createDataFrame([("p", "keyword", None, "Word 1"), ("p", "postal_prefix", None, "44"), ("q", "country", "<c>", "X"), ("q", "keyword", None, None)],
                                  "place string, kind string, predicate string, term string")
    found = places.place_graphs_by_place(_lines(spark), terms)
    assert {r["place"] for r in found.collect()} == {"p"}
    # Of each line only the search itself is left.
    assert "postal_prefix" not in "".join(x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate explode" in x)


def test_page_topics_read_the_corpus_once(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    found = learn.page_topic_clusters(spark.read.parquet(f"{scratch_dir}/lines"), k=2)
    assert found.count() == 35 and not found.inputFiles()


def test_signatures_move_no_statement_text(spark):
    plan = approx.page_signatures(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(graph#\d+, s#", plan)


def test_merged_statements_read_the_corpus_once(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    found = entities.merged_ntriples(spark.read.parquet(f"{scratch_dir}/lines"))
    assert len(found.collect()) == 40
    # Statements with blank nodes and those without come from the same shuffle.
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_fast_cuts_follow_the_pattern(spark):
    # Made-up lines: letters of several bytes at every place where a text is cut, and missing parts.
    triples = ['<é> <ü> "ö"', "_:é <ü> <😀>", " <p> x", "<a b> <c d> ", "<a> <b>", "<a>  <b> c", "<a <b> c", "é", "", "<a> <b c", "a <b>c <d> e", '<a> <b> "x\n> <y> z"', ">", "<", "< > < >  "]
    texts = [t + gap + g for t in triples for gap in ("", " ", "é", "😀", "  ") for g in ("<http://é/>   .", "<> .\r", "<é", "é> ", " ", ">")]
    lines = spark.createDataFrame([*((t,) for t in texts), (None,)], "line string")
    quads = lines.select("line", graph_of("line").alias("graph"), triple_of("line").alias("triple")).where("triple IS NOT NULL")
    assert sorted(split_quads(lines, "line").collect()) == sorted(quads.collect())
    terms = quads.where(F.col("triple").rlike(SPO_PATTERN)).select("line", *(F.regexp_extract("triple", SPO_PATTERN, i).alias(c) for i, c in ((1, "subject"), (2, "predicate"), (3, "object"))))
    assert sorted(split_triples(quads, "line").collect()) == sorted(terms.collect()) != []


def test_literal_text_lies_between_the_outer_quotes(spark):
    # Made-up terms.
    terms = ['"a"', '""', '"', '"é"@fr', '"a"b"c"^^<x>', 'a"b"', "<a>", "", '"é\n😀"', '"""', None]
    rows = spark.createDataFrame([(t,) for t in terms], "t string").select(literal_text("t")).collect()
    assert [r[0] for r in rows] == ["a", "", None, "é", 'a"b"c', None, None, None, "é\n😀", '"', None]


def test_literals_are_decoded_once_for_their_words(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    plan = search_index.page_words(spark.read.parquet(f"{scratch_dir}/lines"))._jdf.queryExecution().optimizedPlan().toString()
    assert not any("transform" in x and "startswith" in x.lower() for x in plan.splitlines() if "Generate explode" in x)


def test_queries_do_not_search_terms_with_patterns(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    for query in (entities.entity_records, entities.fused_entities, entities.match_graph_pattern):
        plan = query(spark.read.parquet(f"{scratch_dir}/lines"))._jdf.queryExecution().optimizedPlan().toString()
        assert "regexp_extract" not in plan and "RLIKE" not in plan


def test_the_directory_keeps_its_rows_for_both_uses(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    assert not entities.place_directory(spark.read.parquet(f"{scratch_dir}/lines")).inputFiles()


def test_filters_on_linked_sites_do_not_search_them_again(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    found = _filters(links.cross_host_links(spark.read.parquet(f"{scratch_dir}/lines")))
    assert found and not any("regexp_extract" in x for x in found)


def test_edges_are_worked_out_once_for_both_directions(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(node):
        seen.add(1)
        return node

    edges = spark.range(20).select(F.udf(counted)(F.col("id").cast("string")).alias("src"), F.lit("a").alias("dst"))
    assert connected_components(edges).count() == 21
    assert seen.value == 20


def test_descriptions_move_the_statements_once(spark, scratch_dir):
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    found = entities.entity_descriptions(spark.read.parquet(f"{scratch_dir}/lines"))
    # They come straight from the corpus, not from a stored copy, and by subject only.
    assert found.inputFiles() and found.count() == 40
    assert not re.search(r"hashpartitioning\(graph#\d+, subject#\d+, predicate#", found._jdf.queryExecution().executedPlan().toString())


def test_patterns_cut_only_lines_that_hold_their_texts(spark, monkeypatch):
    cut, parts = [], entities.statement_parts
    monkeypatch.setattr(entities, "statement_parts", lambda lines, **how: cut.append(lines.count()) or parts(lines, **how))
    name = "<http://schema.org/name>"
    assert entities.match_graph_pattern(_lines(spark), [("?x", name, '"Word 7"')]).count() == 1
    assert entities.match_graph_pattern(_lines(spark), [("?x", name, '"Word 7"'), ("_:a7", "?how", "?what")]).count() == 1
    assert entities.match_graph_pattern(_lines(spark), [("?x", "?how", "?what")]).count() == 40
    assert cut == [1, 1, 40]
