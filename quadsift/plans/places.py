"""Place reports: many places at once, per-site shares, extractors and hand labels.

Search parameters come from the ``place_terms`` table (keywords, postal
prefixes and country value per place).  The terms become one array value of
the plan, against which every line is tested, so the corpus is scanned once
and lines are not joined with terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadsift.functions.place import POSTAL_MARKERS, mentions_place, states_country
from quadsift.functions.terms import graph_of, has_graph, host_of, is_quad, triple_of
from quadsift.operators.joins import keep_graphs
from quadsift.operators.lines import once_per_line_id
from quadsift.plans.sql_common import france, host, place, with_quads

def _with_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines with a graph, and the texts to look for as arrays of places and texts.

    ``words`` and ``codes`` mention a place, ``countries`` state its country.
    They are put together once, so a line is only searched for them.
    """
    of = lambda kind, text: F.collect_set(F.when((F.col("kind") == kind) & text.isNotNull(), F.struct("place", text.alias("text"))))
    codes = F.flatten(F.array(*(of("postal_prefix", F.concat(F.lit(m), "term")) for m in POSTAL_MARKERS)))
    country = F.concat("predicate", F.lit(' "'), "term", F.lit('"'))
    every = terms.agg(F.struct(of("keyword", F.col("term")).alias("words"), codes.alias("codes"), of("country", country).alias("countries"))).scalar()
    return lines.where(has_graph("line")).select("*", every.alias("terms"))


def _places(texts: Column, line: Column) -> Column:
    """The places of the texts that a line holds."""
    return F.transform(F.filter(texts, lambda t: line.contains(t["text"])), lambda t: t["place"])


def _mentioned(terms: Column, line: Column) -> Column:
    """Places that a line mentions by keyword or postal prefix."""
    postal = reduce(lambda a, b: a | b, [line.contains(m) for m in POSTAL_MARKERS])
    words = _places(terms["words"], line)
    return F.array_distinct(F.when(postal, F.concat(words, _places(terms["codes"], line))).otherwise(words))


def _stated(terms: Column, triple: Column) -> Column:
    """Places whose country a triple states."""
    return F.array_distinct(_places(terms["countries"], triple))


def place_graphs_by_place(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """``place``, ``graph`` for every page that mentions each place."""
    found = _with_terms(lines, terms).select(
        graph_of("line").alias("graph"), F.explode(_mentioned(F.col("terms"), F.col("line"))).alias("place"))
    return found.distinct().select("place", "graph")


def place_summary_by_place(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Per place: mentioning pages, those stating its country, their statements and websites."""
    every = F.col("terms")
    keyed = _with_terms(lines, terms).select(
        "line_id", graph_of("line").alias("graph"), is_quad("line").alias("q"),
        _mentioned(every, F.col("line")).alias("m"), _stated(every, triple_of("line")).alias("c"))
    together = lambda c: F.array_distinct(F.flatten(F.collect_set(c)))
    per_graph = once_per_line_id(keyed).groupBy("graph").agg(
        F.count(F.when(F.col("q"), F.lit(1))).alias("n_quads"), together("m").alias("m"), together("c").alias("c"))
    rows = per_graph.select("graph", "n_quads", "c", F.explode("m").alias("place")) \
        .withColumn("c", F.expr("array_contains(c, place)"))
    per_host = rows.groupBy("place", host_of("graph").alias("host")).agg(
        F.count(F.lit(1)).alias("g"),
        F.count(F.when(F.col("c"), F.lit(1))).alias("cg"),
        F.sum(F.when(F.col("c"), F.col("n_quads")).otherwise(F.lit(0))).alias("nq"))
    summary = per_host.groupBy("place").agg(
        F.sum("g").cast("bigint").alias("n_graphs"),
        F.sum("cg").cast("bigint").alias("n_country_graphs"),
        F.sum("nq").cast("bigint").alias("n_quads"),
        F.count(F.when(F.col("cg") > 0, F.lit(1))).alias("n_hosts"))
    return terms.select("place").distinct().join(summary, "place", "left").select(
        "place", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("n_graphs", "n_country_graphs", "n_quads", "n_hosts")])


def host_place_share(lines: DataFrame) -> DataFrame:
    """Per website: its pages, those mentioning the place, and the share."""
    per_graph = lines.where(has_graph("line")).groupBy(graph_of("line").alias("graph")).agg(
        F.max(mentions_place("line")).alias("mention"))
    per_host = per_graph.groupBy(host_of("graph").alias("host")).agg(
        F.count(F.lit(1)).alias("n_graphs"),
        F.count(F.when(F.col("mention"), F.lit(1))).alias("n_place_graphs"))
    return per_host.select("host", "n_graphs", "n_place_graphs",
                           (F.col("n_place_graphs") / F.col("n_graphs")).alias("share"))


def extractor_statement_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per markup extractor: files, quads, pages and place pages among them."""
    mention = lines.where(has_graph("line")).groupBy(graph_of("line").alias("graph")).agg(
        F.max(mentions_place("line")).alias("mention"))
    quads = once_per_line_id(lines.where(is_quad("line")).select(
        "line_id", "file_id", graph_of("line").alias("graph")))
    per_file_graph = quads.groupBy("file_id", "graph").agg(F.count(F.lit(1)).alias("n"))
    files = manifest.select("file_id", "extractor")
    per_extractor_graph = per_file_graph.join(files, "file_id").groupBy("extractor", "graph").agg(
        F.sum("n").alias("n"))
    counted = per_extractor_graph.join(mention, "graph", "left").groupBy("extractor").agg(
        F.sum("n").cast("bigint").alias("n_quads"),
        F.count(F.lit(1)).alias("n_graphs"),
        F.count(F.when(F.col("mention"), F.lit(1))).alias("n_place_graphs"))
    n_files = files.groupBy("extractor").agg(F.count(F.lit(1)).alias("n_files"))
    return n_files.join(counted, "extractor", "left").select(
        "extractor", "n_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_quads", "n_graphs", "n_place_graphs")])


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per page, the judgement with the latest ``labeled_at`` (ties by largest ``label_id``)."""
    return labels.groupBy("graph").agg(
        F.max_by("about_place", F.struct("labeled_at", "label_id")).alias("about_place"))


def fixed_test_flags(lines: DataFrame, graphs: DataFrame | None = None) -> DataFrame:
    """Per page: does some line mention the place, does some line state vCard country France."""
    keyed = lines.where(has_graph("line")).select(
        graph_of("line").alias("graph"),
        mentions_place("line").alias("mention"),
        states_country("line").alias("country"))
    if graphs is not None:
        keyed = keep_graphs(keyed, graphs)
    return keyed.groupBy("graph").agg(F.max("mention").alias("mention"), F.max("country").alias("country"))


def label_agreement(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion table of the fixed place-and-country test against the latest hand labels."""
    latest = latest_labels(labels)
    flags = fixed_test_flags(lines, latest.select("graph"))
    predicted = F.when(F.col("mention") & F.col("country"), F.lit(1)).otherwise(F.lit(0))
    joined = latest.join(flags, "graph", "left").select("about_place", predicted.alias("predicted"))
    return joined.groupBy("about_place", "predicted").agg(F.count(F.lit(1)).alias("n_graphs"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

PLACE_GRAPHS_BY_PLACE_SQL = """
WITH g AS (
  SELECT line, regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph FROM quad_lines
  WHERE regexp_matches(line, '<[^<]*>[^<>]*$')
)
SELECT DISTINCT t.place, g.graph
FROM g JOIN place_terms t
  ON (t.kind = 'keyword' AND contains(g.line, t.term))
  OR (t.kind = 'postal_prefix' AND (contains(g.line, 'postalCode> "' || t.term)
                                    OR contains(g.line, 'postal-code> "' || t.term)))
"""

PLACE_SUMMARY_BY_PLACE_SQL = with_quads(f"""
SELECT p.place,
  (SELECT count(DISTINCT graph) FROM m WHERE m.place = p.place) AS n_graphs,
  (SELECT count(*) FROM cg WHERE cg.place = p.place) AS n_country_graphs,
  (SELECT count(*) FROM quads q JOIN cg ON q.graph = cg.graph WHERE cg.place = p.place) AS n_quads,
  (SELECT count(DISTINCT {host('cg.graph')}) FROM cg WHERE cg.place = p.place) AS n_hosts
FROM (SELECT DISTINCT place FROM place_terms) p
""", """m AS (
  SELECT DISTINCT t.place, u.graph FROM uniq u JOIN place_terms t
    ON u.graph IS NOT NULL AND (
       (t.kind = 'keyword' AND contains(u.line, t.term))
    OR (t.kind = 'postal_prefix' AND (contains(u.line, 'postalCode> "' || t.term)
                                      OR contains(u.line, 'postal-code> "' || t.term))))
)""", """cg AS (
  SELECT DISTINCT m.place, m.graph FROM m JOIN quads q ON q.graph = m.graph
  JOIN place_terms t ON t.place = m.place AND t.kind = 'country'
   AND contains(q.triple, t.predicate || ' "' || t.term || '"')
)""")

HOST_PLACE_SHARE_SQL = f"""
WITH g AS (
  SELECT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph, bool_or({place('line')}) AS mention
  FROM quad_lines WHERE regexp_matches(line, '<[^<]*>[^<>]*$') GROUP BY 1
)
SELECT {host('graph')} AS host, count(*) AS n_graphs, count(*) FILTER (WHERE mention) AS n_place_graphs,
       (count(*) FILTER (WHERE mention)) / count(*) AS share
FROM g GROUP BY 1
"""

EXTRACTOR_STATEMENT_COUNTS_SQL = with_quads(f"""
SELECT d.extractor, d.n_files, coalesce(x.n_quads, 0) AS n_quads, coalesce(x.n_graphs, 0) AS n_graphs,
       coalesce(x.n_place_graphs, 0) AS n_place_graphs
FROM (SELECT extractor, count(*) AS n_files FROM dump_files GROUP BY 1) d
LEFT JOIN (
  SELECT f.extractor, count(*) AS n_quads, count(DISTINCT q.graph) AS n_graphs,
         count(DISTINCT q.graph) FILTER (WHERE q.graph IN (SELECT graph FROM pg)) AS n_place_graphs
  FROM quads q JOIN dump_files f USING (file_id) GROUP BY 1
) x USING (extractor)
""", f"pg AS (SELECT DISTINCT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})")

LABEL_AGREEMENT_SQL = f"""
WITH latest AS (
  SELECT graph, arg_max(about_place, (labeled_at, label_id)) AS about_place FROM graph_labels GROUP BY graph
), g AS (
  SELECT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph,
         bool_or({place('line')}) AND bool_or({france('line')}) AS hit
  FROM quad_lines WHERE regexp_matches(line, '<[^<]*>[^<>]*$') GROUP BY 1
)
SELECT l.about_place, CASE WHEN g.hit THEN 1 ELSE 0 END AS predicted, count(*) AS n_graphs
FROM latest l LEFT JOIN g USING (graph) GROUP BY 1, 2
"""
