"""Link graphs: websites linked by statements, and IRIs declared the same by sameAs.

A statement on a page of site A whose object is an IRI on site B is a link
A -> B.  Edges are aggregated per site pair before any iterative job, so the
iterations run over the (small) site graph, not over statements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.terms import iri_text, is_iri_term, link_host_of
from quadsift.operators.graphs import connected_components, link_rank
from quadsift.operators.lines import once_per_line_id, settled, split_quads, split_triples
from quadsift.plans.sql_common import SPO_CTE, with_quads

# Predicates that declare two IRIs to name the same thing.
SAME_AS_PREDICATES = (
    "<http://www.w3.org/2002/07/owl#sameAs>",
    "<http://schema.org/sameAs>",
    "<https://schema.org/sameAs>",
)


def _objects(lines: DataFrame, prefilter=None) -> DataFrame:
    """``line_id``, ``graph``, ``subject``, ``predicate``, ``object`` of parsable quads (not deduplicated).

    ``prefilter`` is a cheap necessary condition on ``triple`` applied before
    the triple is split, so most statements never reach the split.
    """
    quads = split_quads(lines, "line_id")
    if prefilter is not None:
        quads = quads.where(prefilter)
    return split_triples(quads, "line_id", "graph")


def cross_host_links(lines: DataFrame) -> DataFrame:
    """``source_host``, ``target_host``, ``n_links``: statements linking one site to another."""
    # An IRI object ends the triple with '>'.
    linked = settled(_objects(lines, F.col("triple").endswith(">")).where(is_iri_term("object")).select(
        "line_id",
        link_host_of("graph").alias("source_host"),
        link_host_of(iri_text("object")).alias("target_host")), "source_host", "target_host")
    edges = linked.where((F.col("source_host") != "") & (F.col("target_host") != "")
                         & (F.col("source_host") != F.col("target_host")))
    return once_per_line_id(edges).groupBy("source_host", "target_host").agg(
        F.count(F.lit(1)).alias("n_links"))


def _site_edges(lines: DataFrame) -> DataFrame:
    return cross_host_links(lines).select(F.col("source_host").alias("src"), F.col("target_host").alias("dst"))


def host_link_rank(lines: DataFrame, rounds: int = 20) -> DataFrame:
    """``host``, ``rank``: link rank of each linked website after ``rounds`` rounds."""
    return link_rank(_site_edges(lines), rounds).select(F.col("node").alias("host"), "rank")


def host_link_components(lines: DataFrame) -> DataFrame:
    """``host``, ``component``: websites grouped by links in either direction."""
    return connected_components(_site_edges(lines)).select(F.col("node").alias("host"), "component")


def same_as_clusters(lines: DataFrame) -> DataFrame:
    """``iri``, ``cluster``: IRIs closed over chains of sameAs statements."""
    same = _objects(lines, F.col("triple").contains("sameAs> ")).where(F.col("predicate").isin(*SAME_AS_PREDICATES)
                                 & is_iri_term("subject") & is_iri_term("object"))
    edges = same.select(F.col("subject").alias("src"), F.col("object").alias("dst")).distinct()
    return connected_components(edges).select(F.col("node").alias("iri"), F.col("component").alias("cluster"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

_LINK_HOST = "regexp_extract({x}, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)"

CROSS_HOST_LINKS_SQL = with_quads(f"""
SELECT source_host, target_host, count(*) AS n_links FROM (
  SELECT {_LINK_HOST.format(x='graph')} AS source_host,
         {_LINK_HOST.format(x='substr(object, 2, length(object) - 2)')} AS target_host
  FROM spo WHERE starts_with(object, '<') AND ends_with(object, '>'))
WHERE source_host <> '' AND target_host <> '' AND source_host <> target_host
GROUP BY 1, 2
""", SPO_CTE)

# Connected components of the undirected site graph by recursive reachability.
HOST_LINK_COMPONENTS_SQL = with_quads(f"""
SELECT node AS host, min(reach) AS component FROM reach GROUP BY node
""", SPO_CTE, f"""links AS (
  SELECT DISTINCT source_host AS a, target_host AS b FROM (
    SELECT {_LINK_HOST.format(x='graph')} AS source_host,
           {_LINK_HOST.format(x='substr(object, 2, length(object) - 2)')} AS target_host
    FROM spo WHERE starts_with(object, '<') AND ends_with(object, '>'))
  WHERE source_host <> '' AND target_host <> '' AND source_host <> target_host
)""", """edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links)""",
    """reach AS MATERIALIZED (
  WITH RECURSIVE r(node, reach) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM r JOIN edges e ON e.a = r.reach
  ) SELECT * FROM r
)""")

SAME_AS_CLUSTERS_SQL = with_quads("""
SELECT node AS iri, min(reach) AS cluster FROM reach GROUP BY node
""", SPO_CTE, """links AS (
  SELECT DISTINCT subject AS a, object AS b FROM spo
  WHERE predicate IN ('<http://www.w3.org/2002/07/owl#sameAs>', '<http://schema.org/sameAs>',
                      '<https://schema.org/sameAs>')
    AND starts_with(subject, '<') AND ends_with(subject, '>')
    AND starts_with(object, '<') AND ends_with(object, '>')
)""", """edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links)""",
    """reach AS MATERIALIZED (
  WITH RECURSIVE r(node, reach) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM r JOIN edges e ON e.a = r.reach
  ) SELECT * FROM r
)""")
