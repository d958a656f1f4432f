"""Saved page lists: how well they cover the corpus and how they drift from it.

A saved list is what a user typed or pasted, so entries may repeat, carry
white space or angle brackets, or name pages that are gone.  Lists are small;
the corpus's page set is large, so it is only ever semi-joined to the (measured)
set of list values, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.terms import graph_of, has_graph
from quadsift.operators.hosts import count_by_graph, with_host
from quadsift.operators.joins import keep_keys
from quadsift.operators.lines import unique_quad_columns
from quadsift.plans.sql_common import france, host, with_quads
from quadsift.plans.stages import find_graphs

# White space trimmed from both ends of a saved entry: space, tab, CR, LF.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def cleaned_entry(value) -> F.Column:
    """Entry without surrounding white space, then without one surrounding '<' '>' pair."""
    v = F.regexp_replace(value, _EDGE_SPACE, "")
    bracketed = v.startswith("<") & v.endswith(">") & (F.length(v) >= 2)
    return F.when(bracketed, F.substring(v, F.lit(2), F.length(v) - F.lit(2))).otherwise(v)


def corpus_graphs(lines: DataFrame) -> DataFrame:
    return lines.where(has_graph("line")).select(graph_of("line").alias("graph"))


def graph_list_coverage(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list: entries, distinct values, values found exactly, values found only after cleaning."""
    values = lists.select("list_name", "graph").distinct().withColumn("clean", cleaned_entry(F.col("graph")))
    wanted = values.select("graph").union(values.select(F.col("clean").alias("graph")))
    present = keep_keys(corpus_graphs(lines), wanted).distinct().withColumn("found", F.lit(True))
    exact = values.join(present, "graph", "left").withColumn("exact", F.coalesce("found", F.lit(False))) \
        .drop("found")
    both = exact.join(present.select(F.col("graph").alias("clean"), F.col("found").alias("found_clean")),
                      "clean", "left")
    per_list = both.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("exact"), F.lit(1))).alias("n_found"),
        F.count(F.when(~F.col("exact") & F.coalesce("found_clean", F.lit(False)), F.lit(1)))
        .alias("n_found_cleaned"))
    entries = lists.groupBy("list_name").agg(F.count(F.lit(1)).alias("n_entries"))
    return entries.join(per_list, "list_name").select(
        "list_name", "n_entries", "n_distinct", "n_found", "n_found_cleaned")


def graph_list_drift(lines: DataFrame, lists: DataFrame, list_name: str) -> DataFrame:
    """Pages only in the saved list ('gone') or only among current place pages ('new')."""
    saved = lists.where(F.col("list_name") == F.lit(list_name)).select("graph").distinct() \
        .withColumn("saved", F.lit(True))
    current = find_graphs(lines).withColumn("current", F.lit(True))
    both = saved.join(current, "graph", "full")
    status = F.when(F.col("saved").isNull(), F.lit("new")).when(F.col("current").isNull(), F.lit("gone"))
    return both.select("graph", status.alias("status")).where(F.col("status").isNotNull())


def list_host_reports(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """``list_name``, ``host``, ``n_triples``: statements per website over the pages of each list that ``lines`` holds.

    Pages are counted once and only then matched with the lists, so a page on many
    lists multiplies one short row.  List values are compared as saved.
    """
    listed = lists.select("list_name", "graph").distinct()
    counted = with_host(count_by_graph(unique_quad_columns(lines, {"graph": F.col("graph")})))
    return counted.join(listed, "graph").groupBy("list_name", "host").agg(F.sum("n_triples").cast("bigint").alias("n_triples"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

GRAPH_LIST_COVERAGE_SQL = r"""
WITH corpus AS (
  SELECT DISTINCT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph FROM quad_lines
  WHERE regexp_matches(line, '<[^<]*>[^<>]*$')
), v AS (
  SELECT DISTINCT list_name, graph,
         regexp_replace(regexp_replace(graph, '^[ \t\r\n]+', ''), '[ \t\r\n]+$', '') AS t FROM graph_lists
), c AS (
  SELECT list_name, graph,
         CASE WHEN starts_with(t, '<') AND ends_with(t, '>') AND length(t) >= 2
              THEN substr(t, 2, length(t) - 2) ELSE t END AS clean
  FROM v
)
SELECT e.list_name, e.n_entries, d.n_distinct, d.n_found, d.n_found_cleaned
FROM (SELECT list_name, count(*) AS n_entries FROM graph_lists GROUP BY 1) e
JOIN (
  SELECT list_name, count(*) AS n_distinct,
         count(*) FILTER (WHERE graph IN (SELECT graph FROM corpus)) AS n_found,
         count(*) FILTER (WHERE graph NOT IN (SELECT graph FROM corpus)
                          AND clean IN (SELECT graph FROM corpus)) AS n_found_cleaned
  FROM c GROUP BY 1
) d USING (list_name)
"""

GRAPH_LIST_DRIFT_SQL = """
WITH saved AS (
  SELECT DISTINCT graph FROM graph_lists WHERE list_name = 'saved/nantes-000-000'
), cur AS (
  SELECT DISTINCT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph FROM quad_lines
  WHERE regexp_matches(line, '<[^<]*>[^<>]*$')
    AND (contains(line, 'Nantes') OR contains(line, 'postalCode> "44') OR contains(line, 'postal-code> "44'))
)
SELECT graph, 'new' AS status FROM cur WHERE graph NOT IN (SELECT graph FROM saved)
UNION ALL
SELECT graph, 'gone' AS status FROM saved WHERE graph NOT IN (SELECT graph FROM cur)
"""

LOADED_GRAPH_LIST_SQL = """
SELECT DISTINCT graph FROM graph_lists WHERE list_name = 'saved/nantes-000-000'
"""

SAVED_LIST_HOST_REPORTS_SQL = with_quads(f"""
SELECT list_name, {host('q.graph')} AS host, count(*) AS n_triples
FROM (SELECT DISTINCT list_name, graph FROM graph_lists) l JOIN quads q ON q.graph = l.graph
WHERE q.graph IN (SELECT graph FROM quads WHERE {france()})
GROUP BY 1, 2
""")
