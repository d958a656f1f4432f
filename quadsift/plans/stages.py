"""The place-extraction workflow: find, extract, index, refine, report.

``find_graphs``     pages with a line that mentions the place (keyword or postal prefix)
``extract_graphs``  every line of the listed pages, unchanged
``index_graphs``    one document per page holding all its statements
``refine_graphs``   all statements of pages that state the country, as N-Quads
``host_report``     statements per website over pages that state the country
``place_report``    raw corpus to site report in one lazy plan

Inputs are corpora with columns ``line_id`` and ``line`` (plus ``file_id`` and
``line_no`` where a job reports them).  Rows sharing ``line_id`` are copies of
one physical line and count once.  Page selection is done with per-page flags
from one partially aggregated ``groupBy('graph')``; statement text is never
grouped unless a job's output is a document.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.place import (
    DEFAULT_COUNTRY,
    DEFAULT_KEYWORDS,
    DEFAULT_POSTAL_PREFIXES,
    VCARD_COUNTRY,
    mentions_place,
    states_country,
)
from quadsift.functions.terms import graph_of, has_graph, is_quad, render_line, triple_of
from quadsift.operators.documents import documents_of_lines
from quadsift.operators.hosts import sum_by_host
from quadsift.operators.joins import keep_graphs
from quadsift.operators.lines import drop_malformed, once_per_line_id, unique_quad_columns
from quadsift.plans.sql_common import france, host, place, with_quads


def _fail_without_graph(cond, message: str):
    """Filter condition that raises for a row where ``cond`` holds but the line has no graph."""
    return F.when(cond & ~has_graph("line"),
                  F.raise_error(F.concat(F.lit(message), F.col("line")))).otherwise(cond & has_graph("line"))


def place_lines(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Lines mentioning the place by keyword or postal prefix, each ``line_id`` once."""
    hit = lines.where(mentions_place("line", tuple(keywords), tuple(prefixes)))
    return once_per_line_id(hit.select("line_id", "line"))


def find_graphs(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                on_malformed: str = "drop") -> DataFrame:
    """Distinct pages with a line that mentions the place.

    A mentioning line with no graph is skipped, or fails the job when
    ``on_malformed='fail'``.  The filter runs where the corpus is read; only
    graph names are shuffled, after a map-side distinct.
    """
    hit = mentions_place("line", tuple(keywords), tuple(prefixes))
    if on_malformed == "fail":
        cond = _fail_without_graph(hit, "mentioning line has no graph: ")
    elif on_malformed == "drop":
        cond = hit & has_graph("line")
    else:
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    return lines.where(cond).select(graph_of("line").alias("graph")).distinct()


def extract_graphs(lines: DataFrame, graphs: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Every line of the listed pages, text unchanged, each ``line_id`` once.

    Lines without a graph never match; with ``on_malformed='fail'`` they fail
    the job instead.  The page list is measured and broadcast when small.
    """
    if on_malformed == "fail":
        cond = _fail_without_graph(F.lit(True), "line has no graph: ")
    elif on_malformed == "drop":
        cond = has_graph("line")
    else:
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    keyed = lines.where(cond).select("line_id", "line", graph_of("line").alias("graph"))
    return once_per_line_id(keep_graphs(keyed, graphs).select("line_id", "line"))


def _quads(lines: DataFrame) -> DataFrame:
    """``line_id``, ``graph``, ``triple`` of quad lines, copies not yet dropped."""
    return lines.where(is_quad("line")).select(
        "line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple"))


def index_graphs(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """One document per page: ``graph``, ``n_triples``, ``body``.

    Lines that are not statements are dropped, or fail the job with
    ``on_malformed='fail'``.
    """
    if on_malformed != "drop":
        lines = drop_malformed(lines, on_malformed)
    return documents_of_lines(_quads(lines))


def country_graphs(lines: DataFrame, predicate: str = VCARD_COUNTRY,
                   value: str = DEFAULT_COUNTRY) -> DataFrame:
    """Pages with a triple stating the country, with their statement count."""
    flagged = unique_quad_columns(lines, {"graph": F.col("graph"),
                                          "country": states_country("triple", predicate, value)})
    per_graph = flagged.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_triples"), F.max("country").alias("_country"))
    return per_graph.where("_country").select("graph", "n_triples")


def _graphs_stating(lines: DataFrame, predicate: str, value: str) -> DataFrame:
    quads = lines.where(is_quad("line")).select(graph_of("line").alias("graph"),
                                                triple_of("line").alias("triple"))
    return quads.where(states_country("triple", predicate, value)).select("graph").distinct()


def refine_graphs(lines: DataFrame, predicate: str = VCARD_COUNTRY,
                  value: str = DEFAULT_COUNTRY, on_malformed: str = "drop") -> DataFrame:
    """All statements of pages that state the country: ``line_id``, ``graph``, ``line``.

    ``line`` is re-rendered with one space before the final dot.  Pages are
    selected by a semi-join to the (small, measured) set of country pages, so
    no page is ever held in one record.
    """
    lines = drop_malformed(lines, on_malformed)
    quads = _quads(lines)
    kept = keep_graphs(quads, _graphs_stating(lines, predicate, value))
    return once_per_line_id(kept).select("line_id", "graph", render_line("triple", "graph").alias("line"))


def host_report(lines: DataFrame, predicate: str = VCARD_COUNTRY,
                value: str = DEFAULT_COUNTRY, on_malformed: str = "drop") -> DataFrame:
    """Statements per website over pages that state the country: ``host``, ``n_triples``.

    Each page is reduced to a count and a flag; only those rows are summed per host.
    """
    return sum_by_host(country_graphs(drop_malformed(lines, on_malformed), predicate, value))


def _place_flags(lines: DataFrame, keywords, prefixes, predicate: str, value: str) -> DataFrame:
    """Per page: quads (each ``line_id`` once), mentions the place, states the country."""
    keyed = lines.where(has_graph("line")).select(
        "line_id",
        graph_of("line").alias("graph"),
        is_quad("line").alias("is_quad"),
        mentions_place("line", tuple(keywords), tuple(prefixes)).alias("mention"),
        F.coalesce(states_country(triple_of("line"), predicate, value), F.lit(False)).alias("country"),
    )
    return once_per_line_id(keyed).groupBy("graph").agg(
        F.count(F.when(F.col("is_quad"), F.lit(1))).alias("n_triples"),
        F.max("mention").alias("mention"),
        F.max("country").alias("country"),
    )


def place_report(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                 prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                 predicate: str = VCARD_COUNTRY, value: str = DEFAULT_COUNTRY) -> DataFrame:
    """Raw corpus to site report in one pass: pages that mention the place and state the country.

    One scan, one narrow shuffle on ``line_id`` (to count copies once) and one
    partially aggregated per-page reduction; no join and no statement text moves.
    """
    flags = _place_flags(lines, keywords, prefixes, predicate, value)
    selected = flags.where(F.col("mention") & F.col("country") & (F.col("n_triples") > 0))
    return sum_by_host(selected.select("graph", "n_triples"))


def _selected_graphs(lines: DataFrame, keywords, prefixes, predicate: str | None,
                     value: str | None) -> DataFrame:
    """Pages that mention the place and, when a predicate is given, state the country."""
    keyed = lines.where(has_graph("line")).select(
        graph_of("line").alias("graph"),
        mentions_place("line", tuple(keywords), tuple(prefixes)).alias("mention"),
        (F.coalesce(states_country(triple_of("line"), predicate, value), F.lit(False))
         if predicate is not None else F.lit(True)).alias("country"),
    )
    flags = keyed.groupBy("graph").agg(F.max("mention").alias("mention"), F.max("country").alias("country"))
    return flags.where(F.col("mention") & F.col("country")).select("graph")


def place_country_quads(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                        prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES,
                        predicate: str = VCARD_COUNTRY, value: str = DEFAULT_COUNTRY) -> DataFrame:
    """N-Quads of pages that mention the place and state the country: ``line_id``, ``graph``, ``line``."""
    graphs = _selected_graphs(lines, keywords, prefixes, predicate, value)
    quads = lines.where(is_quad("line")).select(
        "line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple"))
    kept = once_per_line_id(keep_graphs(quads, graphs))
    return kept.select("line_id", "graph", render_line("triple", "graph").alias("line"))


def place_graph_index(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                      prefixes: Iterable[str] = DEFAULT_POSTAL_PREFIXES) -> DataFrame:
    """Documents of only the pages that mention the place."""
    graphs = find_graphs(lines, keywords, prefixes)
    return documents_of_lines(keep_graphs(_quads(lines), graphs))


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs with a closed-form result.
# ---------------------------------------------------------------------------

PLACE_GRAPHS_SQL = f"""
SELECT DISTINCT regexp_extract(line, '<([^<]*)>[^<>]*$', 1) AS graph
FROM quad_lines
WHERE {place('line')} AND regexp_matches(line, '<[^<]*>[^<>]*$')
"""

PLACE_LINES_SQL = f"""
SELECT DISTINCT line_id, line FROM quad_lines WHERE {place('line')}
"""

LISTED_GRAPH_LINES_SQL = """
WITH listed AS (SELECT DISTINCT graph FROM graph_lists WHERE list_name = 'saved/nantes-000-000')
SELECT DISTINCT q.line_id, q.line
FROM quad_lines q JOIN listed l
  ON regexp_matches(q.line, '<[^<]*>[^<>]*$')
 AND regexp_extract(q.line, '<([^<]*)>[^<>]*$', 1) = l.graph
"""

GRAPH_DOCUMENTS_SQL = with_quads("""
SELECT graph, count(*) AS n_triples, string_agg(triple, ' . ' ORDER BY triple) AS body
FROM quads GROUP BY graph
""")

COUNTRY_GRAPH_SIZES_SQL = with_quads(f"""
SELECT graph, count(*) AS n_triples FROM quads
GROUP BY graph HAVING bool_or({france('triple')})
""")

COUNTRY_QUAD_LINES_SQL = with_quads(f"""
SELECT line_id, graph, triple || ' <' || graph || '> .' AS line FROM quads
WHERE graph IN (SELECT graph FROM quads WHERE {france('triple')})
""")

COUNTRY_HOST_COUNTS_SQL = with_quads(f"""
SELECT {host('graph')} AS host, CAST(count(*) AS BIGINT) AS n_triples FROM quads
WHERE graph IN (SELECT graph FROM quads WHERE {france('triple')})
GROUP BY 1
""")

PLACE_COUNTRY_HOST_COUNTS_SQL = with_quads(f"""
SELECT {host('graph')} AS host, CAST(count(*) AS BIGINT) AS n_triples FROM quads
WHERE graph IN (SELECT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})
  AND graph IN (SELECT graph FROM quads WHERE {france('triple')})
GROUP BY 1
""")

PLACE_COUNTRY_QUAD_LINES_SQL = with_quads(f"""
SELECT line_id, graph, triple || ' <' || graph || '> .' AS line FROM quads
WHERE graph IN (SELECT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})
  AND graph IN (SELECT graph FROM quads WHERE {france('triple')})
""")

PLACE_GRAPH_DOCUMENTS_SQL = with_quads(f"""
SELECT graph, count(*) AS n_triples, string_agg(triple, ' . ' ORDER BY triple) AS body
FROM quads
WHERE graph IN (SELECT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})
GROUP BY graph
""")

KEYWORD_LINES_SQL = """
SELECT DISTINCT line_id, line FROM quad_lines WHERE contains(line, 'Nantes')
"""

POSTAL_PREFIX_LINES_SQL = """
SELECT DISTINCT line_id, line FROM quad_lines
WHERE contains(line, 'postalCode> "44') OR contains(line, 'postal-code> "44')
"""
