"""Reports on the extraction workflow itself: per-page matches and the stage funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.place import contains_keyword, has_postal_prefix, mentions_place, states_country
from quadsift.functions.terms import graph_of, has_graph, host_of, is_quad, triple_of
from quadsift.operators.lines import once_per_line_id
from quadsift.plans.profile import LOCALITY_PREDICATES, POSTAL_CODE_PATTERN, POSTAL_PREDICATES, statement_parts
from quadsift.plans.sql_common import SPO_CTE, france, host, place, with_quads


def _page_flags(lines: DataFrame) -> DataFrame:
    """Per page: quads (each line once) and whether a line matches each test."""
    keyed = lines.where(has_graph("line")).select(
        "line_id", graph_of("line").alias("graph"), is_quad("line").alias("q"),
        contains_keyword("line").alias("kw"), has_postal_prefix("line").alias("postal"),
        F.coalesce(states_country(triple_of("line")), F.lit(False)).alias("country"))
    return once_per_line_id(keyed).groupBy("graph").agg(
        F.count(F.when(F.col("q"), F.lit(1))).alias("n_triples"),
        F.max("kw").alias("kw"), F.max("postal").alias("postal"), F.max("country").alias("country"))


def place_page_report(lines: DataFrame) -> DataFrame:
    """Every page that mentions the place: its website, size, how it matched, and the country test.

    ``matched_by`` is 'keyword', 'postal_code' or 'both'; ``states_country``
    tells whether the page survives the refine stage.
    """
    flags = _page_flags(lines).where(F.col("kw") | F.col("postal"))
    matched = (F.when(F.col("kw") & F.col("postal"), F.lit("both"))
               .when(F.col("kw"), F.lit("keyword")).otherwise(F.lit("postal_code")))
    return flags.select("graph", host_of("graph").alias("host"), "n_triples",
                        matched.alias("matched_by"), F.col("country").alias("states_country"))


def extraction_funnel(lines: DataFrame) -> DataFrame:
    """How much of the corpus survives each stage: ``step``, ``stage``, ``n``.

    Rows delivered, distinct lines, statements, pages, place lines, place
    pages, place pages stating the country, their statements and websites.
    Each figure is one aggregate; they are stacked with ``unionByName``.
    """
    per_line = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
    flags = _page_flags(lines)
    place_pages = flags.where(F.col("kw") | F.col("postal"))
    kept = place_pages.where(F.col("country") & (F.col("n_triples") > 0))

    def step(i: int, name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("n")).select(
            F.lit(i).alias("step"), F.lit(name).alias("stage"), "n")

    parts = [
        step(1, "rows", per_line, F.sum("copies")),
        step(2, "lines", per_line, F.count(F.lit(1))),
        step(3, "statements", flags, F.sum("n_triples")),
        step(4, "pages", flags.where("n_triples > 0"), F.count(F.lit(1))),
        step(5, "place_lines", lines.where(contains_keyword("line") | has_postal_prefix("line"))
             .select("line_id").distinct(), F.count(F.lit(1))),
        step(6, "place_pages", place_pages, F.count(F.lit(1))),
        step(7, "country_pages", kept, F.count(F.lit(1))),
        step(8, "country_statements", kept, F.sum("n_triples")),
        step(9, "country_hosts", kept, F.count_distinct(host_of("graph"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missed_place_pages(lines: DataFrame, keyword: str = "Nantes", prefix: str = "44") -> DataFrame:
    """Pages an address places in the place although the fixed first-stage test misses them.

    An entity is placed by a locality value naming the place in any letter
    case, or by a postal code starting with the prefix once quotes and
    surrounding spaces are removed.  Pages with such an entity but no line
    that mentions the place are listed with ``host`` and which evidence
    (``by_locality``, ``by_postal_code``) they carry.
    """
    spo = statement_parts(lines, where=F.col("predicate").isin(*LOCALITY_PREDICATES, *POSTAL_PREDICATES),
               keep=("graph", "predicate", "object"), once=False)
    code = F.trim(F.regexp_extract("object", POSTAL_CODE_PATTERN, 1))
    placed = spo.select(
        "graph",
        (F.col("predicate").isin(*LOCALITY_PREDICATES) & F.lower("object").contains(keyword.lower()))
        .alias("loc"),
        (F.col("predicate").isin(*POSTAL_PREDICATES) & code.startswith(prefix)).alias("post"))
    evidence = placed.where("loc OR post").groupBy("graph").agg(
        F.max("loc").alias("by_locality"), F.max("post").alias("by_postal_code"))
    found = lines.where(has_graph("line") & mentions_place("line", (keyword,), (prefix,))) \
        .select(graph_of("line").alias("graph"))
    return evidence.join(found.distinct(), "graph", "left_anti").select(
        "graph", host_of("graph").alias("host"), "by_locality", "by_postal_code")


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

PLACE_PAGE_REPORT_SQL = with_quads(f"""
SELECT graph, {host('graph')} AS host, n_triples,
       CASE WHEN kw AND postal THEN 'both' WHEN kw THEN 'keyword' ELSE 'postal_code' END AS matched_by,
       country AS states_country
FROM (
  SELECT u.graph,
         count(*) FILTER (WHERE u.triple IS NOT NULL) AS n_triples,
         bool_or(contains(u.line, 'Nantes')) AS kw,
         bool_or(contains(u.line, 'postalCode> "44') OR contains(u.line, 'postal-code> "44')) AS postal,
         coalesce(bool_or({france('u.triple')}), false) AS country
  FROM uniq u WHERE u.graph IS NOT NULL GROUP BY u.graph)
WHERE kw OR postal
""")

EXTRACTION_FUNNEL_SQL = with_quads(f"""
SELECT 1 AS step, 'rows' AS stage, (SELECT count(*) FROM quad_lines) AS n
UNION ALL SELECT 2, 'lines', (SELECT count(*) FROM uniq)
UNION ALL SELECT 3, 'statements', (SELECT count(*) FROM quads)
UNION ALL SELECT 4, 'pages', (SELECT count(DISTINCT graph) FROM quads)
UNION ALL SELECT 5, 'place_lines', (SELECT count(*) FROM uniq WHERE {place('line')})
UNION ALL SELECT 6, 'place_pages', (SELECT count(*) FROM pp)
UNION ALL SELECT 7, 'country_pages', (SELECT count(*) FROM cp)
UNION ALL SELECT 8, 'country_statements', (SELECT count(*) FROM quads WHERE graph IN (SELECT graph FROM cp))
UNION ALL SELECT 9, 'country_hosts', (SELECT count(DISTINCT {host('graph')}) FROM cp)
""", f"pp AS (SELECT DISTINCT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})",
    f"cp AS (SELECT graph FROM pp WHERE graph IN (SELECT graph FROM quads WHERE {france('triple')}))")

MISSED_PLACE_PAGES_SQL = with_quads(f"""
SELECT e.graph, {host('e.graph')} AS host, e.by_locality, e.by_postal_code
FROM (
  SELECT graph,
    bool_or(predicate IN ('<http://www.w3.org/2006/vcard/ns#locality>', '<http://schema.org/addressLocality>',
                          '<https://schema.org/addressLocality>') AND contains(lower(object), 'nantes'))
      AS by_locality,
    bool_or(predicate IN ('<http://www.w3.org/2006/vcard/ns#postal-code>', '<http://schema.org/postalCode>',
                          '<https://schema.org/postalCode>')
            AND regexp_matches(object, '(?s)^[^"]*"(.*)"')
            AND starts_with(trim(regexp_extract(object, '(?s)^[^"]*"(.*)"', 1), ' '), '44')) AS by_postal_code
  FROM spo GROUP BY graph
) e
WHERE (e.by_locality OR e.by_postal_code)
  AND e.graph NOT IN (SELECT graph FROM uniq WHERE graph IS NOT NULL AND {place('line')})
""", SPO_CTE)
