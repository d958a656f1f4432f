"""Corpus profile: sizes of pages and websites, and the vocabulary they use.

All reports start from the quads of the corpus with each ``line_id`` once,
projected to just the derived columns they need.  Distinct counts over
several levels (pages per predicate, websites per predicate) are computed as
a chain of partially aggregated ``groupBy``s of shrinking keys instead of
several ``count(DISTINCT)`` in one aggregate, which Spark would expand into
one copy of the input per distinct column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadsift.functions.terms import (
    SpoParts,
    blank_subject_of,
    graph_of,
    has_graph,
    host_of,
    is_iri_term,
    is_quad,
    subject_of,
    triple_of,
)
from quadsift.operators.documents import WHOLE_TRIPLE_PATTERN, documents_of_lines, group_by_graph, legacy_piece_count, ungroup
from quadsift.operators.hosts import count_by_graph
from quadsift.operators.joins import split_by_keys
from quadsift.operators.lines import once_per_line_id, render_quads, split_triples, unique_quad_columns, unique_quads
from quadsift.operators.lines import split_quads as split_quads_of
from quadsift.plans.sql_common import SPO_CTE, host, with_quads

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
VCARD = "http://www.w3.org/2006/vcard/ns#"
SCHEMA_HTTP = "http://schema.org/"
SCHEMA_HTTPS = "https://schema.org/"

# Predicates holding a country value: vCard country-name and schema.org addressCountry.
COUNTRY_PREDICATES = (
    f"<{VCARD}country-name>",
    f"<{SCHEMA_HTTP}addressCountry>",
    f"<{SCHEMA_HTTPS}addressCountry>",
)
# Predicates holding a postal code: vCard postal-code and schema.org postalCode.
POSTAL_PREDICATES = (
    f"<{VCARD}postal-code>",
    f"<{SCHEMA_HTTP}postalCode>",
    f"<{SCHEMA_HTTPS}postalCode>",
)
# Predicates holding a locality: vCard locality and schema.org addressLocality.
LOCALITY_PREDICATES = (
    f"<{VCARD}locality>",
    f"<{SCHEMA_HTTP}addressLocality>",
    f"<{SCHEMA_HTTPS}addressLocality>",
)
# Predicates holding a street address: vCard street-address and schema.org streetAddress.
STREET_PREDICATES = (
    f"<{VCARD}street-address>",
    f"<{SCHEMA_HTTP}streetAddress>",
    f"<{SCHEMA_HTTPS}streetAddress>",
)

# A literal with a language tag ends with '"@', a letter, then letters, digits, hyphens.
LANGUAGE_TAG_PATTERN = r'"@([A-Za-z][A-Za-z0-9-]*)\z'
# A typed literal ends with '"^^<datatype IRI>' where the IRI holds no '>'.
DATATYPE_PATTERN = r'"\^\^(<[^>]*>)\z'
# Namespace of a predicate IRI: through its last '#' or '/'.
NAMESPACE_PATTERN = r"^<(.*[#/])[^#/]*>\z"


def statement_parts(lines: DataFrame, where: Column | None = None,
         keep: tuple[str, ...] = ("graph", "subject", "predicate", "object"), once: bool = True) -> DataFrame:
    """Quads split into ``subject``, ``predicate``, ``object``; unparsable triples skipped.

    ``where`` (over those columns) is applied before the per-``line_id``
    deduplication, and only ``keep`` columns are carried through it.  With
    ``once=False`` copies of a line are kept, for callers that count distinct
    values anyway.
    """
    parts = split_triples(split_quads_of(lines, "line_id"), "line_id", "graph")
    if where is not None:
        parts = parts.where(where)
    if not once:
        return parts.select(*keep)
    return once_per_line_id(parts.select("line_id", *keep))


def split_quads(lines: DataFrame) -> DataFrame:
    """``line_id``, ``graph``, ``triple`` of every quad line, each ``line_id`` once."""
    return unique_quads(lines).select("line_id", "graph", "triple")


def render_quad_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``line``: every quad re-rendered with one space before the final dot."""
    return render_quads(unique_quads(lines), "line_id")


def distinct_quads(lines: DataFrame) -> DataFrame:
    """Set semantics: each ``(graph, triple)`` once, with its normalised N-Quads line.

    Copies of a line collapse in the same distinct, so no per-line pass is needed.
    """
    pairs = lines.where(is_quad("line")).select(graph_of("line").alias("graph"), triple_of("line").alias("triple"))
    return render_quads(pairs.distinct(), "graph", "triple")


def documents_to_quads(lines: DataFrame) -> DataFrame:
    """The statements that the corpus's page documents split back into: ``graph``, ``triple``.

    A page whose triples all come back whole needs no document: its statements
    pass through as rows.  Only pages with a triple that could join its
    neighbours are gathered and split.
    """
    quads = unique_quads(lines).select("graph", "triple")
    odd = lines.where(is_quad("line")).select(graph_of("line").alias("graph"), triple_of("line").alias("triple")) \
        .where(~F.col("triple").rlike(WHOLE_TRIPLE_PATTERN)).select("graph").distinct()
    whole, gathered = split_by_keys(quads, odd)
    return whole.select("graph", "triple").union(ungroup(group_by_graph(gathered.select("graph", "triple"))))


def legacy_document_pieces(lines: DataFrame) -> DataFrame:
    """Per page, the number of pieces the legacy regex split of its body gives."""
    quads = lines.where(is_quad("line")).select(
        "line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple"))
    docs = documents_of_lines(quads)
    return docs.select("graph", "n_triples", legacy_piece_count("body").alias("n_pieces"))


def triples_per_graph(lines: DataFrame) -> DataFrame:
    """``graph``, ``n_triples``: statements per page, repeats included."""
    return count_by_graph(unique_quad_columns(lines, {"graph": F.col("graph")}))


def graph_hosts(lines: DataFrame) -> DataFrame:
    """Each page of the corpus with its website."""
    graphs = lines.where(has_graph("line")).select(graph_of("line").alias("graph")).distinct()
    return graphs.select("graph", host_of("graph").alias("host"))


def statements_per_host(lines: DataFrame) -> DataFrame:
    """``host``, ``n_graphs``, ``n_triples`` over the whole corpus."""
    per_graph = triples_per_graph(lines)
    return per_graph.groupBy(host_of("graph").alias("host")).agg(
        F.count(F.lit(1)).alias("n_graphs"), F.sum("n_triples").cast("bigint").alias("n_triples"))


def _top(df: DataFrame, key: str, k: int) -> DataFrame:
    """First ``k`` rows by ``n_triples`` descending then ``key``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps ``k``
    rows, so only ``k`` rows per task reach the final merge.
    """
    order = [F.col("n_triples").desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, "n_triples")


def top_hosts(lines: DataFrame, k: int = 20) -> DataFrame:
    hosts = statements_per_host(lines).select("host", "n_triples")
    return _top(hosts, "host", k)


def top_graphs(lines: DataFrame, k: int = 20) -> DataFrame:
    return _top(triples_per_graph(lines), "graph", k)


def graph_size_histogram(lines: DataFrame) -> DataFrame:
    """Pages per power-of-two size bucket: bucket b holds sizes 2^b .. 2^(b+1)-1."""
    per_graph = triples_per_graph(lines)
    bucket = (F.length(F.bin("n_triples")) - F.lit(1)).cast("int")
    return per_graph.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_graphs"), F.sum("n_triples").cast("bigint").alias("n_triples"))


def subjects_per_graph(lines: DataFrame) -> DataFrame:
    """``graph``, ``n_subjects`` (distinct parsable subjects), ``n_triples`` (all quads)."""
    quads = unique_quad_columns(lines, {"graph": F.col("graph"), "subject": subject_of("triple")})
    per_subject = quads.groupBy("graph", "subject").agg(F.count(F.lit(1)).alias("n"))
    return per_subject.groupBy("graph").agg(
        F.count("subject").alias("n_subjects"), F.sum("n").cast("bigint").alias("n_triples"))


def _graphs_and_quads(df: DataFrame, key: str) -> DataFrame:
    """``key``, ``n_triples``, ``n_graphs`` from rows ``(key, graph)``, one per quad."""
    per_graph = df.groupBy(key, "graph").agg(F.count(F.lit(1)).alias("n"))
    return per_graph.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_triples"), F.count(F.lit(1)).alias("n_graphs"))


def predicate_usage(lines: DataFrame) -> DataFrame:
    """``predicate``, ``n_triples``, ``n_graphs``, ``n_hosts``."""
    spo = statement_parts(lines, keep=("predicate", "graph"))
    per_graph = spo.groupBy("predicate", "graph").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_graph.groupBy("predicate", host_of("graph").alias("host")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("g"))
    return per_host.groupBy("predicate").agg(
        F.sum("n").cast("bigint").alias("n_triples"),
        F.sum("g").cast("bigint").alias("n_graphs"),
        F.count(F.lit(1)).alias("n_hosts"))


def namespace_usage(lines: DataFrame) -> DataFrame:
    """``namespace``, ``n_triples``, ``n_graphs`` per predicate namespace."""
    spo = statement_parts(lines, where=F.col("predicate").rlike(NAMESPACE_PATTERN), keep=("predicate", "graph"))
    ns = spo.select(F.regexp_extract("predicate", NAMESPACE_PATTERN, 1).alias("namespace"), "graph")
    return _graphs_and_quads(ns, "namespace")


def type_class_counts(lines: DataFrame) -> DataFrame:
    """``class``, ``n_entities`` (distinct page and subject), ``n_graphs`` from rdf:type statements."""
    typed = statement_parts(lines, where=(F.col("predicate") == RDF_TYPE) & is_iri_term("object"),
                 keep=("graph", "subject", "object"), once=False)
    # Repeated lines change nothing here: entities and pages are counted distinct.
    entities = typed.select(F.col("object").alias("class"), "graph", "subject").distinct()
    per_graph = entities.groupBy("class", "graph").agg(F.count(F.lit(1)).alias("n"))
    return per_graph.groupBy("class").agg(
        F.sum("n").cast("bigint").alias("n_entities"), F.count(F.lit(1)).alias("n_graphs"))


def language_tag_counts(lines: DataFrame) -> DataFrame:
    """``tag`` (lower case), ``n_triples``, ``n_graphs`` of language-tagged literals."""
    tagged = unique_quad_columns(
        lines,
        {"graph": F.col("graph"), "tag": F.lower(F.regexp_extract("triple", LANGUAGE_TAG_PATTERN, 1))},
        where=F.col("triple").rlike(LANGUAGE_TAG_PATTERN),
    )
    return _graphs_and_quads(tagged, "tag")


def datatype_counts(lines: DataFrame) -> DataFrame:
    """``datatype``, ``n_triples``, ``n_graphs`` of typed literals."""
    typed = unique_quad_columns(
        lines,
        {"graph": F.col("graph"), "datatype": F.regexp_extract("triple", DATATYPE_PATTERN, 1)},
        where=F.col("triple").rlike(DATATYPE_PATTERN),
    )
    return _graphs_and_quads(typed, "datatype")


def country_value_variants(lines: DataFrame) -> DataFrame:
    """Every written country value per country predicate, with statement and page counts."""
    spo = statement_parts(lines, where=F.col("predicate").isin(*COUNTRY_PREDICATES), keep=("graph", "predicate", "object"))
    per_graph = spo.groupBy("predicate", F.col("object").alias("value"), "graph").agg(
        F.count(F.lit(1)).alias("n"))
    return per_graph.groupBy("predicate", "value").agg(
        F.sum("n").cast("bigint").alias("n_triples"), F.count(F.lit(1)).alias("n_graphs"))


POSTAL_CODE_PATTERN = r'(?s)^[^"]*"(.*)"'


def postal_code_prefix_profile(lines: DataFrame) -> DataFrame:
    """Statements and pages per two-character prefix of postal codes, all spellings."""
    spo = statement_parts(lines, where=F.col("predicate").isin(*POSTAL_PREDICATES)
               & F.col("object").rlike(POSTAL_CODE_PATTERN), keep=("graph", "object"))
    code = F.trim(F.regexp_extract("object", POSTAL_CODE_PATTERN, 1))
    prefixed = spo.select(F.left(code, F.lit(2)).alias("prefix"), "graph")
    return _graphs_and_quads(prefixed, "prefix")


def address_records(lines: DataFrame) -> DataFrame:
    """One address per (page, subject): smallest locality, postal code, country and street as written."""
    fields = {
        "locality": LOCALITY_PREDICATES,
        "postal_code": POSTAL_PREDICATES,
        "country": COUNTRY_PREDICATES,
        "street": STREET_PREDICATES,
    }
    every = [p for preds in fields.values() for p in preds]
    rows = statement_parts(lines, where=F.col("predicate").isin(*every))
    # The few values of an entity are gathered in hash-aggregated sets and
    # the smallest taken; min() over strings would sort the input instead.
    return rows.groupBy("graph", "subject").agg(
        *[F.array_min(F.collect_set(F.when(F.col("predicate").isin(*preds), F.col("object")))).alias(name)
          for name, preds in fields.items()])


def place_entities(lines: DataFrame, keyword: str = "Nantes", prefix: str = "44") -> DataFrame:
    """Entities whose locality contains the keyword or whose postal code starts with the prefix."""
    by_locality = F.col("predicate").isin(*LOCALITY_PREDICATES) & F.col("object").contains(keyword)
    by_postal = F.col("predicate").isin(*POSTAL_PREDICATES) & F.col("object").startswith('"' + prefix)
    flags = statement_parts(lines, where=by_locality | by_postal).groupBy("graph", "subject").agg(
        F.max(by_locality).alias("loc"), F.max(by_postal).alias("post"))
    matched = (F.when(F.col("loc") & F.col("post"), F.lit("both"))
               .when(F.col("loc"), F.lit("locality")).otherwise(F.lit("postal_code")))
    return flags.select("graph", "subject", matched.alias("matched_by"))


def graphs_without_host(lines: DataFrame) -> DataFrame:
    """Pages whose graph names no website, with their statement count."""
    return triples_per_graph(lines).where(host_of("graph") == F.lit(""))


def oversized_graphs(lines: DataFrame, max_triples: int = 1000, max_bytes: int = 1000000) -> DataFrame:
    """Pages with at least ``max_triples`` statements or ``max_bytes`` bytes of triple text."""
    quads = unique_quad_columns(lines, {"graph": F.col("graph"), "b": F.octet_length("triple")})
    per_graph = quads.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_triples"), F.sum("b").cast("bigint").alias("n_bytes"))
    return per_graph.where((F.col("n_triples") >= max_triples) | (F.col("n_bytes") >= max_bytes))


def blank_node_reuse(lines: DataFrame) -> DataFrame:
    """Blank-node subject labels used on at least two pages."""
    quads = lines.where(is_quad("line")).select(graph_of("line").alias("graph"), triple_of("line").alias("triple"))
    # Repeated lines change nothing: pages per label are counted distinct.
    pairs = quads.where(F.col("triple").startswith("_:")).select(
        blank_subject_of("triple").alias("label"), "graph").distinct()
    return pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_graphs")).where("n_graphs >= 2")


def graphs_split_across_files(lines: DataFrame) -> DataFrame:
    """Pages whose statements come from two or more dump files."""
    quads = unique_quad_columns(lines, {"graph": F.col("graph"), "file_id": F.col("file_id")})
    per_file = quads.groupBy("graph", "file_id").agg(F.count(F.lit(1)).alias("n"))
    per_graph = per_file.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_triples"),
        F.min("file_id").alias("first_file_id"), F.max("file_id").alias("last_file_id"))
    return per_graph.where("n_files >= 2")


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

SPLIT_QUADS_SQL = with_quads("SELECT line_id, graph, triple FROM quads")

RENDERED_QUAD_LINES_SQL = with_quads("SELECT line_id, triple || ' <' || graph || '> .' AS line FROM quads")

DISTINCT_QUADS_SQL = with_quads(
    "SELECT DISTINCT graph, triple, triple || ' <' || graph || '> .' AS line FROM quads")

TRIPLES_PER_GRAPH_SQL = with_quads("SELECT graph, count(*) AS n_triples FROM quads GROUP BY graph")

GRAPH_HOSTS_SQL = with_quads(f"SELECT DISTINCT graph, {host('graph')} AS host FROM uniq WHERE graph IS NOT NULL")

STATEMENTS_PER_HOST_SQL = with_quads(f"""
SELECT {host('graph')} AS host, count(DISTINCT graph) AS n_graphs, count(*) AS n_triples
FROM quads GROUP BY 1
""")

TOP_HOSTS_SQL = with_quads(f"""
SELECT CAST(row_number() OVER (ORDER BY n_triples DESC, host) AS INTEGER) AS rank, host, n_triples
FROM (SELECT {host('graph')} AS host, count(*) AS n_triples FROM quads GROUP BY 1)
QUALIFY rank <= 20
""")

TOP_GRAPHS_SQL = with_quads("""
SELECT CAST(row_number() OVER (ORDER BY n_triples DESC, graph) AS INTEGER) AS rank, graph, n_triples
FROM (SELECT graph, count(*) AS n_triples FROM quads GROUP BY 1)
QUALIFY rank <= 20
""")

GRAPH_SIZE_HISTOGRAM_SQL = with_quads("""
SELECT CAST(floor(log2(n)) AS INTEGER) AS bucket, count(*) AS n_graphs, CAST(sum(n) AS BIGINT) AS n_triples
FROM (SELECT graph, count(*) AS n FROM quads GROUP BY graph) GROUP BY 1
""")

SUBJECTS_PER_GRAPH_SQL = with_quads("""
SELECT q.graph, coalesce(s.n_subjects, 0) AS n_subjects, q.n_triples
FROM (SELECT graph, count(*) AS n_triples FROM quads GROUP BY graph) q
LEFT JOIN (SELECT graph, count(DISTINCT subject) AS n_subjects FROM spo GROUP BY graph) s USING (graph)
""", SPO_CTE)

PREDICATE_USAGE_SQL = with_quads(f"""
SELECT predicate, count(*) AS n_triples, count(DISTINCT graph) AS n_graphs,
       count(DISTINCT {host('graph')}) AS n_hosts
FROM spo GROUP BY predicate
""", SPO_CTE)

NAMESPACE_USAGE_SQL = with_quads(r"""
SELECT regexp_extract(predicate, '^<(.*[#/])[^#/]*>$', 1) AS namespace,
       count(*) AS n_triples, count(DISTINCT graph) AS n_graphs
FROM spo WHERE regexp_matches(predicate, '^<(.*[#/])[^#/]*>$') GROUP BY 1
""", SPO_CTE)

TYPE_CLASS_COUNTS_SQL = with_quads("""
SELECT object AS class, count(DISTINCT (graph, subject)) AS n_entities, count(DISTINCT graph) AS n_graphs
FROM spo
WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'
  AND starts_with(object, '<') AND ends_with(object, '>')
GROUP BY 1
""", SPO_CTE)

LANGUAGE_TAG_COUNTS_SQL = with_quads("""
SELECT lower(regexp_extract(triple, '"@([A-Za-z][A-Za-z0-9-]*)$', 1)) AS tag,
       count(*) AS n_triples, count(DISTINCT graph) AS n_graphs
FROM quads WHERE regexp_matches(triple, '"@([A-Za-z][A-Za-z0-9-]*)$') GROUP BY 1
""")

DATATYPE_COUNTS_SQL = with_quads(r"""
SELECT regexp_extract(triple, '"\^\^(<[^>]*>)$', 1) AS datatype,
       count(*) AS n_triples, count(DISTINCT graph) AS n_graphs
FROM quads WHERE regexp_matches(triple, '"\^\^(<[^>]*>)$') GROUP BY 1
""")

COUNTRY_VALUE_VARIANTS_SQL = with_quads("""
SELECT predicate, object AS value, count(*) AS n_triples, count(DISTINCT graph) AS n_graphs
FROM spo
WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#country-name>',
                    '<http://schema.org/addressCountry>', '<https://schema.org/addressCountry>')
GROUP BY 1, 2
""", SPO_CTE)

POSTAL_CODE_PREFIX_PROFILE_SQL = with_quads("""
SELECT left(trim(regexp_extract(object, '(?s)^[^"]*"(.*)"', 1), ' '), 2) AS prefix,
       count(*) AS n_triples, count(DISTINCT graph) AS n_graphs
FROM spo
WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#postal-code>',
                    '<http://schema.org/postalCode>', '<https://schema.org/postalCode>')
  AND regexp_matches(object, '(?s)^[^"]*"(.*)"')
GROUP BY 1
""", SPO_CTE)

ADDRESS_RECORDS_SQL = with_quads("""
SELECT graph, subject,
  min(object) FILTER (WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#locality>',
      '<http://schema.org/addressLocality>', '<https://schema.org/addressLocality>')) AS locality,
  min(object) FILTER (WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#postal-code>',
      '<http://schema.org/postalCode>', '<https://schema.org/postalCode>')) AS postal_code,
  min(object) FILTER (WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#country-name>',
      '<http://schema.org/addressCountry>', '<https://schema.org/addressCountry>')) AS country,
  min(object) FILTER (WHERE predicate IN ('<http://www.w3.org/2006/vcard/ns#street-address>',
      '<http://schema.org/streetAddress>', '<https://schema.org/streetAddress>')) AS street
FROM spo
WHERE predicate IN (
  '<http://www.w3.org/2006/vcard/ns#locality>', '<http://schema.org/addressLocality>',
  '<https://schema.org/addressLocality>', '<http://www.w3.org/2006/vcard/ns#postal-code>',
  '<http://schema.org/postalCode>', '<https://schema.org/postalCode>',
  '<http://www.w3.org/2006/vcard/ns#country-name>', '<http://schema.org/addressCountry>',
  '<https://schema.org/addressCountry>', '<http://www.w3.org/2006/vcard/ns#street-address>',
  '<http://schema.org/streetAddress>', '<https://schema.org/streetAddress>')
GROUP BY graph, subject
""", SPO_CTE)

PLACE_ENTITIES_SQL = with_quads("""
SELECT graph, subject,
  CASE WHEN bool_or(loc) AND bool_or(post) THEN 'both' WHEN bool_or(loc) THEN 'locality'
       ELSE 'postal_code' END AS matched_by
FROM (
  SELECT graph, subject,
    predicate IN ('<http://www.w3.org/2006/vcard/ns#locality>', '<http://schema.org/addressLocality>',
                  '<https://schema.org/addressLocality>') AND contains(object, 'Nantes') AS loc,
    predicate IN ('<http://www.w3.org/2006/vcard/ns#postal-code>', '<http://schema.org/postalCode>',
                  '<https://schema.org/postalCode>') AND starts_with(object, '"44') AS post
  FROM spo)
WHERE loc OR post
GROUP BY graph, subject
""", SPO_CTE)

GRAPHS_WITHOUT_HOST_SQL = with_quads(f"""
SELECT graph, count(*) AS n_triples FROM quads WHERE {host('graph')} = '' GROUP BY graph
""")

OVERSIZED_GRAPHS_SQL = with_quads("""
SELECT graph, count(*) AS n_triples, CAST(sum(strlen(triple)) AS BIGINT) AS n_bytes
FROM quads GROUP BY graph HAVING count(*) >= 1000 OR sum(strlen(triple)) >= 1000000
""")

BLANK_NODE_REUSE_SQL = with_quads("""
SELECT split_part(triple, ' ', 1) AS label, count(DISTINCT graph) AS n_graphs
FROM quads WHERE starts_with(triple, '_:') GROUP BY 1 HAVING count(DISTINCT graph) >= 2
""")

GRAPHS_SPLIT_ACROSS_FILES_SQL = with_quads("""
SELECT graph, count(DISTINCT file_id) AS n_files, count(*) AS n_triples,
       min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM quads GROUP BY graph HAVING count(DISTINCT file_id) >= 2
""")

