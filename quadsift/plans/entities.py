"""Entities: what pages say about a thing, gathered into records, directories and one merged dataset.

An entity is a subject on a page.  Blank nodes (``_:label``) are known on their
page only; IRIs name the same thing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadsift.functions.literals import literal_text
from quadsift.functions.terms import is_iri_term
from quadsift.operators.graphs import connected_components
from quadsift.operators.joins import keep_graphs, lookup
from quadsift.operators.lines import split_quads, split_triples
from quadsift.operators.materialize import require_checkpoint_dir
from quadsift.plans.links import SAME_AS_PREDICATES
from quadsift.plans.profile import COUNTRY_PREDICATES, LOCALITY_PREDICATES, POSTAL_PREDICATES, RDF_TYPE, SCHEMA_HTTP, SCHEMA_HTTPS, VCARD, statement_parts
from quadsift.plans.sql_common import SPO_CTE, with_quads


def entity_records(lines: DataFrame) -> DataFrame:
    """``graph``, ``subject``, ``types``, ``properties``: one nested record per entity.

    ``properties`` holds an entry for each predicate but rdf:type, with its
    distinct objects; entries and values are sorted.  An entity's values are
    gathered predicate by predicate first, so copies never meet in one row.
    """
    values = statement_parts(lines, once=False).groupBy("graph", "subject", "predicate").agg(F.sort_array(F.collect_set("object")).alias("values"))
    typed = F.col("predicate") == RDF_TYPE
    records = values.groupBy("graph", "subject").agg(
        F.flatten(F.collect_list(F.when(typed, F.col("values")))).alias("types"),
        F.sort_array(F.collect_list(F.when(~typed, F.struct("predicate", "values")))).alias("properties"))
    return records.select("graph", "subject", "types", "properties")


def _node(term: str, graph: str = "graph") -> Column:
    """An entity's name over all pages: IRIs as they are, blank nodes with their page; NULL for other terms.

    IRIs sort before blank nodes.
    """
    t, g = F.col(term), F.col(graph)
    return F.when(is_iri_term(t), t).when(t.startswith("_:"), F.concat(F.lit("_:"), F.length(g).cast("string"), F.lit(":"), g, t))


def fused_entities(lines: DataFrame) -> DataFrame:
    """``entity``, ``predicate``, ``object``, ``n_graphs``: what all pages say about one thing under any of its names.

    sameAs statements link names, blank nodes included, over chains.  A thing is
    called by the smallest of its IRIs; things without one are left out, and so are
    objects that are blank nodes, as they mean nothing off their page.
    """
    parts = statement_parts(lines, once=False).withColumn("node", _node("subject")).where("node IS NOT NULL")
    # Few lines hold such a predicate; only they are cut for the links.
    same = statement_parts(lines.where(F.col("line").contains("sameAs>")), where=F.col("predicate").isin(*SAME_AS_PREDICATES), once=False) \
        .select(_node("subject").alias("src"), _node("object").alias("dst")).where("src IS NOT NULL")
    groups = connected_components(same.where("dst IS NOT NULL").distinct()).select("node", F.col("component").alias("entity"))
    facts = parts.where(~F.col("predicate").isin(*SAME_AS_PREDICATES) & ~F.col("object").startswith("_:")).select("node", "graph", "predicate", "object")
    # Names outside all groups stand for themselves.
    named = lookup(facts, groups, "node", how="left").withColumn("entity", F.coalesce("entity", "node")).where(F.col("entity").startswith("<"))
    stated = named.select("entity", "predicate", "object", "graph").distinct()
    return stated.groupBy("entity", "predicate", "object").agg(F.count(F.lit(1)).alias("n_graphs"))


def merged_ntriples(lines: DataFrame) -> DataFrame:
    """``graph``, ``triple``, ``n_graphs``, ``line``: all pages merged into one set of N-Triples statements.

    Statements without blank nodes are one wherever they are made; the others
    belong to their page.  ``graph`` is the smallest page that makes the statement.
    ``line`` gives blank nodes new labels, digests of the page and the old label, so
    labels of different pages never meet and those of one page still agree.
    Terms are cut once from each distinct statement, so both kinds come from one pass over the corpus.
    """
    pairs = split_triples(split_quads(lines).distinct(), "graph", "triple")
    subject, predicate, obj = F.col("subject"), F.col("predicate"), F.col("object")
    blank = subject.startswith("_:") | obj.startswith("_:")
    shared = pairs.where(~blank).groupBy("triple").agg(F.min("graph").alias("graph"), F.count(F.lit(1)).alias("n_graphs"))

    def renamed(term: Column) -> Column:
        label = F.substring_index(term, " ", 1)
        key = F.sha2(F.concat_ws(":", F.length("graph").cast("string"), "graph", label), 256)
        return F.when(term.startswith("_:"), F.concat(F.lit("_:b"), F.left(key, F.lit(32)), F.substring(term, F.length(label) + 1, F.length(term)))).otherwise(term)

    line = F.concat(renamed(subject), F.lit(" "), predicate, F.lit(" "), renamed(obj), F.lit(" ."))
    local = pairs.where(blank).select("graph", "triple", F.lit(1).cast("long").alias("n_graphs"), line.alias("line"))
    return local.union(
        shared.select("graph", "triple", "n_graphs", F.concat("triple", F.lit(" .")).alias("line")))


def _schema(name: str) -> tuple[str, str]:
    return f"<{SCHEMA_HTTP}{name}>", f"<{SCHEMA_HTTPS}{name}>"


# Predicates that lead from a thing to its address.
ADDRESS_LINKS = (f"<{VCARD}adr>", *_schema("address"), *_schema("location"))
# What the directory tells of a thing.
DIRECTORY_FIELDS = {
    "name": (*_schema("name"), f"<{VCARD}fn>"),
    "type": (RDF_TYPE,),
    "telephone": _schema("telephone"),
    "starts": _schema("startDate"),
}


def place_directory(lines: DataFrame, keyword: str = "Nantes", prefix: str = "44") -> DataFrame:
    """``graph``, ``subject``, ``address``, ``name``, ``type``, ``telephone``, ``starts``: what has an address in the place.

    A place address is an entity whose locality contains the keyword or whose
    postal code starts with the prefix; the directory lists the entities of its page
    that point to it.  Of several values the smallest is told, as written.
    Only pages with such an address are looked at again.
    """
    in_place = (F.col("predicate").isin(*LOCALITY_PREDICATES) & F.col("object").contains(keyword)) \
        | (F.col("predicate").isin(*POSTAL_PREDICATES) & F.col("object").startswith('"' + prefix))
    told = [p for own in DIRECTORY_FIELDS.values() for p in own]
    require_checkpoint_dir(lines.sparkSession)
    # Most lines hold neither text and need not be cut to find the addresses.
    hit = lines.where(F.col("line").contains(keyword) | F.col("line").contains('"' + prefix))
    places = statement_parts(hit, where=in_place, keep=("graph", "subject"), once=False).distinct().checkpoint()
    parts = keep_graphs(statement_parts(lines, where=F.col("predicate").isin(*ADDRESS_LINKS, *told), once=False), places).checkpoint()
    pointing = parts.where(F.col("predicate").isin(*ADDRESS_LINKS)).select("graph", "subject", F.col("object").alias("address")) \
        .join(places.withColumnRenamed("subject", "address"), ["graph", "address"], "left_semi")
    # An address and a told value are rows of one kind, so a single grouping gathers both.
    rows = parts.where(F.col("predicate").isin(*told)).select("graph", "subject", "predicate", "object") \
        .union(pointing.select("graph", "subject", F.lit("address"), "address"))
    least = lambda where: F.array_min(F.collect_set(F.when(where, F.col("object"))))
    return rows.groupBy("graph", "subject").agg(
        least(F.col("predicate") == "address").alias("address"),
        *[least(F.col("predicate").isin(*own)).alias(name) for name, own in DIRECTORY_FIELDS.items()]).where("address IS NOT NULL")


def completed_addresses(lines: DataFrame) -> DataFrame:
    """``graph``, ``subject``, ``locality``, ``country``, ``inferred``: addresses with a country where they state none.

    The country is then the one that other addresses of the locality, in any letter case, state on most pages;
    of equals the smallest, and null where none states one.  Values are trimmed;
    of several the smallest counts.
    """
    value = F.nullif(F.trim(literal_text("object")), F.lit(""))
    rows = statement_parts(lines, where=F.col("predicate").isin(*LOCALITY_PREDICATES, *COUNTRY_PREDICATES), once=False).withColumn("value", value)
    least = lambda own: F.array_min(F.collect_set(F.when(F.col("predicate").isin(*own), F.col("value"))))
    addresses = rows.groupBy("graph", "subject").agg(least(LOCALITY_PREDICATES).alias("locality"), least(COUNTRY_PREDICATES).alias("country")) \
        .where("locality IS NOT NULL").withColumn("town", F.lower("locality")).checkpoint()
    stated = addresses.where("country IS NOT NULL").select("town", "country", "graph").distinct().groupBy("town", "country").count()
    # The smallest of the most frequent, one short row per town and country at a time.
    usual = stated.groupBy("town").agg(F.min(F.struct(-F.col("count"), "country")).getField("country").alias("usual"))
    return lookup(addresses, usual, "town", how="left").select(
        "graph", "subject", "locality", F.coalesce("country", "usual").alias("country"), F.col("country").isNull().alias("inferred"))


def entity_descriptions(lines: DataFrame) -> DataFrame:
    """``graph``, ``root``, ``subject``, ``predicate``, ``object``, ``depth``: all that a page says of each thing, its parts included.

    Parts are the blank nodes that a thing's statements lead to, and theirs in turn; ``depth`` is the
    fewest steps to them.  Roots are all things that no other one leads to, everything with a name of its own,
    and the members of circles that are reached from neither.  The search follows only the statements that
    lead on, which are few.  Each round goes a step down from all things at once and is stored, so there are as
    many rounds as parts are nested.  The corpus is then read once for what is told, and its statements are
    moved once: what the search did not find is a root.
    """
    require_checkpoint_dir(lines.sparkSession)
    leading = lines.where(F.col("line").contains("> _:"))
    steps = statement_parts(leading, where=F.col("object").startswith("_:") & (F.col("subject") != F.col("object")), once=False) \
        .select("graph", F.col("subject").alias("node"), F.col("object").alias("to")).distinct().checkpoint()

    def reached(roots: DataFrame) -> DataFrame:
        new, depth = roots.select("graph", F.col("node").alias("root"), "node", F.lit(0).cast("long").alias("depth")).checkpoint(), 0
        found = new
        while not new.isEmpty():
            depth += 1
            new = new.join(steps, ["graph", "node"]).select("graph", "root", F.col("to").alias("node"), F.lit(depth).cast("long").alias("depth")).distinct() \
                .join(found, ["graph", "root", "node"], "left_anti").select("graph", "root", "node", "depth").checkpoint()
            found = found.union(new)
        return found

    led_to = steps.select("graph", F.col("to").alias("node")).distinct()
    below = reached(steps.select("graph", "node").distinct().join(led_to, ["graph", "node"], "left_anti")).where("depth > 0")
    below = below.union(reached(led_to.join(below, ["graph", "node"], "left_anti")))
    # Dealt out by subject, copies meet and the search's results are joined without moving the statements again.
    told = statement_parts(lines, once=False).repartition("graph", "subject").distinct()
    return told.join(below.withColumnRenamed("node", "subject"), ["graph", "subject"], "left").select(
        "graph", F.coalesce("root", "subject").alias("root"), "subject", "predicate", "object", F.coalesce("depth", F.lit(0).cast("long")).alias("depth"))


# What starts when and in which town: events with their date and the town of their venue.
EVENTS = (
    ("?event", RDF_TYPE, f"<{SCHEMA_HTTP}Event>"),
    ("?event", f"<{SCHEMA_HTTP}startDate>", "?start"),
    ("?event", f"<{SCHEMA_HTTP}location>", "?venue"),
    ("?venue", f"<{SCHEMA_HTTP}addressLocality>", "?town"),
)


def match_graph_pattern(lines: DataFrame, pattern: Sequence[tuple[str, str, str]] = EVENTS) -> DataFrame:
    """``graph`` and a column for each variable: all ways to read ``pattern`` in the statements of one page.

    A pattern is a list of (subject, predicate, object); terms that start with ``?`` are
    variables and stand for one term throughout, others match exact text.  The
    statements that any part can match are stored once; parts are then joined by page and
    shared variables, those that share one first.  Only lines that hold all the exact texts of
    some part are cut into terms.
    """
    require_checkpoint_dir(lines.sparkSession)
    places = ("subject", "predicate", "object")
    variable = lambda term: term.startswith("?")

    def matches(part: tuple[str, str, str]) -> Column:
        fixed = [F.col(c) == F.lit(t) for c, t in zip(places, part) if not variable(t)]
        again = [F.col(a) == F.col(b) for (a, x), (b, y) in combinations(zip(places, part), 2) if variable(x) and x == y]
        return reduce(Column.__and__, [*fixed, *again], F.lit(True))

    def held(part: tuple[str, str, str]) -> Column:
        return reduce(Column.__and__, [F.col("line").contains(F.lit(t)) for t in part if not variable(t)], F.lit(True))

    if not pattern:
        raise ValueError("the pattern has no part")
    likely = lines.where(reduce(Column.__or__, map(held, pattern)))
    stored = statement_parts(likely, where=reduce(Column.__or__, map(matches, pattern)), once=False).distinct().checkpoint()

    def read(part: tuple[str, str, str]) -> DataFrame:
        names = {t: c for c, t in zip(places, part) if variable(t)}
        return stored.where(matches(part)).select("graph", *[F.col(c).alias(t[1:]) for t, c in names.items()]).distinct()

    left, found = list(pattern), None
    while left:
        known = set(found.columns) if found else set()
        part = max(left, key=lambda p: sum(variable(t) and t[1:] in known for t in p))
        left.remove(part)
        rows = read(part)
        found = rows if found is None else found.join(rows, [c for c in rows.columns if c in known])
    return found.select("graph", *dict.fromkeys(t[1:] for part in pattern for t in part if variable(t)))


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

ENTITY_RECORDS_SQL = with_quads(f"""
SELECT graph, subject,
  coalesce(flatten(list(vals) FILTER (WHERE predicate = '{RDF_TYPE}')), []) AS types,
  coalesce(list({{'predicate': predicate, 'values': vals}} ORDER BY predicate) FILTER (WHERE predicate <> '{RDF_TYPE}'), []) AS properties
FROM (SELECT graph, subject, predicate, list_sort(list(DISTINCT object)) AS vals FROM spo GROUP BY ALL)
GROUP BY graph, subject
""", SPO_CTE)

_SAME_AS = "('<http://www.w3.org/2002/07/owl#sameAs>', '<http://schema.org/sameAs>', '<https://schema.org/sameAs>')"
_NODE = """CASE WHEN starts_with({t}, '<') AND ends_with({t}, '>') THEN {t}
     WHEN starts_with({t}, '_:') THEN '_:' || length(graph) || ':' || graph || {t} END"""

FUSED_ENTITIES_SQL = with_quads(f"""
SELECT entity, predicate, object, count(DISTINCT graph) AS n_graphs
FROM (SELECT coalesce(g.entity, n.node) AS entity, predicate, object, graph
      FROM nodes n LEFT JOIN (SELECT node, min(reach) AS entity FROM reach GROUP BY node) g ON g.node = n.node
      WHERE predicate NOT IN {_SAME_AS} AND NOT starts_with(object, '_:'))
WHERE starts_with(entity, '<') GROUP BY ALL
""", SPO_CTE, f"nodes AS (SELECT graph, predicate, object, {_NODE.format(t='subject')} AS node, {_NODE.format(t='object')} AS other FROM spo)",
    f"links AS (SELECT DISTINCT node AS a, other AS b FROM nodes WHERE predicate IN {_SAME_AS} AND node IS NOT NULL AND other IS NOT NULL)",
    "edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links)", """reach AS MATERIALIZED (
  WITH RECURSIVE r(node, reach) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM r JOIN edges e ON e.a = r.reach
  ) SELECT * FROM r
)""")

_NEW_LABEL = "'_:b' || left(sha256(length(graph) || ':' || graph || ':' || split_part({t}, ' ', 1)), 32) || substr({t}, length(split_part({t}, ' ', 1)) + 1)"

MERGED_NTRIPLES_SQL = with_quads(f"""
SELECT graph, triple, 1 AS n_graphs,
  CASE WHEN starts_with(subject, '_:') THEN {_NEW_LABEL.format(t='subject')} ELSE subject END || ' ' || predicate || ' ' ||
  CASE WHEN starts_with(object, '_:') THEN {_NEW_LABEL.format(t='object')} ELSE object END || ' .' AS line
FROM (SELECT DISTINCT graph, triple, subject, predicate, object FROM spo)
WHERE starts_with(subject, '_:') OR starts_with(object, '_:')
UNION ALL
SELECT min(graph), triple, count(DISTINCT graph), triple || ' .' FROM spo
WHERE NOT starts_with(subject, '_:') AND NOT starts_with(object, '_:') GROUP BY triple
""", SPO_CTE)

PLACE_DIRECTORY_SQL = with_quads(r"""
SELECT l.graph, l.subject, min(l.object) AS address, any_value(d.name) AS name, any_value(d.type) AS type,
       any_value(d.telephone) AS telephone, any_value(d.starts) AS starts
FROM spo l JOIN (
  SELECT DISTINCT graph, subject FROM spo
  WHERE regexp_matches(predicate, '^<(http://www.w3.org/2006/vcard/ns#locality|https?://schema.org/addressLocality)>$') AND contains(object, 'Nantes')
     OR regexp_matches(predicate, '^<(http://www.w3.org/2006/vcard/ns#postal-code|https?://schema.org/postalCode)>$') AND starts_with(object, '"44')
) p ON p.graph = l.graph AND p.subject = l.object
JOIN (
  SELECT graph, subject,
    min(object) FILTER (WHERE regexp_matches(predicate, '^<(http://www.w3.org/2006/vcard/ns#fn|https?://schema.org/name)>$')) AS name,
    min(object) FILTER (WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>') AS type,
    min(object) FILTER (WHERE regexp_matches(predicate, '^<https?://schema.org/telephone>$')) AS telephone,
    min(object) FILTER (WHERE regexp_matches(predicate, '^<https?://schema.org/startDate>$')) AS starts
  FROM spo GROUP BY graph, subject
) d ON d.graph = l.graph AND d.subject = l.subject
WHERE regexp_matches(l.predicate, '^<(http://www.w3.org/2006/vcard/ns#adr|https?://schema.org/(address|location))>$')
GROUP BY l.graph, l.subject
""", SPO_CTE)

COMPLETED_ADDRESSES_SQL = with_quads(r"""
SELECT a.graph, a.subject, a.locality, coalesce(a.country, u.country) AS country, a.country IS NULL AS inferred
FROM addresses a LEFT JOIN usual u ON u.town = lower(a.locality)
""", SPO_CTE, r"""addresses AS (
  SELECT graph, subject,
    min(value) FILTER (WHERE regexp_matches(predicate, '^<(http://www.w3.org/2006/vcard/ns#locality|https?://schema.org/addressLocality)>$')) AS locality,
    min(value) FILTER (WHERE regexp_matches(predicate, '^<(http://www.w3.org/2006/vcard/ns#country-name|https?://schema.org/addressCountry)>$')) AS country
  FROM (SELECT *, nullif(trim(regexp_extract(object, '(?s)^"(.*)"', 1)), '') AS value FROM spo)
  GROUP BY graph, subject HAVING locality IS NOT NULL
)""", """usual AS (
  SELECT town, country FROM (SELECT lower(locality) AS town, country, count(DISTINCT graph) AS n FROM addresses WHERE country IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY town ORDER BY n DESC, country) = 1
)""")

EVENTS_SQL = with_quads("""
SELECT DISTINCT e.graph, e.subject AS event, s.object AS start, v.object AS venue, t.object AS town
FROM spo e JOIN spo s ON s.graph = e.graph AND s.subject = e.subject AND s.predicate = '<http://schema.org/startDate>'
JOIN spo v ON v.graph = e.graph AND v.subject = e.subject AND v.predicate = '<http://schema.org/location>'
JOIN spo t ON t.graph = e.graph AND t.subject = v.object AND t.predicate = '<http://schema.org/addressLocality>'
WHERE e.predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>' AND e.object = '<http://schema.org/Event>'
""", SPO_CTE)
