"""Data-quality jobs: malformed and repeated lines, duplicate pages, dump-file checks.

Dump files are delivered with defects: stretches delivered twice, lines cut
short, files landing late or shorter than their published line count.  These
jobs find and explain them before the extraction jobs read the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadsift.functions.terms import graph_of, is_quad, triple_of
from quadsift.operators.joins import keep_graphs, keep_keys
from quadsift.operators.lines import once_per_line_id, quarantine_malformed, unique_quad_columns
from quadsift.operators.materialize import require_checkpoint_dir
from quadsift.plans.sql_common import with_quads


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``file_id``, ``line_no``, ``reason``, ``line`` of lines that are not statements."""
    return quarantine_malformed(lines)


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Physical lines delivered more than once, with their number of rows.

    The ids come first, from their own column; only the repeated lines' text
    is then grouped.
    """
    again = lines.groupBy("line_id").count().where("count > 1")
    return keep_keys(lines, again, "line_id").groupBy("line_id", "file_id", "line_no", "line").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_quads(lines: DataFrame) -> DataFrame:
    """``(graph, triple)`` pairs carried by two or more distinct lines, with their number.

    Candidates are found by a 64-bit hash of page and triple; text is
    compared for those only.
    """
    key = F.xxhash64("graph", "triple")
    keyed = lines.where(is_quad("line")).select("line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple")) \
        .withColumn("key", key)
    often = once_per_line_id(keyed.select("line_id", "key")).groupBy("key").count().where("count > 1")
    counts = once_per_line_id(keep_keys(keyed, often, "key").select("line_id", "graph", "triple")) \
        .groupBy("graph", "triple").agg(F.count(F.lit(1)).alias("n_copies"))
    return counts.where("n_copies >= 2")


def exact_duplicate_pages(lines: DataFrame) -> DataFrame:
    """Pages whose bag of triples equals another page's, with their group's smallest page.

    Each page gets an order-independent fingerprint of its bag: its statement
    count and two sums of independent 31-bit statement hashes (as 64-bit
    sums they cannot overflow below two billion statements per page).  It is built
    from narrow hash columns by partial aggregation, so no statement text is
    shuffled for it and no page is gathered in one row.  Only pages whose
    fingerprint another page shares are then compared statement by statement
    with their group's smallest page, so a hash collision can never merge two
    different pages.
    """
    hashed = unique_quad_columns(lines, {
        "graph": F.col("graph"),
        "h1": F.pmod(F.xxhash64("triple"), F.lit(2 ** 31)),
        "h2": F.pmod(F.xxhash64(F.lit("bag"), "triple"), F.lit(2 ** 31)),
    })
    require_checkpoint_dir(lines.sparkSession)
    # One row per page, used several times below: computed once and stored.
    prints = hashed.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_triples"), F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).checkpoint()
    fp = ["n_triples", "h1", "h2"]
    shared = prints.groupBy(*fp).count().where("count > 1").select(*fp)
    left = prints.join(shared, fp).checkpoint()
    # Statement counts of the candidate pages only; their lines are picked before copies are dropped.
    quads = keep_graphs(lines.where(is_quad("line")).select(
        "line_id", graph_of("line").alias("graph"), triple_of("line").alias("triple")), left)
    counts = once_per_line_id(quads).groupBy("graph", "triple").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    different = counts.groupBy("graph").agg(F.count(F.lit(1)).alias("n_distinct"))
    found = None
    while left.limit(1).count():
        # Compare each page with the smallest of its fingerprint; those that differ from it are grouped anew.
        members = left.join(left.groupBy(*fp).agg(F.min("graph").alias("group_graph")), fp)
        tagged = counts.join(members.select("graph", "group_graph"), "graph")
        first = tagged.where(F.col("graph") == F.col("group_graph")).select("group_graph", "triple", "m")
        matched = tagged.join(first, ["group_graph", "triple", "m"]).groupBy("graph").agg(F.count(F.lit(1)).alias("n_matched"))
        same = members.join(different, "graph").join(matched, "graph").where("n_matched = n_distinct") \
            .select("graph", "group_graph", "n_triples").checkpoint()
        found = same if found is None else found.union(same)
        left = left.join(same.select("graph"), "graph", "left_anti").checkpoint()
    if found is None:
        return prints.select("graph", F.col("graph").alias("group_graph"), "n_triples").limit(0)
    # A page left alone in its group has no duplicate.
    sizes = found.groupBy("group_graph").count().where("count > 1").select("group_graph")
    return found.join(sizes, "group_graph").select("graph", "group_graph", "n_triples")


def dump_file_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every manifest file with the number of distinct lines actually read from it."""
    actual = lines.select("file_id", "line_id").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("actual_lines"))
    joined = manifest.select("file_id", "file_name", "declared_lines").join(actual, "file_id", "left")
    n = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_lines").isNull(), F.lit("undeclared"))
              .when(F.col("declared_lines") == n, F.lit("ok"))
              .when(n < F.col("declared_lines"), F.lit("short"))
              .otherwise(F.lit("long")))
    return joined.select("file_id", "file_name", "declared_lines", n.alias("actual_lines"), status.alias("status"))


def require_complete_dump_files(manifest: DataFrame, lines: DataFrame,
                                accept: tuple[str, ...] = ("ok", "undeclared"), shown: int = 20) -> None:
    """Gate for downstream jobs: raise when a manifest file was read short or long.

    The error says how many files fail and names the first ``shown``.
    """
    bad = dump_file_reconciliation(manifest, lines).where(~F.col("status").isin(*accept))
    rows = bad.withColumn("failing", F.count(F.lit(1)).over(Window.partitionBy())).orderBy("file_id").limit(shown).collect()
    if rows:
        listed = ", ".join(f"{r.file_name} ({r.status}: {r.actual_lines} of {r.declared_lines})" for r in rows)
        more = f", and {rows[0].failing - len(rows)} more" if rows[0].failing > len(rows) else ""
        raise ValueError(f"{rows[0].failing} dump files not complete: {listed}{more}")


def late_dump_files(manifest: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Files whose landing came more than ``max_delay_hours`` after publication."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("published_at")) / F.lit(3600.0 * 1e6)
    return manifest.where(F.col("landed_at").isNotNull() & F.col("published_at").isNotNull()) \
        .select("file_id", "file_name", "published_at", "landed_at", delay.alias("delay_hours")) \
        .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))


# ---------------------------------------------------------------------------
# DuckDB statements of the results.
# ---------------------------------------------------------------------------

QUARANTINED_LINES_SQL = with_quads("""
SELECT line_id, file_id, line_no,
       CASE WHEN graph IS NULL THEN 'no_graph' ELSE 'no_triple' END AS reason, line
FROM uniq WHERE triple IS NULL
""")

REDELIVERED_LINES_SQL = """
SELECT line_id, min(file_id) AS file_id, min(line_no) AS line_no, min(line) AS line, count(*) AS n_rows
FROM quad_lines GROUP BY line_id HAVING count(*) >= 2
"""

DUPLICATE_QUADS_SQL = with_quads("""
SELECT graph, triple, count(*) AS n_copies FROM quads GROUP BY graph, triple HAVING count(*) >= 2
""")

EXACT_DUPLICATE_PAGES_SQL = with_quads(
    "SELECT graph, group_graph, n_triples FROM grouped WHERE size >= 2",
    "bags AS (SELECT graph, count(*) AS n_triples, list_sort(list(triple)) AS bag FROM quads GROUP BY graph)",
    """grouped AS (
  SELECT graph, n_triples, min(graph) OVER (PARTITION BY bag) AS group_graph,
         count(*) OVER (PARTITION BY bag) AS size
  FROM bags)""",
)

DUMP_FILE_RECONCILIATION_SQL = """
SELECT d.file_id, d.file_name, d.declared_lines, coalesce(a.n, 0) AS actual_lines,
       CASE WHEN d.declared_lines IS NULL THEN 'undeclared'
            WHEN d.declared_lines = coalesce(a.n, 0) THEN 'ok'
            WHEN coalesce(a.n, 0) < d.declared_lines THEN 'short' ELSE 'long' END AS status
FROM dump_files d
LEFT JOIN (SELECT file_id, count(DISTINCT line_id) AS n FROM quad_lines GROUP BY file_id) a USING (file_id)
"""

LATE_DUMP_FILES_SQL = """
SELECT file_id, file_name, published_at, landed_at,
       (epoch_us(landed_at) - epoch_us(published_at)) / 3600e6 AS delay_hours
FROM dump_files
WHERE landed_at IS NOT NULL AND published_at IS NOT NULL
  AND (epoch_us(landed_at) - epoch_us(published_at)) / 3600e6 > 48
"""
