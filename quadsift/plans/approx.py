"""Approximate and sampled views of the corpus, for corpora too large for exact answers.

Sketches (HyperLogLog, Greenwald-Khanna quantiles, MinHash) are merged
across tasks like any partial aggregate, so their cost stays one pass with a
small, fixed state per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.functions.terms import SpoParts, graph_of, host_of, is_quad
from quadsift.operators.lines import split_quads, unique_quad_columns
from quadsift.plans.profile import triples_per_graph

QUANTILE_LEVELS = (0.5, 0.9, 0.99, 0.999)

# Size of the per-host distinct-page sketch, as a power of two: a relative standard deviation of 0.8%.
DISTINCT_LOG_SIZE = 14
# Rank accuracy of the page-size quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct_graphs_per_host(lines: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """``host``, ``n_graphs_est``: HyperLogLog estimate of distinct pages per website.

    A sketch begins as a short list and grows with what it has seen, so the
    many small websites cost little.  Repeated lines cannot change it, so no
    deduplication runs.
    """
    graphs = lines.where(is_quad("line")).select(graph_of("line").alias("graph"))
    return graphs.groupBy(host_of("graph").alias("host")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("graph", F.lit(log_size))).cast("double").alias("n_graphs_est"))


def approx_graph_size_quantiles(lines: DataFrame, levels=QUANTILE_LEVELS,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``quantile``, ``n_triples``: page-size quantiles from a mergeable quantile sketch."""
    sizes = triples_per_graph(lines)
    q = sizes.agg(F.percentile_approx("n_triples", list(levels), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("quantile"), F.col("q").alias("v"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.v").cast("bigint").alias("n_triples"))


def approx_frequent_predicates(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``predicate``, ``share_est`` for predicates holding at least ``min_share`` of all statements.

    Counts per predicate are partial aggregates.  Statements without a readable
    predicate are counted under none, so the total is the sum of the same counts;
    its single row is joined to them, and they stay distributed.
    """
    spo = SpoParts("triple")
    quads = unique_quad_columns(lines, {"predicate": F.when(spo.valid, spo.predicate)})
    counts = quads.groupBy("predicate").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    # Null predicates go by their share: a filter on the predicate would move below one of the two counts, and both would read the corpus.
    share = F.when(F.col("predicate").isNotNull(), F.col("n") / F.col("total")).alias("share_est")
    return counts.crossJoin(F.broadcast(total)).select("predicate", share).where(F.col("share_est") >= min_share)


def sample_graphs(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """``line_id``, ``graph`` of every statement of a random sample of whole pages.

    A page is kept when a seeded hash of its IRI, read as a number in [0, 1),
    falls below ``fraction``: every line of a page gets the same verdict with
    no join, and equal seeds give equal samples.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.col("graph"), F.lit(seed)), 11).cast("double") / F.lit(2.0 ** 53)
    quads = unique_quad_columns(lines, {"graph": F.col("graph")}, where=u < F.lit(float(fraction)))
    return quads.select("line_id", "graph")


# Pages with fewer distinct (normalised) statements are not compared.
NEAR_DUPLICATE_MIN_SET = 10
# MinHash signature length.  The share of equal positions estimates the
# Jaccard similarity with standard error sqrt(J(1-J)/256) <= 0.032, about
# 0.019 near J = 0.9, so estimates stay well within 0.1.
MINHASH_SIZE = 256
# Candidate pairs: pages sharing one of BANDS bucket keys, each built from
# ROWS signature positions.  A pair with Jaccard J becomes a candidate with
# probability 1 - (1 - J**ROWS)**BANDS: above 0.99999998 at J = 0.9, 0.12 at
# J = 0.5.
MINHASH_ROWS = 8
MINHASH_BANDS = 32
# Estimated similarity needed to report a pair: halfway between the
# similarity that must be reported (0.9) and the one that must not (0.7),
# three and a half standard errors from the latter, five from the former.
NEAR_DUPLICATE_MIN_SIMILARITY = 0.8

# A blank-node label: '_:' up to the next space.
BLANK_LABEL_PATTERN = r"_:[^ ]*"


def page_statements(lines: DataFrame) -> DataFrame:
    """``graph``, ``s``: statements of each page, repeats included, blank-node labels replaced by '_:'."""
    norm = F.regexp_replace("triple", BLANK_LABEL_PATTERN, "_:")
    return split_quads(lines).select("graph", norm.alias("s"))


def page_signatures(lines: DataFrame, size: int = MINHASH_SIZE) -> DataFrame:
    """``graph``, ``n``, ``sig``: statement-set size and MinHash signature of every page.

    One partially aggregated ``groupBy('graph')`` of ``size`` minimums: a page
    holding a large share of the corpus is one key of a map-side combine.
    Repeats do not change a minimum, so signatures are taken where the lines are
    read, a row for each page and task; only hashes are moved to count the set.
    """
    hashes = page_statements(lines).select("graph", F.xxhash64("s").alias("h"))
    counts = hashes.distinct().groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    least = hashes.groupBy("graph").agg(*[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(size)])
    return least.select("graph", F.array(*[F.col(f"m{i}") for i in range(size)]).alias("sig")).join(counts, "graph").select("graph", "n", "sig")


def near_duplicate_pages(lines: DataFrame, min_similarity: float = NEAR_DUPLICATE_MIN_SIMILARITY,
                         min_set: int = NEAR_DUPLICATE_MIN_SET) -> DataFrame:
    """``graph_a``, ``graph_b``, ``similarity``: page pairs whose statement sets nearly coincide.

    Pages become candidate pairs only when they share a band bucket of their
    MinHash signatures; a candidate's similarity is the share of equal
    signature positions.  Every join is on one-row-per-page tables, so no
    statement-level data meets in one task, however large a page is.
    """
    sig = page_signatures(lines).where(F.col("n") >= min_set).select("graph", "sig")
    bands = sig.select("graph", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col("sig")[b * MINHASH_ROWS + r] for r in range(MINHASH_ROWS)]).alias("key"))
        for b in range(MINHASH_BANDS)])).alias("bk")).select("graph", "bk.band", "bk.key")
    a = bands.select(F.col("graph").alias("graph_a"), "band", "key")
    b = bands.select(F.col("graph").alias("graph_b"), "band", "key")
    pairs = a.join(b, ["band", "key"]).where(F.col("graph_a") < F.col("graph_b")) \
        .select("graph_a", "graph_b").distinct()
    sa = sig.select(F.col("graph").alias("graph_a"), F.col("sig").alias("sa"))
    sb = sig.select(F.col("graph").alias("graph_b"), F.col("sig").alias("sb"))
    equal = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda e: e))
    scored = pairs.join(sa, "graph_a").join(sb, "graph_b").select(
        "graph_a", "graph_b", (equal / F.lit(float(MINHASH_SIZE))).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(min_similarity))
