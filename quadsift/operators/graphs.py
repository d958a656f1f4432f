"""Iterative graph algorithms on DataFrames: connected components and link rank.

Both iterate joins of an edge table with a per-node table.  Every round's
node table is checkpointed to the shared checkpoint folder, so the plan stays
one round deep and a lost executor costs one round, not the whole history.
A hub node with many edges is a skewed join key; adaptive execution splits
its partition of the edge side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.operators.materialize import require_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: each node of an undirected graph with the smallest node of its component.

    Each round a node takes the smallest label among itself and its
    neighbours, tells it to the node that its old label names, and then takes
    its label's label.  Long chains so collapse in a logarithmic number of
    rounds, in whatever order their nodes are numbered.  Rounds go on until no
    label changes; every round's labels are written to the checkpoint folder.
    """
    require_checkpoint_dir(edges.sparkSession)
    # Both directions of an edge come from one row, so the edges are worked out once.
    both = F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    adj = edges.select(both).distinct().checkpoint()
    labels = adj.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("label")) \
        .withColumn("changed", F.lit(True)).checkpoint()
    while labels.where("changed").limit(1).count():
        old = labels.select("node", "label")
        told = adj.join(old.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        nearest = told.union(old).groupBy("node").agg(F.min("label").alias("smallest"))
        heard = old.join(nearest, "node")
        heard = heard.select("node", "smallest").union(heard.select(F.col("label").alias("node"), "smallest")) \
            .groupBy("node").agg(F.min("smallest").alias("label")).checkpoint()
        further = heard.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = heard.join(further, "label").join(old.withColumnRenamed("label", "old"), "node") \
            .select("node", F.col("further").alias("label"), (F.col("further") != F.col("old")).alias("changed")).checkpoint()
    return labels.select("node", F.col("label").alias("component"))


# Rounds of link rank between two checkpoints; rounds in between are kept
# in executor storage with their lineage.
RANK_CHECKPOINT_EVERY = 5


def link_rank(edges: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``node``, ``rank``: PageRank over distinct directed edges, starting from 1/N.

    Rank of nodes without out-edges is spread evenly over all nodes, so ranks
    keep summing to 1.  Exactly ``rounds`` rounds are run.  Each round is
    persisted; every ``RANK_CHECKPOINT_EVERY`` rounds the ranks are written to
    the checkpoint folder, so a lost executor recomputes a few rounds at most.
    """
    spark = edges.sparkSession
    require_checkpoint_dir(spark)
    # The edge list is derived from the corpus once, then read from the checkpoint.
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left") \
        .select("node", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint(eager=True)
    weighted = e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")) \
        .checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("node", "deg", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    kept = []
    for i in range(rounds):
        dangling = ranks.where("deg = 0").agg(F.sum("rank")).first()[0] or 0.0
        incoming = weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = ranks.select("node", "deg").join(incoming, "node", "left").select(
            "node", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        if (i + 1) % RANK_CHECKPOINT_EVERY == 0 or i + 1 == rounds:
            ranks = ranks.checkpoint(eager=True)
            for df in kept:
                df.unpersist()
            kept = []
        else:
            ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(ranks)
    return ranks.select("node", "rank")
