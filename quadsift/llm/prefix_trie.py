"""Trie of conversation prefixes: how much of their beginnings conversations share.

A node stands for one sequence of first turns, and its members are the
conversations that begin so.  A node is known by its depth and two running sums
of hashes of its turns, so only short rows are moved, never text.

Totals over whole subtrees are gathered in bands of fixed height.  Within a band
every node adds itself to its ancestors there, at most one for each level of the
band.  Then, from the lowest band up, the finished total of each band's topmost
nodes is handed to the band above.  A long conversation so costs a round for
each band it crosses, not for each turn, and no node is copied to more than a
band's height of ancestors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadsift.llm.digests import run_digests
from quadsift.operators.materialize import require_checkpoint_dir

BAND = 32
# Ids of conversations that end at one node are joined to texts by ranges of ids of this size.
_RANGE = 65_536


def _root() -> Column:
    return F.lit(bytearray(16))


def _steps(turns: DataFrame, band: int) -> DataFrame:
    """A row for each turn: the node it leads to, and ``up``: the nodes above it, from the top of a band on."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(40)).alias("start"), F.octet_length(text).alias("bytes"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "a")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    sums = [F.sum(F.xxhash64("depth", x).cast("decimal(20,0)")).over(order.rowsBetween(Window.unboundedPreceding, 0)) for x in ("a", "b")]
    rows = rows.select("conv_id", "turn", "role", "start", "a", "depth", "bytes", F.unhex(F.md5(F.concat_ws(":", "depth", *sums))).alias("node"))
    before = F.collect_list("node").over(order.rowsBetween(-band, -1))
    there = (F.col("depth") - 1) % band + 1
    rows = rows.select("conv_id", "depth", "bytes", "node", before.alias("up"), F.lead("depth").over(order).isNull().alias("last"))
    return rows.withColumn("up", F.when(F.col("depth") <= band, F.concat(F.array(_root()), "up")).otherwise(
        F.slice("up", F.size("up") - there.cast("int") + 1, there.cast("int"))))


def _ends(steps: DataFrame, turnless: DataFrame) -> DataFrame:
    """``node``, ``sha256``: digest of the ids of the conversations that end there, ascending and joined by commas."""
    last = steps.where("last").select("node", "conv_id").union(turnless.select(_root().alias("node"), "conv_id"))
    ranges = last.groupBy("node", F.floor(F.col("conv_id") / _RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return run_digests(ranges.repartition("node").sortWithinPartitions("node", "range"), "node", "ids", ",")


def _added(rows: DataFrame, node: Column) -> DataFrame:
    return rows.groupBy(node.alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty prefix included.

    - ``conv_id``, ``depth``: the node's smallest member and its number of turns; together they name the node
    - ``parent_conv_id``: the smallest member of the node above; null for the root
    - ``n_convs``, ``n_children``: members, and nodes right below
    - ``n_leaves``: nodes without children in its subtree
    - ``saved_bytes``: text that sharing spares in its subtree: a node's last text counts for all members but one
    - ``ends_sha256``: digest of the ids of members that have no further turn, ascending and joined by commas

    Turns are ordered by ``turn``, null first; those of one turn by role and
    text.  A null role or text is empty; repeated rows are turns of their own.
    Rows without ``conv_id`` are left out.  ``conversations`` may
    name further conversations, by ``conv_id``, that have no turn: they are
    members of the root.  Other columns are ignored, and no conversations give no rows.
    """
    require_checkpoint_dir(turns.sparkSession)
    steps = _steps(turns, band).checkpoint()
    known = steps.where("depth = 1").select("conv_id")
    turnless = steps.select("conv_id").limit(0) if conversations is None else \
        conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(known, "conv_id", "left_anti")
    root = known.union(turnless).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0") \
        .select(_root().alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("bytes"), F.array().cast("array<binary>").alias("up"), "conv_id", "n_convs")
    nodes = steps.groupBy("node", "depth", "bytes", "up").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).union(root)
    above = F.element_at("up", -1)
    nodes = nodes.withColumn("parent", F.when(F.size("up") > 0, above)).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, "node", "left").select(
        "node", "depth", "up", F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))

    # Within bands; the topmost nodes of a band only count themselves so far.
    top = F.col("depth") % band == 0
    inside = F.explode(F.when(top, F.array("node")).otherwise(F.concat("up", F.array("node"))))
    totals = _added(own.select(inside.alias("to"), "leaves", "saved"), F.col("to")).checkpoint()
    tops = nodes.where(top & (F.col("depth") > 0)).select("node", "depth", "up").join(totals, "node").checkpoint()
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    finished, lower = None, None
    for depth in range(deepest, 0, -band):
        level = tops.where(F.col("depth") == depth)
        if lower is not None:
            handed = _added(lower, F.element_at("up", 1)).withColumnsRenamed({"leaves": "l", "saved": "s"})
            level = level.join(handed, "node", "left").select(
                "node", "depth", "up", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"))
        lower = level.checkpoint()
        finished = lower if finished is None else finished.union(lower)
    if finished is not None:
        # Every node of the band above that leads to a finished one has its total too.
        totals = _added(totals.union(finished.select(F.explode("up").alias("node"), "leaves", "saved")), F.col("node"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.drop("up", "bytes").join(totals, "node").join(children, "node", "left").join(_ends(steps, turnless), "node", "left") \
        .join(parents, "parent", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), F.coalesce("sha256", nothing).alias("ends_sha256"))
