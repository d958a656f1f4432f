"""Near-duplicate vectors from a neighbour graph built by NN-descent.

Every vector keeps a short list of its nearest known neighbours.  The first
lists come from several random orders in which near vectors tend to stand close
together.  Then, round after round, the neighbours of each vector are compared
with each other, since a neighbour's neighbour is likely a neighbour, and lists
keep the best.  Each round also brings new random orders, and an audit: the
nearest vectors of a sample are searched for exactly, which gives the recall of
the lists.  Rounds go on until one adds no link to any vector's list.

Equal vectors of one label are one node.  A list that is full of links may hide
more of them, so it is enlarged to all links of its vector.  Most full lists
belong to large tight groups.  Around the middle of such a group lies a core
whose members are all linked with each other, by the triangle inequality: they
are counted, not compared, and only vectors near the core are compared with
them.  Full lists outside of cores are enlarged by comparing their vectors with
all of their label, in blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadsift.llm.vectors import matrix, usable
from quadsift.operators.graphs import connected_components
from quadsift.operators.joins import drop_keys, lookup
from quadsift.operators.materialize import require_checkpoint_dir

SIMILARITY = 0.93
NEIGHBOURS = 8
ORDERS = 8
# Vectors whose links are searched for exactly in each round, and vectors with full lists that tight groups are looked for in; they are sent to every task.
SEARCHED = 2000
_WINDOW = 256
_BLOCK = 2048
# Sampled vectors that make a tight group a core of its own.
_CORE = 5

_LOG = logging.getLogger(__name__)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest entries of each row; entries of -2 and below never count."""
    k = min(k, similar.shape[1])
    column = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    row = np.repeat(np.arange(len(similar)), k)
    keep = similar[row, column.ravel()] > -2
    return row[keep], column.ravel()[keep]


def _edges(a: np.ndarray, b: np.ndarray, similar: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(similar)], ["node", "peer", "cosine"])


_EDGE = "node long, peer long, cosine double"


def _first_lists(nodes: DataFrame, k: int, orders: int, seed: int) -> DataFrame:
    """Neighbours from random orders: vectors sorted by the signs of their projections, compared within a window."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch["v"].value_lengths().to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                x = matrix(part["v"])
                for t in range(orders):
                    signs = x @ np.random.default_rng([seed, t, int(w)]).normal(size=(int(w), 62)) > 0
                    code = signs @ (1 << np.arange(61, -1, -1, dtype=np.int64))
                    # Orders are told apart by the key's first part, so all are sorted in one exchange.
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), t)), pa.array(np.full(len(x), w, np.int64)), pa.array(code), *(part[c] for c in ("node", "label", "v"))],
                        ["turn", "width", "code", "node", "label", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _WINDOW // 2):
                part = batch.slice(at, _WINDOW)
                group = np.stack([part[c].to_numpy() for c in ("turn", "label", "width")])
                for own in np.unique(group, axis=1).T:
                    rows = np.flatnonzero((group == own[:, None]).all(0))
                    x = _unit(matrix(part["v"].take(pa.array(rows))))
                    similar = x @ x.T
                    np.fill_diagonal(similar, -3)
                    a, b = _best(similar, k)
                    node = part["node"].to_numpy()[rows]
                    yield _edges(node[a], node[b], similar[a, b])

    kind = nodes.schema["v"].dataType.simpleString()
    keyed = nodes.mapInArrow(place, f"turn long, width long, code long, node long, label long, v {kind}")
    order = ["turn", "label", "width", "code"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _EDGE)


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """Each node's ``k`` best peers; ``known`` and ``audited`` tell whether any of a link's rows was.

    Rows of one link may differ in the last digits of the cosine, so ranks go by
    a rounded one.  Ranks are cut before the exchange too, so a vector
    that is in very many lists does not fill a task.
    """
    order = Window.partitionBy("node").orderBy(F.desc("rounded"), "peer")
    best = edges.withColumn("rounded", F.round("cosine", 12)).withColumn("at", F.dense_rank().over(order)).where(F.col("at") <= k)
    return best.groupBy("node", "peer").agg(F.max("cosine").alias("cosine"), F.max("known").alias("known"), F.max("audited").alias("audited"))


def _marked(edges: DataFrame, audited: bool = False) -> DataFrame:
    return edges.select("node", "peer", "cosine", F.lit(not audited).alias("known"), F.lit(audited).alias("audited"))


def _joined(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the ``members`` (column ``peer``) that each node has."""
    with_vectors = members.select("node", "peer").join(nodes.select(F.col("node").alias("peer"), "v"), "peer").select("node", "peer", "v")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            first = np.flatnonzero(np.append(True, np.diff(held["node"].to_numpy()) != 0))
            yield told(held.slice(0, first[-1]), first)
            held = held.slice(first[-1])
        if held is not None and held.num_rows:
            yield told(held, np.array([0, held.num_rows]))

    def told(rows: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows:
            peer = rows["peer"].to_numpy()
            for a, b in zip(first, first[1:]):
                x = _unit(matrix(rows["v"].slice(a, b - a)))
                similar = x @ x.T
                similar[peer[a:b, None] == peer[a:b]] = -3
                i, j = _best(similar, 3)
                out.append((peer[a + i], peer[a + j], similar[i, j]))
        return _edges(*(np.concatenate(c) for c in zip(*out)))

    return with_vectors.repartition("node").sortWithinPartitions("node").mapInArrow(compare, _EDGE)


def _searched(nodes: DataFrame, least: float, k: int, sample: int, seed: int) -> DataFrame:
    """The nearest linked vectors of a sample, by exact comparison: the ``k`` best of each block compared."""
    asked = nodes.orderBy(F.xxhash64("node", F.lit(seed))).limit(sample).select("node", "label", "v").toPandas()
    by_width = {width: (own["node"].to_numpy(), own["label"].to_numpy(), _unit(np.stack(own["v"].to_numpy()).astype(np.float64)))
                for width, own in asked.groupby(asked["v"].map(len))}
    sent = nodes.sparkSession.sparkContext.broadcast(by_width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["v"].value_lengths().to_numpy()
            for width, (name, label, x) in sent.value.items():
                same = batch.filter(pa.array(widths == width))
                for at in range(0, same.num_rows, _BLOCK):
                    part = same.slice(at, _BLOCK)
                    node = part["node"].to_numpy()
                    similar = x @ _unit(matrix(part["v"])).T
                    similar[(similar < least) | (label[:, None] != part["label"].to_numpy()) | (name[:, None] == node)] = -3
                    i, j = _best(similar, k)
                    yield _edges(name[i], node[j], similar[i, j])

    return nodes.select("node", "label", "v").mapInArrow(search, _EDGE)


def neighbour_lists(nodes: DataFrame, least: float = SIMILARITY, k: int = NEIGHBOURS) -> tuple[DataFrame, list[float]]:
    """``node``, ``peer``, ``cosine``: the nearest neighbours of each vector; and each round's recall.

    ``nodes`` has ``node``, ``label`` and ``v``.  Recall is the share of the links found by
    exact search that the lists had without it; found links join the lists.
    """
    lists, known, recalls = None, -1, []
    while True:
        turn = len(recalls)
        first = _marked(_first_lists(nodes, k, ORDERS, turn))
        lists = _nearest(first if lists is None else lists.union(first), k).checkpoint()
        # A link belongs in the lists of both its vectors.
        back = _nearest(_marked(lists.select(F.col("peer").alias("node"), F.col("node").alias("peer"), "cosine")), k)
        members = lists.union(back)
        found = members.union(_marked(_joined(nodes, members))).union(_marked(_searched(nodes, least, k, SEARCHED, turn), audited=True))
        merged = _nearest(found, k).checkpoint()
        row = merged.where(F.col("cosine") >= least).agg(
            F.count(F.lit(1)).alias("links"), F.count_if("audited").alias("audited"), F.count_if(F.col("audited") & F.col("known")).alias("had")).first()
        recalls.append(row["had"] / row["audited"] if row["audited"] else 1.0)
        lists = _marked(merged)
        if row["links"] == known:
            return merged.select("node", "peer", "cosine"), recalls
        known = row["links"]


def _gathered(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that links reach from each row and from each column; the number of rows for a column without links."""
    none = len(near)
    row = np.arange(none)
    while True:
        column = np.where(near, row[:, None], none).min(0, initial=none)
        new = np.minimum(row, np.where(near, column, none).min(1, initial=none))
        new = new[new]
        if (new == row).all():
            return row, column
        row = new


def _cores(asking: pd.DataFrame, least: float) -> dict[tuple[int, int], np.ndarray]:
    """Middles of the tight groups among some vectors, by label and length."""
    found = {}
    for key, own in asking.groupby(["label", asking["v"].map(len)]):
        x, middles = _unit(np.stack(own["v"].to_numpy()).astype(np.float64)), []
        while len(x):
            middle = x[x @ x[0] >= least].mean(0, keepdims=True)
            middle = _unit(middle)[0]
            inside = x @ middle >= np.cos(np.arccos(least) / 2)
            if inside.sum() >= _CORE:
                middles.append(middle)
            inside[0] = True
            x = x[~inside]
        if middles:
            found[key] = np.stack(middles)
    return found


def _placed(members: DataFrame, cores: dict[tuple[int, int], np.ndarray], least: float) -> DataFrame:
    """The nodes in the cells where they are compared.

    ``asks``: its links with the nodes of the cell that are ``there`` are counted.
    Every node is in its label's cell once (``home``); members of a core ask in the
    core's cell instead, where those outside the core that may be linked with them are there.
    """
    angle = np.arccos(least)
    # The margins keep rounding on the safe side: a core holds surely linked members only, its cell all that may be linked.
    inner, outer = np.cos(angle / 2) + 1e-9, np.cos(min(1.5 * angle + 1e-6, np.pi))
    numbers, n = {}, 0
    for key, middles in cores.items():
        numbers[key], n = n, n + len(middles)
    sent = members.sparkSession.sparkContext.broadcast((cores, numbers))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(rows: np.ndarray, cell: list[str], asks: np.ndarray, there: bool, home: bool) -> pa.RecordBatch:
            part = batch.take(pa.array(rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.string()), pa.array(asks), pa.array(np.full(len(rows), there)), pa.array(np.full(len(rows), home)),
                 pa.array(core[rows]), *part.columns], ["cell", "asks", "there", "home", "core", *part.schema.names])

        for batch in batches:
            label, width = batch["label"].to_numpy(), batch["v"].value_lengths().to_numpy()
            core = np.full(batch.num_rows, -1)
            for key, middles in sent.value[0].items():
                rows = np.flatnonzero((label == key[0]) & (width == key[1]))
                if len(rows):
                    similar = _unit(matrix(batch["v"].take(pa.array(rows)))) @ middles.T
                    first = sent.value[1][key]
                    core[rows] = np.where(similar.max(1) >= inner, first + similar.argmax(1), -1)
                    for c in range(len(middles)):
                        inside = core[rows] == first + c
                        for some, asks in ((inside, True), (~inside & (similar[:, c] >= outer), False)):
                            yield told(rows[some], [f"core {first + c}"] * some.sum(), np.full(some.sum(), asks), not asks, False)
            asks = batch["asked"].to_numpy(zero_copy_only=False) & (core < 0)
            yield told(np.arange(batch.num_rows), [f"{a} {b}" for a, b in zip(label, width)], asks, True, True)

    kind = members.schema["v"].dataType.simpleString()
    columns = ["node", "label", "copies", "smallest", "asked", "v"]
    return members.select(columns).mapInArrow(
        place, "cell string, asks boolean, there boolean, home boolean, core long, node long, label long, copies long, "
               f"smallest {members.schema['smallest'].dataType.simpleString()}, asked boolean, v {kind}")


def _cell_links(placed: DataFrame, least: float) -> DataFrame:
    """``node``, ``linked``, ``name``, ``peer``: asking nodes compared with all that are there in their cell, in blocks.

    ``linked`` adds up to the number of vectors linked with an asking node, and for
    other nodes to that of asking vectors linked with them.  Of the links, as many
    pairs of ``name`` and ``peer`` are told as keep together what they connect.
    """
    sizes = placed.groupBy("cell").agg(F.count_if("asks").alias("asking"), F.count_if("there").alias("size")).where("asking > 0 AND size > 0")
    blocks = lambda n: F.ceil(F.col(n) / _BLOCK).cast("int")
    part = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    members = lookup(placed.withColumn("name", F.expr(_NAME)).withColumn("exact", F.expr(_EXACT)), sizes, "cell")
    kept = ["node", "name", "exact", "copies", "v"]
    own = members.where("asks").select("cell", part("asking").alias("a"), every("size").alias("b"), *kept, F.lit(True).alias("asks"))
    there = members.where("there").select("cell", every("asking").alias("a"), part("size").alias("b"), *kept, F.lit(False).alias("asks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["asks"]], rows[~rows["asks"]]
        if a.empty or b.empty:
            return pd.DataFrame({c: [] for c in ("node", "linked", "name", "peer")}).astype("int64")
        x, y = (_unit(np.stack(t["v"].to_numpy()).astype(np.float64)) for t in (a, b))
        near = (x @ y.T >= least) & (a["node"].to_numpy()[:, None] != b["node"].to_numpy())
        a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
        row, column = _gathered(near)
        name = a["name"].to_numpy()
        others = np.where(b["exact"], 0, a["copies"].to_numpy() @ near)
        return pd.DataFrame({"node": np.append(a["node"], b["node"]), "linked": np.append(near @ b["copies"].to_numpy(), others),
                             "name": np.append(name, b["name"]), "peer": np.append(name[row], name[column])})

    return own.union(there).groupBy("cell", "a", "b").applyInPandas(compare, "node long, linked long, name long, peer long")


# A core is one name in the graph of links, so the largest groups are single nodes there.
_NAME = "if(core < 0, node, -1 - core)"
# Nodes all of whose links are counted in cells.
_EXACT = "asked OR core >= 0"


def near_vectors(vectors: DataFrame, least: float = SIMILARITY, k: int = NEIGHBOURS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept``: one row per vector of ``embedding``.

    Two vectors are linked if their labels and lengths are equal and their cosine
    is at least ``least``.  ``component_id`` is the smallest ``vec_id`` that links
    reach; only vectors that name their group are ``kept``.  Vectors that are
    null, zero or empty or hold null or non-finite components, and those without
    a label, are linked with nothing.  Repeated rows are linked with each other.  An empty table gives no rows.
    """
    require_checkpoint_dir(vectors.sparkSession)
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("v"),
                          (usable("embedding") & F.coalesce(some, F.lit(False)) & F.col("label").isNotNull()).alias("ok")) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    nodes = rows.where("ok").groupBy("label", "v").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest")).checkpoint()
    lists, recalls = neighbour_lists(nodes.select("node", "label", "v"), least, k)
    _LOG.info("recall of the neighbour lists by round: %s", recalls)
    links = lists.where(F.col("cosine") >= least).select("node", "peer")
    full = links.groupBy("node").count().where(F.col("count") >= k).select("node", F.lit(True).alias("full"))
    members = lookup(nodes, full, "node", how="left").withColumn("asked", F.col("full").isNotNull())
    asking = members.where("asked").orderBy(F.xxhash64("node")).limit(SEARCHED).select("label", "v").toPandas()
    placed = _placed(members, _cores(asking, least), least).checkpoint()
    compared = _cell_links(placed, least).checkpoint()
    home = placed.where("home").withColumn("name", F.expr(_NAME))
    exact = home.where(_EXACT).select("node")
    others = drop_keys(drop_keys(links, exact, "node"), exact.select(F.col("node").alias("peer")), "peer")
    others = others.union(others.select("peer", "node")).distinct().checkpoint()
    repeated = nodes.where("copies > 1").select(F.col("node").alias("peer"), "copies")
    linked = lookup(others, repeated, "peer", how="left").select("node", F.coalesce("copies", F.lit(1)).alias("linked")) \
        .union(compared.select("node", "linked")).groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(others.select(F.col("node").alias("src"), F.col("peer").alias("dst")).union(compared.select("name", "peer")))
    inside = home.where("core >= 0").groupBy("core").agg(F.sum("copies").alias("inside"))
    counted = lookup(lookup(lookup(home, linked, "node", how="left"), groups.withColumnRenamed("node", "name"), "name", how="left"), inside, "core", how="left") \
        .select("label", "v", "smallest", F.coalesce("component", "name").alias("component"),
                (F.coalesce("linked", F.lit(0)) + F.coalesce("inside", "copies") - 1).alias("n_links")).checkpoint()
    smallest = counted.where("n_links > 0").groupBy("component").agg(F.min("smallest").alias("first"))
    named = lookup(counted, smallest, "component", how="left").select("label", "v", "n_links", F.coalesce("first", "smallest").alias("component_id"))
    alone = rows.where("NOT ok").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where("ok").join(named, ["label", "v"]).select("vec_id", "n_links", "component_id").union(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
