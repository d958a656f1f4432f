"""Exact search for the vectors with the largest inner product, with a KD-tree in each shard.

A shard's vectors are split at the median of their widest dimension until
leaves are small; every leaf keeps its tight bounding box.  The inner product
of a query with anything in a box is bounded from above by the box's corners.
A query visits leaves from the highest bound down and stops when no bound
reaches the score of its k-th best.  Every block of queries first searches one
shard, and takes the k-th scores found there to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadsift.llm.vectors import usable
from quadsift.operators.materialize import require_checkpoint_dir

SHARD_ROWS = 16_384
LEAF_ROWS = 512
BLOCK_QUERIES = 1024
# Blocks of queries that one task takes to a shard.
BLOCKS_TOGETHER = 16
SCALE = 64
_NONE = np.iinfo(np.int64).min


def _grown_tree(vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which leaves stand on end, and where each leaf begins and the last ends."""
    order, cuts, todo = np.arange(len(vectors)), [0], [(0, len(vectors))]
    while todo:
        a, b = todo.pop()
        if b - a <= leaf:
            cuts.append(b)
            continue
        own = vectors[order[a:b]]
        widest, middle = int(np.argmax(own.max(0) - own.min(0))), (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, widest], middle)]
        todo += [(a + middle, b), (a, a + middle)]
    return order, np.array(cuts)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; in floating point where it is exact."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) ** 2 * a.shape[1] < 2 ** 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _search(queries: dict[str, np.ndarray], shard: dict[str, np.ndarray], k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each query the best ``k`` of the shard that reach its ``floor``: scores and rows in the shard, filled up with -1."""
    q, x, cuts = queries["vectors"], shard["vectors"], shard["cuts"]
    bound = _products(np.maximum(q, 0), shard["high"]) + _products(np.minimum(q, 0), shard["low"])
    visits = np.argsort(-bound, axis=1, kind="stable")
    score, row = np.full((len(q), k), _NONE), np.full((len(q), k), -1)
    name = np.append(shard["ids"], np.iinfo(np.int64).max)
    for step in range(bound.shape[1]):
        leaf = visits[:, step]
        open_ = np.flatnonzero(bound[np.arange(len(q)), leaf] >= np.maximum(score[:, -1], floor))
        if not len(open_):
            break
        for one in np.unique(leaf[open_]):
            who, inside = open_[leaf[open_] == one], np.arange(cuts[one], cuts[one + 1])
            found = _products(q[who], x[inside])
            found[queries["rows"][who][:, None] == shard["rows"][inside][None]] = _NONE
            found[found < floor[who][:, None]] = _NONE
            both = np.concatenate([score[who], found], 1)
            rows = np.concatenate([row[who], np.broadcast_to(inside, found.shape)], 1)
            rows[both == _NONE] = -1
            best = np.lexsort((name[rows], ~both))[:, :k]  # ~ turns the order round
            score[who], row[who] = np.take_along_axis(both, best, 1), np.take_along_axis(rows, best, 1)
    return score, row


def _packed(arrays: dict[str, np.ndarray]) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(x, np.int64).tobytes() for name, x in arrays.items()}


def _unpacked(row: dict, names: tuple[str, ...], width: int) -> dict[str, np.ndarray]:
    flat = {n: np.frombuffer(row[n], np.int64) for n in names}
    return {n: x.reshape(-1, width) if n in ("vectors", "low", "high") else x for n, x in flat.items()}


def top_products(vectors: DataFrame, queries: Column, k: int = 20, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: for each row where ``queries`` holds, its ``k`` best other rows.

    Components count as floor(``scale`` * x); the score is their integer inner
    product, ties go to the smaller ``vec_id``.  Vectors that are null or empty,
    hold null or non-finite components, or have no id take no part; vectors
    of different length are not compared.  Repeated rows are rows of their own:
    each is searched for and can be found.  An empty table gives no rows.
    """
    require_checkpoint_dir(vectors.sparkSession)
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), parts.alias("v"),
        F.size(vector).alias("width"), F.coalesce(queries, F.lit(False)).alias("asks")).checkpoint()
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1
    groups = -(-blocks // BLOCKS_TOGETHER)

    def tree(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["id", "row"])
        x = np.stack(own["v"].to_numpy()).astype(np.int64)
        order, cuts = _grown_tree(x, LEAF_ROWS)
        x = x[order]
        low, high = np.minimum.reduceat(x, cuts[:-1]), np.maximum.reduceat(x, cuts[:-1])
        arrays = {"vectors": x, "ids": own["id"].to_numpy()[order], "rows": own["row"].to_numpy()[order], "cuts": cuts, "low": low, "high": high}
        return pd.DataFrame([{"shard": key[0], "width": key[1], **_packed(arrays)}])

    def block(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        arrays = {"vectors": np.stack(own["v"].to_numpy()), "ids": own["id"], "rows": own["row"]}
        return pd.DataFrame([{"block": key[0], "width": key[1], **_packed(arrays), "floor": _packed({"f": np.full(len(own), _NONE)})["f"]}])

    place = F.xxhash64("row")
    trees = rows.groupBy(F.pmod(place, F.lit(shards)).alias("shard"), "width").applyInPandas(
        tree, "shard long, width int, vectors binary, ids binary, rows binary, cuts binary, low binary, high binary").checkpoint()
    asked = rows.where("asks").groupBy(F.pmod(place, F.lit(blocks)).alias("block"), "width").applyInPandas(
        block, "block long, width int, vectors binary, ids binary, rows binary, floor binary")
    asked = asked.select("block", "width", F.col("vectors").alias("q_vectors"), F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), "floor")
    found = "block long, width int, query_row long, query_id long, vec_id long, score long"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                shard = _unpacked(pair, ("vectors", "ids", "rows", "cuts", "low", "high"), pair["width"])
                own = _unpacked({n: pair["q_" + n] for n in ("vectors", "ids", "rows")}, ("vectors", "ids", "rows"), pair["width"])
                score, row = _search(own, shard, k, np.frombuffer(pair["floor"], np.int64))
                query, at = np.nonzero(row >= 0)
                hit = row[query, at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hit), pair["block"])), pa.array(np.full(len(hit), pair["width"], np.int32)),
                     *map(pa.array, (own["rows"][query], own["ids"][query], shard["ids"][hit], score[query, at]))],
                    ["block", "width", "query_row", "query_id", "vec_id", "score"])

    # A shard goes to as many tasks as there are groups of query blocks.
    spread = trees.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    group = F.pmod("block", F.lit(groups)).cast("int").alias("group")
    home = F.pmod("block", F.lit(shards))
    first = asked.select("*", group, home.alias("shard")).join(spread, ["shard", "width", "group"]).mapInArrow(visit, found).checkpoint()

    def raised(key: tuple, own: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        """The block with the k-th score that each of its queries has found so far."""
        if len(own):
            kth = best.groupby("query_row")["score"].agg(["size", "min"])
            kth = kth["min"].where(kth["size"] >= k, _NONE)
            rows_ = np.frombuffer(own["q_rows"].iloc[0], np.int64)
            own["floor"] = [np.ascontiguousarray(kth.reindex(rows_, fill_value=_NONE).to_numpy(), np.int64).tobytes()]
        return own

    informed = asked.groupBy("block", "width").cogroup(first.groupBy("block", "width")).applyInPandas(raised, asked.schema)
    others = F.explode(F.expr(f"filter(sequence(0L, {shards - 1}L), s -> s <> pmod(block, {shards}L))")).alias("shard")
    rest = informed.select("*", group, others).join(spread, ["shard", "width", "group"]).mapInArrow(visit, found)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
