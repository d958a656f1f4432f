"""Shards of nearly equal size from a histogram sort.

Rows are put in order by a hash of their text, then of their id.  The
boundaries between shards are found by counting: candidate boundaries are
sent to all partitions, each adds up the exact bytes and rows below them, and
around every wanted boundary the next candidates are laid closer, until one
is near enough or no row is left between two.  Then rows move once, each to its
place.  Equal texts stand next to each other, so they stay in one shard
unless a boundary has to run through them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quadsift.operators.materialize import require_checkpoint_dir

SHARDS = 16
# A boundary may miss its place by this share of a shard's bytes.
TOLERANCE = 0.005
# Candidates around each wanted boundary in one round of counting.
PROBES = 64
# Bytes of a piece, the part of a shard that one task puts in order.
PIECE_BYTES = 64 << 20

# Keys are a pair of 64-bit numbers, counted as one number from 0.
_LOW, _SPAN = 1 << 63, 1 << 64


def _split(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    keys = [min(k, _SPAN * _SPAN - 1) for k in keys]
    return np.array([k // _SPAN - _LOW for k in keys], np.int64), np.array([k % _SPAN - _LOW for k in keys], np.int64)


def _below(first: np.ndarray, second: np.ndarray, keys: list[int]) -> np.ndarray:
    """How many of the sorted ``keys`` are at most (first, second)."""
    high, low = _split(keys)
    at = np.searchsorted(high, first, side="left")
    end = np.searchsorted(high, first, side="right")
    for a, b in {*zip(at[end > at].tolist(), end[end > at].tolist())}:  # boundaries at or inside a group of equal texts
        inside = np.flatnonzero((at == a) & (end == b))
        at[inside] = a + np.searchsorted(low[a:b], second[inside], side="right")
    return at


def _counted(rows: DataFrame, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each of the sorted keys."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, number = np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, np.int64)
        for batch in batches:
            at = _below(batch["_first"].to_numpy(), batch["_second"].to_numpy(), keys)
            np.add.at(size, at, batch["_size"].to_numpy())
            number += np.bincount(at, minlength=len(number))
        at = np.flatnonzero(number)
        yield pd.DataFrame({"bucket": at, "size": size[at], "rows": number[at]})

    got = rows.select("_first", "_second", "_size").mapInPandas(count, "bucket long, size long, rows long") \
        .groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).toPandas()
    out = np.zeros((2, len(keys) + 1), np.int64)
    out[:, got["bucket"].to_numpy(np.int64)] = got["size"], got["rows"]
    sums = out.cumsum(1)[:, :-1]
    return sums[0], sums[1]


def _boundaries(rows: DataFrame, total: int, number: int, parts: int, tolerance: float) -> list[tuple[int, int, int]]:
    """Key, bytes below and rows below of each boundary between ``parts`` parts of nearly equal bytes."""
    wanted = [total * k // parts for k in range(1, parts)]
    # The closest boundary known below and above each wanted place: key, bytes, rows.
    under, over = [(0, 0, 0)] * len(wanted), [(_SPAN * _SPAN, total, number)] * len(wanted)
    allowed = total / parts * tolerance
    near = lambda i: min(abs(under[i][1] - wanted[i]), abs(over[i][1] - wanted[i])) <= allowed
    while True:
        keys = set()
        for i in range(len(wanted)):
            low, high = under[i][0], over[i][0]
            if high - low > 1 and over[i][2] - under[i][2] > 1 and not near(i):
                # Equal first numbers are equal texts: look between them first, inside such a group last.
                step = _SPAN if high // _SPAN - low // _SPAN > 1 else 1
                a, b = (low // _SPAN, high // _SPAN) if step > 1 else (low, high)
                keys.update(step * (a + (b - a) * k // (PROBES + 1)) for k in range(1, PROBES + 1))
                if step > 1:
                    keys.update((step * (a + 1), step * b))
                keys -= {low, high}
        if not keys:
            break
        found = sorted(keys)
        size, count = _counted(rows, found)
        for i, place in enumerate(wanted):
            at = int(np.searchsorted(size, place, side="right"))
            if at and found[at - 1] > under[i][0]:
                under[i] = (found[at - 1], int(size[at - 1]), int(count[at - 1]))
            if at < len(found) and found[at] < over[i][0]:
                over[i] = (found[at], int(size[at]), int(count[at]))
    return [a if place - a[1] <= b[1] - place else b for place, a, b in zip(wanted, under, over)]


def shards(docs: DataFrame, count: int = SHARDS, columns: list[str] | None = None, tolerance: float = TOLERANCE,
           piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``size`` (bytes of ``text`` and one more), ``shard`` from 0 and ``slot``, the row's place in its shard.

    Shards differ by little more than the tolerance or one row.  ``columns``
    names those to carry along; by default all, texts too.  A null text has no
    bytes; repeated rows are put in places of their own; an empty table gives
    no rows.  Columns already named ``size``, ``shard`` or ``slot`` are
    replaced.  Rows alike in all columns are told apart by a number, so the
    rows are written to the checkpoint folder once, with that number.
    """
    require_checkpoint_dir(docs.sparkSession)
    kept = [F.col(f"`{c}`") for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    # Columns to carry along lie in a struct, so their names meet none of those used here.
    rows = docs.select(
        F.struct(*kept).alias("row"), (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("_size"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_first"),
        F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("_second")).checkpoint()
    total, number = rows.agg(F.sum("_size"), F.count(F.lit(1))).first()
    total = total or 0
    # Every shard is put in order in pieces of bounded size, whose boundaries come from the same counting.
    pieces = max(1, -(-total // (piece_bytes * count)))
    edges = _boundaries(rows, total, number, count * pieces, tolerance)
    keys = [e[0] for e in edges]
    before = np.array([0, *(e[2] for e in edges)], np.int64)
    shard_begin = before[::pieces].repeat(pieces)
    sent = docs.sparkSession.createDataFrame(
        pd.DataFrame({"_piece": np.arange(len(before)), "shard": (np.arange(len(before)) // pieces).astype(np.int32),
                      "_before": before - shard_begin}))

    @F.pandas_udf("long")
    def piece(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_below(first.to_numpy(), second.to_numpy(), keys))

    order = Window.partitionBy("_piece").orderBy("_first", "_second")
    placed = rows.withColumn("_piece", piece("_first", "_second")).withColumn("_at", F.row_number().over(order) - 1)
    return placed.join(F.broadcast(sent), "_piece").select(
        "row.*", F.col("_size").alias("size"), "shard", (F.col("_before") + F.col("_at")).alias("slot"))
