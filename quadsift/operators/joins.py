"""Keeping the rows of selected pages: a semi-join on the graph.

The selected set (pages found by a first pass, a saved list) is usually far
smaller than the corpus, so broadcasting it lets the corpus be filtered where
it is read, with no shuffle of statement text.  The set is not trusted to be
small: it is first computed once, kept, and measured, and only a set under
``max_broadcast_bytes`` is broadcast.  A larger set falls back to a
shuffled semi-join, where adaptive execution splits the partition of a hot page
(one page may hold a large share of all lines) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.operators.materialize import require_checkpoint_dir, string_bytes

# Upper bound on the measured size of a key set that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-key overhead of a broadcast hash relation beyond the key bytes themselves.
_PER_KEY_OVERHEAD = 48


def _kept(table: DataFrame) -> DataFrame:
    """``table`` computed once and written to the checkpoint folder, so nothing stays in executor storage."""
    require_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def _spread(table: DataFrame) -> DataFrame:
    """A kept table re-spread round-robin for a shuffled join.

    A table that arrives hash-partitioned by the key would enter the join
    without a shuffle of its own, and adaptive execution only splits a hot
    partition when both sides are shuffled; spreading it restores that.
    """
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _key_side(keys: DataFrame, on: str, max_broadcast_bytes: int) -> DataFrame:
    """The distinct keys, marked for broadcast if their measured size allows it."""
    stored = _kept(keys.select(on).where(F.col(on).isNotNull()).distinct())
    n, nbytes = string_bytes(stored, on)
    return F.broadcast(stored) if nbytes + _PER_KEY_OVERHEAD * n <= max_broadcast_bytes else _spread(stored)


def keep_keys(df: DataFrame, keys: DataFrame, on: str = "graph",
              max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in ``keys``.

    Repeated keys do not multiply rows; repeated rows of ``df`` survive; NULL
    never matches.
    """
    return df.join(_key_side(keys, on, max_broadcast_bytes), on, "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, on: str = "graph",
              max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not in ``keys``; rows where it is NULL stay."""
    return df.join(_key_side(keys, on, max_broadcast_bytes), on, "left_anti")


def split_by_keys(df: DataFrame, keys: DataFrame, on: str = "graph",
                  max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> tuple[DataFrame, DataFrame]:
    """``drop_keys`` and ``keep_keys`` of the same rows, with the key set computed once for both."""
    side = _key_side(keys, on, max_broadcast_bytes)
    return df.join(side, on, "left_anti"), df.join(side, on, "left_semi")


def keep_graphs(df: DataFrame, graphs: DataFrame,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``df`` on the pages listed in ``graphs`` (column ``graph``)."""
    return keep_keys(df, graphs, "graph", max_broadcast_bytes)


def lookup(df: DataFrame, table: DataFrame, on: str,
           max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, how: str = "inner") -> DataFrame:
    """Rows of ``df`` with a match in ``table`` (one row per key), extended by its columns.

    With ``how='left'`` rows without a match stay, with nulls.

    Like ``keep_keys``, the table is computed once, kept spread round-robin,
    and measured (bytes of its string columns plus eight per other value);
    it is broadcast under ``max_broadcast_bytes``, else joined by a shuffle
    whose hot partitions adaptive execution can split.
    """
    stored = _kept(table.where(F.col(on).isNotNull()))
    sizes = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) if t == "string" else F.count(c) * F.lit(8)
             for c, t in stored.dtypes]
    row = stored.agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"b{i}") for i, s in enumerate(sizes)]).first()
    nbytes = sum(int(row[f"b{i}"] or 0) for i in range(len(sizes))) + _PER_KEY_OVERHEAD * int(row["n"] or 0)
    if nbytes <= max_broadcast_bytes:
        return df.join(F.broadcast(stored), on, how)
    return df.join(_spread(stored), on, how)
