"""Readers for raw N-Quads dumps and saved graph lists stored as text.

Paths may be files, folders, globs, comma-separated lists or compressed files
(gzip, bzip2, ...), as with Hadoop text input.  Commas inside ``{a,b}`` glob
alternatives do not split the list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Split a comma list of paths, keeping commas inside ``{...}`` globs."""
    if not isinstance(paths, str):
        out: list[str] = []
        for p in paths:
            out.extend(split_paths(p))
        return out
    parts, depth, cur = [], 0, []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}" and depth:
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p for p in (s.strip() for s in parts) if p]


# Lines end at a line feed only, so a carriage return before it stays part of
# the line, as dumps deliver it.
LINE_SEPARATOR = "\n"


def _text(spark: SparkSession, paths: str | Iterable[str], line_sep: str) -> DataFrame:
    return spark.read.option("lineSep", line_sep).text(split_paths(paths))


def read_quad_lines(spark: SparkSession, paths: str | Iterable[str],
                    line_sep: str = LINE_SEPARATOR) -> DataFrame:
    """Scan N-Quads text: one row per line, column ``line``, in no particular order."""
    return _text(spark, paths, line_sep).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: str | Iterable[str],
                        line_sep: str = LINE_SEPARATOR) -> DataFrame:
    """Scan N-Quads text keeping where each line came from.

    Columns: ``file_name`` (full path), ``line_no`` (1-based within the file)
    and ``line``.  A task reads its splits in order, so within one split the
    row ids of ``monotonically_increasing_id`` are consecutive; a small table
    of per-split first ids and line counts, with running totals over each
    file's splits, turns them into line numbers where the lines are read.
    The text itself is never shuffled or sorted.
    """
    raw = _text(spark, paths, line_sep).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block", "first_pos",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["file_name", "block"])
    return numbered.select(
        "file_name",
        (F.col("pos") - F.col("first_pos") + F.col("offset") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def read_graph_list(spark: SparkSession, paths: str | Iterable[str],
                    line_sep: str = LINE_SEPARATOR) -> DataFrame:
    """Load a saved graph list written one IRI per line, as a set; lines are not trimmed."""
    return _text(spark, paths, line_sep).select(F.col("value").alias("graph")).distinct()
