"""Page documents: all statements of one page in one record, and back.

A document's ``body`` is the page's triples sorted by code point and joined
with ``' . '`` (no final dot); repeated statements appear once per line.  The
statements are kept as rows until the final aggregate, and bodies are split
back only at ``' . '`` outside quoted literals and ``<...>`` terms, so a
literal that itself contains ``' . '`` is never cut in two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SEPARATOR = " . "

# One statement of a body: quoted literals (backslash escapes the next
# character) and <...> terms are taken whole; any other character counts
# unless it starts " . ".  The statement ends at " . " or at the end.
BODY_STATEMENT_PATTERN = r'(?s)((?:"(?:[^"\\]++|\\.)*+"|<[^>]*+>|(?! \. ).)++)(?: \. |$)'

# A triple that a body gives back whole: its quotes and angle brackets close, it holds no " . " outside them, and its
# ends cannot be taken for a separator.
WHOLE_TRIPLE_PATTERN = r'(?s)^(?!\. )(?:"(?:[^"\\]++|\\.)*+"|<[^>]*+>|(?! \. )[^"<])++(?<! \.)$'

# Legacy document exports split bodies on this regular expression: space, any one
# character other than a line terminator, space.
LEGACY_SPLIT_PATTERN = " . "


def group_by_graph(quads: DataFrame) -> DataFrame:
    """One document per page: ``graph``, ``n_triples``, ``body``.

    Input: one row per statement (``graph``, ``triple``), already deduplicated
    by line.  A document is one row, so a page's statements meet in one task;
    ``oversized_graphs`` lists pages too large for that.
    """
    return quads.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.array_join(F.sort_array(F.collect_list("triple")), BODY_SEPARATOR).alias("body"),
    )


def documents_of_lines(quads: DataFrame) -> DataFrame:
    """Documents from statement rows ``(line_id, graph, triple)`` that may repeat a line.

    Copies of a line share its page, so they are dropped inside the page's
    group by a set over ``(line_id, triple)``; the statement text is shuffled
    once, already reduced by the map-side partial sets.
    """
    lines = F.collect_set(F.struct("line_id", "triple"))
    return quads.groupBy("graph").agg(lines.alias("_s")).select(
        "graph",
        F.size("_s").cast("bigint").alias("n_triples"),
        F.array_join(F.sort_array(F.transform("_s", lambda x: x["triple"])), BODY_SEPARATOR).alias("body"),
    )


def body_statements(body: str | Column = "body") -> Column:
    """Array of statements of a body, split safely at statement boundaries."""
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_extract_all(b, F.lit(BODY_STATEMENT_PATTERN), 1)


def legacy_pieces(body: str | Column = "body") -> Column:
    """The legacy split of a body: pieces between matches of space, any character, space.

    Trailing empty pieces are dropped, other empty pieces kept; a literal
    holding ' . ' or a word like ' X ' is cut, so this is for comparison only.
    """
    b = F.col(body) if isinstance(body, str) else body
    pieces = F.split(b, LEGACY_SPLIT_PATTERN, -1)
    return F.slice(pieces, 1, legacy_piece_count(b).cast("int"))


def ungroup(docs: DataFrame, legacy_split: bool = False) -> DataFrame:
    """Inverse of ``group_by_graph``: one ``(graph, triple)`` row per statement of a body.

    With ``legacy_split=True`` bodies are cut the legacy way,
    to reproduce their outputs.
    """
    pieces = legacy_pieces("body") if legacy_split else body_statements("body")
    return docs.select("graph", F.explode(pieces).alias("triple"))


def legacy_piece_count(body: str | Column = "body") -> Column:
    """Number of pieces the legacy regex split gives, trailing empty pieces dropped."""
    b = F.col(body) if isinstance(body, str) else body
    pieces = F.split(b, LEGACY_SPLIT_PATTERN, -1)
    # Position (from the end) of the last non-empty piece; 0 when all are empty.
    last_filled = F.array_position(F.transform(F.reverse(pieces), lambda p: p != F.lit("")), True)
    n = F.size(pieces)
    return (
        F.when(last_filled > 0, n - last_filled + 1)
        .when(n == 1, F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
