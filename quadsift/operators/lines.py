"""Row-level operators over the corpus: parse, deduplicate, quarantine.

The corpus arrives as one row per physical line *as delivered*; a stretch of a
dump file delivered twice repeats whole rows with the same ``line_id``.  Jobs
that count statements keep each ``line_id`` once, while distinct lines with
the same text stay separate statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadsift.functions.terms import after_bytes, first_bytes, first_term, graph_of, has_graph, is_quad, render_line, triple_of
from quadsift.operators.joins import split_by_keys


def with_graph(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``graph`` (NULL when the line has none)."""
    return lines.withColumn("graph", graph_of(line))


def with_quad_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``graph``, ``triple`` (NULL for non-quads) and ``is_quad``."""
    return lines.select("*", graph_of(line).alias("graph"), triple_of(line).alias("triple"),
                        is_quad(line).alias("is_quad"))


def once_per_line_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``; ``df`` must hold ``line_id``.

    Copies of a physical line are identical rows, so every column derived
    from them is identical too, and a plain ``distinct()`` over the projected
    columns keeps each ``line_id`` once.  It plans as a hash aggregate with
    map-side partial deduplication, where ``dropDuplicates(['line_id'])`` would
    need ``first()`` over strings and fall back to sorting the whole input.
    Project to the columns a job needs before calling this, so the shuffle
    moves as few bytes as possible.
    """
    return df.distinct()


def drop_copies(df: DataFrame, lines: DataFrame) -> DataFrame:
    """``once_per_line_id`` for rows that carry text: only ids and repeated lines are moved.

    ``df`` is derived from ``lines``.  The ids that repeat there are found
    from the id column alone; their rows are deduplicated, all others pass
    through where they are read.  Repeated deliveries are a small share of a
    corpus; a set of ids too large to broadcast is joined by a shuffle.
    """
    again = lines.groupBy("line_id").count().where("count > 1")
    once, more = split_by_keys(df, again, "line_id")
    return once.union(more.distinct()).select(*df.columns)


def settled(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``columns`` (last) computed before anything that follows.

    They pass through a generator, which later filters cannot cross.  Spark would
    otherwise put what a column stands for into each filter that mentions it, so a
    long text is cut again for every mention.
    """
    return df.select(*(c for c in df.columns if c not in columns), F.inline(F.array(F.struct(*columns))))


def split_quads(lines: DataFrame, *keep: str) -> DataFrame:
    """Statements of a corpus: ``graph`` and ``triple`` of each quad line, plus ``keep`` columns.

    Non-quads are dropped silently.  Splitting ``render_line(triple, graph)``
    again gives back the same pair.  Each cut is settled before the next, so no
    search through the line is made twice, and texts are cut by bytes, as counting
    characters takes longer than all the rest.
    """
    keep = [c for k in keep for c in (lines.columns if k == "*" else [k])]
    ends = settled(lines.select(*dict.fromkeys([*keep, "line"]), F.substring_index("line", "<", -1).alias("_end")), "_end").where(F.col("_end").contains(">"))
    graph = first_bytes("_end", F.octet_length("_end") - F.octet_length(F.substring_index("_end", ">", -1)) - F.lit(1))
    before = F.octet_length("line") - F.octet_length("_end") - F.lit(1)
    # One character before the '<' is left out, mostly a space; any other may have several bytes.
    spaced = F.substring(F.col("line").cast("binary"), before, F.lit(1)) == F.lit(b" ")
    triple = F.when(spaced, first_bytes("line", before - F.lit(1))).otherwise(F.left("line", F.length("line") - F.length("_end") - F.lit(2)))
    return settled(ends.select(*keep, graph.alias("graph"), triple.alias("triple")), "graph", "triple").where("triple <> ''")


def split_triples(quads: DataFrame, *keep: str, terms: tuple[str, ...] = ("subject", "predicate", "object")) -> DataFrame:
    """The ``terms`` of each ``triple``, plus ``keep`` columns; triples that cannot be parsed are skipped.

    The rules are those of ``SPO_PATTERN``, followed from term to term with plain
    searches, which take a fraction of the time of matching the pattern.
    """
    subject = first_term("triple")
    first = settled(quads.select(*keep, subject.alias("_s"), after_bytes("triple", F.octet_length(subject)).alias("_rest")), "_s", "_rest") \
        .where(F.col("_rest").startswith(" <"))
    predicate = first_term(after_bytes("_rest", F.lit(1)))
    second = settled(first.select(*keep, "_s", predicate.alias("_p"), after_bytes("_rest", F.octet_length(predicate) + F.lit(1)).alias("_o")), "_s", "_p", "_o") \
        .where(F.col("_o").startswith(" "))
    parts = {"subject": F.col("_s"), "predicate": F.col("_p"), "object": after_bytes("_o", F.lit(1))}
    return settled(second.select(*keep, *(parts[t].alias(t) for t in terms)), *terms)


def unique_quads(lines: DataFrame, *keep: str) -> DataFrame:
    """``split_quads`` with each ``line_id`` once (``keep`` must hold ``line_id``)."""
    if "line_id" not in keep:
        keep = ("line_id", *keep)
    return drop_copies(split_quads(lines, *keep), lines)


def render_quads(quads: DataFrame, *keep: str) -> DataFrame:
    """Rewrite statements as N-Quads text with one space before the final dot."""
    return quads.select(*keep, render_line("triple", "graph").alias("line"))


def drop_malformed(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Keep quad lines; with ``on_malformed='fail'`` a malformed line fails the job."""
    if on_malformed == "drop":
        return lines.where(is_quad("line"))
    if on_malformed == "fail":
        return lines.where(
            F.when(is_quad("line"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("not an N-Quads statement: "), F.col("line")))
            )
        )
    raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def malformed_reason(line: str = "line"):
    """'no_graph', 'no_triple' or NULL for a quad."""
    return F.when(~has_graph(line), F.lit("no_graph")).when(~is_quad(line), F.lit("no_triple"))


def quarantine_malformed(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as statements, each ``line_id`` once, with the reason."""
    bad = lines.where(~is_quad("line")).select(
        "line_id", "file_id", "line_no", malformed_reason("line").alias("reason"), "line"
    )
    return once_per_line_id(bad)


def unique_quad_columns(lines: DataFrame, columns: dict, where: Column | None = None) -> DataFrame:
    """Each quad once per ``line_id``, projected to ``line_id`` and derived ``columns``.

    ``columns`` maps output names to expressions over ``graph`` and ``triple``
    (and the table's own columns).  Only those columns are carried through the
    deduplicating shuffle, never the whole statement text unless asked for.
    """
    parts = split_quads(lines, "*")
    if where is not None:
        parts = parts.where(where)
    projected = parts.select("line_id", *[expr.alias(name) for name, expr in columns.items()])
    return once_per_line_id(projected)
