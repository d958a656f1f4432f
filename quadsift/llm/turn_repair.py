"""Repair of chat structure: the cheapest edits that give each conversation a legal order of roles.

A legal conversation is empty, or alternates between user and assistant, from a
user to an assistant turn, after at most one system turn.  Rows are kept, given
another role or deleted, and empty turns are inserted.  All ways to do so are
paths through a lattice: a column for each row, and in it what the last turn
written was.

The cheapest path is found by an auction.  Every node has a price.  A path
grows from the start towards the neighbour that is cheapest with its price, and
where no neighbour is as cheap as the node's own price says, the price is raised
and the path steps back.  At the end all cheapest paths run over tight arcs,
those that cost exactly the difference of their prices; of these paths the one
whose edits come first by letter is traced.
Long conversations are solved in sections from the end, each priced towards
the next, so the work grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Rows of a conversation that are solved together.
SECTION = 32
# What the last turn written was: nothing, system, user, assistant; and which turns may follow.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_STATES = tuple(_NEXT)
_SPACE = " \t\n\x0b\f\r"


def _arcs(code: str | None, state: str) -> list[tuple[str, int, int, str]]:
    """Edits at a row in a state: letter, rows passed, cost, and the state after.  No row: the end of the conversation."""
    follow = [x for x in _NEXT[state] if x != "s"]
    arcs = [(INSERT, 0, INSERT_COST, x) for x in follow]
    if code is None:
        return arcs
    arcs.append((DELETE, 1, DELETE_COST, state))
    if code != "x":
        cut = TRUNCATED_COST if code.isupper() else 0
        arcs += [(REROLE, 1, REROLE_COST + cut, x) for x in follow]
        arcs += [(KEEP, 1, cut, x) for x in _NEXT[state] if x == code.lower()]
    return arcs


def _auction(codes: str, ends: dict[str, int], begins: list[str], whole: bool) -> tuple[dict, dict]:
    """Prices of a section's nodes, and all arcs: node to letter, cost and next node.  The price of the target None is 0.

    ``ends`` gives what each state costs after the section.  From each state in
    ``begins`` an auction runs, on the prices that are there; at its end the price of
    that state's first node is the cost of its cheapest path.
    """
    arcs = {}
    for i in range(len(codes) + 1):
        for state in _STATES:
            row = codes[i] if i < len(codes) else None
            out = [(letter, cost, (i + rows, x)) for letter, rows, cost, x in _arcs(row, state) if row is not None or whole]
            if row is None and state in ends:
                out.append(("", ends[state], None))
            arcs[i, state] = out
    price = dict.fromkeys(arcs, 0) | {None: 0}
    for state in begins:
        path = [(0, state)]
        while path[-1] is not None:
            node = path[-1]
            if not arcs[node]:
                least, to = float("inf"), None
            else:
                least, to = min(((cost + price[x], x) for _, cost, x in arcs[node]), key=lambda found: found[0])
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
    return price, arcs


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first by letter among equals.

    A row's code is the initial of its role (any other role: ``o``), in upper
    case if its text is cut off, or ``x`` if it must go.
    """
    ends, sections = {"": 0, "a": 0}, []
    for at in range((max(len(codes), 1) - 1) // SECTION * SECTION, -1, -SECTION):
        price, arcs = _auction(codes[at:at + SECTION], ends, [""] if at == 0 else list(_STATES), not sections)
        sections.append((price, arcs))
        ends = {state: price[0, state] for state in _STATES if price[0, state] < float("inf")}
    letters, state = [], ""
    for price, arcs in reversed(sections):
        back = {}
        for node, out in arcs.items():
            for letter, cost, to in out:
                if price[node] == cost + price[to]:
                    back.setdefault(to, []).append(node)
        reach, ahead = {None}, [None]
        while ahead:
            new = [x for x in back.get(ahead.pop(), ()) if x not in reach]
            reach.update(new)
            ahead += new
        node = (0, state)
        while node is not None:
            letter, node = min((letter, to) for letter, cost, to in arcs[node] if to in reach and price[node] == cost + price[to])
            letters.append(letter)
            state = node[1] if node else state
    return int(sections[-1][0][0, ""]), "".join(letters)


def _order(*first: str) -> list[Column]:
    return [*map(F.col, first), F.asc_nulls_first("turn"), F.col("role"), F.col("start"), F.col("key")]


def _rows(turns: DataFrame) -> DataFrame:
    """Turns with what orders them: rows of one turn follow each other by role and text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.left(text, F.lit(40)).alias("start"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"))


def audited(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and how it is mended.

    - ``gaps``: turn numbers missing between the first and the last
    - ``blank``, ``duplicate``, ``truncated``: rows without text, rows whose role and text came before, and rows
      that do not end in ``.``, ``!`` or ``?``; a row counts once, by its first fault in this order
    - ``illegal``: neighbouring rows whose roles may not follow each other
    - ``cost``, ``audit``: of the cheapest edits, a letter for each: K keep, R give the role that is due, D delete, I insert
      an empty turn.  Keeping is free, R and I cost 2, D costs 3, and a truncated row that stays 1 more.  Blank and
      duplicate rows must go.  Among edits of equal cost the first by letter are taken.

    Rows are ordered by ``turn``, null first, and rows of one turn by role and text.
    A null role or text counts as one space.  Rows without ``conv_id`` are left out, other columns are
    ignored, and an empty table gives no rows.  Only short columns are moved, no text.
    """
    solid = F.rtrim("text", F.lit(_SPACE))
    rows = _rows(turns).select("conv_id", "turn", "role", "start", "key", "key2", (solid == "").alias("blank"),
                               (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    order = Window.partitionBy("conv_id").orderBy(*_order())
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    rows = rows.withColumn("initial", initial).withColumn("at", F.row_number().over(order)).withColumn("pair", F.concat(F.lag("initial").over(order), "initial")) \
        .withColumn("again", F.col("at") > F.min("at").over(Window.partitionBy("conv_id", "role", "key", "key2")))
    gone = F.col("blank") | F.col("again")
    code = F.when(gone, "x").when(F.col("cut"), F.upper("initial")).otherwise(F.col("initial"))
    count = lambda where: F.count(F.when(where, 1))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count(F.col("blank")).alias("blank"), count(~F.col("blank") & F.col("again")).alias("duplicate"), count(~gone & F.col("cut")).alias("truncated"),
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"), F.sort_array(F.collect_list(F.struct("at", code.alias("code")))).alias("codes"))
    found = found.withColumn("codes", F.array_join("codes.code", ""))
    names = found.columns[:-1]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [cheapest_edits(x) for x in batch["codes"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array([c for c, _ in edits], pa.int64()), pa.array([a for _, a in edits], pa.string())],
                                             [*names, "cost", "audit"])

    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(solve, f"conv_id {kind}, {', '.join(f'{c} long' for c in names[1:])}, cost long, audit string")


def repaired(turns: DataFrame, audit: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, ``edit``: the turns after the edits of ``audit``, numbered from 0.

    ``audit`` is what ``audited`` found in the same turns.  A conversation's rows lie side by side and in order.
    """
    rows = _rows(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "start", "key", "text")
    heads = audit.selectExpr("conv_id", "0 AS part", "CAST(NULL AS long) AS turn", "'' AS role", "'' AS start", "0L AS key", "audit AS text")
    rows = heads.union(rows).repartition("conv_id").sortWithinPartitions(*_order("conv_id", "part")).select("conv_id", "part", "role", "text")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, turn, last = "", 0, 0, ""
        for batch in batches:
            out = []

            def write(conv, role, text, edit) -> None:
                nonlocal turn, last
                role = role or ("assistant" if last == "u" else "user")
                out.append((conv, turn, role, text, edit))
                turn, last = turn + 1, role[0]

            for conv, part, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "role", "text"))):
                if part == 0:
                    edits, at, turn, last = text, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        write(conv, role if edit == KEEP else "", text, edit)
                while at < len(edits) and edits[at] == INSERT:
                    at += 1
                    write(conv, "", "", INSERT)
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (batch["conv_id"].type, pa.int64(), *[pa.string()] * 3))],
                                             ["conv_id", "turn", "role", "text", "edit"])

    return rows.mapInArrow(mend, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string, edit string")
