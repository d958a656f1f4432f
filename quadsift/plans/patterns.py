"""Which predicates occur together on the things of a class.

A pattern is a closed set of predicates: no further predicate is on all the
entities that have the set.  Entities are first reduced to the distinct
predicate sets of each class with their number, and only predicates that are frequent in
the class are kept, as bits.  The search then starts from what all entities of a
class share, adds a predicate at a time, and closes each set by the bits that all its
entities have in common.  Sums and common bits are plain aggregates, so
no class is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadsift.functions.terms import is_iri_term
from quadsift.operators.materialize import require_checkpoint_dir
from quadsift.plans.profile import RDF_TYPE, statement_parts

# Bits of a number that stand for predicates; a class with more frequent ones takes several numbers.
_BITS = 62


def class_predicates(lines: DataFrame) -> DataFrame:
    """``class``, ``predicates``, ``n``: entities of each class by the set of predicates that they have besides rdf:type."""
    typed = F.col("predicate") == RDF_TYPE
    entities = statement_parts(lines, once=False).groupBy("graph", "subject").agg(
        F.collect_set(F.when(typed & is_iri_term("object"), F.col("object"))).alias("classes"),
        F.array_sort(F.collect_set(F.when(~typed, F.col("predicate")))).alias("predicates"))
    return entities.select(F.explode("classes").alias("class"), "predicates").groupBy("class", "predicates").agg(F.count(F.lit(1)).alias("n"))


def predicate_patterns(lines: DataFrame, min_share: float = 0.1) -> DataFrame:
    """``class``, ``pattern``, ``n_entities``, ``share``: closed sets of two or more predicates on at least ``min_share`` of a class's entities.

    ``pattern`` is the predicates in order, joined by spaces.
    """
    require_checkpoint_dir(lines.sparkSession)
    sets = class_predicates(lines).checkpoint()
    sizes = sets.groupBy("class").agg(F.sum("n").alias("size"))
    frequent = sets.select("class", "n", F.explode("predicates").alias("predicate")).groupBy("class", "predicate").agg(F.sum("n").alias("n")) \
        .join(sizes, "class").where(F.col("n") / F.col("size") >= min_share)
    # Only frequent predicates are numbered: their number is bounded by the predicates of an entity over the share.
    frequent = frequent.select("class", "predicate", (F.row_number().over(Window.partitionBy("class").orderBy("predicate")) - 1).alias("bit")).checkpoint()
    words = (frequent.agg(F.max("bit")).first()[0] or 0) // _BITS + 1
    masks = [f"m{w}" for w in range(words)]

    def mask(bit: str, w: int) -> Column:
        return F.when(F.floor(F.col(bit) / _BITS) == w, F.call_function("shiftleft", F.lit(1).cast("long"), (F.col(bit) % _BITS).cast("int"))).otherwise(F.lit(0).cast("long"))

    def added(w: int, m: str) -> Column:
        """The predicates of a row that its pattern lacks."""
        more = F.col(m).bitwiseAND(F.bitwise_not(F.col(f"p{m}")))
        return F.transform(F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda b: F.getbit(more, b) == 1), lambda b: b + w * _BITS)

    numbered = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    found = numbered.select("class", "set", F.explode("predicates").alias("predicate")).join(frequent, ["class", "predicate"]) \
        .groupBy("set").agg(*[F.sum(mask("bit", w)).alias(m) for w, m in enumerate(masks)])
    rows = numbered.join(found, "set", "left").groupBy("class", *[F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in masks]) \
        .agg(F.sum("n").alias("n")).join(sizes, "class").checkpoint()

    common = [F.bit_and(m).alias(m) for m in masks]
    new = rows.groupBy("class", "size").agg(*common, F.sum("n").alias("n")).select("class", "size", "n", *masks).checkpoint()
    closed = new
    own = [F.col(m).alias(f"p{m}") for m in masks]
    while not new.isEmpty():
        within = rows.join(new.select("class", *own), "class").where(reduce(Column.__and__, [F.col(m).bitwiseAND(F.col(f"p{m}")) == F.col(f"p{m}") for m in masks]))
        grown = within.withColumn("added", F.explode(F.concat(*[added(w, m) for w, m in enumerate(masks)]))).groupBy("class", "size", *[f"p{m}" for m in masks], "added").agg(*common, F.sum("n").alias("n"))
        grown = grown.where(F.col("n") / F.col("size") >= min_share).select("class", "size", "n", *masks).distinct()
        new = grown.join(closed, ["class", *masks], "left_anti").select("class", "size", "n", *masks).checkpoint()
        closed = closed.union(new)

    several = reduce(Column.__add__, [F.bit_count(m) for m in masks]) >= 2
    patterns = closed.where(several).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    has = reduce(Column.__or__, [F.col(m).bitwiseAND(mask("bit", w)) != 0 for w, m in enumerate(masks)])
    named = patterns.join(frequent, "class").where(has).groupBy("id").agg(F.array_join(F.array_sort(F.collect_list("predicate")), " ").alias("pattern"))
    return patterns.join(named, "id").select("class", "pattern", F.col("n").alias("n_entities"), (F.col("n") / F.col("size")).alias("share"))
