"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give spans that always count.  Looser patterns propose further,
overlapping candidates: digit groups with other separators, numbers that fail a
checksum, addresses in unusual forms.  Boosted trees score them by format and
context.  They learn from the corpus itself: strict spans are positive
examples, candidates that resemble no strict pattern are negative ones, and
near misses of a strict pattern are left to the trees' judgement.  The score
from which a candidate is kept is calibrated on held-out documents.

Everything is column expressions: the trained trees become one expression
over a candidate's features, so texts are searched, scored and redacted in a
single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Matches that are counted or compared together, and characters of text that are reached together.
BLOCK = 256
CHUNK = 1000
LONG = 8 * CHUNK
# Share of held-out candidates above the calibrated score that are strict spans.
PRECISION = 0.98

# Strict patterns.  Look-behinds and possessive quantifiers only spare retries inside a run that has failed.
_STRICT = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
# Candidates: anything like an address, three or more dotted numbers, twelve or more digits, seven or more digits.
_LOOSE = (
    r"(?<![^\s<(\[,;:])[^\s@<>(\[,;:]++@[^\s@<>)\],;:]++",
    r"(?<![0-9.])[0-9]++(?:\.[0-9]++){2,}",
    r"(?<![0-9])[0-9](?:[ ./-]?[0-9]){11,}+",
    r"(?<![0-9+(])[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
)
_GUARD = ("%@%", "%.%", "%", "%")
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SPAN = "struct<start:int,kind:int,stop:int,hit:string>"

# A candidate's format and context, as SQL over c: hit, start, stop, kind, before, after.
FEATURES = (
    "c.kind = 0", "c.kind = 1", "c.kind = 2", "c.kind = 3", "length(c.hit)",
    "length(regexp_replace(c.hit, '[^0-9]', ''))", "length(regexp_replace(c.hit, '[^ ]', ''))",
    "length(regexp_replace(c.hit, '[^-]', ''))", "length(regexp_replace(c.hit, '[^.]', ''))",
    "length(regexp_replace(c.hit, '[^()/]', ''))", "c.hit LIKE '%+%' OR c.before LIKE '%+'",
    "length(regexp_replace(c.hit, '[^A-Za-z]', ''))",
    "c.before RLIKE '(^|[ \\n\\t])$'", "c.after RLIKE '^([ \\n\\t]|$)'", "c.before RLIKE '[A-Za-z0-9_/]$'",
    "c.after RLIKE '^[A-Za-z0-9_/]'", "c.before RLIKE '[=\\\"#$:]'", "length(regexp_replace(c.before, '[^0-9]', ''))",
)


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right doubled, their digit sums and the others add up to a multiple of ten."""
    size = F.length(digits)
    value = lambda i: digits.substr(size - i, F.lit(1)).cast("int")
    each = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(i % 2 == 0, value(i)).otherwise(
        2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _passes(kind: int) -> Callable[[Column], Column]:
    """What a match of the strict pattern must hold besides."""
    digits = lambda c: F.regexp_replace(c["hit"], "[^0-9]", "")
    return (lambda c: F.lit(True), lambda c: c["hit"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            lambda c: _luhn(digits(c)), lambda c: F.length(digits(c)).between(10, 15))[kind]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where lambdas read it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                                                 lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))).otherwise(F.slice(F.array(items), 1, 0))


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches from left to right with their places in characters.

    Lengths are summed by blocks and then within them, so the work grows with the
    number of matches and not with its square.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda h, g: F.struct(h.alias("hit"), F.length(g).alias("gap"), F.length(h).alias("size")))
    total = lambda block: F.aggregate(block, F.lit(0), lambda n, step: n + step["gap"] + step["size"])

    def add(known: Column, step: Column) -> Column:
        start = known["at"] + step["gap"]
        stop = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), step["hit"].alias("hit"))
        return F.struct(stop.alias("at"), F.array_append(known["spans"], span).alias("spans"))

    def placed(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda known, block: F.array_append(known, F.element_at(known, -1) + total(block)))
        of = lambda block, begin: F.aggregate(block, F.struct(begin.alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")), add, lambda known: known["spans"])
        return F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), of))

    found = _let(_let(steps, _blocks), placed)
    return F.when(text.like(_GUARD[kind]) & (text.rlike("[0-9]") if kind else F.lit(True)), found).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by start and then kind: ``start``, ``kind`` (place in KINDS), ``stop`` and ``hit``."""
    each = [F.filter(_matches(text, p, k), _passes(k)) for k, p in enumerate(_STRICT)]
    return F.array_sort(F.concat(*each))


def _chunks(text: Column) -> Column:
    """A long text in pieces of ``CHUNK`` characters, so that a place is reached without reading all before it."""
    return F.when(F.length(text) <= LONG, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)))


def _candidates(text: Column) -> Column:
    """Spans of the loose patterns with twelve characters of context on either side."""
    def around(chunks: Column, c: Column) -> Column:
        def near(start: Column, size: Column) -> Column:
            k = F.floor(start / CHUNK).cast("int")
            pair = F.concat(F.coalesce(F.get(chunks, k), F.lit("")), F.coalesce(F.get(chunks, k + 1), F.lit("")))
            return F.when(F.size(chunks) == 1, F.substr(F.get(chunks, F.lit(0)), start + 1, size)).otherwise(F.substr(pair, start - k * CHUNK + 1, size))

        return F.struct(*(c[n].alias(n) for n in ("start", "kind", "stop", "hit")),
                        near(F.greatest(c["start"] - 12, F.lit(0)), F.least(c["start"], F.lit(12))).alias("before"), near(c["stop"], F.lit(12)).alias("after"))

    found = F.concat(*(_matches(text, p, k) for k, p in enumerate(_LOOSE)))
    return _let(_chunks(text), lambda chunks: F.transform(found, lambda c: around(chunks, c)))


def _met(spans: str, others: str, where: str = "true", wanted: bool = True) -> str:
    """SQL for the ``spans`` c that meet some span s of ``others`` for which ``where`` holds, or those that meet none.

    The others are looked through by blocks, and only those that reach c are opened.
    """
    inner = f"exists(b.own, s -> s.start < c.stop AND s.stop > c.start AND {where})"
    blocks = f"""transform(filter(transform(sequence(0, size(o) div {BLOCK}), k -> slice(o, k * {BLOCK} + 1, {BLOCK})), own -> size(own) > 0),
        own -> struct(own, array_min(transform(own, s -> s.start)) AS low, array_max(transform(own, s -> s.stop)) AS high))"""
    return f"""element_at(transform(transform(array({others}), o -> {blocks}), blocks -> filter({spans}, c ->
        {'' if wanted else 'NOT'} exists(blocks, b -> b.low < c.stop AND b.high > c.start AND {inner}))), 1)"""


@dataclass
class SpanModel:
    """The trees as SQL over ``c.f``, the features of a candidate, and the score from which it is kept."""

    score: str
    least: float


def _as_sql(tree: str) -> str:
    """A tree's printed form as nested CASE expressions."""
    lines = [x.strip() for x in tree.splitlines() if re.match(r"\s*(If|Else|Predict)", x)]

    def node() -> str:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return f"{float(line.split(':')[1])!r}D"
        number, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        yes = node()
        lines.pop(0)
        return f"CASE WHEN c.f[{number}] <= {float(limit)!r}D THEN {yes} ELSE {node()} END"

    return node()


def train(docs: DataFrame) -> SpanModel | None:
    """Learn from the candidates of all documents; None if they hold no examples of both kinds.

    Candidates of equal features and label are one row with their number as its
    weight, so what the trees read grows with the variety of formats.
    """
    chosen = docs.where(F.col("text").rlike("[0-9@]"))
    near = F.concat(*(_matches(F.col("text"), p, k) for k, p in enumerate(_STRICT)))
    rows = chosen.select("doc_id", strict_spans(F.col("text")).alias("strict"), near.alias("near"), _candidates(F.col("text")).alias("spans"))
    # Candidates that meet a strict span of their kind, and those that resemble no strict pattern.
    right, wrong = _met("spans", "strict", "s.kind = c.kind"), _met("spans", "near", wanted=False)
    rows = rows.selectExpr("doc_id", f"transform({right}, c -> struct(c, 1.0D AS label)) AS found", f"transform({wrong}, c -> struct(c, 0.0D AS label)) AS other") \
        .selectExpr("doc_id", "inline(concat(found, other))")
    rows = rows.selectExpr("doc_id", *(f"CAST({f} AS double) AS f{i}" for i, f in enumerate(FEATURES)), "label", "pmod(xxhash64(doc_id, 1), 4) = 0 AS held")
    names = [f"f{i}" for i in range(len(FEATURES))]
    rows = rows.groupBy(*names, "label", "held").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label", "held", "weight").checkpoint()
    classes = {(r["held"], r["label"]) for r in rows.groupBy("held", "label").count().collect()}
    if len(classes) < 4:
        return None
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="weight").fit(rows.where("NOT held"))
    score = " + ".join(f"{w!r}D * ({_as_sql(t.toDebugString)})" for w, t in zip(map(float, fitted.treeWeights), fitted.trees))
    # Trees give few different scores, so their counts are a short table.
    held = fitted.transform(rows.where("held")).groupBy(vector_to_array("rawPrediction")[1].alias("score")).agg(
        F.sum("weight").alias("all"), F.sum(F.col("label") * F.col("weight")).alias("right")).orderBy(F.desc("score")).toPandas()
    good = np.flatnonzero(held["right"].cumsum() / held["all"].cumsum() >= PRECISION)
    return SpanModel(score, float(held["score"][good[-1]])) if len(good) else None


def with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``strict`` and ``spans``: the strict spans, and those with the candidates that the model keeps.

    Both are arrays in order of start and kind; places count characters and
    ``stop`` is exclusive.  A candidate that overlaps a strict span or a better
    candidate is dropped.  Null and empty texts have empty arrays.  Columns
    already named so are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("strict", strict_spans(text))
    if model is None:
        return docs.withColumn("spans", F.col("strict"))
    features = ", ".join(f"CAST({f} AS double)" for f in FEATURES)
    better = "(s.score > c.score OR s.score = c.score AND (s.start < c.start OR s.start = c.start AND s.kind < c.kind))"
    return docs.withColumn("spans", F.when(text.rlike("[0-9@]"), _candidates(text)).otherwise(F.array().cast(
        f"array<{_SPAN[:-1]},before:string,after:string>>"))).withColumn("spans", F.expr(_met("spans", "strict", wanted=False))).withColumn("spans", F.expr(
            f"transform(spans, c -> struct(c.start, c.kind, c.stop, c.hit, array({features}) AS f))")).withColumn("spans", F.expr(
                f"filter(transform(spans, c -> struct(c.start, c.kind, c.stop, c.hit, {model.score} AS score)), c -> c.score >= {model.least!r}D)")) \
        .withColumn("spans", F.expr(f"""array_sort(concat(strict, transform({_met('spans', 'spans', better, wanted=False)},
            c -> struct(c.start, c.kind, c.stop, c.hit))))"""))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, c -> concat_ws(':', array({names})[c.kind], c.start, c.stop)), ',')")


def redacted(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets; null texts stay null, and other columns as they are."""
    found = with_spans(docs.select(F.struct("*").alias("row"), "text"), model)
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    # Each chunk is told without its spans; a span's name stands where it starts, unless a span before it reaches that place.
    begin, end = f"i * {CHUNK}", f"(i * {CHUNK} + length(chunk))"
    blocks = f"transform(sequence(0, size(spans) div {BLOCK}), k -> slice(spans, k * {BLOCK} + 1, {BLOCK}))"
    near = f"""flatten(transform(filter(blocks, block -> size(block) > 0 AND block[0].start < {end} AND array_max(transform(block, c -> c.stop)) > {begin}),
        block -> filter(block, c -> c.start < {end} AND c.stop > {begin})))"""
    told = f"""aggregate({near}, struct({begin} AS at, '' AS told), (known, c) -> struct(
        greatest(known.at, c.stop) AS at,
        concat(known.told, CASE WHEN c.start >= known.at
            THEN concat(substring(chunk, known.at - {begin} + 1, c.start - known.at), array({names})[c.kind]) ELSE '' END) AS told),
        known -> concat(known.told, CASE WHEN known.at < {end} THEN substring(chunk, known.at - {begin} + 1) ELSE '' END))"""
    found = found.withColumn("chunks", _chunks(F.col("text")))
    clean = F.expr(f"array_join(element_at(transform(array({blocks}), blocks -> transform(chunks, (chunk, i) -> {told})), 1), '')")
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("clean", clean).select(*(F.col("clean" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))
