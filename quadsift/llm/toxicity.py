"""Toxicity of a text: a convolutional network over hashed word embeddings.

A word's vector comes from two hashed tables, so that two words hardly ever
share both halves.  Filters over one, two and three words slide along the
text, the strongest response of each is kept, and a logistic layer weighs them.
The first number of each half starts as the word's evidence: how much more
often it occurs in toxic than in other texts.  All labelled documents are learned
from: Spark counts their words, then groups of documents each train a copy of
the network in numpy, and the copies' changes are averaged.  Languages, guessed from the words,
differ in how strongly their toxic words respond, so each has a threshold of
its own, set by the scores of all labelled documents; a language with few toxic
ones takes the common threshold, and if the labels tell nothing about the texts, none
is called toxic.  Scores are shifted so that the threshold lies at the same value for all.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.llm.common import schema_with
from quadsift.llm.texts import ALPHANUMERIC, lower_ascii, slices, text_bytes, word_bounds, word_hashes
from quadsift.operators.joins import lookup

# Text of the documents that train one copy of the network, about.
GROUP_BYTES = 16_000_000
# Words of a text whose responses are held at once while training.
BLOCK = 1 << 16
BITS = 17
HALF = 4  # numbers in each half of a word vector; the first is the word's evidence
WIDTHS = (1, 2, 3)
FILTERS = 8
ROUNDS = 3
# Share of truly toxic texts among those above a threshold, at least.
PRECISION = 0.8
# Toxic and other texts that a language needs for a threshold of its own, and toxic ones above it.
ENOUGH = 20
# Where no value parts toxic texts from others well enough, the threshold lies this far above all log-odds seen.
MARGIN = 3.0
# Log-odds are counted in steps of this size to find thresholds.
STEP = 0.01
# Texts whose score reaches this value count as toxic.
TOXIC = 0.3
_PAD = 1 << BITS


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both buckets of all words, with two blank words before each text and at the end; where each text begins."""
    data, starts = text_bytes(texts)
    first, end, begin = word_bounds(data, starts, ALPHANUMERIC)
    hashed = word_hashes(lower_ascii(data), first, end)
    out = np.full((2, len(hashed) + 2 * len(texts) + 2), _PAD, np.int32)
    place = np.arange(len(hashed)) + 2 * np.repeat(np.arange(1, len(texts) + 1), np.diff(begin))
    out[0, place] = hashed >> np.uint64(64 - BITS)
    out[1, place] = hashed >> np.uint64(64 - 2 * BITS) & np.uint64(_PAD - 1)
    return out, begin + 2 * np.arange(len(texts) + 1)


@dataclass
class ToxicityModel:
    """``share`` of toxic documents alone if the labels hold one class only."""

    share: float = 0.0
    tables: np.ndarray | None = None  # two halves by buckets by numbers
    filters: list[np.ndarray] = field(default_factory=list)  # by width: words by numbers by filters
    bias: np.ndarray | None = None
    weights: np.ndarray | None = None  # of the filters, and a constant at the end
    languages: np.ndarray | None = None  # buckets by languages: log-probability
    thresholds: np.ndarray | None = None

    def vectors(self, words: np.ndarray) -> np.ndarray:
        return np.concatenate([self.tables[0][words[0]], self.tables[1][words[1]]], 1)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Of every filter at every word but the last two: filters by words."""
        n, out = len(vectors) - 2, []
        for width, f in zip(WIDTHS, self.filters):
            out.append(sum(f[k].T @ vectors[k:n + k].T for k in range(width)))
        return np.concatenate(out) + self.bias[:, None]

    def raw(self, words: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log-odds of each text before its language's threshold."""
        most = np.maximum.reduceat(self.responses(self.vectors(words)), begin[:-1], axis=1)
        return self.weights[:-1] @ np.maximum(most, 0) + self.weights[-1]

    def language(self, words: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[words[0]], begin[:-1], axis=0).argmax(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.tables is None or not len(texts):
            return np.full(len(texts), self.share)
        words, begin = _words(texts)
        shifted = self.raw(words, begin) - self.thresholds[self.language(words, begin)] + np.log(TOXIC / (1 - TOXIC))
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def _evidence(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int], own: int | None) -> np.ndarray:
    """Log-odds of a word by the documents that hold it; ``own``: the class of a document that shall not count itself."""
    t, c = toxic - (own == 1), clean - (own == 0)
    return np.log((np.maximum(t, 0) + 1) / (totals[1] + 2)) - np.log((np.maximum(c, 0) + 1) / (totals[0] + 2))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each word: parts 0 to 3 by half and class, part 4 by language.

    Part 5 holds the number of documents of each class, part 6 the bytes of their texts.
    """
    for batch in slices(batches, max_bytes=1_000_000):
        words, begin = _words(batch["text"])
        toxic, lang = batch["toxic"].to_numpy(), batch["lang"].dictionary_encode()
        which = lang.indices.fill_null(-1).to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(begin)) * (_PAD + 1)
        found = []
        for half in (0, 1):
            doc, bucket = np.divmod(np.unique(owner + words[half, :begin[-1]]), _PAD + 1)
            found.append((2 * half + toxic[doc], np.full(len(doc), -1), bucket))
            if not half:
                named = which[doc] >= 0
                found.append((np.full(named.sum(), 4), which[doc][named], bucket[named]))
        part, name, bucket = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        keys, n = np.unique((part * (len(lang.dictionary) + 1) + name + 1) * (_PAD + 1) + bucket, return_counts=True)
        rest, bucket = np.divmod(keys, _PAD + 1)
        part, name = np.divmod(rest, len(lang.dictionary) + 1)
        names = np.array([None, *lang.dictionary.to_pylist()], object)
        size = text_bytes(batch["text"])[1]
        part, name, bucket = np.append(part, [5, 5, 6]), np.append(name, [0] * 3), np.append(bucket, [0, 1, 0])
        n = np.append(n, [*np.bincount(toxic, minlength=2), size[-1]])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(names[name], pa.string()), pa.array(bucket), pa.array(n)],
                                         ["part", "lang", "bucket", "n"])


def _start(counts: np.ndarray, by_language: np.ndarray, totals: tuple[int, int]) -> tuple[ToxicityModel, np.ndarray]:
    """The network before training, and the evidence of all words: to clean and toxic documents that hold them, and to others."""
    rng = np.random.default_rng(7)
    by_language[_PAD] = 1
    tables = rng.normal(0, 0.05, (2, _PAD + 1, HALF)).astype(np.float32)
    tables[:, _PAD] = 0
    views = np.stack([np.stack([_evidence(counts[h, 1], counts[h, 0], totals, own) for h in (0, 1)]) for own in (0, 1, None)])
    views[:, :, _PAD] = 0
    tables[:, :, 0] = views[2]
    filters = [rng.normal(0, 0.05, (w, 2 * HALF, FILTERS)) for w in WIDTHS]
    for w, f in zip(WIDTHS, filters):
        f[:, [0, HALF]] += 0.5 / w
    model = ToxicityModel(
        totals[1] / sum(totals), tables, [f.astype(np.float32) for f in filters], np.full(len(WIDTHS) * FILTERS, -0.5, np.float32),
        np.append(np.full(len(WIDTHS) * FILTERS, 2 / len(WIDTHS) / FILTERS), -2.0),
        np.log(by_language / by_language[:_PAD].sum(0)).astype(np.float32), None)
    model.languages[_PAD] = 0
    return model, views.astype(np.float32)


def _numbers(model: ToxicityModel) -> list[np.ndarray]:
    """All that training changes."""
    return [model.tables, *model.filters, model.bias, model.weights]


def _strongest(model: ToxicityModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The greatest response of each filter to a text's word vectors, and where it is."""
    most, at = np.full(len(model.bias), -np.inf), np.zeros(len(model.bias), int)
    for first in range(0, len(x) - 2, BLOCK):
        r = model.responses(x[first:first + BLOCK + 2])
        here = r.argmax(1)
        value = r[np.arange(len(here)), here]
        at, most = np.where(value > most, here + first, at), np.maximum(value, most)
    return most, at


def _fit(model: ToxicityModel, views: np.ndarray, words: list[np.ndarray], toxic: np.ndarray) -> None:
    """Train ``model`` on documents given as their buckets; none counts as evidence for itself."""
    rng = np.random.default_rng(7)
    for step in range(ROUNDS):
        rate = 0.05 / (1 + step)
        for i in rng.permutation(len(words)):
            x = model.vectors(words[i])
            x[:, 0], x[:, HALF] = views[toxic[i]][0][words[i][0]], views[toxic[i]][1][words[i][1]]
            most, at = _strongest(model, x)
            most = np.maximum(most, 0)
            error = 1 / (1 + np.exp(-(model.weights[:-1] @ most + model.weights[-1]))) - toxic[i]
            push = np.where(most > 0, error * model.weights[:-1], 0).astype(np.float32) * rate
            model.weights -= rate * error * np.append(most, 1)
            model.bias -= push
            for n, (width, f) in enumerate(zip(WIDTHS, model.filters)):
                for j in np.flatnonzero(push[n * FILTERS:(n + 1) * FILTERS]):
                    there, p = at[n * FILTERS + j] + np.arange(width), push[n * FILTERS + j]
                    change = p * f[:, :, j]
                    f[:, :, j] -= p * x[there]
                    for half in (0, 1):
                        model.tables[half][words[i][half][there], 1:] -= change[:, half * HALF + 1:(half + 1) * HALF]
                        model.tables[half][_PAD] = 0


def _threshold(raw: np.ndarray, toxic: np.ndarray, count: np.ndarray, precision: float, hits: int = 1) -> float | None:
    """The value that parts toxic from clean best by F1, where ``precision`` and ``hits`` are reached above it; None if nowhere."""
    value, at = np.unique(-raw, return_inverse=True)
    hit, alarm = (np.cumsum(np.bincount(at, count * (toxic == label), len(value))) for label in (1, 0))
    if not len(value) or not hit[-1]:
        return None
    quality = np.where((hit >= precision * (hit + alarm)) & (hit >= hits), 2 * hit / (hit + alarm + hit[-1]), 0)
    best = int(np.argmax(quality))
    return -float(value[best] + value[min(best + 1, len(value) - 1)]) / 2 if quality[best] else None


def _thresholds(languages: int, guess: np.ndarray, raw: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Of each language, or the common one where its own is missing or rests on few texts."""
    common = _threshold(raw, toxic, count, PRECISION, ENOUGH)
    if common is None:
        common = _threshold(raw, toxic, count, PRECISION)
    if common is None:
        common = float(raw.max()) + MARGIN
    out = np.full(languages, common)
    for k in range(languages):
        own = guess == k
        if min(np.bincount(toxic[own], count[own], 2)) >= ENOUGH:
            cut = _threshold(raw[own], toxic[own], count[own], PRECISION, ENOUGH)
            out[k] = common if cut is None else cut
    return out


def train(docs: DataFrame, labels: DataFrame, sample: int | None = None) -> ToxicityModel:
    """Learn ``toxic`` (0 or 1) of ``labels`` from the texts in ``docs`` with the same ``doc_id``.

    Every labelled document is learned from, whole.  With ``sample`` the network learns from at most
    so many of each class, chosen by a hash of their id; thresholds come from
    all labelled documents even so.  Rows whose id, text or label is null are left out;
    a document labelled both ways counts as toxic.  Without
    labels of both classes every text scores the share of toxic ones.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(float(max(totals, default=0)))
    if sample is None:
        known = known.withColumn("learned", F.lit(True))
    else:
        first = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
        chosen = first[0].union(first[1]).select("doc_id", F.lit(True).alias("learned"))
        known = known.join(chosen, "doc_id", "left").fillna(False, ["learned"])
    language = "lang" if "lang" in docs.columns else "CAST(NULL AS string) AS lang"
    rows = lookup(docs.where("text IS NOT NULL").selectExpr("doc_id", "text", language), known, "doc_id")
    learned = rows.where("learned")

    found = learned.mapInArrow(_counted, "part long, lang string, bucket long, n long").groupBy("part", "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    part, bucket, n = (found[c].to_numpy() for c in ("part", "bucket", "n"))
    seen = tuple(int(n[(part == 5) & (bucket == label)].sum()) for label in (0, 1))
    if not all(seen):
        return ToxicityModel(totals[1] / sum(totals.values()))
    counts = np.zeros((2, 2, _PAD + 1))
    own = part < 4
    counts[part[own] // 2, part[own] % 2, bucket[own]] = n[own]
    own = part == 4
    names, which = np.unique(found["lang"].to_numpy()[own].astype(str), return_inverse=True)
    by_language = np.full((_PAD + 1, max(1, len(names))), 0.1)
    by_language[bucket[own], which] += n[own]
    model, views = _start(counts, by_language, seen)

    context = docs.sparkSession.sparkContext
    start = context.broadcast((model, views))

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, toxic = [], []
        for batch in slices(batches):
            found, begin = _words(batch["text"])
            words += [found[:, a:b + 2].copy() for a, b in zip(begin, begin[1:])]
            toxic += batch["toxic"].to_pylist()
        if words:
            before, views = start.value
            after = copy.deepcopy(before)
            _fit(after, views, words, np.array(toxic))
            change = np.concatenate([(b.astype(float) - a).ravel() for a, b in zip(_numbers(before), _numbers(after))])
            place = np.flatnonzero(change)
            # The last place counts the groups.
            yield pa.RecordBatch.from_arrays([pa.array(np.append(place, len(change))), pa.array(np.append(change[place], 1.0))], ["place", "change"])

    groups = -(-int(n[part == 6].sum()) // GROUP_BYTES) or 1
    moved = learned.repartition(groups, "doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(taught, "place long, change double").groupBy("place").agg(F.sum("change").alias("change")).toArrow()
    change = np.zeros(sum(x.size for x in _numbers(model)) + 1)
    change[moved["place"].to_numpy()] = moved["change"].to_numpy()
    at = 0
    for x in _numbers(model):
        x += (change[at:at + x.size] / change[-1]).reshape(x.shape).astype(x.dtype)
        at += x.size
    sent = context.broadcast((model, views))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, views = sent.value
        blind = []
        for view in views:
            tables = model.tables.copy()
            tables[:, :, 0] = view
            blind.append(replace(model, tables=tables))
        for batch in slices(batches, "text", 1_000_000):
            # A document that was learned from is judged without its own evidence.
            view = np.where(batch["learned"].to_numpy(zero_copy_only=False), batch["toxic"].to_numpy(), 2)
            for k in np.unique(view):
                part = batch.filter(pa.array(view == k))
                words, begin = _words(part["text"])
                step = np.round(blind[k].raw(words, begin) / STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(model.language(words, begin)), pa.array(step)], ["toxic", "guess", "step"])

    scored = rows.mapInArrow(judged, "toxic int, guess long, step long").groupBy("guess", "step", "toxic").count().toPandas()
    model.thresholds = _thresholds(model.languages.shape[1], *(scored[c].to_numpy() * by for c, by in (("guess", 1), ("step", STEP), ("toxic", 1), ("count", 1))))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with a toxicity from 0 to 1 of the whole ``text``; texts from ``TOXIC`` up count as toxic.

    Null and empty texts are scored like a text without words.  A column
    already named ``output`` is replaced.
    """
    docs = docs.drop(output)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1_000_000):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(batch[text]), pa.float64())],
                                             [*batch.schema.names, output])

    return docs.mapInArrow(run, schema_with(docs, f"`{output}` double"))
