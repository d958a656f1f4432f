"""Probability of a text under a subword lattice.

A word can be cut into vocabulary pieces in many ways.  Every piece has a
unigram score, and a forward recursion in log space adds up all ways, so a word
that was never seen still has its exact marginal probability.  A word of the
training documents is a piece of its own as well, with a discounted count.

Scores are learned for each of the main languages, as the training documents
name them.  A text's probability is the sum over languages, since its own is
not known: no label is looked at when a text is scored.

Pieces do not reach across words, so the recursion runs once for each
distinct word, not for each occurrence.  The table of distinct words stays
distributed.  Words that make up a stated share of the corpus, few by
arithmetic, are sent to all tasks; the rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.llm.byte_bpe import ByteBpe, token_bytes
from quadsift.llm.common import schema_with
from quadsift.llm.texts import lower_ascii, slices, text_bytes, word_bounds
from quadsift.operators.materialize import require_checkpoint_dir

# Words from this share of all tokens up are sent to every task: at most 500,000, of at most 64 bytes.
COMMON_SHARE = 2e-6
COMMON_BYTES = 64
# Words whose cuts are weighed together; a byte of them takes some 300 bytes of memory.
WORD_BYTES = 500_000
# Languages with scores of their own, by their number of training documents; the others share the last scores.
LANGUAGES = 8


def _word_array(data: np.ndarray, first: np.ndarray, end: np.ndarray, before: bytes = b"") -> pa.Array:
    """The words as an array, each with ``before`` in front."""
    size, lead = end - first, len(before)
    offsets = np.append(0, np.cumsum(size + lead))
    inside = np.arange(int(size.sum()))
    which = np.repeat(np.arange(len(size)), size)
    out = np.zeros(int(offsets[-1]), np.uint8)
    for k, byte in enumerate(before):
        out[offsets[:-1] + k] = byte
    out[inside + lead * (which + 1)] = data[inside + np.repeat(first - np.cumsum(size) + size, size)]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))


def _counted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts; of each pair of a text and one of its words, both numbers and the count."""
    data, starts = text_bytes(texts)
    first, end, begin = word_bounds(data, starts)
    coded = _word_array(lower_ascii(data), first, end).dictionary_encode()
    size = max(1, len(coded.dictionary))
    owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    pairs, count = np.unique(owner * size + coded.indices.to_numpy().astype(np.int64), return_counts=True)
    return coded.dictionary, pairs // size, pairs % size, count


class Lattice:
    """Marginal probability of words over all ways to cut them into vocabulary pieces; ``scores``: languages by pieces."""

    def __init__(self, vocabulary: str, scores: np.ndarray):
        self.bpe, self.scores = ByteBpe.of(vocabulary), scores

    def marginal(self, words: pa.Array) -> np.ndarray:
        """Natural logarithm of each word's probability, by language; words are not empty."""
        if not len(words):
            return np.zeros((len(self.scores), 0))
        data, starts = text_bytes(words)
        bpe = self.bpe
        # Every piece at every place, by following the vocabulary's prefix tree from all places at once.
        place = np.arange(len(data))
        stop = np.repeat(starts[1:], np.diff(starts))
        node, at = np.zeros(len(data), np.int32), place.copy()
        found = []
        while len(place):
            node = bpe.follow(node, data[at])
            alive = node >= 0
            place, at, node, stop = place[alive], at[alive] + 1, node[alive], stop[alive]
            piece = bpe.token_at[node]
            whole = piece >= 0
            found.append((place[whole], at[whole], piece[whole]))
            more = at < stop
            place, at, node, stop = place[more], at[more], node[more], stop[more]
        begin, end, piece = (np.concatenate(x) for x in zip(*found))
        owner = np.repeat(np.arange(len(words)), np.diff(starts))[begin]
        depth = begin - starts[owner]
        order = np.argsort(depth, kind="stable")
        begin, end, piece, owner, depth = (x[order] for x in (begin, end, piece, owner, depth))
        # Forward: one entry for each place in a word and one for its end.  Pieces that begin at the same depth end
        # at different places of a word, so each step adds to every entry once.
        total = np.full((len(self.scores), len(data) + len(words)), -np.inf)
        total[:, starts[:-1] + np.arange(len(words))] = 0
        steps = np.searchsorted(depth, np.arange(int(depth[-1]) + 2))
        begin, end, score = begin + owner, end + owner, self.scores[:, piece]
        for a, b in zip(steps, steps[1:]):
            total[:, end[a:b]] = np.logaddexp(total[:, end[a:b]], total[:, begin[a:b]] + score[:, a:b])
        return total[:, starts[1:] + np.arange(len(words))]


@dataclass
class Corpus:
    """What the training documents of each language say."""

    documents: np.ndarray
    tokens: np.ndarray  # one end a document included
    distinct: int  # of all languages together, the end included
    discount: np.ndarray  # taken off each count


def word_table(docs: DataFrame, vocabulary: str, languages: int) -> tuple[DataFrame, Corpus, int]:
    """``word``, ``n`` (count in all documents), ``seen`` (in training), and log-probabilities ``p0``, ``p1``, ...; totals.

    ``docs`` has ``text`` and ``kind``: the language's number of a training document, -1 for others.
    """
    every = range(languages)
    own = [f"seen{k}" for k in every]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, doc, word, n = _counted_words(batch["text"])
            kind = batch["kind"].to_numpy()[doc]
            sums = np.bincount((kind + 1) * len(words) + word, n, minlength=len(words) * (languages + 1)).astype(np.int64)
            sums = sums.reshape(languages + 1, -1)
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(sums.sum(0)), *map(pa.array, sums[1:])], ["word", "n", *own])

    kinds = ", ".join(f"{c} long" for c in own)
    counts = docs.select("text", "kind").mapInArrow(count, f"word string, n long, {kinds}") \
        .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *own))).checkpoint()
    documents = {r["kind"]: r["count"] for r in docs.where("kind >= 0").groupBy("kind").count().collect()}
    documents = np.array([documents.get(k, 0) for k in every])
    row = counts.selectExpr(
        "coalesce(sum(n), 0) AS n", f"count_if({' + '.join(own)} > 0) AS distinct",
        *(f"coalesce(sum({c}), 0) AS {c}" for c in own),
        *(f"count_if({c} = {k}) AS {c}_{k}" for c in own for k in (1, 2)), *(f"count_if({c} > 0) AS {c}_0" for c in own)).first()
    once, twice, different = (np.array([row[f"{c}_{k}"] for c in own]) for k in (1, 2, 0))
    corpus = Corpus(documents, np.array([row[c] for c in own]) + documents, row["distinct"] + int(documents.sum() > 0),
                    np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.95))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(vocabulary)
        sums = np.zeros((languages, len(bpe.tokens)))
        for batch in slices(batches, "word", WORD_BYTES):
            ids, begin = bpe.encode(spaced(batch["word"]))
            for k in every:
                sums[k] += np.bincount(ids, np.repeat(batch[own[k]].to_numpy(), np.diff(begin)), minlength=sums.shape[1])
        kind, piece = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kind, piece, sums[kind, piece])], ["kind", "piece", "n"])

    used = counts.where(" + ".join(own) + " > 0").select("word", *own).mapInArrow(pieces, "kind long, piece long, n double") \
        .groupBy("kind", "piece").agg(F.sum("n").alias("n")).toPandas()
    scores = np.full((languages, len(token_bytes(vocabulary))), 0.1)
    scores[used["kind"].to_numpy(np.int64), used["piece"].to_numpy(np.int64)] += used["n"].to_numpy()
    spare = np.log(corpus.discount * np.maximum(1, different))[:, None]
    sent = docs.sparkSession.sparkContext.broadcast(np.log(scores / scores.sum(1, keepdims=True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary, sent.value)
        for batch in slices(batches, "word", WORD_BYTES):
            seen = np.stack([batch[c].to_numpy() for c in own])
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(seen - corpus.discount[:, None], 0))
            p = np.logaddexp(whole, spare + lattice.marginal(spaced(batch["word"]))) - np.log(np.maximum(1, corpus.tokens))[:, None]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(seen.sum(0)), *map(pa.array, p)],
                                             ["word", "n", "seen", *(f"p{k}" for k in every)])

    shares = ", ".join(f"p{k} double" for k in every)
    return counts.mapInArrow(score, f"word string, n long, seen long, {shares}").checkpoint(), corpus, row["n"]


def spaced(words: pa.Array) -> pa.Array:
    """The words with a space in front, as vocabulary pieces have it."""
    return pc.binary_join_element_wise("", words.cast(pa.string()), " ")


def scored(docs: DataFrame, vocabulary: str, learn: str = "learn", language: str = "lang") -> DataFrame:
    """``docs`` without ``text``, and with each text's tokens and scores in log10.

    Words are what white space parts, A to Z in lower case; every document
    ends with one end token.  ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (unigram, half a count added) and ``score``
    (the lattice model).  ``learn`` names the boolean column of training
    documents; null means no.  A null or empty text is its end token alone.
    Repeated rows are scored and counted each; without training documents all
    words are cut from equally likely pieces.  Columns already named like the
    new ones are replaced.
    """
    require_checkpoint_dir(docs.sparkSession)
    training = F.coalesce(F.col(learn), F.lit(False))
    main = [r[0] for r in docs.where(training).groupBy(F.col(language)).count().orderBy(F.desc("count"), language).limit(LANGUAGES).collect()]
    kind = F.lit(len(main) - 1)
    for k, name in enumerate(main):
        kind = F.when(F.col(language).eqNullSafe(F.lit(name)), k).otherwise(kind)
    every = range(max(1, len(main)))
    added = ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    names = {f"c{i}": c for i, c in enumerate(c for c in docs.columns if c not in added)}
    kept = list(names)
    docs = docs.select("text", F.when(training, kind).otherwise(-1).cast("int").alias("kind"), *(F.col(f"`{c}`").alias(own) for own, c in names.items()))
    words, corpus, n_all = word_table(docs, vocabulary, len(every))
    common = words.where((F.col("n") >= COMMON_SHARE * n_all) & (F.octet_length("word") <= COMMON_BYTES)).drop("n").toPandas()
    sent = docs.sparkSession.sparkContext.broadcast((
        pa.array(common["word"], pa.large_string()), common["seen"].to_numpy(), common[[f"p{k}" for k in every]].to_numpy().T))
    train_tokens = int(corpus.tokens.sum())
    norm = float(train_tokens + 0.5 * (corpus.distinct + 1))
    parts = ["_tokens", "_known", "_base", *(f"_s{k}" for k in every)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, p = sent.value
        for batch in slices(batches):
            found, doc, word, n = _counted_words(batch["text"])
            at = pc.fill_null(pc.index_in(found, known), -1).to_numpy(zero_copy_only=False)[word]
            here, size, row = at >= 0, batch.num_rows, batch["_row"].to_numpy()
            d, at, m = doc[here], at[here], n[here]
            sums = [np.bincount(doc, n, size), np.bincount(d, m * (seen[at] > 0), size),
                    np.bincount(d, m * np.log((seen[at] + 0.5) / norm), size), *(np.bincount(d, m * own[at], size) for own in p)]
            # A row for each document, whose key is no word, and one for each of its words that are not common.
            keys = pc.binary_join_element_wise(pa.array([""] * size), batch["_row"].cast(pa.string()), " ")
            none = np.zeros(int((~here).sum()))
            first = pa.concat_arrays([pa.array(np.arange(size)), pa.nulls(len(none), pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(first) for c in kept), pa.array(np.append(row, row[doc[~here]])),
                 pa.concat_arrays([keys.cast(pa.string()), found.take(pa.array(word[~here])).cast(pa.string())]),
                 pa.array(np.append(np.zeros(size, np.int64), n[~here])), *(pa.array(np.append(s, none)) for s in sums)],
                [*kept, "_row", "word", "_n", *parts])

    rows = docs.select(*kept, "text", F.monotonically_increasing_id().alias("_row"))
    told = rows.mapInArrow(summed, schema_with(rows.drop("text"), ", ".join(["word string", "_n long", *(f"{c} double" for c in parts)])))
    n, seen = F.col("_n"), F.col("seen")
    rare = {"_known": F.when(seen > 0, n), "_base": n * F.log((seen + 0.5) / norm), **{f"_s{k}": n * F.col(f"p{k}") for k in every}}
    sums = told.join(words.select("word", "seen", *(f"p{k}" for k in every)), "word", "left").groupBy("_row").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in kept), F.sum("_tokens").alias("_tokens"), *(F.sum(F.col(c) + F.coalesce(x, F.lit(0))).alias(c) for c, x in rare.items()))
    # The end of a document, and how common its language is.
    ends = int(corpus.documents.sum())
    begin = np.log(np.maximum(corpus.documents, 0.5) / max(1, ends)) + np.log(np.maximum(corpus.documents, 0.5) / np.maximum(1, corpus.tokens))
    each = [F.col(f"_s{k}") + float(begin[k]) for k in every]
    most = F.greatest(*each) if len(each) > 1 else each[0]
    score = most + F.log(sum(F.exp(x - most) for x in each))
    return sums.select(
        *(F.col(own).alias(c) for own, c in names.items()),
        (F.col("_tokens") + 1).cast("long").alias("n_tokens"), (F.col("_known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        ((F.col("_base") + float(np.log((ends + 0.5) / norm))) / float(np.log(10))).alias("base_score"),
        (score / float(np.log(10))).alias("score"))
