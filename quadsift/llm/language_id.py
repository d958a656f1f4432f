"""Language of a text: multinomial naive Bayes over hashed character n-grams.

Learning counts, for every language, how often each hashed run of one to three
characters occurs; the counts are added up in Spark, so all labelled documents
take part and only a table of languages by buckets reaches the Spark driver.
Prediction adds up log-probabilities of a whole batch of texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.llm.common import schema_with
from quadsift.llm.texts import slices, text_bytes

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
# The learned table is sent to every executor: 128 KB a language, so 64 MB at most.
MAX_LANGUAGES = 512
UNDETERMINED = "und"
# Bytes of text looked at at once; every character takes about a hundred bytes meanwhile.
SLICE = 1_000_000

_TABLES: dict[str, np.ndarray] = {}


def _small_letters() -> np.ndarray:
    """For each character its small letter, or 0 if it is no letter."""
    if "letters" not in _TABLES:
        small = np.zeros(0x110000, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                low = chr(c).lower()
                small[c] = ord(low) if len(low) == 1 else c
        _TABLES["letters"] = small
    return _TABLES["letters"]


def _grams(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each length the buckets of all runs and the text of each; and which texts have a letter.

    Everything but letters counts as blank; runs that begin with two blanks are left out.
    """
    data, starts = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), starts)
    small = _small_letters()[codes]
    # Two blanks apart, no run reaches from one text into the next.
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    spread = np.zeros(len(small) + 2 * len(texts) + 2, np.uint32)
    place = np.arange(len(small)) + 2 * owner + 1
    spread[place] = small
    text = np.repeat(np.arange(len(texts)), np.diff(first) + 2)
    text = np.append(text, [max(0, len(texts) - 1)] * 2)
    found = []
    some = spread[:-2] | spread[1:-1]
    keep = np.flatnonzero(some)
    # Not zero, or a run that begins with a blank would equal the run without it.
    runs = np.ones(len(keep), np.uint32)
    for k in range(max(LENGTHS)):
        runs = (runs ^ spread[np.minimum(keep + k, len(spread) - 1)]) * np.uint32(0x9E3779B1)
        if k + 1 in LENGTHS:
            found.append(((runs >> np.uint32(17)).astype(np.int32) & (BUCKETS - 1), text[keep]))
    has = np.zeros(len(texts), bool)
    has[owner[small > 0]] = True
    return found, has


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray  # log share of each language among documents
    weights: np.ndarray  # buckets by languages: log-probability


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row whose text and language are not null; repeated rows count as often as they occur.

    An empty table gives a model without languages, which predicts ``und``.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for lang, row in counts.items():
                at = np.flatnonzero(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at - 1), pa.array(row[at])], ["lang", "bucket", "n"])
            counts.clear()

        for batch in slices(batches, max_bytes=SLICE):
            found, _ = _grams(batch["text"])
            coded = batch["lang"].dictionary_encode()
            names, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            sums = np.zeros((len(names), BUCKETS + 1), np.int64)
            sums[:, 0] = np.bincount(which, minlength=len(names))  # bucket -1: documents
            for buckets, owner in found:
                flat = which[owner].astype(np.int64) * BUCKETS + buckets
                sums[:, 1:] += np.bincount(flat, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, sums):
                counts[name] = counts.get(name, 0) + row
            if len(counts) > 100:
                yield from told()
        yield from told()

    counted = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    documents = {r["lang"]: r["n"] for r in counted.where("bucket = -1").orderBy("lang").limit(MAX_LANGUAGES + 1).collect()}
    if len(documents) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is {language} a language column?")
    names = sorted(documents)
    table = np.full((BUCKETS, len(names)), 0.5)
    rows = counted.where("bucket >= 0").toPandas()
    table[rows["bucket"].to_numpy(np.int64), np.searchsorted(names, rows["lang"].to_numpy(str))] += rows["n"].to_numpy()
    counted.unpersist()
    share = np.array([documents[n] for n in names], float)
    return LanguageModel(names, np.log(share / share.sum()) if names else share,
                         (np.log(table) - np.log(table.sum(0))).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0.  Columns
    already named so are replaced.  Only the text is looked at, all of it.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in slices(batches, text, SLICE):
            found, has = _grams(batch[text])
            has &= bool(known.languages)
            total = np.zeros((batch.num_rows, len(known.languages)))
            for buckets, owner in found if known.languages else ():
                at = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
                if len(at):
                    total[owner[at]] += np.add.reduceat(known.weights[buckets], at, axis=0, dtype=np.float64)
            # Every character counts in one run of each length, so the evidence is divided by their number.
            total = total / len(LENGTHS) + known.prior
            best, score = np.full(batch.num_rows, len(known.languages)), np.zeros(batch.num_rows)
            if has.any():
                best[has] = total[has].argmax(1)
                score[has] = 1 / np.exp(total[has] - total[has].max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema_with(docs, "lang_pred string, score double"))
