"""Language, toxicity and likelihood of texts that the test makes up."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from made_rows import RUDE, documents, prose

from quadsift.llm import language_id, lattice_score, toxicity
from quadsift.llm.byte_bpe import read_vocabulary, token_bytes


def test_languages_of_unseen_texts(spark):
    learned = language_id.train(documents(spark))
    assert learned.languages == ["aa", "bb"]
    new = documents(spark, [(i, prose(("aa", "bb")[i % 2], 8, 900 + i), "bb", None, None) for i in range(40)]
                    + [(50, None, None, None, None), (51, "", None, None, None), (52, "12 + 3 !", None, None, None)])
    rows = {r["doc_id"]: r for r in language_id.with_language(new.withColumnRenamed("source", "score"), learned).collect()}
    assert all(rows[i]["lang_pred"] == ("aa", "bb")[i % 2] and 0.5 < rows[i]["score"] <= 1 for i in range(40))
    assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (50, 51, 52))


def test_language_scores_against_plain_counts(spark):
    """Bayes' rule over counted runs of letters; so few different runs occur that none share a bucket."""
    rng = random.Random(4)
    text = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    # Made up for the test: languages that differ in how often they use four letters, with odd signs between.
    taught = [(text(letters, rng.randrange(90)), lang) for lang, letters, n in (("x", "aaAb ", 30), ("y", "abbt-", 20), ("z", "tTen\n", 9)) for _ in range(n)]
    taught += taught[:3]
    asked = [text("aabten 7", rng.randrange(1, 25)) for _ in range(60)]

    def runs(t):
        plain = " " + "".join(c.lower() if c.isalpha() else " " for c in t) + "  "
        return [plain[i:i + n] for i in range(len(t) + 1) if plain[i:i + 2] != "  " for n in (1, 2, 3)]

    counts = {lang: Counter(r for t, own in taught if own == lang for r in runs(t)) for lang in "xyz"}
    share = Counter(lang for _, lang in taught)

    def want(t):
        if not any(c.isalpha() for c in t):
            return "und", 0.0
        total = {lang: math.log(share[lang] / len(taught)) + sum(
            math.log((c[r] + 0.5) / (sum(c.values()) + 0.5 * language_id.BUCKETS)) for r in runs(t)) / 3 for lang, c in counts.items()}
        best = max(total, key=total.get)
        return best, 1 / sum(math.exp(v - total[best]) for v in total.values())

    learned = language_id.train(documents(spark, [(i, t, lang, None, None) for i, (t, lang) in enumerate(taught)]))
    found = language_id.with_language(documents(spark, [(i, t, None, None, None) for i, t in enumerate(asked)]), learned).collect()
    assert len(found) == len(asked)
    for r in found:
        lang, score = want(asked[r["doc_id"]])
        assert r["lang_pred"] == lang and math.isclose(r["score"], score, abs_tol=1e-5), (r, lang, score)


def test_no_labelled_language(spark):
    learned = language_id.train(documents(spark, []))
    assert {r["lang_pred"] for r in language_id.with_language(documents(spark), learned).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    def text(i):
        lang = ("aa", "bb")[i % 2]
        words = prose(lang, 30, 5000 + i).split()
        # Made up for the test: rude words of an invented language.
        return " ".join(words + [RUDE[lang][i // 2 % len(RUDE[lang])]] * 2 + words[:5]) if i % 3 == 0 else " ".join(words)

    docs = documents(spark, [(i, text(i), ("aa", "bb")[i % 2], None, None) for i in range(600)] + [(900, None, None, None, None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(900, None), (None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect()}
    wrong = [i for i in range(400, 600) if (found[i] >= toxicity.TOXIC) != (i % 3 == 0)]
    assert len(wrong) <= 4
    assert all(0 <= x <= 1 for x in found.values()) and found[900] < toxicity.TOXIC


def test_toxicity_learns_from_every_labelled_text(spark):
    """However many texts of a class there are, and however long they are."""
    # Made up for the test: a rude word of an invented language, in long texts only.
    rows = [(i, "tona gorba " * 3000 if i % 400 == 0 else prose("aa", 4, i), "aa", None, None) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 400 == 0)) for i in range(4000)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, rows), labels)
    assert math.isclose(model.share, 10 / 4000)
    low, high = model.scores(pa.array(["tona vera lomi", "tona gorba tona gorba"]))
    assert low < toxicity.TOXIC <= high


def test_thresholds_rest_on_enough_texts():
    rng = np.random.default_rng(4)
    # Of the second language, two clean texts score above all of the few toxic ones.
    raw = np.concatenate([rng.normal(3, 0.5, 300), rng.normal(-3, 0.5, 3000), [5, 5], rng.normal(3, 0.5, 7), rng.normal(-3, 0.5, 500)])
    toxic = np.repeat([1, 0, 0, 1, 0], [300, 3000, 2, 7, 500])
    guess = np.repeat([0, 1], [3300, 509])
    cuts = toxicity._thresholds(3, guess, raw, toxic, np.ones(len(raw)))
    assert (np.abs(cuts) < 2).all() and cuts[1] == cuts[2]


def test_thresholds_use_all_labels(spark):
    """Few documents are learned from; the others set thresholds that keep toxic texts of both languages apart."""
    def text(i):
        lang = ("aa", "bb")[i % 2]
        # Made up for the test: rude words of an invented language.
        return " ".join(prose(lang, 30, 7000 + i).split() + [RUDE[lang][i // 2 % len(RUDE[lang])]] * (3 if i % 10 < 2 else 0))

    docs = documents(spark, [(i, text(i), ("aa", "bb")[i % 2], None, None) for i in range(1500)])
    labels = spark.createDataFrame([(i, int(i % 10 < 2)) for i in range(1000)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.train(docs, labels, sample=60)).where("doc_id >= 1000").collect()
    for lang in (0, 1):
        toxic = [r["score"] >= toxicity.TOXIC for r in found if r["doc_id"] % 10 == lang]
        clean = [r["score"] >= toxicity.TOXIC for r in found if r["doc_id"] % 10 >= 2 and r["doc_id"] % 2 == lang]
        assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_labels_that_tell_nothing_flag_next_to_nothing(spark):
    rng = np.random.default_rng(8)
    docs = documents(spark, [(i, prose(("aa", "bb")[i % 2], 30, 9000 + i), ("aa", "bb")[i % 2], None, None) for i in range(900)])
    labels = spark.createDataFrame([(i, int(x < 0.2)) for i, x in enumerate(rng.random(600))], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    assert found.where(f"score >= {toxicity.TOXIC}").count() <= 45


def test_toxicity_with_one_class(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.with_toxicity(documents(spark), toxicity.train(documents(spark), labels)).collect()} == {0.0}


def test_marginal_sums_all_ways_to_cut():
    vocabulary = read_vocabulary()
    pieces = {t.as_py(): i for i, t in enumerate(token_bytes(vocabulary)) if t.as_py() != b"<|endoftext|>"}
    scores = np.log(np.random.default_rng(3).dirichlet(np.ones(len(pieces) + 1)))[None]
    words = [" the", " hello", " é", " x", " intheend"]
    got = lattice_score.Lattice(vocabulary, scores).marginal(pa.array(words))[0]
    for word, value in zip(words, got):
        data, total = word.encode(), 0.0
        for cuts in itertools.product([0, 1], repeat=len(data) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(data)]
            parts = [data[a:b] for a, b in zip(at, at[1:])]
            if all(p in pieces for p in parts):
                total += math.exp(sum(scores[0][pieces[p]] for p in parts))
        assert math.isclose(value, math.log(total), rel_tol=1e-9)


def test_likelihoods(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "lang", "doc_id % 5 <> 1 AS learn", "source AS score")
    words = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.split("[\x20\x09-\x0d]+", t or "") if w] + ["\n"]
    rows = docs.collect()
    seen = Counter(w for r in rows if r["learn"] for w in words(r["text"]))
    total, norm = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    want = Counter((r["doc_id"], len(words(r["text"])), sum(seen[w] > 0 for w in words(r["text"])), total,
                    round(sum(math.log10((seen[w] + 0.5) / norm) for w in words(r["text"])), 5)) for r in rows)
    scored = lattice_score.scored(docs, read_vocabulary()).collect()
    assert want == Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in scored)
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in scored)


def test_likelihoods_without_training(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "lang", "false AS learn")
    scored = lattice_score.scored(docs, read_vocabulary()).collect()
    assert len(scored) == docs.count() and all(math.isfinite(r["score"]) and r["train_tokens"] == 0 for r in scored)
    assert lattice_score.scored(docs.where("doc_id < 0"), read_vocabulary()).count() == 0
