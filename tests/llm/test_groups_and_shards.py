"""Near-copies, shards and personal data against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from made_rows import ODD_TEXTS, documents
from pyspark.sql import functions as F

from quadsift.llm import lattice_score, personal_data, sharding, simhash
from quadsift.llm.byte_bpe import read_vocabulary


def fingerprint(text):
    words = [w for w in re.split(b"[\x20\x09-\x0d]+", (text or "").encode()) if w]
    words = [bytes(b + 32 if 65 <= b <= 90 else b for b in w) for w in words]
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    found = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_fingerprints():
    texts = [*ODD_TEXTS, "A b C d e", "x " * 300 + "y", "w" * 100 + " a b c d"]
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == [fingerprint(t) for t in texts]


def test_anchors_bring_near_fingerprints_together():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 3000, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), np.uint64)
    places = [set() for _ in range(2 * len(a))]
    for anchor, row in zip(*simhash.anchors(np.concatenate([a, b]))):
        places[row].add(int(anchor))
    assert all(places[i] & places[i + len(a)] for i in range(len(a)))


def test_near_copies(spark, monkeypatch):
    rows = documents(spark).collect()
    prints = {fingerprint(r["text"]) for r in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            for q in prints:
                if (p ^ q).bit_count() <= 4:
                    group[p] = group[q] = min(group[p], group[q])
        if all(group[p] == group[q] for p in prints for q in prints if (p ^ q).bit_count() <= 4):
            break
    smallest = defaultdict(lambda: None)
    for r in sorted((r for r in rows if r["doc_id"] is not None), key=lambda r: -r["doc_id"]):
        smallest[group[fingerprint(r["text"])]] = r["doc_id"]
    want = Counter((r["doc_id"], fingerprint(r["text"]), smallest[group[fingerprint(r["text"])]]) for r in rows)
    for size in (simhash.ANCHOR_ROWS, 3):  # also with every anchor dealt to several tasks
        monkeypatch.setattr(simhash, "ANCHOR_ROWS", size)
        got = simhash.near_copies(documents(spark)).collect()
        assert want == Counter((r["doc_id"], r["simhash"] & (1 << 64) - 1, r["component_id"]) for r in got)
    kept = simhash.without_near_copies(documents(spark)).collect()
    assert Counter(r["doc_id"] for r in kept if r["doc_id"] is not None) == Counter(set(smallest.values()) - {None})


def test_one_large_group_gives_few_links():
    one_bit = [1 << b for b in range(64)]
    near = np.unique(np.array(one_bit + [x ^ 1 << 40 for x in one_bit] + [x ^ 6 for x in one_bit], np.uint64))
    a, b = simhash._forest(*simhash._linked(np.zeros(len(near), np.int64), near, 4))
    assert len(a) == len(near) - 1


def test_shards(spark):
    docs = documents(spark).withColumnRenamed("source", "shard")
    rows = sharding.shards(docs, 4, piece_bytes=5000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # No shard is further from its share than the largest row.
    assert max(load.values()) - min(load.values()) <= 2 * max(r["size"] for r in rows)


def test_one_text_in_most_rows_is_shared_out(spark):
    docs = documents(spark, [(i, "tona vera" if i % 3 else f"lomi {i}", None, None, None) for i in range(900)])
    load = Counter(r["shard"] for r in sharding.shards(docs, 8).collect())
    assert len(load) == 8 and max(load.values()) < 1.3 * min(load.values())
    assert sharding.shards(documents(spark, []), 8).count() == 0


def test_columns_with_any_name_are_kept(spark):
    named = ["_size", "_first", "_piece", "_before", "_hash", "row", "_row", "kind", "word", "seen", "c0", "p0"]
    docs = documents(spark).selectExpr("doc_id", "text", "lang", "doc_id % 2 = 0 AS learn", *(f"concat('{c}', doc_id) AS {c}" for c in named))
    for found in (sharding.shards(docs, 4), simhash.without_near_copies(docs), lattice_score.scored(docs, read_vocabulary())):
        assert set(named) <= set(found.columns)
        rows = found.where("doc_id IS NOT NULL").collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in named)


# Made up for the test; no such persons, cards or hosts exist.
PRIVATE = ["a@b.c_d@e.f x@y.z", "@@a@b.co", "4111 1111 1111 1111", "4111111111111111 2024", "1.2.3.4.5.6.7.8 256.1.1.1 000.1.2.3",
           "+1 (017) 555-7713 +44 20 7946 0958 ..", "é😀 a@b.co", "", None, "1..2.3.4.5 x1.2.3.4", "4111-1111-1111-1111.",
           "a" * 3000 + "@" + "b" * 300, "1" * 5000, "+1234567890123456 +123456789 0", "a@b a@b.c. %@x.y"]
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def strict(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if (True, kind == 1 and all(int(x) <= 255 for x in m[0].split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]:
                found.append((m.start(), kind, m.end()))
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_strict_spans(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    got = personal_data.with_spans(docs, None).select("doc_id", personal_data.as_text("strict").alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in got} == {i: strict(t) for i, t in enumerate(PRIVATE)}


def test_near_misses_are_learned_and_redacted(spark):
    # Made up for the test: card numbers with and without a valid check digit, and years and amounts.
    good, bad = "4111 1111 1111 1111", "4111 1111 1111 1112"
    texts = [f"paid by {good} on that day" if i % 2 else f"from 1.2.20{i} to 30 11 1987 34 all" for i in range(200)] + [f"paid by {bad} on that day"]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS chunks")
    found = personal_data.redacted(docs, personal_data.train(docs))
    assert found.columns == docs.columns and {(r["spans"], r["chunks"]) for r in found.collect()} == {(1, 2)}
    rows = {r["doc_id"]: r["text"] for r in found.collect()}
    assert rows[1] == rows[200] == "paid by [CARD] on that day"
    assert rows[2] == texts[2] and rows[201] is None


def test_long_texts_with_many_matches(spark):
    """A text of thousands of numbers gives what its lines give one by one.  The numbers are made up for the test."""
    lines = [f"line {i}: +33 2 40 {i:08d} or 10.0.{i % 300}.7, é{i}@mail.example" for i in range(1500)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(-1, text), *enumerate(lines)], "doc_id long, text string")
    rows = {r["doc_id"]: r["strict"] for r in personal_data.with_spans(docs, None).collect()}
    at, want = 0, []
    for i, line in enumerate(lines):
        want += [(s["start"] + at, s["kind"], s["stop"] + at, s["hit"]) for s in rows[i]]
        at += len(line) + 1
    assert [tuple(s) for s in rows[-1]] == want and all(text[a:b] == hit for a, _, b, hit in want)
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(docs, None).collect()}
    assert clean[-1] == "\n".join(clean[i] for i in range(len(lines)))
    assert personal_data.redacted(docs.limit(0), None).count() == 0


def test_personal_data_is_learned_from_all_documents(spark):
    """The few documents with numbers are spread over a large corpus, and none of them may be missed."""
    # Made up for the test: addresses and numbers in unusual forms.
    text = F.expr("CASE WHEN pmod(xxhash64(id), 1000000) >= 999000 THEN concat('mail a', id, '@example.org or see 12/34/56/78/90/12/', id) ELSE 'plain' END")
    docs = spark.range(130_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert personal_data.train(docs) is not None
