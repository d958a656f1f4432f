"""Secrets against a direct search; all keys below are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from quadsift.llm import secret_scan
from quadsift.llm.secret_scan import LEAST, WINDOW, with_secrets

HEX = "0123456789abcdef" * 2
KEY = "q7Rz/Lw0pXf3+Vb9YtKe"
TEXTS = [
    None, "", " ", "nothing here, tokens or secrets", f'é😀 token = "{HEX[:20]}" end', "Password: short", "PASSWD='averylongpassword1'",
    "token: api_key: abcdefghijklmnop", "api-key=abcdefghijklmnop", "secret==abcdefghijkl", "toKen=abcdefghijklmnop", f"{HEX} {HEX.upper()}",
    "AKIA" + "Q" * 14, "AKIA" + "Q" * 13, "AKIAAKIA" + "7" * 9, f"two {KEY} and {KEY[::-1]}!", "x" * 3000, KEY * 400,
    "123e4567-e89b-12d3-a456-426614174000", "98079157628044901234567", "internationalisation-of-documents/2024/05/index_page", f"sha256-{KEY}{KEY}",
    "Donaudampfschifffahrtsgesellschaftskapitän", "token" + " " * 50_000, f"secret={KEY}", "a" * 15, "f" * 16]


def direct(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    fixed = list(found)
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
        if any(a < m.end() and b > m.start() for a, b, _ in fixed) or any(re.fullmatch(x, m[0]) for x in secret_scan.ALLOWED):
            continue
        for i in range(len(m[0]) - WINDOW + 1):
            w = m[0][i:i + WINDOW]
            kind = "hex" if re.fullmatch("[0-9a-fA-F]+", w) else "letters" if w.isalpha() else "mixed"
            entropy = -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(w).values())
            if re.search("[A-Za-z]", w) and entropy >= LEAST[kind] - 1e-12:
                found.append((m.start(), m.end(), "entropy"))
                break
    return sorted(found, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_spans(spark):
    rng = random.Random(3)
    parts = [t for t in TEXTS if t and len(t) < 100] + ["é", " ", "\n", "=", "tion of the"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(4, TEXTS[4], "old")], "doc_id long, text string, secrets string")
    rows = with_secrets(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert [tuple(s) for s in r["secrets"]] == direct(texts[r["doc_id"]]), texts[r["doc_id"]]
    kinds = Counter(s["kind"] for r in rows for s in r["secrets"])
    assert set(kinds) == set(secret_scan.KINDS)
    assert with_secrets(docs.limit(0)).count() == 0


def test_random_keys_are_found_and_words_left_alone(spark):
    rng = np.random.default_rng(1)
    signs = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    rows = [(i, "here: " + "".join(rng.choice(signs, 40))) for i in range(300)]
    words = ["look", "Under", "the", "table", "42", "and", "Report", "again", "2024"]
    rows += [(i, rng.choice(["-", "_", "/", ""]).join(rng.choice(words, 9))) for i in range(300, 600)]
    found = {r["doc_id"] for r in with_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["secrets"]}
    assert len([i for i in found if i < 300]) >= 297 and len([i for i in found if i >= 300]) <= 6


def test_own_allow_list(spark):
    docs = spark.createDataFrame([(1, f"sample {KEY}")], "doc_id long, text string")
    assert with_secrets(docs).first()["secrets"] and not with_secrets(docs, allowed=[re.escape(KEY)]).first()["secrets"]
