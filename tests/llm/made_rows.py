"""Small tables that the tests build: invented prose with near-copies, nulls, repeated rows and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up words of two invented languages, and what counts as rude in them.
WORDS = {"aa": ["tona", "vera", "lomi", "sani", "pado", "kela", "muri", "nota"], "bb": ["schrug", "wolt", "zwenk", "brumt", "pfift", "knolz"]}
RUDE = {"aa": ["gorba", "fizzo"], "bb": ["kwatsch"]}
ODD_TEXTS = [None, "", " ", "\n\t \n", "a", "12 34 !!", "é😀 ß", "<|endoftext|> x <|endoftext|>", "it's 's 'special", "aaaa" * 700,
             "Tona vera\x0blomi sani  pado", "tona " * 6000]


def prose(lang: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", ",", "."]) for _ in range(words))


def document_rows(count: int = 120) -> list[tuple]:
    """Documents with ids from 0: prose, near-copies of it, odd texts, and one row that occurs three times."""
    texts = []
    for i in range(count):
        lang = ("aa", "bb")[i % 2]
        text = prose(lang, 20 + i * 7 % 90, i // 4 * 4 + i % 2)
        texts.append((text + " tona" if i % 4 > 1 else text, lang))
    texts += [(t, None) for t in ODD_TEXTS]
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate(texts)]
    return rows + [rows[5]] * 2 + [(None, "tona vera lomi", "aa", None, None)]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(document_rows() if rows is None else rows, SCHEMA).repartition(3)
