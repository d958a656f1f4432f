"""Token ids equal the tokenizer library's; packed pieces hold every id once."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_rows import ODD_TEXTS, documents
from tokenizers import Tokenizer

from quadsift.llm.byte_bpe import ByteBpe, read_vocabulary
from quadsift.llm.encoding import with_decoded_text, with_token_ids
from quadsift.llm.packing import balanced, pack


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def own_ids(texts):
    ids, begin = ByteBpe.of(read_vocabulary()).encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(begin, begin[1:])]


def test_odd_texts_as_the_library_encodes_them(library):
    assert own_ids(ODD_TEXTS) == [ids_of(library, t) for t in ODD_TEXTS]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abtheing 'sreldv\n\t1²_-é😀一　.") | st.characters(exclude_categories=["Cs"])), max_size=4))
def test_random_texts_as_the_library_encodes_them(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert own_ids(texts) == [ids_of(library, t) for t in texts]


def test_columns_are_kept_and_text_comes_back(spark):
    docs = documents(spark).withColumnRenamed("source", "token_ids")
    coded = with_decoded_text(with_token_ids(docs, read_vocabulary(), decoded="again"), read_vocabulary())
    assert coded.columns == ["doc_id", "text", "lang", "n_chars", "token_ids", "again", "decoded"]
    rows = coded.collect()
    assert len(rows) == docs.count()
    assert all(r["decoded"] == r["again"] == (r["text"] or "") for r in rows)


def test_cut_sequences_decode_with_replacement(spark):
    ids = own_ids(["😀"])[0]
    rows = spark.createDataFrame([(ids[:1],), (None,), ([],)], "token_ids array<int>")
    assert {r["decoded"] for r in with_decoded_text(rows, read_vocabulary()).collect()} == {"�", ""}


def test_every_id_is_packed_once(spark, library):
    docs = documents(spark)
    whole = Counter((d["doc_id"], tuple(ids_of(library, d["text"]) + [1])) for d in docs.collect())
    pieces = pack(docs, read_vocabulary()).collect()
    sequences, parts = defaultdict(list), defaultdict(Counter)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        parts[p["doc_id"], p["doc_tokens"]][p["start"], p["length"], zlib.crc32(p["ids"])] += 1
    for (doc, ids), times in whole.items():
        own = parts[doc, len(ids)]
        assert sum(length * n for (_, length, _), n in own.items()) == times * len(ids)
        assert all(zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) == crc for a, n, crc in own)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    # Three partitions, each with one group: all but their last sequences are nearly full.
    assert len(sequences) <= sum(p["length"] for p in pieces) / 2048 + 6


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 512, 400)
    load = np.bincount(balanced(sizes, 50), sizes, 50)
    assert load.sum() == sizes.sum() and load.max() - load.min() < 20


def test_empty_tables(spark):
    none = documents(spark, [])
    assert with_token_ids(none, read_vocabulary()).count() == 0
    assert pack(none, read_vocabulary()).count() == 0
