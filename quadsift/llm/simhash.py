"""Near-copies by SimHash: 64-bit fingerprints that differ in few bits belong together.

Fingerprints are compared around anchor points.  The 64 bits are cut into three
blocks; of two fingerprints at most four bits apart, one block differs in at
most one bit.  In each block the anchors are a covering code: 15 bits
form a Hamming code word, the other bits are free, and every block value lies
at most one bit from an anchor.  A fingerprint goes to all anchors within the
distance of its own nearest anchor plus one, so any two that belong together
meet at an anchor, and only fingerprints at one anchor are compared.

Equal fingerprints are one node.  An anchor with many rows is dealt to several
tasks, and a group of near-copies yields a spanning tree, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadsift.llm.common import schema_with
from quadsift.llm.texts import lower_ascii, slices, text_bytes, word_bounds
from quadsift.operators.graphs import connected_components
from quadsift.operators.materialize import require_checkpoint_dir

SHINGLE = 4
MAX_BITS = 4
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODED = 15
# Rows of one anchor that a task compares at once; larger anchors are split into pairs of parts.
ANCHOR_ROWS = 16_384

# XXH64: its five primes.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
_SPREAD_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hash_short(words: np.ndarray, data: np.ndarray, at: np.ndarray, size: int, seed: int) -> np.ndarray:
    """XXH64 of ``data[at:at + size]`` for each ``at``; ``size`` is below 32."""
    acc = np.full(len(at), np.uint64(seed) + _P5 + np.uint64(size))
    done = 0
    while size - done >= 8:
        acc = _turned(acc ^ _turned(words[at + done] * _P2, 31) * _P1, 27) * _P1 + _P4
        done += 8
    if size - done >= 4:
        acc = _turned(acc ^ (words[at + done] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        done += 4
    while done < size:
        acc = _turned(acc ^ data[at + done].astype(np.uint64) * _P5, 11) * _P1
        done += 1
    acc = (acc ^ acc >> np.uint64(33)) * _P2
    acc = (acc ^ acc >> np.uint64(29)) * _P3
    return acc ^ acc >> np.uint64(32)


def hashes(data: np.ndarray, at: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[at:end]`` for each pair."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, np.dtype("<u8"), padded.tobytes(), strides=(1,))
    sizes, out = end - at, np.zeros(len(at), np.uint64)
    order = np.argsort(sizes, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(sizes[order]) > 0)) if len(at) else []
    raw = data.tobytes()
    with np.errstate(over="ignore"):
        for a, b in zip(first, [*first[1:], len(at)]):
            rows = order[a:b]
            size = int(sizes[rows[0]])
            if size < 32:
                out[rows] = _hash_short(words, padded, at[rows], size, seed)
            else:
                out[rows] = [xxhash.xxh64_intdigest(raw[i:i + size], seed) for i in at[rows].tolist()]
    return out


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """64-bit SimHash of each text's runs of ``shingle`` words; 0 for a text without words."""
    data, starts = text_bytes(texts)
    first, end, begin = word_bounds(data, starts)
    # The words of a text on end, with one space between them.
    size = end - first
    where = np.cumsum(size + 1) - size - 1
    clean = np.full(int((size + 1).sum()) if len(size) else 0, 32, np.uint8)
    take = np.repeat(first - where, size) + (inside := np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size))
    clean[inside] = lower_ascii(data)[take]
    count = np.diff(begin)
    runs = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    run_begin = np.append(0, np.cumsum(runs))
    head = np.arange(run_begin[-1]) + np.repeat(begin[:-1] - run_begin[:-1], runs)
    tail = np.minimum(head + shingle - 1, np.repeat(begin[1:] - 1, runs))
    h = hashes(clean, where[head], where[tail] + size[tail])
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(runs)
    if len(full):
        at = run_begin[:-1][full]
        # Bits are counted in bytes, 255 runs at a time, so that none overflows.
        parts = np.union1d(at, np.arange(0, len(h), 255))
        each = h.view(np.uint8).reshape(-1, 8)
        sums = np.stack([np.add.reduceat(_SPREAD_BITS[each[:, k]], parts) for k in range(8)], 1)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), np.searchsorted(parts, at), axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > runs[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", output: str = "simhash") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a long; a null or empty text has 0.  A column ``output`` is replaced."""
    docs = docs.drop(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = pa.array(fingerprints(batch[text], shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, output])

    return docs.mapInArrow(run, schema_with(docs, f"`{output}` long"))


def _syndromes() -> np.ndarray:
    """For 15 bits, which one bit to change to reach a code word (1 to 15), or 0: the Hamming code's parity checks."""
    value = np.arange(1 << CODED)
    found = np.zeros(len(value), np.int64)
    for bit in range(CODED):
        found ^= np.where(value >> bit & 1, bit + 1, 0)
    return found


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each fingerprint (as numbers that differ between blocks), and the row of each."""
    syndrome, out, rows = _syndromes(), [], []
    every = np.arange(len(prints))
    for k, (low, width) in enumerate(BLOCKS):
        value = (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        off = syndrome[value & (1 << CODED) - 1]
        nearest = value ^ np.where(off > 0, 1 << np.maximum(off - 1, 0), 0)
        found = [(nearest, every)] + [(nearest ^ 1 << bit, every) for bit in range(CODED, width)]
        # Not on a code word: seven more lie two bits away, one for each pair of positions that the checks name.
        far = np.flatnonzero(off)
        for a in range(1, CODED + 1):
            b = a ^ off[far]
            two = (b > a)
            found.append((value[far[two]] ^ 1 << a - 1 ^ 1 << b[two] - 1, far[two]))
        out += [v | k << 32 for v, _ in found]
        rows += [r for _, r in found]
    return np.concatenate(out), np.concatenate(rows)


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect all fingerprints of one anchor which links connect."""
    edges, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                edges += [(one, x) for x in left[near]]
                reached += list(left[near])
                left = left[~near]
    return edges


def _linked(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at the same anchor; rows are sorted by anchor."""
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    size = np.diff(np.append(first, len(anchor)))
    a, b = [], []
    for i in np.flatnonzero(size > 200):
        for x, y in _tree(prints[first[i]:first[i] + size[i]], max_bits):
            a.append([x])
            b.append([y])
    small = np.repeat(size <= 200, size)
    anchor, prints = anchor[small], prints[small]
    remaining = np.arange(len(anchor))
    step = 1
    while len(remaining):
        remaining = remaining[remaining + step < len(anchor)]
        remaining = remaining[anchor[remaining] == anchor[remaining + step]]
        near = remaining[np.bitwise_count(prints[remaining] ^ prints[remaining + step]) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + step])
        step += 1
    return (np.concatenate(a).astype(np.uint64), np.concatenate(b).astype(np.uint64)) if a else (prints[:0], prints[:0])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as ``a`` with ``b``: one at most for each number."""
    numbers, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = at[:len(a)], at[len(a):], np.arange(len(numbers))
    while (label[x] != label[y]).any():
        low, new = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        label = new[new]
    linked = np.flatnonzero(label != np.arange(len(numbers)))
    return numbers[linked], numbers[label[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src``, ``dst``: links that connect the distinct fingerprints (``simhash``) at most ``max_bits`` bits apart.

    Only as many links as connect each group are given, so connected components
    are exact while a large group gives no quadratic output.
    """
    if not 0 <= max_bits < 2 * len(BLOCKS):
        raise ValueError("with three blocks, one differs in at most one bit only up to five bits in all")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                own = batch["simhash"].slice(at, 20_000).to_numpy()
                anchor, row = anchors(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[row])], ["anchor", "simhash"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_a = held_p = np.zeros(0, np.int64)
        for batch in batches:
            anchor = np.append(held_a, batch["place"].to_numpy())
            own = np.append(held_p, batch["simhash"].to_numpy())
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            held_a, held_p = anchor[whole:], own[whole:]
            if whole:
                yield told(anchor[:whole], own[:whole])
        if len(held_a):
            yield told(held_a, held_p)

    def told(anchor: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        pairs = _forest(*_linked(anchor, own.view(np.uint64), max_bits))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], ["src", "dst"])

    placed = prints.mapInArrow(spread, "anchor long, simhash long")
    crowded = placed.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS).select(
        "anchor", F.ceil(F.col("count") / ANCHOR_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = placed.join(crowded, "anchor", "left").select("anchor", "simhash", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
    # Two parts of a crowded anchor meet in one place; xxhash64 only names the place, it is not compared.
    place = F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")).alias("place")
    return dealt.select(place, "simhash").repartition("place").sortWithinPartitions("place").mapInArrow(
        compare, "src long, dst long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, columns: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``simhash``, ``component_id``: the smallest id among the documents that links connect.

    ``columns`` names further ones of ``docs`` to carry along.

    One row per input row, repeated rows included.  Null and empty texts have
    fingerprint 0 and are linked like any other.  An empty table gives no rows.
    A null id never names a group unless all its ids are null.
    """
    require_checkpoint_dir(docs.sparkSession)
    rows = with_fingerprint(docs.select("doc_id", "text", *columns), shingle).drop("text").checkpoint()
    nodes = rows.groupBy("simhash").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(fingerprint_links(nodes.select("simhash"), max_bits)).withColumnRenamed("node", "simhash")
    smallest = nodes.join(groups, "simhash", "left").select(
        "simhash", F.coalesce("component", "simhash").alias("group"), "smallest")
    named = smallest.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return rows.join(smallest.join(named, "group").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id", *columns)


# Ids of dropped documents are sent to every task up to this number (about 16 bytes each), joined beyond.
SENT_IDS = 2_000_000


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-copies: that with the smallest ``doc_id``.

    Of repeated rows one stays.  Rows without an id stay only if their whole
    group has none, and then all do.
    """
    # Other columns lie in a struct meanwhile, so their names meet none of those used here.
    keyed = docs.select("doc_id", "text", F.struct("*").alias("row"), F.xxhash64("text").alias("_hash"))
    groups = near_copies(keyed, shingle, max_bits, ("_hash",)).where("doc_id IS NOT NULL OR component_id IS NOT NULL").checkpoint()
    chosen = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.min("_hash").alias("_hash"))
    gone = groups.select("doc_id", "_hash").distinct().join(chosen, ["doc_id", "_hash"], "left_anti").checkpoint()
    again = groups.groupBy("doc_id", "_hash").count().where("count > 1").select("doc_id", "_hash") \
        .join(chosen, ["doc_id", "_hash"], "left_semi").checkpoint()

    def side(keys: DataFrame) -> DataFrame:
        return F.broadcast(keys) if keys.count() <= SENT_IDS else keys

    gone = side(gone)
    kept = keyed.join(gone, keyed["doc_id"].eqNullSafe(gone["doc_id"]) & (keyed["_hash"] == gone["_hash"]), "left_anti")
    if again.limit(1).count():
        twice = side(again)
        kept = kept.join(twice, ["doc_id", "_hash"], "left_anti").unionByName(
            kept.join(twice, ["doc_id", "_hash"], "left_semi").dropDuplicates(["doc_id", "_hash"]))
    return kept.select("row.*")
