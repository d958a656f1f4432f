"""Packing token sequences into training windows of equal length.

A document longer than a window fills whole windows first.  What is left is
packed group by group with multiway differencing (Karmarkar and Karp): every
piece begins as a partition with one filled window; the two partitions
with the largest imbalance are merged so that the fullest window of one meets
the emptiest of the other, until one partition is left.  Its windows are nearly
equal.  If the fullest is over capacity, the group is dealt out again over one
window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quadsift.llm.byte_bpe import ByteBpe
from quadsift.llm.texts import slices

WINDOW = 2048
# What follows the whole windows of a document is cut into pieces of this length at most.
# Smaller pieces balance better, larger ones keep documents together.
PIECE = 512
# Pieces balanced against each other; bounds memory and the work of one group.
GROUP = 1024

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing over ``windows`` windows."""
    n = len(sizes)
    if windows == 1:
        return np.zeros(n, np.int64)
    follows = np.full(n, -1, np.int64)  # pieces that share a window are chained
    heap = []
    for i, size in enumerate(sizes.tolist()):
        heap.append((-size, i, np.array([size]), np.array([i]), np.array([i])))
    heapq.heapify(heap)
    # A partition lists its filled windows by falling load; the others are empty.
    for count in range(n, 2 * n - 1):
        _, _, a, a_first, a_last = heapq.heappop(heap)
        _, _, b, b_first, b_last = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        if shared:  # the emptiest windows of one take the fullest of the other
            ours, theirs = slice(len(a) - shared, len(a)), slice(len(b) - 1, len(b) - shared - 1 if len(b) > shared else None, -1)
            a = np.append(a[:len(a) - shared], a[ours] + b[theirs])
            follows[a_last[ours]] = b_first[theirs]
            a_last = np.append(a_last[:len(a_last) - shared], b_last[theirs])
            b, b_first, b_last = b[:len(b) - shared], b_first[:len(b) - shared], b_last[:len(b) - shared]
        load = np.append(a, b)
        order = np.argsort(-load, kind="stable")
        load = load[order]
        spread = int(load[0] - (load[-1] if len(load) == windows else 0))
        heapq.heappush(heap, (-spread, count, load, np.append(a_first, b_first)[order], np.append(a_last, b_last)[order]))
    window = np.zeros(n, np.int64)
    at, which = heap[0][3], np.arange(len(heap[0][3]))
    while len(at):
        window[at] = which
        at = follows[at]
        at, which = at[at >= 0], which[at >= 0]
    return window


def _dealt(pieces: list[tuple], window: int, sequence: int) -> tuple[list[tuple], int]:
    """The pieces with their sequence and offset, over as few nearly equal windows as hold them; the next free sequence."""
    sizes = np.array([p[2] for p in pieces])
    windows = -(-int(sizes.sum()) // window)
    while np.bincount(where := balanced(sizes, windows), sizes).max() > window:
        windows += 1
    used, out = [0] * windows, []
    for piece, w in zip(pieces, where.tolist()):
        out.append((*piece, sequence + w, used[w]))
        used[w] += piece[2]
    return out, sequence + windows


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = WINDOW, piece: int = PIECE,
         group: int = GROUP) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``: one row per piece.

    Each document's token ids and then ``end_id`` are cut into pieces, and the
    pieces fill sequences of at most ``window`` ids; ``ids`` holds the piece as
    little-endian unsigned 32-bit numbers.  Every id lies in exactly one piece.
    A null or empty text is its end id alone; repeated rows are packed as often
    as they occur; columns other than ``doc_id`` and ``text`` are ignored; an
    empty table gives no rows.  Groups are made of neighbouring rows of
    one partition, so nothing is shuffled and a task holds one group at a time.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(vocabulary)
        sequence, waiting = TaskContext.get().partitionId() << 33, []
        for batch in slices(batches):
            ids, begin = bpe.encode(batch["text"])
            out = []
            for i, doc in enumerate(batch["doc_id"].to_pylist()):
                own = np.append(ids[begin[i]:begin[i + 1]], end_id).astype("<u4")
                whole = len(own) - len(own) % window
                for at in range(0, whole, window):
                    out.append((doc, at, window, own[at:at + window].tobytes(), len(own), sequence, 0))
                    sequence += 1
                for at in range(whole, len(own), piece):
                    part = own[at:at + piece]
                    waiting.append((doc, at, len(part), part.tobytes(), len(own)))
            while len(waiting) >= group:
                done, sequence = _dealt(waiting[:group], window, sequence)
                out += done
                waiting = waiting[group:]
            if out:
                yield _rows(out, batch.schema.field("doc_id").type)
        if waiting:
            yield _rows(_dealt(waiting, window, sequence)[0], batch.schema.field("doc_id").type)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {PIECES}")


def _rows(pieces: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kinds = (key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)
