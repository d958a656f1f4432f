"""Texts of an Arrow batch as flat numpy arrays, so whole batches are split and hashed at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; a longer text is a slice of its own, never cut.
SLICE_BYTES = 2_000_000

# By byte: what words are made of.  SOLID: all but space and tab to carriage return.  ALPHANUMERIC: letters,
# digits and every character beyond ASCII.
SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HASH = np.random.default_rng(42).integers(1, 1 << 63, (2, 256), np.uint64) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each begins (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def word_bounds(data: np.ndarray, starts: np.ndarray, kept: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word (a run of ``kept`` bytes), and the number of words before each text."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = kept[data]
    begins = solid[1:] & ~solid[:-1]
    ends = ~solid[1:] & solid[:-1]
    inner = starts[1:-1]
    cut = inner[solid[inner] & solid[inner + 1]]  # a word that runs on from one text into the next is two words
    begins[cut] = ends[cut] = True
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends), np.searchsorted(first, starts)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; all other bytes as they are."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[first:end]``, for buckets."""
    size = end - first
    before = np.cumsum(size) - size
    inside = np.arange(int(size.sum()))
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum(_HASH[0][data[inside + np.repeat(first - before, size)]]
              * _HASH[1][(inside - np.repeat(before, size)) & 255], out=sums[1:])
    found = sums[before + size] - sums[before]
    return (found ^ found >> np.uint64(31)) * _HASH[0][0]
