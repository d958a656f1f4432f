"""Secrets in texts: assigned passwords and tokens, access keys, hex keys, and strings that look random.

Fixed patterns give spans that always count.  Beyond them, every string of
characters that keys are made of is read through a sliding window.  The window's
Shannon entropy is kept up by counts: one character enters, one leaves.  What
counts as random depends on what the window holds: hex digits can reach less
than letters, and letters less than a mix with digits.  Strings of a known harmless
shape are let off: numbers, words and short numbers in a row, UUIDs, and digests
that say so.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadsift.llm.common import schema_with
from quadsift.llm.texts import slices, text_bytes, word_bounds

KINDS = ("assign", "access", "hex", "entropy")
# Patterns, the group whose length counts, and its least length.  A match that is too short is dropped for good.
_FIXED = (
    (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# Quick tests: a text without such a part holds no match of the pattern.
_HINTS = (r"""(?i)(word|wd|secret|token|key)["']? *[:=]""", "AKIA[A-Z0-9]{14}", "[0-9a-f]{16}")

WINDOW = 20
# Least entropy of a window in bits: of hex digits only, of letters only, of any mix that holds a digit and a letter.
LEAST = {"hex": 3.0, "letters": 4.05, "mixed": 3.7}
# Shapes of strings that are no secrets, however random they look.
ALLOWED = (
    r"[0-9+/_=-]+",
    r"(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[+/_=-]+(?:[A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4}))+[+/_=-]*",
    r"(?:(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[0-9]{1,4}+)[+/_=-]*+)++",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(?:1|224|256|384|512)[-_=].*",
)
# Windows that are followed together; a longer string is cut into overlapping pieces for it.
_TOGETHER = 64
_SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(256, -1, np.int16)
_CODE[list(_SIGNS)] = np.arange(len(_SIGNS))
_DIGIT, _LETTER, _HEX = (np.isin(np.arange(256), list(own)) for own in (b"0123456789", _SIGNS[:52], b"0123456789abcdefABCDEF"))
_SPAN = "struct<start:int,stop:int,kind:string>"


def _random(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each string ``data[first:end]`` of at least a window's length has a window that looks random."""
    windows = end - first - WINDOW + 1
    pieces = -(-windows // _TOGETHER)
    owner = np.repeat(np.arange(len(first)), pieces)
    inside = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _TOGETHER
    begin, left = first[owner] + inside, np.minimum(windows[owner] - inside, _TOGETHER)
    row, code = np.arange(len(owner)), _CODE[data]
    counts = np.zeros((len(owner), len(_SIGNS)), np.int16)
    bits = np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1))
    holds = np.stack([np.append(0, np.cumsum(own[data])) for own in (_DIGIT, _LETTER, _HEX)])
    total, found = np.zeros(len(owner)), np.zeros(len(first), bool)
    for step in range(WINDOW - 1 + _TOGETHER):
        live = step - WINDOW + 1 < left  # pieces that still have a window ending here
        row, begin, left, total, owner = (x[live] for x in (row, begin, left, total, owner)) if not live.all() else (row, begin, left, total, owner)
        if not len(row):
            break
        enters = code[begin + step]
        count = counts[row, enters]
        total += bits[count + 1] - bits[count]
        counts[row, enters] = count + 1
        at = begin + step - WINDOW + 1
        if step < WINDOW - 1:
            continue
        digits, letters, hexes = holds[:, at + WINDOW] - holds[:, at]
        least = np.select([hexes == WINDOW, letters == WINDOW], [LEAST["hex"], LEAST["letters"]], LEAST["mixed"])
        found[owner[(np.log2(WINDOW) - total / WINDOW >= least) & (letters > 0)]] = True
        leaves = code[at]
        count = counts[row, leaves]
        total += bits[count - 1] - bits[count]
        counts[row, leaves] = count - 1
    return found


def _random_strings(texts: pa.Array, allowed: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """Text, start and stop in characters of all strings that look random and have no allowed shape."""
    data, starts = text_bytes(texts)
    first, end, _ = word_bounds(data, starts, _CODE >= 0)
    long = end - first >= WINDOW
    first, end = first[long], end[long]
    if not len(first):
        return
    found = _random(data, first, end)
    first, end = first[found], end[found]
    text = np.searchsorted(starts, first, side="right") - 1
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    for t, a, b in zip(text.tolist(), first.tolist(), end.tolist()):
        if not allowed.fullmatch(data[a:b].tobytes().decode()):
            begin = int(characters[a] - characters[starts[t]])
            yield t, begin, begin + b - a


def _spans(texts: pa.Array, allowed: re.Pattern) -> list[list[dict]]:
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, ((pattern, group, least), hint) in enumerate(zip(_FIXED, _HINTS)):
        for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, hint), False).to_numpy(zero_copy_only=False)).tolist():
            found[i] += [(m.start(), kind, m.end()) for m in pattern.finditer(texts[i].as_py()) if m.end(group) - m.start(group) >= least]
    fixed = {i: np.array(sorted(own)) for i, own in enumerate(found) if own}
    for i, start, stop in _random_strings(texts, allowed):
        own = fixed.get(i)
        if own is None or not ((own[:, 0] < stop) & (own[:, 2] > start)).any():
            found[i].append((start, 3, stop))
    return [[{"start": a, "stop": b, "kind": KINDS[k]} for a, k, b in sorted(own)] for own in found]


def with_secrets(docs: DataFrame, column: str = "text", output: str = "secrets", allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """``docs`` with the secrets of the whole ``column``: ``start``, ``stop`` (exclusive, in characters) and ``kind``.

    They are in order of start and then kind.  Spans of the fixed patterns always
    count and may overlap; a string that looks random is added where it meets none of them
    and matches none of the ``allowed`` regular expressions as a whole.
    Null and empty texts have an empty array.  A column already named
    ``output`` is replaced, all others are kept, and repeated rows are searched each by itself.
    """
    rest = docs.drop(output)
    harmless = "|".join(f"(?:{x})" for x in allowed) or "(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile(harmless)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_spans(batch[column], known), kind)], [*batch.schema.names, output])

    return rest.mapInArrow(run, schema_with(rest, f"`{output}` array<{_SPAN}>"))


def as_text(spans: str, kinds: Iterable[str] = KINDS) -> Column:
    """The spans of some kinds as ``kind:start:stop``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in kinds)
    return F.expr(f"array_join(transform(filter({spans}, c -> c.kind IN ({names})), c -> concat_ws(':', c.kind, c.start, c.stop)), ',')")
