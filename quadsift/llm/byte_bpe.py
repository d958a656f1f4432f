"""Byte-level BPE: exact token ids of whole texts, by guessing and checking.

A text is split into words by the usual pattern (a letter, digit or symbol run
with one space before it, contractions, white space).  For every distinct word
the longest vocabulary entries are taken greedily from left to right.  That
guess is what the merge rules give exactly if every adjacent pair of tokens
is stable: no merge between the two could have happened before the merges that
built them.  Distinct pairs are tested all at once; only words that hold an
unstable pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa

from quadsift.llm.texts import text_bytes

_NEVER = np.iinfo(np.int64).max
_LETTER, _NUMBER, _SPACE, _SYMBOL, _SPECIAL = range(5)
# Characters with the Unicode property White_Space.
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _character_kinds() -> np.ndarray:
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], _SYMBOL) for c in range(0x110000)], np.uint8)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def token_bytes(vocabulary: str) -> pa.Array:
    """The bytes of every token by its id; on end, those of a text's tokens are the text."""
    spec, letters = json.loads(vocabulary), _byte_letters()
    found = {i: bytes(letters[c] for c in text) for text, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return pa.array([found.get(i, b"") for i in range(1 + max(found))], pa.large_binary())


class ByteBpe:
    """Encoder of one vocabulary; built once in each Python worker."""

    _built: dict[int, ByteBpe] = {}

    @classmethod
    def of(cls, vocabulary: str) -> ByteBpe:
        key = hash(vocabulary)
        if key not in cls._built:
            cls._built[key] = cls(vocabulary)
        return cls._built[key]

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.special = [(t["content"].encode(), t["id"]) for t in spec["added_tokens"]]
        self.tokens = token_bytes(vocabulary)
        tokens = self.tokens.to_pylist()
        size = len(tokens)
        self.kinds = _character_kinds()
        self.byte_ids = np.zeros(256, np.int64)
        for text, i in ids.items():
            if len(text) == 1:
                self.byte_ids[letters[text]] = i

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        rank = np.arange(len(pairs), dtype=np.int64)
        order = np.argsort(left << 32 | right)
        self._keys, self._ranks, self._made = (left << 32 | right)[order], rank[order], made
        self._edges(left, right, made, rank, size)
        unusable = self._unreachable() | {i for _, i in self.special}
        self._tree({t: i for i, t in enumerate(tokens) if t and i not in unusable})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or ``_NEVER``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NEVER)

    def _edges(self, left, right, made, rank, size) -> None:
        """For each token, the tokens that stood at its right and left edge while it was built, and until which merge."""
        self._halves = np.full((size, 2), -1, np.int64)
        self._halves[made] = np.stack([left, right], 1)
        self._born = np.full(size, -1, np.int64)
        self._born[made] = rank
        self._edge = []
        for side in (1, 0):
            token, until, levels = np.arange(size), np.full(size, _NEVER), []
            while (token >= 0).any():
                levels.append((token, until))
                until = np.where(token >= 0, self._born[token], 0)
                token = np.where(token >= 0, self._halves[token, side], -1)
            self._edge.append(levels)

    def _unstable(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether a merge across the border of ``a`` and ``b`` comes first (``before``: and before that merge)."""
        found = np.zeros(len(a), bool)
        limit = np.full(len(a), _NEVER) if before is None else before
        for i, (right_edge, right_until) in enumerate(self._edge[0]):
            rows = np.flatnonzero(right_edge[a] >= 0)
            if not len(rows):
                break
            for left_edge, left_until in self._edge[1]:
                rows = rows[(left_edge[b[rows]] >= 0)]
                if not len(rows):
                    break
                x, y = a[rows], b[rows]
                r = self._rank(right_edge[x], left_edge[y])
                # Equal merges are made from the left, so the right token's own merge must come strictly earlier.
                found[rows] |= (r < right_until[x]) & (r <= left_until[y]) & (r < limit[rows])
        return found

    def _unreachable(self) -> set[int]:
        """Vocabulary entries that the merge rules never give for their own text."""
        whole = np.flatnonzero(self._born >= 0)
        halves = self._halves[whole]
        bad = set(whole[self._unstable(halves[:, 0], halves[:, 1], self._born[whole])].tolist())
        for t in whole[np.argsort(self._born[whole])].tolist():
            if self._halves[t, 0] in bad or self._halves[t, 1] in bad:
                bad.add(t)
        return bad

    def _tree(self, tokens: dict[bytes, int]) -> None:
        """Prefix tree of the tokens.  Nodes are numbered by length, so a node's children follow each other.

        Of each node: which bytes lead on (as bits), how many of them come
        before each 64, its first child, and the token that ends there or -1.
        """
        nodes = sorted({t[:k] for t in tokens for k in range(len(t) + 1)}, key=lambda p: (len(p), p))
        number = {p: i for i, p in enumerate(nodes)}
        parent = np.array([number[p[:-1]] for p in nodes[1:]])
        byte = np.array([p[-1] for p in nodes[1:]], np.uint64)
        self._leads = np.zeros((len(nodes), 4), np.uint64)
        np.bitwise_or.at(self._leads, (parent, (byte >> np.uint64(6)).astype(int)), np.uint64(1) << (byte & np.uint64(63)))
        counts = np.bitwise_count(self._leads).astype(np.int32)
        self._child = (1 + np.searchsorted(parent, np.arange(len(nodes)))[:, None] + np.cumsum(counts, 1) - counts).astype(np.int32)
        self.token_at = np.array([tokens.get(p, -1) for p in nodes], np.int64)

    def follow(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node that ``byte`` leads to from each prefix-tree node, or -1."""
        block, bit = byte >> 6, np.uint64(1) << (byte & 63).astype(np.uint64)
        leads = self._leads[node, block]
        return np.where(leads & bit, self._child[node, block] + np.bitwise_count(leads & (bit - np.uint64(1))), -1)

    def _longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest tokens of the words ``data[starts[i]:starts[i + 1]]``: ids and their words, in order."""
        word = np.flatnonzero(starts[1:] > starts[:-1])
        start, end = starts[word].copy(), starts[word + 1]
        pos, node = start.copy(), np.zeros(len(word), np.int32)
        token, after = np.zeros(len(word), np.int64), start.copy()
        words, places, found = [], [], []
        padded = np.append(data, np.uint8(0))
        while len(word):
            step = np.where(pos < end, self.follow(node, padded[pos]), -1)
            on = step >= 0
            node = np.where(on, step, 0)
            pos = np.where(on, pos + 1, pos)
            ended = self.token_at[node]
            fits = on & (ended >= 0)
            token = np.where(fits, ended, token)
            after = np.where(fits, pos, after)
            if not on.all():
                off = np.flatnonzero(~on)
                words.append(word[off])
                places.append(pos[off] * 0 + start[off])
                found.append(token[off])
                pos[off] = start[off] = after[off]
                done = ~on & (after >= end)
                if done.any():
                    word, start, end, pos, node, token, after = (
                        x[~done] for x in (word, start, end, pos, node, token, after))
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(np.concatenate(places), kind="stable")
        return np.concatenate(found)[order], np.concatenate(words)[order]

    def _merge(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules step by step: in each word, all places of its first merge at once."""
        done = []
        rank = np.full(len(ids), _NEVER)  # of each token with the next one
        stale = np.arange(len(ids))
        while len(ids):
            stale = stale[stale < len(ids) - 1]
            rank[stale] = self._rank(ids[stale], ids[stale + 1])
            ends = np.append(word[1:] != word[:-1], True)
            rank[ends] = _NEVER
            first = np.flatnonzero(np.append(True, ends[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = best == _NEVER
            done.append((ids[over], word[over]))
            at = np.flatnonzero((rank == best) & ~over)
            # In a row of overlapping places, such as a a a a, every other one merges.
            fresh = np.append(True, np.diff(at) != 1)
            at = at[(at - at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]) % 2 == 0]
            ids[at] = self._made[best[at]]
            keep = ~over
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            stale = np.append(at, at[at > 0] - 1)
        ids, word = (np.concatenate(x) for x in zip(*done)) if done else (ids, word)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def encode_words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words on end, and where each word's begin."""
        ids, word = self._longest(data, starts)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        unstable = self._unstable(pairs >> 32, pairs & 0xFFFFFFFF)
        failing = np.zeros(len(starts) - 1, bool)
        failing[word[inner[unstable[which]]]] = True
        if failing.any():
            sizes = np.where(failing, np.diff(starts), 0)
            their = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.repeat(starts[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(their))
            merged, merged_word = self._merge(self.byte_ids[data[inside]], their)
            good = ~failing[word]
            ids, word = np.append(ids[good], merged), np.append(word[good], merged_word)
            order = np.argsort(word, kind="stable")
            ids, word = ids[order], word[order]
        return ids, np.searchsorted(word, np.arange(len(starts)))

    def split(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """Byte positions where words begin, and the special tokens met: (first byte, end, id)."""
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)
        apart = np.zeros(len(codes) + 1, bool)  # a text, or what follows a special token, begins here
        apart[np.searchsorted(byte_at, texts)] = True
        met = []
        for content, i in self.special:
            at = raw.find(content)
            while at >= 0:
                end = at + len(content)
                if np.searchsorted(texts, at, side="right") == np.searchsorted(texts, end - 1, side="right"):
                    met.append((at, end, i))
                    a, b = np.searchsorted(byte_at, [at, end])
                    kinds[a:b] = _SPECIAL
                    apart[[a, b]] = True
                at = raw.find(content, end)
        apart = apart[:-1]
        begins = apart.copy()
        begins[1:] |= kinds[1:] != kinds[:-1]
        # White space before a word: its last character stands apart, or belongs to the word if it is a space.
        after_space = 1 + np.flatnonzero(begins[1:] & ~apart[1:] & (kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE))
        begins[after_space - 1] = True
        begins[after_space[codes[after_space - 1] == 32]] = False
        # Contractions: 's 't 'm 'd 're 've 'll at the beginning of a word.
        quote = np.flatnonzero(begins & (codes == 39) & (kinds == _SYMBOL))
        padded, closed = np.append(codes, [0, 0]), np.append(apart, [True, True])
        one, two = padded[quote + 1], padded[np.minimum(quote + 2, len(codes))]
        short = ~closed[quote + 1] & np.isin(one, [ord(c) for c in "stmd"])
        long = ~closed[quote + 1] & ~closed[np.minimum(quote + 2, len(codes))] & np.isin(
            one * 256 + np.minimum(two, 255), [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        for hit, length in ((short, 2), (long, 3)):
            begins[quote[hit] + 1] = False
            ends = quote[hit] + length
            begins[ends[ends < len(codes)]] = True
        return byte_at[begins], met

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts on end, and where each text's begin."""
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int64), starts
        first, met = self.split(data, starts)
        offsets = np.append(first, len(data))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary
        ids, begin = self.encode_words(np.frombuffer(distinct.buffers()[2], np.uint8),
                                       np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1])
        if met:  # a special token is a word of its own, with an id that no merge gives
            which = which.astype(np.int64)
            for at, _, i in met:
                which[np.searchsorted(first, at)] = len(begin) - 1
                ids, begin = np.append(ids, i), np.append(begin, len(ids) + 1)
        sizes = np.diff(begin)[which]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(begin[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        return flat, np.append(0, ends)[np.searchsorted(first, starts)]
