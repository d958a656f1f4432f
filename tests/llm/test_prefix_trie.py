"""The trie of conversation prefixes against one built turn by turn."""

from collections import defaultdict
from hashlib import sha256
import random

import pytest

from quadsift.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def made_turns() -> list[tuple]:
    """Made-up chats that share beginnings: a hot first turn, copies, nulls, repeated rows and one long chat."""
    rng = random.Random(4)
    rows = []
    for c in range(90):
        shared = rng.randrange(6)
        for t in range(rng.randrange(1, 7)):
            text = f"héllo {t}" if t < shared else f"word {t} {rng.randrange(3)}"
            rows.append((c * 40_000, t, ("user", "assistant")[t % 2], text))
    rows += [(7, t, "user", "again") for t in range(41)] + [(8, t, "user", "again") for t in range(37)]
    rows += [(9, None, None, None), (9, 0, "user", ""), (9, 0, "user", "b"), (9, 0, "user", "b"), (None, 0, "user", "x")]
    return rows


def direct_trie(rows: list[tuple], ids: list[int]) -> set[tuple]:
    turns = defaultdict(list, {c: [] for c in ids})
    for c, t, role, text in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: tuple(x[2:] for x in sorted(own)) for c, own in turns.items()}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    total = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        total[node] = (sum(total[x][0] for x in children[node]) or 1, own + sum(total[x][1] for x in children[node]))
    return {(own[0], len(n), members[n[:-1]][0] if n else None, len(own), len(children[n]), *total[n],
             sha256(",".join(str(c) for c in own if paths[c] == n).encode()).hexdigest()) for n, own in members.items()}


@pytest.mark.parametrize("band", [1, 4, 32])
def test_trie(spark, band):
    rows = made_turns()
    ids = spark.createDataFrame([(7,), (5,), (5,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS up").repartition(5), ids, band).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == direct_trie(rows, [5])


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    (root,) = prefix_trie(nothing, spark.createDataFrame([(3,), (4,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())
