"""Vector search and near-duplicate vectors against brute force."""

from collections import Counter

import numpy as np

from quadsift.llm import kd_search, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def vector_rows(groups=12, seed=2):
    """Random vectors, groups of near-copies, equal vectors, ties, a repeated row, and vectors that take no part."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(300, 16))
    near = np.concatenate([x[i] + rng.normal(size=(3 * i, 16)) * 0.05 for i in range(1, groups)])
    rows = [(i, [float(c) for c in np.float32(v)], i % 3) for i, v in enumerate(x)]
    owner = np.repeat(np.arange(1, groups), 3 * np.arange(1, groups))
    rows += [(1000 + i, [float(c) for c in np.float32(v)], int(owner[i]) % 3) for i, v in enumerate(near)]
    rows += [(2000 + i, rows[7][1], 7 % 3) for i in range(40)] + [rows[20], rows[20]]
    return rows + [(3000, None, 1), (3020, [0.0] * 16, 1), (3040, [float("nan")] * 16, 1), (3060, [None] * 16, 1), (3080, rows[3][1], None),
                   (3100, [float("inf")] * 16, 0), (3120, [1.0, 2.0], 0), (3140, [], 0)]


def fine(v):
    return bool(v) and all(c is not None and np.isfinite(c) for c in v)


def test_exact_top_products(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(kd_search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(kd_search, "BLOCKS_TOGETHER", 2)
    rows = [r for r in vector_rows() if fine(r[1]) and len(r[1]) == 16]
    x, ids = np.floor(64 * np.array([r[1] for r in rows])).astype(int), np.array([r[0] for r in rows])
    want = Counter()
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:20]
        want.update((int(ids[i]), k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(best))
    table = spark.createDataFrame(vector_rows(), SCHEMA)
    assert want == Counter(map(tuple, kd_search.top_products(table, table["vec_id"] % 20 == 0).collect()))
    assert kd_search.top_products(table.where("vec_id < 0"), table["vec_id"] % 20 == 0).count() == 0


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK", 16)
    rows = vector_rows()
    good = [i for i, (_, v, label) in enumerate(rows) if fine(v) and any(v) and len(v) == 16 and label is not None]
    x = np.array([rows[i][1] for i in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in good])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    smallest = np.array([rows[i][0] for i in good])
    for _ in good:
        new = np.minimum(smallest, np.where(linked, smallest, 10 ** 9).min(1))
        if (new == smallest).all():
            break
        smallest = new
    want = Counter((rows[i][0], int(linked[k].sum()), int(smallest[k]), rows[i][0] == smallest[k]) for k, i in enumerate(good))
    want.update((r[0], 0, r[0], True) for i, r in enumerate(rows) if i not in set(good))
    assert want == Counter(map(tuple, neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_groups_joined_by_weaker_links(spark):
    """Two groups of near-copies fill each other's lists; the links between the groups are weaker than those within."""
    rng = np.random.default_rng(5)
    centre = np.zeros((2, 32))
    centre[0, 0], centre[1, :2] = 1, (0.95, np.sqrt(1 - 0.95 ** 2))
    x = np.repeat(centre, 50, axis=0) + rng.normal(size=(100, 32)) * 0.001
    rows = [(i, [float(c) for c in np.float32(v)], 1) for i, v in enumerate(x)]
    found = neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(i, 99, 0, i == 0) for i in range(100)}


def test_pairs_beside_a_large_group(spark, monkeypatch):
    """Pairs that few random orders bring together are found, however many links a group beside them has."""
    monkeypatch.setattr(neighbours, "_WINDOW", 8)
    monkeypatch.setattr(neighbours, "SEARCHED", 50)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(2000, 32))
    x[:700] = x[0] + rng.normal(size=(700, 32)) * 0.01
    other = rng.normal(size=(60, 32))
    unit = x[700:760] / np.linalg.norm(x[700:760], axis=1, keepdims=True)
    other -= (other * unit).sum(1, keepdims=True) * unit
    x[760:820] = unit + other / np.linalg.norm(other, axis=1, keepdims=True) * np.tan(np.arccos(0.935))
    rows = [(i, [float(c) for c in np.float32(v)], 1) for i, v in enumerate(x)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] == (699, 0) for i in range(700))
    assert [i for i in range(60) if found[700 + i] != (1, 700 + i) or found[760 + i] != (1, 700 + i)] == []


def test_vectors_of_several_lengths(spark):
    rows = [(i, [float(i == j) for j in range(5)], 1) for i in range(5)]
    rows += [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [1.0, 2.1], 1), (13, [1.0, 2.0], 2), (14, [1.0, 2.0, 0.0], 1)]
    found = {tuple(r) for r in neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(i, 0, i, True) for i in (0, 1, 2, 3, 4, 13, 14)} | {(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)}


def test_no_vectors(spark):
    assert neighbours.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert neighbours.near_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect()[0]["kept"]
