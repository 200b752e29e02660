"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np

from paceline.llm.neighbours import integer_products, nearest_neighbours, tile_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string"


def brute(queries, rows, k):
    good = {}
    for i, v, _ in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: (r[0], [x if x is not None else 0 for x in r[1]])):
        if all(x is not None and np.isfinite(x) for x in v) and any(v):
            good.setdefault(i, np.array(v, np.float32).astype(float))
    out = []
    for q in sorted({r[0] for r in queries} & set(good)):
        near = sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, rank, i, d) for rank, (d, i) in enumerate(near[:k], 1)]
    return out


def check(spark, rows, k, width=None):
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    frame = lambda x: spark.createDataFrame(x, SCHEMA)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(frame(queries), frame(rows), k).collect())
    expected = brute(queries, rows, k)
    assert [x[:3] for x in got] == [x[:3] for x in expected]
    assert np.allclose([x[3] for x in got], [x[3] for x in expected], rtol=1e-12, atol=0)


def test_ties_copies_and_odd_vectors(spark, monkeypatch):
    for name, size in {"QUERY_BLOCK": 32, "CANDIDATE_BLOCK": 200, "QUERIES_AT_ONCE": 10, "CANDIDATES_AT_ONCE": 30}.items():
        monkeypatch.setattr(f"paceline.llm.neighbours.{name}", size)
    rng = np.random.default_rng(2)
    vector = lambda: [float(x) for x in rng.normal(size=8).astype(np.float32)]
    rows = [(i, vector(), "x") for i in range(400)]
    rows += [(400 + i, rows[0][1], "x") for i in range(150)]  # a vector with many copies
    rows += [(600 + i, [float(x) for x in rng.integers(-1, 2, 8)], "x") for i in range(100)]  # many equal distances
    rows += [(700, None, ""), (710, [], ""), (720, [0.0] * 8, ""), (730, [float("nan")] * 8, ""), (740, [float("inf")] + [1.0] * 7, ""), (750, [None] + [1.0] * 7, "")]
    rows += [(None, vector(), ""), rows[10], rows[10], (20, vector(), ""), (760, [1.0, 2.0], ""), (761, [1.0, 3.0], ""), (770, [1e-20] * 8, ""), (780, [1e18] * 8, "")]
    check(spark, rows, 10)


def test_few_candidates(spark):
    check(spark, [(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], 10)
    check(spark, [(0, [1.0, 0.0], "")], 10)
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0


def test_integer_products_are_exact_in_many_dimensions():
    a = np.full((2, 5000), 127, np.int8)
    assert (integer_products(a, -a) == -5000 * 127 * 127).all()


def test_a_tile_of_many_rectangles_equals_all_distances():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 12))
    vectors[1000:2000] = vectors[0]  # many copies, so many ties
    ids = rng.permutation(5000)
    found = [np.concatenate(x) for x in zip(*tile_neighbours(ids[:700], vectors[:700], ids, vectors, 7))]
    for i in range(0, 700, 23):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        near = [j for j in np.lexsort([ids, distance]) if j != i][:7]
        assert found[1][found[0] == ids[i]].tolist() == ids[near].tolist()
