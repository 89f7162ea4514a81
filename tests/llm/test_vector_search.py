"""Graph search against all cosines."""

from __future__ import annotations

import numpy as np

from tillsight.llm.vector_search import LINKS, RELAXED, Graph, _direction, build_index, nearest

SCHEMA = "vec_id long, embedding array<float>, shard int, size int"


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector that many rows share
    table = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest(build_index(table, copies=6, shard_rows=1000), table.where("vec_id % 50 = 0"), k=5, block_rows=20).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosines = np.round(unit @ unit[q], 9)
        cosines[q] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5].tolist()
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(score - cosines[v]) < 1e-8 for _, v, score in mine)
        hits += len({v for _, v, _ in mine} & set(best))
    assert hits / 300 >= 0.95


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, 1), (1, [2.0, 0.0], 1, 1), (2, None, 1, 1), (3, [0.0, 0.0], 1, 1), (4, [float("nan"), 1.0], 1, 1), (5, [None, 1.0], 1, 1)]
    rows += [(6, [0.0, 1.0], None, None), (7, [1.0, 2.0, 3.0], 1, 1), (None, [1.0, 0.0], 1, 1), (0, [1.0, 0.0], 1, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest(build_index(table, copies=6), table, k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [(0, 1, 1, 1.0), (0, 2, 6, 0.0), (1, 1, 0, 1.0), (1, 2, 6, 0.0), (6, 1, 0, 0.0), (6, 2, 1, 0.0)]
    assert nearest(build_index(table.limit(0), copies=6), table.limit(0)).count() == 0


def test_one_direction_and_close_directions(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    lengths = [(i, (centre * rng.uniform(0.1, 9)).tolist(), 0, 0) for i in range(200)]
    table = spark.createDataFrame(lengths, "vec_id long, embedding array<double>, shard int, size int")
    got = nearest(build_index(table, copies=6), table.where("vec_id % 50 = 0"), k=5).collect()
    for q in range(0, 200, 50):
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [i for i in range(6) if i != q][:5]

    near = centre + rng.normal(size=(200, 16)) * 1e-4
    table = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(near)], "vec_id long, embedding array<double>, shard int, size int")
    got = nearest(build_index(table, copies=6), table.where("vec_id % 20 = 0"), k=5).collect()
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-(unit @ unit[r.query_id]) + 9 * (np.arange(200) == r.query_id))[:5] for r in got)
    assert hits / 50 >= 0.9


def test_direction_finds_the_largest_number_once(spark):
    rows = [([3.0, -6.0],), ([-1e300, 5e299],), ([1e-300, 0.0],), ([-0.5],)]
    found = spark.createDataFrame(rows, "v array<double>").select(_direction("v").alias("d"))
    assert [r.d for r in found.collect()] == [[0.5, -1.0], [-1.0, 0.5], [1.0, 0.0], [-1.0]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_max") == 1 and "/ array_max" not in plan


def _clustered(rows: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(8, 16))[rng.integers(0, 8, rows)] + rng.normal(size=(rows, 16)) * 0.3
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_search_compares_a_query_with_a_vector_once(monkeypatch):
    vectors = _clustered(600)
    graph, compared, einsum = Graph(vectors).build(), [], np.einsum

    def counted(*args):
        compared.append(einsum(*args).size)
        return einsum(*args)

    monkeypatch.setattr(np, "einsum", counted)
    rows, near = graph.search(vectors[:50], 256)
    assert 0 < sum(compared) <= 50 * 600
    assert (rows[:, 0] == np.arange(50)).all() and (np.diff(near, axis=1) <= 0).all()


def test_links_are_the_nearest_not_hidden_by_nearer_links():
    vectors = _clustered(300)
    graph, cosines = Graph(vectors), vectors @ vectors.T
    candidates = np.random.default_rng(6).permuted(np.tile(np.arange(-1, 299), (20, 1)), axis=1)[:, :200]
    got = graph._pruned(np.arange(20), candidates, np.take_along_axis(cosines[:20], candidates, 1))
    for row in range(20):
        kept = []
        for c in sorted(set(candidates[row].tolist()) - {-1, row}, key=lambda c: -cosines[row, c]):
            if len(kept) < LINKS and all(RELAXED**2 * (1 - cosines[k, c]) > 1 - cosines[row, c] for k in kept):
                kept.append(c)
        assert got[row].tolist() == kept + [-1] * (LINKS - len(kept))
