"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<double>, label int, size int, block string, high int"


def _all_pairs(rows: dict[int, tuple[list[float], int]], anchors: list[int]) -> list[tuple]:
    ids = np.array(sorted(rows))
    v = np.floor(256 * np.array([rows[i][0] for i in ids])).astype(np.int64)
    labels = np.array([rows[i][1] for i in ids])
    out = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = v @ v[at]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            top = [i for i in order if labels[i] != labels[at] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out += [(a, int(ids[p]), rank, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(top, 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(h, "BLOCK_ROWS", 200)
    monkeypatch.setattr(h, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 1500)] * rng.choice([0.5, 1, 3], (1500, 1)) + rng.normal(size=(1500, 8)) * 0.2
    vectors[200:500] = vectors[200]  # one vector that many rows share
    vectors[7] = 0
    rows = {i: (v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)}
    table = spark.createDataFrame([(i, v, y, 0, "x", 0) for i, (v, y) in rows.items()], SCHEMA).repartition(5)
    got = h.hard_negatives(table, F.col("id") % 25 == 0)
    assert sorted(map(tuple, got.collect())) == _all_pairs(rows, list(range(0, 1500, 25)))


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (3, None, 1), (4, [], 1), (5, [None, 1.0], 1)]
    rows += [(6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (9, [1.0, 0.0, 0.0], 2), (10, [-1.0, 0.0], 3)]
    table = spark.createDataFrame([(*r, 1, "x", 1) for r in rows], SCHEMA)
    got = h.hard_negatives(table, F.col("id").isin(0, 10))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert h.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0
