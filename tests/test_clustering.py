"""Clustering on the sample customers against brute-force NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tillsight.operators import dense_cells

COLS = ["z_recency", "z_frequency", "z_monetary"]


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = np.zeros(len(x))
    uniq = np.unique(labels)
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in uniq if c != labels[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out.mean()


def _naive_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    cent = [x[i].copy() for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                na, nb = len(clusters[i]), len(clusters[j])
                cost = na * nb / (na + nb) * ((cent[i] - cent[j]) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        na, nb = len(clusters[i]), len(clusters[j])
        cent[i] = (cent[i] * na + cent[j] * nb) / (na + nb)
        clusters[i] += clusters[j]
        del clusters[j], cent[j]
    return clusters


def _naive_dbscan(x, ids, eps, min_samples):
    near = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2) <= eps * eps
    core = near.sum(axis=1) >= min_samples
    comp = -np.ones(len(x), int)
    c = 0
    for i in np.argsort(ids):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core & (comp < 0))[0]:
                    comp[k] = c
                    stack.append(k)
            c += 1
    labels = comp.copy()
    for i in np.nonzero(~core)[0]:
        reached = comp[near[i] & core]
        if len(reached):
            labels[i] = reached.min()
    return labels


def test_dbscan_by_cells_links_dense_cells_by_inner_points(spark, monkeypatch):
    """Two dense cells meet only away from their outermost points; cells of many customers are split."""
    monkeypatch.setattr(dense_cells, "CHUNK_POINTS", 16)
    rng = np.random.default_rng(3)
    facing = np.repeat([[0.57, 0.0, 0.0], [1.3, 0.57, 0.57], [1.35, 0.0, 0.0]], [4, 2, 2], axis=0)
    x = np.concatenate([facing, rng.uniform(7, 7.5, (300, 3)), np.full((50, 3), 12.0), rng.uniform(5, 14, (300, 3))])
    ids = rng.permutation(len(x))
    table = spark.createDataFrame([(int(i), *map(float, v)) for i, v in zip(ids, x)], "customer_id long, " + ", ".join(f"{c} double" for c in COLS))
    got = dense_cells.dbscan_clusters(table, 1.0, 4).toPandas().set_index("customer_id")["cluster"].loc[ids].to_numpy()
    assert (got == _naive_dbscan(x, ids, 1.0, 4)).all() and len(set(got[:8])) == 1 and got[0] >= 0
