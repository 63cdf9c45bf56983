"""Clustering of vectors against plain NumPy, with ties, empty clusters and odd rows."""
import hashlib

import numpy as np
import pytest

from foldwise.llm import centroids


def plain(rows, clusters, rounds):
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.int64)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), list(vectors[i])))
    centers = vectors[order[:clusters]]
    measure = lambda: ((vectors[:, None] - centers) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = measure().argmin(axis=1)
        centers = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else center
                            for c, center in enumerate(centers)])
    distance = measure()
    own, least = distance.argmin(axis=1), distance.min(axis=1)
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), centers[c].tolist())
                  for i, c, d in zip(ids, own, least))


@pytest.mark.parametrize("sample,spread", [(10_000, 1.0), (40, 1.0), (0, 0.05)])
def test_clusters_match_numpy(spark, monkeypatch, sample, spread):
    monkeypatch.setattr(centroids, "SAMPLE", sample)
    random = np.random.default_rng(2)
    vectors = random.normal(scale=spread, size=(400, 6)) + random.integers(0, 3, (400, 1))
    vectors[:5] = vectors[0]  # equal vectors: some centroids stay empty
    vectors[7, 2] = 900.0
    rows = [(i, v.tolist(), 3) for i, v in enumerate(vectors)]
    odd = [(500, None, 3), (501, [1.0] * 5, 3), (502, [None] + [1.0] * 5, 3), (503, [float("nan")] * 6, 3),
           (504, [float("inf")] + [0.0] * 5, 3), (3, vectors[3].tolist(), 3)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, distance int")
    got = centroids.cluster_vectors(table, clusters=8, rounds=3, size=6, scale=64)
    assert got.columns == ["vec_id", *centroids.ADDED]
    kept = [(i, np.floor(np.array(v) * 64)) for i, v, _ in [*rows, odd[-1]]]
    assert sorted(tuple(r) for r in got.collect()) == plain(kept, 8, 3)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table, clusters=16, rounds=2, size=2, scale=4).collect()
    assert sorted((r["vec_id"], r["distance"], r["inertia"]) for r in got) == [(1, 0, 0), (2, 0, 0)]
    assert centroids.cluster_vectors(table.limit(0), clusters=16, rounds=2, size=2, scale=4).count() == 0


def test_most_vectors_need_no_full_comparison(monkeypatch):
    random = np.random.default_rng(3)
    vectors = np.floor(random.normal(scale=8, size=(2_000, 64))).astype(np.int64)
    limits = np.stack([centroids.cell_limits(x) for x in vectors.T])
    cells = np.stack([np.searchsorted(own, x, side="right") for own, x in zip(limits, vectors.T)], axis=1)
    centers = vectors[:16]
    exact = ((vectors[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert (centroids.nearest(cells, vectors, limits, centers) == exact).all()
    # Full vectors of zeros show how many were settled by their cells alone.
    assert (centroids.nearest(cells, vectors * 0, limits, centers) == exact).mean() > 0.6
