"""Clustering against plain k-means on whole numbers. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from wardbook.llm import centroid_clusters


def plain_clusters(rows, k, rounds, dims, scale, seed):
    rows = [(i, [int(np.floor(scale * float(v))) for v in x]) for i, x in rows
            if x is not None and len(x) == dims and all(v is not None and np.isfinite(v) for v in x)]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids, x = [r[1] for r in first], [r[1] for r in rows]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for n in range(rounds + 1):
        cluster = [min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c)) for v in x]
        if n < rounds:
            for c in range(len(centroids)):
                if inside := [v for v, a in zip(x, cluster) if a == c]:
                    centroids[c] = [sum(p) // len(inside) for p in zip(*inside)]
    return sorted((i, c, far(v, centroids[c]), tuple(centroids[c])) for (i, v), c in zip(rows, cluster))


@pytest.mark.parametrize("spread, clusters", [(0.05, 6), (1.0, 9), (0.0, 4), (1.0, 1000)])
def test_same_clusters_as_comparing_all_pairs(spark, monkeypatch, spread, clusters):
    monkeypatch.setattr(centroid_clusters, "BLOCK", 37)
    r = np.random.default_rng(3)
    x = r.normal(size=(8, 5))[r.integers(0, 8, 240)] + r.normal(scale=spread, size=(240, 5))
    x[100:130] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0] * 4), (902, [float("nan")] * 5), (903, [None] + [1.0] * 4), (904, [-0.001] * 5)]
    rows += [(5, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = centroid_clusters.cluster_vectors(vectors, clusters, rounds=5, dims=5, scale=256, seed=2).collect()
    want = plain_clusters(rows, clusters, 5, 5, 256, 2)
    assert sorted((o.vec_id, o.cluster, o.distance, tuple(o.centroid)) for o in out) == want
    assert {o.inertia for o in out} == {sum(w[2] for w in want)}
    assert all(o.cluster_inertia == sum(w[2] for w in want if w[1] == o.cluster) for o in out)
    assert centroid_clusters.cluster_vectors(vectors.limit(0), dims=5).count() == 0


def test_bounds_spare_most_comparisons():
    """In well-parted clusters hardly any vector is compared again once centroids settle."""
    r = np.random.default_rng(4)
    middle = r.integers(-3000, 3000, (10, 8))
    x = middle[r.integers(0, 10, 500)] + r.integers(-20, 20, (500, 8))
    history = middle[None] + 5
    memory = centroid_clusters.Centroids(history).assign(x, centroid_clusters._remembered(None, 500))
    for step in (3, 1, 2):
        history = np.concatenate([history, middle[None] + step])
        memory = centroid_clusters.Centroids(history).assign(x, memory)
        assert (memory["round"] == 0).all()
        assert (memory["cluster"] == centroid_clusters.squared_distances(x, history[-1]).argmin(axis=1)).all()
