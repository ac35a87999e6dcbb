import hashlib

import numpy as np

from calorflow.llm import clustering
from calorflow.llm.clustering import cluster


def plainly(rows, k, rounds, dims):
    """The same clusters from all distances, in Python integers."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, p in kept:
            own[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(own, centroids, strict=True)]
    return sorted((i or -1, *nearest(p)[::-1]) for i, p in kept), centroids


def test_clusters_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 100)
    r = np.random.default_rng(4)
    middles = r.normal(size=(9, 6)) / 3
    vectors = [(i, (middles[i % 9] + r.normal(size=6) / 40).round(2).tolist()) for i in range(900)]
    # Many ties, repeated rows, and vectors that take no part.
    vectors += [(1000 + i, [0.25 * (i % 3), 0.0, 0.0, 0.25 * (i % 2), 0.0, -0.5]) for i in range(200)] + vectors[:20]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6), (None, [0.0] * 6), (2006, [-0.001] * 6), (2007, [4000.0] * 6)]
    rows = [(i, v, 1, "x") for i, v in vectors + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, point string").repartition(5)
    for k, rounds in ((12, 3), (2000, 1)):
        got, centroids = cluster(table, k=k, rounds=rounds, dims=6)
        want, moved = plainly([x[:2] for x in rows], k, rounds, 6)
        assert centroids.tolist() == moved
        assert sorted((x.vec_id or -1, x.cluster, x.distance) for x in got.collect()) == want
    got, centroids = cluster(table.limit(0), dims=6)
    assert got.collect() == [] and len(centroids) == 0
