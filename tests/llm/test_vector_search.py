import os

import numpy as np

from calorflow.llm.vector_search import nearest


def brute(ids, vectors, queries, k):
    out = {}
    for q in queries:
        d = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, d)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), d[i]) for i in order]
    return out


def test_recall_on_clustered_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    want = brute(ids, vectors, ids[ids % 20 == 0], 10)
    got = {}
    for r in nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        exact = dict(want[r.query_id]).get(r.vec_id)
        assert exact is None or abs(exact - r.score) < 1e-12
    hits = [len({v for v, _ in got[q]} & {v for v, _ in near}) for q, near in want.items()]
    assert all(len(x) == 10 for x in got.values()) and np.mean(hits) >= 9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1), (6, [1.0, 1.0], 1), (7, [1.0, 1.0], 1), (8, [1.0], 1), (9, [0.0, 3.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard int")
    got = [tuple(r) for r in nearest(table, table.where("vec_id IN (0, 1)")).collect()]
    assert got == [(0, 1, 6, 1.0), (0, 2, 7, 1.0), (0, 3, 9, 10**0.5)]
    assert nearest(table.limit(0), table).collect() == nearest(table, table.limit(0)).collect() == []
