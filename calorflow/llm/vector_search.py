"""Nearest neighbours by a forest of hash-prefix trees.

Vectors are dealt to shards of bounded size. In a shard, every tree gives each vector a string of
bits, the sides of random planes it lies on, and keeps the strings sorted, so the vectors below a
node of the tree are a range of the sorted array. A query goes down each tree to the longest prefix
it shares with any vector, and then up in all trees at once, a bit at a time, until enough
candidates are gathered. Those are ranked by their exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorflow.tables import read_table

SHARD_VECTORS, BLOCK_QUERIES = 16_384, 4_096
TREES, BITS = 32, 32
#: Share of a shard's vectors at which a query stops going up.
CANDIDATES = 0.45

_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Forest:
    """The trees of one shard. The planes are drawn along the directions in which its vectors vary."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors = vectors
        self.middle = vectors.mean(axis=0)
        spread, axes = np.linalg.eigh(np.cov(vectors - self.middle, rowvar=False).reshape(vectors.shape[1], -1)) if len(vectors) > 1 else (np.ones(vectors.shape[1]), np.eye(vectors.shape[1]))
        draws = np.random.default_rng(11).normal(size=(vectors.shape[1], trees * bits))
        self.planes = axes @ (np.maximum(spread, 0)[:, None] * draws)
        self.trees, self.bits = trees, bits
        keys = self.strings(vectors)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings of vectors in each tree, as numbers."""
        sides = ((vectors - self.middle) @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return (sides.astype(np.uint64) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).T

    def candidates(self, strings: np.ndarray, least: int) -> np.ndarray:
        """At least ``least`` vectors (or all) with the longest prefixes in common with a query's strings."""
        for depth in range(self.bits, -1, -1):
            cut = np.uint64(self.bits - depth)
            low = (strings >> cut) << cut
            high = low + (np.uint64(1) << cut)
            ranges = [(np.searchsorted(k, a), np.searchsorted(k, b)) for k, a, b in zip(self.keys, low, high, strict=True)]
            if sum(b - a for a, b in ranges) >= least:
                found = np.zeros(len(self.vectors), bool)
                for order, (a, b) in zip(self.order, ranges, strict=True):
                    found[order[a:b]] = True
                if found.sum() >= least or depth == 0:
                    return np.flatnonzero(found)
        return np.arange(len(self.vectors))


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared: not null or zero, without
    null or non-finite components, and of the most frequent length."""
    v = F.col("embedding")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    good = rows.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    lengths = good.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return good.where(F.size(v) == (lengths[0]["n"] if lengths else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, candidates: float = CANDIDATES) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both vec_id, embedding): query_id,
    rank from 1, vec_id and Euclidean distance, ties by the smaller vec_id.

    A vector is no neighbour of a query with its own vec_id. Unusable vectors (see ``usable``) take
    no part. Repeated rows are neighbours of their own. Every query meets every shard, in blocks, so
    no task holds more than a shard and a block.
    """
    index, asked = usable(vectors), usable(queries)
    shards = max(1, math.ceil(index.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))

    def search(own: pa.Table, sought: pa.Table) -> pa.Table:
        if not len(own) or not len(sought):
            return _RESULT.empty_table()
        matrix = lambda t: np.stack([np.asarray(x) for x in t.column("embedding").to_pandas()])
        own = own.sort_by("vec_id")
        ids, forest = own.column("vec_id").to_numpy(), Forest(matrix(own))
        least = max(20 * k, math.ceil(candidates * len(ids)))
        targets = matrix(sought)
        out = []
        for query, target, strings in zip(sought.column("vec_id").to_pylist(), targets, forest.strings(targets).T, strict=True):
            near = forest.candidates(strings, least)
            near = near[ids[near] != query]
            distance = np.sqrt(((forest.vectors[near] - target) ** 2).sum(axis=1))
            best = np.argsort(distance, kind="stable")[:k]
            out.append((np.full(len(best), query), ids[near[best]], distance[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], schema=_RESULT)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of each row whose vec_id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
