"""Clusters of vectors by the nearest of a few centroids, exact in integers.

Vectors are turned to their principal axes. Of each, the leading coordinates are stored and the length
of the rest. The distance of two vectors is at least that of their leading coordinates together with
the difference of their rests, so most centroids are ruled out without looking at whole vectors. The
remaining ones are measured in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.components import written
from calorflow.tables import read_table

#: Leading coordinates that are stored.
LEADING = 24
#: Vectors compared with all centroids at once.
BLOCK = 8192
#: Components are below this size as integers, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, dims: int = 64, scale: int = 256) -> DataFrame:
    """vec_id and point, each component x as the integer floor(scale * x).

    Vectors of another length, and those that are null or hold null or non-finite components, are left
    out; so are those with a component of 2**27 / scale or more, whose distances would not fit a long.
    """
    v = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    return rows.where(v.isNotNull() & good).select("vec_id", F.transform(v, lambda x: F.floor(x * scale).cast("int")).alias("point"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the arrays ``parts``, component by component."""
    return rows.select(*keys, F.posexplode("parts").alias("at", "part")).groupBy(*keys, "at").agg(F.sum("part").alias("total"))


def principal_axes(points: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all points, and the directions in which they vary, the strongest first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), _matrix(batch.column("point"), dims)])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"parts": pa.array([total.ravel()], pa.list_(pa.float64()))})

    total = np.zeros((dims + 1, dims + 1))
    for r in _summed(points.select("point").mapInArrow(moments, "parts array<double>"), []).collect():
        total.flat[r["at"]] = r.total
    count = max(total[0, 0], 1.0)
    mean = total[0, 1:] / count
    _, axes = np.linalg.eigh(total[1:, 1:] / count - np.outer(mean, mean))
    return mean, axes[:, ::-1]


class Centroids:
    """Centroids with what the filter needs of them: leading coordinates and the length of the rest."""

    def __init__(self, points: np.ndarray, mean: np.ndarray, axes: np.ndarray):
        self.points, self.mean, self.axes = points, mean, axes[:, :LEADING]
        self.leading, self.rest = self.rotated(points)
        self.size = ((points - mean) ** 2).sum(axis=1)

    def rotated(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of points, and the length of what they leave out."""
        centred = points - self.mean
        leading = centred @ self.axes
        return leading, np.sqrt(np.maximum((centred**2).sum(axis=1) - (leading**2).sum(axis=1), 0))

    def nearest(self, points: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, the smaller number in a tie, and its squared distance."""
        size = (leading**2).sum(axis=1) + rest**2
        least = (leading**2).sum(axis=1)[:, None] + (self.leading**2).sum(axis=1) - 2 * leading @ self.leading.T + (rest[:, None] - self.rest) ** 2
        # Rounding must not rule out a centroid.
        least -= 1e-9 * (size[:, None] + self.size) + 1e-6
        best = least.argmin(axis=1)
        distance = ((points - self.points[best]) ** 2).sum(axis=1)
        least[np.arange(len(points)), best] = np.inf
        row, other = np.nonzero(least <= distance[:, None])
        for start in range(0, len(row), BLOCK):
            r, c = row[start : start + BLOCK], other[start : start + BLOCK]
            d = ((points[r] - self.points[c]) ** 2).sum(axis=1)
            # Of several centroids for one point, the last written wins, so the best comes last.
            order = np.lexsort((-c, -d, r))
            r, c, d = r[order], c[order], d[order]
            last = np.append(r[1:] != r[:-1], True)
            r, c, d = r[last], c[last], d[last]
            nearer = (d < distance[r]) | ((d == distance[r]) & (c < best[r]))
            best[r[nearer]], distance[r[nearer]] = c[nearer], d[nearer]
        return best, distance


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            leading = part.column("leading").flatten().to_numpy().reshape(len(part), -1)
            yield part, _matrix(part.column("point"), dims).astype(np.int64), leading, part.column("rest").to_numpy()


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Cluster number and squared distance of every usable vector (vec_id, embedding), and the centroids.

    See ``whole_numbers`` for what is usable. The first centroids are the ``k`` vectors (or all, if
    fewer) that come first by a hash of ``seed`` and vec_id. Each round assigns all vectors and moves
    every centroid that has some to the floor of their mean. Repeated rows count each, other columns are
    not read, and an empty table gives no rows. The driver only sees sums for each centroid.
    """
    points = whole_numbers(vectors, dims, scale)
    mean, axes = principal_axes(points, dims)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(k).collect()
    centroids = Centroids(np.array([r.point for r in first], np.int64).reshape(-1, dims), mean, axes)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = centroids.rotated(_matrix(batch.column("point"), dims))
            leading = pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), leading.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, leading, pa.array(rest)], [*batch.schema.names, "leading", "rest"])

    table = written(points.mapInArrow(stored, "vec_id long, point array<int>, leading array<double>, rest double"), "rotated-vectors")
    for _ in range(rounds if first else 0):
        centroids = _moved(table, centroids, dims)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own, leading, rest in _blocks(batches, dims):
            best, distance = centroids.nearest(own, leading, rest)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids.points


def _moved(table: DataFrame, centroids: Centroids, dims: int) -> Centroids:
    """The centroids after a round."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids.points), dims + 1), np.int64)
        for _, own, leading, rest in _blocks(batches, dims):
            best, _ = centroids.nearest(own, leading, rest)
            np.add.at(total, best, np.column_stack([np.ones(len(own), np.int64), own]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "parts"])

    points = centroids.points.copy()
    totals = np.zeros((len(points), dims + 1), object)
    for r in _summed(table.mapInArrow(sums, "cluster int, parts array<long>"), ["cluster"]).collect():
        totals[r.cluster, r["at"]] = r.total
    for i in np.flatnonzero(totals[:, 0]):
        points[i] = totals[i, 1:] // totals[i, 0]
    return Centroids(points, centroids.mean, centroids.axes)


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all ``embeddings``, with the inertia of each cluster and of all, and a digest of its centroid."""
    rows, centroids = cluster(read_table(spark, folder, "embeddings"))
    rows = written(rows, "clusters")
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    spelled = {i: ",".join(map(str, centroids[i].tolist())) for i in inertia}
    own = spark.createDataFrame([(i, n, sum(inertia.values()), spelled[i]) for i, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid string")
    return rows.join(F.broadcast(own), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
