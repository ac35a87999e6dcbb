"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calorflow.session import scratch_dir

#: Nodes whose links a task follows at a time, which bounds its memory.
NODES_A_TASK = 1 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """The table as written to the shared folder and read again: computed once, with its lineage cut."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links (a, b) of a task as node and root: the smallest node that these links alone lead to."""
    least: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := least.setdefault(node, node)) != node:
            least[node] = node = least[up]
        return node

    def stars() -> pa.RecordBatch:
        nodes = [node for node, up in least.items() if node != up]
        return pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "root": pa.array([root(node) for node in nodes], pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            least[max(a, b)] = min(a, b)
        if len(least) > NODES_A_TASK:
            yield stars()
            least.clear()
    yield stars()


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of ``links`` (a, b) but the roots.

    Each task first follows the links it reads. Then each round points the larger neighbours of a
    node, and then the smaller ones, to the smallest node in reach, so paths shorten by half or
    more. It ends when every node has one root, which is the root of itself.
    """
    pairs = written(links.mapInArrow(_followed, "node long, root long"), "components")
    while True:
        ends = pairs.union(pairs.select("root", "root")).groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        if ends.where("least < most").isEmpty():
            return pairs.distinct()
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"), F.col("least").alias("root"))
        pairs = written(small.where("node > root").distinct(), "components")
