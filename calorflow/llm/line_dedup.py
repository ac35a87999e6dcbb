"""Removal of long lines that many documents share, such as menus, notices and licence lines.

A line's key is the line without ASCII white space at its ends, with A to Z in lower case. The
keys travel as 128-bit hashes; texts move once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.columns import unused
from calorflow.llm.words import text_slices
from calorflow.tables import read_table

LEAST_CHARS, LEAST_DOCUMENTS = 40, 5
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, line (from 0) and key hash of each line whose key has ``least_chars`` code points."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc_ids, lines, hashes = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for i, line in enumerate(text.encode().split(b"\n")):
                    if len(line) >= least_chars:
                        key = line.strip(_SPACE).lower()
                        if len(key) >= least_chars and len(key.decode()) >= least_chars:
                            doc_ids.append(doc_id)
                            lines.append(i)
                            hashes.append(hashlib.md5(key, usedforsecurity=False).digest())
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "line": pa.array(lines, pa.int32()), "key": pa.array(hashes, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(keys, "doc_id long, line int, key binary")


def shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """doc_id and the positions of its lines that are dropped; documents without any are left out."""
    keys = line_keys(docs, least_chars)
    # Distinct pairs first: the documents of one very common line are then counted by many tasks.
    shared = keys.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= least_documents)
    return keys.join(shared, "key").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``; every row and every other column stays.

    A line whose key has at least ``least_chars`` code points and is found in at least
    ``least_documents`` documents stays only in the document with the largest doc_id among them,
    there as often as it occurs. The other lines are joined again in their order. A null or empty
    text is one empty line and becomes an empty text. Rows with the same doc_id count as one
    document when a line's documents are counted; if their texts differ, a position dropped in one
    of them is dropped in all. A row without doc_id keeps its text. ``counts`` names two columns
    to add: the lines before, and the lines dropped.
    """
    key, dropped, lines = unused(docs, "dropped_of", "dropped", "lines")
    found = shared_lines(docs.where("doc_id IS NOT NULL"), least_chars, least_documents).select(F.col("doc_id").alias(key), F.col("lines").alias(dropped))
    joined = docs.join(found, docs["doc_id"].cast("long") == found[key], "left").withColumn(lines, F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1))
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.when(F.col(dropped).isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(F.array_join(F.transform(F.array_except(every, F.col(dropped)), lambda i: F.get(F.col(lines), i)), "\n"))
    columns = [kept.alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns]
    if counts:
        columns += [F.size(lines).cast("long").alias(counts[0]), F.coalesce(F.size(F.array_distinct(dropped)), F.lit(0)).cast("long").alias(counts[1])]
    return joined.select(*columns)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each of ``documents``: its lines, how many were dropped, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, counts=("n_lines", "n_dropped")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
