"""Removal of passages of many words that an earlier document already has.

A window is 50 consecutive words. Almost all windows occur once, so they are first counted in a
sketch and only those that may repeat are compared. Each window is counted under its anchor, the
sequence of 20 words in it with the smallest hash: equal windows have equal anchors, and
neighbouring windows mostly share one, which keeps the sketch small. Every partition counts its
anchors in the cells of a count-min sketch and the partial counts are added. An anchor's smallest
cell can only overestimate it, so no repeated window is lost; the windows that pass are grouped by
an 80-bit hash, which drops the ones that the sketch let through by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.words import split_words, spread, text_slices
from calorflow.tables import read_table

WINDOW_WORDS, ANCHOR_WORDS = 50, 20
#: Rows of the sketch and cells in each. With more distinct anchors than cells, more windows are
#: compared; the result stays the same.
SKETCH_ROWS, SKETCH_CELLS, BLOCK_CELLS = 2, 1 << 26, 1 << 16

_BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(way: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo 2**64."""
    if way not in _powers or len(_powers[way][0]) < n:
        base = int(_BASES[way])
        size = 1 << max(16, n.bit_length())
        _powers[way] = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    return _powers[way]


def sequence_hashes(words: np.ndarray, length: int, way: int) -> np.ndarray:
    """64-bit hashes of all runs of ``length`` words, given the words' hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(way, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    x = (sums[length:] - sums[:-length]) * down[:n]
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


class Windows:
    """All windows of a batch of texts: the text and first word of each, and its anchor's hash."""

    def __init__(self, texts: pa.Array, window: int, anchor: int):
        words = split_words(texts)
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(w) for w in words.vocab.cast(pa.binary()).to_pylist()), "<u8").reshape(-1, 2)
        self.words = [digests[words.codes, way] if len(digests) else np.zeros(0, np.uint64) for way in (0, 1)]
        counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
        self.at = spread(words.bounds[:-1], counts)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.position = self.at - words.bounds[:-1][self.text]
        self.window = window
        anchors = sequence_hashes(self.words[0], anchor, 0)
        self.anchors = sliding_minimum(anchors, window - anchor + 1)[self.at] if len(self.at) else np.zeros(0, np.uint64)


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return ((anchors * _BASES[row]) >> np.uint64(38)).astype(np.int64) % SKETCH_CELLS


def repeated_cells(texts: DataFrame, window: int, anchor: int) -> np.ndarray:
    """The merged sketch as bits: for each row and cell, whether it was counted more than once."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = Windows(batch.column("text"), window, anchor)
            # An anchor counts once for each stretch of windows that share it.
            new = np.ones(len(found.at), bool)
            new[1:] = (found.anchors[1:] != found.anchors[:-1]) | (found.text[1:] != found.text[:-1])
            anchors = found.anchors[new]
            for row in range(SKETCH_ROWS):
                cells, counts = np.unique(_cells(anchors, row), return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": cells + row * SKETCH_CELLS, "n": counts.astype(np.int64)})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells"), strict=True):
                bits = np.zeros(BLOCK_CELLS, bool)
                bits[cells.values.to_numpy()] = True
                yield pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(bits).tobytes()]})

    often = texts.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = often.groupBy(F.floor(F.col("cell") / BLOCK_CELLS).alias("block")).agg(F.collect_list((F.col("cell") % BLOCK_CELLS).cast("int")).alias("cells"))
    bits = np.zeros((SKETCH_ROWS * SKETCH_CELLS // BLOCK_CELLS, BLOCK_CELLS // 8), np.uint8)
    # 16 MB at most, whatever the size of the corpus.
    for row in blocks.mapInArrow(packed, "block long, bits binary").toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id and the first words (from 0) of its windows that also start in a document with a smaller id."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts, window, anchor))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in text_slices(batches):
            found = Windows(batch.column("text"), window, anchor)
            keep = np.ones(len(found.at), bool)
            for row in range(SKETCH_ROWS):
                cells = _cells(found.anchors, row) + row * SKETCH_CELLS
                keep &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            at = found.at[keep]
            first, second = (sequence_hashes(w, window, way)[at] if len(at) else at.astype(np.uint64) for way, w in enumerate(found.words))
            ids = batch.column("doc_id").to_numpy()[found.text[keep]]
            yield pa.RecordBatch.from_pydict({"a": first.view(np.int64), "b": (second >> np.uint64(48)).astype(np.uint16).view(np.int16), "doc_id": ids, "word": found.position[keep].astype(np.int32)})

    windows = texts.mapInArrow(suspects, "a long, b short, doc_id long, word int")
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"))
    return windows.join(first, ["a", "b"]).where("doc_id > first_doc").groupBy("doc_id").agg(F.collect_list("word").alias("starts"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, text, n_words and n_removed of every row of ``docs`` (doc_id, text).

    A word goes if it lies in a window of ``window`` words that also starts in a document with a
    smaller doc_id; the words left are joined by single spaces. All windows are judged on the input.
    A null text has no words. Rows with equal ids are one document: nothing is removed for being in
    both, and what is removed from one is removed from all. A row without an id keeps its words.
    Other columns are not read.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words = text.encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    first = starts.values.to_numpy()
                    first = first[first + window <= len(words)]
                    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(repeated_windows(docs, window, anchor), "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(kept, "doc_id long, text string, n_words long, n_removed long")


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each of ``documents``: its words, how many were removed, and a digest of what is left."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
