"""Packing of tokenised documents into training sequences of equal cost and no padding.

The cost of a piece of n tokens is estimated as n plus a share of n squared, for the layers that
are linear in a sequence and for attention within the piece. Documents are assigned from the
longest to the shortest, each to the cheapest sequence that still has room for it. If none has,
the document is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.tokens import default_tokenizer, word_tokenizer
from calorflow.llm.words import text_slices
from calorflow.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 2048
#: Cost of attention between two tokens, where the linear cost of one token is 1.
ATTENTION_COST = 1 / 2048

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def capacities(n_tokens: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Sequences that hold exactly ``n_tokens``: full ones, then one for each power of two in the rest."""
    rest = n_tokens % size
    return np.array([size] * (n_tokens // size) + [1 << b for b in range(size.bit_length(), -1, -1) if rest >> b & 1], np.int64)


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that put all tokens into sequences.

    Documents longer than a sequence first give whole sequences. Ties go to the earlier document
    and the earlier sequence, so equal input is packed equally.
    """
    room = capacities(int(lengths.sum()), size)
    filled = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))
    pieces = []
    todo = [(size, doc, start) for doc, n in enumerate(lengths.tolist()) for start in range(0, n - size + 1, size)]
    full = len(todo)
    pieces = [(doc, start, size, i, 0) for i, (_, doc, start) in enumerate(todo)]
    filled[:full] = room[:full]
    cost[:full] = np.inf
    room[:full] = 0
    rests = lengths % size
    for doc in np.argsort(-rests, kind="stable").tolist():
        left = int(rests[doc])
        start = int(lengths[doc]) - left
        while left:
            at = int(np.argmin(np.where(room >= left, cost, np.inf)))
            if room[at] < left:
                at = int(np.argmax(room))
            n = min(left, int(room[at]))
            pieces.append((doc, start, n, at, int(filled[at])))
            room[at] -= n
            filled[at] += n
            cost[at] = cost[at] + n + ATTENTION_COST * n * n if room[at] else np.inf
            start, left = start + n, left - n
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document of ``docs`` (doc_id, text), as in ``PIECE_SCHEMA``, with its
    ids as little-endian unsigned 32-bit integers.

    ``size`` is a power of two. Groups of some millions of tokens are packed where they are read,
    so nothing is shuffled. Every sequence is full, or as long as a power of two. A null or empty
    text is its end id. Repeated rows are packed as documents of their own. Other columns are not
    read. An empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            lengths = np.diff(bounds)
            doc, start, length, at, offset = np.array(pack(lengths, size), np.int64).T
            begin = bounds[doc] + start
            own = [ids[a:b].tobytes() for a, b in zip(begin, begin + length, strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(doc)), "start": start, "length": length, "ids": own, "doc_tokens": lengths[doc], "sequence_id": sequence + at, "offset": offset})
            sequence += int(at.max()) + 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(packed, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
