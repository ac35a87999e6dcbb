"""Document fingerprints from which the difference of two versions can be recovered.

A text is cut into paragraphs, and long paragraphs further at places that only the nearby
characters decide, so an edit changes the passages it touches and no others. The digests of a
text's passages go into an invertible Bloom lookup table: each digest is added to three cells,
each cell holding a count, a sum of digests and a sum of check values. Subtracting the tables of
two texts cancels what they share. Cells left with a single digest give it away, it is taken out
of its other cells, and so on until all cells are empty. If that gets stuck, the tables were too
small for the difference, and larger ones are compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.words import text_slices
from calorflow.tables import read_table

#: Cells in each of a table's three parts: of a stored fingerprint; and the factor for further retries.
CELLS, GROWTH = 4, 2
#: One word end in so many ends a passage.
PASSAGE_WORDS = 8

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def passage_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of a text's passages; none for an empty text."""
    data = text.encode()
    if not data:
        return np.zeros(0, np.uint64)
    b = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(b <= 32)
    ends = ends[ends > 2]
    near = b[ends - 1].astype(np.uint32) * 31 + b[ends - 2].astype(np.uint32) * 17 + b[ends - 3].astype(np.uint32) * 7
    cuts = ends[(b[ends] == 10) | (near * np.uint32(2654435761) >> np.uint32(16)) % PASSAGE_WORDS == 0] + 1
    cuts = [0, *cuts.tolist(), len(data)]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(data[a:z]) for a, z in zip(cuts, cuts[1:], strict=False) if z > a], np.uint64))


def _mixed(digests: np.ndarray, way: int) -> np.ndarray:
    x = (digests ^ (digests >> np.uint64(29))) * _MIX[way]
    return x ^ (x >> np.uint64(32))


def _add(table: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
    cells = np.uint64(table.shape[1] // 3)
    at = np.concatenate([_mixed(digests, part) % cells + np.uint64(part) * cells for part in range(3)]).astype(np.int64)
    for row, value in zip(table, (signs, digests * signs, _mixed(digests, 3) * signs), strict=True):
        np.add.at(row, at, np.concatenate([value] * 3))


def lookup_table(digests: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Counts, digest sums and check sums (modulo 2**64) of three parts with ``cells`` cells each."""
    table = np.zeros((3, 3 * cells), np.uint64)
    _add(table, digests, np.ones(len(digests), np.uint64))
    return table


def peel(table: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests only in the first and only in the second of two subtracted tables, or None if
    the tables are too small to tell."""
    table = table.copy()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    left = int(table.shape[1])
    while table.any():
        sign = table[0]
        digests = table[1] * sign
        alone = ((sign == 1) | (sign == np.uint64(2**64 - 1))) & (_mixed(digests, 3) * sign == table[2])
        digests, first = np.unique(digests[alone], return_index=True)
        left -= 1
        if not len(digests) or left < 0:
            return None
        signs = sign[alone][first]
        _add(table, digests, np.uint64(0) - signs)
        found.append((digests, signs))
    digests, signs = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 2
    return digests[signs == 1], digests[signs != 1]


class Passages:
    """A text's passage digests and its smallest lookup table."""

    def __init__(self, text: str):
        self.digests = passage_digests(text)
        self.table = lookup_table(self.digests)

    def fingerprint(self) -> str:
        """The smallest table as text: counts, digest sums, and 32 bits of the check sums."""
        counts, digests, checks = self.table
        return base64.b64encode(counts.astype("<u4").tobytes() + digests.astype("<u8").tobytes() + checks.astype("<u4").tobytes()).decode()


def difference(a: Passages, b: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Digests only in ``a`` and only in ``b``, from tables that grow until they can be peeled.

    The counts that are left in the first table tell roughly how many digests differ, and so how
    large the next one should be.
    """
    table, cells = a.table - b.table, CELLS
    while (found := peel(table)) is None:
        if cells > CELLS:
            cells = cells * GROWTH
        else:
            counts = table[0].view(np.int64)
            cells = int(min((counts * counts).sum() / 3, len(a.digests) + len(b.digests)) / 2)
        cells = max(2 * CELLS, cells)
        table = lookup_table(a.digests, cells) - lookup_table(b.digests, cells)
    return found


def likeness(a: Passages, b: Passages) -> float:
    """Shared passages of all distinct passages of two texts; 1 for two empty texts."""
    only_a, only_b = difference(a, b)
    union = len(a.digests) + len(only_b)
    return (len(a.digests) - len(only_a)) / union if union else 1.0


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows (slot, guest, doc_id, text) so dealt and sorted that each document's successor in
    descending doc_id order is the next row of its slot.

    Slots are ranges of ids. Each also gets the first document of the slot that follows, as a
    guest; after the last document comes the first. So texts are shuffled once, and no task holds
    more than its slot. Rows with equal ids are in the order of their texts; rows without an id come last.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("rank"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(np.array(keyed.approxQuantile("rank", [i / n for i in range(1, n)], 0.2 / n), np.float64))

    @F.pandas_udf("int")
    def slot_of(rank: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, rank.to_numpy().astype(np.float64)), dtype="int32")

    # At most one row for each slot.
    heads = [(r.slot, r.head) for r in keyed.select("rank").withColumn("slot", slot_of("rank")).groupBy("slot").agg(F.max("rank").alias("head")).orderBy("slot").collect()]
    guests = spark.createDataFrame([(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)], "rank long, host int")
    own = keyed.withColumn("slot", slot_of("rank")).join(F.broadcast(guests), "rank", "left")
    stays = F.struct(F.col("slot"), F.lit(False).alias("guest"))
    visits = F.struct(F.col("host").alias("slot"), F.lit(True).alias("guest"))
    placed = own.withColumn("place", F.explode(F.when(F.col("host").isNull(), F.array(stays)).otherwise(F.array(stays, visits))))
    return placed.select("place.slot", "place.guest", "doc_id", "text", "rank").repartition("slot").sortWithinPartitions("slot", "guest", F.desc("rank"), "text").drop("rank")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document of ``docs`` (doc_id, text) and of an edited version of it.

    The edited text has its last half (rounded down, in code points) replaced by as much of the
    beginning of the next document in descending doc_id order, or by all of it. ``near_edited`` and
    ``near_next`` are the likeness to the edited text and to the next document. A null text is
    empty. A table of one document is followed by itself; an empty one gives no rows. Other columns
    are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = guest = doc_id = text = passages = None
        for batch in text_slices(batches):
            out = []
            for new_slot, new_guest, new_id, new_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if guest and new_guest and slot == new_slot:
                    continue
                new_passages = Passages(new_text)
                if slot == new_slot and not guest:
                    n = len(text)
                    edited = text[: n - n // 2] + new_text[: n // 2]
                    edited_passages = Passages(edited)
                    out.append((doc_id, n, hashlib.sha256(edited.encode()).hexdigest(), passages.fingerprint(), edited_passages.fingerprint(), likeness(passages, edited_passages), likeness(passages, new_passages)))
                slot, guest, doc_id, text, passages = new_slot, new_guest, new_id, new_text, new_passages
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    return with_successors(docs).mapInArrow(rows, schema)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all ``documents`` and their edited versions."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
