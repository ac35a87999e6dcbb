"""Token id files compressed by a grammar of frequent pairs.

Documents are written in ascending order of their ids. A row of the file table is one shard of
consecutive documents, compressed on its own: frequent pairs of neighbouring symbols are replaced
by new symbols, again and again, and the row keeps the rules, how many ids each of them expands
to, and the remaining symbols. No rule spans two documents, so one document, or a range of ids in
it, can be decoded without the rest of its shard.

The table is Parquet in the shared storage; Spark's writer commits the shards of finished tasks
only, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorflow.llm.tokens import default_tokenizer, word_tokenizer
from calorflow.llm.words import spread, text_slices
from calorflow.session import scratch_dir
from calorflow.tables import read_table

END_ID = 1
#: Passes over a shard, most new symbols of a pass, and how often a pair must occur to get one.
PASSES, RULES_A_PASS, LEAST_COUNT = 5, 8192, 12
#: Size of the table in which a pass looks up the pairs that get a symbol.
HASH_BITS = 18

SHARD_SCHEMA = "first_doc long, part int, n_ids long, first_rule int, doc_ids array<long>, doc_symbols array<int>, doc_tokens array<int>, rules binary, rule_lengths binary, symbols binary"
_SHARD_ARROW = pa.schema(
    [("first_doc", pa.int64()), ("part", pa.int32()), ("n_ids", pa.int64()), ("first_rule", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())), ("doc_tokens", pa.list_(pa.int32())), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())]
)


def _occurrences(pairs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``pairs`` has one of the sorted ``chosen``, and which.

    A table of hashes rules out most other pairs and names the chosen one; only pairs whose place in
    the table is taken by another are searched for.
    """
    hashes = lambda values: (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
    table = np.full(1 << HASH_BITS, -1, np.int32)
    table[hashes(chosen)] = np.arange(len(chosen))
    at = table[hashes(pairs)]
    where = np.flatnonzero(at >= 0)
    at = at[where]
    found = pairs[where]
    other = np.flatnonzero(chosen[at] != found)
    at[other] = np.minimum(np.searchsorted(chosen, found[other]), len(chosen) - 1)
    same = np.ones(len(at), bool)
    same[other] = chosen[at[other]] == found[other]
    return where[same], at[same]


def pair_grammar(ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Compress ids whose documents end before ``doc_ends``.

    Returns the symbols left, their number in each document, the rules as rows (left, right) and
    the first rule's symbol; the others follow it. Each pass counts all pairs within documents,
    gives the most frequent ones a symbol, and replaces their occurrences from left to right.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[doc_ends - 1] = True
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    rules: list[np.ndarray] = []
    n_rules = 0
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << 32) | symbols[1:]
        pairs[last[:-1]] = -1
        found, counts = np.unique(pairs, return_counts=True)
        counts[found < 0] = 0
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        if len(frequent) > RULES_A_PASS:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:RULES_A_PASS]])
        chosen = found[frequent]
        where, at = _occurrences(pairs, chosen)
        # Of neighbouring occurrences, which overlap, every other one is taken.
        run_start = np.concatenate([[True], np.diff(where) > 1])
        offset = np.arange(len(where)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        taken = (offset & 1) == 0
        where, at = where[taken], at[taken]
        symbols[where] = first_rule + n_rules + at
        last[where] = last[where + 1]
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1))
        n_rules += len(chosen)
    doc_symbols = np.diff(np.concatenate([[-1], np.flatnonzero(last)]))
    return symbols, doc_symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), first_rule


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids each rule expands to; a rule uses only ids and earlier rules."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        sides = np.where(rules >= first_rule, lengths[np.maximum(rules - first_rule, 0)], 1).sum(axis=1) if len(rules) else lengths
        if np.array_equal(sides, lengths):
            return lengths
        lengths = sides


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        pair = rules[symbols[at] - first_rule]
        width = np.ones(len(symbols), np.int64)
        width[at] = 2
        place = np.cumsum(width) - width
        wider = np.empty(int(width.sum()), np.int64)
        wider[place] = symbols
        wider[place[at]], wider[place[at] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider
    return symbols


class Shard:
    """A row of the file table, opened for reading."""

    def __init__(self, row: dict):
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], "<i4").reshape(-1, 2).astype(np.int64)
        self.lengths = np.frombuffer(row["rule_lengths"], "<i4").astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], "<i4")
        self.doc_ids = row["doc_ids"]
        self.doc_ends = np.cumsum(row["doc_symbols"], dtype=np.int64)

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        ruled = symbols >= self.first_rule
        sizes[ruled] = self.lengths[symbols[ruled] - self.first_rule]
        return sizes

    def all_ids(self) -> np.ndarray:
        """All ids of the shard. Each rule is expanded once and copied to where it is used."""
        base = self.first_rule
        flat = np.concatenate([np.arange(base), expand(np.arange(len(self.rules)) + base, self.rules, base)]).astype("<u4")
        starts = np.concatenate([np.arange(base), base + np.cumsum(self.lengths) - self.lengths])
        return flat[spread(starts[self.symbols], self.sizes(self.symbols))]

    def doc_range(self, doc: int, start: int, length: int) -> np.ndarray:
        """``length`` ids from ``start`` of the shard's document number ``doc``, decoding only the
        symbols that cover them."""
        symbols = self.symbols[self.doc_ends[doc - 1] if doc else 0 : self.doc_ends[doc]]
        ends = np.cumsum(self.sizes(symbols))
        first, last = np.searchsorted(ends, [start, start + length - 1], side="right")
        skipped = start - (int(ends[first - 1]) if first else 0)
        covering = symbols[first : last + 1].astype(np.int64)
        return expand(covering, self.rules, self.first_rule)[skipped : skipped + length].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the whole text of every row of ``docs`` (doc_id, text) and write the shards to ``path``.

    A null or empty text has only the end id. Repeated rows are kept, next to each other. Other
    columns are not read. An empty table writes no shard.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for part, batch in enumerate(text_slices(batches)):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            symbols, doc_symbols, rules, first_rule = pair_grammar(ids, bounds[1:])
            doc_ids = batch.column("doc_id").to_pylist()
            row = {"first_doc": doc_ids[0], "part": part, "n_ids": len(ids), "first_rule": first_rule, "doc_ids": doc_ids, "doc_symbols": doc_symbols, "doc_tokens": np.diff(bounds)}
            row |= {"rules": rules.astype("<i4").tobytes(), "rule_lengths": rule_lengths(rules, first_rule).astype("<i4").tobytes(), "symbols": symbols.astype("<i4").tobytes()}
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, schema=_SHARD_ARROW)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files at ``path``: its id, the number of ids of all documents
    before it, and its own ids as little-endian unsigned 32-bit integers."""
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    order = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each shard of millions of ids.
    begins = files.select("first_doc", "part", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("begin"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Shard(row).all_ids()
                ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
                starts = ends - row["doc_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_pydict({"first_doc": pa.array([row["first_doc"]] * n, pa.int64()), "part": pa.array([row["part"]] * n, pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()), "offset": starts, "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

    docs = files.mapInArrow(documents, "first_doc long, part int, doc_id long, offset long, ids binary")
    same_shard = docs["first_doc"].eqNullSafe(begins["first_doc"]) & (docs["part"] == begins["part"])
    return docs.join(begins, same_shard).select("doc_id", (F.col("begin") + F.col("offset")).alias("start"), "ids")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder, read them back and report for each
    document where it starts, how many ids it has, and their checksum."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
