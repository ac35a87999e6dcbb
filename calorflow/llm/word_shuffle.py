"""Byte-level BPE in which every distinct word of the whole corpus is encoded once.

Documents are taken in blocks. A block numbers its distinct words and keeps the numbers by place. The
words themselves go to buckets by their hash, packed together, so that all blocks' copies of a word meet
in one task, which encodes it once. The ids return to the blocks and are laid out by place. However
common a word is, each block sends it once, so no bucket is much larger than another.

Decoding looks up each id in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.tokens import default_tokenizer
from calorflow.llm.trie_bpe import WORDS, spaced_chunks
from calorflow.llm.words import spread, text_slices
from calorflow.tables import read_table

#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: Documents decoded at once.
SLICE_ROWS = 1000


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed; first the lowest byte of each, then the next."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: on each line the bytes in base64 and the id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def number_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words that a byte-level tokenizer encodes, the most frequent first; the numbers of all
    texts' words in a row, and where each text's begin and end."""
    chunks, codes, bounds = spaced_chunks(texts)
    known: dict[str, int] = {}
    cut = [[known.setdefault(w, len(known)) for w in ([c] if c.isascii() and c.removeprefix(" ").isalpha() else WORDS.findall(c))] for c in chunks]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    flat = np.fromiter((w for own in cut for w in own), np.int64, int(sizes.sum()))
    ends = np.append(0, np.cumsum(sizes[codes]))
    places = flat[spread((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
    order = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words = list(known)
    return [words[i] for i in order.tolist()], rank[places], ends[bounds]


def _laid_out(docs: DataFrame, buckets: int) -> DataFrame:
    """For each block, a row of documents, whose key is the block, and a row of words for each bucket,
    whose key is below 0."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            words, places, bounds = number_words(batch.column("text"))
            spelled = [w.encode() for w in words]
            block = xxhash.xxh3_64_intdigest(b"".join(spelled), seed=(task << 32) + n) >> 1
            bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in spelled), np.int64, len(words))
            out = [(block, block, pack_numbers(bucket), pack_numbers(places), batch.column("doc_id").to_pylist(), np.diff(bounds))]
            order = np.argsort(bucket, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if words else []:
                part = [spelled[i] for i in own.tolist()]
                out.append((-1 - int(bucket[own[0]]), block, pack_numbers(np.array(list(map(len, part)))), zstandard.compress(b"".join(part)), None, None))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], ["key", "block", "sizes", "data", "doc_ids", "lengths"])

    return docs.mapInArrow(rows, "key long, block long, sizes binary, data binary, doc_ids array<long>, lengths array<int>")


def _encoded(laid: DataFrame, ranks: str) -> DataFrame:
    """The rows of words with ids in place of the words. All rows of a bucket are in one task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words are cut already, so each is one piece.
        encoding = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=read_ranks(ranks), special_tokens={})
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            batch = batch.filter(pc.less(batch.column("key"), 0))
            sizes, data = [], []
            for lengths, packed in zip(batch.column("sizes").to_pylist(), batch.column("data").to_pylist(), strict=True):
                ends, text = np.cumsum(unpack_numbers(lengths)).tolist(), zstandard.decompress(packed)
                words = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                for w in words:
                    if w not in known:
                        known[w] = np.array(encoding.encode_ordinary(w.decode()), np.uint32)
                ids = [known[w] for w in words]
                sizes.append(pack_numbers(np.array(list(map(len, ids)))))
                data.append(pack_numbers(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("key"), pa.array(sizes, pa.binary()), pa.array(data, pa.binary())], ["block", "bucket", "sizes", "data"])

    return laid.mapInArrow(rows, "block long, bucket long, sizes binary, data binary")


_NONE = pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})


def _put_together(documents: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's documents, from its row of documents and the ids of its words."""
    if not len(documents) or documents.column("key")[0].as_py() < 0:
        return _NONE
    (block,) = documents.to_pylist()
    rows = words.sort_by([("bucket", "descending")]).to_pylist()
    bucket, places = unpack_numbers(block["sizes"]), unpack_numbers(block["data"])
    none = [np.zeros(0, np.int64)]
    sizes = np.concatenate([unpack_numbers(r["sizes"]) for r in rows] or none)
    ids = np.concatenate([unpack_numbers(r["data"]) for r in rows] or none).astype(np.int32)
    # Words came by bucket, and in a bucket by number.
    order = np.argsort(bucket, kind="stable")
    starts, counts = np.empty_like(bucket), np.empty_like(bucket)
    starts[order], counts[order] = np.cumsum(sizes) - sizes, sizes
    ends = np.append(0, np.cumsum(counts[places]))[np.append(0, np.cumsum(block["lengths"], dtype=np.int64))]
    lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids[spread(starts[places], counts[places])])
    return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()), "ids": lists})


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (array of integers) of every row of ``docs`` (doc_id, text).

    ``ranks`` is a rank file of a byte-level BPE. Strings of special tokens are ordinary text. A null or
    empty text has no ids. Repeated rows stay, an empty table gives no rows, and other columns are not
    read. There are as many buckets as Spark has shuffle partitions; a task keeps the ids of the distinct
    words in its buckets. Blocks are cut in the order of the rows, so ``docs`` should be read from files:
    a task that runs again after a lost executor must find the same rows.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # One shuffle takes words to their buckets and documents to where their ids will come.
    laid = _laid_out(docs, buckets).repartition(buckets, "key")
    return laid.groupBy("key").cogroup(_encoded(laid, ranks).groupBy("block")).applyInArrow(_put_together, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """All columns of ``encoded`` but ``ids``, and ``decoded``, the bytes that this array of ids stands for.

    Null ids count as none, and ids that are not in the rank file as nothing. A column that is already
    named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: b for b, i in read_ranks(ranks).items()}
        table = pa.array([token.get(i, b"") for i in range(max(token) + 2)], pa.binary())
        for whole in batches:
            for start in range(0, len(whole), SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                ids = batch.column("ids")
                flat = ids.flatten().fill_null(-1).to_numpy()
                parts = table.take(pa.array(np.where((flat < 0) | (flat >= len(table)), len(table) - 1, flat)))
                ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64))
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), parts), b"")
                yield batch.drop_columns(["ids"]).append_column("decoded", decoded)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop("ids").schema)
    return encoded.mapInArrow(rows, f"{schema}, decoded binary")


def spelled(ids: Column) -> Column:
    """Ids in decimal with a space between them."""
    return F.array_join(ids.cast("array<string>"), " ")


def word_encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents``; digests of their ids and of the decoded bytes."""
    ranks = default_tokenizer("byte_bpe_50k.tiktoken")
    rows = encode_documents(read_table(spark, folder, "documents"), ranks)
    rows = rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spelled(F.col("ids")), 256).alias("ids_sha256"), "ids")
    return decode_documents(rows, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
