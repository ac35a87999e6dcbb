import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from test_trie_bpe import odd_texts
from texts import documents

from calorflow.llm import word_shuffle
from calorflow.llm.trie_bpe import WORDS
from calorflow.llm.word_shuffle import decode_documents, encode_documents, pack_numbers, read_ranks, unpack_numbers


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_numbers_round_trip():
    for numbers in ([], [0], [1, 255, 256, 65_536, 2**32 - 1]):
        assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize("block", [1, 30_000, 8 << 20])
def test_ids_equal_the_library(spark, ranks, monkeypatch, block):
    monkeypatch.setattr(word_shuffle, "BLOCK_BYTES", block)
    texts = odd_texts()
    docs = documents(spark, [*(texts if block > 1 else texts[:60]), None], ids="x", block=1, bucket=None)
    docs = docs.unionByName(docs.where("doc_id = 30")).unionByName(docs.where("doc_id = 31").withColumn("doc_id", F.lit(None)))
    library = tiktoken.Encoding("own", pat_str=WORDS.pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    want = sorted(((r.doc_id or -1, r.text or "") for r in docs.collect()))
    rows = decode_documents(encode_documents(docs, ranks).withColumn("kept", F.col("ids")), ranks).collect()
    assert sorted((r.doc_id or -1, r.decoded.decode()) for r in rows) == want
    assert all(r.kept == library.encode_ordinary(r.decoded.decode()) for r in rows)


def test_missing_ids_and_empty_tables(spark, ranks):
    encoded = spark.createDataFrame([(1, None, "a"), (2, [], "b"), (3, [64, 1_000_000, None, -5], "c")], "doc_id long, ids array<int>, decoded string")
    assert sorted((r.doc_id, bytes(r.decoded)) for r in decode_documents(encoded, ranks).collect()) == [(1, b""), (2, b""), (3, b"a")]
    assert decode_documents(encode_documents(documents(spark).limit(0), ranks), ranks).collect() == []
