import os
import random

import numpy as np
import pyarrow as pa
import pytest
from texts import ODD, documents, prose
from tokenizers import Tokenizer

from calorflow.llm.trie_bpe import TrieEncoder, decode_documents, encode_documents


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    r = random.Random(5)
    alphabet = ["a", "the", "Th", "ing", "ss", " ", " ", "  ", "\n", "\t ", "\r\n", " ", " ", "\x1c", "\x85", "é", "ß", "'s", "'ll", "1", "42", "!", "...", "東", "🙂", "́", "<|endoftext|>", "="]
    return [t or "" for t in ODD] + ["".join(r.choices(alphabet, k=r.randint(1, 40))) for _ in range(3000)] + [prose(i, 300) for i in range(20)]


def test_ids_equal_the_library(byte_file):
    texts, library = odd_texts(), Tokenizer.from_file(byte_file)
    encoder = TrieEncoder(byte_file)
    for part in (texts[:40], texts):
        ids, bounds = encoder.encode(pa.array(part))
        for i, (text, want) in enumerate(zip(part, library.encode_batch(part, add_special_tokens=False), strict=True)):
            own = ids[bounds[i] : bounds[i + 1]]
            assert own.tolist() == want.ids, repr(text)[:200]
            assert encoder.decode(own).decode() == text


def test_documents_round_trip(spark, byte_file):
    docs = documents(spark, ids="x")
    encoded = encode_documents(docs, byte_file)
    want = {r.doc_id: r.text or "" for r in docs.collect()}
    library = Tokenizer.from_file(byte_file)
    rows = decode_documents(encoded, byte_file).collect()
    assert {r.doc_id: r.text for r in rows} == want
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text, add_special_tokens=False).ids for r in rows)
    assert encode_documents(docs.limit(0), byte_file).collect() == []
