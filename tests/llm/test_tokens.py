import os

import numpy as np
import pytest
from texts import documents
from tokenizers import Tokenizer

from calorflow.llm import packing, token_files


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, text):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_token_files_hold_the_library_ids_in_document_order(spark, word_file, tmp_path):
    docs = documents(spark, first_doc=7, part="x", begin=1).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), word_file)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for r in rows:
        ids = library_ids(word_file, r.text)
        assert (got[r.doc_id].start, bytes(got[r.doc_id].ids)) == (start, ids.tobytes()), repr(r.text)[:80]
        start += len(ids)


def test_token_files_of_no_documents_and_repeated_rows(spark, word_file, tmp_path):
    empty = documents(spark).limit(0)
    token_files.write_token_files(empty, str(tmp_path / "none"), word_file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
    two = spark.createDataFrame([(5, "pump"), (5, "pump"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(two, str(tmp_path / "two"), word_file)
    assert sorted((r.doc_id or 1, r.start) for r in token_files.read_token_files(spark, str(tmp_path / "two")).collect()) == [(1, 0), (5, 1), (5, 3)]


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(3)
    docs = [np.append(np.tile(rng.integers(2, 9, 5), n), 1) for n in (1, 90, 400, 3)] + [np.array([1]), np.full(301, 4), np.array([1])]
    ids, ends = np.concatenate(docs).astype("<u4"), np.cumsum([len(d) for d in docs])
    symbols, doc_symbols, rules, first = token_files.pair_grammar(ids, ends)
    assert len(symbols) < len(ids) / 4
    lengths = token_files.rule_lengths(rules, first)
    shard = token_files.Shard({"first_rule": first, "rules": rules.astype("<i4").tobytes(), "rule_lengths": lengths.astype("<i4").tobytes(), "symbols": symbols.astype("<i4").tobytes(), "doc_ids": list(range(len(docs))), "doc_symbols": doc_symbols})
    assert np.array_equal(shard.all_ids(), ids)
    for d, own in enumerate(docs):
        for start, n in ((0, len(own)), (len(own) // 2, 1), (len(own) // 3, len(own) // 2)):
            assert np.array_equal(shard.doc_range(d, start, n), own[start : start + n]), (d, start, n)


def test_chosen_pairs_are_found_where_hashes_collide(monkeypatch):
    monkeypatch.setattr(token_files, "HASH_BITS", 4)
    pairs = np.random.default_rng(4).integers(-1, 300, 5000)
    chosen = np.arange(0, 300, 7)
    where, at = token_files._occurrences(pairs, chosen)
    assert np.array_equal(where, np.flatnonzero(np.isin(pairs, chosen))) and np.array_equal(chosen[at], pairs[where])


def test_packing_places_every_id_once_without_padding(spark, word_file):
    docs = documents(spark, start=3, offset="y")
    rows = packing.pack_documents(docs, word_file).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc, pieces in by_doc.items():
        ids, at = library_ids(word_file, texts[doc]), 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, bytes(p.ids)) == (at, len(ids), ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack_documents(docs.limit(0), word_file).collect() == []


def test_packing_balances_cost():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 1500, 400)
    cost = {}
    for _, _, n, at, _ in packing.pack(lengths):
        cost[at] = cost.get(at, 0) + n + packing.ATTENTION_COST * n * n
    full = sorted(cost.values())[12:]
    assert len(full) > 100 and np.std(full) < 0.2 * np.mean(full)

