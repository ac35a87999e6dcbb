import hashlib

import numpy as np
from texts import documents, prose

from calorflow.llm import fingerprints as fp


def given(digests):
    passages = fp.Passages("")
    passages.digests, passages.table = digests, fp.lookup_table(digests)
    return passages


def test_peeling_recovers_every_differing_passage():
    rng = np.random.default_rng(1)
    pool = np.unique(rng.integers(0, 2**64, 4100, np.uint64))
    for only_a, only_b in ((0, 0), (1, 0), (3, 2), (30, 25), (900, 40), (1500, 0), (1500, 1500)):
        a, b = pool[: only_a + 500], np.concatenate([pool[only_a : only_a + 500], pool[4000 - only_b : 4000]])
        got = fp.difference(given(a), given(b))
        assert np.array_equal(np.sort(got[0]), np.setdiff1d(a, b)) and np.array_equal(np.sort(got[1]), np.setdiff1d(b, a))


def test_too_small_a_table_is_noticed():
    digests = np.random.default_rng(2).integers(0, 2**64, 300, np.uint64)
    assert fp.peel(fp.lookup_table(digests)) is None


def test_edits_follow_the_rule(spark):
    docs = documents(spark, slot=1, rank="r", host=2)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in fp.fingerprint_edits(docs.repartition(6)).collect()}
    assert len(got) == len(rows)
    by_text = {}
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        r, half = got[doc], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = (set(fp.passage_digests(t).tolist()) for t in (text, edited, following))
        assert r.near_edited == (len(a & b) / len(a | b) if a | b else 1)
        assert r.near_next == (len(a & c) / len(a | c) if a | c else 1)
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
    assert len(set(by_text.values())) == len(by_text)
    assert got[30].near_edited > 0.2 > got[30].near_next


def test_one_document_none_and_repeated_rows(spark):
    one = spark.createDataFrame([(4, prose(1, 50))], "doc_id long, text string")
    assert [r.near_next for r in fp.fingerprint_edits(one).collect()] == [1.0]
    assert fp.fingerprint_edits(one.limit(0)).collect() == []
    same = spark.createDataFrame([(4, "b"), (4, "b"), (4, "a"), (None, "c"), (None, "d"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_chars) for r in fp.fingerprint_edits(same).collect()) == [(0, 1), (0, 1), (2, 0), (4, 1), (4, 1), (4, 1)]
