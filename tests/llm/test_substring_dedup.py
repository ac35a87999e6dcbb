import re

import numpy as np
from texts import documents, prose

from calorflow.llm.substring_dedup import drop_repeated_passages, sliding_minimum


def plain_removal(rows, window):
    """The rule as stated, with every window kept as text."""
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc, own in sorted(words.items()):
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < doc for j in range(i, i + window)}
        out[doc] = (" ".join(w for j, w in enumerate(own) if j not in gone), len(own), len(gone))
    return out


def test_matches_the_plain_rule(spark):
    notice, long = prose(100, 50), prose(101, 400)
    texts = [None, "", " \n", notice, f"start {notice} end", notice.replace(" ", "\n\t"), prose(100, 49), long, f"{prose(5, 70)} {long} {prose(6, 70)} {notice}"]
    texts += [long[: len(long) // 2] + " x " + long[len(long) // 2 :], notice + " " + notice, "a " * 300, "a " * 120, "x\x1cy z " * 60, "x\x1cy z " * 55, long] + [prose(i, 90) for i in range(20, 30)]
    docs = documents(spark, texts, starts=1, a="x", word=2)
    want = plain_removal([(r.doc_id, r.text) for r in docs.collect()], 50)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs.repartition(5)).collect()} == want
    assert sum(w[2] > 0 for w in want.values()) >= 7


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(prose(1, 80).split())
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (4, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text == text, r.n_removed > 0) for r in drop_repeated_passages(docs).collect()) == [(0, True, False), (3, True, False), (3, True, False), (4, False, True)]
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_sliding_minimum():
    values = np.random.default_rng(0).integers(0, 99, 101, np.uint64)
    assert sliding_minimum(values, 31).tolist() == [values[i : i + 31].min() for i in range(71)]
