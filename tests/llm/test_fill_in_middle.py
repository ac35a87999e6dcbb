import hashlib

from pyspark.sql import functions as F
from texts import ODD, documents, prose

from calorflow.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """The same rearrangement, a text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_as_one_by_one_and_restored(spark, monkeypatch):
    monkeypatch.setattr(fim, "SLICE_BYTES", 2000)
    texts = [*ODD, "a<S>b", "<P", "<", "S>", "x<<P", "é", "東", *[prose(i, i % 60) + "<" * (i % 3) for i in range(300)]]
    docs = documents(spark, texts, output="x", h1=None, form=1)
    docs = docs.unionByName(docs.where("doc_id < 40")).unionByName(docs.where("doc_id = 30").withColumn("doc_id", F.lit(None)))
    key = lambda r: (r[0] is None, r[0] or 0)
    rows = sorted(map(tuple, fim.restore(fim.fill_in_middle(docs)).collect()), key=key)
    want = sorted(((r.doc_id, r.text) for r in docs.collect()), key=key)
    assert [r[:-1] for r in rows] == [plainly(*w) for w in want]
    assert [r[-1] for r in rows] == [w[1] or "" for w in want]
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}
    assert fim.restore(fim.fill_in_middle(docs.limit(0))).collect() == []
