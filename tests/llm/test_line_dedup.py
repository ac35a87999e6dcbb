from collections import defaultdict

from texts import documents, prose

from calorflow.llm.line_dedup import drop_shared_lines

NOTICE = "All rights are reserved by the people who wrote this."


def plain_dedup(rows):
    """The rule as stated, over texts in memory."""
    holders, strip = defaultdict(set), " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(strip))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = lambda doc, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and doc != max(holders[key(line)])
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(doc, x)]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_the_plain_rule(spark):
    texts = [None, "", "\n", NOTICE, f" {NOTICE.upper()}\t\n{NOTICE}\nown line", f"a\n{NOTICE}\r\n\n", f"{NOTICE}\nend\n", f"{NOTICE}", f"x\n{NOTICE}\n{NOTICE}"]
    texts += ["É" * 40 + "\nx"] * 4 + ["é" * 40 + "\nx"] * 5 + ["ab" * 19 + " " * 9] * 6 + [prose(3, 3000)] * 6 + [prose(i, 60) for i in range(9)]
    docs = documents(spark, texts, key=b"k", LINES=2, dropped="d", keeper=1)
    got = drop_shared_lines(docs.repartition(4), counts=("n", "gone"))
    assert got.columns == [*docs.columns, "n", "gone"]
    want = plain_dedup([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: (r.text, r.n, r.gone) for r in got.collect()} == want
    assert sum(w[2] for w in want.values()) > 12


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, NOTICE)] * 6 + [(None, NOTICE)], "doc_id long, text string")
    assert [r.text for r in drop_shared_lines(docs).collect()] == [NOTICE] * 7
    assert drop_shared_lines(docs.limit(0)).collect() == []
