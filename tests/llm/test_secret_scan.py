"""All credentials here are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F
from texts import ODD, documents, prose

from calorflow.llm.secret_scan import find_secrets, mask_secrets, randomness

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def made_up_texts():
    r = random.Random(8)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", ":", "=", " = ", ": ", "abc.DEF-123_x", "é🙂", "\n", " ", "AKIA", "AKIAQWERTYUIOP1234", "deadbeef", "0123456789abcdef", "x" * 13, "aaaa"]
    return ["".join(r.choices(parts, k=r.randint(1, 25))) for _ in range(800)]


def test_fixed_kinds_match_a_plain_search(spark):
    docs = documents(spark, ODD + made_up_texts(), base=1, candidates="c", whole_text=2)
    rows = find_secrets(docs.repartition(5)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind < 3] == base_spans(text), repr(text)
        assert all(text[s.start : s.end] == s.found for s in r.spans)


def test_random_strings_are_found_and_ordinary_ones_dismissed(spark):
    r = random.Random(1)
    letters = string.ascii_letters + string.digits
    keys = ["".join(r.choices(letters, k=n)) + "7a" for n in (30, 38, 44, 50, 70) for _ in range(40)]
    plain = ["xyxyxyxyxyxyxyxyxyxy1" * 2, "x" * 25 + "1" * 14, "0123456789ghijklmnopqrstuvwxyzGHIJKL" * 2] * 40
    docs = documents(spark, [f"see {k} here" for k in keys + plain])
    spans = {x.doc_id: x.spans for x in find_secrets(docs).collect()}
    found = [bool(spans[i]) for i in range(len(keys) + len(plain))]
    assert sum(found[: len(keys)]) > 0.9 * len(keys) and not any(found[len(keys) :])


def test_p_values_of_random_strings_are_spread_evenly(spark):
    r = random.Random(4)
    rows = [("".join(r.choices("0123456789abcdef", k=60)),) for _ in range(1500)]
    p = [x[0] for x in spark.createDataFrame(rows, "s string").select(randomness(F.col("s"))).collect()]
    assert 0.02 < sum(x < 0.05 for x in p) / len(p) < 0.1 and 0.4 < sum(x < 0.5 for x in p) / len(p) < 0.6


def test_masking(spark):
    docs = documents(spark, [None, "", "é key 0123456789abcdef0 and token=abcdefabcdefabcdef99 end", prose(1, 30)])
    out = [r[0] for r in find_secrets(docs).orderBy("doc_id").select(mask_secrets(F.col("text"), F.col("spans"))).collect()]
    assert out == [None, "", "é key [SECRET] and [SECRET] end", prose(1, 30)]
    assert find_secrets(docs.limit(0)).collect() == []
