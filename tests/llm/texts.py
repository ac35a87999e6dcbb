"""Small made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

WORDS = "the heat pump was running warm water into old pipes while nobody looked at Größe été naïve 2024 x1 don't we'll end.".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


ODD = [None, "", " ", "\n", "\n\n  a  b \n ", "a b\x1cc\x85d", "<|endoftext|> x<|startoftext|>y <|endoftext|>", "é É ΑΣ ΑΣ. İ ﬁ 東京 🙂🙂 ‍", "\x00 \x0b\x0c\r\n tab\tend ", "word" * 5000, prose(1, 9000), "same text", "same text"]


def documents(spark, texts=None, **extra):
    """doc_id, text and extra constant columns."""
    from pyspark.sql import functions as F

    texts = ODD + [prose(i, 40 + 7 * i) for i in range(30)] if texts is None else texts
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in extra.items()})
