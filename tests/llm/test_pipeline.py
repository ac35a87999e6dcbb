import os

import corpus_pipeline
from texts import documents, prose
from tokenizers import Tokenizer

NOTICE = "Copying this page in whole or in part is not allowed."


def test_every_stage_takes_effect(spark, tmp_path):
    """Insults and the password are made up."""
    texts = [prose(i, 80) + (" blorgface snurk" if i % 3 == 0 else "") for i in range(150)]
    texts += [prose(700, 200), prose(700, 200) + " end", None, "", *[f"{NOTICE}\n{prose(800 + i, 40)}" for i in range(6)], "my password: hunter2hunter2hunter2"]
    docs = documents(spark, texts, lang="en", gone="x", n_chars=5, secret_spans=1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 150").selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        after[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "gone", "n_chars", "secret_spans"]
    clean = {i for i in range(len(texts)) if i >= 150 or i % 3}
    assert set(after["toxicity"]) == clean == set(after["line_dedup"])
    assert sum(NOTICE in r.text for r in after["line_dedup"].values()) == 1
    assert set(after["near_dedup"]) == clean - {151, 153}
    assert after["secret_scan"][160].text == "my [SECRET]" and after["secret_scan"][160].n_chars == 11
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in after["secret_scan"].values())
    assert pieces.agg({"length": "sum"}).head()[0] == want
