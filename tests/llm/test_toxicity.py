import random

from pyspark.sql import functions as F
from texts import ODD, prose

from calorflow.llm.toxicity import fit_toxicity, toxicity_score


def test_held_out_accuracy(spark):
    """Invented insults anywhere in a text make it toxic."""
    r, rows = random.Random(2), []
    for i in range(900):
        words, toxic = prose(i, r.randint(5, 300)).split(" "), i % 4 == 0
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(["blorgface", "Snurk!", "zwobel,"]))
        rows.append((i, " ".join(words), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(data.drop("toxic"), data.where("doc_id < 600").select("doc_id", "toxic"))
    held = data.where("doc_id >= 600").withColumn("p", toxicity_score(model))
    assert held.where((F.col("p") >= 0.5) == (F.col("toxic") == 1)).count() >= 0.95 * held.count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] + [(None, "x")], "doc_id long, text string")
    none = fit_toxicity(docs, docs.limit(0).select("doc_id", F.lit(1).alias("toxic")))
    odd = fit_toxicity(docs, spark.createDataFrame([(0, 1), (1, 0), (None, 1), (4, None), (11, 0), (12, 1)], "doc_id long, toxic int"))
    for model in (none, odd):
        scores = [r.p for r in docs.select(toxicity_score(model).alias("p")).collect()]
        assert len(scores) == len(ODD) + 1 and all(0 <= p <= 1 for p in scores)
    assert docs.limit(0).select(toxicity_score(none)).collect() == []
