"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes what the one before kept, written as Parquet to the shared folder:

1. toxicity drops the documents that a classifier, trained on the labelled ones, finds toxic,
2. line_dedup drops long lines that many documents share,
3. near_dedup keeps one document of each group of near copies,
4. secret_scan masks passwords, keys and other secrets,
5. packing tokenises the documents and packs them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.columns import unused
from calorflow.llm.components import written
from calorflow.llm.line_dedup import drop_shared_lines
from calorflow.llm.near_dedup import drop_near_duplicates
from calorflow.llm.packing import pack_documents
from calorflow.llm.secret_scan import find_secrets, mask_secrets
from calorflow.llm.tokens import default_tokenizer
from calorflow.llm.toxicity import fit_toxicity, toxicity_score
from calorflow.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; null and empty texts are scored like others."""
    return docs.where(toxicity_score(fit_toxicity(docs, read_table(spark, sf_dir, "labels"))) < 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that others share; a null text becomes an empty one."""
    return _with_length(drop_shared_lines(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    (spans,) = unused(docs, "secret_spans")
    found = find_secrets(docs, spans)
    return _with_length(found.withColumn("text", mask_secrets(F.col("text").cast("string"), F.col(spans))).drop(spans))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("line_dedup", drop_lines), ("near_dedup", drop_copies), ("secret_scan", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
