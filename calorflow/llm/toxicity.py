"""Toxicity scores of texts from a small convolutional network over hashed words.

Words are hashed to buckets; a bucket seen in a few training texts has an embedding. Filters of
one, two and three words slide over the whole text, the strongest answer of each filter counts,
and a logistic layer gives the score. The network is trained with numpy on a bounded sample.
The threshold is calibrated for each language, as told from the text's function words, and
moved to 0.5.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.words import split_words, text_slices
from calorflow.tables import read_table

#: Most labelled texts that are used for training, whatever the size of the corpus.
TRAINING_TEXTS = 12_000
BUCKETS, LEAST_TEXTS = 1 << 26, 3
EMBEDDING, FILTERS, WIDTHS, EPOCHS, BATCH, RATE = 8, 8, (1, 2, 3), 6, 64, 0.05

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "with", "was", "for"],
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "mit", "von", "zu"],
    "fr": ["le", "les", "des", "et", "est", "dans", "une", "pas", "pour", "du"],
    "es": ["el", "los", "las", "y", "es", "que", "una", "por", "con", "del"],
}
LANGUAGES = [*FUNCTION_WORDS, "other"]


def _bucket(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % BUCKETS


_language_of = {_bucket(w.encode()): i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words}


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, in lower case and without punctuation at their ends, and each text's bounds."""
    words = split_words(texts)
    plain = pc.ascii_trim(pc.ascii_lower(words.vocab), characters=".,;:!?\"'()[]").to_pylist()
    buckets = np.array([_bucket(w.encode()) for w in plain], np.int32)
    return buckets[words.codes] if len(buckets) else np.zeros(0, np.int32), words.bounds


def language(buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index in ``LANGUAGES`` of each text: the one with most function words, if any."""
    keys = np.array(sorted(_language_of), np.int64)
    owner = np.array([_language_of[k] for k in keys.tolist()])
    at = np.minimum(np.searchsorted(keys, buckets), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == buckets)
    counts = np.zeros((len(bounds) - 1, len(LANGUAGES)))
    np.add.at(counts, (np.searchsorted(bounds, hits, side="right") - 1, owner[at[hits]]), 1)
    counts[:, -1] = 0.5
    return counts.argmax(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Row 0 of ``embeddings`` stands for all buckets that are not in ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width, embedding, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray

    def rows(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedding rows of the texts with three blanks after each; where texts start and end there."""
        at = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1)
        rows = np.where(self.buckets[at] == buckets, at + 1, 0)
        starts = bounds[:-1] + 3 * np.arange(len(bounds) - 1)
        return np.insert(rows, np.repeat(bounds[1:], 3), 0), starts, starts + np.maximum(np.diff(bounds), 1)

    def logits(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows, starts, ends = self.rows(buckets, bounds)
        cuts = np.stack([starts, ends], axis=1).ravel()
        pooled = []
        for width, kernel in zip(WIDTHS, self.filters, strict=True):
            answers = (self.embeddings @ kernel[0]).astype(np.float32)[rows]
            for j in range(1, width):
                answers[:-j] += (self.embeddings @ kernel[j]).astype(np.float32)[rows[j:]]
            pooled.append(np.maximum.reduceat(answers, cuts, axis=0)[::2])
        return np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.weights + self.offset

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; those of 0.5 and more are toxic."""
        buckets, bounds = word_buckets(texts)
        return _sigmoid(self.logits(buckets, bounds) - self.thresholds[language(buckets, bounds)])


def _starting_embeddings(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Buckets found in enough texts, and embeddings whose first value is their log-odds of the label."""
    seen = [np.unique(t) for t in texts]
    buckets, inverse, counts = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
    toxic = np.bincount(inverse, np.repeat(labels, [len(s) for s in seen]), len(buckets))
    share = np.clip(labels.mean(), 0.001, 0.999)
    odds = np.log((toxic + 5 * share) / (counts - toxic + 5 * (1 - share)) * (1 - share) / share)
    keep = counts >= LEAST_TEXTS
    embeddings = rng.normal(0, 0.05, (int(keep.sum()) + 1, EMBEDDING))
    embeddings[1:, 0] += odds[keep] / 4
    embeddings[0] = 0
    return buckets[keep], embeddings


def train(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit the network on texts given as word buckets, and labels 0 or 1; a tenth is kept to
    calibrate the thresholds. Without both labels, every score is the share of label 1."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    share = float(np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99))
    constant = ToxicityModel(np.zeros(1, np.int64) - 1, np.zeros((2, EMBEDDING)), [np.zeros((w, EMBEDDING, FILTERS)) for w in WIDTHS], np.zeros(len(WIDTHS) * FILTERS), np.zeros(len(WIDTHS) * FILTERS), float(np.log(share / (1 - share))), np.zeros(len(LANGUAGES)))
    if len(set(labels[used].tolist())) < 2:
        return constant
    buckets, embeddings = _starting_embeddings([texts[i] for i in used], labels[used], rng)
    if not len(buckets):
        return constant
    filters = [rng.normal(0, 0.1, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    for kernel in filters:
        kernel[0, 0] += 1
    model = ToxicityModel(buckets, embeddings, filters, np.zeros(len(WIDTHS) * FILTERS), np.full(len(WIDTHS) * FILTERS, 0.1), -1.0, np.zeros(len(LANGUAGES)))
    slopes = [np.full_like(x, 1e-3) for x in (embeddings, *filters, model.bias, model.weights, np.zeros(1))]
    offset = np.array([model.offset])
    for _ in range(EPOCHS):
        for first in range(0, len(used), BATCH):
            batch = used[first : first + BATCH]
            rows, starts, ends = model.rows(np.concatenate([texts[i] for i in batch]), np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])]))
            values = embeddings[rows]
            places, pooled = [], []
            for kernel in filters:
                answers = values @ kernel[0]
                for j in range(1, len(kernel)):
                    answers[:-j] += values[j:] @ kernel[j]
                best = np.stack([a + answers[a:z].argmax(axis=0) for a, z in zip(starts, ends, strict=True)])
                places.append(best)
                pooled.append(answers[best, np.arange(FILTERS)])
            active = np.maximum(np.concatenate(pooled, axis=1) + model.bias, 0)
            error = (_sigmoid(active @ model.weights + offset[0]) - labels[batch]) / len(batch)
            back = error[:, None] * model.weights * (active > 0)
            steps = [np.zeros_like(embeddings), *[np.zeros_like(k) for k in filters], back.sum(axis=0), active.T @ error, np.array([error.sum()])]
            for n, (kernel, best) in enumerate(zip(filters, places, strict=True)):
                own = back[:, n * FILTERS : (n + 1) * FILTERS]
                for j in range(len(kernel)):
                    steps[n + 1][j] = np.einsum("bfe,bf->ef", values[best + j], own)
                    np.add.at(steps[0], rows[best + j], own[:, :, None] * kernel[j].T)
            steps[0][0] = 0
            for x, step, slope in zip((embeddings, *filters, model.bias, model.weights, offset), steps, slopes, strict=True):
                slope += step * step
                x -= RATE * step / np.sqrt(slope)
    model.offset = float(offset[0])
    _calibrate(model, [texts[i] for i in held], labels[held])
    return model


def _calibrate(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """Put each language's threshold where it makes the fewest errors on held texts, and at 0 for
    languages with fewer than 20 texts of either label."""
    if not texts:
        return
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    buckets = np.concatenate(texts)
    logits, spoken = model.logits(buckets, bounds), language(buckets, bounds)
    for i in range(len(LANGUAGES)):
        own, truth = logits[spoken == i], labels[spoken == i]
        if min(truth.sum(), (1 - truth).sum()) >= 20:
            grid = np.linspace(-2, 2, 41)
            errors = [((own >= t) != truth).sum() + 0.5 * abs(t) for t in grid]
            model.thresholds[i] = grid[int(np.argmin(errors))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    About ``most`` of them are taken, chosen by a hash of their ids. Rows without an id or a label
    are not used; a null text is empty.
    """
    marked = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buckets, bounds = word_buckets(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "words": pa.array([buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())})

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]) if len(rows) else rows
        model = train([np.frombuffer(w, np.int32) for w in rows.column("words").to_pylist()], rows.column("toxic").to_numpy().astype(np.float64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(hashed, "doc_id long, toxic int, words binary")
    # The sample is bounded, so one task can take it. The driver only gets the model.
    found = rows.repartition(1).mapInArrow(trained, "model binary").head() if not rows.isEmpty() else None
    return pickle.loads(found.model) if found else train([], np.zeros(0))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column, from 0 to 1; 0.5 and more is toxic. A null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(b.column(0)) for b in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(F.col(text).cast("string"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
