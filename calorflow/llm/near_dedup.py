"""Groups of near-duplicate documents by order MinHash and banded alignment.

A document is the sequence of its runs of five words, each labelled with how often it occurred
before. For each of several hash functions the sketch takes the two runs with the smallest hashes
and keeps them in text order, so that documents agree if they share the runs and their order: what
edits preserve. Documents that agree in both sketch entries of a band meet in a bucket.

A bucket may hold very many copies, so its members are not all paired. They are sorted by their
further sketch entries, which puts the most alike next to each other, and each is paired with the
member before it and the first. Pairs are aligned, the most promising first, as long as they join
different groups. Of a document's pairs from crowded buckets only the most promising are aligned.

Near copies that share a long passage with many strangers can lie apart in that order. So where a
bucket's members are still in different groups, all pairs that can be alike enough are found by a
prefix filter: with the runs of each document sorted from rare to common, such pairs share one of
the first, and its place limits how many more they can share. A document left out of a large group
would be paired with all of it, so each is first paired with one member of another group for each
run; all pairs are formed only between the groups that are still apart then.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorflow.llm.columns import unused
from calorflow.llm.components import components, written
from calorflow.llm.substring_dedup import sequence_hashes
from calorflow.llm.words import split_words, text_slices
from calorflow.tables import read_table

RUN_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_ENTRIES = 20, 2
#: Members of a bucket that are all paired with each other.
ALL_PAIRED = 3
#: Pairs of a document that are aligned out of those that a search of all pairs can still find later.
PROMISING = 2
#: Pairs of a document that are aligned before groups are joined for the first time, and by how much
#: this number grows until the next time. More at a time means fewer jobs, but more pairs whose
#: groups others would have joined.
PAIRS_AT_FIRST, PAIRS_GROW = 5, 8
#: Cells in which runs are counted to sort them. With more runs than cells, more pairs are looked at;
#: the result stays the same.
COUNT_CELLS = 1 << 22

_SEEDS = np.random.default_rng(5).integers(1, 2**63, BANDS * BAND_ENTRIES, np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(words: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Hashes of all runs of words, given the words' hashes; the n-th occurrence of a run has its own."""
    runs = sequence_hashes(words, run, 0)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(runs)]
    if new.all():
        return runs
    label = np.empty(len(runs), np.uint64)
    label[order] = np.arange(len(runs)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return runs ^ (label * np.uint64(0x9E3779B97F4A7C15))


def order_sketch(runs: np.ndarray) -> np.ndarray:
    """One value for each band: its entries' two smallest runs, in text order."""
    entries = np.empty((len(_SEEDS), 2), np.uint64)
    for i, seed in enumerate(_SEEDS):
        mixed = runs * seed
        mixed ^= mixed >> np.uint64(32)
        first = int(mixed.argmin())
        mixed[first] = np.iinfo(np.uint64).max
        second = int(mixed.argmin())
        entries[i] = runs[min(first, second)], runs[max(first, second)]
    pairs = (entries[:, 0] * np.uint64(0xD1342543DE82EF95)) ^ (entries[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(3))
    bands = pairs.reshape(BANDS, BAND_ENTRIES)
    return bands[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ bands[:, 1]


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned runs of all runs of two documents, or 0 if that is certain to be below ``least``.

    Labelled runs occur once in a document, so the best alignment is the longest increasing sequence
    of their places. If the documents are alike enough, no aligned pair is farther off the diagonal
    than the number of runs that may be left over; only that band is searched.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    places = at_b[np.argsort(at_a)]
    places = places[np.abs(np.sort(at_a) - places) <= band]
    if np.all(places[1:] > places[:-1]):
        aligned = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        aligned = len(ends)
    return aligned / (len(a) + len(b) - aligned) if aligned else 0.0


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the words of each text."""
    words = split_words(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.vocab.to_pylist()], np.uint64)
    hashes = hashes[words.codes] if len(hashes) else np.zeros(0, np.uint64)
    return [hashes[start:end] for start, end in zip(words.bounds, words.bounds[1:], strict=False)]


def sketches(texts: DataFrame) -> DataFrame:
    """doc_id, a digest of the document's words, and the bands of its sketch; none if it has too few words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            digests, bands = [], []
            for own in word_hashes(batch.column("text")):
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                bands.append(order_sketch(labelled_runs(own)).view(np.int64) if len(own) >= RUN_WORDS else [])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "words": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return texts.mapInArrow(rows, "doc_id long, words binary, bands array<long>")


def _placed(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (doc, other) with their place among the document's: those given most often come first.
    Of those never marked as ``needed`` only the most promising stay."""
    met = pairs.groupBy("doc", "other").agg(F.count("*").alias("times"), F.max("needed").alias("needed"))
    placed = met.withColumn("place", F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("times"), "other")))
    return placed.where(F.col("needed") | (F.col("place") <= PROMISING)).select("doc", "other", "place")


def bucket_pairs(distinct: DataFrame) -> DataFrame:
    """doc and other: pairs that meet in a bucket, ``needed`` if it may have no further members.
    Members of buckets of which not all pairs are given have a row with the bucket instead of the
    other document."""
    members = distinct.select("doc", "bands", F.posexplode("bands").alias("band", "value"))
    members = members.select("band", "value", F.get("bands", (F.col("band") + 1) % BANDS).alias("next"), "doc")
    schema = pa.schema([("doc", pa.int64()), ("other", pa.int64()), ("needed", pa.bool_()), ("bucket", pa.int64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = first = previous = None
        size, cut, waiting = 0, True, []
        for batch in batches:
            docs, others, needed, buckets = [], [], [], []
            for band, value, doc in zip(*(batch.column(c).to_pylist() for c in ("band", "value", "doc")), strict=True):
                if bucket == (band, value):
                    near = {first, previous}
                    docs += [doc] * len(near)
                    others += near
                    needed += [size < ALL_PAIRED] * len(near)
                    buckets += [None] * len(near)
                else:
                    # The first bucket of a task may have begun in another, and the last may go on there.
                    cut = bucket is None
                    bucket, first, size, waiting = (band, value), doc, 0, []
                previous = doc
                size += 1
                waiting.append(doc)
                if cut or size > ALL_PAIRED:
                    docs += waiting
                    others += [None] * len(waiting)
                    needed += [None] * len(waiting)
                    buckets += [value] * len(waiting)
                    waiting = []
            yield pa.RecordBatch.from_pydict({"doc": docs, "other": others, "needed": needed, "bucket": buckets}, schema=schema)
        if waiting:
            yield pa.RecordBatch.from_pydict({"doc": waiting, "other": [None] * len(waiting), "needed": [None] * len(waiting), "bucket": [bucket[1]] * len(waiting)}, schema=schema)

    # Sorting by ranges splits a bucket with very many members between tasks.
    keys = ["band", "value", "next", "doc"]
    return members.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(pairs, "doc long, other long, needed boolean, bucket long")


def run_counts(texts: DataFrame) -> np.ndarray:
    """In how many of ``texts`` (doc, text) the runs of each cell are."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in text_slices(batches):
            for own in word_hashes(batch.column("text")):
                np.add.at(counts, (labelled_runs(own) % np.uint64(COUNT_CELLS)).astype(np.int64), 1)
        cells = np.flatnonzero(counts)
        for start in range(0, len(cells), 1 << 16):
            part = cells[start : start + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"cell": part.astype(np.int32), "n": counts[part]})

    # 50 MB at most, whatever the size of the corpus.
    found = texts.mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_CELLS, np.uint32)
    counts[found.column("cell").to_numpy()] = np.minimum(found.column("n").to_numpy(), 2**32 - 1)
    return counts


def rare_runs(texts: DataFrame, similarity: float) -> DataFrame:
    """run, doc, root, size and reach: the rarest runs of each of ``texts`` (doc, root, text), of which
    documents that are alike enough share one.

    ``size`` is the document's number of runs and ``reach`` how many of them are not rarer than this one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(run_counts(texts))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in text_slices(batches):
            found = [(np.zeros(0, np.int64),) * 5]
            for doc, root, own in zip(batch.column("doc").to_pylist(), batch.column("root").to_pylist(), word_hashes(batch.column("text")), strict=True):
                runs = labelled_runs(own)
                often = counts[(runs % np.uint64(COUNT_CELLS)).astype(np.int64)]
                order = np.lexsort((runs, often))
                reach = len(runs) - np.arange(len(runs))
                keep = (reach >= similarity * len(runs) - 1e-6) & (often[order] > 1)
                n = int(keep.sum())
                found.append((runs[order][keep].view(np.int64), np.full(n, doc), np.full(n, root), np.full(n, len(runs)), reach[keep]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    names, types = ["run", "doc", "root", "size", "reach"], [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return texts.mapInArrow(rows, "run long, doc long, root long, size int, reach int")


def pairs_between_groups(texts: DataFrame, similarity: float, every: bool) -> DataFrame:
    """doc, other and needed: pairs of ``texts`` (doc, root, text) with different roots that can be alike enough.

    They are all such pairs if ``every``, or else one at most for each document and run.
    """
    runs = written(rare_runs(texts, similarity).select("run", F.struct("root", "doc", "size", "reach").alias("a")), "rare-runs")
    between = runs.groupBy("run").agg(F.min("a").alias("b"), F.max("a.root").alias("most")).where("b.root < most").select("run", "b")
    if every:
        runs = written(runs.join(between.select("run"), "run"), "shared-runs")
        between = runs.withColumnRenamed("a", "b")
    enough = F.least("a.reach", "b.reach") >= similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    return runs.join(between, "run").where((F.col("a.root") > F.col("b.root")) & enough).select("a.doc", F.col("b.doc").alias("other"), F.lit(every).alias("needed"))


def aligned_links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """root and other_root of the pairs (doc, other, root, other_root) whose texts are alike enough."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist(), strict=True):
                a, b = (labelled_runs(np.array([xxhash.xxh3_64_intdigest(w) for w in t.encode().split()], np.uint64)) for t in (a, b))
                keep.append(alignment_similarity(a, b, similarity) >= similarity)
            yield batch.select(["root", "other_root"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts, "doc").join(texts.toDF("other", "other_text"), "other")
    return both.select("root", "other_root", "text", "other_text").mapInArrow(verified, "root long, other_root long")


def joined_groups(groups: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``groups`` (doc, root) after joining those that have a pair (doc, other, place) of texts alike enough."""
    done, last = 0, pairs.agg(F.max("place")).head()[0] or 0
    while done < last:
        # More pairs of a document each time, if its group and the other's still differ.
        upto = PAIRS_AT_FIRST if not done else done * PAIRS_GROW
        due = pairs.where((F.col("place") > done) & (F.col("place") <= upto)).join(groups, "doc").join(groups.toDF("other", "other_root"), "other").where("root != other_root")
        links = written(aligned_links(due, texts, similarity), "links")
        done = upto
        if links.isEmpty():
            continue
        moved = components(links).toDF("root", "new_root")
        groups = written(groups.join(moved, "root", "left").select("doc", F.coalesce("new_root", "root").alias("root")), "groups")
    return groups


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and group_id, the smallest doc_id in its group, for every row of ``docs`` (doc_id, text).

    Documents are linked if their runs of five words, aligned in order, are alike to ``similarity``
    or more, or if their words are equal; groups are what links connect. Texts without words are
    equal. A row without an id is in a group only by equal words. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = written(sketches(texts), "sketches")
    equal = sketched.groupBy("words").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    met = written(bucket_pairs(equal.where("doc IS NOT NULL")), "met")
    pairs = written(_placed(met.where("other IS NOT NULL")), "pairs")
    nodes = met.select("doc").union(pairs.select("other")).distinct()
    near = written(texts.join(nodes, texts["doc_id"] == nodes["doc"], "left_semi").dropDuplicates(["doc_id"]).toDF("doc", "text"), "near-texts")
    groups = joined_groups(written(nodes.select("doc", F.col("doc").alias("root")), "groups"), pairs, near, similarity)
    # A document is in one bucket for each band at most, so its buckets fit a row.
    crowded = written(met.where("other IS NULL").groupBy("doc").agg(F.collect_set("bucket").alias("buckets")), "crowded")
    for every in (False, True):
        crowds = written(crowded.join(groups, "doc").select("doc", "root", F.explode("buckets").alias("bucket")), "crowds")
        mixed = crowds.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("bucket")
        apart = written(near.join(crowds.join(mixed, "bucket").select("doc", "root").distinct(), "doc"), "apart")
        if apart.isEmpty():
            break
        groups = joined_groups(groups, written(_placed(pairs_between_groups(apart, similarity, every)), "pairs"), near, similarity)
    firsts = equal.select("words", "doc").join(groups, "doc", "left").select("words", F.coalesce("root", "doc").alias("group_id"))
    return sketched.select("doc_id", "words").join(firsts, "words").select("doc_id", "group_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each group; all its columns stay.
    Rows without an id stay, too."""
    (gone,) = unused(docs, "gone")
    groups = near_duplicate_groups(docs, similarity).where("doc_id != group_id").select(F.col("doc_id").alias(gone))
    return docs.join(groups, docs["doc_id"].cast("long") == groups[gone], "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each of ``documents`` is in."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
