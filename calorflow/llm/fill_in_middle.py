"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

All texts of a batch go through the same few Arrow steps. They are split into one array of characters,
each with the index of its text and its place there; the places give every character its role (prefix,
middle or suffix), and the characters of a role are joined again to one piece of each text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.words import text_slices
from calorflow.tables import read_table

#: Bytes of text handled at once; a text takes some thirty times its size while it is cut.
SLICE_BYTES = 1 << 20


class Marks(NamedTuple):
    """What stands before each piece. A text that holds one of them stays as it is."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def characters(texts: pa.Array) -> pa.ListArray:
    """The characters (code points) of each text. They share the bytes of ``texts``."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = data or pa.py_buffer(b"")
    inside = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
    begins = np.flatnonzero(inside & 0xC0 != 0x80).astype(np.int32) + edges[0]
    units = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, edges[-1]).astype(np.int32)), data)
    return pa.ListArray.from_arrays(np.searchsorted(begins, edges).astype(np.int32), units)


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Prefix, middle and suffix of each text; the middle has the characters from ``first`` to ``second``."""
    lists = characters(texts)
    units, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    offsets = lists.offsets.to_numpy()
    places = np.arange(len(units)) - offsets[parents]
    after_first, after_second = places >= first[parents], places >= second[parents]

    def piece(role: np.ndarray, sizes: np.ndarray) -> pa.Array:
        rebuilt = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), units.filter(pa.array(role)))
        return pc.binary_join(rebuilt, "")

    lengths = np.diff(offsets)
    return piece(~after_first, first), piece(after_first & ~after_second, second - first), piece(after_second, lengths - second)


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20, marks: Marks = Marks()) -> DataFrame:
    """doc_id, n (characters), form, prefix_chars, middle_chars and output of every row of ``docs`` (doc_id, text).

    ``share`` % of the texts are rearranged, ``suffix_first`` % of these in the form ``spm`` (suffix,
    prefix, middle), the others as ``psm``. All draws follow from ``seed`` and doc_id, so repeated rows
    get the same result. A text that is empty, null or holds one of the ``marks`` stays ``plain``. Other
    columns are not read, a null doc_id counts as an empty one, and an empty table gives no rows.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            texts = batch.column("text")
            h1, h2, h3, h4 = (batch.column(f"h{i}").to_numpy() for i in range(1, 5))
            n = pc.utf8_length(texts).to_numpy().astype(np.int64)
            marked = np.any([pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in marks], axis=0)
            plain = (n == 0) | marked | (h3 % 100 >= share)
            first, second = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
            prefix, middle, suffix = cut(texts, first, second)
            form = np.where(plain, "plain", np.where(h4 % 100 < suffix_first, "spm", "psm"))
            psm = pc.binary_join_element_wise(marks.prefix, prefix, marks.suffix, suffix, marks.middle, middle, "")
            spm = pc.binary_join_element_wise(marks.suffix, suffix, marks.prefix, prefix, marks.middle, middle, "")
            output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(form == "spm"), spm, psm))
            sizes = [pa.array(x, pa.int64(), mask=plain) for x in (first, second - first)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(form.tolist(), pa.string()), *sizes, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *draws)
    return rows.mapInArrow(rearranged, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(rearranged: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """Rows of ``fill_in_middle`` with the column ``restored``, the text in its first order."""
    schema = rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    blank, pattern = "".join(marks), "|".join(map(re.escape, marks))

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "output", SLICE_BYTES):
            output, form = batch.column("output"), batch.column("form")
            plain = pc.equal(form, "plain")
            # A rearranged text holds each mark once, so it falls into nothing and three pieces.
            pieces = pc.split_pattern_regex(pc.if_else(plain, blank, output), pattern)
            one, two, middle = (pc.list_element(pieces, i) for i in (1, 2, 3))
            suffix_first = pc.equal(form, "spm")
            text = pc.binary_join_element_wise(pc.if_else(suffix_first, two, one), middle, pc.if_else(suffix_first, one, two), "")
            yield batch.append_column("restored", pc.if_else(plain, output, text))

    return schema.mapInArrow(restored, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all ``documents`` and restore them; the cuts, and digests of both texts."""
    rows = restore(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
