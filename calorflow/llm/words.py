"""Words of many texts at once, as numpy arrays, for use inside tasks.

White space is ASCII white space (space and the characters 9 to 13). A word is a run of any
other characters. Texts are handled in slices of bounded size, so memory does not depend on
how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Text i has the words ``vocab[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocab: pa.Array


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row; a null
    text becomes an empty one."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Words of each text, with every distinct word once in ``vocab``."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = pc.dictionary_encode(flat.filter(filled))
    return Words(coded.indices.to_numpy(), before[offsets - offsets[0]], coded.dictionary)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts`` and are ``lengths`` long, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)
