"""Values of slots in blocks, computed for many blocks at once inside Spark tasks.

Spark deals out and sorts the blocks (see :func:`calorflow.operators.series.dense_blocks`); the functions here
take them in Arrow batches and never hold more than some batches. A value is NULL where Arrow says so; in numpy it is NaN.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pyarrow as pa

_EXACT = Context(prec=60, rounding=ROUND_HALF_UP)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    """A row of values for each block."""
    return batch.column("_values").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(values: np.ndarray, there: np.ndarray) -> pa.Array:
    """A list for each row of ``values``, NULL where nothing is ``there``."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1), mask=~there.reshape(-1)))


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: column if n == name else batch.column(n) for n in batch.schema.names})


def _decimal_sum(values: np.ndarray) -> float:
    total = sum((Decimal(repr(v)).quantize(Decimal("1e-15"), context=_EXACT) for v in values.tolist() if v == v), Decimal(0))
    return float(total.quantize(Decimal("1e-14"), context=_EXACT))


def exact_means(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each row of a few values, and how many of them are not NULL, by the rules of
    :func:`calorflow.functions.timecols.exact_mean`."""
    there = ~np.isnan(values)
    count, known = there.sum(axis=1), np.where(there, values, 0.0)
    with np.errstate(all="ignore"):
        size, millionths = np.abs(known), np.rint(known * 1e6)
        short = (size < 1e8) & (millionths / 1e6 == known)
        total = np.where(short, millionths, 0.0).astype(np.int64).sum(axis=1) / 1e6
        largest = size.max(axis=1)
        exact = (largest >= 0.01) & (largest <= 1e18)
        for row in np.flatnonzero(exact & ~short.all(axis=1)):
            total[row] = _decimal_sum(values[row])
        plain = np.zeros(len(known))
        for column in known.T:
            plain = plain + column
        return np.where(exact, total, plain) / count, count


def minute_values(slots: int):
    """Turns the values of a block into those of its minutes of ``slots`` slots: the first one of a ``_counter``, else the mean."""

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = _values(batch)
            values = blocks.reshape(-1, slots)
            means, count = exact_means(values)
            first = values[np.arange(len(values)), np.argmax(~np.isnan(values), axis=1)]
            counter = np.repeat(batch.column("_counter").to_numpy(zero_copy_only=False), blocks.shape[1] // slots)
            found = np.where(counter, first, means).reshape(len(blocks), -1)
            yield _replaced(batch, "_values", _lists(found, (count > 0).reshape(found.shape)))

    return result


def _starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Positions at which the ``keys`` of sorted rows change, the first row included."""
    changed = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch.column(key).dictionary_encode("encode").indices.to_numpy()
        changed[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(changed)


def _whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of sorted rows that end where a series ends, with the positions of the first row of each series."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([*held, batch])
        starts = _starts(rows, keys)
        if starts[-1]:
            yield rows.slice(0, starts[-1]), starts[:-1]
        held = [rows.slice(starts[-1])]
    if held:
        yield held[0], np.zeros(1, np.int64)


def short_gaps_filled(gap: int, head: int, keys: Sequence[str]):
    """Fills gaps of at most ``gap`` slots on a line and NULLs among the first ``head`` slots from the next value there.
    Takes blocks sorted by ``keys`` and time, whose ``_slots`` follow each other without a break."""

    def filled(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        blocks = _values(rows)
        on_grid = (rows.column("_slots").to_numpy()[:, None] >> np.arange(blocks.shape[1])) & 1 == 1
        values = blocks[on_grid]
        ends = np.concatenate([[0], np.cumsum(on_grid.sum(axis=1))])
        edges = np.append(ends[starts], len(values))
        known, at = ~np.isnan(values), np.arange(len(values))
        missing = np.flatnonzero(~known)
        series = np.searchsorted(edges, missing, side="right") - 1
        begin, end = edges[series], edges[series + 1]
        before = np.maximum.accumulate(np.where(known, at, -1))[missing]
        after = np.minimum.accumulate(np.where(known, at, len(values))[::-1])[::-1][missing]
        inside = (before >= begin) & (after < end) & (after - before - 1 <= gap)
        first = ~inside & (after < end) & (missing - begin < head) & (after - begin < head)
        i, p, n = missing[inside], before[inside], after[inside]
        with np.errstate(all="ignore"):
            values[i] = values[p] + (values[n] - values[p]) * (i - p) / (n - p)
        values[missing[first]] = values[after[first]]
        known[i] = known[missing[first]] = True
        there = np.zeros(blocks.shape, bool)
        blocks, there[on_grid] = blocks.copy(), known
        blocks[on_grid] = values
        return _replaced(rows, "_values", _lists(blocks, there))

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_series(batches, keys):
            yield filled(rows, starts)

    return result
