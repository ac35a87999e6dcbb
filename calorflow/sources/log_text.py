"""Text of logger files, taken apart a line at a time inside Spark tasks.

The rules are those of :func:`calorflow.sources.logger.parsed_lines`, which also tells why a line is
rejected. Here only kept readings count, so the triples of a line are cut, checked and converted together.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# Value tokens that the modem channel and empty cells log instead of numbers; they read as NULL.
NULL_TOKENS = ["", "T-Mobile  NL", "LTE CAT M1", "False"]
HEADER_LINES = 4

_TOKEN = "(?:[-+]?[0-9]++(?:\\.[0-9]++)?+|" + "|".join(t for t in NULL_TOKENS if t) + "|)"
_TOKENS = re.compile(f"{_TOKEN}(?:;{_TOKEN})*+")
_TIME = re.compile("[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_STATUS = re.compile("[-+]?[0-9]+")
_LINE_END = re.compile("[\r\u0085\u2028\u2029]")
_NULLS = dict.fromkeys(NULL_TOKENS, float("nan"))
_EPOCH = dt.date(1970, 1, 1).toordinal()


class _Days(dict):
    """Seconds since the epoch at the start of a day ``yy/MM/dd``, None for days that do not exist."""

    def __missing__(self, day: str) -> int | None:
        try:
            found = (dt.date(2000 + int(day[:2]), int(day[3:5]), int(day[6:8])).toordinal() - _EPOCH) * 86400
        except ValueError:
            found = None
        self[day] = found
        return found


class _Statuses(dict):
    """Status codes of their texts, NaN for other texts."""

    def __missing__(self, text: str) -> float:
        code = int(text) if _STATUS.fullmatch(text.rstrip("\r")) else None
        self[text] = found = float("nan") if code is None or not -(2**31) <= code < 2**31 else float(code)
        return found


def _clean(line: str) -> str:
    return line.removesuffix("\r").removesuffix(";")


def _seconds(token: str, days: _Days) -> int | None:
    if not _TIME.fullmatch(token):
        return None
    day, h, m, s = days[token[:8]], int(token[9:11]), int(token[12:14]), int(token[15:17])
    return None if day is None or h > 23 or m > 59 or s > 59 else day + h * 3600 + m * 60 + s


@dataclass
class Readings:
    """Header and kept readings of one file, a list entry for each reading. ``at`` is the position of its
    signal in the header, ``triple`` that of its triple in the line."""

    header: list[list[str]] = field(default_factory=lambda: [[]] * HEADER_LINES)
    log_date: int | None = None
    line_no: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    seconds: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    at: list[int] = field(default_factory=list)
    triple: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    status: list[str] = field(default_factory=list)


def _places(nos: list[str], header: dict[str, int]) -> tuple[list[int], list[int]] | None:
    """Header positions of a line's signal numbers and which triples count: the last one of each number.
    None if a number is unknown."""
    if any(no not in header for no in nos):
        return None
    last = {no: i for i, no in enumerate(nos)}
    triples = [i for i, no in enumerate(nos) if last[no] == i]
    return [header[nos[i]] for i in triples], triples


def read_text(body: str) -> Readings:
    lines = body.replace("\r\n", "\n").split("\n")
    found = Readings([_clean(line).split(";")[1:] for line in (lines + [""] * HEADER_LINES)[:HEADER_LINES]])
    header = {no: i for i, no in reversed(list(enumerate(found.header[0])))}
    days, known, kept, first = _Days(), {}, [], True
    for line_no, line in enumerate(lines[HEADER_LINES:], HEADER_LINES + 1):
        if not line.startswith("D;"):
            continue
        line = _clean(line)
        fields = line.split(";")
        seconds = _seconds(fields[1], days) if len(fields) > 1 else None
        if first:
            found.log_date, first = None if seconds is None else seconds // 86400, False
        if len(fields) < 3 or len(fields) % 3 != 2 or seconds is None:
            continue
        nos, values, codes = fields[2::3], fields[3::3], fields[4::3]
        numbers = ";".join(nos)
        if numbers not in known:
            known[numbers] = _places(nos, header)
        if known[numbers] is None or not _TOKENS.fullmatch(";".join(values)):
            continue
        if ("\r" in line or not line.isascii()) and _LINE_END.search(line.split(";", 2)[2][:-1]):
            continue
        at, triples = known[numbers]
        if len(triples) < len(nos):
            values, codes = [values[i] for i in triples], [codes[i] for i in triples]
        found.at += at
        found.triple += triples
        found.value += [_NULLS[v] if v in _NULLS else float(v) for v in values]
        found.status += codes
        kept.append((line_no, seconds, len(at)))
    if kept:
        numbers, times, counts = np.array(kept, np.int64).T
        found.line_no, found.seconds = np.repeat(numbers, counts).astype(np.int32), np.repeat(times, counts)
    return found


def _bodies(batch: pa.RecordBatch) -> Iterator[Readings]:
    for body in batch.column("body").cast(pa.binary()):
        yield read_text((body.as_py() or b"").decode("utf-8", "replace"))


def _lists(parts: list, kind: pa.DataType) -> pa.Array:
    """A list for each of ``parts``, NaN as NULL."""
    flat = np.concatenate([np.asarray(p, np.float64 if pa.types.is_floating(kind) else None) for p in parts])
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, from_pandas=True).cast(kind))


#: Files whose readings are handed on together.
FILES_AT_ONCE = 32


def _few_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, FILES_AT_ONCE):
            yield batch.slice(start, FILES_AT_ONCE)


FILE_READINGS = (
    "log_date date, hdr_no array<string>, hdr_name array<string>, hdr_unit array<string>, hdr_tag array<string>, "
    "line_nos array<int>, times array<timestamp>, ats array<int>, triples array<int>, vals array<double>, statuses array<int>"
)


def file_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The readings of each file in arrays, see ``FILE_READINGS``."""
    for batch in _few_files(batches):
        files, codes = list(_bodies(batch)), _Statuses()
        strings = pa.list_(pa.string())
        columns = {
            "log_date": pa.array([f.log_date for f in files], pa.int32()).cast(pa.date32()),
            **{name: pa.array([f.header[i] for f in files], strings) for i, name in enumerate(["hdr_no", "hdr_name", "hdr_unit", "hdr_tag"])},
            "line_nos": _lists([f.line_no for f in files], pa.int32()),
            "times": _lists([f.seconds * 1_000_000 for f in files], pa.timestamp("us", "UTC")),
            "ats": _lists([np.array(f.at, np.int32) for f in files], pa.int32()),
            "triples": _lists([np.array(f.triple, np.int32) for f in files], pa.int32()),
            "vals": _lists([f.value for f in files], pa.float64()),
            "statuses": _lists([np.array([codes[text] for text in f.status], np.float64) for f in files], pa.int32()),
        }
        others = {name: batch.column(name) for name in batch.schema.names if name != "body"}
        yield pa.RecordBatch.from_pydict(others | columns)


FILE_BLOCKS = "signal string, _start long, _seen int, _values array<double>, _lines array<int>"


def file_blocks(step: int, width: int):
    """Slots of ``step`` seconds of each file, in blocks of ``width``: for each signal the last value that is not
    NULL in the file, and the line that it is from."""

    def blocks(found: Readings):
        names = {name: i for i, name in enumerate(dict.fromkeys(found.header[1]))}
        signals = np.array([names[name] for name in found.header[1]], np.int64)[np.array(found.at, np.int64)]
        slot = (found.seconds + step // 2) // step
        rows, row = np.unique(slot // width * len(names) + signals, return_inverse=True)
        value = np.array(found.value, np.float64)
        seen = np.zeros((len(rows), width), bool)
        seen[row, slot % width] = True
        values, lines = np.full(seen.shape, np.nan), np.zeros(seen.shape, np.int32)
        # Of values for the same slot the last one stays.
        there = ~np.isnan(value)
        cells = row[there], slot[there] % width
        values[cells], lines[cells] = value[there], found.line_no[there]
        start = rows // max(len(names), 1) * width * step * 1_000_000
        return [list(names)[i] for i in rows % max(len(names), 1)], start, seen @ (1 << np.arange(width)), values, lines

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_files(batches):
            parts = [blocks(found) for found in _bodies(batch)]
            file = pa.array(np.repeat(np.arange(len(parts)), [len(p[1]) for p in parts]))
            offsets = pa.array(np.arange(len(file) + 1, dtype=np.int32) * width)
            start, seen, values, lines = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
            yield pa.RecordBatch.from_pydict(
                {name: batch.column(name).take(file) for name in batch.schema.names if name != "body"}
                | {
                    "signal": pa.array([name for p in parts for name in p[0]], pa.string()),
                    "_start": pa.array(start.astype(np.int64)),
                    "_seen": pa.array(seen.astype(np.int32)),
                    "_values": pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), from_pandas=True)),
                    "_lines": pa.ListArray.from_arrays(offsets, pa.array(lines.reshape(-1))),
                }
            )

    return result
