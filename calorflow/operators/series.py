"""Keyed 15 s series: snapping, densifying, local time and row-level repairs.

A *long* series has one row per (key…, ts, value); the usual key is (site, signal). Window
operators work on chunks of a series (:mod:`calorflow.operators.chunks`), so a long history
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorflow.functions.dims import small
from calorflow.functions.signals import GAS_IN_PRESSURE, GAS_IN_TEMP, is_counter, is_interpolable_gauge
from calorflow.functions.timecols import (
    SLOT_SECONDS,
    epoch,
    from_epoch,
    local_date,
    snap_slot,
    to_local,
)
from calorflow.operators.blocks import short_gaps_filled
from calorflow.operators.chunks import nearest_values, neighbours, overlapping, own_rows, running_maximum

SERIES_KEYS = ("site", "signal")


def _w(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


# ---------------------------------------------------------------- snapping and grid


#: Slots that are grouped and shuffled as one row: five minutes of 15 s slots.
BLOCK_SLOTS = 20


def _blocks(ts: Column, step: int) -> tuple[Column, Column]:
    """Start of the block in microseconds since the epoch, and the position of ``ts`` in it. Times that are not
    on the grid have blocks of their own, shifted in the same way."""
    us, width = F.unix_micros(ts), F.lit(step * 1_000_000)
    at = F.pmod(((us - F.pmod(us, width)) / width).cast("long"), F.lit(BLOCK_SLOTS))
    return us - at * width, at.cast("int")


def _by_slot(aggregate) -> Column:
    """An array with the result of ``aggregate(condition)`` for each slot of a block."""
    return F.array(*[aggregate(F.col("_at") == i) for i in range(BLOCK_SLOTS)])


def _slots(found: Column) -> Column:
    """Bits of the slots of a block for which ``found`` holds."""
    return F.coalesce(F.bit_or(F.when(found, F.expr("shiftleft(1, _at)"))), F.lit(0))


def _slot_time(step: int) -> Column:
    return F.timestamp_micros(F.col("_start") + F.col("_at") * F.lit(step * 1_000_000))


def _has_slot(slots: str) -> Column:
    return F.expr(f"shiftright({slots}, _at) & 1") == 1


def snap_to_grid(readings: DataFrame, step: int = SLOT_SECONDS, read_at: str | None = None, in_blocks: bool = False) -> DataFrame:
    """Round times to the nearest ``step`` and keep, per (site, slot, signal), the last
    non-null value in arrival order (received_at, file_name, line_no).

    ``read_at`` names a further column for the exact time of the latest reading of the slot.
    ``in_blocks`` leaves the slots in blocks, a compact form that :func:`densify_grid` takes, too.

    Readings are first reduced within their file to a row for each block of slots, which takes
    numbers only and mostly happens before the shuffle. Then the few files of a block are merged.
    """
    start, at = _blocks(snap_slot(F.col("ts_utc"), step), step)
    rows = readings.select("site", "signal", "received_at", "file_name", "line_no", "value", "ts_utc", start.alias("_start"), at.alias("_at"))
    blocks = ["site", "signal", "_start"]
    in_file = rows.groupBy(*blocks, "received_at", "file_name").agg(
        _slots(F.lit(True)).alias("_seen"),
        _by_slot(lambda here: F.max_by("value", F.when(here & F.col("value").isNotNull(), F.col("line_no")))).alias("_values"),
        *([_by_slot(lambda here: F.max(F.when(here, F.col("ts_utc")))).alias("_times")] if read_at else []),
    )

    def merged(column: str, choose) -> Column:
        """The arrays of a block's files, merged in order of arrival."""
        first, others = F.col("_files")[0][column], F.slice("_files", 2, F.size("_files"))
        return F.when(F.size("_files") == 1, first).otherwise(F.aggregate(others, first, lambda kept, file: F.zip_with(kept, file[column], choose)))

    arrays = ["_values", *(["_times"] if read_at else [])]
    files = in_file.groupBy(*blocks).agg(
        F.bit_or("_seen").alias("_seen"), F.sort_array(F.collect_list(F.struct("received_at", "file_name", *arrays))).alias("_files")
    )
    last = merged("_values", lambda kept, later: F.coalesce(later, kept))
    latest = [merged("_times", lambda kept, later: F.greatest(later, kept)).alias("_times")] if read_at else []
    snapped = files.select(*blocks, "_seen", last.alias("_values"), *latest)
    if in_blocks:
        return snapped
    slots = snapped.select("*", F.posexplode("_values").alias("_at", "value"))
    return slots.where(_has_slot("_seen")).select(
        "site", _slot_time(step).alias("ts_utc"), "signal", "value", *([F.get("_times", F.col("_at")).alias(read_at)] if read_at else [])
    )


def merge_blocks(files: DataFrame) -> DataFrame:
    """Slots in blocks as :func:`snap_to_grid` gives them, from those of single files (:func:`calorflow.sources.logger.slot_blocks`).

    Most blocks come from one file. Of others, each slot takes the last value in arrival order; lines only
    matter where files of one name arrived at the same time."""
    found = files.groupBy("site", "signal", "_start").agg(
        F.bit_or("_seen").alias("_seen"), F.collect_list(F.struct("received_at", "file_name", "_lines", "_values")).alias("_files")
    )

    def last(at: Column) -> Column:
        readings = F.transform("_files", lambda f: F.struct(f["received_at"], f["file_name"], F.get(f["_lines"], at), F.get(f["_values"], at).alias("value")))
        return F.array_max(F.filter(readings, lambda r: r["value"].isNotNull()))["value"]

    arrivals = F.transform("_files", lambda f: F.struct(f["received_at"], f["file_name"]))
    in_order = F.transform(F.array_sort("_files"), lambda f: f["_values"])
    later = F.aggregate(F.slice(in_order, 2, F.size(in_order)), in_order[0], lambda kept, new: F.zip_with(kept, new, lambda a, b: F.coalesce(b, a)))
    by_line = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SLOTS - 1)), last)
    values = F.when(F.size("_files") == 1, F.col("_files")[0]["_values"]).when(F.size(F.array_distinct(arrivals)) == F.size("_files"), later).otherwise(by_line)
    return found.select("site", "signal", "_start", "_seen", values.alias("_values"))


def list_slots(blocks: DataFrame, step: int = SLOT_SECONDS) -> DataFrame:
    """Slots in blocks as one row for each slot."""
    slots = blocks.select("*", F.posexplode("_values").alias("_at", "value"))
    return slots.where(_has_slot("_seen")).select("site", _slot_time(step).alias("ts_utc"), "signal", "value")


def site_spans(series: DataFrame, ts: str = "ts_utc") -> DataFrame:
    """First and last time per site, and the sorted set of the site's signal names.

    The signal set is bounded by the loggers' header width, so carrying it as an array
    keeps the later expansion a narrow ``explode`` instead of a join on ``site`` alone
    (which would route a whole hot site through one task).
    """
    signals = series.groupBy("site", "signal").agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    return signals.groupBy("site").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.array_sort(F.collect_set("signal")).alias("signals"),
    )


def _block_spans(blocks: DataFrame, step: int) -> DataFrame:
    """:func:`site_spans` of slots in blocks, from the first and the last bit of each."""
    width = F.lit(step * 1_000_000)
    first, last = F.expr("bit_count((_seen & -_seen) - 1)"), F.expr("length(bin(_seen)) - 1")
    signals = blocks.groupBy("site", "signal").agg(F.min(F.col("_start") + first * width).alias("_from"), F.max(F.col("_start") + last * width).alias("_to"))
    return signals.groupBy("site").agg(
        F.timestamp_micros(F.min("_from")).alias("first_ts"), F.timestamp_micros(F.max("_to")).alias("last_ts"), F.array_sort(F.collect_set("signal")).alias("signals")
    )


def _day_chunks(spans: DataFrame, step: int) -> DataFrame:
    """One generator row per (site, UTC day) of each span, spread over the cluster."""
    day = 86400
    days = spans.select(
        "*",
        epoch(F.col("first_ts")).alias("t0"),
        epoch(F.col("last_ts")).alias("t1"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("t0") / day) * day, F.floor(F.col("t1") / day) * day, F.lit(day))).alias("d0"),
    )
    # First slot of the day on the site's own step phase (the first slot is on the grid).
    lo = F.greatest(F.col("t0"), F.col("t0") + F.ceil((F.col("d0") - F.col("t0")) / F.lit(step)) * F.lit(step))
    hi = F.least(F.col("t1"), F.col("d0") + F.lit(day - 1))
    return days.repartition("site", "d0").select("*", lo.alias("lo"), hi.alias("hi"))


def site_grid(spans: DataFrame, step: int = SLOT_SECONDS) -> DataFrame:
    """Every ``step`` slot from each site's first to last time, inclusive.

    Generated per (site, day) so that a multi-year span becomes many small generator rows
    instead of one row exploding into millions of slots inside a single task.
    """
    return (
        _day_chunks(spans, step)
        .select("site", F.explode(F.sequence("lo", "hi", F.lit(step))).alias("t"))
        .select("site", from_epoch(F.col("t")).alias("ts_utc"))
    )


def signal_grid(spans: DataFrame, step: int = SLOT_SECONDS) -> DataFrame:
    """Every (site, signal, block of slots) of the dense series, generated per (site, day), with the bits
    of the slots that lie in the span."""
    width = step * 1_000_000
    days = _day_chunks(spans, step).where("lo <= hi")
    begin, _ = _blocks(from_epoch(F.col("lo")), step)
    blocks = days.select("site", "signals", "lo", "hi", F.explode(F.sequence(begin, F.col("hi") * 1_000_000, F.lit(width * BLOCK_SLOTS))).alias("_start"))

    def position(t: str) -> Column:
        return F.floor((F.col(t) * 1_000_000 - F.col("_start")) / width).cast("int")

    first, last = F.greatest(position("lo"), F.lit(0)), F.least(position("hi"), F.lit(BLOCK_SLOTS - 1))
    return blocks.select("site", "_start", "signals", first.alias("_first"), last.alias("_last")).select(
        "site", F.explode("signals").alias("signal"), "_start", F.expr("shiftleft(1, _last + 1) - shiftleft(1, _first)").alias("_grid")
    )


def dense_blocks(snapped: DataFrame, step: int = SLOT_SECONDS, reach: DataFrame | None = None) -> DataFrame:
    """The dense series in blocks of slots: the bits of those snapped and of those on the grid, and their values."""
    blocked = "_values" in snapped.columns
    spans = _block_spans(snapped, step) if blocked else site_spans(snapped)
    if reach is not None:
        spans = spans.join(reach, "site", "left").select(
            "site", F.least("first_ts", "from_ts").alias("first_ts"), F.greatest("last_ts", "to_ts").alias("last_ts"), "signals"
        )
    if blocked:
        return _with_empty_blocks(snapped, spans, step)
    start, at = _blocks(F.col("ts_utc"), step)
    values = snapped.select("site", "signal", start.alias("_start"), at.alias("_at"), "value")
    return values.unionByName(signal_grid(spans, step), allowMissingColumns=True).groupBy("site", "signal", "_start").agg(
        _slots(F.col("_at").isNotNull()).alias("_present"),
        F.coalesce(F.bit_or("_grid"), F.lit(0)).alias("_grid"),
        _by_slot(lambda here: F.max(F.when(here, F.col("value")))).alias("_values"),
    )


def _with_empty_blocks(snapped: DataFrame, spans: DataFrame, step: int) -> DataFrame:
    """Dense blocks from snapped ones, which stay where they are: only the names of blocks are shuffled, to find those without any value."""
    width = step * 1_000_000
    # One row for each site.
    edges = F.broadcast(spans.select(F.col("site").alias("_site"), F.unix_micros("first_ts").alias("_from"), F.unix_micros("last_ts").alias("_to")))
    first = F.greatest(F.floor((F.col("_from") - F.col("_start")) / width), F.lit(0)).cast("int").alias("_first")
    last = F.least(F.floor((F.col("_to") - F.col("_start")) / width), F.lit(BLOCK_SLOTS - 1)).cast("int").alias("_last")
    logged = snapped.join(edges, F.col("site").eqNullSafe(F.col("_site"))).select("site", "signal", "_start", "_seen", "_values", first, last)
    logged = logged.select("site", "signal", "_start", F.col("_seen").alias("_present"), F.expr("shiftleft(1, _last + 1) - shiftleft(1, _first)").alias("_grid"), "_values")
    keys = ("site", "signal", "_start")
    names = snapped.select(*[F.col(k).alias(f"_of_{k}") for k in keys])
    empty = signal_grid(spans, step).join(names, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]), "left_anti")
    nothing = F.array_repeat(F.lit(None).cast("double"), BLOCK_SLOTS)
    return logged.unionByName(empty.select(*keys, F.lit(0).alias("_present"), "_grid", nothing.alias("_values")))


def in_blocks(dense: DataFrame) -> bool:
    """Whether a dense series is still in blocks, see :func:`dense_blocks`."""
    return "_grid" in dense.columns


def value_bits(holds) -> Column:
    """Bits of the slots of a block for whose value ``holds``."""
    bits = [F.when(holds(F.get("_values", F.lit(i))), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(BLOCK_SLOTS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _null_slots() -> Column:
    return F.expr("_present | _grid").bitwiseAND(F.bitwise_not(value_bits(lambda v: v.isNotNull())))


def _bits_of(bits: Column, where: Column | None = None) -> Column:
    """Bits of all signals of a block together."""
    return F.coalesce(F.bit_or(bits if where is None else F.when(where, bits)), F.lit(0))


def _each_slot(blocks: DataFrame, slots: str) -> DataFrame:
    """A row with ``ts_utc`` for each of the ``slots`` of a block."""
    listed = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SLOTS - 1))).alias("_at"))
    return listed.where(_has_slot(slots)).withColumn("ts_utc", _slot_time(SLOT_SECONDS))


def densify_grid(snapped: DataFrame, step: int = SLOT_SECONDS, with_presence: bool = False, reach: DataFrame | None = None) -> DataFrame:
    """Dense series: for every signal of a site, one row per slot from the site's first to
    last slot; NULL where nothing was snapped. ``present`` (optional) marks snapped rows.
    ``reach`` (site, from_ts, to_ts) extends the grid of sites that log before or after the
    part given.

    The grid is generated per (site, day) in blocks of slots and merged with the snapped values by a
    union and one aggregation on the full (site, signal, block) key: a single hash shuffle
    on a high-cardinality key, with map-side combining, instead of a two-sided join. Single slots
    are only listed after it.
    """
    return list_dense(dense_blocks(snapped, step, reach), step, with_presence)


def list_dense(blocks: DataFrame, step: int = SLOT_SECONDS, with_presence: bool = False) -> DataFrame:
    """A dense series in blocks as one row for each slot."""
    slots = blocks.select("site", "signal", "_start", "_present", "_grid", F.posexplode("_values").alias("_at", "value"))
    dense = slots.where(_has_slot("(_present | _grid)")).select(
        "site", "signal", _slot_time(step).alias("ts_utc"), "value", _has_slot("_present").alias("present")
    )
    return dense if with_presence else dense.drop("present")


# ---------------------------------------------------------------- local time


def local_time_window(series: DataFrame, start_date=None, end_date=None, ts: str = "ts_utc") -> DataFrame:
    """Add ``ts_local`` (Amsterdam wall clock) and keep [start 00:00, end + 1 day) local."""
    out = series.withColumn("ts_local", to_local(F.col(ts)))
    if start_date is not None:
        out = out.where(F.col("ts_local") >= F.to_timestamp_ntz(F.lit(str(start_date))))
    if end_date is not None:
        out = out.where(F.col("ts_local") < F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(str(end_date))), 1)))
    return out


def dst_dedup(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per (keys, ts_local): the earliest ``ts_utc`` wins in the repeated hour."""
    other = [c for c in series.columns if c not in (*keys, "ts_local", "ts_utc")]
    row = F.struct("ts_utc", *other)
    agg = series.groupBy(*keys, "ts_local").agg(F.min_by(row, F.col("ts_utc")).alias("r"))
    return agg.select(*keys, "ts_local", "r.ts_utc", *[F.col(f"r.{c}").alias(c) for c in other])


# ---------------------------------------------------------------- audits and flags


def order_audit(lines: DataFrame, file: Sequence[str] = ("site", "file_name")) -> DataFrame:
    """Accepted lines whose time is earlier than the previous accepted line of the same ``file``."""
    w = Window.partitionBy(*file).orderBy("line_no")
    return lines.withColumn("prev_ts_utc", F.lag("ts_utc").over(w)).where(F.col("ts_utc") < F.col("prev_ts_utc"))


def is_mapped(signal: Column) -> Column:
    """Signals the missing flags consider: all but the modem and water-meter totals."""
    return (signal != F.lit("Modem Network")) & ~signal.endswith("FlowTotal")


def missing_flags(dense: DataFrame) -> DataFrame:
    """Per (site, slot): any mapped signal NULL, ignoring Eastron02 (missing1) and also
    ignoring the water meters (missing2)."""
    sig = F.col("signal")
    if in_blocks(dense):
        mapped = is_mapped(sig) & ~sig.startswith("Eastron02")
        blocks = dense.select("site", "signal", "_start", F.expr("_present | _grid").alias("_all"), _null_slots().alias("_null")).groupBy("site", "_start").agg(
            _bits_of(F.col("_all")).alias("_all"),
            _bits_of(F.col("_null"), mapped).alias("_missing1"),
            _bits_of(F.col("_null"), mapped & ~sig.startswith("Belimo")).alias("_missing2"),
        )
        return _each_slot(blocks, "_all").select("site", "ts_utc", _has_slot("_missing1").alias("missing1"), _has_slot("_missing2").alias("missing2"))
    null = F.col("value").isNull() & is_mapped(sig) & ~sig.startswith("Eastron02")
    return dense.groupBy("site", "ts_utc").agg(
        F.bool_or(null).alias("missing1"),
        F.bool_or(null & ~sig.startswith("Belimo")).alias("missing2"),
    )


def missing_profile(dense: DataFrame) -> DataFrame:
    """Per (site, local day, signal): slots, NULL slots and their fraction (3 decimals)."""
    from calorflow.functions.timecols import round_half_even

    if in_blocks(dense):
        # No local day begins within a block.
        days = dense.groupBy("site", local_date(F.timestamp_micros("_start")).alias("day"), "signal")
        counts = days.agg(F.sum(F.bit_count(F.expr("_present | _grid"))).alias("slots"), F.sum(F.bit_count(_null_slots())).alias("nulls"))
    else:
        days = dense.groupBy("site", local_date(F.col("ts_utc")).alias("day"), "signal")
        counts = days.agg(F.count(F.lit(1)).alias("slots"), F.count_if(F.col("value").isNull()).alias("nulls"))
    return (
        counts.withColumn("fraction", round_half_even(F.col("nulls") / F.col("slots"), 3))
    )


def null_streaks(dense: DataFrame, threshold: int = 5, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc") -> DataFrame:
    """Maximal runs of consecutive NULLs per series: the last value before a run tells it from others."""
    runs = (
        neighbours(dense, keys, ts, F.lit(0))
        .where(F.col("value").isNull())
        .groupBy(*keys, F.col("_prev.rn").alias("island"))
        .agg(F.min(ts).alias("run_start"), F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("length"))
    )
    return runs.select(*keys, "run_start", "run_end", "length", (F.col("length") >= threshold).alias("long"))


# ---------------------------------------------------------------- gap filling


_HELPERS = ("_rn", "_x", "_prev", "_next")


def _linear(prev_pos: Column, prev_v: Column, next_pos: Column, next_v: Column, pos: Column) -> Column:
    return prev_v + (next_v - prev_v) * (pos - prev_pos) / (next_pos - prev_pos)


def fill_short_gaps(
    series: DataFrame, gap: int = 20, head: int = 20, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc", step: int = SLOT_SECONDS
) -> DataFrame:
    """:func:`interpolate_gaps` and then :func:`backfill_head`, in one pass over a dense series with a row
    every ``step`` seconds, or with its slots in blocks, which then stay in blocks."""
    if in_blocks(series):
        return _fill_blocks(series, gap, head, step)
    part = [*keys, "_chunk"]
    df = nearest_values(overlapping(series, ts, (max(gap, head) + 1) * step), part, ts, F.lit(0))
    interior = F.when(F.col("_next.rn") - F.col("_prev.rn") - 1 <= gap, _linear(F.col("_prev.rn"), F.col("_prev.v"), F.col("_next.rn"), F.col("_next.v"), F.col("_rn")))
    # Only at the head of the series is a chunk not preceded by as many rows.
    first = F.when((F.col("_rn") <= head) & (F.col("_next.rn") <= head), F.col("_next.v"))
    return own_rows(df.withColumn("value", F.coalesce("value", interior, first)).drop(*_HELPERS))


def _fill_blocks(dense: DataFrame, gap: int, head: int, step: int) -> DataFrame:
    keys, width = (*SERIES_KEYS, "_chunk"), BLOCK_SLOTS * step
    around = -(-(max(gap, head) + 1) // BLOCK_SLOTS) * width
    parts = overlapping(dense.withColumn("_ts", F.timestamp_micros("_start")), "_ts", around).drop("_ts").withColumn("_slots", F.expr("_present | _grid"))
    parts = parts.repartition(*keys).sortWithinPartitions(*keys, "_start")
    return own_rows(parts.mapInArrow(short_gaps_filled(gap, head, keys), parts.schema)).select(dense.columns)


def interpolate_gaps(series: DataFrame, limit: int = 20, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc", step: int = SLOT_SECONDS) -> DataFrame:
    """Fill interior NULL runs of at most ``limit`` rows linearly by position; longer runs
    and the edges stay NULL. Non-null values never change."""
    return fill_short_gaps(series, limit, 0, keys, ts, step)


def backfill_head(series: DataFrame, n: int = 20, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc", step: int = SLOT_SECONDS) -> DataFrame:
    """NULLs among the first ``n`` rows take the next non-null value if it is also there."""
    return fill_short_gaps(series, 0, n, keys, ts, step)


def interpolate_time(
    series: DataFrame, limit: int | None = None, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc"
) -> DataFrame:
    """Time-weighted fill: interior NULLs on the line in time between their neighbours,
    trailing NULLs hold the last value, leading NULLs stay. ``limit`` fills only the first
    N NULLs of each gap."""
    df = neighbours(series, keys, ts, F.unix_micros(F.col(ts)).cast("double"))
    interior = _linear(F.col("_prev.x"), F.col("_prev.v"), F.col("_next.x"), F.col("_next.v"), F.col("_x"))
    fill = F.when(F.col("_prev").isNotNull(), F.coalesce(F.when(F.col("_next").isNotNull(), interior), F.col("_prev.v")))
    if limit is not None:
        fill = F.when(F.col("_rn") - F.col("_prev.rn") <= limit, fill)
    return df.withColumn("value", F.coalesce(F.col("value"), fill)).drop(*_HELPERS)


def fill_all_gaps(series: DataFrame, keys: Sequence[str] = ("site",), ts: str = "minute") -> DataFrame:
    """Fill every NULL: interior runs linearly by position, edges from the nearest value."""
    df = neighbours(series, keys, ts, F.lit(0))
    interior = _linear(F.col("_prev.rn"), F.col("_prev.v"), F.col("_next.rn"), F.col("_next.v"), F.col("_rn"))
    fill = F.coalesce(
        F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), interior),
        F.col("_next.v"),
        F.col("_prev.v"),
    )
    return df.withColumn("value", F.coalesce(F.col("value"), fill)).drop(*_HELPERS)


# ---------------------------------------------------------------- masks and row filters


DEFAULT_GAS_LIMITS = {GAS_IN_TEMP: (-5.0, 100.0), GAS_IN_PRESSURE: (-2.0, 70.0)}


def range_mask(series: DataFrame, limits: dict | None = None) -> DataFrame:
    """NULL values outside inclusive per-signal limits; other signals pass unchanged."""
    limits = DEFAULT_GAS_LIMITS if limits is None else limits
    v = F.col("value")
    cond = None
    for signal, (lo, hi) in limits.items():
        case = (F.col("signal") == F.lit(signal)) & ~v.between(F.lit(lo), F.lit(hi))
        cond = case if cond is None else cond | case
    return series.withColumn("value", F.when(F.coalesce(cond, F.lit(False)), F.lit(None).cast("double")).otherwise(v))


def drop_empty_rows(dense_with_presence: DataFrame) -> DataFrame:
    """Grid slots kept: something was snapped there, or inlet gas pressure or temperature
    is non-null. ``kept_signals`` counts the slot's non-null values."""
    sig = F.col("signal")
    gas = (sig == F.lit(GAS_IN_PRESSURE)) | (sig == F.lit(GAS_IN_TEMP))
    if in_blocks(dense_with_presence):
        blocks = dense_with_presence.groupBy("site", "_start").agg(
            _bits_of(F.col("_present")).bitwiseOR(_bits_of(value_bits(lambda v: v.isNotNull()), gas)).alias("_kept"),
            F.array(*[F.count(F.get("_values", F.lit(i))).cast("int") for i in range(BLOCK_SLOTS)]).alias("_counts"),
        )
        return _each_slot(blocks, "_kept").select("site", "ts_utc", F.get("_counts", F.col("_at")).alias("kept_signals"))
    slots = dense_with_presence.groupBy("site", "ts_utc").agg(
        F.bool_or("present").alias("present"),
        F.bool_or(gas & F.col("value").isNotNull()).alias("gas"),
        F.count("value").cast("int").alias("kept_signals"),
    )
    return slots.where(F.col("present") | F.col("gas")).select("site", "ts_utc", "kept_signals")


# Lower floors of the water-meter totals and the upper limit of meter 01.
IMPLAUSIBLE_FLOORS = {"Belimo01 FlowTotal": 1e4, "Belimo02 FlowTotal": 1e3, "Belimo03 FlowTotal": 1e3}
IMPLAUSIBLE_CEILINGS = {"Belimo01 FlowTotal": 1e8}


def drop_implausible_rows(dense: DataFrame, floors: dict | None = None, ceilings: dict | None = None) -> DataFrame:
    """Grid slots kept: no water-meter total below its floor or above its ceiling."""
    floors = IMPLAUSIBLE_FLOORS if floors is None else floors
    ceilings = IMPLAUSIBLE_CEILINGS if ceilings is None else ceilings
    sig = F.col("signal")

    def bad(v: Column) -> Column:
        found = F.lit(False)
        for name, lo in floors.items():
            found = found | ((sig == F.lit(name)) & (v < F.lit(lo)))
        for name, hi in ceilings.items():
            found = found | ((sig == F.lit(name)) & (v > F.lit(hi)))
        return found

    if in_blocks(dense):
        blocks = dense.groupBy("site", "_start").agg(
            _bits_of(F.expr("_present | _grid")).bitwiseAND(F.bitwise_not(_bits_of(value_bits(bad), sig.isin(*floors, *ceilings)))).alias("_kept")
        )
        return _each_slot(blocks, "_kept").select("site", "ts_utc")
    slots = dense.groupBy("site", "ts_utc").agg(F.bool_or(F.coalesce(bad(F.col("value")), F.lit(False))).alias("bad"))
    return slots.where(~F.col("bad")).select("site", "ts_utc")


# ---------------------------------------------------------------- counters


def counter_repair(counters: DataFrame, reset_on_null: bool = True, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc") -> DataFrame:
    """Non-decreasing counters: a value below the running maximum of earlier values since
    the last NULL becomes NULL; then NULLs are filled in time (interpolate_time)."""
    return interpolate_time(_rising(counters, reset_on_null, keys, ts), None, keys, ts)


def _rising(counters: DataFrame, reset_on_null: bool, keys: Sequence[str], ts: str) -> DataFrame:
    """Counters without the values below an earlier one."""
    df = running_maximum(counters, keys, ts, reset_on_null)
    return df.withColumn("value", F.when(F.coalesce(F.col("value") >= F.col("_max"), F.lit(True)), F.col("value"))).drop("_max")


def counter_combine(repaired: DataFrame, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts_utc") -> DataFrame:
    """Counter reading used downstream: edges take the first / last valid value; a series
    with no value is 0 throughout. The signal gets the ``_actual`` suffix."""
    df = neighbours(repaired, keys, ts, F.lit(0))
    lead_in = F.col("_prev").isNull()
    trail = F.col("_next").isNull()
    none = lead_in & trail
    value = F.coalesce(
        F.col("value"),
        F.when(none, F.lit(0.0)),
        F.when(lead_in, F.col("_next.v")),
        F.when(trail, F.col("_prev.v")),
    )
    out = df.withColumn("value", value).drop(*_HELPERS)
    if "signal" in keys:
        out = out.withColumn("signal", F.concat(F.col("signal"), F.lit("_actual")))
    return out


def counter_delta(minutes: DataFrame, keys: Sequence[str] = SERIES_KEYS, ts: str = "minute") -> DataFrame:
    """Forward increment of the carried-forward counter; the last minute, and minutes where
    either side is NULL, give 0. The signal gets the ``_diff`` suffix."""
    df = neighbours(minutes, keys, ts, F.lit(0), strictly=True)
    # Without a value in the next row the carried-forward counter stands still.
    delta = F.when(F.col("_next.rn") == F.col("_rn") + 1, F.col("_next.v") - F.col("_prev.v"))
    out = df.withColumn("delta", F.coalesce(delta, F.lit(0.0))).drop("value", *_HELPERS)
    if "signal" in keys:
        out = out.withColumn("signal", F.concat(F.col("signal"), F.lit("_diff")))
    return out


def counter_rate(dense_counters: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Legacy rate: counters sampled on the whole minute, every minute between the first
    and last sample present, backward increment (NULL -> 0) and that times 60."""
    sampled = dense_counters.where(F.second("ts_utc") == 0).select(*keys, F.col("ts_utc").alias("minute"), "value")
    spans = sampled.groupBy(*keys).agg(epoch(F.min("minute")).alias("t0"), epoch(F.max("minute")).alias("t1"))
    day = 86400
    days = spans.select(
        *keys, "t0", "t1", F.explode(F.sequence(F.floor(F.col("t0") / day) * day, F.floor(F.col("t1") / day) * day, F.lit(day))).alias("d0")
    )
    lo = F.greatest(F.col("t0"), F.col("d0"))
    hi = F.least(F.col("t1"), F.col("d0") + F.lit(day - 60))
    grid = days.select(*keys, F.explode(F.sequence(lo, hi, F.lit(60))).alias("t")).select(*keys, from_epoch(F.col("t")).alias("minute"))
    full = grid.join(sampled, [*keys, "minute"], "left")
    w = _w(keys, "minute")
    inc = F.coalesce(F.col("value") - F.lag("value").over(w), F.lit(0.0))
    return full.select(*keys, "minute", inc.alias("increment")).withColumn("rate_per_hour", F.col("increment") * 60)


def counters_only(series: DataFrame) -> DataFrame:
    return series.where(is_counter(F.col("signal")))


# ---------------------------------------------------------------- repairs together


def repaired_gauges(dense: DataFrame, gap: int = 20, head: int = 20) -> DataFrame:
    """The gauges of a dense series: short gaps and the head filled, implausible inlet gas blanked."""
    gauges = dense.where(is_interpolable_gauge(F.col("signal")))
    return range_mask(fill_short_gaps(gauges, gap, head))


def repaired_counters(dense: DataFrame) -> DataFrame:
    """The counters of a dense series, non-decreasing and without gaps, under their own names: the same as
    :func:`counter_combine` of :func:`counter_repair`."""
    df = _rising(dense.where(is_counter(F.col("signal"))), True, SERIES_KEYS, "ts_utc")
    df = neighbours(df, SERIES_KEYS, "ts_utc", F.unix_micros(F.col("ts_utc")).cast("double"))
    interior = _linear(F.col("_prev.x"), F.col("_prev.v"), F.col("_next.x"), F.col("_next.v"), F.col("_x"))
    return df.withColumn("value", F.coalesce("value", interior, "_prev.v", "_next.v", F.lit(0.0))).drop(*_HELPERS)


def repair_counts(logged: DataFrame) -> DataFrame:
    """Per site, local day and signal of a dense series as logged, how many of its slots the repairs
    filled, blanked or changed. Days and signals without any repair are listed, too."""
    before, after = F.col("logged"), F.col("value")
    kept = logged.select("site", "signal", "ts_utc", "value", F.col("value").alias("logged"))
    return (
        repaired_gauges(kept).unionByName(repaired_counters(kept))
        .groupBy("site", local_date(F.col("ts_utc")).alias("day"), "signal")
        .agg(
            F.count("*").alias("slots"),
            F.count_if(before.isNull()).alias("missing"),
            F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
            F.count_if(before.isNotNull() & after.isNull()).alias("blanked"),
            F.count_if(before != after).alias("changed"),
        )
    )


# ---------------------------------------------------------------- channel selection and shape


# Channels dropped as redundant: the second and third gas meters.
REDUNDANT_SIGNALS = ["Itron Gas volume 2", "Itron Gas volume 3"]


def select_signals(readings: DataFrame) -> DataFrame:
    """Drop backup channels: the extra gas meters and air-temperature variants other than
    the main 'Weather Temp Air' channel."""
    sig = F.col("signal")
    air_variant = sig.startswith("Weather Temp Air") & (sig != F.lit("Weather Temp Air"))
    return readings.where(~(sig.isin(REDUNDANT_SIGNALS) | air_variant))


def pivot_signals(snapped: DataFrame, signals: Sequence[str] | None = None) -> DataFrame:
    """One wide row per (site, 15 s slot) with a column per signal name.

    Give ``signals`` to fix the columns (an absent signal is an all-NULL column); without
    it Spark finds the distinct names itself (bounded by ``spark.sql.pivotMaxValues``).
    """
    g = snapped.groupBy("site", "ts_utc")
    p = g.pivot("signal", list(signals)) if signals is not None else g.pivot("signal")
    return p.agg(F.first("value", ignorenulls=True))


# ---------------------------------------------------------------- unit repair of hand-corrected periods

GAS_COUNTER_SIGNAL = "Itron Gas volume 1"
FLOW_RATE_01, FLOW_RATE_01_THOUSANDS = "Belimo01 FlowRate", "Belimo01 FlowRate 1000L"


def rescale_by_magnitude(dense: DataFrame, site: str | None = None, start=None, end=None) -> DataFrame:
    """Repair mixed units by value bands at one site and from one local date to another, both
    included; what is not given is not limited. Rows outside stay as they are.

    Gas counter: above 1e6 becomes 0, above 100 is divided by 10, and rows before the first
    value above 0.1 take that value. Water-meter totals between 1 and 1e5 are multiplied by
    10 (larger totals are kept, as meter 01 logs them in litres already). The flow rate that
    meter 01 logs in a channel of its own, a thousand times too high, replaces its ordinary
    rate where it is positive.
    """
    sig, v, day = F.col("signal"), F.col("value"), local_date(F.col("ts_utc"))
    within = F.lit(True)
    if site is not None:
        within = within & F.col("site").eqNullSafe(F.lit(site))
    if start is not None:
        within = within & (day >= F.to_date(F.lit(str(start))))
    if end is not None:
        within = within & (day <= F.to_date(F.lit(str(end))))
    gas = within & (sig == F.lit(GAS_COUNTER_SIGNAL))
    gas_v = F.when(v > 1e6, F.lit(0.0)).when(v > 100, v / 10).otherwise(v)
    total = within & sig.rlike(r"^Belimo[0-9]+ FlowTotal$")
    out = dense.withColumn("value", F.when(gas, gas_v).when(total & v.between(1, 1e5), v * 10).otherwise(v))

    rate = F.coalesce(within & sig.isin(FLOW_RATE_01, FLOW_RATE_01_THOUSANDS), F.lit(False))
    thousands = F.when((sig == F.lit(FLOW_RATE_01_THOUSANDS)) & (v > 0), v / 1000)
    rates = out.where(rate).groupBy("site", "ts_utc").agg(
        F.coalesce(F.max(thousands), F.max(F.when(sig == F.lit(FLOW_RATE_01), v))).alias("value")
    )
    out = out.where(~rate).unionByName(rates.select("site", F.lit(FLOW_RATE_01).alias("signal"), "ts_utc", "value"))

    # One row per site, joined back, instead of a window over the series.
    first = out.where(gas & (v > 0.1)).groupBy("site").agg(F.min("ts_utc").alias("_first_ts"), F.min_by("value", "ts_utc").alias("_first_v"))
    head = gas & (F.col("ts_utc") < F.col("_first_ts"))
    return out.join(small(first), "site", "left").select("site", "signal", "ts_utc", F.when(head, F.col("_first_v")).otherwise(v).alias("value"))
