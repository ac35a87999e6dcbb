"""Time helpers: UTC instants, Amsterdam wall clock, epoch arithmetic.

Logger and station times are UTC instants (``TIMESTAMP``, session zone UTC). Reports use
the Europe/Amsterdam wall clock as ``TIMESTAMP_NTZ``. All conversions are native
expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Amsterdam"
SLOT_SECONDS = 15


def epoch(ts: Column) -> Column:
    """Whole seconds since the epoch of a UTC instant."""
    return F.unix_seconds(ts)


def from_epoch(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def to_local(ts_utc: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` (``TIMESTAMP_NTZ``) of a UTC instant."""
    return F.from_utc_timestamp(ts_utc, zone).cast("timestamp_ntz")


def local_date(ts_utc: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(to_local(ts_utc, zone))


def local_to_utc(ts_local: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC instant of a wall-clock time in ``zone`` (an NTZ column)."""
    return F.to_utc_timestamp(ts_local.cast("timestamp"), zone)


def snap_slot(ts_utc: Column, step: int = SLOT_SECONDS) -> Column:
    """Nearest multiple of ``step`` seconds since the epoch; exact halves round up."""
    return from_epoch(F.floor((epoch(ts_utc) + F.lit(step // 2)) / F.lit(step)) * F.lit(step))


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def round_half_even(x: Column, decimals: int) -> Column:
    """Half-even rounding of the scaled value, the rule reports use."""
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def finite(x: Column) -> Column:
    """NULL for NaN and infinities, so comparisons never see them."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def exact_mean(x: Column) -> Column:
    """Mean of the non-null values. Within the range of ordinary readings it comes from an exact
    decimal sum, so it does not depend on the order in which partial sums are combined (and ties
    round the same every run); very large or very small values are averaged as doubles.

    Values of up to six decimals, as loggers write them, are summed as whole millionths, which gives
    the same sum at a fraction of the cost; only others are turned into decimals."""
    millionths = F.rint(x * F.lit(1e6))
    short = (F.abs(x) < 1e8) & (millionths / F.lit(1e6) == x)
    whole = F.sum(F.when(short, millionths.cast("long")))
    other = F.try_sum(F.when(~short, x.try_cast("decimal(38,15)")))
    rest = F.try_add(other, F.coalesce(whole, F.lit(0)).cast("decimal(20,0)") * F.lit(0.000001).cast("decimal(7,6)"))
    total = F.when(F.count_if(~short) == 0, whole.cast("double") / F.lit(1e6)).otherwise(rest.cast("double"))
    exact = F.try_divide(total, F.count(x).cast("double"))
    return F.when(F.max(F.abs(x)).between(0.01, 1e18), exact).otherwise(F.avg(x))
