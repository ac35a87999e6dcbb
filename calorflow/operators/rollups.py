"""Minute and hour rollups of keyed series.

The hour rollup blanks gauge means and counter sums when the hour holds five or more
consecutive NULL minutes. The check is a bounded look-ahead window (the next four rows
of the same hour), evaluated in the same partitioning as the hourly aggregation, so the
guard adds a sort but no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorflow.functions.signals import is_counter
from calorflow.functions.timecols import SLOT_SECONDS, exact_mean, hour_of, minute_of, round_half_even
from calorflow.operators.blocks import minute_values
from calorflow.operators.series import BLOCK_SLOTS

NULL_RUN = 5


def minute_rollup(dense: DataFrame, keys: Sequence[str] = ("site", "signal"), counter: Column | None = None) -> DataFrame:
    """Per (keys, UTC minute): gauges by the mean of non-null values, counters by the
    non-null value with the earliest time. Every minute of the dense input is emitted."""
    counter = is_counter(F.col("signal")) if counter is None else counter
    first_valid = F.min_by("value", F.when(F.col("value").isNotNull(), F.col("ts_utc")))
    return (
        dense.withColumn("_counter", counter)
        .groupBy(*keys, minute_of(F.col("ts_utc")).alias("minute"))
        .agg(F.when(F.first("_counter"), first_valid).otherwise(exact_mean(F.col("value"))).alias("value"))
    )


SLOTS_A_MINUTE = 60 // SLOT_SECONDS


def minutes_of_blocks(blocks: DataFrame) -> DataFrame:
    """:func:`minute_rollup` of a dense 15 s series in blocks of slots (:func:`calorflow.operators.series.dense_blocks`).
    A minute lies within a block, so nothing is shuffled or grouped."""
    rows = blocks.select("site", "signal", "_start", F.expr("_present | _grid").alias("_slots"), is_counter(F.col("signal")).alias("_counter"), "_values")
    minutes = rows.mapInArrow(minute_values(SLOTS_A_MINUTE), rows.schema).select("site", "signal", "_start", "_slots", F.posexplode("_values").alias("_m", "value"))
    logged = F.expr(f"shiftright(_slots, _m * {SLOTS_A_MINUTE}) & {(1 << SLOTS_A_MINUTE) - 1}") != 0
    return minutes.where(logged).select("site", "signal", F.timestamp_micros(F.col("_start") + F.col("_m") * 60_000_000).alias("minute"), "value")


def null_run_flag(value: Column, keys: Sequence[str], ts: str = "minute", run: int = NULL_RUN) -> Column:
    """True on a row that starts ``run`` consecutive NULL rows within its (keys) partition."""
    ahead = Window.partitionBy(*keys).orderBy(ts).rowsBetween(0, run - 1)
    return (F.count(value).over(ahead) == 0) & (F.count(F.lit(1)).over(ahead) == run)


def hour_rollup(minutes: DataFrame, deltas: DataFrame | None = None) -> DataFrame:
    """Hourly values per (site, signal, kind, hour).

    ``minutes`` is a minute rollup (site, signal, minute, value); ``deltas`` the counter
    increments (site, signal with ``_diff``, minute, delta). Gauges give kind 'gauge' (guarded
    mean); counters give 'diff' (guarded sum of deltas, guarded on the counter's minute
    values) and 'actual' (first non-null minute value). Signal names are those of the input
    counters; the kind tells them apart.
    """
    m = minutes.withColumn("hour", hour_of(F.col("minute")))
    if deltas is not None:
        d = deltas.select(
            "site",
            F.regexp_replace("signal", "_diff$", "").alias("signal"),
            "minute",
            "delta",
        )
        # Only counters have increments, so gauges are not shuffled for them.
        counts = F.coalesce(is_counter(F.col("signal")), F.lit(False))
        m = m.where(counts).join(d, ["site", "signal", "minute"], "left").unionByName(m.where(~counts), allowMissingColumns=True)
    else:
        m = m.withColumn("delta", F.lit(None).cast("double"))
    keys = ["site", "signal", "hour"]
    m = m.withColumn("_run", null_run_flag(F.col("value"), keys))
    counter = is_counter(F.col("signal"))
    first_valid = F.min_by("value", F.when(F.col("value").isNotNull(), F.col("minute")))
    agg = m.groupBy(*keys).agg(
        F.bool_or("_run").alias("_blank"),
        exact_mean(F.col("value")).alias("_mean"),
        F.sum("delta").alias("_sum"),
        first_valid.alias("_first"),
        F.first(counter).alias("_counter"),
    )
    kinds = F.when(
        F.col("_counter"),
        F.array(
            F.struct(F.lit("diff").alias("kind"), F.when(~F.col("_blank"), F.col("_sum")).alias("value")),
            F.struct(F.lit("actual").alias("kind"), F.col("_first").alias("value")),
        ),
    ).otherwise(F.array(F.struct(F.lit("gauge").alias("kind"), F.when(~F.col("_blank"), F.col("_mean")).alias("value"))))
    return agg.select("site", "signal", F.inline(kinds), "hour").select("site", "signal", "kind", "hour", "value")


def multi_resolution(dense: DataFrame, keys: Sequence[str] = ("site", "signal")) -> DataFrame:
    """Unguarded minute and hour means, 2 decimals, in one aggregation: each row is fanned
    out to its minute and its hour before the shuffle."""
    periods = F.array(
        F.struct(F.lit("minute").alias("resolution"), minute_of(F.col("ts_utc")).alias("period")),
        F.struct(F.lit("hour").alias("resolution"), hour_of(F.col("ts_utc")).alias("period")),
    )
    return (
        dense.select(*keys, "value", F.inline(periods))
        .groupBy(*keys, "resolution", "period")
        .agg(round_half_even(exact_mean(F.col("value")), 2).alias("value"))
    )


def delta_fallback(hours: DataFrame, counter: str = "Itron Gas volume 1") -> DataFrame:
    """Hourly gas increment per (site, hour); when a site has no 'diff' value at all, the
    forward difference of the carried-forward hourly readings ('actual') is used instead
    (0 for the last hour or where either side is NULL)."""
    g = hours.where(F.col("signal") == counter)
    wide = g.groupBy("site", "hour").agg(
        F.first(F.when(F.col("kind") == "diff", F.col("value")), ignorenulls=True).alias("diff"),
        F.first(F.when(F.col("kind") == "actual", F.col("value")), ignorenulls=True).alias("actual"),
    )
    w = Window.partitionBy("site").orderBy("hour")
    carried = F.last("actual", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wide = wide.withColumn("_x", carried)
    forward = F.coalesce(F.lead("_x").over(w) - F.col("_x"), F.lit(0.0))
    none = F.count("diff").over(Window.partitionBy("site")) == 0
    return wide.select("site", "hour", F.when(none, forward).otherwise(F.col("diff")).alias("diff"))
