"""Series cut into chunks of time give the same values as whole ones."""

import random

import pytest
from helpers import series_rows
from pyspark.sql import functions as F

from calorflow.operators import chunks, series

BOUNDS = [("PgasIn", -4.0, 4.0), ("whole", 0.0, 3.0)]


def made_up(seed, step, ts):
    """Gauges and counters with gaps of all lengths, runs out of bounds, dips, and series that are empty or constant."""
    r = random.Random(seed)
    rows = []
    for signal, long in (("PgasIn", 0.02), ("Itron Gas volume 1", 0.01), ("b FlowTotal", 0.1)):
        values, total = [], 100.0
        while len(values) < 700:
            total += r.randint(0, 8) / 4
            kind = r.random()
            if kind < 0.1:
                values += [None] * (r.randint(1, 60) if kind < long else r.randint(1, 6))
            elif kind < 0.2:
                values += [total - 40 if "P" not in signal else 9.0] * r.randint(1, 9)
            else:
                values.append(total if "P" not in signal else r.randint(-16, 16) / 4)
        rows += series_rows(values, signal=signal, step=step)
    rows += series_rows([None] * 500, signal="none", step=step) + series_rows([5.0] * 300, signal="whole", step=step)
    return rows, f"site string, signal string, {ts} timestamp, value double"


SLOTS = {
    "interpolate_gaps": series.interpolate_gaps,
    "backfill_head": lambda df: series.backfill_head(df.where("ts_utc >= '2024-03-04 10:07:00'")),
    "fill_short_gaps": series.fill_short_gaps,
    "interpolate_time": series.interpolate_time,
    "interpolate_time_limited": lambda df: series.interpolate_time(df, 3),
    "null_streaks": series.null_streaks,
    "counter_repair": series.counter_repair,
    "counter_repair_without_reset": lambda df: series.counter_repair(df, reset_on_null=False),
    "counter_combine": series.counter_combine,
    "repaired_counters": series.repaired_counters,
}


def test_counters_repaired_at_once_or_in_steps(spark):
    df = spark.createDataFrame(*made_up(4, 15, "ts_utc")).where("signal LIKE '%o%' AND signal NOT IN ('whole', 'none')")
    steps = series.counter_combine(series.counter_repair(df)).withColumn("signal", F.regexp_replace("signal", "_actual$", ""))
    assert sorted(map(tuple, series.repaired_counters(df).collect())) == sorted(map(tuple, steps.collect()))


def test_one_long_series_uses_many_tasks(spark):
    """Two years of one counter at six-hour steps, in a shuffle that is not coalesced."""
    days = spark.range(4 * 730).select(F.lit("s").alias("site"), F.lit("b FlowTotal").alias("signal"), F.timestamp_seconds(F.col("id") * 21600).alias("ts_utc"), F.col("id").cast("double").alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for operator in (series.repaired_counters, series.interpolate_gaps, series.interpolate_time):
            assert operator(days).select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
