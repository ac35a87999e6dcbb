"""Gap filling, counters, rollups, outliers, despiking and local time on worked cases."""

import datetime as dt
from decimal import Decimal

from helpers import approx, series_df, values_of
from pyspark.sql import functions as F

from calorflow.functions.timecols import exact_mean
from calorflow.operators import  rollups, series

GAPPY = [None, 1, None, None, 4, None, None, None, 8, None]


def test_interpolate_gaps_limit(spark):
    out = series.interpolate_gaps(series_df(spark, GAPPY), limit=2)
    approx(values_of(out), [None, 1, 2, 3, 4, None, None, None, 8, None])


def test_interpolate_gaps_threshold_20_21(spark):
    vals = [0.0] + [None] * 20 + [21.0] + [None] * 21 + [0.0]
    out = values_of(series.interpolate_gaps(series_df(spark, vals), limit=20))
    approx(out[:22], [float(i) for i in range(22)])
    assert all(v is None for v in out[22:43])


def test_interpolate_time_limit(spark):
    out = series.interpolate_time(series_df(spark, GAPPY), limit=2)
    approx(values_of(out), [None, 1, 2, 3, 4, 5, 6, None, 8, 8])


def test_interpolate_time_weights_by_time(spark):
    rows = [("s", "x", dt.datetime(2024, 1, 1, 0, 0, 0), 0.0), ("s", "x", dt.datetime(2024, 1, 1, 0, 0, 15), None),
            ("s", "x", dt.datetime(2024, 1, 1, 0, 1, 0), 4.0)]
    df = spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, value double")
    approx(values_of(series.interpolate_time(df)), [0.0, 1.0, 4.0])


def test_backfill_head(spark):
    vals = [None, None, 3.0] + [1.0] * 20
    approx(values_of(series.backfill_head(series_df(spark, vals), n=20)), [3.0, 3.0] + vals[2:])
    late = [None] * 20 + [5.0]
    assert values_of(series.backfill_head(series_df(spark, late), n=20))[:20] == [None] * 20


def test_counter_repair(spark):
    approx(values_of(series.counter_repair(series_df(spark, [10, 12, 5, 6, 18]))), [10, 12, 14, 16, 18])
    approx(values_of(series.counter_repair(series_df(spark, [10, 12, None, 6, 18]))), [10, 12, 9, 6, 18])


def test_counter_combine_edges(spark):
    out = series.counter_combine(series_df(spark, [None, 5, None, 7, None]))
    approx(values_of(out), [5, 5, None, 7, 7])
    assert {r["signal"] for r in out.collect()} == {"sig_actual"}
    approx(values_of(series.counter_combine(series_df(spark, [None, None]))), [0.0, 0.0])


def test_counter_delta(spark):
    df = series_df(spark, [10, 12, None, None, 20], step=60, ts="minute")
    out = series.counter_delta(df)
    approx([r["delta"] for r in out.orderBy("minute").collect()], [2, 0, 0, 8, 0])
    assert sum(r["delta"] for r in out.collect()) == 10


def test_minute_rollup_gauge_mean_and_counter_first(spark):
    g = series_df(spark, [1, None, 3, 5, None, None, None, None], signal="PgasIn")
    c = series_df(spark, [None, 7, 8, 9, 10, 11, 12, 13], signal="Itron Gas volume 1")
    out = {(r["signal"], r["minute"].minute): r["value"] for r in rollups.minute_rollup(g.unionByName(c)).collect()}
    assert out == {("PgasIn", 0): 3.0, ("PgasIn", 1): None, ("Itron Gas volume 1", 0): 7.0, ("Itron Gas volume 1", 1): 10.0}


def _hour(spark, values):
    m = series_df(spark, values, signal="PgasIn", step=60, start=dt.datetime(2024, 1, 1, 0, 0), ts="minute")
    return {r["hour"].hour: r["value"] for r in rollups.hour_rollup(m).collect()}


def test_hour_rollup_null_runs(spark):
    four = [1.0] * 20 + [None] * 4 + [1.0] * 36
    five = [1.0] * 20 + [None] * 5 + [1.0] * 35
    assert _hour(spark, four) == {0: 1.0}
    assert _hour(spark, five) == {0: None}
    across = [1.0] * 57 + [None] * 3 + [None] * 3 + [2.0] * 57
    assert _hour(spark, across) == {0: 1.0, 1: 2.0}


def test_fill_all_gaps(spark):
    df = series_df(spark, [None, 1, None, None, 4, None], signal=None, step=60, ts="minute").drop("signal")
    approx(values_of(series.fill_all_gaps(df, keys=("site",), ts="minute"), "minute"), [1, 1, 2, 3, 4, 4])


def test_local_time_and_dst_dedup(spark):
    rows = [("s", dt.datetime(2024, 10, 27, 0, 30), "x", 1.0), ("s", dt.datetime(2024, 10, 27, 1, 30), "x", 2.0)]
    df = spark.createDataFrame(rows, "site string, ts_utc timestamp, signal string, value double")
    local = series.local_time_window(df)
    assert {r["ts_local"] for r in local.collect()} == {dt.datetime(2024, 10, 27, 2, 30)}
    kept = series.dst_dedup(local).collect()
    assert len(kept) == 1 and kept[0]["value"] == 1.0


def test_spring_forward_grid(spark):
    rows = [("s", dt.datetime(2025, 3, 30, 0, 59, 45), "x", 1.0), ("s", dt.datetime(2025, 3, 30, 1, 0, 0), "x", 2.0)]
    df = spark.createDataFrame(rows, "site string, ts_utc timestamp, signal string, value double")
    local = sorted(r["ts_local"] for r in series.local_time_window(df).collect())
    assert local == [dt.datetime(2025, 3, 30, 1, 59, 45), dt.datetime(2025, 3, 30, 3, 0, 0)]


def test_densify_and_null_streaks(spark):
    a = series_df(spark, [1, None, None, None, None, None, 2])
    snapped = a.where("value is not null")
    dense = series.densify_grid(snapped)
    assert dense.count() == 7
    runs = series.null_streaks(dense).collect()
    assert [(r["length"], r["long"]) for r in runs] == [(5, True)]


def test_densify_takes_slots_in_blocks(spark):
    times = [dt.datetime(2024, 3, 4, 23, 57, 30), dt.datetime(2024, 3, 5, 0, 6, 15)]
    rows = [("s", sig, t, 1, "f", dt.datetime(2024, 3, 6), v) for sig, t, v in (("x", times[0], 1.0), ("y", times[1], 2.0), ("y", times[0], None))]
    df = spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, line_no int, file_name string, received_at timestamp, value double")
    blocks = series.snap_to_grid(df, in_blocks=True)
    got = series.densify_grid(blocks, with_presence=True).collect()
    assert sorted(map(str, got)) == sorted(map(str, series.densify_grid(series.snap_to_grid(df), with_presence=True).collect()))
    assert len(got) == 2 * 36
    assert {(r["signal"], r["ts_utc"], r["value"]) for r in got if r["present"]} == {("x", times[0], 1.0), ("y", times[0], None), ("y", times[1], 2.0)}


def test_mean_of_short_and_long_decimals_is_exact(spark):
    values = [0.1, 0.2, 0.3, 1 / 3, 2e9]
    df = series_df(spark, values)
    exact = float(sum(Decimal(repr(v)).quantize(Decimal("1e-15")) for v in values)) / 5
    assert df.agg(exact_mean(F.col("value"))).first()[0] == exact
    assert df.limit(3).agg(exact_mean(F.col("value"))).first()[0] == 0.6 / 3
