"""Counts of repairs, gas streams with gaps, and heat pumps beside their rating."""

import datetime as dt

from helpers import T0, approx, series_df
from pyspark.sql import functions as F

from calorflow.operators import energy, series


def test_repairs_are_counted(spark):
    dense = series_df(spark, [1, None, 3, 200], signal="TgasIn")
    dense = dense.unionByName(series_df(spark, [None, None, None, None], signal="Humidity"))
    dense = dense.unionByName(series_df(spark, [10, 12, 5, None], signal="Belimo01 FlowTotal"))
    dense = dense.unionByName(series_df(spark, [1, None, 1, 1], signal="Modem Network"))
    got = {r.signal: tuple(r)[3:] for r in series.repair_counts(dense).collect()}
    # Slots, missing, filled, blanked, changed.
    assert got == {"TgasIn": (4, 1, 1, 1, 0), "Humidity": (4, 4, 0, 0, 0), "Belimo01 FlowTotal": (4, 1, 1, 0, 1)}


def test_short_gaps_of_a_stream_are_filled_also_over_midnight(spark):
    start = dt.datetime(2024, 3, 4, 23, 57)

    def minute(i):
        return start + dt.timedelta(minutes=i)

    # Five minutes are missing after the first value, six after the second; pressure has no gap.
    rows = [("a", 1, minute(0), 10.0, 1.0, None), ("a", 1, minute(6), 16.0, None, None), ("a", 1, minute(13), 3.0, None, None), ("a", 2, minute(3), 5.0, None, 7.0)]
    streams = spark.createDataFrame(rows, "site string, stream int, minute timestamp, flow double, pressure double, temperature double")
    got = energy.fill_stream_gaps(streams).orderBy("stream", "minute").collect()
    assert [(r.stream, r.minute) for r in got] == [*((1, minute(i)) for i in (0, 1, 2, 3, 4, 5, 6, 13)), (2, minute(3))]
    approx([r.flow for r in got], [10, 11, 12, 13, 14, 15, 16, 3, 5])
    assert [r.pressure for r in got] == [1.0] + [None] * 8
    assert got[-1].temperature == 7.0


def test_only_minutes_with_both_sides_count_for_performance(spark):
    """An hour at 3600 l/h heated by 1 °C (4.19 kW) with 2 kW of power; some minutes lack a value."""
    hour = [(T0 + dt.timedelta(minutes=i), 2000.0, 3600.0, 5.0) for i in range(60)]
    gaps = [(T0 + dt.timedelta(minutes=60), None, 3600.0, 5.0), (T0 + dt.timedelta(minutes=61), 2000.0, None, 5.0), (T0 + dt.timedelta(minutes=62), 2000.0, 3600.0, None)]
    rows = [("a", m, p, None, f, 34.0, 35.0, t) for m, p, f, t in hour + gaps]
    wide = spark.createDataFrame(rows, "site string, minute timestamp, power1 double, power2 double, hp_flow double, hp_temp_in double, hp_temp_out double, air_temp double")
    wide = wide.select("*", *[F.lit(None).cast("double").alias(f"{m}_{c}") for m in ("boiler", "ov") for c in ("flow", "temp_in", "temp_out")])
    sites = spark.createDataFrame([("a", False)], "site string, hp_sensors_swapped boolean")
    (got,) = energy.pump_performance(wide, sites).collect()
    rated = energy.rated_cop(wide.limit(1), sites).head().cop1
    assert (got.day, got.minutes) == (T0.date(), 60)
    approx([got.heat_kwh, got.power_kwh, got.cop, got.rated_cop, got.performance], [4.19, 2.0, 2.095, rated, 100 * 2.095 / rated])


def test_a_large_enthalpy_grid(spark):
    """h = 2 T + p on 110 x 110 points, of which a point between four is exact."""
    axis = spark.range(110).select(F.col("id").cast("double").alias("pressure"))
    grid = axis.crossJoin(axis.toDF("temperature")).withColumn("enthalpy", F.expr("2 * temperature + pressure"))
    points = [("a", T0, 3.5, 7.25), ("b", T0, -1.0, 109.0), ("c", T0, 109.5, 1.0), ("d", T0, None, 1.0)]
    points = spark.createDataFrame(points, "site string, minute timestamp, gas_in_temp double, pgas_abs double")
    got = {r.site: r.enthalpy for r in energy.bilinear_lookup(points, energy.EnthalpyGrid(grid)).collect()}
    approx([got[s] for s in "abcd"], [14.25, 107.0, None, None])
