"""Worked cases of weather, soil, pressure, gas heat, counters and reports."""

import datetime as dt

import pytest
from helpers import T0, approx, series_df, values_of

from calorflow.operators import enrich, rollups, series

HOUR = dt.timedelta(hours=1)
LOCAL = "site string, minute timestamp, air_temp double, air_pressure double, humidity double"
STATION = "site string, minute timestamp, station long, station_temp_c double, station_pressure_hpa double, station_humidity double"


def _row(df):
    (row,) = df.collect()
    return row


def test_a_minute_takes_the_observation_of_its_hour(spark):
    sites = spark.createDataFrame([("a", 275)], "site string, station int")
    seen = [(275, T0 + HOUR, 4.0, 1013.0, 70.0), (275, T0 + 2 * HOUR, 9.0, 1000.0, 50.0)]
    hourly = spark.createDataFrame(seen, "stn long, hour_end_utc timestamp, temp_c double, pressure_hpa double, humidity double")
    pairs = spark.createDataFrame([("a", T0 + dt.timedelta(minutes=59)), ("b", T0)], "site string, minute timestamp")
    got = {r.site: (r.station, r.station_temp_c) for r in enrich.site_weather_join(pairs, sites, hourly).collect()}
    assert got == {"a": (275, 4.0), "b": (None, None)}


def test_weather_override_fallback_and_provenance(spark):
    local = spark.createDataFrame([("a", T0, 25.0, None, 60.0), ("a", T0 + HOUR, 6.0, None, 61.0)], LOCAL)
    station = spark.createDataFrame([("a", T0 + i * HOUR, 275, 5.0, 1013.0, None) for i in (0, 1)], STATION)
    means = spark.createDataFrame([("a", T0, 25.0), ("a", T0 + HOUR, 6.0)], "site string, hour timestamp, value double")
    over = enrich.weather_override(local, means, station)
    assert [tuple(r)[2:] for r in over.orderBy("minute").collect()] == [(5.0, 1013.0, 60.0, True), (6.0, None, 61.0, False)]
    assert tuple(_row(enrich.weather_provenance(local, over))) == ("a", 1, 1, True)
    filled = enrich.weather_fallback(local, station).orderBy("minute").collect()
    assert [tuple(r)[2:] for r in filled] == [(25.0, 1013.0, 60.0), (6.0, 1013.0, 61.0)]


def test_absolute_pressure_ignores_a_broken_barometer(spark):
    gas = spark.createDataFrame([("a", T0, 8.0, 1010.0), ("a", T0 + HOUR, 8.0, 600.0)], "site string, minute timestamp, gas_in_pressure double, air_pressure double")
    station = spark.createDataFrame([("a", T0 + HOUR, 275, 5.0, 1020.0, None)], STATION)
    approx([r.pgas_abs for r in enrich.absolute_pressure(gas, station).orderBy("minute").collect()], [9.01, 9.02])
    approx([r.pgas_abs for r in enrich.absolute_pressure(gas, fallback=1.0).orderBy("minute").collect()], [9.01, 9.0])


def test_soil_temperature_on_the_line_between_hours_replaces_the_inlet_temperature(spark):
    sites = spark.createDataFrame([("a", 275, True), ("b", 275, False)], "site string, station long, use_soil_temp boolean")
    soil = spark.createDataFrame([(275, T0, 8.0), (275, T0 + HOUR, 9.0)], "stn long, hour_end_utc timestamp, tb5_c double")
    times = [T0 - HOUR, T0 + HOUR / 2, T0 + 3 * HOUR]
    tgas = spark.createDataFrame([(s, t, 1.0) for s in "ab" for t in times], "site string, ts_utc timestamp, value double")
    got = enrich.substitute_signal(tgas, sites, enrich.soil_to_site(tgas, sites, soil))
    approx(values_of(got.where("site = 'a'")), [8.65, 9.15, 9.65])
    approx(values_of(got.where("site = 'b'")), [1, 1, 1])


def test_counter_rate_and_fallback_of_increments(spark):
    counter = series_df(spark, [10, 0, 0, 0, 12, 0, 0, 0, None, 0, 0, 0, 20])
    approx([r.rate_per_hour for r in series.counter_rate(counter).orderBy("minute").collect()], [0, 120, 0, 0])
    hours = [(s, "Itron Gas volume 1", k, T0 + i * HOUR, v) for s, k, vs in (("a", "actual", [5.0, 7.0, None, 10.0]), ("b", "actual", [1.0, 2.0]), ("b", "diff", [None, 3.0])) for i, v in enumerate(vs)]
    got = rollups.delta_fallback(spark.createDataFrame(hours, "site string, signal string, kind string, hour timestamp, value double"))
    approx([r["diff"] for r in got.orderBy("site", "hour").collect()], [2, 0, 3, 0, None, 3])


def test_pivot_has_the_columns_asked_for(spark):
    slots = series_df(spark, [1, 2], signal="x").unionByName(series_df(spark, [3], signal="y"))
    got = series.pivot_signals(slots, ["x", "y", "z"]).orderBy("ts_utc").collect()
    assert [(r.x, r.y, r.z) for r in got] == [(1, 3, None), (2, None, None)]
