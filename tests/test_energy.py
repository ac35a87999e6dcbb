"""Registers, energy formulas, enthalpy grid, weather and report helpers on worked cases."""

import datetime as dt

import pytest
from calorflow.operators import energy, enrich
from calorflow.sources import weather

MINUTE = dt.datetime(2024, 1, 1, 12, 0)


def _wide(spark, **cols):
    base = {c: None for c in energy.WIDE_COLUMNS}
    base.update(cols)
    names = list(base)
    schema = "site string, minute timestamp, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([("s", MINUTE, *[None if base[n] is None else float(base[n]) for n in names])], schema)


def test_heat_flow_and_swap(spark):
    wide = _wide(spark, hp_flow=3600, hp_temp_in=35, hp_temp_out=40, ov_flow=3600, ov_temp_in=35, ov_temp_out=40)
    roles = spark.createDataFrame([("s", "hp", 5), ("s", "ov", 4)], "site string, role string, meter int")
    plain = spark.createDataFrame([("s", 200, "w", False, False, 2)], "site string, station long, zone string, use_soil_temp boolean, hp_sensors_swapped boolean, n_streams int")
    swapped = spark.createDataFrame([("s", 200, "w", False, True, 2)], plain.schema)
    r = energy.heat_flow(wide, plain, roles).collect()[0]
    assert r["hp_kw"] == pytest.approx(20.95) and r["ov_kw"] == pytest.approx(20.95) and r["boiler_kw"] is None
    assert energy.heat_flow(wide, swapped, roles).collect()[0]["hp_kw"] == pytest.approx(-20.95)


def test_rated_and_weighted_cop(spark):
    sites = spark.createDataFrame([("s", 200, "w", False, False, 2)], "site string, station long, zone string, use_soil_temp boolean, hp_sensors_swapped boolean, n_streams int")
    wide = _wide(spark, air_temp=5, hp_temp_out=40, power1=8000, power2=0)
    cop = energy.rated_cop(wide, sites).collect()[0]
    assert cop["cop1"] == pytest.approx(3.4393, abs=1e-4) and cop["cop2"] == pytest.approx(4.2019, abs=1e-4)
    w = energy.weighted_cop(wide, sites).collect()[0]
    assert w["cop_weighted"] == pytest.approx(3.4393, abs=1e-4)
    assert w["q_total"] == pytest.approx(w["q1"])


def test_total_power_skips_missing(spark):
    assert energy.total_power(_wide(spark, power1=100)).collect()[0]["power_w"] == 100.0
    assert energy.total_power(_wide(spark)).collect()[0]["power_w"] is None


def test_burner_heat(spark):
    df = spark.createDataFrame([("s", MINUTE, 0.06)], "site string, minute timestamp, delta double")
    r = energy.burner_heat(df).collect()[0]
    assert r["gas_l_h"] == pytest.approx(3600.0) and r["burner_kw"] == pytest.approx(35.17)


def test_bilinear_lookup_worked_case(spark):
    pts = [(t, p) for t in (0.0, 10.0, 30.0) for p in (1.0, 10.0, 50.0)]
    grid = spark.createDataFrame([(p, t, 500 + 2 * t - p + 0.01 * t * p) for t, p in pts], "pressure double, temperature double, enthalpy double")
    g = energy.EnthalpyGrid(grid)
    q = spark.createDataFrame([("s", MINUTE, 15.0, 40.0), ("s", MINUTE, -5.0, 40.0), ("s", MINUTE, 31.0, 40.0), ("s", MINUTE, None, 40.0),
                               ("s", MINUTE, 10.0, 10.0)], "site string, minute timestamp, gas_in_temp double, pgas_abs double")
    got = [r["enthalpy"] for r in energy.bilinear_lookup(q, g).collect()]
    assert got[0] == pytest.approx(496.0) and got[1] == pytest.approx(448.0)
    assert got[2] is None and got[3] is None and got[4] == pytest.approx(500 + 2 * 10 - 10 + 0.01 * 10 * 10)


def test_hourly_balance_gating(spark):
    rows = []
    for i in range(60):
        rows.append(("s", MINUTE + dt.timedelta(minutes=i), 1.0, 1.0, 2.0, 1000.0, 0.5, 0.0, 10.0, 40.0, 45.0, 1.0))
    cols = "site string, minute timestamp, ov_kw double, hp_kw double, cop_measured double, power_w double, gas_heat_kjs double, gas_delta double, gas_total double, ov_temp_in double, ov_temp_out double, x double"
    df = spark.createDataFrame(rows, cols)
    r = energy.hourly_energy_balance(df).collect()[0]
    assert r["valid"] is False and r["burner_kw"] is None and r["boiler_eff"] is None
    assert r["water_eff"] == pytest.approx(100 * 1.0 / 1.0)


def test_weather_parse_hour_24(spark):
    raw = spark.createDataFrame([(260, "20241026", 24, 105, 10130, 90), (260, "20241026", 24, 105, 10130, 90), (260, "2024xx26", 1, 1, 1, 1),
                                 (260, "20241026", 0, 1, 1, 1)], "stn long, yyyymmdd string, hh int, t int, p int, u int")
    rows = weather.weather_hourly_parse(raw).collect()
    assert len(rows) == 1 and rows[0]["hour_end_utc"] == dt.datetime(2024, 10, 27, 0, 0) and rows[0]["temp_c"] == 10.5


def test_forecast_extract_and_conform(spark):
    # Made-up forecast page; the second list is navigation, not a forecast.
    html = ('<ul class="weather-map__table"><li><span>za 26 okt</span><span></span><span>-3&deg;</span><span></span><span>-8&deg;</span>'
            '<span></span><span>3.5 mm</span><span></span><span>40%</span><span></span><span>20%</span><span></span><span>ZW 4</span></li>'
            '<li><span>wo 1 jan</span><span></span><span>2&deg;</span><span></span><span>0&deg;</span><span></span><span>0 mm</span>'
            '<span></span><span>5%</span><span></span><span>60%</span><span></span><span>N 13</span></li></ul><ul><li><span>x</span></li></ul>')
    pages = spark.createDataFrame([(1, 260, dt.datetime(2024, 10, 25, 6, 0), html)], "page_id long, station long, fetched_at timestamp, html string")
    ex = weather.forecast_extract(pages).orderBy("item").collect()
    assert [(r["forecast_date"], r["max_c"], r["min_c"], r["rain_mm"], r["rain_chance"], r["sunshine"], r["wind_dir"], r["wind_bft"]) for r in ex] == [
        (dt.date(2024, 10, 26), -3, -8, 3.5, 40, 20, "ZW", 4),
        (dt.date(2025, 1, 1), 2, 0, 0.0, 5, 60, "N", 13),
    ]
    cf = weather.forecast_conform(weather.forecast_extract(pages)).orderBy("forecast_date").collect()
    assert (cf[0]["tx"], cf[0]["tn"], cf[0]["rh"], cf[0]["fg"], cf[0]["ddvec"]) == (-30.0, -80.0, 35.0, 67.0, 225)
    assert (cf[1]["rh"], cf[1]["fg"], cf[1]["ddvec"]) == (-10.0, None, 360)


def test_calibration_multiplies_matching_rules(spark):
    snapped = spark.createDataFrame([("s", dt.datetime(2024, 10, 26, 10, 0), "Belimo01 FlowRate", 2.0),
                                     ("s", dt.datetime(2024, 10, 26, 14, 0), "Belimo01 FlowRate", 2.0),
                                     ("s", dt.datetime(2024, 10, 26, 10, 0), "PgasIn", 2.0)], "site string, ts_utc timestamp, signal string, value double")
    rules = spark.createDataFrame([("s", "^Belimo0[0-9] FlowRate$", dt.datetime(2024, 10, 26, 14, 25), 1000.0),
                                   ("s", "FlowRate", dt.datetime(2024, 10, 26, 13, 0), 10.0)], "site string, pattern string, valid_to timestamp_ntz, factor double")
    got = sorted((r["ts_utc"].hour, r["signal"], r["value"]) for r in enrich.calibration_rules(snapped, rules).collect())
    assert got == [(10, "Belimo01 FlowRate", 20000.0), (10, "PgasIn", 2.0), (14, "Belimo01 FlowRate", 2.0)]


def test_device_roles(spark):
    names = spark.createDataFrame([("a", "Belimo01 FlowRate"), ("a", "Belimo03 FlowRate"), ("a", "Belimo04 Temp1 external"), ("b", "Belimo02 FlowRate"), ("b", "PgasIn")],
                                  "site string, signal string")
    got = sorted((r["site"], r["role"], r["meter"]) for r in enrich.device_roles(names).collect())
    assert got == [("a", "boiler", 1), ("a", "hp", 4), ("a", "ov", 3), ("b", "error", None)]
