"""The weekly jobs on a made-up week of constant readings, with totals worked out by hand."""

import datetime as dt
import struct

import pytest
from helpers import files_df

from calorflow.plans import weekly

START = dt.datetime(2024, 12, 29, 23)  # Monday 00:00 in local time
OUTAGE = range(2 * 1440 + 600, 2 * 1440 + 720)  # two hours of the third day
LOGGED = {
    "Belimo01 FlowRate": 0, "Belimo02 FlowRate": 3600, "Belimo02 Temp1 external": 35, "Belimo02 Temp2 internal": 40,
    "Belimo03 FlowRate": 3600, "Belimo03 Temp1 external": 30, "Belimo03 Temp2 internal": 32, "Eastron01 Total Power": 2000,
    "PgasIn": 1, "TgasIn": 10, "Weather Temp Air": 5, "Weather Abs Air Pressure": 1000, "Weather Rel Humidity": 80, "Itron Gas volume 1": None,
}
OV, HP = 3600 * 4.19 * 5 / 3600, 3600 * 4.19 * 2 / 3600
HEAT = 100 * 0.8334 * (45 - 22) / 3600  # enthalpy 2 T + p, from 10 °C and 2 bar to 20 °C and 5 bar
BURNER = 3.75 * 35.17 / 3.6  # 1/16 m3 a minute


def day_file(day):
    names = list(LOGGED)
    lines = [";".join([head, *cells]) for head, cells in (("T", map(str, range(len(names)))), ("Timestamp", names), ("U", "-" * len(names)), ("G", "-" * len(names)))]
    for minute in range(day * 1440, day * 1440 + 1440):
        if minute not in OUTAGE:
            values = [1000 + minute / 16 if v is None else v for v in LOGGED.values()]
            lines.append(f"D;{START + dt.timedelta(minutes=minute):%y/%m/%d %H:%M:%S};" + ";".join(f"{i};{v};0" for i, v in enumerate(values)))
    return "s", f"s_{day}.txt", START + dt.timedelta(days=day + 1), "\n".join(lines)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("week")

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))

    files_df(spark, [day_file(d) for d in range(7)]).write.parquet(str(root / "week_files.parquet"))
    table("sites", [("s", 1, "z", False, False, 1)], "site string, station long, zone string, use_soil_temp boolean, hp_sensors_swapped boolean, n_streams int")
    table("calibration", [], "site string, pattern string, valid_to timestamp_ntz, factor double")
    words = {v: list(struct.unpack("<4H", struct.pack("<d", v))) for v in (100.0, 5.0, 20.0)}
    words = {v: [(w & 255) << 8 | w >> 8 for w in own] for v, own in words.items()}
    frames = [("s", START + dt.timedelta(minutes=m), 1, q, *words[v], None) for m in range(7 * 1440) for q, v in (("flow", 100.0), ("pressure", 5.0), ("temperature", 20.0))]
    table("week_registers", frames, "site string, ts_utc timestamp, stream int, quantity string, w0 long, w1 long, w2 long, w3 long, logged_value double")
    hours = [START + dt.timedelta(hours=h) for h in range(7 * 24)]
    table("week_weather", [(1, f"{h:%Y%m%d}", h.hour + 1, 50, 10000, 80) for h in hours], "stn long, yyyymmdd string, hh int, t int, p int, u int")
    soil = ["tb1", "tb2", "tb3", "tb4", "tb5", "tnb1", "tnb2", "txb1", "txb2"]
    table("week_soil", [], "stn long, yyyymmdd string, hh int, " + ", ".join(f"{c} int" for c in soil))
    table("signal_bounds", [("PgasIn", -1.0, 9.0)], "signal string, lo double, hi double")
    table("enthalpy_grid", [(p, t, 2 * t + p) for p in (0.0, 50.0) for t in (-50.0, 100.0)], "pressure double, temperature double, enthalpy double")
    return str(root)


def test_totals_of_days_and_the_week(spark, folder):
    rows = weekly.weekly_energy_report(spark, folder).collect()
    got = {(r.metric, r.day and r.day.day): (r.total, r.hours) for r in rows if (r.site, r.iso_year, r.iso_week) == ("s", 2025, 1)}
    assert len(rows) == len(got) == 9 * 8
    for metric, value in (("ov_kw", OV), ("hp_kw", HP), ("power_w", 2000), ("gas_heat_kjs", HEAT), ("cop_measured", HP / 2)):
        assert got[metric, 30] == pytest.approx((24 * value, 24)) and got[metric, 1] == pytest.approx((22 * value, 22))
        assert got[metric, None] == pytest.approx((166 * value, 166))
    # The gas meter's step over the outage, and the one after the last reading, are in no hour.
    assert got["burner_kw", 31] == pytest.approx((24 * BURNER, 24))
    assert got["burner_kw", 1] == pytest.approx(((22 - 1 / 60) * BURNER, 22)) and got["burner_kw", None] == pytest.approx(((166 - 2 / 60) * BURNER, 166))
    assert got["boiler_eff", 30] == pytest.approx((24 * 100 * OV / BURNER, 24))
    assert got["total_eff", 30] == pytest.approx((24 * 100 * HEAT / (BURNER + 2), 24))


def test_summary_and_text_of_a_site(spark, folder, tmp_path):
    (got,) = weekly.weekly_site_summary(spark, folder, str(tmp_path)).collect()
    gas = (166 - 2 / 60) * BURNER
    want = [166 * OV, 166 * HP, 166 * HEAT, gas, 332, HP / 2, 16600 * OV / gas, 16600 * (OV + HP) / (gas + 332), 16600 * HEAT / (gas + 332)]
    assert tuple(got)[:4] == ("s", 2025, 1, 166) and list(got)[4:-1] == pytest.approx(want) and got.station_hours == 2
    (text,) = spark.read.parquet(str(tmp_path / "texts")).collect()
    assert text.text.startswith("s, week 1 of 2025 (166 hours)\nHeat from the boiler: 3,477.7 kWh\n") and text.text.endswith("Weather of 2 hours is that of the weather station.")


def test_backfill_and_export(spark, folder, tmp_path):
    back = {r.metric: (r.week_start, r.total, r.valid_hours) for r in weekly.weekly_backfill(spark, folder).collect()}
    assert back["ov_kw"] == (dt.date(2024, 12, 30), pytest.approx(166 * OV), 166)
    rows = {r.table: (r.iso_week, r.label, r.rows) for r in weekly.weekly_export(spark, folder, str(tmp_path)).collect()}
    label = "2024-12-30_2025-01-05"
    assert rows == {"minute_full": (1, label, 10080), "minute_measured": (1, label, 10080), "hour_full": (1, label, 168), "hour_measured": (1, label, 168)}
