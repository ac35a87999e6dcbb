"""Delivered observation files, their store, and forecasts held against observations."""

import datetime as dt

from helpers import approx
from pyspark.sql import functions as F

from calorflow.plans.observations import ingest_observations
from calorflow.session import scratch_dir
from calorflow.sources import weather

HEAD = "# Made up for this test\n# STN  LON(east)  LAT(north)  ALT(m)  NAME\n# 260  5.180  52.100  1.90  De Bilt\n# T : Temperature: 0.1 degrees\n"
NOON = dt.datetime(2024, 3, 4, 12)


def _files(spark, *files):
    return spark.createDataFrame(list(files), "file_name string, received_at timestamp, body string")


FIRST = ("a.txt", NOON, HEAD + "# STN,YYYYMMDD, HH,  T,   P,  U\r\n260,20240304, 11, 55,10132, 80\r\n\r\n  260,20240304, 12, -7,     , 81\r\n")
LATER = ("b.txt", NOON + dt.timedelta(hours=3), HEAD + '"# STN,YYYYMMDD,HH,T\n260,20240304,12,60\n260,20240304,11,\n260,20240304,24,9')
BAD = (
    "c.txt", NOON + dt.timedelta(hours=4),
    "#STN,YYYYMMDD,HH,T,FH\n1,20240304,1,2\nx,20240304,1,2,3\n1,20240230,1,2,3\n1,20240304,25,2,3\n1,20240304,1,2,3.5\n1,20240304,1,2,3",
)


def _rows(df):
    return sorted((r.stn, r.hour_end_utc.hour, r.temp_c, r.pressure_hpa, r.humidity, r.file_name) for r in df.collect())


def test_later_files_correct_earlier_ones_in_any_order(spark):
    expected = [(260, 0, 0.9, None, None, "b.txt"), (260, 11, None, None, None, "b.txt"), (260, 12, 6.0, None, None, "b.txt")]
    root = scratch_dir(spark, "observations")
    stored, rejected = ingest_observations(_files(spark, FIRST), root)
    assert _rows(stored) == [(260, 11, 5.5, 1013.2, 80.0, "a.txt"), (260, 12, -0.7, None, 81.0, "a.txt")]
    assert rejected.count() == 0
    for again in (LATER, FIRST, LATER):
        stored, _ = ingest_observations(_files(spark, again), root)
        assert _rows(stored) == expected
    assert _rows(ingest_observations(_files(spark, LATER, FIRST), scratch_dir(spark, "observations"))[0]) == expected


def test_rejected_lines_are_kept_with_their_reason(spark):
    root = scratch_dir(spark, "observations")
    for _ in range(2):
        stored, rejected = ingest_observations(_files(spark, BAD), root)
        assert _rows(stored) == [(1, 1, 0.2, None, None, "c.txt")]
        reasons = [(r.line_no, r.reason) for r in rejected.orderBy("line_no").collect()]
        assert reasons == [(2, "field count"), (3, "station"), (4, "date"), (5, "hour"), (6, "value")]


def test_no_files_and_files_without_a_header(spark):
    stored, rejected = ingest_observations(_files(spark, FIRST).where("false"), scratch_dir(spark, "observations"))
    assert stored.count() == rejected.count() == 0
    stored, rejected = ingest_observations(_files(spark, ("d.txt", NOON, "1,2\n"), ("e.txt", NOON, ""), ("f.txt", NOON, None)), scratch_dir(spark, "observations"))
    assert stored.count() == 0
    assert [r.reason for r in rejected.collect()] == ["field count"]


def test_stations_and_legend_come_from_the_comments(spark):
    rows = {r.key: r for r in weather.weather_metadata(_files(spark, FIRST, LATER)).collect()}
    assert set(rows) == {"260", "T"}
    assert (rows["260"].kind, rows["260"].name, rows["260"].longitude, rows["260"].altitude) == ("station", "De Bilt", 5.18, 1.9)
    assert (rows["T"].kind, rows["T"].name, rows["T"].longitude) == ("variable", "Temperature: 0.1 degrees", None)


def test_forecast_errors(spark):
    fetched, day = NOON, dt.date(2024, 3, 6)
    items = spark.createDataFrame(
        [(1, fetched, day, 10, 2, None, 50), (1, fetched, day, 6, 2, 1.5, 50), (2, fetched, day, 9, 9, 9.0, 9)],
        "station long, fetched_at timestamp, forecast_date date, max_c int, min_c int, rain_mm double, sunshine int",
    )
    seen = spark.createDataFrame([(1, day, 9.0, 3.0, 0.0, None)], "stn long, day date, tx_c double, tn_c double, rain_mm double, sunshine_pct int")
    got = {r.element: r for r in weather.forecast_errors(items, seen).collect()}
    assert set(got) == {"max_c", "min_c", "rain_mm"}
    assert {r.lead_days for r in got.values()} == {2}
    assert [got[e].pairs for e in ("max_c", "min_c", "rain_mm")] == [2, 2, 1]
    approx([v for e in ("max_c", "min_c", "rain_mm") for v in (got[e].bias, got[e].mae)], [-1, 2, -1, 1, 1.5, 1.5])
    assert weather.forecast_errors(items.where(F.col("station") == 2), seen).count() == 0
