"""Logger file parsing: scan, header catalog, readings, rejects and snapping."""

import datetime as dt

from helpers import files_df

from calorflow.operators import series
from calorflow.sources import logger

# A made-up logger file: three data lines give readings, four are rejected whole.
BODY = "\n".join(
    [
        "T;1;2;3",
        "Timestamp;Itron Gas volume 1;Weather Temp Air;PgasIn",
        "yy/mm/dd hh:mm:ss;m3;C;bar",
        "Time;gas_total;air_temp;inlet_p",
        "D;24/03/04 10:00:00;1;50.0;0;2;7.5;0",
        "D;24/03/04 10:00:12;3;39.5;0",
        "D;24/03/04 10:00:15;1;50.25;0;2;;1;",
        "D;24/03/04 10:00:27;3;39.75",
        "D;24/03/04 10:00:30",
        "D;24/03/04 10:00:45;1;50.5;0;9;1.0;0",
        "D;24/03/04 10:01:00;1;50.75;0;2;oops;0",
    ]
)
RECEIVED = dt.datetime(2024, 3, 4, 11, 0, 5)


def _files(spark, body=BODY, name="s1_lg01_240304_100000.txt"):
    return files_df(spark, [("s1", name, RECEIVED, body)])


def test_readings_and_rejects(spark):
    files = _files(spark)
    readings = logger.logger_readings(files).orderBy("line_no", "signal_no").collect()
    got = [(r["line_no"], r["signal"], r["value"], r["status"]) for r in readings]
    assert got == [
        (5, "Itron Gas volume 1", 50.0, 0),
        (5, "Weather Temp Air", 7.5, 0),
        (6, "PgasIn", 39.5, 0),
        (7, "Itron Gas volume 1", 50.25, 0),
        (7, "Weather Temp Air", None, 1),
    ]
    assert readings[0]["unit"] == "m3" and readings[0]["tag"] == "gas_total"
    assert readings[0]["log_date"] == dt.date(2024, 3, 4)
    rejects = {r["line_no"]: r["reason"] for r in logger.logger_rejects(files).collect()}
    assert rejects == {8: "incomplete_triple", 9: "no_triples", 10: "unknown_signal", 11: "bad_token"}


def test_crlf_and_trailing_separator(spark):
    body = "\r\n".join(line.rstrip(";") + ";" for line in BODY.split("\n")) + "\r\n"
    files = _files(spark, body)
    assert logger.logger_readings(files).count() == 5
    scan = logger.logger_scan(files).collect()[0]
    assert scan["accepted"] and scan["data_lines"] == 7


def test_scan_rejects_test_and_config_files(spark):
    files = files_df(
        spark,
        [
            ("s1", "s1_lg01_240304_100000.txt", RECEIVED, BODY),
            ("s1", "s1_lg01-test_240304_100000.txt", RECEIVED, BODY),
            ("s1", "s1_lg01-config_240304_100000.txt", RECEIVED, BODY),
            ("s1", "s1_lg01_240304_100000.csv", RECEIVED, BODY),
        ],
    )
    accepted = {r["file_name"]: r["accepted"] for r in logger.logger_scan(files).collect()}
    assert accepted == {
        "s1_lg01_240304_100000.txt": True,
        "s1_lg01-test_240304_100000.txt": False,
        "s1_lg01-config_240304_100000.txt": False,
        "s1_lg01_240304_100000.csv": False,
    }
    assert logger.logger_readings(files).count() == 5


def test_modem_tokens_read_as_null(spark):
    body = "\n".join(
        ["T;1;2", "Timestamp;Modem Network;PgasIn", "yy;-;bar", "Time;m;p", "D;24/03/04 10:00:00;1;T-Mobile  NL;0;2;1.5;0",
         "D;24/03/04 10:00:15;1;LTE CAT M1;0;2;1.25;0", "D;24/03/04 10:00:30;1;False;0;2;1;0", "D;24/03/04 10:00:45;1;1d;0;2;1;0"]
    )
    files = _files(spark, body)
    got = [(r["line_no"], r["signal"], r["value"]) for r in logger.logger_readings(files).orderBy("line_no", "signal_no").collect()]
    assert got == [(5, "Modem Network", None), (5, "PgasIn", 1.5), (6, "Modem Network", None), (6, "PgasIn", 1.25),
                   (7, "Modem Network", None), (7, "PgasIn", 1.0)]
    assert [r["reason"] for r in logger.logger_rejects(files).collect()] == ["bad_token"]


def test_repeated_number_last_triple_wins(spark):
    body = "\n".join(["T;1;2", "Timestamp;A;B", "u;u;u", "t;a;b", "D;24/03/04 10:00:00;1;1.0;0;2;2.0;0;1;3.0;0"])
    got = [(r["signal"], r["value"]) for r in logger.logger_readings(_files(spark, body)).orderBy("signal").collect()]
    assert got == [("A", 3.0), ("B", 2.0)]


def test_catalog_positions(spark):
    rows = logger.signal_catalog(_files(spark)).orderBy("position").collect()
    assert [(r["position"], r["signal_no"], r["signal"], r["unit"], r["tag"]) for r in rows] == [
        (1, 1, "Itron Gas volume 1", "m3", "gas_total"),
        (2, 2, "Weather Temp Air", "C", "air_temp"),
        (3, 3, "PgasIn", "bar", "inlet_p"),
    ]


def test_snap_keeps_last_non_null_in_arrival_order(spark):
    files = _files(spark)
    snapped = series.snap_to_grid(logger.readings_with_arrival(files)).orderBy("ts_utc", "signal").collect()
    got = [(r["ts_utc"].strftime("%H:%M:%S"), r["signal"], r["value"]) for r in snapped]
    assert got == [
        ("10:00:00", "Itron Gas volume 1", 50.0),
        ("10:00:00", "Weather Temp Air", 7.5),
        ("10:00:15", "Itron Gas volume 1", 50.25),
        ("10:00:15", "PgasIn", 39.5),
        ("10:00:15", "Weather Temp Air", None),
    ]


def test_snap_rounding_boundaries(spark):
    rows = [("s", "x", dt.datetime(2024, 1, 1, 0, 0, s), 1, "f", dt.datetime(2024, 1, 1), float(s)) for s in (7, 8, 57)]
    df = spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, line_no int, file_name string, received_at timestamp, value double")
    got = sorted((r["ts_utc"].strftime("%H:%M:%S"), r["value"]) for r in series.snap_to_grid(df).collect())
    assert got == [("00:00:00", 7.0), ("00:00:15", 8.0), ("00:01:00", 57.0)]


def test_snap_takes_the_later_file_name_of_files_received_together(spark):
    at, slot = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 15)
    rows = [("s", "x", slot, 9, "a", at, 1.0), ("s", "x", slot, 1, "b", at, 2.0), ("s", "x", slot, 2, "b", at, None), ("s", "y", slot, 1, "b", at, None)]
    df = spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, line_no int, file_name string, received_at timestamp, value double")
    snapped = series.snap_to_grid(df)
    assert {(r["signal"], r["ts_utc"], r["value"]) for r in snapped.collect()} == {("x", slot, 2.0), ("y", slot, None)}
    # Single readings are never sorted.
    assert "SortAggregate" not in snapped._jdf.queryExecution().executedPlan().toString()


def test_a_line_is_taken_apart_once_for_all_its_readings(spark):
    readings = logger.logger_readings(_files(spark)).select("site", "ts_utc", "signal", "value")
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
