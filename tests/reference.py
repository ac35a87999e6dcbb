"""Run reference SQL in DuckDB and compare its rows with a Spark job's rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sites", "calibration", "logger_files", "register_frames", "stations", "weather_hourly", "weather_daily",
          "soil_hourly", "forecast_pages", "signal_bounds", "enthalpy_grid"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get("REFERENCE_TZ", "UTC")}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", None)
        return ("f", v + 0.0)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _sort_key(row):
    return tuple((k, round(v, 3)) if k == "f" else (k, v) for k, v in row)


def rows_of_sql(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_sort_key)


def rows_of_spark(df, columns: list[str]):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_sort_key)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(got, expected):
    """True when both sorted row lists agree, floats within a relative 1e-9."""
    if len(got) != len(expected):
        return False
    return all(len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)) for g, e in zip(got, expected))
