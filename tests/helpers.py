"""Small builders for worked cases: evenly spaced series and logger file bodies."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def series_rows(values, site="s1", signal="sig", step=15, start=T0, ts="ts_utc"):
    return [(site, signal, start + dt.timedelta(seconds=step * i), None if v is None else float(v)) for i, v in enumerate(values)]


def series_df(spark, values, site="s1", signal="sig", step=15, start=T0, ts="ts_utc"):
    return spark.createDataFrame(series_rows(values, site, signal, step, start), f"site string, signal string, {ts} timestamp, value double")


def values_of(df, ts="ts_utc"):
    return [r["value"] for r in df.orderBy(ts).collect()]


def approx(xs, ys, tol=1e-9):
    assert len(xs) == len(ys), (xs, ys)
    for x, y in zip(xs, ys):
        if x is None or y is None:
            assert x is None and y is None, (xs, ys)
        else:
            assert abs(x - y) <= tol, (xs, ys)


def files_df(spark, files):
    """files: list of (site, file_name, received_at, body)."""
    return spark.createDataFrame(files, "site string, file_name string, received_at timestamp, body string")
