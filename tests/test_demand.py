"""Heat demand forecasts on small histories."""

import datetime as dt

from helpers import approx

from calorflow.operators import series

DAY = dt.date(2024, 3, 4)


def _day(n):
    return DAY + dt.timedelta(days=n)


def _sites(spark):
    return spark.createDataFrame([("a", 1, False), ("b", 1, True), ("c", 2, False)], "site string, station long, hp_sensors_swapped boolean")


def test_a_slot_keeps_the_time_of_its_latest_reading(spark):
    """23:59:57 falls into the slot of midnight, but was read on the day before."""
    at = dt.datetime(2024, 3, 4, 22, 59, 57)
    readings = spark.createDataFrame([("a", at, "s", 1.0, at, "f", 5)], "site string, ts_utc timestamp, signal string, value double, received_at timestamp, file_name string, line_no int")
    got = series.snap_to_grid(readings, read_at="read_at").head()
    assert (got.ts_utc, got.read_at, got.value) == (dt.datetime(2024, 3, 4, 23), at, 1.0)
    assert "read_at" not in series.snap_to_grid(readings).columns
