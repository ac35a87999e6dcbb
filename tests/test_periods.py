"""Jobs for chosen dates, the snapshot for audits and repairs of a period."""

import datetime as dt
import os

import pytest
from helpers import T0, approx, files_df, series_df, values_of
from pyspark.sql import functions as F

from calorflow.operators import series
from calorflow.plans import ingest, jobs, telemetry
from calorflow.plans.telemetry import Period
from calorflow.session import scratch_dir

DAY = dt.date(2024, 3, 4)


def _files(spark, days=range(-4, 5)):
    """Made-up logger files of one reading an hour for each day around ``DAY``."""
    rows = []
    for shift in days:
        day = DAY + dt.timedelta(days=shift)
        lines = [f"D;{day:%y/%m/%d} {hour:02}:00:00;1;{hour}.5;0" for hour in range(24)]
        body = "\n".join(["N;1", "S;PgasIn", "U;bar", "T;tag", *lines])
        rows.append(("007", f"log-{day}.txt", dt.datetime.combine(day, dt.time(23, 59)), body))
    return files_df(spark, rows)


@pytest.fixture(scope="module")
def landed(spark):
    folder = scratch_dir(spark, "landed")
    _files(spark).write.parquet(os.path.join(folder, "logger_files.parquet"))
    return folder


def test_one_day_has_the_same_series_from_files_from_the_store_and_in_the_whole(spark, landed):
    store = ingest.logger_ingest(spark, telemetry.logger_files(spark, landed), scratch_dir(spark, "store"))["readings"]
    margin = Period(DAY, DAY).covers(F.col("ts_utc"), margin=1)
    whole = sorted(telemetry.dense(spark, landed).where(margin).collect())
    assert len(whole) == 3 * 5760
    assert sorted(telemetry.dense(spark, landed, period=Period(DAY, DAY)).collect()) == whole
    assert sorted(telemetry.dense(spark, landed, period=Period(str(DAY), str(DAY), store)).collect()) == whole


def test_only_the_days_asked_for_are_listed(spark, landed):
    store = ingest.logger_ingest(spark, telemetry.logger_files(spark, landed), scratch_dir(spark, "store"))["readings"]
    plan = telemetry.arrivals(spark, landed, Period(DAY, DAY, store))._jdf.queryExecution().executedPlan().toString()
    assert "log_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_the_snapshot_is_the_series_as_logged(spark, landed, tmp_path):
    path = str(tmp_path / "dense")
    got = jobs.densify_grid(spark, landed, path)
    kept = spark.read.schema("site string, signal string, ts_utc timestamp, value double, day date").parquet(path)
    assert got.count() == kept.count() > 9 * 24
    assert kept.where("value IS NOT NULL").count() == 9 * 24
    assert os.path.isdir(os.path.join(path, "site=007", f"day={DAY}"))


def test_units_are_repaired_in_the_period_only(spark):
    """Made-up readings in wrong units on two days; only the first is to be repaired."""
    one, two = T0, T0 + dt.timedelta(days=1)

    def both(values, signal):
        return series_df(spark, values, signal=signal, start=one).unionByName(series_df(spark, values, signal=signal, start=two))

    dense = both([0.0, 2e6, 500, 60], "Itron Gas volume 1").unionByName(both([0.5, 20, 2e5, None], "Belimo02 FlowTotal"))
    dense = dense.unionByName(both([1, 2, 3, None], "Belimo01 FlowRate")).unionByName(both([5000, 0, None, 7000], "Belimo01 FlowRate 1000L"))
    fixed = series.rescale_by_magnitude(dense, "s1", one.date(), one.date())
    first, second = fixed.where(F.col("ts_utc") < two), fixed.where(F.col("ts_utc") >= two)
    approx(values_of(first.where("signal = 'Itron Gas volume 1'")), [50, 50, 50, 60])
    approx(values_of(first.where("signal = 'Belimo02 FlowTotal'")), [0.5, 200, 2e5, None])
    approx(values_of(first.where("signal = 'Belimo01 FlowRate'")), [5, 2, 3, 7])
    assert first.where("signal = 'Belimo01 FlowRate 1000L'").count() == 0
    assert sorted(second.collect(), key=str) == sorted(dense.where(F.col("ts_utc") >= two).collect(), key=str)
