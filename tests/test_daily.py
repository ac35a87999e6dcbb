import datetime as dt

from helpers import T0, series_df

from calorflow.operators import rollups
from calorflow.plans import weekly
from calorflow.tables import read_store

FINDINGS = "site string, day date, rule string, observed double"
DAY = dt.date(2024, 10, 26)


def test_site_codes_stay_text(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame([("007", 1), ("12", 2)], "site string, n int").write.partitionBy("site").parquet(path)
    assert sorted(r.site for r in read_store(spark, path).collect()) == ["007", "12"]


def test_an_outage_of_half_an_hour_blanks_the_hour(spark):
    """Two hours of readings; nothing is logged in the last half of the first."""
    dense = series_df(spark, [10.0] * 480, signal="PgasIn")
    out = (dense.ts_utc >= T0 + dt.timedelta(minutes=30)) & (dense.ts_utc < T0 + dt.timedelta(hours=1))
    kept = dense.where(~out).selectExpr("site", "ts_utc", "true AS _kept")
    minutes = rollups.minute_rollup(weekly.blank_outages(dense, kept))
    assert minutes.count() == 120
    assert [r.value for r in rollups.hour_rollup(minutes).orderBy("hour").collect()] == [None, 10.0]


def test_means_of_very_large_and_very_small_values(spark):
    values = [1e30, 3e30, None, None, 1e-12, 3e-12, None, None, 0.1, 0.2, 0.3, None]
    got = [r.value for r in rollups.minute_rollup(series_df(spark, values, signal="PgasIn")).orderBy("minute").collect()]
    assert all(abs(a / b - 1) < 1e-12 for a, b in zip(got, [2e30, 2e-12, 0.2], strict=True))
