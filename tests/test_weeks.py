"""Whole Monday-Sunday weeks inside a date range."""

import datetime as dt

from pyspark.sql import functions as F

from calorflow.plans.weekly import whole_weeks


def _weeks(spark, start, end):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    return df.select(whole_weeks(F.col("s"), F.col("e")).alias("w")).collect()[0]["w"]


def test_whole_weeks(spark):
    # 2024-10-14 is a Monday, 2024-10-27 a Sunday.
    assert _weeks(spark, dt.date(2024, 10, 14), dt.date(2024, 10, 27)) == [dt.date(2024, 10, 14), dt.date(2024, 10, 21)]
    assert _weeks(spark, dt.date(2024, 10, 15), dt.date(2024, 10, 27)) == [dt.date(2024, 10, 21)]
    assert _weeks(spark, dt.date(2024, 10, 14), dt.date(2024, 10, 26)) == [dt.date(2024, 10, 14)]
    assert _weeks(spark, dt.date(2024, 10, 15), dt.date(2024, 10, 20)) == []
