"""The store of hourly station observations, kept from delivered files.

Deliveries overlap: later ones repeat hours and correct provisional values. The store holds, by
day, the observation received last for each station and hour, and when it was received, so files
can be ingested again or in any order. Rejected lines are kept beside it with the reason.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.plans.telemetry import stage
from calorflow.sources import weather
from calorflow.tables import has_data

OBSERVATION_COLUMNS = ["stn", "hour_end_utc", "temp_c", "pressure_hpa", "humidity", "file_name", "received_at", "line_no"]
REJECT_COLUMNS = ["file_name", "line_no", "reason", "line", "received_at"]


def _merge_days(rows: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Combine ``rows`` with those stored for the same days, replace these days, and return the table."""
    spark = rows.sparkSession
    if has_data(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        rows = rows.unionByName(stored.join(rows.select("day").distinct(), "day", "left_semi"))
    merged = stage(combine(rows), "merged-days").select(rows.columns)
    merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ingest_observations(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Land delivered files in the store under ``root``; the stored observations and rejected lines."""
    lines = stage(weather.observation_lines(files), "observation-lines")
    good = lines.where("reason IS NULL").select(*OBSERVATION_COLUMNS, F.to_date("hour_end_utc").alias("day"))
    bad = lines.where("reason IS NOT NULL").select(*REJECT_COLUMNS, F.to_date("received_at").alias("day"))
    observations = _merge_days(good, os.path.join(root, "observations"), weather.latest_observations)
    rejects = _merge_days(bad, os.path.join(root, "quarantine"), lambda df: df.dropDuplicates(["file_name", "line_no"]))
    return observations, rejects
