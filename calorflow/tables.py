"""Input tables of a deployment folder, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

TABLES = (
    "sites",
    "calibration",
    "logger_files",
    "register_frames",
    "stations",
    "weather_hourly",
    "weather_daily",
    "soil_hourly",
    "forecast_pages",
    "weather_files",
    "week_files",
    "week_registers",
    "week_weather",
    "week_soil",
    "signal_bounds",
    "enthalpy_grid",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by site. Site codes are text, also those that look like numbers."""
    found = spark.read.parquet(path).schema
    fields = [StructField(f.name, StringType() if f.name == "site" else f.dataType) for f in found]
    return spark.read.schema(StructType(fields)).parquet(path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path`` that is not without any file."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(found) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(found))
