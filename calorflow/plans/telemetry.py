"""The shared telemetry chain: landed logger files -> readings -> 15 s slots -> dense
series -> minutes -> hours, plus the wide per-minute table used by the energy balance.

Each step is a lazy DataFrame built from the previous one. Jobs that reuse a step many
times materialize it with :func:`stage`, a Parquet table written under the shared folder
named by ``spark.checkpoint.dir``, so a lost executor recomputes from the staged table
instead of re-parsing raw text.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.functions.signals import is_counter
from calorflow.functions.timecols import SLOT_SECONDS, local_date, local_to_utc, to_local
from calorflow.operators import energy, enrich, rollups, series
from calorflow.plans import ingest
from calorflow.session import ensure_utc, scratch_dir
from calorflow.sources import logger, weather
from calorflow.tables import read_store, read_table


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a reused intermediate table as Parquet in the shared checkpoint folder
    and continue from the written table (computed once, lineage cut, survives executor
    loss)."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Feed:
    """Names of the tables in which telemetry and the station data for it have landed."""

    files: str = "logger_files"
    registers: str = "register_frames"
    weather: str = "weather_hourly"
    soil: str = "soil_hourly"


#: What is delivered once a week for the weekly reports.
WEEKLY_FEED = Feed("week_files", "week_registers", "week_weather", "week_soil")


@dataclass(frozen=True)
class Period:
    """The local dates that a job covers, both included and open where None, and where they landed.

    Readings come from the daily readings store if one is given, whose other days are not even
    listed, else from the landed files, of which only those of the period are parsed. One day more
    is read on each side, since repairs look ahead and behind.
    """

    start: dt.date | str | None = None
    end: dt.date | str | None = None
    store: str | None = None
    feed: Feed = Feed()

    def _date(self, edge: str, days: int) -> dt.date | None:
        value = getattr(self, edge)
        return None if value is None else dt.date.fromisoformat(str(value)) + dt.timedelta(days=days)

    def covers(self, ts_utc: Column, margin: int = 0) -> Column:
        """Whether an instant lies in the period, or in ``margin`` days around it."""
        first, last, day = self._date("start", -margin), self._date("end", margin), local_date(ts_utc)
        return (F.lit(True) if first is None else day >= F.lit(first)) & (F.lit(True) if last is None else day <= F.lit(last))

    def log_dates(self) -> tuple[dt.date | None, dt.date | None]:
        """UTC log dates of the files that hold the period and its margin; a local day begins on the
        UTC day before."""
        return self._date("start", -2), self._date("end", 1)

    def reach(self, log_days: DataFrame) -> DataFrame:
        """site, from_ts and to_ts: the edges of the period and its margin for sites (site, log_date)
        that also log beyond them, so that an outage at an edge counts as missing."""
        first, last = self.log_dates()
        begin = local_to_utc(F.lit(self._date("start", -1)).cast("timestamp_ntz"))
        end = local_to_utc(F.lit(self._date("end", 2)).cast("timestamp_ntz")) - F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS")
        return log_days.groupBy("site").agg(
            F.when(F.min("log_date") <= F.lit(first), begin).alias("from_ts"), F.when(F.max("log_date") > F.lit(last), end).alias("to_ts")
        )


ALL_TIME = Period()


def logger_files(spark: SparkSession, folder: str, feed: Feed = ALL_TIME.feed) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, feed.files)


def arrivals(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """Accepted readings with their arrival keys (received_at, file_name, line_no)."""
    if period.store is None:
        readings = logger.readings_with_arrival(logger.files_between(logger_files(spark, folder, period.feed), *period.log_dates()))
    else:
        ensure_utc(spark)
        readings = ingest.date_range_scan(spark, period.store, *period.log_dates())
    return readings.where(period.covers(F.col("ts_utc"), margin=1))


def slot_blocks(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """The 15 s slots of a period in blocks. Files that are read whole are put on the grid as they are parsed."""
    if period.store is None and period.start is None and period.end is None:
        files = logger_files(spark, folder, period.feed)
        return series.merge_blocks(logger.slot_blocks(files, SLOT_SECONDS, series.BLOCK_SLOTS))
    return series.snap_to_grid(arrivals(spark, folder, period), in_blocks=True)


def snapped(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    return series.list_slots(slot_blocks(spark, folder, period))


def log_days(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """site and log_date of all that has landed, also outside the period."""
    stored = logger.logger_scan(logger_files(spark, folder, period.feed)).where("accepted") if period.store is None else read_store(spark, period.store)
    return stored.select("site", "log_date")


def grid_reach(spark: SparkSession, folder: str, period: Period) -> DataFrame | None:
    """How far the grids of sites go beyond their readings in a period, see :meth:`Period.reach`."""
    return None if period.start is None and period.end is None else period.reach(log_days(spark, folder, period))


def dense(spark: SparkSession, folder: str, with_presence: bool = False, period: Period = ALL_TIME) -> DataFrame:
    """The dense series. Its slots are staged first: the grid needs them twice, and logs should be
    parsed once."""
    slots = stage(slot_blocks(spark, folder, period), "slots")
    return series.densify_grid(slots, with_presence=with_presence, reach=grid_reach(spark, folder, period))


def dense_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The dense series in blocks of slots, for what is counted or averaged over slots."""
    return series.dense_blocks(stage(slot_blocks(spark, folder), "slots"))


def calibrated_slots(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """Slots in current units; staged before the rules are matched with the names of their signals."""
    return enrich.calibration_rules(series.list_slots(stage(slot_blocks(spark, folder, period), "slots")), read_table(spark, folder, "calibration"))


def audit_snapshot(dense: DataFrame, path: str | None = None) -> DataFrame:
    """Keep the dense series as logged, before anything is filled, by site and local ``day``, and
    continue from what is stored. Days written again are replaced. A series in blocks of slots is shuffled
    as such, and only listed where it is written."""
    path = path or os.path.join(scratch_dir(dense.sparkSession, "audit"), "dense")
    if series.in_blocks(dense):
        # No local day begins within a block.
        dense = series.list_dense(dense.repartition("site", local_date(F.timestamp_micros("_start"))))
        days = dense.withColumn("day", local_date(F.col("ts_utc")))
    else:
        days = dense.withColumn("day", local_date(F.col("ts_utc"))).repartition("site", "day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("site", "day").parquet(path)
    return dense.sparkSession.read.schema(days.schema).parquet(path)


def minutes(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.minutes_of_blocks(dense_blocks(spark, folder))


def counter_minutes(minute_df: DataFrame) -> DataFrame:
    return minute_df.where(is_counter(F.col("signal")))


def gauge_minutes(minute_df: DataFrame) -> DataFrame:
    return minute_df.where(~is_counter(F.col("signal")))


def deltas(minute_df: DataFrame) -> DataFrame:
    """Forward per-minute counter increments (signal with ``_diff``)."""
    return series.counter_delta(counter_minutes(minute_df))


def hours(minute_df: DataFrame) -> DataFrame:
    return rollups.hour_rollup(minute_df, deltas(minute_df))


def roles(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.device_roles(snapped(spark, folder).select("site", "signal"))


def with_deltas(minute_df: DataFrame) -> DataFrame:
    """Minute values plus the counter increments as extra ``_diff`` signals."""
    d = deltas(minute_df).select("site", "signal", "minute", F.col("delta").alias("value"))
    return minute_df.select("site", "signal", "minute", "value").unionByName(d)


def wide(minute_df: DataFrame, role_df: DataFrame) -> DataFrame:
    return energy.wide_minutes(with_deltas(minute_df), role_df)


@dataclass
class Weather:
    """Parsed station tables of a deployment folder."""

    sites: DataFrame
    hourly: DataFrame
    soil: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, feed: Feed = ALL_TIME.feed) -> Weather:
        return cls(
            sites=read_table(spark, folder, "sites"),
            hourly=weather.weather_hourly_parse(read_table(spark, folder, feed.weather)),
            soil=weather.soil_temperature(read_table(spark, folder, feed.soil)),
        )


def local_weather(wide_df: DataFrame) -> DataFrame:
    return wide_df.select("site", "minute", "air_temp", "air_pressure", "humidity")


def local_day(ts: str = "minute"):
    return F.to_date(to_local(F.col(ts)))
