"""Weekly energy report: raw logs, registers and weather to minute, hour, day and week
energy balances per site and complete ISO week.

The chain, in the order that defines the numbers:

1. snap readings to the 15 s grid, apply calibration rules, densify per site;
2. fill short gauge gaps and the series head, make counters non-decreasing and extend them to the
   edges, blank slots with nothing logged, substitute soil temperature for inlet gas temperature
   where a site uses it, mask implausible inlet gas values;
3. roll up to minutes and repair outlier runs;
4. pivot to one wide row per (site, minute) with water meters named by role, derive absolute
   pressure, heat flows, gas enthalpy and heat demand, burner heat and efficiencies; for the
   report columns, repair the weather from the site's station, despike air temperature and rate COP;
5. roll up to hours with the NULL-run guard and gating, and total days and weeks.

The dense 15 s series is kept as logged, as a snapshot for audits. It and the minute balance are
written to the shared checkpoint folder: both feed several branches, and a lost executor then
recomputes from the stored table rather than from raw text.

The jobs take the first and last local date to report, both included, and the daily readings store
to take them from; without a store they parse the landed files of those days.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.functions import registers
from calorflow.functions.signals import GAS_IN_TEMP, is_counter, is_interpolable_gauge
from calorflow.functions.timecols import hour_of, minute_of, to_local
from calorflow.operators import despike as despiking
from calorflow.operators import energy, enrich, outliers, reporting, rollups, series
from calorflow.plans import telemetry
from calorflow.plans.telemetry import ALL_TIME, WEEKLY_FEED, Feed, Period, Weather, stage
from calorflow.session import ensure_utc, scratch_dir
from calorflow.tables import has_data, read_table

# Hourly balance columns totalled per day and week.
BALANCE_METRICS = ["ov_kw", "hp_kw", "power_w", "gas_heat_kjs", "burner_kw", "boiler_eff", "water_eff", "total_eff", "cop_measured"]


def calibrated_dense(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """Calibrated 15 s series of a period with the flag ``present``, kept before anything is filled."""
    ensure_utc(spark)
    slots = telemetry.calibrated_slots(spark, folder, period)
    return telemetry.audit_snapshot(series.densify_grid(slots, with_presence=True, reach=telemetry.grid_reach(spark, folder, period))).drop("day")


def missing_minutes(dense: DataFrame) -> DataFrame:
    """Share of each minute's slots with missing signals: all but the second power meter
    (``missing1``), and also without the water meters (``missing2``)."""
    flags = series.missing_flags(dense).groupBy("site", minute_of(F.col("ts_utc")).alias("minute"))
    return flags.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in ("missing1", "missing2")])


def repaired_dense(dense: DataFrame, w: Weather) -> DataFrame:
    """Repaired 15 s series (long), NULL in slots with nothing logged."""
    gauge, counter = is_interpolable_gauge(F.col("signal")), is_counter(F.col("signal"))
    filled = series.fill_short_gaps(dense.where(gauge)).unionByName(series.repaired_counters(dense))
    filled = stage(filled.unionByName(dense.where(~gauge & ~counter)), "filled")
    kept = series.drop_empty_rows(filled).select("site", "ts_utc", F.lit(True).alias("_kept"))
    filled = blank_outages(filled.where(gauge | counter), kept)

    tgas = filled.where(F.col("signal") == GAS_IN_TEMP).select("site", "ts_utc", "value")
    soil = enrich.soil_to_site(tgas.select("site", "ts_utc"), w.sites, w.soil)
    # An outage stays one at sites that take the soil temperature.
    tgas = enrich.substitute_signal(tgas, w.sites, soil).select("site", F.lit(GAS_IN_TEMP).alias("signal"), "ts_utc", "value")
    return series.range_mask(filled.where(F.col("signal") != GAS_IN_TEMP).unionByName(blank_outages(tgas, kept)))


def blank_outages(dense: DataFrame, kept: DataFrame) -> DataFrame:
    """NULL in the slots that are not ``kept``. The slots stay, so minutes without logging count as
    missing in the hourly rollup."""
    value = F.when(F.col("_kept"), F.col("value")).alias("value")
    return dense.join(kept, ["site", "ts_utc"], "left").select("site", "signal", "ts_utc", value)


def repaired_minutes(dense: DataFrame, w: Weather, bounds: DataFrame) -> DataFrame:
    """Minute rollup of the repaired series with outlier runs repaired against the signal bounds."""
    minutes = stage(rollups.minute_rollup(repaired_dense(dense, w)), "rollup")
    gauges = minutes.where(~is_counter(F.col("signal")))
    return outliers.outlier_repair(gauges, bounds).unionByName(minutes.where(is_counter(F.col("signal"))))


def reported_weather(local: DataFrame, station: DataFrame) -> DataFrame:
    """The weather of each minute as reported: taken from the station in hours in which the site's air
    temperature is missing or far off (``station_weather``), and despiked and without gaps."""
    hourly_air = energy.hourly(local.select("site", "minute", "air_temp"), guarded_means=["air_temp"])
    weather = enrich.weather_override(local, hourly_air.select("site", "hour", F.col("air_temp").alias("value")), station)
    weather = stage(weather.withColumnRenamed("replaced", "station_weather"), "weather")
    air = stage(despiking.despike(weather.select("site", "minute", F.col("air_temp").alias("value"))), "air")
    air = series.fill_all_gaps(air, keys=("site",), ts="minute")
    return weather.drop("air_temp").join(air.withColumnRenamed("value", "air_temp"), ["site", "minute"])


def minute_balance(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """Wide minute table of a period with measured, auxiliary and calculated report columns."""
    w = Weather.read(spark, folder, period.feed)
    sites = read_table(spark, folder, "sites")
    dense = calibrated_dense(spark, folder, period)
    minutes = stage(repaired_minutes(dense, w, read_table(spark, folder, "signal_bounds")), "minutes")
    roles = enrich.device_roles(minutes.select("site", "signal"))
    wide = stage(telemetry.wide(minutes, roles), "wide")

    local = telemetry.local_weather(wide)
    station = enrich.site_weather_join(local.select("site", "minute"), w.sites, w.hourly)
    pabs = enrich.absolute_pressure(wide.select("site", "minute", "gas_in_pressure", "air_pressure"), station)
    wide = wide.drop("air_temp", "air_pressure", "humidity").join(reported_weather(local, station), ["site", "minute"], "left")
    wide = wide.join(pabs, ["site", "minute"], "left")
    grid = energy.EnthalpyGrid(read_table(spark, folder, "enthalpy_grid"))
    h_in = stage(energy.bilinear_lookup(wide.select("site", "minute", "gas_in_temp", "pgas_abs"), grid), "enthalpy")
    frames = read_table(spark, folder, period.feed.registers).where(period.covers(F.col("ts_utc")))
    streams = stage(energy.fill_stream_gaps(energy.stream_minutes(registers.decode_by_firmware(frames))), "streams")
    demand = energy.gas_heat_demand(streams, h_in, grid)
    balance = energy.minute_balance(wide, sites, energy.gas_heat_per_minute(demand))
    for more in (energy.stream_columns(streams, demand), h_in.withColumnRenamed("enthalpy", "h_in"), missing_minutes(dense)):
        balance = balance.join(more, ["site", "minute"], "left")

    # Without any stream's heat the heat taken up is unknown, not none.
    heat = F.coalesce(*[f"stream{n}_heat_kjs" for n in (1, 2, 3)])
    balance = balance.withColumn("gas_heat_kjs", F.when(heat.isNotNull(), F.col("gas_heat_kjs")))
    out = energy.with_site_totals(energy.with_weighted_cop(balance, sites), sites).where(period.covers(F.col("minute")))
    gas_l_h = (F.col("gas_delta") * F.lit(60000.0)).alias("gas_l_h")
    return stage(out.select("*", gas_l_h), "minute-balance")


def hourly_balance(minute_table: DataFrame) -> DataFrame:
    return energy.hourly_energy_balance(minute_table)


def metric_hours(hourly: DataFrame, metrics: list[str] = BALANCE_METRICS) -> DataFrame:
    """Hourly balance as long rows (site, signal = metric, kind 'gauge', hour, value)."""
    return hourly.unpivot(["site", "hour"], metrics, "signal", "value").select(
        "site", "signal", F.lit("gauge").alias("kind"), "hour", F.col("value").cast("double").alias("value")
    )


def weekly_energy_report(spark: SparkSession, folder: str, start_date=None, end_date=None, store: str | None = None, feed: Feed = WEEKLY_FEED) -> DataFrame:
    """Day and week totals of the hourly energy balance for every complete ISO week."""
    hourly = hourly_balance(minute_balance(spark, folder, Period(start_date, end_date, store, feed)))
    weeks = reporting.complete_weeks(hourly.select("site", "hour"))
    totals = reporting.period_totals(metric_hours(hourly), weeks)
    return totals.select("site", "iso_year", "iso_week", "day", F.col("signal").alias("metric"), "total", F.col("valid_hours").alias("hours"))


SUMMED = {"boiler_kwh": "ov_kw", "pump_kwh": "hp_kw", "gas_heat_kwh": "gas_heat_kjs", "burner_kwh": "burner_kw", "power_kwh": "power_w"}


def site_weeks(minutes: DataFrame) -> DataFrame:
    """Heat, gas and electricity of each site and complete ISO week, with COP and efficiencies in %.

    All figures are sums over the same hours: valid ones in which every one of them is known. ``hours``
    counts these, ``station_hours`` the hours of the week whose weather comes from the station.
    """
    hourly = stage(hourly_balance(minutes), "hours")
    weeks = reporting.complete_weeks(hourly.select("site", "hour"))
    replaced = minutes.groupBy("site", hour_of(F.col("minute")).alias("hour")).agg(F.bool_or("station_weather").alias("replaced"))
    local = to_local(F.col("hour"))
    rows = hourly.join(replaced, ["site", "hour"], "left").select("*", reporting.iso_year(local).alias("iso_year"), reporting.iso_week(local).alias("iso_week"))
    known = F.col("valid")
    for column in SUMMED.values():
        known = known & F.col(column).isNotNull()
    total = lambda column: F.coalesce(F.sum(F.when(known, F.col(column))), F.lit(0.0))
    sums = rows.join(weeks.select("site", "iso_year", "iso_week"), ["site", "iso_year", "iso_week"], "left_semi").groupBy("site", "iso_year", "iso_week").agg(
        F.count_if(known).alias("hours"), *[total(c).alias(name) for name, c in SUMMED.items()], F.count_if("replaced").alias("station_hours")
    )
    sums = sums.withColumn("power_kwh", F.col("power_kwh") / 1000)
    used = F.col("burner_kwh") + F.col("power_kwh")
    return sums.select(
        "site", "iso_year", "iso_week", "hours", *SUMMED,
        F.try_divide("pump_kwh", "power_kwh").alias("cop"),
        F.try_divide(100 * F.col("boiler_kwh"), F.col("burner_kwh")).alias("boiler_eff"),
        F.try_divide(100 * (F.col("boiler_kwh") + F.col("pump_kwh")), used).alias("water_eff"),
        F.try_divide(100 * F.col("gas_heat_kwh"), used).alias("total_eff"),
        "station_hours",
    )


def week_text(weeks: DataFrame) -> DataFrame:
    """One report text for each site and week of :func:`site_weeks`."""
    figure = lambda name, label, unit: F.concat(F.lit(f"{label}: "), F.coalesce(F.format_number(name, 1), F.lit("unknown")), F.lit(f" {unit}".rstrip()))
    text = F.concat_ws(
        "\n",
        F.format_string("%s, week %d of %d (%d hours)", "site", "iso_week", "iso_year", "hours"),
        figure("boiler_kwh", "Heat from the boiler", "kWh"), figure("pump_kwh", "Heat from the heat pump", "kWh"), figure("gas_heat_kwh", "Heat taken up by the gas", "kWh"),
        figure("burner_kwh", "Gas burnt", "kWh"), figure("power_kwh", "Electricity used", "kWh"),
        figure("cop", "COP", ""), figure("boiler_eff", "Boiler efficiency", "%"), figure("water_eff", "Efficiency up to the water", "%"), figure("total_eff", "Efficiency up to the gas", "%"),
        F.when(F.col("station_hours") > 0, F.format_string("Weather of %d hours is that of the weather station.", "station_hours")),
    )
    return weeks.select("site", "iso_year", "iso_week", text.alias("text"))


def weekly_site_summary(spark: SparkSession, folder: str, out: str | None = None, feed: Feed = WEEKLY_FEED) -> DataFrame:
    """:func:`site_weeks` of all weeks delivered; their report texts are written to the folder ``out``."""
    weeks = stage(site_weeks(minute_balance(spark, folder, Period(feed=feed))), "site-weeks")
    week_text(weeks).write.mode("overwrite").parquet(os.path.join(out or scratch_dir(spark, "week-texts"), "texts"))
    return weeks


def whole_weeks(start: Column, end: Column) -> Column:
    """Monday dates of the whole Monday–Sunday weeks inside [start, end]."""
    first_monday = F.next_day(F.date_sub(start, 1), "Mon")
    # next_day is strictly after its argument, so this is the last Sunday on or before end.
    last_sunday = F.date_sub(F.next_day(end, "Sun"), 7)
    last_full = F.date_sub(last_sunday, 6)
    return F.when(first_monday <= last_full, F.sequence(first_monday, last_full, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>")
    )


def weekly_backfill(spark: SparkSession, folder: str, start_date=None, end_date=None, store: str | None = None, feed: Feed = WEEKLY_FEED) -> DataFrame:
    """Weekly totals of the hourly balance for every whole Monday–Sunday (local) week in
    [start_date, end_date] (default: each site's whole span), computed as one job with the
    week as a grouping key."""
    hourly = hourly_balance(minute_balance(spark, folder, Period(start_date, end_date, store, feed)))
    local = hourly.withColumn("_day", F.to_date(to_local(F.col("hour"))))
    span = local.groupBy("site").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    lo = F.to_date(F.lit(str(start_date))) if start_date is not None else F.col("_first")
    hi = F.to_date(F.lit(str(end_date))) if end_date is not None else F.col("_last")
    weeks = span.select("site", F.explode(whole_weeks(lo, hi)).alias("week_start"))
    rows = local.withColumn("week_start", F.date_trunc("week", F.col("_day")).cast("date")).join(
        weeks, ["site", "week_start"], "left_semi"
    )
    long = rows.unpivot(["site", "hour", "week_start"], BALANCE_METRICS, "metric", "value")
    return long.groupBy("site", "week_start", "metric").agg(
        F.coalesce(F.sum(F.col("value").cast("double")), F.lit(0.0)).alias("total"), F.count("value").alias("valid_hours")
    )


def minute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Minute report columns (codes, descriptions and units in the column metadata)."""
    return reporting.report_projection(minute_balance(spark, folder), ts="minute")


def weekly_export(spark: SparkSession, folder: str, out: str | None = None, feed: Feed = WEEKLY_FEED) -> DataFrame:
    """Write minute and hour report tables per site and complete ISO week, with and
    without calculated columns (expected heat left out), labelled by the week's local date
    range; return one summary row per written (table, site, week)."""
    out = out or scratch_dir(spark, "export")
    minutes = minute_balance(spark, folder, Period(feed=feed))
    hourly = hourly_balance(minutes)
    reported = [name for name, *_ in [*reporting.MEASURED_COLUMNS, *reporting.CALCULATED_COLUMNS]]
    others = sorted(set(reported) - set(hourly.columns))
    hourly_wide = hourly.join(energy.hourly(minutes, means=others), ["site", "hour"], "left")
    weeks = reporting.complete_weeks(hourly.select("site", "hour"))
    labels = weeks.select(
        "site",
        "iso_year",
        "iso_week",
        F.concat_ws("_", F.date_format("first_hour", "yyyy-MM-dd"), F.date_format("last_hour", "yyyy-MM-dd")).alias("label"),
    )

    def keyed(df: DataFrame, ts: str) -> DataFrame:
        local = to_local(F.col(ts))
        k = df.withColumn("iso_year", reporting.iso_year(local)).withColumn("iso_week", reporting.iso_week(local))
        return k.join(labels, ["site", "iso_year", "iso_week"], "inner")

    tables = {
        "minute_full": keyed(reporting.report_projection(minutes, "minute", False, True, False), "minute"),
        "minute_measured": keyed(reporting.report_projection(minutes, "minute", False, False, False), "minute"),
        "hour_full": keyed(reporting.report_projection(hourly_wide, "hour", True, True, False), "hour"),
        "hour_measured": keyed(reporting.report_projection(hourly_wide, "hour", True, False, False), "hour"),
    }
    summaries = []
    for name, df in tables.items():
        path = os.path.join(out, name)
        # Only the (site, week) partitions written here are replaced.
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("site", "iso_year", "iso_week").parquet(path)
        # A run without any complete week writes no data files; report nothing for it.
        stored = spark.read.schema(df.schema).parquet(path) if has_data(spark, path) else df.limit(0)
        summaries.append(
            stored.groupBy("site", "iso_year", "iso_week", "label").agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name))
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result.select("table", "site", "iso_year", "iso_week", "label", "rows")
