"""Ready-made jobs over a deployment folder of input tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a lazy DataFrame (jobs that land data write their
store under the session's shared checkpoint folder first and return what they stored).
They are thin compositions of the operators in :mod:`calorflow.operators` and
:mod:`calorflow.sources`, so each can also be rebuilt on other inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.functions import registers
from calorflow.functions.signals import AIR_TEMP, is_counter, is_interpolable_gauge
from calorflow.functions.timecols import local_date
from calorflow.operators import despike as despiking
from calorflow.operators import demand, energy, enrich, outliers, quality, reporting, rollups, series
from calorflow.plans import ingest, observations, telemetry
from calorflow.plans.telemetry import Weather
from calorflow.session import ensure_utc, scratch_dir
from calorflow.sources import logger, weather
from calorflow.tables import read_store, read_table

READING_OUT = ["site", "file_name", "line_no", "log_date", "ts_utc", "signal_no", "signal", "unit", "tag", "value", "status"]


# ---------------------------------------------------------------- logger sources


def logger_scan(spark: SparkSession, folder: str) -> DataFrame:
    return logger.logger_scan(telemetry.logger_files(spark, folder))


def signal_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return logger.signal_catalog(telemetry.logger_files(spark, folder)).drop("received_at")


def logger_readings(spark: SparkSession, folder: str) -> DataFrame:
    return logger.readings_with_arrival(telemetry.logger_files(spark, folder)).select(*logger.READING_COLUMNS)


def logger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return logger.logger_rejects(telemetry.logger_files(spark, folder))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.incremental_ingest(telemetry.logger_files(spark, folder))


def _ingested_store(spark: SparkSession, folder: str) -> str:
    root = scratch_dir(spark, "ingest")
    return ingest.logger_ingest(spark, telemetry.logger_files(spark, folder), root)["readings"]


def logger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every logger file into a fresh store, then return the stored readings."""
    store = _ingested_store(spark, folder)
    return read_store(spark, store).select(*READING_OUT)


def daily_store_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings per (site, log_date) twice (the second write replaces the first)
    and report what the store holds per day."""
    store = os.path.join(scratch_dir(spark, "store"), "readings")
    readings = logger_readings(spark, folder)
    ingest.daily_store_write(readings, store)
    ingest.daily_store_write(readings, store)
    stored = read_store(spark, store)
    return stored.groupBy("site", "log_date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("file_name", "line_no").alias("lines")
    )


def date_range_scan(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    store = _ingested_store(spark, folder)
    return ingest.date_range_scan(spark, store, start_date, end_date).select(
        "site", "file_name", "line_no", "log_date", "ts_utc", "signal_no", "signal", "value"
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of sealed days and of each site's partial day, read as separate batches."""
    readings = logger_readings(spark, folder)
    days = ingest.incremental_ingest(telemetry.logger_files(spark, folder)).select("site", "log_date", "sealed")
    tagged = readings.join(days, ["site", "log_date"], "left")
    sealed = tagged.where(F.coalesce(F.col("sealed"), F.lit(False))).drop("sealed")
    partial = tagged.where(~F.coalesce(F.col("sealed"), F.lit(False))).drop("sealed", "unit", "tag")
    return ingest.union_batches(sealed, partial).select(
        "site", "file_name", "line_no", "signal_no", "log_date", "signal", "value"
    )


def signal_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return logger.signal_conflicts(logger.signal_catalog(telemetry.logger_files(spark, folder)))


def coalesce_signals(spark: SparkSession, folder: str) -> DataFrame:
    return logger.coalesce_signals(spark, telemetry.logger_files(spark, folder))


def select_signals(spark: SparkSession, folder: str) -> DataFrame:
    return series.select_signals(logger_readings(spark, folder)).select(
        "site", "file_name", "line_no", "signal_no", "ts_utc", "signal", "value"
    )


def order_audit(spark: SparkSession, folder: str) -> DataFrame:
    # Names repeat, so a file is told from others by what it holds and when it came, too.
    files = telemetry.logger_files(spark, folder).withColumn("site", F.struct("site", "received_at", F.xxhash64("body").alias("body")))
    lines = logger.parsed_lines(files).where("reason IS NULL").select("site", "file_name", "line_no", "ts_utc")
    return series.order_audit(lines).select("site.site", "file_name", "line_no", "ts_utc", "prev_ts_utc")


# ---------------------------------------------------------------- 15 s series


def snap_to_grid(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.snapped(spark, folder)


def pivot_signals(spark: SparkSession, folder: str) -> DataFrame:
    return series.pivot_signals(telemetry.snapped(spark, folder))


def local_time_window(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return series.local_time_window(telemetry.snapped(spark, folder), start_date, end_date).select(
        "site", "ts_utc", "ts_local", "signal", "value"
    )


def dst_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return series.dst_dedup(local_time_window(spark, folder)).select("site", "signal", "ts_local", "ts_utc", "value")


def densify_grid(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """The dense series as kept for audits in the folder ``snapshot`` (a new one if not given)."""
    return telemetry.audit_snapshot(telemetry.dense_blocks(spark, folder), snapshot).drop("day")


def audit_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The series in current units, but with all gaps and outliers, as kept in the folder ``path``."""
    dense = series.dense_blocks(telemetry.calibrated_slots(spark, folder))
    return telemetry.audit_snapshot(dense, path).select("site", "day", "ts_utc", "signal", "value")


def repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return series.repair_counts(audit_snapshot(spark, folder))


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    return series.missing_flags(telemetry.dense_blocks(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.missing_profile(telemetry.dense_blocks(spark, folder)).select("site", "day", "signal", "slots", "nulls", "fraction")


def null_streaks(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    return series.null_streaks(telemetry.dense(spark, folder), threshold)


def _gauges(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.dense(spark, folder).where(is_interpolable_gauge(F.col("signal")))


def _gauge_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.dense_blocks(spark, folder).where(is_interpolable_gauge(F.col("signal")))


def _counters(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.dense(spark, folder).where(is_counter(F.col("signal")))


def interpolate_gaps(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return series.list_dense(series.interpolate_gaps(_gauge_blocks(spark, folder), limit))


def backfill_head(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return series.list_dense(series.fill_short_gaps(_gauge_blocks(spark, folder), 20, n))


def interpolate_time(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return series.interpolate_time(_gauges(spark, folder), limit)


def counter_repair(spark: SparkSession, folder: str) -> DataFrame:
    return series.counter_repair(_counters(spark, folder))


def counter_combine(spark: SparkSession, folder: str) -> DataFrame:
    counters = series.repaired_counters(telemetry.dense(spark, folder))
    return counters.withColumn("signal", F.concat("signal", F.lit("_actual")))


def counter_delta(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.deltas(telemetry.minutes(spark, folder))


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    return series.counter_rate(_counters(spark, folder))


def range_mask(spark: SparkSession, folder: str) -> DataFrame:
    dense = telemetry.dense(spark, folder).where(F.col("signal").isin("TgasIn", "PgasIn"))
    return series.range_mask(dense)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return series.drop_empty_rows(telemetry.dense_blocks(spark, folder))


def drop_implausible_rows(spark: SparkSession, folder: str) -> DataFrame:
    return series.drop_implausible_rows(telemetry.dense_blocks(spark, folder))


def rescale_by_magnitude(spark: SparkSession, folder: str, site: str | None = None, start=None, end=None) -> DataFrame:
    return series.rescale_by_magnitude(telemetry.stage(telemetry.dense(spark, folder), "dense"), site, start, end)


# ---------------------------------------------------------------- rollups


def minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.minutes(spark, folder)


def hour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.hours(_minutes(spark, folder))


def multi_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.multi_resolution(telemetry.dense(spark, folder))


def _air_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.minutes(spark, folder).where(F.col("signal") == AIR_TEMP).select("site", "minute", "value")


def despike(spark: SparkSession, folder: str) -> DataFrame:
    return despiking.despike(_air_minutes(spark, folder))


def fill_all_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return series.fill_all_gaps(despike(spark, folder), keys=("site",), ts="minute")


def _bounds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_bounds")


def outlier_repair(spark: SparkSession, folder: str) -> DataFrame:
    gauges = telemetry.gauge_minutes(telemetry.minutes(spark, folder))
    return outliers.outlier_repair(gauges, _bounds(spark, folder))


def outlier_profile(spark: SparkSession, folder: str) -> DataFrame:
    gauges = telemetry.gauge_minutes(telemetry.minutes(spark, folder))
    return outliers.outlier_profile(gauges, _bounds(spark, folder))


def delta_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.delta_fallback(hour_rollup(spark, folder))


# ---------------------------------------------------------------- site enrichment


def calibration_rules(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.calibrated_slots(spark, folder)


def device_roles(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.roles(spark, folder)


def soil_to_site(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    slots = series.site_grid(series.site_spans(telemetry.snapped(spark, folder)))
    return enrich.soil_to_site(slots, w.sites, w.soil)


def substitute_signal(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    tgas = telemetry.dense(spark, folder).where(F.col("signal") == "TgasIn").select("site", "ts_utc", "value")
    slots = tgas.select("site", "ts_utc")
    return enrich.substitute_signal(tgas, w.sites, enrich.soil_to_site(slots, w.sites, w.soil))


def _minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The minute rollup written once per job, for jobs that read it several times."""
    return telemetry.stage(telemetry.minutes(spark, folder), "minutes")


def _roles_of(minutes: DataFrame) -> DataFrame:
    """Meter roles from the signal names of the minute table (the same names as the slots)."""
    return enrich.device_roles(minutes.select("site", "signal"))


def _wide_of(minutes: DataFrame) -> DataFrame:
    return telemetry.wide(minutes, _roles_of(minutes))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-(site, minute) table, written once since the energy jobs read it repeatedly."""
    return telemetry.stage(_wide_of(_minutes(spark, folder)), "wide")


def site_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    pairs = telemetry.minutes(spark, folder).select("site", "minute").distinct()
    return enrich.site_weather_join(pairs, w.sites, w.hourly)


def _hourly_air(minutes: DataFrame) -> DataFrame:
    air = minutes.where(F.col("signal") == AIR_TEMP).select("site", "minute", F.col("value").alias("air_temp"))
    return energy.hourly(air, guarded_means=["air_temp"]).select("site", "hour", F.col("air_temp").alias("value"))


def weather_override(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    minutes = _minutes(spark, folder)
    local = telemetry.local_weather(telemetry.stage(_wide_of(minutes), "wide"))
    station = enrich.site_weather_join(local.select("site", "minute"), w.sites, w.hourly)
    return enrich.weather_override(local, _hourly_air(minutes), station)


def weather_fallback(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    local = telemetry.local_weather(_wide(spark, folder))
    station = enrich.site_weather_join(local.select("site", "minute"), w.sites, w.hourly)
    return enrich.weather_fallback(local, station)


def weather_provenance(spark: SparkSession, folder: str) -> DataFrame:
    w = Weather.read(spark, folder)
    minutes = _minutes(spark, folder)
    local = telemetry.local_weather(telemetry.stage(_wide_of(minutes), "wide"))
    station = enrich.site_weather_join(local.select("site", "minute"), w.sites, w.hourly)
    overridden = enrich.weather_override(local, _hourly_air(minutes), station)
    return enrich.weather_provenance(local, overridden)


def absolute_pressure(spark: SparkSession, folder: str, fallback: float | str = "station") -> DataFrame:
    w = Weather.read(spark, folder)
    wide = _wide(spark, folder)
    station = enrich.site_weather_join(wide.select("site", "minute"), w.sites, w.hourly)
    return enrich.absolute_pressure(wide.select("site", "minute", "gas_in_pressure", "air_pressure"), station, fallback)


# ---------------------------------------------------------------- weather sources


def weather_hourly_parse(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_hourly_parse(read_table(spark, folder, "weather_hourly"))


def weather_daily_parse(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_daily_parse(read_table(spark, folder, "weather_daily"))


def soil_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return weather.soil_temperature(read_table(spark, folder, "soil_hourly"))


def weather_select(
    spark: SparkSession, folder: str, stations="ALL", start=None, end=None, inseason=False, variables=weather.WEATHER_VARIABLES
) -> DataFrame:
    return weather.weather_select(weather_hourly_parse(spark, folder), stations, start, end, inseason, variables)


def forecast_extract(spark: SparkSession, folder: str) -> DataFrame:
    return weather.forecast_extract(read_table(spark, folder, "forecast_pages"))


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    items = weather.forecast_items(read_table(spark, folder, "forecast_pages"))
    return weather.forecast_errors(items, weather_daily_parse(spark, folder))


def weather_file_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land delivered observation files in the store ``root`` (a new one if not given) and return it."""
    ensure_utc(spark)
    stored, _ = observations.ingest_observations(read_table(spark, folder, "weather_files"), root or scratch_dir(spark, "observations"))
    return stored.select("stn", "hour_end_utc", "temp_c", "pressure_hpa", "humidity", "file_name")


def weather_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_metadata(read_table(spark, folder, "weather_files"))


def forecast_conform(spark: SparkSession, folder: str) -> DataFrame:
    return weather.forecast_conform(forecast_extract(spark, folder))


# ---------------------------------------------------------------- registers


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "register_frames")


def decode_float64(spark: SparkSession, folder: str) -> DataFrame:
    return registers.decode_float64(_frames(spark, folder))


def decode_uint32(spark: SparkSession, folder: str) -> DataFrame:
    return registers.decode_uint32(_frames(spark, folder))


def decode_by_firmware(spark: SparkSession, folder: str) -> DataFrame:
    return registers.decode_by_firmware(_frames(spark, folder))


def recover_misdecoded(spark: SparkSession, folder: str) -> DataFrame:
    return registers.recover_misdecoded(_frames(spark, folder))


# ---------------------------------------------------------------- energy


def total_power(spark: SparkSession, folder: str) -> DataFrame:
    return energy.total_power(_wide(spark, folder))


def heat_flow(spark: SparkSession, folder: str) -> DataFrame:
    minutes = _minutes(spark, folder)
    roles = _roles_of(minutes)
    wide = telemetry.wide(minutes, roles)
    return energy.heat_flow(wide, read_table(spark, folder, "sites"), roles)


def flow_from_counter(spark: SparkSession, folder: str) -> DataFrame:
    minutes = _minutes(spark, folder)
    return energy.flow_from_counter(minutes, telemetry.deltas(minutes))


def rated_cop(spark: SparkSession, folder: str) -> DataFrame:
    return energy.rated_cop(_wide(spark, folder), read_table(spark, folder, "sites"))


def weighted_cop(spark: SparkSession, folder: str) -> DataFrame:
    return energy.weighted_cop(_wide(spark, folder), read_table(spark, folder, "sites"))


def _inlet_points(spark: SparkSession, folder: str, wide: DataFrame) -> DataFrame:
    w = Weather.read(spark, folder)
    station = enrich.site_weather_join(wide.select("site", "minute"), w.sites, w.hourly)
    pabs = enrich.absolute_pressure(wide.select("site", "minute", "gas_in_pressure", "air_pressure"), station)
    return wide.select("site", "minute", "gas_in_temp").join(pabs, ["site", "minute"])


def bilinear_lookup(spark: SparkSession, folder: str) -> DataFrame:
    grid = energy.EnthalpyGrid(read_table(spark, folder, "enthalpy_grid"))
    return energy.bilinear_lookup(_inlet_points(spark, folder, _wide(spark, folder)), grid)


def _gas_heat_demand(spark: SparkSession, folder: str, wide: DataFrame) -> DataFrame:
    grid = energy.EnthalpyGrid(read_table(spark, folder, "enthalpy_grid"))
    h_in = energy.bilinear_lookup(_inlet_points(spark, folder, wide), grid)
    streams = energy.stream_minutes(registers.decode_by_firmware(_frames(spark, folder)))
    return energy.gas_heat_demand(streams, h_in, grid)


def gas_heat_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _gas_heat_demand(spark, folder, _wide(spark, folder))


def burner_heat(spark: SparkSession, folder: str) -> DataFrame:
    d = telemetry.deltas(telemetry.minutes(spark, folder)).where(F.col("signal") == "Itron Gas volume 1_diff")
    return energy.burner_heat(d)


def _minute_balance(spark: SparkSession, folder: str) -> DataFrame:
    wide = _wide(spark, folder)
    gas = energy.gas_heat_per_minute(_gas_heat_demand(spark, folder, wide))
    return energy.minute_balance(wide, read_table(spark, folder, "sites"), gas)


def efficiencies(spark: SparkSession, folder: str) -> DataFrame:
    return _minute_balance(spark, folder).select("site", "minute", "boiler_eff", "cop_measured", "water_eff", "total_eff")


def calculated_report(spark: SparkSession, folder: str) -> DataFrame:
    """All calculated columns of the minute balance under their report codes."""
    wide, sites = _wide(spark, folder), read_table(spark, folder, "sites")
    grid = energy.EnthalpyGrid(read_table(spark, folder, "enthalpy_grid"))
    h_in = telemetry.stage(energy.bilinear_lookup(_inlet_points(spark, folder, wide), grid), "enthalpy")
    streams = energy.fill_stream_gaps(energy.stream_minutes(registers.decode_by_firmware(_frames(spark, folder))))
    streams = telemetry.stage(streams, "streams")
    demand = energy.gas_heat_demand(streams, h_in, grid)
    balance = energy.minute_balance(wide, sites, energy.gas_heat_per_minute(demand))
    balance = balance.join(energy.stream_columns(streams, demand), ["site", "minute"], "left")
    balance = balance.join(h_in.withColumnRenamed("enthalpy", "h_in"), ["site", "minute"], "left")
    return reporting.calculated_columns(energy.with_site_totals(balance, sites))


def _repaired_gauges(spark: SparkSession, folder: str, slots: DataFrame, wanted: Column) -> DataFrame:
    """Minute values of the ``wanted`` gauges, with short gaps filled and outliers repaired."""
    gauges = series.dense_blocks(slots).where(is_interpolable_gauge(F.col("signal")) & wanted)
    minutes = rollups.minutes_of_blocks(series.interpolate_gaps(gauges))
    return telemetry.stage(outliers.outlier_repair(minutes, _bounds(spark, folder)), "minutes")


def heat_pump_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered heat and COP of each site and day beside the manufacturer's rating, from repaired minutes."""
    w = Weather.read(spark, folder)
    slots = telemetry.stage(telemetry.calibrated_slots(spark, folder), "calibrated")
    minutes = _repaired_gauges(spark, folder, slots, F.lit(True))
    wide = telemetry.stage(energy.wide_minutes(minutes, _roles_of(slots)), "wide")
    local = telemetry.local_weather(wide)
    station = enrich.site_weather_join(local.select("site", "minute"), w.sites, w.hourly)
    air = enrich.weather_override(local, _hourly_air(minutes), station).drop("replaced")
    wide = wide.drop("air_temp", "air_pressure", "humidity").join(air, ["site", "minute"])
    return energy.pump_performance(wide, w.sites)


def heat_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Heat that each site is expected to need on the days after its last reading, from how its heat
    followed the outdoor temperature so far and from the latest weather forecasts."""
    sites = read_table(spark, folder, "sites")
    snapped = telemetry.stage(series.snap_to_grid(telemetry.arrivals(spark, folder), read_at="read_at"), "slots")
    slots = telemetry.stage(enrich.calibration_rules(snapped.drop("read_at"), read_table(spark, folder, "calibration")), "calibrated")
    minutes = _repaired_gauges(spark, folder, slots, F.col("signal").startswith("Belimo"))
    heat = demand.daily_heat(energy.wide_minutes(minutes, _roles_of(slots)), sites)
    lines = demand.heat_lines(heat, sites, weather_daily_parse(spark, folder))
    last = snapped.groupBy("site").agg(local_date(F.max("read_at")).alias("last_day"))
    forecasts = demand.latest_forecasts(weather.forecast_items(read_table(spark, folder, "forecast_pages")))
    return demand.heat_demand_forecast(last, lines, sites, forecasts)


def hourly_heat_and_cop(spark: SparkSession, folder: str) -> DataFrame:
    wide = _wide(spark, folder)
    sites = read_table(spark, folder, "sites")
    heat = energy.with_site_flags(wide, sites).select(
        "site", "minute", *energy.heat_columns(F.col("_swapped")), energy.nullsafe_sum(F.col("power1"), F.col("power2")).alias("power_w")
    )
    return energy.hourly_heat_and_cop(heat)


def hourly_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    return energy.hourly_energy_balance(_minute_balance(spark, folder))


# ---------------------------------------------------------------- reports


def complete_weeks(spark: SparkSession, folder: str) -> DataFrame:
    hours = hour_rollup(spark, folder).select("site", "hour").distinct()
    return reporting.complete_weeks(hours)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    hours = hour_rollup(spark, folder)
    weeks = reporting.complete_weeks(hours.select("site", "hour").distinct())
    return reporting.period_totals(hours, weeks)


def round_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    units = reporting.signal_units(logger.signal_catalog(telemetry.logger_files(spark, folder)))
    return reporting.round_by_unit(telemetry.minutes(spark, folder), units)


def period_end_labels(spark: SparkSession, folder: str) -> DataFrame:
    hours = hour_rollup(spark, folder).select("site", "hour").distinct()
    return reporting.period_end_labels(hours)


def report_projection(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.plans import weekly

    return weekly.minute_report(spark, folder)


# ---------------------------------------------------------------- quality


def alert_null_signals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.alert_null_signals(hour_rollup(spark, folder))


def alert_outlier_runs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.alert_outlier_runs(outlier_profile(spark, folder))


def alert_missing_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.alert_missing_rate(missing_profile(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.plans import daily

    return daily.digest(spark, folder)



# ---------------------------------------------------------------- scheduled jobs


def daily_quality_alerts(spark: SparkSession, folder: str, day=None, store: str | None = None) -> DataFrame:
    from calorflow.plans import daily

    return daily.daily_quality_alerts(spark, folder, day, store=store)


def weekly_energy_report(spark: SparkSession, folder: str, start_date=None, end_date=None, store: str | None = None) -> DataFrame:
    from calorflow.plans import weekly

    return weekly.weekly_energy_report(spark, folder, start_date, end_date, store)


def weekly_site_summary(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.plans import weekly

    return weekly.weekly_site_summary(spark, folder)


def weekly_backfill(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    from calorflow.plans import weekly

    return weekly.weekly_backfill(spark, folder, start_date, end_date)


def weekly_export(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.plans import weekly

    return weekly.weekly_export(spark, folder)


# ---------------------------------------------------------------- streams

LANDED_FILES = "logger_files*.parquet"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the landed logger files as a stream into a fresh store; return the store."""
    from calorflow.streaming import logger_stream

    ensure_utc(spark)
    root = scratch_dir(spark, "stream-ingest")
    files = logger_stream.logger_file_stream(spark, folder, LANDED_FILES)
    store = os.path.join(root, "readings")
    logger_stream.stream_ingest(files, store, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"))
    return read_store(spark, store).select(*READING_OUT)


def stream_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.streaming import logger_stream

    ensure_utc(spark)
    root = scratch_dir(spark, "stream-minutes")
    files = logger_stream.logger_file_stream(spark, folder, LANDED_FILES)
    out = os.path.join(root, "minutes")
    logger_stream.stream_minute_rollup(files, out, os.path.join(root, "checkpoint"))
    return logger_stream.latest_minutes(spark, out)


def stream_daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from calorflow.streaming import logger_stream

    ensure_utc(spark)
    root = scratch_dir(spark, "stream-alerts")
    files = logger_stream.logger_file_stream(spark, folder, LANDED_FILES)
    logger_stream.stream_daily_alerts(files, root, os.path.join(root, "checkpoint"), _bounds(spark, folder), Weather.read(spark, folder))
    return logger_stream.read_findings(spark, root)
