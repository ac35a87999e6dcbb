"""Site enrichment: water-meter roles, calibration, weather and soil temperature.

Site-level facts (station, sensor swap, soil substitution, calibration rules, meter roles)
are small tables keyed by site. They are attached with size-checked broadcasts, so the
large per-slot tables never shuffle on ``site`` alone (one site may hold a large share of
all rows). Station observations join on (station, hour), a high-cardinality key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorflow.functions.dims import small
from calorflow.functions.signals import belimo_number
from calorflow.functions.timecols import hour_of, to_local

ROLES = ("hp", "ov", "boiler")
SOIL_OFFSET_C = 0.65


def one_hour():
    return F.expr("INTERVAL 1 HOUR")


# ---------------------------------------------------------------- meter roles


def device_roles(site_signals: DataFrame) -> DataFrame:
    """Water-meter roles per site from its signal names (site, signal).

    Highest Belimo number is the heat pump ('hp'), the second highest the boiler output
    circuit ('ov') and number 1 the boiler. A site with fewer than two meter numbers gets
    one row with role 'error'. Works on the distinct names only, a tiny table.
    """
    names = site_signals.select("site", "signal").distinct()
    meters = names.select("site", belimo_number(F.col("signal")).alias("meter")).distinct()
    per_site = meters.groupBy("site").agg(
        F.array_sort(F.collect_set("meter"), lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0)).alias("m")
    )
    ok = F.size("m") >= 2
    roles = F.when(
        ok,
        F.filter(
            F.array(
                F.struct(F.lit("hp").alias("role"), F.element_at("m", 1).alias("meter")),
                F.struct(F.lit("ov").alias("role"), F.element_at("m", 2).alias("meter")),
                F.struct(
                    F.lit("boiler").alias("role"),
                    F.when(F.array_contains("m", F.lit(1)), F.lit(1)).alias("meter"),
                ),
            ),
            lambda r: r["meter"].isNotNull(),
        ),
    ).otherwise(F.array(F.struct(F.lit("error").alias("role"), F.lit(None).cast("int").alias("meter"))))
    return per_site.select("site", F.inline(roles)).select("site", "role", F.col("meter").cast("int").alias("meter"))


# ---------------------------------------------------------------- calibration


def calibration_rules(readings: DataFrame, calibration: DataFrame) -> DataFrame:
    """Scale readings of signals matching a site's pattern logged before the local cutoff.

    Patterns are matched once per distinct (site, signal) name, not per reading; the few
    matching (cutoff, factor) pairs travel to the readings as a small array, and the
    product of the factors whose cutoff lies after the reading is a higher-order
    ``aggregate`` in the same projection. Several matching rules multiply.
    """
    names = readings.select("site", "signal").distinct()
    rules = calibration.select(
        "site", "pattern", F.col("valid_to").cast("timestamp_ntz").alias("valid_to"), F.col("factor").cast("double")
    )
    matched = (
        names.join(small(rules), "site")
        .where(F.regexp_like(F.col("signal"), F.col("pattern")))
        .groupBy("site", "signal")
        .agg(F.collect_list(F.struct("valid_to", "factor")).alias("_rules"))
    )
    ts_local = to_local(F.col("ts_utc"))
    factor = F.aggregate(
        F.filter(F.coalesce(F.col("_rules"), F.array().cast("array<struct<valid_to:timestamp_ntz,factor:double>>")),
                 lambda r: ts_local < r["valid_to"]),
        F.lit(1.0),
        lambda acc, r: acc * r["factor"],
    )
    out = readings.join(small(matched), ["site", "signal"], "left")
    return out.withColumn("value", F.col("value") * factor).drop("_rules").select(*readings.columns)


# ---------------------------------------------------------------- station weather


def site_stations(sites: DataFrame) -> DataFrame:
    return small(sites.select("site", F.col("station").cast("long").alias("station")))


def site_weather_join(pairs: DataFrame, sites: DataFrame, hourly: DataFrame) -> DataFrame:
    """Station observation of the UTC hour (ending one hour later) for every (site, minute)."""
    obs = hourly.select(
        F.col("stn").alias("station"),
        "hour_end_utc",
        F.col("temp_c").alias("station_temp_c"),
        F.col("pressure_hpa").alias("station_pressure_hpa"),
        F.col("humidity").alias("station_humidity"),
    )
    keyed = pairs.select("site", "minute").join(site_stations(sites), "site", "left").withColumn(
        "hour_end_utc", hour_of(F.col("minute")) + one_hour()
    )
    return keyed.join(obs, ["station", "hour_end_utc"], "left").select(
        "site", "minute", "station", "station_temp_c", "station_pressure_hpa", "station_humidity"
    )


def soil_anchors(soil: DataFrame, offset: float = SOIL_OFFSET_C) -> DataFrame:
    """Deepest soil temperature plus ``offset`` per (station, hour end), NULLs dropped."""
    return soil.where(F.col("tb5_c").isNotNull()).select(
        F.col("stn").alias("station"), F.col("hour_end_utc").alias("t"), (F.col("tb5_c") + F.lit(offset)).alias("v")
    )


def upsample_linear(slots: DataFrame, anchors: DataFrame, ts: str = "ts_utc") -> DataFrame:
    """Value at each (site, station, ts) slot on the straight line in time between the
    surrounding anchors (station, t, v); before the first and after the last anchor the
    edge value holds; NULL if the station has no anchor.

    Anchors become [t0, t1) segments (a window over the small anchor table), exploded to
    the hour buckets they cover; slots find their segment with an equi-join on
    (station, hour bucket) plus a range predicate, so no slot series is sorted.
    """
    w = Window.partitionBy("station").orderBy("t")
    seg = (
        anchors.select("station", "t", "v", F.lead("t").over(w).alias("t1"), F.lead("v").over(w).alias("v1"))
        .where(F.col("t1").isNotNull())
        .select(
            "station",
            F.col("t").alias("t0"),
            F.col("v").alias("v0"),
            "t1",
            "v1",
            F.explode(F.sequence(hour_of(F.col("t")), hour_of(F.col("t1") - F.expr("INTERVAL 1 SECOND")), one_hour())).alias(
                "bucket"
            ),
        )
    )
    edges = anchors.groupBy("station").agg(
        F.min("t").alias("first_t"), F.min_by("v", "t").alias("first_v"), F.max("t").alias("last_t"), F.max_by("v", "t").alias("last_v")
    )
    s = slots.withColumn("bucket", hour_of(F.col(ts))).alias("s")
    g = seg.alias("g")
    joined = s.join(
        g,
        (F.col("s.station") == F.col("g.station"))
        & (F.col("s.bucket") == F.col("g.bucket"))
        & (F.col(f"s.{ts}") >= F.col("g.t0"))
        & (F.col(f"s.{ts}") < F.col("g.t1")),
        "left",
    ).select("s.*", "g.t0", "g.v0", "g.t1", "g.v1")
    x = F.unix_micros(F.col(ts)).cast("double")
    x0 = F.unix_micros(F.col("t0")).cast("double")
    x1 = F.unix_micros(F.col("t1")).cast("double")
    interp = F.col("v0") + (F.col("v1") - F.col("v0")) * (x - x0) / (x1 - x0)
    out = joined.join(small(edges), "station", "left")
    value = F.coalesce(
        F.when(F.col("t0").isNotNull(), interp),
        F.when(F.col(ts) <= F.col("first_t"), F.col("first_v")),
        F.when(F.col(ts) >= F.col("last_t"), F.col("last_v")),
    )
    return out.select(*[c for c in slots.columns], value.alias("value"))


def soil_to_site(slots: DataFrame, sites: DataFrame, soil: DataFrame) -> DataFrame:
    """Corrected soil temperature (deepest probe + 0.65 °C) at every (site, ts_utc) slot."""
    keyed = slots.select("site", "ts_utc").join(site_stations(sites), "site", "left")
    return upsample_linear(keyed, soil_anchors(soil)).select("site", "ts_utc", "value")


def substitute_signal(tgas: DataFrame, sites: DataFrame, soil_site: DataFrame) -> DataFrame:
    """Inlet gas temperature replaced by the site's soil temperature where the site uses it."""
    flags = small(sites.select("site", "use_soil_temp"))
    soil = soil_site.select("site", "ts_utc", F.col("value").alias("_soil"))
    out = tgas.join(flags, "site", "left").join(soil, ["site", "ts_utc"], "left")
    value = F.when(F.coalesce(F.col("use_soil_temp"), F.lit(False)), F.col("_soil")).otherwise(F.col("value"))
    return out.select("site", "ts_utc", value.alias("value"))


# ---------------------------------------------------------------- weather repair


def weather_override(local: DataFrame, hourly_temp: DataFrame, station: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Replace a site's weather for whole UTC hours whose temperature is missing or off.

    ``local``: (site, minute, air_temp, air_pressure, humidity); ``hourly_temp``: guarded
    hourly local temperature (site, hour, value); ``station``: site_weather_join output.
    An hour is replaced when the station temperature is known and the local hourly value
    is NULL or more than ``threshold`` away; then each field takes the station value where
    the station has one.
    """
    m = local.withColumn("hour", hour_of(F.col("minute")))
    st = station.select("site", "minute", "station_temp_c", "station_pressure_hpa", "station_humidity")
    ht = hourly_temp.select("site", "hour", F.col("value").alias("_local_hour_temp"))
    j = m.join(st, ["site", "minute"], "left").join(ht, ["site", "hour"], "left")
    replaced = F.col("station_temp_c").isNotNull() & (
        F.col("_local_hour_temp").isNull() | (F.abs(F.col("_local_hour_temp") - F.col("station_temp_c")) > F.lit(threshold))
    )
    j = j.withColumn("replaced", F.coalesce(replaced, F.lit(False)))

    def pick(st_col: str, loc: str) -> Column:
        return F.when(F.col("replaced"), F.coalesce(F.col(st_col), F.col(loc))).otherwise(F.col(loc)).alias(loc)

    return j.select(
        "site",
        "minute",
        pick("station_temp_c", "air_temp"),
        pick("station_pressure_hpa", "air_pressure"),
        pick("station_humidity", "humidity"),
        "replaced",
    )


def weather_fallback(local: DataFrame, station: DataFrame) -> DataFrame:
    """Each local weather field filled from the station only where it is NULL."""
    j = local.join(station, ["site", "minute"], "left")
    return j.select(
        "site",
        "minute",
        F.coalesce("air_temp", "station_temp_c").alias("air_temp"),
        F.coalesce("air_pressure", "station_pressure_hpa").alias("air_pressure"),
        F.coalesce("humidity", "station_humidity").alias("humidity"),
    )


def weather_provenance(local: DataFrame, overridden: DataFrame) -> DataFrame:
    """Per site: UTC hours replaced, NULLs filled by the override, and whether it was used."""

    def nulls(prefix: str) -> Column:
        return (
            F.col(f"{prefix}air_temp").isNull().cast("long")
            + F.col(f"{prefix}air_pressure").isNull().cast("long")
            + F.col(f"{prefix}humidity").isNull().cast("long")
        )

    before = local.select("site", "minute", *[F.col(c).alias(f"b_{c}") for c in ("air_temp", "air_pressure", "humidity")])
    j = overridden.join(before, ["site", "minute"], "left")
    agg = j.groupBy("site").agg(
        F.count_distinct(F.when(F.col("replaced"), hour_of(F.col("minute")))).alias("hours_replaced"),
        F.sum(nulls("b_")).alias("_before"),
        F.sum(nulls("")).alias("_after"),
    )
    filled = F.greatest(F.coalesce(F.col("_before") - F.col("_after"), F.lit(0)), F.lit(0))
    return agg.select(
        "site",
        F.col("hours_replaced").cast("long").alias("hours_replaced"),
        filled.cast("long").alias("nulls_filled"),
        (F.col("hours_replaced") > 0).alias("station_used"),
    )


def absolute_pressure(gas: DataFrame, station: DataFrame | None = None, fallback: float | str = "station") -> DataFrame:
    """Absolute inlet gas pressure: gauge + barometer / 1000 when the barometer reads at
    least 700 hPa, else gauge + the fallback (station pressure / 1000, or a constant bar).

    ``gas``: (site, minute, gas_in_pressure, air_pressure); ``station`` is needed for the
    station fallback.
    """
    df = gas
    if fallback == "station":
        df = df.join(station.select("site", "minute", "station_pressure_hpa"), ["site", "minute"], "left")
        alt = F.col("station_pressure_hpa") / F.lit(1000.0)
    else:
        alt = F.lit(float(fallback))
    baro = F.col("air_pressure")
    addend = F.when(baro >= 700, baro / F.lit(1000.0)).otherwise(alt)
    return df.select("site", "minute", (F.col("gas_in_pressure") + addend).alias("pgas_abs"))
