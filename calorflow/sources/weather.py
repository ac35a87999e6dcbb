"""Station observations, soil temperatures and archived forecasts.

Hourly rows carry the hour *ending* at ``hh`` (1–24, UT), so ``hh = 24`` is 00:00 of the
next day. Values arrive as integers in tenths of a unit. Parsing is a narrow projection;
exact repeats are removed with a keyed ``dropDuplicates`` (rows equal in their key are
copies), which shuffles once on (station, date, hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_VARIABLES = ("temp_c", "pressure_hpa", "humidity")
SOIL_COLUMNS = ("tb1", "tb2", "tb3", "tb4", "tb5", "tnb1", "tnb2", "txb1", "txb2")


def station_date(yyyymmdd: Column) -> Column:
    """``yyyyMMdd`` as a date; NULL when it is not a real calendar date."""
    return F.when(yyyymmdd.rlike(r"^[0-9]{8}$"), F.try_to_date(yyyymmdd, "yyyyMMdd"))


def hour_end(yyyymmdd: Column, hh: Column) -> Column:
    """UTC instant at which the observation hour ends; NULL for a bad date or hour."""
    day = F.try_to_timestamp(F.when(yyyymmdd.rlike(r"^[0-9]{8}$"), yyyymmdd), F.lit("yyyyMMdd"))
    return F.when(hh.between(1, 24), day + F.make_dt_interval(F.lit(0), hh.cast("int")))


def tenths(c: Column) -> Column:
    return c.cast("double") / F.lit(10.0)


def weather_hourly_parse(raw: DataFrame) -> DataFrame:
    """One row per (station, UTC hour end): temperature °C, pressure hPa, humidity %."""
    return (
        raw.dropDuplicates(["stn", "yyyymmdd", "hh"])
        .select(
            F.col("stn").cast("long").alias("stn"),
            hour_end(F.col("yyyymmdd"), F.col("hh")).alias("hour_end_utc"),
            tenths(F.col("t")).alias("temp_c"),
            tenths(F.col("p")).alias("pressure_hpa"),
            F.col("u").cast("double").alias("humidity"),
        )
        .where(F.col("hour_end_utc").isNotNull())
    )


def weather_daily_parse(raw: DataFrame) -> DataFrame:
    """One row per (station, day) in °C, mm, m/s, degrees and % of possible sunshine."""
    rh = F.col("rh")
    return (
        raw.dropDuplicates(["stn", "yyyymmdd"])
        .select(
            F.col("stn").cast("long").alias("stn"),
            station_date(F.col("yyyymmdd")).alias("day"),
            tenths(F.col("tg")).alias("tg_c"),
            tenths(F.col("tn")).alias("tn_c"),
            tenths(F.col("tx")).alias("tx_c"),
            # -1 marks rain under 0.05 mm.
            F.when(rh == -1, F.lit(0.0)).otherwise(tenths(rh)).alias("rain_mm"),
            tenths(F.col("fg")).alias("wind_ms"),
            F.col("ddvec").cast("int").alias("wind_dir"),
            F.col("sp").cast("int").alias("sunshine_pct"),
        )
        .where(F.col("day").isNotNull())
    )


def soil_temperature(raw: DataFrame) -> DataFrame:
    """One row per (station, UTC hour end) with the nine soil columns in °C."""
    return (
        raw.dropDuplicates(["stn", "yyyymmdd", "hh"])
        .select(
            F.col("stn").cast("long").alias("stn"),
            hour_end(F.col("yyyymmdd"), F.col("hh")).alias("hour_end_utc"),
            *[tenths(F.col(c)).alias(f"{c}_c") for c in SOIL_COLUMNS],
        )
        .where(F.col("hour_end_utc").isNotNull())
    )


def weather_select(
    hourly: DataFrame,
    stations: Sequence[int] | str = "ALL",
    start: str | None = None,
    end: str | None = None,
    inseason: bool = False,
    variables: Sequence[str] = WEATHER_VARIABLES,
) -> DataFrame:
    """Observations of chosen stations within [start, end] (UTC, inclusive).

    With ``inseason`` the range is a month-day-time window applied to every year: a row is
    kept when its ``MMddHHmmss`` lies between those of start and end (wrapping over New
    Year when start is later in the year than end). Unselected variables become NULL.
    """
    out = hourly
    if stations != "ALL":
        out = out.where(F.col("stn").isin([int(s) for s in stations]))
    ts = F.col("hour_end_utc")
    if inseason and (start is not None or end is not None):
        fmt = "MMddHHmmss"
        key = F.date_format(ts, fmt)
        lo = F.date_format(F.to_timestamp(F.lit(start)), fmt) if start is not None else F.lit("0101000000")
        hi = F.date_format(F.to_timestamp(F.lit(end)), fmt) if end is not None else F.lit("1231235959")
        out = out.where(F.when(lo <= hi, key.between(lo, hi)).otherwise((key >= lo) | (key <= hi)))
    else:
        if start is not None:
            out = out.where(ts >= F.to_timestamp(F.lit(start)))
        if end is not None:
            out = out.where(ts <= F.to_timestamp(F.lit(end)))
    cols = [F.col(v) if v in variables else F.lit(None).cast("double").alias(v) for v in WEATHER_VARIABLES]
    return out.select("stn", "hour_end_utc", *cols)


# ---------------------------------------------------------------- forecasts

# Dutch month abbreviations used in forecast dates, January first.
DUTCH_MONTHS = ["jan", "feb", "mrt", "apr", "mei", "jun", "jul", "aug", "sep", "okt", "nov", "dec"]
# Beaufort force 0..12 to mean wind speed in m/s.
BEAUFORT_MS = [0.1, 0.9, 2.45, 4.4, 6.7, 9.35, 12.3, 15.5, 18.95, 22.6, 26.45, 30.55, 34.0]
# Dutch compass points to wind direction in degrees (north is 360).
COMPASS_DEGREES = {"N": 360, "NO": 45, "O": 90, "ZO": 135, "Z": 180, "ZW": 225, "W": 270, "NW": 315}

_TABLE = r'<ul class="weather-map__table">(.*?)</ul>'
_ITEM = r"<li>(.*?)</li>"
_SPAN = r"<span>(.*?)</span>"


def _span(spans: Column, i: int) -> Column:
    return F.try_element_at(spans, F.lit(i + 1))


def _int_before(text: Column, suffix: str) -> Column:
    digits = F.regexp_extract(text, r"^\s*(-?[0-9]+)\s*" + suffix, 1)
    return F.when(digits != "", digits.cast("int"))


def _forecast_date(text: Column, fetched: Column) -> Column:
    """Day and Dutch month of ``'za 26 okt'``, in the first year on or after the fetch date."""
    day = F.regexp_extract(text, r"([0-9]{1,2})\s+([a-z]+)\s*$", 1)
    mon = F.regexp_extract(text, r"([0-9]{1,2})\s+([a-z]+)\s*$", 2)
    month = F.array_position(F.array(*[F.lit(m) for m in DUTCH_MONTHS]), mon).cast("int")
    base = F.to_date(fetched)
    year = F.year(base)

    def make(y: Column) -> Column:
        return F.try_to_date(F.format_string("%04d-%02d-%02d", y, month, day.try_cast("int")), "yyyy-MM-dd")

    this_year, next_year = make(year), make(year + 1)
    ok = (month > 0) & (day != "")
    return F.when(ok, F.when(this_year >= base, this_year).otherwise(next_year))


def forecast_items(pages: DataFrame) -> DataFrame:
    """One row per forecast day (``<li>`` of the forecast list) of every archived page, with the time
    at which the page was fetched."""
    items = F.regexp_extract_all(
        F.regexp_extract(F.regexp_replace(F.col("html"), r"[\r\n]", " "), _TABLE, 1), F.lit(_ITEM), 1
    )
    days = pages.select(
        "page_id", "station", "fetched_at", F.posexplode(items).alias("pos", "li")
    ).select(
        "page_id",
        "station",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("item"),
        F.regexp_extract_all(F.col("li"), F.lit(_SPAN), 1).alias("spans"),
    )
    spans = F.col("spans")
    rain = F.regexp_extract(_span(spans, 6), r"^\s*([0-9]+(?:\.[0-9]+)?)\s*mm", 1)
    wind = _span(spans, 12)
    wind_dir = F.regexp_extract(wind, r"^\s*([A-Za-z]+)", 1)
    wind_bft = F.regexp_extract(wind, r"([0-9]+)\s*$", 1)
    return days.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("station").cast("long").alias("station"),
        "fetched_at",
        "item",
        _forecast_date(_span(spans, 0), F.col("fetched_at")).alias("forecast_date"),
        _int_before(_span(spans, 2), "&deg;").alias("max_c"),
        _int_before(_span(spans, 4), "&deg;").alias("min_c"),
        F.when(rain != "", rain.cast("double")).alias("rain_mm"),
        _int_before(_span(spans, 8), "%").alias("rain_chance"),
        _int_before(_span(spans, 10), "%").alias("sunshine"),
        F.when(wind_dir != "", wind_dir).alias("wind_dir"),
        F.when(wind_bft != "", wind_bft.cast("int")).alias("wind_bft"),
    )


def forecast_extract(pages: DataFrame) -> DataFrame:
    """The forecast days of archived pages."""
    return forecast_items(pages).drop("fetched_at")


# What a forecast names and the column of the daily observations it is held against.
VERIFIED = {"max_c": "tx_c", "min_c": "tn_c", "rain_mm": "rain_mm", "sunshine": "sunshine_pct"}


def forecast_errors(items: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean and mean absolute error of the forecasts by station, element and days ahead.

    ``items`` are forecast days (see :func:`forecast_items`), ``observed`` parsed daily observations.
    A pair counts for an element if both values are known.
    """
    ahead = F.datediff("forecast_date", F.to_date("fetched_at")).cast("int")
    errors = [
        F.struct(F.lit(said).alias("element"), (F.col(f"f.{said}").cast("double") - F.col(f"o.{seen}").cast("double")).alias("error"))
        for said, seen in VERIFIED.items()
    ]
    met = items.alias("f").join(observed.alias("o"), (F.col("f.station") == F.col("o.stn")) & (F.col("f.forecast_date") == F.col("o.day")))
    pairs = met.select("station", ahead.alias("lead_days"), F.inline(F.array(*errors))).where("error IS NOT NULL")
    return pairs.groupBy("station", "element", "lead_days").agg(
        F.count("*").alias("pairs"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae")
    )


def forecast_conform(forecasts: DataFrame) -> DataFrame:
    """Forecasts in the units and codes of daily observations (0.1 °C, 0.1 mm, 0.1 m/s)."""
    beaufort = F.array(*[F.lit(v) for v in BEAUFORT_MS])
    compass = F.create_map(*[x for k, v in COMPASS_DEGREES.items() for x in (F.lit(k), F.lit(v))])
    bft = F.col("wind_bft")
    rain = F.col("rain_mm")
    return forecasts.select(
        "page_id",
        "station",
        "forecast_date",
        (F.col("max_c") * 10).cast("double").alias("tx"),
        (F.col("min_c") * 10).cast("double").alias("tn"),
        F.when(rain > 0, rain * 10).otherwise(F.lit(-10.0)).alias("rh"),
        F.when(bft.between(0, 12), F.element_at(beaufort, bft + 1) * 10).alias("fg"),
        F.try_element_at(compass, F.col("wind_dir")).cast("int").alias("ddvec"),
        F.col("sunshine").cast("int").alias("sp"),
    )


# ---------------------------------------------------------------- delivered observation files

_COMMENT = r'^"?#'
_INTEGER = r"^[+-]?[0-9]+$"


def _numbered_lines(files: DataFrame, *columns: Column | str) -> DataFrame:
    """``line`` and its number from 1 for each line of delivered files; a CR at its end is dropped."""
    lines = files.select("file_name", "received_at", *columns, F.posexplode(F.split("body", "\n")).alias("pos", "text"))
    return lines.select("*", (F.col("pos") + 1).alias("line_no"), F.regexp_replace("text", "\r$", "").alias("line")).drop("pos", "text")


def observation_lines(files: DataFrame) -> DataFrame:
    """The data lines of delivered observation files, with the ``reason`` where one is rejected.

    The last comment line of a file names the comma-separated columns. A line is rejected if it has
    more or fewer fields, if its station is no number, its date or hour does not exist, or any
    other field is neither empty nor an integer.
    """
    comments = F.filter(F.split("body", "\r?\n"), lambda line: line.rlike(_COMMENT))
    header = F.regexp_replace(F.try_element_at(comments, F.lit(-1)), _COMMENT + '|"$', "")

    def trimmed(text: Column) -> Column:
        return F.transform(F.split(text, ","), lambda field: F.regexp_replace(field, r"^\s+|\s+$", ""))

    def field(name: str) -> Column:
        return F.get("fields", (F.array_position("names", name) - 1).cast("int"))

    def number(name: str, kind: str) -> Column:
        return F.when(field(name).rlike(_INTEGER), field(name).try_cast(kind))

    lines = _numbered_lines(files, trimmed(header).alias("names")).where((F.col("line") != "") & ~F.col("line").rlike(_COMMENT))
    lines = lines.withColumn("fields", trimmed(F.col("line")))
    stn, date, hh = number("STN", "long"), field("YYYYMMDD"), number("HH", "int")
    reason = (
        F.when(~F.coalesce(F.size("fields") == F.size("names"), F.lit(False)), "field count")
        .when(stn.isNull(), "station")
        .when(station_date(date).isNull(), "date")
        .when(~F.coalesce(hh.between(1, 24), F.lit(False)), "hour")
        .when(F.exists("fields", lambda f: (f != "") & ~f.rlike(_INTEGER)), "value")
    )
    return lines.select(
        "file_name", "received_at", "line_no", "line", reason.alias("reason"),
        stn.alias("stn"),
        hour_end(date, hh).alias("hour_end_utc"),
        tenths(number("T", "double")).alias("temp_c"),
        tenths(number("P", "double")).alias("pressure_hpa"),
        number("U", "double").alias("humidity"),
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """For each station and hour the observation received last, whole, also where it has NULLs."""
    arrival = F.struct("received_at", "file_name", "line_no")
    row = F.struct(*[c for c in observations.columns if c not in ("stn", "hour_end_utc")])
    return observations.groupBy("stn", "hour_end_utc").agg(F.max_by(row, arrival).alias("row")).select("stn", "hour_end_utc", "row.*")


# ---------------------------------------------------------------- station metadata

_STATION_LINE = r"^#\s*([0-9]+)\s*:?\s+(-?[0-9.]+)\s+(-?[0-9.]+)\s+(-?[0-9.]+)\s+(.+?)\s*$"
_LEGEND_LINE = r"^#\s*([A-Z][A-Z0-9]*)\s*[:=]\s*(.+?)\s*$"


def weather_metadata(files: DataFrame) -> DataFrame:
    """Station list and variable legend from the comment blocks of delivered observation files.

    Station lines look like ``# 260:  5.180  52.100  1.90  De Bilt`` (number, longitude, latitude,
    altitude, name of one or more words); legend lines like ``# TG  : Daily mean temperature``.
    Returns rows ``(kind, key, longitude, latitude, altitude, name)`` where kind is 'station' or
    'variable', as the file received last has them.
    """
    line = F.regexp_replace("line", r'^"|"$', "")
    lines = _numbered_lines(files).where(F.col("line").rlike(_COMMENT)).withColumn("line", line)
    line, is_station = F.col("line"), F.col("line").rlike(_STATION_LINE)

    def place(group: int) -> Column:
        return F.when(is_station, F.regexp_extract(line, _STATION_LINE, group)).try_cast("double")

    def text(in_station: int, in_legend: int) -> Column:
        return F.when(is_station, F.regexp_extract(line, _STATION_LINE, in_station)).otherwise(F.regexp_extract(line, _LEGEND_LINE, in_legend))

    found = lines.where(is_station | line.rlike(_LEGEND_LINE)).select(
        F.when(is_station, "station").otherwise("variable").alias("kind"),
        text(1, 1).alias("key"),
        F.struct(place(2).alias("longitude"), place(3).alias("latitude"), place(4).alias("altitude"), text(5, 2).alias("name")).alias("row"),
        F.struct("received_at", "file_name", "line_no").alias("arrival"),
    )
    return found.groupBy("kind", "key").agg(F.max_by("row", "arrival").alias("row")).select("kind", "key", "row.*")
