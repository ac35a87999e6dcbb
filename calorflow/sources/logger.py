"""Data-logger files: scan, header catalog, readings and rejected lines.

A logger file is ``;``-separated text: four header lines (``T;`` signal numbers,
``Timestamp;`` names, units, tags) followed by ``D;yy/MM/dd HH:mm:ss;`` lines holding
(number, value, status) triples. Times are UTC.

Each file is one row of the input, so parsing is a narrow per-row job: the lines and
the header arrays are split once per file with higher-order functions, and only the
accepted triples are exploded. No shuffle and no join is needed to resolve names; the
header travels with the file's own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calorflow.sources import log_text
from calorflow.sources.log_text import HEADER_LINES, NULL_TOKENS

LOGGER_FILES_SCHEMA = "site STRING, file_name STRING, received_at TIMESTAMP, body STRING"

DECIMAL = r"^[-+]?[0-9]+(\.[0-9]+)?$"
INTEGER = r"^[-+]?[0-9]+$"
TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yy/MM/dd HH:mm:ss"
# Upper bound for slice lengths ("the rest of the array").
_REST = 1 << 30

REJECT_REASONS = ["no_triples", "incomplete_triple", "bad_time", "unknown_signal", "bad_token"]


def raw_lines(body: Column) -> Column:
    """The file's lines, split at LF with a CR before the LF removed (one regex pass)."""
    return F.split(body, "\r?\n")


def clean_line(line: Column) -> Column:
    """A line without a CR at the very end of the file and without one trailing ';'."""
    shorter = F.substring(line, F.lit(1), F.char_length(line) - 1)
    return F.when(line.endswith("\r"), F.regexp_replace(line, "(?d);?\r?$", "")).when(line.endswith(";"), shorter).otherwise(line)


def parse_time(token: Column) -> Column:
    """Logger time ``yy/MM/dd HH:mm:ss`` (20yy) as a UTC instant; NULL when malformed."""
    return F.when(token.rlike(TIME_PATTERN), F.try_to_timestamp(token, F.lit(TIME_FORMAT)))


def is_accepted(file_name: Column) -> Column:
    """Only ``.txt`` files that are neither test nor configuration dumps are read."""
    return file_name.endswith(".txt") & ~file_name.contains("-test") & ~file_name.contains("-config")


def _header_fields(lines: Column, index: int) -> Column:
    """Fields of header line ``index`` (1-based) of the raw lines, first field dropped."""
    line = clean_line(F.try_element_at(lines, F.lit(index)))
    return F.slice(F.split(line, ";"), 2, _REST)


def _data_lines(lines: Column) -> Column:
    return F.filter(F.slice(lines, HEADER_LINES + 1, _REST), lambda line: line.startswith("D;"))


def _first_time(lines: Column) -> Column:
    first = clean_line(F.try_element_at(_data_lines(lines), F.lit(1)))
    return parse_time(F.try_element_at(F.split(first, ";"), F.lit(2)))


def logger_scan(files: DataFrame) -> DataFrame:
    """One row per landed file: whether it is read, its log date and its data line count."""
    split = spread_files(files).select("site", "file_name", "received_at", raw_lines(F.col("body")).alias("raw"))
    lines = F.col("raw")
    return split.select(
        "site",
        "file_name",
        "received_at",
        is_accepted(F.col("file_name")).alias("accepted"),
        F.to_date(_first_time(lines)).alias("log_date"),
        F.size(_data_lines(lines)).cast("int").alias("data_lines"),
    )


def files_between(files: DataFrame, first=None, last=None) -> DataFrame:
    """Files whose log date is from ``first`` to ``last``, both included; only these are parsed."""
    day = F.to_date(_first_time(raw_lines(F.col("body"))))
    if first is not None:
        files = files.where(day >= F.lit(first))
    if last is not None:
        files = files.where(day <= F.lit(last))
    return files


def spread_files(files: DataFrame) -> DataFrame:
    """Give every core some files when the landed table arrives as very few splits.

    Large deployments read many splits and keep their natural partitioning; a tiny table
    stored as one row group would otherwise be parsed by a single task.
    """
    if files.isStreaming:
        return files
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def _computed(**columns: Column) -> Column:
    """Columns that are computed once for a row. Without it, Spark computes what a row holds anew for
    every row that is later exploded from it."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _accepted_files(files: DataFrame) -> DataFrame:
    """Accepted files with their split lines, header arrays and log date."""
    lines = F.col("lines")
    return (
        spread_files(files.where(is_accepted(F.col("file_name"))))
        .select("site", "file_name", "received_at", _computed(lines=raw_lines(F.col("body"))))
        .select(
            "site",
            "file_name",
            "received_at",
            "lines",
            _computed(
                log_date=F.to_date(_first_time(lines)),
                hdr_no=_header_fields(lines, 1),
                hdr_name=_header_fields(lines, 2),
                hdr_unit=_header_fields(lines, 3),
                hdr_tag=_header_fields(lines, 4),
            ),
        )
    )


def signal_catalog(files: DataFrame) -> DataFrame:
    """Per accepted file, one row per header position: number, name, unit and tag, verbatim."""
    parts = _accepted_files(files)
    zipped = F.arrays_zip(
        F.col("hdr_no").alias("no"),
        F.col("hdr_name").alias("name"),
        F.col("hdr_unit").alias("unit"),
        F.col("hdr_tag").alias("tag"),
    )
    return parts.select("site", "file_name", "received_at", F.posexplode(zipped).alias("pos", "h")).select(
        "site",
        "file_name",
        "received_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("h.no").try_cast("int").alias("signal_no"),
        F.col("h.name").alias("signal"),
        F.col("h.unit").alias("unit"),
        F.col("h.tag").alias("tag"),
    )


# One (number, value, status) triple and the separator after it.
_TRIPLE = "([^;]*);[^;]*;[^;]*(?:;|$)"
# A value token: a plain decimal or one of the NULL tokens.
_VALUE = "(?:[-+]?[0-9]++(?:\\.[0-9]++)?+|" + "|".join(t for t in NULL_TOKENS if t) + "|)"
_VALID_TRIPLES = f"^[^;]*+;{_VALUE};[^;]*(?:;[^;]*+;{_VALUE};[^;]*+)*+$"
_FILE_COLUMNS = ["site", "file_name", "received_at", "log_date", "hdr_no", "hdr_name", "hdr_unit", "hdr_tag"]


def parsed_lines(files: DataFrame) -> DataFrame:
    """One row per ``D;`` line of an accepted file, with its outcome and its ``fields``.

    ``reason`` is NULL for a line whose readings are kept; otherwise the first rule that
    drops the whole line, in the order of :data:`REJECT_REASONS`. ``nos`` are the numbers of
    its triples. All of it comes from native string functions, so no per-token lambda runs.
    """
    lines = (
        _accepted_files(files)
        .select(*_FILE_COLUMNS, F.posexplode("lines").alias("pos", "raw_line"))
        .where((F.col("pos") >= HEADER_LINES) & F.col("raw_line").startswith("D;"))
        .select(*_FILE_COLUMNS, (F.col("pos") + 1).cast("int").alias("line_no"), _computed(line=clean_line(F.col("raw_line"))))
    )
    rest = F.regexp_extract(F.col("line"), "^D;[^;]*;(.*)$", 1)
    split = lines.select("*", _computed(fields=F.split(F.col("line"), ";"), rest=rest))
    staged = split.select(
        "*",
        (F.size("fields") - 2).alias("n_fields"),
        _computed(ts_utc=parse_time(F.element_at("fields", 2)), nos=F.regexp_extract_all(F.col("rest"), F.lit(_TRIPLE), 1)),
    )
    reason = (
        F.when(F.col("n_fields") <= 0, "no_triples")
        .when(F.col("n_fields") % 3 != 0, "incomplete_triple")
        .when(F.col("ts_utc").isNull(), "bad_time")
        .when(F.size(F.array_except(F.col("nos"), F.col("hdr_no"))) > 0, "unknown_signal")
        .when(~F.col("rest").rlike(_VALID_TRIPLES), "bad_token")
    )
    return staged.withColumn("reason", reason).drop("rest")


def logger_rejects(files: DataFrame) -> DataFrame:
    """Data lines dropped whole, with the first rule that rejects them."""
    return parsed_lines(files).where(F.col("reason").isNotNull()).select(
        "site", "file_name", "line_no", "reason", "line"
    )


def _texts(files: DataFrame) -> tuple[DataFrame, str]:
    """Accepted files with what tells them apart, and the types of the columns other than the text."""
    texts = spread_files(files.where(is_accepted(F.col("file_name")))).select("site", "file_name", "received_at", "body")
    return texts, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "body")


def readings_with_arrival(files: DataFrame) -> DataFrame:
    """Accepted readings plus the arrival order keys (received_at, triple position).

    The same as :func:`explode_readings` of the lines without a ``reason``, several times faster."""
    texts, keys = _texts(files)
    parsed = texts.mapInArrow(log_text.file_readings, f"{keys}, {log_text.FILE_READINGS}")
    at, pos = F.col("_at"), F.col("_pos")
    return parsed.select("*", F.posexplode("ats").alias("_pos", "_at")).select(
        "site",
        "file_name",
        "received_at",
        F.get("line_nos", pos).alias("line_no"),
        "log_date",
        F.get("times", pos).alias("ts_utc"),
        F.get("hdr_no", at).try_cast("int").alias("signal_no"),
        F.get("hdr_name", at).alias("signal"),
        F.get("hdr_unit", at).alias("unit"),
        F.get("hdr_tag", at).alias("tag"),
        F.get("vals", pos).alias("value"),
        F.get("statuses", pos).alias("status"),
        F.get("triples", pos).alias("triple_pos"),
    )


def slot_blocks(files: DataFrame, step: int, width: int) -> DataFrame:
    """The readings of accepted files on a grid of ``step`` seconds: a row for each file, signal and block of ``width``
    slots, with the last value of each slot and its line."""
    texts, keys = _texts(files)
    return texts.mapInArrow(log_text.file_blocks(step, width), f"{keys}, {log_text.FILE_BLOCKS}")


def explode_readings(lines: DataFrame) -> DataFrame:
    """One row per kept triple of accepted lines (output of :func:`parsed_lines`)."""
    repeats = F.size(F.array_distinct("nos")) < F.size("nos")
    exploded = lines.select(
        *_FILE_COLUMNS, "line_no", "ts_utc", "fields", "nos", _computed(repeats=repeats)
    ).select("*", F.posexplode("nos").alias("tpos", "no"))
    no, first = F.col("no"), F.col("tpos") * 3 + 2
    # A number repeated within a line: the last triple wins.
    last_pos = F.size("nos") - F.array_position(F.reverse(F.col("nos")), no)
    at = F.array_position(F.col("hdr_no"), no).cast("int")
    status = F.get("fields", first + 2)
    return exploded.where(~F.col("repeats") | (F.col("tpos") == last_pos)).select(
        "site",
        "file_name",
        "received_at",
        "line_no",
        "log_date",
        "ts_utc",
        no.try_cast("int").alias("signal_no"),
        F.element_at(F.col("hdr_name"), at).alias("signal"),
        F.element_at(F.col("hdr_unit"), at).alias("unit"),
        F.element_at(F.col("hdr_tag"), at).alias("tag"),
        # The value is a decimal or one of the NULL tokens, see parsed_lines.
        F.get("fields", first + 1).try_cast("double").alias("value"),
        F.when(status.rlike(INTEGER), status.try_cast("int")).alias("status"),
        F.col("tpos").cast("int").alias("triple_pos"),
    )


READING_COLUMNS = [
    "site",
    "file_name",
    "line_no",
    "log_date",
    "ts_utc",
    "signal_no",
    "signal",
    "unit",
    "tag",
    "value",
    "status",
]


def logger_readings(files: DataFrame) -> DataFrame:
    """One reading per accepted triple, named from the file's own header."""
    return explode_readings(parsed_lines(files).where(F.col("reason").isNull())).select(*READING_COLUMNS)


def signal_conflicts(catalog: DataFrame) -> DataFrame:
    """Signal names declared with more than one (number, unit, tag) across a site's files."""
    return (
        catalog.groupBy("site", "signal")
        .agg(
            F.count_distinct(F.struct("signal_no", "unit", "tag")).cast("int").alias("variants"),
            F.array_sort(F.collect_set("unit")).alias("units"),
        )
        .where(F.col("variants") > 1)
    )


def variant_order(catalog: DataFrame) -> DataFrame:
    """First appearance (received_at, file_name, position) of each (site, signal, number,
    unit, tag) variant in the site's files; a table of a few rows per signal."""
    return catalog.groupBy("site", "signal", "signal_no", "unit", "tag").agg(
        F.min(F.struct("received_at", "file_name", "position")).alias("first_seen")
    )


def coalesce_signals(spark, files: DataFrame) -> DataFrame:
    """One value per (file, line, signal name): the first non-null among the line's
    readings of that name, in order of the variants' first appearance."""
    from calorflow.functions.dims import small

    order = small(variant_order(signal_catalog(files)))
    readings = readings_with_arrival(files)
    keys = ["site", "signal", "signal_no", "unit", "tag"]
    cond = [readings[k].eqNullSafe(order[k]) for k in keys]
    j = readings.join(order, cond, "left").select(
        readings["site"], "file_name", "line_no", "ts_utc", readings["signal"], "value", "first_seen"
    )
    ranked = F.when(F.col("value").isNotNull(), F.col("first_seen"))
    return j.groupBy("site", "file_name", "line_no", "ts_utc", "signal").agg(F.min_by("value", ranked).alias("value"))
