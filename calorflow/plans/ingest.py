"""Landing logger files into a daily readings store.

The store is Parquet partitioned by (site, log_date). A file belongs wholly to the UTC date
of its first data line. Each site's newest day is *partial*: it is rewritten on every run
until a newer day exists, after which it is *sealed* and its files are skipped. A manifest
of (site, log_date, files, sealed) is written as a new version per run, so a run that
stops half way leaves the previous manifest in force and a rerun repeats the same work.

Partitions are replaced with dynamic partition overwrite: writing a day twice, or writing
a sealed day after its partial version, never appends readings twice.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorflow.sources import logger
from calorflow.tables import read_store

MANIFEST = "_manifest"


def incremental_ingest(files: DataFrame) -> DataFrame:
    """Per (site, log_date) of accepted files: file count, sealed and reread flags.

    Only each site's newest day is partial (reread by the next run). The window runs over
    the per-day summary, a table of sites × days.
    """
    scan = logger.logger_scan(files).where(F.col("accepted") & F.col("log_date").isNotNull())
    days = scan.groupBy("site", "log_date").agg(F.count(F.lit(1)).cast("int").alias("files"))
    newest = F.max("log_date").over(Window.partitionBy("site"))
    sealed = F.col("log_date") < newest
    return days.select("site", "log_date", "files", sealed.alias("sealed"), (~sealed).alias("reread"))


def _write_days(df: DataFrame, path: str) -> None:
    (
        df.repartition("site", "log_date", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site", "log_date")
        .parquet(path)
    )


def daily_store_write(readings: DataFrame, store: str) -> None:
    """Write readings as one unit per (site, log_date), replacing existing days."""
    _write_days(readings, store)


def _manifest_versions(spark: SparkSession, root: str) -> list[int]:
    path = os.path.join(root, MANIFEST)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    versions = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("v=") and fs.exists(done):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = _manifest_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, MANIFEST, f"v={versions[-1]}"))


def logger_ingest(spark: SparkSession, files: DataFrame, root: str) -> dict[str, str]:
    """One ingest run: skip files of sealed days, (re)write the other days' readings and
    rejected lines, then publish a new manifest. Returns the store paths."""
    readings_path = os.path.join(root, "readings")
    rejects_path = os.path.join(root, "quarantine")
    previous = read_manifest(spark, root)
    accepted = files.where(logger.is_accepted(F.col("file_name")))
    scan = logger.logger_scan(accepted).select("site", "file_name", "received_at", "log_date")
    todo = scan
    if previous is not None:
        sealed = previous.where("sealed").select("site", "log_date")
        todo = scan.join(sealed, ["site", "log_date"], "left_anti")
    todo_files = accepted.join(todo.select("site", "file_name", "received_at"), ["site", "file_name", "received_at"], "left_semi")
    # Parsed once, written twice (readings and quarantine).
    lines = logger.parsed_lines(todo_files).persist(StorageLevel.MEMORY_AND_DISK)
    readings = logger.explode_readings(lines.where(F.col("reason").isNull())).select(*logger.READING_COLUMNS, "received_at")
    rejects = lines.where(F.col("reason").isNotNull()).select("site", "file_name", "line_no", "reason", "line", "log_date")
    _write_days(readings, readings_path)
    _write_days(rejects, rejects_path)
    lines.unpersist()
    days = incremental_ingest(files)
    if previous is not None:
        # Days sealed earlier stay sealed even if no file of theirs is landed any more.
        kept = previous.join(days.select("site", "log_date"), ["site", "log_date"], "left_anti")
        days = days.unionByName(kept)
    version = (_manifest_versions(spark, root) or [0])[-1] + 1
    days.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, MANIFEST, f"v={version}"))
    return {"readings": readings_path, "quarantine": rejects_path}


def date_range_scan(spark: SparkSession, store: str, start_date=None, end_date=None) -> DataFrame:
    """Stored readings of sealed and partial days with start ≤ log_date ≤ end (inclusive).

    The predicate is on the partition column, so only the matching day folders are read.
    """
    df = read_store(spark, store)
    if start_date is not None:
        df = df.where(F.col("log_date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        df = df.where(F.col("log_date") <= F.to_date(F.lit(str(end_date))))
    return df


def union_batches(*frames: DataFrame) -> DataFrame:
    """UNION ALL of batches whose columns differ; a column missing from a batch is NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
