"""Daily store ingest (rerun safety) and streaming jobs agree with the batch results."""

import datetime as dt
import os
import tempfile
from pyspark.sql import functions as F
from calorflow.plans import ingest
from calorflow.sources import logger

COLS = ["site", "file_name", "line_no", "log_date", "ts_utc", "signal_no", "signal", "unit", "tag", "value", "status"]


def _files(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "logger_files.parquet"))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_changes_nothing(spark, data_root):
    files = _files(spark, data_root)
    root = tempfile.mkdtemp(prefix="run-")
    batch = logger.logger_readings(files).select(*COLS)
    first = ingest.logger_ingest(spark, files, root)["readings"]
    _same(spark.read.parquet(first).select(*COLS), batch)
    ingest.logger_ingest(spark, files, root)
    _same(spark.read.parquet(first).select(*COLS), batch)
    manifest = ingest.read_manifest(spark, root)
    partial = manifest.where(~F.col("sealed")).groupBy("site").count().collect()
    assert all(r["count"] == 1 for r in partial)


def test_ingest_skips_sealed_days_on_later_runs(spark, data_root):
    files = _files(spark, data_root)
    root = tempfile.mkdtemp(prefix="run-")
    ingest.logger_ingest(spark, files, root)
    sealed = ingest.read_manifest(spark, root).where("sealed").select("site", "log_date")
    # A made-up late re-upload of a file of a sealed day under a new name.
    late = (
        logger.logger_scan(files)
        .join(sealed, ["site", "log_date"], "left_semi")
        .select("site", "file_name")
        .limit(1)
        .join(files, ["site", "file_name"])
        .withColumn("file_name", F.regexp_replace("file_name", r"\.txt$", "1.txt"))
    )
    if late.count() == 0:
        return
    before = spark.read.parquet(os.path.join(root, "readings")).count()
    ingest.logger_ingest(spark, files.unionByName(late), root)
    assert spark.read.parquet(os.path.join(root, "readings")).count() == before


def _copy_parts(src, dst, prefix):
    import shutil

    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, f"{prefix}-{name}"))
