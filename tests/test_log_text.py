"""Logger text taken apart in tasks gives what the rules for single lines give, also in blocks of slots."""

import datetime as dt

from helpers import files_df
from pyspark.sql import functions as F
from test_logger import BODY, RECEIVED

from calorflow.functions.timecols import SLOT_SECONDS
from calorflow.operators import chunks, rollups, series
from calorflow.plans import telemetry
from calorflow.sources import logger

# Made-up lines with faults: repeated and unknown numbers, times that do not exist, odd tokens and line ends.
ODD_LINES = [
    "D;24/03/04 10:02:00;1;51.0;0;1;52.0;7;2;+7.25;x",
    "D;24/02/30 10:02:15;1;51.0;0",
    "D;24/03/04 24:00:00;1;51.0;0",
    "D;24/03/04 10:02:30;2;False;-3;3;1e5;0",
    "D;24/03/04 10:02:45;2;LTE CAT M1;99999999999;3;-0.5;;",
    "D;24/03/04 10:03:00;3;5.;0",
    "D;24/03/04 10:03:15;3;5\u2028;0",
    "D;24/03/04 10:03:30;3;6;a\u2028b",
    "D;24/03/04 10:03:45;3;1234567.125;0\u2028",
    "D;24/03/04 10:08:00;3;0.001;0;\r",
]


def _files(spark):
    odd = "\r\n".join([*BODY.split("\n"), *ODD_LINES])
    same_name = BODY.replace(";50.", ";60.").replace("D;24/03/04 10:00:12;3;39.5;0\n", "")
    files = [("a", BODY, 0), ("a", same_name, 0), ("b", odd, 0), ("c", BODY.replace(";7.5;", ";;"), 1), ("d", "", 1), ("e", BODY.split("D;")[0], 1)]
    return files_df(spark, [("s1", f"{name}.txt", RECEIVED + dt.timedelta(hours=later), body) for name, body, later in files])


def _rows(df):
    return sorted(str(r) for r in df.select(*sorted(df.columns)).collect())


def test_readings_follow_the_rules_for_lines(spark):
    files = _files(spark)
    expected = logger.explode_readings(logger.parsed_lines(files).where("reason IS NULL"))
    assert _rows(logger.readings_with_arrival(files)) == _rows(expected)


def test_blocks_hold_the_slots_of_the_readings(spark):
    files = _files(spark).where("file_name != 'a.txt'")
    blocks = series.merge_blocks(logger.slot_blocks(files, SLOT_SECONDS, series.BLOCK_SLOTS))
    slots = series.snap_to_grid(logger.readings_with_arrival(files))
    assert _rows(series.list_slots(blocks)) == _rows(slots)
    dense, listed = series.dense_blocks(blocks), series.densify_grid(slots, with_presence=True)
    assert _rows(rollups.minutes_of_blocks(dense)) == _rows(rollups.minute_rollup(listed.drop("present")))
    for operator in (series.missing_flags, series.missing_profile, series.drop_empty_rows, series.drop_implausible_rows):
        assert _rows(operator(dense)) == _rows(operator(listed))


def test_later_line_counts_in_files_of_one_name_received_together(spark):
    files = _files(spark).where("file_name = 'a.txt'")
    slots = series.list_slots(series.merge_blocks(logger.slot_blocks(files, SLOT_SECONDS, series.BLOCK_SLOTS)))
    # The second file lacks a line, so line 7 of the first one is the last for 10:00:15.
    found = slots.where((F.second("ts_utc") == 15) & (F.col("signal") == "Itron Gas volume 1")).collect()
    assert [r["value"] for r in found] == [50.25]


def test_gaps_are_filled_alike_in_blocks_and_slots(spark, monkeypatch):
    start = dt.datetime(2024, 3, 4, 10, 1)
    values = [None] * 7 + [1.0, 2.5] + [None] * 20 + [4.0] + [None] * 21 + [0.1, None, 0.4] + [None] * 90 + [3.0, 1 / 3, None, 2e9, None]
    rows = [("s1", name, start + dt.timedelta(seconds=15 * i), v) for name, shift in (("a", 0), ("b", 3)) for i, v in enumerate(values[shift:] + values[:shift])]
    slots = spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, value double")
    blocks = series.dense_blocks(slots)
    for seconds, gap, head in ((chunks.CHUNK_SECONDS, 20, 20), (1200, 3, 8)):
        monkeypatch.setattr(chunks, "CHUNK_SECONDS", seconds)
        filled, expected = series.fill_short_gaps(blocks, gap, head), series.fill_short_gaps(slots, gap, head)
        assert _rows(series.list_dense(filled)) == _rows(expected)
        assert _rows(rollups.minutes_of_blocks(filled)) == _rows(rollups.minute_rollup(expected))


def test_snapshot_of_blocks_holds_the_slots(spark, tmp_path):
    blocks = series.merge_blocks(logger.slot_blocks(_files(spark), SLOT_SECONDS, series.BLOCK_SLOTS))
    stored = telemetry.audit_snapshot(series.dense_blocks(blocks), str(tmp_path / "dense"))
    listed = series.densify_grid(series.list_slots(blocks))
    assert sorted(stored.columns) == sorted([*listed.columns, "day"])
    assert _rows(stored.drop("day")) == _rows(listed)
