"""Files are read as delivered. Their contents are made up."""

import os
import zipfile

from helpers import T0, files_df

from calorflow.plans import jobs
from calorflow.sources import weather

BODY = "T;1\nTimestamp;PgasIn\nunit;bar\ntag;x\nD;24/03/04 10:00:00;1;{};0\nD;24/03/04 10:00:15;1;oops;0\n"


def put(root, site, name, value):
    os.makedirs(root / f"site={site}", exist_ok=True)
    (root / f"site={site}" / name).write_bytes(BODY.format(value).encode())


def test_order_is_audited_file_by_file(spark, tmp_path):
    """Two deliveries under one name: only the second has a step back."""
    line = "D;24/03/04 10:0{}:00;1;1;0"
    bodies = ["\n".join([*BODY.split("\n")[:4], *map(line.format, minutes)]) for minutes in ([5, 6, 7], [1, 3, 2])]
    files_df(spark, [("a", "x.txt", T0, body) for body in bodies]).write.parquet(str(tmp_path / "logger_files.parquet"))
    got = jobs.order_audit(spark, str(tmp_path)).collect()
    assert [(r.site, r.line_no, r.ts_utc.minute, r.prev_ts_utc.minute) for r in got] == [("a", 7, 2, 3)]
