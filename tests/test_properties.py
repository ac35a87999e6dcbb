"""Properties: results do not depend on partitioning or input order, and fills never alter
observed values."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from calorflow.operators import rollups, series

T0 = dt.datetime(2024, 10, 26, 22, 0, 0)


def _dense(spark, rows):
    return spark.createDataFrame(rows, "site string, signal string, ts_utc timestamp, value double")


def _rows(seed, n=600):
    rnd = random.Random(seed)
    out = []
    for site in ("a", "b"):
        for signal in ("PgasIn", "Itron Gas volume 1"):
            total = 100.0
            for i in range(n):
                total += rnd.random()
                v = None if rnd.random() < 0.2 else (total if signal.startswith("Itron") else rnd.uniform(-5, 5))
                out.append((site, signal, T0 + dt.timedelta(seconds=15 * i), v))
    return out


def test_rollups_do_not_depend_on_partitioning(spark):
    rows = _rows(7)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    a = _dense(spark, rows).coalesce(1)
    b = _dense(spark, shuffled).repartition(7)
    ma, mb = rollups.minute_rollup(a), rollups.minute_rollup(b)
    assert ma.exceptAll(mb).count() == 0 and mb.exceptAll(ma).count() == 0
    ha = rollups.hour_rollup(ma, series.counter_delta(ma.where("signal like 'Itron%'")))
    hb = rollups.hour_rollup(mb, series.counter_delta(mb.where("signal like 'Itron%'")))
    assert ha.exceptAll(hb).count() == 0 and hb.exceptAll(ha).count() == 0


def test_counter_deltas_sum_to_last_minus_first(spark):
    m = rollups.minute_rollup(_dense(spark, _rows(11))).where("signal like 'Itron%'")
    d = series.counter_delta(m)
    for site in ("a", "b"):
        vals = [r["value"] for r in m.where(f"site = '{site}'").orderBy("minute").collect() if r["value"] is not None]
        total = sum(r["delta"] for r in d.where(f"site = '{site}'").collect())
        assert abs(total - (vals[-1] - vals[0])) < 1e-6


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40), st.integers(1, 25))
def test_fills_keep_observed_values(spark, values, limit):
    rows = [("s", "x", T0 + dt.timedelta(seconds=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = _dense(spark, rows)
    for out in (series.interpolate_gaps(df, limit), series.interpolate_time(df, limit), series.backfill_head(df, limit)):
        got = [r["value"] for r in out.orderBy("ts_utc").collect()]
        assert len(got) == len(values)
        for g, v in zip(got, values):
            if v is not None:
                assert g == float(v)
