"""Long series in many tasks.

A window over a whole series is one task, however long its history. Here series are cut into chunks of
time, and each chunk is a window of its own. What a chunk must know of the others reaches it in one of
two ways:

* :func:`overlapping` gives it some rows of its neighbours, enough for rules that look a fixed number of
  rows ahead and behind;
* :func:`neighbours` and :func:`running_maximum` look any distance. They sum up each chunk in one row,
  scan these rows in order, some five hundred for ten years, and join the outcome back to the chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calorflow.functions.timecols import epoch

#: Seconds in a chunk: 40,320 slots of 15 s, or 10,080 minutes.
CHUNK_SECONDS = 7 * 86400


def _chunk_of(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(CHUNK_SECONDS))


def overlapping(series: DataFrame, ts: str, seconds: int) -> DataFrame:
    """The series with the column ``_chunk``. Rows within ``seconds`` of another chunk appear in that one,
    too, with ``_own`` false."""
    t = epoch(F.col(ts))
    chunks = F.sequence(_chunk_of(t - F.lit(seconds)), _chunk_of(t + F.lit(seconds)))
    return series.select("*", F.explode(chunks).alias("_chunk")).withColumn("_own", F.col("_chunk") == _chunk_of(t))


def own_rows(series: DataFrame) -> DataFrame:
    return series.where("_own").drop("_own", "_chunk")


def running(part: Sequence[str], *order: Column, last: int = Window.currentRow):
    return Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)


def nearest_values(df: DataFrame, part: Sequence[str], ts: str, x: Column, strictly: bool = False) -> DataFrame:
    """Attach the position ``_rn`` in the window ``part``, and ``_prev`` and ``_next``: the nearest value up to
    the row and from it on (or after it, if ``strictly``) as a struct of value, position and ``x``.

    Both come from a running ``last(ignorenulls)``, one of them in descending order.
    """
    df = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(ts)).cast("long")).withColumn("_x", x)
    anchor = F.when(F.col("value").isNotNull(), F.struct(F.col("value").alias("v"), F.col("_rn").alias("rn"), F.col("_x").alias("x")))
    ahead = running(part, F.col(ts).desc(), last=-1 if strictly else Window.currentRow)
    return df.withColumn("_prev", F.last(anchor, ignorenulls=True).over(running(part, F.col(ts)))).withColumn("_next", F.last(anchor, ignorenulls=True).over(ahead))


def neighbours(series: DataFrame, keys: Sequence[str], ts: str, x: Column, strictly: bool = False) -> DataFrame:
    """:func:`nearest_values` of whole series, however far away the values are."""
    part = [*keys, "_chunk"]
    df = nearest_values(series.withColumn("_chunk", _chunk_of(epoch(F.col(ts)))), part, ts, x, strictly)
    value = F.when(F.col("value").isNotNull(), F.struct(F.col("value").alias("v"), F.col("_rn").alias("rn"), F.col("_x").alias("x")))
    at = F.when(F.col("value").isNotNull(), F.col("_rn"))
    edges = df.groupBy(*part).agg(F.max("_rn").alias("_rows"), F.min_by(value, at).alias("_first"), F.max_by(value, at).alias("_last"))

    def moved(point: str) -> Column:
        p = F.col(point)
        return F.when(p.isNotNull(), F.struct(p["v"].alias("v"), (p["rn"] + F.col("_before")).alias("rn"), p["x"].alias("x")))

    edges = edges.withColumn("_before", F.coalesce(F.sum("_rows").over(running(keys, F.col("_chunk"), last=-1)), F.lit(0)))
    edges = edges.select(
        *part,
        "_before",
        F.last(moved("_last"), ignorenulls=True).over(running(keys, F.col("_chunk"), last=-1)).alias("_earlier"),
        F.last(moved("_first"), ignorenulls=True).over(running(keys, F.col("_chunk").desc(), last=-1)).alias("_later"),
    )
    joined = df.join(edges, part, "left").withColumn("_before", F.coalesce("_before", F.lit(0)))
    joined = joined.withColumns({"_prev": F.coalesce(moved("_prev"), "_earlier"), "_next": F.coalesce(moved("_next"), "_later"), "_rn": F.col("_rn") + F.col("_before")})
    return joined.select(*series.columns, "_rn", "_x", "_prev", "_next")


def running_maximum(series: DataFrame, keys: Sequence[str], ts: str, reset_on_null: bool = True) -> DataFrame:
    """Attach ``_max``, the largest earlier value of the series, or since its last NULL."""
    part = [*keys, "_chunk"]
    df = series.withColumn("_chunk", _chunk_of(epoch(F.col(ts))))
    df = df.withColumn("_seg", F.count_if(F.col("value").isNull()).over(running(part, F.col(ts))) if reset_on_null else F.lit(0).cast("long"))
    df = df.withColumn("_max", F.max("value").over(running([*part, "_seg"], F.col(ts), last=-1)))
    # The maximum after a chunk's last NULL goes on to the next chunks, until one has a NULL.
    edges = df.groupBy(*part).agg(F.max(F.struct("_seg", "value")).alias("_tail"))
    edges = edges.withColumn("_since", F.count_if(F.col("_tail._seg") > 0).over(running(keys, F.col("_chunk"))))
    edges = edges.withColumn("_out", F.max("_tail.value").over(running([*keys, "_since"], F.col("_chunk"))))
    edges = edges.select(*part, F.lag("_out").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_in"))
    joined = df.join(edges, part, "left")
    return joined.select(*series.columns, F.when(F.col("_seg") == 0, F.greatest("_max", "_in")).otherwise(F.col("_max")).alias("_max"))
