"""Time-series operators over per-minute series: ranges, latest values, gaps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import time as TM

TimeLike = _dt.datetime | str | None


def _lit_ts(value: TimeLike) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def in_range(df: DataFrame, lo: TimeLike, hi: TimeLike, col: str = "dt") -> DataFrame:
    """Rows with lo <= col <= hi, both ends inclusive; a missing end is open.

    Applied before any aggregation so it reaches the Parquet scan as a pushed
    filter (and prunes date partitions of partitioned tables).
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= _lit_ts(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= _lit_ts(hi))
    return df.where(cond)


def latest_and_first(series: DataFrame, time_col: str, values: list[str]) -> DataFrame:
    """One row: the greatest time with its values and the values at the smallest time.

    A global aggregate with map-side partials, so every task sends one row.
    Empty input gives no row.
    """
    vals = F.struct(*[F.col(v) for v in values])
    agg = series.agg(
        F.max(time_col).alias("time"),
        F.max_by(vals, F.col(time_col)).alias("_last"),
        F.min_by(vals, F.col(time_col)).alias("_first"),
    )
    return agg.where(F.col("time").isNotNull())


def with_next_present(series: DataFrame, time_col: str, values: list[str]) -> DataFrame:
    """Add the next present time and its values to each row of a time series.

    Neighbours are found within each UTC day by a window partitioned on the
    day; the last row of a day takes the first row of the next present day
    from a table of one row per day (small, so the planner broadcasts it).
    No task ever holds more than a day of the series.
    """
    s = series.withColumn("_day", TM.ts_day(F.col(time_col)))
    w = Window.partitionBy("_day").orderBy(time_col)
    nxt = F.struct(F.col(time_col).alias("t"), *[F.col(v) for v in values])
    s = s.withColumn("_next", F.lead(nxt).over(w))
    days = s.groupBy("_day").agg(F.min_by(nxt, F.col(time_col)).alias("_first"))
    days = days.withColumn("_next_day_first", F.lead("_first").over(Window.orderBy("_day")))
    s = s.join(days.select("_day", "_next_day_first"), "_day")
    return s.withColumn("_next", F.coalesce(F.col("_next"), F.col("_next_day_first"))).drop(
        "_next_day_first", "_day"
    )


def interpolate(series: DataFrame, time_col: str, values: list[str]) -> DataFrame:
    """Bridge missing minutes with straight lines between present neighbours.

    Present minutes keep their values (filled false); each missing minute m
    between present minutes a and b gets value(a) + (value(b) - value(a)) *
    (m - a) / (b - a) (filled true).  Nothing is added before the first or
    after the last present minute.
    """
    s = with_next_present(series, time_col, values)
    a = TM.epoch_seconds(F.col(time_col))
    b = TM.epoch_seconds(F.col("_next.t"))
    present = s.select(
        F.col(time_col).alias("time"), *[F.col(v).cast("double").alias(v) for v in values], F.lit(False).alias("filled")
    )
    gaps = s.where(F.col("_next").isNotNull() & (b - a > 60)).select(
        time_col, "_next", *values,
        F.explode(F.sequence(a + F.lit(60), b - F.lit(60), F.lit(60).cast("long"))).alias("_m"),
    )
    frac = (F.col("_m") - TM.epoch_seconds(F.col(time_col))) / (
        TM.epoch_seconds(F.col("_next.t")) - TM.epoch_seconds(F.col(time_col))
    ).cast("double")
    filled = gaps.select(
        F.timestamp_seconds(F.col("_m")).alias("time"),
        *[
            (F.col(v).cast("double") + (F.col(f"_next.{v}").cast("double") - F.col(v).cast("double")) * frac).alias(v)
            for v in values
        ],
        F.lit(True).alias("filled"),
    )
    return present.unionByName(filled)
