"""Dated-series operators on long tables ``(keys..., day, value)``: calendar
grids, as-of filling, differences, extents and calendar profiles.

Every window is partitioned by the series keys, so the work spreads over
series; one series is bounded by its calendar length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_grid(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """One row per key and calendar day from the key's first to last day
    having a value; ``value`` is null on days without one."""
    have = df.where(F.col(value).isNotNull())
    bounds = have.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
                         .alias(day))
    return grid.join(have.select(*keys, day, value), [*keys, day], "left")


def forward_fill(df: DataFrame, keys: Sequence[str], day: str, value: str,
                 source: str = "source_day", filled: str = "filled") -> DataFrame:
    """As-of value: each row takes the latest non-null value at or before it;
    ``source`` is the day it came from."""
    w = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(day).alias("d"), F.col(value).alias("v")))
    last = F.last(known, ignorenulls=True).over(w)
    out = df.withColumn("_last", last)
    return out.select(*keys, day, F.col("_last.v").alias(value), F.col("_last.d").alias(source),
                      (F.col("_last.d") != F.col(day)).alias(filled))


def differences(df: DataFrame, keys: Sequence[str], day: str, value: str,
                periods: Sequence[int] = (1, 7), prefix: str = "diff_") -> DataFrame:
    """``value - lag(value, k)`` for each period (one sort for all lags); the
    first row of each key is dropped.  On a calendar grid, lag k is k days."""
    w = Window.partitionBy(*keys).orderBy(day)
    cols = [(F.col(value) - F.lag(value, k).over(w)).alias(f"{prefix}{k}") for k in periods]
    numbered = df.select(*keys, day, *cols, F.row_number().over(w).alias("_rn"))
    return numbered.where(F.col("_rn") > 1).drop("_rn")


def series_extent(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Days with a value, first and last day and the calendar days missing."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"),
                                F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    span = F.datediff("last_day", "first_day") + 1
    return agg.withColumn("missing_days", (span - F.col("days")).cast("long"))


def minmax_bounds(df: DataFrame, keys: Sequence[str], value: str,
                  lo: str = "lo", hi: str = "hi") -> DataFrame:
    return df.groupBy(*keys).agg(F.min(value).alias(lo), F.max(value).alias(hi))


def monthly_mean(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Calendar-month mean labelled by the month's last day."""
    return df.groupBy(*keys, F.last_day(day).alias("month_end")).agg(
        F.avg(value).alias("mean_mw"), F.count(value).alias("days"))


def weekday_profile(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Mean per day of the week, Monday 0."""
    return df.groupBy(*keys, F.weekday(day).cast("int").alias("weekday")).agg(
        F.avg(value).alias("mean_mw"), F.count(value).alias("days"))


def positions(df: DataFrame, keys: Sequence[str], order: str, out: str = "t") -> DataFrame:
    """1-based position of each row within its key."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
