"""Order-dependent operators on positional series ``(keys..., order, ...)``:
sliding samples, relative change, long-only position actions and the
technical indicators.

Framed windows stay in the JVM; the recursive averages behind RSI and MACD
are one scan per indicator over chunks of the series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.chunked import (CHUNK_ROWS, Phase, chunk_window, drop_halo,
                                      latest_non_null, linear_scan, with_halo)


def _w(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def sliding_samples(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                    label: str, length: int = 10) -> DataFrame:
    """Samples of ``length`` consecutive rows (oldest first, each row as an
    array of ``cols``) labelled with the next row's ``label``; only full
    windows.  Adds ``window``, ``label`` and ``label_<order>``.  ``order`` is
    a dense 0-based position; long series are split into chunks with a halo
    of ``length`` rows."""
    h = with_halo(df, order, length)
    frame = chunk_window(keys, order).rowsBetween(-length, -1)
    out = h.select(
        *keys, F.col(order).alias(f"label_{order}"),
        F.collect_list(F.array(*[F.col(c) for c in cols])).over(frame).alias("window"),
        F.col(label).alias("label"), "_halo", "_chunk")
    return drop_halo(out.where(F.size("window") == length))


def transform_samples(samples: DataFrame, bar_fn: Callable[[Column], Column] | None = None,
                      label_fn: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Apply caller functions to every window bar (``bar_fn(bar) -> bar``) and
    to the label (``label_fn(label, window) -> label``), as Spark higher-order
    expressions so they run without Python per row."""
    out = samples
    if bar_fn is not None:
        out = out.withColumn("window", F.transform("window", bar_fn))
    if label_fn is not None:
        out = out.withColumn("label", label_fn(F.col("label"), F.col("window")))
    return out


def relative_change(df: DataFrame, keys: Sequence[str], order: str, pred: str, base: str,
                    back: int = 4, out: str = "change") -> DataFrame:
    """``(pred_t - base_{t-back}) / base_{t-back}``; null for the first rows or
    a zero base.  ``order`` is a dense position (chunked with a halo)."""
    h = with_halo(df, order, back)
    prev = F.lag(base, back).over(chunk_window(keys, order))
    return drop_halo(h.withColumn(out, F.try_divide(F.col(pred) - prev, F.when(prev != 0, prev))))


def position_actions(df: DataFrame, keys: Sequence[str], order: str, signal: str,
                     action: str = "action", position: str = "position") -> DataFrame:
    """Long-only position from a signal (1 buy, 0 sell, null none), starting
    flat: the position is the latest signal, the action its change
    (1 buy, -1 sell, 0 otherwise).  A segmented scan, so a long series is
    never one task."""
    pos = latest_non_null(df, keys, order, signal, "_pos")
    pos = pos.withColumn(position, F.coalesce(F.col("_pos"), F.lit(0)).cast("int")).drop("_pos")
    h = with_halo(pos, order, 1)
    prev = F.lag(position, 1).over(chunk_window(keys, order))
    first = F.row_number().over(chunk_window(keys, order)) == 1
    # the very first row of a series has no predecessor: the position starts flat
    change = F.col(position) - F.when(first & (F.col("_chunk") == 0), F.lit(0)).otherwise(
        F.coalesce(prev, F.lit(0)))
    return drop_halo(h.withColumn(action, change.cast("int")))


def moving_average(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 10,
                   out: str | None = None) -> DataFrame:
    """Mean of the row and the ``n - 1`` before it; null until ``n`` rows."""
    h = with_halo(df, order, n - 1)
    frame = chunk_window(keys, order).rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(frame) == n
    return drop_halo(h.withColumn(out or f"sma_{n}", F.when(full, F.avg(value).over(frame))))


def stochastic(df: DataFrame, keys: Sequence[str], order: str, k: int = 9, smooth: int = 3
               ) -> DataFrame:
    """Slow stochastic: raw %K over ``k`` bars, slow %K and %D as ``smooth``-bar
    means; null where any input in a frame is missing.  Chunked with a halo
    covering all three frames."""
    h = with_halo(df, order, (k - 1) + 2 * (smooth - 1))
    w = chunk_window(keys, order)
    fk = w.rowsBetween(-(k - 1), 0)
    full = ((F.count(F.lit(1)).over(fk) == k) & (F.count("high").over(fk) == k)
            & (F.count("low").over(fk) == k))
    lo, hi = F.min("low").over(fk), F.max("high").over(fk)
    raw = F.when(full, F.when(hi == lo, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("close") - lo) / (hi - lo)))
    fs = w.rowsBetween(-(smooth - 1), 0)
    out = h.withColumn("raw_k", raw)
    out = out.withColumn("slow_k", F.when(F.count("raw_k").over(fs) == smooth,
                                          F.avg("raw_k").over(fs)))
    out = out.withColumn("slow_d", F.when(F.count("slow_k").over(fs) == smooth,
                                          F.avg("slow_k").over(fs))).drop("raw_k")
    return drop_halo(out)


def rsi(df: DataFrame, keys: Sequence[str], order: str, value: str = "close", n: int = 14,
        chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Wilder RSI: average gain and loss start as the means of the first
    ``n`` changes, then ``avg = ((n - 1) * avg + change) / n``; 0 when both
    averages are 0, null before position ``n``."""
    h = with_halo(df.select(*keys, order, value), order, 1, chunk_rows)
    d = F.col(value) - F.lag(value, 1).over(chunk_window(keys, order))
    moves = h.select(*keys, order, "_chunk", "_halo", F.greatest(d, F.lit(0.0)).alias("_gain"),
                     F.greatest(-d, F.lit(0.0)).alias("_loss")).where(~F.col("_halo"))
    both = np.eye(2)
    phases = [Phase(0, both, both / n), Phase(n + 1, both * (n - 1) / n, both / n)]
    averages = linear_scan(moves, keys, order, ["_gain", "_loss"], phases, ["_up", "_down"])
    total = F.col("_up") + F.col("_down")
    index = F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_up") / total)
    return averages.select(*keys, order, F.when(F.col(order) >= n, index).alias(f"rsi_{n}"))


def _macd_phases(fast: int, slow: int, signal: int) -> list[Phase]:
    """Recurrence of the fast average, the slow one and the signal.  Each starts as a
    plain mean, summed up row by row, and then decays exponentially."""
    first_signal = slow + signal - 2

    def phase(t: int) -> Phase:
        def average(n: int) -> tuple[float, float]:
            if t < slow:
                return 1.0, 1.0 / n if t >= slow - n else 0.0
            return 1.0 - 2.0 / (n + 1), 2.0 / (n + 1)

        (keep_fast, add_fast), (keep_slow, add_slow) = average(fast), average(slow)
        keep, add = (1.0, 1.0 / signal) if t <= first_signal else (1.0 - 2.0 / (signal + 1), 2.0 / (signal + 1))
        if t < slow - 1:
            add = 0.0
        step = [[keep_fast, 0.0, 0.0], [0.0, keep_slow, 0.0], [add * keep_fast, -add * keep_slow, keep]]
        return Phase(t, np.array(step), np.array([[add_fast], [add_slow], [add * (add_fast - add_slow)]]))

    return [phase(t) for t in sorted({0, slow - fast, slow - 1, slow, first_signal + 1})]


def macd(df: DataFrame, keys: Sequence[str], order: str, value: str = "close",
         fast: int = 12, slow: int = 26, signal: int = 9, chunk_rows: int = CHUNK_ROWS
         ) -> DataFrame:
    """MACD line (fast minus slow average, from position ``slow - 1``), its
    signal (from ``slow + signal - 2``, starting as the mean MACD so far) and the
    histogram.  ``fast`` may not exceed ``slow``."""
    chunked = df.select(*keys, order, value, F.floor(F.col(order) / chunk_rows).cast("long").alias("_chunk"))
    averages = linear_scan(chunked, keys, order, [value], _macd_phases(fast, slow, signal),
                           ["_fast", "_slow", "_signal"])
    line = F.when(F.col(order) >= slow - 1, F.col("_fast") - F.col("_slow"))
    smooth = F.when(F.col(order) >= slow + signal - 2, F.col("_signal"))
    return averages.select(*keys, order, line.alias("macd"), smooth.alias("signal"),
                           (line - smooth).alias("hist"))
