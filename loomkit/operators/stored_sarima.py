"""Use of stored seasonal ARIMA (4,1,2)x(0,1,1,7) parameters without a new fit.

A series is one supply area's daily values, bounded by its calendar length, so
each series is replayed in one grouped task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.stats import change_diagnostics
from loomkit.session import ship_package

PARAMETERS = ["ar_1", "ar_2", "ar_3", "ar_4", "ma_1", "ma_2", "seasonal_ma"]
START = 8    # the first value with both a daily and a weekly difference
WARM_UP = 10  # residuals before this position are left out


def replay(y: np.ndarray, parameters: np.ndarray, steps: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Innovations of the known values ``y``, and ``steps`` further values for
    which innovations are zero.  Both start from zero before ``START``."""
    ar, (ma_1, ma_2, weekly) = parameters[:4], parameters[4:]
    ma = np.zeros(9)
    ma[[0, 1, 6, 7, 8]] = ma_1, ma_2, weekly, weekly * ma_1, weekly * ma_2
    n = len(y)
    values = np.concatenate([y, np.zeros(steps)])
    pad = 9  # zeros in front stand for the terms before the series
    w, e = np.zeros(pad + n + steps), np.zeros(pad + n + steps)
    for t in range(START, n + steps):
        at = t + pad
        expected = ar @ w[at - 4:at][::-1] + ma @ e[at - 9:at][::-1]
        before = values[t - 1] + values[t - 7] - values[t - 8]
        if t < n:
            w[at] = values[t] - before
            e[at] = w[at] - expected
        else:
            w[at] = expected
            values[t] = before + expected
    return e[pad:pad + n], values[n:]


def forecasts_from(y: np.ndarray, parameters: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """For each number of ``known`` leading values of ``y`` (``START`` or more) the next
    ``steps`` values, as :func:`replay` gives them for that series alone.  One pass over
    ``y`` yields the model's state at every point; all forecasts then advance together."""
    ar, (ma_1, ma_2, weekly) = parameters[:4], parameters[4:]
    ma = np.array([ma_1, ma_2, 0, 0, 0, 0, weekly, weekly * ma_1, weekly * ma_2])
    e, _ = replay(y, parameters)
    w = np.zeros(len(y))
    w[START:] = y[START:] - y[START - 1:-1] - y[START - 7:-7] + y[:-START]
    back = np.asarray(known, np.int64)[:, None] - np.arange(1, 10)

    def latest(x: np.ndarray) -> np.ndarray:
        return np.where(back >= 0, x[np.maximum(back, 0)], 0.0)

    values, changes, errors, out = latest(y), latest(w)[:, :4], latest(e), np.empty((len(back), steps))
    for i in range(steps):
        change = changes @ ar + errors @ ma
        out[:, i] = change + values[:, 0] + values[:, 6] - values[:, 7]
        for held, new in ((values, out[:, i]), (changes, change), (errors, 0.0)):
            held[:, 1:] = held[:, :-1].copy()
            held[:, 0] = new
    return out


def stored_forecast(filled: DataFrame, parameters: DataFrame, steps: int = 8) -> DataFrame:
    """``steps`` days after each area's last day, without the first of them."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        ahead = np.arange(2, steps + 1) if len(pdf) >= START else np.arange(0)
        _, found = replay(pdf["reserve_mw"].to_numpy(float), pdf[PARAMETERS].iloc[0].to_numpy(float),
                          steps if len(ahead) else 0)
        last = pd.Timestamp(pdf["day"].iloc[-1])
        return pd.DataFrame({"grid_id": pdf["grid_id"].iloc[0],
                             "day": pd.Series([(last + pd.Timedelta(days=int(k))).date() for k in ahead], dtype=object),
                             "step": ahead, "forecast_mw": found[1:]})

    ship_package(filled.sparkSession)
    return filled.join(parameters, "grid_id").groupBy("grid_id").applyInPandas(
        run, "grid_id long, day date, step int, forecast_mw double")


def stored_residuals(filled: DataFrame, parameters: DataFrame) -> DataFrame:
    """Fitted minus actual at each position ``t`` after the warm-up."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        e, _ = replay(pdf["reserve_mw"].to_numpy(float), pdf[PARAMETERS].iloc[0].to_numpy(float))
        return pd.DataFrame({"grid_id": pdf["grid_id"].iloc[0], "t": np.arange(len(pdf)),
                             "residual": -e}).iloc[WARM_UP:]

    ship_package(filled.sparkSession)
    return filled.join(parameters, "grid_id").groupBy("grid_id").applyInPandas(
        run, "grid_id long, t long, residual double")


def residual_diagnostics(residuals: DataFrame) -> DataFrame:
    """Moments, Jarque-Bera and Ljung-Box per area, the ratio of the last
    third's sum of squares to the first third's, and Durbin-Watson."""
    area = Window.partitionBy("grid_id")
    square = F.col("residual") * F.col("residual")
    step = F.col("residual") - F.lag("residual").over(area.orderBy("t"))
    rows = residuals.select("grid_id", F.row_number().over(area.orderBy("t")).alias("i"),
                            F.count(F.lit(1)).over(area).alias("n"), square.alias("square"),
                            (step * step).alias("step_square")).withColumn("h", F.round(F.col("n") / 3))

    def ratio(top, bottom):
        return F.try_divide(top, F.when(bottom != 0, bottom))

    shape = rows.groupBy("grid_id").agg(
        ratio(F.sum(F.when(F.col("i") > F.col("n") - F.col("h"), F.col("square"))),
              F.sum(F.when(F.col("i") <= F.col("h"), F.col("square")))).alias("variance_ratio"),
        ratio(F.sum("step_square"), F.sum("square")).alias("durbin_watson"))
    return change_diagnostics(residuals, ["grid_id"], "t", "residual").join(shape, "grid_id")
