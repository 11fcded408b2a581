"""Seasonal ARIMA per series, fitted by conditional sum of squares.

The model is ARIMA(p, d, q) x (0, D, Q)_s without trend.  After differencing,
``w_t = sum_i phi_i w_{t-i} + e_t + sum_j m_j e_{t-j}`` where the moving-average
polynomial is the product ``(1 + theta(B)) (1 + Theta(B^s))``.  Parameters
minimise the sum of squared one-step errors (errors before the first usable
step are zero), by Levenberg-Marquardt from an autoregressive start.

Each series is one grouped Arrow batch (``applyInPandas``): the work spreads
over series keys and one series is bounded by its calendar length.  Series
must be on a full daily grid (fill gaps first); a short or failed series
gets a status instead of failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.session import ship_package


@dataclass(frozen=True)
class Order:
    p: int = 4
    d: int = 1
    q: int = 2
    seasonal_q: int = 1
    seasonal_d: int = 1
    s: int = 7

    @property
    def n_params(self) -> int:
        return self.p + self.q + self.seasonal_q

    @property
    def lost(self) -> int:
        return self.d + self.seasonal_d * self.s


def difference(y: np.ndarray, order: Order) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(order.d):
        w = w[1:] - w[:-1]
    for _ in range(order.seasonal_d):
        w = w[order.s:] - w[:-order.s]
    return w


def ma_polynomial(theta: np.ndarray, seasonal: np.ndarray, s: int) -> np.ndarray:
    """Coefficients m_1..m_K of (1 + sum theta_j B^j)(1 + sum Theta_k B^{s k})."""
    a = np.concatenate([[1.0], theta])
    b = np.zeros(s * len(seasonal) + 1)
    b[0] = 1.0
    for k, v in enumerate(seasonal, start=1):
        b[s * k] = v
    return np.convolve(a, b)[1:]


def residuals(w: np.ndarray, params: np.ndarray, order: Order) -> np.ndarray:
    p, q = order.p, order.q
    phi, theta, seas = params[:p], params[p:p + q], params[p + q:]
    ma = ma_polynomial(theta, seas, order.s)
    n = len(w)
    e = np.zeros(n)
    for t in range(p, n):
        ar = 0.0
        for i in range(p):
            ar += phi[i] * w[t - 1 - i]
        mv = 0.0
        for j in range(min(len(ma), t - p)):
            mv += ma[j] * e[t - 1 - j]
        e[t] = w[t] - ar - mv
    return e


def _ar_start(w: np.ndarray, p: int) -> np.ndarray:
    if p == 0 or len(w) <= 2 * p + 2:
        return np.zeros(p)
    X = np.column_stack([w[p - 1 - i:len(w) - 1 - i] for i in range(p)])
    beta, *_ = np.linalg.lstsq(X, w[p:], rcond=None)
    return beta


def fit_css(y: np.ndarray, order: Order = Order(), max_iter: int = 60,
            tol: float = 1e-8) -> dict:
    """Fit one series; returns parameters, innovation variance, AIC and a
    status (``ok``, ``short``, ``not_converged``, ``failed``)."""
    y = np.asarray(y, dtype=float)
    k = order.n_params
    w = difference(y, order)
    if len(w) < order.p + k + 10 or not np.all(np.isfinite(w)):
        return {"status": "short", "params": np.full(k, np.nan), "sigma2": None,
                "aic": None, "n_used": int(max(len(w) - order.p, 0))}
    params = np.concatenate([_ar_start(w, order.p), np.zeros(order.q + order.seasonal_q)])
    lam = 1e-3
    e = residuals(w, params, order)[order.p:]
    sse = float(e @ e)
    converged = False
    for _ in range(max_iter):
        jac = np.empty((len(e), k))
        for i in range(k):
            step = 1e-6 * max(1.0, abs(params[i]))
            shifted = params.copy()
            shifted[i] += step
            jac[:, i] = (residuals(w, shifted, order)[order.p:] - e) / step
        g = jac.T @ e
        h = jac.T @ jac
        improved = False
        while lam < 1e10:
            try:
                delta = np.linalg.solve(h + lam * np.diag(np.diag(h) + 1e-12), -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            trial = params + delta
            e_new = residuals(w, trial, order)[order.p:]
            sse_new = float(e_new @ e_new)
            if np.isfinite(sse_new) and sse_new < sse:
                rel = (sse - sse_new) / max(sse, 1e-300)
                params, e, sse = trial, e_new, sse_new
                lam = max(lam / 10, 1e-12)
                improved = True
                if rel < tol:
                    converged = True
                break
            lam *= 10
        if not improved or converged:
            converged = True
            break
    n_used = len(e)
    sigma2 = sse / n_used
    aic = n_used * (math.log(2 * math.pi * sigma2) + 1) + 2 * (k + 1) if sigma2 > 0 else None
    return {"status": "ok" if converged else "not_converged", "params": params,
            "sigma2": sigma2, "aic": aic, "n_used": n_used}


def forecast(y: np.ndarray, params: np.ndarray, order: Order, steps: int) -> np.ndarray:
    """Multi-step forecast: future errors are zero, then the differencing is
    undone step by step."""
    y = np.asarray(y, dtype=float)
    w = difference(y, order)
    e = residuals(w, params, order)
    p, q = order.p, order.q
    phi = params[:p]
    ma = ma_polynomial(params[p:p + q], params[p + q:], order.s)
    w_ext, e_ext, y_ext = list(w), list(e), list(y)
    out = []
    for _ in range(steps):
        t = len(w_ext)
        ar = sum(phi[i] * w_ext[t - 1 - i] for i in range(p))
        mv = sum(ma[j] * e_ext[t - 1 - j] for j in range(len(ma)) if t - 1 - j >= 0)
        w_next = ar + mv
        w_ext.append(w_next)
        e_ext.append(0.0)
        # undo (1 - B)^d (1 - B^s)^D for d = D = 1 or the general small cases
        y_next = _undifference_next(y_ext, w_next, order)
        y_ext.append(y_next)
        out.append(y_next)
    return np.array(out)


def _undifference_next(y: list, w_next: float, order: Order) -> float:
    # y_t = w_t - sum of the other terms of the expanded difference operator
    a = np.array([1.0])
    for _ in range(order.d):
        a = np.convolve(a, [1.0, -1.0])
    for _ in range(order.seasonal_d):
        seas = np.zeros(order.s + 1)
        seas[0], seas[order.s] = 1.0, -1.0
        a = np.convolve(a, seas)
    n = len(y)
    return w_next - sum(a[j] * y[n - j] for j in range(1, len(a)) if n - j >= 0)


def fitted_values(y: np.ndarray, params: np.ndarray, order: Order) -> np.ndarray:
    """One-step fitted levels ``y_t - e_t``; NaN where no error is defined."""
    y = np.asarray(y, dtype=float)
    w = difference(y, order)
    e = residuals(w, params, order)
    fitted = np.full(len(y), np.nan)
    start = order.lost + order.p
    fitted[start:] = y[start:] - e[order.p:]
    return fitted


PARAM_NAMES = ("ar_1", "ar_2", "ar_3", "ar_4", "ma_1", "ma_2", "sma_1")


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name in keys]


def _series(pdf: pd.DataFrame, day: str, value: str) -> tuple[pd.Series, np.ndarray]:
    pdf = pdf.sort_values(day)
    return pdf[day].reset_index(drop=True), pdf[value].to_numpy(dtype=float)


def fit_by_key(df: DataFrame, keys: Sequence[str], day: str, value: str,
               order: Order = Order()) -> DataFrame:
    """Parameter table: one row per key."""
    ship_package(df.sparkSession)
    names = [f"ar_{i + 1}" for i in range(order.p)] + [f"ma_{i + 1}" for i in range(order.q)] + \
        [f"sma_{i + 1}" for i in range(order.seasonal_q)]
    schema = T.StructType([*_key_fields(df, keys), T.StructField("status", T.StringType()),
                           T.StructField("n_obs", T.LongType()),
                           T.StructField("train_end", T.DateType()),
                           *[T.StructField(n, T.DoubleType()) for n in names],
                           T.StructField("sigma2", T.DoubleType()),
                           T.StructField("aic", T.DoubleType())])
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days, y = _series(pdf, day, value)
        res = fit_css(y, order)
        row = {k: pdf[k].iloc[0] for k in key_list}
        row.update({"status": res["status"], "n_obs": len(y), "train_end": days.iloc[-1],
                    "sigma2": res["sigma2"], "aic": res["aic"]})
        row.update({n: (float(v) if np.isfinite(v) else None) for n, v in zip(names, res["params"])})
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return df.select(*keys, day, value).groupBy(*keys).applyInPandas(run, schema)


def forecast_by_key(df: DataFrame, keys: Sequence[str], day: str, value: str,
                    ends: DataFrame | None = None, steps: int = 8, skip: int = 1,
                    order: Order = Order()) -> DataFrame:
    """Fit each series up to its end (or up to ``ends.train_end`` per key
    when given, with ``ends.steps``) and forecast ``steps`` days, dropping the
    first ``skip``.  Output: keys, ``day``, ``step``, ``forecast``, ``status``."""
    ship_package(df.sparkSession)
    data = df.select(*keys, day, value)
    if ends is not None:
        data = data.join(ends.select(*keys, "train_end", "steps"), list(keys)).where(
            F.col(day) <= F.col("train_end"))
    else:
        data = data.withColumn("train_end", F.lit(None).cast("date")).withColumn(
            "steps", F.lit(steps))
    schema = T.StructType([*_key_fields(df, keys), T.StructField(day, T.DateType()),
                           T.StructField("step", T.IntegerType()),
                           T.StructField("forecast", T.DoubleType()),
                           T.StructField("status", T.StringType())])
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n_steps = int(pdf["steps"].iloc[0])
        days, y = _series(pdf, day, value)
        res = fit_css(y, order)
        base = {k: pdf[k].iloc[0] for k in key_list}
        if res["status"] in ("short", "failed"):
            return pd.DataFrame([{**base, day: None, "step": None, "forecast": None,
                                  "status": res["status"]}], columns=[f.name for f in schema.fields])
        fc = forecast(y, res["params"], order, n_steps)
        last = pd.Timestamp(days.iloc[-1])
        rows = [{**base, day: (last + pd.Timedelta(days=i + 1)).date(), "step": i + 1,
                 "forecast": float(fc[i]), "status": res["status"]}
                for i in range(skip, n_steps)]
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return data.groupBy(*keys).applyInPandas(run, schema)


def fitted_by_key(df: DataFrame, keys: Sequence[str], day: str, value: str,
                  warmup: int = 10, order: Order = Order()) -> DataFrame:
    """One-step fitted values and ``fitted - actual`` after ``warmup`` days."""
    ship_package(df.sparkSession)
    schema = T.StructType([*_key_fields(df, keys), T.StructField(day, T.DateType()),
                           T.StructField("actual", T.DoubleType()),
                           T.StructField("fitted", T.DoubleType()),
                           T.StructField("residual", T.DoubleType())])
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days, y = _series(pdf, day, value)
        res = fit_css(y, order)
        if res["status"] in ("short", "failed"):
            return pd.DataFrame([], columns=[f.name for f in schema.fields])
        fit = fitted_values(y, res["params"], order)
        out = pd.DataFrame({day: days, "actual": y, "fitted": fit})
        out = out.iloc[warmup:]
        out["fitted"] = out["fitted"].where(np.isfinite(out["fitted"]), None)
        out["residual"] = out["fitted"] - out["actual"]
        for k in key_list:
            out[k] = pdf[k].iloc[0]
        return out[[f.name for f in schema.fields]]

    return df.select(*keys, day, value).groupBy(*keys).applyInPandas(run, schema)
