"""Time-series diagnostics per series key: autocorrelation with Bartlett
bands, partial autocorrelation (Yule-Walker), the augmented Dickey-Fuller
test and residual-style moment and portmanteau statistics.

Sums over lags are one window pass (all lag columns share one sort) and one
grouped aggregation, so they scale with the number of series.  Only the tiny
per-series systems (about 40 numbers) and the ADF regressions go to Python,
through grouped Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.session import ship_package

Z95 = 1.959964  # two-sided 95% normal quantile


def centred_lag_sums(df: DataFrame, keys: Sequence[str], t: str, x: str,
                     max_lag: int) -> DataFrame:
    """Per key: n, mean, sum of squared deviations ``s0`` and, for each lag
    k, ``s{k}`` = sum over t > k of d_t * d_{t-k}, with d = x - mean.
    ``t`` orders the series (gaps are not counted)."""
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(t)
    d = df.select(*keys, t, (F.col(x) - F.avg(x).over(w_all)).alias("_d"),
                  F.avg(x).over(w_all).alias("_m"))
    lagged = d.select(*keys, "_d", "_m",
                      *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_p{k}")
                        for k in range(1, max_lag + 1)])
    return lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("_m").alias("mean"),
        F.sum(F.col("_d") * F.col("_d")).alias("s0"),
        *[F.sum(f"_p{k}").alias(f"s{k}") for k in range(1, max_lag + 1)])


def _long_lags(sums: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("sk"))
                                for k in range(1, max_lag + 1)]))
    return sums.select(*keys, "n", "s0", stack.alias("_l")).select(
        *keys, "n", "s0", F.col("_l.lag").alias("lag"), F.col("_l.sk").alias("sk"))


def acf(df: DataFrame, keys: Sequence[str], t: str, x: str, max_lag: int = 40) -> DataFrame:
    """Autocorrelation about the series mean at lags 1..max_lag (lag < n),
    with the 95% Bartlett band ``Z95 * sqrt((1 + 2 * sum_{j<k} acf_j^2) / n)``."""
    sums = centred_lag_sums(df, keys, t, x, max_lag)
    long = _long_lags(sums, keys, max_lag).where(F.col("lag") < F.col("n"))
    val = F.try_divide(F.col("sk"), F.when(F.col("s0") != 0, F.col("s0")))
    long = long.withColumn("acf", val)
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(w), F.lit(0.0))
    band = F.lit(Z95) * F.sqrt((F.lit(1.0) + F.lit(2.0) * prior) / F.col("n"))
    return long.select(*keys, F.col("lag").cast("int"), "acf", band.alias("band"),
                       F.col("n").cast("long"))


def _levinson_rows(keys: Sequence[str], max_lag: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        n = int(row["n"])
        c = [row["s0"] / n] + [row[f"s{k}"] / (n - k) if n - k > 0 and row[f"s{k}"] is not None
                               and not pd.isna(row[f"s{k}"]) else np.nan
                               for k in range(1, max_lag + 1)]
        out = []
        for k in range(1, max_lag + 1):
            if not k < n - 1:
                break
            mat = np.array([[c[abs(i - j)] for j in range(k)] for i in range(k)], dtype=float)
            rhs = np.array(c[1:k + 1], dtype=float)
            try:
                if not np.all(np.isfinite(mat)) or not np.all(np.isfinite(rhs)):
                    raise np.linalg.LinAlgError
                coef = np.linalg.solve(mat, rhs)
                val = float(coef[-1])
            except np.linalg.LinAlgError:
                val = None
            out.append({**{kk: row[kk] for kk in keys}, "lag": k, "pacf": val,
                        "band": Z95 / math.sqrt(n)})
        cols = [*keys, "lag", "pacf", "band"]
        return pd.DataFrame(out, columns=cols)
    return solve


def pacf(df: DataFrame, keys: Sequence[str], t: str, x: str, max_lag: int = 40) -> DataFrame:
    """Partial autocorrelation by the adjusted Yule-Walker equations (lag-k
    autocovariance divided by n - k), for orders 1..max_lag below n - 1.
    Sums come from :func:`centred_lag_sums`; each key's 41 numbers are solved
    in one grouped Arrow batch."""
    ship_package(df.sparkSession)
    sums = centred_lag_sums(df, keys, t, x, max_lag)
    key_fields = [f for f in sums.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("lag", T.IntegerType()),
                           T.StructField("pacf", T.DoubleType()),
                           T.StructField("band", T.DoubleType())])
    return sums.groupBy(*keys).applyInPandas(_levinson_rows(list(keys), max_lag), schema)


# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller test
# with a constant and one series: the bounds, the switch point and the
# small-p and large-p polynomial coefficients (lowest power first).
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def _norm_cdf(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of the Dickey-Fuller statistic (constant term)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    nobs, k = X.shape
    ssr = float(resid @ resid)
    return beta, ssr, nobs, k


def adf_test_values(x: np.ndarray, max_lag: int | None = None) -> dict:
    """ADF with a constant; lag order by AIC over a common sample, then the
    chosen regression refit on all usable rows."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dx = np.diff(x)

    def design(p: int, start: int):
        rows = range(start, len(dx))
        y = np.array([dx[i] for i in rows])
        cols = [np.ones(len(y)), np.array([x[i] for i in rows])]
        for j in range(1, p + 1):
            cols.append(np.array([dx[i - j] for i in rows]))
        return y, np.column_stack(cols)

    if n < 6 or len(dx) - max_lag < 4:
        return {"n": n, "used_lag": None, "adf_stat": None, "p_value": None, "n_obs": None}
    best = None
    for p in range(max_lag + 1):
        y, X = design(p, max_lag)
        _, ssr, nobs, k = _ols(y, X)
        if ssr <= 0:
            continue
        aic = nobs * math.log(ssr / nobs) + 2 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return {"n": n, "used_lag": None, "adf_stat": None, "p_value": None, "n_obs": None}
    p = best[1]
    y, X = design(p, p)
    beta, ssr, nobs, k = _ols(y, X)
    sigma2 = ssr / (nobs - k) if nobs > k else float("nan")
    try:
        cov = sigma2 * np.linalg.inv(X.T @ X)
        stat = float(beta[1] / math.sqrt(cov[1, 1]))
    except (np.linalg.LinAlgError, ValueError, ZeroDivisionError):
        stat = float("nan")
    if not math.isfinite(stat):
        return {"n": n, "used_lag": p, "adf_stat": None, "p_value": None, "n_obs": nobs}
    return {"n": n, "used_lag": p, "adf_stat": stat, "p_value": adf_pvalue(stat), "n_obs": nobs}


def adf_test(df: DataFrame, keys: Sequence[str], t: str, x: str) -> DataFrame:
    """Augmented Dickey-Fuller test per key (one grouped Arrow batch per
    series; a series is bounded by its calendar length)."""
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("n", T.LongType()),
                           T.StructField("used_lag", T.IntegerType()),
                           T.StructField("n_obs", T.LongType()),
                           T.StructField("adf_stat", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())])
    key_list = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t)
        res = adf_test_values(pdf[x].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in key_list}
        row.update(res)
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return df.select(*keys, t, x).groupBy(*keys).applyInPandas(run, schema)


def change_diagnostics(df: DataFrame, keys: Sequence[str], t: str, x: str,
                       lb_lags: int = 10, min_n: int = 12) -> DataFrame:
    """Moments, Jarque-Bera and Ljung-Box (``lb_lags`` lags) per key, all as
    Spark aggregates.  JB has 2 degrees of freedom (p = exp(-jb/2)); the
    Ljung-Box p-value uses the closed form of the chi-square survival
    function for an even number of degrees of freedom."""
    sums = centred_lag_sums(df, keys, t, x, lb_lags)
    w_all = Window.partitionBy(*keys)
    d = df.select(*keys, (F.col(x) - F.avg(x).over(w_all)).alias("_d"))
    moments = d.groupBy(*keys).agg(
        F.avg(F.pow("_d", 2)).alias("m2"), F.avg(F.pow("_d", 3)).alias("m3"),
        F.avg(F.pow("_d", 4)).alias("m4"))
    out = sums.join(moments, list(keys)).where(F.col("n") >= min_n)
    m2 = F.when(F.col("m2") != 0, F.col("m2"))
    skew = F.col("m3") / F.pow(m2, 1.5)
    kurt = F.col("m4") / F.pow(m2, 2)
    n = F.col("n").cast("double")
    jb = n / 6.0 * (F.pow(skew, 2) + F.pow(kurt - 3.0, 2) / 4.0)
    acf_k = [F.try_divide(F.col(f"s{k}"), F.when(F.col("s0") != 0, F.col("s0")))
             for k in range(1, lb_lags + 1)]
    q = n * (n + 2.0) * sum(F.pow(a, 2) / (n - F.lit(float(k)))
                            for k, a in enumerate(acf_k, start=1))
    half = q / 2.0
    dof_half = lb_lags // 2
    lb_p = F.exp(-half) * sum(F.pow(half, i) / float(math.factorial(i)) for i in range(dof_half))
    return out.select(*keys, F.col("n").cast("long"), F.col("mean"), skew.alias("skew"),
                      kurt.alias("kurtosis"), jb.alias("jb"), F.exp(-jb / 2.0).alias("jb_pvalue"),
                      q.alias("lb_q"), lb_p.alias("lb_pvalue"))
