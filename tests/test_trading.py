"""Trading jobs against reference SQL, and the recursive indicators against
independent formulations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomkit.operators import windows
from loomkit.plans.trading import queries as q
from loomkit.plans.trading import sql
from tests.conftest import assert_same, duck

CASES = [
    ("ingest_price_bars", sql.INGEST_PRICE_BARS_SQL),
    ("scaled_price_bars", sql.SCALED_PRICE_BARS_SQL),
    ("window_samples", sql.WINDOW_SAMPLES_SQL),
    ("momentum_trade_actions", sql.MOMENTUM_TRADE_ACTIONS_SQL),
    ("return_thresholds", sql.RETURN_THRESHOLDS_SQL),
    ("sma_close", sql.SMA_CLOSE_SQL),
    ("rsi_close", sql.RSI_CLOSE_SQL),
    ("macd_histogram", sql.MACD_HISTOGRAM_SQL),
    ("indicator_training_table", sql.INDICATOR_TRAINING_TABLE_SQL),
    ("stochastic_oscillator", sql.STOCHASTIC_OSCILLATOR_SQL),
    ("bars_with_index_closes", sql.BARS_WITH_INDEX_CLOSES_SQL),
    ("last_window_bars", sql.LAST_WINDOW_BARS_SQL),
    ("momentum_backtest", sql.MOMENTUM_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, query):
    assert_same(getattr(q, name)(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, query):
    assert_same(getattr(q, name)(spark, odd_dir), odd_dir, query)


def test_position_stays_long_only(spark, sf_small):
    acts = q.momentum_trade_actions(spark, sf_small)
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("symbol").orderBy("seq")
    run = acts.withColumn("run", F.sum("action").over(w))
    assert run.where(~F.col("run").isin(0, 1) | (F.col("run") != F.col("position"))).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf_small):
    approx = {r["symbol"]: r for r in q.return_thresholds_approx(spark, sf_small).collect()}
    con = duck(sf_small)
    rets = con.execute("""
      WITH b AS (SELECT DISTINCT symbol, seq, open, dataset FROM price_bars)
      SELECT symbol, open / lag(open) OVER (PARTITION BY symbol ORDER BY seq) - 1 AS r
      FROM b WHERE dataset = 'training'""").df().dropna()
    for sym, grp in rets.groupby("symbol"):
        vals = np.sort(grp["r"].to_numpy())
        n = len(vals)
        if n < 2:
            continue
        row = approx[sym]
        assert row["n_returns"] == n
        for p, got in ((0.3, row["q30"]), (0.7, row["q70"])):
            ranks = np.nonzero(np.isclose(vals, got, rtol=0, atol=1e-15))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def _wilder(close, n=14):
    d = np.diff(close)
    gain, loss = np.clip(d, 0, None), np.clip(-d, 0, None)
    out = [np.nan] * len(close)
    ag, al = gain[:n].mean(), loss[:n].mean()
    out[n] = 100 * ag / (ag + al)
    for t in range(n + 1, len(close)):
        ag = (13 * ag + gain[t - 1]) / 14
        al = (13 * al + loss[t - 1]) / 14
        out[t] = 100 * ag / (ag + al)
    return np.array(out)


def test_rsi_and_macd_match_pandas(spark):
    # Made-up close series for two symbols.
    rng = np.random.default_rng(3)
    rows = []
    for sym in ("A", "B"):
        close = 100 + np.cumsum(rng.normal(size=80))
        rows += [(sym, i, float(c)) for i, c in enumerate(close)]
    df = spark.createDataFrame(rows, "symbol string, seq long, close double")
    got = windows.rsi(df, ["symbol"], "seq").toPandas().sort_values(["symbol", "seq"])
    mac = windows.macd(df, ["symbol"], "seq").toPandas().sort_values(["symbol", "seq"])
    for sym in ("A", "B"):
        close = np.array([r[2] for r in rows if r[0] == sym])
        want = _wilder(close)
        have = got[got.symbol == sym]["rsi_14"].to_numpy(dtype=float)
        assert np.allclose(have, want, equal_nan=True)
        s = pd.Series(close)
        seed_slow = s[:26].mean()
        seed_fast = s[14:26].mean()
        slow = pd.concat([pd.Series([seed_slow]), s[26:]]).ewm(alpha=2 / 27, adjust=False).mean()
        fast = pd.concat([pd.Series([seed_fast]), s[26:]]).ewm(alpha=2 / 13, adjust=False).mean()
        line = (fast.to_numpy() - slow.to_numpy())
        m = mac[mac.symbol == sym]
        assert np.allclose(m["macd"].to_numpy(dtype=float)[25:], line)
        sig = pd.concat([pd.Series([line[:9].mean()]), pd.Series(line[9:])]).ewm(
            alpha=0.2, adjust=False).mean().to_numpy()
        assert np.allclose(m["signal"].to_numpy(dtype=float)[33:], sig)
        assert np.all(np.isnan(m["signal"].to_numpy(dtype=float)[:33]))


def test_chunked_helpers_are_exact(spark):
    from pyspark.sql import Window

    from loomkit.operators import chunked
    rng = np.random.default_rng(8)
    rows = []
    for sym, n in (("A", 53), ("B", 7), ("C", 120)):
        for i in range(n):
            sig = None if rng.random() < 0.7 else int(rng.integers(0, 2))
            rows.append((sym, i, float(rng.normal()), sig))
    df = spark.createDataFrame(rows, "symbol string, seq long, x double, s int")
    w = Window.partitionBy("symbol").orderBy("seq")
    want_avg = df.withColumn("m", F.avg("x").over(w.rowsBetween(-4, 0))).select("symbol", "seq", "m")
    h = chunked.with_halo(df, "seq", 4, chunk_rows=6)
    got_avg = chunked.drop_halo(h.withColumn(
        "m", F.avg("x").over(chunked.chunk_window(["symbol"], "seq").rowsBetween(-4, 0)))).select(
        "symbol", "seq", "m")
    assert sorted(map(tuple, got_avg.collect())) == sorted(map(tuple, want_avg.collect()))
    want_last = df.withColumn("l", F.last("s", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).select("symbol", "seq", "l")
    got_last = chunked.latest_non_null(df, ["symbol"], "seq", "s", "l", chunk_rows=5).select(
        "symbol", "seq", "l")
    assert sorted(map(tuple, got_last.collect())) == sorted(map(tuple, want_last.collect()))


def rsi_values(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder RSI: seeded by the mean gain and loss of the first ``n``
    changes, then ``avg = ((n - 1) * avg + value) / n``."""
    out = np.full(len(close), np.nan)
    if len(close) <= n:
        return out
    d = np.diff(close)
    gain, loss = np.maximum(d, 0.0), np.maximum(-d, 0.0)
    ag, al = gain[:n].mean(), loss[:n].mean()
    for t in range(n, len(close)):
        if t > n:
            ag = ((n - 1) * ag + gain[t - 1]) / n
            al = ((n - 1) * al + loss[t - 1]) / n
        out[t] = 0.0 if ag + al == 0 else 100.0 * ag / (ag + al)
    return out


def macd_values(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal and histogram.  The slow average starts at
    ``t = slow - 1`` from the mean of the first ``slow`` closes, the fast one
    at the same bar from the mean of the ``fast`` closes ending there; the
    signal starts ``signal - 1`` bars later from the mean MACD."""
    m = len(close)
    macd = np.full(m, np.nan)
    sig = np.full(m, np.nan)
    start = slow - 1
    if m > start:
        es = close[:slow].mean()
        ef = close[start - fast + 1:start + 1].mean()
        af, as_ = 2.0 / (fast + 1), 2.0 / (slow + 1)
        macd[start] = ef - es
        for t in range(start + 1, m):
            ef += af * (close[t] - ef)
            es += as_ * (close[t] - es)
            macd[t] = ef - es
        s0 = start + signal - 1
        if m > s0:
            e = macd[start:s0 + 1].mean()
            sig[s0] = e
            a = 2.0 / (signal + 1)
            for t in range(s0 + 1, m):
                e += a * (macd[t] - e)
                sig[t] = e
    return macd, sig, macd - sig


def test_chunked_rsi_and_macd_equal_sequential(spark):
    rng = np.random.default_rng(11)
    rows = []
    for sym, n in (("A", 130), ("B", 20), ("C", 61)):
        close = 50 + np.cumsum(rng.normal(size=n))
        rows += [(sym, i, float(c)) for i, c in enumerate(close)]
    df = spark.createDataFrame(rows + [("gap", i, None if i == 40 else 1.0 + i) for i in range(45)],
                               "symbol string, seq long, close double")
    r = windows.rsi(df, ["symbol"], "seq", chunk_rows=7).toPandas()
    m = windows.macd(df, ["symbol"], "seq", chunk_rows=5).toPandas()
    for sym in ("A", "B", "C"):
        close = np.array([x[2] for x in rows if x[0] == sym])
        got_r = r[r.symbol == sym].sort_values("seq")["rsi_14"].to_numpy(dtype=float)
        assert np.allclose(got_r, rsi_values(close), equal_nan=True)
        want_m = macd_values(close)
        got = m[m.symbol == sym].sort_values("seq")
        for col, want in zip(("macd", "signal", "hist"), want_m):
            assert np.allclose(got[col].to_numpy(dtype=float), want, equal_nan=True)
    gap = m[m.symbol == "gap"].sort_values("seq")["macd"].notna()  # unknown from the missing close on
    assert gap.tolist() == [25 <= i < 40 for i in range(45)]


@pytest.mark.parametrize("values", [[1.0], [2.0, 1.0], [5.0] * 40 + [1.0, 9.0], np.random.default_rng(1).normal(size=3000).tolist(),
                                    [float(v % 7) for v in range(500)]])
def test_exact_quantiles_equal_a_full_sort(spark, values):
    from loomkit.operators.aggregates import exact_quantiles
    rows = [("a", v) for v in values] + [("a", None), ("empty", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    want = {"q0": 0.0, "q3": 0.3, "q7": 0.7, "q10": 1.0}
    (got,) = exact_quantiles(df, ["k"], "v", want, buckets=20).collect()
    assert got["n"] == len(values)
    assert np.allclose([got[c] for c in want], np.quantile(values, list(want.values())), rtol=0, atol=1e-12)


def test_next_open_errors_against_a_loop(spark):
    from loomkit.operators import lstm
    from loomkit.plans.trading import bars as bx
    from loomkit.plans.trading import model as tm
    rng = np.random.default_rng(4)
    params = lstm.init_params(4, 6, 2, seed=4)
    rows = []
    for symbol, n in (("a", 40), ("short", 9), ("flat", 30)):
        for seq in range(n):
            p = [50.0] * 4 if symbol == "flat" else [float(x) for x in rng.normal(50, 5, 4)]
            if symbol == "a" and seq == 25:
                p[1] = None  # no forecast may see this bar
            rows.append((symbol, seq, *p, "training" if seq < 20 and symbol != "short" else "testing"))
    bars = spark.createDataFrame(rows, "symbol string, seq long, open double, high double, low double, "
                                       "close double, dataset string")
    (got,) = tm.next_open_errors(bx.scale_by_open_bounds(bars), params).collect()
    own = [r for r in rows if r[0] == "a"]
    low, high = min(r[2] for r in own[:20]), max(r[2] for r in own[:20])
    errors, naive, hits = [], [], 0
    for t in range(20, 40):
        window = [r[2:6] for r in own[t - 10:t]]
        if all(x is not None for bar in window for x in bar):
            scaled = (np.array([window]) - low) / (high - low)
            forecast = lstm.forward(params, scaled)[0][0] * (high - low) + low
            last, actual = window[-1][0], own[t][2]
            errors.append(forecast - actual)
            naive.append(last - actual)
            hits += (forecast - last) * (actual - last) > 0
    assert got["symbol"] == "a" and got["forecasts"] == len(errors) == 10
    assert np.isclose(got["model_rmse"], np.sqrt(np.mean(np.square(errors))))
    assert np.isclose(got["naive_rmse"], np.sqrt(np.mean(np.square(naive))))
    assert got["direction_hits"] == hits
