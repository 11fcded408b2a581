"""Model operators: gradients against finite differences, planted signal
is learned, and the seasonal model recovers known parameters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomkit.operators import deepfm, lstm, sarima, stats


def _check_grads(loss, params, grads, rng, skip_zero_rows=False):
    worst = 0.0
    for name, P in params.items():
        g = grads[name]
        if isinstance(g, tuple):
            full = np.zeros_like(P)
            full[g[0]] = g[1]
            g = full
        for _ in range(4):
            i = tuple(int(rng.integers(0, s)) for s in P.shape)
            e = 1e-6
            P[i] += e
            a = loss()
            P[i] -= 2 * e
            b = loss()
            P[i] += e
            worst = max(worst, abs((a - b) / (2 * e) - g[i]))
    return worst


@pytest.mark.parametrize("training", [False, True])
def test_deepfm_gradients(training):
    rng = np.random.default_rng(0)
    p = deepfm.init_params([20, 5], 3, (4, 3), k=2, seed=1)
    for k in p:
        p[k] = p[k] + (rng.random if k.startswith("var") else rng.normal)(size=p[k].shape) * 0.3
    idx = np.stack([rng.integers(0, 20, 15), rng.integers(0, 5, 15)], 1)
    x = rng.normal(size=(15, 3))
    y = (rng.random(15) < 0.3).astype(float)

    def loss():
        z, _ = deepfm.forward(p, idx, x, training=training)
        return deepfm.weighted_loss(z, y, 9.0).sum()

    z, cache = deepfm.forward(p, idx, x, training=training)
    s = 1 / (1 + np.exp(-z))
    g = deepfm.backward(p, cache, 9.0 * y * (s - 1) + (1 - y) * s)
    learned = {k: v for k, v in p.items() if not k.startswith(("mean", "var"))}
    assert set(g) == set(learned)
    assert _check_grads(loss, learned, g, rng) < 1e-6


def test_lstm_gradients():
    rng = np.random.default_rng(1)
    p = lstm.init_params(4, 5, 2, seed=2)
    X = rng.normal(size=(5, 10, 4))
    y = rng.normal(size=5)

    def loss():
        pred, _ = lstm.forward(p, X)
        return float(((pred - y) ** 2).sum())

    _, g = lstm.loss_and_grads(p, X, y, 0.0, None)
    assert _check_grads(loss, p, g, rng) < 1e-6


def test_lstm_predicts_many_windows_in_little_memory():
    import tracemalloc
    p, X = lstm.init_params(4, 64, 2, seed=2), np.random.default_rng(1).normal(size=(5000, 10, 4))
    want = np.concatenate([lstm.forward(p, X[i:i + 1000])[0] for i in range(0, 5000, 1000)])
    tracemalloc.start()
    found = lstm.predict(p, X)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found, want, rtol=1e-12) and peak < 100e6
    assert len(lstm.predict(p, X[:0])) == 0


def test_reorder_model_learns_planted_signal(spark):
    from loomkit.plans.basket import model as mdl
    rng = np.random.default_rng(5)
    n = 3000
    count = rng.integers(1, 12, n)
    # Made-up candidates: reorders are planted to follow the prior count.
    label = (rng.random(n) < 1 / (1 + np.exp(-(count - 6)))).astype(int)
    pdf = pd.DataFrame({
        "order_id": np.arange(n) // 10, "product_id": np.arange(n) % 97,
        "order_dow": rng.integers(0, 7, n), "day_part": rng.integers(0, 3, n),
        "prior_dow_mode": rng.integers(0, 7, n), "prior_hod_mode": rng.integers(0, 3, n),
        "aisle_id": rng.integers(1, 20, n), "department_id": rng.integers(1, 5, n),
        "days_since_prior_order": rng.random(n) * 30, "prior_order_count": count,
        "prior_dspo_mean": rng.random(n), "prior_dspo_var": rng.random(n),
        "user_dep_ratio": rng.random(n), "user_aisle_ratio": rng.random(n), "label": label})
    rows = spark.createDataFrame(pdf)
    model = mdl.fit(rows, epochs=3, batch_rows=500, lr=0.02)
    assert model.log[-1]["mean_loss"] < model.log[0]["mean_loss"]
    scored = mdl.score(spark, model, rows).join(rows.select("order_id", "product_id", "label"),
                                                ["order_id", "product_id"])
    hi = scored.where(F.col("label") == 1).agg(F.avg("probability")).first()[0]
    lo = scored.where(F.col("label") == 0).agg(F.avg("probability")).first()[0]
    assert hi > lo


def test_sarima_recovers_seasonal_term():
    rng = np.random.default_rng(0)
    order = sarima.Order()
    n = 700
    e = rng.normal(size=n + 50)
    ma = sarima.ma_polynomial(np.array([0.3, 0.1]), np.array([-0.6]), 7)
    w = np.zeros(n + 50)
    for t in range(10, n + 50):
        w[t] = 0.2 * w[t - 1] + e[t] + sum(ma[j] * e[t - 1 - j] for j in range(len(ma)))
    y = list(100 + np.cumsum(rng.normal(size=8)))
    for v in w[50:]:
        m = len(y)
        y.append(v + y[m - 1] + y[m - 7] - y[m - 8])
    res = sarima.fit_css(np.array(y), order)
    assert res["status"] == "ok"
    assert abs(res["params"][-1] + 0.6) < 0.1
    assert abs(res["sigma2"] - 1.0) < 0.15
    fc = sarima.forecast(np.array(y), res["params"], order, 8)
    assert fc.shape == (8,) and np.all(np.isfinite(fc))


def test_adf_separates_noise_from_random_walk():
    rng = np.random.default_rng(2)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert stats.adf_test_values(noise)["p_value"] < 0.01
    assert stats.adf_test_values(walk)["p_value"] > 0.05


def test_pacf_cuts_off_for_ar2(spark):
    rng = np.random.default_rng(4)
    x = np.zeros(3000)
    for t in range(2, 3000):
        x[t] = 0.5 * x[t - 1] - 0.3 * x[t - 2] + rng.normal()
    df = spark.createDataFrame(pd.DataFrame({"k": 1, "t": np.arange(3000), "x": x}))
    got = {r["lag"]: r["pacf"] for r in stats.pacf(df, ["k"], "t", "x", max_lag=6).collect()}
    assert abs(got[2] + 0.3) < 0.06
    assert all(abs(got[k]) < 0.06 for k in range(3, 7))
    # brute force: the last Yule-Walker coefficient at order 2
    d = x - x.mean()
    c = [float(d @ d) / 3000] + [float(d[k:] @ d[:-k]) / (3000 - k) for k in (1, 2)]
    coef = np.linalg.solve(np.array([[c[0], c[1]], [c[1], c[0]]]), np.array(c[1:3]))
    assert abs(coef[-1] - got[2]) < 1e-9


def test_reorder_model_round_trip(spark, sf_tiny):
    import tempfile

    from loomkit.plans.basket import model as mdl
    from loomkit.plans.basket import queries as bq
    train = bq.training_rows(spark, sf_tiny)
    model = mdl.fit(train, epochs=1)
    path = tempfile.mkdtemp(prefix="loomkit-test-weights-") + "/w"
    mdl.weights_frame(spark, model).write.parquet(path)
    back = mdl.load(spark, path)
    a = {(r[0], r[1]): r[3] for r in mdl.score(spark, model, train).collect()}
    b = {(r[0], r[1]): r[3] for r in mdl.score(spark, back, train).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    scored = bq.score_with_stored_model(spark, sf_tiny, path)
    assert scored.count() == bq.scoring_rows(spark, sf_tiny).count()


def test_sequence_params_round_trip(spark):
    from loomkit.plans.trading import model as tm
    params = lstm.init_params(4, 6, 2, seed=3)
    back = tm.params_from_frame(tm.params_frame(spark, params))
    assert set(back) == set(params)
    assert all(np.array_equal(back[k], params[k]) for k in params)


def test_every_known_code_has_its_own_weights():
    products = np.arange(1, 200_001) * 7
    rows = deepfm.table_rows(products[:, None], [products])
    assert len(np.unique(rows)) == len(products) and rows.min() == 1
    assert deepfm.table_rows(np.array([[8], [0], [10**12]]), [products]).tolist() == [[0], [0], [0]]
    assert deepfm.table_rows(np.array([[8]]), [np.array([], np.int64)]).tolist() == [[0]]


def test_running_norms_approach_those_of_the_batch():
    rng = np.random.default_rng(8)
    p = deepfm.init_params([4], 3, seed=1)
    idx, dense = rng.integers(0, 4, (500, 1)), rng.normal(2, 3, (500, 3))
    for _ in range(200):
        batch = deepfm.forward(p, idx, dense, training=True)[0]
    assert np.allclose(batch, deepfm.forward(p, idx, dense)[0], atol=0.02)


def _line(arrays, p, touched):
    """Squared error of ``w * x + t[touched]`` and its gradients."""
    x, y = arrays
    err = p["w"][0] * x + p["t"][touched, 0] - y
    return float(err @ err), {"w": np.array([2 * err @ x]), "t": (np.array([touched]), np.array([[2 * err.sum()]]))}


def test_sequence_model_learns_the_last_open(spark):
    from loomkit.plans.trading import model as tm
    rng = np.random.default_rng(6)
    windows = rng.random((1500, 10, 4))
    samples = spark.createDataFrame(
        [("a", i, w.tolist(), float(w[-1, 0])) for i, w in enumerate(windows)],
        "symbol string, label_seq long, window array<array<double>>, label double")
    _, log = tm.fit(samples, epochs=12, hidden=16)
    assert [e["rows"] for e in log] == [1500] * 12
    assert log[-1]["mean_loss"] < 0.5 * log[0]["mean_loss"]


def test_stored_sarima_recovers_innovations_and_continues_the_series(spark):
    from datetime import date, timedelta

    from loomkit.operators import stored_sarima as ss
    rng = np.random.default_rng(3)
    p = {"ar_1": 0.3, "ar_2": -0.1, "ar_3": 0.05, "ar_4": 0.1, "ma_1": 0.2, "ma_2": 0.1, "seasonal_ma": -0.6}
    n = 60
    e, w, y = np.zeros(n), np.zeros(n), rng.normal(100, 5, n)
    e[8:50] = rng.normal(size=42)  # the last ten days follow the model without innovations
    at = lambda x, t: x[t] if t >= 8 else 0.0
    for t in range(8, n):
        w[t] = sum(p[f"ar_{i}"] * at(w, t - i) for i in range(1, 5)) + e[t] + p["ma_1"] * at(e, t - 1) + \
            p["ma_2"] * at(e, t - 2) + p["seasonal_ma"] * (
                at(e, t - 7) + p["ma_1"] * at(e, t - 8) + p["ma_2"] * at(e, t - 9))
        y[t] = w[t] + y[t - 1] + y[t - 7] - y[t - 8]
    known, further = ss.replay(y[:50], np.array(list(p.values())), 10)
    assert np.allclose(known, e[:50]) and np.allclose(further, y[50:])

    day = lambda t: date(2021, 1, 1) + timedelta(days=t)
    rows = [(1, day(t), float(y[t])) for t in range(50)] + [(2, day(t), 1.0) for t in range(7)] + [(3, day(0), 1.0)]
    filled = spark.createDataFrame(rows, "grid_id long, day date, reserve_mw double")
    stored = spark.createDataFrame([(g, *p.values()) for g in (1, 2)],
                                   "grid_id long, " + ", ".join(f"{c} double" for c in ss.PARAMETERS))
    got = ss.stored_forecast(filled, stored).orderBy("day").collect()
    assert [(r.grid_id, r.day, r.step) for r in got] == [(1, day(48 + k + 1), k) for k in range(2, 9)]
    assert np.allclose([r.forecast_mw for r in got], y[51:58])

    r = -e[10:50]
    (d,) = ss.residual_diagnostics(ss.stored_residuals(filled, stored)).collect()
    assert d.n == 40 and abs(d["mean"] - r.mean()) < 1e-9
    assert abs(d.variance_ratio - (r[-13:] ** 2).sum() / (r[:13] ** 2).sum()) < 1e-9
    assert abs(d.durbin_watson - (np.diff(r) ** 2).sum() / (r ** 2).sum()) < 1e-9
