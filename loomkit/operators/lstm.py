"""Two-layer LSTM next-value regressor in NumPy, used inside Spark tasks.

Input windows are ``(rows, steps, features)``; the head is linear on the last
step's output of the top layer; dropout is applied between layers during
training.  :func:`loss_and_grads` returns gradient sums for the squared
error, for data-parallel training.  Work is done in the precision of the
windows and parameters."""

from __future__ import annotations

import numpy as np

PREDICT_ROWS = 256  # windows predicted at once; each takes some 80 KB on the way


def init_params(n_in: int = 4, hidden: int = 64, layers: int = 2, seed: int = 42) -> dict:
    rng = np.random.default_rng(seed)
    p = {}
    d = n_in
    lim = 1.0 / np.sqrt(hidden)
    for layer in range(layers):
        p[f"Wx{layer}"] = rng.uniform(-lim, lim, size=(d, 4 * hidden))
        p[f"Wh{layer}"] = rng.uniform(-lim, lim, size=(hidden, 4 * hidden))
        b = np.zeros(4 * hidden)
        b[hidden:2 * hidden] = 1.0   # forget-gate bias starts open
        p[f"b{layer}"] = b
        d = hidden
    p["w_out"] = rng.uniform(-lim, lim, size=(hidden,))
    p["b_out"] = np.zeros(1)
    return p


def _sig(x):
    return 1.0 / (1.0 + np.exp(-x))


def _n_layers(p: dict) -> int:
    n = 0
    while f"Wx{n}" in p:
        n += 1
    return n


def forward(p: dict, X: np.ndarray, dropout: float = 0.0, rng=None):
    """Predictions for windows ``X``; the cache feeds :func:`backward`."""
    B, T, _ = X.shape
    L = _n_layers(p)
    H = p["Wh0"].shape[0]
    inp = X
    caches = []
    for layer in range(L):
        Wx, Wh, b = p[f"Wx{layer}"], p[f"Wh{layer}"], p[f"b{layer}"]
        h = np.zeros((B, H), X.dtype)
        c = np.zeros((B, H), X.dtype)
        hs, cache = [], []
        for t in range(T):
            z = inp[:, t, :] @ Wx + h @ Wh + b
            i, f = _sig(z[:, :H]), _sig(z[:, H:2 * H])
            g, o = np.tanh(z[:, 2 * H:3 * H]), _sig(z[:, 3 * H:])
            c_new = f * c + i * g
            tc = np.tanh(c_new)
            h_new = o * tc
            cache.append((inp[:, t, :], h, c, i, f, g, o, tc))
            h, c = h_new, c_new
            hs.append(h)
        out = np.stack(hs, axis=1)
        mask = None
        if layer < L - 1 and dropout > 0 and rng is not None:
            mask = (rng.random(out.shape, X.dtype) >= dropout) / X.dtype.type(1.0 - dropout)
            out = out * mask
        caches.append((cache, mask))
        inp = out
    last = inp[:, -1, :]
    y = last @ p["w_out"] + p["b_out"][0]
    return y, (caches, last)


def predict(p: dict, X: np.ndarray) -> np.ndarray:
    """Predictions for any number of windows, in memory that doesn't grow with it."""
    return np.concatenate([forward(p, X[i:i + PREDICT_ROWS])[0] for i in range(0, max(len(X), 1), PREDICT_ROWS)])


def backward(p: dict, cache, dy: np.ndarray) -> dict:
    caches, last = cache
    L = _n_layers(p)
    H = p["Wh0"].shape[0]
    g = {"w_out": last.T @ dy, "b_out": np.array([dy.sum()])}
    B = dy.shape[0]
    T = len(caches[0][0])
    d_out = np.zeros((B, T, H), dy.dtype)
    d_out[:, -1, :] = dy[:, None] * p["w_out"][None, :]
    for layer in reversed(range(L)):
        steps, mask = caches[layer]
        if mask is not None:
            d_out = d_out * mask
        Wx, Wh = p[f"Wx{layer}"], p[f"Wh{layer}"]
        gWx, gWh, gb = np.zeros_like(Wx), np.zeros_like(Wh), np.zeros(4 * H, dy.dtype)
        d_in = np.zeros((B, T, Wx.shape[0]), dy.dtype)
        dh_next = np.zeros((B, H), dy.dtype)
        dc_next = np.zeros((B, H), dy.dtype)
        for t in reversed(range(T)):
            x, h_prev, c_prev, i, f, gg, o, tc = steps[t]
            dh = d_out[:, t, :] + dh_next
            do = dh * tc
            dc = dc_next + dh * o * (1 - tc * tc)
            di, df, dg = dc * gg, dc * c_prev, dc * i
            dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - gg * gg),
                                 do * o * (1 - o)], axis=1)
            gWx += x.T @ dz
            gWh += h_prev.T @ dz
            gb += dz.sum(axis=0)
            d_in[:, t, :] = dz @ Wx.T
            dh_next = dz @ Wh.T
            dc_next = dc * f
        g[f"Wx{layer}"], g[f"Wh{layer}"], g[f"b{layer}"] = gWx, gWh, gb
        d_out = d_in
    return g


def loss_and_grads(p: dict, X: np.ndarray, y: np.ndarray, dropout: float, rng):
    """Sum of squared errors and its gradients over the rows."""
    pred, cache = forward(p, X, dropout=dropout, rng=rng)
    err = pred - y
    return float((err * err).sum()), backward(p, cache, 2.0 * err)
