"""Factorisation machine plus network ("DeepFM") reorder classifier in NumPy,
used inside Spark tasks.

Logit = first-order term (one weight per category value plus an affine
function of the dense values) + pairwise term over the categorical
embeddings, ``0.5 * sum_k((sum_f v_fk)^2 - sum_f v_fk^2)``, + a network on the
flattened embeddings and dense values (two hidden layers with batch norm, ReLU
and dropout, then a linear output).  Every category code known from training has
its own row in its field's weight tables; row 0 stands for all others and
stays zero."""

from __future__ import annotations

import numpy as np

EMB = 8
NORM_EPS = 1e-5  # added to a variance
NORM_MOMENTUM = 0.1  # a batch's share in the running mean and variance


def init_params(buckets: list[int], n_dense: int, hidden: tuple[int, int] = (64, 64),
                k: int = EMB, seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    p: dict[str, np.ndarray] = {}
    for f, nb in enumerate(buckets):
        p[f"lin_{f}"] = np.zeros((nb, 1))
        p[f"emb_{f}"] = rng.normal(0, 0.01, size=(nb, k))
        p[f"emb_{f}"][0] = 0.0
    p["lin_dense"] = np.zeros(n_dense)
    p["bias"] = np.zeros(1)
    d_in = len(buckets) * k + n_dense
    dims = [d_in, *hidden, 1]
    for i in range(len(dims) - 1):
        lim = np.sqrt(6.0 / (dims[i] + dims[i + 1]))
        p[f"W{i}"] = rng.uniform(-lim, lim, size=(dims[i], dims[i + 1]))
        p[f"b{i}"] = np.zeros(dims[i + 1])
    for i, size in enumerate(hidden):
        p |= {f"scale{i}": np.ones(size), f"shift{i}": np.zeros(size),
              f"mean{i}": np.zeros(size), f"var{i}": np.ones(size)}
    return p


def table_rows(codes: np.ndarray, known: list[np.ndarray]) -> np.ndarray:
    """Weight-table rows of category codes (rows x fields): 1 upward in the
    order of each field's sorted ``known`` codes, 0 for a code not among them."""
    out = np.zeros(codes.shape, np.int64)
    for f, own in enumerate(known):
        if len(own):
            at = np.minimum(np.searchsorted(own, codes[:, f]), len(own) - 1)
            out[:, f] = np.where(own[at] == codes[:, f], at + 1, 0)
    return out


def _layers(p: dict) -> int:
    n = 0
    while f"W{n}" in p:
        n += 1
    return n


def forward(p: dict, idx: np.ndarray, dense: np.ndarray, dropout: float = 0.0,
            rng: np.random.Generator | None = None, training: bool = False):
    """Logits for rows with bucket indices ``idx`` (rows x fields) and dense
    values; returns the logits and a cache for :func:`backward`.  In training,
    hidden layers are normalised by the batch's own mean and variance, which
    also move the running ones in ``p``; otherwise by the running ones."""
    n, nf = idx.shape
    lin = p["bias"][0] + dense @ p["lin_dense"]
    for f in range(nf):
        lin = lin + p[f"lin_{f}"][idx[:, f], 0]
    V = np.stack([p[f"emb_{f}"][idx[:, f]] for f in range(nf)], axis=1)   # n x F x k
    S = V.sum(axis=1)
    fm = 0.5 * ((S * S).sum(axis=1) - (V * V).sum(axis=(1, 2)))
    h = np.concatenate([V.reshape(n, -1), dense], axis=1)
    acts, masks, norms = [h], [], []
    L = _layers(p)
    for i in range(L):
        a = h @ p[f"W{i}"] + p[f"b{i}"]
        if i < L - 1:
            mean, var = p[f"mean{i}"], p[f"var{i}"]
            if training:
                own_mean, own_var = a.mean(axis=0), a.var(axis=0)
                mean += NORM_MOMENTUM * (own_mean - mean)
                var += NORM_MOMENTUM * (own_var * n / max(n - 1, 1) - var)
                mean, var = own_mean, own_var
            spread = np.sqrt(var + NORM_EPS)
            normed = (a - mean) / spread
            norms.append((normed, spread))
            a = normed * p[f"scale{i}"] + p[f"shift{i}"]
            r = np.maximum(a, 0.0)
            if dropout > 0 and rng is not None:
                m = (rng.random(r.shape) >= dropout) / (1.0 - dropout)
            else:
                m = np.ones_like(r)
            h = r * m
            masks.append((a > 0) * m)
            acts.append(h)
        else:
            h = a
    z = lin + fm + h[:, 0]
    return z, (idx, dense, V, S, acts, masks, norms, training)


def normed_logits(tensors: dict, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """Logits of a stored network with batch norm after both hidden layers.
    ``weights`` holds, per row and field, the first-order weight and then the
    embedding.  In a layer's matrix each row is a unit and the last column the
    bias; its norm has scale, shift, running mean and running variance."""
    vectors = weights[:, :, 1:]
    pairwise = 0.5 * (vectors.sum(axis=1) ** 2 - (vectors ** 2).sum(axis=1)).sum(axis=1)
    h = np.concatenate([vectors.reshape(len(vectors), -1), dense], axis=1)
    for name in ("hidden1", "hidden2"):
        layer, (scale, shift, mean, var) = tensors[name], tensors[f"{name}_norm"].T
        h = h @ layer[:, :-1].T + layer[:, -1]
        h = np.maximum((h - mean) / np.sqrt(var + NORM_EPS) * scale + shift, 0.0)
    linear, out = tensors["dense"][0], tensors["output"][0]
    return (weights[:, :, 0].sum(axis=1) + dense @ linear[:-1] + linear[-1]
            + pairwise + h @ out[:-1] + out[-1])


def softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def weighted_loss(z: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    return pos_weight * y * softplus(-z) + (1 - y) * softplus(z)


def backward(p: dict, cache, dz: np.ndarray) -> dict:
    """Gradient sums for every parameter given d(loss)/d(logit) per row;
    tables return ``(rows, grads)`` for the touched rows only."""
    idx, dense, V, S, acts, masks, norms, training = cache
    n, nf = idx.shape
    k = V.shape[2]
    g: dict = {"bias": np.array([dz.sum()]), "lin_dense": dense.T @ dz}
    L = _layers(p)
    delta = dz[:, None]
    for i in reversed(range(L)):
        if i < L - 1:
            normed, spread = norms[i]
            g[f"scale{i}"], g[f"shift{i}"] = (delta * normed).sum(axis=0), delta.sum(axis=0)
            delta = delta * p[f"scale{i}"]
            if training:  # the batch's mean and variance depend on every row
                delta = delta - delta.mean(axis=0) - normed * (delta * normed).mean(axis=0)
            delta = delta / spread
        g[f"W{i}"] = acts[i].T @ delta
        g[f"b{i}"] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ p[f"W{i}"].T) * masks[i - 1]
    dh0 = delta @ p["W0"].T
    dV = dh0[:, :nf * k].reshape(n, nf, k) + dz[:, None, None] * (S[:, None, :] - V)
    for f in range(nf):
        rows, inv = np.unique(idx[:, f], return_inverse=True)
        gl = np.zeros((len(rows), 1))
        np.add.at(gl[:, 0], inv, dz)
        ge = np.zeros((len(rows), k))
        np.add.at(ge, inv, dV[:, f, :])
        g[f"lin_{f}"] = (rows, gl)
        g[f"emb_{f}"] = (rows, ge)
    return g
