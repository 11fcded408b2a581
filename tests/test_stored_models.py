"""Stored models against plain loops over the stored numbers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.operators import lstm
from loomkit.plans.basket import queries as bq
from loomkit.plans.basket import stored_model
from loomkit.plans.basket.features import CATEGORICAL, DENSE
from loomkit.plans.trading import model as tm
from loomkit.sources import read_table
from loomkit.sources.tensors import read_tensors


def _logit(row, own, net) -> float:
    """The network for one candidate, number by number."""
    vectors = []
    for name in CATEGORICAL:
        get = (lambda c: own.get((name, row[name], c), 0.0)) if name in stored_model.JOINED else (
            lambda c: net.get((name, row[name], c), 0.0))
        vectors.append([get(c) for c in range(9)])
    dense = [float(row[c] or 0.0) for c in DENSE]
    z = sum(v[0] for v in vectors) + sum(net["dense", 0, i] * x for i, x in enumerate(dense)) + net["dense", 0, 6]
    for a in range(len(vectors)):
        for b in range(a):
            z += sum(vectors[a][c] * vectors[b][c] for c in range(1, 9))
    h = [x for v in vectors for x in v[1:]] + dense
    for name in ("hidden1", "hidden2"):
        out = []
        for unit in range(64):
            x = sum(net[name, unit, i] * v for i, v in enumerate(h)) + net[name, unit, len(h)]
            scale, shift, mean, var = (net[f"{name}_norm", unit, i] for i in range(4))
            out.append(max(0.0, (x - mean) / math.sqrt(var + 1e-5) * scale + shift))
        h = out
    return z + sum(net["output", 0, i] * v for i, v in enumerate(h)) + net["output", 0, 64]


def test_stored_reorder_model_equals_plain_loops(spark, sf_tiny):
    own = {(r.field, r[r.field], r.col_no): r.weight
           for r in read_table(spark, sf_tiny, "category_weights").collect()}
    net = {(r.tensor, r.row_no, r.col_no): r.weight
           for r in read_table(spark, sf_tiny, "model_weights").collect()}
    rows = bq.training_rows(spark, sf_tiny).orderBy("order_id", "product_id").limit(40)
    # Made-up odd candidates: an unknown product, missing codes and dense values.
    odd = rows.limit(3).withColumns({
        "product_id": F.lit(-5).cast("long"), "order_dow": F.lit(None).cast("int"),
        "aisle_id": F.lit(None).cast("int"), "prior_dspo_var": F.lit(None).cast("double")})
    scored = stored_model.score(
        rows.unionByName(odd), read_table(spark, sf_tiny, "category_weights"),
        read_table(spark, sf_tiny, "model_weights")).collect()
    assert len(scored) == 43
    for row in scored:
        z = _logit(row, own, net)
        assert math.isclose(row.logit, z, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.probability, 1 / (1 + math.exp(-z)), rel_tol=1e-9)


def test_threshold_scores_equal_plain_count(spark):
    # Made-up scores: order 1 buys one of two, order 2 buys nothing, order 3 is never chosen.
    rows = [(1, 0.9, 1), (1, 0.5, 0), (2, 0.3, 0), (2, None, 0), (3, 0.01, 1), (3, 0.05, 1)]
    scored = spark.createDataFrame(rows, "order_id long, probability double, label int")
    got = {r.threshold_pct: r for r in stored_model.threshold_scores(scored).collect()}
    assert sorted(got) == list(range(5, 100, 5))
    for t, r in got.items():
        baskets = defaultdict(lambda: (set(), set()))
        for i, (order, p, label) in enumerate(rows):
            chosen, bought = baskets[order]
            if p is not None and p > t / 100:
                chosen.add(i)
            if label:
                bought.add(i)
        f1 = [2 * len((a or {None}) & (b or {None})) / (len(a or {None}) + len(b or {None}))
              for a, b in baskets.values()]
        assert (r.orders, r.none_baskets) == (3, sum(not a for a, _ in baskets.values()))
        assert math.isclose(r.mean_f1, sum(f1) / 3)
    assert stored_model.threshold_scores(scored.limit(0)).count() == 0


def test_stored_next_open_model_keeps_gate_order(spark, sf_tiny):
    weights = read_table(spark, sf_tiny, "model_weights")
    tensors = read_tensors(weights, ["layer1", "layer2", "head"])
    window = np.random.default_rng(1).random((1, 10, 4))
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    steps = list(window[0])
    for name in ("layer1", "layer2"):
        h, c, out = np.zeros(64), np.zeros(64), []
        for x in steps:
            i, f, g, o = (tensors[name] @ np.concatenate([x, h, [1.0]])).reshape(4, 64)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            out.append(h)
        steps = out
    want = tensors["head"][0] @ np.append(steps[-1], 1.0)
    assert np.allclose(lstm.forward(tm.stored_params(weights), window)[0], want)
    with pytest.raises(ValueError, match="no tensor"):
        read_tensors(weights, ["layer9"])
