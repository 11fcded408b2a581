"""Training and scoring of the reorder classifier on Spark.

Every product, aisle and other category code has weights of its own.  The
model learns from at most about ``max_rows`` labelled rows, which also bounds
its weight tables; a code that the sample lacks counts as unknown.  Dense
values are standardised with means and deviations over all training rows.
Scoring is one ``mapInPandas`` pass with broadcast weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.operators import deepfm
from loomkit.operators.training import fit as fit_parameters
from loomkit.operators.training import training_sample
from loomkit.plans.basket.features import CATEGORICAL, DENSE
from loomkit.session import ship_package

NO_CODE = -2**63  # stands for a missing category, which has its own weights
POS_WEIGHT = 9.0


@dataclass
class ReorderModel:
    params: dict
    dense_mean: list
    dense_std: list
    codes: list  # per categorical column, the sorted codes that have weights
    log: list = field(default_factory=list)


def model_frame(rows: DataFrame, mean: list, std: list) -> DataFrame:
    """Category ``codes`` and standardised ``dense_z`` arrays per row."""
    codes = [F.coalesce(F.col(c).cast("long"), F.lit(NO_CODE)) for c in CATEGORICAL]
    dense = [((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s))
             for c, m, s in zip(DENSE, mean, std)]
    return rows.withColumn("codes", F.array(*codes)).withColumn("dense_z", F.array(*dense))


def dense_stats(rows: DataFrame) -> tuple[list, list, int]:
    """Means and deviations of the dense columns and the row count, in one
    aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in DENSE:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    r = rows.agg(*aggs).collect()[0]
    mean = [float(r[f"m_{c}"] or 0.0) for c in DENSE]
    std = [float(r[f"s_{c}"]) if r[f"s_{c}"] else 1.0 for c in DENSE]
    return mean, [s if s > 0 else 1.0 for s in std], int(r["_n"])


def fit(train_rows: DataFrame, epochs: int = 2, batch_rows: int = 256, max_rows: int = 65_536,
        lr: float = 0.005, dropout: float = 0.2, pos_weight: float = POS_WEIGHT, seed: int = 42
        ) -> ReorderModel:
    """Train on labelled feature rows (the training set), on a sample of about
    ``max_rows`` of them when there are more."""
    keys = ["order_id", "product_id"]
    mean, std, n = dense_stats(train_rows)
    sample = training_sample(train_rows, n, max_rows, seed, keys)
    frame = model_frame(sample, mean, std).select(
        *keys, "codes", "dense_z", F.col("label").cast("double").alias("label")).persist(
        StorageLevel.MEMORY_AND_DISK)

    def arrays(pdf: pd.DataFrame) -> list[np.ndarray]:
        return [deepfm.table_rows(np.stack(pdf["codes"].to_numpy()), known),
                np.stack(pdf["dense_z"].to_numpy()).astype(float), pdf["label"].to_numpy(float)]

    def loss(p: dict, data: list[np.ndarray], rng: np.random.Generator) -> tuple[float, dict]:
        idx, dense, y = data
        z, cache = deepfm.forward(p, idx, dense, dropout, rng, training=True)
        share = np.exp(-deepfm.softplus(-z))
        grads = deepfm.backward(p, cache, pos_weight * y * (share - 1.0) + (1.0 - y) * share)
        return float(deepfm.weighted_loss(z, y, pos_weight).sum()), grads

    try:
        sets = frame.agg(*[F.sort_array(F.collect_set(F.col("codes")[f])).alias(f"c{f}")
                           for f in range(len(CATEGORICAL))]).first()
        known = [np.array(x, np.int64) for x in sets]
        params = deepfm.init_params([len(x) + 1 for x in known], len(DENSE), seed=seed)
        log = fit_parameters(frame, min(n, max_rows), keys, params, arrays, loss, epochs, batch_rows,
                             lr=lambda epoch: lr, seed=seed)
    finally:
        frame.unpersist()
    return ReorderModel(params, mean, std, known, log)


SCORE_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                             T.StructField("product_id", T.LongType()),
                             T.StructField("logit", T.DoubleType()),
                             T.StructField("probability", T.DoubleType())])


def score(spark: SparkSession, model: ReorderModel, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Logit and probability for every candidate row (dropout off); ``keep``
    columns pass through."""
    ship_package(rows.sparkSession)
    weights = spark.sparkContext.broadcast((model.params, model.codes))
    frame = model_frame(rows, model.dense_mean, model.dense_std).select(
        "order_id", "product_id", "codes", "dense_z", *[F.col(c).alias(f"_{c}") for c in keep])
    schema = T.StructType([*SCORE_SCHEMA, *[rows.schema[c] for c in keep]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p, known = weights.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            idx = deepfm.table_rows(np.stack(pdf["codes"].to_numpy()), known)
            dense = np.stack(pdf["dense_z"].to_numpy()).astype(float)
            z, _ = deepfm.forward(p, idx, dense)
            yield pd.DataFrame({"order_id": pdf["order_id"], "product_id": pdf["product_id"],
                                "logit": z, "probability": 1.0 / (1.0 + np.exp(-z)),
                                **{c: pdf[f"_{c}"] for c in keep}})

    return frame.mapInPandas(run, schema)


def weights_frame(spark: SparkSession, model: ReorderModel) -> DataFrame:
    """Weights as rows ``(param, code, values)`` for storage: one row per
    category code in the tables of each field, one row (null code) for every
    other parameter.  The size is bounded by the training sample."""
    rows = [(name, None, np.asarray(values, float).ravel().tolist()) for name, values in (
        ("dense_mean", model.dense_mean), ("dense_std", model.dense_std), *model.params.items())
        if not name.startswith(("lin_", "emb_")) or name == "lin_dense"]
    for f, codes in enumerate(model.codes):
        for name in (f"lin_{f}", f"emb_{f}"):
            rows += zip([name] * len(codes), codes.tolist(), model.params[name][1:].tolist())
    return spark.createDataFrame(rows, "param string, code long, values array<double>")


def load(spark: SparkSession, path: str, hidden: tuple[int, int] = (64, 64)) -> ReorderModel:
    """Rebuild a model from weights stored by :func:`weights_frame`."""
    stored: dict[str, list] = {}
    for name, code, values in spark.read.parquet(path).orderBy("param", "code").collect():
        stored.setdefault(name, []).append((code, values))
    known = [np.array([code for code, _ in stored.get(f"emb_{f}", [])], np.int64)
             for f in range(len(CATEGORICAL))]
    params = deepfm.init_params([len(x) + 1 for x in known], len(DENSE), hidden)
    for name, own in params.items():
        values = np.array([v for _, v in stored.get(name, [])], float)
        if name.startswith(("lin_", "emb_")) and name != "lin_dense":
            own[1:] = values.reshape(own[1:].shape)
        else:
            own[...] = values.reshape(own.shape)
    return ReorderModel(params, stored["dense_mean"][0][1], stored["dense_std"][0][1], known)
