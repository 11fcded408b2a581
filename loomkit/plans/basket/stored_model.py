"""Scoring with a stored reorder model.

The weights of products, aisles and departments grow with the catalogue: they
stay in Spark and are joined to the candidates by id.  The other tensors have a
fixed size and are handed to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators import deepfm
from loomkit.plans.basket.features import CATEGORICAL, DENSE
from loomkit.session import ship_package
from loomkit.sources.tensors import read_tensors

#: Fields whose weights are joined; those of the others are small tensors.
JOINED = ["product_id", "aisle_id", "department_id"]
CODED = [c for c in CATEGORICAL if c not in JOINED]
NETWORK = ["dense", "hidden1", "hidden1_norm", "hidden2", "hidden2_norm", "output"]
THRESHOLDS = range(5, 100, 5)


def score(rows: DataFrame, category_weights: DataFrame, model_weights: DataFrame) -> DataFrame:
    """``rows`` with ``logit`` and ``probability``.  An id or code without
    stored weights adds nothing; missing dense values count as 0."""
    ship_package(rows.sparkSession)
    tensors = rows.sparkSession.sparkContext.broadcast(read_tensors(model_weights, CODED + NETWORK))
    for name in JOINED:
        own = category_weights.where(F.col("field") == name).groupBy(
            F.col(name).alias("_id")).agg(F.array(*[
                F.coalesce(F.max(F.when(F.col("col_no") == c, F.col("weight"))), F.lit(0.0))
                for c in range(deepfm.EMB + 1)]).alias(f"_{name}"))
        rows = rows.join(own, F.col(name) == F.col("_id"), "left").drop("_id")
    kept = [c for c in rows.columns if not c.startswith("_")]
    schema = rows.select(*kept, F.lit(0.0).alias("logit"), F.lit(0.0).alias("probability")).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                weights = np.stack([
                    _joined(pdf[f"_{c}"]) if c in JOINED else _coded(pdf[c], tensors.value[c])
                    for c in CATEGORICAL], axis=1)
                dense = pdf[DENSE].astype(float).fillna(0.0).to_numpy()
                z = deepfm.normed_logits(tensors.value, weights, dense)
                yield pdf[kept].assign(logit=z, probability=np.exp(-deepfm.softplus(-z)))

    return rows.mapInPandas(run, schema)


def _joined(vectors: pd.Series) -> np.ndarray:
    none = np.zeros(deepfm.EMB + 1)
    return np.stack([none if v is None else v for v in vectors])


def _coded(codes: pd.Series, table: np.ndarray) -> np.ndarray:
    at = codes.astype(float).fillna(-1).to_numpy().astype(int)
    known = (at >= 0) & (at < len(table))
    return np.where(known[:, None], table[np.where(known, at, 0)], 0.0)


def threshold_scores(scored: DataFrame) -> DataFrame:
    """For each probability threshold in percent: ``orders``, the mean F1 of
    their baskets against the labels, and how many baskets are empty.

    An empty basket counts as holding one item, None.  Candidates are counted
    per order for all thresholds at once, so no row is repeated before the
    shuffle."""
    above = {t: F.col("probability") > F.lit(t / 100) for t in THRESHOLDS}
    orders = scored.groupBy("order_id").agg(
        F.count_if(F.col("label") == 1).alias("bought"),
        *[F.count_if(a).alias(f"chosen_{t}") for t, a in above.items()],
        *[F.count_if(a & (F.col("label") == 1)).alias(f"hits_{t}") for t, a in above.items()])
    each = orders.select("bought", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold_pct"), F.col(f"chosen_{t}").alias("chosen"),
                 F.col(f"hits_{t}").alias("hits")) for t in THRESHOLDS])).alias("b")
        ).select("bought", "b.*")
    none = F.col("chosen") == 0
    both = F.col("hits") + (none & (F.col("bought") == 0)).cast("int")
    f1 = 2 * both / (F.greatest("chosen", F.lit(1)) + F.greatest("bought", F.lit(1)))
    return each.groupBy("threshold_pct").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(f1).alias("mean_f1"),
        F.count_if(none).alias("none_baskets"))
