"""Training and walk-forward use of the next-open sequence regressor.

Training samples are the per-column scaled training windows; inference
windows scale all four prices by the symbol's training open bounds, as the
trader does.  Training uses every sample (one Spark job per epoch, weights of a
fixed size broadcast); prediction is one ``mapInPandas`` pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.operators import lstm, training
from loomkit.operators.chunked import chunk_window, drop_halo, with_halo
from loomkit.plans.trading import bars as bx
from loomkit.session import ship_package
from loomkit.sources.tensors import read_tensors

EPOCHS = 15
LR = 0.01
LR_CUT_EPOCH = 10   # the learning rate drops tenfold after this many epochs
DROPOUT = 0.5


def _arrays(pdf: pd.DataFrame) -> list[np.ndarray]:
    return [np.array([np.stack(w) for w in pdf["window"]], dtype=np.float32),
            pdf["label"].to_numpy(dtype=np.float32)]


def _loss(p: dict, data: list[np.ndarray], rng: np.random.Generator) -> tuple[float, dict]:
    return lstm.loss_and_grads(p, *data, DROPOUT, rng)


def complete_samples(samples: DataFrame) -> DataFrame:
    """Samples whose window and label have no missing value."""
    ok = F.forall(F.flatten("window"), lambda v: v.isNotNull() & ~F.isnan(v))
    return samples.where(ok & F.col("label").isNotNull())


def fit(samples: DataFrame, epochs: int = EPOCHS, hidden: int = 64, seed: int = 42
        ) -> tuple[dict, list]:
    """Train on all complete samples.  Returns the weights and the log of
    epochs."""
    complete = complete_samples(samples).select("symbol", "label_seq", "window", "label")
    params = {k: v.astype(np.float32) for k, v in lstm.init_params(4, hidden, 2, seed=seed).items()}
    log = training.fit(complete, complete.count(), ["symbol", "label_seq"], params, _arrays, _loss,
                       epochs, lr=lambda e: LR if e < LR_CUT_EPOCH else LR / 10, seed=seed)
    return params, log


def inference_windows(bars: DataFrame, length: int = bx.WINDOW, with_next: bool = False
                      ) -> DataFrame:
    """For every bar with ``length`` bars up to and including it: the window
    of those bars scaled by the training open bounds (a missing high or low
    is taken as the bar's open), the scaled open four bars back and, with
    ``with_next``, the next bar's scaled open.  Long series are chunked with
    a halo."""
    scaled = bx.scale_by_open_bounds(bars)
    bar = F.array(*[F.coalesce(F.col(f"{p}_s"), F.col("open_s")) for p in bx.PRICES])
    h = with_halo(scaled, "seq", max(length - 1, bx.LOOKBACK))
    w = chunk_window(["symbol"], "seq")
    frame = w.rowsBetween(-(length - 1), 0)
    wins = drop_halo(h.select(
        "symbol", "seq", "dataset", "open_s", "_halo", "_chunk",
        F.collect_list(bar).over(frame).alias("window"),
        F.lag("open_s", bx.LOOKBACK).over(w).alias("base_open_s")))
    wins = wins.where(F.size("window") == length)
    if not with_next:
        return wins
    nxt = scaled.select("symbol", (F.col("seq") - 1).alias("seq"), F.col("open_s").alias("next_open_s"))
    return wins.join(nxt, ["symbol", "seq"], "left")


def predict(spark: SparkSession, params: dict, windows: DataFrame,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Prediction per window in Arrow batches; ``keep`` columns pass through."""
    ship_package(windows.sparkSession)
    weights = spark.sparkContext.broadcast(params)
    fields = {f.name: f for f in windows.schema.fields}
    schema = T.StructType([fields["symbol"], fields["seq"], *[fields[c] for c in keep],
                           T.StructField("prediction", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = weights.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.array([np.stack(w) for w in pdf["window"]], dtype=float)
            out = pdf[["symbol", "seq", *keep]].copy()
            out["prediction"] = lstm.predict(p, X)
            yield out

    return windows.select("symbol", "seq", *keep, "window").mapInPandas(run, schema)


def next_open_errors(scaled: DataFrame, params: dict) -> DataFrame:
    """Per symbol, how well the model foresees the open of testing bars that
    follow ``WINDOW`` bars without a missing price: root mean square errors in
    price units, for the model and for the preceding open, and how often both
    the forecast and the actual open lie on the same side of the preceding one.
    Symbols whose training opens are all equal have no scale and no row."""
    h = with_halo(scaled.where("o_max > o_min"), "seq", bx.WINDOW)
    before = chunk_window(["symbol"], "seq").rowsBetween(-bx.WINDOW, -1)
    rows = drop_halo(h.withColumn("window", F.collect_list(
        F.array(*[f"{p}_s" for p in bx.PRICES])).over(before)))
    ready = rows.where((F.col("dataset") != bx.TRAINING) & (F.size("window") == bx.WINDOW)
                       & F.forall(F.flatten("window"), lambda x: x.isNotNull()))
    last = F.element_at(F.element_at("window", -1), 1)
    preds = predict(scaled.sparkSession, params,
                    ready.withColumn("last", last).withColumn("width", F.col("o_max") - F.col("o_min")),
                    keep=("open_s", "last", "width"))
    rise, foreseen = F.col("open_s") - F.col("last"), F.col("prediction") - F.col("last")

    def rmse(forecast: str):
        return F.sqrt(F.avg(F.pow((F.col(forecast) - F.col("open_s")) * F.col("width"), F.lit(2))))

    return preds.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("forecasts"), rmse("prediction").alias("model_rmse"),
        rmse("last").alias("naive_rmse"),
        F.count_if(F.signum(rise) * F.signum(foreseen) > 0).alias("direction_hits"))


def decision_rows(bars: DataFrame) -> DataFrame:
    """Rows the trader acts on: the last training bar and every testing bar
    of symbols with more than ``WINDOW`` training bars and a testing bar
    (per-symbol counts are partial aggregates joined back)."""
    is_train = F.col("dataset") == bx.TRAINING
    per_symbol = bars.groupBy("symbol").agg(
        F.count_if(is_train).alias("_n_train"), F.count_if(~is_train).alias("_n_test"),
        F.max(F.when(is_train, F.col("seq"))).alias("_last_train"))
    marked = bars.join(per_symbol, "symbol")
    keep = (F.col("_n_train") > bx.WINDOW) & (F.col("_n_test") > 0) & (
        ~is_train | (F.col("seq") == F.col("_last_train")))
    return marked.where(keep).select("symbol", "seq")


def actions_from_predictions(preds: DataFrame) -> DataFrame:
    """Change against the scaled open four bars back, signal and long-only
    position over the decision rows (starting flat)."""
    from loomkit.functions import trade_signal
    from loomkit.operators.windows import position_actions
    change = F.try_divide(F.col("prediction") - F.col("base_open_s"),
                          F.when(F.col("base_open_s") != 0, F.col("base_open_s")))
    sig = preds.withColumn("change", change).withColumn(
        "_signal", trade_signal("change", bx.SELL_AT, bx.BUY_AT))
    return position_actions(sig, ["symbol"], "seq", "_signal").select(
        "symbol", "seq", "prediction", "change", "action", "position")


def stored_params(model_weights: DataFrame) -> dict:
    """The stored next-open model.  A layer's matrix has one row per gate and
    unit; its columns are the inputs, the unit outputs and the bias."""
    tensors = read_tensors(model_weights, ["layer1", "layer2", "head"])
    params = {"w_out": tensors["head"][0, :-1], "b_out": tensors["head"][0, -1:]}
    for i, layer in enumerate([tensors["layer1"], tensors["layer2"]]):
        inputs = layer.shape[1] - 1 - layer.shape[0] // 4
        params |= {f"Wx{i}": layer[:, :inputs].T, f"Wh{i}": layer[:, inputs:-1].T, f"b{i}": layer[:, -1]}
    return params


def params_frame(spark: SparkSession, params: dict) -> DataFrame:
    pdf = pd.DataFrame({"param": list(params),
                        "shape": [[int(d) for d in np.asarray(v).shape] for v in params.values()],
                        "values": [np.asarray(v, dtype=float).ravel().tolist()
                                   for v in params.values()]})
    return spark.createDataFrame(pdf, "param string, shape array<int>, values array<double>")


def params_from_frame(df: DataFrame) -> dict:
    return {r["param"]: np.asarray(r["values"], dtype=float).reshape(r["shape"])
            for r in df.collect()}
