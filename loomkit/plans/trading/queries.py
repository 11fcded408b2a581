"""Trading queries over a data folder (see :mod:`loomkit.plans`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import windows
from loomkit.operators.aggregates import exact_quantiles
from loomkit.operators.chunked import chunk_window, drop_halo, with_halo
from loomkit.operators.ordering import tail_rows
from loomkit.plans.output import stored, stored_clean
from loomkit.plans.trading import bars as bx
from loomkit.session import output_dir
from loomkit.sources import read_table
from loomkit.sources.sinks import write_actions_csv


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bx.distinct_bars(read_table(spark, data_dir, "price_bars"))


def ingest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bar table per symbol in series order; inconsistent bars are
    quarantined in the same pass."""
    tagged = bx.tag_bars(read_table(spark, data_dir, "price_bars")).repartitionByRange(
        "symbol", "seq").sortWithinPartitions("status", "symbol", "seq")
    return stored_clean(spark, tagged, "price_bars", bx.BAR_COLUMNS)


def scaled_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four prices of every bar scaled by the symbol's training open bounds."""
    return bx.scale_by_open_bounds(_bars(spark, data_dir)).drop("dataset")


def window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar training windows, scaled per column, labelled with the next scaled open."""
    scaled = bx.per_column_scaled_training(_bars(spark, data_dir))
    return windows.sliding_samples(scaled, ["symbol"], "seq", bx.PRICES, "open",
                                   length=bx.WINDOW)


def transformed_window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window samples re-expressed relative to the window's newest open (each
    price and the label minus that open), through the caller-function hook."""
    samples = window_samples(spark, data_dir)
    last_open = F.element_at(F.element_at("window", -1), 1)
    return windows.transform_samples(
        samples.withColumn("_ref", last_open),
        bar_fn=lambda bar: F.transform(bar, lambda v: v - F.col("_ref")),
        label_fn=lambda label, _w: label - F.col("_ref")).drop("_ref")


def momentum_trade_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-rule actions with the latest scaled open as the prediction,
    stored and written as one header-less action file per symbol."""
    acts = bx.momentum_actions(bx.scale_by_open_bounds(_bars(spark, data_dir)))
    kept = stored(spark, acts, "momentum_trade_actions")
    write_actions_csv(kept, output_dir(spark, "momentum_trade_actions_csv"))
    return kept


def _training_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day open returns of training bars (seq is a dense position, so
    long series are chunked with a one-row halo)."""
    train = _bars(spark, data_dir).where(F.col("dataset") == bx.TRAINING)
    h = with_halo(train, "seq", 1)
    prev = F.lag("open").over(chunk_window(["symbol"], "seq"))
    r = drop_halo(h.select("symbol", "_halo", "_chunk",
                           (F.try_divide(F.col("open"), prev) - 1.0).alias("r")))
    return r.where(F.col("r").isNotNull())


def return_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 30% and 70% quantiles (linear interpolation) of training returns."""
    found = exact_quantiles(_training_returns(spark, data_dir), ["symbol"], "r", {"q30": 0.3, "q70": 0.7})
    return found.withColumnRenamed("n", "n_returns").where(F.col("n_returns") >= 2)


def return_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded-error quantiles from mergeable sketches (rank error 1/10000)."""
    r = _training_returns(spark, data_dir)
    return r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.percentile_approx("r", [0.3, 0.7], 10000).alias("_q")
    ).where(F.col("n_returns") >= 2).select(
        "symbol", "n_returns", F.col("_q")[0].alias("q30"), F.col("_q")[1].alias("q70"))


def sma_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bar simple moving average of close."""
    return windows.moving_average(_bars(spark, data_dir), ["symbol"], "seq", "close", 10) \
        .select("symbol", "seq", "sma_10")


def rsi_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-bar Wilder RSI of close."""
    return windows.rsi(_bars(spark, data_dir), ["symbol"], "seq", "close", 14)


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12, 26) minus its 9-bar signal."""
    return windows.macd(_bars(spark, data_dir), ["symbol"], "seq", "close", 12, 26, 9)


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow stochastic %K and %D (9-bar range, two 3-bar means)."""
    return windows.stochastic(_bars(spark, data_dir), ["symbol"], "seq", 9, 3) \
        .select("symbol", "seq", "slow_k", "slow_d")


def bars_with_index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars on dates where every market index has a close, one row per index.

    The index count is a one-row table joined on a constant key (a proven
    size bound); complete dates come from one grouped count."""
    idx = read_table(spark, data_dir, "index_closes")
    n_idx = idx.agg(F.count_distinct("index_code").alias("_n_idx")).withColumn("_k", F.lit(1))
    have = idx.where(F.col("close").isNotNull()).groupBy("trade_date").agg(
        F.count_distinct("index_code").alias("_n")).withColumn("_k", F.lit(1))
    complete = have.join(F.broadcast(n_idx), "_k").where(F.col("_n") == F.col("_n_idx")) \
        .select(F.col("trade_date").alias("bar_date"))
    bars = _bars(spark, data_dir).join(complete, "bar_date", "left_semi")
    closes = idx.where(F.col("close").isNotNull()).select(
        F.col("trade_date").alias("bar_date"), "index_code", F.col("close").alias("index_close"))
    return bars.join(closes, "bar_date").select(
        "symbol", "seq", "bar_date", "close", "index_code", "index_close")


def indicator_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled model features of every complete training bar: prices, indicators and
    market indexes, written as Parquet."""
    known = stored(spark, bx.indicator_features(_bars(spark, data_dir), read_table(spark, data_dir, "index_closes")),
                   "indicator_features")
    return stored(spark, bx.scale_features(known), "indicator_training_table")


def last_window_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest training bars per symbol.  The newest training seq per
    symbol is a partial aggregate; with dense positions the ten newest are a
    filter, so no symbol is ever ranked in one task."""
    train = _bars(spark, data_dir).where(F.col("dataset") == bx.TRAINING)
    newest = train.groupBy("symbol").agg(F.max("seq").alias("_top"),
                                         F.count(F.lit(1)).alias("_n"))
    joined = train.join(newest, "symbol")
    dense = F.col("_n") == F.col("_top") + 1
    recent = joined.where(dense & (F.col("seq") > F.col("_top") - bx.WINDOW))
    fallback = tail_rows(joined.where(~dense), ["symbol"], "seq", bx.WINDOW, rank_col="_rank")
    ranked = recent.withColumn("_rank", (F.col("_top") - F.col("seq") + 1).cast("int")) \
        .unionByName(fallback)
    return ranked.select("symbol", F.col("_rank").cast("int").alias("rank"), "seq", *bx.PRICES)


def _fit_sequence(spark: SparkSession, data_dir: str):
    from loomkit.plans.trading import model as mdl
    return mdl, *mdl.fit(window_samples(spark, data_dir))


def sequence_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-open regressor; store its weights and return the
    per-epoch mean squared error."""
    mdl, params, log = _fit_sequence(spark, data_dir)
    path = output_dir(spark, "sequence_model")
    mdl.params_frame(spark, params).write.mode("errorifexists").parquet(path)
    rows = [(e["epoch"], int(e["rows"]), e["mean_loss"], path) for e in log]
    return spark.createDataFrame(rows, "epoch int, rows long, mean_squared_error double, "
                                       "weights_path string")


def sequence_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward prediction of the next scaled open at every testing bar
    from the ten newest observed bars (predictions are never fed back), with
    the stored model."""
    from loomkit.plans.trading import model as mdl
    params = mdl.stored_params(read_table(spark, data_dir, "model_weights"))
    wins = mdl.inference_windows(_bars(spark, data_dir), with_next=True).where(
        F.col("dataset") != bx.TRAINING)
    preds = mdl.predict(spark, params, wins, keep=("next_open_s",))
    return preds.select("symbol", "seq", "prediction", "next_open_s",
                        (F.col("prediction") - F.col("next_open_s")).alias("error"))


def next_open_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stored next-open model over every symbol's testing bars,
    beside those of expecting the preceding open again."""
    from loomkit.plans.trading import model as mdl
    params = mdl.stored_params(read_table(spark, data_dir, "model_weights"))
    return mdl.next_open_errors(bx.scale_by_open_bounds(_bars(spark, data_dir)), params)


def actions_with_model(spark: SparkSession, bars: DataFrame, params: dict) -> DataFrame:
    """Actions of the trader for distinct bars and given model weights."""
    from loomkit.plans.trading import model as mdl
    wins = mdl.inference_windows(bars).join(mdl.decision_rows(bars), ["symbol", "seq"], "left_semi")
    preds = mdl.predict(spark, params, wins, keep=("base_open_s",))
    return mdl.actions_from_predictions(preds).select("symbol", "seq", "action")


def trade_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trading job: train, then one action from the training tail and
    one per testing bar; stored and written as one action file per symbol."""
    _, params, _ = _fit_sequence(spark, data_dir)
    acts = actions_with_model(spark, _bars(spark, data_dir), params)
    kept = stored(spark, acts, "trade_actions")
    write_actions_csv(kept, output_dir(spark, "trade_actions_csv"))
    return kept


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the result of following the momentum actions on testing
    bars: trades, the strategy's compounded open-to-open return while long,
    and buy-and-hold over the same bars.  Log returns are summed, so the
    aggregate is partial and no series is ordered in one task."""
    bars = _bars(spark, data_dir)
    acts = bx.momentum_actions(bx.scale_by_open_bounds(bars))
    opens = bars.select("symbol", "seq", "open", "dataset")
    nxt = bars.select("symbol", (F.col("seq") - 1).alias("seq"), F.col("open").alias("next_open"))
    steps = acts.join(opens, ["symbol", "seq"]).join(nxt, ["symbol", "seq"]).where(
        (F.col("dataset") != bx.TRAINING) & (F.col("open") > 0) & (F.col("next_open") > 0))
    log_r = F.log(F.col("next_open") / F.col("open"))
    return steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("action") != 0).alias("trades"),
        (F.exp(F.sum(F.when(F.col("position") == 1, log_r).otherwise(F.lit(0.0)))) - 1.0)
        .alias("strategy_return"),
        (F.exp(F.sum(log_r)) - 1.0).alias("buy_hold_return"))
