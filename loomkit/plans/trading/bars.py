"""Bar preparation shared by the trading jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions import minmax_scale, trade_signal
from loomkit.operators.cleaning import one_version_per_key
from loomkit.operators.windows import (macd, moving_average, position_actions, relative_change, rsi,
                                       stochastic)

BAR_COLUMNS = ["symbol", "seq", "bar_date", "open", "high", "low", "close", "dataset"]
PRICES = ["open", "high", "low", "close"]
TRAINING = "training"
SELL_AT = 0.014     # a predicted rise of 1.4% or more means sell
BUY_AT = -0.0115    # a predicted fall of 1.15% or more means buy
LOOKBACK = 4        # the change is measured against the open four bars back
WINDOW = 10         # bars per model input window


def distinct_bars(raw: DataFrame) -> DataFrame:
    """Bars without repeated deliveries (arrival time is not part of a bar)."""
    return raw.select(*BAR_COLUMNS).distinct()


def inconsistency(high: Column, low: Column, open_: Column, close: Column) -> Column:
    """Reason a bar is inconsistent, or null when it is fine."""
    prices_ok = (open_ > 0) & (close > 0) & (high > 0) & (low > 0)
    return (F.when(high.isNull() | low.isNull(), F.lit("missing_high_low"))
             .when(high < low, F.lit("high_below_low"))
             .when((open_ < low) | (open_ > high) | (close < low) | (close > high),
                   F.lit("open_close_outside_range"))
             .when(~prices_ok, F.lit("non_positive_price")))


def tag_bars(raw: DataFrame) -> DataFrame:
    """One version per (symbol, seq); inconsistent or conflicting bars
    quarantined.  Adds ``status`` and ``reason``."""
    return one_version_per_key(
        raw.select(*BAR_COLUMNS), ["symbol", "seq"],
        valid=lambda r: inconsistency(r["high"], r["low"], r["open"], r["close"]).isNull(),
        invalid_reason="inconsistent_bar", conflict_reason="conflicting_deliveries").withColumn(
        "reason", F.when(F.col("reason") == "inconsistent_bar",
                         inconsistency(F.col("high"), F.col("low"), F.col("open"), F.col("close")))
        .otherwise(F.col("reason")))


def training_open_bounds(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("dataset") == TRAINING).groupBy("symbol").agg(
        F.min("open").alias("o_min"), F.max("open").alias("o_max"))


def scale_by_open_bounds(bars: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """All four prices scaled by the symbol's training open bounds."""
    bounds = bounds if bounds is not None else training_open_bounds(bars)
    return bars.join(bounds, "symbol").select(
        "symbol", "seq", *[minmax_scale(p, "o_min", "o_max").alias(f"{p}_s") for p in PRICES],
        "o_min", "o_max", "dataset")


def per_column_scaled_training(bars: DataFrame) -> DataFrame:
    """Training bars with each price scaled by its own training bounds."""
    train = bars.where(F.col("dataset") == TRAINING)
    aggs = [f(p).alias(f"{p}_{n}") for p in PRICES for f, n in ((F.min, "lo"), (F.max, "hi"))]
    bounds = train.groupBy("symbol").agg(*aggs)
    return train.join(bounds, "symbol").select(
        "symbol", "seq", *[minmax_scale(p, f"{p}_lo", f"{p}_hi").alias(p) for p in PRICES])


def momentum_actions(scaled: DataFrame, pred: str = "open_s") -> DataFrame:
    """Change of the prediction against the scaled open four bars back,
    threshold signal and long-only position."""
    ch = relative_change(scaled, ["symbol"], "seq", pred, "open_s", back=LOOKBACK)
    sig = ch.withColumn("_signal", trade_signal("change", SELL_AT, BUY_AT))
    return position_actions(sig, ["symbol"], "seq", "_signal").select(
        "symbol", "seq", "change", "action", "position")


def complete_index_closes(index_closes: DataFrame) -> DataFrame:
    """Per date on which every index has a close, all closes (``index_closes``) in
    order of the index codes.  A date holds one entry per index."""
    codes = index_closes.agg(F.count_distinct("index_code").alias("_codes")).withColumn("_k", F.lit(1))
    closes = index_closes.where(F.col("close").isNotNull()).groupBy(F.col("trade_date").alias("bar_date")).agg(
        F.sort_array(F.collect_set(F.struct("index_code", "close"))).alias("_closes")).withColumn("_k", F.lit(1))
    return closes.join(F.broadcast(codes), "_k").where(F.size("_closes") == F.col("_codes")).select(
        "bar_date", F.col("_closes.close").alias("index_closes"))


def indicator_features(bars: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Training bars with all ``features`` known: prices, moving average, RSI, MACD
    histogram, stochastics and the close of every index on that date.  Indicators see
    every bar, also those that are left out afterwards."""
    key = ["symbol", "seq"]
    framed = stochastic(moving_average(bars, ["symbol"], "seq", "close", 10), ["symbol"], "seq", 9, 3)
    training = framed.where(F.col("dataset") == TRAINING)
    if index_closes.isEmpty():
        training = training.withColumn("index_closes", F.array().cast("array<double>"))
    else:
        training = training.join(complete_index_closes(index_closes), "bar_date")
    known = training.join(rsi(bars, ["symbol"], "seq"), key).join(macd(bars, ["symbol"], "seq"), key)
    own = F.array("open", "high", "low", "close", "sma_10", "rsi_14", "hist", "slow_k", "slow_d")
    return known.select(*key, F.concat(own, "index_closes").alias("features")).where(
        F.forall("features", lambda x: x.isNotNull()))


def scale_features(rows: DataFrame) -> DataFrame:
    """Every feature scaled by its own bounds over the symbol's rows, with the bounds
    of the open, which is the first feature, to turn forecasts back into prices."""
    bounds = rows.select("symbol", F.posexplode("features")).groupBy("symbol", "pos").agg(
        F.min("col").alias("lo"), F.max("col").alias("hi"))
    bounds = bounds.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_b"))
    scaled = F.zip_with("features", "_b", lambda x, b: minmax_scale(x, b["lo"], b["hi"]))
    return rows.join(bounds, "symbol").select("symbol", "seq", scaled.alias("features"),
                                              F.col("_b")[0]["lo"].alias("open_min"),
                                              F.col("_b")[0]["hi"].alias("open_max"))
