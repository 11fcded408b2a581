"""Streaming trader: per-symbol window and position in checkpointed state.

Bars arrive in any order.  Each symbol's state keeps the next expected seq,
bars that arrived early (waiting for a gap to fill), the open bounds and count
of its training bars, its ten newest bars and the position.  A bar is acted on
only once every lower seq of its symbol has arrived, so late bars never change
the result; repeated deliveries are ignored.  The first testing bar closes the
training part: it brings the action of the last training bar and its own.
Nothing about a symbol has to be known before its bars arrive.  The model's
weights are broadcast (their size is fixed)."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from loomkit.operators import lstm
from loomkit.plans.trading import bars as bx
from loomkit.session import ship_package

ACTION_SCHEMA = "symbol string, seq long, action int"
STATE_SCHEMA = "state string"


#: Windows that go through the model at once.
WINDOWS = 4096


def _decide(change, pos: int) -> tuple[int, int]:
    if change is None or not np.isfinite(change):
        return 0, pos
    if change >= bx.SELL_AT:
        new = 0
    elif change <= bx.BUY_AT:
        new = 1
    else:
        return 0, pos
    return new - pos, new


def _advance(st: dict) -> tuple[list[int], list[list]]:
    """Take every bar that is next in line into the state; returns the seqs to
    act on and the ten newest bars at each."""
    seqs, windows = [], []
    while str(st["next"]) in st["early"]:
        training, *bar = st["early"].pop(str(st["next"]))
        acting = not training and st["trained"] > bx.WINDOW
        if acting and not st["testing"]:
            seqs.append(st["next"] - 1)
            windows.append(st["newest"])
        st["newest"] = (st["newest"] + [bar])[-bx.WINDOW:]
        if acting:
            seqs.append(st["next"])
            windows.append(st["newest"])
        if training:
            st["trained"] += 1
            st["low"] = min(bar[0], st["low"] if st["trained"] > 1 else bar[0])
            st["high"] = max(bar[0], st["high"] if st["trained"] > 1 else bar[0])
        else:
            st["testing"] = True
        st["next"] += 1
    return seqs, windows


def make_step(weights):
    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        st = json.loads(state.get[0]) if state.exists else {
            "next": 0, "early": {}, "newest": [], "trained": 0, "low": None, "high": None,
            "testing": False, "position": 0}
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                if r.seq >= st["next"] and str(r.seq) not in st["early"]:
                    prices = [r.open if pd.isna(x) else x for x in (r.open, r.high, r.low, r.close)]
                    st["early"][str(r.seq)] = [r.dataset == bx.TRAINING, *prices]
        seqs, windows = _advance(st)
        actions = []
        for start in range(0, len(windows), WINDOWS):
            x = np.array(windows[start:start + WINDOWS], dtype=float)
            span = st["high"] - st["low"]
            x = (x - st["low"]) / span if span else np.zeros_like(x)
            predicted, _ = lstm.forward(weights.value, x)
            for value, base in zip(predicted, x[:, -1 - bx.LOOKBACK, 0]):
                change = (value - base) / base if base else None
                action, st["position"] = _decide(change, st["position"])
                actions.append(action)
        state.update((json.dumps(st),))
        yield pd.DataFrame({"symbol": [key[0]] * len(seqs), "seq": np.array(seqs, "int64"),
                            "action": np.array(actions, "int32")})
    return step


def start(spark: SparkSession, bars_stream: DataFrame, params: dict,
          sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the trader over a bar stream into an exactly-once Parquet sink."""
    ship_package(bars_stream.sparkSession)
    weights = spark.sparkContext.broadcast(params)
    bars = bars_stream.select("symbol", "seq", "dataset", *bx.PRICES)
    acts = bars.groupBy("symbol").applyInPandasWithState(
        make_step(weights), ACTION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (acts.writeStream.outputMode("append").format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
