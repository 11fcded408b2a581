"""Splitting long series so that one hot key never lands in one task.

A series ordered by a dense 0-based position (``seq``) is cut into chunks
of ``chunk_rows`` positions.  Bounded-frame windows (looking back at most
``halo`` rows) are computed per (key, chunk) after copying each chunk's last
``halo`` rows into the next chunk; results of the copies are dropped, so
the output is exact.  Running scans (the latest non-null value, recursive
averages) use per-chunk carries from a small table of one row per chunk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.session import ship_package

CHUNK_ROWS = 65536   # positions per chunk of a series


def with_halo(df: DataFrame, order: str, halo: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; a row also appears (flagged) in every
    later chunk whose first ``halo`` lookback positions include it.  One
    pass, no union; with ``halo < chunk_rows`` only the last ``halo`` rows of
    a chunk are copied, once."""
    pos = F.col(order)
    chunk = F.floor(pos / chunk_rows).cast("long")
    last = F.floor((pos + F.lit(max(halo, 0))) / chunk_rows).cast("long")
    out = df.withColumn("_chunk", F.explode(F.sequence(chunk, last)))
    return out.withColumn("_halo", F.col("_chunk") != chunk)


def chunk_window(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys, "_chunk").orderBy(order)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo")).drop("_halo", "_chunk")


def latest_non_null(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``out`` = the latest non-null ``value`` at or before each row of its
    series (null if none), as a segmented scan: a scan within each chunk,
    plus the last non-null value of earlier chunks, taken from a table of one
    row per chunk.  The big side is partitioned once by (key, chunk)."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk_rows).cast("long"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = chunked.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk",
                             F.last("_end", ignorenulls=True).over(earlier).alias("_in"))
    joined = local.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_in"))).drop(
        "_local", "_in", "_chunk")


@dataclass(frozen=True)
class Phase:
    """From position ``start`` on, a series' state follows
    ``state = step @ previous state + gain @ inputs``."""
    start: int
    step: np.ndarray
    gain: np.ndarray


def scan_states(positions: np.ndarray, inputs: np.ndarray, phases: Sequence[Phase],
                state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State after each row, given the ``state`` before the first, and the matrix
    that carries this first state to the last row.  Each pass doubles the number
    of earlier rows that a row has taken in, so there is no step per row."""
    found = np.empty((len(positions), len(state)))
    through = np.eye(len(state))
    cuts = [*np.searchsorted(positions, [p.start for p in phases]), len(positions)]
    for phase, begin, end in zip(phases, cuts, cuts[1:]):
        if begin == end:
            continue
        rows = inputs[begin:end] @ phase.gain.T
        rows[0] += phase.step @ state
        reach, power = 1, phase.step
        while reach < len(rows):
            rows[reach:] += rows[:-reach] @ power.T
            reach, power = 2 * reach, power @ power
        found[begin:end], state = rows, rows[-1]
        through = np.linalg.matrix_power(phase.step, int(end - begin)) @ through
    return found, through


def linear_scan(df: DataFrame, keys: Sequence[str], order: str, inputs: Sequence[str],
                phases: Sequence[Phase], outs: Sequence[str]) -> DataFrame:
    """Keys, ``order`` and the state of a linear recurrence (columns ``outs``) at every
    row.  The state starts from zeros and the first phase at position 0; a null
    input makes it null from there on.

    Rows carry their chunk in ``_chunk``, so no series has to fit in one task:
    chunks are first summed up as maps from the state before them to the state
    after them, these maps are chained over one row per chunk, and each chunk
    is then scanned from its true first state."""
    ship_package(df.sparkSession)
    fields = {f.name: f for f in df.schema.fields}
    chunk_key = [*keys, "_chunk"]
    key_fields = [fields[k] for k in chunk_key]
    inputs, size = list(inputs), len(outs)
    vector = T.ArrayType(T.DoubleType())

    def scanned(pdf: pd.DataFrame, state: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        pdf = pdf.sort_values(order)
        return pdf, *scan_states(pdf[order].to_numpy(), pdf[inputs].to_numpy(float), phases, state)

    def summed_up(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, states, through = scanned(pdf, np.zeros(size))
        return pdf[chunk_key].iloc[:1].assign(_through=[through.ravel()], _added=[states[-1]])

    def chained(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, state, before = pdf.sort_values("_chunk"), np.zeros(size), []
        for through, added in zip(pdf["_through"], pdf["_added"]):
            before.append(state)
            state = np.reshape(through, (size, size)) @ state + added
        return pdf[chunk_key].assign(_before=before)

    def finished(rows: pd.DataFrame, first: pd.DataFrame) -> pd.DataFrame:
        rows, states, _ = scanned(rows, np.asarray(first["_before"].iloc[0], float))
        out = rows[[*keys, order]].copy()
        out[list(outs)] = states
        return out

    rows = df.select(*chunk_key, order, *inputs)
    maps = rows.groupBy(*chunk_key).applyInPandas(summed_up, T.StructType(
        [*key_fields, T.StructField("_through", vector), T.StructField("_added", vector)]))
    before = maps.groupBy(*keys).applyInPandas(chained, T.StructType(
        [*key_fields, T.StructField("_before", vector)]))
    return rows.groupBy(*chunk_key).cogroup(before.groupBy(*chunk_key)).applyInPandas(
        finished, T.StructType([*key_fields[:-1], fields[order],
                                *[T.StructField(o, T.DoubleType()) for o in outs]]))
