"""Stored model weights: one row per number, keyed by tensor, row and column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_tensors(weights: DataFrame, names: list[str]) -> dict[str, np.ndarray]:
    """The named tensors as matrices.  Only for networks, whose size does not
    depend on the data."""
    rows = weights.where(F.col("tensor").isin(names)).select(
        "tensor", "row_no", "col_no", "weight").toPandas()
    found = {}
    for name in names:
        own = rows[rows["tensor"] == name]
        if own.empty:
            raise ValueError(f"the stored weights have no tensor {name!r}")
        found[name] = np.zeros((own["row_no"].max() + 1, own["col_no"].max() + 1))
        found[name][own["row_no"], own["col_no"]] = own["weight"]
    return found
