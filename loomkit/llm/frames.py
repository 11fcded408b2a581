"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loomkit.session import shared_dir

#: Texts handed to a vectorised step at once, in characters; keeps a task's
#: arrays small whatever the Arrow batch size.
SLICE_CHARS = 2_000_000


def fresh(df: DataFrame, name: str) -> str:
    """A column name close to ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    so that later steps survive lost executors and never recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def saved_counting(df: DataFrame, which: Column | None = None) -> tuple[DataFrame, int]:
    """``df`` saved, and how many of its rows there are (for which ``which`` holds),
    counted by the job that writes them."""
    seen = Observation()
    marked = F.when(F.lit(True) if which is None else which, F.lit(1))
    kept = saved(df.observe(seen, F.count(marked).alias("rows")))
    return kept, seen.get["rows"]


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of ``texts`` of about ``limit``
    characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
