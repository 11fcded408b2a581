"""Cleaning operators: exact-repeat removal, one version per key, membership
checks against a catalogue, and status tagging for quarantine outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.sources.sinks import CLEAN, QUARANTINE


def trim_lower(col: Column | str) -> Column:
    """Lower-case text with white space removed at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def tag(df: DataFrame, reason: Column | None) -> DataFrame:
    """Add ``status`` and ``reason``: clean where ``reason`` is null."""
    reason = F.lit(None).cast("string") if reason is None else reason
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))


def one_version_per_key(df: DataFrame, keys: Sequence[str],
                        valid: Callable[[Column], Column] | None = None,
                        invalid_reason: str = "invalid",
                        conflict_reason: str = "conflicting_versions") -> DataFrame:
    """Resolve each key to a single row version in one shuffle.

    Exact repeats collapse (the set of versions is built map-side first, so
    copies of a hot key never cross the network).  Versions failing ``valid``
    are quarantined with ``invalid_reason``; when a key still has more than one
    valid version, all its versions are quarantined with ``conflict_reason``.
    Returns the input columns plus ``status`` and ``reason``."""
    cols = df.columns
    others = [c for c in cols if c not in keys]
    grouped = df.groupBy(*keys).agg(F.collect_set(F.struct(*others)).alias("_v"))

    def ok(v: Column) -> Column:
        return F.coalesce(valid(v), F.lit(False)) if valid is not None else F.lit(True)

    grouped = grouped.withColumn("_n_ok", F.size(F.filter("_v", ok)))
    rows = grouped.select(*keys, "_n_ok", F.explode("_v").alias("_r"))
    reason = (F.when(~ok(F.col("_r")), F.lit(invalid_reason))
               .when(F.col("_n_ok") > 1, F.lit(conflict_reason)))
    flat = rows.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others], reason.alias("reason"))
    return flat.select(*cols, "reason").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))


def flag_known(df: DataFrame, catalogue: DataFrame, key: str, flag: str = "_known") -> DataFrame:
    """Left-join a boolean column telling whether ``key`` exists in the
    catalogue.  The catalogue side is reduced to distinct keys; Spark's
    adaptive planner broadcasts it only when its measured size is small and
    otherwise uses a sort-merge join with skew splitting."""
    known = catalogue.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(known, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
