"""Aggregate operators: modes with a first-seen tie rule, bounded-domain
modes in a single pass, correlations and error measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_seen_mode(df: DataFrame, keys: Sequence[str], value: str, order: str,
                    out: str = "mode") -> DataFrame:
    """Most frequent ``value`` per key; ties go to the value met at the lowest
    ``order``.  Two partially aggregated levels, so no group is ever collected."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"),
                                         F.min(order).alias("_first"))
    return counts.groupBy(*keys).agg(
        F.max_by(value, F.struct(F.col("_n"), -F.col("_first"))).alias(out))


def domain_mode_parts(value: Column, order: Column, domain: Sequence[int],
                      prefix: str) -> list[Column]:
    """Aggregate columns for a mode over a small known value domain: a count
    and the lowest ``order`` per domain value.  They are ordinary partial
    aggregates, so a mode can share one ``groupBy`` with other statistics."""
    parts = []
    for d in domain:
        hit = value == F.lit(d)
        parts.append(F.count_if(hit).alias(f"{prefix}_n{d}"))
        parts.append(F.min(F.when(hit, order)).alias(f"{prefix}_f{d}"))
    return parts


def domain_mode(domain: Sequence[int], prefix: str) -> Column:
    """Pick the mode from :func:`domain_mode_parts`: highest count, then the
    lowest first order; null when no value was seen."""
    cands = F.array(*[F.struct(F.col(f"{prefix}_n{d}").alias("n"),
                               (-F.col(f"{prefix}_f{d}")).alias("neg_first"),
                               F.lit(d).alias("v")) for d in domain])
    return F.array_max(F.filter(cands, lambda x: x["n"] > 0))["v"]


def drop_domain_parts(df: DataFrame, domain: Sequence[int], prefix: str) -> DataFrame:
    return df.drop(*[f"{prefix}_{k}{d}" for d in domain for k in ("n", "f")])


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null for fewer than two pairs or a
    constant side (never a division error)."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.sqrt(F.avg(F.pow(a - p, 2)))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                    buckets: int = 200) -> DataFrame:
    """Per key, ``n`` and exact quantiles of ``value`` (linear interpolation at
    0-based position ``p * (n - 1)``); null values and keys are left out.

    No key's values are sorted in one task.  Approximate quantiles cut them into
    even buckets, counts per bucket tell which ones hold the wanted ranks, and
    only those are ranked, with repeated values counted once.  The cuts decide
    how even the buckets are, never the result."""
    v = F.col(value)
    df = df.dropna(subset=[*keys, value])
    cuts = df.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile_approx(
        v, [b / buckets for b in range(1, buckets)], 10 * buckets).alias("_cuts"))
    dealt = df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_times")).join(cuts, keys).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v")))).drop("_cuts")
    place = {name: p * (F.col("n") - 1) for name, p in quantiles.items()}
    ranks = [f(at) for at in place.values() for f in (F.floor, F.ceil)]
    sizes = dealt.groupBy(*keys, "_bucket", "n").agg(F.sum("_times").alias("_size")).withColumn(
        "_before", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_size"))
    wanted = sizes.where(F.exists(F.array(*ranks), lambda r: (r >= F.col("_before")) & (
        r < F.col("_before") + F.col("_size")))).drop("n", "_size")
    upto = F.col("_before") + F.sum("_times").over(Window.partitionBy(*keys, "_bucket").orderBy("_v"))
    ranked = dealt.join(wanted, [*keys, "_bucket"]).withColumn("_upto", upto)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_times")), F.col("_v")))

    found = ranked.groupBy(*keys, "n").agg(*[
        at_rank(f(at)).alias(f"_{side}_{name}") for name, at in place.items()
        for side, f in (("lower", F.floor), ("upper", F.ceil))])
    return found.select(*keys, "n", *[
        (F.col(f"_lower_{name}") + (F.col(f"_upper_{name}") - F.col(f"_lower_{name}")) * (at - F.floor(at))
         ).alias(name) for name, at in place.items()])
