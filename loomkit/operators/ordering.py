"""Order-based operators: global positions without a single-partition
window, split by position, first and last rows per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.session import shared_dir


def with_global_position(spark: SparkSession, df: DataFrame, order: Sequence[str],
                         out: str = "position") -> tuple[DataFrame, DataFrame]:
    """Add a 0-based global position in ``order`` (which must be a unique key).

    Rows are range-partitioned and sorted within partitions; per-partition
    counts (one row per partition, a bounded table) give each partition's
    offset.  The indexed rows are checkpointed to the shared folder so the
    partition assignment is fixed before it is counted.  Returns the rows and
    a one-row table holding the total count ``n``."""
    shared_dir(spark)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = (ranged.withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.min("_mid").alias("_base"))
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_base",
        F.coalesce(F.sum("_cnt").over(every), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"))
    pos = (F.col("_offset") + F.col("_mid") - F.col("_base")).alias(out)
    rows = indexed.join(F.broadcast(offsets), "_pid").select(*df.columns, pos, "_n")
    return rows, offsets.select("_n").limit(1)


def split_by_position(spark: SparkSession, df: DataFrame, order: Sequence[str],
                      fraction: float = 0.5, names: tuple[str, str] = ("first", "second")
                      ) -> DataFrame:
    """The first ``floor(n * fraction)`` rows in ``order`` are ``names[0]``, the
    rest ``names[1]``; adds ``half`` and ``position``."""
    rows, _ = with_global_position(spark, df, order)
    cut = F.floor(F.col("_n") * F.lit(fraction))
    half = F.when(F.col("position") < cut, F.lit(names[0])).otherwise(F.lit(names[1]))
    return rows.select(*df.columns, half.alias("half"), F.col("position").cast("long"))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                out: str = "rn") -> DataFrame:
    """1-based row number within each key in ``order``."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def head_rows(df: DataFrame, keys: Sequence[str], order: str, n: int | None = None,
              offset: int = 0) -> DataFrame:
    """Per key, skip ``offset`` rows in ``order`` and keep the next ``n`` (all
    when ``n`` is None)."""
    numbered = number_rows(df, keys, [F.col(order)], "_rn")
    cond = F.col("_rn") > offset
    if n is not None:
        cond = cond & (F.col("_rn") <= offset + n)
    return numbered.where(cond).drop("_rn")


def tail_rows(df: DataFrame, keys: Sequence[str], order: str, n: int,
              rank_col: str | None = None) -> DataFrame:
    """Per key, the ``n`` rows with the highest ``order``; ``rank_col`` (if
    given) numbers them from 1 at the highest."""
    numbered = number_rows(df, keys, [F.col(order).desc()], "_rn").where(F.col("_rn") <= n)
    if rank_col:
        return numbered.withColumnRenamed("_rn", rank_col)
    return numbered.drop("_rn")
