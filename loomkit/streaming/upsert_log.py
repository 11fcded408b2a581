"""An upsert table kept as an append-only log of micro-batch outputs.

Each micro-batch writes its changed rows to its own ``batch_id=<n>`` folder,
replacing that folder if the batch is replayed after a failure, so a batch is
applied exactly once.  Readers take, per key, the row of the highest batch.
Compaction can rewrite the latest rows as a new base at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, partition_cols: Sequence[str] = ()):
    """``foreachBatch`` function writing each batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").partitionBy("batch_id", *partition_cols)
            .option("partitionOverwriteMode", "dynamic").parquet(path))
    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str],
                schema: str) -> DataFrame:
    """Current table with the columns of ``schema`` (DDL text): per key, the row from the
    highest batch; no rows while every batch has been empty."""
    log = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
