"""Write-then-read helpers used by the pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loomkit.session import output_dir
from loomkit.sources.sinks import write_checked, write_with_quarantine


def stored(spark: SparkSession, df: DataFrame, name: str,
           partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the job's output folder and read it back."""
    path = output_dir(spark, name)
    write_checked(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_clean(spark: SparkSession, tagged: DataFrame, name: str,
                 columns: list[str]) -> DataFrame:
    """Write clean and quarantined rows in one pass; return the clean rows."""
    return write_with_quarantine(spark, tagged, output_dir(spark, name), columns)


def stored_csv(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType,
               writer) -> DataFrame:
    """Write with a CSV writer and read the files back with ``schema``."""
    path = output_dir(spark, name)
    writer(df, path)
    return spark.read.schema(schema).option("header", True).csv(path)
