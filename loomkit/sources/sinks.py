"""Writers for job outputs.

Cleaning jobs write one table partitioned by ``status`` (``clean`` and
``quarantine``), so kept and rejected rows come out of a single pass over the
input and a reader of the clean rows prunes the other partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN, QUARANTINE = "clean", "quarantine"
PRICE_FOLDER = "prices"


def write_checked(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_with_quarantine(spark: SparkSession, tagged: DataFrame, path: str,
                          columns: list[str]) -> DataFrame:
    """Write rows tagged with ``status``/``reason`` in one pass and return the
    clean rows, read back with exactly ``columns``."""
    write_checked(tagged, path, partition_by=["status"])
    back = spark.read.schema(tagged.schema).parquet(path)  # an empty table has no files to tell it
    return back.where(F.col("status") == CLEAN).select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == QUARANTINE).drop("status")


def write_series_csv(df: DataFrame, path: str, date_col: str = "day",
                     value_col: str = "reserve_mw", truncate: bool = True,
                     key_cols: list[str] | None = None) -> None:
    """Forecast CSV with header ``date,operating_reserve(MW)``; dates as
    ``yyyyMMdd``; values truncated toward zero unless ``truncate`` is off.
    With ``key_cols`` each series goes to its own sub-folder."""
    value = F.col(value_col).cast("long") if truncate else F.col(value_col)
    out = df.select(*(key_cols or []), F.date_format(date_col, "yyyyMMdd").alias("date"),
                    value.alias("operating_reserve(MW)"))
    order = [*(key_cols or []), "date"]
    out = (out.repartition(*[F.col(k) for k in key_cols]) if key_cols else out.coalesce(1))
    writer = out.sortWithinPartitions(*order).write.mode("errorifexists").option("header", True)
    if key_cols:
        writer = writer.partitionBy(*key_cols)
    writer.csv(path)


def write_actions_csv(df: DataFrame, path: str, key_col: str = "symbol",
                      order_col: str = "seq", action_col: str = "action") -> None:
    """One action per line, in series order, no header; one folder per symbol.
    Rows of a symbol are gathered in one task so the file keeps series order."""
    (df.select(key_col, order_col, action_col)
       .repartition(F.col(key_col))
       .sortWithinPartitions(key_col, order_col)
       .drop(order_col)
       .write.mode("errorifexists").option("header", False)
       .partitionBy(key_col).csv(path))


def write_price_files(bars: DataFrame, path: str) -> None:
    """One headerless ``open,high,low,close`` file per symbol and data set, in series
    order; a null price is an empty field.  Each file has its own folder named after
    both texts, percent-encoded with ``~`` for the percent sign, which file systems
    and paths take as it is."""
    def plain(name: str) -> Column:
        return F.replace(F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), F.lit("%"), F.lit("~"))

    prices = [F.coalesce(F.col(p).cast("string"), F.lit("")) for p in ("open", "high", "low", "close")]
    (bars.select(F.concat_ws(",", plain("symbol"), plain("dataset")).alias(PRICE_FOLDER), "seq",
                 F.concat_ws(",", *prices).alias("line"))
         .repartition(F.col(PRICE_FOLDER))
         .sortWithinPartitions(PRICE_FOLDER, "seq")
         .drop("seq")
         .write.mode("errorifexists").partitionBy(PRICE_FOLDER).text(path))


def write_bids_csv(df: DataFrame, path: str, key_col: str = "household_id") -> None:
    """Bid files with header ``household_id,time,action,target_price,target_volume``,
    sorted by household and time; their number does not grow with the households."""
    (df.select(key_col, F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time"),
               "action", "target_price", "target_volume")
       .orderBy(key_col, "time", "action")
       .write.mode("errorifexists").option("header", True).csv(path))


def write_baskets_csv(df: DataFrame, path: str) -> None:
    """Submission CSV with header ``order_id,products``."""
    (df.select("order_id", "products").orderBy("order_id")
       .write.mode("errorifexists").option("header", True).csv(path))
