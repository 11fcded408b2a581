"""Raw text and CSV scans: numbered lines of whole files, headed CSV tables,
Big5-encoded dated series, headerless price bars and forecast JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.session import shared_dir
from loomkit.sources.sinks import PRICE_FOLDER


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, file_name, line_no, line)`` of every text file below ``path``.

    A long file is divided among many tasks.  Each block's rows get rising numbers as
    they are read; a checkpoint in the shared folder fixes these, and the lines of a
    file's earlier blocks are then counted from one small row per block."""
    shared_dir(spark)
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    read = text.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace("value", r"\r$", "").alias("line")).checkpoint()
    blocks = read.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
                                                   - F.col("_first")).alias("_shift"))
    return read.join(starts, ["file_path", "_block"]).select(
        "file_path", "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``:
    ``(file_name, line_no, line)`` with 0-based ``line_no``.  A trailing newline
    does not produce an extra empty line; an empty file has no lines."""
    return _numbered_lines(spark, path).drop("file_path")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True, encoding: str | None = None,
                   timestamp_format: str | None = None) -> DataFrame:
    """Headed CSV with a declared schema (orders, lines, meter files, bids)."""
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    if encoding:
        if encoding.lower() not in ("utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16"):
            spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        reader = reader.option("encoding", encoding)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    return reader.csv(path)


def read_dated_series(spark: SparkSession, path: str, date_col: str, value_col: str,
                      encoding: str = "Big5") -> DataFrame:
    """A two-column dated series CSV (for example a Big5 export with CJK
    headers); dates may carry a ``00:00:00`` time.  Returns ``(day, value)``."""
    if encoding.lower() not in ("utf-8", "utf8"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    df = spark.read.option("header", True).option("encoding", encoding).csv(path)
    text = F.substring_index(F.trim(F.col(f"`{date_col}`")), " ", 1)
    day = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy/M/d"))
    return df.select(day.alias("day"),
                     F.col(f"`{value_col}`").try_cast("double").alias("value"))


def read_price_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``open,high,low,close`` files, one per symbol; the file order
    is the series order, so ``seq`` is the 0-based line position and
    ``symbol`` the file name without extension."""
    lines = read_numbered_lines(spark, path).where(F.trim("line") != "")
    parts = F.split(F.trim("line"), ",")
    return lines.select(
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("symbol"),
        F.col("line_no").cast("long").alias("seq"),
        *[F.try_element_at(parts, F.lit(i + 1)).try_cast("double").alias(c)
          for i, c in enumerate(["open", "high", "low", "close"])])


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Files written by :func:`loomkit.sources.sinks.write_price_files`, one row per
    line: symbol and data set from the file's folder, ``line_no`` from 0 within the
    file, and the four prices, null where a field is empty."""
    def part(i: int) -> Column:
        name = F.regexp_extract("file_path", f"/{PRICE_FOLDER}=([^/,]*),([^/,]*)/[^/]*$", i)
        return F.url_decode(F.replace(name, F.lit("~"), F.lit("%")))

    prices = F.from_csv("line", F.lit("open double, high double, low double, close double"))
    return _numbered_lines(spark, path).select(
        part(1).alias("symbol"), part(2).alias("dataset"), "line_no", prices.alias("_p")).select(
        "symbol", "dataset", "line_no", "_p.*")


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Whole JSON documents as text, one row per file: ``(file_name, body)``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
