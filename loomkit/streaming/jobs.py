"""Streaming jobs over raw tables read as file streams.

Each job takes a source folder (new Parquet files are new arrivals), a sink
folder and a checkpoint folder; stopping and starting again with the same
folders resumes from the checkpoint without loss or repeats."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomkit.plans.bidding import energy as en
from loomkit.plans.trading import bars as bx
from loomkit.sources.tables import SCHEMAS
from loomkit.streaming.upsert_log import batch_writer, latest_rows

HOURLY_SCHEMA = "household_id long, reading_time timestamp_ntz, consumption double, generation double, net double"


def file_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None) -> DataFrame:
    """File stream of ``path``: a folder of Parquet files, or a single Parquet
    file (streamed through its parent folder with a name filter)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()  # Spark also reaches remote stores
    if len(files) == 1 and unquote(files[0]).endswith("/".join(path.split("/")[-2:])):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_meter_balance(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly energy balance as readings arrive.

    The per-(household, hour) sets of distinct values of each measure live in
    the checkpointed state store, so late readings always land; each trigger
    emits the changed hours (update mode) into an upsert log.  No watermark:
    no reading is ever dropped for lateness."""
    readings = file_stream(spark, "meter_readings", source, files_per_batch)
    agg = readings.groupBy("household_id", "reading_time").agg(
        F.collect_set(F.when(F.col("measure") == en.CONSUMPTION, F.col("value"))).alias("_c"),
        F.collect_set(F.when(F.col("measure") == en.GENERATION, F.col("value"))).alias("_g"))

    def one(a: str):
        return F.when(F.size(a) == 1, F.element_at(a, 1))

    rows = agg.select("household_id", "reading_time", one("_c").alias("consumption"),
                      one("_g").alias("generation"))
    rows = rows.withColumn("net", F.col("generation") - F.col("consumption"))
    writer = (rows.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def meter_balance_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["household_id", "reading_time"], HOURLY_SCHEMA)


def start_bar_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append each bar once, at its first arrival however late.

    Seen (symbol, seq) keys are kept in the state store (no watermark, since
    late bars must still be written); inconsistent bars go to the
    ``status=quarantine`` partition of the same exactly-once file sink."""
    bars = file_stream(spark, "price_bars", source, files_per_batch)
    first = bars.dropDuplicates(["symbol", "seq"]).select(*bx.BAR_COLUMNS)
    reason = bx.inconsistency(F.col("high"), F.col("low"), F.col("open"), F.col("close"))
    tagged = first.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    writer = (tagged.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .partitionBy("status"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def bar_table(spark: SparkSession, sink: str) -> DataFrame:
    kinds = T.StructType([SCHEMAS["price_bars"][c] for c in bx.BAR_COLUMNS]).add("status", "string")
    return spark.read.schema(kinds).parquet(sink).where(F.col("status") == "clean").select(*bx.BAR_COLUMNS)
