"""Temperature forecasts checked against observations while both keep arriving.

One query reads both sources.  Station log lines are gathered into blocks in the
checkpointed state store; usable readings and forecast temperatures are then kept in
two tables beside the result.  A batch touches only the areas and days that it brought
something new for, and replaces their rows in the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomkit.plans.forecast import prep
from loomkit.streaming.jobs import file_stream
from loomkit.streaming.upsert_log import batch_writer, latest_rows

READING = "station string, observed_at string, temperature double, grid_id long, day date"
FORECAST = ("grid_id long, issued_at timestamp_ntz, location_name string, element string, day date, "
            "temperature double")
ACCURACY = ("grid_id long, issued_at timestamp_ntz, forecast_date date, lead int, forecast_temp double, "
            "observed_temp double, error double")
KEY = ["grid_id", "issued_at", "forecast_date"]


def compare(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean forecast of each area, issue and day beside the observed mean of that day."""
    pairs = forecasts.withColumnRenamed("mean_temp", "forecast_temp").join(
        observed.select("grid_id", F.col("obs_date").alias("forecast_date"),
                        F.col("mean_temp").alias("observed_temp")), ["grid_id", "forecast_date"])
    return pairs.select(*KEY, F.date_diff("forecast_date", F.to_date("issued_at")).alias("lead"),
                        "forecast_temp", "observed_temp",
                        F.round(F.col("forecast_temp") - F.col("observed_temp"), 6).alias("error"))


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows with a day, and their month, by which the kept tables are divided.  A batch
    adds at most one file per day, however many tasks it has."""
    return rows.where(F.col("day").isNotNull()).withColumn(
        "month", F.date_format("day", "yyyy-MM")).repartition("month", "day")


def _merge_batch(sink: str, stations: DataFrame):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()  # its state is updated once for both writes
        readings = prep.usable_readings(batch.where("station IS NOT NULL"), stations)
        batch_writer(f"{sink}/readings", ["month"])(
            _by_month(readings.withColumnRenamed("obs_date", "day")), batch_id)
        flat = prep.flatten_forecasts(batch.where("body IS NOT NULL")).where("temperature IS NOT NULL")
        batch_writer(f"{sink}/forecasts", ["month"])(
            _by_month(flat.withColumnRenamed("forecast_date", "day")), batch_id)
        batch.unpersist()

        place = ["grid_id", "month", "day"]
        kept = [spark.read.schema(f"{kinds}, batch_id long, month string").parquet(f"{sink}/{name}")
                for name, kinds in (("readings", READING), ("forecasts", FORECAST))]
        new = [table.where(F.col("batch_id") == batch_id).select(*place) for table in kept]
        changed = new[0].union(new[1]).distinct()
        observed, forecast = (table.join(changed, place, "left_semi").drop("batch_id", "month").distinct()
                              for table in kept)
        rows = compare(prep.forecast_daily_mean(forecast.withColumnRenamed("day", "forecast_date")),
                       prep.daily_observed_mean(observed.withColumnRenamed("day", "obs_date")))
        batch_writer(f"{sink}/accuracy")(rows, batch_id)
    return merge


def start_forecast_accuracy(spark: SparkSession, forecasts: str, station_lines: str, stations: DataFrame,
                            sink: str, checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the accuracy table below ``sink`` up to date.  Nothing is too late: a block
    may fill up, and a day's mean may change, at any time.  Starting again with the same
    folders goes on where the last run stopped."""
    blocks = prep.parse_station_blocks(file_stream(spark, "station_log_lines", station_lines, files_per_batch))
    documents = file_stream(spark, "temp_forecasts", forecasts, files_per_batch)
    writer = (blocks.unionByName(documents, allowMissingColumns=True).writeStream.outputMode("update")
              .foreachBatch(_merge_batch(sink, stations)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def accuracy_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, f"{sink}/accuracy", KEY, ACCURACY)
