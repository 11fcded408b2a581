"""Streaming and incremental queries over a data folder.

Each call streams the folder's table into fresh sink and checkpoint folders
below the shared output folder, runs until the available input is consumed
and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.plans.forecast import upsert
from loomkit.session import output_dir
from loomkit.sources import read_table
from loomkit.sources.tables import table_path
from loomkit.streaming import forecast_accuracy, jobs, trader


def stream_meter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly energy balance kept up to date by a stream, late readings included."""
    base = output_dir(spark, "stream_meter_balance")
    q = jobs.start_meter_balance(spark, table_path(data_dir, "meter_readings"),
                                 f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.meter_balance_table(spark, f"{base}/table")


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars appended by a stream, each (symbol, seq) once at first arrival."""
    base = output_dir(spark, "stream_bar_ingest")
    q = jobs.start_bar_ingest(spark, table_path(data_dir, "price_bars"),
                              f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.bar_table(spark, f"{base}/table")


def stream_temperature_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of temperature forecasts per area, issue and day, kept up to date by a
    stream of forecasts and station logs."""
    base = output_dir(spark, "stream_temperature_accuracy")
    q = forecast_accuracy.start_forecast_accuracy(
        spark, table_path(data_dir, "temp_forecasts"), table_path(data_dir, "station_log_lines"),
        read_table(spark, data_dir, "weather_stations"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return forecast_accuracy.accuracy_table(spark, f"{base}/table")


def reserve_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve extracts merged one at a time into a kept daily table, newest winning."""
    base = output_dir(spark, "reserve_series_upsert")
    return upsert.merge_extracts(spark, read_table(spark, data_dir, "reserve_readings"), base)


def stream_trade_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sequence model on the training bars, then run the streaming
    trader over the bar table; returns the actions written by the stream."""
    from loomkit.plans.trading import model as mdl
    from loomkit.plans.trading import queries as trading
    params, _ = mdl.fit(trading.window_samples(spark, data_dir))
    base = output_dir(spark, "stream_trade_actions")
    bars = jobs.file_stream(spark, "price_bars", table_path(data_dir, "price_bars"), None)
    trader.start(spark, bars, params, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(trader.ACTION_SCHEMA).parquet(f"{base}/table")
