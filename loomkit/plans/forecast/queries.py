"""Forecast queries over a data folder (see :mod:`loomkit.plans`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.functions import minmax_scale
from loomkit.operators import sarima, series, stats, stored_sarima
from loomkit.operators.aggregates import pearson
from loomkit.plans.forecast import models, prep, replay
from loomkit.plans.output import stored
from loomkit.session import output_dir
from loomkit.sources import read_table
from loomkit.sources.sinks import CLEAN, write_series_csv


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.parse_station_blocks(_t(spark, data_dir, "station_log_lines"))


def area_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.daily_area_temperature(station_readings(spark, data_dir),
                                       _t(spark, data_dir, "weather_stations"))


def reserve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.daily_reserve(_t(spark, data_dir, "reserve_readings"))


def reserve_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_grid(reserve_series(spark, data_dir), ["grid_id"], "day", "reserve_mw")


def reserve_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null daily changes numbered per grid in day order (``t``)."""
    diffs = series.differences(reserve_grid(spark, data_dir), ["grid_id"], "day", "reserve_mw",
                               periods=(1,))
    return series.positions(diffs.where(F.col("diff_1").isNotNull()), ["grid_id"], "day")


def forecast_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.forecast_daily_mean(prep.flatten_forecasts(_t(spark, data_dir, "temp_forecasts")))


def ingest_station_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed block readings of the raw station logs, written as Parquet."""
    return stored(spark, station_readings(spark, data_dir), "station_readings")


def daily_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed temperature per area and day.  The logs are read once: readings
    are written by status, which sets the missing and unreadable ones apart, and
    the daily table is built from the usable part."""
    readings = station_readings(spark, data_dir).withColumn("status", prep.reading_status(F.col("temp_text")))
    usable = stored(spark, readings, "station_readings_by_status", partition_by=["status"]).where(
        F.col("status") == "usable")
    return stored(spark, prep.daily_area_temperature(usable, _t(spark, data_dir, "weather_stations")),
                  "daily_station_temperature")


def station_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: block readings that were usable, missing or unreadable."""
    return prep.station_quality(station_readings(spark, data_dir),
                                _t(spark, data_dir, "weather_stations"))


def ingest_reserve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reserve value per area and day in MW, latest extract winning;
    unparseable dates quarantined."""
    tagged = stored(spark, prep.tag_reserve(_t(spark, data_dir, "reserve_readings")), "reserve_readings_by_status",
                    partition_by=["status"])
    return stored(spark, prep.daily_from_tagged(tagged), "reserve_series")


def flatten_temperature_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat forecast temperatures; malformed documents quarantined."""
    tagged = prep.tag_forecasts(_t(spark, data_dir, "temp_forecasts")).withColumn(
        "body", F.when(F.col("status") != CLEAN, F.col("body")))  # parsed ones are kept as such
    parsed = stored(spark, tagged, "forecast_documents_by_status", partition_by=["status"])
    return stored(spark, prep.flatten_parsed(parsed), "forecast_temperatures")


def forecast_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast temperature per area, issue and day, pooling highs and lows."""
    return forecast_means(spark, data_dir)


def reserve_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's daily reserve on a full calendar from its first to its last day."""
    return reserve_grid(spark, data_dir)


def reserve_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of daily reserve: the latest known value at or before each calendar day."""
    return series.forward_fill(reserve_grid(spark, data_dir), ["grid_id"], "day", "reserve_mw")


def reserve_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly differences of each area's reserve."""
    return series.differences(reserve_grid(spark, data_dir), ["grid_id"], "day", "reserve_mw")


def reserve_series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with a value, first and last day and missing days per area."""
    return series.series_extent(reserve_series(spark, data_dir), ["grid_id"], "day")


def reserve_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month mean reserve per area, labelled by the month's last day."""
    return series.monthly_mean(reserve_series(spark, data_dir), ["grid_id"], "day", "reserve_mw")


def reserve_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reserve per area and weekday (Monday 0)."""
    return series.weekday_profile(reserve_series(spark, data_dir), ["grid_id"], "day", "reserve_mw")


def reserve_minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's daily reserve min-max scaled to its own range, with the bounds."""
    res = reserve_series(spark, data_dir)
    w = Window.partitionBy("grid_id")
    out = res.withColumn("y_min", F.min("reserve_mw").over(w)).withColumn(
        "y_max", F.max("reserve_mw").over(w))
    return out.select("grid_id", "day", "reserve_mw",
                      minmax_scale("reserve_mw", "y_min", "y_max").alias("scaled"), "y_min", "y_max")


def temperature_reserve_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily area temperature and reserve per area."""
    temps = area_temperature(spark, data_dir).withColumnRenamed("obs_date", "day")
    pairs = temps.join(reserve_series(spark, data_dir), ["grid_id", "day"])
    return pairs.groupBy("grid_id").agg(F.count(F.lit(1)).alias("shared_days"),
                                        pearson("mean_temp", "reserve_mw").alias("correlation"))


def top_correlated_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per area, the ``k`` stations whose daily temperature correlates most
    (signed) with the area's reserve; at least 3 shared days."""
    usable = prep.usable_readings(station_readings(spark, data_dir),
                                  _t(spark, data_dir, "weather_stations"))
    daily = usable.groupBy("grid_id", "station", F.col("obs_date").alias("day")).agg(
        F.avg("temperature").alias("temp"))
    pairs = daily.join(reserve_series(spark, data_dir), ["grid_id", "day"])
    corr = pairs.groupBy("grid_id", "station").agg(
        F.count(F.lit(1)).alias("shared_days"), pearson("temp", "reserve_mw").alias("correlation"))
    corr = corr.where((F.col("shared_days") >= 3) & F.col("correlation").isNotNull())
    w = Window.partitionBy("grid_id").orderBy(F.col("correlation").desc(), F.col("station"))
    ranked = corr.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("grid_id", F.col("rank").cast("int"), "station", "correlation",
                         "shared_days")


def temperature_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of scaled reserve on scaled temperature per area."""
    return models.regression_fit(area_temperature(spark, data_dir), reserve_series(spark, data_dir))


def temperature_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve predicted from the latest temperature forecast through the fitted line."""
    fit = temperature_regression_fit(spark, data_dir)
    return models.regression_forecast(fit, forecast_means(spark, data_dir))


def regression_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the temperature regression on the last eight shared days."""
    pred = models.regression_holdout(area_temperature(spark, data_dir),
                                     reserve_series(spark, data_dir))
    err = F.col("actual") - F.col("predicted")
    return pred.groupBy("grid_id").agg(
        F.first("n_train").cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mean_error"))


def reserve_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each area's daily reserve change at lags 1-40 with Bartlett
    bands."""
    return stats.acf(reserve_change(spark, data_dir), ["grid_id"], "t", "diff_1")


def reserve_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation (adjusted Yule-Walker) of the daily change at lags 1-40."""
    return stats.pacf(reserve_change(spark, data_dir), ["grid_id"], "t", "diff_1")


def reserve_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of the daily change per area, lag by AIC."""
    return stats.adf_test(reserve_change(spark, data_dir), ["grid_id"], "t", "diff_1")


def reserve_change_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, Jarque-Bera and Ljung-Box statistics of the daily change per area."""
    return stats.change_diagnostics(reserve_change(spark, data_dir), ["grid_id"], "t", "diff_1")


def reserve_sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (4,1,2)x(0,1,1,7) per area: coefficients, variance and AIC."""
    filled = models.filled_reserve(reserve_series(spark, data_dir))
    return sarima.fit_by_key(filled, ["grid_id"], "day", "reserve_mw")


def reserve_sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecast per area: eight days after the series end, first dropped."""
    filled = models.filled_reserve(reserve_series(spark, data_dir))
    return sarima.forecast_by_key(filled, ["grid_id"], "day", "reserve_mw", steps=8, skip=1)


def reserve_sarima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step fitted values and fitted-minus-actual residuals after ten days."""
    filled = models.filled_reserve(reserve_series(spark, data_dir))
    return sarima.fitted_by_key(filled, ["grid_id"], "day", "reserve_mw", warmup=10)


def reserve_stored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven days of reserve per area from stored seasonal ARIMA parameters."""
    filled = models.filled_reserve(reserve_series(spark, data_dir))
    return stored_sarima.stored_forecast(filled, _t(spark, data_dir, "sarima_parameters"))


def reserve_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostics of the seasonal model's residuals under stored parameters."""
    filled = models.filled_reserve(reserve_series(spark, data_dir))
    return stored_sarima.residual_diagnostics(stored(spark, stored_sarima.stored_residuals(
        filled, _t(spark, data_dir, "sarima_parameters")), "reserve_residuals"))


def reserve_hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day blended forecast per area, stored and written as CSV
    (``date,operating_reserve(MW)`` per area folder)."""
    blend = models.hybrid_forecast(area_temperature(spark, data_dir),
                                   reserve_series(spark, data_dir), forecast_means(spark, data_dir))
    kept = stored(spark, blend, "reserve_hybrid_forecast")
    write_series_csv(kept, output_dir(spark, "reserve_hybrid_forecast_csv"), key_cols=["grid_id"])
    return kept


def reserve_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-day hold-out RMSE of the seasonal forecast and of the blend per area."""
    return models.holdout_backtest(area_temperature(spark, data_dir),
                                   reserve_series(spark, data_dir))


def weekly_forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors by day ahead of every past week's reserve forecast, each made from what was
    known then: temperature regression, seasonal model and their blend."""
    replayed = replay.replayed_forecasts(
        stored(spark, area_temperature(spark, data_dir), "replay_temperature"),
        stored(spark, reserve_series(spark, data_dir), "replay_reserve"),
        stored(spark, forecast_means(spark, data_dir), "replay_forecasts"), _t(spark, data_dir, "sarima_parameters"))
    return replay.errors_by_lead(replayed)


def roc_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly city temperatures per area from Minguo month text, from Minguo year 108."""
    return prep.roc_monthly_table(_t(spark, data_dir, "city_month_temperatures"), "month_text", prep.CITIES, ["grid_id"])


def monthly_temperature_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly city temperatures beside monthly mean reserve, on one scale, with their
    correlation per area: whether temperature drives reserve."""
    temps = roc_monthly_temperature(spark, data_dir).groupBy("grid_id", F.last_day("month_start").alias("month_end"))
    temps = temps.agg(F.try_divide(F.sum("city_total"), F.sum("city_values")).alias("mean_temp")).where("mean_temp is not null")
    both = temps.join(reserve_monthly_mean(spark, data_dir).drop("days"), ["grid_id", "month_end"])
    area = Window.partitionBy("grid_id")

    def scaled(name: str):
        return minmax_scale(F.col(name), F.min(name).over(area), F.max(name).over(area))

    drives = both.groupBy("grid_id").agg(pearson("mean_temp", "mean_mw").alias("correlation"))
    return both.select("grid_id", "month_end", "mean_temp", "mean_mw", scaled("mean_temp").alias("temp_scaled"),
                       scaled("mean_mw").alias("reserve_scaled")).join(drives, "grid_id")
