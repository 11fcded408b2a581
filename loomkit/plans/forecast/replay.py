"""Replay of past forecasts: what each issue's forecast would have been when it was
made, beside what then happened.

Nothing is fitted anew for an issue.  The temperature regression's sums run along the
days, and an issue takes the line as it stood on its day.  The seasonal model passes once
over each series and goes ahead from its state on every issue day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.aggregates import rmse
from loomkit.operators.stored_sarima import PARAMETERS, START, forecasts_from
from loomkit.plans.forecast.models import filled_reserve
from loomkit.session import ship_package


def lines_as_of(temps: DataFrame, reserve: DataFrame, issues: DataFrame) -> DataFrame:
    """``issues`` (``grid_id``, ``issued_on``) with the least-squares line of reserve on
    temperature over the shared days up to then: ``slope``, ``mean_x`` and ``mean_y``.
    The slope is null before two days with different temperatures."""
    shared = temps.select("grid_id", F.col("obs_date").alias("day"), F.col("mean_temp").alias("x")).join(
        reserve.select("grid_id", "day", F.col("reserve_mw").alias("y")), ["grid_id", "day"])
    so_far = Window.partitionBy("grid_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spread = F.var_pop("x").over(so_far)
    line = F.struct(F.when(spread > 0, F.covar_pop("x", "y").over(so_far) / spread).alias("slope"),
                    F.avg("x").over(so_far).alias("mean_x"), F.avg("y").over(so_far).alias("mean_y"))
    steps = shared.select("grid_id", "day", line.alias("line"), F.lit(False).alias("issue"))
    days = issues.distinct().select("grid_id", F.col("issued_on").alias("day"),
                                    F.lit(None).cast(steps.schema["line"].dataType).alias("line"), F.lit(True).alias("issue"))
    known = F.last("line", ignorenulls=True).over(Window.partitionBy("grid_id").orderBy("day", "issue").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return steps.unionByName(days).withColumn("known", known).where("issue").select(
        "grid_id", F.col("day").alias("issued_on"), "known.*")


def seasonal_as_of(filled: DataFrame, parameters: DataFrame, issues: DataFrame, days: int) -> DataFrame:
    """The seasonal model's forecasts (``grid_id``, ``issued_on``, ``lead``,
    ``seasonal``) for 1 to ``days`` days after each issue day within the series."""
    def run(series: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["grid_id", "issued_on", "lead", "seasonal"]
        if series.empty or asked.empty:
            return pd.DataFrame(columns=columns)
        series = series.sort_values("day")
        first = pd.Timestamp(series["day"].iloc[0])
        known = (pd.to_datetime(asked["issued_on"]) - first).dt.days.to_numpy() + 1
        usable = (known >= START) & (known <= len(series))
        ahead = forecasts_from(series["reserve_mw"].to_numpy(float), series[PARAMETERS].iloc[0].to_numpy(float),
                               known[usable], days)
        return pd.DataFrame(dict(zip(columns, (
            series["grid_id"].iloc[0], np.repeat(asked["issued_on"].to_numpy()[usable], days),
            np.tile(np.arange(1, days + 1), len(ahead)), ahead.ravel()))))

    ship_package(filled.sparkSession)
    return filled.join(parameters, "grid_id").groupBy("grid_id").cogroup(issues.distinct().groupBy("grid_id")).applyInPandas(
        run, "grid_id long, issued_on date, lead int, seasonal double")


def replayed_forecasts(temps: DataFrame, reserve: DataFrame, forecasts: DataFrame, parameters: DataFrame,
                       history: int = 365, days: int = 7) -> DataFrame:
    """One row per issue of a temperature forecast and day ahead (``lead``) for which both
    models have a forecast and the ``actual`` reserve is known.  Issues count from
    ``history`` days after an area's first reserve day.  No value dated after the issue
    enters its forecasts."""
    began = reserve.groupBy("grid_id").agg(F.min("day").alias("began"))
    asked = forecasts.withColumn("issued_on", F.to_date("issued_at")).withColumn(
        "lead", F.datediff("forecast_date", "issued_on")).where(F.col("lead").between(1, days))
    asked = asked.join(began, "grid_id").where(F.datediff("issued_on", "began") >= history)
    issues = asked.select("grid_id", "issued_on")
    seasonal = seasonal_as_of(filled_reserve(reserve), parameters, issues, days)
    actual = reserve.select("grid_id", F.col("day").alias("forecast_date"), F.col("reserve_mw").alias("actual"))
    joined = (asked.join(lines_as_of(temps, reserve, issues), ["grid_id", "issued_on"])
              .join(seasonal, ["grid_id", "issued_on", "lead"]).join(actual, ["grid_id", "forecast_date"]))
    regression = F.col("mean_y") + F.col("slope") * (F.col("mean_temp") - F.col("mean_x"))
    return (joined.withColumn("regression", regression)
            .withColumn("blend", (F.col("regression") + F.col("seasonal")) / 2)
            .where("regression is not null and seasonal is not null and actual is not null")
            .select("grid_id", "issued_at", "forecast_date", "lead", "regression", "seasonal", "blend", "actual"))


def errors_by_lead(replayed: DataFrame) -> DataFrame:
    """Root mean square error of both models and their blend per area and day ahead."""
    return replayed.groupBy("grid_id", "lead").agg(
        F.count("*").alias("forecasts"), *[rmse("actual", x).alias(f"{x}_rmse") for x in ("regression", "seasonal", "blend")])
