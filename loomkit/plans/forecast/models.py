"""Temperature regression of reserve, its hold-out check, and the blended
forecast with the seasonal model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions import minmax_scale, minmax_unscale
from loomkit.operators import sarima
from loomkit.operators.aggregates import rmse
from loomkit.operators.series import calendar_grid, forward_fill


def _line(pairs: DataFrame) -> DataFrame:
    """Least-squares line of ``ys`` on ``xs`` per grid (null when fewer than
    two days or ``xs`` constant); r2 = 1 - SSE/SST (null when SST is 0)."""
    agg = pairs.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("xs", "ys").alias("_cxy"),
        F.var_pop("xs").alias("_vx"), F.var_pop("ys").alias("_vy"),
        F.avg("xs").alias("_mx"), F.avg("ys").alias("_my"),
        F.first("t_min").alias("t_min"), F.first("t_max").alias("t_max"),
        F.first("y_min").alias("y_min"), F.first("y_max").alias("y_max"))
    ok = (F.col("n_days") >= 2) & (F.col("_vx") != 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    out = agg.withColumn("slope", slope)
    out = out.withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    r2 = F.when(ok & (F.col("_vy") != 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return out.withColumn("r2", r2).select("grid_id", "n_days", "slope", "intercept", "r2",
                                           "t_min", "t_max", "y_min", "y_max")


def regression_fit(temps: DataFrame, reserve: DataFrame) -> DataFrame:
    """Scaled reserve on scaled observed temperature per grid; bounds over
    all of the grid's temperature days and reserve days respectively."""
    tb = temps.groupBy("grid_id").agg(F.min("mean_temp").alias("t_min"),
                                      F.max("mean_temp").alias("t_max"))
    yb = reserve.groupBy("grid_id").agg(F.min("reserve_mw").alias("y_min"),
                                        F.max("reserve_mw").alias("y_max"))
    shared = temps.select("grid_id", F.col("obs_date").alias("day"), "mean_temp").join(
        reserve, ["grid_id", "day"])
    pairs = shared.join(tb, "grid_id").join(yb, "grid_id").select(
        "grid_id", "t_min", "t_max", "y_min", "y_max",
        minmax_scale("mean_temp", "t_min", "t_max").alias("xs"),
        minmax_scale("reserve_mw", "y_min", "y_max").alias("ys"))
    return _line(pairs)


def predict_mw() -> F.Column:
    xs = minmax_scale("mean_temp", "t_min", "t_max")
    return minmax_unscale(F.col("intercept") + F.col("slope") * xs, "y_min", "y_max")


def regression_forecast(fit: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Prediction for each day of the latest forecast issue per grid."""
    latest = forecasts.groupBy("grid_id").agg(F.max("issued_at").alias("issued_at"))
    rows = forecasts.join(latest, ["grid_id", "issued_at"]).join(
        fit.where(F.col("slope").isNotNull()), "grid_id")
    return rows.select("grid_id", "issued_at", "forecast_date", "mean_temp",
                       predict_mw().alias("predicted_mw"))


def regression_holdout(temps: DataFrame, reserve: DataFrame, test_days: int = 8,
                       min_days: int = 10) -> DataFrame:
    """Fit on all but the last ``test_days`` shared days, predict those."""
    shared = temps.select("grid_id", F.col("obs_date").alias("day"), "mean_temp").join(
        reserve, ["grid_id", "day"])
    w = Window.partitionBy("grid_id")
    ranked = shared.withColumn("_back", F.row_number().over(w.orderBy(F.col("day").desc()))) \
                   .withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_days)
    train = ranked.where(F.col("_back") > test_days)
    test = ranked.where(F.col("_back") <= test_days)
    bounds = train.groupBy("grid_id").agg(
        F.min("mean_temp").alias("t_min"), F.max("mean_temp").alias("t_max"),
        F.min("reserve_mw").alias("y_min"), F.max("reserve_mw").alias("y_max"),
        F.count(F.lit(1)).alias("n_train"))
    pairs = train.join(bounds, "grid_id").select(
        "grid_id", "t_min", "t_max", "y_min", "y_max",
        minmax_scale("mean_temp", "t_min", "t_max").alias("xs"),
        minmax_scale("reserve_mw", "y_min", "y_max").alias("ys"))
    fit = _line(pairs).join(bounds.select("grid_id", "n_train"), "grid_id")
    scored = test.join(fit.drop("n_days"), "grid_id").withColumn("predicted", predict_mw())
    return scored.select("grid_id", "day", "n_train", F.col("reserve_mw").alias("actual"),
                         "predicted")


def filled_reserve(reserve: DataFrame) -> DataFrame:
    """The daily reserve on a full calendar, gaps carried forward, as the
    seasonal model needs an unbroken series."""
    grid = calendar_grid(reserve, ["grid_id"], "day", "reserve_mw")
    return forward_fill(grid, ["grid_id"], "day", "reserve_mw").select("grid_id", "day", "reserve_mw")


def forecast_targets(fit: DataFrame, forecasts: DataFrame, filled: DataFrame) -> DataFrame:
    """Per grid, the days to forecast (those of its latest temperature
    forecast issue) and where the seasonal model's training ends: two days
    before the first target (the first forecast step is dropped) or at the
    series end if that is earlier."""
    reg = regression_forecast(fit, forecasts)
    span = reg.groupBy("grid_id").agg(F.min("forecast_date").alias("first_target"),
                                      F.max("forecast_date").alias("last_target"))
    ends = filled.groupBy("grid_id").agg(F.max("day").alias("series_end"))
    plan = span.join(ends, "grid_id").withColumn(
        "train_end", F.least(F.col("series_end"), F.date_sub("first_target", 2)))
    return plan.withColumn("steps", F.datediff("last_target", "train_end").cast("int")), reg


def hybrid_forecast(temps: DataFrame, reserve: DataFrame, forecasts: DataFrame,
                    weight: float = 0.5) -> DataFrame:
    """Blend of the regression forecast and the seasonal forecast on the
    latest issue's days: ``weight * regression + (1 - weight) * seasonal``."""
    fit = regression_fit(temps, reserve)
    filled = filled_reserve(reserve)
    plan, reg = forecast_targets(fit, forecasts, filled)
    seasonal = sarima.forecast_by_key(filled, ["grid_id"], "day", "reserve_mw",
                                      ends=plan, skip=1)
    both = reg.select("grid_id", F.col("forecast_date").alias("day"), "predicted_mw").join(
        seasonal.select("grid_id", "day", F.col("forecast").alias("sarima_mw")), ["grid_id", "day"])
    return both.select("grid_id", "day", F.col("predicted_mw").alias("regression_mw"), "sarima_mw",
                       (F.lit(weight) * F.col("predicted_mw") +
                        F.lit(1.0 - weight) * F.col("sarima_mw")).alias("reserve_mw"))


def holdout_backtest(temps: DataFrame, reserve: DataFrame, test_days: int = 8,
                     weight: float = 0.5) -> DataFrame:
    """RMSE of the seasonal forecast, the regression and their blend, all over
    each grid's last ``test_days`` days with both a temperature and a reserve.
    Neither model learns from these days or later ones."""
    reg = regression_holdout(temps, reserve, test_days=test_days)
    ends = reg.groupBy("grid_id").agg(F.date_sub(F.min("day"), 1).alias("train_end"),
                                      F.max("day").alias("_last")).select(
        "grid_id", "train_end", F.datediff("_last", "train_end").cast("int").alias("steps"))
    seasonal = sarima.forecast_by_key(filled_reserve(reserve), ["grid_id"], "day", "reserve_mw",
                                      ends=ends, skip=0)
    joined = seasonal.select("grid_id", "day", "forecast").join(
        reg.select("grid_id", "day", "actual", "predicted"), ["grid_id", "day"])
    blend = F.lit(weight) * F.col("predicted") + F.lit(1.0 - weight) * F.col("forecast")
    return joined.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("test_days"),
        rmse("actual", "forecast").alias("sarima_rmse"),
        rmse("actual", blend).alias("blend_rmse"),
        rmse("actual", "predicted").alias("regression_rmse"))
