"""Forecast jobs against their reference SQL and brute-force checks."""

import pytest

from loomkit.plans.forecast import queries as q
from loomkit.plans.forecast import sql
from tests.conftest import assert_same

CASES = [
    ("ingest_station_logs", sql.INGEST_STATION_LOGS_SQL),
    ("daily_station_temperature", sql.DAILY_STATION_TEMPERATURE_SQL),
    ("station_reading_quality", sql.STATION_READING_QUALITY_SQL),
    ("ingest_reserve_series", sql.INGEST_RESERVE_SERIES_SQL),
    ("flatten_temperature_forecasts", sql.FLATTEN_TEMPERATURE_FORECASTS_SQL),
    ("forecast_daily_temperature", sql.FORECAST_DAILY_TEMPERATURE_SQL),
    ("reserve_daily_grid", sql.RESERVE_DAILY_GRID_SQL),
    ("reserve_forward_fill", sql.RESERVE_FORWARD_FILL_SQL),
    ("reserve_differences", sql.RESERVE_DIFFERENCES_SQL),
    ("reserve_series_extent", sql.RESERVE_SERIES_EXTENT_SQL),
    ("reserve_monthly_mean", sql.RESERVE_MONTHLY_MEAN_SQL),
    ("monthly_temperature_reserve", sql.MONTHLY_TEMPERATURE_RESERVE_SQL),
    ("reserve_weekday_profile", sql.RESERVE_WEEKDAY_PROFILE_SQL),
    ("reserve_minmax_scaling", sql.RESERVE_MINMAX_SCALING_SQL),
    ("temperature_reserve_correlation", sql.TEMPERATURE_RESERVE_CORRELATION_SQL),
    ("top_correlated_stations", sql.TOP_CORRELATED_STATIONS_SQL),
    ("temperature_regression_fit", sql.TEMPERATURE_REGRESSION_FIT_SQL),
    ("temperature_regression_forecast", sql.TEMPERATURE_REGRESSION_FORECAST_SQL),
    ("regression_holdout_rmse", sql.REGRESSION_HOLDOUT_RMSE_SQL),
    ("reserve_acf", sql.RESERVE_ACF_SQL),
    ("reserve_change_diagnostics", sql.RESERVE_CHANGE_DIAGNOSTICS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, query):
    assert_same(getattr(q, name)(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, query):
    assert_same(getattr(q, name)(spark, odd_dir), odd_dir, query)
