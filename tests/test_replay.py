"""The forecast replay against models refitted for every issue, and the monthly table.
All series are made up for the tests."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.operators import stored_sarima
from loomkit.plans.forecast import prep, replay

FIRST = date(2020, 1, 1)
PARAMETERS = [0.3, -0.1, 0.05, 0.1, -0.4, 0.1, -0.6]


def made_up_series(days=430):
    """Reserve with missing days, temperatures with others, and weekly issues."""
    rng = np.random.default_rng(8)
    day = [FIRST + timedelta(days=i) for i in range(days)]
    reserve = {d: float(x) for d, x in zip(day, 900 + np.cumsum(rng.normal(0, 9, days))) if rng.random() > 0.05 or d == FIRST}
    temps = {d: float(x) for d, x in zip(day, rng.normal(25, 5, days)) if rng.random() > 0.1}
    issues = {d: [(d + timedelta(days=k), float(rng.normal(25, 5))) for k in range(0, 9)] for d in day[340::7]}
    return reserve, temps, issues


def replayed(spark, reserve, temps, issues):
    return {(r["issued_at"].date(), r["lead"]): r for r in replay.replayed_forecasts(
        spark.createDataFrame([(1, d, x) for d, x in temps.items()] + [(2, FIRST, 1.0)], "grid_id long, obs_date date, mean_temp double"),
        spark.createDataFrame([(1, d, x) for d, x in reserve.items()], "grid_id long, day date, reserve_mw double"),
        spark.createDataFrame([(1, datetime(d.year, d.month, d.day, 17), day, x) for d, ahead in issues.items() for day, x in ahead],
                              "grid_id long, issued_at timestamp_ntz, forecast_date date, mean_temp double"),
        spark.createDataFrame([(1, *PARAMETERS)], ["grid_id", *stored_sarima.PARAMETERS])).collect()}


def test_replay_equals_a_fit_for_every_issue(spark):
    reserve, temps, issues = made_up_series()
    got, wanted = replayed(spark, reserve, temps, issues), 0
    for issued, ahead in issues.items():
        if (issued - FIRST).days < 365:
            continue
        known, filled = {d: x for d, x in reserve.items() if d <= issued}, []
        for i in range((issued - FIRST).days + 1):
            filled.append(known.get(FIRST + timedelta(days=i), filled[-1] if filled else None))
        _, seasonal = stored_sarima.replay(np.array(filled), np.array(PARAMETERS), 7)
        shared = [(temps[d], x) for d, x in known.items() if d in temps]
        slope, intercept = np.polyfit(*np.array(shared).T, 1)
        for day, temp in ahead:
            lead = (day - issued).days
            if 1 <= lead <= 7 and day in reserve:
                row, wanted = got[issued, lead], wanted + 1
                assert row["regression"] == pytest.approx(intercept + slope * temp)
                assert row["seasonal"] == pytest.approx(seasonal[lead - 1])
                assert row["blend"] == pytest.approx((row["regression"] + row["seasonal"]) / 2)
                assert row["actual"] == reserve[day]
    assert wanted == len(got) > 40


def test_later_values_change_no_earlier_forecast(spark):
    reserve, temps, issues = made_up_series()
    turn = FIRST + timedelta(days=400)
    before = replayed(spark, reserve, temps, issues)
    after = replayed(spark, {d: x if d <= turn else 5 * x for d, x in reserve.items()},
                     {d: x if d <= turn else -x for d, x in temps.items()}, issues)
    early = [k for k in before if k[0] <= turn]
    assert early and all(before[k][x] == after[k][x] for k in early for x in ("regression", "seasonal", "blend"))


def test_no_rows_without_input(spark):
    assert not replayed(spark, *made_up_series(100))


def test_monthly_table_leaves_out_yearly_means(spark):
    rows = [(1, "107年 12月", 20.0, None), (1, "108年 1月", 10.0, 14.0), (1, "108年01月", 10.0, 14.0),
            (1, "108年 平均", 9.0, 9.0), (1, "110年 7月", None, 30.0), (1, "110年 8月", None, None), (1, None, 1.0, 1.0)]
    wide = spark.createDataFrame(rows, "grid_id long, period string, c1 double, c2 double")
    got = prep.roc_monthly_table(wide, "period", ["c1", "c2"], ["grid_id"]).select("year", "month", "mean_temp")
    assert sorted(map(tuple, got.collect())) == [(2019, 1, 12.0), (2021, 7, 30.0), (2021, 8, None)]
    assert got.where(F.col("month").isNull()).count() == 0
