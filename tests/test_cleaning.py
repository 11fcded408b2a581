"""Cleaning jobs keep what they reject, and give the full schema for no rows."""

import pytest
from pyspark.sql import functions as F

from loomkit.operators import stats
from loomkit.plans.bidding import energy
from loomkit.plans.bidding import queries as bidding
from loomkit.plans.forecast import prep
from loomkit.plans.forecast import queries as forecast
from loomkit.plans.trading import queries as trading
from loomkit.sources import read_table


@pytest.mark.parametrize("job, table", [
    (bidding.ingest_bid_results, "bid_results"), (bidding.ingest_meter_readings, "meter_readings"),
    (trading.ingest_price_bars, "price_bars"), (forecast.ingest_reserve_series, "reserve_readings")])
def test_empty_input_gives_no_rows_and_the_same_schema(spark, sf_tiny, tmp_path, job, table):
    read_table(spark, sf_tiny, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    empty = job(spark, str(tmp_path))
    assert empty.dtypes == job(spark, sf_tiny).dtypes
    assert empty.count() == 0


def test_rejected_bid_keeps_its_status_text(spark, sf_tiny):
    odd = read_table(spark, sf_tiny, "bid_results").limit(3).withColumn("status", F.lit("paused"))
    rows = energy.tag_bid_results(odd).collect()
    assert rows and all(r["status"] == "quarantine" and r["status_text"] == "paused" for r in rows)


def test_bad_date_is_quarantined_even_without_a_value(spark):
    rows = spark.createDataFrame([(1, "soon", None, "MW"), (1, "2020/1/2", None, "MW"), (1, "2020/1/3", 1.0, "MW")],
                                 "grid_id long, day_text string, reserve double, unit string").withColumn(
        "loaded_at", F.lit("2022-01-01").cast("timestamp_ntz"))
    got = {r["day_text"]: r["status"] for r in prep.tag_reserve(rows).collect()}
    assert got == {"soon": "quarantine", "2020/1/3": "clean"}


def test_forecast_body_must_be_one_document(spark):
    whole = '{"cwbdata": {}}'
    bodies = [(whole, "clean"), (whole + " and more", "quarantine"), (whole + "," + whole, "quarantine"),
              (whole[:-1], "quarantine"), ("", "quarantine"), (None, "quarantine")]
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(bodies)], "grid_id long, body string").withColumn(
        "issued_at", F.lit("2022-01-01").cast("timestamp_ntz"))
    got = {r["grid_id"]: r["status"] for r in prep.tag_forecasts(rows).collect()}
    assert got == {i: status for i, (_, status) in enumerate(bodies)}


def test_dickey_fuller_p_values_join_at_the_switch_point():
    # Published quantiles of the statistic with a constant: 1%, 5%, 10% and 90%.
    for value, p in [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-0.44, 0.90)]:
        assert abs(stats.adf_pvalue(value) - p) < 0.01
    assert abs(stats.adf_pvalue(-1.6099) - stats.adf_pvalue(-1.6101)) < 0.01
