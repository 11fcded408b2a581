"""Bidding jobs against reference SQL, and laws of the bid plan."""

import pytest
from pyspark.sql import functions as F

from loomkit.plans.bidding import energy as en
from loomkit.plans.bidding import queries as q
from loomkit.plans.bidding import sql
from tests.conftest import assert_same

CASES = [
    ("ingest_meter_readings", sql.INGEST_METER_READINGS_SQL),
    ("ingest_bid_results", sql.INGEST_BID_RESULTS_SQL),
    ("next_day_slots", sql.NEXT_DAY_SLOTS_SQL),
    ("bid_cap_violations", sql.BID_CAP_VIOLATIONS_SQL),
    ("hourly_energy_balance", sql.HOURLY_ENERGY_BALANCE_SQL),
    ("next_day_load_profile", sql.NEXT_DAY_LOAD_PROFILE_SQL),
    ("bid_outcome_daily", sql.BID_OUTCOME_DAILY_SQL),
    ("bid_fill_rates", sql.BID_FILL_RATES_SQL),
    ("energy_market_value", sql.ENERGY_MARKET_VALUE_SQL),
    ("load_profile_replay", sql.LOAD_PROFILE_REPLAY_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, query):
    assert_same(getattr(q, name)(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, query):
    assert_same(getattr(q, name)(spark, odd_dir), odd_dir, query)


def test_conflicting_readings_are_null(spark):
    # Made-up readings: two different consumption values for one hour.
    rows = [(1, "consumption", "2024-03-01 00:00:00", 1.0),
            (1, "consumption", "2024-03-01 00:00:00", 2.0),
            (1, "generation", "2024-03-01 00:00:00", 0.5),
            (1, "generation", "2024-03-01 00:00:00", 0.5)]
    df = spark.createDataFrame(rows, "household_id long, measure string, reading_time string, "
                               "value double").withColumn("reading_time",
                                                          F.to_timestamp_ntz("reading_time"))
    tagged = en.hourly_meter_tagged(df).collect()
    clean = [r for r in tagged if r["status"] == "clean"]
    assert len(clean) == 1 and clean[0]["consumption"] is None and clean[0]["generation"] == 0.5
    assert [r["reason"] for r in tagged if r["status"] != "clean"] == ["conflicting_consumption"]


def test_bid_plan_laws(spark, sf_small):
    plan = q.next_day_bids(spark, sf_small)
    per_day = plan.groupBy("household_id", F.to_date("time")).count()
    assert per_day.where(F.col("count") > 100).count() == 0
    assert plan.where(~F.col("action").isin("buy", "sell") | (F.col("target_volume") <= 0)
                      | (F.col("target_price") <= 0)).count() == 0
    slots = q.next_day_slots(spark, sf_small).select("household_id", F.col("slot").alias("time"))
    assert plan.join(slots, ["household_id", "time"], "left_anti").count() == 0
