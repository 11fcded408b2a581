"""Bidding queries over a data folder (see :mod:`loomkit.plans`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.plans.bidding import energy as en
from loomkit.plans.output import stored, stored_clean
from loomkit.session import output_dir
from loomkit.sources import read_table
from loomkit.sources.sinks import write_bids_csv


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly meter table with both measures; conflicting readings quarantined."""
    tagged = en.hourly_meter_tagged(_t(spark, data_dir, "meter_readings"))
    return stored_clean(spark, tagged, "meter_hourly",
                        ["household_id", "reading_time", en.CONSUMPTION, en.GENERATION])


def ingest_bid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid results with fill states; unknown statuses quarantined."""
    tagged = en.tag_bid_results(_t(spark, data_dir, "bid_results"))
    return stored_clean(spark, tagged, "bid_results", en.BID_COLUMNS)


def next_day_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 hourly slots of the day after each household's last meter reading."""
    return en.next_day_slots(_t(spark, data_dir, "meter_readings"))


def bid_cap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids per household and day, flagged when over the market's limit of 100."""
    return en.bid_cap_violations(_t(spark, data_dir, "bid_results"))


def hourly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation minus consumption per household and hour."""
    return en.energy_balance(en.hourly_meter(_t(spark, data_dir, "meter_readings")))


def next_day_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption and generation per next-day hour over the last seven days."""
    readings = _t(spark, data_dir, "meter_readings")
    return en.load_profile(en.hourly_meter(readings), en.next_day_slots(readings))


def load_profile_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the load profile over every past day, as a bid plan would have used it."""
    return en.profile_errors(en.hourly_meter(_t(spark, data_dir, "meter_readings")))


def bid_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and day: counts by fill state, volumes bought and sold, traded price."""
    return en.outcome_daily(en.bid_results_clean(_t(spark, data_dir, "bid_results")))


def next_day_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly buy and sell bids per household from the last seven
    days of readings and past traded prices, stored and written as bid
    CSV files sorted by household."""
    readings = _t(spark, data_dir, "meter_readings")
    profile = en.load_profile(en.hourly_meter(readings), en.next_day_slots(readings))
    plan = en.bid_plan(profile, en.bid_results_clean(_t(spark, data_dir, "bid_results")))
    kept = stored(spark, plan, "next_day_bids")
    write_bids_csv(kept, output_dir(spark, "next_day_bids_csv"))
    return kept


def bid_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate and traded price of past bids by household, hour and side."""
    return en.fill_rates(en.bid_results_clean(_t(spark, data_dir, "bid_results")))


def energy_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's daily surplus and shortfall at market prices, beside its own trades."""
    return en.market_value(en.hourly_meter(_t(spark, data_dir, "meter_readings")),
                           en.bid_results_clean(_t(spark, data_dir, "bid_results")))
