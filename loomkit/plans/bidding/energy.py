"""Meter and bid-result preparation, load profiles and the bid plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.cleaning import tag

CONSUMPTION, GENERATION = "consumption", "generation"
# Market status texts and the fill states they mean.
FILL_STATES = {"未成交": "unfilled", "完全成交": "filled", "部分成交": "partial"}
NO_PRICE = -1.0      # trade-price sentinel of unfilled bids
BID_CAP = 100        # bids per household and day the market accepts
PROFILE_DAYS = 7     # days of readings behind the next-day profile


def _measure_values(measure: str):
    return F.collect_set(F.when(F.col("measure") == measure, F.col("value")))


def hourly_meter_tagged(readings: DataFrame) -> DataFrame:
    """One row per (household, hour) with both measures, plus quarantine rows
    for measures that carry two different values at one hour.  A single
    grouped pass; per-key value sets are bounded by the distinct readings."""
    agg = readings.groupBy("household_id", "reading_time").agg(
        _measure_values(CONSUMPTION).alias("_c"), _measure_values(GENERATION).alias("_g"))

    def one(a: str):
        return F.when(F.size(a) == 1, F.element_at(a, 1))

    clean = agg.select("household_id", "reading_time", one("_c").alias(CONSUMPTION),
                       one("_g").alias(GENERATION), F.lit(None).cast("string").alias("reason"),
                       F.lit(None).cast("string").alias("conflicting_values"),
                       F.lit("clean").alias("status"))
    bad = agg.select("household_id", "reading_time", F.explode(F.array(
        F.struct(F.lit(CONSUMPTION).alias("m"), F.col("_c").alias("v")),
        F.struct(F.lit(GENERATION).alias("m"), F.col("_g").alias("v")))).alias("x")
    ).where(F.size("x.v") > 1).select(
        "household_id", "reading_time", F.lit(None).cast("double").alias(CONSUMPTION),
        F.lit(None).cast("double").alias(GENERATION),
        F.concat(F.lit("conflicting_"), F.col("x.m")).alias("reason"),
        F.array_join(F.transform(F.array_sort("x.v"), lambda v: v.cast("string")), ",")
        .alias("conflicting_values"), F.lit("quarantine").alias("status"))
    return clean.unionByName(bad)


def hourly_meter(readings: DataFrame) -> DataFrame:
    return hourly_meter_tagged(readings).where(F.col("status") == "clean").select(
        "household_id", "reading_time", CONSUMPTION, GENERATION)


def energy_balance(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("net", F.col(GENERATION) - F.col(CONSUMPTION))


def tag_bid_results(results: DataFrame) -> DataFrame:
    """Distinct bid results with ``fill_state``; unknown statuses quarantined;
    the -1 trade-price sentinel becomes null."""
    status = F.regexp_replace("status", r"^\s+|\s+$", "")
    mapping = F.create_map(*[F.lit(x) for kv in FILL_STATES.items() for x in kv])
    rows = results.distinct().select(
        "household_id", "bid_time", "action", "target_price", "target_volume",
        F.when(F.col("trade_price") == NO_PRICE, None).otherwise(F.col("trade_price"))
        .alias("trade_price"), "trade_volume", mapping[status].alias("fill_state"),
        F.col("status").alias("status_text"))
    return tag(rows, F.when(F.col("fill_state").isNull(), F.lit("unknown_status")))


BID_COLUMNS = ["household_id", "bid_time", "action", "target_price", "target_volume",
               "trade_price", "trade_volume", "fill_state"]


def bid_results_clean(results: DataFrame) -> DataFrame:
    return tag_bid_results(results).where(F.col("status") == "clean").select(*BID_COLUMNS)


def next_day_slots(readings: DataFrame) -> DataFrame:
    """The 24 hours of the day after each household's last reading."""
    last = readings.groupBy("household_id").agg(F.max("reading_time").alias("_last"))
    start = F.to_timestamp_ntz(F.date_add(F.to_date("_last"), 1))
    return last.select("household_id", F.explode(F.sequence(
        start, start + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("slot")) \
        .withColumn("hour", F.hour("slot").cast("int"))


def bid_cap_violations(results: DataFrame, cap: int = BID_CAP) -> DataFrame:
    per_day = results.distinct().groupBy("household_id", F.to_date("bid_time").alias("day")) \
        .agg(F.count(F.lit(1)).alias("bids"))
    return per_day.withColumn("over_cap", F.col("bids") > cap)


def load_profile(hourly: DataFrame, slots: DataFrame, days: int = PROFILE_DAYS) -> DataFrame:
    """Mean consumption and generation per hour of day over the household's
    last ``days`` calendar days, attached to each next-day slot."""
    last = hourly.groupBy("household_id").agg(F.to_date(F.max("reading_time")).alias("_d"))
    recent = hourly.join(last, "household_id").where(
        F.to_date("reading_time").between(F.date_sub("_d", days - 1), F.col("_d")))
    prof = recent.groupBy("household_id", F.hour("reading_time").cast("int").alias("hour")).agg(
        F.avg(CONSUMPTION).alias("consumption_mean"), F.avg(GENERATION).alias("generation_mean"),
        F.count(CONSUMPTION).alias("consumption_n"), F.count(GENERATION).alias("generation_n"))
    out = slots.join(prof, ["household_id", "hour"], "left")
    return out.select("household_id", "slot", "consumption_mean", "generation_mean",
                      F.coalesce("consumption_n", F.lit(0)).cast("long").alias("consumption_n"),
                      F.coalesce("generation_n", F.lit(0)).cast("long").alias("generation_n"))


def profile_errors(hourly: DataFrame, days: int = PROFILE_DAYS) -> DataFrame:
    """How well :func:`load_profile` would have foreseen each past day from the
    readings up to the day before: per household and hour of day, the forecasts,
    the root mean square error of the net load, and how many forecasts had the
    wrong sign, so that a bid plan would have bought instead of sold.

    A household's hour has one row a day, so its window stays short.  Days need
    a reading on the day before and ``days`` days of history."""
    household, day = Window.partitionBy("household_id", "hour"), F.to_date("reading_time")
    past = household.orderBy("day_no").rangeBetween(-days, -1)
    dates = hourly.groupBy("household_id", day.alias("issued")).agg(F.lit(1))
    first = dates.groupBy("household_id").agg(F.min("issued").alias("first"))
    issued = dates.join(first, "household_id").where(
        F.datediff("issued", "first") >= days - 1).select(
        "household_id", (F.datediff("issued", F.lit("1970-01-01")) + 1).alias("day_no"))
    slots = energy_balance(hourly).withColumn("hour", F.hour("reading_time").cast("int")).withColumn(
        "day_no", F.datediff(day, F.lit("1970-01-01"))).withColumn(
        "foreseen", F.avg(GENERATION).over(past) - F.avg(CONSUMPTION).over(past))
    on_the_hour = F.col("reading_time") == F.date_trunc("hour", "reading_time")
    judged = slots.where(on_the_hour).join(issued, ["household_id", "day_no"], "left_semi").dropna(
        subset=["foreseen", "net"])

    def side(net: str):
        return F.when(F.abs(net) > 1e-6, F.signum(net)).otherwise(F.lit(0.0))

    return judged.groupBy("household_id", "hour").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sqrt(F.avg(F.pow(F.col("foreseen") - F.col("net"), F.lit(2)))).alias("net_rmse"),
        F.count_if(side("foreseen") * side("net") < 0).alias("wrong_side"))


def outcome_daily(bids: DataFrame) -> DataFrame:
    traded = F.col("fill_state").isin("filled", "partial")
    vol = F.when(traded, F.col("trade_volume"))
    value = F.sum(F.when(traded, F.col("trade_price") * F.col("trade_volume")))
    vol_sum = F.sum(F.when(traded, F.col("trade_volume")))
    return bids.groupBy("household_id", F.to_date("bid_time").alias("day")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(F.col("fill_state") == "filled").alias("filled"),
        F.count_if(F.col("fill_state") == "partial").alias("partial"),
        F.count_if(F.col("fill_state") == "unfilled").alias("unfilled"),
        F.coalesce(F.sum(F.when(F.col("action") == "buy", vol)), F.lit(0.0)).alias("bought_volume"),
        F.coalesce(F.sum(F.when(F.col("action") == "sell", vol)), F.lit(0.0)).alias("sold_volume"),
        F.try_divide(value, F.when(vol_sum != 0, vol_sum)).alias("avg_trade_price"))


def hourly_prices(bids: DataFrame) -> DataFrame:
    """Volume-weighted traded price per household and hour of day, with the
    market-wide hourly price as fallback."""
    traded = bids.where(F.col("fill_state").isin("filled", "partial")
                        & F.col("trade_price").isNotNull() & (F.col("trade_volume") > 0))
    hour = F.hour("bid_time").cast("int").alias("hour")
    pv = F.sum(F.col("trade_price") * F.col("trade_volume"))
    own = traded.groupBy("household_id", hour).agg(
        (pv / F.sum("trade_volume")).alias("own_price"))
    market = traded.groupBy(hour).agg((pv / F.sum("trade_volume")).alias("market_price"))
    return own, market


def bid_plan(profile: DataFrame, bids: DataFrame, default_price: float = 2.5,
             margin: float = 0.05, cap: int = BID_CAP) -> DataFrame:
    """Next-day bids: for each slot, the expected surplus (mean generation
    minus mean consumption) is offered for sale just under the usual traded
    price, and an expected shortfall is bought just above it.  Prices come
    from the household's own traded prices at that hour, else the market's,
    else ``default_price``.  At most ``cap`` bids per household and day."""
    own, market = hourly_prices(bids)
    net = F.coalesce("generation_mean", F.lit(0.0)) - F.coalesce("consumption_mean", F.lit(0.0))
    plan = profile.withColumn("hour", F.hour("slot").cast("int")).withColumn("_net", net)
    plan = plan.join(own, ["household_id", "hour"], "left").join(market, "hour", "left")
    price = F.coalesce("own_price", "market_price", F.lit(default_price))
    rows = plan.where(F.abs("_net") > 1e-9).select(
        "household_id", F.col("slot").alias("time"),
        F.when(F.col("_net") > 0, F.lit("sell")).otherwise(F.lit("buy")).alias("action"),
        F.round(F.when(F.col("_net") > 0, price * (1 - margin)).otherwise(price * (1 + margin)), 2)
        .alias("target_price"),
        F.round(F.abs("_net"), 3).alias("target_volume"))
    rows = rows.where(F.col("target_volume") > 0)
    w = Window.partitionBy(
        "household_id", F.to_date("time")).orderBy(F.col("target_volume").desc(), "time")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")


def fill_rates(bids: DataFrame) -> DataFrame:
    """Per household, hour of day and side: bids, the share filled or partly
    filled, and the volume-weighted traded price of those."""
    traded = F.col("fill_state").isin("filled", "partial")
    pv = F.sum(F.when(traded, F.col("trade_price") * F.col("trade_volume")))
    vol = F.sum(F.when(traded, F.col("trade_volume")))
    return bids.groupBy("household_id", F.hour("bid_time").cast("int").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("bids"),
        F.avg(traded.cast("double")).alias("fill_rate"),
        F.try_divide(pv, F.when(vol != 0, vol)).alias("avg_trade_price"))


def market_value(hourly: DataFrame, bids: DataFrame) -> DataFrame:
    """Per household and day: its surplus and shortfall at the market's hourly
    prices (volume-weighted over all households' trades), beside what its own
    trades earned and cost.  Only hours with a balance and a price count."""
    trades = bids.where(F.col("fill_state").isin("filled", "partial") & F.col("trade_price").isNotNull()
                        ).withColumn("value", F.col("trade_price") * F.col("trade_volume"))
    volume = F.sum("trade_volume")
    prices = trades.groupBy(F.col("bid_time").alias("reading_time")).agg(
        F.try_divide(F.sum("value"), F.when(volume != 0, volume)).alias("price")).where("price IS NOT NULL")
    own = trades.groupBy("household_id", F.to_date("bid_time").alias("day")).agg(
        F.sum(F.when(F.col("action") == "sell", F.col("value"))).alias("sold_value"),
        F.sum(F.when(F.col("action") == "buy", F.col("value"))).alias("bought_cost"))
    worth = F.col("net") * F.col("price")
    days = energy_balance(hourly).where("net IS NOT NULL").join(prices, "reading_time").groupBy(
        "household_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.when(F.col("net") > 0, worth).otherwise(0.0)).alias("surplus_value"),
        F.sum(F.when(F.col("net") < 0, -worth).otherwise(0.0)).alias("shortfall_cost"))
    return days.join(own, ["household_id", "day"], "left").fillna(0.0, ["sold_value", "bought_cost"])
