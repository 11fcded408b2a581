"""Laws of the jobs whose exact output is learned or free: baskets list only
candidates, actions keep a long-only position, the blend is the mean of its
parts, transformed samples are what the transform says."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomkit.plans.basket import queries as bq
from loomkit.plans.forecast import queries as fq
from loomkit.plans.trading import queries as tq


def test_basket_predictions_laws(spark, sf_tiny):
    baskets = bq.reorder_basket_predictions(spark, sf_tiny)
    scoring = bq.scoring_rows(spark, sf_tiny)
    assert sorted(r[0] for r in baskets.select("order_id").collect()) == sorted(
        r[0] for r in scoring.select("order_id").distinct().collect())
    listed = baskets.where(F.col("products") != "None").select(
        "order_id", F.explode(F.split("products", " ")).alias("p")).select(
        "order_id", F.col("p").cast("long").alias("product_id"))
    assert listed.join(scoring, ["order_id", "product_id"], "left_anti").count() == 0
    assert listed.count() == listed.distinct().count()


def test_trade_actions_laws(spark, sf_tiny):
    acts = tq.trade_actions(spark, sf_tiny)
    assert acts.where(~F.col("action").isin(-1, 0, 1)).count() == 0
    w = Window.partitionBy("symbol").orderBy("seq")
    run = acts.withColumn("run", F.sum("action").over(w)).withColumn(
        "rn", F.row_number().over(w))
    assert run.where(~F.col("run").isin(0, 1)).count() == 0
    assert run.where((F.col("rn") == 1) & ~F.col("action").isin(0, 1)).count() == 0


def test_hybrid_forecast_is_equal_blend(spark, sf_small):
    blend = fq.reserve_hybrid_forecast(spark, sf_small)
    rows = blend.collect()
    assert rows, "no forecast rows"
    for r in rows:
        assert abs(r["reserve_mw"] - 0.5 * (r["regression_mw"] + r["sarima_mw"])) < 1e-6
    per_grid = blend.groupBy("grid_id").count().collect()
    assert all(r["count"] <= 7 for r in per_grid)


def test_holdout_backtest_uses_eight_days(spark, sf_small):
    rows = fq.reserve_holdout_backtest(spark, sf_small).collect()
    assert rows and all(r["test_days"] == 8 and r["sarima_rmse"] >= 0 for r in rows)


def test_transformed_samples_are_relative_to_last_open(spark, sf_tiny):
    plain = {(r["symbol"], r["label_seq"]): r for r in tq.window_samples(spark, sf_tiny).collect()}
    moved = tq.transformed_window_samples(spark, sf_tiny).collect()
    assert len(moved) == len(plain)
    for r in moved[:200]:
        src = plain[(r["symbol"], r["label_seq"])]
        ref = src["window"][-1][0]
        assert abs(r["label"] - (src["label"] - ref)) < 1e-12
        for a, b in zip(r["window"], src["window"]):
            assert all((x is None and y is None) or abs(x - (y - ref)) < 1e-12
                       for x, y in zip(a, b))


def test_scoring_covers_every_candidate(spark, sf_tiny):
    scored = bq.reorder_model_scoring(spark, sf_tiny)
    cands = bq.scoring_rows(spark, sf_tiny).select("order_id", "product_id")
    assert scored.count() == cands.count()
    assert scored.join(cands, ["order_id", "product_id"], "left_anti").count() == 0
    assert scored.where((F.col("probability") <= 0) | (F.col("probability") >= 1)).count() == 0


def test_predictions_cover_testing_bars(spark, sf_tiny):
    preds = tq.sequence_model_predictions(spark, sf_tiny)
    bars = tq._bars(spark, sf_tiny)
    w = Window.partitionBy("symbol").orderBy("seq")
    testing = bars.withColumn("rn", F.row_number().over(w)).where(
        (F.col("dataset") != "training") & (F.col("rn") >= 10)).select("symbol", "seq")
    assert preds.select("symbol", "seq").exceptAll(testing).count() == 0
    assert testing.exceptAll(preds.select("symbol", "seq")).count() == 0
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_one_key_does_not_depend_on_others(spark, sf_small):
    import os
    import tempfile

    import duckdb

    from loomkit.plans.bidding import queries as dq
    # Copy of the tables with one symbol and one household only.
    d = tempfile.mkdtemp(prefix="loomkit-test-onekey-")
    con = duckdb.connect()
    sym = con.execute(f"SELECT min(symbol) FROM '{sf_small}/price_bars.parquet'").fetchone()[0]
    hh = con.execute(f"SELECT min(household_id) FROM '{sf_small}/meter_readings.parquet'").fetchone()[0]
    con.execute(f"COPY (SELECT * FROM '{sf_small}/price_bars.parquet' WHERE symbol = '{sym}') "
                f"TO '{os.path.join(d, 'price_bars.parquet')}' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM '{sf_small}/meter_readings.parquet' WHERE household_id = {hh}) "
                f"TO '{os.path.join(d, 'meter_readings.parquet')}' (FORMAT parquet)")
    for job, key, val in ((tq.rsi_close, "symbol", sym), (tq.macd_histogram, "symbol", sym),
                          (tq.momentum_trade_actions, "symbol", sym),
                          (tq.stochastic_oscillator, "symbol", sym),
                          (dq.next_day_load_profile, "household_id", hh)):
        alone = sorted(map(tuple, job(spark, d).collect()))
        full = sorted(map(tuple, job(spark, sf_small).where(F.col(key) == val).collect()))
        assert alone == full, job.__name__
