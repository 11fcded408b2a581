"""Basket jobs against their reference SQL, at a small scale and on the
odd-rows tables (nulls, copies and repeated keys)."""

import math

import pytest
from pyspark.sql import functions as F

from loomkit.plans.basket import features as fx
from loomkit.plans.basket import queries as q
from loomkit.plans.basket import sql
from loomkit.sources import read_table
from tests.conftest import assert_same

CASES = [
    ("ingest_basket_orders", sql.INGEST_BASKET_ORDERS_SQL),
    ("ingest_order_lines", sql.INGEST_ORDER_LINES_SQL),
    ("reorder_training_set", sql.REORDER_TRAINING_SET_SQL),
    ("reorder_scoring_set", sql.REORDER_SCORING_SET_SQL),
    ("reorder_model_inputs", sql.REORDER_MODEL_INPUTS_SQL),
    ("user_order_habits", sql.USER_ORDER_HABITS_SQL),
    ("user_category_shares", sql.USER_CATEGORY_SHARES_SQL),
    ("reorder_weighted_logloss", sql.REORDER_WEIGHTED_LOGLOSS_SQL),
    ("basket_from_scores", sql.BASKET_FROM_SCORES_SQL),
    ("split_training_halves", sql.SPLIT_TRAINING_HALVES_SQL),
    ("product_reorder_rates", sql.PRODUCT_REORDER_RATES_SQL),
    ("orders_since_last_purchase", sql.ORDERS_SINCE_LAST_PURCHASE_SQL),
    ("products_bought_together", sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("customer_suggestions", sql.CUSTOMER_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, query):
    assert_same(getattr(q, name)(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, query):
    assert_same(getattr(q, name)(spark, odd_dir), odd_dir, query)


def test_shares_sum_to_one(spark, sf_tiny):
    shares = q.user_category_shares(spark, sf_tiny)
    bad = (shares.groupBy("user_id", "level").agg(F.sum("share").alias("s"))
           .where(F.abs(F.col("s") - 1.0) > 1e-9))
    assert bad.count() == 0


def test_halves_balanced(spark, sf_tiny):
    halves = q.split_training_halves(spark, sf_tiny)
    sizes = {r["half"]: r["count"] for r in halves.groupBy("half").count().collect()}
    assert abs(sizes.get("first", 0) - sizes.get("second", 0)) <= 1
    assert halves.select("position").distinct().count() == halves.count()


def test_modes_tie_to_lowest_order_number(spark):
    # Made-up orders: weekday 5 seen first, weekday 2 as often later.
    from loomkit.plans.basket import features as fx
    rows = [(1, 9, "prior", 1, 5, 8, None), (2, 9, "prior", 2, 2, 8, 3.0),
            (3, 9, "prior", 3, 2, 14, 4.0), (4, 9, "prior", 4, 5, None, 5.0),
            (5, 9, " PRIOR", 5, 1, 20, 6.0), (5, 9, "prior", 5, 1, 20, 6.0),
            (6, 9, "bogus", 6, 1, 20, 6.0)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, eval_set string, "
                                   "order_number int, order_dow int, order_hour_of_day int, "
                                   "days_since_prior_order double")
    habits = fx.user_order_habits(fx.clean_orders(orders)).collect()
    assert len(habits) == 1
    h = habits[0]
    assert h["prior_orders"] == 5 and h["dow_mode"] == 5 and h["day_part_mode"] == 0


def test_quarantine_keeps_rejected_orders(spark):
    import os
    import tempfile

    import pandas as pd

    from loomkit.sources.sinks import read_quarantine
    # Made-up order export: a bad tag, a conflicting order id and a clean copy pair.
    d = tempfile.mkdtemp(prefix="loomkit-test-orders-")
    pdf = pd.DataFrame({
        "order_id": [1, 1, 2, 3, 3], "user_id": [7, 7, 7, 8, 8],
        "eval_set": [" Prior", "prior", "unknown", "train", "train"],
        "order_number": [1, 1, 2, 1, 2], "order_dow": [0, 0, 1, 2, 2],
        "order_hour_of_day": [9, 9, None, 10, 10],
        "days_since_prior_order": [None, None, 3.0, None, None]})
    spark.createDataFrame(pdf, "order_id long, user_id long, eval_set string, order_number int, "
                          "order_dow int, order_hour_of_day int, days_since_prior_order double") \
        .write.parquet(os.path.join(d, "basket_orders.parquet"))
    previous = spark.conf.get("loomkit.output.dir")
    out = tempfile.mkdtemp(prefix="loomkit-test-quarantine-")
    spark.conf.set("loomkit.output.dir", out)
    try:
        clean = q.ingest_basket_orders(spark, d)
        assert [(r["order_id"], r["eval_set"]) for r in clean.collect()] == [(1, "prior")]
    finally:
        spark.conf.set("loomkit.output.dir", previous)
    runs = os.listdir(os.path.join(out, "basket_orders"))
    assert len(runs) == 1
    bad = read_quarantine(spark, os.path.join(out, "basket_orders", runs[0]))
    reasons = sorted((r["order_id"], r["reason"]) for r in bad.collect())
    assert reasons == [(2, "unknown_eval_set"), (3, "conflicting_order_rows"),
                       (3, "conflicting_order_rows")]


def test_tasks_grow_with_lines_and_customers_are_dealt_once(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(fx, "LINES_A_TASK", 100)
    orders, lines, products = (read_table(spark, sf_tiny, t) for t in ("basket_orders", "prior_lines", "products"))
    assert fx._history(orders, lines, None, products).rdd.getNumPartitions() == max(
        spark.sparkContext.defaultParallelism, math.ceil(lines.count() / 100))
    stats = fx.candidate_stats(orders, lines, None, products)
    assert stats._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(user_id") == 1


def test_model_inputs_read_the_lines_once(spark, sf_tiny):
    tables = [read_table(spark, sf_tiny, t) for t in ("basket_orders", "prior_lines", "train_lines", "products")]
    plan = fx.model_inputs(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") <= 2 and plan.count("prior AS source") == 1


def test_history_is_grouped_without_sets(spark, sf_tiny):
    tables = [read_table(spark, sf_tiny, t) for t in ("basket_orders", "prior_lines", "train_lines", "products")]
    plan = fx.training_set(*tables)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=[user_id" in line and "product_id" in line]
    assert grouped and not any("ObjectHash" in line for line in grouped)


def test_label_is_of_the_target_order(spark):
    # Made-up orders: product 1 is in both train orders of customer 9, reordered in one of them.
    orders = spark.createDataFrame(
        [(1, 9, "prior", 1, 0, 9, None), (2, 9, "train", 2, 1, 9, 3.0), (3, 9, "train", 3, 1, 9, 3.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    kind = "order_id long, product_id long, add_to_cart_order int, reordered int"
    prior = spark.createDataFrame([(1, 1, 1, 0), (1, 2, 2, 0)], kind)
    train = spark.createDataFrame([(2, 1, 1, 1), (2, 1, 2, 0), (3, 1, 1, 0), (3, None, 2, 1), (None, 2, 1, 1)], kind)
    products = spark.createDataFrame([(1, "a", 1, 1), (2, "b", 1, 1)],
                                     "product_id long, product_name string, aisle_id int, department_id int")
    rows = fx.training_set(orders, prior, train, products).select("order_id", "product_id", "label").collect()
    assert sorted(map(tuple, rows)) == [(2, 1, 1), (2, 2, 0), (3, 1, 0), (3, 2, 0)]


def test_suggestions_deal_offers_once(spark, sf_tiny):
    lines = q.ingest_order_lines(spark, sf_tiny)
    orders = fx.clean_orders(read_table(spark, sf_tiny, "basket_orders"))
    partners = spark.createDataFrame([(1, 2, 0.5)], "product_id long, partner_id long, confidence double")
    plan = fx.suggestions(orders, lines, partners)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(user_id") <= 3  # bought products, named twice, and offers
