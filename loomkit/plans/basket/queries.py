"""Basket queries over a data folder (see :mod:`loomkit.plans`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.functions import softplus
from loomkit.operators.ordering import split_by_position
from loomkit.plans.basket import features as fx
from loomkit.plans.output import stored, stored_clean, stored_csv
from loomkit.session import bound_tasks, output_dir
from loomkit.sources import read_table
from loomkit.sources.sinks import write_baskets_csv

BASKET_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                              T.StructField("products", T.StringType())])


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named tables, with enough tasks for the largest of them."""
    tables = [read_table(spark, data_dir, n) for n in names]
    bound_tasks(spark, max(t.count() for t in tables))
    return tables


def ingest_basket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order table: tags normalised, copies merged, unknown tags and
    conflicting order ids quarantined (written beside the clean rows)."""
    (orders,) = _inputs(spark, data_dir, "basket_orders")
    return stored_clean(spark, fx.tag_orders(orders), "basket_orders", fx.ORDER_COLUMNS)


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned lines table tagged by source; unknown products quarantined."""
    prior, train, products = _inputs(spark, data_dir, "prior_lines", "train_lines", "products")
    return stored_clean(spark, fx.tag_lines(prior, train, products), "order_lines",
                        fx.LINE_COLUMNS)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, prior, train, products = _inputs(
        spark, data_dir, "basket_orders", "prior_lines", "train_lines", "products")
    return fx.training_set(orders, prior, train, products)


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, prior, products = _inputs(spark, data_dir, "basket_orders", "prior_lines", "products")
    return fx.scoring_set(orders, prior, products)


def reorder_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled candidate features for every train order, written as Parquet."""
    return stored(spark, training_rows(spark, data_dir), "reorder_training_set")


def reorder_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled candidate features for every test order, written as Parquet."""
    return stored(spark, scoring_rows(spark, data_dir), "reorder_scoring_set")


def reorder_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring rows packed as categorical codes, dense values and
    label, written as Parquet."""
    orders, prior, train, products = _inputs(
        spark, data_dir, "basket_orders", "prior_lines", "train_lines", "products")
    return stored(spark, fx.model_inputs(orders, prior, train, products), "reorder_model_inputs", partition_by=["split"])


def user_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer over prior orders: order count, usual weekday and day part, and the
    mean and sample variance of days between orders."""
    (orders,) = _inputs(spark, data_dir, "basket_orders")
    return fx.user_order_habits(fx.clean_orders(orders))


def user_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's prior lines in each department and in each aisle."""
    orders, prior, products = _inputs(spark, data_dir, "basket_orders", "prior_lines", "products")
    return fx.user_category_shares(fx.clean_orders(orders), prior, products)


def weighted_log_loss(scored: DataFrame, logit: str = "z", label: str = "label",
                      pos_weight: float = 9.0, threshold: float = 0.6) -> DataFrame:
    """Training report over scored rows: weighted log loss, the share of rows
    predicted positive at ``threshold`` and the accuracy of that prediction."""
    z, y = F.col(logit), F.col(label).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    loss = F.lit(pos_weight) * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
    pred = p >= F.lit(threshold)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("weighted_log_loss"),
        F.avg(pred.cast("double")).alias("positive_rate"),
        F.avg((pred == (y == 1.0)).cast("double")).alias("accuracy"))


def reorder_weighted_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time report of a reference score (logit = prior count - 3)."""
    rows = training_rows(spark, data_dir).withColumn(
        "z", F.col("prior_order_count").cast("double") - F.lit(3.0))
    return weighted_log_loss(rows)


def baskets(scored: DataFrame, chosen: str = "chosen") -> DataFrame:
    """One basket per scored order: chosen product ids ascending, joined by
    spaces, or ``None`` when nothing is chosen.  Grouped by order with a
    partial aggregation; an order's list is its own output row."""
    grouped = scored.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.when(F.col(chosen), F.col("product_id")))).alias("ids"))
    text = F.array_join(F.transform("ids", lambda i: i.cast("string")), " ")
    return grouped.select("order_id", F.when(F.size("ids") > 0, text)
                          .otherwise(F.lit("None")).alias("products"))


def basket_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission CSV from a reference score p = count / (count + 1) > 0.7."""
    rows = scoring_rows(spark, data_dir)
    c = F.col("prior_order_count").cast("double")
    scored = rows.withColumn("chosen", (c / (c + F.lit(1.0))) > F.lit(0.7))
    return stored_csv(spark, baskets(scored), "basket_submission", BASKET_SCHEMA,
                      write_baskets_csv)


def split_training_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows split at floor(n/2) in (order_id, product_id) order; each
    half is its own Parquet folder and holds all features."""
    split = split_by_position(spark, training_rows(spark, data_dir), ["order_id", "product_id"])
    return stored(spark, split, "training_halves", partition_by=["half"]).select(
        "order_id", "product_id", "half", "position")


def reorder_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the reorder classifier (positive weight 9), store its weights and
    return the per-epoch training report with the final training metrics."""
    from loomkit.plans.basket import model as mdl
    train = stored(spark, training_rows(spark, data_dir), "reorder_training_set")
    model = mdl.fit(train)
    path = output_dir(spark, "reorder_model")
    mdl.weights_frame(spark, model).write.mode("errorifexists").parquet(path)
    scored = mdl.score(spark, model, train.where(F.col("order_id").isNotNull()), keep=("label",))
    final = weighted_log_loss(scored.withColumnRenamed("logit", "z")).collect()[0]
    log = [(e["epoch"], int(e["rows"]), e["mean_loss"], final["weighted_log_loss"],
            final["positive_rate"], final["accuracy"], path) for e in model.log]
    return spark.createDataFrame(log, "epoch int, rows long, mean_train_loss double, "
                                      "final_weighted_log_loss double, final_positive_rate double, "
                                      "final_accuracy double, weights_path string")


def _scored(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    from loomkit.plans.basket import stored_model
    return stored_model.score(rows, *_inputs(spark, data_dir, "category_weights", "model_weights"))


def reorder_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scoring-set candidate with the stored model."""
    return _scored(spark, data_dir, scoring_rows(spark, data_dir)).select(
        "order_id", "product_id", "logit", "probability")


def basket_threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well baskets of the stored model match what customers reordered, at
    each probability threshold, to choose the threshold by."""
    from loomkit.plans.basket import stored_model
    return stored_model.threshold_scores(_scored(spark, data_dir, training_rows(spark, data_dir)))


def reorder_basket_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole basket job: the feature tables of train and test orders (one folder
    each), training, scoring, threshold 0.7 and the submission CSV."""
    from loomkit.plans.basket import model as mdl
    orders, prior, train, products = _inputs(
        spark, data_dir, "basket_orders", "prior_lines", "train_lines", "products")
    rows = stored(spark, fx.both_sets(orders, prior, train, products), "reorder_feature_sets", partition_by=["split"])
    model = mdl.fit(rows.where(F.col("split") == "train"))
    scored = mdl.score(spark, model, rows.where(F.col("split") == "test")).withColumn(
        "chosen", F.col("probability") > F.lit(0.7))
    return stored_csv(spark, baskets(scored), "basket_predictions", BASKET_SCHEMA,
                      write_baskets_csv)


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: prior lines, reorders, distinct customers, reorder rate."""
    orders, prior, products = _inputs(spark, data_dir, "basket_orders", "prior_lines", "products")
    return fx.product_reorder_rates(fx.clean_orders(orders), prior, products)


def orders_since_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and product: prior orders since the last purchase and
    the share of prior orders containing it."""
    orders, prior, products = _inputs(spark, data_dir, "basket_orders", "prior_lines", "products")
    return fx.orders_since_last_purchase(fx.clean_orders(orders), prior, products)


def score_with_stored_model(spark: SparkSession, data_dir: str, weights_path: str) -> DataFrame:
    """Score the scoring set with weights stored by ``reorder_model_fit``."""
    from loomkit.plans.basket import model as mdl
    return mdl.score(spark, mdl.load(spark, weights_path), scoring_rows(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most often in the same orders."""
    return fx.bought_together(ingest_order_lines(spark, data_dir))


def customer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products for each customer that they never bought, from what
    is often bought together with their own."""
    lines = stored(spark, ingest_order_lines(spark, data_dir), "suggestion_lines")
    (orders,) = _inputs(spark, data_dir, "basket_orders")
    return fx.suggestions(fx.clean_orders(orders), lines, fx.bought_together(lines))
