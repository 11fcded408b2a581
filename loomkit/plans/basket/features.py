"""Cleaning and history features for reorder prediction.

For each target order (a customer's last order, ``train`` or ``test``) the
candidates are the products the customer bought in prior orders; each
candidate gets history features and, for ``train``, a label.

Physical shape (two shuffles of the lines, whatever the data size):

1. Prior and train lines are stacked, dealt by ``order_id``, freed of exact
   repeats and joined to their orders; the product catalogue join is broadcast
   only when adaptive execution measures it small.
2. The lines, still narrow, are dealt by ``user_id``.  Grouping by customer and
   product, the category shares and the join to the target orders all use that
   partitioning, so the wide statistics are never shuffled.
3. What a target order holds, for the labels, comes with the order itself: one
   short map.  So the statistics need no sets, which Spark groups far slower.

A task gets about ``LINES_A_TASK`` lines, so its memory doesn't grow with the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions import day_part
from loomkit.operators.aggregates import domain_mode, domain_mode_parts, drop_domain_parts
from loomkit.operators.cleaning import flag_known, one_version_per_key, tag, trim_lower

ORDER_TAGS = ("prior", "train", "test")
DOW_DOMAIN = tuple(range(7))    # weekday codes 0..6
PART_DOMAIN = (0, 1, 2)         # day parts: morning, afternoon, other
LINES_A_TASK = 500_000

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order"]
LINE_COLUMNS = ["source", "order_id", "product_id", "add_to_cart_order", "reordered"]

FEATURE_COLUMNS = ["order_id", "user_id", "product_id", "order_dow", "day_part",
                   "days_since_prior_order", "aisle_id", "department_id", "prior_order_count",
                   "prior_dow_mode", "prior_hod_mode", "prior_dspo_mean", "prior_dspo_var",
                   "user_dep_ratio", "user_aisle_ratio"]
CATEGORICAL = ["product_id", "order_dow", "day_part", "prior_dow_mode", "prior_hod_mode",
               "aisle_id", "department_id"]
DENSE = ["days_since_prior_order", "prior_order_count", "prior_dspo_mean", "prior_dspo_var",
         "user_dep_ratio", "user_aisle_ratio"]


def tag_orders(orders_raw: DataFrame) -> DataFrame:
    """Normalise the order-set tag and resolve each order id to one row.

    Tags are trimmed and lower-cased; an unknown tag is quarantined, and an
    order id with two different rows after that is quarantined whole."""
    norm = orders_raw.select(*ORDER_COLUMNS).withColumn("eval_set", trim_lower("eval_set"))
    return one_version_per_key(
        norm, ["order_id"], valid=lambda r: r["eval_set"].isin(*ORDER_TAGS),
        invalid_reason="unknown_eval_set", conflict_reason="conflicting_order_rows")


def clean_orders(orders_raw: DataFrame) -> DataFrame:
    return tag_orders(orders_raw).where(F.col("status") == "clean").select(*ORDER_COLUMNS)


def stacked_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return (prior_lines.select(F.lit("prior").alias("source"), *cols)
            .unionByName(train_lines.select(F.lit("train").alias("source"), *cols)))


def tag_lines(prior_lines: DataFrame, train_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines of both sources; lines naming an unknown product are
    quarantined.  Lines are dealt out before repeats are looked for, so that no
    task has to remember all lines of a large file."""
    distinct = stacked_lines(prior_lines, train_lines).repartition("order_id").distinct()
    flagged = flag_known(distinct, products, "product_id").select(*LINE_COLUMNS, "_known")
    return tag(flagged, F.when(~F.col("_known"), F.lit("unknown_product"))).drop("_known")


def bought_together(lines: DataFrame, partners: int = 10) -> DataFrame:
    """For each product, the ``partners`` products that share the most orders
    with it (ties: lower id), with confidence and lift.

    Each order names each pair once, smaller id first; pairs are counted before
    the shuffle and mirrored after it.  Lines are dealt out by order once, for
    the pairs and for the orders that hold each product."""
    orders = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    holding = orders.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"))
    n_orders = lines.agg(F.count_distinct("order_id")).first()[0]
    pairs = orders.select("items", F.explode("items").alias("a")).select(
        "a", F.explode(F.filter("items", lambda x: x > F.col("a"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("partner_id"))
                               for x, y in ("ab", "ba")]))
    both = pairs.select("orders_together", ways.alias("w")).select("w.*", "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "partner_id")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
    own = holding.withColumnRenamed("n", "n_own")
    other = holding.select(F.col("product_id").alias("partner_id"), F.col("n").alias("n_other"))
    return top.join(own, "product_id").join(other, "partner_id").select(
        "product_id", "partner_id", "rank", "orders_together",
        (F.col("orders_together") / F.col("n_own")).alias("confidence"),
        (F.col("orders_together") * F.lit(float(n_orders)) / (F.col("n_own") * F.col("n_other"))).alias("lift"))


def suggestions(orders: DataFrame, lines: DataFrame, partners: DataFrame, most: int = 10) -> DataFrame:
    """For each customer, the ``most`` products they never bought with the
    highest total confidence over the products they did (ties: lower id), and
    the product that speaks for each most.

    ``partners`` lists a fixed number of products for each product, so rows grow
    with what customers bought, not with pairs of products.  Bought products are
    told from new ones by the same grouping that adds up the confidence.  Offers
    are dealt by customer once, for that grouping and for the ranks."""
    bought = lines.join(orders.select("order_id", "user_id"), "order_id").select(
        "user_id", "product_id").distinct()
    offers = bought.join(partners.select("product_id", "partner_id", "confidence"), "product_id").select(
        "user_id", F.col("partner_id").alias("product_id"), "confidence", F.col("product_id").alias("because_id"))
    own = bought.select("*", F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("long").alias("because_id"))
    reason = F.struct("confidence", (-F.col("because_id")).alias("id"))
    scored = offers.unionByName(own).repartition("user_id").groupBy("user_id", "product_id").agg(
        F.count_if(F.col("confidence").isNull()).alias("_bought"), F.round(F.sum("confidence"), 9).alias("score"),
        (-F.max(F.when(F.col("confidence").isNotNull(), reason))["id"]).alias("because_id"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return scored.where(F.col("_bought") == 0).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select("user_id", "product_id", "rank", "score", "because_id")


def _history(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame | None,
             products: DataFrame, by_user: bool = True) -> DataFrame:
    """Distinct known-product lines joined to their (clean) orders, keeping
    prior lines of prior orders and train lines of train orders.  Partitioned
    by ``user_id`` unless ``by_user`` is false."""
    lines = (stacked_lines(prior_lines, train_lines) if train_lines is not None else
             prior_lines.select(F.lit("prior").alias("source"), "order_id", "product_id",
                                "add_to_cart_order", "reordered"))
    # Partitioning by order id first lets the exact-repeat removal and the
    # join to orders share one shuffle when orders are too big to broadcast.
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_A_TASK))
    lines = lines.repartition(tasks, "order_id").distinct()
    catalogue = products.select("product_id", "aisle_id", "department_id")
    joined = lines.join(orders, "order_id").join(catalogue, "product_id")
    kept = joined.where(F.col("source") == F.col("eval_set"))
    return kept.repartition(tasks, "user_id") if by_user else kept


def candidate_stats(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame | None,
                    products: DataFrame) -> DataFrame:
    """One row per (user, product) bought in a prior order, with history
    statistics and category shares.  Partitioned by ``user_id``."""
    hist = _history(orders, prior_lines, train_lines, products)
    is_prior = F.col("source") == "prior"
    part = day_part("order_hour_of_day")

    def pr(c: Column) -> Column:
        return F.when(is_prior, c)

    stats = hist.groupBy("user_id", "product_id").agg(
        F.first("aisle_id").alias("aisle_id"),
        F.first("department_id").alias("department_id"),
        F.count_if(is_prior).alias("prior_order_count"),
        F.avg(pr(F.col("days_since_prior_order"))).alias("prior_dspo_mean"),
        F.var_samp(pr(F.col("days_since_prior_order"))).alias("prior_dspo_var"),
        *domain_mode_parts(pr(F.col("order_dow")), F.col("order_number"), DOW_DOMAIN, "dow"),
        *domain_mode_parts(pr(part), F.col("order_number"), PART_DOMAIN, "dp"),
    ).where(F.col("prior_order_count") > 0)
    stats = stats.withColumn("prior_dow_mode", domain_mode(DOW_DOMAIN, "dow").cast("int"))
    stats = stats.withColumn("prior_hod_mode", domain_mode(PART_DOMAIN, "dp").cast("int"))
    stats = drop_domain_parts(drop_domain_parts(stats, DOW_DOMAIN, "dow"), PART_DOMAIN, "dp")
    lines = F.col("prior_order_count")
    total = F.sum(lines).over(_w("user_id"))
    return stats.select(
        "*",
        (F.sum(lines).over(_w("user_id", "department_id")) / total).alias("user_dep_ratio"),
        (F.sum(lines).over(_w("user_id", "aisle_id")) / total).alias("user_aisle_ratio"),
    ).fillna(0.0, subset=["prior_dspo_mean", "prior_dspo_var"])


def _w(*keys: str):
    return Window.partitionBy(*keys)


def feature_rows(orders: DataFrame, stats: DataFrame, *target_sets: str,
                 train_lines: DataFrame | None = None) -> DataFrame:
    """Attach candidates to each target order of ``target_sets`` (joined on
    ``user_id``, the candidate table's partitioning).  With several sets the
    column ``split`` names each row's own.  With ``train_lines``, ``label`` is
    the highest ``reordered`` of the candidate's lines in the target order, or 0."""
    targets = orders.where(F.col("eval_set").isin(*target_sets)).select(
        F.col("eval_set").alias("split"), "order_id", "user_id", "order_dow", day_part("order_hour_of_day").alias("day_part"),
        F.coalesce("days_since_prior_order", F.lit(0.0)).alias("days_since_prior_order"))
    if train_lines is not None:
        held = train_lines.dropna(subset=["order_id", "product_id"]).groupBy("order_id", "product_id").agg(
            F.max("reordered").alias("reordered")).groupBy("order_id").agg(
            F.map_from_entries(F.collect_list(F.struct("product_id", "reordered"))).alias("held"))
        targets = targets.join(held, "order_id", "left")
    rows = targets.join(stats, "user_id")
    cols = [F.col(c).cast("long") if c == "prior_order_count" else F.col(c)
            for c in FEATURE_COLUMNS]
    if train_lines is not None:
        cols.append(F.coalesce(F.try_element_at("held", F.col("product_id")), F.lit(0)).cast("int").alias("label"))
    return rows.select(*(["split"] if len(target_sets) > 1 else []), *cols)


def training_set(orders_raw: DataFrame, prior_lines: DataFrame, train_lines: DataFrame,
                 products: DataFrame) -> DataFrame:
    orders = clean_orders(orders_raw)
    stats = candidate_stats(orders, prior_lines, train_lines, products)
    return feature_rows(orders, stats, "train", train_lines=train_lines)


def scoring_set(orders_raw: DataFrame, prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    orders = clean_orders(orders_raw)
    stats = candidate_stats(orders, prior_lines, None, products)
    return feature_rows(orders, stats, "test")


def both_sets(orders_raw: DataFrame, prior_lines: DataFrame, train_lines: DataFrame,
              products: DataFrame) -> DataFrame:
    """The rows of the training and the scoring set, told apart by ``split``
    (``train`` or ``test``); ``label`` is null for test orders.  History features
    don't depend on the target set, so one pass over the lines serves both."""
    orders = clean_orders(orders_raw)
    stats = candidate_stats(orders, prior_lines, train_lines, products)
    rows = feature_rows(orders, stats, "train", "test", train_lines=train_lines)
    return rows.withColumn("label", F.when(F.col("split") == "train", F.col("label")))


def model_inputs(orders_raw: DataFrame, prior_lines: DataFrame, train_lines: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Feature rows of train and test orders, packed as ``cat`` codes, ``dense``
    values and ``label`` (null for test orders)."""
    return both_sets(orders_raw, prior_lines, train_lines, products).select(
        "split", "order_id", "product_id",
        F.array(*[F.col(c).cast("long") for c in CATEGORICAL]).alias("cat"),
        F.array(*[F.col(c).cast("double") for c in DENSE]).alias("dense"),
        F.col("label").cast("double").alias("label"))


def user_order_habits(orders: DataFrame) -> DataFrame:
    """Per customer over prior orders: count, weekday and day-part modes (ties
    to the lowest order number) and the mean and sample variance of gaps."""
    prior = orders.where(F.col("eval_set") == "prior")
    agg = prior.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("prior_orders"),
        *domain_mode_parts(F.col("order_dow"), F.col("order_number"), DOW_DOMAIN, "dow"),
        *domain_mode_parts(day_part("order_hour_of_day"), F.col("order_number"), PART_DOMAIN, "dp"),
        F.coalesce(F.avg("days_since_prior_order"), F.lit(0.0)).alias("gap_mean"),
        F.coalesce(F.var_samp("days_since_prior_order"), F.lit(0.0)).alias("gap_var"))
    return agg.select("user_id", "prior_orders",
                      domain_mode(DOW_DOMAIN, "dow").cast("int").alias("dow_mode"),
                      domain_mode(PART_DOMAIN, "dp").cast("int").alias("day_part_mode"),
                      "gap_mean", "gap_var")


def user_category_shares(orders: DataFrame, prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each customer's prior lines per department and per aisle."""
    hist = _history(orders, prior_lines, None, products)
    levels = F.explode(F.array(
        F.struct(F.lit("department").alias("level"), F.col("department_id").alias("category_id")),
        F.struct(F.lit("aisle").alias("level"), F.col("aisle_id").alias("category_id"))))
    counts = (hist.select("user_id", levels.alias("l"))
              .groupBy("user_id", F.col("l.level").alias("level"),
                       F.col("l.category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("lines")))
    total = F.sum("lines").over(_w("user_id", "level"))
    return counts.select("user_id", "level", "category_id", "lines",
                         (F.col("lines") / total).alias("share"))


def product_reorder_rates(orders: DataFrame, prior_lines: DataFrame, products: DataFrame
                          ) -> DataFrame:
    """Per product over prior lines of prior orders: lines, reordered lines,
    distinct customers and the reorder rate.  A partial aggregation keyed by
    product, so the hot product is combined map-side before the shuffle."""
    hist = _history(orders, prior_lines, None, products, by_user=False)
    agg = hist.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reordered").cast("long").alias("reorders"))
    exact_users = hist.select("product_id", "user_id").distinct().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"))
    return agg.join(exact_users, "product_id").select(
        "product_id", "lines", "reorders", "users",
        (F.col("reorders") / F.col("lines")).alias("reorder_rate"))


def orders_since_last_purchase(orders: DataFrame, prior_lines: DataFrame, products: DataFrame
                               ) -> DataFrame:
    """Per (customer, product) bought in prior orders: the number of the
    customer's prior orders after the last one containing the product, and
    the share of the customer's prior orders that contain it."""
    hist = _history(orders, prior_lines, None, products)
    per_pair = hist.groupBy("user_id", "product_id").agg(
        F.max("order_number").alias("last_number"),
        F.count_distinct("order_id").alias("orders_with"))
    per_user = orders.where(F.col("eval_set") == "prior").groupBy("user_id").agg(
        F.max("order_number").alias("_top"), F.count(F.lit(1)).alias("_orders"))
    return per_pair.join(per_user, "user_id").select(
        "user_id", "product_id", "last_number",
        (F.col("_top") - F.col("last_number")).cast("long").alias("orders_since"),
        (F.col("orders_with") / F.col("_orders")).alias("order_share"))
