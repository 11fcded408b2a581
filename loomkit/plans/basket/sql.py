"""Reference SQL (DuckDB dialect) stating what the basket queries return,
over the raw tables registered as views under their own names.  Tests run
these beside the Spark jobs and compare results."""

CLEAN_ORDERS_CTE = r"""
norm_orders AS (
  SELECT DISTINCT order_id, user_id,
         lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')) AS eval_set,
         order_number, order_dow, order_hour_of_day, days_since_prior_order
  FROM basket_orders),
good_orders AS (SELECT * FROM norm_orders WHERE eval_set IN ('prior', 'train', 'test')),
clean_orders AS (
  SELECT * FROM good_orders
  WHERE order_id IN (SELECT order_id FROM good_orders GROUP BY order_id HAVING count(*) = 1))
"""

CLEAN_LINES_CTE = r"""
all_lines AS (
  SELECT DISTINCT 'prior' AS source, order_id, product_id, add_to_cart_order, reordered FROM prior_lines
  UNION
  SELECT DISTINCT 'train' AS source, order_id, product_id, add_to_cart_order, reordered FROM train_lines),
clean_lines AS (SELECT * FROM all_lines WHERE product_id IN (SELECT product_id FROM products))
"""

HISTORY_CTE = r"""
hist AS (
  SELECT o.user_id, l.product_id, o.order_number, o.order_dow,
         CASE WHEN o.order_hour_of_day BETWEEN 6 AND 12 THEN 0
              WHEN o.order_hour_of_day BETWEEN 13 AND 17 THEN 1 ELSE 2 END AS dp,
         o.days_since_prior_order AS dspo, p.aisle_id, p.department_id
  FROM clean_lines l
  JOIN clean_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  JOIN products p ON p.product_id = l.product_id
  WHERE l.source = 'prior'),
dow_mode AS (
  SELECT user_id, product_id, v AS prior_dow_mode FROM (
    SELECT user_id, product_id, v, row_number() OVER (PARTITION BY user_id, product_id ORDER BY n DESC, f) AS rk
    FROM (SELECT user_id, product_id, order_dow AS v, count(*) AS n, min(order_number) AS f
          FROM hist GROUP BY ALL)) WHERE rk = 1),
dp_mode AS (
  SELECT user_id, product_id, v AS prior_hod_mode FROM (
    SELECT user_id, product_id, v, row_number() OVER (PARTITION BY user_id, product_id ORDER BY n DESC, f) AS rk
    FROM (SELECT user_id, product_id, dp AS v, count(*) AS n, min(order_number) AS f
          FROM hist GROUP BY ALL)) WHERE rk = 1),
stats AS (
  SELECT user_id, product_id, any_value(aisle_id) AS aisle_id, any_value(department_id) AS department_id,
         count(*) AS prior_order_count, coalesce(avg(dspo), 0) AS prior_dspo_mean,
         coalesce(var_samp(dspo), 0) AS prior_dspo_var
  FROM hist GROUP BY ALL),
user_tot AS (SELECT user_id, count(*) AS t FROM hist GROUP BY ALL),
user_dep AS (SELECT user_id, department_id, count(*) AS c FROM hist GROUP BY ALL),
user_aisle AS (SELECT user_id, aisle_id, count(*) AS c FROM hist GROUP BY ALL),
cands AS (
  SELECT s.*, m1.prior_dow_mode, m2.prior_hod_mode,
         d.c / u.t AS user_dep_ratio, a.c / u.t AS user_aisle_ratio
  FROM stats s
  JOIN dow_mode m1 USING (user_id, product_id)
  JOIN dp_mode m2 USING (user_id, product_id)
  JOIN user_tot u USING (user_id)
  JOIN user_dep d USING (user_id, department_id)
  JOIN user_aisle a USING (user_id, aisle_id))
"""


def _targets(tag: str) -> str:
    return f"""
targets AS (
  SELECT order_id, user_id, order_dow,
         CASE WHEN order_hour_of_day BETWEEN 6 AND 12 THEN 0
              WHEN order_hour_of_day BETWEEN 13 AND 17 THEN 1 ELSE 2 END AS day_part,
         coalesce(days_since_prior_order, 0) AS days_since_prior_order
  FROM clean_orders WHERE eval_set = '{tag}')
"""


FEATURE_SELECT = """
  t.order_id, t.user_id, c.product_id, t.order_dow, t.day_part, t.days_since_prior_order,
  c.aisle_id, c.department_id, c.prior_order_count, c.prior_dow_mode, c.prior_hod_mode,
  c.prior_dspo_mean, c.prior_dspo_var, c.user_dep_ratio, c.user_aisle_ratio"""

LABELS_CTE = """
labels AS (SELECT order_id, product_id, max(reordered) AS label
           FROM clean_lines WHERE source = 'train' GROUP BY ALL)
"""

TRAINING_ROWS_CTES = ",".join([CLEAN_ORDERS_CTE, CLEAN_LINES_CTE, HISTORY_CTE, _targets("train"),
                               LABELS_CTE, f"""
training AS (
  SELECT {FEATURE_SELECT}, coalesce(l.label, 0) AS label
  FROM targets t JOIN cands c USING (user_id)
  LEFT JOIN labels l ON l.order_id = t.order_id AND l.product_id = c.product_id)
"""])

SCORING_ROWS_CTES = ",".join([CLEAN_ORDERS_CTE, CLEAN_LINES_CTE, HISTORY_CTE, _targets("test"), f"""
scoring AS (SELECT {FEATURE_SELECT} FROM targets t JOIN cands c USING (user_id))
"""])

INGEST_BASKET_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders"

INGEST_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines"

REORDER_TRAINING_SET_SQL = f"WITH {TRAINING_ROWS_CTES} SELECT * FROM training"

REORDER_SCORING_SET_SQL = f"WITH {SCORING_ROWS_CTES} SELECT * FROM scoring"

REORDER_MODEL_INPUTS_SQL = f"""
WITH {TRAINING_ROWS_CTES}, {_targets("test").replace("targets AS", "test_targets AS")},
scoring AS (SELECT {FEATURE_SELECT.replace("t.", "tt.")} FROM test_targets tt JOIN cands c USING (user_id))
SELECT 'train' AS split, order_id, product_id,
       [product_id, order_dow, day_part, prior_dow_mode, prior_hod_mode, aisle_id, department_id]::BIGINT[] AS cat,
       [days_since_prior_order, prior_order_count, prior_dspo_mean, prior_dspo_var,
        user_dep_ratio, user_aisle_ratio]::DOUBLE[] AS dense, label::DOUBLE AS label
FROM training
UNION ALL
SELECT 'test', order_id, product_id,
       [product_id, order_dow, day_part, prior_dow_mode, prior_hod_mode, aisle_id, department_id]::BIGINT[],
       [days_since_prior_order, prior_order_count, prior_dspo_mean, prior_dspo_var,
        user_dep_ratio, user_aisle_ratio]::DOUBLE[], NULL::DOUBLE
FROM scoring
"""

USER_ORDER_HABITS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
prior AS (SELECT *, CASE WHEN order_hour_of_day BETWEEN 6 AND 12 THEN 0
                         WHEN order_hour_of_day BETWEEN 13 AND 17 THEN 1 ELSE 2 END AS dp
          FROM clean_orders WHERE eval_set = 'prior'),
dm AS (SELECT user_id, v FROM (
         SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, f) AS rk
         FROM (SELECT user_id, order_dow AS v, count(*) AS n, min(order_number) AS f FROM prior GROUP BY ALL))
       WHERE rk = 1),
pm AS (SELECT user_id, v FROM (
         SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, f) AS rk
         FROM (SELECT user_id, dp AS v, count(*) AS n, min(order_number) AS f FROM prior GROUP BY ALL))
       WHERE rk = 1)
SELECT p.user_id, count(*) AS prior_orders, any_value(dm.v) AS dow_mode, any_value(pm.v) AS day_part_mode,
       coalesce(avg(days_since_prior_order), 0) AS gap_mean,
       coalesce(var_samp(days_since_prior_order), 0) AS gap_var
FROM prior p JOIN dm USING (user_id) JOIN pm USING (user_id)
GROUP BY p.user_id
"""

USER_CATEGORY_SHARES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_LINES_CTE}, {HISTORY_CTE.split('dow_mode AS')[0].rstrip().rstrip(',')},
tot AS (SELECT user_id, count(*) AS t FROM hist GROUP BY ALL)
SELECT user_id, 'department' AS level, department_id AS category_id, count(*) AS lines,
       count(*) / any_value(t) AS share
FROM hist JOIN tot USING (user_id) GROUP BY user_id, department_id
UNION ALL
SELECT user_id, 'aisle', aisle_id, count(*), count(*) / any_value(t)
FROM hist JOIN tot USING (user_id) GROUP BY user_id, aisle_id
"""

REORDER_WEIGHTED_LOGLOSS_SQL = f"""
WITH {TRAINING_ROWS_CTES},
z AS (SELECT prior_order_count - 3.0 AS z, label::DOUBLE AS y FROM training)
SELECT count(*) AS rows,
       avg(9 * y * ln(1 + exp(-z)) + (1 - y) * ln(1 + exp(z))) AS weighted_log_loss,
       avg(CASE WHEN 1 / (1 + exp(-z)) >= 0.6 THEN 1.0 ELSE 0.0 END) AS positive_rate,
       avg(CASE WHEN (1 / (1 + exp(-z)) >= 0.6) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM z
"""

BASKET_FROM_SCORES_SQL = f"""
WITH {SCORING_ROWS_CTES},
chosen AS (SELECT order_id, product_id,
                  prior_order_count / (prior_order_count + 1.0) > 0.7 AS pick FROM scoring)
SELECT order_id,
       coalesce(string_agg(CASE WHEN pick THEN product_id::VARCHAR END, ' ' ORDER BY product_id), 'None')
         AS products
FROM chosen GROUP BY order_id
"""

SPLIT_TRAINING_HALVES_SQL = f"""
WITH {TRAINING_ROWS_CTES},
ranked AS (SELECT order_id, product_id, row_number() OVER (ORDER BY order_id, product_id) - 1 AS position,
                  count(*) OVER () AS n FROM training)
SELECT order_id, product_id, CASE WHEN position < floor(n / 2) THEN 'first' ELSE 'second' END AS half,
       position
FROM ranked
"""


PRODUCT_REORDER_RATES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_LINES_CTE},
hist AS (
  SELECT o.user_id, l.product_id, l.reordered
  FROM clean_lines l
  JOIN clean_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  JOIN products p ON p.product_id = l.product_id
  WHERE l.source = 'prior')
SELECT product_id, count(*) AS lines, sum(reordered)::BIGINT AS reorders,
       count(DISTINCT user_id) AS users, sum(reordered) / count(*) AS reorder_rate
FROM hist GROUP BY ALL
"""

ORDERS_SINCE_LAST_PURCHASE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {CLEAN_LINES_CTE},
hist AS (
  SELECT o.user_id, l.product_id, o.order_id, o.order_number
  FROM clean_lines l
  JOIN clean_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  JOIN products p ON p.product_id = l.product_id
  WHERE l.source = 'prior'),
u AS (SELECT user_id, max(order_number) AS top, count(*) AS n FROM clean_orders
      WHERE eval_set = 'prior' GROUP BY ALL)
SELECT h.user_id, h.product_id, max(h.order_number) AS last_number,
       (any_value(u.top) - max(h.order_number))::BIGINT AS orders_since,
       count(DISTINCT h.order_id) / any_value(u.n) AS order_share
FROM hist h JOIN u USING (user_id) GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_LINES_CTE},
held AS (SELECT DISTINCT order_id, product_id FROM clean_lines),
holding AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS rank FROM pairs)
SELECT r.product_id, r.partner_id, r.rank::INTEGER AS rank, r.together AS orders_together,
       r.together / a.n AS confidence,
       (r.together / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM ranked r JOIN holding a ON a.product_id = r.product_id JOIN holding b ON b.product_id = r.partner_id
WHERE r.rank <= 10
"""

CUSTOMER_SUGGESTIONS_SQL = f"""
WITH partners AS ({PRODUCTS_BOUGHT_TOGETHER_SQL}), lines AS ({INGEST_ORDER_LINES_SQL}),
orders AS ({INGEST_BASKET_ORDERS_SQL}),
bought AS (SELECT DISTINCT user_id, product_id FROM lines JOIN orders USING (order_id)),
scored AS (
  SELECT b.user_id, p.partner_id AS product_id, round(sum(p.confidence), 9) AS score,
         first(b.product_id ORDER BY p.confidence DESC, b.product_id) AS because_id
  FROM bought b JOIN partners p USING (product_id)
  WHERE NOT EXISTS (FROM bought o WHERE o.user_id = b.user_id AND o.product_id = p.partner_id)
  GROUP BY ALL)
SELECT user_id, product_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INTEGER AS rank,
       score, because_id
FROM scored QUALIFY rank <= 10
"""
