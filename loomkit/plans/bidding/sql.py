"""Reference SQL (DuckDB dialect) stating what the bidding queries return,
over the raw tables registered as views under their own names."""

HOURLY_CTE = """
mr AS (SELECT DISTINCT household_id, measure, reading_time, value FROM meter_readings),
hourly AS (
  SELECT household_id, reading_time,
    CASE WHEN count(DISTINCT value) FILTER (WHERE measure = 'consumption') = 1
         THEN max(value) FILTER (WHERE measure = 'consumption') END AS consumption,
    CASE WHEN count(DISTINCT value) FILTER (WHERE measure = 'generation') = 1
         THEN max(value) FILTER (WHERE measure = 'generation') END AS generation
  FROM mr GROUP BY ALL)
"""

BIDS_CTE = """
br AS (SELECT DISTINCT * FROM bid_results),
bids AS (
  SELECT household_id, bid_time, action, target_price, target_volume,
         CASE WHEN trade_price = -1.0 THEN NULL ELSE trade_price END AS trade_price, trade_volume,
         CASE regexp_replace(status, '^\\s+|\\s+$', '', 'g')
              WHEN '未成交' THEN 'unfilled' WHEN '完全成交' THEN 'filled' WHEN '部分成交' THEN 'partial' END
           AS fill_state
  FROM br)
"""

SLOTS_CTE = """
last AS (SELECT household_id, max(reading_time) AS last FROM meter_readings GROUP BY ALL),
slots AS (
  SELECT household_id, unnest(generate_series(
           (last::DATE + 1)::TIMESTAMP, (last::DATE + 1)::TIMESTAMP + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS slot
  FROM last)
"""

INGEST_METER_READINGS_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

INGEST_BID_RESULTS_SQL = f"WITH {BIDS_CTE} SELECT * FROM bids WHERE fill_state IS NOT NULL"

NEXT_DAY_SLOTS_SQL = f"WITH {SLOTS_CTE} SELECT household_id, slot, hour(slot)::INTEGER AS hour FROM slots"

BID_CAP_VIOLATIONS_SQL = """
SELECT household_id, bid_time::DATE AS day, count(*) AS bids, count(*) > 100 AS over_cap
FROM (SELECT DISTINCT * FROM bid_results) GROUP BY ALL
"""

HOURLY_ENERGY_BALANCE_SQL = f"WITH {HOURLY_CTE} SELECT *, generation - consumption AS net FROM hourly"

NEXT_DAY_LOAD_PROFILE_SQL = f"""
WITH {HOURLY_CTE}, {SLOTS_CTE},
d AS (SELECT household_id, max(reading_time)::DATE AS d FROM hourly GROUP BY ALL),
prof AS (
  SELECT h.household_id, hour(h.reading_time) AS hour, avg(consumption) AS consumption_mean,
         avg(generation) AS generation_mean, count(consumption) AS consumption_n,
         count(generation) AS generation_n
  FROM hourly h JOIN d USING (household_id)
  WHERE h.reading_time::DATE BETWEEN d.d - 6 AND d.d GROUP BY ALL)
SELECT s.household_id, s.slot, p.consumption_mean, p.generation_mean,
       coalesce(p.consumption_n, 0) AS consumption_n, coalesce(p.generation_n, 0) AS generation_n
FROM slots s LEFT JOIN prof p ON p.household_id = s.household_id AND p.hour = hour(s.slot)
"""

BID_OUTCOME_DAILY_SQL = f"""
WITH {BIDS_CTE}
SELECT household_id, bid_time::DATE AS day, count(*) AS bids,
       count(*) FILTER (WHERE fill_state = 'filled') AS filled,
       count(*) FILTER (WHERE fill_state = 'partial') AS partial,
       count(*) FILTER (WHERE fill_state = 'unfilled') AS unfilled,
       coalesce(sum(trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial') AND action = 'buy'), 0)
         AS bought_volume,
       coalesce(sum(trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial') AND action = 'sell'), 0)
         AS sold_volume,
       sum(trade_price * trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial'))
         / nullif(sum(trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial')), 0)
         AS avg_trade_price
FROM bids WHERE fill_state IS NOT NULL GROUP BY ALL
"""

BID_FILL_RATES_SQL = f"""
WITH {BIDS_CTE}
SELECT household_id, hour(bid_time)::INTEGER AS hour, action, count(*) AS bids,
       avg(CASE WHEN fill_state IN ('filled', 'partial') THEN 1.0 ELSE 0.0 END) AS fill_rate,
       sum(trade_price * trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial'))
         / nullif(sum(trade_volume) FILTER (WHERE fill_state IN ('filled', 'partial')), 0)
         AS avg_trade_price
FROM bids WHERE fill_state IS NOT NULL GROUP BY ALL
"""

ENERGY_MARKET_VALUE_SQL = f"""
WITH {HOURLY_CTE}, {BIDS_CTE},
trades AS (SELECT *, trade_price * trade_volume AS value FROM bids
           WHERE fill_state IN ('filled', 'partial') AND trade_price IS NOT NULL),
prices AS (SELECT bid_time, sum(value) / sum(trade_volume) AS price FROM trades
           GROUP BY bid_time HAVING sum(trade_volume) <> 0),
own AS (SELECT household_id, bid_time::DATE AS day, sum(value) FILTER (WHERE action = 'sell') AS sold,
               sum(value) FILTER (WHERE action = 'buy') AS bought FROM trades GROUP BY ALL),
valued AS (SELECT household_id, reading_time::DATE AS day, generation - consumption AS net, price
           FROM hourly JOIN prices ON bid_time = reading_time WHERE generation - consumption IS NOT NULL)
SELECT v.household_id, v.day, count(*) AS hours, sum(greatest(net, 0) * price) AS surplus_value,
       sum(greatest(-net, 0) * price) AS shortfall_cost,
       coalesce(any_value(sold), 0) AS sold_value, coalesce(any_value(bought), 0) AS bought_cost
FROM valued v LEFT JOIN own o ON o.household_id = v.household_id AND o.day = v.day
GROUP BY v.household_id, v.day
"""

LOAD_PROFILE_REPLAY_SQL = f"""
WITH {HOURLY_CTE},
days AS (SELECT DISTINCT household_id, reading_time::DATE AS d FROM hourly),
issued AS (
  SELECT household_id, d FROM days
  QUALIFY d >= min(d) OVER (PARTITION BY household_id) + 6),
slots AS (
  SELECT i.household_id, i.d, a.reading_time, a.generation - a.consumption AS net
  FROM issued i JOIN hourly a
    ON a.household_id = i.household_id AND a.reading_time::DATE = i.d + 1
       AND a.reading_time = date_trunc('hour', a.reading_time)),
judged AS (
  SELECT s.household_id, s.reading_time, any_value(s.net) AS net,
         avg(h.generation) - avg(h.consumption) AS foreseen
  FROM slots s JOIN hourly h
    ON h.household_id = s.household_id AND hour(h.reading_time) = hour(s.reading_time)
       AND h.reading_time::DATE BETWEEN s.d - 6 AND s.d
  GROUP BY ALL)
SELECT household_id, hour(reading_time)::INTEGER AS hour, count(*) AS forecasts,
       sqrt(avg((foreseen - net) ** 2)) AS net_rmse,
       count(*) FILTER (WHERE (foreseen > 1e-6 AND net < -1e-6) OR (foreseen < -1e-6 AND net > 1e-6))
         AS wrong_side
FROM judged WHERE foreseen IS NOT NULL AND net IS NOT NULL GROUP BY ALL
"""
