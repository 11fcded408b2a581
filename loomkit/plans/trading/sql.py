"""Reference SQL (DuckDB dialect) stating what the trading queries return,
over the raw tables registered as views under their own names."""

BARS_CTE = """
bars AS (SELECT DISTINCT symbol, seq, bar_date, open, high, low, close, dataset FROM price_bars)
"""

SCALED_CTE = BARS_CTE + """,
ob AS (SELECT symbol, min(open) AS o_min, max(open) AS o_max FROM bars WHERE dataset = 'training' GROUP BY ALL),
scaled AS (
  SELECT symbol, seq,
         CASE WHEN open IS NULL THEN NULL WHEN o_max = o_min THEN 0.0 ELSE (open - o_min) / (o_max - o_min) END AS open_s,
         CASE WHEN high IS NULL THEN NULL WHEN o_max = o_min THEN 0.0 ELSE (high - o_min) / (o_max - o_min) END AS high_s,
         CASE WHEN low IS NULL THEN NULL WHEN o_max = o_min THEN 0.0 ELSE (low - o_min) / (o_max - o_min) END AS low_s,
         CASE WHEN close IS NULL THEN NULL WHEN o_max = o_min THEN 0.0 ELSE (close - o_min) / (o_max - o_min) END AS close_s,
         o_min, o_max
  FROM bars JOIN ob USING (symbol))
"""

INGEST_PRICE_BARS_SQL = BARS_CTE.join(["WITH ", """,
single AS (SELECT symbol, seq FROM bars GROUP BY ALL HAVING count(*) = 1)
SELECT b.* FROM bars b JOIN single USING (symbol, seq)
WHERE high IS NOT NULL AND low IS NOT NULL AND high >= low
  AND open BETWEEN low AND high AND close BETWEEN low AND high
  AND open > 0 AND close > 0 AND high > 0 AND low > 0
"""])

SCALED_PRICE_BARS_SQL = f"WITH {SCALED_CTE} SELECT * FROM scaled"

WINDOW_SAMPLES_SQL = f"""
WITH {BARS_CTE},
tr AS (SELECT * FROM bars WHERE dataset = 'training'),
b AS (SELECT symbol, min(open) AS olo, max(open) AS ohi, min(high) AS hlo, max(high) AS hhi,
             min(low) AS llo, max(low) AS lhi, min(close) AS clo, max(close) AS chi FROM tr GROUP BY ALL),
s AS (
  SELECT symbol, seq,
    CASE WHEN open IS NULL THEN NULL WHEN ohi = olo THEN 0.0 ELSE (open - olo) / (ohi - olo) END AS o,
    CASE WHEN high IS NULL THEN NULL WHEN hhi = hlo THEN 0.0 ELSE (high - hlo) / (hhi - hlo) END AS h,
    CASE WHEN low IS NULL THEN NULL WHEN lhi = llo THEN 0.0 ELSE (low - llo) / (lhi - llo) END AS l,
    CASE WHEN close IS NULL THEN NULL WHEN chi = clo THEN 0.0 ELSE (close - clo) / (chi - clo) END AS c
  FROM tr JOIN b USING (symbol)),
w AS (
  SELECT symbol, seq AS label_seq, o AS label,
         list([o, h, l, c]) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "window",
         row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn
  FROM s)
SELECT symbol, label_seq, "window", label FROM w WHERE rn > 10
"""

MOMENTUM_TRADE_ACTIONS_SQL = f"""
WITH {SCALED_CTE},
ch AS (
  SELECT symbol, seq,
         CASE WHEN lag(open_s, 4) OVER w <> 0 THEN (open_s - lag(open_s, 4) OVER w) / lag(open_s, 4) OVER w END AS change
  FROM scaled WINDOW w AS (PARTITION BY symbol ORDER BY seq)),
sig AS (
  SELECT *, CASE WHEN isnan(change) THEN NULL WHEN change >= 0.014 THEN 0 WHEN change <= -0.0115 THEN 1 END AS s
  FROM ch),
pos AS (
  SELECT symbol, seq, change,
         coalesce(last_value(s IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position
  FROM sig)
SELECT symbol, seq, change,
       (position - coalesce(lag(position) OVER (PARTITION BY symbol ORDER BY seq), 0))::INTEGER AS action,
       position::INTEGER AS position
FROM pos
"""

RETURN_THRESHOLDS_SQL = f"""
WITH {BARS_CTE},
r AS (
  SELECT symbol, open / lag(open) OVER (PARTITION BY symbol ORDER BY seq) - 1 AS r
  FROM bars WHERE dataset = 'training')
SELECT symbol, count(*) AS n_returns, quantile_cont(r, 0.3) AS q30, quantile_cont(r, 0.7) AS q70
FROM r WHERE r IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

SMA_CLOSE_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, seq,
       CASE WHEN count(*) OVER w = 10 THEN avg(close) OVER w END AS sma_10
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

STOCHASTIC_OSCILLATOR_SQL = f"""
WITH {BARS_CTE},
k AS (
  SELECT symbol, seq,
    CASE WHEN count(*) OVER w = 9 AND count(high) OVER w = 9 AND count(low) OVER w = 9 THEN
      CASE WHEN max(high) OVER w = min(low) OVER w THEN 0.0
           ELSE 100.0 * (close - min(low) OVER w) / (max(high) OVER w - min(low) OVER w) END
    END AS raw_k
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)),
sk AS (
  SELECT symbol, seq, CASE WHEN count(raw_k) OVER w = 3 THEN avg(raw_k) OVER w END AS slow_k
  FROM k WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT symbol, seq, slow_k,
       CASE WHEN count(slow_k) OVER w = 3 THEN avg(slow_k) OVER w END AS slow_d
FROM sk WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

BARS_WITH_INDEX_CLOSES_SQL = f"""
WITH {BARS_CTE},
n AS (SELECT count(DISTINCT index_code) AS n FROM index_closes),
full_days AS (
  SELECT trade_date FROM index_closes WHERE close IS NOT NULL GROUP BY trade_date
  HAVING count(DISTINCT index_code) = (SELECT n FROM n))
SELECT b.symbol, b.seq, b.bar_date, b.close, i.index_code, i.close AS index_close
FROM bars b JOIN full_days f ON f.trade_date = b.bar_date
JOIN index_closes i ON i.trade_date = b.bar_date AND i.close IS NOT NULL
"""

LAST_WINDOW_BARS_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rank
      FROM bars WHERE dataset = 'training')
SELECT symbol, rank::INTEGER AS rank, seq, open, high, low, close FROM r WHERE rank <= 10
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH acts AS ({MOMENTUM_TRADE_ACTIONS_SQL}), {BARS_CTE},
steps AS (
  SELECT a.symbol, a.action, a.position, b.open, n.open AS next_open
  FROM acts a JOIN bars b USING (symbol, seq)
  JOIN bars n ON n.symbol = a.symbol AND n.seq = a.seq + 1
  WHERE b.dataset <> 'training' AND b.open > 0 AND n.open > 0)
SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE action <> 0) AS trades,
       exp(sum(CASE WHEN position = 1 THEN ln(next_open / open) ELSE 0 END)) - 1 AS strategy_return,
       exp(sum(ln(next_open / open))) - 1 AS buy_hold_return
FROM steps GROUP BY symbol
"""

# Recursive averages step by step: each row continues from the row before it.
AVERAGES_CTE = BARS_CTE + """,
moves AS (
  SELECT symbol, seq, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY seq) AS d FROM bars),
steps AS (
  SELECT symbol, seq, close, greatest(d, 0) AS gain, greatest(-d, 0) AS loss,
         avg(greatest(d, 0)) OVER w14 AS gain_14, avg(greatest(-d, 0)) OVER w14 AS loss_14,
         avg(close) OVER w12 AS close_12, avg(close) OVER w26 AS close_26
  FROM moves
  WINDOW w12 AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w26 AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)),
averages AS (
  SELECT symbol, seq, NULL::DOUBLE AS up, NULL::DOUBLE AS down, NULL::DOUBLE AS fast, NULL::DOUBLE AS slow
  FROM steps WHERE seq = 0
  UNION ALL
  SELECT s.symbol, s.seq,
         CASE WHEN s.seq = 14 THEN gain_14 ELSE (13 * up + gain) / 14 END,
         CASE WHEN s.seq = 14 THEN loss_14 ELSE (13 * down + loss) / 14 END,
         CASE WHEN s.seq = 25 THEN close_12 ELSE fast + (close - fast) * 2 / 13 END,
         CASE WHEN s.seq = 25 THEN close_26 ELSE slow + (close - slow) * 2 / 27 END
  FROM averages a JOIN steps s ON s.symbol = a.symbol AND s.seq = a.seq + 1),
lines AS (
  SELECT symbol, seq, fast - slow AS macd, avg(fast - slow) OVER (
    PARTITION BY symbol ORDER BY seq ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_9
  FROM averages),
signals AS (
  SELECT symbol, seq, macd, macd_9 AS signal FROM lines WHERE seq = 33
  UNION ALL
  SELECT l.symbol, l.seq, l.macd, signal + (l.macd - signal) * 2 / 10
  FROM signals s JOIN lines l ON l.symbol = s.symbol AND l.seq = s.seq + 1)
"""

RSI_CLOSE_SQL = f"""
WITH RECURSIVE {AVERAGES_CTE}
SELECT symbol, seq, CASE WHEN up + down = 0 THEN 0 ELSE 100 * up / (up + down) END AS rsi_14 FROM averages
"""

MACD_HISTOGRAM_SQL = f"""
WITH RECURSIVE {AVERAGES_CTE}
SELECT symbol, seq, l.macd, signal, l.macd - signal AS hist FROM lines l LEFT JOIN signals USING (symbol, seq)
"""

INDICATOR_TRAINING_TABLE_SQL = f"""
WITH raw AS (
  SELECT b.symbol, b.seq, unnest(list_concat(
           [b.open, b.high, b.low, b.close, sma_10, rsi_14, hist, slow_k, slow_d], closes)) AS x,
         generate_subscripts(list_concat([0, 0, 0, 0, 0, 0, 0, 0, 0], closes), 1) AS i
  FROM (SELECT DISTINCT * EXCLUDE received_at FROM price_bars) b
  JOIN ({SMA_CLOSE_SQL}) USING (symbol, seq) JOIN ({RSI_CLOSE_SQL}) USING (symbol, seq)
  JOIN ({MACD_HISTOGRAM_SQL}) USING (symbol, seq) JOIN ({STOCHASTIC_OSCILLATOR_SQL}) USING (symbol, seq)
  JOIN (SELECT symbol, seq, list(index_close ORDER BY index_code) AS closes
        FROM ({BARS_WITH_INDEX_CLOSES_SQL}) GROUP BY ALL) USING (symbol, seq)
  WHERE dataset = 'training'),
kept AS (SELECT * FROM raw WHERE (symbol, seq) NOT IN (SELECT (symbol, seq) FROM raw WHERE x IS NULL)),
bounds AS (SELECT symbol, i, min(x) AS lo, max(x) AS hi FROM kept GROUP BY ALL)
SELECT symbol, seq, list(CASE WHEN hi = lo THEN 0 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS features,
       min(lo) FILTER (i = 1) AS open_min, min(hi) FILTER (i = 1) AS open_max
FROM kept JOIN bounds USING (symbol, i) GROUP BY symbol, seq
"""
