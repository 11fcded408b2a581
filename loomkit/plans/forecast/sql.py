"""Reference SQL (DuckDB dialect) stating what the forecast queries return,
over the raw tables registered as views under their own names.  Tests run
these beside the Spark jobs and compare results."""

PLAIN = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

READINGS_CTE = r"""
blocks AS (
  SELECT file_name, line_no // 24 AS blk, count(DISTINCT line_no) AS n, min(line_no) AS first_no
  FROM station_log_lines GROUP BY ALL),
firsts AS (
  SELECT l.file_name, l.line_no, string_split(regexp_replace(l.line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM station_log_lines l JOIN blocks b
    ON b.file_name = l.file_name AND l.line_no = b.blk * 24 AND b.n = 24),
readings AS (
  SELECT DISTINCT file_name, line_no, f[3] AS station, f[4] AS observed_at, f[-1] AS temp_text FROM firsts)
"""

USABLE_CTE = READINGS_CTE + f""",
usable AS (
  SELECT DISTINCT r.station, r.observed_at, trim(r.temp_text)::DOUBLE AS temperature
  FROM readings r
  WHERE r.temp_text <> 'X' AND regexp_matches(trim(r.temp_text), {PLAIN})),
usable_area AS (
  SELECT u.*, s.grid_id, try_strptime(split_part(u.observed_at, ' ', 1), '%Y/%m/%d')::DATE AS obs_date
  FROM usable u JOIN weather_stations s ON s.station_name = u.station AND NOT s.remote),
daily_temp AS (
  SELECT grid_id, obs_date, avg(temperature) AS mean_temp, count(*) AS readings
  FROM usable_area GROUP BY ALL)
"""

RESERVE_CTE = r"""
reserve_rows AS (
  SELECT grid_id, trim(day_text) AS t,
         CASE WHEN unit = '萬瓩' THEN reserve * 10 ELSE reserve END AS reserve_mw, loaded_at
  FROM reserve_readings WHERE reserve IS NOT NULL),
reserve_days AS (
  SELECT grid_id, reserve_mw, loaded_at,
         CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$') THEN try_strptime(t, '%Y/%m/%d')
              WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(t, '%Y-%m-%d')
              WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} 00:00:00$') THEN try_strptime(left(t, 10), '%Y-%m-%d')
         END::DATE AS day
  FROM reserve_rows),
reserve AS (
  SELECT grid_id, day, reserve_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_id, day ORDER BY loaded_at DESC, reserve_mw DESC) AS rk
    FROM reserve_days WHERE day IS NOT NULL) WHERE rk = 1)
"""

GRID_CTE = RESERVE_CTE + """,
bounds AS (SELECT grid_id, min(day) AS lo, max(day) AS hi FROM reserve GROUP BY ALL),
cal AS (SELECT grid_id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM bounds),
grid AS (SELECT c.grid_id, c.day, r.reserve_mw FROM cal c LEFT JOIN reserve r USING (grid_id, day))
"""

CHANGE_CTE = GRID_CTE + """,
diffs AS (
  SELECT grid_id, day, reserve_mw - lag(reserve_mw) OVER (PARTITION BY grid_id ORDER BY day) AS x
  FROM grid),
chg AS (
  SELECT grid_id, x, row_number() OVER (PARTITION BY grid_id ORDER BY day) AS t,
         x - avg(x) OVER (PARTITION BY grid_id) AS d, count(*) OVER (PARTITION BY grid_id) AS n,
         avg(x) OVER (PARTITION BY grid_id) AS m
  FROM diffs WHERE x IS NOT NULL),
s0 AS (SELECT grid_id, sum(d * d) AS s0, any_value(n) AS n, any_value(m) AS m FROM chg GROUP BY ALL),
acf AS (
  SELECT a.grid_id, k.lag, sum(a.d * b.d) / nullif(any_value(s.s0), 0) AS acf, any_value(s.n) AS n
  FROM chg a JOIN range(1, 41) k(lag) ON true
  JOIN chg b ON b.grid_id = a.grid_id AND b.t = a.t - k.lag
  JOIN s0 s ON s.grid_id = a.grid_id
  WHERE k.lag < s.n
  GROUP BY a.grid_id, k.lag)
"""

INGEST_STATION_LOGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"

DAILY_STATION_TEMPERATURE_SQL = f"WITH {USABLE_CTE} SELECT * FROM daily_temp"

STATION_READING_QUALITY_SQL = f"""
WITH {READINGS_CTE}
SELECT r.station, any_value(s.remote) AS remote, count(*) AS blocks,
       count(*) FILTER (WHERE temp_text = 'X') AS missing,
       count(*) FILTER (WHERE temp_text IS DISTINCT FROM 'X'
                        AND NOT coalesce(regexp_matches(trim(temp_text), {PLAIN}), false)) AS unreadable,
       count(*) FILTER (WHERE temp_text IS DISTINCT FROM 'X'
                        AND coalesce(regexp_matches(trim(temp_text), {PLAIN}), false)) AS usable
FROM readings r LEFT JOIN weather_stations s ON s.station_name = r.station
GROUP BY r.station
"""

INGEST_RESERVE_SERIES_SQL = f"WITH {RESERVE_CTE} SELECT * FROM reserve"

FLAT_FORECASTS_CTE = f"""
docs AS (SELECT DISTINCT grid_id, issued_at, body FROM temp_forecasts WHERE json_valid(body)),
locs AS (
  SELECT grid_id, issued_at,
         unnest(json_extract(body, '$.cwbdata.resources.resource.data.agrWeatherForecasts.weatherForecasts.location[*]')) AS loc
  FROM docs),
items AS (
  SELECT grid_id, issued_at, json_extract_string(loc, '$.locationName') AS location_name, 'MaxT' AS element,
         unnest(json_extract(loc, '$.weatherElements.MaxT.daily[*]')) AS it FROM locs
  UNION ALL
  SELECT grid_id, issued_at, json_extract_string(loc, '$.locationName'), 'MinT',
         unnest(json_extract(loc, '$.weatherElements.MinT.daily[*]')) FROM locs),
flat AS (
  SELECT DISTINCT grid_id, issued_at, location_name, element,
         try_strptime(json_extract_string(it, '$.dataDate'), '%Y-%m-%d')::DATE AS forecast_date,
         CASE WHEN regexp_matches(trim(json_extract_string(it, '$.temperature')), {PLAIN})
              THEN trim(json_extract_string(it, '$.temperature'))::DOUBLE END AS temperature
  FROM items),
fmean AS (
  SELECT grid_id, issued_at, forecast_date, avg(temperature) AS mean_temp, count(*) AS "values"
  FROM flat WHERE temperature IS NOT NULL GROUP BY ALL)
"""

FLATTEN_TEMPERATURE_FORECASTS_SQL = f"WITH {FLAT_FORECASTS_CTE} SELECT * FROM flat"

FORECAST_DAILY_TEMPERATURE_SQL = f"WITH {FLAT_FORECASTS_CTE} SELECT * FROM fmean"

RESERVE_DAILY_GRID_SQL = f"WITH {GRID_CTE} SELECT * FROM grid"

RESERVE_FORWARD_FILL_SQL = f"""
WITH {GRID_CTE},
ff AS (
  SELECT grid_id, day,
    last_value(reserve_mw IGNORE NULLS) OVER w AS reserve_mw,
    last_value(CASE WHEN reserve_mw IS NOT NULL THEN day END IGNORE NULLS) OVER w AS source_day
  FROM grid WINDOW w AS (PARTITION BY grid_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT grid_id, day, reserve_mw, source_day, source_day <> day AS filled FROM ff
"""

RESERVE_DIFFERENCES_SQL = f"""
WITH {GRID_CTE},
d AS (
  SELECT grid_id, day,
         reserve_mw - lag(reserve_mw, 1) OVER w AS diff_1,
         reserve_mw - lag(reserve_mw, 7) OVER w AS diff_7,
         row_number() OVER w AS rn
  FROM grid WINDOW w AS (PARTITION BY grid_id ORDER BY day))
SELECT grid_id, day, diff_1, diff_7 FROM d WHERE rn > 1
"""

RESERVE_SERIES_EXTENT_SQL = f"""
WITH {RESERVE_CTE}
SELECT grid_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       (max(day) - min(day) + 1) - count(*) AS missing_days
FROM reserve GROUP BY ALL
"""

RESERVE_MONTHLY_MEAN_SQL = f"""
WITH {RESERVE_CTE}
SELECT grid_id, last_day(day) AS month_end, avg(reserve_mw) AS mean_mw, count(*) AS days
FROM reserve GROUP BY ALL
"""

MONTHLY_TEMPERATURE_RESERVE_SQL = f"""
WITH {RESERVE_CTE},
months AS (
  SELECT DISTINCT grid_id, regexp_extract(month_text, '(\\d+)\\s*年', 1) AS y, regexp_extract(month_text, '年\\s*(\\d+)\\s*月', 1) AS m,
         city_1, city_2, city_3, city_4, city_5, city_6
  FROM city_month_temperatures),
cities AS (
  SELECT grid_id, last_day(make_date(y::INTEGER + 1911, m::INTEGER, 1)) AS month_end,
         unnest([city_1, city_2, city_3, city_4, city_5, city_6]) AS t
  FROM months WHERE m <> '' AND y::INTEGER >= 108),
temps AS (SELECT grid_id, month_end, avg(t) AS mean_temp FROM cities WHERE t IS NOT NULL GROUP BY ALL),
means AS (SELECT grid_id, last_day(day) AS month_end, avg(reserve_mw) AS mean_mw FROM reserve GROUP BY ALL),
both_means AS (SELECT * FROM temps JOIN means USING (grid_id, month_end)),
bounds AS (
  SELECT grid_id, min(mean_temp) AS t0, max(mean_temp) AS t1, min(mean_mw) AS r0, max(mean_mw) AS r1, count(*) AS n,
         CASE WHEN count(*) > 1 AND min(mean_temp) < max(mean_temp) AND min(mean_mw) < max(mean_mw)
              THEN corr(mean_temp, mean_mw) END AS correlation
  FROM both_means GROUP BY ALL)
SELECT grid_id, month_end, mean_temp, mean_mw,
       CASE WHEN t1 > t0 THEN (mean_temp - t0) / (t1 - t0) ELSE 0 END AS temp_scaled,
       CASE WHEN r1 > r0 THEN (mean_mw - r0) / (r1 - r0) ELSE 0 END AS reserve_scaled, correlation
FROM both_means JOIN bounds USING (grid_id)
"""

RESERVE_WEEKDAY_PROFILE_SQL = f"""
WITH {RESERVE_CTE}
SELECT grid_id, (isodow(day) - 1)::INTEGER AS weekday, avg(reserve_mw) AS mean_mw, count(*) AS days
FROM reserve GROUP BY ALL
"""

RESERVE_MINMAX_SCALING_SQL = f"""
WITH {RESERVE_CTE},
b AS (SELECT grid_id, min(reserve_mw) AS y_min, max(reserve_mw) AS y_max FROM reserve GROUP BY ALL)
SELECT grid_id, day, reserve_mw,
       CASE WHEN y_max = y_min THEN 0.0 ELSE (reserve_mw - y_min) / (y_max - y_min) END AS scaled,
       y_min, y_max
FROM reserve JOIN b USING (grid_id)
"""

TEMPERATURE_RESERVE_CORRELATION_SQL = f"""
WITH {USABLE_CTE}, {RESERVE_CTE}
SELECT t.grid_id, count(*) AS shared_days,
       CASE WHEN count(*) >= 2 AND stddev_samp(mean_temp) > 0 AND stddev_samp(reserve_mw) > 0
            THEN covar_samp(mean_temp, reserve_mw) / (stddev_samp(mean_temp) * stddev_samp(reserve_mw)) END
         AS correlation
FROM daily_temp t JOIN reserve r ON r.grid_id = t.grid_id AND r.day = t.obs_date
GROUP BY t.grid_id
"""

TOP_CORRELATED_STATIONS_SQL = f"""
WITH {USABLE_CTE}, {RESERVE_CTE},
st AS (SELECT grid_id, station, obs_date, avg(temperature) AS temp FROM usable_area GROUP BY ALL),
c AS (
  SELECT st.grid_id, station, count(*) AS shared_days,
         CASE WHEN stddev_samp(temp) > 0 AND stddev_samp(reserve_mw) > 0
              THEN covar_samp(temp, reserve_mw) / (stddev_samp(temp) * stddev_samp(reserve_mw)) END AS correlation
  FROM st JOIN reserve r ON r.grid_id = st.grid_id AND r.day = st.obs_date
  GROUP BY ALL HAVING count(*) >= 3),
r AS (SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY correlation DESC, station) AS rank
      FROM c WHERE correlation IS NOT NULL)
SELECT grid_id, rank::INTEGER AS rank, station, correlation, shared_days FROM r WHERE rank <= 10
"""

REGRESSION_FIT_CTE = USABLE_CTE + "," + RESERVE_CTE + """,
tb AS (SELECT grid_id, min(mean_temp) AS t_min, max(mean_temp) AS t_max FROM daily_temp GROUP BY ALL),
yb AS (SELECT grid_id, min(reserve_mw) AS y_min, max(reserve_mw) AS y_max FROM reserve GROUP BY ALL),
pairs AS (
  SELECT t.grid_id, tb.t_min, tb.t_max, yb.y_min, yb.y_max,
         CASE WHEN t_max = t_min THEN 0.0 ELSE (mean_temp - t_min) / (t_max - t_min) END AS xs,
         CASE WHEN y_max = y_min THEN 0.0 ELSE (reserve_mw - y_min) / (y_max - y_min) END AS ys
  FROM daily_temp t JOIN reserve r ON r.grid_id = t.grid_id AND r.day = t.obs_date
  JOIN tb ON tb.grid_id = t.grid_id JOIN yb ON yb.grid_id = t.grid_id),
fit AS (
  SELECT grid_id, count(*) AS n_days,
         CASE WHEN count(*) >= 2 AND var_pop(xs) > 0 THEN regr_slope(ys, xs) END AS slope,
         CASE WHEN count(*) >= 2 AND var_pop(xs) > 0 THEN regr_intercept(ys, xs) END AS intercept,
         CASE WHEN count(*) >= 2 AND var_pop(xs) > 0 AND var_pop(ys) > 0
              THEN covar_pop(xs, ys) * covar_pop(xs, ys) / (var_pop(xs) * var_pop(ys)) END AS r2,
         any_value(t_min) AS t_min, any_value(t_max) AS t_max,
         any_value(y_min) AS y_min, any_value(y_max) AS y_max
  FROM pairs GROUP BY ALL)
"""

TEMPERATURE_REGRESSION_FIT_SQL = f"WITH {REGRESSION_FIT_CTE} SELECT * FROM fit"

TEMPERATURE_REGRESSION_FORECAST_SQL = f"""
WITH {REGRESSION_FIT_CTE}, {FLAT_FORECASTS_CTE},
latest AS (SELECT grid_id, max(issued_at) AS issued_at FROM fmean GROUP BY ALL)
SELECT f.grid_id, f.issued_at, f.forecast_date, f.mean_temp,
       (fit.intercept + fit.slope * CASE WHEN t_max = t_min THEN 0.0
                                         ELSE (f.mean_temp - t_min) / (t_max - t_min) END)
         * (y_max - y_min) + y_min AS predicted_mw
FROM fmean f JOIN latest USING (grid_id, issued_at) JOIN fit ON fit.grid_id = f.grid_id
WHERE fit.slope IS NOT NULL
"""

REGRESSION_HOLDOUT_RMSE_SQL = f"""
WITH {USABLE_CTE}, {RESERVE_CTE},
shared AS (
  SELECT t.grid_id, t.obs_date AS day, t.mean_temp, r.reserve_mw,
         row_number() OVER (PARTITION BY t.grid_id ORDER BY t.obs_date DESC) AS back,
         count(*) OVER (PARTITION BY t.grid_id) AS n
  FROM daily_temp t JOIN reserve r ON r.grid_id = t.grid_id AND r.day = t.obs_date),
train AS (SELECT * FROM shared WHERE n >= 10 AND back > 8),
test AS (SELECT * FROM shared WHERE n >= 10 AND back <= 8),
b AS (SELECT grid_id, min(mean_temp) AS t_min, max(mean_temp) AS t_max, min(reserve_mw) AS y_min,
             max(reserve_mw) AS y_max, count(*) AS n_train FROM train GROUP BY ALL),
p AS (
  SELECT grid_id, CASE WHEN t_max = t_min THEN 0.0 ELSE (mean_temp - t_min) / (t_max - t_min) END AS xs,
         CASE WHEN y_max = y_min THEN 0.0 ELSE (reserve_mw - y_min) / (y_max - y_min) END AS ys
  FROM train JOIN b USING (grid_id)),
fit AS (
  SELECT grid_id, CASE WHEN count(*) >= 2 AND var_pop(xs) > 0 THEN regr_slope(ys, xs) END AS slope,
         CASE WHEN count(*) >= 2 AND var_pop(xs) > 0 THEN regr_intercept(ys, xs) END AS intercept
  FROM p GROUP BY ALL),
pred AS (
  SELECT te.grid_id, b.n_train, te.reserve_mw AS actual,
         (fit.intercept + fit.slope * CASE WHEN t_max = t_min THEN 0.0
                                           ELSE (te.mean_temp - t_min) / (t_max - t_min) END)
           * (y_max - y_min) + y_min AS predicted
  FROM test te JOIN b USING (grid_id) JOIN fit USING (grid_id))
SELECT grid_id, any_value(n_train) AS n_train, count(*) AS n_test,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, avg(actual - predicted) AS mean_error
FROM pred GROUP BY ALL
"""

RESERVE_ACF_SQL = f"""
WITH {CHANGE_CTE}
SELECT grid_id, lag::INTEGER AS lag, acf,
       1.959964 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER (PARTITION BY grid_id ORDER BY lag
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) AS band,
       n
FROM acf
"""

RESERVE_CHANGE_DIAGNOSTICS_SQL = f"""
WITH {CHANGE_CTE},
mom AS (SELECT grid_id, avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4 FROM chg GROUP BY ALL),
lb AS (SELECT a.grid_id, sum(a.acf * a.acf / (s.n - a.lag)) AS q FROM acf a JOIN s0 s USING (grid_id)
       WHERE a.lag <= 10 GROUP BY ALL),
st AS (
  SELECT s.grid_id, s.n, s.m,
         CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS skew,
         CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) END AS kurtosis,
         s.n * (s.n + 2) * lb.q AS lb_q
  FROM s0 s JOIN mom USING (grid_id) JOIN lb USING (grid_id) WHERE s.n >= 12)
SELECT grid_id, n, m AS mean, skew, kurtosis,
       n / 6.0 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4) AS jb,
       exp(-(n / 6.0 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4)) / 2) AS jb_pvalue,
       lb_q,
       exp(-lb_q / 2) * (1 + lb_q / 2 + pow(lb_q / 2, 2) / 2 + pow(lb_q / 2, 3) / 6 + pow(lb_q / 2, 4) / 24)
         AS lb_pvalue
FROM st
"""

RESERVE_SERIES_UPSERT_SQL = RESERVE_CTE.replace(
    "reserve AS (\n  SELECT grid_id, day, reserve_mw FROM (",
    "reserve AS (\n  SELECT grid_id, day, reserve_mw, loaded_at FROM (").join(
    ["WITH ", " SELECT * FROM reserve"])

TEMPERATURE_ACCURACY_SQL = f"""
SELECT f.grid_id, issued_at, forecast_date, date_diff('day', issued_at::DATE, forecast_date) AS lead,
       f.mean_temp AS forecast_temp, o.mean_temp AS observed_temp,
       round(f.mean_temp - o.mean_temp, 6) AS error
FROM ({FORECAST_DAILY_TEMPERATURE_SQL}) f
JOIN ({DAILY_STATION_TEMPERATURE_SQL}) o ON o.grid_id = f.grid_id AND o.obs_date = f.forecast_date
"""
