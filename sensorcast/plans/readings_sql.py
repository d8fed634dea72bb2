"""DuckDB SQL stating what the readings-table jobs return, used to check them."""

from .registry_sql import _PICK

_SERIES = """
known AS (
  SELECT city, CAST(timestamp AS DATE) AS day, avg(temperature) AS value FROM sensor_data
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY city, CAST(timestamp AS DATE)
),
span AS (SELECT city, min(day) AS d0, max(day) AS d1 FROM known GROUP BY city),
calendar AS (SELECT city, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
joined AS (SELECT c.city, c.day, k.value FROM calendar c LEFT JOIN known k ON c.city = k.city AND c.day = k.day),
nb AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER up AS pd,
    last_value(value IGNORE NULLS) OVER up AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER down AS nd,
    first_value(value IGNORE NULLS) OVER down AS nv
  FROM joined
  WINDOW up AS (PARTITION BY city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY city ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
series AS (
  SELECT city, day, coalesce(value, pv + (nv - pv) * (day - pd) / (nd - pd)) AS value, value IS NULL AS is_imputed
  FROM nb
)"""

DAILY_TEMPERATURE_SERIES = "WITH" + _SERIES + "\nSELECT * FROM series"

SERIES_EXTENT = "WITH" + _SERIES + """
SELECT city, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (WHERE is_imputed) AS n_imputed
FROM series GROUP BY city"""

_SPLIT = _SERIES + """,
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY city) AS n_days, row_number() OVER (PARTITION BY city ORDER BY day) AS pos
  FROM series
),
split AS (
  SELECT city, day, value, is_imputed,
         CASE WHEN pos <= floor(n_days * 0.8) THEN 'train' ELSE 'test' END AS segment, n_days, pos
  FROM numbered WHERE n_days >= 50
),
pred AS (
  SELECT *, lag(value, 1) OVER w AS rw, lag(value, 7) OVER w AS srw
  FROM split WINDOW w AS (PARTITION BY city ORDER BY day)
),
scores AS (
  SELECT city, any_value(n_days) AS n_days,
    count(*) FILTER (WHERE segment = 'train') AS n_train,
    count(*) FILTER (WHERE segment = 'test') AS n_test,
    avg(abs(value - rw)) FILTER (WHERE segment = 'test') AS mae,
    avg(abs(value - srw)) FILTER (WHERE segment = 'test') AS seasonal_mae,
    avg(abs(value - rw)) FILTER (WHERE segment = 'test' AND pos > n_days - 3) AS recent_mae,
    avg(abs(value - srw)) FILTER (WHERE segment = 'test' AND pos > n_days - 3) AS seasonal_recent_mae
  FROM pred GROUP BY city
)"""

CHRONOLOGICAL_SPLIT = "WITH" + _SPLIT + "\nSELECT city, day, value, is_imputed, segment, n_days FROM split"

NAIVE_BACKTEST_SCORES = "WITH" + _SPLIT + """
SELECT city, n_days, n_train, n_test, mae, seasonal_mae, recent_mae,
       CASE WHEN recent_mae > 2.0 OR recent_mae IS NULL THEN 'FAILED' ELSE 'PASSED' END AS quality_check
FROM scores"""

RANDOM_WALK_TEST_PREDICTIONS = "WITH" + _SPLIT + """
SELECT city, day, value AS actual, rw AS predicted, abs(value - rw) AS abs_error FROM pred WHERE segment = 'test'"""

NAIVE_WINNER = "WITH" + _SPLIT + "," + _PICK + """,
decided AS (
  SELECT s.city,
    CASE WHEN EXISTS (SELECT 1 FROM prod p WHERE p.city = s.city) THEN s.seasonal_mae END AS current_mae,
    s.mae AS new_mae, s.recent_mae, s.seasonal_recent_mae
  FROM scores s
),
w AS (
  SELECT *, CASE WHEN current_mae IS NULL THEN 'New (Default)'
                 WHEN new_mae < current_mae - 0.05 THEN 'New (New Params)'
                 ELSE 'Current (Retain Old)' END AS winner
  FROM decided
)
SELECT city, current_mae, new_mae, winner,
  CASE WHEN winner = 'Current (Retain Old)' THEN seasonal_recent_mae ELSE recent_mae END AS check_mae,
  CASE WHEN (CASE WHEN winner = 'Current (Retain Old)' THEN seasonal_recent_mae ELSE recent_mae END) <= 2.0
       THEN 'PASSED' ELSE 'FAILED' END AS quality_check
FROM w"""

DAILY_READING_MEANS = """
SELECT city, CAST(timestamp AS DATE) AS day,
  avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature,
  avg(CASE WHEN NOT isnan(humidity) THEN humidity END) AS humidity,
  avg(CASE WHEN NOT isnan(pm2_5) THEN pm2_5 END) AS pm2_5,
  avg(CASE WHEN NOT isnan(pm10) THEN pm10 END) AS pm10,
  count(*) AS n_rows
FROM sensor_data GROUP BY city, CAST(timestamp AS DATE)"""

TEMPERATURE_GAPS = """
WITH known AS (
  SELECT DISTINCT city, CAST(timestamp AS DATE) AS day FROM sensor_data
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
),
nx AS (SELECT city, day, lead(day) OVER (PARTITION BY city ORDER BY day) AS next_day FROM known)
SELECT city, CAST(day + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS n_days
FROM nx WHERE next_day - day > 1"""

MONTHLY_SERIES_COVERAGE = "WITH" + _SERIES + """
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE is_imputed) AS n_imputed, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM series GROUP BY city, CAST(date_trunc('month', day) AS DATE)"""

READINGS_QUALITY = """
SELECT city, source, count(*) AS n_rows,
  count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS n_null_temperature,
  count(*) FILTER (WHERE temperature < 10 OR temperature > 50) AS n_out_of_range,
  count(*) FILTER (WHERE humidity IS NULL OR isnan(humidity)) AS n_null_humidity,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM sensor_data GROUP BY city, source"""

_UNSEEN = _PICK + """,
models AS (SELECT city, version, last_day, last_value FROM prod WHERE model_name = 'daily_temp_model'),
fresh AS (
  SELECT s.city, CAST(s.timestamp AS DATE) AS day, avg(s.temperature) AS value
  FROM sensor_data s JOIN models m ON s.city = m.city
  WHERE s.temperature IS NOT NULL AND NOT isnan(s.temperature) AND s.timestamp > CAST(m.last_day AS TIMESTAMP)
  GROUP BY s.city, CAST(s.timestamp AS DATE)
),
live AS (
  SELECT m.city, m.version, m.last_day, m.last_value, max(f.day) AS d1
  FROM models m JOIN fresh f ON m.city = f.city GROUP BY ALL HAVING max(f.day) > m.last_day
),
points AS (
  SELECT l.city, f.day, f.value FROM live l JOIN fresh f ON l.city = f.city
  UNION ALL
  SELECT city, last_day, last_value FROM live l
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.city = l.city AND f.day = l.last_day)
),
cal AS (
  SELECT city, version, last_day, CAST(unnest(generate_series(last_day, d1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM live
),
j AS (SELECT c.city, c.version, c.last_day, c.day, p.value FROM cal c LEFT JOIN points p ON c.city = p.city AND c.day = p.day),
nb AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER up AS pd,
    last_value(value IGNORE NULLS) OVER up AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER down AS nd,
    first_value(value IGNORE NULLS) OVER down AS nv
  FROM j
  WINDOW up AS (PARTITION BY city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY city ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
unseen AS (
  SELECT city, version, day, coalesce(value, pv + (nv - pv) * (day - pd) / (nd - pd)) AS value,
         value IS NULL AS is_imputed
  FROM nb WHERE day > last_day
)"""

UNSEEN_DAYS = "WITH" + _UNSEEN + "\nSELECT * FROM unseen"
