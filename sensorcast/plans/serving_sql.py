"""DuckDB SQL stating what the dashboard and forecast-check jobs return, used to check them."""

from .readings_sql import _SERIES, _UNSEEN

RECENT_READINGS = """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS INTEGER) AS rank,
       timestamp, temperature, humidity, source
FROM sensor_data
QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) <= 90"""

LATEST_FORECAST_BATCH = """
SELECT id, city, forecast_date, predicted_temperature, created_at, version FROM daily_forecasts
QUALIFY rank() OVER (PARTITION BY city ORDER BY created_at DESC) = 1"""

HEADLINE = "WITH latest AS (" + LATEST_FORECAST_BATCH + """),
newest AS (
  SELECT city, timestamp AS latest_timestamp, temperature AS latest_temperature FROM sensor_data
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) = 1
),
nxt AS (
  SELECT city, forecast_date AS next_date, predicted_temperature AS next_temperature FROM latest
  WHERE city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY forecast_date, id) = 1
)
SELECT n.city, n.latest_timestamp, n.latest_temperature, strftime(n.latest_timestamp, '%Y-%m-%d') AS latest_date,
       printf('%.1f°C', n.latest_temperature) AS temperature_text, x.next_date, x.next_temperature
FROM newest n LEFT JOIN nxt x ON n.city = x.city"""

HISTORY_FORECAST_TIMELINE = "WITH recent AS (" + RECENT_READINGS + "), latest AS (" + LATEST_FORECAST_BATCH + """)
SELECT city, timestamp AS time, temperature AS value, 'history' AS kind FROM recent
UNION ALL
SELECT city, CAST(forecast_date AS TIMESTAMP) AS time, predicted_temperature AS value, 'forecast' AS kind
FROM latest WHERE city IS NOT NULL"""

FORECASTS_WITH_ACTUALS = """
WITH actual AS (
  SELECT city, CAST(timestamp AS DATE) AS day, avg(temperature) AS actual FROM sensor_data
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY city, CAST(timestamp AS DATE)
)
SELECT f.id, f.city, f.forecast_date, CAST(f.forecast_date - CAST(f.created_at AS DATE) AS INTEGER) AS lead_days,
       f.predicted_temperature, a.actual, f.predicted_temperature - a.actual AS error
FROM daily_forecasts f LEFT JOIN actual a ON f.city = a.city AND f.forecast_date = a.day
WHERE f.city IS NOT NULL"""

FORECAST_ERRORS = "WITH pairs AS (" + FORECASTS_WITH_ACTUALS + """)
SELECT city, lead_days, count(*) AS n_forecasts, count(actual) AS n_scored, avg(abs(error)) AS mae, avg(error) AS bias
FROM pairs GROUP BY city, lead_days"""

FORECAST_VERSIONS = "WITH" + _UNSEEN + """,
latest AS (""" + LATEST_FORECAST_BATCH + """),
batch AS (
  SELECT city, max(created_at) AS batch_created_at, max(version) AS batch_version FROM latest
  WHERE city IS NOT NULL GROUP BY city
),
p AS (SELECT city, version AS production_version FROM prod WHERE model_name = 'daily_temp_model')
SELECT coalesce(b.city, p.city) AS city, b.batch_created_at, b.batch_version, p.production_version,
       coalesce(b.batch_version = p.production_version, false) AS is_current
FROM batch b FULL JOIN p ON b.city = p.city"""

NEXT_FORECAST_DATES = "WITH" + _UNSEEN + """,
last_new AS (SELECT city, max(day) AS d FROM unseen GROUP BY city),
base AS (
  SELECT p.city, p.model_name, p.version, coalesce(l.d, p.last_day) AS last_data_day
  FROM prod p LEFT JOIN last_new l ON p.city = l.city WHERE p.model_name = 'daily_temp_model'
)
SELECT city, model_name, version, CAST(step AS INTEGER) AS step, last_data_day,
       CAST(last_data_day + CAST(step AS INTEGER) AS DATE) AS forecast_date
FROM base, (SELECT unnest([1, 2, 3]) AS step)"""

FORECAST_SKILL = "WITH" + _SERIES + """,
pairs AS (""" + FORECASTS_WITH_ACTUALS + """),
observed AS (
  SELECT city, day, last_value(CASE WHEN NOT is_imputed THEN value END IGNORE NULLS)
                      OVER (PARTITION BY city ORDER BY day) AS value
  FROM series
),
scored AS (
  SELECT p.city, p.error, p.actual, s.value AS persistence
  FROM pairs p JOIN observed s
    ON s.city = p.city AND s.day = CAST(p.forecast_date - (p.lead_days + 1) AS DATE)
  WHERE p.actual IS NOT NULL
)
SELECT city, count(*) AS n_scored, avg(abs(error)) AS mae, avg(abs(persistence - actual)) AS persistence_mae,
       CASE WHEN avg(abs(persistence - actual)) > 0 THEN 1 - avg(abs(error)) / avg(abs(persistence - actual)) END
         AS skill
FROM scored GROUP BY city"""
