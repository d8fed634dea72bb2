"""DuckDB SQL stating what the forecasting streams return, used to check them."""

from .ingest_sql import _OBSERVATIONS, OBSERVATION_DAILY_MEANS
from .registry_sql import _PICK

SERVED_DAYS = "WITH" + _OBSERVATIONS + "," + _PICK + """,
days AS (SELECT DISTINCT city, CAST(timestamp AS DATE) AS day FROM obs WHERE temperature IS NOT NULL)
SELECT p.city, p.model_name, p.version, d.day AS last_data_day, CAST(1 AS BIGINT) AS n_batches,
       d.day + 1 AS first_forecast_date, d.day + 3 AS last_forecast_date
FROM prod p JOIN days d ON d.city = p.city AND d.day > p.last_day
WHERE p.status = 'ready' AND p.params IS NOT NULL"""

FORECAST_ALERTS = "WITH means AS (" + OBSERVATION_DAILY_MEANS + """),
published AS (
  SELECT * FROM daily_forecasts WHERE city IS NOT NULL AND created_at < CAST(forecast_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY created_at DESC, id DESC) = 1
),
scored AS (
  SELECT m.city, m.day, p.predicted_temperature, m.temperature AS actual,
         row_number() OVER (PARTITION BY m.city ORDER BY m.day) AS place
  FROM means m JOIN published p ON p.city = m.city AND p.forecast_date = m.day
  WHERE m.temperature IS NOT NULL
),
judged AS (
  SELECT a.city, a.day, a.predicted_temperature, a.actual,
         (SELECT avg(abs(b.predicted_temperature - b.actual)) FROM scored b
          WHERE b.city = a.city AND b.place BETWEEN a.place - 2 AND a.place) AS recent_mae
  FROM scored a WHERE a.place >= 3
)
SELECT city, day, predicted_temperature, actual, CASE WHEN isfinite(recent_mae) THEN recent_mae END AS recent_mae
FROM judged WHERE recent_mae > 2.0"""
