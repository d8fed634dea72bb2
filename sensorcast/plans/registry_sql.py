"""DuckDB SQL stating what the registry jobs return, used to check them."""

LATEST_RUNS = """
SELECT city, run_id, start_time, quality_check, check_mae, winner, best_order, best_seasonal_order, val_mae
FROM validation_runs
QUALIFY row_number() OVER (PARTITION BY city ORDER BY start_time DESC, run_id DESC) = 1"""

APPROVED_ORDERS = "WITH latest AS (" + LATEST_RUNS + """)
SELECT city, run_id, best_order IS NOT NULL AND best_seasonal_order IS NOT NULL AS approved,
       CASE WHEN best_order IS NOT NULL AND best_seasonal_order IS NOT NULL THEN best_order END AS best_order,
       CASE WHEN best_order IS NOT NULL AND best_seasonal_order IS NOT NULL THEN best_seasonal_order END
         AS best_seasonal_order
FROM latest"""

_PICK = """
pick AS (
  SELECT city, model_name, version, promoted_at FROM promotions
  QUALIFY row_number() OVER (PARTITION BY city, model_name ORDER BY promoted_at DESC, version DESC) = 1
),
versions AS (
  SELECT * FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY city, model_name, version ORDER BY created_at) = 1
),
prod AS (
  SELECT v.city, v.model_name, v.version, v."order", v.seasonal_order, v.params, v.last_day, v.last_value,
         v.status, p.promoted_at
  FROM versions v JOIN pick p ON v.city = p.city AND v.model_name = p.model_name AND v.version = p.version
)"""

PRODUCTION_MODELS = "WITH" + _PICK + "\nSELECT * FROM prod"

VERSION_STAGES = "WITH" + _PICK + """,
last AS (SELECT city, model_name, version, max(promoted_at) AS last_promoted_at FROM promotions GROUP BY ALL)
SELECT v.city, v.model_name, v.version,
  CASE WHEN p.version IS NOT NULL THEN 'Production' WHEN l.last_promoted_at IS NOT NULL THEN 'Archived'
       ELSE 'None' END AS stage,
  l.last_promoted_at
FROM versions v
LEFT JOIN pick p ON v.city = p.city AND v.model_name = p.model_name AND v.version = p.version
LEFT JOIN last l ON v.city = l.city AND v.model_name = l.model_name AND v.version = l.version"""

NEXT_VERSIONS = "WITH approved AS (" + APPROVED_ORDERS + """),
top AS (SELECT city, max(version) AS v FROM model_versions WHERE model_name = 'daily_temp_model' GROUP BY city)
SELECT a.city, 'daily_temp_model' AS model_name, CAST(coalesce(t.v, 0) + 1 AS INTEGER) AS version,
       a.best_order AS "order", a.best_seasonal_order AS seasonal_order
FROM approved a LEFT JOIN top t ON a.city = t.city WHERE a.approved"""

ORDER_TEXTS = """
WITH t AS (
  SELECT run_id, best_order, best_seasonal_order,
         '(' || array_to_string(best_order, ', ') || ')' AS order_text,
         CASE WHEN best_seasonal_order IS NOT NULL THEN '(' || array_to_string(best_seasonal_order, ', ') || ')' END
           AS seasonal_text
  FROM validation_runs WHERE best_order IS NOT NULL
)
SELECT run_id, order_text, seasonal_text,
  CAST(regexp_extract_all(order_text, '-?[0-9]+') AS INTEGER[]) IS NOT DISTINCT FROM best_order
  AND CAST(regexp_extract_all(seasonal_text, '-?[0-9]+') AS INTEGER[]) IS NOT DISTINCT FROM best_seasonal_order
    AS round_trip
FROM t"""

VERSION_LINEAGE = """
WITH versions AS (
  SELECT * FROM model_versions
  QUALIFY row_number() OVER (PARTITION BY city, model_name, version ORDER BY created_at) = 1
)
SELECT v.city, v.model_name, v.version, r.run_id, r.start_time, r.quality_check,
  coalesce(r.best_order = v."order", false) AND coalesce(r.best_seasonal_order = v.seasonal_order, false)
    AS orders_match
FROM versions v
LEFT JOIN LATERAL (
  SELECT * FROM validation_runs x WHERE x.city = v.city AND x.start_time <= v.created_at
  ORDER BY x.start_time DESC, x.run_id DESC LIMIT 1
) r ON true"""

BLOCKED_CITIES = "WITH latest AS (" + LATEST_RUNS + ")," + _PICK + """,
cities AS (SELECT DISTINCT city FROM sensor_data)
SELECT c.city,
  CASE WHEN l.run_id IS NULL THEN 'no_run' ELSE 'latest_run_failed' END AS reason,
  l.run_id AS latest_run_id,
  p.version AS production_version
FROM cities c
LEFT JOIN latest l ON c.city = l.city
LEFT JOIN (SELECT * FROM prod WHERE model_name = 'daily_temp_model') p ON c.city = p.city
WHERE l.run_id IS NULL OR l.best_order IS NULL"""

RUN_SUMMARY = """
SELECT city, count(*) AS n_runs, count(*) FILTER (WHERE quality_check = 'PASSED') AS n_passed,
       count(*) FILTER (WHERE check_mae IS NULL) AS n_null_check, avg(check_mae) AS mean_check_mae,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM validation_runs GROUP BY city"""


MODEL_STATUS = "WITH" + _PICK + """,
cities AS (
  SELECT city, max(CAST(timestamp AS DATE)) FILTER (temperature IS NOT NULL AND NOT isnan(temperature)) AS latest_day
  FROM sensor_data GROUP BY city
),
newest AS (SELECT * FROM prod QUALIFY row_number() OVER (PARTITION BY city ORDER BY promoted_at DESC, model_name) = 1)
SELECT c.city, CASE WHEN n.status = 'ready' THEN 'Active' ELSE 'Inactive' END AS status, n.model_name, n.version, n.last_day,
       c.latest_day, CAST(c.latest_day - n.last_day AS INTEGER) AS days_behind
FROM cities c LEFT JOIN newest n ON c.city = n.city"""

STORE_ISSUES = "WITH" + _PICK + """,
v AS (
  SELECT *, list_sum(["order"[1], "order"[3], seasonal_order[1], seasonal_order[3]]) AS n_params,
         "order"[1] + "order"[2] + seasonal_order[4] * (seasonal_order[1] + seasonal_order[2]) AS n_values,
         "order"[3] + seasonal_order[4] * seasonal_order[3] AS n_errors
  FROM versions
),
states AS (
  SELECT s.*, v.status IS NOT NULL AND len(recent_values) = n_values AND len(recent_residuals) = n_errors
         AND len(list_filter(recent_values || recent_residuals, lambda x: x IS NOT NULL AND isfinite(x))) = n_values + n_errors AS fine
  FROM model_states s LEFT JOIN v USING (city, model_name, version)
),
published AS (SELECT * FROM daily_forecasts WHERE city IS NOT NULL AND version IS NOT NULL),
issues AS (
  SELECT 'unknown_promotion' AS issue, city, model_name, version FROM promotions p ANTI JOIN v USING (city, model_name, version)
  UNION ALL
  SELECT 'failed_promotion', city, model_name, version FROM promotions p JOIN v USING (city, model_name, version) WHERE status <> 'ready'
  UNION ALL
  SELECT 'wrong_params', city, model_name, version FROM v
  WHERE status = 'ready' AND (params IS NULL OR len(params) <> n_params
                              OR len(list_filter(params, lambda x: x IS NOT NULL AND isfinite(x))) <> n_params)
  UNION ALL
  SELECT 'missing_state', city, model_name, version FROM v ANTI JOIN model_states s USING (city, model_name, version) WHERE status = 'ready'
  UNION ALL
  SELECT 'wrong_state', city, model_name, version FROM states WHERE fine IS NOT TRUE
  UNION ALL
  SELECT 'unknown_forecast', city, NULL, version FROM published p ANTI JOIN v USING (city, version)
  UNION ALL
  SELECT 'repeated_forecast', city, NULL, version FROM published
  QUALIFY count(*) OVER (PARTITION BY city, version, created_at, forecast_date) > 1
)
SELECT issue, city, model_name, CAST(version AS BIGINT) AS version, count(*) AS n_rows FROM issues GROUP BY ALL"""
