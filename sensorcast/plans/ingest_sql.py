"""DuckDB SQL stating what the export and observation jobs return, used to check them."""

from .history_sql import _FILLED, _MASKED, HISTORY_READINGS, MASKED_DAILY_MEANS

_EXPORT = """
batch AS (
  SELECT CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS timestamp, city, CAST(temp AS DOUBLE) AS temperature,
         CAST(humidity AS DOUBLE) AS humidity, CAST(NULL AS DOUBLE) AS pm2_5, CAST(NULL AS DOUBLE) AS pm10,
         'visual_crossing' AS source, file_path, row_no
  FROM export_rows
),
kept AS (
  SELECT * FROM batch
  QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY file_path DESC, row_no DESC) = 1
)"""

EXPORT_READINGS = "WITH" + _EXPORT + """
SELECT timestamp, city, temperature, humidity, pm2_5, pm10, source FROM batch"""

EXPORT_KEY_CONFLICTS = "WITH" + _EXPORT + """,
k AS (SELECT city, timestamp, count(*) AS n_in_batch FROM batch GROUP BY city, timestamp),
f AS (
  SELECT k.city, k.timestamp, k.n_in_batch,
         EXISTS (SELECT 1 FROM sensor_data s WHERE s.city = k.city AND s.timestamp = k.timestamp) AS in_table
  FROM k
)
SELECT * FROM f WHERE n_in_batch > 1 OR in_table"""

EXPORT_NEW_KEYS = "WITH" + _EXPORT + """
SELECT timestamp, city, temperature, humidity, pm2_5, pm10, source FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM sensor_data s WHERE s.city = k.city AND s.timestamp = k.timestamp)"""

READINGS_AFTER_UPSERT = "WITH" + _EXPORT + """
SELECT timestamp, city, temperature, humidity, pm2_5, pm10, source FROM sensor_data s
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE s.city = k.city AND s.timestamp = k.timestamp)
UNION ALL
SELECT timestamp, city, temperature, humidity, pm2_5, pm10, source FROM kept"""

_OBSERVATIONS = """
objects AS (
  SELECT city, received_at, landed_at, payload FROM observation_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
checked AS (
  SELECT *, json_type(payload, '$.main') = 'OBJECT' AS main_is_object,
         json_exists(payload, '$.main.temp') AND json_exists(payload, '$.main.humidity') AS has_fields,
         json_extract_string(payload, '$.cod') AS cod
  FROM objects
),
usable AS (
  SELECT city, received_at, landed_at, payload,
         TRY_CAST(json_extract_string(payload, '$.main.temp') AS DOUBLE) AS temperature,
         TRY_CAST(json_extract_string(payload, '$.main.humidity') AS DOUBLE) AS humidity
  FROM checked WHERE city IS NOT NULL AND main_is_object AND has_fields
),
obs AS (
  SELECT received_at AS timestamp, city, temperature, humidity, CAST(NULL AS DOUBLE) AS pm2_5,
         CAST(NULL AS DOUBLE) AS pm10, 'api' AS source
  FROM usable
  QUALIFY row_number() OVER (PARTITION BY city, received_at ORDER BY landed_at, payload) = 1
)"""

OBSERVATION_READINGS = "WITH" + _OBSERVATIONS + "\nSELECT * FROM obs"

NEW_OBSERVATION_READINGS = "WITH" + _OBSERVATIONS + """
SELECT * FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM sensor_data s WHERE s.city = o.city AND s.timestamp = o.timestamp)"""

OBSERVATION_DAILY_MEANS = "WITH" + _OBSERVATIONS + """
SELECT city, CAST(timestamp AS DATE) AS day, count(*) AS n_obs, avg(temperature) AS temperature,
       avg(humidity) AS humidity
FROM obs GROUP BY city, CAST(timestamp AS DATE)"""

QUARANTINED_PAYLOADS = "WITH" + _OBSERVATIONS + """,
flags AS (
  SELECT p.*, c.payload IS NOT NULL AS is_object, c.cod, coalesce(c.main_is_object AND c.has_fields, false) AS ok
  FROM observation_payloads p
  LEFT JOIN (SELECT DISTINCT payload, main_is_object, has_fields, cod FROM checked) c ON p.payload = c.payload
)
SELECT city, received_at, landed_at, payload,
  CASE WHEN city IS NULL THEN 'null_city'
       WHEN NOT is_object THEN 'not_json'
       WHEN cod IS NOT NULL AND cod <> '200' THEN 'api_error'
       ELSE 'missing_field' END AS reason
FROM flags WHERE city IS NULL OR NOT ok"""

ALL_SOURCE_READINGS = (
    "SELECT * FROM (" + HISTORY_READINGS + ")\nUNION ALL\nSELECT * FROM (" + EXPORT_READINGS
    + ")\nUNION ALL\nSELECT * FROM (" + OBSERVATION_READINGS + ")")

LATE_OBSERVATIONS = """
SELECT city, CAST(received_at AS DATE) AS day, count(*) AS n_late,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(received_at)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM observation_payloads
WHERE city IS NOT NULL AND epoch_us(landed_at) - epoch_us(received_at) > 3600000000
GROUP BY city, CAST(received_at AS DATE)"""

REPLAYED_OBSERVATIONS = """
SELECT city, received_at, count(*) AS n_deliveries, count(DISTINCT payload) = 1 AS same_payload,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM observation_payloads WHERE city IS NOT NULL
GROUP BY city, received_at HAVING count(*) > 1"""


_BY_SOURCE = "WITH logged AS (" + MASKED_DAILY_MEANS + """),
means AS (
  SELECT 'csv_history' AS source, city, day, temperature, humidity, pm2_5, pm10 FROM logged
  UNION ALL
  SELECT source, city, CAST(timestamp AS DATE), avg(temperature) FILTER (NOT isnan(temperature)),
         avg(humidity) FILTER (NOT isnan(humidity)), NULL, NULL
  FROM (SELECT * FROM (""" + EXPORT_READINGS + ") UNION ALL SELECT * FROM (" + OBSERVATION_READINGS + """))
  GROUP BY source, city, CAST(timestamp AS DATE)
)"""

SOURCE_OFFSETS = _BY_SOURCE + """,
long AS (
  SELECT source, city, day, 'temperature' AS metric, temperature AS value FROM means WHERE temperature IS NOT NULL
  UNION ALL
  SELECT source, city, day, 'humidity', humidity FROM means WHERE humidity IS NOT NULL
)
SELECT a.city, a.metric, a.source AS source_a, b.source AS source_b, count(*) AS n_days,
       avg(a.value - b.value) AS mean_diff, avg(abs(a.value - b.value)) AS mean_abs_diff
FROM long a JOIN long b ON a.city = b.city AND a.day = b.day AND a.metric = b.metric AND a.source < b.source
GROUP BY ALL"""


def _first_source(metric: str, value: str) -> str:
    return f"arg_min({value}, rank) FILTER ({metric} IS NOT NULL)"


MERGED_HISTORY = _BY_SOURCE + """,
ranked AS (
  SELECT *, CASE source WHEN 'csv_history' THEN 1 WHEN 'visual_crossing' THEN 2 ELSE 3 END AS rank FROM means
  WHERE coalesce(temperature, humidity, pm2_5, pm10) IS NOT NULL
),
measured AS (
  SELECT city, day, """ + ", ".join(f"{_first_source(m, m)} AS {m}" for m in ("temperature", "humidity", "pm2_5", "pm10")) + """,
         """ + ", ".join(f"{_first_source(m, 'source')} AS {m}_source" for m in ("temperature", "humidity")) + """
  FROM ranked GROUP BY city, day
),
days AS (SELECT city, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM measured GROUP BY city),
masked AS (SELECT d.city, d.day, m.temperature, m.humidity, m.pm2_5, m.pm10 FROM days d LEFT JOIN measured m USING (city, day))""" + (
    _FILLED.removeprefix(_MASKED)) + """
SELECT f.city, f.day, f.temperature, f.humidity, f.pm2_5, f.pm10,
       coalesce(m.temperature_source, CASE WHEN f.temperature IS NOT NULL THEN 'filled' END) AS temperature_source,
       coalesce(m.humidity_source, CASE WHEN f.humidity IS NOT NULL THEN 'filled' END) AS humidity_source
FROM filled f LEFT JOIN measured m USING (city, day)"""
