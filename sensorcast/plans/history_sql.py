"""DuckDB SQL stating what the raw-log jobs return, used to check them.

Each constant is a complete query over the stored tables registered as
views under their names.  They are written independently of the Spark
plans (calendar joins instead of ``lead`` spreads, window fills instead of
closed forms) so that agreement means something.
"""

# ISO-8601 local date-time ('T' or space, optional seconds, fraction and offset).
_ISO = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
# Plain decimal text.
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SELECTED = r"""
sel AS (
  SELECT city, file_path, line_no, line, string_split(line, ';') AS f
  FROM raw_log_lines WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.csv')
)"""

_PARSED = _SELECTED + f""",
good AS (SELECT file_path FROM sel GROUP BY file_path HAVING max(len(f)) >= 8),
parsed AS (
  SELECT city, file_path, line_no, f,
    CASE WHEN regexp_full_match(f[6], '{_ISO}')
         THEN TRY_CAST(regexp_extract(f[6], '{_ISO}', 1) || ' ' || regexp_extract(f[6], '{_ISO}', 2) AS TIMESTAMP)
    END AS timestamp,
    f[7] AS value_type,
    CASE WHEN regexp_full_match(trim(f[8]), '{_NUM}') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS value
  FROM sel WHERE file_path IN (SELECT file_path FROM good)
),
fields AS (SELECT city, file_path, line_no, timestamp, value_type, value FROM parsed WHERE timestamp IS NOT NULL)"""

SELECTED_LOG_LINES = "WITH" + _SELECTED + "\nSELECT city, file_path, line_no, line FROM sel"

REJECTED_LOG_FILES = "WITH" + _SELECTED + """
SELECT city, file_path, count(*) AS n_lines FROM sel GROUP BY city, file_path HAVING max(len(f)) < 8"""

PARSED_LOG_FIELDS = "WITH" + _PARSED + "\nSELECT * FROM fields"

_ACCEPTED = _PARSED + """,
accepted AS (
  SELECT city, file_path, line_no, timestamp,
    CASE value_type WHEN 'temperature' THEN 'temperature' WHEN 'humidity' THEN 'humidity'
                    WHEN 'P2' THEN 'pm2_5' WHEN 'P1' THEN 'pm10' END AS metric, value
  FROM fields WHERE value_type IN ('temperature', 'humidity', 'P2', 'P1')
)"""

ACCEPTED_METRIC_READINGS = "WITH" + _ACCEPTED + "\nSELECT * FROM accepted"

_WIDE = _ACCEPTED + """,
wide AS (
  SELECT city, timestamp,
    avg(value) FILTER (WHERE metric = 'temperature') AS temperature,
    avg(value) FILTER (WHERE metric = 'humidity') AS humidity,
    avg(value) FILTER (WHERE metric = 'pm2_5') AS pm2_5,
    avg(value) FILTER (WHERE metric = 'pm10') AS pm10
  FROM accepted WHERE value IS NOT NULL GROUP BY city, timestamp
)"""

INSTANT_METRIC_MEANS = "WITH" + _WIDE + "\nSELECT * FROM wide"

_DAILY = _WIDE + """,
daily AS (
  SELECT city, CAST(timestamp AS DATE) AS day, avg(temperature) AS temperature, avg(humidity) AS humidity,
         avg(pm2_5) AS pm2_5, avg(pm10) AS pm10
  FROM wide GROUP BY city, CAST(timestamp AS DATE)
)"""

DAILY_METRIC_MEANS = "WITH" + _DAILY + "\nSELECT * FROM daily"

_DENSE = _DAILY + """,
span AS (SELECT city, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY city),
calendar AS (
  SELECT city, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span
),
dense AS (
  SELECT c.city, c.day, d.temperature, d.humidity, d.pm2_5, d.pm10
  FROM calendar c LEFT JOIN daily d ON c.city = d.city AND c.day = d.day
)"""

DENSE_DAILY_MEANS = "WITH" + _DENSE + "\nSELECT * FROM dense"

_MASKED = _DENSE + """,
masked AS (
  SELECT city, day,
    CASE WHEN temperature BETWEEN 10 AND 50 THEN temperature END AS temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
    CASE WHEN pm2_5 >= 0 THEN pm2_5 END AS pm2_5,
    CASE WHEN pm10 >= 0 THEN pm10 END AS pm10
  FROM dense
)"""

MASKED_DAILY_MEANS = "WITH" + _MASKED + "\nSELECT * FROM masked"


def _neighbour_columns(metric: str) -> str:
    return f"""
    last_value(CASE WHEN {metric} IS NOT NULL THEN day END IGNORE NULLS) OVER up AS {metric}_pd,
    last_value({metric} IGNORE NULLS) OVER up AS {metric}_pv,
    first_value(CASE WHEN {metric} IS NOT NULL THEN day END IGNORE NULLS) OVER down AS {metric}_nd,
    first_value({metric} IGNORE NULLS) OVER down AS {metric}_nv"""


_METRICS = ["temperature", "humidity", "pm2_5", "pm10"]

_NEIGHBOURS = _MASKED + """,
nb AS (
  SELECT city, day, temperature, humidity, pm2_5, pm10,""" + ",".join(_neighbour_columns(m) for m in _METRICS) + """
  FROM masked
  WINDOW up AS (PARTITION BY city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY city ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""


def _limited(m: str) -> str:
    return (f"CASE WHEN {m} IS NOT NULL THEN {m} "
            f"WHEN {m}_pd IS NOT NULL AND day - {m}_pd <= 3 AND {m}_nd IS NOT NULL "
            f"THEN {m}_pv + ({m}_nv - {m}_pv) * (day - {m}_pd) / ({m}_nd - {m}_pd) "
            f"WHEN {m}_pd IS NOT NULL AND day - {m}_pd <= 3 THEN {m}_pv END AS {m}")


_LIMITED = _NEIGHBOURS + """,
limited AS (SELECT city, day, """ + ", ".join(_limited(m) for m in _METRICS) + """ FROM nb)"""

LIMITED_INTERPOLATION = "WITH" + _LIMITED + "\nSELECT * FROM limited"

_FILLED = _LIMITED + """,
filled AS (
  SELECT city, day, """ + ", ".join(
    f"coalesce({m}, last_value({m} IGNORE NULLS) OVER up, first_value({m} IGNORE NULLS) OVER down) AS {m}"
    for m in _METRICS) + """
  FROM limited
  WINDOW up AS (PARTITION BY city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY city ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""

FILLED_DAILY_HISTORY = "WITH" + _FILLED + "\nSELECT * FROM filled"

HISTORY_READINGS = "WITH" + _FILLED + """
SELECT CAST(day AS TIMESTAMP) AS timestamp, city, temperature, humidity, pm2_5, pm10, 'csv_history' AS source
FROM filled"""

LOG_FILE_DEFECTS = "WITH" + _SELECTED + f""",
p AS (
  SELECT city, file_path, line, len(f) AS n_fields,
    CASE WHEN regexp_full_match(f[6], '{_ISO}')
         THEN TRY_CAST(regexp_extract(f[6], '{_ISO}', 1) || ' ' || regexp_extract(f[6], '{_ISO}', 2) AS TIMESTAMP)
    END AS ts,
    f[7] AS vt,
    CASE WHEN regexp_full_match(trim(f[8]), '{_NUM}') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS v
  FROM sel
)
SELECT city, file_path, count(*) AS n_lines,
  count(*) FILTER (WHERE n_fields < 8) AS n_short,
  count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
  count(*) FILTER (WHERE ts IS NOT NULL AND (vt IS NULL OR vt NOT IN ('temperature', 'humidity', 'P2', 'P1'))) AS n_other_metric,
  count(*) FILTER (WHERE ts IS NOT NULL AND vt IN ('temperature', 'humidity', 'P2', 'P1') AND v IS NULL) AS n_bad_value,
  count(*) - count(DISTINCT line) AS n_repeated,
  count(*) FILTER (WHERE ts IS NOT NULL AND v IS NOT NULL AND (
      (vt = 'temperature' AND (v < 10 OR v > 50)) OR (vt = 'humidity' AND (v < 0 OR v > 100))
      OR (vt IN ('P2', 'P1') AND v < 0))) AS n_out_of_range
FROM p GROUP BY city, file_path"""

REPEATED_LOG_LINES = """
SELECT city, file_path, line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM raw_log_lines GROUP BY city, file_path, line HAVING count(*) > 1"""

SENSOR_INVENTORY = "WITH" + _PARSED + """,
timed AS (SELECT city, f[1] AS sensor_id, f[2] AS sensor_type, f[7] AS value_type, timestamp FROM parsed
          WHERE timestamp IS NOT NULL),
types AS (
  SELECT city, sensor_id, sensor_type,
         row_number() OVER (PARTITION BY city, sensor_id ORDER BY count(*) DESC, sensor_type ASC NULLS LAST) AS r
  FROM timed GROUP BY city, sensor_id, sensor_type
)
SELECT t.city, t.sensor_id, y.sensor_type, count(*) AS n_lines, count(DISTINCT t.value_type) AS n_metrics,
       min(t.timestamp) AS first_time, max(t.timestamp) AS last_time
FROM timed t JOIN types y ON t.city = y.city AND t.sensor_id IS NOT DISTINCT FROM y.sensor_id AND y.r = 1
GROUP BY t.city, t.sensor_id, y.sensor_type"""

SENSOR_OUTAGES = "WITH" + _PARSED + """,
days AS (SELECT DISTINCT city, f[1] AS sensor_id, CAST(timestamp AS DATE) AS day FROM parsed WHERE timestamp IS NOT NULL),
nx AS (SELECT *, lead(day) OVER (PARTITION BY city, sensor_id ORDER BY day) AS next_day FROM days)
SELECT city, sensor_id, CAST(day + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS n_days
FROM nx WHERE next_day - day > 1"""


SENSOR_BIAS = "WITH" + _PARSED + """,
daily AS (
  SELECT city, CASE value_type WHEN 'P2' THEN 'pm2_5' WHEN 'P1' THEN 'pm10' ELSE value_type END AS metric,
         f[1] AS sensor_id, CAST(timestamp AS DATE) AS day, avg(value) AS own
  FROM parsed
  WHERE timestamp IS NOT NULL AND value IS NOT NULL AND value_type IN ('temperature', 'humidity', 'P2', 'P1')
  GROUP BY ALL
),
compared AS (
  SELECT a.*, a.own - (SELECT avg(b.own) FROM daily b WHERE b.city = a.city AND b.metric = a.metric AND b.day = a.day
                       AND b.sensor_id <> a.sensor_id) AS diff
  FROM daily a
)
SELECT city, metric, sensor_id, count(*) AS n_days, count(diff) AS n_compared, avg(diff) AS mean_diff,
       avg(abs(diff)) AS mean_abs_diff
FROM compared GROUP BY city, metric, sensor_id"""
