"""Table names, column lists and the fixed values the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEYS = ["city"]

# Columns of the readings table, in stored order.
READINGS_COLUMNS = ["timestamp", "city", "temperature", "humidity", "pm2_5", "pm10", "source"]
METRICS = ["temperature", "humidity", "pm2_5", "pm10"]

# Raw log metric names accepted by the history load and their table names.
LOG_METRIC_NAMES = {"temperature": "temperature", "humidity": "humidity", "P2": "pm2_5", "P1": "pm10"}

# Physical ranges of daily means; values outside become null.  None is open.
METRIC_RANGES = {"temperature": (10.0, 50.0), "humidity": (0.0, 100.0),
                 "pm2_5": (0.0, None), "pm10": (0.0, None)}

# Source labels of the readings table.
SOURCE_HISTORY = "csv_history"
SOURCE_EXPORT = "visual_crossing"
SOURCE_LIVE = "api"

# Registry and forecasting defaults.
MODEL_NAME = "daily_temp_model"
FORECAST_LABEL = "production_rolled"
FORECAST_STEPS = 3
SEASONAL_PERIOD = 7
MIN_HISTORY_DAYS = 50
TRAIN_FRACTION = 0.8
GATE_MAE = 2.0
REPLACE_MARGIN = 0.05
RECENT_DAYS = 3
FILL_LIMIT_DAYS = 3
DASHBOARD_ROWS = 90

# Winner labels of a validation run.
WINNER_DEFAULT = "New (Default)"
WINNER_NEW = "New (New Params)"
WINNER_CURRENT = "Current (Retain Old)"

TABLES = ["raw_log_lines", "export_rows", "observation_payloads", "sensor_data",
          "validation_runs", "model_versions", "promotions", "daily_forecasts"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table; projections and filters reach the Parquet reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
