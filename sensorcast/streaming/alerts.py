"""Forecast alerts that follow the live observations.

Every micro-batch updates the daily means and writes the alerts they give as a
table of their own, so late readings can add, change or withdraw alerts.  The
newest finished table holds the alerts in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.serving import forecast_alerts
from ..sources import tables
from .observations import current_daily_means, stream_daily_means_to_table

ALERT_SCHEMA = "city string, day date, predicted_temperature double, actual double, recent_mae double"


def stream_alerts_to_table(spark: SparkSession, source_folder: str, forecasts: DataFrame, work_root: str, checkpoint: str,
                           glob: str | None = None, max_files: int | None = None) -> None:
    """Runs until caught up; ``forecasts`` is the table of published forecasts."""
    partials = f"{work_root}/partials"

    def publish(batch_id: int) -> None:
        alerts = forecast_alerts(current_daily_means(spark, partials), forecasts)
        alerts.write.mode("overwrite").parquet(f"{tables.snapshot_root(f'{work_root}/alerts')}/v={batch_id}")

    stream_daily_means_to_table(spark, source_folder, partials, checkpoint, glob, max_files, then=publish)


def current_alerts(spark: SparkSession, work_root: str) -> DataFrame:
    """The alerts in force after the last finished micro-batch."""
    rows = tables.read_current(spark, f"{work_root}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if rows is None else rows
