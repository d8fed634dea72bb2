"""Dashboard datasets and checks of published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import registry, serving
from ..operators.series import chronological_order, daily_series, readings_since as since_op
from ..schemas import MODEL_NAME, read_table
from ..session import run_folder


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _production(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.production_models(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "promotions"))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's 90 newest readings for the dashboard."""
    return serving.recent_readings(_t(spark, data_dir, "sensor_data"))


def latest_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's most recent forecast batch."""
    return serving.latest_forecast_batch(_t(spark, data_dir, "daily_forecasts"))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: newest reading and the first day of the latest forecast batch."""
    return serving.headline_metrics(_t(spark, data_dir, "sensor_data"), latest_forecast_batch(spark, data_dir))


def serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the dashboard datasets of this run; returns recent history and the latest forecast on one time axis."""
    return publish_serving_tables(spark, data_dir, run_folder(spark, "serving-tables"))


def publish_serving_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the dashboard datasets under ``out_dir`` and returns the timeline.

    Each dataset is written to a new folder; a dashboard reads the folders,
    never the source tables.
    """
    recent = chronological_order(recent_readings(spark, data_dir))
    batch = chronological_order(latest_forecast_batch(spark, data_dir), "forecast_date")
    recent.write.mode("overwrite").parquet(f"{out_dir}/recent_readings")
    batch.write.mode("overwrite").parquet(f"{out_dir}/latest_forecast_batch")
    serving.headline_metrics(_t(spark, data_dir, "sensor_data"), batch).write.mode("overwrite").parquet(
        f"{out_dir}/headline_metrics")
    return serving.history_forecast_timeline(spark.read.parquet(f"{out_dir}/recent_readings"),
                                             spark.read.parquet(f"{out_dir}/latest_forecast_batch"))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published forecast beside the observed daily mean of its date."""
    return serving.forecast_vs_actual(_t(spark, data_dir, "daily_forecasts"), _t(spark, data_dir, "sensor_data"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecast error per city and lead time."""
    return serving.forecast_accuracy(forecast_vs_actual(spark, data_dir))


def forecast_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each city's latest forecast came from its Production version."""
    published = _production(spark, data_dir).where(F.col("model_name") == MODEL_NAME)
    return serving.forecast_version_check(latest_forecast_batch(spark, data_dir), published)


def forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dates each Production model's next forecast covers."""
    prod = _production(spark, data_dir)
    since = since_op(_t(spark, data_dir, "sensor_data"), prod)
    return serving.forecast_dates(prod, since)


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, published forecast error against persistence from the last observed day before each batch."""
    return serving.forecast_skill(forecast_vs_actual(spark, data_dir), daily_series(_t(spark, data_dir, "sensor_data")))
