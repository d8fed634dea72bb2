"""Jobs over the readings table: daily series, coverage, quality and naive backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import evaluation, quality, registry, series
from ..schemas import MODEL_NAME, read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_data")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's gap-free daily mean temperature series, the model input."""
    return series.daily_series(_readings(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, first and last day and imputed days of each daily series."""
    return series.series_extent(daily_series(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series of at least 50 days tagged into an 80% head and a 20% tail."""
    return series.chronological_split(daily_series(spark, data_dir)).drop("_pos")


def daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of every metric per city, all sources weighted equally."""
    return series.daily_readings(_readings(spark, data_dir))


def readings_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without a temperature inside each city's observed span."""
    return quality.readings_gaps(_readings(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month, observed versus interpolated days of the daily series."""
    return quality.monthly_coverage(daily_series(spark, data_dir))


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and source: rows, null and out-of-range temperatures, time range."""
    return quality.readings_quality_report(_readings(spark, data_dir))


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk and seasonal random-walk backtests with the recent-error gate."""
    split = series.chronological_split(daily_series(spark, data_dir))
    return evaluation.naive_backtest(split).select(
        "city", "n_days", "n_train", "n_test", "mae", "seasonal_mae", "recent_mae", "quality_check")


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-day actuals beside their one-step random-walk predictions."""
    split = series.chronological_split(daily_series(spark, data_dir))
    return evaluation.backtest_predictions(split)


def select_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger against incumbent with closed-form scores: random walk for the
    challenger, seasonal random walk for a city's Production incumbent."""
    split = series.chronological_split(daily_series(spark, data_dir))
    scores = evaluation.naive_backtest(split).select(
        "city", F.col("mae").alias("new_mae"), F.col("recent_mae").alias("new_recent_mae"),
        F.col("seasonal_mae").alias("current_mae"), F.col("seasonal_recent_mae").alias("current_recent_mae"))
    prod = registry.production_models(read_table(spark, data_dir, "model_versions"),
                                      read_table(spark, data_dir, "promotions"))
    return evaluation.select_winner(scores, prod)


def readings_since(spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME) -> DataFrame:
    """Daily temperature days each Production model has not seen yet."""
    prod = registry.production_models(read_table(spark, data_dir, "model_versions"),
                                      read_table(spark, data_dir, "promotions"))
    prod = prod.where(F.col("model_name") == model_name)
    return series.readings_since(_readings(spark, data_dir), prod).drop("model_name")
