"""Jobs over the raw sensor log: selection, parsing, cleaning and log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, quality, sources as compared
from ..schemas import read_table
from ..sources import logs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_log_lines")


def read_sensor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the '.csv' files directly inside each city's landing folder."""
    return logs.select_history_files(_lines(spark, data_dir)).select("city", "file_path", "line_no", "line")


def rejected_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected files the history load skips because no line has eight fields."""
    return logs.rejected_files(_lines(spark, data_dir))


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, metric and value of every loaded line whose time parses."""
    return logs.extract_fields(_lines(spark, data_dir))


def accepted_metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings of the four modelled metrics, under their table names."""
    return cleaning.accepted_metrics(extract_log_fields(spark, data_dir))


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per city and instant, duplicates averaged.

    Only numbers reach the pivot, and a line holding one has eight fields,
    so its file is never rejected: the raw table is read once, without the
    per-file check.
    """
    return cleaning.pivot_metrics(cleaning.accepted_metrics(logs.value_lines(_lines(spark, data_dir))))


def daily_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day, the mean of per-instant means of each metric."""
    return cleaning.daily_means(pivot_metrics(spark, data_dir))


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means with an all-null row for each missing day of a city's span."""
    return cleaning.densify(daily_metric_means(spark, data_dir))


def mask_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily means with out-of-range values nulled."""
    return cleaning.mask_out_of_range(densify_calendar(spark, data_dir))


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked daily means with the first three days of each gap interpolated."""
    return cleaning.interpolate_limited(mask_out_of_range(spark, data_dir))


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completed daily history: limited interpolation, forward then backward fill."""
    return cleaning.fill_history(mask_out_of_range(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily readings of every city's raw logs, as appended to the readings table."""
    return cleaning.clean_history(logs.value_lines(_lines(spark, data_dir)))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected file, counts of the line defects the history load drops or nulls."""
    return quality.log_quality_report(_lines(spark, data_dir))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that occur more than once within a file."""
    return quality.duplicate_lines(_lines(spark, data_dir))


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors seen per city with their type, metric coverage and active range."""
    return quality.sensor_inventory(logs.parse_fields(logs.loadable_lines(_lines(spark, data_dir))))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in which a sensor sent no line, inside its active span."""
    return quality.sensor_outages(logs.parse_fields(logs.loadable_lines(_lines(spark, data_dir))))


def sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor reads from its city's other sensors, per metric."""
    return compared.sensor_bias(logs.value_lines(_lines(spark, data_dir)))
