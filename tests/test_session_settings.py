"""Results do not depend on session settings: the time zone (every table holds wall-clock local
times) or ANSI mode."""

import os

import pytest

from oracle import assert_same_rows
from sensorcast.plans import history, ingest, readings, serving

JOBS = [history.load_history, history.extract_log_fields, ingest.load_observations, ingest.late_arrivals,
        readings.daily_series, readings.readings_since, serving.headline_metrics, serving.forecast_vs_actual]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_a_daylight_saving_zone(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = job(spark, data_dir).toPandas()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_rows(job(spark, data_dir), expected, tol=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_without_ansi_mode(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    expected = job(spark, data_dir).toPandas()
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert_same_rows(job(spark, data_dir), expected, tol=1e-12)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_bad_export_date_fails_without_ansi_mode(spark):
    from sensorcast.sources import exports

    before = spark.conf.get("spark.sql.ansi.enabled")
    rows = spark.createDataFrame([("f", 1, "X", "2024-02-30", 1.0, 1.0)],
                                 "file_path string, row_no bigint, city string, datetime string, temp double, humidity double")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception):
            exports.export_readings(rows).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
