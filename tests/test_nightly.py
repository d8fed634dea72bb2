"""The nightly release: one time stamp, safe restarts, strict gates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorcast.plans import nightly
from sensorcast.schemas import read_table

STAMP = dt.datetime(2025, 1, 5, 2, 30)
TABLES = ["validation_runs", "backtest_predictions", "model_versions", "model_states", "promotions", "daily_forecasts"]


@pytest.fixture(scope="module")
def released(spark, data_root, tmp_path_factory):
    data_dir, root = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("release"))
    return data_dir, root, nightly.nightly_release(spark, data_dir, root, STAMP).collect()


def test_every_city_gets_a_row_and_failures_keep_their_model(spark, released):
    data_dir, root, rows = released
    cities = {r["city"] for r in read_table(spark, data_dir, "sensor_data").select("city").distinct().collect()}
    assert {r["city"] for r in rows} == cities and len(rows) == len(cities)
    for r in rows:
        assert (r["winner"] is None) == (r["quality_check"] != "PASSED")
        assert r["forecast"] is None or len(r["forecast"]) == 3
        if r["quality_check"] == "PASSED":
            assert r["version"] > (r["prior_version"] or 0)
    assert {r["quality_check"] for r in rows} == {"PASSED", "FAILED"}


def test_all_tables_carry_the_time_of_the_release(spark, released):
    _, root, rows = released
    tables = {t: spark.read.parquet(f"{root}/{t}") for t in TABLES}
    for table, column in (("validation_runs", "start_time"), ("model_versions", "created_at"), ("promotions", "promoted_at"), ("daily_forecasts", "created_at")):
        assert [r[0] for r in tables[table].select(column).distinct().collect()] == [STAMP]
    assert tables["daily_forecasts"].count() == 3 * sum(r["forecast"] is not None for r in rows)
    assert tables["promotions"].count() == tables["model_states"].count() == tables["model_versions"].where("status = 'ready'").count()


def test_a_restart_adds_nothing_twice(spark, released):
    data_dir, root, rows = released
    before = {t: spark.read.parquet(f"{root}/{t}").count() for t in TABLES}
    again = nightly.nightly_release(spark, data_dir, root, STAMP).collect()
    assert sorted(again) == sorted(rows)
    assert {t: spark.read.parquet(f"{root}/{t}").count() for t in TABLES} == before


def test_strict_mode_raises_once_the_runs_are_stored(spark, released):
    data_dir, root, _ = released
    later = STAMP + dt.timedelta(days=1)
    with pytest.raises(nightly.GateFailed):
        nightly.nightly_release(spark, data_dir, root, later, strict=True)
    assert spark.read.parquet(f"{root}/validation_runs").where(F.col("start_time") == F.lit(later)).count() > 0
    assert spark.read.parquet(f"{root}/promotions").where(F.col("promoted_at") == F.lit(later)).count() == 0
