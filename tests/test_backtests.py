"""Backtests over several days ahead and with regular refits."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.operators import arima_math, backtests, modelling, series
from sensorcast.plans import models

SCHEMA = ("city string, model_name string, version int, order array<int>, seasonal_order array<int>, params array<double>, "
          "last_day date, last_value double, status string")


def _model(city, name, order, seasonal=(0, 0, 0, 7)):
    return city, name, 1, list(order), list(seasonal), None, dt.date(2024, 1, 1), 0.0, "failed"


@pytest.fixture(scope="module")
def split(spark):
    rng = np.random.default_rng(3)
    rows = [(c, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v)) for c in ("A", "B")
            for i, v in enumerate(25 + np.cumsum(rng.normal(size=200)) * 0.3)]
    return series.chronological_split(series.interpolate_days(spark.createDataFrame(rows, "city string, day date, value double"))).cache()


def test_each_lead_uses_only_days_up_to_its_origin(spark, split):
    prod = spark.createDataFrame([_model("A", "m", (2, 0, 1)), _model("A", "walk", (0, 1, 0)), _model("B", "m", (1, 1, 0)), _model("C", "m", (1, 0, 0))], SCHEMA)
    got = {(r["city"], r["model_name"], r["lead_days"]): r for r in backtests.horizon_backtest(split, prod).collect()}
    assert len(got) == 9
    values = [r["value"] for r in split.where("city = 'A'").orderBy("day").collect()]
    fitted = arima_math.fit(values[:160], (2, 0, 1), (0, 0, 0, 7))
    for lead in (1, 2, 3):
        errors = [abs(arima_math.forecast(values[:origin], fitted.params, (2, 0, 1), (0, 0, 0, 7), lead)[-1] - values[origin + lead - 1])
                  for origin in range(160, 201 - lead)]
        row, walk = got["A", "m", lead], got["A", "walk", lead]
        assert row["n_scored"] == len(errors) == 41 - lead
        assert row["mae"] == pytest.approx(np.mean(errors))
        assert walk["mae"] == pytest.approx(walk["naive_mae"]) == pytest.approx(row["naive_mae"])


def test_lead_one_equals_the_walk_forward_error_and_the_frozen_error(spark, split):
    prod = spark.createDataFrame([_model(c, "m", (1, 0, 1), (1, 0, 0, 7)) for c in "AB"], SCHEMA)
    walked = {r["city"]: r["mae"] for r in modelling.walk_forward(split, prod).groupBy("city").agg(F.avg("abs_error").alias("mae")).collect()}
    leads = {r["city"]: r["mae"] for r in backtests.horizon_backtest(split, prod).where("lead_days = 1").collect()}
    refits = {r["city"]: r for r in backtests.refit_backtest(split, prod).collect()}
    for city, mae in walked.items():
        assert leads[city] == pytest.approx(mae) == pytest.approx(refits[city]["frozen_mae"])
        assert (refits[city]["n_test"], refits[city]["n_fits"]) == (40, 2)
        assert refits[city]["refit_mae"] != refits[city]["frozen_mae"]


def test_refits_change_nothing_without_coefficients_or_second_fits(spark, split):
    walk = spark.createDataFrame([_model("A", "m", (0, 1, 0))], SCHEMA)
    other = spark.createDataFrame([_model("A", "m", (1, 0, 0))], SCHEMA)
    for rows in (backtests.refit_backtest(split, walk, every=7), backtests.refit_backtest(split, other, every=40)):
        row = rows.first()
        assert row["refit_mae"] == pytest.approx(row["frozen_mae"])


def test_production_models_of_the_tables_are_scored(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = models.horizon_backtest(spark, data_dir).collect()
    assert rows and len(rows) % 3 == 0 and all(r["mae"] is None or 0 < r["mae"] < 20 for r in rows)
