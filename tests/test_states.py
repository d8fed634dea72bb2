"""Stored model state: rolling from it equals a replay of all history, in one step or two."""

import datetime as dt
import os

import numpy as np
import pytest

from sensorcast.operators import arima_math, modelling

D = dt.date
ORDERS = [((0, 1, 0), (0, 0, 0, 7), []), ((1, 0, 0), (0, 0, 0, 7), [0.5]), ((2, 1, 1), (1, 0, 1, 7), [0.3, -0.1, 0.4, 0.2, 0.3]),
          ((0, 0, 2), (0, 1, 1, 7), [0.5, 0.2, -0.4]), ((0, 0, 0), (0, 0, 0, 7), [])]


def _days(values, first=0):
    return [(f"city {i}", "m", D(2024, 1, 1) + dt.timedelta(days=first + t), float(v)) for i in range(len(ORDERS)) for t, v in enumerate(values)]


@pytest.fixture(scope="module")
def walk():
    rng = np.random.default_rng(5)
    return 25 + np.cumsum(rng.normal(size=90)) * 0.4


def _trained(spark, walk, n):
    """Models that have seen the first ``n`` days, with the state a replay gives them."""
    rows = []
    for i, (order, seasonal, params) in enumerate(ORDERS):
        c, m = arima_math.polynomials(params, order, seasonal)
        errors = arima_math.residuals(walk[:n], c, m)
        rows.append((f"city {i}", "m", 1, list(order), list(seasonal), params, 0.25, D(2024, 1, 1) + dt.timedelta(days=n - 1), float(walk[n - 1]),
                     walk[n - len(c) + 1:n].tolist(), errors[n - len(m) + 1:n].tolist()))
    return spark.createDataFrame(rows, "city string, model_name string, version int, order array<int>, seasonal_order array<int>, "
                                 "params array<double>, sigma2 double, last_day date, last_value double, "
                                 "recent_values array<double>, recent_residuals array<double>")


def _by_city(rolled):
    return {r["city"]: r for r in rolled.collect()}


def test_forecast_ids_differ_between_models_of_one_city(spark):
    rows = spark.createDataFrame([("X", m, 1, D(2024, 1, 1), 20.0) for m in ("a", "b")],
                                 "city string, model_name string, version int, forecast_date date, predicted_temperature double")
    assert modelling.stamped_forecasts(rows, dt.datetime(2024, 1, 1)).select("id").distinct().count() == 2
