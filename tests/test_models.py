"""Model jobs against closed forms and seeded recoveries."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sensorcast.operators import arima_fits, arima_math, evaluation, modelling, series

D = dt.date


def _series_df(spark, values, city="X", start=D(2022, 1, 1)):
    rows = [(city, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "city string, day date, value double")


def _orders(spark, city, order, seasonal):
    return spark.createDataFrame([(city, order, seasonal)], "city string, order array<int>, seasonal_order array<int>")


def test_random_walk_predictions_by_hand():
    pred = arima_math.one_step_predictions([20, 21, 23, 22], [], (0, 1, 0), (0, 0, 0, 7))
    assert list(pred[1:]) == [20, 21, 23]
    assert np.mean(np.abs(np.array([21, 23, 22]) - pred[1:])) == pytest.approx(4 / 3)


def test_ar1_forecast_by_hand():
    assert arima_math.forecast([3.0, 16.0], [0.5], (1, 0, 0), (0, 0, 0, 7), 3) == [8.0, 4.0, 2.0]


def test_seeded_recovery_with_moving_average_terms():
    rng = np.random.default_rng(7)
    e = rng.normal(size=1500)
    y = np.zeros(1500)
    for t in range(8, 1500):
        y[t] = 0.5 * y[t - 1] + e[t] + 0.4 * e[t - 1] + 0.3 * e[t - 7]
    f = arima_math.fit(y, (1, 0, 1), (0, 0, 1, 7))
    assert f.status == "ready"
    assert f.params == pytest.approx([0.5, 0.4, 0.3], abs=0.08)


def test_walk_forward_random_walk_equals_the_closed_form(spark):
    rng = np.random.default_rng(1)
    values = 25 + np.cumsum(rng.normal(size=120)) * 0.3
    split = series.chronological_split(series.interpolate_days(_series_df(spark, values)))
    walked = modelling.walk_forward(split, _orders(spark, "X", [0, 1, 0], [0, 0, 0, 7]))
    closed = evaluation.backtest_predictions(split)
    j = walked.join(closed.select("city", "day", F.col("predicted").alias("rw")), ["city", "day"])
    assert j.count() == closed.count() == 24
    assert j.agg(F.max(F.abs(F.col("predicted") - F.col("rw")))).first()[0] < 1e-9


def test_fit_job_recovers_an_autoregression_per_series(spark):
    frames = []
    for city, phi in [("A", 0.7), ("B", -0.4)]:
        rng = np.random.default_rng(abs(hash(city)) % 1000)
        y = np.zeros(800)
        for t in range(1, 800):
            y[t] = phi * y[t - 1] + rng.normal()
        frames.append(_series_df(spark, y, city))
    data = frames[0].unionByName(frames[1])
    orders = spark.createDataFrame([("A", [1, 0, 0], [0, 0, 0, 7]), ("B", [1, 0, 0], [0, 0, 0, 7])],
                                   "city string, order array<int>, seasonal_order array<int>")
    got = {r["city"]: r for r in modelling.fit_models(data, orders).collect()}
    assert got["A"]["params"][0] == pytest.approx(0.7, abs=0.08)
    assert got["B"]["params"][0] == pytest.approx(-0.4, abs=0.08)
    assert got["A"]["n_obs"] == 800 and got["A"]["status"] == "ready"


def test_advance_then_forecast_through_the_job(spark):
    hist = _series_df(spark, [1.0, 2.0, 16.0], start=D(2024, 3, 1)).withColumn("model_name", F.lit("m"))
    models = spark.createDataFrame(
        [("X", "m", 1, [1, 0, 0], [0, 0, 0, 7], [0.5], D(2024, 3, 3), 16.0, "ready")],
        "city string, model_name string, version int, order array<int>, seasonal_order array<int>, "
        "params array<double>, last_day date, last_value double, status string")
    r = modelling.advance_models(hist, models).first()
    assert r["forecasts"] == [8.0, 4.0, 2.0]
    assert r["forecast_dates"] == [D(2024, 3, 4), D(2024, 3, 5), D(2024, 3, 6)]
    more = hist.unionByName(_series_df(spark, [10.0], start=D(2024, 3, 4)).withColumn("model_name", F.lit("m")))
    r2 = modelling.advance_models(more, models).first()
    assert r2["n_new_days"] == 1 and r2["forecasts"] == [5.0, 2.5, 1.25]


def test_search_stays_inside_its_bounds(spark):
    rng = np.random.default_rng(3)
    y = 25 + 3 * np.sin(np.arange(200) * 2 * np.pi / 7) + rng.normal(size=200)
    r = modelling.search_orders(_series_df(spark, y)).first()
    p, d, q = r["order"]
    P, Dd, Q, s = r["seasonal_order"]
    assert 0 <= p <= 3 and 0 <= q <= 3 and 0 <= P <= 2 and 0 <= Q <= 2 and s == 7
    assert r["n_models"] >= 1


def test_errors_solved_in_blocks_follow_their_recurrence():
    rng = np.random.default_rng(4)
    for order, seasonal, n, start in (((0, 0, 1), (0, 0, 0, 7), 300, 5), ((0, 0, 3), (0, 0, 2, 7), 700, 20),
                                      ((0, 0, 2), (0, 0, 1, 90), 400, 0), ((0, 0, 1), (0, 0, 2, 7), 9, 2)):
        params = rng.uniform(-0.3, 0.3, order[2] + seasonal[2])
        _, m = arima_math.polynomials(params, order, seasonal)
        u = rng.normal(size=(3, n))
        u[:, :start] = 0.0
        expected = np.zeros_like(u)
        for t in range(start, n):
            expected[:, t] = u[:, t] - sum(m[k] * expected[:, t - k] for k in range(1, min(t, len(m) - 1) + 1))
        assert np.allclose(arima_math._solved(u, m, start), expected, rtol=1e-9, atol=1e-9)
    exploding = arima_math._solved(np.array([np.ones(200), np.zeros(200)]), np.array([1.0, -2.0]), 0)
    assert np.all(np.isinf(exploding[0])) and not exploding[1].any()


def test_models_fitted_side_by_side_equal_those_fitted_alone():
    rng = np.random.default_rng(5)
    kinds = [((1, 0, 1), (0, 0, 1, 7)), ((3, 1, 0), (1, 0, 0, 7)), ((0, 1, 0), (0, 0, 0, 7)), ((4, 0, 1), (0, 1, 1, 7)), ((2, 0, 2), (0, 0, 0, 0))]
    problems = [arima_math.Problem(20 + np.cumsum(rng.normal(size=n)) * 0.3, *kinds[i % 5]) for i, n in enumerate([60, 400, 9, 150, 90] * 16)]
    problems.append(arima_math.Problem([1.0, np.nan] * 40, (1, 0, 0), (0, 0, 0, 7)))
    together = arima_math.fit_all(problems)
    assert together[-1].status == "failed" and {f.status for f in together[:-1]} == {"ready"}
    for problem, found in zip(problems[:10], together):
        alone = arima_math.fit(problem.y, problem.order, problem.seasonal_order)
        assert found.params == pytest.approx(alone.params, abs=1e-5) and found.aic == pytest.approx(alone.aic)
        e = arima_math.residuals(problem.y, *arima_math.polynomials(found.params, problem.order, problem.seasonal_order))
        assert found.sigma2 == pytest.approx(e @ e / found.n_used)


def test_slopes_are_worked_out_only_for_coefficients_in_use():
    problems = [arima_fits.Problem(np.random.default_rng(i).standard_normal(90).cumsum(), (1, 1, i), (0, 0, 0, 7)) for i in (0, 1)]
    pool = arima_fits._Pool(problems)
    pool.add([0, 1], problems)
    errors, _, recurrence = pool._errors()
    assert pool._slopes(errors, np.arange(2), recurrence).shape[:2] == (2, 2)


def test_series_are_dealt_to_enough_groups_to_keep_cores_busy(spark):
    def place(rows, _):
        yield from ()
        return pd.DataFrame([{"city": rows["city"].iloc[0], "task": TaskContext.get().partitionId()}])

    series_rows = spark.range(300).select(F.col("id").cast("string").alias("city"), F.lit(1.0).alias("value"))
    spark.conf.set("sensorcast.model.partitions", "16")  # two cores' worth
    try:
        placed = modelling.fit_in_groups(series_rows, None, ["city"], place, "city string, task int").collect()
    finally:
        spark.conf.unset("sensorcast.model.partitions")
    assert len({r.city for r in placed}) == 300 and len({r.task for r in placed}) > 4
