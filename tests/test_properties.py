"""Properties checked on generated inputs: brute force beside the Spark operators."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from sensorcast.operators import arima_math, series

D0 = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Sparse daily values: up to three series, gaps of any length, occasional nulls.
sparse = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 40),
              st.one_of(st.none(), st.floats(-20, 60, allow_nan=False))),
    min_size=1, max_size=40)


def _dedupe(rows):
    seen = {}
    for city, day, v in rows:
        seen[(city, day)] = v
    return [(c, d, v) for (c, d), v in sorted(seen.items())]


def _brute_history(points):
    """Limited interpolation (3 days), forward then backward fill, one metric, day-indexed."""
    days = sorted(points)
    lo, hi = days[0], days[-1]
    known = {d: v for d, v in points.items() if v is not None}
    out = {}
    for d in range(lo, hi + 1):
        if d in known:
            out[d] = known[d]
            continue
        before = [k for k in known if k < d]
        after = [k for k in known if k > d]
        if before and d - max(before) <= 3:
            a = max(before)
            out[d] = known[a] + (known[min(after)] - known[a]) * (d - a) / (min(after) - a) if after else known[a]
        else:
            out[d] = None
    filled, last = {}, None
    for d in range(lo, hi + 1):
        last = out[d] if out[d] is not None else last
        filled[d] = last
    first = next((filled[d] for d in range(lo, hi + 1) if filled[d] is not None), None)
    return {d: (v if v is not None else first) for d, v in filled.items()}


@SETTINGS
@given(sparse, st.integers(1, 6))
def test_series_ignore_row_order_and_partitioning(spark, rows, parts):
    rows = [(c, d, v) for c, d, v in _dedupe(rows) if v is not None]
    if not rows:
        return
    df = spark.createDataFrame([(c, D0 + dt.timedelta(days=d), v) for c, d, v in rows],
                               "city string, day date, value double")
    base = sorted(series.interpolate_days(df).collect())
    shuffled = df.repartition(parts).orderBy(df["value"].desc())
    assert sorted(series.interpolate_days(shuffled).collect()) == base
    # Series are independent: one city alone gives the same rows for it.
    city = rows[0][0]
    alone = sorted(series.interpolate_days(df.where(df["city"] == city)).collect())
    assert alone == [r for r in base if r["city"] == city]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(15, 35, allow_nan=False), min_size=30, max_size=80), st.integers(12, 29),
       st.sampled_from([((1, 0, 1), (0, 0, 1, 7)), ((0, 1, 1), (1, 0, 0, 7)), ((2, 1, 0), (0, 1, 1, 7))]))
def test_rolling_forward_in_two_steps_equals_one(values, cut, orders):
    order, seasonal = orders
    k = order[0] + order[2] + seasonal[0] + seasonal[2]
    params = [0.3 * (-1) ** i for i in range(k)]
    y = np.array(values)
    # Rolling to day ``cut`` and forecasting one step equals the one-pass walk-forward prediction.
    step = arima_math.one_step_predictions(y, params, order, seasonal)
    assert abs(arima_math.forecast(y[:cut], params, order, seasonal, 1)[0] - step[cut]) < 1e-9


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(15, 35, allow_nan=False), min_size=30, max_size=80), st.integers(20, 29))
def test_prediction_never_uses_its_own_day(values, t):
    y = np.array(values)
    params, order, seasonal = [0.5, 0.2, 0.3], (1, 0, 1), (0, 0, 1, 7)
    before = arima_math.one_step_predictions(y, params, order, seasonal)[t]
    y2 = y.copy()
    y2[t] += 100.0
    after = arima_math.one_step_predictions(y2, params, order, seasonal)[t]
    assert abs(before - after) < 1e-9


def test_numbers_may_begin_or_end_with_a_point(spark):
    from sensorcast.functions.parsing import lenient_number
    texts = {".5": 0.5, "-.25": -0.25, "9.": 9.0, " 7.5 ": 7.5, ".": None, "20\r": None, "20\n": None, "1d": None, "12,5": None, "+1e2": 100.0}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_number(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == texts
