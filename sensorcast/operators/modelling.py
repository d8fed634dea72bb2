"""Seasonal ARIMA fitting, search, backtests and forecasts as Spark jobs.

A series has one row per day, so a few thousand at most, however many raw
readings a hot city has.  Its rows are shuffled to one task and handed to
pandas as an Arrow batch, where models are fitted together with those of the
other series of their group.  The arithmetic lives in ``arima_math``; selection, gating and registration stay DataFrame
operations on small per-series tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schemas import FORECAST_LABEL, FORECAST_STEPS, RECENT_DAYS, SEASONAL_PERIOD, WINNER_CURRENT
from ..session import run_folder
from . import arima_math as am
from .evaluation import quality_gate, winner

FIT_SCHEMA = ("city string, order array<int>, seasonal_order array<int>, params array<double>, sigma2 double, "
              "loglik double, aic double, n_obs bigint, last_day date, last_value double, status string, "
              "recent_values array<double>, recent_residuals array<double>")
SEARCH_SCHEMA = ("city string, order array<int>, seasonal_order array<int>, aic double, n_models int, n_train bigint")
WALK_SCHEMA = ("city string, order array<int>, seasonal_order array<int>, day date, actual double, "
               "predicted double, abs_error double")
SCORE_SCHEMA = ("city string, current_order array<int>, current_seasonal_order array<int>, new_order array<int>, "
                "new_seasonal_order array<int>, n_models int, current_mae double, current_check double, new_mae double, new_check double, "
                "test_days array<date>, actuals array<double>, current_predictions array<double>, new_predictions array<double>")
MODEL_KEY = ["city", "model_name"]
NEW_DAY_SCHEMA = ("city string, model_name string, version int, rolled_to date, forecast_dates array<date>, "
                  "forecasts array<double>, status string")
ADVANCE_SCHEMA = ("city string, model_name string, version int, last_day date, rolled_to date, n_new_days int, "
                  "last_value double, state_values array<double>, state_residuals array<double>, "
                  "forecast_dates array<date>, forecasts array<double>, status string")


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per Spark context)."""
    sc = spark.sparkContext
    if getattr(sc, "_sensorcast_shipped", False):
        return
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = run_folder(spark, "pyfiles")
    if "://" in folder:
        # addPyFile serves the archive from the driver to every executor, so
        # on a remote shared folder the archive is built on the driver's disk.
        import tempfile
        folder = tempfile.mkdtemp(prefix="sensorcast-pyfiles-")
    target = os.path.join(folder, "sensorcast.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    sc._sensorcast_shipped = True


def model_partitions(spark: SparkSession) -> int:
    """Partitions for the per-series model steps.

    Their input is small (one row per day) but each series costs seconds of
    arithmetic, so the work is spread over a fixed multiple of the cluster's
    cores; ``sensorcast.model.partitions`` overrides it.  Adaptive execution
    never merges partitions of an explicit repartition, so it cannot fold
    every series into one task.
    """
    configured = spark.conf.get("sensorcast.model.partitions", None)
    return int(configured) if configured else max(1, spark.sparkContext.defaultParallelism * 8)


def _by_series(df: DataFrame, n: int, *keys: str) -> DataFrame:
    return df.repartition(n, "city", *keys)


def fit_in_groups(series: DataFrame, models: DataFrame | None, keys: list[str], study, schema: str) -> DataFrame:
    """Runs ``study`` on every series, many side by side in a task.

    ``study(rows, models)`` gets the rows of one series and those of ``models``
    with the same ``keys``.  It is a generator that asks for fits, see
    ``run_together``, and returns rows of ``schema``, or None.  Fitting series together takes a
    fraction of the time, so there are only four groups for each core, enough to keep all cores busy to the end; more
    ``sensorcast.model.partitions`` make them smaller.
    """
    spark = series.sparkSession
    ship_package(spark)
    n = model_partitions(spark)
    columns = [c.split()[0] for c in schema.split(", ")]

    # With many more partitions than groups, few tasks get two groups.
    def grouped(df: DataFrame):
        return df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(max(1, n // 2)))).repartition(4 * n, "_group").groupBy("_group")

    def by_key(pdf: pd.DataFrame) -> dict:
        return {tuple(None if pd.isna(k) else k for k in key): own for key, own in pdf.groupby(keys, sort=False, dropna=False)}

    def together(rows: pd.DataFrame, of_models: pd.DataFrame) -> pd.DataFrame:
        own = by_key(of_models)
        found = am.run_together(study(s, own.get(key, of_models.iloc[:0])) for key, s in by_key(rows).items())
        # Columns without a single value in one series would otherwise change their type.
        frames = [f.astype(object) for f in found if f is not None]
        return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=columns)

    if models is None:
        return grouped(series).applyInPandas(lambda rows: together(rows, rows.iloc[:0]), schema)
    return grouped(series).cogroup(grouped(models)).applyInPandas(together, schema)


def _orders(row) -> tuple[tuple, tuple]:
    return tuple(int(v) for v in row["order"]), tuple(int(v) for v in row["seasonal_order"])


def _sorted_values(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("day").reset_index(drop=True)


def _mae(actual: np.ndarray, predicted: np.ndarray) -> float | None:
    """Mean absolute error; None unless every prediction is finite."""
    if len(actual) == 0 or not np.all(np.isfinite(predicted)):
        return None
    return float(np.mean(np.abs(actual - predicted)))


def _fit_study(series: pd.DataFrame, orders: pd.DataFrame):
    if orders.empty:
        return None
    s = _sorted_values(series)
    o = orders.iloc[0]
    order, seasonal = _orders(o)
    values = s["value"].to_numpy(float)
    f, = yield [am.Problem(values, order, seasonal)]
    state = am.latest_state(values, f.params, order, seasonal) if f.status == "ready" else (None, None)
    return pd.DataFrame([{
        "city": o["city"], "order": list(order), "seasonal_order": list(seasonal),
        "params": f.params if f.status == "ready" else None, "sigma2": f.sigma2, "loglik": f.loglik, "aic": f.aic,
        "n_obs": len(s), "last_day": s["day"].iloc[-1], "last_value": float(s["value"].iloc[-1]), "status": f.status,
        "recent_values": state[0], "recent_residuals": state[1]}])


def fit_models(series: DataFrame, orders: DataFrame) -> DataFrame:
    """Fits each series' given orders on all its days.

    ``series`` is ``(city, day, value)``; ``orders`` is ``(city, order,
    seasonal_order)``.  A fit that fails is a row with status 'failed'.  The
    latest values and errors are what the model needs to roll on from here.
    """
    return fit_in_groups(series.select("city", "day", "value"), orders.select("city", "order", "seasonal_order"), ["city"],
                         _fit_study, FIT_SCHEMA)


def _search_study(series: pd.DataFrame, _):
    s = _sorted_values(series)
    order, seasonal, aic, n_models = yield from am.search_steps(s["value"].to_numpy(float), SEASONAL_PERIOD)
    return pd.DataFrame([{"city": s["city"].iloc[0], "order": list(order), "seasonal_order": list(seasonal),
                          "aic": aic, "n_models": n_models, "n_train": len(s)}])


def search_orders(train: DataFrame) -> DataFrame:
    """Stepwise order search per series on its training days (period 7, p and q up to 3)."""
    return fit_in_groups(train.select("city", "day", "value"), None, ["city"], _search_study, SEARCH_SCHEMA)


def _walk(values: np.ndarray, n_train: int, *candidates):
    """One-step predictions of the days after the first ``n_train`` for each of the orders ``candidates``, as a study."""
    fits = yield [am.Problem(values[:n_train], *orders) for orders in candidates]
    return [am.one_step_predictions(values, f.params, *orders)[n_train:] if f.status == "ready"
            else np.full(len(values) - n_train, np.nan) for f, orders in zip(fits, candidates)]


def _walk_study(split: pd.DataFrame, orders: pd.DataFrame):
    if orders.empty:
        return None
    s = _sorted_values(split)
    order, seasonal = _orders(orders.iloc[0])
    n_train = int((s["segment"] == "train").sum())
    values = s["value"].to_numpy(float)
    pred, = yield from _walk(values, n_train, (order, seasonal))
    test = s.iloc[n_train:]
    return pd.DataFrame({"city": test["city"].to_numpy(), "order": [list(order)] * len(test),
                         "seasonal_order": [list(seasonal)] * len(test), "day": test["day"].to_numpy(),
                         "actual": test["value"].to_numpy(float), "predicted": pred,
                         "abs_error": np.abs(test["value"].to_numpy(float) - pred)})


def walk_forward(split: DataFrame, orders: DataFrame) -> DataFrame:
    """Fits on the training days, then predicts each test day one step ahead,
    absorbing the actual after each prediction with coefficients frozen."""
    return fit_in_groups(split.select("city", "day", "value", "segment"), orders.select("city", "order", "seasonal_order"), ["city"],
                         _walk_study, WALK_SCHEMA)


def _score_study(split: pd.DataFrame, incumbent: pd.DataFrame):
    s = _sorted_values(split)
    n_train = int((s["segment"] == "train").sum())
    values = s["value"].to_numpy(float)
    actual = values[n_train:]
    new_order, new_seasonal, _, n_models = yield from am.search_steps(values[:n_train], SEASONAL_PERIOD)
    candidates = {"new": (new_order, new_seasonal)}
    if not incumbent.empty and incumbent["order"].iloc[0] is not None:
        candidates["current"] = _orders(incumbent.iloc[0])
    walks = dict(zip(candidates, (yield from _walk(values, n_train, *candidates.values()))))
    row = {"city": s["city"].iloc[0], "n_models": n_models, "test_days": list(s["day"].iloc[n_train:]), "actuals": actual.tolist()}
    for name in ("current", "new"):
        orders = candidates.get(name)
        predicted = walks.get(name, np.full(len(actual), np.nan))
        row |= {f"{name}_order": list(orders[0]) if orders else None, f"{name}_seasonal_order": list(orders[1]) if orders else None,
                f"{name}_mae": _mae(actual, predicted), f"{name}_check": _mae(actual[-RECENT_DAYS:], predicted[-RECENT_DAYS:]),
                f"{name}_predictions": [float(v) if math.isfinite(v) else None for v in predicted]}
    return pd.DataFrame([row])


def validate(split: DataFrame, incumbents: DataFrame) -> DataFrame:
    """Backtests the incumbent's orders and a searched challenger per series,
    picks a winner by the replacement margin and gates it on its last three
    one-step errors.  Winner, orders, error and predictions are kept only on a pass.
    """
    scores = fit_in_groups(split.select("city", "day", "value", "segment"), incumbents.select("city", "order", "seasonal_order"), ["city"],
                           _score_study, SCORE_SCHEMA)
    scores = scores.withColumn("winner", winner(F.col("current_mae"), F.col("new_mae")))

    def of_winner(column: str) -> Column:
        return F.when(F.col("winner") == WINNER_CURRENT, F.col(f"current_{column}")).otherwise(F.col(f"new_{column}"))

    gated = scores.withColumn("check_mae", of_winner("check")).withColumn("quality_check", quality_gate(F.col("check_mae")))
    passed = F.col("quality_check") == "PASSED"
    return gated.select(
        "city", "quality_check", "check_mae", F.when(passed, F.col("winner")).alias("winner"),
        F.when(passed, of_winner("order")).alias("best_order"), F.when(passed, of_winner("seasonal_order")).alias("best_seasonal_order"),
        F.when(passed, of_winner("mae")).alias("val_mae"), "current_mae", "new_mae", "new_order", "new_seasonal_order", "n_models",
        *[F.when(passed, F.col(c)).alias(c) for c in ("test_days", "actuals")],
        F.when(passed, of_winner("predictions")).alias("predictions"))


def _start_time(start_time):
    return F.lit(start_time).cast("timestamp_ntz") if start_time is not None else F.localtimestamp()


def run_id(city, start):
    """A run's 32-hex id, derived from its series and start time."""
    return F.md5(F.concat_ws("|", city, start.cast("string")))


def validation_run_rows(results: DataFrame, start_time) -> DataFrame:
    """Validation results as ``validation_runs`` rows with a 32-hex run id."""
    r = results.withColumn("start_time", _start_time(start_time))
    return r.select("city", run_id(F.col("city"), F.col("start_time")).alias("run_id"), "start_time",
                    "quality_check", "check_mae", "winner", "best_order", "best_seasonal_order", "val_mae")


def validation_predictions(results: DataFrame, start_time) -> DataFrame:
    """The winner's test-day predictions of passed runs (the data behind the validation plot).

    The run id is recomputed from the series and start time, so the rows
    need no join back to the run table.
    """
    z = results.where(F.col("test_days").isNotNull()).select(
        "city", _start_time(start_time).alias("start_time"),
        F.explode(F.arrays_zip("test_days", "actuals", "predictions")).alias("z"))
    return z.select("city", run_id(F.col("city"), F.col("start_time")).alias("run_id"),
                    F.lit("winner").alias("candidate"), F.col("z.test_days").alias("day"),
                    F.col("z.actuals").alias("actual"), F.col("z.predictions").alias("predicted"))


def _advance_group(series: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    cols = [c.split()[0] for c in ADVANCE_SCHEMA.split(", ")]
    if models.empty:
        return pd.DataFrame(columns=cols)
    m = models.iloc[0]
    order, seasonal = _orders(m)
    last_day = m["last_day"]
    s = _sorted_values(series) if not series.empty else series
    hist = s[s["day"] < last_day] if not s.empty else s
    new = s[s["day"] > last_day] if not s.empty else s
    values = np.concatenate([hist["value"].to_numpy(float) if len(hist) else np.zeros(0),
                             [float(m["last_value"])],
                             new["value"].to_numpy(float) if len(new) else np.zeros(0)])
    rolled_to = new["day"].iloc[-1] if len(new) else last_day
    params = m["params"]
    status = "ready"
    if params is None or m["status"] != "ready":
        fc, status = [], "failed"
        state_v, state_e = [], []
    else:
        params = [float(v) for v in params]
        c, mp = am.polynomials(params, order, seasonal)
        e = am.residuals(values, c, mp)
        fc = am.forecast(values, params, order, seasonal, FORECAST_STEPS)
        if not all(math.isfinite(v) for v in fc):
            status = "failed"
        state_v = [float(v) for v in values[-(len(c) - 1):]] if len(c) > 1 else []
        state_e = [float(v) for v in e[-(len(mp) - 1):]] if len(mp) > 1 else []
    dates = [rolled_to + pd.Timedelta(days=i) for i in range(1, FORECAST_STEPS + 1)]
    return pd.DataFrame([{
        "city": m["city"], "model_name": m["model_name"], "version": int(m["version"]), "last_day": last_day,
        "rolled_to": rolled_to, "n_new_days": int(len(new)), "last_value": float(values[-1]),
        "state_values": state_v, "state_residuals": state_e,
        "forecast_dates": [d.date() if hasattr(d, "date") else d for d in dates] if status == "ready" else [],
        "forecasts": [float(v) for v in fc] if status == "ready" else [], "status": status}])


def advance_models(series: DataFrame, models: DataFrame) -> DataFrame:
    """Rolls each model through its series' days after its last training day
    without refitting, and forecasts the following days.

    ``series`` is ``(city, model_name, day, value)`` covering training history
    and new days; ``models`` are Production rows with orders, params,
    ``last_day`` and ``last_value``.  The cutoff day takes the model's stored value.
    """
    return _with_models(series.select(*MODEL_KEY, "day", "value"), models, _advance_group, ADVANCE_SCHEMA)


def model_series(history: DataFrame, since: DataFrame, models: DataFrame) -> DataFrame:
    """Each model's daily series: its city's history before ``last_day``, then the days it has not seen."""
    before = history.join(models.select(*MODEL_KEY, "last_day"), "city").where(F.col("day") < F.col("last_day"))
    return before.select(*MODEL_KEY, "day", "value", F.lit(False).alias("is_imputed")).unionByName(
        since.select(*MODEL_KEY, "day", "value", "is_imputed"))


def model_rows(models: DataFrame) -> DataFrame:
    """What the steps on a model's series need to know of it."""
    # Renaming to the same name keeps these columns apart from those the series took from the models.
    return models.select(*[F.col(c).alias(c) for c in (*MODEL_KEY, "version", "order", "seasonal_order", "params", "last_day",
                                                       "last_value", "status")])


def _with_models(series: DataFrame, models: DataFrame, step, schema: str) -> DataFrame:
    """Runs ``step`` on each model's series together with its row of ``models``."""
    spark = series.sparkSession
    ship_package(spark)
    n = model_partitions(spark)
    return (_by_series(series, n, "model_name").groupBy(*MODEL_KEY)
            .cogroup(_by_series(model_rows(models), n, "model_name").groupBy(*MODEL_KEY))
            .applyInPandas(step, schema))


def _new_day_group(series: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    rows = []
    if not models.empty and not series.empty and models["status"].iloc[0] == "ready":
        m, s = models.iloc[0], _sorted_values(series)
        seen, new = s[s["day"] < m["last_day"]], s[s["day"] > m["last_day"]]
        values = np.concatenate([seen["value"].to_numpy(float), [float(m["last_value"])], new["value"].to_numpy(float)])
        observed = np.flatnonzero(~new["is_imputed"].to_numpy(bool))
        made = am.forecasts_after(values, [float(v) for v in m["params"]], *_orders(m), FORECAST_STEPS,
                                  observed + len(seen) + 2)
        rows = [(m["city"], m["model_name"], int(m["version"]), day,
                 [day + dt.timedelta(days=i) for i in range(1, FORECAST_STEPS + 1)], forecasts, "ready")
                for day, forecasts in zip(new["day"].iloc[observed], made) if np.all(np.isfinite(forecasts))]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in NEW_DAY_SCHEMA.split(", ")])


def forecast_new_days(series: DataFrame, models: DataFrame) -> DataFrame:
    """The forecasts each model makes at the end of every observed day after its last training day.

    A day's forecasts rest on the days up to it alone, so they do not depend
    on how many days arrive together.  ``series`` is as ``model_series`` gives it.
    """
    return _with_models(series, models.where(F.col("params").isNotNull()), _new_day_group, NEW_DAY_SCHEMA)


def stamped_forecasts(rows: DataFrame, created_at=None, label: str = FORECAST_LABEL, also: tuple = ()) -> DataFrame:
    """Dated forecasts as rows of the forecasts table: one shared ``created_at`` and an id of their own.

    ``created_at`` is a time or a column of ``rows``; ``also`` names columns to carry along.
    """
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    return rows.withColumn("created_at", stamp).select(
        F.abs(F.xxhash64(*MODEL_KEY, "created_at", "forecast_date")).alias("id"), "forecast_date", "predicted_temperature",
        F.lit(label).alias("model_version"), "created_at", "city", "version", *also)


def forecast_rows(advanced: DataFrame, created_at=None, label: str = FORECAST_LABEL, also: tuple = ()) -> DataFrame:
    """One forecast batch per row of ``advanced``: three dated rows sharing ``created_at``.

    ``created_at`` is a time or a column of ``advanced``; ``also`` names columns to carry along.
    """
    z = advanced.where(F.col("status") == "ready").select("*", F.explode(F.arrays_zip("forecast_dates", "forecasts")).alias("z"))
    dated = z.withColumns({"forecast_date": F.col("z.forecast_dates"), "predicted_temperature": F.col("z.forecasts")})
    return stamped_forecasts(dated, created_at, label, also)
