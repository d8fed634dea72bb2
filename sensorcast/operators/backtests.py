"""Backtests of Production models beyond one step and one fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..schemas import FORECAST_STEPS
from . import arima_math as am
from .modelling import MODEL_KEY, _mae, _orders, _sorted_values, fit_in_groups, model_rows

HORIZON_SCHEMA = "city string, model_name string, lead_days int, n_scored bigint, mae double, naive_mae double"
REFIT_SCHEMA = "city string, model_name string, n_test bigint, n_fits bigint, frozen_mae double, refit_mae double"
REFIT_EVERY = 30


def _frame(rows: list, schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _parts(split: pd.DataFrame) -> tuple[np.ndarray, int]:
    """A split series' values and the length of its training part."""
    s = _sorted_values(split)
    return s["value"].to_numpy(float), int((s["segment"] == "train").sum())


def _horizon(split: pd.DataFrame, models: pd.DataFrame):
    rows = []
    if not models.empty:
        m, (values, n_train) = models.iloc[0], _parts(split)
        fitted, = yield [am.Problem(values[:n_train], *_orders(m))]
        # Row i holds the forecasts made after n_train + i days, for the days that follow.
        lengths = range(n_train, len(values))
        made = np.array(am.forecasts_after(values, fitted.params, *_orders(m), FORECAST_STEPS, lengths)) if fitted.status == "ready" else None
        for lead in range(1, FORECAST_STEPS + 1):
            actual = values[n_train + lead - 1:]
            mae = _mae(actual, made[:len(actual), lead - 1]) if made is not None else None
            rows.append((m["city"], m["model_name"], lead, len(actual), mae, _mae(actual, values[n_train - 1:len(values) - lead])))
    return _frame(rows, HORIZON_SCHEMA) if rows else None


def horizon_backtest(split: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of each model's orders one, two and three days ahead, beside those of repeating the last value.

    Coefficients are fitted on the training days and frozen.  Every test day is
    predicted from the days up to its origin alone; origins before the last training day are left out.
    """
    return fit_in_groups(_for_each_model(split, models), model_rows(models), MODEL_KEY, _horizon, HORIZON_SCHEMA)


def _refits(every: int):
    def compare(split: pd.DataFrame, models: pd.DataFrame):
        if models.empty:
            return None
        m, (values, n_train) = models.iloc[0], _parts(split)
        starts = range(n_train, len(values), every)
        frozen, refitted = [], []
        fits = yield [am.Problem(values[:start], *_orders(m)) for start in starts]
        for start, fitted in zip(starts, fits):
            for parts, end in ((refitted, min(start + every, len(values))), (frozen, len(values) if start == n_train else start)):
                known = am.one_step_predictions(values[:end], fitted.params, *_orders(m)) if fitted.status == "ready" else np.full(end, np.nan)
                parts.append(known[start:end])
        actual = values[n_train:]
        return _frame([(m["city"], m["model_name"], len(actual), len(starts), _mae(actual, np.concatenate(frozen)),
                        _mae(actual, np.concatenate(refitted)))], REFIT_SCHEMA)
    return compare


def refit_backtest(split: DataFrame, models: DataFrame, every: int = REFIT_EVERY) -> DataFrame:
    """One-step errors with coefficients fitted once, and fitted anew every ``every`` test days on all days before."""
    return fit_in_groups(_for_each_model(split, models), model_rows(models), MODEL_KEY, _refits(every), REFIT_SCHEMA)


def _for_each_model(split: DataFrame, models: DataFrame) -> DataFrame:
    """The split series of a city once for each of its models."""
    return split.select("city", "day", "value", "segment").join(models.select("city", "model_name"), "city")
