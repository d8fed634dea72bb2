"""Backtest scoring, winner selection and the recent-error quality gate.

Errors are plain aggregates over ``(keys, day)`` rows.  A missing prediction
never improves a score: a mean absolute error is null unless every
prediction it covers is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..schemas import (GATE_MAE, KEYS, RECENT_DAYS, REPLACE_MARGIN, SEASONAL_PERIOD, WINNER_CURRENT,
                       WINNER_DEFAULT, WINNER_NEW)


def strict_mae(error: Column, within: Column) -> Column:
    """Mean of ``abs(error)`` over rows where ``within`` holds; null if any error there is null."""
    n_rows = F.count_if(within)
    n_known = F.count_if(within & error.isNotNull())
    return F.when((n_rows > 0) & (n_rows == n_known), F.avg(F.when(within, F.abs(error))))


def quality_gate(check_mae: Column, threshold: float = GATE_MAE) -> Column:
    """'FAILED' when the recent error exceeds the threshold or is missing, else 'PASSED'."""
    return F.when(check_mae.isNull() | (check_mae > F.lit(threshold)), F.lit("FAILED")).otherwise(F.lit("PASSED"))


def winner(current_mae: Column, new_mae: Column, margin: float = REPLACE_MARGIN) -> Column:
    """A challenger replaces the incumbent only by more than ``margin``; no incumbent, it wins."""
    return (F.when(current_mae.isNull(), F.lit(WINNER_DEFAULT))
            .when(new_mae < current_mae - F.lit(margin), F.lit(WINNER_NEW))
            .otherwise(F.lit(WINNER_CURRENT)))


def naive_predictions(split: DataFrame, keys=KEYS, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Random-walk (previous day) and seasonal random-walk (same weekday last week)
    one-step predictions on a chronologically split series.

    The series is gap-free and daily, so a lag of k rows is the day k days
    before; imputed days count as actuals.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    return (split.withColumn("predicted", F.lag("value", 1).over(w))
            .withColumn("seasonal_predicted", F.lag("value", period).over(w)))


def naive_backtest(split: DataFrame, keys=KEYS, recent: int = RECENT_DAYS, threshold: float = GATE_MAE) -> DataFrame:
    """Closed-form walk-forward scores per series with the recent-error gate."""
    pred = naive_predictions(split, keys)
    test = F.col("segment") == "test"
    last = test & (F.col("_pos") > F.col("n_days") - F.lit(recent))
    err = F.col("value") - F.col("predicted")
    serr = F.col("value") - F.col("seasonal_predicted")
    scored = pred.groupBy(*keys).agg(
        F.first("n_days").alias("n_days"),
        F.count_if(F.col("segment") == "train").alias("n_train"),
        F.count_if(test).alias("n_test"),
        strict_mae(err, test).alias("mae"),
        strict_mae(serr, test).alias("seasonal_mae"),
        strict_mae(err, last).alias("recent_mae"),
        strict_mae(serr, last).alias("seasonal_recent_mae"))
    return scored.withColumn("quality_check", quality_gate(F.col("recent_mae"), threshold))


def backtest_predictions(split: DataFrame, keys=KEYS) -> DataFrame:
    """Each test day's actual beside its random-walk prediction."""
    pred = naive_predictions(split, keys).where(F.col("segment") == "test")
    return pred.select(*keys, "day", F.col("value").alias("actual"), "predicted",
                       F.abs(F.col("value") - F.col("predicted")).alias("abs_error"))


def select_winner(scores: DataFrame, incumbents: DataFrame, keys=KEYS,
                  margin: float = REPLACE_MARGIN, threshold: float = GATE_MAE) -> DataFrame:
    """Winner and gate per series from challenger and incumbent scores.

    ``scores`` holds ``new_mae``, ``new_recent_mae``, ``current_mae`` and
    ``current_recent_mae``; ``incumbents`` lists the series that have one.
    A retained incumbent is gated on its own recent error.
    """
    flagged = scores.join(incumbents.select(*keys).distinct().withColumn("_has", F.lit(True)), keys, "left")
    current = F.when(F.col("_has"), F.col("current_mae"))
    decided = flagged.withColumn("current_mae", current).withColumn("winner", winner(F.col("current_mae"), F.col("new_mae"), margin))
    check = F.when(F.col("winner") == WINNER_CURRENT, F.col("current_recent_mae")).otherwise(F.col("new_recent_mae"))
    return (decided.withColumn("check_mae", check)
            .withColumn("quality_check", quality_gate(F.col("check_mae"), threshold))
            .select(*keys, "current_mae", "new_mae", "winner", "check_mae", "quality_check"))
