"""Checks of the stored models, states, promotions and forecasts against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .registry import VERSION_KEY, distinct_versions


def _holds(values: Column, size: Column) -> Column:
    """Whether a list holds exactly ``size`` finite numbers."""
    usable = F.forall(values, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(values) == size) & usable, F.lit(False))


def audit_model_store(versions: DataFrame, states: DataFrame, promotions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Broken links and unusable entries: ``(issue, city, model_name, version, n_rows)``.

    A row can have several issues.  Forecasts without a city or version are not judged.
    """
    p, d, q = (F.col("order")[i] for i in range(3))
    P, D, Q, s = (F.col("seasonal_order")[i] for i in range(4))
    v = distinct_versions(versions).select(
        "city", "model_name", F.col("version").cast("bigint").alias("version"), (F.col("status") == "ready").alias("ready"),
        _holds(F.col("params"), p + q + P + Q).alias("right_params"), (p + d + s * (P + D)).alias("n_values"), (q + s * Q).alias("n_errors"),
        F.lit(True).alias("known"))
    promoted = promotions.withColumn("version", F.col("version").cast("bigint")).join(v, VERSION_KEY, "left")
    stored = states.withColumn("version", F.col("version").cast("bigint"))
    linked = stored.join(v, VERSION_KEY, "left")
    right_state = _holds(F.col("recent_values"), F.col("n_values")) & _holds(F.col("recent_residuals"), F.col("n_errors"))
    published = forecasts.where(F.col("city").isNotNull() & F.col("version").isNotNull()).select(
        "city", F.lit(None).cast("string").alias("model_name"), F.col("version").cast("bigint").alias("version"), "created_at", "forecast_date")
    batches = published.groupBy("city", "model_name", "version", "created_at", "forecast_date").agg(F.count("*").alias("n_rows"))
    issues = {
        "unknown_promotion": promoted.where("known IS NULL"),
        "failed_promotion": promoted.where("NOT ready"),
        "wrong_params": v.where("ready AND NOT right_params"),
        "missing_state": v.where("ready").join(stored, VERSION_KEY, "left_anti"),
        "wrong_state": linked.where(~right_state),
        "unknown_forecast": published.join(v, ["city", "version"], "left_anti"),
        "repeated_forecast": batches.where("n_rows > 1"),
    }
    rows = [df.select(F.lit(issue).alias("issue"), *VERSION_KEY, F.col("n_rows") if "n_rows" in df.columns else F.lit(1).cast("bigint").alias("n_rows"))
            for issue, df in issues.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("issue", *VERSION_KEY).agg(F.sum("n_rows").alias("n_rows"))
