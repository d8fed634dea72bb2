"""The nightly release: validate, gate, retrain, promote, roll forward and publish, for every city at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import modelling, registry, series, states
from ..schemas import MODEL_NAME, read_table
from ..session import run_folder
from ..sources.tables import table_exists
from .models import rolled_models

VERSION_COLUMNS = ["city", "model_name", "version", "order", "seasonal_order", "params", "sigma2", "aic", "n_obs",
                   "last_day", "last_value", "status", "created_at"]


class GateFailed(RuntimeError):
    """Cities whose best model misses by too much, in a release that must not go on without them."""


class Release:
    """The tables one release adds to, each under a folder named by the release's time.

    A part that was finished before a crash is read back, any other is written
    again, so a release started anew with the same time adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str, stamp: dt.datetime) -> None:
        self.spark, self.root, self.name = spark, root.rstrip("/"), stamp.strftime("%Y%m%dT%H%M%S%f")

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        folder = f"{self.root}/{table}/release={self.name}"
        if not table_exists(self.spark, f"{folder}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


def nightly_release(spark: SparkSession, data_dir: str, out_root: str | None = None, stamp: dt.datetime | None = None,
                    strict: bool = False) -> DataFrame:
    """Runs the chain for every city of the readings table and returns one row per city with what was released.

    New rows go to ``validation_runs``, ``backtest_predictions``,
    ``model_versions``, ``model_states``, ``promotions`` and ``daily_forecasts``
    under ``out_root``, all stamped with the one time of the release.  A city that fails the
    gate, or whose fit fails, keeps its Production model and stops no other.
    With ``strict``, any failed gate raises ``GateFailed`` once the runs are stored.
    """
    def stored(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    stamp = stamp or dt.datetime.now()
    release = Release(spark, out_root or run_folder(spark, "nightly-release"), stamp)
    days = release.add("daily_series", series.daily_series(stored("sensor_data")))
    versions, promotions = stored("model_versions"), stored("promotions")
    prior = registry.production_models(versions, promotions).where(F.col("model_name") == MODEL_NAME)

    results = release.add("validation_results", modelling.validate(series.chronological_split(days), prior))
    runs = release.add("validation_runs", modelling.validation_run_rows(results, stamp))
    release.add("backtest_predictions", modelling.validation_predictions(results, stamp))
    failed = runs.where("quality_check = 'FAILED'")
    if strict and (n := failed.count()):
        raise GateFailed(f"{n} cities failed the gate, e.g. {[r['city'] for r in failed.limit(5).collect()]}")

    approved = registry.approved_orders(stored("validation_runs").select(runs.columns).unionByName(runs))
    numbered = registry.next_versions(approved, versions)
    fitted = modelling.fit_models(days, numbered).join(numbered.select("city", "model_name", "version"), "city")
    fitted = release.add("fitted_models", fitted.withColumn("created_at", F.lit(stamp).cast("timestamp_ntz")))
    ready = states.usable(fitted)
    release.add("model_versions", fitted.select(*VERSION_COLUMNS))
    new_states = release.add("model_states", ready.select(*registry.VERSION_KEY, "recent_values", "recent_residuals"))
    promoted = release.add("promotions", ready.select(*registry.VERSION_KEY, F.col("created_at").alias("promoted_at")))

    every_version = versions.select(*VERSION_COLUMNS).unionByName(fitted.select(*VERSION_COLUMNS))
    in_force = registry.production_models(every_version, promotions.select(promoted.columns).unionByName(promoted)).where(
        F.col("model_name") == MODEL_NAME)
    every_state = stored("model_states").select(new_states.columns).unionByName(new_states)
    rolled = rolled_models(registry.with_variance(in_force, every_version), every_state, stored("sensor_data"))
    ahead = release.add("forecasts_ahead", states.forecast_ahead(rolled))
    release.add("daily_forecasts", modelling.stamped_forecasts(ahead, stamp))

    batches = ahead.groupBy("city").agg(F.min("forecast_date").alias("forecast_start"), F.transform(
        F.sort_array(F.collect_list(F.struct("step", "predicted_temperature"))), lambda f: f["predicted_temperature"]).alias("forecast"))
    return (series.series_extent(days).select("city", "n_days")
            .join(runs.select("city", "quality_check", "check_mae", "winner"), "city", "left")
            .join(prior.select("city", F.col("version").alias("prior_version")), "city", "left")
            .join(in_force.select("city", "version"), "city", "left").join(batches, "city", "left"))
