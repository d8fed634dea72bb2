"""Model jobs: search, fit, walk-forward backtests, validation, training and forecasting.

Orders come from the registry tables, series from the readings table.  The
write steps (logging runs, registering versions, appending forecasts) take
target folders; the ``(spark, data_dir)`` functions return what they write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import backtests, modelling, registry, series, states
from ..schemas import MODEL_NAME, read_table
from ..session import run_folder, shared_dir
from ..sources import tables


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_series(_t(spark, data_dir, "sensor_data"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.chronological_split(_series(spark, data_dir))


def _approved(spark: SparkSession, data_dir: str) -> DataFrame:
    a = registry.approved_orders(_t(spark, data_dir, "validation_runs")).where("approved")
    return a.select("city", F.col("best_order").alias("order"), F.col("best_seasonal_order").alias("seasonal_order"))


def _production(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.production_models(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "promotions"))


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise seasonal order search per city on its training segment."""
    return modelling.search_orders(_split(spark, data_dir).where(F.col("segment") == "train"))


def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA fits of each city's approved orders on its full daily series."""
    return modelling.fit_models(_series(spark, data_dir), _approved(spark, data_dir))


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step test-segment predictions of the approved orders, coefficients frozen."""
    return modelling.walk_forward(_split(spark, data_dir), _approved(spark, data_dir))


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Production model's orders backtested one, two and three days ahead."""
    return backtests.horizon_backtest(_split(spark, data_dir), _production(spark, data_dir))


def refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What fitting anew every 30 days gains each Production model over frozen coefficients."""
    return backtests.refit_backtest(_split(spark, data_dir), _production(spark, data_dir))


def _validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    incumbents = _production(spark, data_dir).where(F.col("model_name") == MODEL_NAME).select("city", "order", "seasonal_order")
    return modelling.validate(_split(spark, data_dir), incumbents)


def validate_models(spark: SparkSession, data_dir: str, start_time=None) -> DataFrame:
    """Validation runs: incumbent against searched challenger, winner and recent-error gate."""
    return modelling.validation_run_rows(_validation_results(spark, data_dir), start_time)


def validation_predictions(spark: SparkSession, data_dir: str, start_time=None) -> DataFrame:
    """The winner's one-step predictions on each passed run's test days, beside the actuals."""
    return modelling.validation_predictions(_validation_results(spark, data_dir), start_time)


def log_validation_runs(spark: SparkSession, data_dir: str, runs_root: str, predictions_root: str,
                        start_time=None) -> DataFrame:
    """Runs validation once, appends the run rows and the winners' predictions, returns the runs."""
    shared_dir(spark)
    results = _validation_results(spark, data_dir).checkpoint()
    stamp = start_time if start_time is not None else results.sparkSession.sql("SELECT localtimestamp()").first()[0]
    runs = modelling.validation_run_rows(results, stamp)
    runs.write.mode("append").parquet(runs_root)
    modelling.validation_predictions(results, stamp).write.mode("append").parquet(predictions_root)
    return runs


def train_models(spark: SparkSession, data_dir: str, created_at=None, model_name: str = MODEL_NAME) -> DataFrame:
    """New model versions: approved orders fitted on the full series, numbered after the latest version."""
    fits = fit_models(spark, data_dir)
    nxt = registry.next_versions(registry.approved_orders(_t(spark, data_dir, "validation_runs")),
                                 _t(spark, data_dir, "model_versions"), model_name).select("city", "model_name", "version")
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    return fits.join(nxt, "city").select(
        "city", "model_name", "version", "order", "seasonal_order", "params", "sigma2", "aic", "n_obs",
        "last_day", "last_value", "status", stamp.alias("created_at"))


def register_and_promote(new_versions: DataFrame, versions_root: str, promotions_root: str) -> None:
    """Appends new versions and a promotion of each ready one, which makes it
    Production and leaves the previous one Archived."""
    shared_dir(new_versions.sparkSession)
    staged = new_versions.checkpoint()
    staged.write.mode("append").parquet(versions_root)
    (staged.where(F.col("status") == "ready")
     .select("city", "model_name", "version", F.col("created_at").alias("promoted_at"))
     .write.mode("append").parquet(promotions_root))


def _stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production models with their stored state."""
    versions = _t(spark, data_dir, "model_versions")
    return states.with_stored_state(registry.with_variance(_production(spark, data_dir), versions), _t(spark, data_dir, "model_states"))


def rolled_models(models: DataFrame, stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Usable models rolled through the readings they have not seen.

    Those without a stored state get one from the history they were trained on, the only history read.
    """
    lacking = states.usable(models).join(stored.select(*registry.VERSION_KEY), registry.VERSION_KEY, "left_anti")
    history = series.daily_series(readings.join(lacking.select("city").distinct(), "city", "left_semi"))
    seen = history.join(lacking.select("city", "model_name", "last_day"), "city").where(F.col("day") < F.col("last_day"))
    made = modelling.advance_models(seen, lacking).select(
        *registry.VERSION_KEY, F.col("state_values").alias("recent_values"), F.col("state_residuals").alias("recent_residuals"))
    every = states.with_stored_state(models, stored).unionByName(lacking.join(made, registry.VERSION_KEY))
    return states.roll_states(every, series.readings_since(readings, every))


def _rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _stateful(spark, data_dir)
    return states.roll_states(models, series.readings_since(_t(spark, data_dir, "sensor_data"), models))


def model_residual_state(spark: SparkSession, data_dir: str, states_root: str | None = None) -> DataFrame:
    """Each Production model's latest values and errors after its new days, written as a table to resume from.

    ``states_root`` is the folder of that table, by default one of this run.
    ``resume_states`` continues from it.
    """
    root = states_root or f"{run_folder(spark, 'model-states')}/states"
    _rolled(spark, data_dir).write.parquet(root)
    return spark.read.parquet(root).select(*registry.VERSION_KEY, "state_day", "n_new_days", "recent_values", "recent_residuals")


def resume_states(spark: SparkSession, readings: DataFrame, states_root: str) -> DataFrame:
    """Rolls the models stored by ``model_residual_state`` on through the days that came since."""
    models = states.as_models(spark.read.parquet(states_root))
    return states.roll_states(models, series.readings_since(readings, models, from_last_value=True))


def roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable Production model advanced through its unseen days, without refitting.

    Models start from their stored state; only those without one replay their history.
    """
    models = registry.with_variance(_production(spark, data_dir), _t(spark, data_dir, "model_versions"))
    return rolled_models(models, _t(spark, data_dir, "model_states"), _t(spark, data_dir, "sensor_data"))


def forecast_intervals(spark: SparkSession, data_dir: str, forecasts_root: str | None = None) -> DataFrame:
    """Three-day forecasts with 95% bounds from stored states, appended to a table of their own."""
    root = forecasts_root or f"{run_folder(spark, 'forecast-intervals')}/forecasts"
    shared_dir(spark)
    rows = states.with_bounds(states.forecast_ahead(_rolled(spark, data_dir))).checkpoint()
    rows.write.mode("append").parquet(root)
    return rows


def predict_forecasts(spark: SparkSession, data_dir: str, created_at=None) -> DataFrame:
    """A three-day forecast batch per city from its rolled-forward Production model."""
    return modelling.stamped_forecasts(states.forecast_ahead(roll_forward(spark, data_dir)), created_at)


def publish_forecasts(spark: SparkSession, data_dir: str, forecasts_root: str, created_at=None) -> DataFrame:
    """Appends one forecast batch per city to the forecasts table and returns it."""
    shared_dir(spark)
    batch = predict_forecasts(spark, data_dir, created_at).checkpoint()
    tables.append_forecasts(batch, forecasts_root)
    return batch
