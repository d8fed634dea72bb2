"""Jobs over the validation runs, model versions and promotions tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import registry, store_audit
from ..schemas import read_table
from ..session import run_folder


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def latest_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's newest validation run, passed or failed."""
    return registry.latest_validation_run(_t(spark, data_dir, "validation_runs"))


def approved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders training may use per city, from its latest run only."""
    return registry.approved_orders(_t(spark, data_dir, "validation_runs"))


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's Production model with orders, coefficients and last training day."""
    return registry.production_models(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "promotions"))


def model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry stage of every model version, derived from the promotions."""
    return registry.model_stages(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "promotions"))


def order_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run orders as tracking-store text and whether they read back unchanged."""
    return registry.order_codec(_t(spark, data_dir, "validation_runs"))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version linked to the run that was latest when it was created."""
    return registry.model_lineage(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "validation_runs"))


def blocked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with readings whose training is blocked, with their serving version."""
    return registry.blocked_cities(_t(spark, data_dir, "sensor_data"), _t(spark, data_dir, "validation_runs"),
                                   production_models(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city validation history: runs, passes and typical recent error."""
    return registry.run_summary(_t(spark, data_dir, "validation_runs"))


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the status of its serving model and how far its training lags behind the readings."""
    return registry.model_status(_t(spark, data_dir, "sensor_data"), production_models(spark, data_dir))


def audit_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links and unusable entries among stored models, states, promotions and forecasts."""
    return store_audit.audit_model_store(*[
        _t(spark, data_dir, t) for t in ("model_versions", "model_states", "promotions", "daily_forecasts")])
