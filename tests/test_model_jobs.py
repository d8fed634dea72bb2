"""End-to-end model jobs on the small tables: validate, train and promote, forecast, publish."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorcast.operators import registry
from sensorcast.plans import models, serving
from sensorcast.schemas import read_table

STAMP = dt.datetime(2025, 1, 5, 12, 0)


def test_validation_runs_are_logged_with_predictions_for_passes(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    runs_root, preds_root = str(tmp_path / "runs"), str(tmp_path / "preds")
    runs = models.log_validation_runs(spark, data_dir, runs_root, preds_root, start_time=STAMP)
    stored = spark.read.parquet(runs_root)
    assert stored.count() == runs.count() > 0
    assert stored.where(F.length("run_id") != 32).count() == 0
    failed = stored.where("quality_check = 'FAILED'")
    assert failed.where("winner IS NOT NULL OR best_order IS NOT NULL OR val_mae IS NOT NULL").count() == 0
    passed = stored.where("quality_check = 'PASSED'")
    assert passed.where("check_mae > 2.0 OR best_order IS NULL").count() == 0
    preds = spark.read.parquet(preds_root)
    assert preds.join(failed, "run_id", "left_semi").count() == 0
    assert preds.select("run_id").distinct().count() == passed.count()


def test_training_registers_and_promotes_the_next_version(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    versions = read_table(spark, data_dir, "model_versions")
    promotions = read_table(spark, data_dir, "promotions")
    new = models.train_models(spark, data_dir, created_at=STAMP)
    v_root, p_root = str(tmp_path / "versions"), str(tmp_path / "promotions")
    models.register_and_promote(new, v_root, p_root)
    all_versions = versions.unionByName(spark.read.parquet(v_root), allowMissingColumns=True)
    all_promotions = promotions.unionByName(spark.read.parquet(p_root))
    prod = registry.production_models(all_versions, all_promotions)
    ready = spark.read.parquet(v_root).where("status = 'ready'")
    got = prod.join(ready.select("city", "model_name", "version"), ["city", "model_name", "version"])
    assert got.count() == ready.count() > 0
    top = versions.groupBy("city").agg(F.max("version").alias("top"))
    assert new.join(top, "city").where(F.col("version") != F.col("top") + 1).count() == 0


def test_forecasts_follow_the_data_and_are_appended(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    root = str(tmp_path / "forecasts")
    batch = models.publish_forecasts(spark, data_dir, root, created_at=STAMP)
    dates = serving.forecast_dates(spark, data_dir)
    ready = models.roll_forward(spark, data_dir).select("city")
    expected = dates.join(ready, "city", "left_semi").select("city", "forecast_date")
    assert sorted(batch.select("city", "forecast_date").collect()) == sorted(expected.collect())
    stored = spark.read.parquet(root)
    assert stored.count() == batch.count()
    assert stored.where(F.col("created_at") != F.lit(STAMP)).count() == 0
    assert stored.where("model_version <> 'production_rolled'").count() == 0


def test_serving_datasets_are_published(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "serving")
    timeline = serving.publish_serving_tables(spark, data_dir, out)
    for name in ("recent_readings", "latest_forecast_batch", "headline_metrics"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert timeline.count() == serving.serving_tables(spark, data_dir).count()
